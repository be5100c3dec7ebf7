"""Marketplace analytics on Spark.

Operators turn the marketplace tables (orders, buyers, order lines, payments,
reviews, products, sellers, zip coordinates and category names) into
retention, delivery, revenue, data-quality, statistical and churn-model
results. Every operator builds a lazy DataFrame plan; work runs on the
executors when the caller writes or collects the result.
"""

from mercato.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
