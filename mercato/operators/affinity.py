"""Which product categories the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import ratio
from mercato.operators.facts import category_translate
from mercato.operators.features import PERSON
from mercato.operators.orders import delivered_orders, with_buyer
from mercato.sources.tables import Tables

UNKNOWN = "unknown"


def category_affinity(t: Tables) -> DataFrame:
    """Per pair of categories that a customer has both of: customers with both and with each, their shares and the lift.

    Customers are first counted per set of categories. A set is never larger than the list of categories, and most customers share
    one of a few sets, so the pairs are formed once per set and not once per customer.
    """
    orders = with_buyer(delivered_orders(t).select("order_id", "customer_id"), t).select("order_id", PERSON)
    names = category_translate(t, missing=UNKNOWN).where(F.col("category_english") != UNKNOWN).select("product_id", "category_english")
    bought = t.items.select("order_id", "product_id").join(names, "product_id").join(orders, "order_id")
    baskets = bought.groupBy(PERSON).agg(F.sort_array(F.collect_set("category_english")).alias("basket"))
    sets = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    each = sets.select("n", F.explode("basket").alias("category")).groupBy("category").agg(F.sum("n").alias("customers"))
    later = sets.where(F.size("basket") > 1).select("basket", "n", F.posexplode("basket").alias("place", "category_a"))
    pairs = later.select("category_a", F.explode(F.expr("slice(basket, place + 2, size(basket))")).alias("category_b"), "n")
    both = pairs.groupBy("category_a", "category_b").agg(F.sum("n").alias("customers"))
    for side in "ab":
        both = both.join(each.select(F.col("category").alias(f"category_{side}"), F.col("customers").alias(f"customers_{side}")), f"category_{side}")
    a, b, ab = F.col("customers_a"), F.col("customers_b"), F.col("customers")
    return both.select(
        "category_a", "category_b", "customers", "customers_a", "customers_b",
        ratio(ab, a).alias("share_a"),
        ratio(ab, b).alias("share_b"),
        (ab.cast("double") * sets.agg(F.sum("n")).scalar() / (a.cast("double") * b)).alias("lift"),
    )
