"""Zip centroids, geocoded persons and buyer-to-seller distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import day_number, haversine_km, money, ts_lit
from mercato.functions.ordering import prefix_sums, previous_values
from mercato.operators.orders import PURCHASE, bought_orders, with_buyer
from mercato.sources.tables import Tables, reusable

PROFILE_CUTOFF = "2018-02-01 00:00:00"
DEFAULT_DISTANCE_KM = 600.0


def geo_centroids(t: Tables) -> DataFrame:
    """Per zip prefix: mean latitude and longitude over all points, first (city, state), point count.

    The zip table has a fixed key space, so the result is small; joins to it
    are left to the planner's size-checked broadcast.
    """
    z = t.zips
    g = z.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
        F.min(F.struct("geolocation_city", "geolocation_state")).alias("_cs"),
        F.count(F.lit(1)).alias("points"),
    )
    return g.select(
        "zip_code_prefix", "lat", "lng",
        F.col("_cs.geolocation_city").alias("city"),
        F.col("_cs.geolocation_state").alias("state"),
        "points",
    )


def _centroid(t: Tables, prefix: str) -> DataFrame:
    c = geo_centroids(t)
    return c.select(
        F.col("zip_code_prefix").alias(f"{prefix}_zip"), F.col("lat").alias(f"{prefix}_lat"), F.col("lng").alias(f"{prefix}_lng")
    )


def customer_geocode(t: Tables, cutoff: str | None = None) -> DataFrame:
    """One coordinate pair per person: the centroid of their smallest customer_id with a centroid.

    With a ``cutoff``, only addresses of orders bought until then count.
    """
    buyers = t.buyers
    if cutoff is not None:
        buyers = buyers.join(t.orders.where(F.col(PURCHASE) <= ts_lit(cutoff)).select("customer_id"), "customer_id", "left_semi")
    b = buyers.select("customer_id", "customer_unique_id", F.col("customer_zip_code_prefix").alias("c_zip"))
    j = b.join(_centroid(t, "c"), on="c_zip", how="left")
    missing = F.col("c_lat").isNull()
    best = j.groupBy("customer_unique_id").agg(
        F.min(F.struct(missing.alias("m"), F.col("customer_id"), F.col("c_lat"), F.col("c_lng"))).alias("b")
    )
    return best.select("customer_unique_id", F.col("b.c_lat").alias("lat"), F.col("b.c_lng").alias("lng"))


def _seller_points(t: Tables) -> DataFrame:
    s = t.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("s_zip"))
    return s.join(_centroid(t, "s"), on="s_zip", how="left")


def order_seller_distance(t: Tables) -> DataFrame:
    """Per order with lines: mean haversine km from buyer zip centroid to each line's seller centroid.

    Sellers are joined to their centroid first (a table of one row per
    seller), so the large line table is joined once per side.
    """
    buyer_pts = (
        bought_orders(t).select("order_id", F.col("customer_zip_code_prefix").alias("c_zip"))
        .join(_centroid(t, "c"), on="c_zip", how="left")
        .select("order_id", "c_lat", "c_lng")
    )
    lines = t.items.select("order_id", "seller_id").join(_seller_points(t), on="seller_id", how="left")
    j = lines.join(buyer_pts, on="order_id", how="left")
    d = haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng"))
    return j.groupBy("order_id").agg(F.avg(d).alias("mean_distance_km"), F.count(F.lit(1)).alias("lines"))


def _located_orders(t: Tables, cutoff: str) -> DataFrame:
    return bought_orders(t).where(F.col(PURCHASE) <= ts_lit(cutoff))


@reusable
def bought_lines(t: Tables) -> DataFrame:
    """Per line of an order with a buyer: person, purchase time, native category and seller zip (NULL if the seller has no row)."""
    sellers = t.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("s_zip"))
    products = t.products.select("product_id", "product_category_name")
    lines = t.items.select("order_id", "product_id", "seller_id").join(products, "product_id", "left").join(sellers, "seller_id", "left")
    o = bought_orders(t).select("order_id", "customer_unique_id", PURCHASE)
    return o.join(lines, "order_id").select("customer_unique_id", PURCHASE, "product_category_name", "s_zip")


def known_seller_distance(t: Tables, cutoff: str = PROFILE_CUTOFF) -> DataFrame:
    """Mean km over all (buyer zip of an order, seller zip of a line) pairs, for the persons that have such a pair by ``cutoff``.

    Both sides are first reduced to (person, zip, count), so the pairing runs
    over distinct zips (a fixed key space) rather than over rows; the mean is
    weighted by the counts.
    """
    o = _located_orders(t, cutoff)
    a = (
        o.groupBy("customer_unique_id", F.col("customer_zip_code_prefix").alias("c_zip"))
        .agg(F.count(F.lit(1)).alias("na"))
        .join(_centroid(t, "c"), on="c_zip", how="inner")
    )
    b = (
        bought_lines(t).where(F.col(PURCHASE) <= ts_lit(cutoff))
        .groupBy("customer_unique_id", "s_zip")
        .agg(F.count(F.lit(1)).alias("nb"))
        .join(_centroid(t, "s"), on="s_zip", how="inner")
    )
    pairs = a.join(b, on="customer_unique_id", how="inner")
    w = F.col("na") * F.col("nb")
    d = haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng"))
    per = pairs.groupBy("customer_unique_id").agg((F.sum(d * w) / F.sum(w)).alias("distance_km"))
    return per.where(F.col("distance_km").isNotNull())


def customer_seller_distance(t: Tables, cutoff: str = PROFILE_CUTOFF, default_km: float = DEFAULT_DISTANCE_KM) -> DataFrame:
    """The distance of :func:`known_seller_distance` for every person with an order by ``cutoff``.

    Persons without a pair get the mean over persons that have one (or ``default_km``) and are flagged ``imputed``.
    """
    persons = _located_orders(t, cutoff).select("customer_unique_id").distinct()
    per = known_seller_distance(t, cutoff).withColumnRenamed("distance_km", "dist")
    fill = per.agg(F.coalesce(F.avg("dist"), F.lit(default_km)).alias("_fill")).withColumn("_k", F.lit(1))
    j = persons.join(per, "customer_unique_id", "left").withColumn("_k", F.lit(1)).join(fill, "_k", "inner")
    return j.select(
        "customer_unique_id",
        F.coalesce(F.col("dist"), F.col("_fill")).alias("distance_km"),
        F.col("dist").isNull().alias("imputed"),
    )


def customer_profile(t: Tables, cutoff: str = PROFILE_CUTOFF) -> DataFrame:
    """Per person as of ``cutoff``: orders, purchase span, item revenue, freight, items, mean review, address."""
    o = with_buyer(
        t.orders.where(F.col(PURCHASE) <= ts_lit(cutoff)).select("order_id", "customer_id", PURCHASE),
        t,
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )
    items = t.items.groupBy("order_id").agg(
        F.sum("price").alias("p"), F.sum("freight_value").alias("f"), F.count(F.lit(1)).alias("n")
    )
    reviews = t.reviews.groupBy("order_id").agg(F.sum("review_score").alias("rs"), F.count(F.lit(1)).alias("rn"))
    j = o.join(items, "order_id", "left").join(reviews, "order_id", "left")
    first = F.struct(
        F.col(PURCHASE), F.col("order_id"), F.col("customer_state"), F.col("customer_city"), F.col("customer_zip_code_prefix")
    )
    g = j.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(PURCHASE).alias("first_purchase"),
        F.max(PURCHASE).alias("last_purchase"),
        F.coalesce(money(F.sum("p")), F.lit(0.0)).alias("item_revenue"),
        F.coalesce(money(F.sum("f")), F.lit(0.0)).alias("freight"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.sum("rs") / F.sum("rn"), F.lit(5.0)).alias("mean_review"),
        F.min(first).alias("_f"),
    )
    g = g.select(
        "customer_unique_id", "orders", "first_purchase", "last_purchase", "item_revenue", "freight", "items",
        F.col("mean_review").cast("double").alias("mean_review"),
        F.col("_f.customer_state").alias("state"),
        F.col("_f.customer_city").alias("city"),
        F.col("_f.customer_zip_code_prefix").alias("zip_code_prefix"),
    )
    c = _centroid(t, "c").withColumnRenamed("c_zip", "zip_code_prefix")
    return g.join(c, "zip_code_prefix", "left").select(
        "customer_unique_id", "orders", "first_purchase", "last_purchase", "item_revenue", "freight", "items",
        "mean_review", "state", "city", "zip_code_prefix", F.col("c_lat").alias("lat"), F.col("c_lng").alias("lng"),
    )


def address_history(t: Tables) -> DataFrame:
    """The periods in which each person ordered to one zip: its number, first and next first purchase, and orders.

    A return to an earlier zip opens a new period. Changes and period numbers come from the bucketed helpers, so a person with a huge
    history is split across tasks.
    """
    o = with_buyer(t.orders.select("order_id", "customer_id", PURCHASE), t, "customer_zip_code_prefix").where("customer_zip_code_prefix is not null")
    person, order, day = ["customer_unique_id"], [PURCHASE, "order_id"], day_number(PURCHASE)
    zips = previous_values(o, person, order, {"before": F.col("customer_zip_code_prefix")}, bucket=day)
    moved = (~F.col("before").eqNullSafe(F.col("customer_zip_code_prefix"))).cast("int")
    numbered = prefix_sums(zips.withColumn("moved", moved), person, order, {"earlier": F.col("moved")}, bucket=day)
    periods = numbered.groupBy(*person, (F.col("earlier") + F.col("moved")).cast("int").alias("period")).agg(
        F.min("customer_zip_code_prefix").alias("zip_code_prefix"), F.min(PURCHASE).alias("valid_from"), F.count(F.lit(1)).alias("orders")
    )
    following = periods.select(*person, (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, [*person, "period"], "left").select(*person, "period", "zip_code_prefix", "valid_from", "valid_to", "orders")
