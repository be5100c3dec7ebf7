"""Which product categories to offer each customer next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import shift_days, ts_lit
from mercato.operators.facts import category_translate
from mercato.operators.features import PERSON
from mercato.operators.orders import PURCHASE, valid_orders, with_buyer
from mercato.session import stored
from mercato.sources.tables import Tables

CUTOFF, HORIZON_DAYS, OFFERS = "2018-05-01 00:00:00", 90, 5
#: What a category's buyers buy next counts against the general taste, which weighs as much as so many returning buyers.
PRIOR_CUSTOMERS = 500


def purchases(t: Tables, cutoff: str = CUTOFF, days: int = HORIZON_DAYS) -> DataFrame:
    """Per customer and known category: first and last purchase before ``cutoff``, and whether one followed within ``days``."""
    c = ts_lit(cutoff)
    orders = with_buyer(valid_orders(t).where(F.col(PURCHASE) < shift_days(c, days)).select("order_id", "customer_id", PURCHASE), t)
    names = category_translate(t).where("category_english != 'unknown'").select("product_id", F.col("category_english").alias("category"))
    before = F.when(F.col(PURCHASE) < c, F.col(PURCHASE))
    return t.items.select("order_id", "product_id").join(names, "product_id").join(orders, "order_id").groupBy(PERSON, "category").agg(
        F.min(before).alias("first"), F.max(before).alias("last"), F.bool_or(F.col(PURCHASE) >= c).alias("bought_after")
    )


def next_category_model(bought: DataFrame) -> DataFrame:
    """How likely buyers of ``category`` are to buy ``next`` later, for all pairs of categories sold.

    One row of ``bought`` per customer and category, so no customer has more of them than there are categories. Few buyers come
    back, so the share among them leans on how many customers buy ``next`` at all.
    """
    baskets = bought.groupBy(PERSON).agg(F.collect_list(F.struct("category", "first", "last")).alias("all"))
    # Customers who never came back have bought everything at one time and tell nothing about what comes next.
    returned = baskets.where(F.array_min("all.first") < F.array_max("all.last"))
    each = returned.select("all", F.explode("all").alias("a")).where(F.col("a.first") < F.array_max("all.last"))
    sources = each.groupBy(F.col("a.category").alias("category")).agg(F.count(F.lit(1)).alias("returned"))
    pairs = each.select("a", F.explode("all").alias("b")).where("a.first < b.last")
    followed = pairs.groupBy(F.col("a.category").alias("category"), F.col("b.category").alias("next")).agg(F.count(F.lit(1)).alias("followed"))
    buyers = bought.groupBy("category").agg(F.count(F.lit(1)).alias("buyers"))
    taste = buyers.select(F.col("category").alias("next"), (F.col("buyers") / F.sum("buyers").over(Window.partitionBy())).alias("taste"))
    targets = taste.agg(F.collect_list(F.struct("next", "taste")).alias("t"))
    grid = buyers.select("category", F.explode(targets.scalar()).alias("t")).select("category", "t.*")
    counted = grid.join(sources, "category", "left").join(followed, ["category", "next"], "left").fillna(0, ["returned", "followed"])
    share = (F.col("followed") + PRIOR_CUSTOMERS * F.col("taste")) / (F.col("returned") + PRIOR_CUSTOMERS)
    return counted.select("category", "next", "taste", share.alias("likelihood"))


def second_offers(t: Tables, out: str) -> DataFrame:
    """Five categories per customer who bought before the cutoff, the likeliest next purchase first.

    A category's likelihood is its mean over the categories that the customer has bought. Customers with the same set of
    categories get the same offers, so each set is judged once. The model and the hit rates are written below ``out``.
    """
    rows = stored(purchases(t), f"{out}/purchases")
    known = rows.where("first is not null")
    model = stored(next_category_model(known), f"{out}/model")
    baskets = stored(known.groupBy(PERSON).agg(F.sort_array(F.collect_list("category")).alias("basket")), f"{out}/baskets")
    sets = baskets.select("basket").distinct()
    judged = sets.select("basket", F.explode("basket").alias("category")).join(model, "category").groupBy("basket", "next").agg(
        F.round(F.avg("likelihood"), 12).alias("likelihood")
    )
    place = F.row_number().over(Window.partitionBy("basket").orderBy(F.desc("likelihood"), "next"))
    best = judged.withColumn("offer_rank", place).where(F.col("offer_rank") <= OFFERS).select("basket", "offer_rank", F.col("next").alias("category"))
    lists = best.groupBy("basket").agg(F.collect_list(F.struct("offer_rank", "category")).alias("offers"))
    offers = baskets.join(lists, "basket").select(PERSON, F.explode("offers").alias("o")).select(PERSON, "o.*")
    found = offers.join(rows, [PERSON, "category"], "left").select(
        PERSON, "offer_rank", "category", F.col("first").isNotNull().alias("bought_before"), F.coalesce("bought_after", F.lit(False)).alias("bought_after")
    )
    found = stored(found, f"{out}/offers")
    top = model.select("next", "taste").distinct().orderBy(F.desc("taste"), "next").limit(OFFERS).select(F.col("next").alias("category"), F.lit(True).alias("top"))
    after = rows.where("bought_after").join(baskets.select(PERSON), PERSON, "left_semi")
    buyers = after.join(top, "category", "left").groupBy(PERSON).agg(F.count("top").cast("boolean").alias("top_hit"))
    hits = found.groupBy(PERSON).agg(F.bool_or("bought_after").alias("hit"))
    buyers.join(hits, PERSON).agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.col("hit").cast("int")).alias("hit_rate"), F.avg(F.col("top_hit").cast("int")).alias("best_seller_hit_rate")
    ).write.parquet(f"{out}/hit_rates")
    return found
