"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. Each starts in a shard chosen by its hash. A group of them then moves as a whole to the shard that
holds most of its copies among those with room for all of it. Groups larger than a shard come after these and fill one shard
after the other. At the end, rows over a shard's quota, unlinked ones first, fill the shards that have too few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.work import partitions, with_rank, written


#: Lots into which the groups of about one size that aim at one shard are drawn.
LOTS = 64


def propagate(groups: DataFrame, room: list[int], rounds: int) -> DataFrame:
    """link, held and ``shard`` of the groups that found a shard with room for all their copies; ``room`` shrinks by them.

    ``groups`` has link, copies and ``held``, the copies that started in each shard. In a round, every shard takes in lots of groups, large
    ones first, as long as they fit; the others choose again by the room that is left. Only sums per lot reach the
    driver.
    """
    settled = groups.where("false").select("link", "held", F.lit(0).alias("shard"))
    for turn in range(rounds):
        choices = [
            F.when(F.col("copies") <= n, F.struct(F.col("held")[s].alias("n"), F.xxhash64("link", F.lit(s)).alias("tie"), F.lit(s).alias("shard")))
            for s, n in enumerate(room)
        ]
        drawn = F.floor(F.log2("copies")) * LOTS + F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(LOTS))
        wishes = groups.select("link", "copies", "held", F.array_max(F.array(*choices))["shard"].alias("shard")).where("shard is not null")
        wishes = written(wishes.withColumn("lot", drawn * len(room) + F.col("shard")), "shard-wishes")
        lots = wishes.groupBy("lot", "shard").agg(F.sum("copies").alias("n")).collect()
        admitted = []
        for lot, shard, n in sorted(lots, reverse=True):
            if n <= room[shard]:
                room[shard] -= n
                admitted.append(lot)
        if len(admitted) == len(lots):
            return settled.union(wishes.select("link", "held", "shard"))
        settled = settled.union(wishes.where(F.col("lot").isin(admitted)).select("link", "held", "shard"))
        groups = wishes.where(~F.col("lot").isin(admitted))
    return settled


def fill(large: list[tuple[int, list[int]]], room: list[int]) -> dict[int, list[int]]:
    """For each group too large for one shard, the shard to which its copies from each first shard go."""
    places = {}
    for link, held in large:
        shard, places[link] = room.index(max(room)), []
        for n in held:
            if room[shard] <= 0:
                shard = room.index(max(room))
            places[link].append(shard)
            room[shard] -= n
    return places


def assign_shards(docs: DataFrame, shards: int = 8, rounds: int = 5) -> DataFrame:
    """doc_id, ``size`` (bytes of text plus 1), ``text_crc32``, ``shard`` and ``slot``, gapless from 0 in each shard.

    The row counts of any two shards differ by one at most. A null text counts as empty and is linked with the
    empty ones. Texts with more copies than a shard may hold are spread over several. Rows with repeated or null doc_ids are documents of
    their own. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("link"),
            F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(shards)).cast("int").alias("origin"),
        ),
        "shard-rows",
    )
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    held = [F.count(F.when(F.col("origin") == s, 1)) for s in range(shards)]
    groups = rows.groupBy("link").agg(F.count(F.lit(1)).alias("copies"), F.array(*held).alias("held")).where("copies > 1")
    groups, room = written(groups, "shard-groups"), list(quotas)
    fits = F.col("copies") <= max(quotas)
    whole = propagate(groups.where(fits), room, rounds).select("link", "shard", F.posexplode("held").alias("origin", "n"))
    large = groups.where(~fits).orderBy(F.desc("copies"), "link").select("link", "held").collect()
    spread_out = F.lit(None).cast("int")
    for link, places in fill(large, room).items():
        spread_out = F.when(F.col("link") == link, F.array(*map(F.lit, places))[F.col("origin")]).otherwise(spread_out)
    order = F.when(F.col("shard").isNotNull(), 0).when(spread_out.isNotNull(), 1).otherwise(2)
    rows = written(
        rows.join(whole.where("n > 0").drop("n"), ["link", "origin"], "left").select(
            "doc_id", "size", "text_crc32", "link", F.coalesce("shard", spread_out, "origin").alias("shard"), order.alias("order")
        ),
        "shard-rows",
    )
    spread = 4 * partitions(docs.sparkSession)
    bucket = (F.col("order").cast("long") * 16 + F.pmod("link", F.lit(16))) * spread + F.pmod(F.xxhash64("doc_id"), F.lit(spread))
    ranked = with_rank(rows, ["shard"], bucket, [F.col("link"), F.col("doc_id")], "rank")
    return _even_out(ranked, quotas, {r[0]: r[1] for r in rows.groupBy("shard").count().collect()})


def _even_out(ranked: DataFrame, quotas: list[int], sizes: dict[int, int]) -> DataFrame:
    """Give the rows beyond each shard's quota the free slots of the other shards, in order."""
    spare, free, first_spare, gaps = 0, 0, [], []
    for shard, quota in enumerate(quotas):
        size = sizes.get(shard, 0)
        first_spare.append(spare)
        spare += max(0, size - quota)
        if size < quota:
            gaps.append((free, shard, size))
            free += quota - size
    at = F.col("shard")
    beyond = F.col("rank") - F.array(*map(F.lit, quotas))[at]
    number = beyond + F.array(*map(F.lit, first_spare))[at]
    shard, slot = at, F.col("rank")
    for start, other, size in gaps:
        here = (beyond >= 0) & (number >= start)
        shard, slot = F.when(here, F.lit(other)).otherwise(shard), F.when(here, number - start + size).otherwise(slot)
    return ranked.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))
