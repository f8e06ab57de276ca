"""Fraud rings: defrauded cards linked by fraud at the same merchant and state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import TIME
from ..functions.measures import MONEY
from ..sources.paths import remove_staged

#: Hours between two fraud rows at a merchant that still link their cards.
LINK_HOURS = 720


def smallest_reachable(links: DataFrame, work_dir: str) -> DataFrame:
    """``node`` and ``root``, the smallest number that it reaches over ``links`` (columns ``a`` and ``b``).

    Each round hangs every node's larger neighbours below its smallest one, and
    then the node itself and its smaller neighbours too, until each group is a
    star around its smallest number.  Both steps take a minimum per node, which
    combines before the shuffle, so nodes with very many links are no burden.
    Rounds are stored under ``work_dir``, where only the last one stays.
    """
    spark, number = links.sparkSession, 0

    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        path = f"{work_dir}/round-{number}"
        edges.where("a <> b").distinct().write.parquet(path)
        found = spark.read.parquet(path)
        state = found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if number:
            remove_staged(spark, f"{work_dir}/round-{number - 1}")
        return found, tuple(state)

    # The larger number of a link comes first.
    edges, state = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        number += 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        edges, after = stored(small)
        if after == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = after


def fraud_rings(rows: DataFrame, work_dir: str) -> DataFrame:
    """Per defrauded card its ring, the smallest card number in it, and the ring's cards, fraud rows and loss.

    Cards are linked by fraud at the same merchant and state at most 30 days
    apart, directly or through other cards.  Rows in the same fixed 30 days are
    linked anyway, so they are combined first, and the window over a merchant
    holds such spans, not its rows.
    """
    fraud = rows.where(f"is_fraud = 1 and cc_num is not null and merchant is not null and state is not null and {TIME} is not null")
    place = ["merchant", "state", "span"]
    dated = fraud.select("cc_num", "merchant", "state", F.col(TIME).alias("time"), F.window(TIME, f"{LINK_HOURS} hours")["start"].alias("span"))
    spans = dated.groupBy(*place).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    in_order = Window.partitionBy("merchant", "state").orderBy("first")
    opens = F.col("first") - F.lag("last").over(in_order) > F.make_dt_interval(hours=F.lit(LINK_HOURS))
    chains = spans.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int")).withColumn("chain", F.sum("opens").over(in_order))
    members = dated.select("cc_num", *place).distinct().join(chains.select(*place, "chain"), place).select("cc_num", "merchant", "state", "chain").distinct()
    heads = members.groupBy("merchant", "state", "chain").agg(F.min("cc_num").alias("head"))
    links = members.join(heads, ["merchant", "state", "chain"]).select(F.col("cc_num").alias("a"), F.col("head").alias("b"))
    roots = smallest_reachable(links, work_dir)

    cards = fraud.groupBy("cc_num").agg(F.count(F.lit(1)).alias("cases"), F.sum("amt").alias("loss"))
    ringed = cards.join(roots, cards.cc_num == roots.node, "left").select("cc_num", F.coalesce("root", "cc_num").alias("ring_id"), "cases", "loss")
    rings = ringed.groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("ring_cards"), F.sum("cases").alias("ring_fraud_cases"),
        F.coalesce(F.sum("loss"), F.lit(0)).cast(MONEY).alias("ring_stolen_amount"))
    return ringed.select("cc_num", "ring_id").join(rings, "ring_id").select("cc_num", *rings.columns)
