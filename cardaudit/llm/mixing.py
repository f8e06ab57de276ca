"""Mix the sources of a corpus to target weights.

Each source's share of all tokens is raised to an exponent between 0 and 1 and
the results are normalised.  An exponent of 1 leaves the corpus as it is, and a
smaller one favours small sources.  The exponent is found by bisection, as the
smallest that repeats no source more often than allowed, or the one at which
the weights have a wanted entropy.

The weights are then met exactly up to one document per source.  Documents are
dealt into blocks by a hash of their ids.  A source is read in passes, each in
another random order of its blocks; whole passes take every document, and the
last pass takes blocks until the source's budget is spent, and of the block in
which that happens only the documents that still fit.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

#: Documents of a source that share a block, about.
BLOCK_ROWS = 1_000


def word_count(text: Column) -> Column:
    """Words of a text, the measure of its tokens; 0 for a null or empty text."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def tempered(tokens: list[int], exponent: float) -> list[float]:
    """Weights that add up to 1, from token counts raised to ``exponent``; 0 for sources without tokens."""
    total = max(sum(tokens), 1)
    raised = [(n / total) ** exponent if n else 0.0 for n in tokens]
    return [r / (sum(raised) or 1) for r in raised]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w)


def bisect(fits: Callable[[float], bool]) -> float:
    """The smallest exponent from 0 to 1 that ``fits``, where all larger ones do as well."""
    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def passes(tokens: list[int], weights: list[float], budget: int | None) -> list[float]:
    """How often each source is read.  Without a budget, the least at which every source is read once or more."""
    if budget is None:
        budget = max((n / w for n, w in zip(tokens, weights) if w), default=0)
    return [w * budget / n if n else 1.0 for n, w in zip(tokens, weights)]


def exponent_for(tokens: list[int], max_passes: float | None = None, target_entropy: float | None = None,
                 budget: int | None = None) -> float:
    """The smallest exponent that keeps to the repetition limit, or the one that gives the entropy.

    An entropy above that of equal weights gives equal weights, and one below
    that of the corpus leaves the corpus as it is.
    """
    if target_entropy is not None:
        return bisect(lambda x: entropy(tempered(tokens, x)) <= target_entropy)
    return bisect(lambda x: max(passes(tokens, tempered(tokens, x), budget), default=0) <= max_passes + 1e-9)


def mix(docs: DataFrame, max_passes: float | None = 2.0, target_entropy: float | None = None,
        budget: int | None = None, seed: int = 0) -> DataFrame:
    """Draw documents so that sources have their tempered weights.

    ``docs`` has ``doc_id``, ``source``, ``tokens`` (each document's size) and
    any other columns.  They come back with ``epoch``, one row per drawn
    document and pass, passes counting from 0.  Without a ``budget`` in tokens
    no document is left out; with one, a source may be read in part.  A null
    source is a source of its own, null sizes count as 0, and a source without
    tokens is read once.  Repeated rows are separate documents.  ``docs`` is
    read several times, so store it first if its columns are costly.
    """
    tokens = F.coalesce(F.col("tokens"), F.lit(0))
    keyed = docs.drop("epoch").withColumns({
        "_key": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")), "_size": tokens.cast("long")})
    # One row per source comes to the driver.
    found = keyed.groupBy("_key").agg(F.sum("_size"), F.count("*")).orderBy("_key").collect()
    sizes = [n for _, n, _ in found]
    weights = tempered(sizes, exponent_for(sizes, max_passes, target_entropy, budget))
    # It goes back to every task, so that documents are not shuffled by source, which would gather a large source in one.
    plan = F.broadcast(docs.sparkSession.createDataFrame(
        [(key, int(times + 1e-9), int((times + 1e-9) % 1 * n), max(1, round(rows / BLOCK_ROWS)))
         for (key, n, rows), times in zip(found, passes(sizes, weights, budget))],
        "_key string, _whole int, _rest long, _blocks long"))
    dealt = keyed.join(plan, "_key").withColumn("_block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("_blocks")))

    # The last pass: blocks in a random order, whole ones up to the rest of the budget, one in part.
    blocks = dealt.where("_rest > 0").groupBy("_key", "_block", "_rest").agg(F.sum("_size").alias("_tokens"))
    order = Window.partitionBy("_key").orderBy(F.xxhash64("_block", F.lit(seed + 1)), "_block")
    reached = staged(blocks.withColumn("_before", F.sum("_tokens").over(order) - F.col("_tokens"))
                     .where("_before < _rest").drop("_rest"), "mixed-blocks")
    fits = "_before + _tokens <= _rest"
    columns = [c for c in docs.columns if c != "epoch"]
    full = reached.join(plan, "_key").where(fits).select("_key", "_block", F.lit(1).alias("_full"))
    times = F.col("_whole") + F.coalesce("_full", F.lit(0))
    whole = dealt.join(full, ["_key", "_block"], "left").where(times > 0).select(
        *columns, F.explode(F.sequence(F.lit(0), times - 1)).alias("epoch"))
    inside = Window.partitionBy("_key", "_block").orderBy(F.xxhash64("doc_id", F.lit(seed + 2)), "doc_id")
    part = (dealt.join(reached, ["_key", "_block"]).where(f"not ({fits})")
            .withColumn("_upto", F.col("_before") + F.sum("_size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .where("_upto <= _rest").select(*columns, F.col("_whole").alias("epoch")))
    return whole.union(part)
