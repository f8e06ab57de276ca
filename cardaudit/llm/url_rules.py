"""Judge web addresses by a list of rules and by token combinations mined from it.

A short curated list allows or blocks hosts and paths.  For the addresses that
it does not reach, FP-growth looks at how the list has judged all others: a
combination of host and path tokens that is nearly always blocked becomes a
rule of its own.  Addresses that no listed rule fits count as not blocked, so
a combination must be blocked wherever it occurs, not only where the list
looks.  The mined rules are filed under their rarest token, and an address is
compared only with the rules filed under its own tokens.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of a combination's addresses that must be blocked.
CONFIDENCE = 0.9
#: A combination needs this share of all addresses, and this many.  An address
#: has few tokens, so the share also bounds the number of mined rules.
SUPPORT, LEAST_ADDRESSES = 0.001, 10
BLOCKED = "=blocked"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


def parsed(url: Column) -> tuple[Column, Column]:
    """Host without A-Z capitals, and path; both empty for a null address or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    part = lambda group: F.coalesce(F.regexp_extract(rest, "^([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def tokens() -> Column:
    """Distinct words of the host and of the path's folders, marked by where they stand."""
    words = lambda text, mark: F.transform(F.filter(F.split(text, "[^\\p{L}\\p{N}]+"), lambda w: w != ""), lambda w: F.concat(F.lit(mark), w))
    folders = F.regexp_extract("path", "^(.*/)", 1)
    return F.array_distinct(F.concat(words(F.col("host"), "host "), words(folders, "path ")))


def single_rules(addresses: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Tokens that are rules by themselves, and those that can still be part of a combination.

    Longer combinations with a token that is a rule say nothing new, and tokens
    of fewer than ``least`` blocked addresses have too few in any combination.
    Of tokens that always occur together only the first is kept: without this,
    one address with many folders, repeated, has a combination for each subset
    of them.
    """
    seen = addresses.select(F.explode("tokens").alias("token"), "blocked", F.xxhash64("tokens").cast("decimal(38,0)").alias("address"))
    counts = seen.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.count_if("blocked").alias("blocked"), F.sum("address").alias("where"))
    able = counts.where(F.col("blocked") >= least)
    sure = F.col("blocked") >= CONFIDENCE * F.col("n")
    return able.where(sure).select("token"), able.where(~sure).groupBy("n", "blocked", "where").agg(F.min("token").alias("token")).select("token")


def mined_rules(addresses: DataFrame, rows: int) -> list[tuple[str, list[str]]]:
    """Token combinations that are nearly always blocked, each with its rarest token.

    ``addresses`` has ``tokens`` and ``blocked``.  A combination is left out
    if a part of it is a rule already.
    """
    least = max(LEAST_ADDRESSES, math.ceil(SUPPORT * rows))
    single, open_tokens = single_rules(addresses, least)
    # Each token has a thousandth of all addresses, which hold few tokens each, so there are few.
    alone = [(r.token, [r.token]) for r in single.collect()]
    left = [r.token for r in open_tokens.collect()]
    marked = F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array().cast("array<string>"))
    baskets = addresses.select(F.concat(F.filter("tokens", lambda t: t.isin(left)), marked).alias("items")).where(F.size("items") > 0)
    size = baskets.count() if left else 0
    if size < least:
        return alone
    model = FPGrowth(minSupport=(least - 0.5) / size, minConfidence=CONFIDENCE).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0] == BLOCKED).select("antecedent").collect()
    seen = {r["items"][0]: r.freq for r in model.freqItemsets.where(F.size("items") == 1).collect()}
    kept: list[frozenset[str]] = []
    for combination in sorted((frozenset(r.antecedent) for r in found), key=lambda c: (len(c), sorted(c))):
        if not any(k <= combination for k in kept):
            kept.append(combination)
    return alone + [(min(c, key=lambda t: (seen[t], t)), sorted(c)) for c in kept]


def judge(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row.

    Of the listed rules that fit, the longest decides, and ``rule`` names it.
    Without one, ``rule`` is null and the verdict is block if a mined
    combination fits, else allow.  Null and malformed addresses are allowed;
    repeated rows get equal verdicts.  Addresses of any length are read as a
    whole, and an empty table gives no rows.
    """
    host, path = parsed(F.col(url_col))
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    longest = sorted(rules, key=lambda r: -len(r.host + r.path))
    listed = F.coalesce(*(F.when(r.fits(), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest))
    split = split.withColumn("listed", listed)
    learned = split.select(tokens().alias("tokens"), F.coalesce(F.col("listed.verdict") == "block", F.lit(False)).alias("blocked"))
    index = pages.sparkSession.createDataFrame(mined_rules(learned, pages.count()), "token string, needed array<string>")

    open_ones = split.where("listed is null").select("host", "path").distinct().withColumn("tokens", tokens())
    blocked = (open_ones.withColumn("token", F.explode("tokens")).join(F.broadcast(index), "token")
               .where(F.size(F.array_except("needed", "tokens")) == 0)
               .select("host", "path", F.lit("block").alias("mined")).distinct())
    return split.join(blocked, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", F.when(F.col("listed").isNull(), F.col("mined")), F.lit("allow")).alias("verdict"))
