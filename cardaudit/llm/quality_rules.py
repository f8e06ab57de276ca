"""Quality rules applied as a short-circuit cascade.

``measures`` counts what the basic rules and several others need.  The other
rules look at the text in ways that cost more or less time and reject more or
fewer documents.  Both are estimated on a sample, and the rules are then put
in order of rejections per second: each document meets the next rule only if
all before it passed, so most bad documents never reach the slow rules.  The
order changes the time only; a document is kept if no rule rejects it.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import staged

SPACE = "[\\x20\\x09-\\x0D]+"
#: Words in a window; a window found twice in a text marks its words as repeated.
WINDOW = 5
SAMPLE_ROWS = 2_000


def _windows(words: str) -> Column:
    """A hash of the five words from each word on; the last four hash fewer words, which no full window equals."""
    return F.when(F.size(words) > WINDOW, F.transform(
        words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW)))))


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and six counts of every text.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_lines``, lines with a word; ``n_dup_lines``, those of them that equal
    an earlier line; and ``n_repeat_words``, words inside a five-word window that the text has
    twice or more.  A null text is an empty one; repeated rows stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id", "text", F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"))
    hashed = split.withColumn("windows", _windows("words"))
    # Only texts that repeat a window pay for sorting.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn("windows", F.when(repeats, F.array_sort(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    same = lambda x, i: (x["hash"] == F.get("windows", i - 1)["hash"]) | (x["hash"] == F.get("windows", i + 1)["hash"])
    starts = ordered.withColumn("windows", F.array_sort(F.transform(
        F.filter("windows", lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"])))
    covered = F.aggregate(
        "windows", F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda a, at: F.struct((at + WINDOW).alias("end"), (a["words"] + at + WINDOW - F.greatest(a["end"], at)).alias("words")))
    return starts.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered["words"], F.lit(0)).cast("long").alias("n_repeat_words"), F.size("lines").cast("long").alias("n_lines"))


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of them repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rules() -> dict[str, Column]:
    """Further rules by name; each is true for a document to reject.

    Every pattern passes over a text once, however long its words, lines and
    blanks are.
    """
    count = lambda pattern: F.regexp_count("text", F.lit(pattern))
    lines = F.col("n_lines")
    return {
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "short words": F.col("word_chars") < 2 * F.col("n_words"),
        "repeated lines": (F.col("n_dup_lines") > 3) & (10 * F.col("n_dup_lines") > 3 * lines),
        "stutter": 10 * count("(?<!\\S)(\\S++)(?=\\s++\\1(?!\\S))") > 3 * F.col("n_words"),
        "capitals": 2 * count("\\p{Lu}") > F.col("word_chars"),
        "few letters": 2 * count("[^\\p{L}\\p{M}\\s]") > F.col("word_chars"),
        "cut lines": 10 * count("(?m)(\\.\\.\\.|…)[\\x20\\t\\r]*+$") > 3 * lines,
        "template text": F.col("text").rlike("(?i)lorem ipsum"),
    }


def ordered_rules(docs: DataFrame, found: dict[str, Column]) -> list[str]:
    """Rule names by rejected documents per second on a sample, the best first."""
    sample = staged(measures(docs.sample(min(1.0, SAMPLE_ROWS / max(docs.count(), 1)), seed=7)), "rule-sample")

    def run(rule: Column) -> tuple[int, float]:
        start = time.perf_counter()
        return sample.agg(F.count_if(rule)).first()[0], time.perf_counter() - start

    run(F.col("text").isNull())
    idle = min(run(F.length("text") < 0)[1] for _ in range(2))
    worth = {}
    for name, rule in found.items():
        rejected, seconds = min((run(rule) for _ in range(2)), key=lambda r: r[1])
        worth[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(worth, key=worth.get, reverse=True)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts of ``measures`` for every row, ``base_failed``, and ``kept``: no rule rejects the text.

    A null text is an empty one, which fails for its few words.  Texts of any
    length are read as a whole, and an empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    measured, found = measures(docs), rules()
    verdict = F.when(base_failed(), False)
    for name in ordered_rules(docs, found):
        verdict = verdict.when(found[name], False)
    return measured.withColumns({"base_failed": base_failed(), "kept": verdict.otherwise(True)}).drop("text")
