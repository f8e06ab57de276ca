"""Missing-value tests, trimming and parsing of raw text fields.

A raw field is *missing* when it is null, blank after trimming any Unicode
whitespace, or one of the null tokens a CSV reader turns into a missing
value.  Numbers are parsed from the trimmed text; only plain numerals count
(sign, decimal point and exponent allowed), so ``$18.20`` or ``12,50`` stay
unparsed instead of being guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV reader treats as a missing value (compared exactly).
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

# Whitespace trimmed from raw text: Unicode White_Space plus the four
# information separators (U+001C..U+001F), the characters str.isspace() accepts.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
NUMERAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_RE = r"^[+-]?[0-9]+$"
DIGITS_RE = r"^[0-9]+$"
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Wide exact type used to compare amounts before they are rounded to cents.
EXACT_AMOUNT = "decimal(38,18)"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c) -> Column:
    """True when the text is one of the null tokens; null for null input."""
    return _c(c).isin(*NULL_TOKENS)


def is_missing(c) -> Column:
    """Null, blank (any whitespace) or a null token; never null itself."""
    c = _c(c)
    blank = ~_starts_printable(c) & (F.btrim(c, F.lit(WHITESPACE)) == "")
    return c.isNull() | blank | is_null_token(c)


def present(c) -> Column:
    """The text itself, or null when it is missing."""
    c = _c(c)
    return F.when(~is_missing(c), c)


def _starts_printable(c: Column) -> Column:
    """The first character is visible ASCII (``!`` to ``~``), so no whitespace."""
    return (c >= "!") & (c < "\x7f")


def trimmed(c) -> Column:
    """Text with leading and trailing whitespace removed (no regular expression).

    Looking up both ends among all whitespace characters is slow, so text that
    starts and ends with visible ASCII, as nearly all does, is taken as it is.
    """
    c = _c(c)
    clean = _starts_printable(c) & _starts_printable(F.substring(c, -1, 1))
    return F.when(clean, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def is_numeral(c) -> Column:
    """True when the trimmed text is a plain numeral; false for null."""
    return F.coalesce(trimmed(c).rlike(NUMERAL_RE), F.lit(False))


def parse_numeral(c, dtype: str = EXACT_AMOUNT) -> Column:
    """Numeral text as an exact decimal (half away from zero when narrowed).

    Null when the text is not a numeral or does not fit ``dtype``.
    """
    t = trimmed(c)
    return F.when(t.rlike(NUMERAL_RE), t.try_cast(dtype))


def parse_numeral_double(c) -> Column:
    """Numeral text as a double; used where only the order of magnitude matters."""
    t = trimmed(c)
    return F.when(t.rlike(NUMERAL_RE), t.try_cast("double"))


def numeral_compare(c, op: str, threshold) -> Column:
    """Null-safe ``parsed(c) <op> threshold`` on exact decimals.

    Values too large for the exact type fall back to a double comparison,
    so ``-1e30`` still counts as negative.  Unparsed text gives false.
    """
    exact = parse_numeral(c)
    approx = parse_numeral_double(c)
    thr = F.lit(threshold)
    ops = {
        "<=": (exact <= thr, approx <= thr),
        ">": (exact > thr, approx > thr),
    }
    exact_cmp, approx_cmp = ops[op]
    return F.coalesce(F.when(exact.isNotNull(), exact_cmp), approx_cmp, F.lit(False))


def parse_integer(c, dtype: str = "bigint") -> Column:
    """Signed digits within the range of ``dtype``, else null."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_RE), t.try_cast(dtype))


def parse_digits(c, dtype: str = "bigint") -> Column:
    """Unsigned digits within the range of ``dtype``, else null."""
    t = trimmed(c)
    return F.when(t.rlike(DIGITS_RE), t.try_cast(dtype))


def parse_timestamp(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` local time ('T' and a fraction allowed), no zone.

    Impossible dates and any other layout give null.
    """
    t = trimmed(c)
    return F.when(t.rlike(TIMESTAMP_RE), t.try_cast("timestamp_ntz"))
