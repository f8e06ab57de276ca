"""Display formats for report tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_count(c: Column) -> Column:
    """Thousands separators: 1234 -> '1,234'."""
    return F.format_number(c, 0)


def format_currency(c: Column) -> Column:
    """'$1,234.50'; rounds half away from zero before formatting."""
    return F.concat(F.lit("$"), F.format_number(F.round(c.cast("decimal(38,2)"), 2), 2))


def format_hour(c: Column) -> Column:
    """Hour as 'H:00', not padded; null stays null."""
    return F.when(c.isNotNull(), F.format_string("%d:00", c))


def format_percent(c: Column) -> Column:
    """Two decimals and a percent sign, e.g. '24.11%'; null stays null."""
    rounded = F.round(c.cast("decimal(38,10)"), 2)
    return F.when(c.isNotNull(), F.concat(rounded.cast("decimal(38,2)").cast("string"), F.lit("%")))
