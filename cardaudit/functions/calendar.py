"""Time parts of zone-less transaction times and card-holder age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME = "trans_date_trans_time"


def hour_of_day(ts: str = TIME) -> Column:
    """Hour 0-23 of a TIMESTAMP_NTZ; no zone shift, so a DST-gap 02:30 is hour 2."""
    return F.hour(F.col(ts))


def calendar_date(ts: str = TIME) -> Column:
    return F.to_date(F.col(ts))


def month_start(ts: str = TIME) -> Column:
    """First day of the month of a timestamp, as a DATE."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def age_years(dob: str = "dob", ts: str = TIME) -> Column:
    """Completed years from birth to the transaction time.

    A birthday counts once its date is reached; 29 February birthdays are
    reached on 1 March in other years.
    """
    day = lambda c: F.month(c) * 100 + F.dayofmonth(c)
    return F.year(ts) - F.year(dob) - (day(ts) < day(dob)).cast("int")


def age_band(dob: str = "dob", ts: str = TIME) -> Column:
    """'Under 30', '30 - 50' (both ends included) or 'Over 50' (also for nulls)."""
    age = age_years(dob, ts)
    return (
        F.when(age < 30, "Under 30")
        .when(age.between(30, 50), "30 - 50")
        .otherwise("Over 50")
    )


def truncate_to_second(ts: Column) -> Column:
    """Drop the fraction of a second of a TIMESTAMP_NTZ, staying zone-less."""
    return F.substring(ts.cast("string"), 1, 19).cast("timestamp_ntz")


def city_size_band(pop: str = "city_pop", edges=(10_000, 100_000, 1_000_000)) -> Column:
    """Population band of the card holder's city."""
    small, medium, large = edges
    p = F.col(pop)
    return (
        F.when(p.isNull(), "unknown")
        .when(p < small, "under_10k")
        .when(p < medium, "10k_100k")
        .when(p < large, "100k_1m")
        .otherwise("1m_plus")
    )
