"""Alerts for cards whose amounts within a day pass the limit though each stays below it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.quality import HIGH_VALUE_THRESHOLD

#: Microseconds that an amount counts for.
DAY = 24 * 3600 * 1_000_000
ALERT_SCHEMA = "auth_id long, cc_num long, auth_time timestamp_ntz, cents long, transactions long"


def spending_alerts(stream: DataFrame, limit: int = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """One row whenever a card's amounts of the last 24 hours rise above ``limit``; append mode.

    ``stream`` has ``auth_id``, ``auth_time``, ``cc_num`` and ``amt`` and
    arrives in order of time.  Only amounts above 0 and up to ``limit`` count.
    A card alerts again after its sum has been at or below the limit.  The
    state of a card is its last day's times and amounts, so it stays small
    however long the stream runs.
    """
    most = limit * 100

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches).sort_values(["auth_time", "auth_id"])
        old_times, old_cents, before = (*state.get,) if state.exists else (b"", b"", 0)
        times = np.r_[np.frombuffer(old_times, np.int64), rows.auth_time.to_numpy("datetime64[us]").astype(np.int64)]
        cents = np.r_[np.frombuffer(old_cents, np.int64), rows.cents.to_numpy(np.int64)]
        upto = np.r_[0, np.cumsum(cents)]
        first = np.searchsorted(times, times - DAY)
        spent, count = (upto[1:] - upto[first])[-len(rows):], (np.arange(1, len(times) + 1) - first)[-len(rows):]
        alert = (spent > most) & (np.r_[before, spent[:-1]] <= most)
        kept = times >= times[-1] - DAY
        state.update((times[kept].tobytes(), cents[kept].tobytes(), int(spent[-1])))
        if alert.any():
            yield pd.DataFrame({"auth_id": rows.auth_id[alert], "cc_num": key[0], "auth_time": rows.auth_time[alert],
                                "cents": spent[alert], "transactions": count[alert]})

    counting = stream.where(f"cc_num is not null and auth_time is not null and amt > 0 and amt <= {limit}")
    found = counting.select("auth_id", "auth_time", "cc_num", (F.col("amt") * 100).cast("long").alias("cents")).groupBy("cc_num").applyInPandasWithState(
        follow, ALERT_SCHEMA, "times binary, cents binary, spent long", "append", GroupStateTimeout.NoTimeout)
    return found.select("auth_id", "cc_num", "auth_time", (F.col("cents") / F.lit(100).cast("decimal(3,0)")).cast("decimal(20,2)").alias("spent"), "transactions")
