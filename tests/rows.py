"""Small raw batches built in the tests.

All names, merchants, card numbers and keys here are made up for the tests.
"""

from __future__ import annotations

from cardaudit.schema import RAW_FIELDS, RAW_SCHEMA

BASE = {
    "trans_date_trans_time": "2024-01-01 22:15:00",
    "cc_num": "4000000000000000001",
    "merchant": 'Shop "A", Ltd',
    "category": "shopping_net",
    "amt": "10.00",
    "first": "first_0",
    "last": "last_0",
    "gender": "F",
    "street": "1 Main St",
    "city": "city_0",
    "state": "NY",
    "zip": "10000",
    "lat": "40.000000",
    "long": "-74.000000",
    "city_pop": "900",
    "job": "Analyst",
    "dob": "1980-06-15",
    "trans_num": "t0",
    "unix_time": "1704147300",
    "merch_lat": "40.100000",
    "merch_long": "-74.100000",
    "is_fraud": "0",
}


def raw_batch(spark, changes: list[dict], src_file: str = "tx_2025_01_n00.csv"):
    """One raw row per entry of ``changes``, each a change to the base row."""
    rows = []
    for i, change in enumerate(changes):
        row = dict(BASE)
        row.update({k: v for k, v in change.items() if k not in ("src_file", "row_idx")})
        rows.append((change.get("src_file", src_file), change.get("row_idx", i), *[row[f] for f in RAW_FIELDS]))
    return spark.createDataFrame(rows, RAW_SCHEMA)


# Edge rows: keys, amounts, cards and categories that exercise every rule.
EDGE_ROWS = [
    {"trans_num": "t0", "amt": "10.00"},
    {"trans_num": "t0", "amt": "10.00"},
    {"trans_num": "t0", "amt": "11.00"},
    {"trans_num": "t3", "amt": "0.00"},
    {"trans_num": "t4", "amt": "-5.00", "cc_num": None, "category": None},
    {"trans_num": "t5", "amt": None},
    {"trans_num": "t6", "amt": "20.00", "cc_num": None},
    {"trans_num": "t7", "amt": "20.00", "category": "\t "},
    {"trans_num": "t8", "amt": "1000.00"},
    {"trans_num": "t9", "amt": "1000.01"},
]
