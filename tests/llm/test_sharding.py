import zlib

from cardaudit.llm.sharding import shard_by_bytes


def check(rows, texts, shards):
    assert sorted((r.doc_id is None, r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
        (i is None, i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    size = [0] * shards
    slots = [[] for _ in range(shards)]
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    return size


def test_shards_are_balanced_and_keep_copies_together(spark):
    texts = [(i, f"text {i // 2} " + "é" * (i // 2 % 50)) for i in range(4000)]
    rows = shard_by_bytes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    size = check(rows, texts, 8)
    assert max(size) - min(size) < 600
    shard_of = {}
    for r in rows:
        shard_of.setdefault(r.doc_id // 2, set()).add(r.shard)
    assert all(len(s) == 1 for s in shard_of.values())


def test_two_copies_share_a_shard_in_small_tables(spark):
    texts = [(i, f"text {i // 2} " + "x" * (i // 2 * 7)) for i in range(24)]
    rows = shard_by_bytes(spark.createDataFrame(texts, "doc_id long, text string"), 8).collect()
    check(rows, texts, 8)
    assert len({(r.doc_id // 2, r.shard) for r in rows}) == 12


def test_a_text_with_very_many_copies_is_divided(spark):
    texts = [(i, "the same text" if i % 2 else f"another text {i}") for i in range(2000)]
    size = check(shard_by_bytes(spark.createDataFrame(texts, "doc_id long, text string"), 4).collect(), texts, 4)
    assert max(size) - min(size) < 100


def test_odd_rows(spark):
    texts = [(1, None), (1, None), (2, ""), (3, "long " * 50_000), (None, "no id")]
    frame = spark.createDataFrame([(*t, 7, "x") for t in texts], "doc_id long, text string, shard int, size string")
    got = shard_by_bytes(frame, 3).fillna(-1, ["doc_id"]).collect()
    check(got, [(-1 if i is None else i, t) for i, t in texts], 3)
    assert shard_by_bytes(frame.limit(0)).collect() == []
    assert {r.shard for r in shard_by_bytes(frame, 1).collect()} == {0}
