import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cardaudit.llm import simhash
from cardaudit.llm.components import components
from cardaudit.llm.simhash import close_pairs, near_duplicates


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """Smallest row that links lead to, by comparing all pairs."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def near_prints(count, seed):
    rng = random.Random(seed)
    prints = [rng.getrandbits(64) for _ in range(count // 5)]
    while len(prints) < count:
        prints.append(rng.choice(prints) ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 6))}))
    return sorted(set(prints), key=lambda _: rng.random())


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 6])
def test_bit_sliced_comparison_finds_exactly_the_close_pairs(radius):
    prints = near_prints(260, 1)
    files = np.array([150, 60, 20, 2, 2, 1])
    prints = prints[: files.sum()]
    file = np.repeat(range(len(files)), files)
    expected = {(i, j) for j in range(len(prints)) for i in range(j)
                if file[i] == file[j] and (prints[i] ^ prints[j]).bit_count() <= radius}
    got = [(int(i), int(j)) for a, b in close_pairs(np.array(prints, np.uint64), files, radius) for i, j in zip(a, b)]
    assert len(got) == len(set(got)) and set(got) == expected


def test_large_files_are_filed_again_whole(monkeypatch):
    monkeypatch.setattr(simhash, "FILE_ROWS", 10)
    mask = np.repeat([1, 2, 4], [35, 8, 30])
    prints = np.array([int(m) | k << 8 for k, m in enumerate(mask)])
    cuts = [0, 5, 25, 36, 60, 73]
    batches = [pa.RecordBatch.from_arrays([pa.array(mask[a:b]), pa.array(prints[a:b])], names=["mask", "fingerprint"])
               for a, b in zip(cuts, cuts[1:])]
    out = pa.Table.from_batches(simhash._compare(iter(batches), 1)).to_pylist()
    assert {r["a"] for r in out if r["mask"]} == {int(p) for p, m in zip(prints, mask) if m != 2}
    assert {r["a"] for r in out if not r["mask"]} <= {int(p) for p, m in zip(prints, mask) if m == 2}


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", "  \n", "One", "one ", "two words", "É x É"]
    for _ in range(40):
        text = [rng.choice(words) for _ in range(rng.randrange(3, 400))]
        texts.append(" ".join(text))
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = "changed"
            texts.append(" ".join(text).upper() if rng.random() < 0.2 else " ".join(text))
    texts.append("very long text " * 30_000)
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in near_duplicates(frame.repartition(5)).collect()}
    prints = [fingerprint(t) for t in texts]
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == groups(prints, 3)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "p q r s t"), (2, "A b c d")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(frame).collect()), key=str)
    assert got == [(2, 2), (5, 2), (5, 2), (None, 2), (None, None)]
    assert near_duplicates(frame.limit(0)).collect() == []


def test_components_of_long_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, k) for k in range(101, 180)] + [(7, 7), (300, 299)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len(got) == 60 + 80 + 2
    assert len({got[k] for k in range(1, 61)}) == 1 and len({got[k] for k in range(100, 180)}) == 1
    assert len(set(got.values())) == 3
