import pytest
from pyspark.sql import functions as F

from cardaudit.llm.url_rules import BLOCKED, Rule, judge, mined_rules, parsed

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]


@pytest.mark.parametrize("url, host, path", [
    ("HTTPS://WWW.Example.COM/En/a?b=/c", "www.example.com", "/En/a"),
    ("http://x.org", "x.org", ""), ("http://x.org?q=1/2", "x.org", ""), ("http://x.org#a/b", "x.org", ""),
    ("http://é.org:80/a#b", "é.org:80", "/a"), ("x://a://b/c", "a:", "//b/c"),
    ("no scheme.com/en/", "", ""), ("", "", ""), (None, "", ""), ("http:///only/path", "", "/only/path"),
])
def test_parts_of_addresses(spark, url, host, path):
    row = spark.createDataFrame([(url,)], "url string").select(*parsed(F.col("url"))).first()
    assert tuple(row) == (host, path)


def test_longest_listed_rule_decides(spark):
    urls = {1: "http://a.com/x", 2: "http://m.example.com/en/1", 3: "http://www.example.com/en/1", 4: "http://b.www.example.com/en/",
            5: "http://notexample.com/en/", 6: "http://a.com", 7: "http://a.org/en/", 8: None}
    frame = spark.createDataFrame([(i, u, "x") for i, u in urls.items()] + [(2, urls[2], "x"), (None, urls[1], "x")],
                                  "page_id long, url string, rule string")
    rows = judge(frame, RULES).collect()
    got = {r.page_id: (r.rule, r.verdict) for r in rows}
    assert len(rows) == 10
    assert got[1] == got[5] == got[None] == ("com/", "allow")
    assert got[2] == ("example.com/en/", "block")
    assert got[3] == got[4] == ("www.example.com/en/", "allow")
    assert got[6] == got[7] == got[8] == (None, "allow")
    assert judge(frame.limit(0), RULES).collect() == []


def test_combinations_reach_addresses_that_the_list_does_not(spark):
    """Made-up addresses: `bets` on `slots` sites is listed for 18 hosts, the two words apart are harmless."""
    urls = [f"http://slots{'' if k % 2 else '-'}x{k}.net/bets/{k}".replace("slotsx", "slots-x") for k in range(18)]
    urls += ["http://slots-y.org/bets/1"] + [f"http://slots-{k}.org/news/{k}" for k in range(30)] + [f"http://paper{k}.org/bets/{k}" for k in range(30)]
    rules = [Rule("block", "net", "/bets/")]
    rows = judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert all(r.verdict == "block" for r in rows[:19]) and rows[18].rule is None
    assert all(r.verdict == "allow" for r in rows[19:])


def test_mined_rules_equal_counting(spark):
    baskets = [({"a", "b"}, True)] * 20 + [({"a", "c"}, False)] * 20 + [({"b", "c"}, k > 0) for k in range(20)] + [({"d"}, True)] * 5
    frame = spark.createDataFrame([(sorted(t), b) for t, b in baskets], "tokens array<string>, blocked boolean")
    got = {frozenset(c): rare for rare, c in mined_rules(frame, len(baskets))}
    assert got == {frozenset("b"): "b"}
    assert BLOCKED not in got


def test_combinations_equal_counting_all_of_them(spark):
    """All subsets of made-up token sets are counted in plain Python."""
    from itertools import combinations
    from random import Random

    draw = Random(3)
    baskets = []
    for _ in range(400):
        tokens = frozenset(t for t in "abcdefg" if draw.random() < 0.4)
        baskets.append((tokens | ({"g2"} if "g" in tokens else set()), {"a", "b"} <= tokens or {"c", "d", "e"} <= tokens))
    sure = []
    for size in range(1, 5):
        for c in map(frozenset, combinations("abcdefg", size)):
            hits = [blocked for tokens, blocked in baskets if c <= tokens]
            if sum(hits) >= 10 and sum(hits) >= 0.9 * len(hits) and not any(s <= c for s in sure):
                sure.append(c)
    frame = spark.createDataFrame([(sorted(t), b) for t, b in baskets], "tokens array<string>, blocked boolean")
    assert {frozenset(c) for _, c in mined_rules(frame, len(baskets))} == set(sure) and frozenset("ab") in sure


@pytest.mark.parametrize("hosts", [("net",), ("net", "org")])
def test_repeated_addresses_with_many_folders_finish(spark, hosts):
    path = "/".join(f"folder{k}" for k in range(40))
    urls = [f"http://site.{h}/bets/{path}/" for h in hosts for _ in range(12)]
    rows = judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [Rule("block", "net", "/bets/")]).collect()
    assert {r.verdict for r in rows if r.host.endswith("net")} == {"block"} and len(rows) == len(urls)
