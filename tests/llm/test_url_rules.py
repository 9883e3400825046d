"""Mined URL rules, compared with counting every combination of tokens."""

from __future__ import annotations

import random
from itertools import chain, combinations

from starmart.llm.url_filter import MIN_CONFIDENCE, MIN_SUPPORT, judge_urls

RULES = {"bad.com/": "block", "good.org/": "allow"}
PAGES = "page_id bigint, url string"


def tokens_of(host, path):
    return {f"host:{t}" for t in host.split(".") if t} | {f"path:{t}" for t in path.split("/") if t}


def subsets(tokens):
    return chain.from_iterable(combinations(sorted(tokens), n) for n in range(1, len(tokens) + 1))


def test_verdicts_equal_those_of_all_combinations(spark):
    rng = random.Random(4)

    def path(words):
        return "/" + "/".join(rng.choice(words) for _ in range(3))

    listed = [(f"{rng.choice('abc')}.ads.bad.com", path(["shop", "buy", "new", "a"])) for _ in range(90)]
    listed += [(f"{rng.choice('bcd')}.news.good.org", path(["read", "new", "a", "b"])) for _ in range(90)]
    others = [(f"{rng.choice('abcdx')}.{rng.choice(['ads', 'news', 'site'])}.net", path(["shop", "read", "new", "a", "b"])) for _ in range(80)]
    pages = listed + listed[:1] * 50 + others + others[:1] * 50
    found = judge_urls(spark.createDataFrame([(i, f"http://{h}{p}") for i, (h, p) in enumerate(pages)], PAGES)
                       .unionByName(spark.createDataFrame([(-1, None), (-2, "no scheme")], PAGES)), RULES).collect()
    assert len(found) == len(pages) + 2

    held = {}
    for host, path_ in set(listed):
        for some in subsets(tokens_of(host, path_)):
            held.setdefault(some, [0, 0])[host.endswith("bad.com")] += 1
    total, rules = len(set(listed)), {}
    for some, counts in held.items():
        for verdict, n in zip(("allow", "block"), counts):
            if n >= MIN_SUPPORT * total and n / sum(counts) >= MIN_CONFIDENCE:
                rules[some] = max(rules.get(some, (0,)), (n / sum(counts), n / total, verdict))
    for row in (r for r in found if r.rule is None):
        fitting = [rules[s] for s in subsets(tokens_of(row.host, row.path)) if s in rules]
        assert row.verdict == (max(fitting)[2] if fitting else "allow"), row
        assert bool(row.rule_tokens) == bool(fitting)
    assert {r.verdict for r in found if r.rule is None} == {"allow", "block"}


def test_a_long_url_on_many_pages_is_mined_quickly(spark):
    """Forty tokens that always stand together would have a trillion combinations."""
    long = "http://x.bad.com/" + "/".join(f"part{i}" for i in range(40))
    urls = [long] * 50 + [f"{long}/{i}" for i in range(30)] + [f"http://b{i}.good.org/" for i in range(20)] + ["http://other.net/part7"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), PAGES), RULES).where("rule is null").collect()
    assert [(r.host, r.verdict, r.rule_tokens) for r in found] == [("other.net", "block", ["path:part7"])]
