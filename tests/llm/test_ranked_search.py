"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from billing_ledger.llm import ranked_search
from billing_ledger.llm.ranked_search import best_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def plain(docs: list, items: list, k: int) -> list:
    counts = [(d, Counter(WORD.findall((t or "").translate(LOWER)))) for d, t in docs]
    texts = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(WORD.findall((text or "").translate(LOWER)))
    out = []
    for item, words in asked.items():
        scores = []
        for d, c in counts:
            m = 10 + 90 * c.total() * texts // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in words if c[w])
            if score > 0:
                scores.append((-score, d))
        out += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def made_up_tables(count: int) -> tuple[list, list]:
    """Random texts with very common and rare words, copies that tie, nulls and odd characters."""
    pick = random.Random(8)
    words = [f"word{int(pick.paretovariate(0.6))}" for _ in range(3000)] + ["The", "the", "naïve", "日本", "a-b", "x_y", "42"]
    docs: list = [(1, None), (2, ""), (3, "., ;"), (4, "the " * 5000)]
    for k in range(5, count):
        text = " ".join(pick.choice(words) for _ in range(pick.choice([1, 5, 60, 300])))
        docs.append((k, text if pick.random() < 0.8 else docs[pick.randrange(3, k - 1)][1]))
    items = [("none", None), ("strange", "zzzz"), ("all", "THE the word1"), ("twice", "word2 word3"), ("twice", "word3 word5")]
    items += [(f"q{k}", " ".join(pick.choice(words) for _ in range(pick.choice([1, 3, 40])))) for k in range(40)]
    return docs, items


def test_best_documents_equal_a_full_scoring(spark, monkeypatch):
    docs, items = made_up_tables(1500)
    left = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int").repartition(3)
    right = spark.createDataFrame(items, "item_id string, text string")
    for k, at_once in ((10, 200_000), (3, 60)):
        monkeypatch.setattr(ranked_search, "QUERY_WORDS_AT_ONCE", at_once)
        found = sorted((tuple(r) for r in best_documents(left, right, k).collect()), key=str)
        assert found == plain(docs, items, k)


def test_nothing_to_search_or_to_find(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert best_documents(docs.limit(0), items).collect() == []
    assert best_documents(docs, items.limit(0)).collect() == []
    assert [(r.item_id, r["rank"], r.doc_id) for r in best_documents(docs, items).collect()] == [("q", 1, 1)]
