"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from billing_ledger.llm.phrases import collocations, count_phrases

LOWER = {k: k + 32 for k in range(65, 91)}


def plain(rows: list, threshold: int, top: int) -> list:
    counts: dict = {}
    for lang, text in rows:
        mine = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            mine.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        covered: dict = {}
        for p, c in f.items():
            if len(p) == 3 and c >= threshold:
                for q in (p[:2], p[1:]):
                    covered[q] = max(covered.get(q, 0), c)
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= threshold and not 100 * covered.get(p, 0) >= 50 * a:
                score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, n, -s) for k, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def made_up_rows(count: int) -> list:
    """Random sentences with fixed phrases in them, odd separators, nulls and copies."""
    pick = random.Random(3)
    common = ["the", "The", "of", "and", "RAIN", "rain", "É", "é", "日本", "x"]
    rare = [f"word{k}" for k in range(200)]
    fixed = ["new york city", "ad hoc", "per se", "vice versa again"]
    rows: list = [(None, "a b " * 40), ("en", None), ("en", ""), ("fr", " \t .,;\n"), (None, "a b a\x0bb a,b")]
    while len(rows) < count:
        text = "".join(pick.choice([*common, pick.choice(rare), pick.choice(fixed)]) + pick.choice([" ", " ", " ", "\t ", ", ", "\n", "."]) for _ in range(pick.randint(1, 60)))
        rows.append((pick.choice(["en", "en", "en", "fr", None]), text if pick.random() < 0.9 else rows[-1][1]))
    return rows


def test_collocations_equal_a_plain_count(spark):
    rows = made_up_rows(700)
    docs = spark.createDataFrame([(k, t, lang, 1) for k, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, rank int").repartition(3)
    for top in (25, 100000):
        found = sorted(tuple(r) for r in collocations(docs, top=top).collect())
        assert found == plain(rows, 10, top)
    assert len(found) > 100


def test_no_texts_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


def test_scans_do_not_start_a_job_for_each_partition(spark):
    docs = spark.createDataFrame([(k, t, lang) for k, (lang, t) in enumerate(made_up_rows(100))], "doc_id long, text string, lang string")
    held = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in held}
    try:
        for k, v in held.items():
            spark.conf.set(k, v)
        spark.sparkContext.setJobGroup("scans", "phrases are counted")
        count_phrases(docs, 10)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("scans")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    assert 10 < len(jobs) < 250
