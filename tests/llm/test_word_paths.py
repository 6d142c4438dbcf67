"""Repeated passages of words against a plain version of the rule."""

from __future__ import annotations

import random
import re

from billing_ledger.llm.word_paths import SPAN, without_repeated_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts: dict) -> dict:
    words = {k: WORD.findall(t or "") for k, t in texts.items()}
    first: dict = {}
    for k in sorted(words):
        for i in range(len(words[k]) - SPAN + 1):
            first.setdefault(tuple(words[k][i : i + SPAN]), k)
    kept = {}
    for k, mine in words.items():
        gone = set()
        for i in range(len(mine) - SPAN + 1):
            if first[tuple(mine[i : i + SPAN])] < k:
                gone.update(range(i, i + SPAN))
        kept[k] = (len(mine), len(gone), " ".join(w for i, w in enumerate(mine) if i not in gone))
    return kept


def made_up_texts() -> dict:
    """Texts of random words that copy stretches from each other, with odd ones."""
    pick = random.Random(12)
    vocabulary = [f"w{k}" for k in range(60)] + ["é", " ", "日本", "x y", "\x1c"]
    texts: dict = {1: None, 2: "", 3: " \n\t ", 4: "ha " * 9000, 5: "ho ha " + "ha " * 130, 6: "ha\n" * 49, 7: "a b " * 60}
    for k in range(8, 140):
        words = [pick.choice(vocabulary) for _ in range(pick.choice([20, 49, 50, 51, 90, 400]))]
        for _ in range(pick.randint(0, 3)):
            source = WORD.findall(texts[pick.randrange(7, k)] or "")
            at, size = pick.randrange(len(source)), pick.choice([30, 49, 50, 51, 80, 1000])
            words[pick.randrange(len(words)) : 0] = source[at : at + size]
        texts[k] = pick.choice([" ", "\n", "\t  "]).join(words) if pick.random() < 0.9 else texts[pick.randrange(7, k)]
    return texts


def test_repeated_words_go_as_the_plain_rule_says(spark):
    texts = made_up_texts()
    rows = [(k, t, "x", 1) for k, t in texts.items()]
    random.Random(1).shuffle(rows)
    # columns named like those the operator makes
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string, n_words int").repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_words(docs).collect()}
    assert found == plain(texts)
    assert sum(removed > 0 for _, removed, _ in found.values()) > 50


def test_repeated_rows_null_ids_and_no_rows(spark):
    passage = " ".join(f"p{k}" for k in range(60))
    rows = [(5, passage), (5, passage), (None, passage + " end"), (7, "start " + passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed, r.kept[:5]) for r in without_repeated_words(docs).collect())
    assert found == [(0, 60, "end"), (5, 0, "p0 p1"), (5, 0, "p0 p1"), (7, 60, "start")]
    assert without_repeated_words(docs.limit(0)).collect() == []
