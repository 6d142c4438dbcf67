"""Operators on small texts made for these tests, each against a plain version of its rule."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from billing_ledger.llm import (
    byte_bpe,
    chat_snapshots,
    context_mixing,
    decontamination,
    jobs,
    language_id,
    license_scan,
    pseudonyms,
    quality_rules,
    repeated_spans,
    simhash,
)
from billing_ledger.llm.words import WHITE_SPACE, alphabet, find_words

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(count: int = 120) -> list[str | None]:
    """Random sentences with copies, shared passages, odd characters, empties and nulls."""
    pick = random.Random(7)
    words = ["the", "of", "rain", "Élan", "stone", "a", "river", "über", "42", "don't", "###", "x|y", "naïve"]
    passage = " ".join(pick.choice(words) for _ in range(30))
    texts: list[str | None] = [None, "", "  \n\t", "one", "日本語 😀", "a" * 300]
    while len(texts) < count:
        text = "\n".join(" ".join(pick.choice(words) for _ in range(pick.randint(1, 40))) for _ in range(pick.randint(1, 6)))
        texts.append(pick.choice([text, text + "\n" + passage, passage + text, texts[pick.randrange(len(texts))]]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names the operators use themselves."""
    rows = [(k, text, "n", 1) for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, quality string, n_words int").cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def texts_of(docs) -> dict:
    return {row.doc_id: row.text for row in docs.collect()}


def test_quality_measurements(docs):
    for row in quality_rules.with_quality(docs, into="quality").collect():
        text = row.text or ""
        words = SPACE.findall(text)
        lines = [line for line in text.split("\n") if SPACE.search(line)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (q.n_lines, q.n_dup_lines) == (len(lines), len(lines) - len(set(lines)))
        assert q.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert bool(q.failed_rules & 1) == (len(words) < 50)


def test_ablation_counts_documents_that_one_rule_alone_rejects(docs, none):
    ledger = quality_rules.with_quality(docs).cache()
    bits = [row.quality.failed_rules & quality_rules.mask(quality_rules.POLICIES[2]) for row in ledger.collect()]
    for row in quality_rules.ablation(ledger, 2).collect():
        bit = quality_rules.mask([row.rule])
        assert (row.n_failed, row.n_only_this) == (sum(bool(b & bit) for b in bits), bits.count(bit))
    assert all(row.n_failed == 0 for row in quality_rules.ablation(quality_rules.with_quality(none), 2).collect())


def test_licenses_in_other_words_and_wrapping(spark):
    known = dict(license_scan.known_licenses())
    mit = known["MIT"].replace("<year> <copyright holders>", "2031 Somebody Invented").replace("\n", " \n").upper()
    rows = [(1, mit), (2, "Hello\nreleased under the mit licence\nbye"), (3, "The MIT License"), (4, None), (5, ""), (6, "(c) me")]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.known_licenses())
    assert sorted(map(tuple, found.collect())) == [(1, "document", 0, "MIT"), (2, "line", 2, "MIT")]


def test_licenses_by_full_text_header_and_notice_beside_the_holder(spark):
    known = license_scan.known_licenses()
    whole = ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    rows = [(name, next(text for k, text in known if k == name)) for name in whole]
    rows += [("Apache-2.0", 'x = 1\n# Licensed under the Apache License, Version 2.0 (the "License");\ny = 2')]
    # a made-up holder
    rows += [("MIT", "Copyright (c) 2020 Somebody Invented. Licensed under the MIT License."), ("BSD-3-Clause", "a\n// SPDX-License-Identifier: BSD-3-Clause\nb")]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id string, text string"), known).collect()
    assert {(r.doc_id, r.license_id) for r in found} == {(name, name) for name, _ in rows}


def test_only_the_longest_snapshot_of_a_conversation_stays(spark):
    # made-up turns: 1 and 2 are prefixes of 3, 4 equals 3, 5 differs in a role
    turns = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None), ("assistant", "bye")]
    rows = [(conv, k, role, text) for conv, size in ((1, 1), (2, 3), (3, 4), (4, 4)) for k, (role, text) in enumerate(turns[:size])]
    rows += [(5, 0, None, "hi"), (None, 0, "user", "lost"), (3, 0, "user", "hi")]
    long = [(6, k, "user", str(k)) for k in range(600)]
    found = chat_snapshots.render_chats(spark.createDataFrame(rows + long + [(7, *r[1:]) for r in long[:300]], "conv_id long, turn int, role string, text string"))
    parts = sorted(map(tuple, found.collect()))
    assert [(p[0], p[2]) for p in parts] == [(3, 4), (5, 1), (6, 600), (6, 600), (6, 600)]
    assert parts[0][3].count("<|im_end|>") == 4 and parts[1][3].startswith("<|im_start|>unknown\nhi")
    assert "".join(p[3] for p in parts[2:]) == "".join(f"<|im_start|>user\n{k}<|im_end|>\n" for k in range(600))


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # made-up personal values
    text = "card 4111 1111 1111 1111 and 4111111111111112, born 2024-02-29 or 31.12.1999, not 30.02.2001, call +1 (017) 555-7713, 123-45-6789, 10.0.0.1, a.b@x.org"
    rows = [(1, text), (2, "again 4111 1111 1111 1111 a.b@x.org"), (3, None), (4, ""), (5, "plain é")]
    out = {r.doc_id: r for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "k", count="n").collect()}
    assert (out[1].n, out[2].n, out[3].text, out[4].text, out[5].text) == (7, 2, None, "", "plain é")
    shape = re.compile(r"card (\d{4} \d{4} \d{4} \d{4}) and 4111111111111112, born \d{4}-\d\d-\d\d or \d\d\.\d\d\.\d{4}, not 30\.02\.2001, call \+1 \(\d{3}\) \d{3}-\d{4}, \d{3}-\d\d-\d{4}, [\d.]+, (\S+@example\.com)")
    card, mail = shape.fullmatch(out[1].text).groups()
    assert out[2].text == f"again {card} {mail}" and card != "4111 1111 1111 1111"
    digits = [int(d) for d in card.replace(" ", "")]
    assert sum(d if k % 2 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_of_numbers_and_dates_in_other_forms(spark):
    # made-up numbers, and IBANs from public examples
    phones = ["+33 6 12 34 56 78", "06 12 34 56 78", "+49 30 12345678", "030 12345678", "+44 20 7946 0958", "+44 (0)20 7946 0958", "(555) 123-4567", "555-123-4567", "+1 555 123 4567", "612 34 56 78"]
    ibans = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "FR14 2004 1010 0505 0001 3M02 606"]
    dates = ["2024-02-29T10:00:00Z", "3/25/1990", "03/25/1990", "3.4.1990", "03.04.1990", "25-03-1990"]
    kept = ["DE88370400440532013000", "31/31/1990", "version 1.2.3", "12,345,678", "0.123456789012"]
    values = phones + ibans + dates + kept
    rows = [(k, f"see {value} OK") for k, value in enumerate(values)]
    out = {r.doc_id: r for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "k", count="n").collect()}
    new = {value: out[k].text.removeprefix("see ").removesuffix(" OK") for k, value in enumerate(values)}
    assert [value for k, value in enumerate(values) if out[k].n != (value not in kept)] == []
    assert all((new[value] == value) == (value in kept) for value in values)
    for value in phones + ibans:
        assert re.sub(r"\d", "0", new[value]) == re.sub(r"\d", "0", value)
    digits = {value: re.sub(r"\D", "", new[value]) for value in phones}
    assert digits[phones[0]] == "33" + digits[phones[1]][1:] and digits[phones[2]] == "49" + digits[phones[3]][1:]
    assert digits[phones[6]] == digits[phones[7]] == digits[phones[8]][1:] and digits[phones[9]] == digits[phones[1]][1:]
    for value in ibans:
        plain = new[value].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert new[dates[0]].endswith("T10:00:00Z") and int(new[dates[1]].split("/")[1]) > 12
    assert [int(n) for n in new[dates[1]].split("/")] == [int(n) for n in new[dates[2]].split("/")]
    assert [int(n) for n in new[dates[3]].split(".")] == [int(n) for n in new[dates[4]].split(".")]


def test_feistel_is_a_permutation(spark):
    values = spark.range(189 * 7).select(pseudonyms.feistel(F.col("id"), F.lit(189), F.lit(7), F.lit("k")).alias("v"))
    assert sorted(row.v for row in values.collect()) == list(range(189 * 7))


def test_token_ids_are_those_of_the_public_library(spark, docs):
    path = jobs.rank_file()
    words = byte_bpe.read_vocabulary(path)
    ranks = {words.blob[s : s + n].tobytes(): k for k, (s, n) in enumerate(zip(words.starts, words.lengths, strict=True))}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = docs.select("text", byte_bpe.encoder(spark, words)("text").alias("ids"))
    for row in ids.withColumn("back", byte_bpe.decoder(spark, words)("ids")).collect():
        assert row.ids == public.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_repeated_bytes_go_from_all_but_the_smallest_document(docs, none):
    texts = {k: (t or "").encode() for k, t in texts_of(docs).items()}
    first = {}
    for k in sorted(texts):
        for at in range(len(texts[k]) - 49):
            first.setdefault(texts[k][at : at + 50], k)
    for row in repeated_spans.without_repeats(docs).collect():
        text = texts[row.doc_id]
        gone = [any(first[text[s : s + 50]] < row.doc_id for s in range(max(0, at - 49), min(at, len(text) - 50) + 1)) for at in range(len(text))]
        assert bytes(row.kept) == bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert (row.n_bytes, row.n_removed) == (len(text), sum(gone))
        assert row.n_spans == sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
    assert repeated_spans.without_repeats(none).count() == 0


def test_only_stretches_that_recur_are_compared():
    pick = random.Random(5)

    def letters(n: int) -> bytes:
        return bytes(pick.choices(range(97, 123), k=n))

    phrase, passage = letters(49), letters(60)
    pieces = [letters(20) + phrase + letters(20), letters(9) + passage + letters(30), letters(20) + phrase + letters(10), letters(40) + passage, letters(50)]
    low, count = repeated_spans.recurring(pieces)
    assert count.tolist() == [0, 11, 0, 11, 0]
    assert (low[1], low[3]) == (9, 40)


@pytest.mark.parametrize("copied_texts", [0, 1, 1000])
def test_whole_copies_lose_every_byte_whether_or_not_they_are_set_aside(spark, copied_texts):
    long, other, short = "the tide tables for the harbour were printed twice " * 2, "é" * 40, "x" * 49
    texts = [(5, long), (3, long), (3, long), (9, long), (None, long), (4, other), (2, other), (None, None), (6, short), (7, short), (8, other + short), (1, "")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = repeated_spans.without_repeats(rows, copied_texts=copied_texts).collect()
    whole = {(5, long), (9, long), (None, long), (4, other)}
    expected = [(k, len((t or "").encode()), len((t or "").encode()) if (k, t) in whole else 0, int((k, t) in whole)) for k, t in texts[:10]]
    # the last one begins with the forty letters of another text
    expected += [(8, 80 + 49, 80, 1), (1, 0, 0, 0)]
    assert sorted((tuple(r)[:4] for r in found), key=str) == sorted(expected, key=str)
    assert all(len(r.kept) == r.n_bytes - r.n_removed for r in found)


def test_benchmark_passages(spark, docs, none):
    texts = texts_of(docs)
    source = decontamination.words(texts[24])
    assert len(source) > 20 and len(decontamination.words(texts[20])) == decontamination.GRAM
    items = {"long": b" ".join(source[2:20]).decode(), "short": "river 42", "five": texts[20], "copy": b" ".join(source[:13]).decode(), "none": None, "other": "no such words here"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    windows = {}
    for name, text in items.items():
        said = decontamination.words(text)
        size = min(13, len(said))
        for k in range(len(said) - size + 1 if size else 0):
            windows.setdefault(tuple(said[k : k + size]), set()).add(name)
    found = {row.doc_id: row for row in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert len(found) == len(texts)
    for k, text in texts.items():
        said, hit, names = decontamination.words(text), set(), set()
        for size in set(map(len, windows)):
            for at in range(len(said) - size + 1):
                if own := windows.get(tuple(said[at : at + size])):
                    hit.update(range(at, at + size))
                    names |= own
        assert (found[k].n_words, found[k].n_hit, found[k]["items"]) == (len(said), len(hit), sorted(names))
    assert decontamination.find_benchmark_passages(none, benchmark).count() == 0
    assert decontamination.without_contaminated(docs, none.withColumnRenamed("doc_id", "item_id")).count() == docs.count()


def test_near_duplicates_against_all_pairs(spark, docs, none):
    prints = {k: simhash.fingerprint(t) % 2**64 for k, t in texts_of(docs).items()}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    found = {row.doc_id: row for row in simhash.near_duplicates(docs).collect()}
    assert {k: (f"{prints[k]:016x}", group[k]) for k in prints} == {k: (r.fingerprint, r.component_id) for k, r in found.items()}
    assert {row.doc_id for row in simhash.one_of_each(docs.union(docs)).collect()} == set(group.values())
    clashing = docs.withColumns({c: F.lit(1) for c in ("_id", "_hash", "copies", "stays", "component", "print")})
    kept = simhash.one_of_each(clashing)
    assert kept.columns == clashing.columns and {row.doc_id for row in kept.collect()} == set(group.values())
    assert simhash.one_of_each(docs.union(docs)).count() == len(set(group.values()))
    assert simhash.near_duplicates(none).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    shingles = spark.createDataFrame([("a b c",), ("b c é",), ("c é d",)], "s string").select(F.xxhash64("s")).collect()
    majority = sum(1 << b for b in range(64) if sum(row[0] >> b & 1 for row in shingles) > 1)
    assert simhash.fingerprint("A b\tC é\n d") % 2**64 == majority
    assert simhash.fingerprint(" ") == simhash.fingerprint(None) == 0


def test_near_sets_in_a_dense_cluster():
    pick = np.random.default_rng(1)
    prints = np.unique([int(c) ^ sum(1 << int(b) for b in set(pick.integers(0, 64, pick.integers(0, 4)))) for c in pick.integers(0, 2**62, 6) for _ in range(60)]).astype(np.uint64)
    labels = simhash.near_sets(np.zeros(len(prints), np.int64), prints, 3)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    expected = np.arange(len(prints))
    while not np.array_equal(new := np.where(near, expected, len(prints)).min(axis=1), expected):
        expected = new
    assert np.array_equal(labels, expected)


def test_texts_without_letters_have_no_language_and_long_ones_count_whole(spark):
    rows = [("le chat dort", "fr"), ("the cat sleeps", "en")]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    assert {model.predict(t)[0] for t in ("½ ² 42", "①", "", None, "_ 7")} == {"und"}
    long = "the cat sleeps " * 200_000
    whole = np.concatenate(list(language_id.buckets(long)))
    assert len(whole) == 3 * len(long) - 3 and model.predict(long)[0] == "en"
    assert (np.bincount(whole) == np.bincount(np.concatenate(list(language_id.buckets(long, at_once=7777))))).all()


def test_language_of_held_out_texts(spark, data_dir, none):
    found = jobs.document_language(spark, os.path.join(data_dir, "sf0.01"))
    truth = jobs.table(spark, os.path.join(data_dir, "sf0.01"), "documents").select("doc_id", "lang")
    held = found.filter("held_out").join(truth, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert held > 0.99
    nothing = language_id.train(none.withColumn("lang", F.lit("x")))
    assert nothing.predict("abc") == ("und", 0.0)


def test_likelihood_counts_every_text_once_and_adds_up():
    words = context_mixing.build_vocabulary(np.array([5, -3, 9, 7]), np.array([40, 20, 20, 1]), 10, 3.0)
    rain, river, odd = (words.tokens(np.array([k]))[0] for k in (5, 9, 7))
    counts = np.zeros((context_mixing.CONTEXTS, 2 << context_mixing.SLOT_BITS), np.int32)
    context_mixing.count_contexts(words, [np.array([rain, river, words.end])] * 20, counts)
    table = context_mixing.pack(counts).reshape(context_mixing.CONTEXTS, -1)
    likely, unlikely = context_mixing.log_probabilities(words, [np.array([rain, river]), np.array([river, odd])], table)
    assert likely > unlikely
    # whatever has been read, all that can come next shares all probability
    for before in ([], [rain], [rain, river], [odd] * 70):
        so_far = context_mixing.log_probabilities(words, [np.array(before, dtype=np.int64)], table)[0] if before else 0
        after = context_mixing.log_probabilities(words, [np.array([*before, k]) for k in range(words.end + 2)], table)
        assert abs((10 ** (after - so_far)).sum() - 1) < 1e-4
    # without contexts a word has its share of all counts plus one
    alone = context_mixing.log_probabilities(words, [np.array([rain])], np.zeros_like(table))[0]
    assert abs(10**alone - 41 / (41 + 21 + 21 + 2 + 11 + 3)) < 1e-5


def test_fitted_weights_suit_short_texts_from_the_first_word():
    pick = np.random.default_rng(5)
    words = context_mixing.build_vocabulary(np.arange(20), np.full(20, 100), 50, 1.0)
    # words that don't depend on those before them, so the longest context alone misleads
    texts = [np.append(pick.integers(0, 20, 12), words.end) for _ in range(600)]
    counts = np.zeros((context_mixing.CONTEXTS, 2 << context_mixing.SLOT_BITS), np.int32)
    context_mixing.count_contexts(words, texts[:500], counts)
    table = context_mixing.pack(counts).reshape(context_mixing.CONTEXTS, -1)
    fitted = np.repeat(np.array([[0.0], [0], [1]]), context_mixing.GATES, axis=1)
    for _ in range(context_mixing.FIT_STEPS):
        fitted = context_mixing.newton_step(fitted, *context_mixing.fit_sums(words, texts[:500], table, fitted))
    short = [text[:3] for text in texts[500:]]
    assert context_mixing.log_probabilities(words, short, table, fitted).sum() > context_mixing.log_probabilities(words, short, table).sum() + 5


def test_weights_are_fitted_to_every_lesson(spark):
    pick = np.random.default_rng(4)
    # 2.4 million words, whose order differs from text to text
    texts = [" ".join(np.array(["rain", "river", "stone", "a"])[np.cumsum(pick.random(4000) < k / 600) % 4]) for k in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in context_mixing.score_texts(rows, F.lit(True)).select("doc_id", "score").collect()}
    found = find_words(pa.array(texts), alphabet(WHITE_SPACE, lower=True)).value.view(np.int64)
    words = context_mixing.build_vocabulary(*np.unique(found, return_counts=True), len(texts), 1.0)
    tokens = [np.append(words.tokens(own), words.end) for own in found.reshape(600, 4000)]
    counts = np.zeros((context_mixing.CONTEXTS, 2 << context_mixing.SLOT_BITS), np.int32)
    context_mixing.count_contexts(words, tokens, counts)
    table = context_mixing.pack(counts).reshape(context_mixing.CONTEXTS, -1)
    fitted = np.repeat(np.array([[0.0], [0], [1]]), context_mixing.GATES, axis=1)
    for _ in range(context_mixing.FIT_STEPS):
        fitted = context_mixing.newton_step(fitted, *context_mixing.fit_sums(words, tokens, table, fitted))
    expected = context_mixing.log_probabilities(words, tokens, table, fitted.astype(np.float32))
    assert [scores[k] for k in range(600)] == pytest.approx(expected.tolist(), rel=1e-7)


def test_word_scores(spark, docs):
    texts = texts_of(docs)
    said = {k: [*SPACE.findall((t or "").translate({c: c + 32 for c in range(65, 91)})), None] for k, t in texts.items()}
    counts: dict = {}
    for k in said:
        for word in said[k] if k % 3 else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for row in context_mixing.score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        seen = [counts.get(word, 0) for word in said[row.doc_id]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(seen), sum(c > 0 for c in seen), total)
        assert abs(row.base_score - sum(np.log10((c + 1) / (total + len(counts) + 1)) for c in seen)) < 1e-6
        assert row.score < 0


def test_scores_do_not_depend_on_how_rows_are_dealt(spark, docs):
    learn = F.col("doc_id") % 3 != 0
    one, other = ({r.doc_id: r.score for r in context_mixing.score_texts(docs.repartition(n), learn).collect()} for n in (1, 7))
    assert one.keys() == other.keys() and all(abs(one[k] - other[k]) < 1e-3 for k in one)


def test_likelihood_without_texts_or_lessons(spark, none):
    assert context_mixing.score_texts(none, F.lit(True)).count() == 0
    rows = spark.createDataFrame([(1, None), (1, None), (None, "rain")], "doc_id long, text string")
    for row in context_mixing.score_texts(rows, F.lit(None).cast("boolean")).collect():
        assert (row.learn, row.n_known, row.train_tokens, row.base_score) == (False, 0, 0, 0)
        assert row.score < 0 and (row.bits_per_byte is None) == (row.doc_id == 1)


def test_pipeline_keeps_columns_until_the_last_stage(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = corpus_pipeline.run(spark, folder)
    before = jobs.table(spark, folder, "documents")
    assert out.columns == [*before.columns, "token_ids"]
    assert 0 < out.count() < before.count()
