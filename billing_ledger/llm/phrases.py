"""Phrases whose words keep company: collocations by dynamic itemset counting.

The texts are dealt into shards that are scanned in a circle. Words count from the
start. A phrase counts from the scan after the one in which its first and its last
words, all but one, have both proved frequent, and goes on until it has seen every
shard once. So phrases of two and three words are counted while the words still are,
and only where they can matter. A count of ten over four shards means three or more in
one of them; that share of the threshold is what proves a part frequent, and so no
phrase that reaches the threshold is missed. Most pairs of words are rare, however
common the words are: counts of hashed pairs, taken beforehand, rule those out.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billing_ledger.llm.arrays import slices
from billing_ledger.llm.words import Words, alphabet, find_words, mixed
from billing_ledger.sources.ledger import checkpoint_root, ensure_checkpoint_dir

SHARDS = 4
SLOT_BITS = 24
MOST_FILTER_BITS = 30
TEXT_AT_ONCE = 2_000_000
PAIRS_AT_ONCE = 16_000_000
NEVER = 255
BUCKET = 32768

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_COUNTS = "lang string, w1 long, w2 long, w3 long, word string, n long"


def _key(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """One number for a word (second is 0) or a pair of words."""
    return mixed(first * np.uint64(3) + second)


def _slot(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Where the state of a word or of a pair of words is kept."""
    return (_key(first, second) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, second = (c.to_numpy().view(np.uint64) for c in batch.columns)
        # Spark's bitmaps count from 1
        yield pa.RecordBatch.from_arrays([pa.array(_slot(first, second) + 1)], ["slot"])


def _neighbours(found: Words) -> np.ndarray:
    """Whether each word and the next one are in the same piece: no break lies between their first letters."""
    breaks = np.zeros(256, dtype=bool)
    breaks[list(_BREAKS)] = True
    piece = np.cumsum(breaks[np.frombuffer(found.data, np.uint8)], dtype=np.int32)[found.begin]
    return piece[1:] == piece[:-1]


def _pair_lists(filter_bits: int, bucket_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The hashed pairs of a few texts, and how often each occurs, as one list for each bucket of hashes."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = alphabet(b" \t" + _BREAKS, lower=True)
        for batch in batches:
            for texts in slices(batch.column(0), TEXT_AT_ONCE):
                found = find_words(texts, values)
                key = _key(found.value[:-1], found.value[1:])[_neighbours(found)]
                slot, count = np.unique((key >> np.uint64(64 - filter_bits)).astype(np.uint32), return_counts=True)
                bucket, begin = np.unique(slot >> np.uint32(filter_bits - bucket_bits), return_index=True)
                count = np.minimum(count, 255).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket.astype(np.int64)),
                        pa.array([x.tobytes() for x in np.split(slot, begin[1:])] if len(slot) else [], pa.binary()),
                        pa.array([x.tobytes() for x in np.split(count, begin[1:])] if len(slot) else [], pa.binary()),
                    ],
                    ["bucket", "slots", "counts"],
                )

    return lists


def _possible_pairs(texts: DataFrame, threshold: int) -> tuple[int, np.ndarray]:
    """The size of a filter of hashed pairs in bits' powers of two, and the filter: pairs
    that miss it occur less than ``threshold`` times. It grows with the texts up to 128 MB;
    a fuller one lets more pairs be counted, which costs time only."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    filter_bits = min(MOST_FILTER_BITS, max(SLOT_BITS, (size // 2).bit_length()))
    bucket_bits = min(filter_bits - 3, max(4, (size // PAIRS_AT_ONCE).bit_length()))
    width = 1 << (filter_bits - bucket_bits)
    enough = min(threshold, 255)

    def filter_part(key: tuple, lists: pa.Table) -> pa.Table:
        slot = np.concatenate([np.frombuffer(x, np.uint32) for x in lists["slots"].to_pylist()]) & np.uint32(width - 1)
        count = np.concatenate([np.frombuffer(x, np.uint8) for x in lists["counts"].to_pylist()])
        bits = np.bincount(slot, weights=count, minlength=width) >= enough
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    lists = texts.select("text").mapInArrow(_pair_lists(filter_bits, bucket_bits), "bucket long, slots binary, counts binary")
    bits = np.zeros((1 << bucket_bits, width // 8), dtype=np.uint8)
    for row in lists.groupBy("bucket").applyInArrow(filter_part, "bucket long, bits binary").toLocalIterator():
        bits[row.bucket] = np.frombuffer(row.bits, dtype=np.uint8)
    return filter_bits, bits.reshape(-1)


def _counted(lang: str, words: list[np.ndarray], spelled: list[str] | None, count: np.ndarray) -> pa.RecordBatch:
    size = len(count)
    ids = [pa.array(w.view(np.int64)) for w in words] + [pa.array(np.zeros(size, np.int64))] * (3 - len(words))
    spelling = pa.array(spelled, pa.string()) if spelled is not None else pa.nulls(size, pa.string())
    return pa.RecordBatch.from_arrays([pa.repeat(lang, size), *ids, spelling, pa.array(count, pa.int64())], ["lang", "w1", "w2", "w3", "word", "n"])


def _scan(step: int, active_from: Broadcast, possible: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the words and phrases that are active in this scan."""

    def due(since: np.ndarray) -> np.ndarray:
        return (since <= step) & (step < since + SHARDS)

    def phrases(lang: str, texts: pa.Array, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = find_words(texts, values)
        word = found.value
        if not len(word):
            return
        if step < SHARDS:
            _, at, count = np.unique(word, return_index=True, return_counts=True)
            spelled = [w.lower().decode() for w in found.spell(at)]
            yield _counted(lang, [word[at]], spelled, count)
        since = active_from.value
        filter_bits, bits = possible.value
        slot = (_key(word[:-1], word[1:]) >> np.uint64(64 - filter_bits)).astype(np.int64)
        pair = _neighbours(found) & (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
        known = since[_slot(word, np.uint64(0))].astype(np.int16)
        start = np.where(pair, np.maximum(known[1:], known[:-1]), NEVER)
        for size, starts in ((2, start), (3, None)):
            if size == 3:
                pairs = np.where(pair, since[_slot(word[:-1], word[1:])], NEVER).astype(np.int16)
                starts = np.maximum(pairs[1:], pairs[:-1])
            at = np.flatnonzero(due(starts) & (starts < NEVER))
            parts = [word[at + k] for k in range(size)]
            key = parts[0]
            for part in parts[1:]:
                key = mixed(key) * np.uint64(5) + part
            _, first, count = np.unique(key, return_index=True, return_counts=True)
            yield _counted(lang, [p[first] for p in parts], None, count)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = alphabet(b" \t" + _BREAKS, lower=True)
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique().to_pylist():
                mine = pa.compute.equal(langs, lang)
                for texts in slices(batch.column(1).filter(mine), TEXT_AT_ONCE):
                    yield from phrases(lang, texts, values)

    return scan


def count_phrases(docs: DataFrame, threshold: int, lang: str = "lang", text: str = "text", key: str = "doc_id") -> DataFrame:
    """lang, w1, w2, w3, word, n: how often each word, and each phrase that reaches
    ``threshold``, occurs in a language. Words are hashes; w2 and w3 are 0 where a
    phrase is shorter, and word spells single ones. Rarer phrases may be missing.

    ``key`` deals the texts into shards. Each scan's counts are written beside the checkpoints.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/phrases-{uuid.uuid4()}"
    rows = docs.select(F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"), docs[text].alias("text"), F.pmod(F.xxhash64(docs[key]), F.lit(SHARDS)).alias("shard"))
    possible = spark.sparkContext.broadcast(_possible_pairs(rows, threshold))
    since = np.full(1 << SLOT_BITS, NEVER, dtype=np.uint8)
    enough = -(-threshold // SHARDS)
    step, last = 0, SHARDS
    while step < last:
        shard = rows.filter(F.col("shard") == step % SHARDS).select("lang", "text")
        sent = spark.sparkContext.broadcast(since)
        found = shard.mapInArrow(_scan(step, sent, possible), _COUNTS).groupBy("lang", "w1", "w2", "w3", "word").agg(F.sum("n").alias("n"))
        found.write.parquet(f"{folder}/scan={step}")
        frequent = spark.read.parquet(f"{folder}/scan={step}").filter((F.col("w3") == 0) & (F.col("n") >= enough)).select("w1", "w2")
        new = np.zeros(1 << SLOT_BITS, dtype=bool)
        for row in frequent.mapInArrow(_slots, "slot long").groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect():
            begin = (row.bucket - 1) * BUCKET
            new[begin : begin + BUCKET] = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        new &= since == NEVER
        step += 1
        if new.any():
            since = np.where(new, np.uint8(step), since)
            last = step + SHARDS
        sent.unpersist()
    counts = spark.read.schema(_COUNTS).parquet(*[f"{folder}/scan={k}" for k in range(step)])
    return counts.groupBy("lang", "w1", "w2", "w3", "word").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, threshold: int = 10, top: int = 2000, lang: str = "lang", text: str = "text", key: str = "doc_id") -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: each language's phrases that are the most
    tightly bound, best first.

    Phrases are two or three words within a line and between punctuation marks, A to Z in
    lower case, that occur at least ``threshold`` times (a). Cut in two, the parts occur l
    and r times, and the score is a million times a * a / (l * r), rounded down, for the
    cut that gives the lowest; n counts the language's words. A phrase half of whose
    occurrences lie in the same longer one is left to that one. Null texts have no words,
    a null language is 'und', and equal scores go by a, then by the phrase's bytes.
    Repeated rows count again. A very long text takes about thirty times its size in memory.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = count_phrases(docs, threshold, lang, text, key)
    frequent = counts.filter(F.col("n") >= threshold).checkpoint()
    total = counts.filter("w2 = 0").groupBy("lang").agg(F.sum("n").alias("n"))

    def part(prefix: str, *words: str) -> DataFrame:
        """Counts of shorter phrases, to be joined by the words they consist of."""
        renamed = frequent.filter("w3 = 0" if len(words) == 2 else "w2 = 0")
        return renamed.select("lang", *[F.col(f"w{k + 1}").alias(w) for k, w in enumerate(words)], F.col("n").alias(f"n_{prefix}"), F.col("word").alias(f"word_{prefix}"))

    phrases = frequent.filter("w2 != 0").select("lang", "w1", "w2", "w3", F.col("n").alias("a"))
    longer = phrases.filter("w3 != 0")
    around = longer.select("lang", "w1", "w2", "a").unionByName(longer.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
    around = around.groupBy("lang", "w1", "w2").agg(F.max("a").alias("a_longer")).withColumn("w3", F.lit(0).cast("long"))
    scored = (
        phrases.join(around, ["lang", "w1", "w2", "w3"], "left")
        .filter("a_longer IS NULL OR 100 * a_longer < 50 * a")
        .join(part("first", "w1"), ["lang", "w1"])
        .join(part("second", "w2"), ["lang", "w2"])
        .join(part("third", "w3"), ["lang", "w3"], "left")
        .join(part("end", "w2", "w3"), ["lang", "w2", "w3"])
        .join(part("start", "w1", "w2"), ["lang", "w1", "w2"])
    )

    def score(left: str, right: str) -> str:
        wide = "CAST({} AS DECIMAL(15, 0))"
        return f"(1000000 * {wide.format('a')} * {wide.format('a')}) div ({wide.format(left)} * {wide.format(right)})"

    early, late = F.expr(score("n_first", "n_end")), F.expr(score("n_start", "n_third"))
    scored = scored.withColumns({"early": early, "late": late}).withColumn("by_late", F.coalesce(F.col("late") < F.col("early"), F.lit(False)))
    named = scored.select(
        "lang",
        F.concat_ws(" ", "word_first", "word_second", "word_third").alias("phrase"),
        "a",
        F.when(F.col("by_late"), F.col("n_start")).otherwise(F.col("n_first")).alias("l"),
        F.when(F.col("by_late"), F.col("n_third")).otherwise(F.col("n_end")).alias("r"),
        F.when(F.col("by_late"), F.col("late")).otherwise(F.col("early")).alias("score"),
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = named.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
