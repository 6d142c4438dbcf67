"""Documents that repeat passages of benchmark items.

Texts are winnowed: of every run of word k-grams as long as the shortest passage
that counts, the one with the smallest hash is kept. Two texts that share such a
passage keep a k-gram of it alike, so a join of the kept ones finds every shared
passage, and each hit is extended word by word to tell whether it is long enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from billing_ledger.llm.arrays import slices
from billing_ledger.sources.ledger import ensure_checkpoint_dir

WINDOW = 13
GRAM = 5
FILTER_BITS = 22

# ASCII bytes that are no letter or digit part words; A to Z become lower case.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

_SEED = "struct<size:int,hash:long,at:int,before:array<long>,after:array<long>>"
FOUND = f"struct<n_words:long,seeds:array<{_SEED}>>"


def words(text: str | None) -> list[bytes]:
    """Letters and digits of ASCII and all other characters beyond it, in runs."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


def _gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` word hashes."""
    total = np.zeros(max(len(hashes) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        total = (total ^ hashes[k : k + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def _winnowed(grams: np.ndarray, run: int) -> np.ndarray:
    """Whether a gram is the smallest of some ``run`` grams in a row around it."""
    if len(grams) < run:
        return np.zeros(len(grams), dtype=bool)
    least = np.lib.stride_tricks.sliding_window_view(grams, run).min(axis=1)
    edge = np.zeros(run - 1, dtype=np.uint64)
    around = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, least, edge]), run)
    return around.max(axis=1) == grams


def _seeds(hashes: np.ndarray, sizes: list[int], window: int, wanted: np.ndarray | None) -> list[dict]:
    """The kept k-grams of a text with the words around them. ``sizes`` are the
    lengths of texts shorter than a window, which have to be met as a whole."""
    found = []
    for size, whole in [(GRAM, False), *((s, True) for s in sizes)]:
        grams = _gram_hashes(hashes, size)
        kept = np.ones(len(grams), dtype=bool) if whole else _winnowed(grams, window - GRAM + 1)
        if wanted is not None:
            kept &= wanted[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
        reach = 0 if whole else window - GRAM
        signed = hashes.view(np.int64)
        for at in np.flatnonzero(kept).tolist():
            found.append({
                "size": -size if whole else size, "hash": int(grams[at].view(np.int64)), "at": at,
                "before": signed[max(0, at - reach) : at][::-1], "after": signed[at + size : at + size + reach],
            })
    return found


def _finder(sizes: list[int], window: int, wanted=None):
    """A column function from text to FOUND. ``wanted`` is a broadcast filter of seed hashes."""

    @arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("n_words", pa.int64()), ("seeds", pa.list_(pa.struct([
            ("size", pa.int32()), ("hash", pa.int64()), ("at", pa.int32()), ("before", pa.list_(pa.int64())), ("after", pa.list_(pa.int64()))])))])
        mask = wanted.value if wanted is not None else None
        rows = []
        for part in slices(texts):
            for text in part:
                said = words(text.as_py())
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, said), np.uint64, len(said))
                # a text shorter than a window is itself the only passage to look for
                own = [len(said)] if mask is None and 0 < len(said) < window else []
                grams = _seeds(hashes, own if mask is None else sizes, window, mask)
                rows.append({"n_words": len(said), "seeds": grams})
        return pa.array(rows, kind)

    return find


def _shared(one: Column, other: Column) -> Column:
    """How many leading words two lists have in common."""
    same = F.zip_with(one, other, lambda a, b: F.coalesce(a == b, F.lit(False)))
    at = F.array_position(same, False)
    return F.when(at == 0, F.size(same)).otherwise(at - 1)


def _covered(spans: Column) -> Column:
    """Words covered by spans (begin, end), which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("int").alias("end"))
    return F.aggregate(
        F.sort_array(spans),
        start,
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["begin"], done["end"]))).alias("n"),
            F.greatest(s["end"], done["end"]).cast("int").alias("end"),
        ),
        lambda done: done["n"],
    )


def _filter_of(seeds: DataFrame) -> np.ndarray:
    """A bit for each possible start of a hash, set where a seed has it: 2 to the
    FILTER_BITS bits in all, however many seeds there are."""
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    bitmaps = seeds.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
    for row in bitmaps.collect():
        bits = np.unpackbits(np.frombuffer(row.bits, dtype=np.uint8), bitorder="little")
        begin = (row.bucket - 1) * len(bits)
        wanted[begin : begin + len(bits)] = bits[: len(wanted) - begin]
    return wanted


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """doc_id, text_hash, n_words, n_hit and items for every document.

    A passage is ``window`` words of an item in a row, or a whole item of fewer
    words. n_hit counts the document's words inside any occurrence of one,
    items lists the items that occur, sorted as text. Rows alike in doc_id and
    text give one row. Null and blank texts have no words and no hits; an item
    without an id still counts in n_hit.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    items = benchmark.select(benchmark[item_id].cast("string").alias("item_id"), F.inline(_finder([], window)(benchmark[text])["seeds"]))
    items = items.select("item_id", *[F.col(c).alias(f"item_{c}") for c in ("size", "hash", "before", "after")]).distinct().checkpoint()
    short = [-row.item_size for row in items.select("item_size").filter("item_size < 0").distinct().collect()]
    wanted = spark.sparkContext.broadcast(_filter_of(items.select(F.col("item_hash").alias("hash"))))
    found = docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("text_hash"), _finder(short, window, wanted)(docs[text]).alias("found"))
    seeds = found.select("doc_id", "text_hash", F.col("found.n_words").alias("n_words"), F.inline_outer("found.seeds"))
    # a document without seeds looks for a size that no item has, each in a place of its own
    seeds = seeds.withColumn("hash", F.coalesce("hash", F.xxhash64("doc_id", "text_hash"))).withColumn("size", F.coalesce("size", F.lit(0)))
    hits = seeds.join(items, (seeds["hash"] == items["item_hash"]) & (seeds["size"] == items["item_size"]), "left")
    size = F.abs("size")
    hits = hits.withColumn("left", _shared(F.col("before"), F.col("item_before"))).withColumn("right", _shared(F.col("after"), F.col("item_after")))
    long_enough = F.col("item_size").isNotNull() & ((F.col("size") < 0) | (F.col("left") + size + F.col("right") >= window))
    span = F.struct((F.col("at") - F.col("left")).cast("int").alias("begin"), (F.col("at") + size + F.col("right")).cast("int").alias("end"))
    return (
        hits.groupBy("doc_id", "text_hash")
        .agg(
            F.first("n_words").alias("n_words"),
            F.collect_set(F.when(long_enough, span)).alias("spans"),
            F.sort_array(F.collect_set(F.when(long_enough, F.col("item_id")))).alias("items"),
        )
        .select("doc_id", "text_hash", "n_words", _covered(F.col("spans")).alias("n_hit"), "items")
    )


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether passages make up a twentieth of a document or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` less the documents that are contaminated by ``benchmark``."""
    found = find_benchmark_passages(docs, benchmark).filter(contaminated(F.col("n_hit"), F.col("n_words")))
    gone = found.select(F.col("doc_id").alias("_gone_id"), F.col("text_hash").alias("_gone_hash"))
    same = docs["doc_id"].eqNullSafe(gone["_gone_id"]) & (F.xxhash64(docs["text"]) == gone["_gone_hash"])
    return docs.join(gone, same, "left_anti")
