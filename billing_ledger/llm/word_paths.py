"""Words of texts that repeat an earlier text for fifty words or more, found as paths
of a de Bruijn graph.

Every run of fifty words is an edge: it leads from its first forty-nine words to its
last forty-nine. Neighbouring edges of a text form a path, and paths are cut where the
smallest hash of the sixteen-word runs inside an edge changes, so equal edges lie on
paths with the same mark wherever they stand. Where all texts with a mark go on alike,
the path doesn't branch and stands for all its edges at once; where they differ, its
edges stand for themselves. Joined by their hashes, paths and edges find the first
document that has them, and the places where later documents repeat them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StringType, StructType

from billing_ledger.llm.arrays import gather_runs, slices
from billing_ledger.llm.words import WHITE_SPACE, Runs, Words, alphabet, find_words, mixed

SPAN = 50
MARK = 16
LONGEST_PATH = 4096
FILTER_BITS = 27
TEXT_AT_ONCE = 4_000_000
# the numbering of bits in Spark's bitmap functions
BUCKET = 32768

_CUT = StructType().add("n_words", LongType()).add("n_removed", LongType()).add("kept", StringType())


def _paths(words: Words, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mark, first and last edge (exclusive) of each path; an edge is numbered like its first word."""
    edges = len(words.value) - SPAN + 1
    if edges <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = runs.of_length(MARK)
    for k in (1, 2, 4, 8, 16, SPAN - MARK + 1 - 32):
        least = np.minimum(least[:-k], least[k:])
    text = words.text[:edges]
    inside = text == words.text[SPAN - 1 :]
    new = np.arange(edges) % LONGEST_PATH == 0
    new[1:] |= (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], edges)
    whole = inside[begin]
    # the smallest of many hashes is small; mixing it again spreads the marks evenly
    return mixed(least[begin[whole]]), begin[whole], end[whole]


def _each_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], Words, Runs]]:
    """The columns before the text, and the words of the texts, a few texts at a time."""
    values = alphabet(WHITE_SPACE, lower=False)
    for batch in batches:
        at = 0
        for texts in slices(batch.column(batch.num_columns - 1), TEXT_AT_ONCE):
            words = find_words(texts, values)
            yield [c.slice(at, len(texts)).to_numpy() for c in batch.columns[:-1]], words, Runs(words.value)
            at += len(texts)


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (order,), words, runs in _each_slice(batches):
        mark, begin, end = _paths(words, runs)
        path = runs.between(begin, end + SPAN - 1)
        yield pa.RecordBatch.from_arrays([pa.array(mark.view(np.int64)), pa.array(path.view(np.int64)), pa.array(order[words.text[begin]])], ["mark", "path", "order"])


def _met(bits: np.ndarray, mark: np.ndarray) -> np.ndarray:
    slot = (mark >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _shared_marks(rows: DataFrame) -> np.ndarray:
    """Two filters of marks: those that several documents have, and those among them
    after which they differ. Each has 2 to the FILTER_BITS bits for any corpus; a fuller
    filter lets more paths through and splits more of them, which costs time only."""
    marks = rows.select("order", "text").mapInArrow(_marks, "mark long, path long, order long").groupBy("mark")
    ends = marks.agg(F.min("order").alias("first"), F.max("order").alias("last"), (F.min("path") != F.max("path")).alias("branches"))
    slot = F.shiftrightunsigned("mark", 64 - FILTER_BITS) + 1
    shared = ends.filter("first < last").select("branches", F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit"))
    bits = np.zeros((2, (1 << FILTER_BITS) // BUCKET, BUCKET // 8), dtype=np.uint8)
    for row in shared.groupBy("branches", "bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        found = np.frombuffer(row.bits, dtype=np.uint8)
        bits[0, row.bucket - 1] |= found
        if row.branches:
            bits[1, row.bucket - 1] |= found
    return bits.reshape(2, -1)


def _shared_paths(filters: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Paths and single edges that several documents may have: mark, hash of the words,
    order and text_hash of the document, its first word, and the number of words."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, branches = filters.value
        for (order, text_hash), words, runs in _each_slice(batches):
            mark, begin, end = _paths(words, runs)
            met = _met(shared, mark)
            mark, begin, end = mark[met], begin[met], end[met]
            split = _met(branches, mark)
            edge = gather_runs(begin[split], (end - begin)[split])
            mark = np.concatenate([mark[~split], np.repeat(mark[split], (end - begin)[split])])
            begin, end = np.concatenate([begin[~split], edge]), np.concatenate([end[~split], edge + 1]) + SPAN - 1
            text = words.text[begin]
            columns = [
                mark.view(np.int64),
                runs.between(begin, end).view(np.int64),
                order[text],
                text_hash[text],
                begin - np.searchsorted(words.text, text),
                end - begin,
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["mark", "path", "order", "text_hash", "begin", "length"])

    return found


@arrow_udf(_CUT)
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the words in their spans, the others joined by one space."""
    counts, removed, kept = [], [], []
    for text, cuts in zip(texts, spans, strict=True):
        words = (text.cast(pa.large_binary()).as_py() or b"").split()
        counts.append(len(words))
        if cuts.is_valid:
            edge = np.zeros(len(words) + 1, dtype=np.int64)
            begin = cuts.values.field("begin").to_numpy()
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + cuts.values.field("length").to_numpy(), -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(edge)[:-1] == 0).tolist()]
        removed.append(counts[-1] - len(words))
        kept.append(b" ".join(words))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])


def without_repeated_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed and kept (the remaining words, joined by one space),
    one row per input row.

    A word, a stretch without white space, goes if it lies in a run of fifty words that
    also starts in a document with a smaller doc_id; overlapping runs count. Runs are
    judged as they stand in the input and never cross documents. Null and empty texts
    have no words. Rows that share a doc_id leave each other alone; a null doc_id comes
    after all others. One text is one piece of work: a very long one needs about thirty
    times its size in memory.
    """
    order: Column = F.coalesce(docs[doc_id].cast("long"), F.lit(2**63 - 1))
    rows = docs.select(docs[doc_id].alias("doc_id"), order.alias("order"), F.xxhash64(docs[text]).alias("text_hash"), F.coalesce(docs[text], F.lit("")).alias("text"))
    filters = docs.sparkSession.sparkContext.broadcast(_shared_marks(rows))
    columns = "mark long, path long, order long, text_hash long, begin long, length long"
    paths = rows.select("order", "text_hash", "text").mapInArrow(_shared_paths(filters), columns)
    first = paths.groupBy("mark", "path").agg(F.min("order").alias("first"), F.max("order").alias("last")).filter("first < last")
    # shuffled once more, the few first ones let Spark split the places of a very common path over several tasks
    repeated = paths.join(first.drop("last").repartition("mark", "path"), ["mark", "path"]).filter("order > first")
    spans = repeated.groupBy("order", "text_hash").agg(F.collect_list(F.struct("begin", "length")).alias("spans"))
    cut = rows.join(spans, ["order", "text_hash"], "left").select("doc_id", _cut("text", "spans").alias("cut"))
    return cut.select("doc_id", "cut.*")
