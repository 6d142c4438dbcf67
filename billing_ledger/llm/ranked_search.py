"""The best documents for each query by the words they share, without reading all of them.

Each block of documents has, for every word that queries use, a list of the documents
with it, the highest contribution first. The lists of a query are read side by side.
What was read of a document is the least it can score; adding the next contribution of
each list it hasn't been met in gives the most. Reading goes on until every document
whose most reaches the best ones' least has an exact score, so membership, order and
ties are settled and not estimated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from billing_ledger.llm.arrays import slices
from billing_ledger.llm.words import alphabet, find_words
from billing_ledger.sources.ledger import ensure_checkpoint_dir

SLOT_BITS = 24
BUCKET = 32768
TEXT_AT_ONCE = 4_000_000
QUERY_WORDS_AT_ONCE = 200_000
FIRST_READ = 128

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())


def _slot(word: np.ndarray) -> np.ndarray:
    return (word >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _word_lists(wanted: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of (key, text) as key, n (words), words (different ones, as hashes) and times.
    With a filter only words that pass it are listed; n counts them all."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = alphabet(_SEPARATORS, lower=True)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1), TEXT_AT_ONCE):
                found = find_words(texts, values)
                word, text = found.value, found.text
                n = np.bincount(text, minlength=len(texts))
                if wanted is not None:
                    slot = _slot(word)
                    listed = (wanted.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
                    word, text = word[listed], text[listed]
                order = np.lexsort((word, text))
                word, text = word[order], text[order]
                new = np.ones(len(word), dtype=bool)
                new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
                first = np.flatnonzero(new)
                ends = np.concatenate([[0], np.cumsum(np.bincount(text[first], minlength=len(texts)))]).astype(np.int32)
                times = np.diff(np.append(first, len(word)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array(n.astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(word[first].view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(times.astype(np.int64))),
                    ],
                    ["key", "n", "words", "times"],
                )
                at += len(texts)

    return lists


def _best(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, bar: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and exact scores of all that may be among the best k and reach ``bar``."""
    least = np.zeros(documents, dtype=np.int64)
    met = np.zeros((len(lists), documents), dtype=bool)
    begin, end = 0, FIRST_READ
    while True:
        following = np.zeros(len(lists), dtype=np.int64)
        for which, (document, gain) in enumerate(lists):
            read = document[begin:end]
            least[read] += gain[begin:end]
            met[which, read] = True
            if end < len(gain):
                following[which] = gain[end]
        most = least + following.sum() - following @ met
        if documents > k:
            bar = max(bar, int(np.partition(least, documents - k)[documents - k]))
        possible = np.flatnonzero(most >= max(bar, 1))
        if (most[possible] == least[possible]).all():
            return possible, least[possible]
        begin, end = end, end * 4


def _search(queries: Broadcast, k: int, types: list[pa.DataType]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best k documents of each batch for every query, unless earlier batches had k better ones."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, used, weights = queries.value
        bars = [np.zeros(0, dtype=np.int64) for _ in names]
        for batch in batches:
            length, words, times = batch.column(1).to_numpy(), batch.column(2), batch.column(3)
            document = np.repeat(np.arange(len(batch)), np.diff(words.offsets.to_numpy()))
            word, tf = words.flatten().to_numpy(), times.flatten().to_numpy()
            gain = 1_000_000_000 * tf // (1000 * tf + 8 * length[document])
            order = np.lexsort((-gain, word))
            word, document, gain = word[order], document[order], gain[order]
            found: list[tuple[int, np.ndarray, np.ndarray]] = []
            for q, (mine, weight) in enumerate(zip(used, weights, strict=True)):
                low, high = np.searchsorted(word, mine), np.searchsorted(word, mine, side="right")
                lists = [(document[a:b], gain[a:b] * w) for a, b, w in zip(low.tolist(), high.tolist(), weight.tolist(), strict=True) if a < b]
                if not lists:
                    continue
                bar = int(bars[q][0]) if len(bars[q]) == k else 0
                which, score = _best(lists, len(batch), bar, k)
                # equal scores go by document, so all with the k-th score have to be compared
                by = np.lexsort((batch.column(0).take(pa.array(which)).fill_null(2**63 - 1).to_numpy(), -score))[:k]
                found.append((q, which[by], score[by]))
                bars[q] = np.sort(np.concatenate([bars[q], score[by]]))[-k:]
            if found:
                names_found = [names[q] for q, which, _ in found for _ in which]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names_found, types[0]),
                        batch.column(0).take(pa.array(np.concatenate([w for _, w, _ in found]))),
                        pa.array(np.concatenate([s for _, _, s in found])),
                    ],
                    ["item_id", "doc_id", "score"],
                )

    return search


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """item_id, rank, doc_id, score: the k documents that score highest for each item,
    best first, equal scores by doc_id; fewer if fewer score above 0.

    Words are runs of letters, digits and characters outside ASCII, A to Z in lower case.
    Each different word of an item adds its weight, floor(1000 ln((2N + 2) / (2 df + 1)))
    for N documents with words of which df have it, times a gain that rises with its
    occurrences tf and falls with the document's length n against the average:
    10^9 tf div (1000 tf + 8 m), where m = 10 + 90 n / average. Null and empty texts match
    nothing; rows that share an item_id are one item. Items are taken a block of
    QUERY_WORDS_AT_ONCE words at a time, so any number can be searched for.
    """
    spark = docs.sparkSession
    lists = "n long, words array<long>, times array<long>"
    item_type, doc_type = items.schema[item_id].dataType, docs.schema[doc_id].dataType

    def rows(table: DataFrame, key: str, wanted: Broadcast | None) -> DataFrame:
        schema = StructType([StructField("key", table.schema[key].dataType), *StructType.fromDDL(lists).fields])
        return table.select(key, text).mapInArrow(_word_lists(wanted), schema)

    asked = rows(items, item_id, None).select(F.col("key").alias("item_id"), F.explode("words").alias("word")).distinct()
    slot = F.shiftrightunsigned("word", 64 - SLOT_BITS) + 1
    bits = np.zeros(((1 << SLOT_BITS) // BUCKET, BUCKET // 8), dtype=np.uint8)
    for row in asked.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toLocalIterator():
        bits[row.bucket - 1] = np.frombuffer(row.bits, dtype=np.uint8)

    folder = f"{ensure_checkpoint_dir(spark)}/search-{uuid.uuid4()}"
    rows(docs, doc_id, spark.sparkContext.broadcast(bits.reshape(-1))).write.parquet(folder)
    index = spark.read.parquet(folder)
    size = index.agg(F.count_if(F.col("n") > 0).alias("texts"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    spread = index.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * size.texts + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = asked.join(spread, "word").select("item_id", "word", weight.alias("weight")).filter("weight > 0")
    queries = weighted.groupBy("item_id").agg(F.collect_list(F.struct("word", "weight")).alias("terms")).checkpoint()
    blocks = -(-(queries.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_WORDS_AT_ONCE)

    # 90 n N div L can pass 64 bits on the way
    length = F.expr(f"10 + (CAST(n AS DECIMAL(18, 0)) * {90 * size.texts}) div {max(size.words, 1)}")
    documents = index.select("key", length.alias("length"), "words", "times")
    schema = StructType([StructField("item_id", item_type), StructField("doc_id", doc_type), StructField("score", LongType())])
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        mine = queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        terms = [np.array([tuple(t) for t in row.terms], dtype=np.int64) for row in mine]
        sent = spark.sparkContext.broadcast(([row.item_id for row in mine], [t[:, 0] for t in terms], [t[:, 1] for t in terms]))
        found = found.unionByName(documents.mapInArrow(_search(sent, k, [to_arrow_type(item_type)]), schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
