"""Near-duplicate documents by SimHash: fingerprints of 64 bits that differ in few places.

Fingerprints are dealt to shards by each of their 16-bit blocks: two that differ
in at most three bits agree in one of four blocks. In each shard a BK-tree keeps
every fingerprint below its parent by the number of bits in which they differ,
so a search follows only the edges within its radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from billing_ledger.llm.components import connected_components
from billing_ledger.sources.ledger import ensure_checkpoint_dir

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words.

    Words are what white space parts, with A to Z in lower case. A text of
    fewer words than a shingle is one shingle."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    digest = xxhash.xxh64_digest
    shingles = [digest(b" ".join(s), SEED) for s in zip(*[words[k:] for k in range(size)], strict=False)] or [digest(b" ".join(words), SEED)]
    hashes = np.frombuffer(b"".join(shingles), dtype=np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(some, axis=1).sum(axis=0, dtype=np.int64) for some in np.array_split(hashes, len(hashes) // 50_000 + 1))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), signed=True)


@arrow_udf(LongType())
def simhash(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text, as a signed 64-bit number."""
    return pa.array([fingerprint(text.as_py()) for text in texts], pa.int64())


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of a[i] and b[i]; a label is its set's smallest index."""
    while True:
        one, other = labels[a], labels[b]
        apart = one != other
        if not apart.any():
            return labels
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(nearer := labels[labels], labels):
            labels = nearer


def near_sets(shard: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of the first one of its set, where sets
    hold what links of at most ``radius`` bits connect within a shard.

    The BK-trees of all shards are built together, a level at a time. All below
    an edge of length d are at d from the parent. Where d is within the radius
    they belong to the parent's set as a whole, so a search that has reached
    that set needn't go down there.
    """
    count = len(prints)
    labels = np.arange(count)
    root = np.zeros(count, dtype=np.int64)
    parents, distances, nodes = [], [], []
    # members waiting below a node at one distance; the first becomes a node, the rest move on
    waiting, above, away = np.argsort(shard, kind="stable"), shard[np.argsort(shard, kind="stable")], np.zeros(count, dtype=np.int64)
    level = 0
    while len(waiting):
        first = np.ones(len(waiting), dtype=bool)
        first[1:] = (above[1:] != above[:-1]) | (away[1:] != away[:-1])
        node = waiting[first][np.cumsum(first) - 1]
        if level == 0:
            root[waiting] = node
        else:
            parents.append(above[first])
            distances.append(away[first])
            nodes.append(waiting[first])
        rest = ~first
        waiting, above = waiting[rest], node[rest]
        away = np.bitwise_count(prints[waiting] ^ prints[above]).astype(np.int64)
        near = away <= radius
        labels = _merge(labels, waiting[near], above[near])
        order = np.lexsort((away, above))
        waiting, above, away = waiting[order], above[order], away[order]
        level += 1
    if not nodes:
        return labels
    edge = np.concatenate(parents) * 128 + np.concatenate(distances)
    child = np.concatenate(nodes)[np.argsort(edge)]
    edge.sort()
    stack = [(part, root[part]) for part in np.array_split(np.arange(count), count // PAIRS_AT_ONCE + 1)]
    while stack:
        query, node = stack.pop()
        if len(query) > PAIRS_AT_ONCE:
            half = len(query) // 2
            stack += [(query[:half], node[:half]), (query[half:], node[half:])]
            continue
        apart = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
        near = apart <= radius
        labels = _merge(labels, query[near], node[near])
        low = np.searchsorted(edge, node * 128 + np.where(near, radius + 1, apart - radius))
        high = np.searchsorted(edge, node * 128 + apart + radius, side="right")
        width = np.maximum(high - low, 0)
        if width.any():
            below = np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())
            stack.append((np.repeat(query, width), child[below]))
    return labels


def _links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if held:
            shard = np.concatenate([h[0] for h in held])
            prints = np.concatenate([h[1] for h in held])
            labels = near_sets(shard, prints.view(np.uint64), radius)
            tied = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[tied]), pa.array(prints[labels[tied]])], ["a", "b"])

    return links


def link_fingerprints(prints: DataFrame, column: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` bits apart.

    They span each group without naming all of its pairs. Blocks are as many as
    the bits plus one, so one block at least is equal in any two that link."""
    blocks = max_bits + 1
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    shards = [
        F.struct(F.xxhash64(F.lit(k), F.shiftright(F.shiftleft(column, 64 - cuts[k + 1]), 64 - cuts[k + 1] + cuts[k])).alias("shard"), F.col(column).alias("print"))
        for k in range(blocks)
    ]
    dealt = prints.select(column).distinct().select(F.inline(F.array(*shards)))
    return dealt.repartition("shard").mapInArrow(_links(max_bits), "a long, b long")


def _grouped(docs: DataFrame, doc_id: str, text: str, max_bits: int) -> DataFrame:
    """doc_id, text_hash, print and component (the smallest linked print) of each row."""
    # stored, as the fingerprints are read for the links and again for the result
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = docs.select(
        docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("text_hash"), simhash(docs[text]).alias("print")
    ).checkpoint()
    groups = connected_components(link_fingerprints(hashed, "print", max_bits))
    return hashed.join(groups, hashed["print"] == groups["node"], "left").select(
        "doc_id", "text_hash", "print", F.coalesce("component", "print").alias("component")
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id, one row per input row.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id that links lead to. Texts without words
    have fingerprint 0 and link like any other. A component whose rows all
    lack a doc_id has none either.
    """
    rows = _grouped(docs, doc_id, text, max_bits)
    smallest = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest doc_id.

    A document without an id stays only if its whole group has none; of rows
    that repeat an id and its text, one stays.
    """
    texts = _grouped(docs, doc_id, text, max_bits).groupBy("component", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash"))
    first = texts.groupBy("component").agg(F.min(order).alias("first"))
    judged = texts.join(first, "component").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "copies", (order == F.col("first")).alias("stays")
    )
    same = docs[doc_id].eqNullSafe(judged["_id"]) & (F.xxhash64(docs[text]) == judged["_hash"])
    single = docs.join(judged.filter(~judged["stays"] | (judged["copies"] > 1)), same, "left_anti")
    repeated = docs.join(judged.filter(judged["stays"] & (judged["copies"] > 1)), same, "left_semi")
    return single.unionByName(repeated.dropDuplicates([doc_id, text]))
