"""Bytes of texts that repeat an earlier text for a stretch of fifty or more.

Every fifty-byte string is filed under the smallest hash of the short strings in
it, so equal ones meet in the same place wherever they stand. Runs of them are cut
out as pieces, and copies of a piece are reduced to one. What the different pieces of
a place have in common with others, once each, forms a small text. There the sorted suffixes are grouped by common prefixes of
length one, two, three and so on: the suffixes that begin with c and then w are those
that c precedes among the suffixes that begin with w. Only bounds that the last step
found, and neighbours that are still equal, are extended. Fifty such steps leave the
groups of equal fifty-byte strings, and the smallest document of each group keeps its
copy. Whole texts with the most copies are set aside before: all of their documents
but the first lose every byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType, StructType

from billing_ledger.llm.arrays import gather_runs
from billing_ledger.llm.words import Runs, alphabet
from billing_ledger.sources.ledger import ensure_checkpoint_dir

SPAN = 50
GRAM = 16
FILTER_BITS = 27
TEXT_AT_ONCE = 16_000_000
ROWS_AT_ONCE = 1_000
SUFFIXES_AT_ONCE = 1_000_000
PIECES_AT_ONCE = 10_000
COPIED_TEXTS = 1_000_000

_CUT = StructType().add("n_removed", LongType()).add("n_spans", LongType()).add("kept", BinaryType())


def places(text: bytes) -> np.ndarray:
    """For each fifty-byte string of a text, the place where it is filed."""
    count = len(text) - SPAN + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    eight = np.frombuffer(text, dtype=np.uint8).astype(np.uint64)
    for k in (1, 2, 4):
        eight = eight[:-k] | eight[k:] << np.uint64(8 * k)
    least = (eight[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    least = (least ^ least >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    for k in (1, 2, 4, 8, 16, SPAN - GRAM + 1 - 32):
        least = np.minimum(least[:-k], least[k:])
    return least


def _runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, first and last string (exclusive) of each run of strings filed together."""
    place = places(text)
    if not len(place):
        return place, np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = np.flatnonzero(place[1:] != place[:-1]) + 1
    begin = np.concatenate([[0], cuts])
    # the smallest of many hashes is small; another product spreads the places evenly
    return place[begin] * np.uint64(0x9FB21C651E98DF25), begin, np.append(cuts, len(place))


def _portions(batches: Iterator[pa.RecordBatch], most: int = TEXT_AT_ONCE) -> Iterator[list[tuple]]:
    """The rows of a partition, in lists of about ``most`` bytes of text (their last column)."""
    held, size = [], 0
    for part in (batch.slice(k, ROWS_AT_ONCE) for batch in batches for k in range(0, batch.num_rows, ROWS_AT_ONCE)):
        for row in zip(*(c.to_pylist() for c in part.columns), strict=True):
            held.append(row)
            size += len(row[-1])
            if size > most:
                yield held
                held, size = [], 0
    if held:
        yield held


def _place_lists(bucket_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The places of many texts as one list for each bucket of places: those
    of one text, and those that several of them share already."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _portions(batches):
            found = np.sort(np.concatenate([np.unique(_runs(text)[0]) for (text,) in rows]))
            new = np.concatenate([[True], found[1:] != found[:-1]])[: len(found)]
            begin = np.flatnonzero(new)
            many = np.diff(np.append(begin, len(found))) > 1
            found = found[begin]
            bucket = (found >> np.uint64(64 - bucket_bits)).astype(np.int64)
            rest = (found << np.uint64(bucket_bits) >> np.uint64(32)).astype(np.uint32)
            edges = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(bucket)]]) if len(bucket) else np.zeros(1, int)
            parts = [slice(a, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket[edges[:-1]] if parts else [], pa.int64()),
                    pa.array([rest[p][~many[p]].tobytes() for p in parts], pa.binary()),
                    pa.array([rest[p][many[p]].tobytes() for p in parts], pa.binary()),
                ],
                ["bucket", "single", "shared"],
            )

    return lists


def _shared_places(texts: DataFrame) -> np.ndarray:
    """A filter of the places that strings of several texts share: 2 to the
    FILTER_BITS bits for any corpus. A fuller filter lets more pieces through, which costs time only."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = min(20, max(4, (size // TEXT_AT_ONCE).bit_length()))
    slots = 1 << (FILTER_BITS - bucket_bits)

    def filter_part(key: tuple, lists: pa.Table) -> pa.Table:
        single = np.sort(np.concatenate([np.frombuffer(x, np.uint32) for x in lists["single"].to_pylist()]))
        shared = [np.frombuffer(x, np.uint32) for x in lists["shared"].to_pylist()]
        met = np.concatenate([single[1:][single[1:] == single[:-1]], *shared])
        bits = np.zeros(slots, dtype=bool)
        bits[met >> np.uint32(32 - FILTER_BITS + bucket_bits)] = True
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    lists = texts.select("text").mapInArrow(_place_lists(bucket_bits), "bucket long, single binary, shared binary")
    bits = np.zeros((1 << bucket_bits, slots // 8), dtype=np.uint8)
    for row in lists.groupBy("bucket").applyInArrow(filter_part, "bucket long, bits binary").collect():
        bits[row.bucket] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.reshape(-1)


def _shared_runs(text: bytes, bits: np.ndarray) -> tuple[np.ndarray, list[int], list[bytes]]:
    """Place, start and bytes of the pieces of a text that are filed where several texts meet."""
    place, begin, end = _runs(text)
    slot = (place >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    met = np.flatnonzero(bits[slot >> 3] << (slot & 7).astype(np.uint8) & 128)
    starts = begin[met].tolist()
    return place[met].view(np.int64), starts, [text[b : e + SPAN - 1] for b, e in zip(starts, end[met].tolist(), strict=True)]


def _occurrences(wanted: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Where each piece stands: order, text_hash, begin and the piece's digest."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _portions(batches, TEXT_AT_ONCE // 8):
            count, begins, digests = [], [], []
            for _, _, text in rows:
                _, starts, pieces = _shared_runs(text, wanted.value)
                count.append(len(starts))
                begins += starts
                digests += map(xxhash.xxh3_128_digest, pieces)
            order, text_hash = (np.repeat(np.array([r[k] for r in rows], dtype=np.int64), count) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(order), pa.array(text_hash), pa.array(begins, pa.int32()), pa.array(digests, pa.binary())], ["order", "text_hash", "begin", "digest"])

    return found


def _different_pieces(wanted: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each piece once for many texts, with the smallest and the largest document that has it."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _portions(batches):
            seen: dict[bytes, list[int]] = {}
            for order, text in rows:
                place, _, pieces = _shared_runs(text, wanted.value)
                for p, piece in zip(place.tolist(), pieces, strict=True):
                    if known := seen.get(piece):
                        known[1], known[2] = min(known[1], order), max(known[2], order)
                    else:
                        seen[piece] = [p, order, order]
            known = np.array(list(seen.values()), dtype=np.int64).reshape(-1, 3)
            # in reading order, where neighbours overlap and so compress well
            yield pa.RecordBatch.from_arrays([pa.array(known[:, 0]), pa.array(list(seen), pa.binary()), pa.array(known[:, 1]), pa.array(known[:, 2])], ["place", "piece", "first", "last"])

    return found


def _in_order(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions of keys of so many bits in ascending order, and the keys in that order."""
    room = len(key).bit_length()
    if bits + room > 64:
        order = np.argsort(key)
        return order, key[order]
    packed = np.sort(key << np.uint64(room) | np.arange(len(key), dtype=np.uint64))
    return (packed & np.uint64((1 << room) - 1)).astype(np.int64), packed >> np.uint64(room)


def _sorted_suffixes(text: np.ndarray, total: int) -> np.ndarray:
    """The first ``total`` positions in the order of the fifty bytes from each on.
    Ranks by a few bytes give those by twice as many, until fifty; ``text`` has fifty zeros to spare."""
    present = np.bincount(text, minlength=256) > 0
    bits = max(1, (int(present.sum()) - 1).bit_length())
    code = (np.cumsum(present) - 1).astype(np.uint64)[text]
    room = total.bit_length()
    done = min(SPAN, max(1, (64 - room) // bits))
    key = np.zeros(total, dtype=np.uint64)
    for k in range(done):
        key = key << np.uint64(bits) | code[k : k + total]
    order, ordered = _in_order(key, done * bits)
    while done < SPAN:
        further = min(done, SPAN - done)
        rank = np.zeros(total + further, dtype=np.uint64)
        rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]), dtype=np.uint64)
        order, ordered = _in_order(rank[:total] << np.uint64(room) | rank[further:], 2 * room)
        done += further
    return order


def equal_strings(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The pieces end to end have a fifty-byte string at each of these positions,
    and equal strings have the same group number."""
    size = np.array([len(p) for p in pieces], dtype=np.int64)
    begin = np.cumsum(size) - size
    text = np.frombuffer(b"".join(pieces) + bytes(SPAN + 8), dtype=np.uint8)
    total = int(size.sum()) + 1
    order = _sorted_suffixes(text, total)
    rank = np.empty(total, dtype=np.int32)
    rank[order] = np.arange(total, dtype=np.int32)
    follows = rank[np.minimum(order + 1, total - 1)]
    starts = text[order]
    # bounds[i]: suffix i differs from the one before it within the prefix length reached
    bounds = np.concatenate([[True], starts[1:] != starts[:-1]])
    same = np.flatnonzero(~bounds).astype(np.int32)
    before, after = follows[same - 1], follows[same]
    # one byte further on, most neighbours are neighbours again: the bound between those passes straight on
    beside = after == before + 1
    extends = np.zeros(total, dtype=np.int32)
    extends[after[beside]] = same[beside]
    same, before, after = same[~beside], before[~beside], after[~beside]
    found = np.flatnonzero(bounds)
    group = np.cumsum(bounds, dtype=np.int32)
    for _ in range(SPAN - 1):
        # a prefix one longer: the same first byte, then the same prefix as before
        still = group[before] == group[after]
        passed = extends[found]
        found = np.concatenate([passed[passed > 0], same[~still]])
        bounds[found] = True
        same, before, after = same[still], before[still], after[still]
        group = np.cumsum(bounds, dtype=np.int32)
    at = gather_runs(begin, size - SPAN + 1)
    return at, group[rank[at]]


def _first_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pieces ordered by place and bytes: the stretches of each whose strings have the same smallest document."""
    alone: list[list] = []
    held: list[list] = []
    now: list[list] = []
    size = 0

    def file() -> int:
        (held if len(now) > 1 else alone).extend(now)
        return sum(len(p[1]) for p in now) if len(now) > 1 else 0

    for batch in batches:
        for row in zip(*(c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns), strict=True):
            if now and now[-1][0] != row[0]:
                size += file()
                now = []
                if size > SUFFIXES_AT_ONCE:
                    yield _owners(held)
                    held, size = [], 0
            if now and now[-1][1] == row[1]:
                now[-1][2], now[-1][3] = min(now[-1][2], row[2]), max(now[-1][3], row[3])
            else:
                now.append(list(row))
        # a place with one piece has nothing to compare: all its strings belong to one document
        repeated = [p for p in alone if p[2] < p[3]]
        yield _stretches([p[1] for p in repeated], [0] * len(repeated), [len(p[1]) for p in repeated], [p[2] for p in repeated])
        alone = []
    file()
    repeated = [p for p in alone if p[2] < p[3]]
    yield _stretches([p[1] for p in repeated], [0] * len(repeated), [len(p[1]) for p in repeated], [p[2] for p in repeated])
    if held:
        yield _owners(held)


def _stretches(pieces: list[bytes], low: list[int], high: list[int], owner: list[int]) -> pa.RecordBatch:
    digests = pa.array(list(map(xxhash.xxh3_128_digest, pieces)), pa.binary())
    return pa.RecordBatch.from_arrays([digests, pa.array(low, pa.int32()), pa.array(high, pa.int32()), pa.array(owner, pa.int64())], ["digest", "low", "high", "owner"])


def recurring(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """In each piece, the first of its fifty-byte strings that occurs again in these pieces, and how many
    strings there are from it to the last such (0: none). By hashes, so a few may be too many."""
    strings = np.array([len(p) - SPAN + 1 for p in pieces], dtype=np.int64)
    values = alphabet(b"", lower=False)
    hashes = []
    for k in range(0, len(pieces), PIECES_AT_ONCE):
        text = np.frombuffer(b"".join(pieces[k : k + PIECES_AT_ONCE]), dtype=np.uint8)
        size = strings[k : k + PIECES_AT_ONCE] + SPAN - 1
        hashes.append(Runs(values[text]).of_length(SPAN)[gather_runs(np.cumsum(size) - size, size - SPAN + 1)])
    found = np.concatenate(hashes)
    order = np.argsort(found)
    same = np.diff(found[order]) == 0
    again = np.zeros(len(found), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    begin = np.cumsum(strings) - strings
    at = np.arange(len(found))
    low = np.minimum.reduceat(np.where(again, at, len(found)), begin)
    high = np.maximum.reduceat(np.where(again, at + 1, 0), begin)
    return low - begin, np.maximum(high - low, 0)


def _owners(held: list[list]) -> pa.RecordBatch:
    """What _first_owners() gives for these pieces. Only stretches with recurring strings, each once, need comparing."""
    pieces = [h[1] for h in held]
    first, last = (np.array([h[k] for h in held], dtype=np.int64) for k in (2, 3))
    strings = np.array([len(p) - SPAN + 1 for p in pieces], dtype=np.int64)
    piece = np.repeat(np.arange(len(pieces)), strings)
    owner = first[piece]
    low, count = recurring(pieces)
    some = np.flatnonzero(count)
    if len(some):
        numbers: dict[bytes, int] = {}
        stretches = zip(some.tolist(), low[some].tolist(), count[some].tolist(), strict=True)
        which = np.array([numbers.setdefault(pieces[p][b : b + n + SPAN - 1], len(numbers)) for p, b, n in stretches])
        _, group = equal_strings(list(numbers))
        size = np.array([len(x) - SPAN + 1 for x in numbers], dtype=np.int64)
        own = np.full(len(numbers), np.iinfo(np.int64).max)
        np.minimum.at(own, which, first[some])
        least = np.full(int(group.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, group, np.repeat(own, size))
        owner[gather_runs((np.cumsum(strings) - strings + low)[some], count[some])] = least[group[gather_runs((np.cumsum(size) - size)[which], count[some])]]
    begin = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (piece[1:] != piece[:-1])]))
    end = np.append(begin[1:], len(owner))
    # what no later document has takes nothing away
    later = owner[begin] < last[piece[begin]]
    begin, end = begin[later], end[later]
    base = (np.cumsum(strings) - strings)[piece[begin]]
    return _stretches([pieces[p] for p in piece[begin].tolist()], begin - base, end - base + SPAN - 1, owner[begin])


@arrow_udf(BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """Texts compressed for their way to their spans."""
    return pa.array([pa.compress(t.as_buffer(), "zstd", asbytes=True) for t in texts], pa.binary())


@arrow_udf(_CUT)
def _cut(packed: pa.Array, sizes: pa.Array, spans: pa.Array) -> pa.Array:
    """Compressed texts of these sizes without the bytes in their spans."""
    removed, begins, kept = [], [], []
    for one, size, cuts in zip(packed, sizes.to_pylist(), spans, strict=True):
        text = np.frombuffer(pa.decompress(one.as_buffer(), size, "zstd", asbytes=True), dtype=np.uint8)
        if not cuts.is_valid:
            removed.append(0)
            begins.append(0)
            kept.append(text.tobytes())
            continue
        edge = np.zeros(len(text) + 1, dtype=np.int32)
        np.add.at(edge, cuts.values.field("low").to_numpy(), 1)
        np.add.at(edge, cuts.values.field("high").to_numpy(), -1)
        gone = np.cumsum(edge)[:-1] > 0
        removed.append(int(gone.sum()))
        begins.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()))
        kept.append(text[~gone].tobytes())
    return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(begins, pa.int64()), pa.array(kept, pa.binary())], ["n_removed", "n_spans", "kept"])


def _copied_texts(rows: DataFrame, most: int) -> DataFrame:
    """copied_hash, copied_other and first (the smallest document) of the texts that
    most documents share, ``most`` of them at most."""
    ensure_checkpoint_dir(rows.sparkSession)
    copied = (
        rows.filter(F.octet_length("text") >= SPAN)
        .groupBy(F.col("text_hash").alias("copied_hash"), F.col("other_hash").alias("copied_other"))
        .agg(F.min("order").alias("first"), F.length(F.bin(F.count(F.lit(1)))).alias("digits"))
        .filter("digits > 1")
        .checkpoint()
    )
    least, held = 65, 0
    for digits, texts in copied.groupBy("digits").count().orderBy(F.desc("digits")).collect():
        held += texts
        if held > most:
            break
        least = digits
    return copied.filter(F.col("digits") >= least).drop("digits")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", copied_texts: int = COPIED_TEXTS) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes), one row per input row.

    A byte goes if it lies in a fifty-byte string that also starts in a document
    with a smaller doc_id; overlapping strings count. Strings are judged as they
    stand in the input and never cross documents. A null text has no bytes. Rows
    that share a doc_id leave each other alone; a null doc_id comes after all others.

    Up to ``copied_texts`` whole texts, those with the most copies, are sent to every
    executor so that their copies need no search. It changes the time taken, not the result.
    """
    order: Column = F.coalesce(docs[doc_id].cast("long"), F.lit(2**63 - 1))
    every = docs.select(
        docs[doc_id].alias("doc_id"),
        order.alias("order"),
        F.xxhash64(docs[text]).alias("text_hash"),
        F.xxhash64(F.lit(SPAN), docs[text]).alias("other_hash"),
        F.encode(F.coalesce(docs[text], F.lit("")), "UTF-8").alias("text"),
    )
    copied = F.broadcast(_copied_texts(every, copied_texts))
    later = F.expr("text_hash = copied_hash AND other_hash = copied_other AND `order` > `first`")
    size = F.octet_length("text").cast("long")
    copies = every.join(copied, later, "left_semi").select("doc_id", size.alias("n_bytes"), size.alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept"))
    rows = every.join(copied, later, "left_anti")
    wanted = docs.sparkSession.sparkContext.broadcast(_shared_places(rows))
    pieces = rows.select("order", "text").mapInArrow(_different_pieces(wanted), "place long, piece binary, first long, last long")
    owners = pieces.repartition("place").sortWithinPartitions("place", "piece").mapInArrow(_first_owners, "digest binary, low int, high int, owner long")
    found = rows.select("order", "text_hash", "text").mapInArrow(_occurrences(wanted), "order long, text_hash long, begin int, digest binary")
    repeated = found.join(owners, (found["digest"] == owners["digest"]) & (found["order"] > owners["owner"]))
    span = F.struct((F.col("begin") + F.col("low")).alias("low"), (F.col("begin") + F.col("high")).alias("high"))
    spans = repeated.groupBy("order", "text_hash").agg(F.collect_set(span).alias("spans"))
    packed = rows.select("doc_id", "order", "text_hash", size.alias("n_bytes"), _packed("text").alias("packed"))
    cut = packed.join(spans, ["order", "text_hash"], "left").select("doc_id", "n_bytes", _cut("packed", "n_bytes", "spans").alias("cut"))
    return cut.select("doc_id", "n_bytes", "cut.*").unionByName(copies)
