"""Byte-level BPE: texts to token ids and back, by a published list of ranks.

Text is split by a pattern, and in each piece the adjacent pair of the lowest
rank merges first, the leftmost of equals, until no pair has a rank. A segment
tree over the piece's byte positions holds the ranks of the pairs that begin
there: its root names the next merge, and a merge changes three leaves and the
nodes above them. Many pieces of like length are worked on side by side.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from billing_ledger.llm.arrays import gather_runs, slices

# The split pattern that the rank files were made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.iinfo(np.int64).max

# Positions worked on side by side: few enough that their trees stay in a processor's cache.
LANES = 50_000


@dataclass(frozen=True)
class Vocabulary:
    """Tokens end to end in ``blob``, and the rank of every pair that merges.

    Its size is that of the rank file, so it is broadcast."""

    blob: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token that two tokens make together, or NO_PAIR."""
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.merged[at], NO_PAIR)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a local file of lines "base64 token, space, rank"."""
    with open(path, "rb") as lines:
        return vocabulary({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())})


def vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    pairs = {
        (ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    }
    keys = np.array(sorted(pairs) or [-1], dtype=np.int64)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.array([len(t) for t in tokens], dtype=np.int64)
    return Vocabulary(
        blob=np.frombuffer(b"".join(tokens), dtype=np.uint8),
        starts=np.cumsum(lengths) - lengths,
        lengths=lengths,
        byte_ids=np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64),
        pairs=keys,
        merged=np.array([pairs.get(int(k), 0) for k in keys], dtype=np.int64),
    )


def _merge_all(parts: np.ndarray, words: Vocabulary) -> np.ndarray:
    """Merge rows of token ids, padded with -1 to a power of two, in place.

    Merged-away positions become -1, so the ids left in a row are its tokens.
    """
    rows, width = parts.shape
    place = np.arange(width)
    after = np.broadcast_to(place + 1, parts.shape).copy()
    before = np.broadcast_to(place - 1, parts.shape).copy()
    tree = np.full((rows, 2 * width), NO_PAIR)
    ranks = words.rank(parts[:, :-1], parts[:, 1:])
    # rank first, then position: the minimum is the leftmost pair of the lowest rank
    tree[:, width : 2 * width - 1] = np.where(ranks == NO_PAIR, NO_PAIR, ranks * width + place[:-1])
    for level in range(width.bit_length() - 2, -1, -1):
        at = np.arange(1 << level, 2 << level)
        tree[:, at] = np.minimum(tree[:, 2 * at], tree[:, 2 * at + 1])
    row = np.flatnonzero(tree[:, 1] != NO_PAIR)
    while len(row):
        merged, left = np.divmod(tree[row, 1], width)
        right = after[row, left]
        beyond, earlier = after[row, right], before[row, left]
        parts[row, left], parts[row, right] = merged, -1
        after[row, left] = beyond
        inside = beyond < width
        before[row[inside], beyond[inside]] = left[inside]
        follower = np.where(inside, parts[row, np.minimum(beyond, width - 1)], -1)
        leader = np.where(earlier >= 0, parts[row, np.maximum(earlier, 0)], -1)
        new_left, new_earlier = words.rank(merged, follower), words.rank(leader, merged)
        tree[row, width + right] = NO_PAIR
        tree[row, width + left] = np.where(new_left == NO_PAIR, NO_PAIR, new_left * width + left)
        has = earlier >= 0
        tree[row[has], width + earlier[has]] = np.where(new_earlier == NO_PAIR, NO_PAIR, new_earlier * width + earlier)[has]
        lane = np.concatenate([row, row, row[has]])
        node = np.concatenate([left, right, earlier[has]]) + width
        while node[0] > 1:
            node >>= 1
            tree[lane, node] = np.minimum(tree[lane, 2 * node], tree[lane, 2 * node + 1])
        row = row[tree[row, 1] != NO_PAIR]
    return parts


def encode_pieces(pieces: list[bytes], words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces end to end, and how many each piece has."""
    lengths = np.array([len(p) for p in pieces], dtype=np.int64)
    ids = words.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    begins = np.cumsum(lengths) - lengths
    left = np.ones(len(ids), dtype=bool)
    widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
    for width in np.unique(widths):
        group = np.flatnonzero((widths == width) & (lengths > 1))
        for some in np.array_split(group, max(1, len(group) * int(width) // LANES)):
            parts = np.full((len(some), width), -1, dtype=np.int64)
            filled = np.arange(width) < lengths[some][:, None]
            at = gather_runs(begins[some], lengths[some])
            parts[filled] = ids[at]
            parts = _merge_all(parts, words)
            ids[at] = parts[filled]
            left[at] = parts[filled] >= 0
    counts = np.add.reduceat(left, begins, dtype=np.int64) if len(pieces) else lengths
    return ids[left], counts


class _Encoder:
    """Encodes texts, remembering the pieces met so far up to a fixed number."""

    def __init__(self, words: Vocabulary, split: str, most: int = 500_000):
        self.words, self.split, self.most = words, regex.compile(split), most
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and how many each text has."""
        if len(self.codes) > self.most:
            self.forget()
        codes, known = self.codes, len(self.codes)
        found = [self.split.findall(text) if text else [] for text in texts.to_pylist()]
        for pieces in found:
            for piece in pieces:
                if piece not in codes:
                    codes[piece] = len(codes)
        used = np.fromiter(map(codes.__getitem__, chain.from_iterable(found)), np.int64)
        ids, counts = encode_pieces([piece.encode() for piece in islice(codes, known, None)], self.words)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.counts = np.concatenate([self.counts, counts])
        lengths = self.counts[used]
        flat = self.ids[gather_runs((np.cumsum(self.counts) - self.counts)[used], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, found)])]
        return flat, np.diff(ends)


def encoder(spark: SparkSession, words: Vocabulary, split: str = SPLIT):
    """A column function from text to its token ids; a null text has none."""
    shared = spark.sparkContext.broadcast(words)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = _Encoder(shared.value, split)
        for texts in batches:
            done = [own.encode(part) for part in slices(texts)]
            yield _lists([d[0] for d in done], [d[1] for d in done])

    return encode


def decoder(spark: SparkSession, words: Vocabulary):
    """A column function from token ids to the bytes they stand for; null ids stand for none."""
    shared = spark.sparkContext.broadcast(words)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = ids.flatten().to_numpy(zero_copy_only=False)
        counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        vocabulary = shared.value
        ends = np.concatenate([[0], np.cumsum(vocabulary.lengths[tokens])])[np.concatenate([[0], np.cumsum(counts)])]
        pieces = []
        # decoded a few million tokens at a time, as the index of a byte takes eight
        for begin in range(0, len(tokens), 1_000_000):
            some = tokens[begin : begin + 1_000_000]
            pieces.append(vocabulary.blob[gather_runs(vocabulary.starts[some], vocabulary.lengths[some])])
        flat = np.concatenate(pieces) if pieces else np.zeros(0, np.uint8)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])

    return decode


def _lists(values: list[np.ndarray], counts: list[np.ndarray]) -> pa.Array:
    lengths = np.concatenate([np.zeros(1, np.int64), *counts])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths).astype(np.int32)), pa.array(np.concatenate([np.zeros(0, np.int32), *values])))
