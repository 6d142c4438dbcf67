"""How likely a text is, by online logistic context mixing.

A text is its words, with A to Z in lower case, and an end. Each is coded as yes-or-no
decisions on the way through a Huffman tree of the frequent words. Each decision is
predicted from several contexts: none, the word before, and the two words before, the
last two hashed into tables of counts taken from the training texts. A longer context
starts from what the shorter one says and moves away from it as it has seen more. The
predictions are mixed in the logistic domain by weights, a set for each degree of
experience with the contexts. The weights are fitted to all training texts, each
decision judged without its own count, and then follow each text as it is read. Words
outside the tree share a leaf, and within it go by their counts. So the probabilities
of all that can come next add up to one.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billing_ledger.llm.arrays import gather_runs, slices
from billing_ledger.llm.words import WHITE_SPACE, alphabet, find_words
from billing_ledger.sources.ledger import ensure_checkpoint_dir

FREQUENT_WORDS = 1 << 16
CONTEXTS = 2
SLOT_BITS = 22
PART_SLOTS = 1 << 13
GATES = 16
PRIOR = 4.0
RATE = 2.0
STEP = 8
# how many decisions the plain weights count for when weights are fitted
PLAIN = 100.0
FIT_STEPS = 3
# weights are fitted to log odds rounded to halves, from -8 to 7.5
LEVELS = 32
CELLS = GATES * LEVELS ** (CONTEXTS + 1) * 2
TOKENS_AT_ONCE = 30_000
TEXT_AT_ONCE = 1_000_000

# a byte stands for a count on a logarithmic scale, exact to three in a hundred
_SCALE = 16
_COUNT = np.expm1(np.arange(256) / _SCALE).astype(np.float32)
# of both bytes of a pair: none, a few, some or many cases seen
_FEW_TO_MANY = [0.5, 3.5, 30]
# for all pairs of bytes, then for all without one of their noes, then for all without one of their yeses
_NO = np.concatenate([np.maximum(np.tile(_COUNT, 256) - own, 0) for own in (0, 1, 0)])
_YES = np.concatenate([np.maximum(np.repeat(_COUNT, 256) - own, 0) for own in (0, 0, 1)])
_EXPERIENCE = np.digitize(_NO + _YES, _FEW_TO_MANY).astype(np.int32)
# what the counts say, and how much of what the shorter context says is left beside them
_LEFT = PRIOR / (_NO + _YES + np.float32(PRIOR))
_NO_SHARE, _YES_SHARE = _NO * _LEFT / PRIOR, _YES * _LEFT / PRIOR
# the longest context alone
_PLAIN_WEIGHTS = np.repeat(np.array([[0], [0], [1]], dtype=np.float32), GATES, axis=1)


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words by rising hash, then the end of a text, then all other words;
    and the decisions that lead to each: ``starts`` and ``size`` point into ``nodes`` and ``answers``."""

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    size: np.ndarray
    nodes: np.ndarray
    answers: np.ndarray
    yes: np.ndarray
    no: np.ndarray
    rare_weight: float

    @property
    def end(self) -> int:
        return len(self.hashes)

    def tokens(self, words: np.ndarray) -> np.ndarray:
        """The token of each word hash."""
        if not len(self.hashes):
            return np.ones(len(words), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), self.end - 1)
        return np.where(self.hashes[at] == words, at, self.end + 1)


def build_vocabulary(hashes: np.ndarray, counts: np.ndarray, ends: int, rare_weight: float) -> Vocabulary:
    """A Huffman tree over words that occur ``counts`` times, ends, and the rest of weight ``rare_weight``."""
    order = np.argsort(hashes)
    hashes, counts = hashes[order], np.append(counts[order], ends)
    leaves = len(counts) + 1
    weight = np.zeros(2 * leaves - 1)
    weight[:leaves] = np.append(counts + 1.0, rare_weight)
    parent = np.zeros(2 * leaves - 1, dtype=np.int64)
    side = np.zeros(2 * leaves - 1, dtype=np.uint8)
    heap = [(w, k) for k, w in enumerate(weight[:leaves].tolist())]
    heapq.heapify(heap)
    yes = np.zeros(leaves - 1)
    for node in range(leaves, 2 * leaves - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left] = parent[right] = node
        side[right] = 1
        weight[node] = a + b
        yes[node - leaves] = b / (a + b)
        heapq.heappush(heap, (a + b, node))
    at, paths = np.arange(leaves), []
    while (open_ := at != 2 * leaves - 2).any():
        paths.append((np.flatnonzero(open_), parent[at[open_]] - leaves, side[at[open_]]))
        at = np.where(open_, parent[at], at)
    leaf, nodes, answers = (np.concatenate([p[k] for p in paths]) for k in range(3))
    by_leaf = np.argsort(leaf, kind="stable")
    size = np.bincount(leaf, minlength=leaves)
    return Vocabulary(hashes, counts, np.cumsum(size) - size, size, nodes[by_leaf].astype(np.uint32), answers[by_leaf], yes.astype(np.float32), (1 - yes).astype(np.float32), rare_weight)


def _word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's words."""
    values = alphabet(WHITE_SPACE, lower=True)
    for some in slices(texts, TEXT_AT_ONCE):
        found = find_words(some, values)
        yield from np.split(found.value.view(np.int64), np.searchsorted(found.text, np.arange(1, len(some))))


def _parcels(tokens: list[np.ndarray], most: int = TOKENS_AT_ONCE) -> Iterator[list[np.ndarray]]:
    held, size = [], 0
    for some in tokens:
        held.append(some)
        size += len(some)
        if size > most:
            yield held
            held, size = [], 0
    if held:
        yield held


def _join(tokens: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All tokens end to end, two blanks before each text; the hashed contexts
    at each; where each text starts, and how many tokens it has."""
    size = np.array([len(t) for t in tokens], dtype=np.int64)
    starts = np.cumsum(size + 2) - size
    flat = np.full(int((size + 2).sum()), -1, dtype=np.int64)
    flat[gather_runs(starts, size)] = np.concatenate(tokens)
    said = (flat + 2).astype(np.uint32)
    one = np.concatenate([np.zeros(1, np.uint32), said[:-1]]) * np.uint32(0x85EBCA6B)
    two = (np.concatenate([np.zeros(1, np.uint32), one[:-1]]) ^ one >> np.uint32(13)) * np.uint32(0x2C1B3C6D) + one
    return flat, np.stack([one, two]), starts, size


def _expand(words: Vocabulary, tokens: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slots (a row for each context), nodes and answers of the tokens' decisions, and how many each has."""
    count = words.size[tokens]
    at = gather_runs(words.starts[tokens], count)
    nodes = words.nodes[at]
    mixed = (np.repeat(contexts, count, axis=1) ^ nodes * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x9E3779B1)
    return (mixed >> np.uint32(32 - SLOT_BITS)).astype(np.int64), nodes, words.answers[at], count


def count_contexts(words: Vocabulary, tokens: list[np.ndarray], counts: np.ndarray) -> None:
    """Add the decisions of the texts to ``counts`` (context, and two for each slot: no and yes)."""
    for some in _parcels(tokens):
        flat, contexts, starts, size = _join(some)
        at = gather_runs(starts, size)
        slots, _, answers, _ = _expand(words, flat[at], contexts[:, at])
        for k, own in enumerate(slots):
            np.add.at(counts[k], 2 * own + answers, np.int32(1))


def pack(counts: np.ndarray) -> np.ndarray:
    """Pairs of counts as pairs of bytes in one number; very large ones shrink together to keep their ratio."""
    pairs = counts.reshape(-1, 2)
    return np.rint(np.log1p(pairs / np.maximum(1, pairs.max(axis=1, keepdims=True) / 8e6)) * _SCALE).astype(np.uint8).view(np.uint16).ravel()


def _predict(words: Vocabulary, tokens: np.ndarray, contexts: np.ndarray, table: np.ndarray, counted: bool = False) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """For the tokens' decisions: the log odds by each context, the gate, the answers, and how many each
    token has. Tokens that are ``counted`` in the table are taken out of it for their own decisions."""
    slots, nodes, answers, count = _expand(words, tokens, contexts)
    yes, no = words.yes[nodes], words.no[nodes]
    odds = [np.log(yes / no)]
    gate = np.zeros(len(nodes), dtype=np.int64)
    for k, own in enumerate(slots):
        pair = table[k][own].astype(np.int64)
        if counted:
            pair += (answers + np.int64(1)) << 16
        left = _LEFT[pair]
        yes = _YES_SHARE[pair] + left * yes
        no = _NO_SHARE[pair] + left * no
        odds.append(np.log(yes / no))
        gate = 4 * gate + _EXPERIENCE[pair]
    return odds, gate, answers, count


def count_decisions(words: Vocabulary, tokens: list[np.ndarray], table: np.ndarray, cells: np.ndarray) -> None:
    """Add the decisions of texts counted in ``table`` to ``cells``: how many have each gate, log odds and answer."""
    for some in _parcels(tokens):
        flat, contexts, starts, size = _join(some)
        at = gather_runs(starts, size)
        odds, cell, answers, _ = _predict(words, flat[at], contexts[:, at], table, counted=True)
        for own in odds:
            cell *= LEVELS
            cell += np.clip(2 * own + (LEVELS / 2 + 0.5), 0, LEVELS - 0.5).astype(np.int64)
        np.add.at(cells, 2 * cell + answers, 1)


def cell_sums(cells: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the log-likelihood of counted decisions slopes and bends at these weights, by gate."""
    used = np.flatnonzero(cells)
    gate, *levels, answers = np.unravel_index(used, (GATES, *[LEVELS] * (CONTEXTS + 1), 2))
    odds = [(level - LEVELS // 2) / 2 for level in levels]
    said = 1 / (1 + np.exp(-np.clip(sum(weights[k][gate] * own for k, own in enumerate(odds)), -30, 30)))
    miss, curve = cells[used] * (answers - said), cells[used] * said * (1 - said)
    slope = np.stack([np.bincount(gate, miss * one, GATES) for one in odds], axis=1)
    bend = np.stack([np.stack([np.bincount(gate, curve * one * other, GATES) for other in odds], axis=1) for one in odds], axis=1)
    return slope, bend


def fit_sums(words: Vocabulary, tokens: list[np.ndarray], table: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What cell_sums() gives for texts counted in ``table``."""
    cells = np.zeros(CELLS, dtype=np.int64)
    count_decisions(words, tokens, table, cells)
    return cell_sums(cells, weights)


def newton_step(weights: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
    """Better weights by what cell_sums() gives for all texts together."""
    slope = slope - PLAIN * (weights - _PLAIN_WEIGHTS).T
    return weights + np.linalg.solve(bend + PLAIN * np.eye(len(weights)), slope[:, :, None])[:, :, 0].T


def log_probabilities(words: Vocabulary, tokens: list[np.ndarray], table: np.ndarray, weights: np.ndarray = _PLAIN_WEIGHTS) -> np.ndarray:
    """The log10 probability of each text's tokens; ``table`` has packed counts by context and slot,
    ``weights`` those that each text begins with, by context and gate."""
    order = np.argsort([-len(t) for t in tokens], kind="stable")
    total = np.zeros(len(tokens))
    done = 0
    for some in _parcels([tokens[k] for k in order], 8 * TOKENS_AT_ONCE):
        total[order[done : done + len(some)]] = _score(words, some, table, weights)
        done += len(some)
    return total


def _score(words: Vocabulary, tokens: list[np.ndarray], table: np.ndarray, first_weights: np.ndarray) -> np.ndarray:
    """Reads texts, longest first, side by side and a step at a time, correcting the weights between steps."""
    flat, contexts, starts, size = _join(tokens)
    weights = np.tile(first_weights, len(tokens)).astype(np.float32)
    total = np.zeros(len(tokens))
    for begin in range(0, int(size.max(initial=0)), STEP):
        live = int(np.searchsorted(-size, -begin, side="left"))
        length = np.minimum(size[:live] - begin, STEP)
        at = gather_runs(starts[:live] + begin, length)
        odds, gate, answers, count = _predict(words, flat[at], contexts[:, at], table)
        gate += GATES * np.repeat(np.repeat(np.arange(live), length), count)
        mixed = sum(weights[k][gate] * own for k, own in enumerate(odds))
        sign = answers.astype(np.float32) * 2 - 1
        wrong = np.exp(np.clip(-sign * mixed, -80, 80))
        ends = np.cumsum(np.add.reduceat(count, np.cumsum(length) - length))
        total[:live] += np.add.reduceat(np.log1p(wrong), np.concatenate([[0], ends[:-1]]), dtype=np.float64)
        miss = sign * wrong / (1 + wrong)
        steps = RATE / (np.bincount(gate, minlength=live * GATES) + 100)
        for k, own in enumerate(odds):
            weights[k, : live * GATES] += steps * np.bincount(gate, miss * own, minlength=live * GATES)
    return -total / np.log(10)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a partition's texts, batch by batch."""
    for batch in batches:
        hashes, n = np.unique(np.concatenate([np.zeros(0, np.int64), *_word_hashes(batch.column(0))]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(n.astype(np.int64))], ["word", "n"])


def _with_ends(words: Vocabulary, texts: pa.Array) -> list[np.ndarray]:
    return [np.append(words.tokens(hashes), words.end) for hashes in _word_hashes(texts)]


def _context_counts(words: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The counts of a partition's texts, compressed, in parts of PART_SLOTS slots."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((CONTEXTS, 2 << SLOT_BITS), dtype=np.int32)
        for batch in batches:
            count_contexts(words.value, _with_ends(words.value, batch.column(0)), counts)
        parts = counts.reshape(-1, 2 * PART_SLOTS)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([pa.compress(parts[k].tobytes(), "zstd", asbytes=True) for k in used], pa.binary())], ["part", "counts"])

    return count


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The packed sum of each part's counts, one addition at a time."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = sums.setdefault(part, np.zeros(2 * PART_SLOTS, dtype=np.int64))
            own += np.frombuffer(pa.decompress(counts.as_buffer(), 8 * PART_SLOTS, "zstd"), dtype=np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([pack(own).tobytes() for own in sums.values()], pa.binary())], ["part", "packed"])


def _decision_counts(words: Broadcast, table: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The cells of count_decisions() that a partition's texts use."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            count_decisions(words.value, _with_ends(words.value, batch.column(0)), table.value, cells)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(cells[used])], ["cell", "n"])

    return count


def _fit(lessons: DataFrame, words: Broadcast, table: Broadcast) -> np.ndarray:
    """Weights that suit the lessons, by Newton's method over all of them at once."""
    found = lessons.mapInArrow(_decision_counts(words, table), "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells = np.zeros(CELLS, dtype=np.int64)
    cells[found["cell"].to_numpy()] = found["n"].to_numpy()
    weights = _PLAIN_WEIGHTS.astype(np.float64)
    for _ in range(FIT_STEPS):
        weights = newton_step(weights, *cell_sums(cells, weights))
    return weights.astype(np.float32)


def _scorer(words: Broadcast, table: Broadcast, weights: np.ndarray, total_weight: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores without what the words outside the tree add, and these words with their number."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words.value
        seen = np.append(known.counts, 0)
        for batch in batches:
            tokens, rare, rare_n, base = [], [], [], []
            for hashes in _word_hashes(batch.column(1)):
                own = np.append(known.tokens(hashes), known.end)
                others, n = np.unique(hashes[own[:-1] > known.end], return_counts=True)
                tokens.append(own)
                rare.append(others)
                rare_n.append(n)
                base.append(float(np.log10((seen[own] + 1) / total_weight).sum()))
            outside = np.array([int(n.sum()) for n in rare_n], dtype=np.int64)
            said = log_probabilities(known, tokens, table.value, weights) - outside * np.log10(known.rare_weight)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t) for t in tokens], pa.int64()),
                    pa.array([int((seen[t] > 0).sum()) for t in tokens], pa.int64()),
                    pa.array(base, pa.float64()),
                    pa.array(said, pa.float64()),
                    pa.array(rare, pa.list_(pa.int64())),
                    pa.array(rare_n, pa.list_(pa.int64())),
                ],
                ["of", "n_tokens", "n_known", "base_score", "score", "rare", "rare_n"],
            )

    return score


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of those for which ``learn`` is true.

    Returns doc_id, learn, n_tokens, n_known, train_tokens, base_score, score
    and bits_per_byte, one row per input row. Tokens are the words between white
    space, with A to Z in lower case, and one end per text. base_score is the
    log10 probability by word counts plus one, score the one by context mixing,
    and bits_per_byte what the latter comes to for each byte of the text (null
    without bytes). A null text counts as empty, a null ``learn`` as false.
    Counts and mixing weights come from all training texts.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    said = F.encode(F.coalesce(docs[text], F.lit("")), "UTF-8")
    rows = docs.select(F.struct(docs[doc_id].alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.octet_length(said).alias("bytes")).alias("of"), said.alias("text"))
    lessons = rows.filter("of.learn").select("text")

    counts = lessons.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    ends = lessons.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    tokens, distinct = total.n + ends, total.words + int(ends > 0)
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    hashes, n = frequent["word"].to_numpy(), frequent["n"].to_numpy()
    rare_weight = float(total.n + total.words - (n + 1).sum() + 1)
    words = spark.sparkContext.broadcast(build_vocabulary(hashes, n, ends, rare_weight))

    # the table has the same size for any corpus
    table = np.zeros(CONTEXTS << SLOT_BITS, dtype=np.uint16)
    parts = lessons.mapInArrow(_context_counts(words), "part long, counts binary").repartition("part")
    for row in parts.mapInArrow(_add_up, "part long, packed binary").collect():
        table[row.part * PART_SLOTS : (row.part + 1) * PART_SLOTS] = np.frombuffer(row.packed, dtype=np.uint16)
    shared = spark.sparkContext.broadcast(table.reshape(CONTEXTS, -1))

    weights = _fit(lessons, words, shared)
    kind = rows.schema["of"].dataType.simpleString()
    found = rows.mapInArrow(_scorer(words, shared, weights, tokens + distinct + 1), f"of {kind}, n_tokens long, n_known long, base_score double, score double, rare array<long>, rare_n array<long>")
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    others = found.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("rare_n").alias("times"))))
    others = others.join(counts, "word").groupBy("row").agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return found.join(others, "row", "left").select(
        "of.doc_id",
        "of.learn",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
        F.try_divide(-(F.col("score") + more) * float(np.log2(10)), F.col("of.bytes")).alias("bits_per_byte"),
    )
