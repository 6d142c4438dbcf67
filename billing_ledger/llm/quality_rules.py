"""Quality rules kept as a ledger: every rule is evaluated once per document,
its outcome stored as one bit beside the measurements, and policies are then
bit masks over the stored ledger.

A new policy, or the question "what would we keep without this rule", needs no
second look at the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billing_ledger.llm.columns import bind

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[ \t-\r]+"
MEASUREMENTS = ("n_words", "word_chars", "n_repeat_words", "n_lines", "n_dup_lines", "n_symbols", "n_exclaimed")

# Rule name -> whether a document fails it, by its measurements. A rule's bit is
# its position in this list, so new rules go to the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    # a heading repeated below a short text is no fault
    "duplicate_lines": lambda m: (m["n_dup_lines"] >= 3) & (10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
    "shouting": lambda m: 10 * m["n_exclaimed"] > 3 * m["n_words"],
}

# Policy version -> the rules that reject a document under it.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_windows"),
    2: tuple(RULES),
}


def mask(rules: Sequence[str]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in set(rules))


def _windows(words: Column) -> Column:
    """Hashes of the three-word windows of a text, in order."""
    return F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, k: F.xxhash64(word, F.get(words, k + 1), F.get(words, k + 2)),
    )


def _sorted_if_repeated(windows: Column) -> Column:
    """Windows with their positions, equal ones side by side; null where all differ."""
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k")))),
    )


def _repeated(ordered: Column) -> Column:
    """Positions of the windows that equal a neighbour, in text order."""
    same = F.filter(
        ordered,
        lambda w, k: F.coalesce(w["h"] == F.get(ordered, k - 1)["h"], F.lit(False))
        | F.coalesce(w["h"] == F.get(ordered, k + 1)["h"], F.lit(False)),
    )
    return F.sort_array(F.transform(same, lambda w: w["k"]))


def _covered(positions: Column) -> Column:
    """Words covered by three-word windows starting at sorted ``positions``."""
    steps = F.transform(
        positions, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(positions, k + 1) - p, F.lit(3)))
    )
    return F.coalesce(F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step), F.lit(0).cast("long"))


def _measurements(text: Column) -> Column:
    trimmed = F.trim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def repeats(w: Column) -> Column:
        return bind(_windows(w), lambda windows: bind(_sorted_if_repeated(windows), lambda ordered: bind(_repeated(ordered), _covered)))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeats(w).alias("n_repeat_words"),
        )

    def of_lines(line: Column) -> Column:
        return F.struct(
            F.size(line).cast("long").alias("n_lines"),
            (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
        )

    by_word, by_line = bind(words, of_words), bind(lines, of_lines)
    parts = F.struct(by_word.alias("w"), by_line.alias("l"), _count_chars(text, r"[#*$%&|<>]+").alias("s"), _count_chars(text, "!+").alias("e"))
    return bind(
        parts,
        lambda p: F.struct(
            *[p["w"][c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words")],
            *[p["l"][c].alias(c) for c in ("n_lines", "n_dup_lines")],
            p["s"].alias("n_symbols"),
            p["e"].alias("n_exclaimed"),
        ),
    )


def quality(text: Column) -> Column:
    """A struct of a text's measurements and ``failed_rules``, in a single expression.

    A filter on it may be moved below other columns without measuring twice.
    """

    def judged(m: Column) -> Column:
        failed = F.lit(0).cast("long")
        for k, fails in enumerate(RULES.values()):
            failed = failed.bitwiseOR(F.when(fails(m), F.lit(1 << k)).otherwise(F.lit(0)))
        return F.struct(*[m[c].alias(c) for c in MEASUREMENTS], failed.alias("failed_rules"))

    return bind(_measurements(F.coalesce(text, F.lit(""))), judged)


def with_quality(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: the measurements and ``failed_rules``.

    A null or blank text has no words, so it fails ``few_words``. Rows are
    judged one by one, so repeated rows stay and agree. A column already named
    ``into`` is replaced; all other columns pass through untouched.
    """
    return docs.withColumn(into, quality(docs[text]))


def _count_chars(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def passes(failed_rules: Column, policy: int | Sequence[str], policies: Mapping[int, Sequence[str]] = POLICIES) -> Column:
    """Whether a document is kept under a policy version or a list of rules."""
    rules = policies[policy] if isinstance(policy, int) else policy
    return failed_rules.bitwiseAND(F.lit(mask(rules))) == 0


def ablation(ledger: DataFrame, policy: int, into: str = "quality") -> DataFrame:
    """Per rule of a policy: documents failing it, and those only it rejects.

    The ledger is first reduced to one count per distinct set of failed bits
    (at most 2 to the number of rules), so no text and no document row is
    shuffled. An empty ledger gives a zero for every rule.
    """
    rules = POLICIES[policy]
    counts = ledger.groupBy(F.col(into)["failed_rules"].bitwiseAND(F.lit(mask(rules))).alias("failed")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_rule = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(mask([rule]))) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == mask([rule]), F.col("n"))), F.lit(0)).alias("n_only_this"),
        )
        for rule in rules
    ]
    return counts.agg(F.array(*per_rule).alias("rules")).select(F.inline("rules"))
