"""Logged conversations are often snapshots: the same chat saved again after
every turn. Only the longest of each is worth keeping.

Every turn gets a hash of all turns up to it. A conversation whose last hash is
also the hash of an earlier turn of another conversation is a prefix of that
one, and an anti-join drops it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 256


def _numbered(turns: DataFrame) -> DataFrame:
    """conv_id, part, n (turn number from 0), role, text.

    Turns are numbered within parts of a conversation, and each part starts
    where the earlier ones end, so a very long conversation is many small groups.
    """
    rows = turns.select(
        "conv_id", F.floor(F.coalesce(F.col("turn"), F.lit(-1)) / TURNS_PER_PART).alias("part"), "turn", "role", "text"
    ).distinct()
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("size"))
    starts = starts.select("conv_id", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    return rows.join(starts, ["conv_id", "part"]).select(
        "conv_id", "part", (F.col("start") + F.row_number().over(within) - 1).alias("n"), "role", "text"
    )


def _prefix_hashes(numbered: DataFrame) -> DataFrame:
    """conv_id, n and two 64-bit hashes of the turns 0 to n.

    The hash of a prefix is the exclusive-or of its turns' hashes, each taken
    with the turn's number, so parts are hashed apart and then combined.
    """
    # a missing value and an empty one are different turns
    turn = [F.col("n"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    hashed = numbered.select(
        "conv_id", "part", "n", F.xxhash64(F.lit("a"), *turn).alias("a"), F.xxhash64(F.lit("b"), *turn).alias("b")
    )
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = hashed.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = before.select("conv_id", "part", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in "ab"])
    so_far = Window.partitionBy("conv_id", "part").orderBy("n")
    return hashed.join(before, ["conv_id", "part"]).select(
        "conv_id", "n", *[F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"{c}0")).alias(c) for c in "ab"]
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and n_turns of the conversations that no longer one continues.

    Of conversations that are equal throughout, the smallest conv_id stays.
    Turns repeated exactly count once; turns with the same number are ordered
    by role and text; rows without a conv_id are ignored.
    """
    prefixes = _prefix_hashes(_numbered(turns.filter("conv_id is not null")))
    lengths = prefixes.groupBy("conv_id").agg(F.max(F.struct("n", "a", "b")).alias("last"))
    whole = lengths.groupBy("last").agg(F.min("conv_id").alias("conv_id")).select("conv_id", "last.n", "last.a", "last.b")
    ends = lengths.select("conv_id", F.col("last.n").alias("last_n"))
    continued = prefixes.join(ends, "conv_id").filter("n < last_n").select("a", "b").distinct()
    return whole.join(continued, ["a", "b"], "left_anti").select("conv_id", (F.col("n") + 1).alias("n_turns"))


def render_turn(role: Column, text: Column) -> Column:
    """One turn in chat markup; markup inside a message is broken up, so a
    message can't pass for a turn."""
    inert = [F.regexp_replace(F.coalesce(c, F.lit(absent)), r"<\|", "< |") for c, absent in ((role, "unknown"), (text, ""))]
    return F.concat(F.lit("<|im_start|>"), inert[0], F.lit("\n"), inert[1], F.lit("<|im_end|>\n"))


def render_chats(turns: DataFrame) -> DataFrame:
    """The maximal conversations as chat text: conv_id, part, n_turns, text.

    A conversation's text is its parts joined in order; most have a single
    part, and long ones are cut between turns so that no row grows without
    bound. A null role is written as 'unknown', a null text as an empty one.
    """
    rows = turns.select("conv_id", "turn", "role", "text")
    kept = _numbered(rows.filter("conv_id is not null")).join(maximal_conversations(rows), "conv_id")
    return (
        kept.groupBy("conv_id", "part", "n_turns")
        .agg(F.sort_array(F.collect_list(F.struct("n", render_turn(F.col("role"), F.col("text")).alias("said")))).alias("said"))
        .select("conv_id", "part", "n_turns", F.array_join("said.said", "").alias("text"))
    )
