"""Preference pairs for training: one shared prompt, and two completions with masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"


def _segments(turns: Column, trained_role: str) -> Column:
    """Each turn as its header and its content; only a trained role's content is learned."""

    def two(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        header = F.struct(F.concat(F.lit(OPEN), role, F.lit(MIDDLE)).alias("text"), F.lit(False).alias("train"))
        content = F.struct(F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(CLOSE)).alias("text"), (role == trained_role).alias("train"))
        return F.array(header, content)

    return F.flatten(F.transform(turns, two))


def _text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def _mask(segments: Column) -> Column:
    return F.transform(segments, lambda s: F.struct(F.char_length(s["text"]).alias("length"), s["train"].alias("train")))


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair_col: str = "pair_id", trained_role: str = "assistant") -> DataFrame:
    """(pair, n_prompt_turns, prompt, chosen, chosen_mask, rejected, rejected_mask).

    Both inputs have a row for each turn: the pair, ``turn`` (its order), ``role`` and
    ``text``. The prompt is the longest run of turns with which both conversations begin,
    rendered once; each completion is the rest of its conversation. A mask lists stretches of
    the completion as (length in characters, train), in order, adding up to its length.

    Turns that are repeated exactly count once. Different turns with one number follow each
    other by role and text. A null role or text is rendered as empty, and nulls equal each
    other. If two conversations are equal, or one begins the other, a completion is empty. A
    pair found on one side only has an empty prompt and an empty completion for the other.
    Turns whose pair is null form one pair. Other columns are ignored.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        turn = F.struct("turn", "role", "text")
        return df.select(pair_col, F.lit(name).alias("side"), turn.alias("one"))

    both = side(chosen, "chosen").unionByName(side(rejected, "rejected"))
    turns = both.groupBy(pair_col).agg(
        *[F.array_sort(F.collect_set(F.when(F.col("side") == s, F.col("one")))).alias(s) for s in ("chosen", "rejected")]
    )
    same = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]) & a.isNotNull() & b.isNotNull())
    differs = F.array_position(same, False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int")
    split = turns.withColumn("n_prompt_turns", shared)

    def rest(name: str) -> Column:
        return _segments(F.slice(F.col(name), F.col("n_prompt_turns") + 1, F.size(name)), trained_role)

    return split.select(
        pair_col,
        "n_prompt_turns",
        _text(_segments(F.slice("chosen", F.lit(1), F.col("n_prompt_turns")), trained_role)).alias("prompt"),
        *[part for s in ("chosen", "rejected") for part in (_text(rest(s)).alias(s), _mask(rest(s)).alias(f"{s}_mask"))],
    )
