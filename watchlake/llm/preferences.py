"""Format preference pairs as a shared prompt and two completions with loss masks, without UDFs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.operators.keyed import KeySet, join_lookup

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``opening``, role, ``after_role``, text, ``closing``, ``separator``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        suffix = F.lit(self.closing + self.separator)
        texts = F.transform(
            turns, lambda turn: F.concat(self.header(turn), turn["text"], suffix)
        )
        return F.array_join(texts, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as spans of ``render(turns)``.

        Each span covers the text and closing marker of a ``trained_role`` turn.
        """

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self.header(turn))
            end = start + F.length(turn["text"]) + len(self.closing)
            extended = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, extended).otherwise(
                acc["spans"]
            )
            return F.struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        initial_state = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial_state, add_turn)["spans"]


CHAT_ML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHAT_ML,
    *,
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render conversation pairs from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The longest common prefix of turns, compared by role and text, is rendered once as ``prompt``,
    with its turn count in ``prompt_turns``. The remaining turns become the ``chosen`` and
    ``rejected`` completions. Their loss masks, ``chosen_mask`` and ``rejected_mask``, are
    zero-based, end-exclusive code point spans. A row is ``trainable`` if both masks are non-empty,
    which excludes pairs whose sides are identical or where one is missing.

    Each pair produces one row with ``part`` 0. Turns numbered ``turns_per_row`` or higher overflow
    into further parts, so conversations can be any length. Concatenate the parts' prompts and
    completions in order to reassemble the pair.

    Turns are deduplicated and sorted by number (nulls first), role and text. Null text is treated
    as empty, a null role defaults to the template's ``missing_role``, and a null ``conv_id`` is a
    valid key. Other columns are ignored, and empty inputs produce empty output.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be positive")
    turn_number = F.col("turn").cast("bigint")
    entry = F.struct(
        turn_number.alias("turn"),
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    part = F.floor(F.greatest(turn_number, F.lit(0)) / turns_per_row)
    chosen_entries, rejected_entries = (
        turns.select(
            "conv_id",
            part.alias("part"),
            F.lit(side).alias("side"),
            entry.alias("entry"),
        )
        for side, turns in zip(_SIDES, (chosen, rejected), strict=True)
    )
    entries = chosen_entries.unionByName(rejected_entries)

    # Only multi-part conversations need a lookup across parts to find their first divergence.
    parts = _find_divergence(entries)
    multipart_keys = KeySet(entries.filter("part > 0"), "conv_id")
    divergent_part = F.when(F.col("fork") > 0, F.col("part"))
    if multipart_keys.is_empty():
        parts = parts.withColumn("fork_part", divergent_part)
    else:
        divergences = (
            _find_divergence(multipart_keys.keep(entries))
            .groupBy("conv_id")
            .agg(F.min(divergent_part).alias("at"))
        )
        parts = join_lookup(parts, divergences, ["conv_id"])
        parts = parts.withColumn("fork_part", F.coalesce("at", divergent_part))
    prompt_turns = (
        F.when(F.col("part") > F.col("fork_part"), 0)
        .when(F.col("part") == F.col("fork_part"), F.col("fork") - 1)
        .otherwise(F.size("chosen"))
    )
    with_prompt_turns = parts.withColumn("prompt_turns", prompt_turns)

    completions = {
        side: F.slice(side, F.col("prompt_turns") + 1, F.size(side)) for side in _SIDES
    }
    return with_prompt_turns.select(
        "conv_id",
        "part",
        "prompt_turns",
        template.render(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in _SIDES),
        *(template.mask(completions[side]).alias(f"{side}_mask") for side in _SIDES),
    ).withColumn(
        "trainable", F.least(F.size("chosen_mask"), F.size("rejected_mask")) > 0
    )


def _find_divergence(entries: DataFrame) -> DataFrame:
    """Collect each part's chosen and rejected turns and find where they diverge.

    ``fork`` is the one-based index of the first differing turn, or 0 if there is none.
    """
    sorted_turns = [
        F.array_sort(
            F.collect_set(F.when(F.col("side") == side, F.col("entry")))
        ).alias(side)
        for side in _SIDES
    ]
    differs = F.zip_with(
        *_SIDES, lambda a, b: ~(a.role.eqNullSafe(b.role) & (a.text == b.text))
    )
    parts = entries.groupBy("conv_id", "part").agg(*sorted_turns)
    return parts.withColumn("fork", F.array_position(differs, True).cast("int"))
