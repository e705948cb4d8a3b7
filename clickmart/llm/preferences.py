"""Formatting pairs of conversations for preference training. Built-in functions only.

The turns that the chosen and the rejected conversation begin with are rendered once, as the prompt. What follows on
each side is its completion, with a mask over the parts that the loss is taken on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from clickmart.llm.steps import enrich_from_lookup, job_steps

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, its role, ``separator``, its text and ``closing``. The defaults are those of ChatML.

    The loss is taken on the text and the closing of the turns of ``trained_role``.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Pair two tables of (conv_id, turn, role, text) by ``conv_id``, and render each pair.

    The columns are conv_id, part, prompt_turns, prompt, chosen, chosen_mask, rejected and rejected_mask. A mask lists
    the (start, stop) character ranges of its completion that are trained on. So that no task must hold an endless
    conversation, each ``part_turns`` turn numbers make a ``part`` of their own; the parts' texts join up in order.

    Turns are ordered by number, null first, and ties by role and text. Repeated rows count once. A null role or text is
    empty, and the rows with a null id are one conversation. A side that is missing, or ends within the prompt, has an
    empty completion. Other columns are ignored. No rows give no rows.
    """
    turns = _prepare_turns(chosen, "chosen", part_turns).union(
        _prepare_turns(rejected, "rejected", part_turns)
    )
    with job_steps(chosen.sparkSession, "preferences") as steps:
        long = steps.store(turns.filter(col("part") > 0).select("key").distinct())
        forked = _compare_parts(turns.join(long.lookup(), "key", "left_semi")).filter(
            col("fork").isNotNull()
        )
        forks = steps.keep(forked.groupBy("key").agg(F.min("part").alias("part")))

    def prompt_turns(first_fork: Column) -> dict[str, Column]:
        common = coalesce("fork", size("chosen"))
        return {
            "prompt_turns": when(col("part") > first_fork["part"], 0).otherwise(common)
        }

    shared = col("prompt_turns")
    parts = enrich_from_lookup(
        _compare_parts(turns), col("key"), forks, prompt_turns
    ).withColumns(
        {
            "prompt": F.slice("chosen", 1, shared),
            **{side: F.slice(side, shared + 1, size(side)) for side in SIDES},
        }
    )
    completions = (
        column
        for side in SIDES
        for column in (
            _render_turns(side, template).alias(side),
            _mask(side, template).alias(f"{side}_mask"),
        )
    )
    return parts.select(
        "key.conv_id",
        "part",
        shared,
        _render_turns("prompt", template).alias("prompt"),
        *completions,
    )


def _prepare_turns(rows: DataFrame, side: str, part_turns: int) -> DataFrame:
    number = col("turn").cast("bigint")
    said = struct(
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        )
    )
    return rows.select(
        struct("conv_id").alias("key"),
        greatest(floor(number / part_turns), lit(0)).alias("part"),
        lit(side).alias("side"),
        struct(number.alias("number"), said.alias("said")).alias("turn"),
    )


def _compare_parts(turns: DataFrame) -> DataFrame:
    """Both sides' turns in each part, and as ``fork`` how many of them agree before one differs; null if none does."""
    own_turns = {side: when(col("side") == side, col("turn")) for side in SIDES}
    sides = (
        sort_array(collect_set(turn))["said"].alias(side)
        for side, turn in own_turns.items()
    )
    agreements = zip_with(*SIDES, lambda one, other: one.eqNullSafe(other))
    fork = nullif(array_position(agreements, False), lit(0)).cast("int") - 1
    return turns.groupBy("key", "part").agg(*sides).withColumn("fork", fork)


def _render_turns(turns: str, template: ChatTemplate) -> Column:
    opening, separator, closing = map(
        lit, (template.opening, template.separator, template.closing)
    )
    written = transform(
        turns,
        lambda turn: concat(opening, turn["role"], separator, turn["text"], closing),
    )
    return array_join(written, "")


def _mask(turns: str, template: ChatTemplate) -> Column:
    """The trained ranges, from the lengths of the turns, so that markers inside a text cannot shift them."""

    def passed(so_far: Column, turn: Column) -> Column:
        start = (
            so_far["end"]
            + len(template.opening + template.separator)
            + length(turn["role"])
        )
        stop = start + length(turn["text"]) + len(template.closing)
        longer = array_append(
            so_far["ranges"], struct(start.alias("start"), stop.alias("stop"))
        )
        ranges = when(turn["role"] == template.trained_role, longer).otherwise(
            so_far["ranges"]
        )
        return struct(stop.alias("end"), ranges.alias("ranges"))

    nothing = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start: int, stop: int>>").alias("ranges"),
    )
    return aggregate(turns, nothing, passed)["ranges"]
