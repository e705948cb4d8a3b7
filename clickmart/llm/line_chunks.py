"""Removing repeated runs of lines, found by content-defined chunking. Built-in functions only.

A chunk ends after a line where a rolling hash of the last few lines is a multiple of a fixed number, unless that would
leave a chunk too short, as Muthitacharoen, Chen and Mazières do for bytes ("A low-bandwidth network file system",
2001). The hash depends on nothing but those lines, so wherever the copies of a passage stand, they are cut in the same
places from their first common border to their last.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from clickmart.llm.steps import enrich_from_lookup, document_key, job_steps, skew_join


@dataclass(frozen=True)
class ChunkingConfig:
    """The hash rolls over ``window_lines``, and proposes a border after one line in ``mean_lines``.

    A border needs ``min_lines`` since the last one and as many before the end of the text. Blank lines do not count.
    """

    window_lines: int = 2
    mean_lines: int = 3
    min_lines: int = 2


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove from ``text`` every multi-line chunk whose bytes stand at an earlier place in the corpus.

    Places are ordered by ``doc_id`` (null first), by a hash of the text where ids tie, and by line; the first stays.
    Lines end at line feeds, and those that remain are joined by them. Every row is returned, with ``n_chunks_removed``
    and ``n_lines_removed``. Null and empty texts stay as they are, and a text that loses all lines becomes empty. Rows
    that are equal in id and text are one document and get the same result. Columns with the two names are replaced,
    and all others are kept.

    Every line of a text of ``min_lines`` or more lies in a chunk, so a later copy of such a text loses all its lines.
    """
    chunks = line_chunks(docs, chunking).withColumn("digest", xxhash64("content"))
    with job_steps(docs.sparkSession, "line-chunks") as steps:
        # Digests find the suspects, so that the bytes of a chunk that stands only once are never compared.
        repeated = steps.store_counts(
            chunks.groupBy("digest").count().filter(col("count") > 1)
        )
        suspects = steps.store(skew_join(chunks, repeated, "digest").drop("count")).rows
        firsts = suspects.groupBy("digest", "content").agg(
            F.min(struct("key", "start")).alias("first")
        )
        later = suspects.join(firsts.select("first.*"), ["key", "start"], "left_anti")
        in_order = sort_array(collect_set(struct("start", "stop")))
        cuts = steps.keep(later.groupBy("key").agg(in_order.alias("cuts")))
    return enrich_from_lookup(
        docs, document_key(), cuts, lambda entry: _remove_line_ranges(entry["cuts"])
    )


def line_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """(key, start, stop, content) of every chunk: the lines from ``start`` up to ``stop``, counted from 0.

    The chunks of a text cover it whole. A text of fewer than ``min_lines`` is no run of lines, and has none.
    """
    lines = col("lines")
    hashes = col("hashes")
    stops = col("stops")

    def proposes_border(stop: Column) -> Column:
        recent = (
            _rotate_left(zeroifnull(get(hashes, stop - 1 - age)), age)
            for age in range(chunking.window_lines)
        )
        rolling = reduce(lambda left, right: left.bitwiseXOR(right), recent)
        return pmod(rolling, lit(chunking.mean_lines)) == 0

    def chunk(stop: Column, number: Column) -> Column:
        start = zeroifnull(get(stops, number - 1))
        own_lines = F.slice(lines, start + 1, stop - start)
        return struct(
            start.alias("start"), stop.alias("stop"), own_lines.alias("lines")
        )

    proposed = transform(sequence(lit(1), array_size(hashes)), proposes_border)
    return (
        docs.select(document_key().alias("key"), _split_lines().alias("lines"))
        .filter(array_size(F.filter(lines, _is_non_blank)) >= chunking.min_lines)
        .withColumn("hashes", transform(lines, lambda line: xxhash64(line)))
        .withColumn("stops", _chunk_boundaries(lines, proposed, chunking.min_lines))
        .select("key", inline(transform(stops, chunk)))
        .select(
            "key",
            "start",
            "stop",
            array_join(lines, "\n").cast("binary").alias("content"),
        )
    )


def _chunk_boundaries(lines: Column, proposed: Column, min_lines: int) -> Column:
    """Where chunks end: after the last line, and after each ``proposed`` one that leaves ``min_lines`` on both sides.

    Each border depends on the one before. A fold would copy its array of borders at every step, so a regular expression
    walks once over an outline of the text instead: "x" for a line that is not blank, and after every line "?" if a
    border is proposed or else "-". It turns the "?" that it accepts into "|".
    """

    def outlined(line: Column, is_proposed: Column) -> Column:
        return concat(
            when(_is_non_blank(line), "x").otherwise(""),
            when(is_proposed, "?").otherwise("-"),
        )

    enough = f"(?:[^x]*+x){{{min_lines}}}"
    outline = array_join(zip_with(lines, proposed, outlined), "")
    accepted = regexp_replace(outline, rf"\G({enough}[^?]*+)\?(?={enough})", "$1|")
    endings = regexp_extract_all(regexp_replace(accepted, ".$", "|"), lit("[^x]"), 0)
    return array_compact(
        transform(endings, lambda ending, number: when(ending == "|", number + 1))
    )


def _remove_line_ranges(cuts: Column) -> dict[str, Column]:
    """The text without the ascending line ranges ``cuts``, and how much they hold."""
    starts = concat(array(lit(0)), cuts["stop"])

    def remaining(lines: Column) -> Column:
        stops = concat(cuts["start"], array(size(lines)))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )
        )

    # The array of one element binds the lines to a name, so that the text is split once and not for every cut.
    shortened = array_join(transform(array(_split_lines()), remaining)[0], "\n")
    lost_lines = aggregate(
        cuts, lit(0), lambda lost, cut: lost + cut["stop"] - cut["start"]
    )
    return {
        "text": when(cuts.isNull(), col("text")).otherwise(shortened),
        "n_chunks_removed": zeroifnull(array_size(cuts)),
        "n_lines_removed": zeroifnull(lost_lines),
    }


def _split_lines() -> Column:
    return split("text", "\n")


def _is_non_blank(line: Column) -> Column:
    return btrim(line, lit(" \t\r")) != ""


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )
