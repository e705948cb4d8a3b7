"""Finding the documents that quote a benchmark item. Built-in functions only.

Items are sorted into size classes, and every document is fingerprinted in sliding windows of each class's size. A
window that is within a Hamming radius of a window of an item tells where the item would start in the document. From
there, exactly as many words as the item has are compared with it by weighted shingles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from clickmart.llm.simhash import explode_block_keys, compute_window_fingerprints
from clickmart.llm.steps import (
    StepStore,
    MaterializedResult,
    enrich_from_lookup,
    document_key,
    job_steps,
    temp_column_name,
)
from clickmart.operators import joins

# The size classes in words. A wider circuit would outgrow the methods that the JVM compiles.
WINDOW_WIDTHS = (1, 3, 5, 7, 11, 15, 23, 31, 47)
_MIN_STRIDED_WIDTH = 7


@dataclass(frozen=True)
class MatchConfig:
    """A passage quotes an item if their shingles of ``shingle_words`` have a weighted similarity of ``threshold``.

    Windows start every ``stride`` words, and are candidates up to a Hamming distance of ``radius``. The stride loses
    no quotation, as the items are indexed at every offset in windows that leave room for it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 3
    stride: int = 4


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, and ``quotes``: (item_id, similarity, first_word) of each quoted item, the closest first.

    Words are runs of letters and digits, in lower case. The similarity is the weight of the shingles in both over that
    of the shingles in either. A shingle weighs 1, but in an item that shares it with other items, as a stock phrase,
    1 / (1 + ln(items)). An item with fewer words than a shingle is one shingle.

    Null, empty and wordless texts and items match nothing, and an empty benchmark flags nothing. Items with the same
    words are one, under the smallest id. Ties go to the smaller id and the earlier place. Every row is judged on its
    own text, whatever its id. Columns with the two names are replaced, and all others are kept.
    """

    def verdict(entry: Column) -> dict[str, Column]:
        return {
            "contaminated": entry.isNotNull(),
            "quotes": coalesce(entry["quotes"], array()),
        }

    return enrich_from_lookup(
        docs,
        document_key(),
        _find_benchmark_matches(docs, benchmark, matching),
        verdict,
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows, unchanged, that ``flag_contaminated`` does not flag."""
    is_clean = temp_column_name()
    quotes = _find_benchmark_matches(docs, benchmark, matching)
    judged = enrich_from_lookup(
        docs, document_key(), quotes, lambda entry: {is_clean: entry.isNull()}
    )
    return judged.filter(is_clean).drop(is_clean)


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> MaterializedResult:
    """(key, quotes) of the contaminated documents."""
    texts = docs.select(document_key().alias("key"), "text")
    similarity = col("similarity")
    with job_steps(docs.sparkSession, "decontamination") as steps:
        items = steps.store(
            _build_weighted_items(benchmark, matching),
            shortest=F.min("length"),
            longest=F.max("length"),
        )
        places = _find_candidates(texts, items, matching, steps)
        place = struct("item", "start", "length")
        suspects = steps.store(
            places.groupBy("key").agg(collect_set(place).alias("places"))
        )
        passages = (
            texts.join(suspects.lookup(), "key")
            .select("key", "places", _extract_words().alias("words"))
            .select("key", "words", inline("places"))
            .withColumn(
                "first_word",
                greatest(least("start", size("words") - col("length")), lit(0)),
            )
            .withColumn("words", F.slice("words", col("first_word") + 1, col("length")))
            .select(
                "key",
                "item",
                "first_word",
                _extract_shingles(matching).alias("shingles"),
            )
        )
        compared = joins.lookup_join(
            passages, items.rows.drop("words"), "item", "inner", places, items.is_small
        )
        closest = (
            compared.withColumn(
                "similarity", _weighted_jaccard(col("weights"), col("shingles"))
            )
            .groupBy("key", "item")
            .agg(
                F.min(
                    struct((-similarity).alias("distance"), "item_id", "first_word")
                ).alias("quote")
            )
            .filter(-col("quote.distance") >= matching.threshold)
        )
        quotes = transform(
            sort_array(collect_list("quote")),
            lambda quote: struct(
                quote["item_id"],
                (-quote["distance"]).alias("similarity"),
                quote["first_word"],
            ),
        )
        return steps.keep(closest.groupBy("key").agg(quotes.alias("quotes")))


def _build_weighted_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """(item, item_id, words, length, weights) of each distinct item; ``weights`` maps its shingles."""
    items = (
        benchmark.groupBy(_extract_words().alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumns({"item": xxhash64("words"), "length": array_size("words")})
        .filter(col("length") > 0)
    )
    shingles = items.select(
        "item", explode(_extract_shingles(matching)).alias("shingle")
    )
    weights = shingles.groupBy("shingle").agg(
        (1 / (1 + log(count("*")))).alias("weight")
    )
    weighted = map_from_entries(collect_list(struct("shingle", "weight"))).alias(
        "weights"
    )
    return items.join(
        shingles.join(weights, "shingle").groupBy("item").agg(weighted), "item"
    )


def _find_candidates(
    texts: DataFrame, items: MaterializedResult, matching: MatchConfig, steps: StepStore
) -> DataFrame:
    """(key, item, start, length): the words at which an item would start, going by a window within the radius."""
    # The narrowest windows must fit the least that a quotation can leave of the shortest item.
    shortest = max(1, int(items.measures["shortest"] * matching.threshold))
    longest = max(1, items.measures["longest"])
    stride = max(1, min(matching.stride, shortest - _MIN_STRIDED_WIDTH + 1))
    narrowest = max(width for width in WINDOW_WIDTHS if width + stride - 1 <= shortest)
    widths = [
        width for width in WINDOW_WIDTHS if narrowest <= width <= longest - stride + 1
    ]

    # An item is indexed in the class of its half as well, since an edit leaves one half as it was.
    length, width = col("length"), col("width")
    classes = (
        _largest_fitting_width(widths, words - stride + 1)
        for words in (length, (length - 1) / 2)
    )
    index = steps.store(
        compute_window_fingerprints(
            items.rows.select("item", "length", "words"), widths, 1
        )
        .filter(width.isin(*classes) & (col("start") + width <= length))
        .select(
            "item",
            "length",
            "start",
            "fingerprint",
            explode_block_keys(matching.radius).alias("block"),
        )
        .withColumnsRenamed({"start": "offset", "fingerprint": "wanted"})
    )
    windows = compute_window_fingerprints(
        texts.select("key", _extract_words().alias("words")), widths, stride
    )
    probes = windows.select(
        "key",
        "start",
        "fingerprint",
        explode_block_keys(matching.radius).alias("block"),
    )

    def found_in(part: MaterializedResult) -> DataFrame:
        near = probes.join(part.lookup(), "block").filter(
            expr("bit_count(fingerprint ^ wanted)") <= matching.radius
        )
        places = near.select(
            "key", "item", (col("start") - col("offset")).alias("start"), "length"
        )
        return steps.store(places.distinct()).rows

    # The windows are far too many to shuffle, so an index beyond the broadcast limit is searched part by part.
    parts = math.ceil(2 * index.size / joins.BROADCAST_LIMIT_BYTES)
    if parts <= 2:
        return found_in(index)
    part_no = pmod(xxhash64("item", "offset"), lit(parts))
    return reduce(
        DataFrame.union,
        (
            found_in(steps.store(index.rows.filter(part_no == part)))
            for part in range(parts)
        ),
    )


def _largest_fitting_width(widths: Sequence[int], room: Column) -> Column:
    """The widest of ``widths`` that fits into ``room`` words, or else the narrowest."""
    return greatest(lit(widths[0]), *(when(room >= width, width) for width in widths))


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _extract_shingles(matching: MatchConfig) -> Column:
    """The distinct shingles of the column ``words``."""
    firsts = sequence(
        lit(1), greatest(array_size("words") - matching.shingle_words + 1, lit(1))
    )
    return array_distinct(
        transform(
            firsts,
            lambda at: array_join(F.slice("words", at, matching.shingle_words), " "),
        )
    )


def _weighted_jaccard(weights: Column, shingles: Column) -> Column:
    """The weighted Jaccard similarity of an item and a passage."""
    present = map_from_arrays(shingles, array_repeat(lit(1.0), size(shingles)))

    def total(weigh: Callable[[Column, Column], Column]) -> Column:
        terms = map_values(
            map_zip_with(weights, present, lambda _, weight, seen: weigh(weight, seen))
        )
        return aggregate(terms, lit(0.0), lambda so_far, term: so_far + term)

    return total(lambda weight, seen: zeroifnull(weight * seen)) / total(coalesce)
