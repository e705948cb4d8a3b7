"""SimHash fingerprints of word windows, and their multi-index keys, as built-in expressions.

Each bit of a fingerprint is the majority of that bit among the hashes of the window's words (Charikar, "Similarity
estimation techniques from rounding algorithms", 2002). All 64 votes are counted at once by a circuit of adders on whole
64-bit values, which compiles to a few machine instructions per word. Windows with the same start share its first part.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sequence,
    transform,
    xxhash64,
)

_FINGERPRINT_BITS = 64


def compute_window_fingerprints(
    rows: DataFrame, widths: Sequence[int], stride: int
) -> DataFrame:
    """Replace the array ``words`` with (start, width, fingerprint) for each of ``widths``, every ``stride`` words.

    A window that reaches past the last word has blank votes for the rest.
    """
    carried = rows.drop("words").columns
    hashed = rows.select(
        *carried, transform("words", lambda word: xxhash64(word)).alias("hashes")
    )
    last_start = greatest(array_size("hashes") - min(widths), lit(0))
    started = hashed.withColumn(
        "start", explode(sequence(lit(0), last_start, lit(stride)))
    )

    counter, windows = _BitSlicedCounter(), []
    for counted, width in pairwise([0, *sorted(widths)]):
        counter.add(
            [
                f"coalesce(get(hashes, start + {place}), 0L)"
                for place in range(counted, width)
            ]
        )
        windows.append(counter.at_least(width // 2 + 1))
    loads, *adders = counter.layers
    # A generator begins a new method of compiled code. Loads and adders in one would be too long for the JIT compiler.
    started = started.selectExpr("*", *loads).withColumn(
        "start", explode(array("start"))
    )
    for layer in adders:
        started = started.selectExpr("*", *layer)
    sized = started.select(
        *carried,
        "start",
        posexplode(array(*map(expr, windows))).alias("size", "fingerprint"),
    )
    return sized.select(
        *carried,
        "start",
        lit(sorted(widths))[col("size")].alias("width"),
        "fingerprint",
    )


def explode_block_keys(radius: int) -> Column:
    """A row for each of ``radius + 1`` blocks of the ``fingerprint``, as a key that also names block and ``width``.

    Fingerprints that differ in at most ``radius`` bits leave some block untouched, and so share a key (Manku, Jain
    and Das Sarma, "Detecting near-duplicates for web crawling", 2007).
    """
    borders = [_FINGERPRINT_BITS * block // (radius + 1) for block in range(radius + 2)]
    blocks = (
        f"shiftleft(shiftrightunsigned(shiftleft(fingerprint, {_FINGERPRINT_BITS - high}), {_FINGERPRINT_BITS - high + low}), 12)"
        f" | shiftleft(width, 6) | {low}"
        for low, high in pairwise(borders)
    )
    return explode(array(*map(expr, blocks)))


class _BitSlicedCounter:
    """Counts, for each of the 64 bit positions, the added values that have it set.

    The count is kept in binary: digit ``k`` is a column whose bits are bit ``k`` of the 64 counts. ``layers`` holds
    the SQL of all columns, each after those that it is computed from.
    """

    def __init__(self) -> None:
        self.layers: list[list[str]] = []
        self._depths: dict[str, int] = {}
        self._digits: defaultdict[int, deque[str]] = defaultdict(deque)

    def add(self, values: Sequence[str]) -> None:
        self._digits[0].extendleft(map(self._column, values))
        digit = 0
        while digit in self._digits:
            terms = self._digits[digit]
            while len(terms) > 1:
                a = terms.popleft()
                b = terms.popleft()
                c = terms.popleft() if terms else "0L"
                terms.append(self._column(f"{a} ^ {b} ^ {c}", a, b, c))
                self._digits[digit + 1].appendleft(
                    self._column(f"({a} & {b}) | ({c} & ({a} | {b}))", a, b, c)
                )
            digit += 1

    def at_least(self, least: int) -> str:
        """SQL for the value whose bits tell which counts have reached ``least``."""
        reached = "-1L"
        for digit, (column,) in self._digits.items():
            reached = f"({column} {'&' if least >> digit & 1 else '|'} {reached})"
        return reached

    def _column(self, formula: str, *inputs: str) -> str:
        name = f"wire_{len(self._depths)}"
        depth = self._depths[name] = 1 + max(
            (self._depths.get(column, -1) for column in inputs), default=-1
        )
        if depth == len(self.layers):
            self.layers.append([])
        self.layers[depth].append(f"{formula} AS {name}")
        return name
