"""Synthetic test documents and reference implementations used to verify the operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

# Partially overlapping syllable sets for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku na ni to mi ra an".split(),
    "ör": "ör st en ung ch be ra an ei".split(),
    "ле": "ле ла ми то ст ен ра an ов".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "count",
    "start",
    "row",
    "id",
    "words",
    "lines",
    "part",
    "point",
    "_metadata",
    "a.b",
)


def generate_text(rng: random.Random, n_words: int, language: str = "ka") -> str:
    """Generate ``n_words`` random words of two to four syllables each."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with the operators' internal column names."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id bigint, text string"))


def assert_columns_preserved(df: DataFrame) -> None:
    rows = df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).collect()
    assert {value for row in rows for value in row} == {"mine"}


def smallest_linked(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
