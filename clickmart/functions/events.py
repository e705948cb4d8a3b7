"""Predicates, defaults and aggregate expressions for event columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, get, lit, lower, split, when

from clickmart.schemas import PURCHASE_EVENT

# Fallback values for a missing brand or category code.
DEFAULT_BRAND = "unbranded"
DEFAULT_CATEGORY_CODE = "accessories.other"


def normal_brand(brand: Column) -> Column:
    """Lowercase the brand without trimming it, falling back to the default if it is null or empty."""
    return when(brand != "", lower(brand)).otherwise(DEFAULT_BRAND)


def split_category_code(category_code: Column) -> tuple[Column, Column]:
    """Split a dot-separated code into main category and subcategory. The subcategory is null if there is no dot."""
    levels = split(
        when(category_code != "", category_code).otherwise(DEFAULT_CATEGORY_CODE),
        r"\.",
        3,
    )
    return get(levels, 0), get(levels, 1)


def is_event_type(event_type: str) -> Column:
    """Return a null-safe predicate that matches ``event_type`` exactly."""
    return col("event_type").eqNullSafe(event_type)


def has_time() -> Column:
    """Return whether ``event_time`` is non-null."""
    return col("event_time").isNotNull()


def has_session() -> Column:
    """Return a predicate that matches events whose session ID is neither null nor empty."""
    return col("user_session") != ""


def count_event_type(event_type: str) -> Column:
    """Count the events of the given type in each group."""
    return count_if(is_event_type(event_type))


def when_event_type(event_type: str, column: str) -> Column:
    """Return ``column`` for events of the given type, and null otherwise."""
    return when(is_event_type(event_type), col(column))


def sum_or_zero(column: Column | str) -> Column:
    """Sum ``column`` in each group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_sales() -> Column:
    """Sum the purchase prices in each group, in double precision."""
    return sum_or_zero(when_event_type(PURCHASE_EVENT, "price"))
