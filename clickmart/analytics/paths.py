"""Session path analysis: transitions between event types and between products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from clickmart.analytics.sessions import filter_session_events
from clickmart.functions.events import sum_or_zero
from clickmart.functions.times import seconds_between
from clickmart.operators.graphs import propagate
from clickmart.operators.joins import lookup_join
from clickmart.operators.sequences import time_chunk, with_next_row
from clickmart.schemas import (
    CART_EVENT,
    PURCHASE_EVENT,
    REMOVE_FROM_CART_EVENT,
    VIEW_EVENT,
)
from clickmart.workspace import materialize

# Tie-break order for events with the same timestamp.
FUNNEL_STAGES = (VIEW_EVENT, CART_EVENT, REMOVE_FROM_CART_EVENT, PURCHASE_EVENT)
START, END = "start", "end"


def compute_event_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, probability and mean duration of each event type transition, including "start" and "end"."""
    current_type = _stage_name(col("stage"))
    next_type = coalesce(_stage_name(col("next.stage")), lit(END))

    def make_transition(
        source: Column, target: Column, count: Column, seconds: Column
    ) -> Column:
        return struct(
            source.alias("from_type"),
            target.alias("to_type"),
            count.alias("n"),
            seconds.alias("seconds"),
        )

    transitions = array(
        make_transition(
            lit(START), current_type, col("is_first").cast("int"), lit(None)
        ),
        make_transition(current_type, current_type, col("count") - 1, lit(0.0)),
        make_transition(
            current_type,
            next_type,
            lit(1),
            seconds_between("event_time", "next.event_time"),
        ),
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_type"))
    return (
        _build_session_steps(_get_events_with_stage(events, *FUNNEL_STAGES), ["stage"])
        .select(inline(transitions))
        .filter(col("n") > 0)
        .groupBy("from_type", "to_type")
        .agg(
            F.sum("n").alias("transitions"),
            (F.sum("seconds") / F.sum("n")).alias("mean_seconds"),
        )
        .withColumn("probability", col("transitions") / total_outgoing)
        .select("from_type", "to_type", "transitions", "probability", "mean_seconds")
    )


def compute_product_pagerank(
    events: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute product PageRank, weighting edges by how often one product is viewed directly after another.

    The uniform (teleport) component of the score is stored in a virtual node whose edges propagate its
    contribution. Every iteration is then the same join and sum, with no global total to collect in between.
    """
    next_product = col("next.product_id")
    # Views with no outgoing edge get a null target, so every viewed product appears as a source.
    transitions = materialize(
        _build_session_steps(filter_session_events(events, VIEW_EVENT), ["product_id"])
        .groupBy(
            "product_id",
            when(next_product != col("product_id"), next_product).alias("target"),
        )
        .agg(F.count(when(next_product != col("product_id"), 1)).alias("hops"))
    )
    products = materialize(
        transitions.groupBy("product_id").agg(F.sum("hops").alias("out_weight"))
    )
    num_products = max(products.count(), 1)
    teleport_node = lit("everywhere")
    edges = lookup_join(
        transitions.dropna(subset=["target"]), products, "product_id"
    ).withColumn("weight", damping * try_divide("hops", "out_weight"))
    teleport_edges = edges.groupBy("target").agg(F.sum("weight").alias("weight"))
    teleport_weight = (
        when(col("out_weight") > 0, 1 - damping).otherwise(1.0) / num_products
    )
    graph = (
        edges.select(_product_node("product_id"), _product_node("target"), "weight")
        .union(teleport_edges.select(teleport_node, _product_node("target"), "weight"))
        .union(
            products.select(_product_node("product_id"), teleport_node, teleport_weight)
        )
        .union(products.agg(teleport_node, teleport_node, F.sum(teleport_weight)))
        .toDF("source", "target", "weight")
    )
    scores = propagate(
        graph,
        _create_single_node_df(events, teleport_node, 1 / num_products),
        iterations,
    )
    teleport_score = (
        scores.filter(col("node") == teleport_node).agg(F.sum("value")).scalar()
    )
    in_weights = (
        transitions.dropna()
        .groupBy(col("target").alias("product_id"))
        .agg(F.sum("hops").alias("in_weight"))
    )
    return (
        products.join(in_weights, "product_id", "left")
        .join(scores, _product_node("product_id") == col("node"), "left")
        .select(
            "product_id",
            zeroifnull("in_weight").alias("in_weight"),
            (teleport_score + zeroifnull("value")).alias("score"),
        )
    )


def compute_purchase_probability(events: DataFrame, max_steps: int = 10) -> DataFrame:
    """Compute the probability of reaching a session's first purchase within ``max_steps`` events of each state.

    Sessions are modelled as a Markov chain over (product, stage) states that terminates at a purchase or session end.
    """
    first_purchases = materialize(
        filter_session_events(events, PURCHASE_EVENT)
        .groupBy("user_session")
        .agg(F.min("event_time").alias("bought_at"))
    )
    bought_at = col("bought_at")
    purchase_node = lit(PURCHASE_EVENT)
    visits = lookup_join(
        _get_events_with_stage(events, VIEW_EVENT, CART_EVENT, REMOVE_FROM_CART_EVENT),
        first_purchases,
        "user_session",
        "left",
    ).filter(bought_at.isNull() | (col("event_time") <= bought_at))
    target = coalesce(
        _state_node("next.stage", "next.product_id"),
        when(bought_at.isNotNull(), purchase_node),
    )
    transitions = materialize(
        _build_session_steps(visits, ["stage", "product_id"], carry=["bought_at"])
        .groupBy(
            "product_id",
            "stage",
            _state_node("stage", "product_id").alias("source"),
            target.alias("target"),
        )
        .agg(F.count("*").alias("moves"), F.sum("count").alias("visits"))
    )
    states = materialize(
        transitions.groupBy("product_id", "stage", "source").agg(
            F.sum("visits").alias("visits"),
            sum_or_zero(col("visits") - col("moves")).alias("stays"),
        )
    )
    edges = lookup_join(
        transitions.drop("visits").dropna(subset=["target"]),
        states.select("source", "visits"),
        "source",
    )
    # Reverse the edges so that probability propagates from each state back to its predecessors.
    graph = (
        edges.select("target", "source", col("moves") / col("visits"))
        .union(
            states.filter(col("stays") > 0).select(
                "source", "source", col("stays") / col("visits")
            )
        )
        .union(
            _create_single_node_df(events, purchase_node, 1.0).select(
                "node", "node", "value"
            )
        )
        .toDF("source", "target", "weight")
    )
    probabilities = propagate(
        graph, _create_single_node_df(events, purchase_node, 1.0), max_steps
    )
    return states.join(probabilities, col("source") == col("node"), "left").select(
        "product_id",
        _stage_name(col("stage")).alias("event_type"),
        "visits",
        least(zeroifnull("value"), lit(1.0)).alias("probability"),
    )


def _get_events_with_stage(events: DataFrame, *event_types: str) -> DataFrame:
    stage = coalesce(
        *(
            when(col("event_type") == name, index)
            for index, name in enumerate(FUNNEL_STAGES)
        )
    )
    return filter_session_events(events, *event_types).withColumn("stage", stage)


def _stage_name(stage: Column) -> Column:
    return get(lit(list(FUNNEL_STAGES)), stage)


def _build_session_steps(
    events: DataFrame, tiebreak_cols: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Collapse duplicate events into a ``count`` and attach each session's next row by time and ``tiebreak_cols``."""
    order_cols = ["event_time", *tiebreak_cols]
    event_counts = events.groupBy("user_session", *order_cols, *carry).count()
    return with_next_row(
        event_counts, ["user_session"], order_cols, time_chunk("event_time")
    )


def _product_node(product_col: str) -> Column:
    return concat(lit("product:"), product_col)


def _state_node(stage_col: str, product_col: str) -> Column:
    return concat(col(stage_col).cast("string"), lit(":"), product_col)


def _create_single_node_df(df: DataFrame, node: Column, value: float) -> DataFrame:
    return df.sparkSession.range(0, 1, numPartitions=1).select(
        node.alias("node"), lit(value).alias("value")
    )
