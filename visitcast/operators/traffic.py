"""Session reports: conversion, the shopping funnel, and approximate audience and engagement metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from visitcast.functions import sessions as S
from visitcast.functions.columns import total
from visitcast.functions.sessions import VISITOR_COL
from visitcast.workspace import (
    checkpoint_dataframe,
    limit_sketch_partitions,
    session_settings,
)

# 2^14 HyperLogLog (HLL) registers give a standard error of 0.8% in at most 8 KB per sketch.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000

# By default, Spark falls back to sort-based aggregation above 128 groups per task. 4096 still fit in 64 MB.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}
_TASKS_PER_MERGE = 1000


def conversion_rollup(
    sessions: DataFrame, segments: Sequence[Column | str]
) -> DataFrame:
    """Roll up sessions, purchases, visitors, buyers and revenue over ``segments``, including a grand total.

    ``depth`` is the number of segments a row is grouped by. Visitor and buyer counts are exact.
    Pre-aggregating to one row per group and visitor reduces hot visitor keys before the shuffle.
    """
    df = sessions.select(
        *segments,
        VISITOR_COL,
        S.is_purchase().alias("purchased"),
        "totals.transaction_revenue",
    )
    segment_cols = df.columns[: len(segments)]
    grouping_sets = [
        [VISITOR_COL, *segment_cols[:depth]] for depth in range(len(segment_cols) + 1)
    ]
    per_visitor_df = df.groupingSets(grouping_sets, VISITOR_COL, *segment_cols).agg(
        expr(f"int({len(segment_cols)} - bit_count(grouping_id())) AS depth"),
        count("*").alias("sessions"),
        count_if("purchased").alias("purchases"),
        F.sum("transaction_revenue").alias("revenue"),
    )
    # Spark's grouping sets omit the grand total row when the input is empty.
    grand_total_df = sessions.sparkSession.sql("SELECT 0 AS depth")
    return (
        per_visitor_df.unionByName(grand_total_df, allowMissingColumns=True)
        .groupBy("depth", *segment_cols)
        .agg(
            total("sessions").alias("sessions"),
            total("purchases").alias("purchases"),
            count(VISITOR_COL).alias("visitors"),
            count_if(S.has_visitor() & (col("purchases") > 0)).alias("buyers"),
            total("revenue").alias("revenue"),
        )
        .withColumn("conversion_rate", try_divide("buyers", "visitors"))
    )


def funnel_reach(sessions: DataFrame, segment: str, stages: Sequence[int]) -> DataFrame:
    """Count the sessions and visitors that reached or passed each funnel stage, per segment.

    Sessions without hits are excluded. ``kept_share`` is the share of sessions retained from the previous stage.
    """
    df = sessions.filter(S.has_hits()).select(
        segment, VISITOR_COL, zeroifnull(S.funnel_progress()).alias("progress")
    )
    segment_col = df.columns[0]
    reach_df = (
        df.groupBy(segment_col, VISITOR_COL)
        .agg(
            *(
                expr(f"count_if(progress >= {stage}) AS reached_{stage}")
                for stage in stages
            )
        )
        .groupBy(segment_col)
        .agg(
            *(expr(f"sum(reached_{stage}) AS sessions_{stage}") for stage in stages),
            *(
                expr(
                    f"count(IF(reached_{stage} > 0, {VISITOR_COL}, NULL)) AS visitors_{stage}"
                )
                for stage in stages
            ),
        )
    )
    previous_counts = ["NULL", *(f"sessions_{stage}" for stage in stages[:-1])]
    stage_structs = (
        f"""struct({stage} AS stage, sessions_{stage} AS sessions, visitors_{stage} AS visitors,
                   try_divide(sessions_{stage}, double({previous_count})) AS kept_share)"""
        for stage, previous_count in zip(stages, previous_counts, strict=True)
    )
    return reach_df.selectExpr(
        segment_col, f"inline(array({', '.join(stage_structs)}))"
    )


def count_transitions(sessions: DataFrame) -> DataFrame:
    """Count transitions between consecutive actions in a session. A null ``to_action`` marks the session's end.

    Consecutive actions are paired within each session's array, so only per-pair counts are shuffled.
    """
    steps_df = (
        sessions.select(
            array_compact(transform(S.ACTION_TYPES, S.action_code)).alias("from_action")
        )
        .selectExpr(
            "from_action", "slice(from_action, 2, array_size(from_action)) AS to_action"
        )
        .selectExpr("arrays_zip(from_action, to_action) AS steps")
    )
    # Append each session's distinct steps: the original entries count transitions, the appended ones count sessions.
    exploded_df = steps_df.selectExpr(
        "array_size(steps) AS step_count",
        "posexplode(concat(steps, array_distinct(steps))) AS (index, step)",
    )
    counts_df = exploded_df.groupBy("step.from_action", "step.to_action").agg(
        expr("count_if(index < step_count) AS transitions"),
        expr("count_if(index >= step_count) AS sessions"),
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_action"))
    return counts_df.withColumn("share", col("transitions") / outgoing_total)


def estimate_audience(
    sessions: DataFrame, segments: Sequence[Column | str]
) -> DataFrame:
    """Roll up session counts and approximate distinct visitor and buyer counts over ``segments``.

    HLL sketches are built once at the finest grain and merged to compute subtotals.
    """
    sketches_df = _sketch_visitors(
        sessions, segments, visitors=lit(True), buyers=S.is_purchase()
    )
    segment_cols = sketches_df.columns[: len(segments)]
    estimates = (
        hll_sketch_estimate(hll_union_agg(sketch)).alias(sketch)
        for sketch in ("visitors", "buyers")
    )
    aggs = [total("sessions").alias("sessions"), *estimates]
    subtotals_df = sketches_df.groupingSets(
        [segment_cols[:depth] for depth in range(1, len(segment_cols) + 1)],
        *segment_cols,
    ).agg(*aggs)
    # Spark's rollup would omit the grand total row when the input is empty.
    return subtotals_df.unionByName(sketches_df.agg(*aggs), allowMissingColumns=True)


def estimate_active_visitors(sessions: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Estimate distinct visitors over trailing windows of ``spans`` days, for each day with sessions.

    Each daily sketch is built once and replicated to the later days whose windows include it.
    """
    daily_df = _sketch_visitors(
        sessions, ["session_date"], sketch=lit(True)
    ).withColumn("day", S.session_day())
    estimates = (
        expr(
            f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {span})) AS visitors_{span}d"
        )
        for span in spans
    )
    # The explode drops invalid dates. Dropping them after aggregation parses each date once, not once per row.
    return (
        daily_df.selectExpr(
            "*",
            f"explode(sequence(day, date_add(day, {max(spans) - 1}))) AS reached_day",
        )
        .selectExpr("*", "datediff(reached_day, day) AS age")
        .groupBy("reached_day")
        .agg(
            expr("max(IF(age = 0, session_date, NULL)) AS session_date"),
            expr("sum(IF(age = 0, sessions, 0)) AS sessions"),
            *estimates,
        )
        .filter("sessions > 0")
        .drop("reached_day")
    )


def estimate_quantiles(
    sessions: DataFrame,
    segments: Sequence[Column | str],
    measures: Sequence[str],
    percents: Sequence[int],
) -> DataFrame:
    """Return the session count and approximate percentiles ``p<percent>`` per segment and ``totals`` field."""
    fractions = [percent / 100 for percent in percents]
    df = sessions.select(*segments, *map(S.filled_total, measures))
    segment_cols = df.columns[: len(segments)]
    quantile_aggs = (
        percentile_approx(name, fractions, QUANTILE_ACCURACY).alias(name)
        for name in measures
    )
    quantiles_df = (
        limit_sketch_partitions(df)
        .groupBy(segment_cols)
        .agg(count("*").alias("sessions"), *quantile_aggs)
    )
    return quantiles_df.unpivot(
        [*segment_cols, "sessions"], list(measures), "measure", "quantiles"
    ).selectExpr(
        *segment_cols,
        "measure",
        "sessions",
        *(
            f"quantiles[{index}] AS p{percent}"
            for index, percent in enumerate(percents)
        ),
    )


def _sketch_visitors(
    sessions: DataFrame, segments: Sequence[Column | str], **conditions: Column
) -> DataFrame:
    """Count known visitors' ``sessions`` per segment and build an HLL sketch of the visitors matching each condition."""
    # Hash visitor IDs because HLL sketches ignore empty strings.
    visitor_hashes = (
        when(condition, xxhash64(VISITOR_COL)).alias(name)
        for name, condition in conditions.items()
    )
    # Merge sketches in two stages so that no single task receives one from every scan task.
    batch_id = floor(spark_partition_id() / _TASKS_PER_MERGE).alias("batch")
    df = sessions.filter(S.has_visitor()).select(*segments, batch_id, *visitor_hashes)
    segment_cols = df.columns[: len(segments)]
    sketch_aggs = (hll_sketch_agg(name, SKETCH_BITS).alias(name) for name in conditions)
    partial_df = df.groupBy(*segment_cols, "batch").agg(
        count("*").alias("sessions"), *sketch_aggs
    )
    union_aggs = (hll_union_agg(name).alias(name) for name in conditions)
    merged_df = partial_df.groupBy(segment_cols).agg(
        F.sum("sessions").alias("sessions"), *union_aggs
    )
    with session_settings(sessions.sparkSession, _SKETCH_AGGREGATION_CONF):
        return checkpoint_dataframe(merged_df)
