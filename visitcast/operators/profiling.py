"""Schema description and data profiling for arbitrary tables, including nested schemas."""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct
from pyspark.sql.types import ArrayType, DataType, StructType

from visitcast.functions.columns import nested_literal, quoted
from visitcast.workspace import checkpoint_dataframe, create_small_dataframe


class LeafColumn(NamedTuple):
    """A column that is neither a struct nor an array. ``arrays`` holds the depths of the arrays along ``path``."""

    path: tuple[str, ...]
    data_type: str
    arrays: tuple[int, ...]

    @property
    def name(self) -> str:
        """The full dot-separated column path."""
        return ".".join(self.path)


def iter_leaf_columns(
    data_type: DataType, path: tuple[str, ...] = (), array_depths: tuple[int, ...] = ()
) -> Iterator[LeafColumn]:
    """Yield a schema's leaf columns in depth-first order."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_leaf_columns(
                field.dataType, (*path, field.name), array_depths
            )
    elif isinstance(data_type, ArrayType):
        yield from iter_leaf_columns(
            data_type.elementType, path, (*array_depths, len(path))
        )
    else:
        yield LeafColumn(path, data_type.simpleString(), array_depths)


def describe(df: DataFrame) -> DataFrame:
    """Return each leaf column's path, position, type and whether it is in an array, plus the table's row count."""
    column_metadata = [
        {
            "column_path": leaf.name,
            "position": position,
            "data_type": leaf.data_type,
            "repeated": bool(leaf.arrays),
        }
        for position, leaf in enumerate(iter_leaf_columns(df.schema), start=1)
    ]
    metadata_array = nested_literal(
        column_metadata,
        "ARRAY<STRUCT<column_path STRING, position INT, data_type STRING, repeated BOOLEAN>>",
    )
    return df.agg(F.count("*").alias("row_count")).select(
        inline(metadata_array), "row_count"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each leaf column's value, null and distinct counts, and its min and max as strings.

    Leaves of the same type in the same array are profiled together, so each column is read once and keeps
    its native sort order. Leaves with no values are reported with counts of 0.
    """
    leaves_by_id = dict(enumerate(iter_leaf_columns(df.schema)))
    groups: dict[tuple, dict[int, LeafColumn]] = {}
    for leaf_id, leaf in leaves_by_id.items():
        groups.setdefault(
            (leaf.data_type, *(leaf.path[:depth] for depth in leaf.arrays)), {}
        )[leaf_id] = leaf
    stats_df = reduce(
        DataFrame.union,
        (
            _compute_column_stats(_unpivot_leaf_columns(df, group))
            for group in groups.values()
        ),
    )

    paths = [(leaf_id, leaf.name) for leaf_id, leaf in leaves_by_id.items()]
    paths_df = create_small_dataframe(
        df.sparkSession, paths, "leaf INT, column_path STRING"
    )
    return paths_df.join(stats_df, "leaf", "left").drop("leaf").fillna(0)


def _unpivot_leaf_columns(
    df: DataFrame, leaves_by_id: dict[int, LeafColumn]
) -> DataFrame:
    """Unpivot leaf columns that share the same parent arrays into ``(leaf, value)`` rows."""
    first_leaf = next(iter(leaves_by_id.values()))
    prefix, start = [], 0
    for depth in first_leaf.arrays[:-1]:
        df = df.selectExpr(
            f"explode({'.'.join([*prefix, *map(quoted, first_leaf.path[start:depth])])}) AS element"
        )
        prefix, start = ["element"], depth

    # Selecting through the innermost array yields an array of just that leaf, so sibling fields are pruned.
    stack_args = (
        f"{leaf_id}, {'.'.join([*prefix, *map(quoted, leaf.path[start:])])}"
        for leaf_id, leaf in leaves_by_id.items()
    )
    stacked_df = df.selectExpr(
        f"stack({len(leaves_by_id)}, {', '.join(stack_args)}) AS (leaf, value)"
    )
    return (
        stacked_df.select("leaf", explode("value").alias("value"))
        if first_leaf.arrays
        else stacked_df
    )


def _compute_column_stats(values_df: DataFrame) -> DataFrame:
    """Compute statistics for each leaf column.

    Grouping by value first combines duplicates before the shuffle and distributes each leaf across all tasks.
    """
    return (
        values_df.groupBy("leaf", "value")
        .count()
        .groupBy("leaf")
        .agg(
            expr("sum(count) AS value_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("string(min(value)) AS min_value"),
            expr("string(max(value)) AS max_value"),
        )
    )


def compute_feature_drift(
    df: DataFrame, features: Sequence[str], is_training: Column
) -> DataFrame:
    """Measure each feature's distribution drift between the training rows and the remaining (scoring) rows.

    ``distance`` is the total variation distance: half the sum of absolute differences in relative frequency.
    It ranges from 0 to 1 and is null if either set is empty. Unseen levels are those absent from training.
    """
    level_structs = (
        struct(lit(name).alias("feature"), col(name).cast("string").alias("level"))
        for name in features
    )
    counts_df = checkpoint_dataframe(
        df.select(is_training.alias("is_training"), inline(array(*level_structs)))
        .groupBy("feature", "level")
        .agg(
            expr("count_if(is_training) AS train"),
            expr("count_if(NOT is_training) AS score"),
        )
    )
    row_counts = (
        counts_df.filter(col("feature") == features[0])
        .agg(F.sum("train"), F.sum("score"))
        .first()
    )
    train_rows, score_rows = (count or 0 for count in row_counts)

    placeholders = [(name, None, 0, 0) for name in features]
    placeholders_df = create_small_dataframe(
        df.sparkSession,
        placeholders,
        "feature STRING, level STRING, train LONG, score LONG",
    )
    return (
        counts_df.unionByName(placeholders_df)
        .groupBy("feature")
        .agg(
            expr("count_if(train > 0) AS train_levels"),
            expr("count_if(score > 0) AS score_levels"),
            expr("count_if(score > 0 AND train = 0) AS unseen_levels"),
            expr("sum(IF(train = 0, score, 0)) AS unseen_rows"),
            expr(
                f"sum(abs(try_divide(train, {train_rows}) - try_divide(score, {score_rows}))) / 2 AS distance"
            ),
        )
    )
