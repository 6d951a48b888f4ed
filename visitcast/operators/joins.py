"""Joins that handle skewed keys and lookup tables that may be too large to broadcast.

Join keys use null-safe equality, since null is a valid key value in most of these tables.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from visitcast.functions.columns import nested_literal, quoted
from visitcast.operators.ranking import with_global_row_index
from visitcast.workspace import (
    checkpoint_dataframe,
    limit_sketch_partitions,
    get_shuffle_partitions,
)

# Keys with at least this fraction of the rows are salted; there are at most 100 of them. Less frequent
# keys are left to adaptive query execution, which splits oversized join partitions.
HOT_SHARE = 0.01

# A side table is collected to the driver and broadcast only if it is within both limits.
MAX_HELD_ROWS = 200_000
MAX_HELD_BYTES = 32 << 20
# Lookups up to this many rows are inlined as a map literal. Spark scans maps linearly, so larger ones use a join.
MAX_INLINE_ROWS = 256

# Salts are hash-partitioned, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 4
_SIDE_TABLE_SALTS = 16


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return all values of ``key`` found in at least ``HOT_SHARE`` of the rows, possibly with false positives.

    This scans the key column once and shuffles only a fixed-size summary per task.
    """
    return (
        limit_sketch_partitions(rows.select(key))
        .stat.freqItems([key], HOT_SHARE)
        .first()[0]
    )


def skewed_join(
    rows: DataFrame,
    right_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: list | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to ``right_df``, which has few rows per key. Both may be too large to broadcast.

    Hot keys are salted across all shuffle partitions, and only their rows in ``right_df`` are
    replicated. Pass ``hot`` to reuse the result of ``find_hot_keys``.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    is_hot = isnull(key) | col(key).isin([value for value in hot if value is not None])
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    return _salted_join(rows, right_df, [key], how, is_hot, num_salts)


class SideTable:
    """The small side of a join, materialised and measured to choose a join strategy.

    Within the size limits above, it is kept in driver memory (``held``) and broadcast.
    Otherwise it remains a checkpointed DataFrame and uses a salted shuffle join.
    """

    def __init__(self, spark: SparkSession, content: pa.Table | DataFrame):
        self.spark = spark
        self._content = content
        self.held = content if isinstance(content, pa.Table) else None
        self._splits: dict[str, dict[str, SideTable]] = {}

    @classmethod
    def of(cls, df: DataFrame) -> "SideTable":
        """Collect ``df`` if it fits the size limits, otherwise checkpoint it.

        To keep the initial collect within the limits, executors measure each row and mask any that exceed
        the per-row byte budget. Masked rows are fetched in a second pass if the whole table fits.
        """
        size_sql = _row_size_sql(df)
        max_row_bytes = MAX_HELD_BYTES // MAX_HELD_ROWS
        masked_exprs = (
            f"IF({size_sql} <= {max_row_bytes}, {name}, NULL) AS {name}"
            for name in map(quoted, df.columns)
        )
        head = (
            df.selectExpr(f"{size_sql} AS _bytes", *masked_exprs)
            .limit(MAX_HELD_ROWS + 1)
            .toArrow()
        )
        row_sizes = head["_bytes"].to_numpy()
        if len(row_sizes) > MAX_HELD_ROWS or row_sizes.sum() > MAX_HELD_BYTES:
            return cls(df.sparkSession, checkpoint_dataframe(df))
        return cls(
            df.sparkSession,
            (
                df.toArrow()
                if (row_sizes > max_row_bytes).any()
                else head.drop_columns("_bytes")
            ),
        )

    @cached_property
    def frame(self) -> DataFrame:
        """The table as a DataFrame with truncated lineage."""
        return (
            self._content
            if self.held is None
            else self.spark.createDataFrame(self.held)
        )

    def successor(self, df: DataFrame) -> "SideTable":
        """Materialise ``df``, which has the same keys. Skip the size check if this table is too large to collect."""
        return (
            SideTable(self.spark, checkpoint_dataframe(df))
            if self.held is None
            else SideTable.of(df)
        )

    def numbered(self, column: str) -> "SideTable":
        """Sort by all columns and add a contiguous 0-based row index."""
        if self.held is None:
            sort_order = [asc_nulls_last(quoted(name)) for name in self.frame.columns]
            return SideTable(
                self.spark, with_global_row_index(self.frame, sort_order, column)
            )
        table = self.held.sort_by(
            [(name, "ascending") for name in self.held.column_names]
        )
        return SideTable(
            self.spark,
            table.append_column(column, pa.array(range(table.num_rows), pa.int64())),
        )

    def with_constants(self, values: Mapping[str, float]) -> "SideTable":
        """Add a constant column for each entry in ``values``."""
        if self.held is None:
            return SideTable(
                self.spark,
                self.frame.withColumns(
                    {name: lit(value) for name, value in values.items()}
                ),
            )
        table = self.held
        for name, value in values.items():
            table = table.append_column(name, pa.repeat(value, table.num_rows))
        return SideTable(self.spark, table)

    def with_values(self, number: str, column: str, values: pa.Array) -> "SideTable":
        """Add a column to a ``numbered`` table, assigning ``values[n]`` to the row with index ``n``."""
        if self.held is None:
            values_df = self.spark.createDataFrame(
                pa.table({number: range(len(values)), column: values})
            )
            return self.successor(self.frame.join(values_df, number))
        return SideTable(
            self.spark, self.held.append_column(column, values.take(self.held[number]))
        )

    def where_equal(self, column: str, value: str) -> "SideTable":
        """Filter a low-cardinality ``column`` to ``value``. The result may fit in memory even if the table does not."""
        if self.held is not None:
            return SideTable(
                self.spark, self.held.filter(pc.equal(self.held[column], value))
            )
        if column not in self._splits:
            self._splits[column] = self._split(column)
        return self._splits[column].get(value) or SideTable.of(self.frame.limit(0))

    def join_to(
        self, rows: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to this table on key columns that have the same names on both sides."""
        return self._join(rows, self.frame, join_keys, how)

    def look_up(
        self,
        rows: DataFrame,
        key_mapping: Mapping[str, str],
        value_cols: Sequence[str],
        name: str,
    ) -> DataFrame:
        """Add a struct column ``name`` with the ``value_cols`` of each row's unique match, or null if unmatched.

        ``key_mapping`` maps this table's key columns to columns of ``rows``. Keys are compared as strings.
        """
        if (
            self.held is not None
            and self.held.num_rows <= MAX_INLINE_ROWS
            and _has_string_compatible_key(self.held, key_mapping)
        ):
            return rows.withColumn(
                name, _build_literal_lookup(self.held, key_mapping, value_cols)
            )
        key_aliases = {f"_key_{key}": key for key in key_mapping}
        lookup_df = self.frame.withColumns(
            {
                alias: expr(_cast_to_string_sql(key))
                for alias, key in key_aliases.items()
            }
        )
        keyed_df = rows.withColumns(
            {
                alias: expr(_cast_to_string_sql(key_mapping[key]))
                for alias, key in key_aliases.items()
            }
        )
        return self._join(
            keyed_df,
            lookup_df.select(*key_aliases, struct(*value_cols).alias(name)),
            list(key_aliases),
            "left",
        ).drop(*key_aliases)

    def _split(self, column: str) -> dict[str, "SideTable"]:
        """Split a large table by ``column``, collecting the smallest groups that together fit the size limits."""
        group_sizes = (
            self.frame.groupBy(column)
            .agg(count("*"), F.sum(expr(_row_size_sql(self.frame))))
            .collect()
        )
        values_to_collect = []
        large_groups = {}
        remaining_rows = MAX_HELD_ROWS
        remaining_bytes = MAX_HELD_BYTES
        for value, row_count, size_bytes in sorted(
            group_sizes, key=lambda group: group[1:]
        ):
            remaining_rows = remaining_rows - row_count
            remaining_bytes = remaining_bytes - size_bytes
            if min(remaining_rows, remaining_bytes) >= 0:
                values_to_collect.append(value)
            else:
                large_groups[value] = SideTable(
                    self.spark, self.frame.where(col(column) == value)
                )
        collected = SideTable(
            self.spark, self.frame.where(col(column).isin(values_to_collect)).toArrow()
        )
        return large_groups | {
            value: collected.where_equal(column, value) for value in values_to_collect
        }

    def _join(
        self, rows: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
    ) -> DataFrame:
        if self.held is None:
            return _salted_join(
                rows, right_df, join_keys, how, lit(True), _SIDE_TABLE_SALTS
            )
        return _null_safe_join(rows, broadcast(right_df), join_keys, how)


def _null_safe_join(
    rows: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = {key: f"_other_{key}" for key in join_keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    return rows.join(
        right_df.withColumnsRenamed(right_keys), expr(condition), how
    ).drop(*right_keys.values())


def _salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    is_hot: Column,
    num_salts: int,
) -> DataFrame:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join cannot be {how!r}: it would return the copies of the other side."
        )
    # Derive the salt from the input partition ID. Unlike a row hash, it also distributes exact duplicates,
    # and unlike a random number, it is deterministic across task retries.
    left_salt = when(is_hot, pmod(spark_partition_id(), num_salts)).otherwise(0)
    right_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    joined_df = _null_safe_join(
        rows.withColumn("_salt", left_salt),
        right_df.withColumn("_salt", right_salts),
        [*join_keys, "_salt"],
        how,
    )
    return joined_df.drop("_salt")


def _row_size_sql(df: DataFrame) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    size_exprs = [f"{8 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(
                f"coalesce(octet_length(to_json({quoted(field.name)})), 0)"
            )
    return " + ".join(size_exprs)


def _has_string_compatible_key(table: pa.Table, key_mapping: Mapping[str, str]) -> bool:
    """Return whether there is at most one key column, of a type that Python and Spark stringify identically."""
    key_types = [table[key].type for key in key_mapping]
    return len(key_types) <= 1 and all(
        pa.types.is_string(key_type) or pa.types.is_integer(key_type)
        for key_type in key_types
    )


def _cast_to_string_sql(column: str) -> str:
    return f"CAST({quoted(column)} AS STRING)"


def _build_literal_lookup(
    table: pa.Table, key_mapping: Mapping[str, str], value_cols: Sequence[str]
) -> Column:
    """Build a map literal lookup. Map keys cannot be null, so null is encoded as '' and other keys are prefixed."""
    entry_type = from_arrow_schema(table.select(value_cols).schema)
    entries = table.select(value_cols).to_pylist()
    if not key_mapping:
        return nested_literal(entries[0] if entries else None, entry_type)
    ((key, column),) = key_mapping.items()
    encoded_keys = (
        "" if value is None else f"={value}" for value in table[key].to_pylist()
    )
    lookup_map = nested_literal(
        dict(zip(encoded_keys, entries, strict=True)), MapType(StringType(), entry_type)
    )
    return try_element_at(
        lookup_map, expr(f"coalesce('=' || {_cast_to_string_sql(column)}, '')")
    )
