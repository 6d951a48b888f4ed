"""Continuous retraining of a stored model on the latest shards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from visitcast.functions.periods import Period
from visitcast.functions.sessions import TABLE_SUFFIX_COL
from visitcast.ml.cells import aggregate_label_counts, merge_cells
from visitcast.ml.descent import ConstantRate
from visitcast.ml.store import ModelStore, build_model_origin
from visitcast.ml.training import TrainingSet
from visitcast.sources.manifests import Load
from visitcast.sources.versioned import VersionedTable
from visitcast.streaming.runner import StreamRun
from visitcast.workspace import checkpoint_dataframe


def retrain_on_latest_shards(
    stream_df: DataFrame,
    label_col: str,
    shard_count: int,
    solver: ConstantRate,
    store: ModelStore,
    model_name: str,
    run: StreamRun,
) -> None:
    """Retrain and replace ``model_name`` whenever rows arrive in the latest ``shard_count`` shards.

    ``stream_df`` contains ``table_suffix``, label and feature columns. Only the latest shards' aggregated label
    counts (cells) are retained: an evicted shard can never re-enter the window, and no session is read twice.
    """
    table_name = f"{model_name}_cells"
    cells_table = VersionedTable(stream_df.sparkSession, run.path(table_name))
    feature_cols = [
        column
        for column in stream_df.columns
        if column not in (TABLE_SUFFIX_COL, label_col)
    ]

    def merge_latest_shards(cells_df: DataFrame) -> DataFrame:
        latest_shards_df = (
            cells_df.select(TABLE_SUFFIX_COL)
            .distinct()
            .orderBy(desc(TABLE_SUFFIX_COL))
            .limit(shard_count)
        )
        return merge_cells(
            cells_df.join(broadcast(latest_shards_df), TABLE_SUFFIX_COL, "left_semi"),
            TABLE_SUFFIX_COL,
            *feature_cols,
        )

    def retrain(batch_df: DataFrame, load: Load) -> None:
        batch_cells_df = checkpoint_dataframe(
            aggregate_label_counts(batch_df, label_col)
        )
        cells_table.merge(batch_cells_df, merge_latest_shards, load)
        cells_df = cells_table.read()
        min_suffix, max_suffix = cells_df.agg(
            F.min(TABLE_SUFFIX_COL), F.max(TABLE_SUFFIX_COL)
        ).first()
        # Check the batch, not whether the merge ran, so a replay still retrains if the job stopped after merging.
        if not batch_cells_df.filter(col(TABLE_SUFFIX_COL) >= min_suffix).isEmpty():
            model = solver.fit(
                TrainingSet.from_cells(merge_cells(cells_df, *feature_cols), label_col)
            )
            store.save(
                model_name,
                model,
                build_model_origin(Period(min_suffix, max_suffix), solver),
            )

    run.process(table_name, stream_df, retrain)
