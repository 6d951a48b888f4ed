"""Partition records into shards of nearly equal byte size, using a fixed number of virtual slots.

A record's slot depends only on its content. Only the small slot-to-shard map is ever updated, so
rebalancing or adding a shard moves a few whole slots and leaves all other records in place.
"""

from dataclasses import asdict, dataclass, replace
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, pmod, when, xxhash64

from visitcast.functions.columns import nested_literal
from visitcast.llm.frames import column, text_or_empty
from visitcast.operators.ranking import with_global_row_index
from visitcast.sources.filesystem import write_partitioned
from visitcast.sources.manifests import ManifestLog
from visitcast.workspace import materialize_table

VIRTUAL_SLOTS = 4096
TOLERANCE = 0.002


@dataclass(frozen=True)
class SlotMap:
    """Maps each virtual slot to one of ``shards`` shards.

    Records are hashed by text, so identical texts are co-located. Slots too skewed to balance, such as those with
    a huge group of duplicates, are listed in ``spread``: their records are rehashed with the id as a salt.
    """

    shards: int
    shard_of: list[int]
    spread: list[int]

    @classmethod
    def even(cls, num_shards: int, num_slots: int = VIRTUAL_SLOTS) -> "SlotMap":
        """Create a map that assigns slots to shards round-robin."""
        if not 0 < num_shards <= num_slots:
            raise ValueError(
                f"{num_slots} slots can make 1 to {num_slots} shards, not {num_shards}."
            )
        return cls(num_shards, [slot % num_shards for slot in range(num_slots)], [])

    def slot(self, record_id: Column, text_hash: Column) -> Column:
        """Return the virtual slot of a record."""
        base_slot = pmod(text_hash, lit(len(self.shard_of)))
        salted_slot = pmod(xxhash64(record_id, text_hash), lit(len(self.shard_of)))
        return (
            when(base_slot.isin(self.spread), salted_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    def shard(self, slot: Column) -> Column:
        """Return the shard that a virtual slot is assigned to."""
        return nested_literal(self.shard_of, "array<int>")[slot]

    def rebalanced(
        self, slot_sizes: np.ndarray, num_shards: int, tolerance: float = TOLERANCE
    ) -> "SlotMap":
        """Return a map rebalanced until shard sizes differ by at most ``tolerance`` of the mean, or no move helps.

        Slots of removed shards are reassigned first. Each step then greedily moves the slot that most reduces the
        imbalance to the least loaded shard. A map already within the tolerance is returned unchanged.
        """
        shard_of = np.array(self.shard_of)
        loads = np.bincount(shard_of, slot_sizes, num_shards)[:num_shards]
        for slot in sorted(
            np.flatnonzero(shard_of >= num_shards), key=lambda slot: -slot_sizes[slot]
        ):
            shard_of[slot] = loads.argmin() if slot_sizes[slot] else slot % num_shards
            loads[shard_of[slot]] += slot_sizes[slot]
        while np.ptp(loads) > tolerance * loads.mean():
            target_shard = loads.argmin()
            # Each move lowers the sum of squared loads by twice its gain, so the loop terminates.
            gains = slot_sizes * (loads[shard_of] - loads[target_shard] - slot_sizes)
            if gains[slot := gains.argmax()] <= 0:
                break
            loads[shard_of[slot]] -= slot_sizes[slot]
            loads[target_shard] += slot_sizes[slot]
            shard_of[slot] = target_shard
        return replace(self, shards=num_shards, shard_of=shard_of.tolist())


class SlotMapStore:
    """Stores numbered versions of a slot map in a folder. Versions are immutable and published atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._log = ManifestLog(spark, folder)

    @property
    def version(self) -> int:
        """The latest version number, or 0 if nothing has been saved."""
        return self._log.newest().version

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load a version of the map (the latest by default), or return None if nothing has been saved."""
        manifest = self._log.newest() if version is None else self._log.at(version)
        return SlotMap(**manifest.properties) if manifest.version else None

    def save(self, slot_map: SlotMap) -> None:
        """Save a map as the next version, unless it equals the latest one."""
        if slot_map != self.load():
            self._log.publish(self._log.newest(), properties=asdict(slot_map))


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    store: SlotMapStore,
    num_slots: int = VIRTUAL_SLOTS,
    tolerance: float = TOLERANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rebalance and save the stored map (or a new one with ``num_slots`` slots), then assign each row to a shard.

    Returns the id, ``size`` (the text's UTF-8 byte length plus 1), ``text_crc32``, ``virtual_slot``, ``shard`` and
    a contiguous ``position`` within the shard. Other columns are ignored. Null text is treated as empty. Every row
    gets its own position, even if its id is null or duplicated.
    """
    text = text_or_empty(text_col)
    metadata_df = documents.select(
        column(id_col).alias("id"),
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    initial_map = SlotMap.even(num_shards, num_slots)
    records = materialize_table(metadata_df, "shard_records")
    slot_map = store.load() or initial_map

    slot_sizes, row_counts = _compute_slot_totals(records, slot_map)
    if skewed_slots := set(
        np.flatnonzero(
            (slot_sizes > slot_sizes.sum() / num_shards / 2) & (row_counts > 1)
        ).tolist()
    ) - set(slot_map.spread):
        slot_map = replace(slot_map, spread=sorted({*slot_map.spread, *skewed_slots}))
        slot_sizes, row_counts = _compute_slot_totals(records, slot_map)
    slot_map = slot_map.rebalanced(slot_sizes, num_shards, tolerance)
    store.save(slot_map)

    assigned_df = records.withColumn(
        "virtual_slot", slot_map.slot(col("id"), col("text_hash"))
    )
    assigned_df = assigned_df.withColumn("shard", slot_map.shard(col("virtual_slot")))
    # Order by a hash of the id so that duplicate texts are scattered within the shard.
    indexed_df = with_global_row_index(
        assigned_df, ["shard", xxhash64("id"), "id", "text_hash"], "position"
    )
    shard_offsets = list(
        accumulate(
            np.bincount(slot_map.shard_of, row_counts, num_shards).astype(int).tolist(),
            initial=0,
        )
    )
    position = (
        col("position") - nested_literal(shard_offsets, "array<bigint>")[col("shard")]
    )
    return (
        indexed_df.withColumn("position", position)
        .drop("text_hash")
        .withColumnRenamed("id", id_col)
    )


def write_shards(
    documents: DataFrame,
    slot_map: SlotMap,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write rows to a new folder as ``shard=N`` partitions with bounded file sizes. Replaces any ``shard`` column."""
    slot = slot_map.slot(column(id_col), xxhash64(text_or_empty(text_col)))
    write_partitioned(
        documents.withColumn("shard", slot_map.shard(slot)), "shard", folder
    )


def _compute_slot_totals(
    records: DataFrame, slot_map: SlotMap
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total byte size and row count of each slot."""
    slot_sizes, row_counts = np.zeros((2, len(slot_map.shard_of)), np.int64)
    totals = records.groupBy(slot_map.slot(col("id"), col("text_hash"))).agg(
        F.sum("size"), F.count("*")
    )
    for slot, size, count in totals.collect():
        slot_sizes[slot], row_counts[slot] = size, count
    return slot_sizes, row_counts
