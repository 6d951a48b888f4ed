"""Pack documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

Only documents longer than a sequence are split. Pieces are hash-partitioned into bounded-size buckets (*lanes*),
and each lane is streamed through a packer that keeps a fixed number of sequences open.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from visitcast.llm.batches import (
    NUMBERING_SCALE,
    lengths_to_offsets,
    segment_indices,
    slice_by_text_size,
)
from visitcast.llm.frames import broadcast_if_small, column, text_or_empty
from visitcast.llm.vocabularies import resolve_vocabulary_path
from visitcast.llm.word_tokens import WordEncoder
from visitcast.workspace import materialize_table

CAPACITY = 2048
MAX_OPEN_BINS = 2048
PIECES_PER_LANE = 16_384

_SEQUENCE_BITS = 32


class BestFitPacker:
    """An online bin packer with at most ``open_bins`` bins open.

    Bit ``n`` of a bitmask is set while any open bin has ``n`` free slots. The best fit is then the lowest
    set bit at or above the item's size, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity, self._limit = capacity, open_bins
        self._spaces = 0
        self._bins_with: dict[int, list[int]] = defaultdict(list)
        self.open = self.opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the best-fitting open bin, and return the bin id and the item's offset.

        If no bin has room, open a new one, first closing the fullest bin if the limit has been reached.
        """
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"A piece of {size} tokens cannot go into a sequence of {self._capacity}."
            )
        if self._spaces >> size:
            bin_id, free_space = self._take(at_least=size)
        else:
            if self.open == self._limit:
                self._take(at_least=1)
            bin_id, free_space = self.opened, self._capacity
            self.opened += 1
        if free_space > size:
            self._bins_with[free_space - size].append(bin_id)
            self._spaces |= 1 << (free_space - size)
            self.open += 1
        return bin_id, self._capacity - free_space

    def _take(self, at_least: int) -> tuple[int, int]:
        eligible_mask = self._spaces >> at_least
        free_space = at_least + (eligible_mask & -eligible_mask).bit_length() - 1
        bin_id = self._bins_with[free_space].pop()
        if not self._bins_with[free_space]:
            self._spaces ^= 1 << free_space
        self.open -= 1
        return bin_id, free_space


def tokenize_and_split(
    documents_df: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each text with a ``tokenizers`` file, append ``eos_id``, and split into pieces of up to ``capacity`` ids.

    Returns the id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` as
    little-endian uint32 values. Other columns are ignored. A null or empty text yields one piece containing
    only ``eos_id``. Every row is processed, including those with null or duplicate ids.
    """
    texts_df = documents_df.select(
        column(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text")
    )
    tokenizer_bc = texts_df.sparkSession.sparkContext.broadcast(
        resolve_vocabulary_path(tokenizer).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_by_text_size(batches, "text", scale=NUMBERING_SCALE):
            encoder = encoder or WordEncoder(tokenizer_bc.value)
            ids, offsets = encoder.encode(batch["text"])
            yield _split_into_pieces(
                batch["id"],
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                capacity,
            )

    pieces_df = texts_df.mapInArrow(
        tokenize_batches,
        "id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )
    return pieces_df.withColumnRenamed("id", id_col)


def pack(
    pieces_df: DataFrame,
    capacity: int = CAPACITY,
    open_bins: int = MAX_OPEN_BINS,
    pieces_per_lane: int = PIECES_PER_LANE,
) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Input columns are preserved, except that those two are overwritten; packers receive lengths, not payloads. Each
    lane is processed in chunks of about ``open_bins`` pieces, longest first, so short pieces fill the remaining gaps.
    Ties are broken by row hash, so the result doesn't depend on how the input is partitioned.
    """
    if min(capacity, open_bins, pieces_per_lane) < 1:
        raise ValueError(
            "The capacity, the open bins and the pieces per lane must all be positive."
        )
    row = struct(*map(column, pieces_df.drop("sequence_id", "offset").columns))
    keyed_df = pieces_df.select(
        row.alias("row"),
        xxhash64(row).alias("hash"),
        monotonically_increasing_id().alias("key"),
    )
    keyed_df = materialize_table(keyed_df, "pieces")
    num_pieces = keyed_df.count()
    num_lanes = max(math.ceil(num_pieces / pieces_per_lane), 1)
    chunk_id = pmod(
        xxhash64("hash"), lit(max(math.ceil(num_pieces / num_lanes / open_bins), 1))
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane = packer = None
        for batch in filter(len, batches):
            placements = []
            lane_ids = np.asarray(batch["lane"])
            for lane, length in zip(
                lane_ids.tolist(), batch["length"].to_pylist(), strict=True
            ):
                if lane != current_lane:
                    current_lane = lane
                    packer = BestFitPacker(capacity, open_bins)
                placements.append(packer.place(length or 0))
            bin_ids, offsets = np.array(placements, np.int64).T
            sequence_ids = lane_ids << _SEQUENCE_BITS | bin_ids
            yield pa.record_batch(
                {"key": batch["key"], "sequence_id": sequence_ids, "offset": offsets}
            )

    lengths_df = keyed_df.select(
        "key", "hash", "row.length", pmod("hash", lit(num_lanes)).alias("lane")
    )
    sorted_df = lengths_df.repartition("lane").sortWithinPartitions(
        "lane", chunk_id, desc("length"), "hash"
    )
    placements_df = materialize_table(
        sorted_df.mapInArrow(
            pack_partition, "key BIGINT, sequence_id BIGINT, offset BIGINT"
        ),
        "placements",
    )
    return keyed_df.join(broadcast_if_small(placements_df), "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` and the ``segments`` that mark attention boundaries."""
    parts = sort_array(
        collect_list(struct("offset", "length", column(id_col), "piece", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-lengths // capacity)
    rows = np.repeat(np.arange(len(counts)), counts)
    piece_indices = segment_indices(np.zeros_like(counts), counts)
    sizes = np.minimum(lengths[rows] - piece_indices * capacity, capacity)
    payloads = pa.array(
        (
            piece.tobytes()
            for piece in np.split(token_ids, lengths_to_offsets(sizes)[1:-1])
        ),
        pa.binary(),
    )
    columns = (
        doc_ids.take(rows),
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        sizes,
        payloads,
    )
    return pa.record_batch(list(columns), ["id", "piece", "start", "length", "ids"])
