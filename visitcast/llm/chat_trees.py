"""Pack conversations into prefix trees so that a model computes shared turns only once.

Sorting conversations by their turn hashes puts them in depth-first order, so each tree is built in a single
pass that tracks only the current path. Range partitioning and a per-tree token budget handle skew: a prefix
shared by a third of all conversations is spread across many tasks and trees.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice, takewhile
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitcast.llm.chat_template import ChatTokenizer, Turn, parse, unescape
from visitcast.llm.frames import (
    broadcast_if_small,
    column,
    is_broadcastable,
    text_or_empty,
)
from visitcast.llm.vocabularies import read_ranks
from visitcast.operators.ranking import with_global_row_index
from visitcast.workspace import checkpoint_dataframe, materialize_table

MAX_TREE_TOKENS = 16_384
MAX_TREE_MEMBERS = 4096
TURNS_PER_PART = 4096

TREE_SCHEMA = """
    token_ids ARRAY<INT>, position_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>,
    nodes ARRAY<STRUCT<start: INT, end: INT, weight: INT, attends: ARRAY<STRUCT<start: INT, end: INT>>>>,
    conversations ARRAY<STRUCT<conv_id: BIGINT, part: BIGINT, leaf: INT>>
"""
_DECODED_SCHEMA = """
    conv_id BIGINT, part BIGINT, formatted STRING, turns ARRAY<STRUCT<role: STRING, text: STRING>>, loss_text STRING
"""
_ROWS_PER_BATCH = 64


def build_prefix_trees(
    turns: DataFrame,
    vocabulary_path: str,
    max_tokens: int = MAX_TREE_TOKENS,
    turns_per_part: int = TURNS_PER_PART,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Format and tokenize conversations with a ``.tiktoken`` vocabulary, returning one row per prefix tree.

    ``token_ids`` contains each turn of the tree once, in depth-first order. ``position_ids`` are offsets along the
    path from the root, and ``loss_mask`` marks assistant text. Each entry in ``nodes`` is a turn whose tokens attend
    to its ancestors (the ``attends`` intervals) and causally to each other. A node's ``weight`` is the number of
    conversations that pass through it. Each entry in ``conversations`` references its last node.

    A conversation longer than ``max_tokens`` gets its own tree and is not truncated. To bound row size, a new
    ``part`` starts every ``turns_per_part`` turn numbers. If duplicate turn numbers would overflow a part, the
    conversation's turns are renumbered from 0. Null roles and texts are treated as empty strings, a null turn number
    sorts before 0, and ties are broken by role and text. Duplicate rows are kept as repeated turns, rows with a null
    id form one conversation, and other columns are ignored.
    """
    turn_number = column(turn_col).cast("bigint")
    turn_struct = struct(
        turn_number.alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    turns_df = turns.select(
        column(id_col).cast("bigint").alias("conv_id"), turn_struct.alias("turn")
    )

    def build_partition_trees(
        conversations: Iterable[dict], tokenizer: ChatTokenizer
    ) -> Iterator[dict]:
        builder = _TreeBuilder(tokenizer, max_tokens)
        for conversation in conversations:
            if not builder.add(**conversation):
                yield builder.row()
                builder = _TreeBuilder(tokenizer, max_tokens)
                builder.add(**conversation)
        yield builder.row()

    return _map_rows(
        _group_and_sort_conversations(turns_df, turns_per_part),
        vocabulary_path,
        build_partition_trees,
        TREE_SCHEMA,
    )


def decode_trees(trees_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode each conversation part as the model sees it, using the attention intervals of its last node.

    Returns ``conv_id``, ``part``, the ``formatted`` text, the ``turns`` parsed from it, and ``loss_text``, the
    unescaped text selected by the loss mask.
    """

    def decode_partition(
        trees: Iterable[dict], tokenizer: ChatTokenizer
    ) -> Iterator[dict]:
        for tree in trees:
            for conversation in tree["conversations"]:
                leaf = tree["nodes"][conversation["leaf"]]
                path_indices = np.concatenate(
                    [
                        np.arange(span["start"], span["end"])
                        for span in (*leaf["attends"], leaf)
                    ]
                )
                token_ids = tree["token_ids"][path_indices]
                formatted = tokenizer.decode(token_ids)
                loss_text = unescape(
                    tokenizer.decode(token_ids[tree["loss_mask"][path_indices]])
                )
                yield {
                    **conversation,
                    "formatted": formatted,
                    "turns": parse(formatted),
                    "loss_text": loss_text,
                }

    return _map_rows(
        trees_df.select("token_ids", "loss_mask", "nodes", "conversations"),
        vocabulary_path,
        decode_partition,
        _DECODED_SCHEMA,
    )


def _group_and_sort_conversations(
    turns_df: DataFrame, turns_per_part: int
) -> DataFrame:
    """Group turns into conversations, and sort those that may share a prefix by their turn hashes.

    If the shared first-turn hashes are small enough to broadcast, all other conversations skip the second shuffle.
    """

    def hash_turn(turn: Column) -> Column:
        return xxhash64(turn["role"], turn["text"])

    def sort_by_path(df: DataFrame) -> DataFrame:
        sort_cols = "path", "conv_id", "part"
        with_path_df = df.withColumn("path", F.transform("turns", hash_turn))
        return (
            with_path_df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .drop("path")
        )

    grouped = turns_df.groupBy(
        "conv_id", floor(greatest("turn.turn", lit(0)) / turns_per_part).alias("part")
    )
    first_turn_hash = F.min(struct("turn.turn", hash_turn(col("turn")).alias("hash")))[
        "hash"
    ]
    parts_df = grouped.agg(
        first_turn_hash.alias("hash"), (count("*") > turns_per_part).alias("overfull")
    )
    prefix_stats_df = parts_df.groupBy("hash").agg(
        count("*").alias("count"), F.max("overfull").alias("overfull")
    )
    shared_or_oversized_df = checkpoint_dataframe(
        prefix_stats_df.where((col("count") > 1) | col("overfull"))
    )
    if shared_or_oversized_df.where("overfull").count():
        return _group_and_sort_conversations(
            _renumber_turns(turns_df, parts_df.where("overfull")), turns_per_part
        )

    conversations_df = grouped.agg(sort_array(collect_list("turn")).alias("turns"))
    shared_hashes_df = shared_or_oversized_df.select("hash")
    if not is_broadcastable(shared_hashes_df, lit(1)):
        return sort_by_path(conversations_df)
    join_condition = hash_turn(col("turns")[0]) == col("hash")
    unmatched_df, matched_df = (
        conversations_df.join(broadcast(shared_hashes_df), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched_df.union(sort_by_path(matched_df))


def _renumber_turns(turns_df: DataFrame, conversations_df: DataFrame) -> DataFrame:
    """Renumber the given conversations' turns from 0, in order, without collecting a conversation in one task."""
    ids_df = broadcast_if_small(
        checkpoint_dataframe(
            conversations_df.select(col("conv_id").alias("id")).distinct()
        )
    )
    same_id = col("conv_id").eqNullSafe(col("id"))
    # Range partitioning needs a unique tiebreaker to split duplicate rows. Materialize it to keep it stable on retry.
    tied_df = materialize_table(
        turns_df.join(ids_df, same_id, "left_semi").withColumn(
            "tie", monotonically_increasing_id()
        ),
        "tied_turns",
    )
    indexed_df = with_global_row_index(tied_df, ["conv_id", "turn", "tie"], "place")
    offsets_df = checkpoint_dataframe(
        indexed_df.groupBy(col("conv_id").alias("id")).agg(
            F.min("place").alias("start")
        )
    )
    renumbered_turn = col("turn").withField("turn", col("place") - col("start"))
    renumbered_df = indexed_df.join(broadcast_if_small(offsets_df), same_id).select(
        "conv_id", renumbered_turn
    )
    return turns_df.join(ids_df, same_id, "left_anti").union(renumbered_df)


class _TreeBuilder:
    """Incremental builder for one prefix tree. Conversations must be added in sorted order."""

    def __init__(self, tokenizer: ChatTokenizer, max_tokens: int):
        self._tokenizer = tokenizer
        self._max_tokens = max_tokens
        self._size = 0
        self._ids = []
        self._positions = []
        self._masks = []
        self._nodes = []
        self._members = []
        self._path_turns: list[Turn] = []
        self._path_nodes: list[int] = []

    def add(self, conv_id: int | None, part: int, turns: list[dict]) -> bool:
        """Add a conversation, or return False if it shares no prefix or doesn't fit. An empty tree always accepts it."""
        path_turns = [Turn(turn["role"], turn["text"]) for turn in turns]
        prefix_len = sum(takewhile(bool, map(eq, path_turns, self._path_turns)))
        if self._members and (not prefix_len or len(self._members) == MAX_TREE_MEMBERS):
            return False
        encoded = [self._tokenizer.encode(turn) for turn in path_turns[prefix_len:]]
        if (
            self._members
            and encoded
            and self._size + sum(len(token_ids) for token_ids, _ in encoded)
            > self._max_tokens
        ):
            return False

        self._path_turns, self._path_nodes = path_turns, self._path_nodes[:prefix_len]
        for token_ids, loss_mask in encoded:
            self._extend(token_ids, loss_mask)
        for node_index in self._path_nodes:
            self._nodes[node_index]["weight"] += 1
        self._members.append(
            {"conv_id": conv_id, "part": part, "leaf": self._path_nodes[-1]}
        )
        return True

    def row(self) -> dict:
        """Return the tree as a row matching ``TREE_SCHEMA``."""
        arrays = {
            "token_ids": self._ids,
            "position_ids": self._positions,
            "loss_mask": self._masks,
        }
        concatenated = {name: np.concatenate(chunks) for name, chunks in arrays.items()}
        return {**concatenated, "nodes": self._nodes, "conversations": self._members}

    def _extend(self, token_ids: np.ndarray, loss_mask: np.ndarray) -> None:
        attention_spans = []
        if self._path_nodes:
            parent = self._nodes[self._path_nodes[-1]]
            attention_spans = list(parent["attends"])
            is_contiguous = (
                attention_spans and attention_spans[-1][1] == parent["start"]
            )
            attention_spans.append(
                (
                    attention_spans.pop()[0] if is_contiguous else parent["start"],
                    parent["end"],
                )
            )
        start_position = sum(end - start for start, end in attention_spans)
        self._path_nodes.append(len(self._nodes))
        self._nodes.append(
            {
                "start": self._size,
                "end": self._size + len(token_ids),
                "weight": 0,
                "attends": attention_spans,
            }
        )
        self._ids.append(token_ids)
        self._masks.append(loss_mask)
        self._positions.append(
            np.arange(start_position, start_position + len(token_ids), dtype=np.int32)
        )
        self._size += len(token_ids)


def _map_rows(
    df: DataFrame,
    vocabulary_path: str,
    transform: Callable[..., Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Stream the rows of each non-empty partition through ``transform(rows, tokenizer)``."""
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(
        read_ranks(vocabulary_path)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        if first_row := next(rows, None):
            results = transform(
                chain([first_row], rows), ChatTokenizer(broadcast_ranks.value)
            )
            while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(process_partition, schema_ddl)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, converting lists of primitives to NumPy arrays."""

    def convert_scalar(value: pa.Scalar):
        is_primitive_list = pa.types.is_list(value.type) and pa.types.is_primitive(
            value.type.value_type
        )
        return (
            value.values.to_numpy(zero_copy_only=False)
            if is_primitive_list
            else value.as_py()
        )

    for batch in batches:
        for values in zip(*batch.columns, strict=True):
            yield dict(
                zip(batch.schema.names, map(convert_scalar, values), strict=True)
            )
