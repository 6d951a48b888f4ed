"""Byte-level byte pair encoding (Sennrich et al., 2016; Radford et al., 2019) using Spark higher-order functions.

Merges are applied by folding over a word's bytes and looking up ranks in a map literal. The fold runs once per
distinct word in a partition and needs no shuffle: pre-tokenization emits each new word just before the first
documents that use it, Spark encodes those words, and a final step concatenates their token IDs per document.
"""

import base64
import heapq
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    concat_ws,
    format_string,
    get,
    lit,
    raise_error,
    shiftleft,
    shiftright,
    transform,
    when,
)

from visitcast.functions.columns import nested_literal
from visitcast.llm.batches import (
    NUMBERING_SCALE,
    WordIndexer,
    flatten_bytes,
    list_array,
    to_python_list,
    slice_by_text_size,
)
from visitcast.llm.frames import column, let, text_or_empty
from visitcast.llm.splitting import PreTokenizer
from visitcast.llm.vocabularies import SPLIT_PATTERN

# A task's word cache resets above this size; evicted words are re-encoded when they recur.
MAX_KNOWN_WORDS = 750_000
# The fold is quadratic in word length, so longer words use an equivalent heap-based merge.
MAX_FOLDED_BYTES = 128

_WORDS_PER_BATCH = 10_000
_FIELD_BITS = 20
_ID = _NONE = (1 << _FIELD_BITS) - 1
_PLACE = _ID << _FIELD_BITS
_RANK_SHIFT = 2 * _FIELD_BITS
_NO_MERGE = _NONE << _RANK_SHIFT
_STREAM = (
    "id BIGINT, words BINARY, number INT, unmerged ARRAY<BIGINT>, merged ARRAY<INT>"
)
_STREAM_TYPES = {
    "id": pa.int64(),
    "words": pa.binary(),
    "number": pa.int32(),
    "unmerged": pa.list_(pa.int64()),
    "merged": pa.list_(pa.int32()),
}


def encode(
    documents: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ID and ``token_ids`` of each document, applying BPE separately to each match of ``pattern``.

    Null or empty text produces no tokens, and special-token strings are encoded as ordinary text. Other columns
    are ignored. All rows are returned, including those with null or duplicate IDs.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"A byte-level vocabulary needs every byte, but lacks {missing}."
        )
    if max(ranks.values()) >= _NONE:
        raise ValueError(f"Ranks must be below {_NONE}.")
    text_df = documents.select(
        column(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text")
    )
    ranks_bc = text_df.sparkSession.sparkContext.broadcast(ranks)
    pretokenizer = PreTokenizer(pattern)
    stream_df = text_df.mapInArrow(
        lambda batches: _pretokenize_batches(batches, ranks_bc.value, pretokenizer),
        _STREAM,
    )
    ids = coalesce("merged", _apply_merges(col("unmerged"), ranks))
    merged_df = stream_df.select("id", "words", "number", ids.alias("ids"))
    return merged_df.mapInArrow(
        _assemble_documents, "id BIGINT, token_ids ARRAY<INT>"
    ).withColumnRenamed("id", id_col)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Decode token IDs to their concatenated bytes. Null input returns null, and an unknown ID raises an error."""
    by_id = {rank: base64.b64encode(token).decode() for token, rank in ranks.items()}
    # Spark concatenates only strings in linear time. The casts preserve bytes, even for partial UTF-8 characters.
    tokens = nested_literal(
        [by_id.get(rank) for rank in range(max(by_id) + 1)], "array<binary>"
    ).cast("array<string>")

    def lookup_token(token_id: Column) -> Column:
        return coalesce(
            get(tokens, token_id),
            raise_error(format_string("Unknown token id %d.", token_id)),
        )

    return when(ids.isNotNull(), concat_ws("", transform(ids, lookup_token))).cast(
        "binary"
    )


def _apply_merges(unmerged: Column, ranks: dict[bytes, int]) -> Column:
    """Apply BPE merges to a word's bytes, merging the leftmost lowest-ranked adjacent pair at each step.

    Each part is an integer with three bit fields: its merge rank with the next part, its position, and its token ID.
    The minimum therefore identifies the next merge, which changes the ranks of only two parts. Spark interprets
    lambda bodies instead of generating code, so every operation here adds overhead to each merge of each word.
    """
    rank_map, num_buckets = _build_rank_map(ranks)

    def lookup_rank(table: Column, left: Column, right: Column) -> Column:
        bucket = shiftleft(left, _FIELD_BITS).bitwiseOR(right) % num_buckets
        return coalesce(table[bucket][left], lit(_NO_MERGE))

    def merge_pair(table: Column, parts: Column, best: Column, index: Column) -> Column:
        """Remove ``best`` and replace the next part with the merged token. This is faster than slicing in Spark."""
        merged_id = shiftright(best, _RANK_SHIFT)
        next_id = get(parts, index + 1).bitwiseAND(_ID)

        def update_part(part: Column, prev: Column, right: Column) -> Column:
            updated_prev = lookup_rank(
                table, part.bitwiseAND(_ID), merged_id
            ).bitwiseOR(part.bitwiseAND(_PLACE | _ID))
            merged_part = (
                lookup_rank(table, merged_id, next_id)
                .bitwiseOR(part.bitwiseAND(_PLACE))
                .bitwiseOR(merged_id)
            )
            return _if(
                part == right, merged_part, _if(part == prev, updated_prev, part)
            )

        def rebuild_parts(prev: Column, right: Column) -> Column:
            return transform(
                array_remove(parts, best), lambda part: update_part(part, prev, right)
            )

        return let(
            get(parts, index - 2),
            lambda prev: let(parts[index], lambda right: rebuild_parts(prev, right)),
        )

    def merge_step(table: Column, parts: Column, best: Column) -> Column:
        merged = let(
            array_position(parts, best).cast("int"),
            lambda index: merge_pair(table, parts, best, index),
        )
        return _if(best < _NO_MERGE, merged, parts)

    def merge_all(table: Column) -> Column:
        return aggregate(
            unmerged,
            unmerged,
            lambda parts, _: let(
                array_min(parts), lambda best: merge_step(table, parts, best)
            ),
        )

    return transform(let(rank_map, merge_all), lambda part: part.bitwiseAND(_ID)).cast(
        "array<int>"
    )


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    """Build a SQL ``if`` expression, which is faster than ``when`` in interpreted mode."""
    return call_function("if", condition, then, otherwise)


def _build_rank_map(ranks: dict[bytes, int]) -> tuple[Column, int]:
    """Return a literal lookup table from token pairs to merge rank bit fields, and its number of buckets.

    Merges within a token follow the same order in every word, so one pair per token is enough. Spark map lookups
    are linear scans, so pairs are bucketed by modulo into many small maps. The bucket count exceeds the largest
    token ID, so the left token alone identifies a pair within its bucket.
    """
    num_buckets = max(ranks.values()) + 1 | 1
    buckets: dict[int, dict[int, int]] = {}
    for token, rank in ranks.items():
        if len(parts := _merge_by_heap(token, ranks, longest=len(token) - 1)) == 2:
            left, right = parts
            buckets.setdefault((left << _FIELD_BITS | right) % num_buckets, {})[
                left
            ] = (rank << _RANK_SHIFT)
    rank_map = nested_literal(
        list(map(buckets.get, range(num_buckets))), "array<map<string, bigint>>"
    )
    return rank_map.cast("array<map<bigint, bigint>>"), num_buckets


def _build_initial_parts(ranks: dict[bytes, int]) -> np.ndarray:
    """Build a lookup table of initial rank and token ID bit fields, indexed by ``[byte, next_byte]``."""
    pair_ranks = np.full((256, 256), _NONE, np.int64)
    for token, rank in ranks.items():
        if len(token) == 2:
            pair_ranks[tuple(token)] = rank
    return pair_ranks << _RANK_SHIFT | np.array(
        [[ranks[bytes([byte])]] for byte in range(256)]
    )


def _to_byte_parts(words: pa.Array, initial_parts: np.ndarray) -> pa.Array:
    """Convert words to the input format of ``_apply_merges``, with one bit-packed part per byte."""
    data, offsets = flatten_bytes(words)
    lengths = np.diff(offsets)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    parts = initial_parts[data, np.roll(data, -1)] | positions << _FIELD_BITS
    parts[offsets[1:][lengths > 0] - 1] |= _NO_MERGE
    return list_array(parts, offsets)


def _pretokenize_batches(
    batches: Iterable[pa.RecordBatch],
    ranks: dict[bytes, int],
    pretokenizer: PreTokenizer,
) -> Iterator[pa.RecordBatch]:
    """Interleave batches of new words, indexed from 0, with batches of documents encoded as word indices."""
    initial_parts = _build_initial_parts(ranks)
    indexer = WordIndexer()
    for batch in slice_by_text_size(batches, "text", scale=NUMBERING_SCALE):
        words, offsets = pretokenizer.split(batch["text"])
        word_indices, num_known, new_words = indexer.number(words, MAX_KNOWN_WORDS)
        for start in range(0, len(new_words), _WORDS_PER_BATCH):
            chunk = new_words[start : start + _WORDS_PER_BATCH]
            merged = [
                _encode_special_case(word, ranks) for word in to_python_list(chunk)
            ]
            unmerged = _to_byte_parts(chunk, initial_parts)
            yield _make_stream_batch(
                number=num_known + start + np.arange(len(chunk)),
                unmerged=unmerged,
                merged=merged,
            )
        yield _make_stream_batch(
            id=batch["id"],
            words=[doc.tobytes() for doc in np.split(word_indices, offsets[1:-1])],
        )


def _make_stream_batch(**columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    defaults = {
        name: pa.nulls(num_rows, data_type) for name, data_type in _STREAM_TYPES.items()
    }
    return pa.record_batch(
        defaults
        | {
            name: pa.array(values, _STREAM_TYPES[name])
            for name, values in columns.items()
        }
    )


def _assemble_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_cache: list[pa.Array] = []
    for batch in chain.from_iterable(map(_split_by_row_type, batches)):
        if batch["number"][0].is_valid:
            token_cache = (
                [*token_cache, batch["ids"]]
                if batch["number"][0].as_py()
                else [batch["ids"]]
            )
            continue
        token_cache = [pa.concat_arrays(token_cache or [batch["ids"][:0]])]
        index_bytes, byte_offsets = flatten_bytes(batch["words"])
        word_tokens = token_cache[0].take(index_bytes.view(np.int32))
        token_offsets = np.asarray(word_tokens.offsets)[
            byte_offsets // np.int32().itemsize
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "token_ids": list_array(word_tokens.values, token_offsets),
            }
        )


def _split_by_row_type(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    starts = np.flatnonzero(
        np.diff(np.asarray(pc.is_valid(batch["number"]), np.int8), prepend=-1)
    )
    return list(map(batch.slice, starts, np.diff(starts, append=len(batch))))


def _encode_special_case(word: bytes, ranks: dict[bytes, int]) -> list[int] | None:
    """Return token IDs if the word is in the vocabulary or too long to merge in Spark, otherwise None."""
    if word in ranks:
        return [ranks[word]]
    return (
        _merge_by_heap(word, ranks, len(word)) if len(word) > MAX_FOLDED_BYTES else None
    )


def _merge_by_heap(word: bytes, ranks: dict[bytes, int], longest: int) -> list[int]:
    """Apply BPE merges in O(n log n), producing tokens of at most ``longest`` bytes.

    Parts form a doubly linked list indexed by start offset.
    """
    size = len(word)
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = []

    def push_candidate(start: int) -> None:
        if (
            start >= 0
            and next_pos[start] < size
            and (pair := word[start : next_pos[next_pos[start]]]) in ranks
        ):
            heapq.heappush(heap, (ranks[pair], start, start + len(pair)))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if (
            next_pos[start]
            and next_pos[next_pos[start]] == end
            and end - start <= longest
        ):
            next_pos[next_pos[start]], next_pos[start], prev_pos[end] = 0, end, start
            push_candidate(prev_pos[start])
            push_candidate(start)
    return [ranks[word[start:end]] for start, end in enumerate(next_pos[:size]) if end]
