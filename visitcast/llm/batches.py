"""Arrow and NumPy helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
# Word indexing rehashes all known words for every slice, so it uses slices larger by this factor.
NUMBERING_SCALE = 2
MAX_KNOWN_BYTES = 32 << 20


class TokenizedTexts(NamedTuple):
    """Texts as dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class WordIndexer:
    """Indexes distinct words from 0 in first-seen order. Resets once over ``max_words`` or ``MAX_KNOWN_BYTES``."""

    def __init__(self):
        self._words = pa.array([], pa.large_binary())

    def number(
        self, words: pa.Array, max_words: int
    ) -> tuple[np.ndarray, int, pa.Array]:
        """Return each word's index, the number of previously known words, and the new words in index order."""
        num_known = len(self._words)
        if num_known > max_words or self._words.nbytes > MAX_KNOWN_BYTES:
            num_known = 0
        encoded = pa.concat_arrays(
            [self._words[:num_known], words.cast(pa.large_binary())]
        ).dictionary_encode()
        self._words = encoded.dictionary
        return (
            np.asarray(encoded.indices)[num_known:],
            num_known,
            self._words[num_known:],
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all segments ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element ``i`` holds the bytes of ``data[bounds[i]:bounds[i + 1]]``."""
    offsets = np.asarray(bounds, np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, values.offset + len(values) + 1)[
        values.offset :
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def to_python_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def binary_to_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a byte matrix with one row per value."""
    return np.frombuffer(b"".join(to_python_list(values)), np.uint8).reshape(
        len(values), -1
    )


def slice_by_text_size(
    batches: Iterable[pa.RecordBatch], *text_cols: str, scale: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``scale * SLICE_BYTES`` of text to bound memory usage."""
    for batch in batches:
        row_sizes = sum(
            np.asarray(pc.binary_length(batch[name]).fill_null(0), np.int64)
            for name in text_cols
        )
        starts = np.flatnonzero(
            np.diff(
                lengths_to_offsets(row_sizes)[:-1] // (scale * SLICE_BYTES), prepend=-1
            )
        )
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(np.asarray(is_nonempty))[
        np.asarray(word_lists.offsets)
    ]
    return TokenizedTexts(encoded.dictionary, np.asarray(encoded.indices), offsets)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_cols: list[str]
) -> Iterator[pa.Table]:
    """Yield one table per group from batches sorted by integer keys. Each group must fit in memory."""
    group_batches, group_key = [], None
    for batch in filter(len, batches):
        keys = np.column_stack([np.asarray(batch[name]) for name in key_cols])
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        for start, length, key in zip(
            starts,
            np.diff(starts, append=len(batch)),
            keys[starts].tolist(),
            strict=True,
        ):
            if group_batches and key != group_key:
                yield pa.Table.from_batches(group_batches)
                group_batches = []
            group_batches.append(batch.slice(start, length))
            group_key = key
    if group_batches:
        yield pa.Table.from_batches(group_batches)
