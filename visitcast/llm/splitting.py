"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently."""

import sys

import numpy as np
import pyarrow as pa
import regex

from visitcast.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_python_list,
)
from visitcast.llm.vocabularies import SPLIT_PATTERN

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"


class PreTokenizer:
    """Splits text into regex matches. ``SPLIT_PATTERN`` uses a vectorized path with no Python object per match."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._kind_runs = _kind_runs() if pattern == SPLIT_PATTERN else None

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the matches as UTF-8 bytes, and each text's offsets into them. ``texts`` must not contain nulls."""
        if self._kind_runs is None:
            matches = [
                pa.array(self._pattern.findall(text), pa.large_binary())
                for text in to_python_list(texts)
            ]
            return pa.chunked_array(
                matches, pa.large_binary()
            ).combine_chunks(), lengths_to_offsets(list(map(len, matches)))
        data, text_offsets = flatten_bytes(texts)
        match_offsets = _cuts(
            data, _classify_bytes(data, np.repeat(*self._kind_runs)), text_offsets
        )
        return binary_array(data, match_offsets), np.searchsorted(
            match_offsets, text_offsets
        )


def _kind_runs() -> tuple[np.ndarray, np.ndarray]:
    """Return every code point's character class, run-length encoded to be small enough to ship with each task."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.int8)
    characters = (
        np.arange(len(char_classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for run in regex.finditer(pattern, characters):
            char_classes[run.start() : run.end()] = char_class
    run_starts = np.flatnonzero(np.diff(char_classes, prepend=-1))
    return char_classes[run_starts], np.diff(run_starts, append=len(char_classes))


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(char_classes[:256].tobytes()), np.int8
    )
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[non_ascii_indices] = np.repeat(
        char_classes[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return byte_classes


def _cuts(
    data: np.ndarray, byte_classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the start offsets of ``SPLIT_PATTERN`` matches, plus the final end offset. Most are at class changes."""
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    word_starts = (
        np.flatnonzero(
            (byte_classes[:-1] == _SPACE) & is_split[1:-1] & ~is_text_boundary[1:-1]
        )
        + 1
    )
    last_whitespace = word_starts - 1
    is_split[word_starts] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_split[last_whitespace] = True

    # When an apostrophe starts a match and begins a contraction, the match covers exactly that contraction.
    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset in range(1, len(contraction)):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[data[starts + offset] == contraction[offset]]
        is_split[starts + 1], is_split[starts + len(contraction)] = False, True
    return np.flatnonzero(is_split)
