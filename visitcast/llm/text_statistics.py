"""Language-agnostic document statistics for quality filtering, computed in batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visitcast.llm.batches import to_python_list, split_words
from visitcast.llm.shingles import shingle_sets_from_hashes

_BYTE_CLASSES = {
    "upper_bytes": bytes(range(ord("A"), ord("Z") + 1)),
    "lower_bytes": bytes(range(ord("a"), ord("z") + 1)),
    "digit_bytes": b"0123456789",
    "space_bytes": b" \t\r",
    "newline_bytes": b"\n",
    "sentence_bytes": b".,;:",
    "emphasis_bytes": b"!?",
    "symbol_bytes": b"#$%&*+<=>@[\\]^_`{|}~",
    "non_ascii_bytes": bytes(range(128, 256)),
}
_WORD_PREDICATES = {
    "plain_words": pc.utf8_is_alpha,
    "upper_words": pc.utf8_is_upper,
    "title_words": pc.utf8_is_title,
}
_REPETITION_NGRAM_SIZES = {
    "repeated_words": 1,
    "repeated_pairs": 2,
    "repeated_phrases": 5,
}

STATISTICS = (
    "words",
    *_BYTE_CLASSES,
    "byte_entropy",
    "word_length",
    "word_length_spread",
    "short_words",
    *_WORD_PREDICATES,
    "doubled_words",
    *_REPETITION_NGRAM_SIZES,
    "repeated_lines",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text; nulls are not allowed. Most are fractions, with 0/0 defined as 0."""
    raw_bytes = to_python_list(texts.cast(pa.large_binary()))
    stats = {
        **_compute_byte_statistics(raw_bytes),
        **_of_words(texts),
        "repeated_lines": list(map(_duplicate_line_fraction, raw_bytes)),
    }
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)


def _compute_byte_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    counts = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    sizes = np.maximum(counts.sum(axis=1), 1)
    frequencies = counts / sizes[:, None]
    class_fractions = {
        name: counts[:, list(members)].sum(axis=1) / sizes
        for name, members in _BYTE_CLASSES.items()
    }
    return {
        **class_fractions,
        "byte_entropy": -(
            frequencies * np.log2(np.where(counts > 0, frequencies, 1))
        ).sum(axis=1),
    }


def _of_words(texts: pa.Array) -> dict[str, np.ndarray]:
    vocabulary, codes, offsets = split_words(texts)
    word_counts = np.diff(offsets)
    starts = offsets[:-1][word_counts > 0]

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(word_counts))
        sums[word_counts > 0] = np.add.reduceat(values, starts, dtype=np.float64)
        return sums / np.maximum(word_counts, 1)

    lengths = np.asarray(pc.utf8_length(vocabulary), np.float64)[codes]
    is_consecutive_duplicate = np.diff(codes, prepend=-1) == 0
    is_consecutive_duplicate[starts] = False
    return {
        "words": word_counts,
        "word_length": mean_per_text(lengths),
        "word_length_spread": np.sqrt(
            np.maximum(mean_per_text(lengths**2) - mean_per_text(lengths) ** 2, 0)
        ),
        "short_words": mean_per_text(lengths <= 3),
        "doubled_words": mean_per_text(is_consecutive_duplicate),
        **{
            name: mean_per_text(np.asarray(predicate(vocabulary), bool)[codes])
            for name, predicate in _WORD_PREDICATES.items()
        },
        **{
            name: _duplicate_ngram_fraction(codes.astype(np.uint64), offsets, width)
            for name, width in _REPETITION_NGRAM_SIZES.items()
        },
    }


def _duplicate_ngram_fraction(
    word_codes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the fraction of each text's ``width``-word n-grams that duplicate an earlier one in the same text."""
    word_counts = np.diff(offsets)
    ngram_counts = np.where(
        word_counts < width, np.minimum(word_counts, 1), word_counts - width + 1
    )
    return (
        ngram_counts
        - np.fromiter(
            map(len, shingle_sets_from_hashes(word_codes, offsets, width)), np.int64
        )
    ) / np.maximum(ngram_counts, 1)


def _duplicate_line_fraction(text: bytes) -> float:
    lines = text.split(b"\n")
    total_bytes = sum(map(len, lines))
    return 1 - sum(map(len, set(lines))) / total_bytes if total_bytes else 0.0
