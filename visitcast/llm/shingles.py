"""Word shingles of whole texts, and their MinHash signatures."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from visitcast.llm.batches import to_python_list, split_words

SHINGLE_WORDS = 5

# The odd number nearest to 2**64 divided by the golden ratio, the standard multiplier for hash mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 1024


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = to_python_list(words.vocabulary.cast(pa.large_binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return shingle_sets_from_hashes(hashes[words.codes], words.bounds, width)


def shingle_sets_from_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    """Compute ``shingle_sets`` for texts whose words are already encoded as 64-bit integers."""
    shingles = _hash_shingles(word_hashes, width)
    return [
        (
            _distinct(shingles[start : end - width + 1])
            if end - start >= width
            else _hash_shingles(word_hashes[start:end], end - start)
        )
        for start, end in pairwise(offsets.tolist())
    ]


def permutation_multipliers(num_permutations: int, seed: int) -> np.ndarray:
    """Generate odd multipliers, each of which defines a permutation of the 32-bit integers."""
    return np.array(
        [
            xxhash.xxh32_intdigest(b"%d" % index, seed) | 1
            for index in range(num_permutations)
        ],
        np.uint32,
    )


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return a shingle set's minimum hash under each permutation, as 31-bit integers."""
    odd_hashes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
        permuted_hashes = (
            odd_hashes[start : start + _SHINGLES_PER_BATCH, None] * multipliers
        )
        np.minimum(min_hashes, permuted_hashes.min(axis=0), out=min_hashes)
    return min_hashes >> np.uint32(1)


def mixed(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` into the running 64-bit hashes in ``state``."""
    product = (state ^ values) * _HASH_MULTIPLIER
    return product ^ (product >> np.uint64(29))


def _hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    state = np.zeros(max(len(hashes) - width + 1, 0) if width else 0, np.uint64)
    for offset in range(width):
        state = mixed(state, hashes[offset : offset + len(state)])
    return state


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_duplicate = sorted_values[1:] == sorted_values[:-1]
    return (
        sorted_values[np.append(True, ~is_duplicate)]
        if is_duplicate.any()
        else sorted_values
    )
