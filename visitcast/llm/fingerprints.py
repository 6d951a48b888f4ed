"""Compact document fingerprints using one-permutation MinHash, built entirely from native Spark expressions.

Each shingle is hashed once, and the hash determines its bin (Li, Owen and Zhang, 2012). Empty bins are filled by
optimal densification (Shrivastava, 2017). Four low bits of each bin's minimum are kept (Li and König, 2010).
All computation is row-local, so fingerprinting needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from visitcast.llm.frames import column, let

BINS = 256
BITS = 4

_HEX_DIGITS = "0123456789abcdef"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Number of sequential probes per empty bin. These almost always find a non-empty bin unless the text is very short.
_DIRECT_PROBES = 16


def with_fingerprint(
    documents_df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    **options,
) -> DataFrame:
    """Add each row's ``fingerprint`` as ``output_col``, replacing any column of that name. No rows are dropped."""
    return documents_df.withColumn(output_col, fingerprint(column(text_col), **options))


def fingerprint(text: Column, bins: int = BINS, width: int = 5) -> Column:
    """Compute a fingerprint with one hex digit per bin from the ``width``-word shingles of the full text.

    Words are lowercased and split on ASCII whitespace. A text with fewer than ``width`` words forms a single
    shingle, so null, empty and blank texts all have the same fingerprint.
    """
    if bins < 2 or bins & (bins - 1):
        raise ValueError(f"The number of bins must be a power of two, not {bins}.")
    hashes = let(
        _word_hashes(text), lambda word_hashes: _shingle_hashes(word_hashes, width)
    )
    minima = let(
        sort_array(hashes), lambda sorted_hashes: _bin_minima(sorted_hashes, bins)
    )
    densified = let(minima, lambda bin_minima: _densify(bin_minima, bins))
    hex_digits = array(*map(lit, _HEX_DIGITS))
    return array_join(
        transform(
            densified,
            lambda value: hex_digits[value.bitwiseAND(2**BITS - 1).cast("int")],
        ),
        "",
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null or lengths differ.

    The estimate is corrected for random collisions between the retained bits of unrelated minima.
    """
    matches = zip_with(split(left, ""), split(right, ""), lambda a, b: a == b)
    match_rate = try_divide(size(array_remove(matches, False)), length(left))
    collision_prob = 2.0**-BITS
    return when(
        length(left) == length(right),
        greatest((match_rate - collision_prob) / (1 - collision_prob), lit(0.0)),
    )


def _word_hashes(text: Column) -> Column:
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word))


def _shingle_hashes(word_hashes: Column, width: int) -> Column:
    """Hash each shingle, ignoring out-of-range words. Hashes are non-negative, so sorting them also sorts by bin."""
    starts = sequence(lit(0), greatest(size(word_hashes) - width, lit(0)))
    return transform(
        starts,
        lambda start: shiftrightunsigned(
            xxhash64(*(get(word_hashes, start + i) for i in range(width))), 1
        ),
    )


def _bin_index(hash_value: Column, bins: int) -> Column:
    return shiftright(hash_value, 64 - bins.bit_length()).cast("int")


def _previous_bin_index(sorted_hashes: Column, index: Column, bins: int) -> Column:
    return coalesce(_bin_index(get(sorted_hashes, index - 1), bins), lit(-1))


def _bin_minima(sorted_hashes: Column, bins: int) -> Column:
    return F.filter(
        sorted_hashes,
        lambda value, index: _bin_index(value, bins)
        != _previous_bin_index(sorted_hashes, index, bins),
    )


def _densify(minima: Column, bins: int) -> Column:
    """Return one value per bin, filling each empty bin from the first non-empty bin in its probe sequence.

    The probe sequence depends only on the bin id, so it is consistent across texts. After the direct probes, it
    falls back to all bins in hashed order, which always terminates and needs no loop. Copied values are rehashed
    with the target bin id; otherwise one collision in the few bits of a short text would repeat across all bins.
    """

    def pad_empty_bins(value: Column, index: Column) -> Column:
        gap = _bin_index(value, bins) - _previous_bin_index(minima, index, bins) - 1
        return concat(array_repeat(lit(None).cast("bigint"), gap), array(value))

    def get_bin_value(minima_by_bin: Column, bin_id: Column) -> Column:
        probes = (
            F.hash(bin_id, lit(attempt)).bitwiseAND(bins - 1)
            for attempt in range(_DIRECT_PROBES)
        )
        fallbacks = transform(
            minima,
            lambda value: struct(
                xxhash64(bin_id, _bin_index(value, bins)), value.alias("value")
            ),
        )
        fill_value = coalesce(
            *(get(minima_by_bin, probe) for probe in probes),
            array_min(fallbacks)["value"],
        )
        return coalesce(get(minima_by_bin, bin_id), xxhash64(bin_id, fill_value))

    bin_ids = sequence(lit(0), lit(bins - 1))
    return let(
        flatten(transform(minima, pad_empty_bins)),
        lambda minima_by_bin: transform(
            bin_ids, lambda bin_id: get_bin_value(minima_by_bin, bin_id)
        ),
    )
