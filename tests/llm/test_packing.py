"""Tests for token pieces against the reference tokenizer, and for packing against naive best-fit bin packing."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    generate_prose,
    read,
)
from tests.support import assert_rows, collect_rows
from visitcast.llm import jobs, word_tokens
from visitcast.llm.packing import (
    BestFitPacker,
    pack,
    assemble_sequences,
    tokenize_and_split,
)
from visitcast.llm.vocabularies import resolve_vocabulary_path
from visitcast.llm.word_tokens import WordEncoder


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_vocabulary_path(jobs.PACKING_VOCABULARY)))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordEncoder(tokenizer.to_str())


def reference_pieces(tokenizer, doc_id, text, capacity):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for piece, start in enumerate(range(0, len(ids), capacity)):
        piece_tokens = np.array(ids[start : start + capacity], "<u4")
        yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def validated_sequence_lengths(packed):
    """Return the length of each sequence, asserting that its pieces have no gaps or overlaps."""
    end_offsets = Counter()
    for sequence_id, offset, length in sorted(
        collect_rows(packed.select("sequence_id", "offset", "length"))
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


def assert_same_ids(encoder, tokenizer, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_packer_matches_naive_best_fit(sizes, max_open_bins):
    packer, loads = BestFitPacker(20, max_open_bins), []
    for size in sizes:
        best_load = max((load for load in loads if load + size <= 20), default=0)
        if best_load or len(loads) == max_open_bins:
            loads.remove(best_load or max(loads))
        loads += [best_load + size] * (best_load + size < 20)
        assert (packer.place(size)[1], packer.open) == (best_load, len(loads))


@example_settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text("aA'sΣ~.1 \ń ") | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert_same_ids(encoder, tokenizer, texts)


def test_handles_cache_eviction_and_whitespace_preserving_tokenizer(
    encoder, tokenizer, monkeypatch
):
    monkeypatch.setattr(word_tokens, "MAX_KNOWN_WORDS", 5)
    byte_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path("byte_bpe_50k.json"))
    )
    for word_encoder, reference in [
        (encoder, tokenizer),
        (encoder, tokenizer),
        (WordEncoder(byte_tokenizer.to_str()), byte_tokenizer),
    ]:
        assert_same_ids(
            word_encoder, reference, [generate_prose(1, 3000), *EDGE_CASE_TEXTS[1:]]
        )


def test_encodes_each_normalized_term_once(tokenizer, monkeypatch):
    recorded_ids = []
    original_encode = Tokenizer.encode_batch_fast

    def encode_spy(self, texts, **options):
        encodings = original_encode(self, texts, **options)
        recorded_ids.extend(
            token_id for encoding in encodings for token_id in encoding.ids
        )
        return encodings

    encoder = WordEncoder(tokenizer.to_str())
    monkeypatch.setattr(Tokenizer, "encode_batch_fast", encode_spy)
    for text in (
        "Garden garden, garden. (GARDEN) Café",
        "garden's garden-garden CAFÉ, café.",
    ):
        assert_same_ids(encoder, tokenizer, [text])
    assert sorted(recorded_ids) == sorted(
        tokenizer.encode("garden café , . ( ) 's -", add_special_tokens=False).ids
    )


def test_preprocessing_of_characters_and_added_tokens_matches_tokenizer(
    encoder, tokenizer
):
    texts = [
        f"{char} A{char}b {char}{char}'S 1{char}. '{char}"
        for char in map(chr, range(0x2100))
    ]
    assert_same_ids(
        encoder,
        tokenizer,
        [*texts, "<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>B a</w>b </w> .'s 'LLx"],
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda custom: custom.add_tokens(["gard"]),
        lambda custom: setattr(custom, "normalizer", normalizers.NFD()),
    ],
)
def test_ids_match_tokenizer_with_custom_preprocessing(tokenizer, change):
    custom = Tokenizer.from_str(tokenizer.to_str())
    change(custom)
    assert_same_ids(
        WordEncoder(custom.to_str()),
        custom,
        ["Garden garden, GARDEN café", *EDGE_CASE_TEXTS[1:]],
    )


def test_packing_job_places_every_token_once_with_near_optimal_sequence_count(
    spark, small_dir, tokenizer
):
    plan = jobs.packing_plan(spark, small_dir)
    rows = read(small_dir, "documents")
    pieces = [
        piece
        for row in rows
        for piece in reference_pieces(tokenizer, row["doc_id"], row["text"], 2048)
    ]
    assert_rows(
        plan.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    lengths = validated_sequence_lengths(plan)
    assert max(lengths) == 2048
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 2048)


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        generate_prose(1, 20_000),
        "x" * 20_000,
        "same",
        "same",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 77, 77, None]
    packed = pack(
        tokenize_and_split(documents(spark, texts, ids), jobs.PACKING_VOCABULARY, 16),
        16,
    )
    unpacked = [
        (
            part["doc_id"],
            part["piece"],
            content[4 * part["offset"] : 4 * (part["offset"] + part["length"])],
        )
        for _, _, content, parts in collect_rows(assemble_sequences(packed))
        for part in parts
    ]
    pieces = [
        piece
        for row in zip(ids, texts)
        for piece in reference_pieces(tokenizer, *row, 16)
    ]
    assert_rows(
        unpacked, [(doc_id, piece, content) for doc_id, piece, _, _, content in pieces]
    )


def test_sharded_packing_is_dense_and_independent_of_partitioning(spark):
    length_expr = "IF(id % 3 = 0, 7, 1 + pmod(hash(id), 100)) AS length"
    pieces = add_conflicting_columns(
        spark.range(6000).selectExpr("id AS doc_id", length_expr)
    )
    packed = [
        pack(pieces.repartition(n_partitions), 100, open_bins=256, pieces_per_lane=1000)
        for n_partitions in (1, 5)
    ]
    assert sorted(collect_rows(packed[0])) == sorted(collect_rows(packed[1]))
    lengths = validated_sequence_lengths(packed[0])
    assert max(lengths) == 100
    assert sum(lengths) >= 0.96 * 100 * len(lengths)


@pytest.mark.parametrize("size", [0, 21])
def test_rejects_empty_or_oversized_piece(size):
    with pytest.raises(ValueError, match="cannot go"):
        BestFitPacker(20, 2).place(size)
