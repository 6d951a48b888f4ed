"""Tests that byte-level BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib
import random
import sys
import tracemalloc

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col, lit

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, read
from tests.support import assert_rows, get_physical_plan, collect_rows, settings
from visitcast.llm import batches, byte_bpe, jobs
from visitcast.llm.splitting import PreTokenizer
from visitcast.llm.vocabularies import SPLIT_PATTERN, read_ranks

TOY_RANKS = {bytes([byte]): byte for byte in range(256)}
TOY_RANKS |= {b"bc": 256, b"ab": 257, b"aa": 258, b"abc": 259, b"xyz": 260}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(jobs.BYTE_VOCABULARY)


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_round_trip(spark, ranks, texts, ids=None):
    encoded = byte_bpe.encode(documents(spark, texts, ids), ranks)
    reference_encode = make_reference_encoder(ranks)
    result = encoded.select(
        "*", byte_bpe.decode(col("token_ids"), ranks).alias("decoded")
    )
    rows = zip(
        range(len(texts)) if ids is None else ids, (text or "" for text in texts)
    )
    assert_rows(
        result,
        [(doc_id, reference_encode(text), text.encode()) for doc_id, text in rows],
    )
    return result


def test_round_trip_job_matches_tiktoken(spark, small_dir, ranks):
    expected = []
    encode = make_reference_encoder(ranks)
    for row in read(small_dir, "documents"):
        ids = encode(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(jobs.token_round_trip(spark, small_dir), expected)


def test_round_trips_edge_cases_unicode_and_long_words(spark, ranks):
    rng = random.Random(0)
    characters = [chr(code_point) for code_point in range(0x3000)] + list(
        " \n'sa1"
    ) * 500
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(characters, k=300)) for _ in range(200)),
    ]
    texts += [char * size for char in "a !語" for size in (2, 3, 127, 128, 129, 20_000)]
    texts += [
        generate_prose(1, 8000).replace(" ", "").replace(",", "").replace(".", ""),
        generate_prose(2, 50_000),
    ]
    assert_round_trip(
        spark,
        ranks,
        [*texts, "same", "same", "no id"],
        [*range(len(texts)), -1, -1, None],
    )


def test_handles_merge_order_ties_and_cache_eviction_without_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "MAX_KNOWN_WORDS", 6)
    monkeypatch.setattr(byte_bpe, "MAX_FOLDED_BYTES", 6)
    monkeypatch.setattr(batches, "SLICE_BYTES", 20)
    rng = random.Random(1)
    texts = [
        "",
        "xyz",
        "xyzxyz",
        "aaaaa",
        *("".join(rng.choices("aabbc ", k=rng.randrange(25))) for _ in range(300)),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        plan = get_physical_plan(assert_round_trip(spark, TOY_RANKS, texts))
    assert "aggregate(" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\w+|'"])
def test_batch_split_matches_per_text_regex(pattern):
    rng = random.Random(2)
    splitter = PreTokenizer(pattern)
    # Random text with many contractions, whitespace variants and multi-byte characters.
    fragments = [
        *"'''   \n\t\x1c\x85\xa0\u3000stmdlrevS1٣½.é語😀𝒜\u0301",
        "'re",
        "'ve",
        "'ll",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(20_000)
    ]
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    for texts in random_texts, [all_chars], [""], ["", "'"], ["a'r", "e ", "b"], []:
        words, bounds = splitter.split(pa.array(["skipped", *texts])[1:])
        actual = [
            words[start:end].to_pylist() for start, end in zip(bounds, bounds[1:])
        ]
        assert actual == [
            [word.encode() for word in regex.findall(pattern, text)] for text in texts
        ]


def test_pretokenize_avoids_allocating_python_object_per_word():
    n_words = 200_000
    batch = pa.record_batch({"id": [1], "text": [" ab" * n_words]})
    splitter = PreTokenizer(SPLIT_PATTERN)
    tracemalloc.start()
    try:
        new_words, document = byte_bpe._pretokenize_batches(
            [batch], TOY_RANKS, splitter
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (len(new_words), document["words"].to_pylist()) == (1, [bytes(4 * n_words)])
    assert peak < n_words * sys.getsizeof(" ab")


def test_word_cache_enforces_byte_limit(monkeypatch):
    monkeypatch.setattr(batches, "MAX_KNOWN_BYTES", 100)
    indexer = batches.WordIndexer()
    long_word = b"x" * 200
    results = [
        indexer.number(pa.array(words), 1000)
        for words in ([b"a", b"b", b"a"], [b"b", long_word], [b"b"])
    ]
    assert [
        (indices.tolist(), n_cached, new_words.to_pylist())
        for indices, n_cached, new_words in results
    ] == [
        ([0, 1, 0], 0, [b"a", b"b"]),
        ([1, 2], 2, [long_word]),
        ([0], 0, [b"b"]),
    ]


def test_custom_pattern_encodes_only_matches(spark):
    encoded = byte_bpe.encode(
        documents(spark, ["abc, aab", "!", None]), TOY_RANKS, pattern=r"\w*"
    )
    assert_rows(encoded, [(0, [259, 97, 257]), (1, []), (2, [])])


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark):
    assert collect_rows(
        spark.range(1).select(byte_bpe.decode(lit(None).cast("array<int>"), TOY_RANKS))
    ) == [(None,)]
    with pytest.raises(Exception, match="Unknown token id 261"):
        spark.range(1).select(byte_bpe.decode(lit([97, 261]), TOY_RANKS)).collect()
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.encode(documents(spark, []), {b"a": 0})
