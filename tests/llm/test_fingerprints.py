"""Tests for fingerprint similarity estimates against the exact Jaccard similarity."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import get_physical_plan, collect_rows
from visitcast.llm.fingerprints import (
    BINS,
    fingerprint,
    estimate_jaccard,
    with_fingerprint,
)
from visitcast.workspace import create_small_dataframe


def jaccard(*texts):
    first, second = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(str.split, texts)
    )
    return len(first & second) / len(first | second)


@pytest.mark.parametrize(
    "words",
    [8, 40, 2000],
    ids=["nearly all bins empty", "most bins empty", "all bins filled"],
)
def test_estimates_are_unbiased_with_low_variance(spark, words):
    pairs = []
    for seed in range(150):
        text = generate_prose(seed, words)
        n_shared = words * (seed % 5) // 4
        pairs.append(
            (
                text,
                " ".join(
                    [
                        *text.split()[:n_shared],
                        *generate_prose(f"other {seed}", words - n_shared).split(),
                    ]
                ),
            )
        )
    estimate = estimate_jaccard(fingerprint(col("a")), fingerprint(col("b"))).alias(
        "estimate"
    )
    estimates = np.ravel(
        collect_rows(
            create_small_dataframe(spark, pairs, "a STRING, b STRING").select(estimate)
        )
    )
    errors = estimates - [jaccard(*pair) for pair in pairs]
    assert abs(errors.mean()) < 0.015
    assert errors.std() < 0.04
    assert estimates[::5].mean() < 0.02
    assert estimates.min() >= 0
    assert (estimates[4::5] == 1).all()


def test_fingerprints_edge_case_texts_without_python_udf_or_shuffle(spark):
    long_text = generate_prose(1, 100_000)
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            " ONE\n",
            long_text,
            long_text,
            f"{long_text} {generate_prose(2, 10_000)}",
        ],
    )
    result = with_fingerprint(docs.withColumn("fingerprint", lit(0)))
    fingerprints = [
        value
        for _, value in sorted(collect_rows(result.select("doc_id", "fingerprint")))
    ]
    assert all(re.fullmatch(f"[0-9a-f]{{{BINS}}}", value) for value in fingerprints)
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        3,
        7,
        7,
        9,
    ]
    assert result.columns == [*docs.columns, "fingerprint"]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))


def test_unrelated_short_texts_have_low_similarity(spark):
    first, second = (
        fingerprint(concat(lit(word), col("id").cast("string")))
        for word in ("one", "other")
    )
    assert (
        spark.range(300)
        .agg(F.max(estimate_jaccard(first, second)).alias("most"))
        .first()
        .most
        < 0.1
    )


def test_estimate_corrects_for_chance_collisions_and_requires_equal_lengths(spark):
    pairs = [("0" * 16, "0" * 4 + "1" * 12), ("01", "10"), ("01", "012"), ("01", None)]
    result = create_small_dataframe(spark, pairs, "a STRING, b STRING").select(
        estimate_jaccard(col("a"), col("b"))
    )
    assert collect_rows(result) == [(pytest.approx(0.2),), (0.0,), (None,), (None,)]
