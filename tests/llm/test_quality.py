"""Tests for the boosted trees and the quality classifier's holdout accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    generate_prose,
    read,
    write_corpus,
)
from tests.support import get_physical_plan, collect_rows
from visitcast.llm import jobs
from visitcast.llm.boosting import BoostedTrees, BoostingParams
from visitcast.llm.quality import drop_low_quality, quality_score, train_quality_model
from visitcast.llm.text_statistics import STATISTICS, compute_text_statistics
from visitcast.workspace import create_small_dataframe

# Odd indices hold synthetic low-quality text.
TEXTS = [
    (
        generate_prose(seed).upper().replace(" ", "!!! ")
        if seed % 2
        else generate_prose(seed)
    )
    for seed in range(40)
]


def labels(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id BIGINT, quality INT")
    )


def predict_by_traversal(model, row):
    margin = model.bias
    for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
        node = 0
        while node < len(feature):
            node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
        margin += leaf[node - len(feature)]
    return 1 / (1 + np.exp(-margin))


def test_trees_learn_interaction_and_predictions_match_reference_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    targets = (features[:, 0] > 0.5) ^ (features[:, 1] > -0.3)
    model = BoostedTrees.from_json(
        BoostingParams().fit(features[:3000], targets[:3000].astype(float)).to_json()
    )
    assert ((model.predict(features[3000:]) > 0.5) == targets[3000:]).mean() > 0.97
    assert model.predict(features[:20]) == pytest.approx(
        [predict_by_traversal(model, row) for row in features[:20]]
    )


def test_text_statistics_match_known_values_regardless_of_batch():
    text = "Go go go\nNO!\nNO!"
    actual = dict(
        zip(STATISTICS, compute_text_statistics(pa.array(["", "Go", text, " "]))[2])
    )
    assert list(actual.values()) == list(compute_text_statistics(pa.array([text]))[0])
    expected = {
        "words": 5,
        "upper_bytes": 5 / 16,
        "word_length": 2.4,
        "upper_words": 0.4,
        "plain_words": 0.6,
    }
    expected |= {
        "doubled_words": 0.4,
        "repeated_words": 0.4,
        "repeated_pairs": 0,
        "repeated_lines": 3 / 14,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_holdout_accuracy_without_label_leakage(spark, small_dir, tmp_path):
    scored = {
        row[0]: row for row in collect_rows(jobs.quality_scores(spark, small_dir))
    }
    assert all(
        is_holdout == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, is_holdout, *_ in scored.values()
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in scored.values()
    )
    true_labels = [(row["doc_id"], row["quality"]) for row in read(small_dir, "labels")]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    scored[doc_id][3] == label
                    for doc_id, true_label in true_labels
                    if true_label == label and scored[doc_id][1]
                ]
            )
            >= 0.9
        )

    flipped_labels = [
        (doc_id, 1 - label if scored[doc_id][1] else label)
        for doc_id, label in true_labels
    ]
    texts = [(row["doc_id"], row["text"]) for row in read(small_dir, "documents")]
    rescored_df = jobs.quality_scores(
        spark, write_corpus(tmp_path, documents=texts[::-1], labels=flipped_labels)
    )
    assert {row[0]: row for row in collect_rows(rescored_df)} == scored


def test_handles_edge_case_labels_and_texts(spark):
    edge_case_labels = [(None, 1), (0, None), (0, 7), (0, 1), (2, 0), (99, 1)]
    train_df = documents(spark, [*TEXTS, TEXTS[0], None], [*range(40), 0, None])
    model = train_quality_model(
        train_df,
        labels(
            spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(40)] + edge_case_labels
        ),
    )
    trailing_spam_text = generate_prose(1, 2000) + " BUY!!!" * 300_000
    test_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS[:3],
            trailing_spam_text,
            generate_prose(50),
            generate_prose(50),
            *EDGE_CASE_TEXTS[3:],
        ],
    )
    scores = [
        score
        for _, score in sorted(
            collect_rows(test_df.select("doc_id", quality_score(model)))
        )
    ]
    assert scores[:3] == [0, 0, 0]
    assert scores[3] < 0.3 < 0.7 < scores[4] == scores[5]

    filtered_df = drop_low_quality(test_df, model)
    assert filtered_df.columns == test_df.columns
    assert sorted(row[0] for row in collect_rows(filtered_df)) == [
        doc_id for doc_id, score in enumerate(scores) if score >= 0.7
    ]
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_training_sample_is_bounded_and_may_be_empty(spark):
    positive_labels_df = labels(spark, [(doc_id, 1) for doc_id in range(40)])
    assert train_quality_model(
        documents(spark, TEXTS), positive_labels_df, max_rows=7
    ).bias == pytest.approx(np.log(7.5 / 0.5))
    untrained = train_quality_model(documents(spark, TEXTS), labels(spark, []))
    assert (
        untrained.predict(compute_text_statistics(pa.array(TEXTS))).tolist()
        == [0.5] * 40
    )
