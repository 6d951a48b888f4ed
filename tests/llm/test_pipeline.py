"""End-to-end tests that each pipeline stage's output propagates to the packed sequences."""

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    add_conflicting_columns,
    replace_random_words,
    generate_prose,
    write_corpus,
)
from tests.support import assert_rows, collect_rows
from visitcast.llm import jobs
from visitcast.llm.secret_scan import REDACTION_MARKER
from visitcast.llm.tables import read_corpus
from visitcast.llm.vocabularies import resolve_vocabulary_path
from visitcast.workspace import materialize_table

# The password and the low-quality documents are synthetic.
PASSWORD = "5f0c9a7be41d83c26a"
GOOD_DOCS = {doc_id: generate_prose(doc_id, 150 + 10 * doc_id) for doc_id in range(30)}
LOW_QUALITY_DOCS = {
    doc_id: generate_prose(doc_id).upper().replace(" ", "$$$ ")
    for doc_id in range(30, 50)
}
DUPLICATE_DOCS = {50: GOOD_DOCS[1], 51: replace_random_words(GOOD_DOCS[2], 0, 2)}
SECRET_DOCS = {
    52: f"{generate_prose(52, 200)} password={PASSWORD} {generate_prose(53, 2000)}"
}
BLANK_DOCS = {53: None, 54: "", 55: " \n"}


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = [
        *(
            GOOD_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | SECRET_DOCS | BLANK_DOCS
        ).items(),
        (3, GOOD_DOCS[3]),
        (None, generate_prose(60, 200)),
    ]
    rows = [(doc_id, text, None, None, len(text or "")) for doc_id, text in texts]
    labels = [
        (doc_id, int(doc_id in GOOD_DOCS)) for doc_id in GOOD_DOCS | LOW_QUALITY_DOCS
    ]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)
    docs = add_conflicting_columns(read_corpus(spark, data_dir, "documents"))
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_table(
                stage(spark, results[-1] if results else docs, data_dir), name
            )
        )
    filtered, deduplicated, redacted, packed = results

    assert filtered.columns == deduplicated.columns == redacted.columns == docs.columns
    assert {doc_id for (doc_id,) in collect_rows(filtered.select("doc_id"))} == {
        None,
        *GOOD_DOCS,
        *DUPLICATE_DOCS,
        *SECRET_DOCS,
    }
    expected = GOOD_DOCS | {
        52: SECRET_DOCS[52].replace(PASSWORD, REDACTION_MARKER),
        None: generate_prose(60, 200),
    }
    assert_rows(
        redacted.select("doc_id", "text", "n_chars"),
        [(*row, len(row[1])) for row in expected.items()],
    )

    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(jobs.PACKING_VOCABULARY))
    )
    token_counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False)) + 1
        for doc_id, text in expected.items()
    }
    assert dict(collect_rows(packed.groupBy("doc_id").sum("length"))) == token_counts
    assert sorted(
        collect_rows(corpus_pipeline.run(spark, data_dir)), key=repr
    ) == sorted(collect_rows(packed), key=repr)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
