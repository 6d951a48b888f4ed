"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first, so a good document is never dropped as a duplicate of a low-quality one. Each stage
reads the full output of the previous one and is materialized, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from visitcast.llm import jobs, packing
from visitcast.llm.quality import drop_low_quality
from visitcast.llm.secret_scan import REDACTION_MARKER, redact_secrets
from visitcast.llm.tables import read_corpus
from visitcast.llm.text_dedup import drop_near_duplicates
from visitcast.workspace import materialize_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank documents and those rejected by the quality classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(docs, jobs.quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact keys, tokens and passwords, and recompute ``n_chars`` for redacted texts. No rows are dropped."""
    redacted = redact_secrets(docs, jobs.secret_forest(spark), path_col="source")
    n_chars = when(col("text").contains(REDACTION_MARKER), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence of at most 2048 tokens."""
    packed = packing.pack(packing.tokenize_and_split(docs, jobs.PACKING_VOCABULARY))
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the materialized output of the last stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs
