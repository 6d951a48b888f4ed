"""Corpus jobs. Each applies one operator to a whole table using its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, crc32, length, lit, sha2, size, to_json

from visitcast.llm import byte_bpe, packing, quality
from visitcast.llm.boosting import BoostedTrees
from visitcast.llm.chat_trees import build_prefix_trees
from visitcast.llm.embedding_dedup import find_near_duplicate_vectors
from visitcast.llm.fingerprints import with_fingerprint
from visitcast.llm.secret_examples import generate_synthetic_findings
from visitcast.llm.secret_scan import SecretForest, scan_secrets
from visitcast.llm.sharding import SlotMapStore, assign_shards, write_shards
from visitcast.llm.site_templates import extract_main_text
from visitcast.llm.tables import read_corpus
from visitcast.llm.text_dedup import find_near_duplicates
from visitcast.llm.vocabularies import read_ranks
from visitcast.workspace import make_unique_path

PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
FOLDS, HELD_OUT_FOLD = 4, 2


def embedding_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and flag the one to keep in each group."""
    return find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    texts_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def packing_plan(
    spark: SparkSession, data_dir: str, vocabulary: str = PACKING_VOCABULARY
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces_df = packing.tokenize_and_split(
        read_corpus(spark, data_dir, "documents"), vocabulary
    )
    return packing.pack(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def training_sequences(
    spark: SparkSession, data_dir: str, vocabulary: str = PACKING_VOCABULARY
) -> DataFrame:
    """Pack documents into sequences of at most 2048 token ids, recording the document boundaries."""
    return packing.assemble_sequences(
        packing.pack(
            packing.tokenize_and_split(
                read_corpus(spark, data_dir, "documents"), vocabulary
            )
        )
    )


def quality_model(
    spark: SparkSession, data_dir: str, max_rows: int = quality.MAX_TRAINING_ROWS
) -> BoostedTrees:
    """Train the quality classifier on the labelled documents outside the held-out fold."""
    labels_df = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.train_quality_model(
        read_corpus(spark, data_dir, "documents"), labels_df, max_rows
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_rows: int = quality.MAX_TRAINING_ROWS
) -> DataFrame:
    """Score each document's quality and flag the held-out fold, the quarter excluded from training."""
    score = quality.quality_score(quality_model(spark, data_dir, max_rows))
    documents_df = read_corpus(spark, data_dir, "documents")
    scored_df = documents_df.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def chat_trees(
    spark: SparkSession, data_dir: str, vocabulary: str = BYTE_VOCABULARY
) -> DataFrame:
    """Convert conversations to prefix trees of token ids, with positions, attention intervals and a loss mask."""
    return build_prefix_trees(read_corpus(spark, data_dir, "conversations"), vocabulary)


def document_shards(
    spark: SparkSession,
    data_dir: str,
    shards: int = 8,
    maps: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Assign documents to shards balanced by byte size; ``slot`` is a document's position within its shard.

    Slot map versions are stored in the ``maps`` directory to minimize data movement on later runs. If ``folder``
    is set, the shards are also written there. Assignment depends on byte sizes as well as the key, so a document's
    assignment after adding a shard isn't known in advance, and ``grown_shard`` is null.
    """
    documents_df = read_corpus(spark, data_dir, "documents")
    store = SlotMapStore(spark, maps or make_unique_path(spark, "slot_maps"))
    assignments_df = assign_shards(documents_df, shards, store)
    if folder:
        write_shards(documents_df, store.load(), folder)
    return assignments_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(store.version).alias("map_version"),
    )


def document_groups(spark: SparkSession, data_dir: str, percent: int = 75) -> DataFrame:
    """Group near-duplicate documents by five-word shingle overlap and flag the one to keep in each group."""
    return find_near_duplicates(read_corpus(spark, data_dir, "documents"), percent)


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str = BYTE_VOCABULARY
) -> DataFrame:
    """Encode and decode every document, and report its token count with digests of the ids and the decoded bytes."""
    ranks = read_ranks(vocabulary)
    # to_json is Spark's fastest way to comma-join numbers because it avoids allocating a string per element.
    joined_ids = btrim(to_json("token_ids").cast("binary"), lit(b"[]"))
    return byte_bpe.encode(read_corpus(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2(byte_bpe.decode(col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )


def secret_forest(spark: SparkSession, reviewed: str | None = None) -> SecretForest:
    """Train the secret classifier on synthetic findings plus an optional Parquet table of ``reviewed`` findings."""
    findings_df = generate_synthetic_findings(spark)
    if reviewed:
        findings_df = findings_df.union(
            spark.read.parquet(reviewed).select(*findings_df.columns)
        )
    return SecretForest.train(findings_df)


def document_secrets(
    spark: SparkSession, data_dir: str, reviewed: str | None = None
) -> DataFrame:
    """Return the locations of keys, tokens and passwords in each document, along with its redacted text."""
    return scan_secrets(
        read_corpus(spark, data_dir, "documents"),
        secret_forest(spark, reviewed),
        path_col="source",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a compact fingerprint of each document for estimating pairwise similarity."""
    return with_fingerprint(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
