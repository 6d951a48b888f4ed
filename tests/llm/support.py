"""Helpers for building small test corpora."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitcast.llm.tables import SCHEMAS
from visitcast.workspace import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id a b row hash score kept shard slot size length piece offset lane segments host label tree region
    component_id n_shingles position path words ids part turns vector pivots recurring sequence_id""".split()

# Synthetic edge cases: null, empty and blank texts, non-Latin scripts, control characters and special-token literals.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's 12,345.60 € — naïve café ΟΔΟΣ İ J̌ é 😀👍🏽 日本語のテキスト\x00\x1f\x85 end ~ ~~ .  ",
    "<|endoftext|> a<|startoftext|>b\n\n\n  c \\n",
]


def generate_prose(seed, n_words=100):
    """Generate synthetic sentences from a large vocabulary."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def replace_random_words(text, seed, n_replacements):
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def add_conflicting_columns(df):
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        }
    )


def documents(spark, texts, ids=None):
    """Create a ``(doc_id, text)`` DataFrame with extra conflicting columns. Ids start at 0 unless given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id BIGINT, text STRING")
    ).coalesce(3)


def read(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def write_corpus(data_dir, **tables):
    """Write all corpus tables to Parquet from tuples. Omitted tables are written empty."""
    for table, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), Path(data_dir) / f"{table}.parquet"
        )
    return str(data_dir)


def connected_components(ids, edges):
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in ids}
