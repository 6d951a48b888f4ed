"""Secret scanning: regexes find candidates, and a random forest filters out false positives.

The forest is trained with MLlib and compiled into a single Spark expression. Each text is therefore scanned,
scored and redacted within its row, with no shuffle and no Python on the executors.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from visitcast.functions.columns import nested_literal
from visitcast.llm.frames import column, let
from visitcast.llm.secret_features import features, segments
from visitcast.workspace import checkpoint_dataframe

THRESHOLD = 0.5
REDACTION_MARKER = "[REDACTED]"

_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_NODES_SCHEMA = (
    "array<struct<feature: int, threshold: double, low: int, high: int, share: double>>"
)
# Offsets are summed in blocks to avoid quadratic cost on texts with very many candidates.
_SUM_BLOCK_SIZE = 256


@dataclass(frozen=True)
class SecretForest:
    """A trained forest as a flat list of ``nodes``. Each leaf points to itself; ``share`` is its fraction of secrets."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        num_trees: int = 30,
        max_depth: int = 10,
        seed: int = 0,
    ) -> "SecretForest":
        """Train on the findings ``(value, before, after, path, label)`` labelled 1 (secret) or 0 (not a secret).

        Reviewed rows from ``list_findings`` have these columns. With binary labels, regression trees split like
        Gini trees, and their leaves hold the fraction of secrets instead of a class vote.
        """
        feature_array = features(*map(col, ("value", "before", "after", "path")))
        labelled = findings.filter(col("label").isin(0, 1))
        training_df = checkpoint_dataframe(
            labelled.select(array_to_vector(feature_array).alias("features"), "label")
        )
        if training_df.isEmpty():
            raise ValueError("A secret forest needs findings that are labelled 0 or 1.")
        forest = RandomForestRegressor(
            numTrees=num_trees, maxDepth=max_depth, seed=seed
        ).fit(training_df)
        lines = iter(forest.toDebugString.splitlines())
        nodes = []
        return cls(
            nodes,
            [
                _parse_tree(lines, nodes)
                for line in lines
                if line.lstrip().startswith("Tree ")
            ],
            max_depth,
        )

    def score(
        self, value: Column, before: Column, after: Column, path: Column
    ) -> Column:
        """Estimate the probability that a candidate is a real secret, as the mean leaf value across all trees."""
        nodes = nested_literal(self.nodes, _NODES_SCHEMA)

        def predict(feature_array: Column) -> Column:
            def select_child(node: Column) -> Column:
                return nodes[
                    when(
                        feature_array[node["feature"]] <= node["threshold"], node["low"]
                    ).otherwise(node["high"])
                ]

            roots = nested_literal(
                [self.nodes[root] for root in self.roots], _NODES_SCHEMA
            )
            levels = array_repeat(lit(0), self.depth)
            leaves = aggregate(
                levels,
                roots,
                lambda current_nodes, _: transform(current_nodes, select_child),
            )
            return _array_sum(leaves["share"], "double") / len(self.roots)

        return let(features(value, before, after, path), predict)


def scan_secrets(
    documents: DataFrame,
    forest: SecretForest,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Return the id, ``n_candidates``, ``n_secrets``, ``secrets`` and redacted ``text`` for each input row.

    Each secret is ``(start, length, score)``, with zero-based code point offsets into the original text. Other
    columns are ignored. Null text stays null and has no candidates; a null path is treated as empty.
    """
    scored_df = documents.select(
        column(id_col).alias("id"),
        _score_segments(forest, text_col, path_col).alias("segments"),
    )
    secrets = F.filter(
        _locate_candidates(col("segments")),
        lambda finding: finding["score"] >= threshold,
    )
    return scored_df.select(
        col("id").alias(id_col),
        (size("segments") - 1).cast("bigint").alias("n_candidates"),
        size(F.filter("segments.score", lambda score: score >= threshold))
        .cast("bigint")
        .alias("n_secrets"),
        transform(
            secrets, lambda finding: finding.dropFields("value", "before", "after")
        ).alias("secrets"),
        _redact_segments(col("segments"), threshold).alias("text"),
    )


def redact_secrets(
    documents: DataFrame,
    forest: SecretForest,
    threshold: float = THRESHOLD,
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Replace each secret with ``REDACTION_MARKER``, preserving all rows, columns and non-secret text."""
    redacted = let(
        _score_segments(forest, text_col, path_col),
        lambda judged: _redact_segments(judged, threshold),
    )
    return documents.withColumn(text_col, redacted)


def list_findings(
    documents: DataFrame,
    forest: SecretForest,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """List each candidate with its context and score, for labelling and training. The output has plaintext secrets."""
    findings = let(_score_segments(forest, text_col, path_col), _locate_candidates)
    return documents.select(
        column(id_col), _path(path_col).alias("path"), inline(findings)
    )


def _path(path_col: str | None) -> Column:
    return lit("") if path_col is None else column(path_col)


def _score_segments(
    forest: SecretForest, text_col: str, path_col: str | None
) -> Column:
    def score_segment(segment: Column) -> Column:
        score = forest.score(
            segment["value"], segment["before"], segment["after"], _path(path_col)
        )
        return segment.withField("score", when(segment["value"].isNotNull(), score))

    return transform(segments(column(text_col)), score_segment)


def _redact_segments(judged: Column, threshold: float) -> Column:
    def redact_segment(segment: Column) -> Column:
        value = when(segment["score"] >= threshold, REDACTION_MARKER).otherwise(
            coalesce(segment["value"], lit(""))
        )
        return concat(segment["gap"], value)

    return when(
        judged[0]["gap"].isNotNull(), array_join(transform(judged, redact_segment), "")
    )


def _locate_candidates(judged: Column) -> Column:
    """Return the candidates from the scored segments, each with its start offset and length in the text."""

    def build_findings(lengths: Column, block_lengths: Column) -> Column:
        def build_finding(segment: Column, index: Column) -> Column:
            block = (index / _SUM_BLOCK_SIZE).cast("int")
            index_in_block = index % _SUM_BLOCK_SIZE
            offset = _array_sum(F.slice(block_lengths, 1, block)) + _array_sum(
                F.slice(lengths, index - index_in_block + 1, index_in_block)
            )
            return struct(
                (offset + length(segment["gap"])).alias("start"),
                length(segment["value"]).alias("length"),
                *(
                    segment[name].alias(name)
                    for name in ("score", "value", "before", "after")
                ),
            )

        return transform(F.slice(judged, 1, size(judged) - 1), build_finding)

    def locate_with_block_sums(lengths: Column) -> Column:
        block_starts = sequence(lit(1), size(lengths), lit(_SUM_BLOCK_SIZE))
        block_sums = transform(
            block_starts,
            lambda start: _array_sum(F.slice(lengths, start, _SUM_BLOCK_SIZE)),
        )
        return let(
            block_sums, lambda block_lengths: build_findings(lengths, block_lengths)
        )

    return let(
        transform(
            judged, lambda segment: length(segment["value"]) + length(segment["gap"])
        ),
        locate_with_block_sums,
    )


def _array_sum(values: Column, data_type: str = "int") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def _parse_tree(lines: Iterator[str], nodes: list[dict]) -> int:
    """Parse the next subtree from MLlib's debug string, append it to ``nodes`` and return its root index."""
    line, node_index = next(lines), len(nodes)
    nodes.append(
        {
            "feature": 0,
            "threshold": 0.0,
            "low": node_index,
            "high": node_index,
            "share": 0.0,
        }
    )
    if split := _TREE_SPLIT_PATTERN.search(line):
        left_index = _parse_tree(lines, nodes)
        next(lines)
        nodes[node_index].update(
            feature=int(split[1]),
            threshold=float(split[2]),
            low=left_index,
            high=_parse_tree(lines, nodes),
        )
    else:
        nodes[node_index]["share"] = float(line.rpartition(" ")[2])
    return node_index
