"""Brute-force reference implementations for validating Spark jobs whose logic cannot be expressed in SQL."""

import io
import re
import zipfile
from collections import Counter

import numpy as np

from tests.support import collect_rows, run_sql


def year_files(data_dir):
    """Yield ``(archive_id, member, birth_year, status, rows)`` for every year file and unreadable archive."""
    for archive_id, content in collect_rows(
        run_sql(data_dir, "SELECT archive_id, content FROM name_archives")
    ):
        if not (content.startswith(b"PK") and zipfile.is_zipfile(io.BytesIO(content))):
            yield archive_id, None, None, "unreadable", []
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        for info in archive.infolist():
            if re.fullmatch(r"yob[0-9]{4}\.txt", info.filename):
                try:
                    status, rows = "loaded", _parse_name_lines(
                        archive.read(info).decode()
                    )
                except (ValueError, zipfile.BadZipFile):
                    status, rows = "refused", []
                yield archive_id, info.filename, int(info.filename[3:7]), status, rows


def _parse_name_lines(text):
    rows = []
    for line in filter(None, (line.removesuffix("\r") for line in text.split("\n"))):
        name, gender, count = line.split(",")
        digits = count.removeprefix("-")
        if count and not (digits.isascii() and digits.isdigit() and len(digits) <= 18):
            raise ValueError(line)
        rows.append((name or None, gender or None, int(count) if count else None))
    return rows


def name_totals(data_dir):
    """Return ``(birth_year, gender, name, lines, births)`` aggregated over all loadable year files."""
    lines, births = Counter(), Counter()
    for _, _, year, _, rows in year_files(data_dir):
        for name, gender, count in rows:
            lines[year, gender, name] += 1
            births[year, gender, name] += count or 0
    return [(*key, lines[key], births[key]) for key in lines]


def pairwise_auc(scores, labels):
    """Compute the ROC AUC by comparing every positive with every negative."""
    scores = np.round(np.asarray(scores, float), 10)
    labels = np.asarray(labels)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not len(positives) or not len(negatives):
        return None
    return float(
        np.mean(
            [
                np.mean((score > negatives) + (score == negatives) / 2)
                for score in positives
            ]
        )
    )


def mean_log_loss(margins, labels):
    return float(np.mean(np.logaddexp(0, margins) - np.asarray(labels) * margins))


def objective(matrix, labels, weights, l1_reg, l2_reg):
    """Compute the penalised mean log loss. The first weight is the intercept."""
    penalty = (
        l1_reg * np.abs(weights[1:]).sum() + l2_reg / 2 * np.square(weights[1:]).sum()
    )
    return mean_log_loss(matrix @ weights, labels) + penalty / len(labels)


def to_category_level(value):
    return str(value).lower() if isinstance(value, bool) else value


def build_design_matrix(train_rows, rows, numeric_cols, categorical_cols=()):
    """Return the dense design matrix of ``rows``, using the encoding fitted on ``train_rows``, and each column's term."""
    columns = {("(intercept)", None): np.ones(len(rows))}
    for name in numeric_cols:
        train_values, values = (
            np.array([row[name] for row in split], float)
            for split in (train_rows, rows)
        )
        columns[name, None] = np.nan_to_num(
            (values - np.nanmean(train_values)) / (np.nanstd(train_values) or np.inf)
        )
    for name in categorical_cols:
        values = np.array([row[name] for row in rows], object)
        for level in dict.fromkeys(row[name] for row in train_rows):
            columns[name, to_category_level(level)] = (values == level).astype(float)
    return np.column_stack(list(columns.values())), list(columns)


def fit_newton(matrix, labels):
    """Fit maximum-likelihood logistic regression weights with Newton's method."""
    weights = np.zeros(matrix.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-matrix @ weights))
        weights -= np.linalg.lstsq(
            (matrix.T * p * (1 - p)) @ matrix, matrix.T @ (p - labels)
        )[0]
    return weights


def fit_penalised(matrix, labels, l1_reg, l2_reg):
    """Fit weights with L1 and L2 penalties, solving each Newton step by coordinate descent."""
    weights = np.zeros(matrix.shape[1])
    penalised = np.arange(len(weights)) > 0
    for _ in range(15):
        p = 1 / (1 + np.exp(-matrix @ weights))
        hessian = (matrix.T * p * (1 - p)) @ matrix + np.diag(l2_reg * penalised)
        gradient = matrix.T @ (p - labels) + l2_reg * penalised * weights
        for index in list(range(len(weights))) * 200:
            candidate = weights[index] - gradient[index] / hessian[index, index]
            new_weight = np.sign(candidate) * max(
                abs(candidate) - l1_reg * penalised[index] / hessian[index, index], 0
            )
            gradient += hessian[index] * (new_weight - weights[index])
            weights[index] = new_weight
    return weights


def fit_and_predict_margins(train_rows, rows, numeric_cols, label_col):
    """Fit a maximum-likelihood model on the numeric features and return its margins for ``rows``."""
    weights = fit_newton(
        build_design_matrix(train_rows, train_rows, numeric_cols)[0],
        np.array([row[label_col] for row in train_rows]),
    )
    return build_design_matrix(train_rows, rows, numeric_cols)[0] @ weights


def predict_margins(terms, rows):
    """Compute each row's log-odds by summing the contributions of all model terms."""
    level_weights = {
        (t["feature"], t["feature_level"]): t["weight"]
        for t in terms
        if t["kind"] == "category"
    }
    intercept = sum(t["weight"] for t in terms if t["kind"] == "intercept")
    numeric_terms = [t for t in terms if t["kind"] == "numeric" and t["feature_stddev"]]

    def compute_margin(row):
        non_null_terms = [t for t in numeric_terms if row[t["feature"]] is not None]
        numeric_sum = sum(
            t["weight"] * (row[t["feature"]] - t["feature_mean"]) / t["feature_stddev"]
            for t in non_null_terms
        )
        return (
            intercept
            + numeric_sum
            + sum(
                level_weights.get((name, to_category_level(value)), 0)
                for name, value in row.items()
            )
        )

    return np.array([compute_margin(row) for row in rows])
