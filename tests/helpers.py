"""Result comparison helpers and brute-force reference implementations of the metrics."""

import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path, table, rows):
    """Write dicts to one Parquet file with the table's declared schema; missing keys become null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_table(data_dir, table, rows):
    write_rows(Path(data_dir) / f"{table.name}.parquet", table, rows)


def read_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def read_report(output_dir, name):
    return json.loads((Path(output_dir) / f"{name}.json").read_text())


def read_label_file(path):
    """Read a label file as ``{founder_id: status}``, checking its header and that founder IDs are unique."""
    rows = pd.concat(
        pd.read_csv(part, keep_default_na=False)
        for part in Path(path).glob("part-*.csv")
    )
    assert list(rows.columns) == ["founder_id", "retention_status"]
    assert rows.founder_id.is_unique
    return get_labels_by_founder(rows)


def get_labels_by_founder(predictions):
    return dict(zip(predictions.founder_id, predictions.retention_status))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None or value != value:
        return (0, 0) if value is None else (2, 0)
    return 1, float(f"{value:.6g}") if isinstance(value, float) else value


def _values_match(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal ignoring order, comparing doubles to eight significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df, sql, data_dir, **extra_tables):
    """Assert that ``df`` has the same schema and rows as ``sql`` run in DuckDB on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        for name, table in extra_tables.items():
            connection.register(name, table)
        expected = connection.sql(sql)
        types = [
            str(dtype).lower().replace("integer", "int").replace("varchar", "string")
            for dtype in expected.types
        ]
        types = [
            f"array<{dtype[:-2]}>" if dtype.endswith("[]") else dtype for dtype in types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df.collect(), expected.fetchall())


def pairwise_auc(target, score):
    """Compute AUC by brute force over all positive-negative pairs."""
    target = np.asarray(target)
    score = np.asarray(score)
    return (np.sign(score[target == 1, None] - score[target == 0]).mean() + 1) / 2


def f1_at(target, score, threshold):
    predicted = np.asarray(score) >= threshold
    return (
        2
        * (predicted & (np.asarray(target) == 1)).sum()
        / (predicted.sum() + np.sum(target))
    )


def balanced_accuracy_at(target, score, threshold):
    target = np.asarray(target)
    predicted = np.asarray(score) >= threshold
    return (predicted[target == 1].mean() + (~predicted)[target == 0].mean()) / 2


def to_feature_matrix(rows):
    return np.nan_to_num(np.array(rows.features.tolist(), float))


def fit_reference_logistic(features, target, c=1.0):
    """Fit an exact L2-regularized logistic regression and return a function mapping features to probabilities."""

    def add_intercept(matrix):
        return np.column_stack([matrix, np.ones(len(matrix))])

    inputs = add_intercept(features)
    penalty, weights = np.diag([1 / c] * features.shape[1] + [0]), np.zeros(
        inputs.shape[1]
    )
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T @ (inputs * (p * (1 - p))[:, None]) + penalty
        weights -= np.linalg.solve(
            hessian, inputs.T @ (p - np.asarray(target, float)) + penalty @ weights
        )
    return lambda matrix: 1 / (1 + np.exp(-add_intercept(matrix) @ weights))
