"""Shared assertion and comparison helpers for tests."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from nodeprop.sources.tables import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return pa.table(connection.sql(query))


def _sorted_rows(table: pa.Table) -> list[list]:
    """Sort rows by non-float, non-list columns so that rounding errors cannot reorder them."""
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    return [list(row.values()) for row in table.sort_by(sort_keys).to_pylist()]


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for actual_value, expected_value in zip(actual_row, expected_row):
            if actual_value != expected_value and isinstance(
                expected_value, float | list
            ):
                expected_value = pytest.approx(expected_value, rel=1e-9, abs=1e-8)
            assert actual_value == expected_value, (actual_row, expected_row)


def collect_sorted_rows(result: DataFrame) -> list[tuple]:
    return sorted((tuple(row) for row in result.collect()), key=repr)


def collect_columns_by_id(
    result: DataFrame | pa.Table, ids: np.ndarray
) -> dict[str, np.ndarray]:
    """Collect columns as arrays, asserting exactly one row per ID. `ids` must be ascending."""
    table = (result if isinstance(result, pa.Table) else result.toArrow()).sort_by(
        "node_idx"
    )
    assert table["node_idx"].to_pylist() == ids.tolist()
    return {name: np.array(table[name].to_pylist()) for name in table.column_names}


def assert_close(actual, expected, tolerance: float = 1e-8) -> None:
    np.testing.assert_allclose(
        actual, expected, rtol=tolerance, atol=tolerance, equal_nan=False
    )


def assert_counts_near_expected(observed, expected, variance) -> None:
    """Assert that random counts are within five standard deviations, plus five, of their mean."""
    abs_error = np.abs(np.asarray(observed) - np.asarray(expected))
    assert (abs_error <= 5 * np.sqrt(variance) + 5).all()


def assert_gradients(
    gradients: dict, weights: dict, loss_fn, tolerance: float = 1e-6
) -> None:
    """Check each tensor's gradient against a central finite difference in a random direction."""
    rng, step = np.random.default_rng(5), 1e-6
    for tensor_name, gradient in gradients.items():
        direction = rng.normal(size=gradient.shape) / gradient.size**0.5
        loss_plus, loss_minus = (
            loss_fn(weights | {tensor_name: weights[tensor_name] + shift * direction})
            for shift in (step, -step)
        )
        numerical = (loss_plus - loss_minus) / (2 * step)
        analytic = (gradient * direction).sum()
        assert analytic == pytest.approx(
            numerical, rel=tolerance, abs=tolerance / 10
        ), tensor_name
