"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from tallyshelf.plans import expected_sql
from tallyshelf.sources.tables import INVENTORY_POLLS, ORDER_FEED, STORE_TABLES

# These queries round doubles to six decimal places, and ties may round in either direction.
ROUNDED_TO_SIX_PLACES = {
    "forecast_backtest",
    "forecast_intervals",
    "linear_trend_fit",
    "price_elasticity",
    "robust_trend_fit",
}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for table in (*STORE_TABLES, ORDER_FEED, INVENTORY_POLLS):
        path = Path(table.path(data_dir))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result_df, query_name, data_dir):
    expected = (
        connect_duckdb(data_dir)
        .sql(expected_sql.build_statement(query_name))
        .to_arrow_table()
    )
    tolerance = 1.01e-6 if query_name in ROUNDED_TO_SIX_PLACES else 1e-9
    assert_same_table(result_df.toArrow(), expected, tolerance)


def assert_same_table(actual, expected, tolerance=0.0):
    """Assert equal column names, types and rows, ignoring row order. Floats are compared within `tolerance`."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} should be {expected_row}"
            )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].fill_null(0).to_numpy(),
            expected[name].fill_null(0).to_numpy(),
            rtol=tolerance * 1e-3,
            atol=tolerance,
            equal_nan=False,
            err_msg=name,
        )
