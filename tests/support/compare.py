"""Helpers for order-insensitive table comparison and for running each job's reference SQL."""

import csv
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windtally.sources.schemas import TABLE_SCHEMAS
from windtally.sql import build_job_sql

_RELATIVE_TOLERANCE = 1e-9
_ABSOLUTE_TOLERANCE = 1e-8


def connect_duckdb(data_dir: str, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view per table in ``data_dir``, applying any ``overrides``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if name in overrides:
            connection.register(name, overrides[name])
        elif path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so DuckDB would otherwise assume there are no NaN values.
            source = f"read_parquet('{pattern}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM {source}")
    return connection


def run_job_sql(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the result."""
    with connect_duckdb(data_dir, **overrides) as connection:
        return connection.sql(build_job_sql(name)).to_arrow_table()


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_rows(table) -> list[tuple]:
    """Return the rows of a Spark DataFrame, Arrow table or list as tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, allowing for floating-point summation error."""
    left, right = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for left_row, right_row in zip(left, right):
        assert len(left_row) == len(right_row) and all(
            map(_values_match, left_row, right_row)
        ), (left_row, right_row)
    assert len(left) == len(right)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that rows match as in ``assert_same_rows``, and that column names and types match too."""
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert _column_types(actual_table) == _column_types(expected)
    assert actual_table.num_rows == expected.num_rows
    fields_doubles_last = sorted(
        actual_table.schema, key=lambda field: field.type == pa.float64()
    )
    sort_keys = [(field.name, "ascending") for field in fields_doubles_last]
    actual_table = actual_table.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_doubles_last:
        left = actual_table[field.name]
        right = expected[field.name].cast(field.type)
        if field.type == pa.float64():
            assert left.is_null().equals(right.is_null()), field.name
            arrays = left.drop_null().to_numpy(), right.drop_null().to_numpy()
            np.testing.assert_allclose(
                *arrays, _RELATIVE_TOLERANCE, _ABSOLUTE_TOLERANCE, False, field.name
            )
        else:
            assert left.equals(right), field.name


def read_csv(directory) -> list[list[str]]:
    """Read all rows of the single CSV file in a directory."""
    (path,) = Path(directory).glob("*.csv")
    with path.open(encoding="utf-8", newline="") as stream:
        return list(csv.reader(stream))


def read_report(out_dir: str, name: str) -> list[dict[str, str]]:
    """Read the rows of the named report from a job's latest run."""
    header, *rows = read_csv(max(Path(out_dir, "reports", name).iterdir()))
    return [dict(zip(header, row)) for row in rows]


def read_stored_table(out_dir: str, name: str) -> pa.Table:
    """Read a Parquet output table independently of Spark, with scenario partition values as strings."""
    path = Path(out_dir, name)
    if not any(path.glob("scenario=*")):
        return ds.dataset(path).to_table()
    partitioning = ds.partitioning(pa.schema({"scenario": pa.string()}), flavor="hive")
    return ds.dataset(path, partitioning=partitioning).to_table()


def list_data_files(directory) -> set[Path]:
    """Return a table's data files. Spark generates new file names on every write."""
    return {
        path for path in Path(directory).rglob("part-*") if "_merging" not in path.parts
    }


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("tz=")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else str(value),
        )
        for value in row
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(
            found, wanted, rel_tol=_RELATIVE_TOLERANCE, abs_tol=_ABSOLUTE_TOLERANCE
        )
    return found == wanted
