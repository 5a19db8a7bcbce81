"""Test helpers for comparing results, reading job output and simulating crashes."""

import gzip
import math
from contextlib import contextmanager, suppress
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from strandwise.sources.files import FileSystem
from strandwise.sources.workspace import get_shared_folder


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit():
    """Return a patch that simulates a crash after a batch is written, just before it is committed."""
    return patch.object(FileSystem, "publish", side_effect=Stopped)


@contextmanager
def configured(spark, settings: dict[str, str]):
    """Temporarily set Spark configs. They are unset on exit, so use only those the test session leaves at their defaults."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def collect_sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or any iterable as a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = zip(*[column.to_pylist() for column in result.toArrow().columns])
    return sorted(map(tuple, result), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return (
        [isinstance(value, float) for value in row],
        non_float_keys,
        [value for value in row if isinstance(value, float)],
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that rows match in any order, including duplicates, with floats equal within a relative ``tolerance``."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted)
            and all(map(_is_close, got, wanted, [tolerance] * len(got)))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(got, wanted, tolerance: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=tolerance)
    return got == wanted


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(sql)


@cache
def _run_sql_to_arrow(sql: str, data_dir: str) -> pa.Table:
    return run_sql(sql, data_dir).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(result_df.toArrow(), _run_sql_to_arrow(sql, data_dir))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Compare large Arrow tables like :func:`assert_same_rows`, also checking column names and types."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        assert (
            actual[name].is_null() == expected[name].is_null()
        ), f"nulls differ in {name}"
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=tolerance, err_msg=name
            )
        elif actual[name] != expected[name]:
            np.testing.assert_array_equal(
                actual[name].drop_null(), expected[name].drop_null(), err_msg=name
            )


def read_part_lines(directory) -> list[str]:
    """Read the lines of a directory's part files, in file name order."""
    part_files = sorted(Path(str(directory).removeprefix("file:")).glob("part-*"))
    contents = [
        (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        for path in part_files
    ]
    return b"".join(contents).decode().split("\n")[:-1]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans():
    """Capture the physical plan of every DataFrame written, checkpointed or collected inside the block."""
    plans = []

    def capture_plan(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    actions = {
        name: capture_plan(getattr(ClassicFrame, name))
        for name in ("checkpoint", "collect", "toArrow")
    }
    with patch.multiple(
        ClassicFrame, write=property(capture_plan(ClassicFrame.write.fget)), **actions
    ):
        yield plans


def get_scratch_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of every file in the shared scratch directory."""
    sizes = {}
    for directory, _, filenames in Path(
        get_shared_folder(spark).removeprefix("file:")
    ).walk():
        for filename in filenames:
            with suppress(FileNotFoundError):
                sizes[directory / filename] = (directory / filename).stat().st_size
    return sizes
