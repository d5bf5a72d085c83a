"""Test helpers for building small input tables and comparing results."""

import gzip
import itertools
import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from starloom.sources.tables import SCHEMAS


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(dicts, arrow_schema)


def make_df(spark, rows, schema):
    """Build a DataFrame from rows. ``schema`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_tables(tables_dir, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    Path(tables_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema)
        # Disable statistics because Parquet readers handle NaN in them inconsistently.
        pq.write_table(table, f"{tables_dir}/{name}.parquet", write_statistics=False)
    return str(tables_dir)


def read_rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def write_gzip(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def run_sql(tables_dir, statement):
    """Run a DuckDB statement and return its column names, column types and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'")
        result = connection.sql(statement)
        return result.columns, [str(dtype) for dtype in result.types], result.fetchall()


def sql_rows(tables_dir, statement):
    return run_sql(tables_dir, statement)[2]


def to_tuples(rows):
    if isinstance(rows, DataFrame):
        return list(zip(*[column.to_pylist() for column in rows.toArrow().columns]))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted


@contextmanager
def failing(owner, name, times=1, after=0, late=False):
    """Patch a function to raise OSError ``times`` times, following ``after`` successful calls.

    If ``late`` is set, call the original first to simulate a job that crashes before committing.
    """
    original = getattr(owner, name)
    call_counter = itertools.count()

    def inject_failure(*args, **kwargs):
        if not after <= next(call_counter) < after + times:
            return original(*args, **kwargs)
        if late:
            original(*args, **kwargs)
        raise OSError("stopped by the test")

    with mock.patch.object(owner, name, inject_failure):
        yield
