"""Test helpers for writing small datasets, running the reference SQL on them, and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from pantrylake.schemas import INPUT_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<name:string,value:double>>": pa.list_(
        pa.struct({"name": pa.string(), "value": pa.float64()})
    ),
    "array<struct<lang:string,text:string>>": pa.list_(
        pa.struct({"lang": pa.string(), "text": pa.string()})
    ),
}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def add_file(data_dir: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Append the rows to a dataset table as a new Parquet file. Missing columns are filled with nulls."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in INPUT_TABLES[table].items()
        }
    )
    # A stream may be watching the directory, so write to a hidden file first and then rename it.
    temp_path = table_dir / ".arriving"
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    temp_path.rename(table_dir / file_name)


def write_dataset(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a dataset with the given rows per table. Unspecified tables are written empty."""
    for table in INPUT_TABLES:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the dataset's tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from the rows via Arrow, so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a result as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order (doubles to nine digits), and that schemas match if both sides have one."""
    if isinstance(expected, DataFrame | pa.Table):
        schema = (
            expected.schema
            if isinstance(expected, DataFrame)
            else from_arrow_schema(expected.schema)
        )
        actual_schema = actual.schema.simpleString()
        expected_schema = schema.simpleString()
        assert (
            actual_schema == expected_schema
        ), f"{actual_schema} instead of {expected_schema}"
        expected = collect_rows(expected)
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (collect_rows(actual), expected)
    )
    for a, b in zip(actual_rows, expected_rows):
        assert _is_close(
            a, b
        ), f"{a} instead of {b}; {len(actual_rows)} rows, {len(expected_rows)} expected"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_writing(table: str, after: int = 0) -> Iterator[None]:
    """Within the block, allow `after` writes to the table, then raise `SimulatedCrash` instead of writing."""
    original_write = DataFrameWriter.parquet
    write_counter = count()

    def write_or_crash(writer: DataFrameWriter, path: str, **options) -> None:
        if (
            f"/{table.replace('.', '/')}/" in f"{path}/"
            and next(write_counter) >= after
        ):
            raise SimulatedCrash(table)
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", write_or_crash):
        yield


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so that floating-point noise does not change the order."""
    values = [
        value.astimezone(UTC) if isinstance(value, datetime) else value for value in row
    ]
    exact_values = ["" if isinstance(value, float) else repr(value) for value in values]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
    ]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    if isinstance(one, dict) and isinstance(other, dict):
        return _is_close(list(one.items()), list(other.items()))
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return one == other
