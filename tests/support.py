"""Shared test helpers for writing small input tables and comparing results."""

from __future__ import annotations

import contextlib
import datetime
import io
import math
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from halfstar.sources.archives import CATALOGUE_MEMBER, RATINGS_MEMBER
from halfstar.sources.tables import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def add_rows(data_dir: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Append rows to an input table as a new Parquet file."""
    fields = [field.split() for field in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in fields])
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it, so a streaming query never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f"_{name}")
    (table_dir / f"_{name}").rename(table_dir / name)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Create all input tables, empty unless rows are given."""
    for table in SCHEMAS:
        add_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    """Read an input table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def write_line_files(data_dir: str, table: str, output_dir: Path) -> str:
    """Write a table of raw lines to text files, one per file name."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for _, file_name, line in read_table_rows(data_dir, table):
        with (output_dir / file_name).open("a", encoding="utf-8") as file:
            file.write(f"{line}\n")
    return str(output_dir)


def make_zip_archive(
    ratings: bytes,
    catalogue: bytes | None,
    extra_members: Mapping[str, bytes] | None = None,
    method: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    """Build an in-memory ZIP export with the given members."""
    members = {
        **(extra_members or {}),
        RATINGS_MEMBER: ratings,
        CATALOGUE_MEMBER: catalogue,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members.items():
            if content is not None:
                archive.writestr(name, content)
    return buffer.getvalue()


def physical_plan(df: DataFrame) -> str:
    """Return the output of `df.explain()` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run DuckDB SQL over the input tables. Queries over the memory limit fail instead of spilling."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a result to tuples in a canonical order, with timestamps normalised to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(map(_to_naive_utc, row)) for row in result]
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with doubles within tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, but expected {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `result` has the same column names, types and rows as a DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _to_naive_utc(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_doubles = [repr(value) for value in row if not isinstance(value, float)]
    doubles = [value for value in row if isinstance(value, float)]
    return (
        non_doubles,
        [repr(round(value, 7) + 0.0) for value in doubles],
        [v is None for v in row],
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    return actual == expected
