"""Test helpers for comparing results and running the DuckDB reference queries."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.queries.statements import build_statement
from ledgerline.sources.warehouse import Warehouse
from ledgerline.tables import INPUT_TABLES, Table


@contextmanager
def fail_before_write(method_name: str, table: Table) -> Iterator[None]:
    """Inject and expect a failure just before the given `Warehouse` method writes `table`."""
    original_write = getattr(Warehouse, method_name)

    def write_or_fail(warehouse, target_table, df):
        if target_table is table:
            raise RuntimeError("stopped by the test")
        return original_write(warehouse, target_table, df)

    with patch.object(Warehouse, method_name, write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def write_tables(
    directory: Path, rows_by_table: Mapping[Table, list[dict]], like: str | None = None
) -> str:
    """Write the input tables to `directory`. Omitted tables are copied from `like`, if given."""
    directory.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        rows = (
            rows_by_table[table]
            if table in rows_by_table
            else read_rows(like, table) if like else []
        )
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{table.name}.parquet"
        )
    return str(directory)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    """Read an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def get_file_row_counts(warehouse: Warehouse, table: Table) -> dict[str, int]:
    """Map each data file of a stored table to the row count in its Parquet footer."""
    paths = [unquote(urlparse(uri).path) for uri in warehouse.read(table).inputFiles()]
    return {path: pq.read_metadata(path).num_rows for path in paths}


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the DuckDB statement `name` against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(build_statement(name)))


def to_dicts(rows: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of dicts."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def assert_same_rows(actual, expected) -> None:
    """Assert equal multisets of rows with the same column order, comparing floats approximately."""
    actual, expected = (
        sorted(to_dicts(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        mismatched = [
            name
            for name in expected_row
            if not _is_close(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n  found  {actual_row}\n  wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: dict) -> list[tuple[str, float]]:
    column_keys = [
        ("", value) if isinstance(value, float) else (str(value), 0.0)
        for value in row.values()
    ]
    return [(text, 0.0) for text, _ in column_keys] + column_keys


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected
