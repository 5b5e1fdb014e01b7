"""Helpers for reading tables and output files without Spark and for comparing rows."""

import math
from pathlib import Path

import duckdb

from segmill.schema import TABLE_SCHEMAS


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in [*TABLE_SCHEMAS, "embeddings"]:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_rows(df, *sort_columns: str) -> list[dict]:
    """Collect a DataFrame as a list of dicts, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(got) == list(wanted)
        assert _values_match(
            list(got.values()), list(wanted.values())
        ), f"{got} != {wanted}"


def read_single_file(output_dir: str | Path) -> str:
    """Return the contents of the part file in ``output_dir``, which must contain exactly one."""
    (part_file,) = Path(output_dir).glob("part-*")
    return part_file.read_bytes().decode()


def _row_sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return (
        exact_values,
        [round(value, 6) for value in row.values() if isinstance(value, float)],
        repr(row),
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
