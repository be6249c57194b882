"""Helpers for building inputs and comparing results."""

import json
import re
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshed.sources.schemas import SCHEMAS, to_ddl


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    records = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def hour(offset: int, start: str = "2024-01-01") -> datetime:
    return datetime.fromisoformat(start) + timedelta(hours=offset)


def month(year: int, month_number: int) -> date:
    return date(year, month_number, 1)


def make_ring(*points: tuple[float, float]) -> list[dict]:
    return [{"lon": float(lon), "lat": float(lat)} for lon, lat in (*points, points[0])]


def make_box_ring(west: float, south: float, east: float, north: float) -> list[dict]:
    return make_ring((west, south), (east, south), (east, north), (west, north))


def write_source(
    data_dir: Path, name: str, records: list[tuple], file_name: str = "part"
) -> None:
    """Write the records as one Parquet file in the named source's directory."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(SCHEMAS[name])))
    source_dir = data_dir / f"{name}.parquet"
    source_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record, strict=True)) for record in records], schema
    )
    pq.write_table(table, source_dir / f"{file_name}.parquet")


def link_sources(data_dir: str, target_dir: Path, *excluded: str) -> str:
    """Symlink the sample sources into `target_dir`, except the `excluded` ones, which the test supplies itself."""
    target_dir.mkdir(exist_ok=True)
    for name in SCHEMAS.keys() - set(excluded):
        if (source := Path(data_dir) / f"{name}.parquet").exists():
            (target_dir / source.name).symlink_to(source)
    return str(target_dir)


def list_versions(output_dir: Path, table: str) -> list[Path]:
    return sorted((output_dir / table).glob("_versions/version=*"))


def read_report(output_dir: Path, name: str) -> pd.DataFrame:
    files = sorted(list_versions(output_dir, f"reports/{name}")[-1].glob("*.csv"))
    parts = [pd.read_csv(file) for file in files]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def read_json_report(output_dir: Path, name: str) -> list[dict]:
    files = sorted(list_versions(output_dir, f"reports/{name}")[-1].glob("*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB query with each source in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if (path := Path(data_dir) / f"{name}.parquet").exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return pa.table(connection.sql(statement))


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        assert actual[name].type == expected[name].type, name
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-7, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", inputs))
        for inputs in re.findall(r"\) Exchange\nInput .*?: (.*)", plan)
    ]
