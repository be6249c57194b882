"""Convert a directory of CSV datasets to Parquet."""

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wattshed.session import run_concurrently, small_frame
from wattshed.sources.files import HadoopFileSystem
from wattshed.sources.manifest import list_data_files
from wattshed.sources.schemas import SCHEMAS, get_csv_separator, to_ddl
from wattshed.sources.tables import Table

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = "dataset string, status string, row_count bigint, csv_bytes bigint, parquet_bytes bigint"


def _get_data_size_bytes(spark: SparkSession, path: str) -> int:
    return (
        list_data_files(spark, path).selectExpr("coalesce(sum(length), 0)").first()[0]
    )


def _read_csv(spark: SparkSession, path: str, name: str, multiline: bool) -> DataFrame:
    """Read a CSV dataset, using the declared types for a known source and schema inference otherwise."""
    reader = spark.read.options(
        header=True,
        sep=get_csv_separator(name),
        escape='"',
        multiLine=multiline,
        mode="FAILFAST",
        # Use a null marker that no file contains, so an empty field is null and a quoted one stays an empty string.
        nullValue="\0",
    )
    header = reader.csv(path).columns
    if not header:
        raise ValueError("it has no header")
    if name in SCHEMAS:
        return reader.csv(
            path,
            schema=to_ddl(
                {column: SCHEMAS[name].get(column, "string") for column in header}
            ),
        )
    return reader.csv(path, inferSchema=True)


def _convert_dataset(
    spark: SparkSession, csv_dir: str, output_dir: str, multiline: bool, entry: str
) -> tuple:
    name = entry[: -len(".csv")]
    path = f"{csv_dir}/{entry}"
    csv_bytes = _get_data_size_bytes(spark, path)
    table = Table(spark, f"{output_dir}/{name}")
    try:
        df = _read_csv(spark, path, name, multiline)
        table.replace(df)
    except (ValueError, PySparkException, Py4JJavaError) as error:
        log.warning("Could not convert %s: %s", path, error)
        return name, "failed", None, csv_bytes, None
    return (
        name,
        "converted",
        table.read(df.schema).count(),
        csv_bytes,
        _get_data_size_bytes(spark, table.folder()),
    )


def convert_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str, multiline: bool = False
) -> DataFrame:
    """Convert every `*.csv` file or directory in `data_dir` to a Parquet table of the same name.

    An unreadable dataset is logged and reported as `failed`; the others are still converted.
    The CSV files are kept. Set `multiline` if quoted fields contain line breaks, which limits parallelism to one
    task per file. Returns one row per dataset, with its row count and its size in both formats.
    """
    entries = [
        entry
        for entry in HadoopFileSystem(spark, data_dir).children(data_dir)
        if entry.lower().endswith(".csv")
    ]
    conversions = [
        partial(_convert_dataset, spark, data_dir, output_dir, multiline, entry)
        for entry in entries
    ]
    return small_frame(spark, run_concurrently(spark, *conversions), _SUMMARY_SCHEMA)
