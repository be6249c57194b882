"""Readers that enforce each source's declared schema, regardless of file format."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, lit, ltrim

from wattshed.sources.files import HadoopFileSystem
from wattshed.sources.schemas import SCHEMAS, Schema, get_csv_separator, to_ddl

_FORMATS = ("parquet", "csv", "json")

# Manually entered sources, whose quoted CSV fields may contain line breaks. Multiline files are not splittable,
# so the other sources, which are far larger, are read line by line unless this session setting lists them.
MULTILINE_SETTING = "spark.wattshed.csv.multiLineSources"
_MULTILINE_SOURCES = "tariff_billing,contract_sales,school_registry,energy_balance,public_holidays,ledger_corrections"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Fail fast if `df` is missing any of `columns`."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name.lower() not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing_columns)}"
        )


def coerce_types(
    df: DataFrame, schema: Schema, table_name: str = "the table"
) -> DataFrame:
    """Select the declared columns and cast them to their declared types. Unparseable strings become null."""
    require_columns(df, schema, table_name)
    string_columns = {name.lower() for name, dtype in df.dtypes if dtype == "string"}

    def build_cast_expr(name: str, dtype: str) -> str:
        if name.lower() not in string_columns or dtype == "string":
            return f"CAST(`{name}` AS {dtype})"
        if dtype == "double":
            return f"nanvl(try_cast(`{name}` AS double), NULL)"
        if dtype in ("int", "bigint"):
            # Spreadsheets export integers as `2020.0`.
            return f"try_cast(regexp_replace(`{name}`, '[.]0*$', '') AS {dtype})"
        return f"try_cast(`{name}` AS {dtype})"

    return df.selectExpr(
        *(
            f"{build_cast_expr(name, dtype)} AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the declared columns of a Parquet file or directory."""
    return coerce_types(spark.read.parquet(path), schema, path)


def _build_csv_options(
    separator: str, multiline: bool, encoding: str = "UTF-8"
) -> dict[str, str | bool]:
    """Build strict CSV options. Column pruning is disabled so a record with the wrong field count fails the job."""
    strict_options = {
        "mode": "FAILFAST",
        "columnPruning": False,
        "enforceSchema": False,
    }
    return {
        "header": True,
        "sep": separator,
        "escape": '"',
        "encoding": encoding,
        "multiLine": multiline,
        **strict_options,
    }


def _is_multiline(spark: SparkSession, name: str) -> bool:
    return name in map(
        str.strip, spark.conf.get(MULTILINE_SETTING, _MULTILINE_SOURCES).split(",")
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: Schema,
    separator: str = ",",
    encoding: str = "UTF-8",
    by_position: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV with a header and an optional byte-order mark. A malformed record fails the job.

    Fields are read as strings and cast once. Columns are matched by name unless `by_position` is set,
    which assigns the declared names to the leading columns in order. Quoted line breaks require `multiline`.
    """
    raw_df = spark.read.options(
        **_build_csv_options(separator, multiline, encoding)
    ).csv(path)
    if by_position:
        raw_df = raw_df.withColumnsRenamed(dict(zip(raw_df.columns, schema)))
    return coerce_types(raw_df, schema, path)


def read_json(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read JSON Lines, including nested geometry. A record that does not match the schema fails the job."""
    return spark.read.json(path, schema=to_ddl(schema), mode="FAILFAST")


def read_lookup(
    spark: SparkSession, path: str, key_col: str, value_col: str
) -> DataFrame:
    """Read a file containing a single JSON object as a two-column lookup table."""
    text_df = spark.read.text(path, wholetext=True)
    json_text = ltrim("value", lit("\N{BYTE ORDER MARK}"))
    lookup_map = from_json(json_text, "map<string,string>", {"mode": "FAILFAST"})
    return text_df.select(explode(lookup_map).alias(key_col, value_col))


def locate_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Return the path and format of a source: the file or directory `name.parquet`, `name.csv` or `name.json`."""
    fs = HadoopFileSystem(spark, data_dir)
    for file_format in _FORMATS:
        path = f"{data_dir}/{name}.{file_format}"
        if fs.exists(path):
            return path, file_format
    raise FileNotFoundError(
        f"{data_dir} holds no {name} in any of the formats {', '.join(_FORMATS)}"
    )


def has_source(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an optional source exists in `data_dir`."""
    fs = HadoopFileSystem(spark, data_dir)
    return any(
        fs.exists(f"{data_dir}/{name}.{file_format}") for file_format in _FORMATS
    )


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw source from `data_dir`."""
    path, file_format = locate_source(spark, data_dir, name)
    if file_format == "csv":
        return read_delimited(
            spark,
            path,
            SCHEMAS[name],
            get_csv_separator(name),
            multiline=_is_multiline(spark, name),
        )
    if file_format == "json":
        return read_json(spark, path, SCHEMAS[name])
    return read_parquet(spark, path, SCHEMAS[name])


def stream_source(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a source as a file stream. A single-file source produces one micro-batch."""
    path, file_format = locate_source(spark, data_dir, name)
    fs = HadoopFileSystem(spark, path)
    if not (is_dir := fs.is_folder(path)):
        # The streaming file source accepts only directories and globs, so match the file with a glob.
        path = f"{data_dir}/{{{name}.{file_format}}}"
    reader = spark.readStream.format(file_format).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if file_format != "csv":
        return (
            reader.schema(to_ddl(SCHEMAS[name])).option("mode", "FAILFAST").load(path)
        )
    options = _build_csv_options(get_csv_separator(name), _is_multiline(spark, name))
    # Take column names from the first file's header, falling back to the declared names if there are no files yet.
    is_empty = is_dir and not fs.children(path)
    raw_schema = (
        to_ddl(dict.fromkeys(SCHEMAS[name], "string"))
        if is_empty
        else spark.read.options(**options).csv(path).schema
    )
    return coerce_types(
        reader.options(**options).schema(raw_schema).load(path), SCHEMAS[name], path
    )
