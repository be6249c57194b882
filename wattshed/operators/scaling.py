"""Year-based train/validation/test splits, min-max scaling and row shuffling for model tables."""

from collections.abc import Mapping, Sequence
from datetime import MAXYEAR

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wattshed.domain import sql_list

TRAIN = "train"
VAL = "val"
TEST = "test"

# First and last year of each split, both inclusive. A last year of None leaves the split open-ended.
Splits = Mapping[str, tuple[int, int | None]]

# Minimum and maximum by column.
Extremes = Mapping[str, tuple[float, float]]


def split_year_range(splits: Splits) -> range:
    """Return the range of years spanning all splits."""
    first_years, last_years = zip(*splits.values())
    return range(min(first_years), max(last or MAXYEAR for last in last_years) + 1)


def split_label(splits: Splits) -> Column:
    """Return the split that `ts` falls in, or null. Whole years are held out to prevent seasonal leakage."""
    branches = [
        f"WHEN year(ts) BETWEEN {first} AND {last or MAXYEAR} THEN '{name}'"
        for name, (first, last) in splits.items()
    ]
    return expr(f"CASE {' '.join(branches)} END")


def with_split(df: DataFrame, splits: Splits) -> DataFrame:
    """Add `split` and drop rows that fall outside every split."""
    return df.withColumn("split", split_label(splits)).filter("split IS NOT NULL")


def fit_scaler(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute `<column>_min` and `<column>_max` over the training rows per key, or globally if `keys` is empty."""
    min_max_aggs = [
        expr(f"{agg_func}({column}) AS {column}_{agg_func}")
        for column in columns
        for agg_func in ("min", "max")
    ]
    return df.filter(f"split = '{TRAIN}'").groupBy(*keys).agg(*min_max_aggs)


def fit_extremes(df: DataFrame, columns: Sequence[str]) -> Extremes:
    """Return the minimum and maximum of each column over all training rows."""
    stats = fit_scaler(df, [], columns).first()
    if None in stats:
        raise ValueError("cannot fit a scaler without training rows")
    return {
        column: (stats[f"{column}_min"], stats[f"{column}_max"]) for column in columns
    }


def _scale_range_sql(low: str, high: str) -> str:
    """Return SQL for the min-max scaling denominator, treating a zero range as 1."""
    return f"IF({high} = {low}, 1D, {high} - {low})"


def scaled(value: str, low: str, high: str) -> Column:
    """Min-max scale `value`, mapping `low` to 0 and `high` to 1 without clipping."""
    return expr(f"({value} - {low}) / {_scale_range_sql(low, high)}")


def inverse_scale_params(low: str, high: str) -> dict[str, Column]:
    """Return `mu` and `sigma` such that `mu + sigma * value` inverts `scaled`."""
    return {"mu": expr(low), "sigma": expr(_scale_range_sql(low, high))}


def scale_per_key(
    df: DataFrame, scaler: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Min-max scale `columns` per key, keeping the min and max columns. Keys missing from `scaler` are dropped."""
    return df.join(scaler, list(keys)).withColumns(
        {c: scaled(c, f"{c}_min", f"{c}_max") for c in columns}
    )


def scaled_columns(bounds: Extremes) -> dict[str, Column]:
    """Return a min-max scaling expression for each column in `bounds`."""
    return {
        column: scaled(column, f"({low!r}D)", f"({high!r}D)")
        for column, (low, high) in bounds.items()
    }


def shuffle_order(keys: Sequence[str], seed: int) -> Column:
    """Return a pseudo-random sort key. It depends only on `keys` and `seed`, so it is stable across retries and reruns."""
    return expr(f"xxhash64({seed}, {sql_list(keys)})")
