"""Lookups, upserts and skew-aware joins with high fan-out."""

import math
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode, expr

from wattshed.domain import sql_list
from wattshed.functions.text import name_join_key
from wattshed.session import checkpoint_with_count, get_task_count

# Maximum rows that one key of a many-to-many join may produce in one task before the key is salted.
ROWS_PER_SALT = 200_000

# Maximum row count for broadcasting a narrow table (tens of megabytes).
BROADCAST_ROWS = 500_000

# Target output rows per task of a fan-out join, small enough to sort in memory on write.
ROWS_PER_TASK = 2_000_000

# Maximum column count for a table to be considered narrow.
_MAX_NARROW_COLUMNS = 8

# Target number of items per block in `cross_join_items`.
BLOCK_ROWS = 1024


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_commune_key(rows: DataFrame, name_col: str = "comuna") -> DataFrame:
    """Add `commune`, the normalized name used as the join key across all sources.

    Spark would inline this expensive expression into every downstream filter and join condition if it
    were a plain column. Wrapping it in a generator ensures it is evaluated exactly once per row.
    """
    return rows.withColumn("commune", explode(array(name_join_key(name_col))))


def with_commune_key_from_lookup(rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """Add `commune` to a large table without shuffling it, using a lookup from each of its `comuna` values to the key.

    A small lookup is broadcast to avoid computing the key per row. Otherwise, the key is computed directly.
    """
    spellings, count = checkpoint_with_count(spellings)
    return (
        rows.join(broadcast(spellings), "comuna", "left")
        if count <= BROADCAST_ROWS
        else with_commune_key(rows)
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Checkpoint a narrow, derived table and hint a broadcast join if it is small, or a sort-merge join otherwise.

    Spark cannot estimate its size up front and would otherwise shuffle, or even broadcast, the hourly side of the join.
    """
    lookup, row_count = checkpoint_with_count(lookup)
    return lookup.hint("broadcast" if row_count <= BROADCAST_ROWS else "merge")


def map_codes(
    df: DataFrame, lookup: DataFrame, on_miss: Literal["null", "keep", "fail"] = "null"
) -> DataFrame:
    """Add the code from a two-column (name, code) `lookup`, joining on the name.

    Depending on `on_miss`, an unmatched name gets a null code, is used as its own code, or fails the job.
    """
    name_col, code_col = lookup.columns
    fallback = {
        "null": "NULL",
        "keep": name_col,
        "fail": f"raise_error(concat('No {code_col} for ', coalesce({name_col}, 'null')))",
    }[on_miss]
    return df.join(lookup, name_col, "left").withColumn(
        code_col, expr(f"coalesce({code_col}, {fallback})")
    )


def upsert_rows(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `target`, replacing all existing rows for each key present in `updates`."""
    return target.join(
        broadcast_if_small(updates.select(*key).distinct()), list(key), "left_anti"
    ).unionByName(updates)


def replace_columns(
    target: DataFrame, source: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Overwrite `columns` with values from `source`. Unmatched rows get null rather than keeping their old values."""
    replaced = target.drop(*columns).join(
        source.select(*key, *columns), list(key), "left"
    )
    return replaced.select(*target.columns)


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], keep: int = 1
) -> DataFrame:
    """Return the first `keep` rows per key. Spark limits each partition before the shuffle, so hot keys are safe."""
    row_number = expr(
        f"row_number() OVER (PARTITION BY {sql_list(key)} ORDER BY {sql_list(order)})"
    )
    return df.withColumn("place", row_number).filter(f"place <= {keep}").drop("place")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys so each yields at most about `rows_per_salt` rows per task.

    Adaptive query execution splits partitions with large input, but cannot detect keys with small input and
    large output. For those keys, left rows are distributed across salts and right rows are replicated to each salt.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").unionByName(
        right.selectExpr(key, "false AS is_left")
    )
    pair_count = "1D * count_if(is_left) * count_if(NOT is_left)"
    hot_keys = (
        tagged_keys.groupBy(key)
        .agg(
            expr(
                f"least(count_if(is_left), ceil({pair_count} / {rows_per_salt})) AS salts"
            )
        )
        .filter("salts > 1")
    )
    return _join_by_salt(
        left, right, [key], hot_keys, get_task_count(left.sparkSession)
    )


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the number of tasks needed to produce `rows` output rows."""
    return max(get_task_count(spark), math.ceil(rows / ROWS_PER_TASK))


def fan_out(
    rows: DataFrame,
    targets: DataFrame,
    key: Sequence[str],
    rows_per_key: int,
    spread_by: str | None = None,
) -> DataFrame:
    """Join each key's `rows` (about `rows_per_key` of them) to all `targets` with that key, handling skew.

    A small `targets` table is broadcast. In that case, `rows` must already be partitioned by more than the key,
    or `spread_by` must give an extra expression to repartition by. For a larger table, hot keys are salted
    so that each yields at most about `ROWS_PER_SALT` rows per task.
    """
    targets, count = checkpoint_with_count(targets)
    num_tasks = estimate_task_count(rows.sparkSession, count * rows_per_key)
    if count * math.ceil(len(targets.columns) / _MAX_NARROW_COLUMNS) <= BROADCAST_ROWS:
        partitioned = (
            rows.repartition(num_tasks, *key, expr(spread_by)) if spread_by else rows
        )
        return partitioned.join(broadcast(targets), list(key))
    salts = expr(
        f"least(count(*), ceil(count(*) * {rows_per_key} / {ROWS_PER_SALT})) AS salts"
    )
    return _join_by_salt(
        targets,
        rows,
        key,
        broadcast_if_small(targets.groupBy(*key).agg(salts).filter("salts > 1")),
        num_tasks,
    )


def _join_by_salt(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    hot_keys: DataFrame,
    num_tasks: int,
) -> DataFrame:
    salted = left.join(hot_keys, list(key), "left").selectExpr(
        *left.columns,
        f"pmod(xxhash64({sql_list(left.columns)}), coalesce(salts, 1)) AS salt",
    )
    replicated = right.join(hot_keys, list(key), "left").selectExpr(
        *right.columns, "explode(sequence(0L, coalesce(salts, 1) - 1)) AS salt"
    )
    join_key = [*key, "salt"]
    return (
        salted.repartition(num_tasks, *join_key)
        .join(replicated.repartition(num_tasks, *join_key), join_key)
        .drop("salt")
    )


def cross_join_items(df: DataFrame, items: DataFrame, block_by: str) -> DataFrame:
    """Cross join `df` with a small table of `items`, such as the hours of a calendar.

    Use only when the result is inherently a Cartesian product. Items are hashed into blocks by the
    `block_by` expression to balance the work even when `df` has few rows. The items are counted
    first and broadcast if small enough; otherwise the blocks go through a salted join.
    """
    items, item_count = checkpoint_with_count(items)
    num_blocks = max(1, math.ceil(item_count / BLOCK_ROWS))
    replicated = df.selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS block")
    item_blocks = items.selectExpr(
        "*", f"pmod(hash({block_by}), {num_blocks}) AS block"
    )
    if item_count > BROADCAST_ROWS:
        return salted_join(replicated, item_blocks, "block").drop("block")
    return (
        replicated.repartition(get_task_count(df.sparkSession))
        .join(broadcast(item_blocks), "block")
        .drop("block")
    )
