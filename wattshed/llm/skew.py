"""Looks values up for rows of which a third may share one key."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DataType, StructType, VariantType

from wattshed.llm.inputs import quoted
from wattshed.llm.staging import stage, stage_with_metrics

# Load of one key that a task takes before the key is split.
LOAD_PER_SALT = 100_000

# So many of the heaviest keys are split. Any other carries less than one part in as many of all the load.
MAX_HOT_KEYS = 100_000


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    spread_by: Column,
    load_per_salt: int | None = None,
) -> DataFrame:
    """Left-join `lookup`, which has one row per `key` and gives as `load` how much of `rows` carries that key.

    The lookup is computed once and measured, so a small one is broadcast. Where it is shuffled, the rows of a
    heavy key are dealt over several salts by the hash `spread_by`, and its one lookup row is copied to each.
    A heavy key therefore needs a lookup row even if it has nothing to find there; see `is_heavy`.
    """
    limit = load_per_salt or LOAD_PER_SALT
    keys = [key] if isinstance(key, str) else list(key)
    lookup, figures = stage_with_metrics(lookup, heaviest="max(load)")
    if (figures["heaviest"] or 0) <= limit:
        return rows.join(lookup.drop("load"), keys, "left")
    heaviest = (
        lookup.filter(f"load > {limit}")
        .orderBy(desc("load"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    heavy = broadcast(
        stage(heaviest.selectExpr(*keys, f"ceil(load / {limit}) AS salts"))
    )
    salts = expr("coalesce(salts, 1)")
    dealt = rows.join(heavy, keys, "left").withColumn("salt", pmod(spread_by, salts))
    copied = lookup.join(heavy, keys, "left").withColumn(
        "salt", explode(sequence(lit(0), salts - 1))
    )
    return (
        dealt.drop("salts")
        .join(stage(copied.drop("salts", "load")), [*keys, "salt"], "left")
        .drop("salt")
    )


def is_hot_key() -> Column:
    """Whether the `load` of a lookup row is more than one task takes."""
    return col("load") > LOAD_PER_SALT


def row_hash(rows: DataFrame) -> Column:
    """A hash of all plain values of a row, in structs too, to spread rows that have no known id.

    Unlike a random number, it sends a row the same way when its task is repeated.
    """
    parts = (
        part
        for field in rows.schema
        for part in _atomic_columns(col(quoted(field.name)), field.dataType)
    )
    return xxhash64(lit(0), *parts)


def _atomic_columns(column: Column, kind: DataType) -> Iterator[Column]:
    if isinstance(kind, StructType):
        for field in kind:
            yield from _atomic_columns(column[field.name], field.dataType)
    elif isinstance(kind, AtomicType) and not isinstance(kind, VariantType):
        yield column
