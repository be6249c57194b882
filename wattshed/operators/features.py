"""Build model feature tables from demand, temperature lags, calendar features and shares."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wattshed.domain import COMMUNE, ZONE_KEYS
from wattshed.functions.calendar import cyclic_features, add_hours, truncate_to_month
from wattshed.operators.calendar import with_calendar, with_day_flags
from wattshed.operators.joins import union_by_name
from wattshed.operators.lags import has_all_lags, lags_at_hour, with_lookback

HAS_TEMPERATURES = f"temp_lag0 IS NOT NULL AND {has_all_lags()}"

# SQL predicates that check whether an hour has each input required for training.
_AVAILABILITY_CONDITIONS = {
    "temperatures": HAS_TEMPERATURES,
    "demand": "demand_mwh IS NOT NULL",
    "shares": "zone_share IS NOT NULL",
    "parameters": "coalesce(sigma != 0, false)",
}


def join_daily_weather_and_demand(
    temperatures: DataFrame, loads: Sequence[DataFrame]
) -> DataFrame:
    """Return one row per zone and day (`ts`) that has weather or demand, with all columns `lagged_hours` needs.

    Both inputs are daily curves; `temperatures` also has an `hours` bitmask of the hours present. If all tables are
    bucketed identically by zone, neither combining them nor computing the lags needs a shuffle.
    """
    input_dfs = [
        temperatures,
        *(load.withColumnRenamed("curve", "load") for load in loads),
    ]
    daily_df = union_by_name(input_dfs).groupBy(*ZONE_KEYS, F.expr("day AS ts"))
    daily_df = daily_df.agg(
        F.expr("max(curve) AS curve"),
        F.expr("coalesce(max(hours), 0) AS hours"),
        F.expr("max(load) AS load"),
    )
    return with_lookback(daily_df, ZONE_KEYS)


def lagged_hours(daily_df: DataFrame) -> DataFrame:
    """Explode the output of `join_daily_weather_and_demand` into hours with row-based lags and `demand_mwh`.

    The lags or the demand are null if their source lacks the hour. Other columns are repeated for each hour.
    """
    hourly_df = daily_df.selectExpr("*", "explode(sequence(0, 23)) AS hour")
    available_df = hourly_df.filter("getbit(hours, hour) = 1 OR load[hour] IS NOT NULL")
    lagged_df = available_df.selectExpr(
        "*", "load[hour] AS demand_mwh", *lags_at_hour()
    )
    return lagged_df.withColumn("ts", add_hours("ts", "hour")).drop(
        "hour", "hours", "series", "load"
    )


def explode_months(yearly_df: DataFrame) -> DataFrame:
    """Explode each row into one row per `month` of its `year`."""
    months = F.expr(
        "explode(transform(sequence(1, 12), month_no -> make_date(year, month_no, 1)))"
    )
    return yearly_df.withColumn("month", months).drop("year")


def with_zone_months(df: DataFrame, zone_months: DataFrame) -> DataFrame:
    """Left join `zone_months` on zone and month, and add the `is_commune` flag.

    `zone_months` has one row per `level, zone, month` with `region_code`, shares and load parameters.
    Unmatched rows are kept, with nulls.
    """
    joined = df.withColumn("month", truncate_to_month("ts")).join(
        zone_months, [*ZONE_KEYS, "month"], "left"
    )
    return joined.withColumn("is_commune", F.expr(f"CAST(level = '{COMMUNE}' AS int)"))


def with_model_inputs(
    hourly_df: DataFrame, zone_months: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add the `with_zone_months` columns and the calendar features."""
    return with_calendar(with_zone_months(hourly_df, zone_months), holidays)


def hourly_model_inputs(
    daily_df: DataFrame, zone_months: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Equivalent to `with_model_inputs` on `lagged_hours`, but joins at daily grain to avoid shuffling hourly rows."""
    enriched = with_day_flags(with_zone_months(daily_df, zone_months), holidays)
    return lagged_hours(enriched).withColumns(cyclic_features("ts"))


def observe_missing_inputs(
    hourly_df: DataFrame,
    observation: Observation,
    inputs: Collection[str] = _AVAILABILITY_CONDITIONS,
) -> DataFrame:
    """Record the total hours, hours missing any input and hours missing each input, without an extra pass."""
    missing_counts = [
        F.expr(f"count_if(NOT ({_AVAILABILITY_CONDITIONS[name]})) AS without_{name}")
        for name in inputs
    ]
    incomplete_count = F.expr(
        f"count_if(NOT ({' AND '.join(_AVAILABILITY_CONDITIONS[name] for name in inputs)})) AS incomplete"
    )
    return hourly_df.observe(
        observation, F.expr("count(*) AS hours"), incomplete_count, *missing_counts
    )


def count_unmetered_missing_inputs(
    monthly_counts: DataFrame, zone_months: DataFrame
) -> dict[str, int]:
    """Derive the `observe_missing_inputs` metrics for zones without demand from monthly `hours` and `lagged_hours`."""
    metric_exprs = dict.fromkeys(("hours", "incomplete", "without_demand"), "hours")
    metric_exprs["without_temperatures"] = "hours - lagged_hours"
    metric_exprs |= {
        f"without_{name}": f"IF({_AVAILABILITY_CONDITIONS[name]}, 0, hours)"
        for name in ("shares", "parameters")
    }
    joined = monthly_counts.join(zone_months, [*ZONE_KEYS, "month"], "left")
    return (
        joined.selectExpr(
            *(
                f"coalesce(sum({expr}), 0) AS {name}"
                for name, expr in metric_exprs.items()
            )
        )
        .first()
        .asDict()
    )


def filter_complete_hours(hourly_df: DataFrame) -> DataFrame:
    """Keep the hours that have every input and add the standardised demand as `target`."""
    complete_df = hourly_df.filter(" AND ".join(_AVAILABILITY_CONDITIONS.values()))
    return complete_df.withColumn("target", F.expr("(demand_mwh - mu) / sigma"))
