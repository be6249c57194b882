"""Manual corrections to the ledger, defined in a rules table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from wattshed.functions.calendar import months_through
from wattshed.operators.donors import LEDGER_KEY

_VALIDATED_ACTION = """IF(
    action IN ('blank', 'copy', 'move'), action,
    raise_error(concat('Unknown ledger correction: ', coalesce(action, 'null'))))"""


def apply_overrides(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply override rules to a long-format ledger without adding or dropping rows.

    `rules` has the columns `commune, action, sector, first_month, last_month, months_back, region`. Actions:

    - `blank`: set the sector's energy to null from `first_month` to `last_month`;
    - `copy`: in those months, use the uncorrected value from `months_back` months earlier, if that row exists;
    - `move`: reassign all rows of the commune to `region`.

    When rules overlap, `blank` takes precedence over `copy`, and the latest source month or smallest region is used.
    Adds `correction`, `moved` and the corrected `month_total_mwh`.
    """
    rules = rules.withColumn("action", expr(_VALIDATED_ACTION))
    region_overrides = (
        rules.filter("action = 'move'")
        .groupBy("commune")
        .agg(expr("min(region) AS new_region"))
    )
    value_overrides = (
        rules.filter("action != 'move' AND first_month <= last_month")
        .withColumn(
            "month",
            explode(months_through("trunc(first_month, 'month')", "last_month")),
        )
        .groupBy(*LEDGER_KEY)
        .agg(
            expr("bool_or(action = 'blank') AS blank"),
            expr(
                "max(add_months(month, -months_back)) FILTER (WHERE action = 'copy') AS source_month"
            ),
        )
    )
    source_values = ledger.selectExpr(
        "commune", "month AS source_month", "sector", "struct(mwh) AS source"
    )
    value_overrides = value_overrides.join(
        source_values, ["commune", "source_month", "sector"], "left"
    )
    corrected = (
        ledger.join(value_overrides, list(LEDGER_KEY), "left")
        .join(region_overrides, "commune", "left")
        .selectExpr(
            *LEDGER_KEY,
            "coalesce(new_region, region) AS region",
            "CASE WHEN blank THEN NULL WHEN source IS NOT NULL THEN source.mwh ELSE mwh END AS mwh",
            "CASE WHEN blank THEN 'blanked' WHEN source IS NOT NULL THEN 'copied' ELSE 'none' END AS correction",
            "coalesce(new_region, region) IS DISTINCT FROM region AS moved",
        )
    )
    month_total = "coalesce(sum(mwh) OVER (PARTITION BY commune, month), 0D)"
    return corrected.withColumn("month_total_mwh", expr(month_total))
