"""Run batch scoring on externally prepared model inputs, supplied as one file per zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wattshed.operators.disaggregation import with_predicted_demand
from wattshed.plans.reconstruction import supplied_model
from wattshed.plans.run import Run
from wattshed.sources.exports import require_new_folder
from wattshed.sources.keyed_files import STATUS_READ, read_keyed_files


def score_zone_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
    export_dir: str | None = None,
    zone_regex: str | None = None,
) -> DataFrame:
    """Score a folder of per-zone Parquet files with the pretrained model, skipping invalid files.

    Each file in `files_dir` (default: `zone_files` in the data folder) contains `ts`, the model's unscaled inputs,
    `demand_mwh`, `mu` and `sigma`. The zone is derived from the file path only. All hourly predictions are exported
    as one table to `export_dir`, and invalid files are reported with the reason. Returns each file's status and, for
    `scored` files, the hour count, actual and predicted MWh, and mean absolute error.
    """
    require_new_folder(spark, export_dir)
    run = Run(spark, data_dir, output_dir)
    model = supplied_model(run)
    schema = {"ts": "timestamp_ntz"} | dict.fromkeys(
        [*model.inputs, "demand_mwh", "mu", "sigma"], "double"
    )
    inputs, file_statuses = read_keyed_files(
        spark, files_dir or f"{data_dir}/zone_files", schema, "zone", zone_regex
    )
    columns = ["zone", "ts", "demand_mwh AS actual_mwh", "predicted_mwh", "path"]
    predictions, _ = run.together(
        lambda: run.export(
            "zone_predictions",
            with_predicted_demand(inputs, model).selectExpr(*columns),
            export_dir,
        ),
        lambda: run.report(
            "bad_zone_files", file_statuses.filter(f"status != '{STATUS_READ}'")
        ),
    )
    file_metrics = predictions.groupBy("path").agg(
        expr("count(predicted_mwh) AS hours"),
        expr("sum(actual_mwh) AS actual_mwh"),
        expr("sum(predicted_mwh) AS predicted_mwh"),
        expr("avg(abs(predicted_mwh - actual_mwh)) AS mae"),
    )
    return file_statuses.join(file_metrics, "path", "left").selectExpr(
        "zone",
        f"IF(status = '{STATUS_READ}', 'scored', status) AS status",
        f"IF(status = '{STATUS_READ}', coalesce(hours, 0), NULL) AS hours",
        *("actual_mwh", "predicted_mwh", "mae"),
    )
