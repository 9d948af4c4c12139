"""The training job and its restart.

``train_models``: window the panel, conform and store it in the catalog sales
table, profile it, check readiness, gate and de-duplicate series, fit a model
per series and save the models (partitioned by run) with the run parameters.
The fit runs once, while the models are written; the returned models are read
back from the store.

``resume_model_fit``: a stopped run is completed by fitting only the eligible
series that have no saved model in the run, and appending those to the run's
partition; running it again finds nothing missing and writes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidecast.operators import sales as S
from tidecast.operators.quality import sales_quality_report
from tidecast.plans import scoring
from tidecast.plans.modeling import fit_models, params_json
from tidecast.sources import store

MODEL_OUTPUT = ["run_id", "store", "item", "start", "t_scale", "y_scale", "k", "m", "sigma_obs",
                "changepoints_t", "delta", "beta", "n_obs", "objective", "status"]


@dataclass
class TrainingRun:
    run_id: str
    rows_written: int
    quality: Row
    readiness: Row
    models: DataFrame


def new_run_id() -> str:
    return uuid.uuid4().hex


def train_models(raw_sales: DataFrame, model_path: str, run_id: str | None = None,
                 end_date: str | dt.date | None = None, database: str = store.DATABASE,
                 processing_time: Column | None = None, max_store: int = 5, max_item: int = 15,
                 min_rows: int = S.MIN_ROWS, yearly: bool = True, weekly: bool = True,
                 daily: bool = True) -> TrainingRun:
    """Run the training job end to end; see the module docstring."""
    spark = raw_sales.sparkSession
    run_id = run_id or new_run_id()
    window = S.recent_sales(raw_sales, end_date)
    rows = store.write_sales(S.with_processing_time(window, processing_time), database)
    table = spark.table(store.qualified(store.SALES_TABLE_NAME, database))
    sales = table.select("date", "store", "item", "sales")
    quality = sales_quality_report(sales).first()
    readiness = S.readiness_summary(sales, max_store, max_item).first()
    models = fit_models(S.training_series(sales, min_rows), yearly, weekly, daily)
    params = params_json(yearly, weekly, daily)
    store.save_models(models, model_path, run_id, params)
    saved = store.load_models(spark, model_path, run_id).select(*MODEL_OUTPUT)
    store.record_run(spark, store.qualified("training_runs", database), {
        "run_id": run_id, "rows_written": rows, "params_json": params,
        "quality": json.dumps(quality.asDict(), default=str), "readiness": json.dumps(readiness.asDict(), default=str),
        "model_path": model_path,
    })
    return TrainingRun(run_id, rows, quality, readiness, saved)


def run_window_end(run_models: DataFrame) -> dt.date | None:
    """The last training day of a run: the latest start + t_scale of its models."""
    return run_models.select(F.max(scoring.last_training_day())).first()[0]


def resume_model_fit(raw_sales: DataFrame, model_path: str, run_id: str, min_rows: int = S.MIN_ROWS,
                     yearly: bool = True, weekly: bool = True, daily: bool = True) -> DataFrame:
    """Complete run ``run_id`` in the model store at ``model_path``.

    The run's window is [end - 90 days, end], end being the latest last
    training day among its saved models.  Eligible series of that window that
    have no saved model are fitted and appended; series saved once or more keep
    their latest save.  Returns the run's table, one row per series."""
    spark = raw_sales.sparkSession
    run_models = store.load_models(spark, model_path, run_id)
    end = run_window_end(run_models)
    window = S.recent_sales(raw_sales, end)
    series = S.training_series(window, min_rows)
    missing = series.join(run_models.select("store", "item").distinct(), ["store", "item"], "left_anti")
    fitted = fit_models(missing, yearly, weekly, daily)
    store.save_models(fitted, model_path, run_id, params_json(yearly, weekly, daily))
    after = store.load_models(spark, model_path, run_id)
    return scoring.latest_saves(after)
