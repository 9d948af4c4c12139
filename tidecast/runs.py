"""Jobs over a data folder: each function takes a session and the folder that
holds the input tables (``<name>.parquet``) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  Jobs that store
results (the catalog sales table, the forecast table, the model store, the
feature table) write them first and return what they wrote, read back, so the
expensive work runs once.  Storage lives in the session's catalog warehouse
(``spark.sql.warehouse.dir``), the shared location a cluster configures.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.dates import calendar_columns, demand_effect_columns, utc_literal
from tidecast.functions.model_terms import seasonal_terms
from tidecast.operators import features as FT
from tidecast.operators import lookup as LK
from tidecast.operators import orders as OR
from tidecast.operators import planning as PL
from tidecast.operators import sales as S
from tidecast.operators.drift import feature_drift
from tidecast.operators.quality import sales_quality_report as _quality
from tidecast.plans import evaluation as EV
from tidecast.plans import forecasting as FC
from tidecast.plans import scoring as SC
from tidecast.plans import training as TR
from tidecast.plans.modeling import TUNING_COLUMNS, chosen_models, tune_models
from tidecast.plans.modeling import fit_models as _fit_models
from tidecast.plans.regression import train_regressor
from tidecast.sources.feature_file import read_feature_file
from tidecast.session import cut_lineage, scratch_path
from tidecast.sources import store as ST
from tidecast.sources.tables import raw_order_items, raw_orders, raw_sales, read_table, saved_models, stored_forecasts

DEFAULT_STORE = 1
DEFAULT_RESTAURANT = "rst-00-00001"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _sales(spark, data_dir) -> DataFrame:
    return S.conform_sales(raw_sales(spark, data_dir))


def warehouse_path(spark: SparkSession, name: str) -> str:
    """A path under the catalog warehouse, where jobs keep the tables they write."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), name)


# --- sales panel ---------------------------------------------------------------

def sales_history_window(spark: SparkSession, data_dir: str, end_date: str | None = None) -> DataFrame:
    """The training window: conformed sales rows dated within the 90 days up to ``end_date`` (default: the
    latest date), both ends included."""
    return S.recent_sales(raw_sales(spark, data_dir), end_date)


def dedupe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per store, item and UTC day (the smallest sales) with the number of readings; duplicates
    are dropped, never summed."""
    return S.dedupe_series(_sales(spark, data_dir))


def eligible_series(spark: SparkSession, data_dir: str, min_rows: int = S.MIN_ROWS) -> DataFrame:
    """Series with at least ``min_rows`` usable rows, repeated dates counted: the gate a series passes
    before a model is fitted."""
    return S.eligible_series(_sales(spark, data_dir), min_rows)


def training_series(spark: SparkSession, data_dir: str, min_rows: int = S.MIN_ROWS) -> DataFrame:
    """Every eligible series as date-ordered (ds, y) pairs, one row per day, ready for fitting."""
    return S.training_series(_sales(spark, data_dir), min_rows)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows, first and last day, span in days and whether the span reaches 90 days."""
    return S.series_coverage(_sales(spark, data_dir))


def readiness_summary(spark: SparkSession, data_dir: str, max_store: int = 5, max_item: int = 15) -> DataFrame:
    """How many in-scope series (store <= 5, item <= 15 by default) have a 90-day span: the training job's
    readiness check."""
    return S.readiness_summary(_sales(spark, data_dir), max_store, max_item)


def list_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct store and item pairs of the sales table (nulls as values), the loop the forecast job
    covers."""
    return S.list_series(raw_sales(spark, data_dir))


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the sales panel: size, date range, distinct keys, completeness and sales
    statistics."""
    return _quality(_sales(spark, data_dir))


def zero_filled_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable series densified to every calendar day between their first and last day, missing days at
    zero."""
    return S.zero_filled_sales_series(_sales(spark, data_dir))


def first_eligible_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the series the single-model forecast trains on: the eligible series with the
    smallest store, then item."""
    return S.first_eligible_series(_sales(spark, data_dir))


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five training rows of every eligible series, kept as the example input stored beside each
    model."""
    return S.training_examples(_sales(spark, data_dir))


def scale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training series as the model sees them: time on [0, 1] and units divided by their largest magnitude."""
    return S.scale_series(S.training_series(_sales(spark, data_dir)))


def changepoint_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate trend breaks of every eligible series: up to 25 evenly spaced rows in the first 80% of its
    days."""
    return S.changepoint_grid(S.training_series(_sales(spark, data_dir)))


def _sales_dates(spark, data_dir) -> DataFrame:
    return _sales(spark, data_dir).select("date").distinct()


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of every distinct sales date."""
    dates = _sales_dates(spark, data_dir)
    first = dates.select(F.min("date")).scalar()
    return dates.select("date", *calendar_columns(F.col("date"), first))


def demand_calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic simulator terms of every distinct sales date."""
    dates = _sales_dates(spark, data_dir)
    first = dates.select(F.min("date")).scalar()
    return dates.select("date", *demand_effect_columns(F.col("date"), first))


def fourier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 34 seasonal terms of every distinct sales date."""
    dates = _sales_dates(spark, data_dir).select(F.col("date").alias("ds"))
    return dates.select("ds", F.array(*seasonal_terms(F.unix_date("ds"))).alias("terms"))


def quarantine_sales_rows(spark: SparkSession, data_dir: str, database: str = ST.DATABASE) -> DataFrame:
    """Set aside the rows a model cannot use in a side table, report how many
    rows were kept and set aside, and return the quarantined rows.

    Both counts are observed in the same pass that writes the side table and
    are appended to a run report table; the valid rows are the ones the fitting
    jobs use (:func:`tidecast.operators.sales.usable`)."""
    sales = _sales(spark, data_dir)
    marked = sales.withColumn("reason", S.quarantine_reason())
    run_at = _now()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = ST.qualified("sales_quarantine", database)
    obs = Observation(f"quarantine_{uuid.uuid4().hex[:8]}")
    counted = marked.observe(obs, F.count_if(F.col("reason").isNull()).alias("valid_rows"),
                             F.count_if(F.col("reason").isNotNull()).alias("quarantined_rows"))
    bad = counted.where(F.col("reason").isNotNull()).select("date", "store", "item", "sales", "reason")
    ST.write_side_table(bad.withColumn("quarantined_at", utc_literal(run_at)), table)
    counts = obs.get
    report = spark.createDataFrame(
        [(run_at, int(counts.get("valid_rows", 0)), int(counts.get("quarantined_rows", 0)))],
        "run_at timestamp, valid_rows bigint, quarantined_rows bigint")
    ST.write_side_table(report, ST.qualified("sales_quarantine_runs", database))
    return spark.table(table).where(F.col("quarantined_at") == utc_literal(run_at)).drop("quarantined_at")


def generate_sales(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded synthetic panel over the store x item pairs and the date span of
    the sales table, for load tests and demos of the forecast jobs."""
    from tidecast.sources.synthetic import generate_sales_for
    sales = S.usable(_sales(spark, data_dir))
    keys = sales.select("store", "item").distinct()
    span = sales.select(F.struct(F.min("date").alias("lo"), F.max("date").alias("hi"))).scalar()
    return generate_sales_for(keys, span["lo"], span["hi"], seed)


# --- orders --------------------------------------------------------------------

def extract_order_lines(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Order lines with their order's attributes between ``start`` and ``end`` (inclusive, optional),
    ordered by order time."""
    return OR.extract_order_lines(raw_orders(spark, data_dir), raw_order_items(spark, data_dir), start, end)


def list_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct restaurant ids that have orders, exactly as spelled."""
    return OR.list_restaurants(raw_orders(spark, data_dir))


def store_menu_items(spark: SparkSession, data_dir: str, restaurant_id: str = DEFAULT_RESTAURANT) -> DataFrame:
    """The distinct (item, name) pairs ever ordered at one restaurant (exact id match)."""
    return OR.store_menu_items(raw_orders(spark, data_dir), raw_order_items(spark, data_dir), restaurant_id)


def daily_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units, lines and distinct orders per restaurant and item from the order tables: the demand
    history forecasting needs."""
    return OR.daily_item_sales(raw_orders(spark, data_dir), raw_order_items(spark, data_dir))


def zero_filled_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units per restaurant and item with days between a series' first and last sale filled with
    zero."""
    return OR.zero_filled_daily_sales(raw_orders(spark, data_dir), raw_order_items(spark, data_dir))


def menu_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each menu item's current name and price and the days it was first and last ordered."""
    return OR.menu_catalog(raw_orders(spark, data_dir), raw_order_items(spark, data_dir))


def find_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs of days on which a restaurant has no orders, and how many orders such days usually have."""
    return PL.find_order_gaps(raw_orders(spark, data_dir))


def restaurant_demand_report(spark: SparkSession, data_dir: str, as_of: str | None = None, days: int = 7) -> DataFrame:
    """Per restaurant and menu item, by name: the units to expect in the next days, with bounds, confidence and trend."""
    return PL.restaurant_demand_report(raw_orders(spark, data_dir), raw_order_items(spark, data_dir), as_of, days)


def _shared(spark, data_dir):
    return [read_table(spark, data_dir, n) for n in ("orders", "lineitem", "customer", "part")]


def shared_orders_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units per coarse store and item of the shared order tables (orders, lineitem, customer, part)."""
    return OR.shared_orders_daily_sales(*_shared(spark, data_dir), mapping=OR.COARSE)


def shared_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, span and both readiness gates of the fine store and item series of the shared order
    tables."""
    return OR.shared_series_coverage(*_shared(spark, data_dir), mapping=OR.FINE)


# --- features ------------------------------------------------------------------

def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's demand with the units of the same restaurant and item one and seven calendar days
    earlier."""
    return FT.demand_lags(raw_orders(spark, data_dir), raw_order_items(spark, data_dir))


def demand_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's demand with the mean and standard deviation of the previous seven calendar days,
    excluding the day."""
    return FT.demand_rolling_stats(raw_orders(spark, data_dir), raw_order_items(spark, data_dir))


def item_avg_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and day: mean daily units across restaurants over all earlier days."""
    return FT.item_avg_quantity(raw_orders(spark, data_dir), raw_order_items(spark, data_dir))


def restaurant_avg_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant and trading day: mean daily revenue over earlier trading days."""
    return FT.restaurant_avg_revenue(raw_orders(spark, data_dir))


def build_demand_features(spark: SparkSession, data_dir: str, database: str = ST.DATABASE) -> DataFrame:
    """Compute the feature view, append it to the feature table, and return the
    rows written by this run."""
    feats = FT.build_demand_features(raw_orders(spark, data_dir), raw_order_items(spark, data_dir), materialize=True)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return ST.write_features(feats, ST.qualified(ST.FEATURE_TABLE_NAME, database), uuid.uuid4().hex)


def _feature_file(spark, data_dir) -> DataFrame:
    return read_feature_file(spark, os.path.join(data_dir, "feature_rows.parquet"))


def ingest_feature_file(spark: SparkSession, data_dir: str, database: str = ST.DATABASE) -> DataFrame:
    """Parse event times, quarantine rows whose time text does not parse, append
    the rest to the feature table and return them."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return ST.ingest_features(_feature_file(spark, data_dir), ST.qualified(ST.FEATURE_TABLE_NAME, database),
                              ST.qualified("feature_quarantine", database), uuid.uuid4().hex)


def _parsed_features(spark, data_dir) -> DataFrame:
    return FT.with_event_time(_feature_file(spark, data_dir))


def features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time lookup: for each entity row, the lags of the latest feature row at or before its time
    and at most 365 days old."""
    return FT.features_as_of(read_table(spark, data_dir, "entity_rows"), _parsed_features(spark, data_dir))


def prediction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12-value model input of each entity row: key codes, calendar values and point-in-time features
    with defaults."""
    return FT.prediction_features(read_table(spark, data_dir, "entity_rows"), _parsed_features(spark, data_dir))


def monitor_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's stored feature values lie from those of the 91 days before it."""
    return feature_drift(_parsed_features(spark, data_dir))


def materialize_online_features(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                                database: str = ST.DATABASE) -> DataFrame:
    """Replace the online feature table with the newest live feature row of every
    restaurant and item at ``as_of`` (UTC; default: the latest event time)."""
    newest = FT.newest_features(_parsed_features(spark, data_dir), None if as_of is None else utc_literal(as_of))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return ST.replace_table(newest, ST.qualified("online_features", database))


# --- models and forecasts ------------------------------------------------------

def fit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fitted model (coefficients, objective, status) per eligible series of the whole sales table."""
    return _fit_models(S.training_series(_sales(spark, data_dir)))


def load_latest_models(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The models of one run (default: the newest), one row per series even where a restart saved a model
    twice."""
    return SC.load_latest_models(saved_models(spark, data_dir), run_id)


def _usable(spark, data_dir) -> DataFrame:
    return SC.usable_models(saved_models(spark, data_dir))


def future_dates(spark: SparkSession, data_dir: str, horizon: int = SC.HORIZON, include_history: bool = False) -> DataFrame:
    """The dates each usable saved model must forecast: the ``horizon`` days after training, optionally
    with its training days."""
    return SC.future_dates(_usable(spark, data_dir), horizon, include_history)


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable saved model's unclamped point forecast from its first training day to 15 days after its
    last."""
    return SC.score_models(_usable(spark, data_dir))


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend (with bounds) and yearly, weekly and daily parts of each usable saved model's 15-day forecast."""
    return SC.forecast_components(_usable(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable saved model's 15-day forecast with closed-form 95% bounds, not floored."""
    return SC.forecast_intervals(_usable(spark, data_dir))


def sampled_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable saved model's 15-day forecast with 95% bounds from simulated trend changes and noise."""
    return SC.sampled_forecast_intervals(_usable(spark, data_dir))


def latest_forecasts_path(spark: SparkSession, database: str = ST.DATABASE) -> str:
    """Where the newest forecast of every store, item and day is kept up to date."""
    return ST.table_location(spark, ST.qualified("latest_forecasts", database))


def _append_and_read(spark: SparkSession, batch: DataFrame, run_id: str, database: str) -> DataFrame:
    # Append the batch to the catalog forecast table, update the newest forecasts,
    # record series and rows in the forecast run log, and read this batch back.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = ST.qualified(ST.FORECAST_TABLE_NAME, database)
    at = _now()
    rows = ST.append_forecasts(batch, table, run_id, at, check_ids=False, batch_id=run_id)
    stored = ST.read_batch(spark, table, run_id)
    ST.refresh_latest_forecasts(stored, latest_forecasts_path(spark, database))
    series = stored.select(F.count_distinct("store", "item")).first()[0]
    ST.record_run(spark, ST.qualified("forecast_runs", database), {
        "run_id": run_id, "created_at": at.isoformat(), "series": series, "rows": rows})
    return stored.select(*FC.BATCH_COLUMNS)


def forecast_demand(spark: SparkSession, data_dir: str, end_date: str | None = None, label: str = FC.DEFAULT_LABEL,
                    database: str = ST.DATABASE) -> DataFrame:
    """Fit-and-forecast every eligible series; the batch is appended to the
    forecast table and returned as stored."""
    batch = FC.forecast_demand(raw_sales(spark, data_dir), end_date, label)
    return _append_and_read(spark, batch, TR.new_run_id(), database)


def forecast_shared_orders(spark: SparkSession, data_dir: str, label: str = FC.DEFAULT_LABEL) -> DataFrame:
    """The forecast of the coarse series of the shared order tables."""
    daily = OR.shared_orders_daily_sales(*_shared(spark, data_dir), mapping=OR.COARSE)
    return FC.forecast_series(S.training_series(daily), label=label)


def forecast_order_demand(spark: SparkSession, data_dir: str, label: str = FC.DEFAULT_LABEL) -> DataFrame:
    """15-day forecasts with bounds per restaurant and menu item from the order
    tables, fitted on zero-filled daily demand."""
    return FC.forecast_order_demand(raw_orders(spark, data_dir), raw_order_items(spark, data_dir), label)


def shared_model_forecast(spark: SparkSession, data_dir: str, label: str = FC.DEFAULT_LABEL) -> DataFrame:
    """The single-model forecast: one model fitted on the first eligible series, its 15 days given to every
    eligible series."""
    return FC.shared_model_forecast(raw_sales(spark, data_dir), label)


def forecast_from_saved_models(spark: SparkSession, data_dir: str, run_id: str | None = None,
                               label: str = FC.DEFAULT_LABEL, database: str = ST.DATABASE) -> DataFrame:
    """The prediction job: the chosen run's (default newest) saved models scored
    15 days ahead, cut at each series' last sale day, floored and labelled; the
    batch is appended to the forecast table and returned as stored."""
    batch = FC.forecast_from_saved_models(saved_models(spark, data_dir), raw_sales(spark, data_dir), run_id, label)
    return _append_and_read(spark, batch, TR.new_run_id(), database)


def backfill_run_forecasts(spark: SparkSession, data_dir: str, label: str = FC.DEFAULT_LABEL) -> DataFrame:
    """Forecasts of every saved run, each cut at its series' last sale day, floored at zero and labelled."""
    return FC.backfill_run_forecasts(saved_models(spark, data_dir), raw_sales(spark, data_dir), label)


def default_batch_run(spark: SparkSession, data_dir: str):
    """The newest saved run among the runs of the scored batches."""
    batches = read_table(spark, data_dir, "prediction_batches")
    saved = saved_models(spark, data_dir)
    return saved.join(batches.select("run_id").distinct(), "run_id", "left_semi").select(
        F.max_by("run_id", "saved_at")).scalar()


def clean_scored_predictions(spark: SparkSession, data_dir: str, run_id: str | None = None,
                             label: str = FC.DEFAULT_LABEL) -> DataFrame:
    """Storable forecasts from raw scored batches: parsed dates, days after training only, floored at zero,
    labelled."""
    batches = read_table(spark, data_dir, "prediction_batches")
    if run_id is not None:
        batches = batches.where(F.col("run_id") == F.lit(run_id))
    return FC.clean_scored_predictions(batches, saved_models(spark, data_dir), label)


def forecast_notification(spark: SparkSession, data_dir: str, label: str = FC.DEFAULT_LABEL) -> DataFrame:
    """The dashboard notice for the newest run's forecast batch: type, time, row count, a five-row preview
    and JSON text."""
    batch = FC.forecast_from_saved_models(saved_models(spark, data_dir), raw_sales(spark, data_dir), None, label)
    # The notice reads the batch twice (row count and preview); saving it once in
    # the checkpoint folder keeps the sales scan behind it from running twice.
    return FC.forecast_notification(cut_lineage(batch, "notice-batch"))


def train_models(spark: SparkSession, data_dir: str, run_id: str | None = None, end_date: str | None = None,
                 database: str = ST.DATABASE) -> DataFrame:
    """The training job: window, store and profile the sales, gate and fit every series, save the run's
    models; returns them."""
    run = TR.train_models(raw_sales(spark, data_dir), warehouse_path(spark, "tidecast_models"), run_id, end_date,
                          database)
    return run.models


def tune_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each eligible series' yearly cycle and trend flexibility by its past forecast errors, and
    save the chosen model of every series as a run; returns the errors of all candidates."""
    tuned = cut_lineage(tune_models(S.training_series(_sales(spark, data_dir))), "tuned-models")
    ST.save_models(chosen_models(tuned), warehouse_path(spark, "tidecast_models"), TR.new_run_id(), F.col("params_json"))
    return tuned.select(*TUNING_COLUMNS)


def train_demand_regressor(spark: SparkSession, data_dir: str, horizon: int = 15) -> DataFrame:
    """One demand model over all restaurants and items: trained on the order features, saved with its
    errors, and its predictions for the last ``horizon`` days returned."""
    path = warehouse_path(spark, f"demand_regressors/{uuid.uuid4().hex}")
    return train_regressor(raw_orders(spark, data_dir), raw_order_items(spark, data_dir), path, horizon)


def register_saved_models(spark: SparkSession, data_dir: str, database: str = ST.DATABASE) -> DataFrame:
    """Write the registry record of every saved model: parameters, example rows and accuracy."""
    records = SC.model_records(saved_models(spark, data_dir), raw_sales(spark, data_dir))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return ST.replace_table(records, ST.qualified("model_registry", database))


def holdout_forecasts(spark: SparkSession, data_dir: str, horizon: int = EV.HOLDOUT_DAYS) -> DataFrame:
    """Per held-out day of every eligible series: actual units and the forecast
    with bounds of a model fitted on the series' other days."""
    return EV.holdout_forecasts(raw_sales(spark, data_dir), horizon)


def saved_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable saved model's objective recomputed from its coefficients and
    its training rows in the sales table."""
    from tidecast.plans.modeling import saved_model_audit as _audit
    return _audit(saved_models(spark, data_dir), raw_sales(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str, horizon: int = EV.HOLDOUT_DAYS) -> DataFrame:
    """Per eligible series: MAE and MSE of forecasts for its last ``horizon`` days from a model fitted on
    the rest."""
    return EV.forecast_backtest(raw_sales(spark, data_dir), horizon)


def interval_coverage_backtest(spark: SparkSession, data_dir: str, horizon: int = EV.HOLDOUT_DAYS) -> DataFrame:
    """Per eligible series and pooled: how often held-out actual units fall inside the 95% bounds."""
    return EV.interval_coverage_backtest(raw_sales(spark, data_dir), horizon)


def ingest_sales(spark: SparkSession, data_dir: str, database: str = ST.DATABASE) -> DataFrame:
    """Conform the raw panel, replace the catalog sales table with it, record the number of rows
    written in the ingest log, and return the table's contents."""
    at = _now()
    rows = ST.write_sales(S.with_processing_time(_sales(spark, data_dir), utc_literal(at)), database)
    ST.record_run(spark, ST.qualified("ingest_runs", database), {"created_at": at.isoformat(), "rows_written": rows})
    return spark.table(ST.qualified(ST.SALES_TABLE_NAME, database))


# --- forecast table lookups ----------------------------------------------------

def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored forecast for each store, item and forecast day across all appended batches."""
    return LK.latest_forecasts(stored_forecasts(spark, data_dir))


def store_forecast_history(spark: SparkSession, data_dir: str, store: int = DEFAULT_STORE) -> DataFrame:
    """Every stored forecast of one store, all batches, ordered by forecast day, item and id."""
    return LK.store_forecast_history(stored_forecasts(spark, data_dir), store)


def store_forecast_lookup(spark: SparkSession, data_dir: str, store: int = DEFAULT_STORE) -> DataFrame:
    """The lookup response for one store: one nested record of all its stored predictions in date order."""
    return LK.store_forecast_lookup(stored_forecasts(spark, data_dir), store)


def latest_forecast_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup response of every store from its newest forecasts only."""
    return LK.latest_forecast_response(stored_forecasts(spark, data_dir))


def answer_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each forecast request, the newest forecasts of its store and items over its days."""
    return LK.answer_forecast_requests(read_table(spark, data_dir, "forecast_requests"), stored_forecasts(spark, data_dir))


def forecast_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation day and model version: series forecast, rows and the days covered."""
    return LK.forecast_run_summary(stored_forecasts(spark, data_dir))


def item_demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and item over the newest forecasts: total units, a confidence score and a trend label."""
    return LK.item_demand_summary(stored_forecasts(spark, data_dir))


def stored_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: stored forecasts against the sales that happened (error, bias, interval
    coverage)."""
    return LK.stored_forecast_accuracy(stored_forecasts(spark, data_dir), raw_sales(spark, data_dir))


def detect_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales days outside the 95% bounds forecast for them beforehand."""
    return LK.detect_sales_anomalies(stored_forecasts(spark, data_dir), raw_sales(spark, data_dir))


def sync_forecast_results(spark: SparkSession, data_dir: str, database: str = ST.DATABASE) -> DataFrame:
    """Carry stored forecasts that are not there yet into the documented forecast table and record how many
    they were in the sync log; returns the table."""
    added = ST.sync_forecast_results(stored_forecasts(spark, data_dir), database)
    ST.record_run(spark, ST.qualified("sync_runs", database), {"created_at": _now().isoformat(), "rows_added": added})
    return spark.table(ST.qualified(ST.RESULTS_TABLE_NAME, database))


# --- streaming -----------------------------------------------------------------

def streaming_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily-demand stream over the orders file until it has read
    everything available, and return the daily table it maintains."""
    from tidecast.streaming.daily_demand import daily_demand_table, start_daily_demand
    base = scratch_path(spark, f"daily-demand-{uuid.uuid4().hex}")
    log, ckpt = os.path.join(base, "log"), os.path.join(base, "checkpoint")
    q = start_daily_demand(spark, os.path.join(data_dir, "raw_orders.parquet"),
                           os.path.join(data_dir, "raw_order_items.parquet"), log, ckpt)
    q.awaitTermination()
    return daily_demand_table(spark, log)


def streaming_forecast_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the notice stream over the forecast table until it has read
    everything available, flush the open groups, and return the notices."""
    from tidecast.streaming.notifications import flush_notices, read_notices, start_notifications
    base = scratch_path(spark, f"notices-{uuid.uuid4().hex}")
    log, sent, ckpt = (os.path.join(base, n) for n in ("log", "notices", "checkpoint"))
    q = start_notifications(spark, os.path.join(data_dir, "stored_forecasts.parquet"), log, sent, ckpt)
    q.awaitTermination()
    flush_notices(spark, log, sent)
    return read_notices(spark, sent).select("run_date", "model_version", "type", "count", "predictions")
