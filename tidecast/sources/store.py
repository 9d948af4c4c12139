"""Sinks and table management: the catalog sales table, the append-only
forecast table, the model store, the feature table and side tables.

Writes are whole-job commits through Spark's file committer.  Appends that may
be retried carry ids derived from the row's own key, so a rerun can detect and
skip rows an interrupted run already wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.dates import utc_date, utc_literal
from tidecast.schemas import (FEATURES, FORECAST_RESULTS, FORECAST_RESULTS_COMMENTS, FORECASTS, SALES_TABLE,
                              SALES_TABLE_COMMENTS, SAVED_MODELS)
from tidecast.session import cut_lineage

DATABASE = "forecasting"
SALES_TABLE_NAME = "raw_sales_data"
FORECAST_TABLE_NAME = "forecasts"
RESULTS_TABLE_NAME = "forecast_results"
FEATURE_TABLE_NAME = "demand_features"
FEATURE_TTL_DAYS = 365


def qualified(name: str, database: str = DATABASE) -> str:
    return f"{database}.{name}"


def _ddl(schema, comments: dict[str, str]) -> str:
    cols = []
    for f in schema.fields:
        comment = comments.get(f.name)
        text = f"`{f.name}` {f.dataType.simpleString()}"
        if comment:
            text += " COMMENT '" + comment.replace("'", "\\'") + "'"
        cols.append(text)
    return ", ".join(cols)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder of a job table: ``<database location>/<table name>``."""
    db, name = table.split(".", 1) if "." in table else (spark.catalog.currentDatabase(), table)
    return spark.catalog.getDatabase(db).locationUri.rstrip("/") + "/" + name


def create_table(spark: SparkSession, table: str, columns_ddl: str, partitioned_by: str | None = None,
                 comment: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Create a Parquet table at its database's folder if the catalog lacks it.

    The table is declared with an explicit location, so a new session (or a
    catalog that forgot it) re-attaches to the files already written there
    instead of failing on a non-empty folder; the append-only tables keep their
    history across sessions this way."""
    if spark.catalog.tableExists(table):
        return
    sql = f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet"
    if partitioned_by:
        sql += f" PARTITIONED BY ({partitioned_by})"
    sql += f" LOCATION '{table_location(spark, table)}'"
    if comment:
        sql += " COMMENT '" + comment.replace("'", "\\'") + "'"
    if properties:
        sql += " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    spark.sql(sql)
    if partitioned_by:
        try:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        except Exception as exc:  # a brand-new table has no folder yet: nothing to recover
            if "does not exist" not in str(exc) and "FileNotFound" not in str(exc):
                raise


def create_tables(spark: SparkSession, database: str = DATABASE) -> None:
    """Create the database and the sales table, with column comments, if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    create_table(spark, qualified(SALES_TABLE_NAME, database), _ddl(SALES_TABLE, SALES_TABLE_COMMENTS),
                 comment="Daily units per store and item")


def write_sales(sales: DataFrame, database: str = DATABASE) -> int:
    """Replace the whole catalog sales table with ``sales``; return rows written.

    ``insertInto`` keeps the table definition (and its column comments), unlike
    re-creating it; the row count is observed during the write, not by a
    second pass over the data."""
    spark = sales.sparkSession
    create_tables(spark, database)
    cols = [f.name for f in SALES_TABLE.fields]
    obs_name = f"sales_rows_{id(sales)}"
    obs = Observation(obs_name)
    out = sales.select(*[F.col(f.name).cast(f.dataType) for f in SALES_TABLE.fields]).select(*cols)
    out.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(qualified(SALES_TABLE_NAME, database), overwrite=True)
    return int(obs.get.get("rows", 0))


def forecast_ids(run_id: Column) -> Column:
    """Row id of a forecast, a function of (run, store, item, forecast_date) only,
    so a retried write gives a row the id it was first written with.  Kept
    non-negative."""
    h = F.xxhash64(run_id, F.col("store"), F.col("item"), F.col("forecast_date"))
    return F.when(h < 0, -(h + 1)).otherwise(h)


def forecast_rows(batch: DataFrame, run_id: str | None, created_at: Column) -> DataFrame:
    """A cleaned batch shaped as forecast-table rows with id and creation time;
    without ``run_id`` the batch's own ``run_id`` column keys the ids."""
    run = F.lit(run_id) if run_id is not None else F.col("run_id")
    return batch.select(
        forecast_ids(run).alias("id"), created_at.cast("timestamp").alias("created_at"),
        F.col("store").cast("int"), F.col("item").cast("int"), F.col("forecast_date").cast("date"),
        F.col("yhat").cast("double"), F.col("yhat_lower").cast("double"), F.col("yhat_upper").cast("double"),
        F.col("model_version").cast("string"))


FORECAST_KEYS = ["store", "item", "forecast_date"]


def _stored_keys_for(rows: DataFrame, table: str) -> DataFrame:
    """Ids, with their keys, already in ``table`` that a batch could collide with.

    A batch row's id covers its forecast date, so only stored rows within the
    batch's date range can hold it; the range is pushed into the table scan as
    literal bounds (two values computed from the batch), so files of other
    periods are skipped by their statistics instead of read."""
    spark = rows.sparkSession
    span = rows.agg(F.min("forecast_date").alias("lo"), F.max("forecast_date").alias("hi")).first()
    stored = spark.table(table)
    if span is None or span["lo"] is None:
        return stored.select("id", *FORECAST_KEYS).limit(0)
    return stored.where(F.col("forecast_date").between(F.lit(span["lo"]), F.lit(span["hi"]))).select("id", *FORECAST_KEYS)


def ensure_forecast_table(spark: SparkSession, table: str) -> None:
    """Create the forecast table: one partition for each batch, under the day it was first stored."""
    create_table(spark, table, _ddl(FORECASTS, {}) + ", `created_on` date, `batch` string", partitioned_by="created_on, batch",
                 comment="Append-only forecast batches")


def _batch_day(spark: SparkSession, table: str, batch: str) -> dt.date | None:
    """The day under which ``batch`` is stored; none if it isn't."""
    parts = spark.sql(f"SHOW PARTITIONS {table} PARTITION (batch = '{batch}')").collect()
    return dt.date.fromisoformat(parts[0][0].split("/")[0].removeprefix("created_on=")) if parts else None


def read_batch(spark: SparkSession, table: str, batch: str) -> DataFrame:
    """The rows of one forecast batch; only its own files are opened."""
    where = (F.col("batch") == F.lit(batch)) & (F.col("created_on") == F.lit(_batch_day(spark, table, batch)).cast("date"))
    return spark.table(table).where(where).select(*FORECASTS.names)


def append_forecasts(batch: DataFrame, table: str, run_id: str | None = None, created_at: dt.datetime | None = None,
                     check_ids: bool = True, batch_id: str | None = None) -> int:
    """Append a batch to the forecast table without touching the rows of other batches.

    Every new row gets ``created_at`` (UTC, default: now) and a key-derived id; with
    ``check_ids`` the batch's ids are first checked against the stored rows of the same
    forecast dates (where a re-appended batch would sit) and the append refuses to write
    a clashing id.  The batch is one partition, replaced as a whole, so an append that is
    tried again under the same ``batch_id`` stores each row once.
    Returns the number of rows stored."""
    spark = batch.sparkSession
    ensure_forecast_table(spark, table)
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    batch_id = batch_id or uuid.uuid4().hex
    rows = forecast_rows(batch, run_id, utc_literal(created_at))
    if check_ids:
        clash = rows.select("id").join(_stored_keys_for(rows, table), "id", "left_semi").limit(1).count()
        if clash:
            raise ValueError("a forecast id of this batch is already stored; the batch was appended before")
    return _store_batch(rows, table, batch_id, _batch_day(spark, table, batch_id) or created_at.date())


def _store_batch(rows: DataFrame, table: str, batch_id: str, day: dt.date) -> int:
    """Write rows as the whole partition of a batch; returns how many they are."""
    spark = rows.sparkSession
    written, view = Observation(f"appended_{uuid.uuid4().hex}"), f"batch_{uuid.uuid4().hex}"
    rows.observe(written, F.count(F.lit(1)).alias("rows")).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (created_on = DATE'{day}', batch = '{batch_id}') SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return int(written.get.get("rows", 0))


def resume_forecast_append(batch: DataFrame, table: str, run_id: str | None = None, created_at: dt.datetime | None = None) -> int:
    """Append only the rows of the run that are not yet stored.

    Ids depend on (run, store, item, forecast_date) only, so rows written by an
    interrupted earlier attempt are found by an anti-join on id and kept as
    they are; rerunning after success writes nothing.  An id that is stored for
    another key is an error, never a skipped forecast.  Returns rows written."""
    spark = batch.sparkSession
    ensure_forecast_table(spark, table)
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = forecast_rows(batch, run_id, utc_literal(created_at))
    stored = _stored_keys_for(rows, table)
    same_key = [rows[c].eqNullSafe(stored[c]) for c in FORECAST_KEYS]
    other_key = ~(same_key[0] & same_key[1] & same_key[2])
    if not rows.join(stored, (rows["id"] == stored["id"]) & other_key, "left_semi").isEmpty():
        raise ValueError("an id of this batch is stored for another store, item or date; append under another run_id")
    # The anti-join reads the table being written; the missing rows are saved first
    # so that the write does not race its own input.
    missing = cut_lineage(rows.join(stored, "id", "left_anti"), "missing-forecasts")
    return 0 if missing.isEmpty() else _store_batch(missing, table, uuid.uuid4().hex, created_at.date())


def refresh_latest_forecasts(added: DataFrame, path: str) -> None:
    """Bring the table of newest forecasts at ``path`` up to date with ``added`` forecast-table rows.

    The table holds one row per store, item and forecast date, partitioned by forecast
    date.  Only the partitions of the added dates are read and written anew.  Late or
    repeated batches do no harm: the row with the greatest (created_at, id) stays."""
    from tidecast.operators.lookup import latest_forecasts
    spark = added.sparkSession
    days = [r[0] for r in added.select("forecast_date").distinct().collect()]  # as many as the forecasts reach ahead
    if not days:
        return
    present = read_latest_forecasts(spark, path)
    touched = added.select(*FORECASTS.names) if present is None else added.select(*FORECASTS.names).unionByName(
        present.where(F.col("forecast_date").isin(days)))
    # New partitions take the place of those read only when all are written.
    (latest_forecasts(touched).repartition("forecast_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("forecast_date").parquet(path))


def read_latest_forecasts(spark: SparkSession, path: str) -> DataFrame | None:
    """The table of newest forecasts; none if nothing was ever stored there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.schema(FORECASTS).parquet(path).select(*FORECASTS.names)


def save_models(models: DataFrame, path: str, run_id: str, params_json: str | Column, saved_at: Column | None = None,
                mode: str = "append") -> None:
    """Store fitted models with their run id and the parameters really used, in a
    Parquet table partitioned by ``run_id`` so a run's models are read alone.

    The fit leaves one small piece of the run in each of many tasks; they are merged by
    size before the write, so that a run is a few files."""
    saved_at = F.current_timestamp() if saved_at is None else saved_at
    params = params_json if isinstance(params_json, Column) else F.lit(params_json)
    rows = models.withColumns({"run_id": F.lit(run_id), "saved_at": saved_at, "params_json": params})
    out = rows.select(*[F.col(f.name).cast(f.dataType) for f in SAVED_MODELS.fields])
    out.hint("rebalance").write.mode(mode).partitionBy("run_id").parquet(path)


def load_models(spark: SparkSession, path: str, run_id: str | None = None) -> DataFrame:
    """Read the model store; with ``run_id`` only that run's partition is scanned.

    The schema is declared, so no file is opened to learn it; a column that a run lacks is null."""
    df = spark.read.schema(SAVED_MODELS).parquet(path)
    return df.where(F.col("run_id") == F.lit(run_id)) if run_id is not None else df


def write_features(features: DataFrame, table: str, batch: str, ttl_days: int = FEATURE_TTL_DAYS) -> DataFrame:
    """Append feature rows to the feature table as partition ``batch``, recording
    the features' lifetime on the table; returns the rows of that batch."""
    spark = features.sparkSession
    create_table(spark, table, _ddl(FEATURES, {}) + ", `batch` string", partitioned_by="batch",
                 properties={"feature_ttl_days": str(int(ttl_days))})
    (features.select(*[F.col(f.name).cast(f.dataType) for f in FEATURES.fields], F.lit(batch).alias("batch"))
     .write.insertInto(table))
    return spark.table(table).where(F.col("batch") == F.lit(batch)).drop("batch")


def write_side_table(rows: DataFrame, table: str) -> None:
    """Append rows to a side table (created from the rows' schema if absent)."""
    spark = rows.sparkSession
    # Created from the schema alone, so the rows' plan runs only once.
    create_table(spark, table, _ddl(rows.schema, {}))
    rows.write.insertInto(table)


def record_run(spark: SparkSession, table: str, record: dict) -> None:
    """Append one row describing a job run (values as text) to a run log table."""
    row = spark.createDataFrame([tuple(str(v) if v is not None else None for v in record.values())],
                                ", ".join(f"`{k}` string" for k in record))
    write_side_table(row, table)


def ingest_features(feature_rows: DataFrame, table: str, quarantine_table: str, batch: str,
                    ttl_days: int = FEATURE_TTL_DAYS) -> DataFrame:
    """Store feature file rows: derive ``event_timestamp`` from the order date
    text, append rows whose time parses to the feature table as partition
    ``batch`` and the others to the quarantine table; returns the stored rows."""
    from tidecast.operators.features import parse_event_time, with_event_time
    bad = feature_rows.where(parse_event_time(F.col("order_date")).isNull())
    write_side_table(bad.withColumn("batch", F.lit(batch)), quarantine_table)
    good = with_event_time(feature_rows).where(F.col("event_timestamp").isNotNull())
    return write_features(good, table, batch, ttl_days)


def replace_table(rows: DataFrame, table: str) -> DataFrame:
    """Write ``rows`` as the whole content of ``table`` (created if absent); returns the table."""
    spark = rows.sparkSession
    create_table(spark, table, _ddl(rows.schema, {}))
    rows.write.insertInto(table, overwrite=True)
    return spark.table(table)


def sync_forecast_results(stored: DataFrame, database: str = DATABASE) -> int:
    """Add to the documented forecast table the stored forecasts it lacks; returns rows added.

    Both tables only grow and rows never change, so a creation day with equally many rows on
    both sides is complete.  The other days are compared as bags of rows, repeats counted, which
    also completes a run that stopped half-way and finds forecasts stored late under an old time."""
    spark = stored.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = qualified(RESULTS_TABLE_NAME, database)
    create_table(spark, table, _ddl(FORECAST_RESULTS, FORECAST_RESULTS_COMMENTS),
                 comment="Forecast units per store, item and day with 95% bounds, for planning stock")
    source = stored.withColumnRenamed("created_at", "created_timestamp").select(
        *[F.col(f.name).cast(f.dataType) for f in FORECAST_RESULTS.fields])
    present = spark.table(table)
    day = utc_date("created_timestamp")
    sides = source.select(day.alias("_day"), F.lit(1).alias("_n")).unionAll(present.select(day, F.lit(-1)))
    behind = sides.groupBy("_day").agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)

    def open_days(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_day", day).join(behind, "_day", "left_semi").drop("_day")

    added = Observation(f"synced_{uuid.uuid4().hex}")
    missing = open_days(source).exceptAll(open_days(present))
    missing.observe(added, F.count(F.lit(1)).alias("rows")).write.insertInto(table)
    return int(added.get.get("rows", 0))
