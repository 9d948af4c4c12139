"""Spark schemas of the tables the forecasting jobs read and write."""

from pyspark.sql import types as T

SALES = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("store", T.IntegerType(), True),
    T.StructField("item", T.IntegerType(), True),
    T.StructField("sales", T.LongType(), True),
])

SALES_TABLE = T.StructType(SALES.fields + [
    T.StructField("processing_timestamp", T.TimestampType(), True),
])

# Column comments of the catalog sales table.
SALES_TABLE_COMMENTS = {
    "date": "Sales day",
    "store": "Store number",
    "item": "Item number",
    "sales": "Units sold that day",
    "processing_timestamp": "When the row was loaded",
}

SERIES = T.StructType([
    T.StructField("store", T.IntegerType(), True),
    T.StructField("item", T.IntegerType(), True),
    T.StructField("ds", T.DateType(), True),
    T.StructField("y", T.LongType(), True),
])

FORECAST_BATCH = T.StructType([
    T.StructField("store", T.IntegerType(), True),
    T.StructField("item", T.IntegerType(), True),
    T.StructField("forecast_date", T.DateType(), True),
    T.StructField("yhat", T.DoubleType(), True),
    T.StructField("yhat_lower", T.DoubleType(), True),
    T.StructField("yhat_upper", T.DoubleType(), True),
    T.StructField("model_version", T.StringType(), True),
])

FORECASTS = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("created_at", T.TimestampType(), True),
] + FORECAST_BATCH.fields)

FORECAST_RESULTS = T.StructType(FORECAST_BATCH.fields + [T.StructField("created_timestamp", T.TimestampType(), True)])

# Column comments of the documented forecast table.
FORECAST_RESULTS_COMMENTS = {
    "store": "Store number",
    "item": "Item number",
    "forecast_date": "Day the forecast is for",
    "yhat": "Forecast units",
    "yhat_lower": "Lower 95% bound of the units",
    "yhat_upper": "Upper 95% bound of the units",
    "model_version": "Label of the model that made the forecast",
    "created_timestamp": "When the forecast was made",
}

MODEL_COEFFICIENTS = [
    T.StructField("start", T.DateType(), True),
    T.StructField("t_scale", T.DoubleType(), True),
    T.StructField("y_scale", T.DoubleType(), True),
    T.StructField("k", T.DoubleType(), True),
    T.StructField("m", T.DoubleType(), True),
    T.StructField("sigma_obs", T.DoubleType(), True),
    T.StructField("changepoints_t", T.ArrayType(T.DoubleType()), True),
    T.StructField("delta", T.ArrayType(T.DoubleType()), True),
    T.StructField("beta", T.ArrayType(T.DoubleType()), True),
    T.StructField("n_obs", T.IntegerType(), True),
]

FITTED_MODELS = T.StructType([
    T.StructField("store", T.IntegerType(), True),
    T.StructField("item", T.IntegerType(), True),
] + MODEL_COEFFICIENTS + [
    T.StructField("objective", T.DoubleType(), True),
    T.StructField("status", T.StringType(), True),
])

SAVED_MODELS = T.StructType([T.StructField("run_id", T.StringType(), True)] + FITTED_MODELS.fields + [
    T.StructField("saved_at", T.TimestampType(), True),
    T.StructField("params_json", T.StringType(), True),
])

FEATURE_FILE = T.StructType([
    T.StructField("restaurant_id", T.StringType(), True),
    T.StructField("item_id", T.StringType(), True),
    T.StructField("order_date", T.StringType(), True),
    T.StructField("demand_lag_1", T.FloatType(), True),
    T.StructField("demand_lag_7", T.FloatType(), True),
    T.StructField("demand_rolling_mean_7", T.FloatType(), True),
    T.StructField("demand_rolling_std_7", T.FloatType(), True),
    T.StructField("item_avg_quantity", T.FloatType(), True),
    T.StructField("restaurant_avg_revenue", T.FloatType(), True),
    T.StructField("day_of_week", T.LongType(), True),
    T.StructField("is_weekend", T.LongType(), True),
])

FEATURE_NAMES = [
    "demand_lag_1", "demand_lag_7", "demand_rolling_mean_7", "demand_rolling_std_7",
    "item_avg_quantity", "restaurant_avg_revenue",
]

FEATURES = T.StructType([
    T.StructField("restaurant_id", T.StringType(), True),
    T.StructField("item_id", T.StringType(), True),
    T.StructField("event_timestamp", T.TimestampType(), True),
] + [T.StructField(n, T.FloatType(), True) for n in FEATURE_NAMES] + [
    T.StructField("day_of_week", T.LongType(), True),
    T.StructField("is_weekend", T.LongType(), True),
])

PREDICTION = T.StructType([
    T.StructField("item_id", T.IntegerType(), True),
    T.StructField("forecast_date", T.DateType(), True),
    T.StructField("predicted_demand", T.DoubleType(), True),
    T.StructField("yhat_lower", T.DoubleType(), True),
])
