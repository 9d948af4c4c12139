"""Operators over the order tables: extraction, menus and daily demand.

Orders may arrive twice as exact copies (same ``order_id``), restaurant ids may
be padded or upper-cased, and lines may point at orders that never arrived.
Daily demand is the sum of line quantities per restaurant, item and UTC day.
De-duplicating orders shuffles them by ``order_id``; the join with the lines and
the sums per order reuse that partitioning.  One more shuffle by restaurant and
item serves the daily sums and any window over a series.  Both shuffles have as
many partitions as the tables have rows for, so a task's memory doesn't grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.dates import date_of
from tidecast.session import row_partitions

ORDER_LINE_COLUMNS = ["order_id", "restaurant_id", "customer_id", "order_date", "total_amount",
                      "item_id", "item_name", "quantity", "unit_price"]
SERIES = ["restaurant_id", "item_id"]
DAILY_KEYS = [*SERIES, "date"]


def _bound(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def extract_order_lines(orders: DataFrame, items: DataFrame, start=None, end=None, ordered: bool = True) -> DataFrame:
    """Order lines with their order's attributes, ``start <= order_date <= end``
    (both optional and inclusive), values unchanged, ordered by order time.

    An order delivered twice repeats its lines; lines without an order are absent."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("order_date") >= _bound(start))
    if end is not None:
        cond = cond & (F.col("order_date") <= _bound(end))
    out = orders.where(cond).join(items, "order_id", "inner").select(*ORDER_LINE_COLUMNS)
    return out.orderBy("order_date") if ordered else out


def list_restaurants(orders: DataFrame) -> DataFrame:
    """Distinct restaurant ids exactly as spelled (a null listed once)."""
    return orders.select("restaurant_id").distinct()


def store_menu_items(orders: DataFrame, items: DataFrame, restaurant_id: str) -> DataFrame:
    """Distinct (item_id, item_name) ordered at one restaurant (exact id match).

    The restaurant's orders are a semi-join filter, so lines are never
    multiplied by repeated orders."""
    mine = orders.where(F.col("restaurant_id") == F.lit(restaurant_id)).select("order_id")
    return items.join(mine, "order_id", "left_semi").select("item_id", "item_name").distinct()


def menu_catalog(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per menu item: its current name and price and its first and last order day.

    Names that differ only in case or spacing are one name, shown in the spelling used on
    most lines.  The current name is that of the latest line (ties: the greater order, then
    the smaller name); the price that of the latest priced line.  Lines are first reduced to
    one row per item and spelling, so an item on every order costs no more than a rare one."""
    parts = row_partitions(orders, items)
    placed = orders.select("order_id", F.unix_micros(F.col("order_date").cast("timestamp")).alias("_at"),
                           date_of(orders, "order_date").alias("_day")).repartition(parts, "order_id").distinct()
    spelling = F.regexp_replace(F.trim("item_name"), " +", " ")
    priced = F.when(F.col("unit_price").isNotNull(), F.struct("_at", "order_id", "unit_price"))
    lines = items.select("order_id", "item_id", "unit_price", spelling.alias("_spelling")).repartition(parts, "order_id")
    spellings = (lines.join(placed, "order_id")
                 .groupBy("item_id", "_spelling")
                 .agg(F.count(F.lit(1)).alias("_lines"), F.max(F.struct("_at", "order_id")).alias("_latest"),
                      F.max(priced).alias("_price"), F.min("_day").alias("_first"), F.max("_day").alias("_last")))
    names = spellings.groupBy("item_id", F.lower("_spelling").alias("_name")).agg(
        F.min(F.struct((-F.col("_lines")).alias("rank"), F.col("_spelling").alias("text"))).alias("_best"),
        F.max("_latest").alias("_latest"), F.max("_price").alias("_price"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    newest_first = F.struct(-F.col("_latest._at"), -F.col("_latest.order_id"), F.col("_name"))
    return names.groupBy("item_id").agg(
        F.min_by("_best.text", newest_first).alias("item_name"), F.max("_price")["unit_price"].alias("unit_price"),
        F.min("_first").alias("first_ordered"), F.max("_last").alias("last_ordered"))


def normalize_restaurant(col: Column) -> Column:
    return F.lower(F.trim(col))


def clean_orders(orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per order (copies are identical), restaurant trimmed and
    lower-cased, orders without a restaurant dropped, with the UTC date; in
    ``partitions`` partitions by ``order_id`` (default: by the number of orders)."""
    # Copies are identical rows: a hash distinct after one shuffle on order_id,
    # which the join with the lines then reuses.
    once = (orders.select("order_id", "restaurant_id", "order_date", "total_amount")
            .repartition(partitions or row_partitions(orders), "order_id").distinct())
    return (once.select("order_id", normalize_restaurant(F.col("restaurant_id")).alias("restaurant_id"),
                        date_of(orders, "order_date").alias("date"), "total_amount")
            .where(F.col("restaurant_id").isNotNull()))


def clean_order_lines(orders: DataFrame, items: DataFrame, partitions: int | None = None) -> DataFrame:
    """Lines of known orders, each order once; repeated line rows all count."""
    partitions = partitions or row_partitions(orders, items)
    lines = items.select("order_id", "item_id", "quantity").repartition(partitions, "order_id")
    return clean_orders(orders, partitions).join(lines, "order_id", "inner")


def daily_item_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units, lines and distinct orders per restaurant, item and UTC day with lines.

    Units are the sum of non-null quantities (returns subtract), null when all
    are null.  Days without lines are absent."""
    partitions = row_partitions(orders, items)
    # An order's lines of one item become one row where they are, so orders are counted without a distinct.
    per_order = (clean_order_lines(orders, items, partitions).groupBy("order_id", *DAILY_KEYS)
                 .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")))
    return (per_order.repartition(partitions, *SERIES).groupBy(*DAILY_KEYS)
            .agg(F.sum("units").alias("units"), F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders")))


def zero_filled_daily_sales(orders: DataFrame, items: DataFrame, until: Column | None = None) -> DataFrame:
    """Daily units with every day between a series' first and last sale present;
    days without lines hold 0 units and ``filled`` true.  With ``until`` every
    series goes on to that date."""
    return densify(daily_item_sales(orders, items).select(*DAILY_KEYS, "units"), SERIES, "units", until)


def densify(daily: DataFrame, keys: list[str], value: str, until: Column | None = None) -> DataFrame:
    """One row per calendar day between each series' first and last date (or
    ``until``, if later); days without a row get 0 and ``filled`` true (a day
    present with a null value also reads 0, with ``filled`` false).

    Each row is repeated for the days up to the series' next row, so the work grows
    with the days made, and only the sparse daily rows are shuffled."""
    end = F.col("date") if until is None else F.greatest(F.col("date"), until)
    following = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    gaps = daily.select(*keys, F.col("date").alias("_from"), F.coalesce(value, F.lit(0)).cast("bigint").alias("_value"),
                        F.coalesce(F.date_sub(following, 1), end).alias("_to"))
    filled = F.col("date") != F.col("_from")
    return gaps.select("*", F.explode(F.sequence("_from", "_to")).alias("date")).select(
        *keys, "date", F.when(filled, F.lit(0).cast("bigint")).otherwise(F.col("_value")).alias(value), filled.alias("filled"))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per restaurant and trading day: sum of non-null order totals of its
    orders (0 when all are null); a day counts only if it has an order."""
    partitions = row_partitions(orders)
    return (clean_orders(orders, partitions).repartition(partitions, "restaurant_id").groupBy("restaurant_id", "date")
            .agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue")))


# ---------------------------------------------------------------------------
# Shared order tables (orders, lineitem, customer, part) as a sales panel.

COARSE = "coarse"
FINE = "fine"


def shared_order_lines(orders: DataFrame, lineitem: DataFrame, customer: DataFrame, part: DataFrame,
                       mapping: str = COARSE) -> DataFrame:
    """Lines of the shared tables as (date, store, item, quantity).

    ``coarse``: store = nation % 5 + 1, item = part size % 5 + 1.  ``fine``:
    store = nation, item = the brand number.  Inner joins, every line counts.
    Only the needed columns reach the joins; join strategies are left to the
    adaptive planner, which broadcasts a side only when its measured size is
    under the broadcast threshold."""
    li = lineitem.select("l_orderkey", "l_partkey", "l_quantity")
    od = orders.select("o_orderkey", "o_custkey", date_of(orders, "o_orderdate").alias("date"))
    cu = customer.select("c_custkey", "c_nationkey")
    if mapping == COARSE:
        pa = part.select("p_partkey", (F.col("p_size") % 5 + 1).cast("int").alias("item"))
        store = (F.col("c_nationkey") % 5 + 1).cast("int")
    elif mapping == FINE:
        pa = part.select("p_partkey", F.regexp_extract("p_brand", r"#(\d+)", 1).try_cast("int").alias("item"))
        store = F.col("c_nationkey").cast("int")
    else:
        raise ValueError(f"unknown mapping {mapping!r}")
    # Orders meet their customers first, so the lines are shuffled once less.
    placed = od.join(cu, F.col("o_custkey") == F.col("c_custkey"), "inner")
    joined = (li.join(placed, F.col("l_orderkey") == F.col("o_orderkey"), "inner")
              .join(pa, F.col("l_partkey") == F.col("p_partkey"), "inner"))
    return (joined.select("date", store.alias("store"), "item", F.col("l_quantity").alias("quantity"))
            .where(F.col("store").isNotNull() & F.col("item").isNotNull()))


def shared_orders_daily_sales(orders: DataFrame, lineitem: DataFrame, customer: DataFrame, part: DataFrame,
                              mapping: str = COARSE) -> DataFrame:
    """Daily units per store and item of the shared tables: sum of non-null
    quantities as bigint (0 when all are null), no zero-filling."""
    lines = shared_order_lines(orders, lineitem, customer, part, mapping)
    return (lines.groupBy("date", "store", "item")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).cast("bigint").alias("sales")))


def shared_series_coverage(orders: DataFrame, lineitem: DataFrame, customer: DataFrame, part: DataFrame,
                           mapping: str = FINE, min_rows: int = 90) -> DataFrame:
    """Readiness of each shared series: daily rows, span, and both gates."""
    daily = shared_orders_daily_sales(orders, lineitem, customer, part, mapping)
    return (daily.groupBy("store", "item")
            .agg(F.count(F.lit(1)).alias("daily_rows"), F.min("date").alias("start_date"), F.max("date").alias("end_date"))
            .withColumn("days_of_data", F.datediff("end_date", "start_date") + 1)
            .withColumn("sufficient", F.col("days_of_data") >= min_rows)
            .withColumn("eligible", F.col("daily_rows") >= min_rows))
