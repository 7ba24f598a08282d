"""Figures for planning refills and the range: period against period, stock
movements and sold-out lines between snapshots, products bought together,
expected demand, and the product table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendstream.functions import SHIPPED, business_today, money_total, pad_code, qty_sum, strip, zero_money
from vendstream.operators.lookups import attach_short_names
from vendstream.operators.sales import shipped_orders


def period_comparison(book: DataFrame, now: dt.datetime | None = None, days: int = 30) -> DataFrame:
    """Units and revenue per machine and product in the ``days`` calendar days
    through today, and in as many days before. Today is the business day of
    ``now`` (UTC if it names no zone), by default of the present moment."""
    today = business_today(now)
    start, before = F.date_sub(today, days - 1), F.date_sub(today, 2 * days - 1)
    current = F.col("order_date") >= start

    def revenue(when: F.Column) -> F.Column:
        return F.coalesce(money_total(F.when(when, F.col("price_eur"))), zero_money())

    return (shipped_orders(book).filter(F.col("order_date").between(before, today))
            .groupBy("machine_code", "product_name")
            .agg(qty_sum(F.when(current, F.col("quantity"))).alias("qty"), revenue(current).alias("rev"),
                 qty_sum(F.when(~current, F.col("quantity"))).alias("previous_qty"), revenue(~current).alias("previous_rev"))
            .withColumn("rev_change", (F.col("rev") - F.col("previous_rev")).cast("decimal(22,2)")))


def _line_stock(stock_rows: DataFrame) -> DataFrame:
    """Each snapshot's ``stock`` per machine and product name, over the last
    row of every product code."""
    return (stock_rows.groupBy("snapshot_id", "machine_code", "product_code")
            .agg(F.max_by(F.struct("product_name", "remaining"), F.struct("page", "position")).alias("kept"))
            .groupBy("machine_code", "kept.product_name", "snapshot_id").agg(F.sum("kept.remaining").cast("bigint").alias("stock")))


def stock_movements(stock_rows: DataFrame, pages: DataFrame, book: DataFrame) -> DataFrame:
    """Per machine and product name, each snapshot's stock against the one
    before: what was ``sold`` between them and what was ``added`` besides
    (negative: vanished without a sale). A null name has no sales.

    Sales and snapshots of a line are merged in order of time, and the units
    sold so far are read off at each snapshot. Sales of an hour in which no
    snapshot was taken are added up first, so that a busy line holds a row an
    hour at most, not one per sale."""
    line = ["machine_code", "product_name"]
    at = [F.to_date("at").alias("day"), F.hour("at").alias("hour")]
    taken = pages.groupBy("snapshot_id").agg(F.min("fetched_at").alias("at"))
    stock = _line_stock(stock_rows).join(taken, "snapshot_id").select(*line, "snapshot_id", "stock", *at, "at")
    # One row per hour with a snapshot of the fleet.
    split = taken.select(*at, F.lit(True).alias("split")).distinct()
    sales = (shipped_orders(book).filter("product_name is not null")
             .select(*line, F.col("order_date").alias("day"), "hour", "payment_time", "quantity")
             .join(split, ["day", "hour"], "left")
             .groupBy(*line, "day", "hour", F.when(F.col("split"), F.col("payment_time")).alias("at"))
             .agg(qty_sum().alias("units")))
    # What is sold at the moment of a snapshot counts after it.
    in_time = Window.partitionBy(*line).orderBy("day", "hour", "at", F.col("stock").isNull())
    by_id = Window.partitionBy(*line).orderBy("snapshot_id")
    held = (stock.unionByName(sales, allowMissingColumns=True)
            .withColumn("so_far", F.coalesce(F.sum("units").over(in_time), F.lit(0))).filter("stock is not null"))
    return (held.withColumn("previous_id", F.lag("snapshot_id").over(by_id))
            .withColumn("stock_before", F.lag("stock").over(by_id))
            # A snapshot dated before the previous one has nothing in between.
            .withColumn("sold", F.greatest(F.col("so_far") - F.lag("so_far").over(by_id), F.lit(0)))
            .filter("previous_id is not null")
            .select(*line, "snapshot_id", "previous_id", "stock_before", F.col("stock").alias("stock_after"), "sold",
                    (F.col("stock") - F.col("stock_before") + F.col("sold")).alias("added")))


def stockouts(stock_rows: DataFrame, pages: DataFrame, book: DataFrame) -> DataFrame:
    """Per machine, product name and snapshot, when the stock counted then had
    sold out, the next sale before the following snapshot (a refill), and the
    hours in between. Lines that lasted until the next count have no row.

    Sales find their snapshot through the hours that it stands for, so that
    each line is added up snapshot by snapshot, never over its whole history."""
    line = ["machine_code", "product_name", "snapshot_id"]
    taken = pages.groupBy("snapshot_id").agg(F.min("fetched_at").alias("at"))
    # One row per snapshot of the fleet.
    taken = taken.withColumn("until", F.lead("at").over(Window.orderBy("snapshot_id")))
    sold = shipped_orders(book).select("machine_code", "product_name", "order_date", "hour", "payment_time", "quantity")
    end = F.coalesce("until", "last_sale")
    hours = F.sequence(F.date_trunc("hour", "at").cast("timestamp_ntz"), end, F.expr("INTERVAL 1 HOUR"))
    periods = (taken.crossJoin(sold.agg(F.max("payment_time").alias("last_sale"))).filter(F.col("at") <= end)
               .select("snapshot_id", "at", "until", F.explode(hours).alias("bin"))
               .select("snapshot_id", "at", "until", F.to_date("bin").alias("order_date"), F.hour("bin").alias("hour")))
    within = (F.col("payment_time") >= F.col("at")) & (F.col("until").isNull() | (F.col("payment_time") < F.col("until")))
    sales = (sold.join(periods, ["order_date", "hour"]).filter(within)
             .groupBy(*line, "payment_time").agg(qty_sum().alias("units")))
    whole = Window.partitionBy(*line)
    so_far = F.sum("units").over(whole.orderBy("payment_time"))
    gone = F.min(F.when(F.col("so_far") >= F.col("stock"), F.col("payment_time"))).over(whole)
    return (_line_stock(stock_rows).join(taken, "snapshot_id").join(sales, line, "left").withColumn("so_far", so_far)
            .withColumn("emptied_at", F.when(F.col("stock") <= 0, F.col("at")).otherwise(gone)).filter("emptied_at is not null")
            .groupBy(*line, "stock", "emptied_at", "until")
            .agg(F.min(F.when(F.col("payment_time") > F.col("emptied_at"), F.col("payment_time"))).alias("next_sale_at"))
            .select(*line, "stock", "emptied_at", "next_sale_at",
                    (F.timestamp_diff("MICROSECOND", "emptied_at", F.coalesce("next_sale_at", "until")) / 3.6e9).alias("empty_hours")))


def visits(book: DataFrame, pause: int = 120) -> DataFrame:
    """Shipped rows of known machines with the start of their visit: a run of
    sales at one machine without a pause of more than ``pause`` seconds.

    Runs are found day by day, so that a busy machine is not one long sort;
    a run that goes on past midnight then takes its start from the day before."""
    pause_c = F.make_dt_interval(secs=F.lit(pause))
    in_day = Window.partitionBy("machine_code", "order_date").orderBy("payment_time")
    sold = shipped_orders(book).filter("machine_code != ''").select("machine_code", "order_date", "payment_time", "product_name")
    before = F.lag("payment_time").over(in_day)
    opens = F.when(before.isNull() | (F.col("payment_time") > before + pause_c), F.col("payment_time"))
    runs = sold.withColumn("opens", opens).withColumn("start", F.max("opens").over(in_day))
    # One row per machine and day.
    by_day = Window.partitionBy("machine_code").orderBy("order_date")
    days = runs.groupBy("machine_code", "order_date").agg(
        F.min("payment_time").alias("first"), F.max("payment_time").alias("last"), F.max("start").alias("last_start"))
    goes_on = F.col("first") <= F.lag("last").over(by_day) + pause_c
    days = days.withColumn("goes_on", goes_on).withColumn(
        "opened", F.when(~F.coalesce("goes_on", F.lit(False)) | (F.col("last_start") > F.col("first")), F.col("last_start")))
    carried = (days.withColumn("carried", F.max("opened").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
               .filter("goes_on").select("machine_code", "order_date", F.col("first").alias("start"), "carried"))
    return (runs.join(carried, ["machine_code", "order_date", "start"], "left")
            .select("machine_code", F.coalesce("carried", "start").alias("visit"), "payment_time", "product_name"))


def bought_together(book: DataFrame, pause: int = 120) -> DataFrame:
    """Pairs of products that share ``visits``, with the visits of each and the
    ``lift``: how many times more often they meet than by chance.

    Visits with the same products are counted first, and only different
    baskets are taken apart into pairs."""
    baskets = (visits(book, pause).groupBy("machine_code", "visit")
               .agg(F.array_sort(F.collect_set(F.when(F.col("product_name") != "", F.col("product_name")))).alias("products"))
               .groupBy("products").agg(F.count("*").alias("visits")))
    single = baskets.select(F.explode("products").alias("product"), "visits").groupBy("product").agg(F.sum("visits").alias("visits"))
    pairs = (baskets.select("visits", "products", F.posexplode("products").alias("n", "product_a"))
             .select("visits", "product_a", F.explode(F.slice("products", F.col("n") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("visits").alias("visits")))
    lift = F.col("visits").cast("double") * F.col("all_visits") / (F.col("a_visits").cast("double") * F.col("b_visits"))
    return (pairs.join(single.select(F.col("product").alias("product_a"), F.col("visits").alias("a_visits")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("visits").alias("b_visits")), "product_b")
            .crossJoin(baskets.agg(F.sum("visits").alias("all_visits")))
            .select("product_a", "product_b", "visits", "a_visits", "b_visits", lift.alias("lift")))


def demand_forecast(book: DataFrame, start: dt.date, days: int = 14) -> DataFrame:
    """Expected units per machine and day for ``days`` days from ``start``,
    beside the units then sold. A machine's mean daily units so far are scaled
    by the fleet's weekly shape; a single machine sells too little for a
    shape of its own. Only orders before ``start`` are learnt from."""
    past = book.filter(F.col("order_date") < F.lit(start))
    end = start + dt.timedelta(days - 1)
    calendar = past.agg(F.min("order_date").alias("first")).filter("first is not null").select(
        F.explode(F.sequence("first", F.lit(start - dt.timedelta(1)))).alias("order_date"))
    daily = shipped_orders(past).groupBy("order_date").agg(qty_sum().alias("units"))
    dense = calendar.join(daily, "order_date", "left").select(
        F.dayofweek("order_date").alias("weekday"), F.coalesce("units", F.lit(0)).alias("units"))
    shape = dense.groupBy("weekday").agg(F.avg("units").alias("mean"))
    fleet = dense.agg(F.avg("units").alias("fleet_mean"), F.count("*").alias("past_days"))
    machines = past.groupBy("machine_code").agg(
        qty_sum(F.when(F.col("shipping_status").eqNullSafe(SHIPPED), F.col("quantity"))).alias("units"))
    ahead = book.sparkSession.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("order_date"))
    factors = (ahead.withColumn("weekday", F.dayofweek("order_date")).join(shape, "weekday", "left").crossJoin(fleet)
               .select("order_date", "past_days",
                       F.coalesce(F.try_divide("mean", "fleet_mean"), F.lit(1.0)).alias("factor")))
    actual = (shipped_orders(book).filter(F.col("order_date").between(F.lit(start), F.lit(end)))
              .groupBy("machine_code", "order_date").agg(qty_sum().alias("actual")))
    return (machines.crossJoin(F.broadcast(factors)).join(actual, ["machine_code", "order_date"], "left")
            .select("machine_code", "order_date", (F.col("units") / F.col("past_days") * F.col("factor")).alias("forecast"),
                    F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual")))


def product_dimension(book: DataFrame, raw_stock: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per product code of the book or the stock feed: its latest
    stock name and barcode (else its most frequent book name), how many names
    it goes by, and how many other codes share its name."""
    arrival = F.struct("snapshot_id", "page", "position")
    sold = book.select("product_number", "product_name", F.lit(1).alias("lines"))
    stocked = raw_stock.select(
        pad_code(strip("spbh"), 4).alias("product_number"), F.col("spmc").alias("product_name"), F.lit(0).alias("lines"),
        arrival.alias("arrival"), F.when(F.col("sptxm") != "", F.struct(arrival.alias("arrival"), "sptxm")).alias("code"))
    named = F.col("product_name") != ""
    names = (sold.unionByName(stocked, allowMissingColumns=True).filter("product_number != ''")
             .groupBy("product_number", "product_name")
             .agg(F.sum("lines").alias("lines"), F.max("arrival").alias("arrival"), F.max("code").alias("code")))
    products = names.groupBy("product_number").agg(
        F.max_by("product_name", F.when(named, F.col("arrival"))).alias("stock_name"),
        F.min_by("product_name", F.when(named & (F.col("lines") > 0), F.struct(-F.col("lines"), "product_name"))).alias("book_name"),
        F.max("code").alias("code"), F.count_if(named).alias("names"), F.sum("lines").alias("order_lines"))
    products = products.withColumn("product_name", F.coalesce("stock_name", "book_name", F.lit("")))
    shared = products.filter(named).groupBy("product_name").agg((F.count("*") - 1).alias("same_name"))
    return (attach_short_names(products.join(shared, "product_name", "left"), aliases)
            .select("product_number", "product_name", "display_name", F.col("code.sptxm").alias("barcode"), "names",
                    F.coalesce("same_name", F.lit(0)).cast("bigint").alias("same_name"), "order_lines"))
