"""Raw vendor rows to the typed, fourteen-column sales book.

Two ingest paths feed the book and they never mix: the API path (pads codes,
maps Chinese statuses, drops untimed orders) and the legacy export path
(keeps the export text as is and keeps untimed rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendstream.functions import (
    api_order_time,
    as_quantity,
    export_order_time,
    first_present,
    machine_label,
    money,
    pad_code,
    price_text,
    product_and_lane,
    shipping_status,
    strip,
    weekday_name,
)
from vendstream.operators.lookups import with_location
from vendstream.schemas import BOOK_COLUMNS

API_SOURCE = "api"
# What the two books are made of: fields of a raw order, columns of an export line.
BOOK_FIELDS = ["ddbh", "zfsj", "cjsj", "jqbh", "extend2", "extend5", "spzj", "zfje", "ddzj", "spsl", "showchzt"]
BOOK_EXPORT_COLUMNS = ["order_number", "payment_time", "machine_code", "product_name", "product_number", "cargo_lane",
                       "commodity_price", "quantity", "shipping_status"]


def api_time_text(df: DataFrame) -> F.Column:
    """``zfsj`` unless null or empty, else ``cjsj``, else ``""``.

    A present but malformed ``zfsj`` is kept, so such an order stays untimed
    instead of falling back to its creation time."""
    return F.coalesce(first_present("zfsj", "cjsj"), F.lit(""))


def _calendar(df: DataFrame) -> DataFrame:
    return (df.withColumn("order_date", F.to_date("payment_time"))
              .withColumn("hour", F.hour("payment_time"))
              .withColumn("weekday", weekday_name("payment_time")))


def api_book_columns(raw: DataFrame) -> DataFrame:
    """Typed book columns of API rows, plus the intermediate texts
    (``_time_text``, ``_price_text``) that the audits need."""
    name, lane = product_and_lane("extend2")
    product_number = F.coalesce(strip("extend5"), F.lit(""))
    df = raw.select(
        "*",
        api_time_text(raw).alias("_time_text"),
        price_text("spzj", "zfje", "ddzj").alias("_price_text"),
    ).select(
        "*",
        F.coalesce(F.col("ddbh"), F.lit("")).alias("order_number"),
        api_order_time("_time_text").alias("payment_time"),
        F.coalesce(F.col("jqbh"), F.lit("")).alias("machine_code"),
        name.alias("product_name"),
        pad_code(product_number, 4).alias("product_number"),
        pad_code(lane, 3).alias("cargo_lane"),
        money("_price_text").alias("price_eur"),
        as_quantity("spsl").alias("quantity"),
        shipping_status("showchzt").alias("shipping_status"),
        F.lit(API_SOURCE).alias("source_file"),
    )
    return _calendar(df)


def normalize_api_orders(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """The last version of every API order as ``order_key`` plus the fourteen
    book columns; untimed orders are kept here with a null ``payment_time``."""
    df = api_book_columns(raw.select("order_key", *[c for c in raw.columns if c != "order_key"]))
    return with_location(df, sites).select("order_key", *BOOK_COLUMNS)


def drop_untimed(orders: DataFrame) -> DataFrame:
    """The API sales book: normalised orders with a readable payment time."""
    return orders.filter(F.col("payment_time").isNotNull()).select(*BOOK_COLUMNS)


def normalize_export_orders(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """De-duplicated export lines as the export book.

    Codes, names and statuses are the export text unchanged (null becomes
    ``""``); rows whose payment time cannot be read stay, with null calendar
    columns."""
    text = {c: F.coalesce(F.col(c), F.lit(""))
            for c in ("order_number", "machine_code", "product_name", "product_number",
                      "cargo_lane", "shipping_status")}
    df = rows.select(
        text["order_number"].alias("order_number"),
        export_order_time("payment_time").alias("payment_time"),
        text["machine_code"].alias("machine_code"),
        text["product_name"].alias("product_name"),
        text["product_number"].alias("product_number"),
        text["cargo_lane"].alias("cargo_lane"),
        money("commodity_price").alias("price_eur"),
        as_quantity("quantity", missing=None).alias("quantity"),
        text["shipping_status"].alias("shipping_status"),
        F.col("source_file"),
    )
    return with_location(_calendar(df), sites).select(*BOOK_COLUMNS)


def normalize_inventory(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Raw stock rows as machine, label, product code and name, remaining and
    capacity. Missing amounts become 0; negative amounts are kept; duplicate
    rows are kept with their arrival order for later de-duplication."""
    df = raw.select(
        "snapshot_id", "page", "position", "page_id",
        F.coalesce(F.col("jqbh"), F.lit("")).alias("machine_code"),
        F.col("spbh").alias("product_code"),
        F.col("spmc").alias("product_name"),
        F.coalesce(F.col("kcsl"), F.lit(0)).alias("remaining"),
        F.coalesce(F.col("kcrl"), F.lit(0)).alias("capacity"),
    )
    return (with_location(df, sites)
            .withColumn("label", machine_label("location", "machine_code"))
            .select("snapshot_id", "page", "position", "page_id", "machine_code", "label",
                    "product_code", "product_name", "remaining", "capacity"))
