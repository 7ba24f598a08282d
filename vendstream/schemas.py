"""Declared schemas for every input and for the sales book.

Inputs are always read with these schemas, never inferred, so a changed feed
fails loudly instead of silently re-typing a column.
"""

from pyspark.sql import types as T

# The sixteen text fields of one order row in the vendor's order listing.
ORDER_FIELDS = [
    "uuid", "ddbh", "zfsj", "cjsj", "jqbh", "jqmc", "shmc", "extend2",
    "extend5", "spzj", "zfje", "ddzj", "spsl", "showchzt", "zffs", "dsfjybh",
]

ORDER_ROW = T.StructType([T.StructField(f, T.StringType()) for f in ORDER_FIELDS])

ORDER_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("request", T.StructType([
        T.StructField("starttime", T.StringType()),
        T.StructField("endtime", T.StringType()),
        T.StructField("page_size", T.IntegerType()),
    ])),
    T.StructField("code", T.StringType()),
    T.StructField("msg", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("total", T.LongType()),
        T.StructField("data", T.ArrayType(ORDER_ROW)),
    ])),
])

# The ten fields of one stock row in the vendor's inventory listing.
STOCK_ROW = T.StructType([
    T.StructField("jqbh", T.StringType()),
    T.StructField("jqmc", T.StringType()),
    T.StructField("spbh", T.StringType()),
    T.StructField("spmc", T.StringType()),
    T.StructField("sptxm", T.StringType()),
    T.StructField("kcsl", T.IntegerType()),
    T.StructField("kcrl", T.IntegerType()),
    T.StructField("sjkysl", T.IntegerType()),
    T.StructField("dwmc", T.StringType()),
    T.StructField("dwid", T.StringType()),
])
STOCK_FIELDS = [f.name for f in STOCK_ROW.fields]

INVENTORY_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("code", T.StringType()),
    T.StructField("msg", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("total", T.LongType()),
        T.StructField("list", T.ArrayType(STOCK_ROW)),
        T.StructField("data", T.ArrayType(STOCK_ROW)),
    ])),
])

# The 22 positional columns of a spreadsheet export, in file order.
EXPORT_COLUMNS = [
    "merchant_id", "merchant_name", "machine_code", "machine_name",
    "order_number", "cargo_lane", "product_number", "product_name",
    "commodity_price", "original_price", "discounted_price", "delivery_time",
    "shipping_status", "purchaser", "refund_time", "remarks", "refund_status",
    "tpt_number", "tp_order_no", "payment_amount", "payment_time", "quantity",
]

EXPORT_ROW_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("row_index", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS]
)

MACHINE_SITES_SCHEMA = T.StructType([
    T.StructField("machine_code", T.StringType()),
    T.StructField("location", T.StringType()),
])

PRODUCT_ALIASES_SCHEMA = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("short_name", T.StringType()),
])

MONEY = T.DecimalType(12, 2)

BOOK_SCHEMA = T.StructType([
    T.StructField("order_number", T.StringType()),
    T.StructField("payment_time", T.TimestampNTZType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("machine_code", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_number", T.StringType()),
    T.StructField("cargo_lane", T.StringType()),
    T.StructField("price_eur", MONEY),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("shipping_status", T.StringType()),
    T.StructField("source_file", T.StringType()),
])
BOOK_COLUMNS = [f.name for f in BOOK_SCHEMA.fields]

# Raw-store columns: the order key, the sixteen raw fields and arrival order.
RAW_STORE_COLUMNS = ["order_key"] + ORDER_FIELDS + ["batch_id", "page", "position"]

MACHINES_SCHEMA = T.StructType([
    T.StructField("machine_code", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("order_lines", T.LongType()),
])
