"""Builders of small, made-up books and raw rows for the operator tests."""

import datetime as dt
from decimal import Decimal

from vendstream.schemas import BOOK_SCHEMA, ORDER_FIELDS

SHIPPED = "Goods Shipped"


def book_row(order, ts, machine, product="Tea", price="1.00", qty=1, status=SHIPPED,
             location="", number="0001", lane="001", source="api"):
    t = dt.datetime.fromisoformat(ts) if ts else None
    return (order, t, t.date() if t else None, t.hour if t else None,
            t.strftime("%A") if t else None, machine, location, product, number, lane,
            Decimal(price) if price is not None else None, qty, status, source)


def book(spark, rows):
    return spark.createDataFrame(rows, BOOK_SCHEMA)


def raw_order(batch, page, position, uuid="", ddbh="", zfsj="", status="已出货", price="1.00",
              machine="M1", extend2="Tea:1", spsl="1", **extra):
    fields = dict.fromkeys(ORDER_FIELDS)
    fields.update(uuid=uuid, ddbh=ddbh, zfsj=zfsj, cjsj=None, jqbh=machine, extend2=extend2,
                  extend5="1", spzj=price, spsl=spsl, showchzt=status)
    fields.update(extra)
    return (page * 1000 + position, batch, page, position, *[fields[f] for f in ORDER_FIELDS])


RAW_SCHEMA = ("page_id bigint, batch_id bigint, page int, position int, "
              + ", ".join(f"{f} string" for f in ORDER_FIELDS))


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
