"""Column expressions shared by the ingest and report operators.

Every function here returns a ``Column`` built from Spark's built-in
functions, so the logic runs inside whole-stage code generation on the
executors; nothing here is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vendstream.schemas import MONEY

# Shipping-status prefixes of the vendor feed and the book's English status.
SHIPPING_STATUS_RULES = [
    ("已出货", "Goods Shipped"),
    ("出货失败", "Shipment failed"),
    ("未出货", "Not shipped"),
]

# The status of a successful shipment; every sales measure starts from it.
SHIPPED = "Goods Shipped"

# Word put before the code of a machine that has no known location.
MACHINE_PREFIX = "Automāts"

# Business time zone of the fleet; "today" is a calendar date in this zone.
BUSINESS_ZONE = "Europe/Riga"

_API_TIME = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
_EXPORT_TIME = (
    r"^(\d{4})([-/])(\d{1,2})\2(\d{1,2}) (\d{1,2}):(\d{1,2})(?::(\d{1,2}))?$"
)
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """True when the text is neither null nor empty."""
    c = _c(c)
    return c.isNotNull() & (c != "")


def first_present(*cols: Column | str) -> Column:
    """First value that is neither null nor empty; null when there is none."""
    return F.coalesce(*[F.nullif(_c(c), F.lit("")) for c in cols])


def strip(c: Column | str) -> Column:
    """Remove white space (any Unicode space, not only blanks) at both ends."""
    return F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", "")


def _timestamp(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    """Timestamp from integer parts; out-of-range parts give null.

    Seconds are checked here because the maker turns second 60 into the next
    minute instead of rejecting it."""
    valid = mo.between(1, 12) & h.between(0, 23) & mi.between(0, 59) & s.between(0, 59)
    return F.when(valid, F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(8,6)")))


def _parts(s: Column, separators: str) -> list[Column]:
    fields = F.split(s, separators)
    return [F.get(fields, i).cast("int") for i in range(6)]


# Session time zones without daylight-saving gaps, where the datetime parser
# reads a wall-clock text exactly.
_UTC_ZONES = {"UTC", "Z", "GMT", "Etc/UTC", "Etc/GMT", "+00:00"}


def _session_in_utc() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in _UTC_ZONES


def _wall_clock(s: Column) -> Column:
    """A ``y-M-d H:m:s`` text (one- or two-digit fields) as a zone-less
    timestamp; impossible dates and times give null.

    In a UTC session Spark's datetime parser reads it, which is several times
    cheaper per row. In any other zone the parts are assembled directly, so no
    daylight-saving gap of the session zone can shift a time."""
    if _session_in_utc():
        return F.try_to_timestamp(s, F.lit("y-M-d H:m:s")).cast("timestamp_ntz")
    return _timestamp(*_parts(s, "[- :]"))


def api_order_time(text: Column | str) -> Column:
    """Payment time of an API row: the first 19 characters as
    ``YYYY-MM-DD HH:MM:SS`` (one-digit fields allowed), else null.

    Date-only, ``T``-separated and dotted forms are rejected on purpose; the
    plain cast to a timestamp would accept some of them."""
    s = F.substring(_c(text), 1, 19)
    return F.when(s.rlike(_API_TIME), _wall_clock(s))


def export_order_time(text: Column | str) -> Column:
    """Payment time of an export row: ``YYYY-MM-DD HH:MM[:SS]``, with ``-`` or
    ``/`` between the date parts; anything else is null."""
    s = _c(text)
    full = F.translate(s, "/", "-")
    full = F.when(s.rlike(r":\d{1,2}:\d{1,2}$"), full).otherwise(F.concat(full, F.lit(":0")))
    return F.when(s.rlike(_EXPORT_TIME), _wall_clock(full))


def iso_date(text: Column | str) -> Column:
    """A ``YYYY-MM-DD`` text as a date; other texts and impossible dates give null."""
    s = _c(text)
    return F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, e.g. ``Friday``."""
    return F.date_format(_c(ts), "EEEE")


def product_and_lane(text: Column | str) -> tuple[Column, Column]:
    """Split ``name:lane`` at the last colon and strip both parts.

    No colon gives an empty lane; null gives two empty strings."""
    t = _c(text)
    has_colon = F.instr(t, ":") > 0
    lane = F.substring_index(t, ":", -1)
    name = F.when(has_colon, F.substring(t, F.lit(1), F.length(t) - F.length(lane) - 1))
    name = F.coalesce(strip(F.when(has_colon, name).otherwise(t)), F.lit(""))
    lane = F.coalesce(strip(F.when(has_colon, lane).otherwise(F.lit(""))), F.lit(""))
    return name, lane


def pad_code(c: Column | str, width: int) -> Column:
    """Zero-pad a code to ``width`` characters; longer codes are never cut and
    an empty code stays empty."""
    c = _c(c)
    return (F.when(c == "", F.lit(""))
            .when(F.length(c) >= width, c)
            .otherwise(F.lpad(c, width, "0")))


def shipping_status(text: Column | str) -> Column:
    """Map the vendor status by prefix; null or empty gives ``""`` and any
    other status passes through unchanged."""
    t = _c(text)
    out = F.when(t.isNull() | (t == ""), F.lit(""))
    for prefix, status in SHIPPING_STATUS_RULES:
        out = out.when(t.startswith(prefix), F.lit(status))
    return out.otherwise(t)


def _nonzero_amount(c: Column) -> Column:
    value = c.try_cast("decimal(38,10)")
    return present(c) & F.coalesce(value != 0, F.lit(True))


def price_text(spzj: Column | str, zfje: Column | str, ddzj: Column | str) -> Column:
    """The price text an API row is read from: ``spzj`` unless null (an empty
    or zero ``spzj`` is kept), else the first of ``zfje`` and ``ddzj`` that is
    neither null, empty nor zero, else ``"0"``."""
    spzj, zfje, ddzj = _c(spzj), _c(zfje), _c(ddzj)
    return (F.when(spzj.isNotNull(), spzj)
            .when(_nonzero_amount(zfje), zfje)
            .when(_nonzero_amount(ddzj), ddzj)
            .otherwise(F.lit("0")))


def money(text: Column | str) -> Column:
    """A price text as euros and cents, rounded half-up; non-numbers give null."""
    return _c(text).try_cast(MONEY)


def as_quantity(text: Column | str, missing: int | None = 0) -> Column:
    """A quantity text as an integer, ``2.0`` included. Null or empty gives
    ``missing``; text that is not a whole number gives null."""
    t = _c(text)
    value = t.try_cast("decimal(38,10)")
    parsed = F.when(value.try_cast("int") == value, value.try_cast("int"))
    if missing is None:
        return parsed
    return F.when(t.isNull() | (t == ""), F.lit(missing)).otherwise(parsed)


def is_number(text: Column | str) -> Column:
    """True when the text is a decimal number; words such as ``nan`` are not."""
    return F.coalesce(_c(text).rlike(_NUMBER), F.lit(False))


def machine_label(location: Column | str, code: Column | str) -> Column:
    """Display label: the location when known, else the prefix word and the code."""
    loc = _c(location)
    return F.when(present(loc), loc).otherwise(
        F.concat(F.lit(MACHINE_PREFIX + " "), F.coalesce(_c(code), F.lit(""))))


def week_start(d: Column | str) -> Column:
    """Monday on or before the date."""
    return F.trunc(_c(d), "week")


def business_date(instant: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Calendar date of an instant in the business zone, whatever the
    session's own zone is."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit(zone), instant.cast("timestamp_ntz")))


def business_today(now: dt.datetime | None = None) -> Column:
    """The business day of ``now`` (UTC if it names no zone), by default of
    the present moment."""
    if now is None:
        return business_date(F.current_timestamp())
    return business_date(F.lit(now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)))


def qty_sum(c: Column | str = "quantity") -> Column:
    """Units: sum of quantities, nulls ignored, 0 when there are none."""
    return F.coalesce(F.sum(_c(c)), F.lit(0)).cast("bigint")


def rev_sum(c: Column | str = "price_eur") -> Column:
    """Revenue: exact decimal sum of line prices (never price times quantity)."""
    return F.sum(_c(c))


def money_total(c: Column | str = "rev") -> Column:
    """Sum of revenue figures kept at the book's revenue type, decimal(22,2)."""
    return F.sum(_c(c)).cast("decimal(22,2)")


def zero_money() -> Column:
    return F.lit(0).cast("decimal(22,2)")
