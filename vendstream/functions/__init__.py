"""Column expressions used by the operators; see :mod:`vendstream.functions.columns`."""

from vendstream.functions.columns import (
    BUSINESS_ZONE,
    MACHINE_PREFIX,
    SHIPPED,
    SHIPPING_STATUS_RULES,
    api_order_time,
    as_quantity,
    business_date,
    business_today,
    export_order_time,
    first_present,
    is_number,
    iso_date,
    machine_label,
    money,
    money_total,
    pad_code,
    present,
    price_text,
    product_and_lane,
    qty_sum,
    rev_sum,
    shipping_status,
    strip,
    week_start,
    weekday_name,
    zero_money,
)

__all__ = [
    "BUSINESS_ZONE", "MACHINE_PREFIX", "SHIPPED", "SHIPPING_STATUS_RULES",
    "api_order_time", "as_quantity", "business_date", "business_today", "export_order_time",
    "first_present", "is_number", "iso_date", "machine_label", "money", "money_total", "pad_code",
    "present", "price_text", "product_and_lane", "qty_sum", "rev_sum",
    "shipping_status", "strip", "week_start", "weekday_name", "zero_money",
]
