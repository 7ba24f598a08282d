"""Every report query with reference SQL returns exactly the SQL's rows."""

import pytest

from vendstream.plans import jobs, reference_sql, reports
from vendstream.streaming import jobs as streams
from vendstream.testing import diff, duckdb_rows, spark_rows

QUERIES = sorted(reference_sql.all_queries())


def _query(name):
    for module in (reports, jobs, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, sf001, name):
    cols, expected = duckdb_rows(sf001, reference_sql.all_queries()[name])
    df = _query(name)(spark, sf001)
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(expected, got)


@pytest.mark.parametrize("name", ["drop_untimed_orders", "dedup_api_orders", "normalize_export_orders",
                                  "dense_daily_series", "latest_inventory", "late_arrivals",
                                  "rejected_api_orders", "export_audit", "day_sales_rollup",
                                  "shipment_failure_rate", "days_of_cover", "lane_sales",
                                  "idle_machines", "product_mix_shift", "machine_uptime_gaps", "refunds_due",
                                  "backfill_plan", "stockouts", "revenue_revisions", "bought_together"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    cols, expected = duckdb_rows(odd, reference_sql.all_queries()[name])
    got = spark_rows(_query(name)(spark, odd))
    assert got == expected, diff(expected, got)
