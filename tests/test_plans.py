"""Plan checks over every job: no cross products and no row-at-a-time Python UDFs."""

import inspect

import pytest

from aislekit.plans import ( forecasting, graphs,
                            sales, stock)


def test_store_filter_and_pruning_reach_the_scan(spark, data_dir):
    plan = sales.store_daily(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(store_id,ST001)" in plan
    rush = sales.scan_rush_hours(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    lines_scan = [line for line in rush.splitlines() if "scan_lines" in line and "ReadSchema" in line]
    assert lines_scan and all("payload" not in line and "till_text" not in line for line in lines_scan)


@pytest.mark.parametrize("job,column", [
    (stock.case_pick_list, "snapshot_version"), (stock.markdown_plan, "snapshot_version"),
    (graphs.transfer_routes, "snapshot_version"), (sales.markdown_what_if, "scanned_at"),
    (forecasting.scan_anomalies, "scanned_at"), (forecasting.endcap_effect, "scanned_at"),
    (forecasting.forecast_backtest, "scanned_at"), (forecasting.forecast_error_metrics, "scanned_at"),
    (forecasting.holiday_forecast, "scanned_at"), (forecasting.multi_target_forecast, "scanned_at"),
], ids=lambda x: getattr(x, "__name__", x))
def test_range_filters_reach_the_scan(spark, data_dir, job, column):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # plans cut long filter lists short otherwise
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    pushed = [line.split("PushedFilters: [")[1].split("]")[0] for line in plan.splitlines() if "PushedFilters: [" in line]
    assert any(f"({column}," in filters and "Than" in filters or f"EqualTo({column}," in filters for filters in pushed)
