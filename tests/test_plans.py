"""Physical plans: pruning, pushdown and no Python in the hot path."""

from roadflow.plans import incidents


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lifecycle_plan_is_jvm_only_and_pruned(spark, sf_dir):
    plan = plan_of(incidents.incident_lifecycle(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "msg_key" not in scan and "topic" not in scan  # unused columns are not read


def test_change_set_filter_reaches_scan(spark, sf_dir):
    plan = plan_of(incidents.new_incidents(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "LessThan(kafka_ts" in scan


def test_no_report_plans_a_cross_product(spark, data_root):
    """Reports that only read: no Cartesian or nested-loop joins, no row-at-a-time Python."""
    from roadflow.__main__ import jobs

    writes = ("stream_", "load_", "export_", "archive_", "publish_", "decode_", "incident_hotspots",
              "predict_", "accident_severity_model", "forecast_")
    sf = f"{data_root}/sf0.001"
    checked = 0
    for name, fn in sorted(jobs().items()):
        if name.startswith(writes):
            continue
        plan = plan_of(fn(spark, sf))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan, name  # Python only through Arrow batches
        checked += 1
    assert checked > 40
