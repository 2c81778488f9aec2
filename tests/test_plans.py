"""Plan shape: the fact stays JVM-side, windows are partitioned, filters reach the scan."""

from __future__ import annotations

import json
import re

import duckdb

from weekpulse.operators import lookups as L
from weekpulse.plans import activity as A
from weekpulse.plans import drilldown as Dd
from weekpulse.sources.tables import Tables


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_fact_has_no_python_and_two_shuffles(spark, medium):
    plan = _plan(A.build_fact(Tables(spark, medium)))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    # The weekly aggregation and the forward fill; the dimension is broadcast or joined
    # on the fact's existing partitioning.
    shuffles = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    assert len(shuffles) <= 3, shuffles
    assert any(s.startswith("business_id") for s in shuffles)


def test_windows_are_partitioned(spark, medium):
    for df in (A.build_fact(Tables(spark, medium)), Dd.running_totals_all(spark, medium), Dd.business_series(spark, medium)):
        optimized = _optimized(df)
        for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", optimized):
            # Without a partition column, the first item is an ordering or the frame.
            first = spec.split(",")[0]
            assert not re.search(r"specifiedwindowframe| (ASC|DESC) ", first), spec


def test_name_filter_reaches_the_stored_fact_scan(spark, medium, tmp_path):
    path = A.run_weekly_activity(spark, Tables(spark, medium), str(tmp_path)).fact
    selected = L.select_name_category(spark.read.parquet(path), Dd.NAME, Dd.CATEGORY)
    plan = _plan(selected)
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    assert f"EqualTo(name,{Dd.NAME})" in pushed


def test_scans_read_only_needed_columns(spark, medium):
    plan = _plan(A.build_fact(Tables(spark, medium)))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<business_id:string,stars:double,date:string>" in schemas
    assert all("text" not in s for s in schemas)


def test_recommended_conf_scales_partitions():
    from weekpulse.session import recommended_conf

    small, large = recommended_conf(8), recommended_conf(8000, "hdfs:///shared/checkpoints")
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert large["spark.sql.shuffle.partitions"] == "24000"
    assert large["spark.checkpoint.dir"] == "hdfs:///shared/checkpoints"
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_category_bridge_needs_no_weekly_totals(spark, medium):
    plan = _optimized(A.build_bridge(Tables(spark, medium)))
    assert "week#" not in plan and "Window" not in plan and "avg(" not in plan
