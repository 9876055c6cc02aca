"""Plan shape: no Python evaluation, no cartesian product, filters reach the scan."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from salaria.plans import adjustment, documents, hr, payroll


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [adjustment.diagnose_job, adjustment.decide_job,
                                 adjustment.preview_job, adjustment.department_caps_job,
                                 payroll.net_job, payroll.social_security_job,
                                 payroll.period_costs_job, hr.salary_rank_job, hr.random_pick_job,
                                 documents.group_sum_job, documents.match_path_job,
                                 documents.find_amenities_job, documents.elem_match_job])
def test_no_python_or_cartesian(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_period_filter_pushed_to_scan(spark, sf0001):
    plan = _plan(payroll.base_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(id_quincena), In(id_quincena" in plan or \
           "PushedFilters: [In(id_quincena" in plan or "EqualTo(id_quincena" in plan


def test_market_filter_pushed_to_scan(spark, sf0001):
    plan = _plan(documents.find_market_year_job(spark, sf0001))
    assert "address.market" in plan and "PushedFilters" in plan


def test_path_match_pushed_to_scan(spark, sf0001):
    plan = _formatted(documents.match_path_job(spark, sf0001))
    assert "EqualTo(property_type,House)" in plan and "EqualTo(address.country,Colombia)" in plan


def test_decisions_do_not_rank_and_site_bonus_reads_no_hours(spark, sf0001):
    assert "rangepartitioning" not in _plan(adjustment.decide_job(spark, sf0001))
    assert "work_hours" not in _formatted(payroll.site_bonus_job(spark, sf0001))


def _largest_method(df) -> int:
    """Bytes of the largest method generated for a query."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("codegen")
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue()))


def test_pay_of_all_periods_is_short_enough_to_be_compiled(spark, sf0001):
    """The JVM interprets methods of more than 8,000 bytes, which takes ten times as long."""
    pay = payroll.read_pay(spark, sf0001)
    periods = payroll.data_periods(pay)
    targets = pay.employees.withColumn("id_quincena", F.array(*[F.lit(p) for p in periods]))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        computed = payroll.compute_pay(pay, targets, periods, payroll.load_parameters(pay.parameters))
        assert 0 < _largest_method(payroll.period_costs(pay)) <= 8000
        assert 0 < _largest_method(computed.select("id_quincena", "net_w", "total_net_w", "error")) <= 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
