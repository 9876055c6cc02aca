"""Each job with a stated result agrees with independent DuckDB SQL over the same tables."""

import glob
import os

import duckdb
import pytest

from salaria.plans import adjustment, documents, hr, payroll
from salaria.streaming import hours
from salaria.sources import validate
from salaria.plans.reference_sql import REFERENCE_SQL
from salaria.sources.tables import read_table
from tests.helpers import duck_rows, rows_of

JOBS = {
    "adjust_diagnose": adjustment.diagnose_job,
    "adjust_department_caps": adjustment.department_caps_job,
    "salary_rank_department": hr.salary_rank_job,
    "top_k_salaries": hr.top_k_job,
    "empty_departments": hr.empty_departments_job,
    "require_rows": hr.require_rows_job,
    "assign_ids": hr.assign_sanction_ids_job,
    "hire_date_calendar": hr.calendar_job,
    "doc_group_sum": documents.group_sum_job,
    "doc_elem_match": documents.elem_match_job,
    "doc_find_amenities": documents.find_amenities_job,
    "doc_find_market_year": documents.find_market_year_job,
    "adjust_decide": adjustment.decide_job,
    "adjust_exclusion_reason": adjustment.exclusion_reason_job,
    "adjust_apply": adjustment.apply_job,
    "adjust_validate": adjustment.validate_job,
    "adjust_gate": adjustment.gate_job,
    "adjust_gate_changed_scope": adjustment.gate_changed_scope_job,
    "listings_load": documents.listings_load_job,
    "player_docs_ingest": documents.player_ingest_job,
    "hours_late_entries": payroll.late_entries_job,
    "adjust_preview": adjustment.preview_job,
    "pay_slips": payroll.slips_job,
    "adjust_preview_totals": adjustment.preview_totals_job,
    "pay_parameters": payroll.parameters_job,
    "hr_load_validate": validate.hr_validate_job,
    "pay_load_validate": validate.pay_validate_job,
    "pay_base": payroll.base_job,
    "pay_premiums": payroll.premiums_job,
    "pay_seniority_bonus": payroll.seniority_bonus_job,
    "pay_transport": payroll.transport_job,
    "pay_site_bonus": payroll.site_bonus_job,
    "pay_gross": payroll.gross_job,
    "pay_deductions": payroll.deductions_job,
    "pay_net": payroll.net_job,
    "pay_social_security": payroll.social_security_job,
    "doc_match_path": documents.match_path_job,
    "hours_stream_totals": hours.hours_stream_job,
    "adjust_status": adjustment.status_job,
    "adjust_impacted": adjustment.impacted_job,
    "adjust_cost_summary": adjustment.cost_summary_job,
    "adjust_cap_report": adjustment.cap_report_job,
    "adjust_run": adjustment.run_job,
    "adjust_audit": adjustment.audit_job,
    "adjust_audit_report": adjustment.audit_report_job,
    "pay_settle_backfill": payroll.backfill_job,
    "pay_period_costs": payroll.period_costs_job,
    "doc_insert_many": documents.insert_many_job,
}


def _duck(folder):
    con = duckdb.connect()
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"create view {os.path.basename(f)[:-8]} as select * from '{f}'")
    return con


def test_every_reference_query_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, odd, name):
    for folder in (sf001, odd):
        got = JOBS[name](spark, folder)
        want = _duck(folder).sql(REFERENCE_SQL[name])
        assert [c.lower() for c in got.columns] == [c.lower() for c in want.columns]
        assert rows_of(got) == duck_rows(_duck(folder), REFERENCE_SQL[name]), folder


def test_top_k_reads_whole_table(spark, sf001):
    emp = read_table(spark, sf001, "employees")
    top = hr.top_k_salaries(emp, k=10**6)
    assert top.count() == emp.filter("salary is not null").count()
