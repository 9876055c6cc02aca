"""Payroll rules on hand-worked employees, plus settlement invariants.

All people, amounts and codes below are made up for the tests.
"""

import datetime as dt
import glob
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salaria.plans import payroll as P
from salaria.sources import tables as T

PERIOD = "2026-Q1-MAY"
PARAMS = [("SMLMV", "1500000"), ("AUX_TRANSPORTE", "200000"), ("PCT_SALUD", "4"),
          ("PCT_PENSION", "4"), ("PCT_FONDO_SOLIDARIDAD", "1"), ("UMBRAL_FONDO_SMLMV", "4"),
          ("RECARGO_NOCTURNO", "35"), ("RECARGO_DOMINICAL", "75"), ("RECARGO_NOCT_DOM", "110"),
          ("RET_SERVICIOS", "11"), ("BONO_CLIMA_SMA", "80000"), ("APORTE_VOL_BOG", "20000")]

# id, contract, site, hired, monthly or hourly pay, state, opt-in
EMPLOYEES = [
    (1, "PLANTA", "BOG", dt.date(2022, 1, 15), "2400000", "ACTIVO", "S"),
    (2, "TEMPORAL", "SMA", dt.date(2019, 1, 15), "15000", "ACTIVO", "N"),
    (3, "SERVICIOS", "MED", dt.date(2025, 1, 15), "8000000", "ACTIVO", "N"),
    (4, "PLANTA", "MED", dt.date(2014, 1, 15), "4800000", "ACTIVO", "N"),
    (5, "PLANTA", "MED", dt.date(2025, 1, 15), "1500000", "ACTIVO", "N"),
    (6, "PLANTA", "MED", dt.date(2025, 1, 15), "1500000", "ACTIVO", "N"),
    (7, "PLANTA", "MED", dt.date(2025, 1, 15), "3000000", "ACTIVO", "N"),  # exactly 2 minimum wages
    (8, "APRENDIZ", "MED", dt.date(2025, 1, 15), "10000", "ACTIVO", "N"),  # unknown contract
    (9, "TEMPORAL", "MED", dt.date(2025, 1, 15), "12500", "INACTIVO", "N"),  # no hours
    (10, "PLANTA", "MED", dt.date(2025, 1, 15), None, "ACTIVO", "N"),  # no salary
    (11, "PLANTA", "MED", dt.date(2025, 1, 15), "6000000", None, "N"),  # solidarity threshold
]
HOURS = [(1, "NOCTURNA", "10"), (1, "DOMINICAL", "8"), (2, "NORMAL", "80"),
         (2, "NOCTURNA_DOM", "4"), (8, "NORMAL", "10"), (8, "NOCTURNA", "2"),
         (2, "nocturna", "99"), (1, "NOCTURNA", None)]
SANCTIONS = [(4, dt.date(2026, 1, 10)), (4, dt.date(2026, 2, 10)), (4, dt.date(2026, 3, 10)),
             (1, dt.date(2025, 12, 30)), (1, dt.date(2025, 12, 31)), (1, None)]
GARNISH = [(5, "50", "ACTIVO"), (6, "20", "ACTIVO"), (6, "30", "INACTIVO")]
LOANS = [(5, "1000000", "ACTIVA"), (6, "2000000", "ACTIVA"), (6, "500000", "ACTIVO")]

# id -> base, premiums, bonus, transport, site, gross, total deductions (after relief), net
EXPECTED = {
    1: ("1200000", "95000", "36000", "100000", "0", "1431000", "134480", "1296520"),
    2: ("1200000", "66000", "72000", "100000", "80000", "1518000", "121440", "1396560"),
    3: ("3560000", "0", "0", "0", "0", "3560000", "320400", "3239600"),
    4: ("2400000", "0", "0", "0", "0", "2400000", "192000", "2208000"),
    5: ("750000", "0", "0", "100000", "0", "850000", "568000", "282000"),
    6: ("750000", "0", "0", "100000", "0", "850000", "68000", "782000"),
    7: ("1500000", "0", "0", "100000", "0", "1600000", "128000", "1472000"),
    11: ("3000000", "0", "0", "0", "0", "3000000", "240000", "2760000"),
}


def _dec(v):
    return None if v is None else D(v)


@pytest.fixture(scope="module")
def pay(spark):
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)
    emp = frame([(i, f"Persona {i}", c, s, h, _dec(p), e, o) for i, c, s, h, p, e, o in EMPLOYEES],
                T.PAY_EMPLOYEES)
    sites = frame([("BOG", "Bogotá"), ("SMA", "Santa Marta"), ("MED", "Medellín"), ("CAL", "Cali")],
                  T.SITES)
    params = frame([(c, D(v)) for c, v in PARAMS], T.PAY_PARAMETERS)
    hours = frame([(i, PERIOD, k, _dec(q), dt.datetime(2026, 5, 10)) for i, k, q in HOURS]
                  + [(1, "2026-Q2-MAY", "NOCTURNA", D("5"), dt.datetime(2026, 5, 20))], T.WORK_HOURS)
    sanctions = frame([(i, d, "made up") for i, d in SANCTIONS], T.SANCTIONS)
    garnish = frame([(i, D(p), s) for i, p, s in GARNISH], T.GARNISHMENTS)
    loans = frame([(i, D(q), s) for i, q, s in LOANS], T.LOANS)
    return P.PayTables(emp, sites, params, hours, sanctions, garnish, loans)


@pytest.fixture(scope="module")
def computed(pay):
    return P.pay_for_period(pay, PERIOD).cache()


def test_worked_cases(computed):
    gross = {r.id_empleado: r for r in P.gross(computed).collect()}
    net = {r.id_empleado: r for r in P.net_pay(computed).collect()}
    for i, (base, prem, bonus, transport, site, g, total, n) in EXPECTED.items():
        row = gross[i]
        assert (row.base_q, row.premiums, row.bonus, row.transport, row.site_bonus, row.gross) == tuple(
            D(v) for v in (base, prem, bonus, transport, site, g)), i
        assert (net[i].total_deductions, net[i].net) == (D(total), D(n)), i
    assert net[6].alert and not net[5].alert and not net[1].alert
    assert (net[5].garnishment, net[5].loans) == (D("0"), D("500000"))
    assert (net[6].garnishment, net[6].loans) == (D("0"), D("0"))


def test_edge_rows(computed):
    gross = {r.id_empleado: r for r in P.gross(computed).collect()}
    # Unknown contract: no base, premiums at the hourly rate, transport like hourly staff.
    assert gross[8].base_q == D("0") and gross[8].premiums == D("7000.00")
    assert gross[8].transport == D("100000")
    # An hourly employee without hours still qualifies for transport.
    assert gross[9].base_q == D("0") and gross[9].transport == D("100000")
    # No salary: NULL base and gross.
    assert gross[10].base_q is None and gross[10].gross is None
    bonus = {r.id_empleado: r for r in P.seniority_bonus(computed).collect()}
    assert bonus[1].recent_sanctions == 1 and bonus[4].recent_sanctions == 3
    assert bonus[10].years_service == 0


def test_laws(computed):
    for r in P.gross(computed).filter("gross is not null").collect():
        assert r.gross == r.base_q + r.premiums + r.bonus + r.transport + r.site_bonus
    ded = P.deductions(computed).filter("gross is not null").collect()
    for r in ded:
        assert r.total_deductions == (r.health + r.pension + r.solidarity + r.garnishment
                                      + r.loans + r.voluntary)
    for r in P.net_pay(computed).filter("gross is not null").collect():
        assert r.gross - r.total_deductions == r.net


def test_parameters_must_be_complete(spark, pay):
    bad = pay.parameters.filter(F.col("cod_parametro") != "SMLMV")
    with pytest.raises(ValueError, match="SMLMV"):
        P.load_parameters(bad)
    with pytest.raises(ValueError, match="PCT_SALUD"):
        P.load_parameters(pay.parameters.unionByName(pay.parameters.filter("cod_parametro = 'PCT_SALUD'")))
    assert P.parameters_row(pay.parameters).first().SMLMV == D("1500000")


def test_settlement_is_idempotent(spark, pay, scratch):
    ledger, log, work = f"{scratch}/ledger", f"{scratch}/log", f"{scratch}/work"
    first = P.settle_period(spark, pay, ledger, log, f"{work}/1", PERIOD)
    pending = 9  # active employees: 1-8 and 10; 11 has no state
    assert first.settled + first.rejected == pending
    assert first.rejected == 1 and first.rejects.first().error == "SALARIO_NULO"
    assert first.new_rows.count() == first.settled
    ids = [r.id_liquidacion for r in first.new_rows.collect()]
    assert len(set(ids)) == len(ids) and min(ids) >= 1
    ops = [r.operacion for r in first.log.collect()]
    assert ops.count("ERROR_BULK") == 1 and ops.count("ALERTA_NETO_NEGATIVO") == 1
    assert ops.count("LIQUIDACION_MASIVA") == 1
    second = P.settle_period(spark, pay, ledger, log, f"{work}/2", PERIOD)
    assert second.settled == 0 and second.new_rows.count() == 0
    assert P.read_ledger(spark, ledger).count() == first.settled
    totals = {r.cod_sede: r.total_neto for r in P.site_totals(pay, P.read_ledger(spark, ledger),
                                                                PERIOD).collect()}
    assert totals["CAL"] == D("0") and totals["SMA"] == D("1396560")


def test_requests_validation_and_settlement(spark, pay, scratch):
    requests = spark.createDataFrame(
        [(1, 1, PERIOD), (2, 1, PERIOD), (3, 9, PERIOD), (4, 99, PERIOD), (5, 2, PERIOD)],
        "seq long, id_empleado long, id_quincena string")
    prior = spark.createDataFrame([(7, 2, PERIOD)], "id_liquidacion long, id_empleado long, id_quincena string")
    codes = {r.seq: r.error_code for r in P.validate_requests(requests, pay, prior).collect()}
    assert codes == {1: None, 2: -20003, 3: -20002, 4: -20001, 5: -20003}
    run, failed = P.settle_requests(spark, pay, requests, f"{scratch}/l", f"{scratch}/g", f"{scratch}/w")
    assert sorted(r.id_empleado for r in run.new_rows.collect()) == [1, 2]
    assert failed.count() == 3


def test_period_order():
    labels = ["2026-Q2-ENE", "2025-Q1-DIC", "2026-Q1-ENE", "2025-Q2-MAY"]
    assert sorted(labels, key=P.period_sort_key) == [
        "2025-Q2-MAY", "2025-Q1-DIC", "2026-Q1-ENE", "2026-Q2-ENE"]


def test_backfill_settles_each_period_once(spark, pay, scratch):
    ledger = P.backfill(spark, pay, f"{scratch}/ledger", f"{scratch}/log", f"{scratch}/work")
    keys = [(r.id_empleado, r.id_quincena) for r in ledger.collect()]
    assert len(keys) == len(set(keys))
    assert {p for _, p in keys} == {PERIOD, "2026-Q2-MAY"}
    again = P.backfill(spark, pay, f"{scratch}/ledger", f"{scratch}/log", f"{scratch}/work2")
    assert again.count() == len(keys)


def test_backfill_numbers_periods_in_calendar_order_and_employees_by_id(spark, pay, scratch):
    rows = P.backfill(spark, pay, f"{scratch}/ledger", f"{scratch}/log", f"{scratch}/work").collect()
    ordered = sorted(rows, key=lambda r: (P.period_sort_key(r.id_quincena), r.id_empleado))
    assert [r.id_liquidacion for r in ordered] == list(range(1, len(rows) + 1))
    computed = list(glob.glob(f"{scratch}/work/staged-*/id_quincena=*"))
    assert len(computed) == 2, "pay is staged once, with a folder for each period"


def test_period_costs_agree_with_single_period(spark, sf001):
    pay = P.read_pay(spark, sf001)
    costs = {r.id_quincena: r for r in P.period_costs(pay).collect()}
    assert set(costs) == set(P.data_periods(pay))
    computed = P.pay_for_period(pay, PERIOD)
    active = P.net_pay(computed).join(
        pay.employees.filter("estado = 'ACTIVO'").select("id_empleado"), "id_empleado")
    ok = computed.filter("error is null").select("id_empleado")
    settled = active.join(ok, "id_empleado").collect()
    row = costs[PERIOD]
    assert row.n_settled == len(settled)
    assert row.total_net == sum(r.net for r in settled)
    assert row.total_gross == sum(r.gross for r in settled)


def test_social_security_matches_deductions_for_every_contract(computed):
    social = {r.id_empleado: r for r in P.social_security(computed).collect()}
    deductions = {r.id_empleado: r for r in P.deductions(computed).collect()}
    assert social.keys() == deductions.keys()
    for k, r in social.items():
        assert (r.gross, r.health, r.pension) == (
            deductions[k].gross, deductions[k].health, deductions[k].pension)
    contractors = [r for r in social.values() if r.tipo_contrato == "SERVICIOS" and r.gross]
    assert contractors and all(r.health > 0 and r.pension > 0 for r in contractors)


def test_backfill_completes_a_part_settled_period(spark, pay, scratch):
    places = (f"{scratch}/ledger", f"{scratch}/log", f"{scratch}/work")
    one = pay.employees.filter("estado = 'ACTIVO' and salario_base is not null").select(
        "id_empleado").orderBy("id_empleado").limit(1)
    asked = one.select(F.lit(1).alias("seq"), "id_empleado", F.lit(P.PERIOD).alias("id_quincena"))
    P.settle_requests(spark, pay, asked, *places)
    got = P.backfill(spark, pay, *places)
    whole = P.backfill(spark, pay, *[f"{p}-whole" for p in places])
    keys = ["id_empleado", "id_quincena"]
    assert got.count() == got.select(*keys).distinct().count() == whole.count()
    assert got.select("id_liquidacion").distinct().count() == got.count()


def test_a_repeated_run_and_a_failed_one(spark, pay, scratch):
    places = (f"{scratch}/ledger", f"{scratch}/log", f"{scratch}/work")
    first = P.settle_period(spark, pay, *places)
    assert first.settled and P.settle_period(spark, pay, *places).settled == 0
    broken = pay._replace(loans=pay.loans.withColumn("cuota_mensual", F.raise_error(F.lit("no loans"))))
    with pytest.raises(Exception, match="no loans"):
        P.settle_period(spark, broken, *places, period="2026-Q2-MAY")
    assert P.read_log(spark, places[1]).filter("operacion = 'ERROR_MASIVO'").count() == 1


def test_every_request_has_one_outcome(spark, pay, scratch):
    known = pay.employees.filter("estado = 'ACTIVO' and salario_base is not null").first().id_empleado
    asked = spark.createDataFrame([(1, known, P.PERIOD), (2, -5, P.PERIOD), (3, known, P.PERIOD)],
                                  "seq int, id_empleado long, id_quincena string")
    run, _ = P.settle_requests(spark, pay, asked, f"{scratch}/l", f"{scratch}/g", f"{scratch}/w")
    rows = run.log.filter("operacion != 'ALERTA_NETO_NEGATIVO'").collect()
    assert sorted((r.operacion, r.id_empleado) for r in rows) == [
        ("ERROR_LIQUIDACION", -5), ("ERROR_LIQUIDACION", known), ("LIQUIDACION_OK", known)]


def test_every_failed_run_is_logged_and_a_killed_one_stays_open(spark, pay, scratch):
    places = (f"{scratch}/ledger", f"{scratch}/log", f"{scratch}/work")
    short = pay._replace(parameters=pay.parameters.filter("cod_parametro != 'SMLMV'"))
    asked = spark.createDataFrame([(1, 1, P.PERIOD)], "seq int, id_empleado long, id_quincena string")
    for run in (lambda: P.settle_period(spark, short, *places), lambda: P.backfill(spark, short, *places),
                lambda: P.settle_requests(spark, short, asked, *places)):
        with pytest.raises(ValueError, match="SMLMV"):
            run()
    broken = pay._replace(loans=pay.loans.withColumn("cuota_mensual", F.raise_error(F.lit("no loans"))))
    with pytest.raises(Exception, match="no loans"):
        P.backfill(spark, broken, *places)
    log = P.read_log(spark, places[1])
    assert [r.operacion for r in log.collect()] == ["ERROR_MASIVO"] * 4
    assert log.filter("detalle like '%SMLMV%'").count() == 3 and log.select("id_log").distinct().count() == 4
    assert P.read_ledger(spark, places[0]).count() == 0

    class Killed(BaseException):
        """Ends a run as a killed process does: nothing after it is executed."""

    with pytest.raises(Killed), P._recorded(spark, places[1], "tester", "Periodo X"):
        raise Killed
    states = {(r.detail, r.state) for r in P.run_states(spark, places[1]).collect()}
    assert ("Periodo X", "OPENED") in states and ("Todos los periodos", "FAILED") in states


def test_settlement_ids_need_no_range_exchange(spark, scratch):
    from salaria.operators.ordering import number_stored, store_with_places

    rows = store_with_places(spark.range(0, 1000, 1, 7), f"{scratch}/rows", F.col("id") % 3 == 0).filter("id % 3 = 0")
    numbered = number_stored(rows, 50, "n")
    assert sorted(r.n for r in numbered.collect()) == list(range(50, 384))
    plan = numbered._jdf.queryExecution().toString()
    assert "rangepartitioning" not in plan
