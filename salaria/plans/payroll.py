"""Half-month payroll: earnings, deductions, net with relief, and settlement.

Every amount is computed once, set-based, for a table of (employee, period)
targets:

* the time-clock rows are filtered to the target periods (pushed into the
  Parquet scan) and aggregated per (employee, period) with conditional sums,
  so the hot pool account collapses map-side before the shuffle;
* sanctions, garnishments and loans are aggregated per employee before they
  are joined, so no child table multiplies employee rows;
* the twelve parameters are validated once per run and folded into the plan
  as decimal literals.

Money is exact: amounts are computed in wide decimals, rounded half-up to
cents once per component, and only then narrowed to ``decimal(12,2)``.  A
value that does not fit is reported, never wrapped or silently nulled in the
ledger.

Settlement appends to a ledger partitioned by period, skipping employees
already settled for that period, so a rerun or a restart after a stop adds
nothing twice.  The run log is a separate table written even when the ledger
write fails.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from salaria.functions import completed_years, dec, format_money, ntz_literal, shift_date
from salaria.operators.ordering import number_stored, positions_within, store_with_places
from salaria.sources.tables import read_table

AS_OF = dt.date(2026, 6, 30)
PERIOD = "2026-Q1-MAY"
RUN_USER = "PAYROLL_ADMIN"

MONEY = "decimal(12,2)"
WIDE = "decimal(30,2)"
TOTAL = "decimal(22,2)"
HOURS = "decimal(17,2)"
MONEY_LIMIT = Decimal("10000000000")  # first value that no longer fits decimal(12,2)
PERCENT = Decimal("0.01")  # a decimal division costs many times this exact product
PAIRS_PER_TASK = 1_000_000  # pairs of employee and period computed by one task

# The twelve parameter codes a run needs, each exactly once.
PARAMETER_CODES = [
    "SMLMV", "AUX_TRANSPORTE", "PCT_SALUD", "PCT_PENSION", "PCT_FONDO_SOLIDARIDAD",
    "UMBRAL_FONDO_SMLMV", "RECARGO_NOCTURNO", "RECARGO_DOMINICAL", "RECARGO_NOCT_DOM",
    "RET_SERVICIOS", "BONO_CLIMA_SMA", "APORTE_VOL_BOG",
]

# Contract, hour-type, state and site codes the rules test for, compared exactly as stored.
SALARIED, HOURLY, CONTRACTOR = "PLANTA", "TEMPORAL", "SERVICIOS"
STAFF = (SALARIED, HOURLY)
CONTRACTS = (SALARIED, HOURLY, CONTRACTOR)
NORMAL, NIGHT, SUNDAY, SUNDAY_NIGHT = "NORMAL", "NOCTURNA", "DOMINICAL", "NOCTURNA_DOM"
HOUR_TYPES = (NORMAL, NIGHT, SUNDAY, SUNDAY_NIGHT)
HOUR_TOTALS = {"normal_hours": NORMAL, "night_hours": NIGHT, "sunday_hours": SUNDAY,
               "sunday_night_hours": SUNDAY_NIGHT}
ACTIVE_EMPLOYEE, ACTIVE_GARNISHMENT, ACTIVE_LOAN = "ACTIVO", "ACTIVO", "ACTIVA"
CLIMATE_SITE, VOLUNTARY_SITE, VOLUNTARY_OPT_IN = "SMA", "BOG", "S"

# Spanish month abbreviations used in period labels, in calendar order.
MONTHS = ["ENE", "FEB", "MAR", "ABR", "MAY", "JUN", "JUL", "AGO", "SEP", "OCT", "NOV", "DIC"]

# Employee columns the computation reads.
EMPLOYEE_COLUMNS = ["id_empleado", "nombre", "tipo_contrato", "cod_sede", "fecha_ingreso",
                    "salario_base", "estado", "acepta_aporte_vol"]

# Validation error codes of settlement requests.
ERR_UNKNOWN, ERR_INACTIVE, ERR_SETTLED = -20001, -20002, -20003


class PayTables(NamedTuple):
    employees: DataFrame
    sites: DataFrame
    parameters: DataFrame
    hours: DataFrame
    sanctions: DataFrame
    garnishments: DataFrame
    loans: DataFrame


def read_pay(spark: SparkSession, data_dir: str) -> PayTables:
    return PayTables(*[read_table(spark, data_dir, t) for t in (
        "pay_employees", "sites", "pay_parameters", "work_hours", "sanctions",
        "garnishments", "loans")])


def period_sort_key(label: str) -> tuple[int, int, int]:
    """Calendar order of a ``YYYY-Qn-MMM`` label: year, month, half."""
    m = re.fullmatch(r"(\d{4})-Q([12])-([A-Z]{3})", label)
    if not m or m.group(3) not in MONTHS:
        raise ValueError(f"not a period label: {label!r}")
    return int(m.group(1)), MONTHS.index(m.group(3)), int(m.group(2))


# --------------------------------------------------------------------------- parameters

def pivot_parameters(parameters: DataFrame) -> DataFrame:
    """The key/value parameter rows as one row, one column per code, plus checks.

    For each code ``c`` the row carries ``c`` (its value), ``c__n`` (how many
    rows carry it) and ``c__nonnull`` (how many of those have a value).
    """
    code, value = F.col("cod_parametro"), F.col("valor_numerico")
    aggs = []
    for c in PARAMETER_CODES:
        aggs += [F.max(F.when(code == c, value)).cast(MONEY).alias(c),
                 F.count_if(code == c).alias(f"{c}__n"),
                 F.count(F.when(code == c, value)).alias(f"{c}__nonnull")]
    return parameters.filter(code.isin(PARAMETER_CODES)).agg(*aggs)


def load_parameters(parameters: DataFrame) -> dict[str, Decimal]:
    """Validate and fetch the twelve parameters; fails if any is missing, repeated or NULL."""
    row = pivot_parameters(parameters).first().asDict()
    bad = [c for c in PARAMETER_CODES if row[f"{c}__n"] != 1 or row[f"{c}__nonnull"] != 1]
    if bad:
        raise ValueError(f"payroll parameters missing, repeated or null: {', '.join(bad)}")
    return {c: row[c] for c in PARAMETER_CODES}


def parameters_row(parameters: DataFrame) -> DataFrame:
    """The validated one-row parameter table."""
    load_parameters(parameters)
    return pivot_parameters(parameters).select(*PARAMETER_CODES)


# --------------------------------------------------------------------------- computation

def _fits(col: Column) -> Column:
    return (col > -dec(MONEY_LIMIT)) & (col < dec(MONEY_LIMIT))


def _narrow(col: Column) -> Column:
    """A wide amount as ``decimal(12,2)``, NULL when it does not fit."""
    return col.try_cast(MONEY)


def hours_by_type(prefix: str = "", kept: Column | None = None) -> list[Column]:
    """Sums of the hours of each type, over the rows ``kept`` if given."""
    wanted = F.lit(True) if kept is None else kept
    return [F.sum(F.when((F.col("tipo_hora") == kind) & wanted, F.col("cantidad_horas")))
            .cast(HOURS).alias(prefix + name) for name, kind in HOUR_TOTALS.items()]


def _hours_by_period(hours: DataFrame, periods: list[str]) -> DataFrame:
    return (hours.filter(F.col("id_quincena").isin(periods))
            .groupBy("id_empleado", "id_quincena").agg(*hours_by_type()))


def _per_employee_children(pay: PayTables, as_of: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    cutoff = shift_date(as_of, -6)
    sanctions = (pay.sanctions.filter(F.col("fecha_sancion") >= F.lit(cutoff))
                 .groupBy("id_empleado").agg(F.count(F.lit(1)).alias("recent_sanctions")))
    garnish = (pay.garnishments.filter(F.col("estado") == ACTIVE_GARNISHMENT)
               .groupBy("id_empleado").agg(F.sum("porcentaje").alias("garnish_pct")))
    loans = (pay.loans.filter(F.col("estado") == ACTIVE_LOAN)
             .groupBy("id_empleado").agg(F.sum("cuota_mensual").alias("loan_monthly")))
    return sanctions, garnish, loans


def _site_bonus(params: dict[str, Decimal]) -> Column:
    at_site = F.col("tipo_contrato").isin(*STAFF) & (F.col("cod_sede") == CLIMATE_SITE)
    return F.when(at_site, dec(params["BONO_CLIMA_SMA"])).otherwise(dec(0)).cast(WIDE)


def compute_pay(pay: PayTables, targets: DataFrame, periods: list[str], params: dict[str, Decimal],
                as_of: dt.date = AS_OF, hour_totals: DataFrame | None = None) -> DataFrame:
    """All earnings, deductions and net for each (id_empleado, id_quincena) target.

    ``targets`` holds the pairs to compute, either as bare pairs (joined to the
    employees table, unknown employees dropped) or as employee rows that
    already carry an ``id_quincena`` column, which saves a second scan of the
    employees table.  There ``id_quincena`` may also be a list of periods, which
    ``_each_period`` expands.  ``periods`` lists the periods used, so the time-clock scan
    reads only those; ``hour_totals`` holds the hours of each pair where they are totalled
    already.  Columns ending in ``_w`` are the wide, rounded values used for overflow checks.

    What depends on the employee alone is worked out before the hours are joined.  That
    also keeps the code generated for each pair short: the JVM never compiles a method of
    more than 8,000 bytes, and interpreted it takes ten times as long.
    """
    p = {k: dec(v) for k, v in params.items()}
    sanctions, garnish, loans = _per_employee_children(pay, as_of)
    if all(c in targets.columns for c in EMPLOYEE_COLUMNS):
        rows = targets.select("id_quincena", *EMPLOYEE_COLUMNS)
    else:
        emp = pay.employees.select(*EMPLOYEE_COLUMNS)
        rows = targets.select("id_empleado", "id_quincena").join(emp, "id_empleado", "inner")
    rows = (rows.join(sanctions, "id_empleado", "left").join(garnish, "id_empleado", "left")
            .join(loans, "id_empleado", "left"))
    rows = _employee_terms(rows, params, as_of)
    if hour_totals is None:
        hour_totals = _hours_by_period(pay.hours, periods)
    if isinstance(rows.schema["id_quincena"].dataType, T.ArrayType):
        rows = _each_period(rows, hour_totals, 1 + pay.employees.count() * len(periods) // PAIRS_PER_TASK)
    else:
        rows = rows.join(hour_totals, ["id_empleado", "id_quincena"], "left")

    s, kind = F.col("salario_base"), F.col("tipo_contrato")
    salaried, hourly, contractor = kind == SALARIED, kind == HOURLY, kind == CONTRACTOR
    rows = rows.withColumns({c: F.coalesce(F.col(c), dec(0)).cast(HOURS) for c in HOUR_TOTALS})
    n = F.col("normal_hours")

    # Base: hourly S*N, else what the contract fixes.
    base_raw = F.when(hourly, s * n).otherwise(F.col("_fixed_base"))

    # Premiums: sum of hours*rate*pct/100 over the three premium types.
    weighted = (F.col("night_hours") * p["RECARGO_NOCTURNO"] + F.col("sunday_hours") * p["RECARGO_DOMINICAL"]
                + F.col("sunday_night_hours") * p["RECARGO_NOCT_DOM"]).try_cast("decimal(24,4)")
    monthly = F.when(salaried, s).otherwise(s * n * dec(2))
    rows = rows.select("*", base_raw.alias("_base"), (weighted * s).try_cast("decimal(30,6)").alias("_product"),
                       monthly.alias("_monthly"))
    product = F.col("_product")
    prem_raw = (F.when(product == dec(0), dec(0)).when(salaried, product / dec(24000))
                .otherwise(product * dec(PERCENT)))
    prem_w = F.when(contractor, dec(0)).otherwise(F.round(prem_raw, 2)).cast(WIDE)
    prem_overflow = F.coalesce(~contractor & s.isNotNull() & product.isNull(), F.lit(False))

    # Seniority bonus on the unrounded base.
    bonus_w = F.when(s.isNull(), dec(0)).otherwise(
        F.round(F.col("_base") * F.col("_bonus_rate"), 2)).cast(WIDE)

    # Transport: half the allowance when monthly pay is at most two minimum wages.
    transport_w = (F.when(contractor | s.isNull(), dec(0))
                   .when(F.col("_monthly") <= dec(2) * p["SMLMV"], p["AUX_TRANSPORTE"] / dec(2))
                   .otherwise(dec(0))).cast(WIDE)

    rows = rows.select(
        "id_empleado", "id_quincena", "nombre", "tipo_contrato", "cod_sede", "salario_base",
        "estado", *HOUR_TOTALS, "years_service", "recent_sanctions",
        F.col("_monthly").try_cast(TOTAL).alias("monthly_pay"), "garnish_pct", "loan_monthly",
        F.round("_base", 2).cast(WIDE).alias("base_w"), prem_w.alias("prem_w"), bonus_w.alias("bonus_w"),
        transport_w.alias("transport_w"), "site_w", prem_overflow.alias("_prem_overflow"), "_loans", "_voluntary")
    rows = rows.withColumn(
        "gross_w", (F.col("base_w") + F.col("prem_w") + F.col("bonus_w")
                    + F.col("transport_w") + F.col("site_w")).cast(WIDE))
    return _deductions(rows, p)


def _employee_terms(rows: DataFrame, params: dict[str, Decimal], as_of: dt.date) -> DataFrame:
    """Everything in the pay of an employee that no hours change."""
    p = {k: dec(v) for k, v in params.items()}
    s, kind = F.col("salario_base"), F.col("tipo_contrato")
    # Salaried S/2, contractor S*(100-RET)/200, anything else 0.
    fixed_base = (F.when(kind == SALARIED, s / dec(2))
                  .when(kind == CONTRACTOR, s * (dec(100) - p["RET_SERVICIOS"]) / dec(200))
                  .otherwise(dec(0)))
    years = F.when(F.col("fecha_ingreso").isNull() | s.isNull(), F.lit(0)).otherwise(
        completed_years("fecha_ingreso", as_of))
    rows = rows.withColumns({"years_service": years,
                             "recent_sanctions": F.coalesce("recent_sanctions", F.lit(0)).cast("long")})
    # The seniority bonus is cancelled by more than two recent sanctions.
    served = F.col("years_service")
    bonus_rate = (F.when((kind == CONTRACTOR) | (F.col("recent_sanctions") > 2), dec(0))
                  .when(served.between(3, 5), dec("0.03")).when(served.between(6, 10), dec("0.06"))
                  .when(served > 10, dec("0.10")).otherwise(dec(0)))
    volunteers = (kind.isin(*STAFF) & (F.col("cod_sede") == VOLUNTARY_SITE)
                  & F.coalesce(F.col("acepta_aporte_vol") == VOLUNTARY_OPT_IN, F.lit(False)))
    loan_monthly = F.coalesce(F.col("loan_monthly"), dec(0))
    return rows.select(
        "id_empleado", "id_quincena", "nombre", "tipo_contrato", "cod_sede", "salario_base", "estado",
        "years_service", "recent_sanctions", F.coalesce(F.col("garnish_pct"), dec(0)).alias("garnish_pct"),
        loan_monthly.alias("loan_monthly"), fixed_base.alias("_fixed_base"), bonus_rate.alias("_bonus_rate"),
        _site_bonus(params).alias("site_w"), F.round(loan_monthly / dec(2), 2).cast(WIDE).alias("_loans"),
        F.when(volunteers, p["APORTE_VOL_BOG"]).otherwise(dec(0)).cast(WIDE).alias("_voluntary"))


def _each_period(rows: DataFrame, hour_totals: DataFrame, tasks: int) -> DataFrame:
    """One row for each employee and period listed in ``id_quincena``, with the hours of the pair.

    The hours of an employee travel as one map, so only employees are joined and sent
    around, never the many times longer table of pairs.  Employees are dealt by id over
    ``tasks`` partitions, in ascending order.
    """
    by_period = hour_totals.groupBy("id_empleado").agg(F.map_from_entries(F.collect_list(
        F.struct("id_quincena", F.struct(*HOUR_TOTALS)))).alias("_hours"))
    rows = rows.join(by_period, "id_empleado", "left").repartitionByRange(tasks, "id_empleado")
    rows = rows.withColumn("id_quincena", F.explode("id_quincena"))
    return rows.withColumn("_hours", F.try_element_at("_hours", F.col("id_quincena"))).select(
        "*", "_hours.*").drop("_hours")


def _deductions(rows: DataFrame, p: dict[str, Column]) -> DataFrame:
    g = F.col("gross_w")
    health = F.round(g * (p["PCT_SALUD"] * dec(PERCENT)), 2).cast(WIDE)
    pension = F.round(g * (p["PCT_PENSION"] * dec(PERCENT)), 2).cast(WIDE)
    solidarity = F.when(dec(2) * g > p["UMBRAL_FONDO_SMLMV"] * p["SMLMV"],
                        F.round(g * (p["PCT_FONDO_SOLIDARIDAD"] * dec(PERCENT)), 2)).otherwise(dec(0)).cast(WIDE)
    rows = rows.select("*", health.alias("health_w"), pension.alias("pension_w"),
                       solidarity.alias("solidarity_w"))
    garnish = F.round((g - F.col("health_w") - F.col("pension_w") - F.col("solidarity_w"))
                      * F.col("garnish_pct") * dec(PERCENT), 2).cast(WIDE)
    has_gross = g.isNotNull()
    rows = rows.select("*", F.when(has_gross, garnish).alias("garnish_w"),
                       F.when(has_gross, F.col("_loans")).alias("loans_w"),
                       F.when(has_gross, F.col("_voluntary")).alias("voluntary_w"))
    fixed = F.col("health_w") + F.col("pension_w") + F.col("solidarity_w") + F.col("voluntary_w")
    total = (fixed + F.col("garnish_w") + F.col("loans_w")).cast(WIDE)
    net = (g - total).cast(WIDE)
    # Relief: drop the garnishment when net is negative; then the loans too, with an alert.
    total_1 = (fixed + F.col("loans_w")).cast(WIDE)
    net_1 = (g - total_1).cast(WIDE)
    drop_garnish = net < dec(0)
    drop_loans = drop_garnish & (net_1 < dec(0))
    rows = rows.select(
        "*",
        total.alias("total_before_relief_w"),
        F.when(drop_garnish, dec(0)).otherwise(F.col("garnish_w")).cast(WIDE).alias("garnish_net_w"),
        F.when(drop_loans, dec(0)).otherwise(F.col("loans_w")).cast(WIDE).alias("loans_net_w"),
        F.coalesce(drop_loans, F.lit(False)).alias("alert"))
    total_net = (fixed + F.col("garnish_net_w") + F.col("loans_net_w")).cast(WIDE)
    rows = rows.withColumn("total_net_w", total_net).withColumn(
        "net_w", (g - F.col("total_net_w")).cast(WIDE))
    checked = ["base_w", "prem_w", "bonus_w", "transport_w", "site_w", "gross_w", "health_w",
               "pension_w", "solidarity_w", "garnish_w", "loans_w", "voluntary_w",
               "total_before_relief_w", "garnish_net_w", "loans_net_w", "total_net_w", "net_w"]
    overflow = (F.col("_prem_overflow") | (F.greatest(*checked) >= dec(MONEY_LIMIT))
                | (F.least(*checked) <= -dec(MONEY_LIMIT)))
    error = (F.when(F.col("salario_base").isNull(), "SALARIO_NULO")
             .when(overflow, "DESBORDE"))
    return rows.withColumn("error", error)


def _money(col: str) -> Column:
    return _narrow(F.col(col))


def _after_gross(col: str) -> Column:
    """A deduction as ``decimal(12,2)``; NULL when gross is NULL or does not fit."""
    gross_ok = F.col("gross_w").isNotNull() & _fits(F.col("gross_w"))
    return F.when(gross_ok, _money(col))


def _money_text(col: str, name: str) -> Column:
    return F.when(F.col(col).isNotNull() & _fits(F.col(col)), format_money(col, 12)).alias(name)


# --------------------------------------------------------------------------- per-stage views

def period_targets(pay: PayTables, period: str) -> DataFrame:
    """Every employees row, as a target for one period."""
    return pay.employees.withColumn("id_quincena", F.lit(period))


def pay_for_period(pay: PayTables, period: str = PERIOD, as_of: dt.date = AS_OF,
                   params: dict[str, Decimal] | None = None) -> DataFrame:
    params = params or load_parameters(pay.parameters)
    return compute_pay(pay, period_targets(pay, period), [period], params, as_of)


def base_pay(computed: DataFrame) -> DataFrame:
    return computed.select("id_empleado", "tipo_contrato", "normal_hours",
                           _money("base_w").alias("base_q"))


def premiums(computed: DataFrame) -> DataFrame:
    return computed.select("id_empleado", "night_hours", "sunday_hours", "sunday_night_hours",
                           _money("prem_w").alias("premiums"))


def seniority_bonus(computed: DataFrame) -> DataFrame:
    return computed.select("id_empleado", "years_service", "recent_sanctions",
                           _money("bonus_w").alias("bonus"))


def transport(computed: DataFrame) -> DataFrame:
    return computed.select("id_empleado", "monthly_pay", _money("transport_w").alias("transport"))


def site_bonus(employees: DataFrame, params: dict[str, Decimal]) -> DataFrame:
    """Climate bonus of staff at the site that has one; needs nothing but the employees."""
    return employees.select("id_empleado", "cod_sede", _narrow(_site_bonus(params)).alias("site_bonus"))


def gross(computed: DataFrame) -> DataFrame:
    return computed.select("id_empleado", _money("base_w").alias("base_q"),
                           _money("prem_w").alias("premiums"), _money("bonus_w").alias("bonus"),
                           _money("transport_w").alias("transport"),
                           _money("site_w").alias("site_bonus"), _money("gross_w").alias("gross"))


def deductions(computed: DataFrame) -> DataFrame:
    pick = _after_gross
    return computed.select(
        "id_empleado", _money("gross_w").alias("gross"), pick("health_w").alias("health"),
        pick("pension_w").alias("pension"), pick("solidarity_w").alias("solidarity"),
        pick("garnish_w").alias("garnishment"), pick("loans_w").alias("loans"),
        pick("voluntary_w").alias("voluntary"),
        pick("total_before_relief_w").alias("total_deductions"))


def social_security(computed: DataFrame) -> DataFrame:
    """Health and pension contributions on gross, owed under every contract type."""
    pick = _after_gross
    return computed.select("id_empleado", "tipo_contrato", _money("gross_w").alias("gross"),
                           pick("health_w").alias("health"), pick("pension_w").alias("pension"))


def net_pay(computed: DataFrame, *also: str) -> DataFrame:
    pick = _after_gross
    return computed.select(
        "id_empleado", _money("gross_w").alias("gross"), pick("garnish_net_w").alias("garnishment"),
        pick("loans_net_w").alias("loans"), pick("total_net_w").alias("total_deductions"),
        pick("net_w").alias("net"), "alert", *also)


LEDGER_COLUMNS = [
    "id_liquidacion", "id_empleado", "id_quincena", "salario_base_q", "recargos", "bonificacion",
    "auxilio_transp", "bono_sede", "bruto", "deduccion_salud", "deduccion_pension",
    "fondo_solidaridad", "embargo", "libranzas", "aporte_voluntario", "total_deducciones", "neto",
    "settled_at",
]

LEDGER_SCHEMA = (
    "id_liquidacion long, id_empleado long, id_quincena string, salario_base_q decimal(12,2), "
    "recargos decimal(12,2), bonificacion decimal(12,2), auxilio_transp decimal(12,2), "
    "bono_sede decimal(12,2), bruto decimal(12,2), deduccion_salud decimal(12,2), "
    "deduccion_pension decimal(12,2), fondo_solidaridad decimal(12,2), embargo decimal(12,2), "
    "libranzas decimal(12,2), aporte_voluntario decimal(12,2), total_deducciones decimal(12,2), "
    "neto decimal(12,2), settled_at timestamp_ntz")

LOG_SCHEMA = (
    "id_log long, fecha_hora timestamp, operacion string, usuario string, id_empleado long, "
    "detalle string, empleados_ok long, empleados_error long, monto_total decimal(22,2)")

JOURNAL_SCHEMA = "run_id string, event string, at timestamp, usuario string, note string"


def ledger_amounts(computed: DataFrame, *also: str) -> DataFrame:
    """Ledger amount columns of computed rows without errors (after relief)."""
    return _amounts(computed.filter(F.col("error").isNull()), *also)


def _amounts(computed: DataFrame, *also: str) -> DataFrame:
    return computed.select(
        "id_empleado", "id_quincena",
        _money("base_w").alias("salario_base_q"), _money("prem_w").alias("recargos"),
        _money("bonus_w").alias("bonificacion"), _money("transport_w").alias("auxilio_transp"),
        _money("site_w").alias("bono_sede"), _money("gross_w").alias("bruto"),
        _money("health_w").alias("deduccion_salud"), _money("pension_w").alias("deduccion_pension"),
        _money("solidarity_w").alias("fondo_solidaridad"), _money("garnish_net_w").alias("embargo"),
        _money("loans_net_w").alias("libranzas"), _money("voluntary_w").alias("aporte_voluntario"),
        _money("total_net_w").alias("total_deducciones"), _money("net_w").alias("neto"), "alert", *also)


def pay_slips(pay: PayTables, computed: DataFrame) -> DataFrame:
    """One slip row per employee at a known site, amounts as formatted text."""
    sites = pay.sites.select("cod_sede", "nombre_sede")
    text = _money_text
    return computed.join(sites, "cod_sede", "inner").select(
        "id_empleado", "nombre", "nombre_sede", "tipo_contrato", "years_service",
        text("base_w", "base_text"), text("prem_w", "premiums_text"),
        text("bonus_w", "bonus_text"), text("transport_w", "transport_text"),
        text("site_w", "site_bonus_text"), text("gross_w", "gross_text"))


# --------------------------------------------------------------------------- ledger

def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger, or an empty one when nothing was settled yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def pending(pay: PayTables, ledger: DataFrame, period: str) -> DataFrame:
    """Active employees (whole rows) with no ledger row for the period."""
    settled = ledger.filter(F.col("id_quincena") == period).select("id_empleado")
    return (pay.employees.filter(F.col("estado") == ACTIVE_EMPLOYEE)
            .join(settled, "id_empleado", "left_anti"))


def validate_requests(requests: DataFrame, pay: PayTables, ledger: DataFrame) -> DataFrame:
    """First failure per request: unknown, not active, or already settled.

    A request repeated in the batch fails as already settled after its first
    occurrence.  ``requests`` has ``seq``, ``id_empleado`` and ``id_quincena``.
    """
    emp = pay.employees.select("id_empleado", "estado").withColumn("_known", F.lit(True))
    settled = ledger.select("id_empleado", "id_quincena").distinct().withColumn("_settled", F.lit(True))
    firsts = requests.groupBy("id_empleado", "id_quincena").agg(F.min("seq").alias("_first_seq"))
    rows = (requests.join(emp, "id_empleado", "left")
            .join(settled, ["id_empleado", "id_quincena"], "left")
            .join(firsts, ["id_empleado", "id_quincena"], "inner"))
    code = (F.when(F.col("_known").isNull(), F.lit(ERR_UNKNOWN))
            .when(~F.coalesce(F.col("estado") == ACTIVE_EMPLOYEE, F.lit(False)), F.lit(ERR_INACTIVE))
            .when(F.col("_settled").isNotNull() | (F.col("seq") > F.col("_first_seq")),
                  F.lit(ERR_SETTLED)))
    return rows.select("seq", "id_empleado", "id_quincena", code.cast("int").alias("error_code"))


def _max_or_zero(df: DataFrame, col: str) -> int:
    return df.agg(F.max(col)).first()[0] or 0


class SettlementRun(NamedTuple):
    new_rows: DataFrame
    rejects: DataFrame
    log: DataFrame
    settled: int
    rejected: int
    total_net: Decimal


def _log_rows(batch: DataFrame, user: str, at: dt.datetime, first_id: int) -> DataFrame:
    """One log row per alert and per reject of a batch, ids dense from ``first_id``."""
    per_employee = batch.filter(
        (F.col("error").isNull() & F.col("alert")) | F.col("error").isNotNull()).select(
        F.when(F.col("error").isNull(), "ALERTA_NETO_NEGATIVO").otherwise("ERROR_BULK").alias("operacion"),
        "id_empleado",
        F.when(F.col("error").isNull(),
               F.concat(F.lit("Empleado "), F.col("id_empleado").cast("string"),
                        F.lit(" periodo "), F.col("id_quincena"),
                        F.lit(": prestamos omitidos por neto negativo")))
         .otherwise(F.concat(F.lit("Empleado "), F.col("id_empleado").cast("string"),
                             F.lit(" periodo "), F.col("id_quincena"), F.lit(": "), F.col("error")))
         .alias("detalle"))
    numbered = positions_within(per_employee, [], [F.col("id_empleado").asc(), F.col("operacion").asc()],
                                name="_pos")
    rows = numbered.select(
        (F.col("_pos") + F.lit(first_id - 1)).alias("id_log"),
        F.lit(at).cast("timestamp").alias("fecha_hora"), "operacion", F.lit(user).alias("usuario"),
        "id_empleado", "detalle", F.lit(None).cast("long").alias("empleados_ok"),
        F.lit(None).cast("long").alias("empleados_error"),
        F.lit(None).cast(TOTAL).alias("monto_total"))
    return rows


def _final_log_row(spark: SparkSession, log_id: int, user: str, at: dt.datetime, op: str,
                   detail: str, ok: int | None, errors: int | None,
                   total: Decimal | None) -> DataFrame:
    return spark.createDataFrame(
        [(log_id, at, op, user, None, detail, ok, errors, total)], LOG_SCHEMA)


def _request_log(checked: DataFrame, batch: DataFrame, user: str, at: dt.datetime,
                 first_id: int) -> DataFrame:
    """One outcome row per request, repeats included, plus one alert per dropped loan."""
    paid = ledger_amounts(batch).select("id_empleado", "id_quincena", "neto")
    computed = batch.select("id_empleado", "id_quincena", "alert", "error").join(
        paid, ["id_empleado", "id_quincena"], "left")
    rows = checked.join(computed, ["id_empleado", "id_quincena"], "left")
    failure = F.when(F.col("error_code").isNotNull(),
                     F.concat(F.lit("error "), F.col("error_code").cast("string"))).otherwise(
        F.col("error"))
    settled = failure.isNull()
    outcome = F.when(settled, "LIQUIDACION_OK").otherwise("ERROR_LIQUIDACION")
    events = F.when(settled & F.col("alert"), F.array(outcome, F.lit("ALERTA_NETO_NEGATIVO"))
                    ).otherwise(F.array(outcome))
    rows = rows.withColumn("_failure", failure).withColumn("operacion", F.explode(events))
    paid_out = F.col("operacion") == "LIQUIDACION_OK"
    subject = F.concat(F.lit("Empleado "), F.coalesce(F.col("id_empleado").cast("string"), F.lit("?")),
                       F.lit(" periodo "), F.coalesce("id_quincena", F.lit("?")))
    numbered = positions_within(rows, [], [F.col("seq").asc(), F.col("operacion").asc()],
                                name="_pos")
    return numbered.select(
        (F.col("_pos") + F.lit(first_id - 1)).alias("id_log"),
        F.lit(at).cast("timestamp").alias("fecha_hora"), "operacion", F.lit(user).alias("usuario"),
        "id_empleado", F.concat_ws(": ", subject, "_failure").alias("detalle"),
        F.when(paid_out, 1).otherwise(0).cast("long").alias("empleados_ok"),
        F.when(paid_out, 0).otherwise(1).cast("long").alias("empleados_error"),
        F.when(paid_out, F.col("neto")).otherwise(0).cast(TOTAL).alias("monto_total"))


@contextmanager
def _recorded(spark: SparkSession, log_path: str, user: str, detail: str) -> Iterator[None]:
    """Enter a run in the journal and close it; a failing run also leaves an ``ERROR_MASIVO`` row.

    The journal lies beside the log.  A run that was killed stays open there.
    """
    run_id, journal = uuid.uuid4().hex, f"{log_path}-runs"

    def enter(event: str, note: str) -> None:
        now = dt.datetime.now().replace(microsecond=0)
        spark.createDataFrame([(run_id, event, now, user, note)], JOURNAL_SCHEMA).coalesce(1).write.mode(
            "append").parquet(journal)

    enter("OPENED", detail)
    try:
        yield
    except Exception as exc:
        now = dt.datetime.now().replace(microsecond=0)
        _final_log_row(spark, _max_or_zero(read_log(spark, log_path), "id_log") + 1, user, now,
                       "ERROR_MASIVO", f"{detail}: {exc}", None, None, None).write.mode("append").parquet(log_path)
        enter("FAILED", str(exc))
        raise
    enter("FINISHED", detail)


def run_states(spark: SparkSession, log_path: str) -> DataFrame:
    """Every payroll run with its last ``state``; ``OPENED`` means running or killed."""
    journal = spark.read.schema(JOURNAL_SCHEMA).parquet(f"{log_path}-runs")
    opened = F.col("event") == "OPENED"
    return journal.groupBy("run_id").agg(
        F.min("at").alias("opened_at"), F.max("usuario").alias("usuario"),
        F.max(F.when(opened, F.col("note"))).alias("detail"),
        F.coalesce(F.max(F.when(~opened, F.col("event"))), F.lit("OPENED")).alias("state"))


def settle(spark: SparkSession, pay: PayTables, targets: DataFrame, periods: list[str],
           ledger_path: str, log_path: str, work_path: str, params: dict[str, Decimal],
           as_of: dt.date = AS_OF, user: str = RUN_USER, run_at: dt.datetime | None = None,
           requests: DataFrame | None = None) -> SettlementRun:
    """Compute and append settlements for ``targets``, skipping pairs already in the ledger.

    The batch is written to a fresh folder under ``work_path`` first, so ids, ledger
    rows, rejects and log all derive from one materialized computation and a repeated
    call starts clean.  Ledger rows are appended partitioned by period.  The log is a
    table of its own: its rows on failures are written before the ledger.  With ``requests``
    (validated), the log holds the outcome of each request instead of the bulk run's events.
    """
    run_at = run_at or dt.datetime.now().replace(microsecond=0)
    log_first = _max_or_zero(read_log(spark, log_path), "id_log") + 1
    ledger = read_ledger(spark, ledger_path)
    # Only the periods being settled matter; the ledger is partitioned by
    # period, so this reads those partitions and not the whole history.
    done = ledger.filter(F.col("id_quincena").isin(periods)).select("id_empleado", "id_quincena")
    todo = targets.join(done, ["id_empleado", "id_quincena"], "left_anti")
    attempt = f"{work_path}/batch-{uuid.uuid4().hex}"
    batch = store_with_places(compute_pay(pay, todo, periods, params, as_of), attempt, F.col("error").isNull())

    first_ledger_id = _max_or_zero(ledger, "id_liquidacion") + 1
    summary = batch.agg(
        F.count_if(F.col("error").isNull()).alias("ok"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.sum(F.when(F.col("error").isNull(), _money("net_w"))).cast(TOTAL).alias("net")).first()
    ok, errors = summary["ok"], summary["errors"]
    total = summary["net"] if summary["net"] is not None else Decimal("0.00")
    events = (_log_rows(batch, user, run_at, log_first) if requests is None
              else _request_log(requests, batch, user, run_at, log_first))
    settled = F.col("operacion") == "LIQUIDACION_OK"
    events.filter(~settled).write.mode("append").parquet(log_path)
    numbered = number_stored(ledger_amounts(batch, "place"), first_ledger_id, "id_liquidacion")
    new_rows = numbered.select(
        "id_liquidacion", *[c for c in LEDGER_COLUMNS if c not in ("id_liquidacion", "settled_at")],
        ntz_literal(run_at).alias("settled_at"))
    new_rows.write.mode("append").partitionBy("id_quincena").parquet(ledger_path)
    if requests is None:
        final_id = max(log_first - 1, _max_or_zero(events, "id_log")) + 1
        detail = f"Periodos {', '.join(periods)}: {ok} liquidados, {errors} con error"
        _final_log_row(spark, final_id, user, run_at, "LIQUIDACION_MASIVA", detail, ok, errors,
                       total).write.mode("append").parquet(log_path)
    else:
        events.filter(settled).write.mode("append").parquet(log_path)
    written = read_ledger(spark, ledger_path).filter(
        F.col("id_quincena").isin(periods) & (F.col("id_liquidacion") >= first_ledger_id))
    rejects = batch.filter(F.col("error").isNotNull()).select("id_empleado", "id_quincena", "error")
    log = read_log(spark, log_path).filter(F.col("id_log") >= log_first)
    return SettlementRun(written.select(*LEDGER_COLUMNS), rejects, log, ok, errors, total)


def settle_period(spark: SparkSession, pay: PayTables, ledger_path: str, log_path: str,
                  work_path: str, period: str = PERIOD, as_of: dt.date = AS_OF,
                  user: str = RUN_USER, run_at: dt.datetime | None = None) -> SettlementRun:
    """Settle every pending active employee for one period (the bulk run)."""
    with _recorded(spark, log_path, user, f"Periodo {period}"):
        params = load_parameters(pay.parameters)
        # What is settled already is left out once, by ``settle``.
        todo = pay.employees.filter(F.col("estado") == ACTIVE_EMPLOYEE).withColumn("id_quincena", F.lit(period))
        return settle(spark, pay, todo, [period], ledger_path, log_path, work_path, params,
                      as_of, user, run_at)


def settle_requests(spark: SparkSession, pay: PayTables, requests: DataFrame, ledger_path: str,
                    log_path: str, work_path: str, as_of: dt.date = AS_OF,
                    user: str = RUN_USER) -> tuple[SettlementRun, DataFrame]:
    """Validate a table of requests, then settle the valid ones once each.

    Returns the settlement run and the failed requests with their error codes.
    """
    with _recorded(spark, log_path, user, "Solicitudes"):
        params = load_parameters(pay.parameters)
        ledger = read_ledger(spark, ledger_path)
        asked = requests.select("id_quincena").distinct()
        checked = validate_requests(requests, pay, ledger.join(asked, "id_quincena", "left_semi"))
        attempt = f"{work_path}/requests-{uuid.uuid4().hex}"
        checked.write.parquet(attempt)
        checked = spark.read.parquet(attempt)
        valid = checked.filter(F.col("error_code").isNull()).select("id_empleado", "id_quincena")
        periods = [r[0] for r in valid.select("id_quincena").distinct().collect()]
        run = settle(spark, pay, valid, periods or ["-"], ledger_path, log_path, work_path, params,
                     as_of, user, requests=checked)
        return run, checked.filter(F.col("error_code").isNotNull())


def data_periods(pay: PayTables) -> list[str]:
    """Distinct period labels of the time clock, in calendar order."""
    labels = [r[0] for r in pay.hours.select("id_quincena").distinct().collect()]
    return sorted(labels, key=period_sort_key)


def backfill(spark: SparkSession, pay: PayTables, ledger_path: str, log_path: str, work_path: str,
             as_of: dt.date = AS_OF, user: str = RUN_USER) -> DataFrame:
    """Settle every period of the time clock, oldest first, one ledger partition per period.

    Everyone not yet in the ledger for a period is computed in one pass and staged.  Each
    period is then committed in calendar order as one append, with ids after the ledger's
    largest one, employees by id.  What is left is
    decided per employee and period, so a restart completes half-settled periods and
    settles nobody twice.  Rejects and a closing summary go to the log.
    """
    with _recorded(spark, log_path, user, "Todos los periodos"):
        return _backfill(spark, pay, ledger_path, log_path, work_path, as_of, user)


def _backfill(spark: SparkSession, pay: PayTables, ledger_path: str, log_path: str, work_path: str,
              as_of: dt.date, user: str) -> DataFrame:
    params = load_parameters(pay.parameters)
    remaining = data_periods(pay)
    if not remaining:
        return read_ledger(spark, ledger_path)
    run_at = dt.datetime.now().replace(microsecond=0)
    ledger = read_ledger(spark, ledger_path)
    first_id = _max_or_zero(ledger, "id_liquidacion") + 1
    log_first = _max_or_zero(read_log(spark, log_path), "id_log") + 1
    active = pay.employees.filter(F.col("estado") == ACTIVE_EMPLOYEE)
    order = F.array(*[F.lit(p) for p in remaining])
    done = ledger.groupBy("id_empleado").agg(F.collect_set("id_quincena").alias("_done"))
    targets = active.join(done, "id_empleado", "left").withColumn(
        "id_quincena", F.when(F.col("_done").isNull(), order).otherwise(F.array_except(order, "_done")))
    # Only ledger columns are staged, once, with a folder for each period.  Ids follow from the
    # places of the rows, so a retried task sees the same rows and the same ids.
    computed = _amounts(compute_pay(pay, targets, remaining, params, as_of), "error")
    staged = store_with_places(computed, f"{work_path}/staged-{uuid.uuid4().hex}", F.col("error").isNull(),
                               ["id_quincena"], ["id_empleado"])
    events = _log_rows(staged, user, run_at, log_first)
    events.write.mode("append").parquet(log_path)
    ok = F.col("error").isNull()
    sums = {r["id_quincena"]: r for r in staged.groupBy("id_quincena").agg(
        F.count_if(ok).alias("ok"), F.count_if(~ok).alias("errors"),
        F.sum(F.when(ok, F.col("neto"))).cast(TOTAL).alias("net")).collect()}
    for period in [p for p in remaining if p in sums and sums[p]["ok"]]:
        commit_staged_period(staged, period, first_id, ledger_path)
        first_id += sums[period]["ok"]
    _final_log_row(spark, max(log_first - 1, _max_or_zero(events, "id_log")) + 1, user, run_at,
                   "LIQUIDACION_MASIVA", f"{len(remaining)} periodos", sum(r["ok"] for r in sums.values()),
                   sum(r["errors"] for r in sums.values()),
                   sum((r["net"] or Decimal(0) for r in sums.values()), Decimal("0.00"))
                   ).write.mode("append").parquet(log_path)
    return read_ledger(spark, ledger_path)


def commit_staged_period(staged: DataFrame, period: str, first_id: int, ledger_path: str) -> None:
    """Append one staged period to the ledger as its own partition, with ids from ``first_id`` on."""
    run_at = dt.datetime.now().replace(microsecond=0)
    rows = staged.filter((F.col("id_quincena") == period) & F.col("error").isNull())
    (number_stored(rows, first_id, "id_liquidacion")
     .withColumn("settled_at", ntz_literal(run_at))
     .select(*LEDGER_COLUMNS)
     .write.mode("append").partitionBy("id_quincena").parquet(ledger_path))


def run_summary(run: SettlementRun, period: str) -> DataFrame:
    spark = run.new_rows.sparkSession
    return spark.createDataFrame(
        [(period, run.settled, run.rejected, run.total_net)],
        "id_quincena string, empleados_ok long, empleados_error long, monto_total decimal(22,2)")


def site_totals(pay: PayTables, ledger: DataFrame, period: str) -> DataFrame:
    """Net paid per site for a period by each employee's current site; zero when none."""
    net = (ledger.filter(F.col("id_quincena") == period).select("id_empleado", "neto")
           .join(pay.employees.select("id_empleado", "cod_sede"), "id_empleado", "inner")
           .groupBy("cod_sede").agg(F.sum("neto").alias("total_neto")))
    return pay.sites.join(net, "cod_sede", "left").select(
        "cod_sede", "nombre_sede", F.coalesce(F.col("total_neto"), dec(0)).cast(TOTAL).alias("total_neto"))


def report(pay: PayTables, ledger: DataFrame, site: str | None = None,
           contract: str | None = None) -> DataFrame:
    """Ledger rows across periods with employee name and site; a None filter is off."""
    emp = pay.employees.select("id_empleado", "nombre", "cod_sede", "tipo_contrato")
    if site is not None:
        emp = emp.filter(F.col("cod_sede") == site)
    if contract is not None:
        emp = emp.filter(F.col("tipo_contrato") == contract)
    return ledger.join(emp, "id_empleado", "inner").select(
        "id_liquidacion", "id_empleado", "nombre", "cod_sede", "id_quincena", "bruto", "neto")


# --------------------------------------------------------------------------- period reports

def period_bounds(label: Column) -> tuple[Column, Column]:
    """First and last day of a ``YYYY-Qn-MMM`` period: days 1-15 or 16 to month end."""
    year = F.substring(label, 1, 4).try_cast("int")
    half = F.substring(label, 7, 1)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(label, 9, 3)).cast("int")
    month = F.when(month > 0, month)
    first_of_month = F.make_date(year, month, F.lit(1))
    start = F.when(half == "1", first_of_month).when(half == "2", F.make_date(year, month, F.lit(16)))
    end = F.when(half == "1", F.make_date(year, month, F.lit(15))).when(half == "2", F.last_day(first_of_month))
    return start, end


def late_entries(hours: DataFrame) -> DataFrame:
    """Per period: rows, rows recorded after the period closed, their hours and the longest delay.

    A late row changes pay that may already be settled, so this is the list of
    periods whose ledger needs a look.  Labels that are not periods give NULL bounds.
    """
    start, end = period_bounds(F.col("id_quincena"))
    rows = hours.select("id_quincena", "cantidad_horas", "registrado_en", end.alias("_end"))
    late = F.to_date("registrado_en") > F.col("_end")
    return rows.groupBy("id_quincena").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.sum(F.when(late, F.col("cantidad_horas"))), dec(0)).cast(HOURS).alias("late_hours"),
        F.max(F.when(late, F.datediff(F.to_date("registrado_en"), F.col("_end")))).alias("max_delay_days"),
    ).select("id_quincena", "n_rows", "n_late", "late_hours", F.col("max_delay_days").cast("int"))


def period_costs(pay: PayTables, as_of: dt.date = AS_OF,
                 params: dict[str, Decimal] | None = None) -> DataFrame:
    """Payroll cost of every time-clock period for all active employees, in one pass.

    Active employees are expanded over the period labels and computed together;
    rows that could not be settled are counted, not summed.
    """
    params = params or load_parameters(pay.parameters)
    periods = data_periods(pay)
    active = pay.employees.filter(F.col("estado") == ACTIVE_EMPLOYEE)
    targets = active.withColumn("id_quincena", F.array(*[F.lit(p) for p in periods]))
    ok = F.col("error").isNull()
    return compute_pay(pay, targets, periods, params, as_of).groupBy("id_quincena").agg(
        F.count_if(ok).alias("n_settled"),
        F.count_if(~ok).alias("n_rejected"),
        F.sum(F.when(ok, _money("gross_w"))).cast(TOTAL).alias("total_gross"),
        F.sum(F.when(ok, _money("total_net_w"))).cast(TOTAL).alias("total_deductions"),
        F.sum(F.when(ok, _money("net_w"))).cast(TOTAL).alias("total_net"))


# --------------------------------------------------------------------------- table jobs

def parameters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated one-row parameter table."""
    return parameters_row(read_table(spark, data_dir, "pay_parameters"))


def _period_job(spark: SparkSession, data_dir: str) -> tuple[PayTables, DataFrame]:
    pay = read_pay(spark, data_dir)
    return pay, pay_for_period(pay)


def base_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-month base pay per employee for the default period."""
    return base_pay(_period_job(spark, data_dir)[1])


def premiums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift premiums per employee for the default period."""
    return premiums(_period_job(spark, data_dir)[1])


def seniority_bonus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seniority bonus per employee for the default period."""
    return seniority_bonus(_period_job(spark, data_dir)[1])


def transport_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transport allowance per employee for the default period."""
    return transport(_period_job(spark, data_dir)[1])


def site_bonus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate bonus per employee."""
    return site_bonus(read_table(spark, data_dir, "pay_employees"),
                      load_parameters(read_table(spark, data_dir, "pay_parameters")))


def gross_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross pay and its five components per employee for the default period."""
    return gross(_period_job(spark, data_dir)[1])


def deductions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six deductions per employee for the default period."""
    return deductions(_period_job(spark, data_dir)[1])


def social_security_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health and pension contributions per employee for the default period."""
    return social_security(_period_job(spark, data_dir)[1])


def net_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net pay with negative-net relief per employee for the default period."""
    return net_pay(_period_job(spark, data_dir)[1])


def slips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay slips for the default period."""
    pay, computed = _period_job(spark, data_dir)
    return pay_slips(pay, computed)


def late_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late time-clock rows per period."""
    return late_entries(read_table(spark, data_dir, "work_hours"))


def period_costs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll cost of every period of the time clock."""
    return period_costs(read_pay(spark, data_dir))


def backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period of the time clock settled into a new, empty ledger."""
    from salaria.session import new_run_dir
    root = new_run_dir(spark, "pay-backfill")
    ledger = backfill(spark, read_pay(spark, data_dir), f"{root}/ledger", f"{root}/log",
                      f"{root}/work")
    return ledger.select("id_empleado", "id_quincena", "bruto", "total_deducciones", "neto")
