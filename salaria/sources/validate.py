"""Validation of input tables against their declared contracts.

Each rule set says which columns must be filled, which types and text lengths are
declared, which codes are allowed, which ranges hold and which key must be unique.
Tables are read with the types of their own files, so a value too wide for its declared
type is a rejected row and never ends the job.  Every row gets ``is_valid`` and the first
failing ``reason``; valid rows and quarantined rows are written in one partitioned pass
(``quality=valid`` / ``quality=rejected``) with the declared types, rejected ones also as
they were (``source_row``), and a small report (``source_table``, ``row_key``,
``is_valid``, ``reason``) comes back.

Keys are counted with a partially aggregated group-by, and only repeated ones are joined
back: mostly few, so Spark can broadcast them and leave the rows where they are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salaria.session import new_run_dir
from salaria.sources.tables import BOOKSTORE, SCHEMAS, read_as_stored, read_table


@dataclass(frozen=True)
class TableRules:
    """Declared checks of one table, applied in the order that the caller lists reasons in.

    Numbers must equal their value in the declared type; those in ``rounded`` may lose
    decimals.  ``lengths`` counts characters, blanks included.
    """

    schema: T.StructType
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    rounded: tuple[str, ...] = ()
    codes: dict[str, tuple[str, ...]] = field(default_factory=dict)
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)
    ordered_dates: tuple[str, str] | None = None
    key: str | None = None
    empty_is_null: bool = False


def _missing(df: DataFrame, col: str, empty_is_null: bool) -> Column:
    c = F.col(col)
    if empty_is_null and isinstance(df.schema[col].dataType, T.StringType):
        return c.isNull() | (c == "")
    return c.isNull()


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _declared(df: DataFrame, f: T.StructField) -> Column:
    """A column in its declared type; null where it does not fit or the file lacks it."""
    if f.name not in df.columns:
        return F.lit(None).cast(f.dataType)
    return F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).try_cast(f.dataType)


def _does_not_fit(df: DataFrame, f: T.StructField, may_round: bool) -> Column:
    stored, value = df.schema[f.name].dataType, F.col(f.name)
    lost = _declared(df, f).isNull()
    if isinstance(stored, T.NumericType) and isinstance(f.dataType, T.NumericType) and not may_round:
        lost = lost | (_declared(df, f).cast(stored) != value)
    return value.isNotNull() & lost


def classify(df: DataFrame, rules: TableRules, allowed: dict[str, DataFrame] | None = None,
             order: tuple[str, ...] = ("NULL_REQUIRED", "TOO_LONG", "PRECISION", "BAD_CODE", "BAD_RANGE",
                                       "BAD_DATES", "DUPLICATE_KEY")) -> DataFrame:
    """Add ``reason`` (first failing check, NULL when valid) and ``is_valid``.

    ``allowed`` maps a column to a one-column table of allowed values, for codes
    that live in another table (a site code must exist in the sites table).
    """
    df = df.withColumns({f.name: _declared(df, f) for f in rules.schema if f.name not in df.columns})
    checks: dict[str, Column] = {}
    checks["NULL_REQUIRED"] = _any([_missing(df, c, rules.empty_is_null) for c in rules.required])
    checks["TOO_LONG"] = _any([F.char_length(c) > most for c, most in rules.lengths.items()])
    checks["PRECISION"] = _any([_does_not_fit(df, f, f.name in rules.rounded) for f in rules.schema
                                if df.schema[f.name].dataType != f.dataType])
    code_checks = [~F.col(c).isin(*values) for c, values in rules.codes.items()]
    rows = df
    for c, table in (allowed or {}).items():
        flag = f"_known_{c}"
        known = table.select(F.col(table.columns[0]).alias(c)).distinct().withColumn(flag, F.lit(True))
        rows = rows.join(known, c, "left")
        code_checks.append(F.col(c).isNotNull() & F.col(flag).isNull())
    checks["BAD_CODE"] = _any(code_checks)
    checks["BAD_RANGE"] = _any([(F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))
                                for c, (lo, hi) in rules.ranges.items()])
    if rules.ordered_dates:
        start, end = rules.ordered_dates
        checks["BAD_DATES"] = F.coalesce(F.col(end) < F.col(start), F.lit(False))
    if rules.key:
        copies = rows.groupBy(F.col(rules.key).alias("_copy_key")).agg(
            F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
        rows = rows.join(copies, F.col(rules.key).eqNullSafe(F.col("_copy_key")), "left")
        checks["DUPLICATE_KEY"] = F.col("_copies").isNotNull()
    reason = None
    for code in order:
        if code in checks:
            reason = (F.when(checks[code], F.lit(code)) if reason is None
                      else reason.when(checks[code], F.lit(code)))
    return rows.select(*df.columns, reason.alias("reason")).withColumn(
        "is_valid", F.col("reason").isNull())


def write_split(classified: DataFrame, rules: TableRules, out_dir: str) -> None:
    """Valid rows and quarantined rows (with reason) in one partitioned write."""
    source = F.to_json(F.struct(*[c for c in classified.columns if c not in ("reason", "is_valid")]))
    (classified.select(
        *[_declared(classified, f).alias(f.name) for f in rules.schema], "reason", "is_valid",
        F.col(classified.columns[0]).cast("string").alias("row_key"),
        F.when(~F.col("is_valid"), source).alias("source_row"),
        F.when(F.col("is_valid"), "valid").otherwise("rejected").alias("quality"))
     .write.mode("errorifexists").partitionBy("quality").parquet(out_dir))


def read_valid(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).filter(F.col("quality") == "valid").drop(
        "quality", "reason", "is_valid", "row_key", "source_row")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).filter(F.col("quality") == "rejected").drop("quality")


def report(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """``source_table``, ``row_key`` (first column of the source as text), ``is_valid``, ``reason``."""
    # The schema is stated because an empty table leaves no files to take it from.
    rows = spark.read.schema("row_key string, is_valid boolean, reason string")
    parts = [rows.parquet(path).select(F.lit(name).alias("source_table"), "row_key", "is_valid", "reason")
             for name, path in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The declared contracts of the HR tables.
HR_RULES = {
    "employees": TableRules(
        SCHEMAS["employees"],
        required=("employee_id", "first_name", "last_name", "email", "hire_date", "job_id", "salary"),
        key="employee_id", empty_is_null=True),
    "departments": TableRules(
        SCHEMAS["departments"], required=("department_id", "department_name"),
        key="department_id", empty_is_null=True),
    "job_history": TableRules(
        SCHEMAS["job_history"], required=("employee_id", "start_date", "end_date", "job_id"),
        ordered_dates=("start_date", "end_date"), empty_is_null=True),
}
HR_ORDER = ("NULL_REQUIRED", "PRECISION", "BAD_DATES", "DUPLICATE_KEY")

# The declared contracts of the payroll tables.
PAY_RULES = {
    "pay_employees": TableRules(
        SCHEMAS["pay_employees"],
        required=("id_empleado", "nombre", "tipo_contrato", "cod_sede", "fecha_ingreso",
                  "salario_base", "estado"),
        codes={"tipo_contrato": ("PLANTA", "TEMPORAL", "SERVICIOS")},
        key="id_empleado"),
    "sites": TableRules(SCHEMAS["sites"], key="cod_sede"),
    "pay_parameters": TableRules(SCHEMAS["pay_parameters"], key="cod_parametro"),
    "work_hours": TableRules(
        SCHEMAS["work_hours"],
        required=("id_empleado", "id_quincena", "tipo_hora", "cantidad_horas", "registrado_en"),
        codes={"tipo_hora": ("NORMAL", "NOCTURNA", "DOMINICAL", "NOCTURNA_DOM")},
        ranges={"cantidad_horas": (0, 24)}),
    "sanctions": TableRules(SCHEMAS["sanctions"], required=("fecha_sancion",)),
    "garnishments": TableRules(SCHEMAS["garnishments"], required=("porcentaje", "estado")),
    "loans": TableRules(SCHEMAS["loans"], required=("cuota_mensual", "estado")),
}
PAY_ORDER = ("NULL_REQUIRED", "PRECISION", "BAD_CODE", "BAD_RANGE", "DUPLICATE_KEY")


# The declared contracts of the bookstore tables: every column is filled.
BOOKSTORE_LENGTHS = {"Customer": {"FirstName": 30, "LastName": 30}, "Promotion": {"PromotionCode": 10}}
BOOKSTORE_RULES = {
    name: TableRules(schema, required=tuple(schema.names), lengths=BOOKSTORE_LENGTHS.get(name, {}),
                     rounded=("ItemPrice",), empty_is_null=True)
    for name, schema in BOOKSTORE.items()}
BOOKSTORE_ORDER = ("NULL_REQUIRED", "TOO_LONG", "PRECISION")


def validate_tables(tables: dict[str, DataFrame], rules: dict[str, TableRules], order: tuple[str, ...],
                    out_dir: str, allowed: dict[str, dict[str, DataFrame]] | None = None) -> DataFrame:
    """Write valid and quarantined rows of each table below ``out_dir``; report every row's verdict."""
    written = {}
    for name, table in tables.items():
        written[name] = f"{out_dir}/{name}"
        write_split(classify(table, rules[name], (allowed or {}).get(name), order), rules[name], written[name])
    return report(next(iter(tables.values())).sparkSession, written)


def validate_hr(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Validate employees, departments and job history; write valid and quarantined rows."""
    return validate_tables({name: read_as_stored(spark, data_dir, name) for name in HR_RULES},
                           HR_RULES, HR_ORDER, out_dir)


def validate_pay(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Validate the seven payroll tables; fails if a parameter code is missing, repeated or null."""
    from salaria.plans.payroll import load_parameters

    load_parameters(read_table(spark, data_dir, "pay_parameters"))
    tables = {name: read_as_stored(spark, data_dir, name) for name in PAY_RULES}
    return validate_tables(tables, PAY_RULES, PAY_ORDER, out_dir,
                           {"pay_employees": {"cod_sede": tables["sites"]}})


def hr_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation verdict of every HR row; valid and quarantined rows are written."""
    return validate_hr(spark, data_dir, new_run_dir(spark, "hr-validate"))


def pay_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation verdict of every payroll row; valid and quarantined rows are written."""
    return validate_pay(spark, data_dir, new_run_dir(spark, "pay-validate"))
