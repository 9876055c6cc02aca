"""Load validation: first failing reason per row, all copies of a repeated key rejected."""

import datetime as dt
from decimal import Decimal as D

from salaria.sources import tables as T
from salaria.sources.validate import (BOOKSTORE_ORDER, BOOKSTORE_RULES, HR_ORDER, HR_RULES, PAY_ORDER,
                                      PAY_RULES, classify, read_quarantine, read_valid, validate_hr,
                                      validate_tables)


def test_hr_reasons(spark):
    emp = spark.createDataFrame([
        (1, "A", "B", "e", None, dt.date(2020, 1, 1), "IT", D("10.00"), None, None, 10),
        (2, "", "B", "e", None, dt.date(2020, 1, 1), "IT", D("10.00"), None, None, 10),
        (3, "A", "B", "e", None, dt.date(2020, 1, 1), "IT", D("10.00"), None, None, 10),
        (3, "A", "B", "e", None, dt.date(2020, 1, 1), "IT", D("10.00"), None, None, 10),
        (4, " ", "B", "e", None, dt.date(2020, 1, 1), "IT", None, None, None, 10),
    ], T.EMPLOYEES)
    got = sorted((r.employee_id, r.reason) for r in classify(emp, HR_RULES["employees"], order=HR_ORDER).collect())
    assert got == [(1, None), (2, "NULL_REQUIRED"), (3, "DUPLICATE_KEY"), (3, "DUPLICATE_KEY"),
                   (4, "NULL_REQUIRED")]
    jh = spark.createDataFrame([(1, dt.date(2020, 1, 2), dt.date(2020, 1, 1), "IT", 10),
                                (1, dt.date(2020, 1, 1), dt.date(2020, 1, 1), "IT", 10)], T.JOB_HISTORY)
    assert sorted(r.reason or "" for r in classify(jh, HR_RULES["job_history"], order=HR_ORDER).collect()) == [
        "", "BAD_DATES"]


def test_pay_reasons(spark):
    sites = spark.createDataFrame([("BOG", "Bogotá")], T.SITES)
    emp = spark.createDataFrame([
        (1, "A", "PLANTA", "BOG", dt.date(2020, 1, 1), D("1"), "ACTIVO", "S"),
        (2, "A", "planta", "BOG", dt.date(2020, 1, 1), D("1"), "ACTIVO", "S"),
        (3, "A", "PLANTA", "BAQ", dt.date(2020, 1, 1), D("1"), "ACTIVO", "S"),
        (4, "A", "PLANTA", "BOG", dt.date(2020, 1, 1), None, "ACTIVO", "S"),
    ], T.PAY_EMPLOYEES)
    got = {r.id_empleado: r.reason for r in classify(
        emp, PAY_RULES["pay_employees"], {"cod_sede": sites}, PAY_ORDER).collect()}
    assert got == {1: None, 2: "BAD_CODE", 3: "BAD_CODE", 4: "NULL_REQUIRED"}
    t = dt.datetime(2026, 1, 1)
    hours = spark.createDataFrame([(1, "P", "NORMAL", D("25"), t), (1, "P", "EXTRA", D("1"), t),
                                   (1, "P", "NORMAL", D("-1"), t), (1, "P", "NORMAL", D("8"), t),
                                   (1, "P", "NORMAL", D("8"), t)], T.WORK_HOURS)
    assert sorted(r.reason or "" for r in classify(hours, PAY_RULES["work_hours"], order=PAY_ORDER).collect()) == [
        "", "", "BAD_CODE", "BAD_RANGE", "BAD_RANGE"]


def test_files_with_wider_types_end_in_rejected_rows(spark, scratch):
    people = spark.createDataFrame(
        [(1, D("10.25")), (2, D("99999999999.99")), (3, D("10.123")), (4, None)],
        "employee_id long, salary decimal(18,3)").selectExpr(
        "employee_id", "'A' first_name", "'B' last_name", "'e' email", "date'2020-01-01' hire_date",
        "'IT' job_id", "salary", "'0.5' commission_pct", "'7' manager_id", "5000000000 * (employee_id - 1) department_id")
    people.write.parquet(f"{scratch}/in/employees.parquet")
    # Department ids as text, without the location; job history as declared.
    spark.createDataFrame([("10", "A"), ("x", "B"), (None, "C")], "department_id string, department_name string"
                          ).write.parquet(f"{scratch}/in/departments.parquet")
    spark.createDataFrame([], T.JOB_HISTORY).write.parquet(f"{scratch}/in/job_history.parquet")
    got = validate_hr(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert sorted((r.source_table, str(r.row_key), r.reason) for r in got) == [
        ("departments", "10", None), ("departments", "None", "NULL_REQUIRED"), ("departments", "x", "PRECISION"),
        ("employees", "1", None), ("employees", "2", "PRECISION"), ("employees", "3", "PRECISION"),
        ("employees", "4", "NULL_REQUIRED")]
    valid = read_valid(spark, f"{scratch}/out/employees")
    assert valid.schema == T.EMPLOYEES
    assert [(r.salary, r.commission_pct, r.manager_id) for r in valid.collect()] == [(D("10.25"), D("0.50"), 7)]
    kept = {r.row_key: r.source_row for r in read_quarantine(spark, f"{scratch}/out/employees").collect()}
    assert '"salary":99999999999.990' in kept["2"]


def test_bookstore_reasons(spark, scratch):
    inf, nan = float("inf"), float("nan")
    items = [(1, 1, 1, 2.0, 9.999), (2, 1, 1, 2.5, 1.0), (3, 1, 1, 1.0, 999.994), (4, 1, 1, 1.0, 999.996),
             (5, 1, 1, nan, 1.0), (6, 1, 1, inf, 1.0), (7, 1, 1, 1.0, nan), (8, 1, 1, 1.0, None),
             (9, 1, 2 ** 31, 1.0, 1.0), (10, 1, 1, 1.0, -inf), (11, 1, 1, -3e9, -999.99)]
    customers = [(1, "x" * 30, "y"), (2, "x" * 30 + " ", "y"), (3, "", "y"), (2 ** 40, "é" * 30, "y")]
    tables = {
        "OrderItem": spark.createDataFrame(items, "OrderID long, OrderItem int, TitleID long, Quantity double, ItemPrice double"),
        "Customer": spark.createDataFrame(customers, "CustomerID long, FirstName string, LastName string")}
    got = validate_tables(tables, BOOKSTORE_RULES, BOOKSTORE_ORDER, f"{scratch}/books").collect()
    bad = {(r.source_table, r.row_key): r.reason for r in got if not r.is_valid}
    assert bad == {("Customer", "2"): "TOO_LONG", ("Customer", "3"): "NULL_REQUIRED",
                   ("Customer", str(2 ** 40)): "PRECISION", ("OrderItem", "8"): "NULL_REQUIRED",
                   **{("OrderItem", str(k)): "PRECISION" for k in (2, 4, 5, 6, 7, 9, 10, 11)}}
    prices = {r.OrderID: r.ItemPrice for r in read_valid(spark, f"{scratch}/books/OrderItem").collect()}
    assert prices == {1: D("10.00"), 3: D("999.99")}
