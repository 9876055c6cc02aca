"""Bulk generation and seeded random picks, checked on small built rows and on sf0.001."""

from pyspark.sql import functions as F

from salaria.functions.numbers import seeded_unit
from salaria.plans.hr import SEED, generate_employees, generate_job, random_pick
from salaria.sources.tables import EMPLOYEES, read_table


def test_generate_employees_has_valid_references(spark, sf0001):
    emp = read_table(spark, sf0001, "employees")
    dept = read_table(spark, sf0001, "departments")
    gen = generate_employees(emp, dept, n=300)
    rows = gen.collect()
    top = emp.agg(F.max("employee_id")).first()[0]
    assert sorted(r["employee_id"] for r in rows) == list(range(top + 1, top + 301))
    assert gen.join(emp.select(F.col("employee_id").alias("manager_id")), "manager_id",
                    "left_anti").count() == 0
    assert gen.join(dept.select("department_id"), "department_id", "left_anti").count() == 0
    again = generate_employees(emp.repartition(5), dept, n=300)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_generate_employees_from_few_odd_rows(spark):
    # Made-up rows: three employees, one without a department, and a department
    # nobody works in; generated rows may only point at these.
    emp = spark.createDataFrame(
        [(5, 10), (7, None), (9, 20)], "employee_id long, department_id int")
    dept = spark.createDataFrame([(10, "A"), (20, "B"), (30, "C")],
                                 "department_id int, department_name string")
    rows = generate_employees(emp, dept, n=50).collect()
    assert len(rows) == 50
    assert {r["employee_id"] for r in rows} == set(range(10, 60))
    assert {r["manager_id"] for r in rows} <= {5, 7, 9}
    assert {r["department_id"] for r in rows} <= {10, 20, 30}


def test_random_pick_matches_brute_force(spark):
    # Made-up rows: one hot department, a single-person department, rows
    # without a department and a repeated employee id in another department.
    rows = ([(i, 1) for i in range(1, 1001)] + [(2000, 2)]
            + [(3000, None), (3001, None)] + [(4000, 3), (4000, 3), (4001, 3)])
    emp = spark.createDataFrame(rows, "employee_id long, department_id int")
    picked = {r["department_id"]: r["employee_id"]
              for r in random_pick(emp.repartition(7)).collect()}
    draws = emp.select("employee_id", "department_id",
                       seeded_unit(SEED, "employee_id").alias("u")).collect()
    want = {}
    for r in draws:
        if r["department_id"] is None:
            continue
        best = want.get(r["department_id"])
        if best is None or (r["u"], r["employee_id"]) < best:
            want[r["department_id"]] = (r["u"], r["employee_id"])
    assert picked == {d: k for d, (_, k) in want.items()}
    assert picked == {r["department_id"]: r["employee_id"] for r in random_pick(emp).collect()}
