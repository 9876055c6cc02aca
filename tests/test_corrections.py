"""Late corrections against two full payroll computations, period by period."""

from pyspark.sql import functions as F

from salaria.plans import corrections as C
from salaria.plans import payroll as P


def test_equals_two_full_computations(spark, sf0001, scratch):
    pay = P.read_pay(spark, sf0001)
    got, rejected = C.late_corrections(pay, scratch)
    ends = pay.hours.select("id_quincena").distinct().withColumn("end", P.period_bounds(F.col("id_quincena"))[1])
    early = pay.hours.join(ends, "id_quincena").where(F.to_date("registrado_en") <= F.col("end")).drop("end")
    periods = P.data_periods(pay)
    staff = pay.employees.where("estado = 'ACTIVO'").withColumn("id_quincena", F.array(*map(F.lit, periods)))
    params = P.load_parameters(pay.parameters)
    paid, due = (
        {(r.id_empleado, r.id_quincena): r for r in P.net_pay(
            P.compute_pay(version, staff, periods, params), "id_quincena", "error").collect()}
        for version in (pay._replace(hours=early), pay))
    late = {(r.id_empleado, r.id_quincena): r.n for r in pay.hours.join(ends, "id_quincena").where(
        F.to_date("registrado_en") > F.col("end")).groupBy("id_empleado", "id_quincena").agg(
        F.count("*").alias("n")).collect()}
    want, errors = set(), set()
    for key, before in paid.items():
        after = due[key]
        if before.error or after.error:
            if key in late:
                errors.add((*key, late[key], before.error or after.error))
        elif (before.gross, before.net) != (after.gross, after.net):
            want.add((*key, late[key], before.gross, after.gross, before.net, after.net, after.net - before.net))
    assert want and set(map(tuple, got.collect())) == want
    assert set(map(tuple, rejected.collect())) == errors
