"""Table access with declared schemas.

Every job reads its inputs through ``read_table`` so that the scan carries only
the columns a job touches and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the HR, payroll and document tables.
EMPLOYEES = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("salary", T.DecimalType(12, 2)),
    T.StructField("commission_pct", T.DecimalType(5, 2)),
    T.StructField("manager_id", T.LongType()),
    T.StructField("department_id", T.IntegerType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.IntegerType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("manager_id", T.LongType()),
    T.StructField("location_id", T.IntegerType()),
])

JOB_HISTORY = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("department_id", T.IntegerType()),
])

SITES = T.StructType([
    T.StructField("cod_sede", T.StringType()),
    T.StructField("nombre_sede", T.StringType()),
])

PAY_PARAMETERS = T.StructType([
    T.StructField("cod_parametro", T.StringType()),
    T.StructField("valor_numerico", T.DecimalType(12, 2)),
])

PAY_EMPLOYEES = T.StructType([
    T.StructField("id_empleado", T.LongType()),
    T.StructField("nombre", T.StringType()),
    T.StructField("tipo_contrato", T.StringType()),
    T.StructField("cod_sede", T.StringType()),
    T.StructField("fecha_ingreso", T.DateType()),
    T.StructField("salario_base", T.DecimalType(12, 2)),
    T.StructField("estado", T.StringType()),
    T.StructField("acepta_aporte_vol", T.StringType()),
])

WORK_HOURS = T.StructType([
    T.StructField("id_empleado", T.LongType()),
    T.StructField("id_quincena", T.StringType()),
    T.StructField("tipo_hora", T.StringType()),
    T.StructField("cantidad_horas", T.DecimalType(7, 2)),
    T.StructField("registrado_en", T.TimestampNTZType()),
])

SANCTIONS = T.StructType([
    T.StructField("id_empleado", T.LongType()),
    T.StructField("fecha_sancion", T.DateType()),
    T.StructField("motivo", T.StringType()),
])

GARNISHMENTS = T.StructType([
    T.StructField("id_empleado", T.LongType()),
    T.StructField("porcentaje", T.DecimalType(5, 2)),
    T.StructField("estado", T.StringType()),
])

LOANS = T.StructType([
    T.StructField("id_empleado", T.LongType()),
    T.StructField("cuota_mensual", T.DecimalType(12, 2)),
    T.StructField("estado", T.StringType()),
])

ADDRESS = T.StructType([
    T.StructField("street", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("country", T.StringType()),
])

LISTINGS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("address", ADDRESS),
    T.StructField("amenities", T.ArrayType(T.StringType())),
    T.StructField("first_review", T.TimestampNTZType()),
    T.StructField("number_of_reviews", T.IntegerType()),
    T.StructField("price", T.DecimalType(12, 2)),
])

PLAYER_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("lote", T.IntegerType()),
    T.StructField("doc", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "job_history": JOB_HISTORY,
    "sites": SITES,
    "pay_parameters": PAY_PARAMETERS,
    "pay_employees": PAY_EMPLOYEES,
    "work_hours": WORK_HOURS,
    "sanctions": SANCTIONS,
    "garnishments": GARNISHMENTS,
    "loans": LOANS,
    "listings": LISTINGS,
    "player_docs": PLAYER_DOCS,
}

# The bookstore's sales tables; text lengths are among the load rules.
BOOKSTORE: dict[str, T.StructType] = {
    "Customer": T.StructType([
        T.StructField("CustomerID", T.IntegerType()),
        T.StructField("FirstName", T.StringType()),
        T.StructField("LastName", T.StringType()),
    ]),
    "OrderHeader": T.StructType([
        T.StructField("OrderID", T.IntegerType()),
        T.StructField("CustomerID", T.IntegerType()),
        T.StructField("OrderDate", T.DateType()),
    ]),
    "Promotion": T.StructType([
        T.StructField("PromotionID", T.IntegerType()),
        T.StructField("PromotionCode", T.StringType()),
        T.StructField("PromotionStartDate", T.DateType()),
        T.StructField("PromotionEndDate", T.DateType()),
    ]),
    "OrderItem": T.StructType([
        T.StructField("OrderID", T.IntegerType()),
        T.StructField("OrderItem", T.IntegerType()),
        T.StructField("TitleID", T.IntegerType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("ItemPrice", T.DecimalType(5, 2)),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table in a data folder holding one Parquet file or folder per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table; declared tables are read with their declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the types of its own files, which may differ from the declared ones."""
    return spark.read.parquet(table_path(data_dir, name))
