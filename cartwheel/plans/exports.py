"""Export and conversion jobs: the activity table as one CSV file, quoted
warehouse exports, customer-file conversion and catalog conversion to
Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import conform
from cartwheel.plans.activity_reports import activity_table
from cartwheel.schemas import ACTIVITY, CUSTOMERS, PRODUCTS, TABLE_SCHEMAS
from cartwheel.session import job_dir
from cartwheel.sinks.files import CSV_TEXT_OPTIONS, QUOTED_NULL, export_quoted_csv, read_csv, write_csv, write_parquet
from cartwheel.sinks.one_file import read_one_csv, write_one_csv
from cartwheel.sources.tables import read_table


def export_activity_csv(spark: SparkSession, warehouse: str, target: str | None = None,
                        overwrite: bool = False, single_file: bool = True) -> DataFrame:
    """Build the activity table and write it as CSV with a header for
    downstream analysis; returns the written file read back.

    ``single_file`` produces exactly one file, as downstream readers of this
    export expect; pass False to keep one file per partition. Both are written
    and read back in parallel. Writing to an existing path fails unless
    ``overwrite`` is set.
    """
    target = target or job_dir(spark, "activity_csv") + "/activity.csv"
    mode = "overwrite" if overwrite else "errorifexists"
    activity = activity_table(spark, warehouse)
    if single_file:
        file, pieces = write_one_csv(activity, target, mode, CSV_TEXT_OPTIONS)
        return read_one_csv(spark, target, file, pieces, ACTIVITY)
    write_csv(activity, target, mode=mode)
    return read_csv(spark, target, ACTIVITY)


def export_quoted_table(spark: SparkSession, warehouse: str, table: str,
                        target: str | None = None, header: bool = False) -> DataFrame:
    """Export a warehouse table with every field quoted and no header unless
    asked, overwriting the target, one file per partition in parallel;
    returns the files read back by position."""
    target = target or job_dir(spark, f"export_{table}") + f"/{table}"
    export_quoted_csv(read_table(spark, warehouse, table), target, header=header)
    return read_csv(spark, target, TABLE_SCHEMAS[table], header=header, null_text=QUOTED_NULL)


def export_customers_quoted_csv(spark: SparkSession, warehouse: str,
                                target: str | None = None, header: bool = False) -> DataFrame:
    """The customers table as a fully quoted, headerless export."""
    return export_quoted_table(spark, warehouse, "customers", target, header)


CONFORM_CUSTOMER_REGISTRY_SQL = """
SELECT 'CUST' || CAST(id AS VARCHAR) AS customer_id, first_name, last_name, email, phone
FROM customer_registry"""

EXPORT_CUSTOMERS_SQL = "SELECT customer_id, first_name, last_name, email, phone FROM customers"


def conform_customer_registry(spark: SparkSession, warehouse: str,
                              target: str | None = None) -> DataFrame:
    """The raw customer export in the customer file layout (``CUST<id>``
    codes), written as CSV with a header and returned read back."""
    conformed = conform.conform_customers(read_table(spark, warehouse, "customer_registry"))
    target = target or job_dir(spark, "customer_file") + "/customers.csv"
    write_csv(conformed, target)
    return read_csv(spark, target, CUSTOMERS)


def csv_to_parquet(spark: SparkSession, source: str, target: str,
                   schema=PRODUCTS) -> DataFrame:
    """Convert a CSV file with a header to Parquet with exactly the declared
    columns (no row index); returns the Parquet data read back."""
    write_parquet(read_csv(spark, source, schema), target)
    return spark.read.schema(schema).parquet(target)
