"""Declared schemas of the platform tables and a validating reader.

Each table is one Parquet dataset named ``<location>/<table>.parquet``.
Reading checks every declared column against the file: a missing column or
a different type rejects that table by name instead of coercing values.
Columns the declaration does not name pass through after the declared ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rowsweep.sources.versions import read_current

S = T.StringType()
TS = T.TimestampNTZType()
I32 = T.IntegerType()
I64 = T.LongType()
F64 = T.DoubleType()
B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("id", S), ("name", S), ("fk_parent_account_id", S), ("fk_main_address_id", S),
        ("fk_billing_address_id", S), ("fk_shipping_address_id", S),
        ("fk_account_options_id", S), ("status", S), ("created_time", TS), ("notes", S),
    ),
    "account_addresses": _schema(
        ("id", S), ("street", S), ("postal_code", S), ("city", S), ("country_code", S),
    ),
    "logins": _schema(("fk_account_id", S), ("username", S), ("created_time", TS)),
    "service_nodes": _schema(
        ("lid", S), ("parent_id", S), ("fk_sid", S), ("fk_account_id", S),
        ("service_type", S), ("created_time", TS),
    ),
    "account_options": _schema(
        ("id", S), ("fk_subaccount_options_id", S), ("currency", S),
        ("invoice_delivery", S), ("payment_terms_days", I32), ("credit_limit", F64),
    ),
    "invoices": _schema(
        ("id", S), ("reference_number", S), ("customer_id", S), ("invoice_date", TS),
        ("due_date", TS), ("total_amount", F64), ("currency", S), ("status", S),
    ),
    "payments": _schema(
        ("id", I64), ("fk_invoice_id", S), ("fk_original_payment_id", I64),
        ("new_invoice_id", S), ("amount", F64), ("paid_at", TS), ("method", S),
    ),
    "payment_transactions": _schema(
        ("id", I64), ("transaction_reference_type", S), ("transaction_reference", S),
        ("amount", F64), ("created_at", TS), ("status", S),
    ),
    "catalog_items": _schema(
        ("id", S), ("article_number", S), ("name", S), ("price", F64), ("active", B),
    ),
    "shops": _schema(
        ("id", S), ("fk_reseller_id", S), ("default_shop", B), ("name", S),
        ("active_from", TS), ("active_to", TS), ("created_time", TS),
        ("last_update_time", TS), ("deleted", B),
    ),
    "shop_items": _schema(("id", S), ("fk_item_id", S), ("fk_shop_id", S), ("order_by", I32)),
    "account_changes": _schema(
        ("account_id", S), ("ts", TS), ("seq", I64), ("op", S), ("name", S),
        ("status", S), ("ingested_at", TS),
    ),
}

# Small tables exported together: ``table_name`` says which one a row is from, ``id`` is unique in the file.
SIDE_SCHEMAS: dict[str, T.StructType] = {
    "billing_side_rows": _schema(
        ("id", I64), ("table_name", S), ("fk_invoice_id", S), ("quantity", I32), ("amount", F64), ("number", S),
        ("customer_id", S), ("created_time", TS), ("status", S), ("fk_order_id", I64), ("fk_customer_id", S),
        ("item_id", I64), ("action", S), ("channel", S), ("fk_bulk_send_job_id", I64), ("external_id", S), ("entity", S),
        ("list_name", S), ("fk_mailing_list_id", I64), ("discriminator", S), ("account_id", S), ("logged_at", TS), ("severity", S),
    ),
    "provisioning_side_rows": _schema(
        ("id", I64), ("table_name", S), ("account_id", S), ("requested_at", TS), ("status", S), ("fk_rid", I64),
        ("command", S), ("fk_dbcmd_id", I64), ("fk_resource_cmd_id", I64), ("fk_logical_service_id", S), ("action", S),
        ("package_name", S), ("logged_at", TS),
    ),
    "user_side_rows": _schema(
        ("id", I64), ("table_name", S), ("user_name", S), ("created_time", TS), ("user_id", I64), ("role_name", S),
        ("locked", B), ("last_login_time", TS), ("language", S),
    ),
    "catalogue_side_rows": _schema(
        ("id", I64), ("table_name", S), ("fk_item_id", S), ("months", I32), ("counter_name", S), ("fk_counter_type_id", I64),
        ("lower_bound", I64), ("upper_bound", I64), ("fk_renewal_period_id", I64), ("fk_counter_range_id", I64), ("amount", F64),
        ("currency", S), ("property_name", S), ("property_value", S), ("category_id", S), ("category_name", S),
        ("fk_shop_item_id", S), ("fk_category_id", S),
    ),
}

# Tables a customer purge reads and may change, in publication order.
CUSTOMER_TABLES = (
    "accounts", "account_addresses", "logins", "service_nodes", "account_options",
    "invoices", "payments", "payment_transactions",
)
ALL_TABLES = tuple(SCHEMAS)
# Column by which a purge finds the rows of each table; files ordered by it can be skipped.
PURGE_KEYS = {
    "accounts": "name", "account_addresses": "id", "logins": "fk_account_id", "service_nodes": "fk_account_id",
    "account_options": "id", "invoices": "customer_id", "payments": "fk_invoice_id",
    "payment_transactions": "transaction_reference", "account_changes": "account_id",
}


class SchemaMismatch(ValueError):
    """A table's files do not carry its declared columns and types."""

    def __init__(self, table: str, problems: list[str]):
        self.table = table
        self.problems = problems
        super().__init__(f"table {table!r} rejected: " + "; ".join(problems))


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences that make ``actual`` unusable as ``declared``."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return problems


def conform(name: str, df: DataFrame, declared: T.StructType | None = None) -> DataFrame:
    """Validate ``df`` against the declared schema and order its columns."""
    declared = declared if declared is not None else (SCHEMAS | SIDE_SCHEMAS)[name]
    problems = check_schema(name, df.schema, declared)
    if problems:
        raise SchemaMismatch(name, problems)
    extra = [c for c in df.columns if c not in declared.fieldNames()]
    return df.select(*declared.fieldNames(), *extra)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one declared table from ``location`` and validate it."""
    return read_tables(spark, location, (name,))[name]


def read_tables(
    spark: SparkSession, location: str, names: tuple[str, ...] | list[str] = ALL_TABLES
) -> dict[str, DataFrame]:
    """Read several declared tables into one scope, keyed by table name.

    ``location`` is a folder of Parquet tables, or a store that jobs publish
    to: then each table is read as last committed, so a job can start from
    the result of another one.
    """
    found, published = {}, None
    for name in names:
        try:
            found[name] = spark.read.parquet(table_path(location, name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            published = read_current(spark, location) if published is None else published
            if name not in published:
                raise
            found[name] = published[name]
    return {name: conform(name, df) for name, df in found.items()}


def read_tables_report(spark: SparkSession, location: str, names=ALL_TABLES) -> DataFrame:
    """Validate and read every table; one row per table with rows and columns read.

    Row counts come from one aggregate over the union of per-table counts, so
    the whole report is a single Spark job however many tables there are.
    """
    from functools import reduce

    from pyspark.sql import functions as F

    tables = read_tables(spark, location, names)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
