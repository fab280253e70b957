"""Readers for the vendor's raw extracts, with column and type checks.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the Parquet scan; the
schema check only inspects metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(18, 6)
DBL = T.DoubleType()

#: Columns and types each job relies on, per table.
SCHEMAS: dict[str, dict[str, T.DataType]] = {
    "register_entity": {
        "entity_id": L, "entity_name": S, "legal_form_code": S, "industry_code": S,
        "employee_band": S, "founded_year": I, "municipality_id": L, "region_code": S,
        "status_code": S, "registered_on": D, "customer_segment": S,
        "crm_customer_flag": I, "exclusion_code": S,
    },
    "municipality": {
        "municipality_id": L, "municipality_name": S, "district_id": L,
        "sales_branch_id": L, "region_code": S,
    },
    "crm_activity": {
        "activity_id": L, "entity_id": L, "activity_ts": TS, "activity_date": D,
        "loaded_at": TS, "outcome_code": S, "owning_user_id": L, "activity_kind": S,
        "notes": S,
    },
    "order_line": {
        "order_line_id": L, "order_id": L, "entity_id": L, "item_id": L,
        "product_family": S, "product_name_at_sale": S, "order_date": D,
        "order_status": S, "net_amount": MONEY,
    },
    "contract": {
        "contract_id": L, "customer_id": L, "item_id": L, "product_family": S,
        "product_key": S, "sales_channel": S, "contract_status": S, "contract_date": D,
        "valid_from": D, "valid_to": D, "contract_value": MONEY,
    },
    "catalogue_item": {
        "item_id": L, "product_name": S, "product_class": S, "product_layer": S,
        "product_family": S, "product_key": S, "parent_item_id": L, "launch_date": D,
        "retired_on": D,
    },
    "score_snapshot": {
        "entity_id": L, "product_key": S, "freeze_date": D, "score": DBL,
        "model_version": S,
    },
    "app_user": {
        "user_id": L, "customer_id": L, "email_domain": S, "sub_unit_name": S,
        "created_at": TS,
    },
    "usage_event": {
        "event_id": L, "event_ts": TS, "ingest_ts": TS, "customer_id": L, "user_id": L,
        "product_key": S, "claimed_service_key": S, "call_kind": S, "metered_units": L,
        "billable_units": L, "charged_amount": PRICE, "setting_value": S,
    },
    "price_list": {
        "service_key": S, "valid_from": D, "valid_to": D, "unit_price": PRICE,
    },
    "ledger_line": {
        "ledger_row_id": L, "layer": S, "document_id": L, "document_type": S,
        "entity_id": L, "order_id": L, "document_date": D, "settlement_date": D,
        "reporting_date": D, "net_amount": MONEY, "gross_amount_before_tax": MONEY,
        "reported_amount": MONEY,
    },
    "account_status": {
        "status_id": L, "account_id": L, "status_type_id": I, "status_type_name": S,
        "applied_by_role": S, "account_type": S, "sales_stage": S, "outcome": S,
        "valid_from": D, "valid_to": D,
    },
    "status_class_map": {"status_type_id": L, "class_code": S},
    "report_line": {
        "report_line_id": L, "file_path": S, "modified_at": TS, "customer_id": L,
        "product_key": S, "request_count": L, "billable_units": L, "active_users": L,
    },
    "evidence_value": {
        "evidence_id": L, "week_start": D, "customer_id": L, "product_key": S,
        "column_position": L, "metric_value": L, "recorded_at": TS,
    },
    "report_column": {"column_position": L, "column_name": S},
}

#: Fixed-size lookup tables and the most rows each may hold before a broadcast is refused.
LOOKUP_ROW_BOUNDS = {"municipality": 100_000, "catalogue_item": 100_000, "price_list": 100_000}


class SchemaError(ValueError):
    """A required column is missing or has the wrong type."""


def require_columns(df: DataFrame, required: dict[str, T.DataType], what: str = "input") -> DataFrame:
    """Check that ``df`` has every required column with a compatible type.

    Timestamps with and without zone are both accepted, as are any integral types for
    integral columns; everything else must match exactly.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, expected in required.items():
        actual = fields.get(name)
        if actual is None:
            problems.append(f"missing column {name}")
        elif not _compatible(actual, expected):
            problems.append(f"column {name} is {actual.simpleString()}, "
                            f"expected {expected.simpleString()}")
    if problems:
        raise SchemaError(f"{what}: " + "; ".join(problems))
    return df


def _compatible(actual: T.DataType, expected: T.DataType) -> bool:
    if actual == expected:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(expected, integral) and isinstance(actual, integral):
        return True
    stamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(expected, stamps) and isinstance(actual, stamps):
        return True
    if isinstance(expected, T.DecimalType) and isinstance(actual, T.DecimalType):
        return actual.scale == expected.scale
    return False


def read_table(spark: SparkSession, folder: str, name: str, check: bool = True) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and check its schema when it is a known table."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if check and name in SCHEMAS:
        require_columns(df, SCHEMAS[name], name)
    return df


class Tables:
    """Lazy access to every table of one data folder: ``Tables(spark, path).contract``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
