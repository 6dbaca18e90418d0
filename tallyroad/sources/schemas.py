"""Declared schemas of the input tables. Schema inference is never used."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyroad.functions.money import MONEY_TYPE

Columns = Mapping[str, str]

INPUT_COLUMNS: dict[str, Columns] = {
    "usage_history": {
        "employee_cd": "string",
        "channel": "string",
        "used_at": "timestamp_ntz",
        "member_price": MONEY_TYPE,
        "qty": "int",
        "loaded_at": "timestamp_ntz",
    },
    "employee": {
        "employee_cd": "string",
        "legal_cd": "string",
        "segments": "array<struct<segment1:string,segment2:string>>",
    },
    "discount_setup": {
        "kind": "string",
        "channel": "string",
        "direction": "string",
        "legal_cd": "string",
        "policy_id": "bigint",
        "group_id": "bigint",
        "brand_group_id": "bigint",
        "brand_id": "bigint",
        "discount_ratio": MONEY_TYPE,
    },
    "order_header": {
        "order_id": "bigint",
        "order_no": "string",
        "employee_cd": "string",
        "used_at": "timestamp_ntz",
    },
    "order_line": {
        "line_id": "bigint",
        "order_id": "bigint",
        "line_seq": "int",
        "goods_id": "bigint",
        "goods_name": "string",
        "order_qty": "int",
        "cancel_qty": "int",
        "paid_price": MONEY_TYPE,
    },
    "line_discount": {
        "line_id": "bigint",
        "order_id": "bigint",
        "discount_type": "string",
        "brand_id": "bigint",
        "group_id": "bigint",
        "discount_price": MONEY_TYPE,
    },
    "claim_line": {
        "claim_id": "bigint",
        "order_id": "bigint",
        "line_id": "bigint",
        "paid_price": MONEY_TYPE,
        "claimed_at": "timestamp_ntz",
    },
    "stock_lot": {"sku": "string", "ymd": "string", "lot": "string"},
    "address_book": {
        "address_id": "bigint",
        "addr": "string",
        "in_use": "string",
        "saved_at": "timestamp_ntz",
    },
    "delivery_address": {
        "customer_id": "string",
        "seq": "bigint",
        "addr_kind": "string",
        "addr": "string",
        "street_addr": "string",
        "saved_at": "timestamp_ntz",
    },
    "gazetteer": {
        "building_code": "string",
        "province": "string",
        "district": "string",
        "road": "string",
        "main_no": "string",
        "sub_no": "string",
        "road_addr": "string",
        "zip_code": "string",
        "match_rank": "int",
    },
    "lookup_response": {
        "response_id": "bigint",
        "lookup_key": "string",
        "body": "string",
        "fetched_at": "timestamp_ntz",
    },
    "address_label": {
        "label_id": "bigint",
        **dict.fromkeys(
            ("addr", "province", "district", "road", "number", "unit", "note"), "string"
        ),
        "official_province": "string",
        "labelled_at": "timestamp_ntz",
    },
}

# Columns used by each of the setup tables that are unioned into discount_setup.
SETUP_COLUMNS = {
    "channel_brand_map": ("channel", "brand_id", "direction"),
    "legal_policy": ("legal_cd", "policy_id"),
    "discount_group": ("group_id", "policy_id"),
    "group_brand_group": ("group_id", "brand_group_id"),
    "brand_group": ("brand_group_id", "discount_ratio"),
    "brand_group_brand": ("brand_group_id", "brand_id"),
}


class SchemaError(ValueError):
    """Raised when a table is missing a declared column."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def select_columns(columns: Columns, names: Sequence[str]) -> Columns:
    """Return the named columns in the given order."""
    return {name: columns[name] for name in names}


def require_columns(
    table_name: str, actual_columns: list[str], required_columns: Columns
) -> None:
    """Raise ``SchemaError`` if any required column is missing. Matching is case-insensitive."""
    actual_names = {name.lower() for name in actual_columns}
    missing = [name for name in required_columns if name.lower() not in actual_names]
    if missing:
        raise SchemaError(f"{table_name} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select exactly the declared columns by name, in their declared order and with their declared types.

    Columns that already have the right type are not cast, since a cast would block predicate pushdown to a database.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    exprs = {
        n: f"`{n}`" if actual_types.get(n) == dtype else f"CAST(`{n}` AS {dtype})"
        for n, dtype in columns.items()
    }
    return df.selectExpr(*(f"{expr} AS `{name}`" for name, expr in exprs.items()))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], columns: Columns
) -> DataFrame:
    """Create a small or empty DataFrame. Unlike ``createDataFrame`` on a list, this starts no Python worker."""
    if not rows:
        return conform_to_schema(
            spark.range(1).selectExpr(*(f"NULL AS `{name}`" for name in columns)),
            columns,
        ).limit(0)
    return conform_to_schema(
        spark.createDataFrame(pa.table(list(zip(*rows)), names=list(columns))), columns
    )
