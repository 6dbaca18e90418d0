"""Test helpers for building small input tables and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyroad.sources.inbox import read_file_stream
from tallyroad.sources.schemas import INPUT_COLUMNS, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<segment1:string,segment2:string>>": pa.list_(
        pa.struct({"segment1": pa.string(), "segment2": pa.string()})
    ),
}
_VALUE_PARSERS = {"decimal(18,4)": Decimal, "timestamp_ntz": datetime.fromisoformat}


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def make_arrow_table(name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an input table from tuples or dicts. Omitted values are null; timestamps and decimals may be strings."""
    columns = INPUT_COLUMNS[name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]

    def parse_value(value, dtype):
        return (
            _VALUE_PARSERS[dtype](value)
            if value is not None and dtype in _VALUE_PARSERS
            else value
        )

    return pa.table(
        {
            column: pa.array(
                [parse_value(record.get(column), dtype) for record in records],
                _ARROW_TYPES[dtype],
            )
            for column, dtype in columns.items()
        }
    )


def table(
    spark: SparkSession, name: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(INPUT_COLUMNS[name])
    )


def write_tables(folder: Path, tables: Mapping[str, list]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    for name in INPUT_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class FileStreamSource:
    """A streaming source for an input table, fed one Parquet file at a time."""

    def __init__(self, spark: SparkSession, folder: Path, name: str, **options: str):
        self._folder, self._name = folder / name, name
        self._folder.mkdir()
        self.stream = read_file_stream(spark, str(self._folder), name, **options)

    def receive(self, *rows: Sequence) -> None:
        pq.write_table(
            make_arrow_table(self._name, rows), self._folder / f"{uuid4().hex}.parquet"
        )


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or ["*"]).collect()

    def normalize_value(value):
        if isinstance(value, float):
            return round(value, 10)
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize_value, row)) for row in rows)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the input tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def candidate(main="12", sub="0", code="B1", road="가람로", **overrides) -> dict:
    """Return a candidate building in the search API's response format."""
    return {
        "siNm": "서울특별시",
        "sggNm": "중구",
        "rn": road,
        "buldMnnm": main,
        "buldSlno": sub,
        "roadAddr": f"서울특별시 중구 {road} {main}",
        "bdMgtSn": code,
        "zipNo": "04500",
        **overrides,
    }


def make_reply_body(candidates, total_count="1", error_code="0", **layout) -> str:
    """Build the JSON body of a search API response."""
    results = {
        "common": {"totalCount": total_count, "errorCode": error_code},
        "juso": candidates,
    }
    return json.dumps({"results": results}, **{"ensure_ascii": False, **layout})


def make_setup_rows(**rows_by_kind: list[dict]) -> list[dict]:
    return [
        {"kind": kind, **row} for kind, rows in rows_by_kind.items() for row in rows
    ]


# Minimal setup linking one legal entity, group, brand and channel, with a 10% discount rate.
SIMPLE_SETUP = make_setup_rows(
    channel_brand_map=[
        {"channel": "web", "brand_id": 1, "direction": "N"},
        {"channel": "web", "brand_id": 1, "direction": "R"},
    ],
    legal_policy=[{"legal_cd": "L1", "policy_id": 1}],
    discount_group=[{"group_id": 11, "policy_id": 1}],
    group_brand_group=[{"group_id": 11, "brand_group_id": 51}],
    brand_group=[{"brand_group_id": 51, "discount_ratio": "10"}],
    brand_group_brand=[{"brand_group_id": 51, "brand_id": 1}],
)
