"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from instar.schemas import STAGE_RANKS, TABLE_SCHEMAS

LEVEL_RANKS = [
    (name, rank, position) for position, (name, rank) in enumerate(STAGE_RANKS.items())
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(minutes: float) -> datetime:
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def document(entity_id, level: str | None = None, successors=(), **keys) -> str:
    """Build a JSON document with all required keys."""
    levels = [{"id": list(STAGE_RANKS).index(level), "level": level}] if level else []
    required = {
        "id": entity_id,
        "name": f"E{entity_id}",
        "levels": levels,
        "types": [],
        "attributes": [],
    }
    links = [{"id": target, "name": f"E{target}"} for target in successors]
    return json.dumps(
        required | {"fields": [], "next": links} | keys, ensure_ascii=False
    )


def make_listing_page(ids, total_pages=1) -> str:
    content = [
        {"id": entity_id, "name": f"E{entity_id}", "href": f"/{entity_id}"}
        for entity_id in ids
    ]
    return json.dumps({"content": content, "pageable": {"totalPages": total_pages}})


def _to_arrow_table(rows, schema: pa.Schema) -> pa.Table:
    """Convert rows to an Arrow table, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def write_file(path: Path, table: str, rows) -> None:
    columns = [column.split() for column in TABLE_SCHEMAS[table].split(",")]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(
            rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
        ),
        path,
    )


def write_tables(folder: Path, **rows) -> str:
    """Write all input tables as Parquet. Tables with no rows supplied are written empty."""
    for table in TABLE_SCHEMAS:
        write_file(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def create_df(spark, schema: str, rows):
    """Create a DataFrame, where `schema` is an input table name or a DDL string."""
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def _to_hashable(value):
    if isinstance(value, list):
        return tuple(_to_hashable(element) for element in value)
    if isinstance(value, dict):
        return tuple(_to_hashable(field_value) for field_value in value.values())
    return value


def to_tuples(rows) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, converting nested lists and structs as well."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return [_to_hashable(row) for row in table.to_pylist()]


def to_multiset(rows) -> Counter:
    return Counter(rows if isinstance(rows, list) else to_tuples(rows))


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        return pa.table(conn.sql(sql))


def get_file_mtimes(folder) -> dict[Path, int]:
    """Return the modification time of every file under `folder`, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
