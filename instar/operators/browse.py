"""Single-request queries against the gold tables. See `requests` for batch processing of a request log."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    lower,
)

from instar.functions.text import contains_term
from instar.operators.ordering import with_row_number

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100


def search(
    summary: DataFrame,
    level_name: str | None = None,
    type_name: str | None = None,
    attribute_name: str | None = None,
    name_term: str | None = None,
    flag: bool | None = None,
) -> DataFrame:
    """Return entities matching all filters, ignoring null or empty ones. Values are literals, never parsed as SQL."""
    label_by_column = {
        "levels": level_name,
        "types": type_name,
        "attributes": attribute_name,
    }
    filters = [
        array_contains(column, label)
        for column, label in label_by_column.items()
        if label
    ]
    if name_term:
        filters.append(contains_term(lower("name"), lower(lit(name_term))))
    if flag is not None:
        filters.append(col("flag") == flag)
    return summary.where(reduce(and_, filters, lit(True)))


def page(
    matches: DataFrame, limit: int = DEFAULT_PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return one page ordered by id. Cost grows with the offset; use `paginate_entities` for deep pagination."""
    _validate_page_size(limit)
    if offset < 0:
        raise ValueError(f"the offset must not be negative, not {offset}")
    return matches.orderBy("entity_id").offset(offset).limit(limit)


def paginate_entities(
    entities: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Split the full catalog into numbered pages ordered by id."""
    _validate_page_size(page_size)
    ids = entities.select("entity_id")
    return (
        with_row_number(ids, [], ["entity_id"])
        .groupBy(expr(f"(position - 1) DIV {page_size} + 1 AS page_no"))
        .agg(
            expr("min(position) - 1 AS page_offset"),
            expr("sort_array(collect_list(entity_id)) AS entity_ids"),
        )
        .withColumn("total", ids.agg(count("*")).scalar())
    )


def lookup(summary: DataFrame, entity_id: int) -> DataFrame:
    """Return an entity's summary, or an empty DataFrame if the entity does not exist."""
    return summary.where(col("entity_id") == entity_id)


def neighbor_order() -> list[Column | str]:
    """Return the neighbor sort keys: successors before predecessors, then by name."""
    return ["direction", asc_nulls_last("related_name"), "related_id"]


def get_neighbors(neighbors: DataFrame, entity_id: int) -> DataFrame:
    """Return an entity's rows from the neighbor table in display order."""
    return neighbors.where(col("entity_id") == entity_id).orderBy(*neighbor_order())


def _validate_page_size(size: int) -> None:
    if not 1 <= size <= MAX_PAGE_SIZE:
        raise ValueError(f"a page holds 1 to {MAX_PAGE_SIZE} entities, not {size}")
