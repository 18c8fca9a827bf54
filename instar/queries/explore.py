"""Queries for the catalog UI: search, pagination, filter menus, captions and successor trees."""

from pyspark.sql import DataFrame, SparkSession

from instar.operators import browse, facets, marts, requests, trees
from instar.operators.stages import with_display_stage
from instar.queries.inputs import InputTables
from instar.runtime.scratch import materialize
from instar.schemas import MENU_FACETS


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of entity summaries for each list request.

    The result has one row per request and `position`. An entity must match every filter provided: level, type,
    attribute, flag and name substring. Pages are ordered by id. A request with a limit outside 1 to 100 or a negative
    offset is invalid and returns no rows.
    """
    tables = InputTables(spark, data_dir)
    return requests.ListRequests(
        tables.api_requests, tables.entities, tables.labels
    ).pages(tables.edges)


def search_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each list request before pagination.

    Returns one row per request, so a page past the end still has a total. Missing limits and offsets are filled with
    defaults. The total is null for an invalid request.
    """
    tables = InputTables(spark, data_dir)
    return requests.ListRequests(
        tables.api_requests, tables.entities, tables.labels
    ).totals()


def explore_page_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the explore screen for each list request: the page, the total and each entity's successor tree.

    Returns one row per request and `position`, with the entity's stage, its tree's stage columns, the displayed
    successor ids and the hidden successor count.
    """
    tables = InputTables(spark, data_dir)
    list_requests = requests.ListRequests(
        tables.api_requests, tables.entities, tables.labels
    )
    return list_requests.pages_with_trees(
        _get_entities_with_stage(tables, "name"), tables.edges
    )


def search_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each search term against all entity names, ignoring case.

    Returns one row per distinct term, with its match count and the 20 lowest matching ids. `_` is a single-character
    wildcard; all other characters are literal.
    """
    tables = InputTables(spark, data_dir)
    return requests.get_search_results(tables.api_requests, tables.entities)


def filter_by_flag(spark: SparkSession, data_dir: str, flag: bool = True) -> DataFrame:
    """Filter entities by the flag that marks variant forms. A null flag matches neither True nor False."""
    return browse.search(InputTables(spark, data_dir).entities, flag=flag)


def entity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the entity summary for each detail request.

    Returns one row per request. When `found` is false, all summary columns except the requested id are null.
    """
    tables = InputTables(spark, data_dir)
    return requests.resolve_detail_requests(
        tables.api_requests, tables.entities, tables.labels, tables.edges
    )


def entity_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered successors and predecessors of each requested entity.

    The result has one row per id and `position`, with successors first and each direction sorted by name. Requested
    ids are deduplicated, and neighbor lists are never truncated.
    """
    tables = InputTables(spark, data_dir)
    with_levels = facets.with_label_sets(tables.entities, tables.labels, ("level",))
    return requests.resolve_neighbor_requests(
        tables.api_requests, tables.edges, with_levels
    )


def paginate_catalog(
    spark: SparkSession, data_dir: str, page_size: int = browse.DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Split the catalog into numbered pages, ordered by id.

    Returns one row per page, with its offset, its ids and the total entity count. A page holds 1 to 100 entities.
    """
    return browse.paginate_entities(InputTables(spark, data_dir).entities, page_size)


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the options for the three filter menus.

    Returns one row per facet and `position`: the no-filter option at 0, then the labels in use, most common first.
    """
    return facets.build_menu_options(InputTables(spark, data_dir).labels)


def filter_combination_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each combination of the three menu filters.

    Returns one row per combination with at least one match, where null means no filter. This lets the UI show totals
    without running a search.
    """
    return facets.count_filter_combinations(
        _with_menu_labels(InputTables(spark, data_dir))
    )


def display_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a single display stage to each entity.

    The display stage is the entity's lowest ranked level, whereas chains use the highest. An entity without a ranked
    level falls back to its first level by name, or '?', with rank 99.
    """
    return _get_entities_with_stage(InputTables(spark, data_dir))


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each entity's caption and labels for display.

    Returns one row per entity, with its levels, types and attributes as comma-separated strings, or a placeholder where
    it has none. The caption is null if the name is null.
    """
    return marts.format_display_labels(_with_menu_labels(InputTables(spark, data_dir)))


def successor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each entity's successor names into a single string.

    Returns one row per entity with an edge to a known entity. Names are sorted and duplicates are kept; successors with
    a null name are counted but omitted from the string.
    """
    tables = InputTables(spark, data_dir)
    return marts.build_successor_lists(tables.edges, tables.entities)


def forward_stage_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each entity's later-stage successors into ordered stage columns.

    Returns one row per entity and successor display stage, with the column's `stage_order` and all its ids sorted by
    name. Successors at the same or an earlier stage are excluded.
    """
    tables = InputTables(spark, data_dir)
    return trees.group_successors_by_stage(_get_later_stage_successors(tables, "name"))


def top_n_per_stage(
    spark: SparkSession, data_dir: str, slots: int = trees.SLOTS_PER_STAGE
) -> DataFrame:
    """Return the first `slots` successors by name (eight by default) for each stage column.

    The result has one row per entity, stage and `slot`, with the successor's name and image.
    """
    top_n = trees.get_top_successors(
        _get_later_stage_successors(InputTables(spark, data_dir), "name", "image_url"),
        slots,
    )
    return top_n.select(
        "entity_id", "stage", "slot", "related_id", "related_name", "related_image_url"
    )


def hidden_successor_count(
    spark: SparkSession, data_dir: str, slots: int = trees.SLOTS_PER_STAGE
) -> DataFrame:
    """Count the displayed and hidden successors in each entity's tree.

    Returns one row per entity, summed over its stage columns. Each column displays at most `slots` (eight by default).
    """
    tables = InputTables(spark, data_dir)
    return trees.with_slot_counts(
        tables.entities.select("entity_id"), _get_later_stage_successors(tables), slots
    )


def _with_menu_labels(tables: InputTables) -> DataFrame:
    return facets.with_label_sets(
        tables.entities.select("entity_id", "name", "flag"), tables.labels, MENU_FACETS
    )


def _get_entities_with_stage(tables: InputTables, *columns: str) -> DataFrame:
    return with_display_stage(
        tables.entities.select("entity_id", *columns), tables.labels, tables.level_ranks
    )


def _get_later_stage_successors(tables: InputTables, *columns: str) -> DataFrame:
    return trees.get_later_stage_successors(
        tables.edges, materialize(_get_entities_with_stage(tables, *columns))
    )
