"""Compute the responses to a log of read requests in one batch.

Requests are never cross joined with entities. A request's filters form a join key in which an empty string is a
wildcard. Each entity is exploded into the few keys that it satisfies, and the two sides are equi-joined once per
distinct set of filters, regardless of how many requests use it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
)

from instar.functions.evaluation import evaluate_once
from instar.functions.text import contains_term, term_anchor, text_anchors
from instar.operators import trees
from instar.operators.browse import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE, neighbor_order
from instar.operators.frames import union_all
from instar.operators.marts import (
    NEIGHBOR_COLUMNS,
    expand_edge_directions,
    build_entity_summary,
    join_related_entities,
)
from instar.operators.ordering import (
    with_row_number,
    partition_row_offset,
    range_partition_and_sort,
)
from instar.operators.skew import (
    detect_hot_keys,
    join_lookup,
    prefilter_by_ids,
    salted_join,
)
from instar.runtime.parallel import run_concurrently
from instar.runtime.scratch import materialize
from instar.runtime.sizes import fits_broadcast, ensure_parallelism
from instar.schemas import MENU_FACETS

_KEY_FILTERS = ["term", *(f"{facet}_filter" for facet in MENU_FACETS)]
_FILTERS = [*_KEY_FILTERS, "flag_filter"]
_PAGE_KEY = [*_FILTERS, "page_offset", "page_limit"]


def match_search_terms(entities: DataFrame, terms: DataFrame) -> DataFrame:
    """Return (entity_id, term) for every distinct, lowercase `term` that an entity's name contains.

    Each term's anchor is joined to the distinct n-grams of each name, so the cost scales with the matches rather than
    the number of terms. A small set of terms is broadcast. Otherwise, the n-grams used as anchors are shuffled
    without the name text, and the candidates are then joined back to the names.
    """
    names = entities.select(
        "entity_id",
        evaluate_once(expr("binary(coalesce(lower(name), ''))")).alias("text"),
    )
    ngrams = names.withColumn("anchor", explode(text_anchors("text")))
    anchored_terms = terms.withColumn("anchor", term_anchor("term"))
    if fits_broadcast(anchored_terms):
        candidates = ngrams.join(broadcast(anchored_terms), "anchor")
    else:
        filtered_ngrams = prefilter_by_ids(
            ngrams.drop("text"),
            "anchor",
            materialize(anchored_terms.select("anchor").distinct()),
        )
        candidates = join_lookup(
            join_lookup(filtered_ngrams, anchored_terms, ["anchor"]),
            names,
            ["entity_id"],
            keys_like=entities,
        )
    return candidates.where(
        contains_term(col("text").cast("string"), col("term"))
    ).select("entity_id", "term")


def get_search_results(
    requests: DataFrame, entities: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return each search term's case-insensitive match count and its first page of matching ids."""
    terms = requests.where("name_term != ''").selectExpr(
        "name_term", "lower(name_term) AS term"
    )
    distinct_terms = materialize(terms.distinct())
    matches = materialize(
        match_search_terms(
            ensure_parallelism(entities.select("entity_id", "name")),
            distinct_terms.select("term").distinct(),
        )
    )
    first_pages = (
        matches.selectExpr(
            "*", "row_number() OVER (PARTITION BY term ORDER BY entity_id) AS place"
        )
        .where(col("place") <= page_size)
        .groupBy("term")
        .agg(expr("sort_array(collect_list(entity_id)) AS first_ids"))
    )
    return distinct_terms.join(
        matches.groupBy("term").count().join(first_pages, "term"), "term", "left"
    ).selectExpr(
        "name_term",
        "coalesce(count, 0) AS match_count",
        "coalesce(first_ids, array()) AS first_ids",
    )


class ListRequests:
    """Resolve a log's deduplicated list requests against a catalog. Valid requests with equal filters share a search."""

    def __init__(self, requests: DataFrame, entities: DataFrame, labels: DataFrame):
        self._entities, self._labels = entities, labels
        self.requests = (
            requests.where("route = 'list'")
            .selectExpr(
                "request_id",
                f"coalesce(page_limit, {DEFAULT_PAGE_SIZE}) AS page_limit",
                "coalesce(page_offset, 0) AS page_offset",
                *[
                    f"coalesce({facet}_name, '') AS {facet}_filter"
                    for facet in MENU_FACETS
                ],
                "coalesce(string(flag), '') AS flag_filter",
                "coalesce(lower(name_term), '') AS term",
            )
            .selectExpr(
                "*",
                f"page_limit BETWEEN 1 AND {MAX_PAGE_SIZE} AND page_offset >= 0 AS valid",
            )
            .distinct()
        )
        self.searches = materialize(
            self.requests.where("valid")
            .groupBy(*_FILTERS)
            .agg(expr("max(bigint(page_offset) + page_limit) AS last_place"))
            .selectExpr("*", "monotonically_increasing_id() AS search_id")
        )

    def totals(self) -> DataFrame:
        """Return each request's match count before pagination, or null for an invalid request."""
        counts = (
            self._matches(ensure_parallelism(self._filter_values()))
            .groupBy("search_id")
            .count()
        )
        totals = materialize(
            self.searches.join(counts, "search_id").select(*_FILTERS, "count")
        )
        return join_lookup(self.requests, totals, _FILTERS, "left").selectExpr(
            "request_id",
            "valid",
            "page_limit",
            "page_offset",
            "IF(valid, coalesce(count, 0), NULL) AS total",
        )

    def pages(self, edges: DataFrame) -> DataFrame:
        """Return each valid request's page as rows of request_id, position and entity summary."""
        page_rows = self._page_lines()
        summaries = _build_summaries_for_ids(
            page_rows.select("entity_id").distinct(),
            self._entities,
            self._labels,
            edges,
        )
        return self._answers(page_rows, summaries).drop("total")

    def pages_with_trees(self, entity_stages: DataFrame, edges: DataFrame) -> DataFrame:
        """Return each valid request's page with its total match count and each entity's forward tree."""
        page_rows, entity_stages = run_concurrently(
            edges.sparkSession, self._page_lines, lambda: materialize(entity_stages)
        )
        entity_ids = page_rows.select("entity_id").distinct()
        successors = materialize(
            trees.get_later_stage_successors(
                prefilter_by_ids(edges, "src_id", entity_ids), entity_stages
            )
        )
        entity_trees = trees.with_trees(
            prefilter_by_ids(
                entity_stages.select("entity_id", "stage"), "entity_id", entity_ids
            ),
            successors,
        )
        return self._answers(page_rows, entity_trees.drop("shown_count"))

    def _filter_values(self) -> DataFrame:
        """Return each entity's flag, labels and matching terms. Names are searched once and then dropped."""
        term_matches = match_search_terms(
            ensure_parallelism(self._entities),
            self.searches.where("term != ''").select("term").distinct(),
        )
        labels = self._labels.where(
            col("facet").isin(*MENU_FACETS) & (col("label") != "")
        )
        attribute_dfs = [
            self._entities.selectExpr(
                "entity_id", "'flag'", "coalesce(string(flag), '')"
            ),
            labels.selectExpr("entity_id", "facet || '_filter'", "label"),
            term_matches.selectExpr("entity_id", "'term'", "term"),
        ]
        kinds = ["flag", *_KEY_FILTERS]
        set_aggs = [
            expr(f"collect_set(IF(kind = '{kind}', value, NULL)) AS {kind}s")
            for kind in kinds
        ]
        filter_values = (
            union_all([df.toDF("entity_id", "kind", "value") for df in attribute_dfs])
            .groupBy("entity_id")
            .agg(*set_aggs)
        )
        return filter_values.withColumn("flag", explode("flags")).drop("flags")

    def _matches(self, filter_values: DataFrame, *extra_columns: str) -> DataFrame:
        """Return one row per matching (entity, search) pair, with any `extra_columns` from `_filter_values`."""
        entity_keys = filter_values
        for column in _KEY_FILTERS:
            entity_keys = entity_keys.selectExpr(
                "*", f"explode(array_append({column}s, '')) AS {column}"
            )
        entity_keys = entity_keys.select(
            "entity_id", "flag", *extra_columns, *_KEY_FILTERS
        )
        return join_lookup(entity_keys, self.searches, _KEY_FILTERS).where(
            "flag_filter IN ('', flag)"
        )

    def _numbered_matches(self) -> DataFrame:
        """Return (search_id, place, entity_id, total) for each search's matches, up to the last requested row.

        Matches are counted per entity_id range partition without being shuffled. Only the partitions up to the last
        requested row are then sorted, each independently, so pagination depth bounds the sort cost even for a search
        that matches everything.
        """
        matches = self._matches(
            range_partition_and_sort(self._filter_values(), ["entity_id"]), "slice_no"
        )
        partition_offsets = materialize(
            matches.groupBy("search_id", "last_place", "slice_no")
            .count()
            .withColumn("before", partition_row_offset(["search_id"], "count"))
            .selectExpr("*", "sum(count) OVER (PARTITION BY search_id) AS total")
            .where("before < last_place")
            .select("search_id", "slice_no", "before", "total")
        )
        row_number_sql = "before + row_number() OVER (PARTITION BY search_id, slice_no ORDER BY entity_id) AS place"
        return (
            matches.join(partition_offsets, ["search_id", "slice_no"])
            .selectExpr("search_id", row_number_sql, "entity_id", "total", "last_place")
            .where("place <= last_place")
            .drop("last_place")
        )

    def _page_lines(self) -> DataFrame:
        """Return (position, entity_id, total) for each row of each distinct requested page."""
        pages = self.requests.where("valid").select(*_PAGE_KEY).distinct()
        requested_positions = (
            join_lookup(pages, self.searches, _FILTERS)
            .selectExpr("*", "explode(sequence(1, page_limit)) AS position")
            .selectExpr(
                *_PAGE_KEY,
                "position",
                "search_id",
                "bigint(page_offset) + position AS place",
            )
        )
        page_rows = requested_positions.join(
            self._numbered_matches(), ["search_id", "place"]
        )
        return materialize(
            page_rows.select(*_PAGE_KEY, "position", "entity_id", "total")
        )

    def _answers(self, page_rows: DataFrame, details: DataFrame) -> DataFrame:
        """Enrich each distinct page with entity `details` once, then join it to every request for that page."""
        columns = ["position", "entity_id", "total", *details.drop("entity_id").columns]
        pages = (
            join_lookup(page_rows, details, ["entity_id"])
            .groupBy(*_PAGE_KEY)
            .agg(collect_list(struct(*columns)).alias("page"))
        )
        valid_requests = self.requests.where("valid")
        responses = salted_join(
            valid_requests,
            pages,
            _PAGE_KEY,
            "inner",
            detect_hot_keys(valid_requests, _PAGE_KEY),
        )
        return responses.selectExpr("request_id", "inline(page)")


def resolve_detail_requests(
    requests: DataFrame, entities: DataFrame, labels: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each detail request with its entity summary. `found` is false if the entity does not exist."""
    summary = _build_summaries_for_ids(
        get_requested_ids(requests, "detail"), entities, labels, edges
    )
    detail_requests = (
        requests.where("route = 'detail'").select("request_id", "entity_id").distinct()
    )
    return join_lookup(
        detail_requests, summary.withColumn("found", lit(True)), ["entity_id"], "left"
    ).selectExpr("request_id", "found IS NOT NULL AS found", *summary.columns)


def _build_summaries_for_ids(
    ids: DataFrame, entities: DataFrame, labels: DataFrame, edges: DataFrame
) -> DataFrame:
    """Build summaries for at least the given ids. If the ids can be broadcast, other entities are filtered out first."""
    filtered_dfs = [prefilter_by_ids(df, "entity_id", ids) for df in (entities, labels)]
    return build_entity_summary(*filtered_dfs, prefilter_by_ids(edges, "src_id", ids))


def get_requested_ids(requests: DataFrame, route: str) -> DataFrame:
    """Return a route's distinct requested ids, materialized so that their actual size determines the join strategy."""
    return materialize(
        requests.where(col("route") == route).select("entity_id").dropna().distinct()
    )


def resolve_neighbor_requests(
    requests: DataFrame, edges: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return the full ordered neighbor list of every requested id. A high-degree node's list spans many tasks."""
    bidirectional_edges = expand_edge_directions(
        edges.select("src_id", "dst_id", "edge_pos", "condition")
    )
    requested_edges = join_lookup(
        bidirectional_edges,
        get_requested_ids(requests, "neighbors"),
        ["entity_id"],
        "left_semi",
    )
    numbered = with_row_number(
        join_related_entities(requested_edges, summary),
        ["entity_id"],
        [*neighbor_order(), "edge_pos"],
    )
    return numbered.select("entity_id", "position", *NEIGHBOR_COLUMNS[1:])
