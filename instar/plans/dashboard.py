"""Reports for the dashboard's statistics and chain screens. Each reads a single gold table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number

from instar.operators.chains import validate_report_size
from instar.operators.ordering import with_row_number
from instar.schemas import MENU_FACETS
from instar.sinks.layers import Layer

REPORTS = (*MENU_FACETS, "chains")


def read_report(
    spark: SparkSession, gold_location: str, report_name: str, k: int = 10
) -> DataFrame:
    """Return a report with its rows numbered by `position`, without rebuilding or modifying gold.

    A facet report is the full label distribution by descending entity count. The 'chains' report contains
    the top `k` named chains by depth.
    """
    validate_report_size(k)
    if report_name not in REPORTS:
        raise ValueError(f"the reports are {', '.join(REPORTS)}, not {report_name}")
    gold = Layer(spark, gold_location)
    if report_name == "chains":
        sort_cols = [
            desc("depth"),
            col("path")[0],
            asc_nulls_last("root_name"),
            asc_nulls_last("leaf_name"),
        ]
        position = (
            row_number()
            .over(Window.orderBy(*sort_cols))
            .cast("bigint")
            .alias("position")
        )
        top_chains = gold.read("named_chains").orderBy(*sort_cols).limit(k)
        return top_chains.select(position, "root_name", "leaf_name", "depth", "path")
    ranked = with_row_number(
        gold.read(f"stats_by_{report_name}"),
        [],
        [desc("entity_count"), asc_nulls_last("label")],
    )
    return ranked.select("position", "label", "entity_count")
