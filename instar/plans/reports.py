"""Summary metrics for stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from instar.operators.frames import create_literal_df, union_all


def compute_table_metrics(value_dfs: dict[str, DataFrame], agg_expr: str) -> DataFrame:
    """Return the `row_count` and a SQL aggregate of the `value` column for each table, including empty tables."""
    spark = next(iter(value_dfs.values())).sparkSession
    table_names = create_literal_df(
        spark, [{"table_name": name} for name in value_dfs], "table_name string"
    )
    tagged_dfs = [
        df.selectExpr(f"'{name}' AS table_name", "value", "1 AS stored")
        for name, df in value_dfs.items()
    ]
    return (
        union_all(tagged_dfs)
        .unionByName(table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(expr("count(stored) AS row_count"), expr(agg_expr))
    )
