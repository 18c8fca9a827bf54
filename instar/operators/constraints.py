"""Validate tables against serving store constraints in Spark before publishing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit
from pyspark.sql.types import ArrayType

from instar.functions.json import is_json_array, parse_json_array


@dataclass(frozen=True)
class ServingTable:
    """Serving table definition: column names and SQL types, primary key and other non-nullable columns."""

    name: str
    columns: dict[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()

    @classmethod
    def unconstrained(cls, name: str, df: DataFrame) -> "ServingTable":
        return cls(name, dict(df.dtypes))

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    @property
    def list_columns(self) -> list[str]:
        return [
            column
            for column, dtype in self.columns.items()
            if dtype.startswith("array")
        ]


def _is_array_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)


def _as_array(df: DataFrame, column: str) -> Column:
    return col(column) if _is_array_column(df, column) else parse_json_array(column)


def coerce_lists(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse JSON string columns into arrays, leaving existing array columns unchanged.

    A string that is not a single complete JSON array becomes null and is counted in `bad_lists`.
    """
    parsed = df.withColumns({f"_{column}": _as_array(df, column) for column in columns})
    bad_count_sql = " + ".join(
        [
            "0",
            *[
                f"int(`{column}` IS NOT NULL AND `_{column}` IS NULL)"
                for column in columns
            ],
        ]
    )
    select_exprs = [
        f"`_{column}` AS `{column}`" if column in columns else f"`{column}`"
        for column in df.columns
        if column != "bad_lists"
    ]
    return parsed.selectExpr(*select_exprs, f"{bad_count_sql} AS bad_lists")


def with_serving_types(df: DataFrame, table: ServingTable) -> DataFrame:
    """Select the table's columns by name and cast them. Validate first, as an invalid cast raises an error."""
    return df.select(
        *[
            (_as_array(df, column) if column in table.list_columns else col(column))
            .cast(dtype)
            .alias(column)
            for column, dtype in table.columns.items()
        ]
    )


def _build_row_rules(df: DataFrame, table: ServingTable) -> dict[str, Column]:
    """Map each row-level rule name to a predicate that is true when the rule is violated."""
    rules = {"null_key": isnull(table.key)} if table.key else {}
    rules |= {f"null_{column}": isnull(column) for column in table.required}
    rules["bad_list"] = rules["count_overflow"] = lit(False)
    for column, dtype in table.columns.items():
        if column in table.list_columns and not _is_array_column(df, column):
            rules["bad_list"] |= isnotnull(column) & ~is_json_array(column)
        elif dtype == "int":
            rules["count_overflow"] |= expr(
                f"`{column}` IS NOT NULL AND try_cast(`{column}` AS int) IS NULL"
            )
    return rules


def _count_violations_by_key(
    df: DataFrame, table: ServingTable, by: list[str]
) -> tuple[DataFrame, list[str]]:
    """Return per-key counts of rows, bad rows and violations of each rule, along with the rule names."""
    rules = _build_row_rules(df, table)
    group_cols = [*by, table.key] if table.key else by
    counts = (
        df.select(
            *group_cols,
            *[is_violated.alias(rule) for rule, is_violated in rules.items()],
        )
        .groupBy(*group_cols)
        .agg(
            expr("count(1) AS row_count"),
            expr(f"count_if({' OR '.join(rules)}) AS bad_rows"),
            *[expr(f"count_if({rule}) AS {rule}") for rule in rules],
        )
    )
    if not table.key:
        return counts, list(rules)
    duplicate_count_sql = (
        f"IF(`{table.key}` IS NOT NULL AND row_count > 1, row_count, 0)"
    )
    with_duplicate_counts = counts.withColumns(
        {
            "repeated_key": expr(duplicate_count_sql),
            "bad_rows": expr(f"greatest(bad_rows, {duplicate_count_sql})"),
        }
    )
    return with_duplicate_counts, [*rules, "repeated_key"]


def count_bad_rows(
    df: DataFrame, table: ServingTable, by: tuple[str, ...] = ()
) -> DataFrame:
    """Return `row_count` and `bad_rows` (rows violating any rule) for each extract identified by `by`."""
    violations, _ = _count_violations_by_key(df, table, list(by))
    return violations.groupBy(*by).agg(
        expr("coalesce(sum(row_count), 0) AS row_count"),
        expr("coalesce(sum(bad_rows), 0) AS bad_rows"),
    )


def summarize_violations(
    df: DataFrame, table: ServingTable, by: tuple[str, ...] = ()
) -> DataFrame:
    """Count violations per extract and rule, including the lowest violating key if the table has a key."""
    violations, rules = _count_violations_by_key(df, table, list(by))
    findings = []
    for rule in rules:
        fields = [f"'{rule}' AS rule", f"coalesce(sum({rule}), 0) AS violations"]
        if table.key:
            fields.append(
                f"min(IF({rule} > 0, `{table.key}`, NULL)) AS first_{table.key}"
            )
        findings.append(f"struct({', '.join(fields)})")
    return (
        violations.groupBy(*by)
        .agg(expr(f"array({', '.join(findings)}) AS findings"))
        .selectExpr(*by, "inline(findings)")
    )
