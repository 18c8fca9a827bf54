"""JDBC serving store. Executors load a staging table, then one short transaction renames it to the live table."""

import logging
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass
from tempfile import TemporaryDirectory
from typing import TypeVar

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from instar.operators.constraints import ServingTable, with_serving_types

MAX_CONNECTIONS = 16
ROWS_PER_INSERT = 10_000
MAX_LOAD_ATTEMPTS = 3
MAX_TRANSACTION_ATTEMPTS = 10

Result = TypeVar("Result")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax and capabilities.

    If `native_lists` is false, arrays are stored as JSON text. If `exact_text` is false, the database ignores
    trailing spaces in comparisons, so a string key is validated only in Spark and not declared as a primary key.
    """

    text: str
    rename: str
    native_lists: bool
    exact_text: bool

    def column_type(self, spark_type: str) -> str:
        if spark_type.startswith("array<") and self.native_lists:
            return (
                self.column_type(spark_type.removeprefix("array<").removesuffix(">"))
                + "[]"
            )
        return (
            self.text
            if spark_type == "string" or spark_type.startswith("array<")
            else spark_type.upper()
        )

    def create_table(self, name: str, table: ServingTable) -> str:
        column_defs = [
            f'"{column}" {self.column_type(spark_type)}'
            + (" NOT NULL" if column in (table.key, *table.required) else "")
            for column, spark_type in table.columns.items()
        ]
        return f'CREATE TABLE "{name}" ({", ".join(column_defs)})'


DIALECTS = {
    "postgresql": Dialect(
        "TEXT",
        'ALTER TABLE "{old}" RENAME TO "{new}"',
        native_lists=True,
        exact_text=True,
    ),
    "derby": Dialect(
        "CLOB", 'RENAME TABLE "{old}" TO "{new}"', native_lists=False, exact_text=False
    ),
}


class JdbcStore:
    """Serving store backed by a database with transactional DDL."""

    def __init__(
        self, spark: SparkSession, url: str, properties: dict[str, str] | None = None
    ):
        dialect_name = url.split(":")[1]
        if dialect_name not in DIALECTS:
            raise ValueError(
                f"cannot serve from {dialect_name}; the known databases are {', '.join(DIALECTS)}"
            )
        self.kind = dialect_name
        self._spark = spark
        self._url = url
        self._properties = properties or {}
        self._dialect = DIALECTS[dialect_name]

    def load(self, table: ServingTable, df: DataFrame) -> str:
        """Load a staging table and return its name.

        Spark commits each partition separately, so losing an executor just after a commit inserts duplicate
        rows. A row count check detects this and retries the whole load.
        """
        staging_table = f"{table.name}_staging"
        output_df = with_serving_types(df, table)
        if not self._dialect.native_lists:
            output_df = output_df.withColumns(
                {column: to_json(column) for column in table.list_columns}
            )
        expected_count = df.count()
        writer = output_df.write.options(
            batchsize=ROWS_PER_INSERT, numPartitions=MAX_CONNECTIONS
        )
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._run(
                *self._drop_if_present(staging_table),
                self._dialect.create_table(staging_table, table),
            )
            writer.jdbc(self._url, f'"{staging_table}"', "append", self._properties)
            loaded_count = self._count(staging_table)
            if loaded_count == expected_count:
                if table.key and (
                    self._dialect.exact_text or table.columns[table.key] != "string"
                ):
                    self._run(
                        f'ALTER TABLE "{staging_table}" ADD PRIMARY KEY ("{table.key}")'
                    )
                return staging_table
            log.warning(
                "%s holds %d rows instead of %d",
                staging_table,
                loaded_count,
                expected_count,
            )
        raise RuntimeError(
            f"could not load {table.name} exactly in {MAX_LOAD_ATTEMPTS} tries"
        )

    def swap_in(self, table: ServingTable, staging: str) -> None:
        self._run(
            *self._drop_if_present(table.name),
            self._dialect.rename.format(old=staging, new=table.name),
        )

    def abandon(self, table: ServingTable, staging: str) -> None:
        self._run(*self._drop_if_present(staging))

    def is_live(self, table: ServingTable) -> bool:
        return self._exists(table.name)

    def read(self, table: ServingTable) -> DataFrame:
        """Read the live table, using parallel connections if it has a bigint column to partition on."""
        partition_column = next(
            (
                column
                for column, spark_type in table.columns.items()
                if spark_type == "bigint"
            ),
            None,
        )
        predicates = [
            f'ABS(MOD(COALESCE("{partition_column}", 0), {MAX_CONNECTIONS})) = {n}'
            for n in range(MAX_CONNECTIONS)
        ]
        df = self._spark.read.option("fetchsize", ROWS_PER_INSERT).jdbc(
            self._url,
            f'"{table.name}"',
            predicates=predicates if partition_column else None,
            properties=self._properties,
        )
        return with_serving_types(df, table)

    def count(self, table: ServingTable) -> int:
        return self._count(table.name)

    def discard_backups(self, table: ServingTable) -> None:
        """No-op. There are no backups because the database retains the old table until the swap commits."""

    def _in_transaction(self, operation: Callable[[JavaObject], Result]) -> Result:
        """Run `operation` in a transaction and commit, retrying on deadlocks and serialization failures."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            for retries_left in reversed(range(MAX_TRANSACTION_ATTEMPTS)):
                try:
                    result = operation(connection)
                    connection.commit()
                    return result
                except BaseException as error:
                    connection.rollback()
                    if not (
                        retries_left and _is_transaction_rollback(self._spark, error)
                    ):
                        raise

    def _run(self, *statements: str) -> None:
        def execute_statements(connection: JavaObject) -> None:
            with closing(connection.createStatement()) as jdbc_statement:
                for sql in statements:
                    jdbc_statement.execute(sql)

        self._in_transaction(execute_statements)

    def _count(self, name: str) -> int:
        def count_rows(connection: JavaObject) -> int:
            with closing(connection.createStatement()) as jdbc_statement:
                result_set = jdbc_statement.executeQuery(
                    f'SELECT COUNT(*) FROM "{name}"'
                )
                result_set.next()
                return result_set.getLong(1)

        return self._in_transaction(count_rows)

    def _exists(self, name: str) -> bool:
        def table_exists(connection: JavaObject) -> bool:
            with closing(
                connection.getMetaData().getTables(
                    None, connection.getSchema(), name, None
                )
            ) as result_set:
                return result_set.next()

        return self._in_transaction(table_exists)

    def _drop_if_present(self, name: str) -> list[str]:
        return [f'DROP TABLE "{name}"'] if self._exists(name) else []


def _is_transaction_rollback(spark: SparkSession, error: BaseException) -> bool:
    """Return whether the error has SQLSTATE class 40, the standard class for deadlocks and transaction conflicts."""
    cause = getattr(error, "java_exception", None)
    is_sql_error = spark._jvm.java.lang.Class.forName(
        "java.sql.SQLException"
    ).isInstance(cause)
    return is_sql_error and (cause.getSQLState() or "").startswith("40")


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of a temporary Derby database in this JVM. It opens no port, so it only works in local mode.

    Data is stored in a temporary directory rather than on the heap, so tables can be larger than memory.
    """
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    java.lang.System.setProperty("derby.locks.deadlockTimeout", "1")
    with TemporaryDirectory(prefix="instar-") as temp_dir:
        url = f"jdbc:derby:{temp_dir}/database"
        java.sql.DriverManager.getConnection(f"{url};create=true").close()
        try:
            yield url
        finally:
            # Derby signals a successful shutdown by raising an exception.
            with suppress(Py4JJavaError):
                java.sql.DriverManager.getConnection(f"{url};shutdown=true")
