"""Register a layer's tables in the Spark catalog so that any session can query them without this library.

Each table is exposed as a view over its current Parquet directories, replaced atomically whenever the table changes.
Views last as long as the catalog does: with a metastore, they are visible to every application that shares it.
"""

import os
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from instar.functions.sql import quote_identifier, quote_literal
from instar.runtime import files

NAMESPACE_FOLDER = "_namespace"


@dataclass(frozen=True)
class Namespace:
    """The catalog schema for the layer at `location`."""

    spark: SparkSession
    location: str
    name: str

    @staticmethod
    def of(spark: SparkSession, location: str) -> "Namespace | None":
        """Return the layer's registered namespace, or None if it has none."""
        entry = _open_name_registry(spark, location).latest()
        return Namespace(spark, location, entry["name"]) if entry else None

    @staticmethod
    def give(spark: SparkSession, location: str, name: str) -> None:
        """Register a layer's namespace so that subsequent writers keep its views up to date."""
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"a namespace takes only letters, digits and underscores, not {name!r}"
            )
        namespace = Namespace(spark, location, name)
        if Namespace.of(spark, location) != namespace:
            _open_name_registry(spark, location).add({"name": name})
        namespace._create()

    def point(self, table: str, schema: StructType, directories: list[str]) -> None:
        """Create or replace the table's view over the given directories."""
        self._create()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._qualified(table)} AS {self._query(schema, directories)}"
        )

    def forget(self, table: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self._qualified(table)}")

    def _create(self) -> None:
        # Use a dedicated empty directory so that dropping the schema can never delete table data.
        schema_location = quote_literal(
            files.qualify_path(self.spark, f"{self.location}/{NAMESPACE_FOLDER}/schema")
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(self.name)} LOCATION {schema_location}"
        )

    def _qualified(self, table: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"

    def _query(self, schema: StructType, directories: list[str]) -> str:
        """Build the view query with one scan per write still in use. Older writes may lack columns added later."""
        dirs_by_parent: dict[str, list[str]] = {}
        for directory in directories:
            parent, name = os.path.split(directory)
            dirs_by_parent.setdefault(parent, []).append(name)
        paths = [
            f"{files.qualify_path(self.spark, parent)}/{{{','.join(names)}}}"
            for parent, names in dirs_by_parent.items()
        ]
        scans = [
            f"{_build_select(schema, self.spark.read.parquet(path).columns)} FROM parquet.{quote_identifier(path)}"
            for path in paths
        ]
        return " UNION ALL ".join(scans) or f"{_build_select(schema, [])} WHERE false"


def _build_select(schema: StructType, existing_columns: list[str]) -> str:
    select_exprs = [
        (
            quote_identifier(field.name)
            if field.name in existing_columns
            else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        )
        for field in schema
    ]
    return f"SELECT {', '.join(select_exprs)}"


def _open_name_registry(spark: SparkSession, location: str) -> files.VersionedJsonStore:
    return files.VersionedJsonStore(spark, f"{location}/{NAMESPACE_FOLDER}/names")
