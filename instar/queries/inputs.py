"""Access to the input tables in a directory or in a data lake built by the jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from instar.operators.facets import resolve_labels
from instar.operators.stages import compute_chain_ranks
from instar.schemas import TABLE_SCHEMAS
from instar.sources.catalog import read_input


class InputTables:
    """Lazily load each table in `schemas.TABLE_SCHEMAS` as an attribute. Only accessed tables need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        table = self.__dict__[name] = read_input(self._spark, self._folder, name)
        return table

    @cached_property
    def labels(self) -> DataFrame:
        return resolve_labels(self.entity_facets, self.facet_labels)

    @cached_property
    def ranks(self) -> DataFrame:
        return compute_chain_ranks(self.labels, self.level_ranks)
