"""Read the input tables with their declared schemas. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedweir.functions.expressions import string_literal
from feedweir.schema import SCHEMAS
from feedweir.session import configure

# Either a directory containing `<table>.parquet` for each table, or a mapping from table name to
# a Parquet path or a DataFrame from any other source.
Inputs = str | Mapping[str, str | DataFrame]


def _lazy_table(name: str) -> cached_property[DataFrame]:
    return cached_property(lambda tables: tables.read(name))


class Tables:
    """The input tables at ``inputs``, loaded lazily. Also implements :class:`Catalog`."""

    batches = _lazy_table("batches")
    responses = _lazy_table("responses")
    feed = _lazy_table("feed")
    direct_records = _lazy_table("direct_records")
    target = _lazy_table("target_records")
    contracts = _lazy_table("db_contracts")
    schemas = _lazy_table("cat_schemas")
    table_types = _lazy_table("cat_table_types")
    types = _lazy_table("cat_types")
    columns = _lazy_table("cat_columns")
    procedures = _lazy_table("cat_procedures")
    parameters = _lazy_table("cat_parameters")

    def __init__(self, spark: SparkSession, inputs: Inputs):
        self._spark = configure(spark)
        self._inputs = inputs

    def read(self, name: str) -> DataFrame:
        """Read table ``name`` with its declared schema."""
        inputs = self._inputs
        source = (
            inputs[name] if isinstance(inputs, Mapping) else f"{inputs}/{name}.parquet"
        )
        if isinstance(source, DataFrame):
            return source.to(StructType.fromDDL(SCHEMAS[name]))
        return self._spark.read.schema(SCHEMAS[name]).parquet(source)

    def calls(self, kind: str) -> DataFrame:
        """Return the logged calls of one kind: ``fetch``, ``feed`` or ``direct``."""
        return self.batches.filter(f"kind = {string_literal(kind)}")
