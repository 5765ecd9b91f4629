"""Load the typed staging table in an output folder or a database."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedweir.frames import alias_aggregates
from feedweir.functions.text import exceeds_utf16_length
from feedweir.schema import (
    MAX_NAME_LENGTH,
    MAX_STATUS_LENGTH,
    STAGING_COLUMNS,
    StagingColumn,
)
from feedweir.sources.store import TableChange, OutputStore

_COLUMNS = (StagingColumn("batch_id", "batch_id", "BIGINT", "bigint"), *STAGING_COLUMNS)
_MAX_LENGTHS = {"name": MAX_NAME_LENGTH, "status": MAX_STATUS_LENGTH}


def to_staging_rows(staged_df: DataFrame) -> DataFrame:
    """Select ``batch_id`` and the five staging columns, non-null and with ``declaration`` metadata.

    Evaluation fails on the first value that is null, too long, or cannot be cast losslessly.
    """
    checked_columns = [
        expr(_checked_cast_expr(column)).alias(
            column.name, metadata={"declaration": column.declaration}
        )
        for column in _COLUMNS
    ]
    return staged_df.select(checked_columns)


def write_records(
    staged_df: DataFrame,
    destination: str | None,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Bulk-load staged rows, then read back and return the full staging table.

    The load is atomic: it fails if any row violates the declared schema. Reloading a batch replaces
    its existing rows.

    For a file format, ``destination`` is an output folder, whose commit records the declaration.
    For ``jdbc`` it is a table name and ``options`` are Spark's JDBC options, such as ``url``. The
    table is created with the staging types if it does not exist.
    """
    spark = staged_df.sparkSession
    df = to_staging_rows(staged_df)
    if format != "jdbc":
        change = TableChange(df, keys=["batch_id"], format=format)
        return OutputStore(spark, destination).save("staging", change)
    _replace_batches(df, destination, options)
    return spark.read.load(format="jdbc", dbtable=destination, **options)


def compute_control_totals(staging_df: DataFrame) -> DataFrame:
    """Compute per-batch control totals to detect missing rows or truncated strings in staging."""
    return staging_df.groupBy("batch_id").agg(
        *alias_aggregates(
            staged="count(*)",
            id_sum="sum(Id)",
            value_sum="sum(CAST(Value AS DECIMAL(18,2)))",
            name_bytes="sum(octet_length(Name))",
            status_bytes="sum(octet_length(Status))",
            latest_update="max(UpdatedAt)",
        )
    )


def _checked_cast_expr(column: StagingColumn) -> str:
    """Build a checked SQL cast. The unreachable final fallback makes the result non-nullable."""
    if max_length := _MAX_LENGTHS.get(column.field):
        target_type = "STRING"
        is_invalid = exceeds_utf16_length(column.field, max_length)
    else:
        target_type = column.spark_type
        is_invalid = f"try_cast({column.field} AS {target_type}) <> {column.field}"
    error_template = f"Record %s of batch %s does not fit {column.declaration}"
    return f"""coalesce(
        IF({is_invalid}, NULL, try_cast({column.field} AS {target_type})),
        raise_error(format_string('{error_template}', id, batch_id)),
        {"timestamp_micros(0)" if target_type == "TIMESTAMP" else f"CAST(0Y AS {target_type})"})"""


def _replace_batches(df: DataFrame, table: str, options: Mapping[str, str]) -> None:
    """Load ``df`` into a temporary table, then replace its batches in ``table`` in one transaction.

    Tasks commit independently and may be retried, so only that transaction modifies ``table``.
    """
    jvm = df.sparkSession._jvm
    temp_table = f"{table}_load_{uuid.uuid4().hex[:8]}"
    column_types = ", ".join(
        f"{column.name} {column.spark_type}" for column in STAGING_COLUMNS
    )
    dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(options["url"])
    batch_col = dialect.quoteIdentifier("batch_id")
    columns = ", ".join(map(dialect.quoteIdentifier, df.columns))
    properties = jvm.java.util.Properties()
    properties.putAll(dict(options))

    def append(source_df: DataFrame, name: str) -> None:
        writer = source_df.write.options(
            dbtable=name, createTableColumnTypes=column_types, **options
        )
        writer.save(format="jdbc", mode="append")

    for name in (table, temp_table):
        append(df.limit(0), name)
    with closing(
        jvm.java.sql.DriverManager.getConnection(options["url"], properties)
    ) as connection:
        connection.setAutoCommit(False)
        execute = connection.createStatement().executeUpdate
        try:
            append(df, temp_table)
            execute(
                f"DELETE FROM {table} WHERE {batch_col} IN (SELECT {batch_col} FROM {temp_table})"
            )
            execute(
                f"INSERT INTO {table} ({columns}) SELECT DISTINCT {columns} FROM {temp_table}"
            )
            connection.commit()
        finally:
            connection.rollback()
            execute(f"DROP TABLE {temp_table}")
            connection.commit()
