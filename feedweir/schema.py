"""Schemas for the input tables, records and the staging table."""

from __future__ import annotations

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

SCHEMAS = {
    "batches": """
        batch_id BIGINT, kind STRING, source_id BIGINT, requested_at TIMESTAMP,
        contract_id BIGINT, url STRING, headers ARRAY<STRUCT<name: STRING, value: STRING>>""",
    "responses": """
        batch_id BIGINT, body STRING, error_code STRING, http_status INT, status_text STRING,
        received_at TIMESTAMP""",
    "feed": """
        batch_id BIGINT, pos BIGINT, id STRING, name STRING, value STRING, status STRING,
        last_modified STRING, received_at TIMESTAMP""",
    "direct_records": """
        batch_id BIGINT, pos BIGINT, id STRING, name STRING, value STRING, status STRING,
        updated_at TIMESTAMP""",
    "target_records": """
        id BIGINT, name STRING, value DECIMAL(10,2), status STRING, updated_at TIMESTAMP,
        is_open BOOLEAN""",
    "db_contracts": """
        contract_id BIGINT, db_id BIGINT, type_name STRING, proc_name STRING, param_name STRING""",
    "cat_schemas": "db_id BIGINT, schema_id BIGINT, name STRING",
    "cat_table_types": """
        db_id BIGINT, type_table_object_id BIGINT, schema_id BIGINT, name STRING,
        is_user_defined BOOLEAN, user_type_id BIGINT""",
    "cat_types": "db_id BIGINT, user_type_id BIGINT, name STRING",
    "cat_columns": """
        db_id BIGINT, object_id BIGINT, column_id BIGINT, name STRING, user_type_id BIGINT,
        max_length INT, precision INT, scale INT, is_nullable BOOLEAN""",
    "cat_procedures": "db_id BIGINT, object_id BIGINT, name STRING, schema_id BIGINT",
    "cat_parameters": """
        db_id BIGINT, object_id BIGINT, name STRING, user_type_id BIGINT, max_length INT,
        is_readonly BOOLEAN""",
}

# Deduplication key for input rows: rows with the same key are duplicates.
ROW_KEY = ("batch_id", "pos")

# Fields overwritten by an update. The content fields exclude the timestamp.
CONTENT_FIELDS = ("name", "value", "status")
FIELDS = (*CONTENT_FIELDS, "updated_at")

# Unparsed feed fields, preserved in the reject tables.
RAW_FIELDS = ("raw_id", "raw_name", "raw_value", "raw_status", "raw_last_modified")

# Staging column limits. Lengths are in UTF-16 code units.
MAX_NAME_LENGTH = 255
MAX_STATUS_LENGTH = 50
VALUE_TYPE = "DECIMAL(10,2)"


class StagingColumn(NamedTuple):
    """A staging column with its source record field and its Spark and database types."""

    name: str
    field: str
    spark_type: str
    database_type: str

    @property
    def declaration(self) -> str:
        return f"[{self.name}] {self.database_type} NOT NULL"


# The five columns that the database's update procedure expects, in order. None may be null.
STAGING_COLUMNS = (
    StagingColumn("Id", "id", "INT", "int"),
    StagingColumn(
        "Name", "name", f"VARCHAR({MAX_NAME_LENGTH})", f"nvarchar({MAX_NAME_LENGTH})"
    ),
    StagingColumn("Value", "value", VALUE_TYPE, VALUE_TYPE.lower()),
    StagingColumn(
        "Status",
        "status",
        f"VARCHAR({MAX_STATUS_LENGTH})",
        f"nvarchar({MAX_STATUS_LENGTH})",
    ),
    StagingColumn("UpdatedAt", "updated_at", "TIMESTAMP", "datetime2"),
)


class Catalog(Protocol):
    """Snapshots of six system catalog views. All IDs are scoped to their ``db_id``."""

    schemas: DataFrame
    table_types: DataFrame
    types: DataFrame
    columns: DataFrame
    procedures: DataFrame
    parameters: DataFrame
