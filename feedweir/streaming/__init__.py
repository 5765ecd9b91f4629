"""Structured Streaming jobs that incrementally maintain tables in an output directory.

Rows can arrive weeks late and must still be counted, so no job uses a watermark. Response jobs keep
one small entry per call in Spark's state store. Feed jobs handle far more rows, so they keep their
state in Parquet and read back only what a micro-batch can affect.

Every job commits a micro-batch's tables atomically and is idempotent if the micro-batch is
reprocessed. Results therefore do not depend on arrival order or restarts.
"""
