"""Predefined jobs that run on the input tables.

Each job takes a Spark session and the location of its inputs, and returns a DataFrame. Jobs that
write tables also take an ``output`` directory, where the tables are published together. It defaults
to a new directory under ``spark.checkpoint.dir``. Jobs that timestamp records take a
``run_time``.
"""

from datetime import UTC, datetime

# Jobs never read the system clock, so reruns are deterministic. Schedulers pass their own run time.
DEFAULT_RUN_TIME = datetime(2025, 1, 1, tzinfo=UTC)
