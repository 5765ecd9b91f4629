"""Validated, update-only synchronisation of record feeds into a table, on Apache Spark."""

import sys

from pyspark import cloudpickle

from feedweir.operators.sync import SyncResult, sync_records
from feedweir.session import build_session
from feedweir.sources.store import OutputStore

__all__ = ["OutputStore", "SyncResult", "build_session", "sync_records"]
__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so this package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
