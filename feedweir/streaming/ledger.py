"""Incremental sync that applies each batch exactly once across runs on one output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.distributed.joins import join_lookup
from feedweir.frames import with_columns
from feedweir.operators.sync import ValidatedBatches
from feedweir.operators.updating import (
    build_id_bitmap,
    get_latest_updates,
    update_open_records,
)
from feedweir.sources.store import TableChange, OutputStore
from feedweir.streaming.spans import BATCHES_PER_BUCKET, batch_bucket_expr, batch_span

# The ledger has only one row per batch, so its buckets cover more batches than those of feed rows.
_BATCHES_PER_LEDGER_BUCKET = 16 * BATCHES_PER_BUCKET


def read_current_target(store: OutputStore) -> DataFrame:
    """Read the ``target`` table from ``store`` with any pending updates applied."""
    if not store.has("pending_updates"):
        return store.read("target")
    return update_open_records(store.read("target"), store.read("pending_updates"))


class LedgeredSync:
    """Keeps ``target``, ``rejects`` and a ``ledger`` of processed batches consistent in ``store``.

    The ledger holds each batch's summary, including failures. All tables of a run are committed
    atomically, so an interrupted run never leaves a batch partially applied. Each target row records
    the batch that wrote it, so a late batch never overwrites one with a higher id.

    Rewriting a large target for every small micro-batch is wasteful. With ``rewrite_every`` above 1,
    updates are buffered in ``pending_updates`` until that many runs have passed or :meth:`flush` is
    called. :func:`read_current_target` merges them on read.
    """

    def __init__(
        self, store: OutputStore, initial_target: DataFrame, rewrite_every: int = 1
    ):
        self.store = store
        self._initial_target = initial_target
        self._rewrite_every = rewrite_every

    def unfinished(self, df: DataFrame, is_increment: bool = False) -> DataFrame:
        """Return the rows of ``df`` whose batch is not in the ledger.

        With ``is_increment``, ``df`` is evaluated eagerly to prune the ledger's buckets.
        """
        if not self.store.has("ledger"):
            return df
        if is_increment:
            ledger = self.store.read("ledger", beside=df).filter(batch_span(df))
        else:
            ledger = self.store.read("ledger")
        return join_lookup(df, ledger.select("batch_id"), "batch_id", "anti")

    def finish(self, validated: ValidatedBatches) -> None:
        """Apply the validated batches and record them in the ledger under the next ``run`` number."""
        store = self.store
        if store.has("ledger") and validated.is_empty():
            return
        pending_runs = store.changes("pending_updates") + 1
        should_defer = store.has("target_ids") and pending_runs < self._rewrite_every
        target_ids, changes = (
            self._defer(validated.updates)
            if should_defer
            else self._rewrite(validated.updates)
        )
        run_number = store.changes("ledger") + 1
        entries = with_columns(
            validated.summary_by_bitmap(target_ids), run=f"{run_number}"
        )
        store.publish(
            {
                **changes,
                "ledger": TableChange(
                    entries,
                    append=True,
                    shelf=batch_bucket_expr(_BATCHES_PER_LEDGER_BUCKET),
                ),
                "rejects": TableChange(validated.rejects, append=True),
            }
        )

    def flush(self) -> None:
        """Write any pending updates into the target."""
        if self.store.has("pending_updates"):
            self.store.publish(
                {"target": read_current_target(self.store), "pending_updates": None}
            )

    def _defer(self, updates: DataFrame) -> tuple[DataFrame, dict]:
        """Return the stored id bitmap and changes that buffer ``updates``, without reading the target."""
        pending = TableChange(get_latest_updates(updates), append=True)
        return self.store.read("target_ids"), {"pending_updates": pending}

    def _rewrite(self, updates: DataFrame) -> tuple[DataFrame, dict]:
        """Return the target's id bitmap and changes that rewrite the whole target."""
        target = (
            read_current_target(self.store)
            if self.store.has("target")
            else self._initial_target
        )
        target_ids = build_id_bitmap(target)
        return target_ids, {
            "target": update_open_records(target, updates),
            "target_ids": target_ids if self._rewrite_every > 1 else None,
            "pending_updates": None,
        }
