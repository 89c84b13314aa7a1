"""Incremental batch upserts into a table that holds the latest rows for each key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.functions.sql_text import quote_identifiers, quote_identifier
from prepwright.operators.columns import select_columns
from prepwright.operators.joins import SideTable, latest_per_key
from prepwright.sources.stored import StoredTable

MAX_PENDING_SHARE = 0.5
MAX_PENDING_BATCHES = 200


@dataclass(frozen=True)
class LatestRowsTable:
    """A merge-on-read table of the latest rows for each key.

    Rows with a later ``at`` replace the key's existing rows, ties are appended, and older rows are ignored.

    To avoid a full rewrite for every small batch, batches are appended as deltas and merged on read.
    Once the pending deltas reach half the base table's size or ``MAX_PENDING_BATCHES``, the next upsert
    compacts them into a new base version.
    """

    table: StoredTable
    key: Sequence[str]
    at: str

    def upsert(self, changes: DataFrame, batch_id: str | int) -> None:
        """Upsert a batch's ``latest_per_key`` rows. Does nothing if ``batch_id`` has already been applied."""
        if self.table.has_batch(batch_id):
            return
        if not self.table.exists():
            self.table.replace(changes, batch_id)
        elif self._is_merge_due():
            self.table.replace(
                latest_per_key(
                    self.table.read().unionByName(changes), self.key, self.at
                ),
                batch_id,
            )
        else:
            self.table.append(changes, batch_id)

    def read(self) -> DataFrame:
        """Return the latest rows per key. Avoids shuffling the table when the pending deltas update few keys."""
        df = self.table.read()
        if len(self.table.paths()) == 1:
            return df
        updated_keys = SideTable.of(
            select_columns(self.table.read(slice(1, None)), self.key).distinct()
        )
        if not updated_keys.is_small:
            return latest_per_key(df, self.key, self.at)
        updated_groups = updated_keys.attach_to(df, self.key, "inner").groupBy(
            *quote_identifiers(self.key)
        )
        latest_timestamps = SideTable.of(
            updated_groups.agg(F.max(quote_identifier(self.at)).alias("_newest"))
        )
        return (
            latest_timestamps.attach_to(df, self.key)
            .filter(f"_newest IS NULL OR _newest = {quote_identifier(self.at)}")
            .drop("_newest")
        )

    def _is_merge_due(self) -> bool:
        base_size, *delta_sizes = self.table.sizes()
        return (
            len(delta_sizes) >= MAX_PENDING_BATCHES
            or sum(delta_sizes) >= MAX_PENDING_SHARE * base_size
        )
