"""Version tracking that records the latest change to each line across batches.

Version tables are append-only, so a batch writes at most its own rows. Readers select the latest change
per line, and superseded changes are dropped when the table is compacted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from starhaul.operators.changes import LINE_ID, latest_changes
from starhaul.operators.joins import lookup, filter_by_ids
from starhaul.session import work_table
from starhaul.sources.warehouse import Draft


def append_versions(draft: Draft, table: str, changes: DataFrame) -> None:
    """Append changes, keeping deletes as tombstones so that a late-arriving older change cannot restore the line."""
    draft.append(table, changes, condense=latest_changes)


def clear_versions(draft: Draft, table: str) -> None:
    """Truncate a version or batch tracking table, if it exists, after a full reload."""
    if draft.has(table):
        draft.replace(table, draft.read(table).limit(0))


@dataclass(frozen=True)
class VersionMerge:
    """A planned merge of a batch into a version table: incoming ``winners`` supersede the stored ``losers``."""

    draft: Draft
    table: str
    winners: DataFrame
    losers: DataFrame

    @classmethod
    def plan(cls, draft: Draft, table: str, changes: DataFrame) -> "VersionMerge":
        """Plan the merge by comparing ``changes`` with the stored versions of the same lines."""
        existing = (
            filter_by_ids(draft.read(table), changes.select(LINE_ID))
            if draft.has(table)
            else changes.limit(0)
        )
        stored = latest_changes(existing).select(
            LINE_ID, struct(*changes.columns).alias("stored")
        )
        candidates = latest_changes(changes).join(stored, LINE_ID, "left")
        is_newer = "stored IS NULL OR (changed_at, change_id) > (stored.changed_at, stored.change_id)"
        accepted = work_table(candidates.filter(is_newer))
        superseded = accepted.filter("stored IS NOT NULL").select("stored.*")
        return cls(draft, table, accepted.select(*changes.columns), superseded)

    def winning(self, changes: DataFrame) -> DataFrame:
        """Filter ``changes`` to those in ``winners``, preserving all columns and any duplicates."""
        join_keys = [LINE_ID, "change_id"]
        return lookup(changes, self.winners.select(*join_keys), join_keys, "left_semi")

    def store(self) -> None:
        """Append ``winners`` to the draft's version table."""
        append_versions(self.draft, self.table, self.winners)
