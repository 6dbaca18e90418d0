"""Merge-on-read tables: each batch appends only its delta, regardless of table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyroad.sources.store import PartitionFilter, Store, Table, every_part


@dataclass(frozen=True)
class Journal:
    """A table of appended ``entries`` and a ``fold`` function that merges them into the current state.

    Merged rows are valid entries themselves, so compacting a subset of entries does not change the result.
    """

    entries: Table
    fold: Callable[[DataFrame], DataFrame]

    def read(self, store: Store) -> DataFrame:
        """Merge the stored entries and return the current state."""
        return self.fold(store.read(self.entries)).select(*self.entries.columns)

    def compact(
        self, store: Store, partition_filter: PartitionFilter = every_part
    ) -> None:
        """Replace the entries in the selected partitions with their merged rows to speed up reads."""
        with store.release() as release:
            if release.folders(self.entries, partition_filter):
                release.replace(
                    self.entries,
                    self.fold(release.read(self.entries, partition_filter)),
                    partition_filter,
                )
