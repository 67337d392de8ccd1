"""A versioned table that supports concurrent reads during updates."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from staywise.sources.storage import Store, UnfinishedTableError

_MAX_CHANGE_SETS = 100
_LAST_FULL_VERSION = "_last_whole"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table of numbered versions, each a full snapshot or a change set.

    ``merge`` must reduce rows to one per key, regardless of their order or any duplicates.
    Committed versions are immutable, so a failed update leaves the previous table readable.
    Only one job may write at a time. Versions before the latest full snapshot are no longer read
    or listed, and are left for the storage retention policy to expire.
    """

    store: Store
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows.distinct()

    def read(self) -> DataFrame:
        """Read the current table, merging any change sets into the latest full snapshot."""
        versions = self._current_parts()
        if not versions:
            raise UnfinishedTableError(
                f"nothing has been published in {self.store.root}"
            )
        df = self.store.read(*versions)
        return df if len(versions) == 1 else self.merge(df)

    def publish(self, table: DataFrame) -> None:
        """Replace the table with a new full snapshot, which may be derived from the previous one."""
        name = self._next_name("whole")
        self.store.write(name, table)
        self.store.write_note(_LAST_FULL_VERSION, name)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows`` at a cost proportional to their size rather than the table's.

        Only a change set is written. The table is compacted once the change sets reach
        ``_MAX_CHANGE_SETS`` in number or the full snapshot in total size.
        """
        if not self._current_parts():
            self.publish(self.merge(rows))
            return
        self.store.write(self._next_name("changes"), self.merge(rows))
        snapshot_size, *change_sizes = map(self.store.size, self._current_parts())
        if sum(change_sizes) >= snapshot_size or len(change_sizes) >= _MAX_CHANGE_SETS:
            self.compact()

    def compact(self) -> None:
        """Rewrite the current table as a full snapshot so that reads are a plain scan."""
        if len(self._current_parts()) > 1:
            self.publish(self.read())

    def _current_parts(self) -> list[str]:
        """Return the names of the latest full snapshot and its subsequent change sets.

        Versions are probed sequentially from the snapshot named in the pointer file, which may be
        stale. All versions are listed only if the pointer file or its snapshot is missing.
        """
        versions = self.store.finished(
            self.store.read_note(_LAST_FULL_VERSION)
        ) or self.store.finished("v*")
        while versions and (
            next_versions := self.store.finished(
                _next_version_name(versions, "{whole,changes}")
            )
        ):
            versions += next_versions
        latest_snapshot = max(
            (name for name in versions if name.endswith("whole")), default=""
        )
        return [name for name in versions if name >= latest_snapshot]

    def _next_name(self, kind: str) -> str:
        return _next_version_name(self._current_parts(), kind)


def _next_version_name(versions: list[str], kind: str) -> str:
    """Return the name of the version that follows the last entry in ``versions``."""
    last_version = int(versions[-1][1:].partition("-")[0]) if versions else 0
    return f"v{last_version + 1:09d}-{kind}"
