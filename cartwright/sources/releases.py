"""Release files: small manifests that list the data directories of each published table.

Parquet has no multi-table transactions, so a job writes its data to new directories first and
commits the next release file last. Readers use the latest release, which makes all of a job's
changes visible atomically.
"""

import json
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from cartwright.model.table import Table, fields
from cartwright.sources.files import StorageFolder


@dataclass(frozen=True)
class Published:
    """A table's manifest entry: its schema and its directories in the warehouse, oldest first.

    A row in ``updates`` replaces or deletes any earlier row with the same key. ``version`` changes
    whenever the data may have changed. For a derived table, ``built_from`` records the versions of
    the upstream tables it was built from.
    """

    columns: dict[str, str]
    key: list[str]
    partition_by: list[str]
    file_format: str
    parts: list[str]
    version: str
    updates: list[str] = field(default_factory=list)
    has_removals: bool = False
    built_from: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, table: Table, parts: list[str]) -> "Published":
        """Create a new version of the table containing only the given parts."""
        return cls(
            columns=table.columns,
            key=list(table.key),
            partition_by=list(table.partition_by),
            file_format=table.file_format,
            parts=parts,
            version=uuid4().hex,
        )

    def with_part(self, part: str) -> "Published":
        """Return a new version with an additional part of appended rows."""
        return replace(self, parts=[*self.parts, part], version=uuid4().hex)

    def with_update(self, part: str, has_tombstones: bool) -> "Published":
        """Return a new version with an additional update part of upserts or deletes."""
        updates = [*self.updates, part]
        has_removals = self.has_removals or has_tombstones
        return replace(
            self, updates=updates, has_removals=has_removals, version=uuid4().hex
        )

    def as_table(self, name: str) -> Table:
        """Return a table definition for reading and rewriting, without validation rules."""
        return Table(
            name,
            fields(**self.columns),
            key=tuple(self.key),
            partition_by=tuple(self.partition_by),
            file_format=self.file_format,
        )


@dataclass(frozen=True)
class Release:
    """A snapshot of a warehouse. A directory with nothing published is at release 0.

    Unlisted tables are inherited from the ``source`` directory, if there is one. ``marks`` records
    the progress of restartable jobs.
    """

    source: str | None = None
    number: int = 0
    tables: dict[str, Published] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


def find_latest_release(folder: StorageFolder) -> Release:
    """Return the latest release. Numbers are contiguous, so binary search avoids a file listing."""
    low, high = 0, 1
    while folder.holds(_release_file_name(high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        if folder.holds(_release_file_name(mid)):
            low = mid
        else:
            high = mid
    if not low:
        return Release()

    manifest = json.loads(folder.read_text(_release_file_name(low)))
    tables = {
        name: Published(**entry) for name, entry in manifest.pop("tables").items()
    }
    return Release(**manifest, tables=tables)


def commit_release(folder: StorageFolder, release: Release) -> None:
    """Commit the release; raise ``FileExistsError`` if a concurrent writer committed first."""
    folder.create_file(
        _release_file_name(release.number),
        json.dumps(asdict(release), indent=2).encode(),
    )


def _release_file_name(number: int) -> str:
    return f"_releases/{number:012d}.json"
