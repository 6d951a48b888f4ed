"""Manifests: small, versioned metadata files that list a table's data folders.

Spark's overwrite mode deletes old files before the new ones are committed, so an interrupted job
loses data. Instead, each change is written to a new folder and committed by publishing the next manifest.
Readers see a consistent snapshot, and a failed write leaves only an orphaned folder.
"""

import json
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import SparkSession

from visitcast.sources.filesystem import Folder


class Load(NamedTuple):
    """An idempotency key for a batch of rows, which lets a table skip replayed batches.

    Each source assigns monotonically increasing numbers, like streaming batch IDs.
    """

    source: str
    number: int = 0


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. Version 0 represents the table before its first write."""

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)

    def has(self, load: Load | None) -> bool:
        """Return whether the load has been committed as of this version."""
        return (
            load is not None
            and load.source in self.loads
            and load.number <= self.loads[load.source]
        )


class ManifestLog:
    """A table's commit log of manifests. Supports one writer at a time; publishing from a stale version fails."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._newest = Manifest()

    def newest(self) -> Manifest:
        """Return the latest published manifest, listing the folder only if the cached one may be stale."""
        if not self._newest.version or self._folder.has(
            _format_file_name(self._newest.version + 1)
        ):
            if file_names := [
                name for name in self._folder.names() if name.endswith(".json")
            ]:
                self._newest = self.at(int(file_names[-1].removesuffix(".json")))
        return self._newest

    def at(self, version: int) -> Manifest:
        """Read the manifest for the given version."""
        return Manifest(
            **json.loads(self._folder.read_text(_format_file_name(version)))
        )

    def publish(self, current: Manifest, **changes) -> Manifest:
        """Apply ``changes`` to a copy of ``current`` and publish it as the next version."""
        next_manifest = replace(current, version=current.version + 1, **changes)
        self._folder.publish_text(
            _format_file_name(next_manifest.version), json.dumps(asdict(next_manifest))
        )
        self._newest = next_manifest
        return next_manifest


def _format_file_name(version: int) -> str:
    return f"{version:012d}.json"
