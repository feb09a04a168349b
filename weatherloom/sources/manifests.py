"""Versioned JSON manifests that list a table's data directories."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from weatherloom.sources.storage import Folder


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to the table since this job opened it."""


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. Version 0 represents a table with no commits.

    Attributes:
        grain: Partition granularity of a date-partitioned table.
        folders: Partition directories, relative to the table root.
        marks: Properties committed atomically with the data, such as a stream's last batch.
        changed_days: Dates whose rows may differ from the previous version, or None if any row may differ.
    """

    version: int = 0
    grain: str | None = None
    folders: list[str] = field(default_factory=list)
    marks: dict[str, object] = field(default_factory=dict)
    changed_days: list[str | None] | None = None

    @classmethod
    def load(cls, manifest_dir: Folder, version: int | None = None) -> Manifest:
        """Load the manifest for ``version``, defaulting to the latest."""
        file_name = (
            manifest_dir.find_last("*.json") if version is None else _file_name(version)
        )
        return (
            cls(**json.loads(manifest_dir.read_text(file_name))) if file_name else cls()
        )

    def newest(self, manifest_dir: Folder) -> Manifest:
        """Return the latest manifest, probing forward from this version to avoid listing the full history."""
        version = self.version
        while manifest_dir.has(_file_name(version + 1)):
            version += 1
        return self if version == self.version else Manifest.load(manifest_dir, version)

    def save(self, manifest_dir: Folder) -> None:
        """Commit this manifest. Raises ``ConcurrentWriteError`` if its version already exists."""
        try:
            manifest_dir.create_text(
                _file_name(self.version), json.dumps(asdict(self), indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{manifest_dir.path} already has a version {self.version}."
            ) from error


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
