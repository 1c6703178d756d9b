"""The transaction log: numbered version files that list a table's data directories."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql.types import StructType

from molinete.errors import LoadRejectedError
from molinete.warehouse.fold import Fold
from molinete.warehouse.folder import Folder

VERSIONS = "versions"


class Batch(NamedTuple):
    """The idempotency key of a write. Batch numbers increase monotonically per source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot. Version 0 means the table does not exist yet."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: Sequence[str] = ()
    batches: dict[str, int] = field(default_factory=dict)
    day_column: str | None = None

    pending: Sequence[str] = ()
    n_pending: int = 0
    fold: Fold | None = None
    """Merge-on-read state: the pending changes' directories, row count and merge rule."""

    made_from: Sequence[str] = ()
    """The source table's directories as of the last incremental refresh."""

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number

    def emptied(self) -> Version:
        return Version(self.number, batches=self.batches)


class VersionLog:
    """Reads and commits table versions.

    Version numbers have no gaps, so exponential search finds the latest without listing files.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder, self._known = folder, Version()

    def newest(self) -> Version:
        number, stride = self._known.number, 1
        while self._folder.exists(_get_version_path(number + stride)):
            number, stride = number + stride, 2 * stride
        while stride := stride // 2:
            number += stride * self._folder.exists(_get_version_path(number + stride))
        if number != self._known.number:
            metadata = json.loads(self._folder.read_text(_get_version_path(number)))
            metadata["schema"] = StructType.fromJson(metadata["schema"])
            metadata["fold"] = metadata["fold"] and Fold(*metadata["fold"])
            self._known = Version(**metadata)
        return self._known

    def publish(self, base: Version, batch: Batch | None, **changes: Any) -> Version:
        batches = (
            {**base.batches, batch.source: batch.number} if batch else base.batches
        )
        version = replace(base, number=base.number + 1, batches=batches, **changes)
        text = json.dumps(
            {**vars(version), "schema": version.schema.jsonValue()}, indent=1
        )
        if not self._folder.create_text(_get_version_path(version.number), text):
            raise LoadRejectedError(
                f"another job changed {self._folder.path} in the meantime"
            )
        return version


def _get_version_path(number: int) -> str:
    return f"{VERSIONS}/{number:010d}.json"
