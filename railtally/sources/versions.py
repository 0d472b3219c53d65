"""The version log of a table's committed writes.

Each commit adds a small JSON file under the next version number, so writes are ordered by commit
time and two writers cannot claim the same version. Each file lists the latest writes and links to
the file with the preceding ones, so a reader opens one file per few hundred writes.
"""

import json
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

from railtally.workspace import hadoop_path, escape_glob

WRITES_PER_FILE = 256


class TableWrite(NamedTuple):
    """Metadata for a directory of Parquet files. ``as_of`` is its position in the table history,
    and ``days`` maps each partition to the min and max date its rows cover, if tracked.
    """

    folder: str
    kind: str
    as_of: int
    days: dict[str, list[str]]


class TableVersion(NamedTuple):
    """A table version whose ``writes`` follow those of version ``earlier``. ``delivered`` maps each
    writer to its last committed sequence number."""

    number: int
    earlier: int
    writes: list[TableWrite]
    delivered: dict[str, int]


class VersionLog:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._last_seen = 0

    def latest(self) -> TableVersion:
        number = self._last_seen
        if not self._exists(number) or self._exists(number + 1):
            file_system, pattern = hadoop_path(
                self.spark, f"{escape_glob(self.folder)}/_*.json"
            )
            files = file_system.globStatus(pattern)
            number = int(files[-1].getPath().getName()[1:-5]) if files else 0
        self._last_seen = number
        return self._read(number)

    def writes_of(self, version: TableVersion) -> Iterator[TableWrite]:
        """Yield all active writes of ``version``, newest first."""
        while version.number:
            yield from reversed(version.writes)
            version = self._read(version.earlier)

    def commit(self, update_fn: Callable[[TableVersion], TableVersion | None]) -> bool:
        """Apply ``update_fn`` to the latest version and commit the result, unless it is None.

        If another writer commits first, ``update_fn`` is retried against that writer's version.
        """
        while new_version := update_fn(self.latest()):
            if create_once(
                self.spark, self._location(new_version.number), json.dumps(new_version)
            ):
                self._last_seen = new_version.number
                return True
        return False

    def _read(self, number: int) -> TableVersion:
        if not number:
            return TableVersion(0, 0, [], {})
        version = TableVersion(
            *json.loads(read_text(self.spark, self._location(number)))
        )
        return version._replace(writes=[TableWrite(*write) for write in version.writes])

    def _exists(self, number: int) -> bool:
        file_system, path = hadoop_path(self.spark, self._location(number))
        return file_system.exists(path)

    def _location(self, number: int) -> str:
        return f"{self.folder}/_{number:012d}.json"


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def create_once(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a small file if it does not exist. Return whether it was created."""
    file_system, path = hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    try:
        if file_system.getScheme() != "file":
            return not file_system.exists(path) and file_system.rename(temp_path, path)
        # A local rename would overwrite another writer's file. A hard link fails instead.
        os.link(*(file_system.pathToFile(p).getPath() for p in (temp_path, path)))
        return True
    except FileExistsError:
        return False
    finally:
        file_system.delete(temp_path, False)
