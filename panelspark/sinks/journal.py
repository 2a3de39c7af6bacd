"""Small JSON records written atomically to any file system that Spark can write to."""

import json
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from panelspark.filesystem import get_filesystem_and_path


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has published an entry since this writer's last read."""


class Journal:
    """A directory of numbered JSON entries, where the highest number is current. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files, self._folder = get_filesystem_and_path(spark, path)
        self._seen = (0, b"{}")

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest entry's number and content, or `(0, {})` if the journal is empty.

        Entry numbers are contiguous, so this uses exponential search from the cached entry. The directory is
        never listed, and no entry is read twice.
        """
        (cached_number, content), step = self._seen, 1
        number = cached_number
        while self._files.exists(self._entry(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step * self._files.exists(self._entry(number + step))
        if number > cached_number:
            with closing(self._files.open(self._entry(number))) as stream:
                content = stream.readAllBytes()
            self._seen = (number, content)
        return number, json.loads(content)

    def add(self, entry: dict[str, Any]) -> None:
        """Append the entry with the next sequence number."""
        self.publish(self.latest()[0] + 1, entry)

    def publish(self, number: int, entry: dict[str, Any]) -> None:
        """Write the entry to a temporary file, then commit it under `number` with a single rename."""
        temp_path = self._folder.suffix(f"/{uuid.uuid4().hex}.draft")
        content = json.dumps(entry).encode()
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content)
        target_path = self._entry(number)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise ConcurrentWriteError(
                f"{target_path.toString()} was published by another writer"
            )
        self._seen = (number, content)

    def _entry(self, number: int) -> JavaObject:
        return self._folder.suffix(f"/{number:012d}.json")
