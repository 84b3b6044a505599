"""A crash-safe commit log that works on any file system Spark can write to."""

import json
import re
import uuid
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession


class Journal:
    """An append-only log of small JSON files in one folder, numbered consecutively from 1.

    Each entry is written to a hidden temporary file and then renamed, so it appears atomically.
    The folder is never listed: the latest entry is found by probing sequence numbers, and older
    entries through a pointer file per label. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._newest: dict[str, Any] = {}

    def append(self, label: str, **details: Any) -> None:
        """Append an entry with the next sequence `number` and the current timestamp."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label may hold letters, digits, '_' and '-' only: {label!r}"
            )
        # A pointer file is not read while its entry is the latest, so a crash while writing it is
        # harmless.
        if previous := self.latest():
            self._write(f"labels/{previous['label']}", previous["number"])
        number = previous.get("number", 0) + 1
        temp_name = f"_draft-{uuid.uuid4().hex}"
        metadata = {
            "number": number,
            "label": label,
            "at": datetime.now(UTC).isoformat(),
        }
        self._write(temp_name, metadata | details)
        if not self._files.rename(
            self._file(temp_name), self._file(_entry_name(number))
        ):
            raise OSError(f"could not record entry {number} in {self._folder}")

    def position(self, label: str | None = None) -> int:
        """Return the latest sequence number, optionally for `label`, or 0 if there is none."""
        return self.latest(label).get("number", 0)

    def latest(self, label: str | None = None) -> dict[str, Any]:
        """Return the latest entry, optionally for `label`, or an empty dict if there is none."""
        cached_number = number = self._newest.get("number", 0)
        step = 1
        while step:
            found = self._files.exists(self._file(_entry_name(number + step)))
            number, step = (number + step, step * 2) if found else (number, step // 2)
        if number > cached_number:
            self._newest = self._read(_entry_name(number))
        if label in (None, self._newest.get("label")):
            return self._newest
        pointer_name = f"labels/{label}"
        if not self._files.exists(self._file(pointer_name)):
            return {}
        return self._read(_entry_name(self._read(pointer_name)))

    def _file(self, name: str) -> Any:
        return self._path(self._folder, name)

    def _read(self, name: str) -> Any:
        stream = self._files.open(self._file(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _write(self, name: str, content: Any) -> None:
        stream = self._files.create(self._file(name), True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()


def _entry_name(number: int) -> str:
    return f"{number:010d}.json"
