"""Tables that are replaced as a whole while others read them.

A version is written to a folder of its own and becomes the current one when a
small pointer file appears beside it.  Readers follow the newest pointer, so
they never find a version that is half written, and a writer that fails leaves
the old version in use.  Pointers are numbered, so their order depends on no
clock, and two writers can't publish the same number.

Layout: ``<address>/_current/<number>`` names ``<address>/version-<id>``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Versions of one run that stay for readers that are still at them.
KEPT_VERSIONS = 30


class VersionConflict(RuntimeError):
    """Another writer has published a version since this one was begun."""


def on_path(spark: SparkSession, path: str, action: Callable):
    """Apply ``action(file system, path)`` on any Hadoop-compatible file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return action(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath)


def found_paths(spark: SparkSession, pattern: str) -> list[str]:
    """All paths that match a glob pattern, in order."""
    return sorted(s.getPath().toString() for s in on_path(spark, pattern, lambda fs, p: fs.globStatus(p)) or [])


@dataclass(frozen=True)
class Version:
    """A published version: its number, its folder, and what its writer noted about it."""

    number: int
    path: str
    note: dict


@dataclass
class Versions:
    """The versions of one table at ``address``."""

    spark: SparkSession
    address: str
    # (pointer, folder) of the versions that this object has published.
    _made: list[tuple[str, str]] = field(default_factory=list, repr=False)

    def current(self) -> Version | None:
        """The version that readers use now; None before the first one."""
        pointers = found_paths(self.spark, f"{self.address}/_current/[0-9]*")
        if not pointers:
            return None
        read = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
        stream = on_path(self.spark, pointers[-1], lambda fs, p: fs.open(p))
        try:
            entry = json.loads(read(stream, "UTF-8"))
        finally:
            stream.close()
        return Version(int(pointers[-1].rsplit("/", 1)[1]), f"{self.address}/{entry['folder']}", entry["note"])

    def publish(self, write: Callable[[str], None], note: dict | None = None, after: Version | None = None,
                keep: int = KEPT_VERSIONS) -> Version:
        """Let ``write(folder)`` write a version, then make it the current one in a single step.

        ``after`` is the version that the new one was made from; if there is a
        newer one by the time it is written, ``VersionConflict`` is raised and
        nothing changes.  Of the versions that this object has published, the
        last ``keep`` stay; those of earlier runs are never touched.
        """
        folder = f"version-{uuid.uuid4().hex}"
        write(f"{self.address}/{folder}")
        latest = self.current()
        if after is not None and (latest is None or latest.number != after.number):
            raise VersionConflict(f"{self.address} has a newer version than {after.number}")
        number = latest.number + 1 if latest else 0
        pointer = f"{self.address}/_current/{number:012d}"
        self._create(pointer, json.dumps({"folder": folder, "note": note or {}}))
        self._made.append((pointer, f"{self.address}/{folder}"))
        while len(self._made) > keep:
            self._delete(*self._made.pop(0))
        return Version(number, f"{self.address}/{folder}", note or {})

    def retire(self) -> list[str]:
        """Delete the earlier versions that this object has published; folders of earlier runs that are still there."""
        current = self.current()
        while len(self._made) > 1:
            self._delete(*self._made.pop(0))
        return [path for path in found_paths(self.spark, f"{self.address}/version-*")
                if current is None or path.rsplit("/", 1)[1] != current.path.rsplit("/", 1)[1]]

    def _delete(self, pointer: str, folder: str) -> None:
        for path in (pointer, folder):
            on_path(self.spark, path, lambda fs, p: fs.delete(p, True))

    def _create(self, pointer: str, text: str) -> None:
        """Write the pointer aside and rename it, so that it appears with its whole text or not at all."""
        jvm = self.spark.sparkContext._jvm
        draft = f"{self.address}/_current/.{uuid.uuid4().hex}"

        def write(fs, path) -> None:
            stream = fs.create(path, False)
            stream.write(bytearray(text.encode()))
            stream.close()

        on_path(self.spark, draft, write)
        target = jvm.org.apache.hadoop.fs.Path(pointer)
        if not on_path(self.spark, draft, lambda fs, p: not fs.exists(target) and fs.rename(p, target)):
            on_path(self.spark, draft, lambda fs, p: fs.delete(p, False))
            raise VersionConflict(f"{pointer} was published by another writer")
