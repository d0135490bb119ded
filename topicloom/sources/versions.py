"""Versioned outputs that are replaced atomically, without deleting earlier versions.

Version 3 is written to ``<root>/version=3/attempt=<id>/`` and is committed once that directory
contains a ``_COMPLETE`` marker. A job that fails mid-write leaves an attempt without a marker,
which readers ignore. Concurrent writers to the same root are not supported.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from topicloom.sources import files

_COMPLETION_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Version:
    number: int
    path: str


@dataclass(frozen=True)
class VersionStore:
    """Versions stored under ``root``, with ``label`` as the partition column name."""

    spark: SparkSession
    root: str
    label: str = "version"

    def get(self, number: int) -> Version | None:
        """Return the committed version with this number, or None if there is none."""
        version_dir = f"{self.root}/{self.label}={number}"
        for attempt in files.list_names(self.spark, version_dir):
            if files.exists(
                self.spark, f"{version_dir}/{attempt}/{_COMPLETION_MARKER}"
            ):
                return Version(number, f"{version_dir}/{attempt}")
        return None

    def newest_first(self) -> Iterator[Version]:
        """Lazily iterate over the committed versions, newest first."""
        numbers = files.list_partition_numbers(self.spark, self.root, self.label)
        return filter(None, map(self.get, reversed(numbers)))

    def latest(self) -> Version | None:
        """Return the committed version with the highest number, or None if there is none."""
        return next(self.newest_first(), None)

    def current_path(self) -> str:
        """Return the path of the latest committed version. Raises if there is none."""
        if latest := self.latest():
            return latest.path
        raise FileNotFoundError(f"no complete {self.label} under {self.root}")

    def publish(
        self, write_fn: Callable[[str], object], number: int | None = None
    ) -> Version:
        """Call ``write_fn`` on a new path and commit it as version ``number`` (default: the next).

        An already committed version is left unchanged, which makes retries idempotent.
        """
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 0
        elif existing := self.get(number):
            return existing
        path = f"{self.root}/{self.label}={number}/attempt=a{uuid.uuid4().hex[:12]}"
        write_fn(path)
        files.write_file(self.spark, f"{path}/{_COMPLETION_MARKER}")
        return Version(number, path)
