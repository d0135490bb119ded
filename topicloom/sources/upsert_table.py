"""A merge-on-read Parquet table with one row per key, updated by batch upserts."""

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators.ranking import latest
from topicloom.sources import files
from topicloom.sources.versions import Version, VersionStore

_MAX_CHANGE_SETS = 64


class UpsertTable:
    """A table that keeps, for each ``key``, the merged row with the greatest ``order``.

    Late-arriving rows never overwrite newer ones, and merges are idempotent.

    A merge normally writes only its batch, as a change set applied on read. Once the change sets
    reach half the base snapshot's size or ``_MAX_CHANGE_SETS``, the next merge compacts them into
    a new snapshot. Both writes commit atomically, so a failed merge leaves the table unchanged.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: str, order: Sequence[str]
    ) -> None:
        self._spark = spark
        self._key = key
        self._order = order
        self._copies = VersionStore(spark, f"{root}/full")
        self._changes = VersionStore(spark, f"{root}/changes")

    def read(self) -> DataFrame:
        """Read the current table state. Later merges do not affect the returned DataFrame."""
        paths = [version.path for version in self._current()] or [
            self._copies.current_path()
        ]
        df = self._spark.read.parquet(*paths)
        return df if len(paths) == 1 else latest(df, self._key, self._order)

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch: insert new keys and update existing keys that have a newer row."""
        versions = self._current()
        target_store = self._changes if versions else self._copies
        if versions and self._is_fragmented(versions):
            target_store = self._copies
            existing_df = self._spark.read.schema(batch_df.schema).parquet(
                *(v.path for v in versions)
            )
            batch_df = existing_df.unionByName(batch_df)
        next_number = max((version.number for version in versions), default=-1) + 1
        target_store.publish(
            latest(batch_df, self._key, self._order).write.parquet, next_number
        )

    def _current(self) -> list[Version]:
        """Return the latest base snapshot, followed by the change sets written after it."""
        base = self._copies.latest()
        if base is None:
            return []
        return [
            base,
            *takewhile(lambda v: v.number > base.number, self._changes.newest_first()),
        ]

    def _is_fragmented(self, versions: list[Version]) -> bool:
        base_size, *change_sizes = [
            files.size_in_bytes(self._spark, version.path) for version in versions
        ]
        return (
            len(change_sizes) >= _MAX_CHANGE_SETS or 2 * sum(change_sizes) >= base_size
        )
