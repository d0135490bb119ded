"""Join skewed data, such as the words of a corpus, to a lookup table with unique keys."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from topicloom.runtime import materialize

MAX_BROADCAST_BYTES = 128 * 2**20
# Fraction of rows sampled to detect hot keys. This affects partitioning, never the join result.
PROBE_SAMPLE_FRACTION = 0.05

# Per-entry overhead of Spark's hash table.
_ROW_OVERHEAD_BYTES = 128
# Hot keys are salted so that each bucket holds at most about 1 / this value of a task's rows.
_SPLITS_PER_TASK = 4


class LookupTable:
    """A table with unique keys, materialised once and measured to choose a join strategy.

    The table is broadcast if it fits in ``broadcast_bytes``. Otherwise a salted shuffle join
    spreads the rows of each hot key across replicas of its entry. In both cases the join scans the
    input rows once and never persists them. ``value_bytes`` is an upper bound on the size of an
    entry, excluding its key.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        value_bytes: int,
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        self.key = key
        entry_bytes = (
            F.octet_length(F.col(key).cast("string"))
            + value_bytes
            + _ROW_OVERHEAD_BYTES
        )
        observation = Observation()
        self.table = materialize(
            table.observe(observation, F.sum(entry_bytes).alias("bytes")), "lookup"
        )
        self.fits = (observation.get["bytes"] or 0) <= broadcast_bytes
        self._hot_keys = None

    def join(
        self, df: DataFrame, how: str = "inner", probe: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table with an ``inner`` or ``left`` join.

        Hot keys are detected only on the first join, from a sample of ``df``. Pass ``probe`` to
        supply a sample that is cheaper to compute.
        """
        if self.fits:
            return df.join(F.broadcast(self.table), self.key, how)
        if self._hot_keys is None:
            sample_df = (
                df.sample(PROBE_SAMPLE_FRACTION, seed=0) if probe is None else probe
            )
            self._hot_keys = self._find_hot_keys(sample_df)
        atomic_cols = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        salted_df = self._with_pieces(df).withColumn(
            "_piece", F.pmod(F.xxhash64(*atomic_cols), "_pieces")
        )
        salt_values = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        replicated_df = self._with_pieces(self.table).withColumn("_piece", salt_values)
        joined_df = salted_df.join(
            replicated_df.drop("_pieces").hint("merge"), [self.key, "_piece"], how
        )
        return joined_df.drop("_piece", "_pieces")

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_hash", F.xxhash64(self.key))
        joined_df = hashed_df.join(F.broadcast(self._hot_keys), "_hash", "left")
        return joined_df.drop("_hash").fillna(1, "_pieces")

    def _find_hot_keys(self, sample_df: DataFrame) -> DataFrame:
        """Return the hash and salt bucket count of each key with more than 1/n of the rows.

        n is ``_SPLITS_PER_TASK`` times the shuffle partition count. Fewer than n keys can qualify.
        """
        n_partitions = int(
            sample_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        counts_df = sample_df.groupBy(F.xxhash64(self.key).alias("_hash")).count()
        counts_df = materialize(counts_df, "key-counts")
        n_rows = counts_df.agg(F.sum("count")).first()[0] or 1
        n_buckets = F.ceil(
            F.col("count") * _SPLITS_PER_TASK * n_partitions / n_rows
        ).alias("_pieces")
        return materialize(
            counts_df.select("_hash", n_buckets).filter("_pieces > 1"), "hot-keys"
        )
