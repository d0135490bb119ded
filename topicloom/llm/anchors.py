"""Hamming-distance similarity join of 64-bit fingerprints via anchor points (Afrati et al., 2014).

The anchors are the 2**26 codewords of the Hamming code of length 31. Its covering radius is 1, so
every 31-bit value is within one bit flip of exactly one anchor, its home anchor. If two values
differ in at most t bits, each is within 1 + t of the other's home anchor. Replicating a fingerprint
to all anchors within the radius plus t therefore co-locates it with every similar fingerprint. The
copy at the home anchor is the build side of the join; copies marked ``visiting`` are the probe side.

A single code over all 64 bits would need 120,000 copies per fingerprint at a distance of 4. At that
distance, however, either the lower halves differ in at most 2 bits or the upper halves in at most 1.
Covering each half with its own threshold needs 172 copies and misses no pair. Half of those copies
are skipped, since a pair only has to be compared at the larger of its two home anchors.
"""

import functools
import itertools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.components import LINK_SCHEMA, contract_links
from topicloom.operators.lookup import LookupTable

_CODE_BITS = 31
_COVERING_RADIUS = 1
# At this distance, the flip table has 73,000 rows.
_MAX_HAMMING_DISTANCE = 7
# Sample one in this many fingerprints to detect skewed anchors. This only affects partitioning.
_SAMPLE_INTERVAL = 64


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    build_rows_per_cell: int = 1024,
    probe_rows_per_cell: int = 2**17,
) -> DataFrame:
    """Return links (``node``, ``parent``) with the same connectivity as all distinct similar pairs.

    The full set of pairs is never materialized: each task keeps a spanning forest of those it finds.
    A skewed anchor is salted into a grid of cells, each with a subset of its build and probe rows.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {_MAX_HAMMING_DISTANCE} bits")
    sample_df = fingerprints.filter(F.xxhash64("fingerprint") % _SAMPLE_INTERVAL == 0)

    def estimate_splits(condition: Column, per_cell: int) -> Column:
        return F.greatest(
            F.ceil(F.count_if(condition) * _SAMPLE_INTERVAL / per_cell), F.lit(1)
        )

    is_probe = F.col("visiting")
    grid_sizes = replicate_to_anchors(sample_df, max_distance).groupBy("anchor")
    grid_sizes = grid_sizes.agg(
        estimate_splits(~is_probe, build_rows_per_cell).alias("rows"),
        estimate_splits(is_probe, probe_rows_per_cell).alias("columns"),
    ).filter("rows * columns > 1")
    replicas = LookupTable(grid_sizes, "anchor", 16).join(
        replicate_to_anchors(fingerprints, max_distance), "left"
    )
    replicas = replicas.fillna(1, ["rows", "columns"])

    # Replicate the build side across one grid row and the probe side across one grid column.
    n_rows = F.col("rows")
    n_columns = F.col("columns")
    salt = F.col("step")
    salts = F.sequence(F.lit(0), F.when(is_probe, n_rows).otherwise(n_columns) - 1)
    grid_row = F.when(is_probe, salt).otherwise(F.pmod(F.hash("fingerprint"), n_rows))
    grid_column = F.when(is_probe, F.pmod(F.hash("fingerprint"), n_columns)).otherwise(
        salt
    )
    # A single key sorts by cell, build side first. Hash collisions only cause extra comparisons.
    sort_key = F.shiftleft(
        F.xxhash64("anchor", grid_row, grid_column), 1
    ) + is_probe.cast("long")
    cells = replicas.withColumn("step", F.explode(salts)).select(
        sort_key.alias("slot"), "fingerprint"
    )
    cells = cells.repartition(F.shiftright("slot", 1)).sortWithinPartitions("slot")
    return cells.mapInArrow(
        lambda batches: contract_links(_find_close_pairs(batches, max_distance)),
        LINK_SCHEMA,
    )


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``anchor`` it needs; ``visiting`` marks probe rows."""
    flip_table = fingerprints.sparkSession.createDataFrame(
        _build_flip_table(max_distance)
    )
    halves = [
        F.shiftright("fingerprint", shift).bitwiseAND(2**_CODE_BITS - 1)
        for shift in (0, 32)
    ]
    halves_df = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*halves)).alias("half", "bits")
    )
    halves_df = halves_df.withColumn("syndrome", _syndrome(F.col("bits")))
    codeword, home_codeword = (
        F.col("bits").bitwiseXOR(F.col(name)) for name in ("flips", "home_flip")
    )
    replicas = halves_df.join(F.broadcast(flip_table), ["half", "syndrome"]).filter(
        codeword >= home_codeword
    )
    return replicas.select(
        (2 * codeword + F.col("half")).alias("anchor"), "visiting", "fingerprint"
    )


def _syndrome(bits: Column) -> Column:
    """Return the XOR of the 1-based positions of the set bits, which is 0 for a codeword."""
    syndrome = F.lit(0)
    for parity_bit in range(_CODE_BITS.bit_length()):
        parity_mask = sum(
            1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> parity_bit & 1
        )
        syndrome += F.bit_count(bits.bitwiseAND(parity_mask)) % 2 * 2**parity_bit
    return syndrome


def _build_flip_table(max_distance: int) -> pa.Table:
    """Build a lookup table from each syndrome to the XOR masks that yield the anchors in range."""
    entries = []
    for half, threshold in enumerate([max_distance // 2, (max_distance - 1) // 2]):
        for n_flips in range(_COVERING_RADIUS + threshold + 1):
            for positions in itertools.combinations(range(1, _CODE_BITS + 1), n_flips):
                syndrome = functools.reduce(operator.xor, positions, 0)
                flip_mask = sum(1 << position for position in positions) >> 1
                entry = {"half": half, "syndrome": syndrome, "flips": flip_mask}
                entry["home_flip"] = 1 << syndrome >> 1
                entries.append(entry | {"visiting": True})
                if n_flips <= _COVERING_RADIUS:
                    entries.append(entry | {"visiting": False})
    return pa.Table.from_pylist(entries)


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield each cell's similar probe/build pairs. Only build rows are buffered across batches."""
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered, [batch["slot"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        sort_keys, fingerprints = rows
        buffered = rows[:, sort_keys == sort_keys[-1] & ~1]
        probe_idx = np.flatnonzero(sort_keys & 1)
        build_idx = np.searchsorted(sort_keys, sort_keys[probe_idx] - 1)
        # Each probe row scans the build rows of its cell, which end where the probe rows begin.
        while (is_active := sort_keys[build_idx] & 1 == 0).any():
            probe_idx = probe_idx[is_active]
            build_idx = build_idx[is_active]
            pairs = np.stack([fingerprints[probe_idx], fingerprints[build_idx]])
            distance = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            yield pairs[:, (distance > 0) & (distance <= max_distance)]
            build_idx += 1
