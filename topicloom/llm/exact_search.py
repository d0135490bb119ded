"""Exact top-k search by integer inner product, on a bit-sliced index."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.bit_slices import top_k_rows, to_bitmaps, to_bit_slices
from topicloom.operators.ranking import top_n_per_group
from topicloom.runtime import materialize

# A tile pairs a group of queries with a shard of about this many index blocks.
_BLOCKS_PER_SHARD = 8
_HIT_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("query_id", "query_hash", "vec_id", "score")}
)


def quantise(vectors: DataFrame, scale: float = 256.0) -> DataFrame:
    """Return ``vec_id`` and ``values``, which is ``floor(scale * x)`` for each x in ``embedding``.

    Rows are dropped if the id or vector is null, or if any component is null or non-finite.
    """
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_df = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(F.col("vec_id").cast("long"), values.alias("values"))


def build_index(quantised: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Materialize all rows as bit-sliced blocks, each sorted by ``vec_id``, without a shuffle."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch[start : start + block_rows].sort_by("vec_id")
                slices = to_bit_slices(_to_padded_matrix(block["values"]))
                ids = block["vec_id"].to_numpy().tobytes()
                yield pa.record_batch(
                    {
                        "ids": [ids],
                        "depth": [slices.shape[1]],
                        "slices": [slices.tobytes()],
                    }
                )

    vectors = quantised.select("vec_id", "values")
    return materialize(
        vectors.mapInArrow(build_blocks, "ids binary, depth long, slices binary"),
        "slices",
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 5, queries_per_tile: int = 256
) -> DataFrame:
    """Return each quantised query's top ``k`` rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Query groups are cross-joined with index shards in tiles of bounded size; nothing is broadcast.
    A tile sums each block's weighted slices and emits only the block's top rows, selected from the
    most significant slice down. Ties are broken by the smaller ``vec_id``.

    Rows with the query's own id are excluded, and a query with fewer than ``k`` candidates returns
    them all. Duplicate candidates are ranked individually. Identical queries are deduplicated, while
    different queries that share an id are searched separately. Shorter vectors are zero-padded. The
    result is empty if either input is empty. An error is raised if a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    queries = materialize(queries.select("vec_id", "values").distinct(), "queries")
    n_groups = max(1, math.ceil(queries.count() / queries_per_tile))
    n_shards = max(1, math.ceil(index.count() / _BLOCKS_PER_SHARD))
    queries = queries.withColumn("query_hash", F.xxhash64("vec_id", "values"))
    queries = queries.withColumn(
        "group", F.pmod("query_hash", F.lit(n_groups)).cast("int")
    )
    # Hash the file name and row index so that duplicate blocks are spread across shards.
    location_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    blocks = index.withColumn(
        "shard", F.pmod(location_hash, F.lit(n_shards)).cast("int")
    )

    def replicate_to_tiles(df: DataFrame, replica_col: str, n_replicas: int):
        replicas = df.withColumn(replica_col, _explode_range(n_replicas))
        return replicas.repartition(
            max(parallelism, n_groups * n_shards), "group", "shard"
        ).groupBy("group", "shard")

    def search_tile(tile_queries: pa.Table, tile_blocks: pa.Table) -> pa.Table:
        blocks = tile_blocks.to_pylist() if len(tile_queries) else []
        return pa.Table.from_batches(
            [_search_block(tile_queries, block, k) for block in blocks], _HIT_SCHEMA
        )

    hits = replicate_to_tiles(queries, "shard", n_shards).cogroup(
        replicate_to_tiles(blocks, "group", n_groups)
    )
    hits = hits.applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in _HIT_SCHEMA.names)
    )
    top_hits = top_n_per_group(
        hits, ["query_id", "query_hash"], [F.desc("score"), "vec_id"], k
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _search_block(queries: pa.Table, block: dict, k: int) -> pa.RecordBatch:
    ids = np.frombuffer(block["ids"], np.int64)
    query_ids = queries["vec_id"].to_numpy()
    slices = np.frombuffer(block["slices"], "<u8").reshape(
        -1, block["depth"], -(-len(ids) // 64)
    )
    weights = _to_padded_matrix(queries["values"])
    n_dims = min(len(slices), weights.shape[1])
    candidates = to_bitmaps(query_ids[:, None] != ids)
    query_idx, row_idx, scores = top_k_rows(
        slices[:n_dims], weights[:, :n_dims], candidates, k
    )
    hashes = queries["query_hash"].to_numpy()
    return pa.record_batch(
        [query_ids[query_idx], hashes[query_idx], ids[row_idx], scores],
        schema=_HIT_SCHEMA,
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
