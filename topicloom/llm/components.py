"""Distributed connected components for graphs of any size (based on Kiveris et al., 2014)."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.runtime import materialize

LINK_SCHEMA = "node long, parent long"
MAX_LINKS_IN_MEMORY = 2**19


def connected_components(
    links: DataFrame, links_per_task: int = MAX_LINKS_IN_MEMORY
) -> DataFrame:
    """Map each linked non-root ``node`` to its ``parent``, the smallest node in its component.

    ``links`` has the same columns and is treated as undirected. In each iteration, every task
    contracts its links into stars rooted at their smallest nodes; pointer jumping then moves every
    node to its grandparent. The link count never grows, and each iteration is materialized, so
    losing an executor only costs a task retry. Links are partitioned by their larger endpoint, so
    the root of a huge component is not a hot key in that shuffle.
    """
    endpoints = F.greatest("node", "parent").alias("node"), F.least(
        "node", "parent"
    ).alias("parent")
    links = materialize(links.select(*endpoints).filter("node != parent"), "links")
    while n_links := links.count():
        partitioned = links.repartition(math.ceil(n_links / links_per_task), "node")
        stars = partitioned.sortWithinPartitions("node").mapInArrow(
            _contract_partition, LINK_SCHEMA
        )
        links = materialize(stars, "links")
        unconverged = materialize(_find_unconverged_nodes(links), "unsettled")
        if unconverged.isEmpty():
            break
        links = links.join(unconverged.toDF("parent", "above"), "parent", "left")
        links = links.select("node", F.coalesce("above", "parent").alias("parent"))
    return links


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that have a parent and at least one other link, with their smallest parent."""
    endpoints = links.union(links.select("parent", F.lit(None)))
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("parent"), F.count("*").alias("links")
    )
    return nodes.filter("parent is not null and links > 1").drop("links")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_links(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def contract_links(links: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract a stream of 2 x n link arrays into fewer links with the same connectivity.

    Memory is bounded: the buffer is compacted when full and flushed if it is still too large.
    """
    buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for chunk in links:
        buffer.append(chunk)
        n_buffered += chunk.shape[1]
        if n_buffered > 2 * MAX_LINKS_IN_MEMORY:
            buffer = [_union_find(np.hstack(buffer))]
            if buffer[0].shape[1] > MAX_LINKS_IN_MEMORY:
                yield pa.record_batch(list(buffer[0]), ["node", "parent"])
                buffer = [buffer[0][:, :0]]
            n_buffered = buffer[0].shape[1]
    yield pa.record_batch(list(_union_find(np.hstack(buffer))), ["node", "parent"])


def _union_find(links: np.ndarray) -> np.ndarray:
    """Link each non-root node to the smallest node in its component using vectorized union-find."""
    encoded = pa.array(links.ravel()).dictionary_encode()
    nodes, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    endpoints = inverse.astype(np.int32)[encoded.indices.to_numpy()].reshape(2, -1)
    parent = np.arange(len(nodes), dtype=np.int32)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]
