"""Test SimHash fingerprints, anchor points and connected components against brute force."""

import random

import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, collect_rows, setting
from tests.llm.corpus import (
    make_documents_df,
    reference_simhash,
    make_edge_case_documents,
    make_clean_text,
)
from topicloom.llm.anchors import replicate_to_anchors, link_similar_fingerprints
from topicloom.llm.components import LINK_SCHEMA, connected_components
from topicloom.llm.simhash import drop_near_duplicates, find_near_duplicates


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_components(nodes, links):
    components = {node: {node} for node in nodes}
    for a, b in links:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def flip_random_bits(rng, bits, count):
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


@pytest.fixture(scope="module")
def corpus():
    near_duplicates = [
        (300 + i // 3, make_clean_text(9, 1500) + " ending" * i) for i in range(4)
    ]
    duplicates = [
        (400 + i, make_clean_text(8).upper() if i % 2 else make_clean_text(8))
        for i in range(30)
    ]
    return (
        make_edge_case_documents()
        + near_duplicates
        + duplicates
        + [(500, "a tie of five words")]
    )


def expected_components(rows):
    """Yield each row's doc ID, fingerprint, component ID and its component's minimum fingerprint."""
    fingerprints = [to_signed_int64(reference_simhash(text)) for _, text in rows]
    roots = reference_components(fingerprints, find_close_pairs(set(fingerprints), 4))
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = {
            i
            for (i, _), other in zip(rows, fingerprints)
            if roots[other] == roots[fingerprint]
        } - {None}
        yield doc_id, fingerprint, min(member_ids, default=None), roots[fingerprint]


def test_fingerprints_and_components_match_brute_force(spark, corpus):
    expected = [row[:3] for row in expected_components(corpus)]
    result_df = find_near_duplicates(make_documents_df(spark, corpus))
    assert_same_rows(
        result_df.select("doc_id", "fingerprint", "component_id"), expected
    )
    assert (
        len({fingerprint for _, fingerprint, component in expected if component == 300})
        > 1
    )


def test_deduplication_keeps_one_row_per_component(spark, corpus):
    docs_df = make_documents_df(spark, corpus)
    expected_by_row = dict(zip(corpus, expected_components(corpus)))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [
        (row[0], expected_by_row[row][3])
        for row in collect_rows(deduplicated_df.select("doc_id", "text"))
    ]
    assert_same_rows(actual, {row[2:] for row in expected_by_row.values()})


@pytest.mark.parametrize("distance, cell", [(4, 1024), (4, 40), (3, 1024), (0, 1024)])
def test_anchor_links_preserve_components_under_skew(spark, distance, cell):
    rng = random.Random(distance)
    base_hashes = [rng.getrandbits(64) for _ in range(300)] + [0, 2**64 - 1]
    neighbours = [
        flip_random_bits(rng, base, rng.choice([1, 2, 3, 4, 4, 4, 5]))
        for base in base_hashes
    ]
    dense_cluster = [
        flip_random_bits(rng, base_hashes[0], rng.randint(3, 6)) for _ in range(400)
    ]
    fingerprints = sorted(
        {to_signed_int64(bits) for bits in base_hashes + neighbours + dense_cluster}
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 97):
        links = collect_rows(
            link_similar_fingerprints(fingerprints_df, distance, cell, cell)
        )
    expected = reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )
    assert reference_components(fingerprints, links) == expected
    assert len(links) <= 3 * len(fingerprints)


def test_fingerprint_has_one_primary_anchor_per_half_and_probes_only_nearby_anchors(
    spark,
):
    fingerprints_df = spark.range(50).selectExpr("xxhash64(id) as fingerprint")
    replicas = collect_rows(replicate_to_anchors(fingerprints_df, 4))
    assert sum(not is_probe for _, is_probe, _ in replicas) == 100
    for anchor, is_probe, fingerprint in replicas:
        codeword, half = divmod(anchor, 2)
        hamming_distance = (codeword ^ fingerprint >> 32 * half & 2**31 - 1).bit_count()
        assert hamming_distance <= (3 - half if is_probe else 1)


def test_connected_components_span_multiple_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    path = list(zip(nodes[:200], nodes[1:200]))
    star = [(nodes[200], leaf) for leaf in nodes[200:]]
    links = path + star + star[:5]
    components_df = connected_components(
        spark.createDataFrame(links, LINK_SCHEMA), links_per_task=120
    )
    expected = reference_components(nodes, links)
    assert_same_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
