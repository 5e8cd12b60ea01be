import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from facetide.llm.hamming import compute_pivot_distances, find_spanning_edges
from facetide.llm.queries import near_duplicates
from facetide.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import to_multiset, documents, generate_text, table


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if src not in components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def pairs_within_hamming_distance(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_dedup(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = connected_components(
        set(fingerprints), pairs_within_hamming_distance(set(fingerprints), 4)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = (
            other_id
            for (other_id, _), value in zip(rows, fingerprints)
            if value in components[fingerprint] and other_id is not None
        )
        yield doc_id, fingerprint, min(ids, default=None)


def test_query_matches_brute_force(spark, larger_data, sample_documents):
    expected = brute_force_dedup(
        [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    )
    assert to_multiset(near_duplicates(spark, larger_data).collect()) == to_multiset(
        (i, f"{value:016x}", c) for i, value, c in expected
    )


def test_edge_cases_match_brute_force(spark, any_join):
    long_text = generate_text(2, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "one"),
        (6, "É"),
        (7, "é"),
        (8, "a b c d e"),
        (None, "one"),
    ]
    rows += [
        (9, long_text),
        (10, long_text + " more"),
        (11, "x y"),
        (11, "x y"),
        (11, "z"),
        (None, "alone"),
    ]
    rows += [(doc_id, "the same few words again") for doc_id in range(20, 50)]
    actual = find_near_duplicates(documents(spark, rows), 4, 4).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_multiset(brute_force_dedup(rows))


def test_keeps_one_document_per_component(spark):
    text = generate_text(3, 5_000)
    docs_df = documents(
        spark,
        [(5, text), (2, text + " end"), (2, text + " end"), (9, generate_text(4, 50))],
    )
    assert sorted(
        row.doc_id for row in drop_near_duplicates(docs_df, 4, 4).collect()
    ) == [2, 9]
    assert find_near_duplicates(documents(spark, []), 4, 4).collect() == []


@pytest.mark.parametrize(("radius", "cell_size"), [(4, 64), (2, 16), (4, 2_048)])
def test_splitting_oversized_cells_preserves_connected_components(
    spark, radius, cell_size
):
    rng = random.Random(radius)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    chain = [rng.getrandbits(64)]
    while len(chain) < 200:
        chain.append(flip_random_bits(chain[-1], radius + (len(chain) % 20 == 0)))
    cluster = [flip_random_bits(chain[0], rng.randint(1, 6)) for _ in range(500)]
    values = {
        value - 2**63
        for value in chain + cluster + [rng.getrandbits(64) for _ in range(300)]
    }
    edges = find_spanning_edges(
        table(spark, zip(values), "fingerprint long"), radius, cell_size
    ).collect()
    assert connected_components(values, edges) == connected_components(
        values, pairs_within_hamming_distance(values, radius)
    )


def test_pivots_give_distance_lower_bound_and_prune_most_distant_pairs():
    values = np.frombuffer(random.Random(0).randbytes(80_000), np.int64)
    lower_bounds = np.abs(np.diff(compute_pivot_distances(values))).max(axis=0)
    assert (
        lower_bounds <= np.bitwise_count((values[1:] ^ values[:-1]).view(np.uint64))
    ).all()
    assert (lower_bounds > 4).mean() > 0.999
