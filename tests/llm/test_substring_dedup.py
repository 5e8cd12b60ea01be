import random
import re
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from facetide.llm.arrays import lengths_to_offsets
from facetide.llm.fragments import split_into_fragments
from facetide.llm.queries import repeated_passages
from facetide.llm.substring_dedup import PartitionSizes, remove_duplicate_substrings
from facetide.llm.suffixes import longest_previous_factors, previous_smaller_indices
from tests.llm.corpus import to_multiset, documents, generate_text

SMALL_WORK_SIZES = PartitionSizes(
    block_bytes=4_000, bucket_fragments=20, heavy_anchor_documents=4, pass_share=6
)


def brute_force_dedup(rows, window):
    seen_windows = set()
    for doc_id, doc_rows in groupby(
        sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)), lambda row: row[0]
    ):
        doc_windows = set()
        for _, text in doc_rows:
            data = (text or "").encode()
            duplicate_mask = bytearray(len(data))
            for start in range(len(data) - window + 1):
                doc_windows.add(data[start : start + window])
                if data[start : start + window] in seen_windows:
                    duplicate_mask[start : start + window] = b"x" * window
            deduped = bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            )
            yield doc_id, len(data), [
                match.span() for match in re.finditer(b"x+", duplicate_mask)
            ], deduped
        seen_windows |= doc_windows


def run_spark_dedup(spark, rows, window, sizes):
    result = remove_duplicate_substrings(
        documents(spark, rows), window, sizes
    ).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )


@given(st.lists(st.integers(0, 6), min_size=1, max_size=70))
def test_previous_smaller_indices(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller_indices(np.array(values)).tolist() == expected


@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 255]), st.integers(0, 3)),
        min_size=5,
        max_size=60,
    )
)
def test_longest_previous_factors(pairs):
    data, ids = map(list, zip(*pairs))
    starts = range(len(data) - 4)
    expected = [
        max(
            (
                len(commonprefix([data[i : i + 5], data[j : j + 5]]))
                for j in starts
                if ids[j] < ids[i]
            ),
            default=0,
        )
        for i in starts
    ]
    actual = longest_previous_factors(
        np.array(data, np.uint8), np.array(starts), np.array(ids[: len(starts)]), 5
    )
    assert actual.tolist() == expected


@given(st.lists(st.text("ab", max_size=90), min_size=1, max_size=4), st.integers(8, 40))
def test_fragments_cover_each_window_once_and_equal_windows_share_anchor(texts, window):
    data = "".join(texts).encode()
    offsets = lengths_to_offsets([len(text) for text in texts])
    fragments = split_into_fragments(np.frombuffer(data, np.uint8), offsets, window)
    covered, anchors = [], {}
    for row, fragment_start, num_windows, anchor in zip(
        fragments.row, fragments.start, fragments.windows, fragments.anchor
    ):
        for start in range(fragment_start, fragment_start + num_windows):
            covered.append((row, start))
            assert anchors.setdefault(data[start : start + window], anchor) == anchor
    assert covered == [
        (row, s)
        for row in range(len(texts))
        for s in range(offsets[row], offsets[row + 1] - window + 1)
    ]


def test_query_matches_brute_force(spark, larger_data, sample_documents):
    expected = brute_force_dedup(
        [(doc["doc_id"], doc["text"]) for doc in sample_documents], 50
    )
    digests = (
        (i, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for i, size, spans, deduped in expected
    )
    assert to_multiset(repeated_passages(spark, larger_data).collect()) == to_multiset(
        digests
    )


@pytest.mark.parametrize(
    "sizes", [PartitionSizes(), SMALL_WORK_SIZES], ids=["standard", "finely divided"]
)
def test_edge_cases_match_brute_force(spark, sizes):
    passage = generate_text(1, 30)
    other_passage = generate_text(2, 30)
    long_text = generate_text(3, 20_000)
    rows = [(1, None), (2, ""), (3, "short"), (4, "short"), (-5, passage + passage)]
    rows += [
        (6, passage[:49]),
        (7, passage[:50]),
        (8, other_passage),
        (8, other_passage),
        (None, other_passage),
    ]
    rows += [
        (9, passage[:50] + other_passage[:50]),
        (10, "é" * 40),
        (11, "x" + "é" * 30),
    ]
    rows += [
        (12, long_text),
        (13, long_text[-60:]),
        (14, "a" * 3_000),
        (15, "a" * 70),
        (16, "\0" * 55),
        (17, "\0" * 50),
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(n, 5)} {passage[: 30 + n]} {generate_text(n + 50, 5)}",
        )
        for n in range(40)
    ]
    assert run_spark_dedup(spark, rows, 50, sizes) == to_multiset(
        brute_force_dedup(rows, 50)
    )


def test_dense_overlaps_with_short_window(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 120)))) for n in range(60)]
    assert run_spark_dedup(spark, rows, 13, SMALL_WORK_SIZES) == to_multiset(
        brute_force_dedup(rows, 13)
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, []), 50).collect() == []
