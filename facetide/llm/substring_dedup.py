"""Exact cross-document substring deduplication using suffix arrays and longest previous factors.

Building a global suffix array would shuffle many times the corpus size. Suffixes that share a full window also share
its anchor (see ``fragments``), so the array can be partitioned by anchor and most of it never has to be built:

1. Count documents per anchor. Suffixes whose anchor occurs in only one document cannot match.
2. Bucket the remaining fragments by anchor. Each bucket sorts its suffixes and computes their longest previous
   factors (see ``suffixes``). A factor as long as the window marks that window for removal.
3. Cogroup the matches with the texts, merge them into spans and remove those spans.

Texts are processed in *blocks* of a few megabytes. Duplicate anchors and fragments are combined within each block
before they are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from facetide.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    expand_counts,
    flatten_bytes,
    iter_sorted_groups,
)
from facetide.llm.fragments import split_into_fragments, max_windows, substrings
from facetide.llm.frames import MaterializedTable, doc_id, store, text_bytes
from facetide.llm.suffixes import longest_previous_factors

# ``start`` is a byte offset within the block. A fragment with null ``bytes`` is already known to be a duplicate.
_FRAGMENT_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "start": pa.int32(),
        "length": pa.int32(),
        "doc_id": pa.int64(),
        "anchor": pa.int64(),
        "bytes": pa.binary(),
    }
)
_MATCH_SCHEMA = pa.schema(list(_FRAGMENT_SCHEMA)[:3])
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class PartitionSizes:
    """Partitioning settings. These do not affect the results."""

    block_bytes: int = 4 << 20
    bucket_fragments: int = 16_384

    # Skew threshold: if an anchor occurs in more documents than this, its windows are bucketed individually.
    heavy_anchor_documents: int = 65_536

    # Fragments overlap and can exceed the input size, so each pass shuffles at most this fraction of the input size.
    pass_share: float = 0.7


def remove_duplicate_substrings(
    docs: DataFrame, window: int, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``[start, end)`` byte
    offsets, and the ``kept`` bytes. Matching uses the original UTF-8 bytes, so a span may end mid-character.

    Null texts are treated as empty, and long texts are never truncated. Duplicates within a document are preserved,
    as are duplicates between rows with the same id, since neither is earlier; all such rows are returned. Null ids
    sort last. Empty input produces empty output.
    """
    if window < 8:
        raise ValueError("window must be at least 8 bytes")
    texts = docs.select(doc_id(), text_bytes())
    total_bytes, num_rows = texts.agg(
        coalesce(F.sum(octet_length("text")), lit(0)), count("*")
    ).first()
    num_blocks = math.ceil((total_bytes + num_rows * window) / sizes.block_bytes)
    num_blocks = max(num_blocks, docs.sparkSession.sparkContext.defaultParallelism)
    blocks = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
    )

    shared_anchors = _find_shared_anchors(blocks, window, sizes)
    mean_windows = max_windows(window) / 2
    estimated_fragments = (
        shared_anchors.count + shared_anchors.totals["heavy"] * mean_windows
    )
    num_passes = max(
        1,
        math.ceil(
            estimated_fragments
            * (window + mean_windows)
            / max(1, sizes.pass_share * total_bytes)
        ),
    )
    num_buckets = max(
        1, math.ceil(estimated_fragments / num_passes / sizes.bucket_fragments)
    )
    anchors_by_pass = (
        shared_anchors.rows.where(pmod(xxhash64("anchor"), lit(num_passes)) == i)
        for i in range(num_passes)
    )
    matches = [
        store(
            _find_matches(
                _extract_fragments(blocks, anchors, window), window, num_buckets, sizes
            )
        ).rows
        for anchors in anchors_by_pass
    ]
    return (
        blocks.groupBy("block")
        .cogroup(reduce(DataFrame.union, matches).groupBy("block"))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )


@dataclass(frozen=True)
class _Block:
    """A block's texts, concatenated in a deterministic order so that offsets are stable across rebuilds."""

    doc_ids: pa.ChunkedArray
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> "_Block":
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(docs["doc_id"], *flatten_bytes(docs["text"]))


def _find_shared_anchors(
    blocks: DataFrame, window: int, sizes: PartitionSizes
) -> MaterializedTable:
    """Return the (``block``, ``anchor``) pairs whose anchor occurs in multiple documents, with a ``heavy`` skew flag."""

    def count_documents(docs: pa.Table) -> pa.Table:
        block = _Block.of(docs)
        fragments = split_into_fragments(block.data, block.bounds, window)
        order = np.argsort(fragments.anchor)
        anchors = fragments.anchor[order]
        row_indices = fragments.row[order]
        group_starts = np.flatnonzero(
            np.concatenate([[len(anchors) > 0], anchors[1:] != anchors[:-1]])
        )
        in_multiple_docs = np.minimum.reduceat(
            row_indices, group_starts
        ) != np.maximum.reduceat(row_indices, group_starts)
        doc_counts = np.where(
            in_multiple_docs,
            np.minimum(np.diff(group_starts, append=len(row_indices)), len(docs)),
            1,
        )
        block_ids = pa.repeat(docs["block"][0], len(group_starts))
        return pa.table(
            {
                "anchor": anchors[group_starts],
                "block": block_ids,
                "documents": doc_counts.astype(np.int32),
            }
        )

    block_counts = blocks.groupBy("block").applyInArrow(
        count_documents, "anchor long, block int, documents int"
    )
    corpus_counts = block_counts.withColumn(
        "documents", F.sum("documents").over(Window.partitionBy("anchor"))
    )
    is_heavy = col("documents") > sizes.heavy_anchor_documents
    shared_anchors = corpus_counts.where(col("documents") > 1).select(
        "block", "anchor", is_heavy.alias("heavy")
    )
    return store(shared_anchors, heavy=count_if("heavy"))


def _extract_fragments(blocks: DataFrame, anchors: DataFrame, window: int) -> DataFrame:
    """Extract the fragments matching ``anchors``. Heavy anchors are split into single windows with a null anchor."""

    def extract_from_block(docs: pa.Table, block_anchors: pa.Table) -> pa.Table:
        if not len(block_anchors):
            return _FRAGMENT_SCHEMA.empty_table()
        block = _Block.of(docs)
        block_id = docs["block"][0]

        def build_table(
            start: np.ndarray, length: np.ndarray, doc_ids: pa.Array, anchor: pa.Array
        ) -> pa.Table:
            content = substrings(block.data, start, length)
            columns = [
                pa.repeat(block_id, len(start)),
                start,
                length,
                doc_ids,
                anchor,
                content,
            ]
            return pa.table(columns, _FRAGMENT_SCHEMA.names).cast(_FRAGMENT_SCHEMA)

        fragments = split_into_fragments(block.data, block.bounds, window)
        is_selected = _is_in(fragments.anchor, block_anchors["anchor"])
        doc_ids = block.doc_ids.fill_null(np.iinfo(np.int64).max).take(
            fragments.row[is_selected]
        )
        start, length = (
            fragments.start[is_selected],
            fragments.windows[is_selected] + window - 1,
        )
        deduped, duplicates = _deduplicate_fragments(
            build_table(start, length, doc_ids, fragments.anchor[is_selected])
        )

        is_heavy = _is_in(
            deduped["anchor"].to_numpy(),
            block_anchors.filter(block_anchors["heavy"])["anchor"],
        )
        heavy = deduped.filter(is_heavy)
        parent_indices, window_offsets = expand_counts(
            heavy["length"].to_numpy() - window + 1
        )
        start, length = heavy["start"].to_numpy()[
            parent_indices
        ] + window_offsets, np.full(len(parent_indices), window)
        deduped_windows, duplicate_windows = _deduplicate_fragments(
            build_table(
                start,
                length,
                heavy["doc_id"].take(parent_indices),
                pa.nulls(len(parent_indices)),
            )
        )

        start, end = _merge_spans(
            pa.concat_tables([duplicates, duplicate_windows]), block.bounds
        )
        match_columns = [
            pa.repeat(block_id, len(start)),
            start,
            end - start,
            *[pa.nulls(len(start))] * 3,
        ]
        return pa.concat_tables(
            [
                deduped.filter(~is_heavy),
                deduped_windows,
                pa.table(match_columns, _FRAGMENT_SCHEMA.names).cast(_FRAGMENT_SCHEMA),
            ]
        )

    return (
        blocks.groupBy("block")
        .cogroup(anchors.groupBy("block"))
        .applyInArrow(extract_from_block, from_arrow_schema(_FRAGMENT_SCHEMA))
    )


def _find_matches(
    fragments: DataFrame, window: int, num_buckets: int, sizes: PartitionSizes
) -> DataFrame:
    """Return the ``block``, ``start`` and ``length`` of each run of windows that also occur in an earlier document."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bucket in iter_sorted_groups(batches, "bucket"):
            buffer, max_rows = [], 2 * sizes.bucket_fragments
            for batch in bucket:
                yield batch.filter(batch["bytes"].is_null()).select(_MATCH_SCHEMA.names)
                buffer.append(pa.table(batch.filter(batch["bytes"].is_valid())))
                if sum(map(len, buffer)) > max_rows:
                    deduped, duplicates = _deduplicate_fragments(
                        pa.concat_tables(buffer)
                    )
                    buffer = [deduped]
                    max_rows = max(max_rows, 2 * len(deduped))
                    yield from duplicates.to_batches()
            deduped, duplicates = _deduplicate_fragments(pa.concat_tables(buffer))
            yield from duplicates.to_batches()
            yield from _match_windows(deduped, window).to_batches()

    bucket_key = coalesce(
        "anchor", when(col("bytes").isNull(), col("block")).otherwise(xxhash64("bytes"))
    )
    bucketed = fragments.withColumn("bucket", pmod(bucket_key, lit(num_buckets))).drop(
        "anchor"
    )
    return (
        bucketed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(match_partition, from_arrow_schema(_MATCH_SCHEMA))
    )


def _is_in(values: np.ndarray, value_set: pa.ChunkedArray) -> np.ndarray:
    return pc.is_in(values, value_set).to_numpy(zero_copy_only=False)


def _deduplicate_contents(
    fragments: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct fragment contents, the minimum document id of each, and each fragment's content index."""
    encoded = fragments["bytes"].combine_chunks().dictionary_encode()
    content_indices = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_indices, fragments["doc_id"].to_numpy())
    return encoded.dictionary, min_doc_ids, content_indices


def _deduplicate_fragments(fragments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the earliest document's fragments for each distinct content, and matches for the later duplicates.

    Every suffix of a duplicate has a full-length previous factor and adds no matches beyond those of the original.
    Duplicates therefore need no sorting, and even a passage found in a third of the corpus costs one fragment per block.
    """
    _, min_doc_ids, content_indices = _deduplicate_contents(fragments)
    is_duplicate = fragments["doc_id"].to_numpy() > min_doc_ids[content_indices]
    return fragments.filter(~is_duplicate), fragments.select(
        _MATCH_SCHEMA.names
    ).filter(is_duplicate)


def _match_windows(fragments: pa.Table, window: int) -> pa.Table:
    """Return matches for the windows of deduplicated fragments whose longest previous factor equals ``window``."""
    if not len(fragments):
        return _MATCH_SCHEMA.empty_table()
    contents, min_doc_ids, content_indices = _deduplicate_contents(fragments)
    data, bounds = flatten_bytes(contents)
    parent_indices, window_offsets = expand_counts(np.diff(bounds) - window + 1)
    factors = longest_previous_factors(
        data,
        bounds[parent_indices] + window_offsets,
        min_doc_ids[parent_indices],
        window,
    )

    is_match = np.zeros((len(contents), max_windows(window)), bool)
    is_match[parent_indices, window_offsets] = factors == window
    fragment_indices, edges = np.nonzero(
        np.diff(is_match[content_indices], axis=1, prepend=False, append=False)
    )
    fragment_indices = fragment_indices[::2]
    run_start = edges[::2]
    run_end = edges[1::2]
    start = fragments["start"].to_numpy()[fragment_indices] + run_start
    return pa.table(
        [
            fragments["block"].take(fragment_indices),
            start,
            run_end - run_start + window - 1,
        ],
        _MATCH_SCHEMA.names,
    ).cast(_MATCH_SCHEMA)


def _merge_spans(marks: pa.Table, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent matches within each text, and return the spans' start and end offsets."""
    start = marks["start"].to_numpy().astype(np.int64)
    start, end = np.sort(start), np.sort(start + marks["length"].to_numpy())
    is_span_start = np.ones(len(start), bool)
    is_span_start[1:] = (start[1:] > end[:-1]) | (
        (start[1:] == end[:-1]) & np.isin(start[1:], bounds)
    )
    return start[is_span_start], end[np.roll(is_span_start, -1)]


def _remove_spans(docs: pa.Table, marks: pa.Table) -> pa.Table:
    block = _Block.of(docs)
    start, end = _merge_spans(marks, block.bounds)
    span_offsets = np.searchsorted(start, block.bounds)
    doc_start = np.repeat(block.bounds[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [start - doc_start, end - doc_start], ["start", "end"]
    )

    segment_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(block.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.bounds),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary_array(
                block.data[keep_mask],
                block.bounds - lengths_to_offsets(end - start)[span_offsets],
            ),
        }
    )
