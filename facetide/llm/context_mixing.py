"""Score texts by how well a context-mixing model of the corpus compresses them.

The predictors depend only on n-gram frequencies, so training starts by counting n-grams across all texts. Counters
and mixing weights are then learned from that table in parallel. See ``bit_model`` for the underlying arithmetic.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from facetide.llm.arrays import flatten_bytes, hash64, split_text_batches
from facetide.llm.bit_model import (
    GATES,
    BitModel,
    counter_indices,
    extract_padded_grams,
    low_bytes_mask,
)
from facetide.llm.frames import row_key, store, text_bytes

_BATCH_BYTES = 4 << 20
_GRAMS_PER_SHARD = 131_072

# Number of counters per aggregation page.
_PAGE_SIZE = 1 << 15


def train_model(
    docs: DataFrame, orders: Sequence[int] = (1, 2, 3, 4), slot_bits: int = 22
) -> BitModel:
    """Train a model on every byte of ``text``. Null text is treated as empty, and duplicate rows are all counted.

    There is one predictor per context length in ``orders``, from 0 to 7 bytes. They share ``2 ** slot_bits`` counter
    pairs of four bytes each, which fixes the model size. Empty input produces a model with uniform bit probabilities.
    """
    orders = tuple(sorted(set(orders)))
    if not orders or orders[0] < 0 or orders[-1] > 7 or not 14 <= slot_bits <= 28:
        raise ValueError("orders must be from 0 to 7, and slot_bits from 14 to 28")
    gram_counts = store(_count_grams(docs, orders[-1]))
    shard_id = pmod(xxhash64("gram"), lit(gram_counts.count // _GRAMS_PER_SHARD + 1))
    shards = gram_counts.rows.withColumn("shard", shard_id)
    uniform_weights = np.full((GATES, len(orders)), 1 / len(orders))
    model = BitModel(orders, _sum_counters(shards, orders, slot_bits), uniform_weights)
    return (
        replace(model, weights=_learn_weights(shards, model))
        if gram_counts.count
        else model
    )


def score_texts(docs: DataFrame, model: BitModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``bits_per_byte`` and ``row_key`` for each row.

    The score is the log10 probability of the untruncated text plus an end-of-text marker, which counts as one byte.
    Online model updates are discarded after each text, so rows are scored independently.

    Null or empty text is scored as the marker alone. Null and duplicate ids are preserved. Empty input produces
    empty output.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            data, bounds = flatten_bytes(batch["text"])
            bits = BitModel(**model_broadcast.value).bits(data, bounds)
            scores = {
                "score": -bits * math.log10(2),
                "bits_per_byte": bits / (np.diff(bounds) + 1),
            }
            yield pa.record_batch({"row_key": batch["row_key"], **scores})

    texts = docs.select(row_key(), text_bytes())
    schema = (
        texts.select("row_key")
        .schema.add("score", "double")
        .add("bits_per_byte", "double")
    )
    return texts.mapInArrow(score_batches, schema).select(
        "row_key.doc_id", "score", "bits_per_byte", "row_key"
    )


def _count_grams(docs: DataFrame, max_order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            data, bounds = flatten_bytes(batch["text"])
            padded_grams, starts = extract_padded_grams(data, bounds, max_order)
            grams = np.concatenate(
                [
                    padded_grams[start : start + n + 1]
                    for start, n in zip(starts, np.diff(bounds))
                ]
            )
            grams &= low_bytes_mask(max_order + 1)
            unique_grams, counts = np.unique(grams, return_counts=True)
            yield pa.record_batch(
                {"gram": unique_grams.view(np.int64), "count": counts}
            )

    partial_counts = docs.select(text_bytes()).mapInArrow(
        count_partition, "gram long, count long"
    )
    return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def _sum_counters(
    shards: DataFrame, orders: Sequence[int], slot_bits: int
) -> np.ndarray:
    """Count how often each bit follows each hashed context. Pairs that overflow 16 bits are scaled proportionally."""

    def count_by_page(grams: pa.Table) -> pa.Table:
        indices = counter_indices(
            grams["gram"].to_numpy().view(np.uint64), orders, slot_bits
        )
        counts = np.broadcast_to(grams["count"].to_numpy()[:, None], indices.shape)
        sums = np.zeros(2 << slot_bits, np.int64)
        np.add.at(sums, indices.ravel(), counts.ravel())
        nonzero_indices = np.flatnonzero(sums)
        offsets = np.searchsorted(
            nonzero_indices, np.arange(0, len(sums) + 1, _PAGE_SIZE)
        ).astype(np.int32)
        return pa.table(
            {
                "page": np.arange(len(offsets) - 1),
                "places": pa.ListArray.from_arrays(
                    offsets, (nonzero_indices % _PAGE_SIZE).astype(np.int16)
                ),
                "counts": pa.ListArray.from_arrays(offsets, sums[nonzero_indices]),
            }
        )

    def sum_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((_PAGE_SIZE // 2, 2))
        for batch in batches:
            pairs += np.bincount(
                batch["places"].flatten(), batch["counts"].flatten(), _PAGE_SIZE
            ).reshape(-1, 2)
        pairs /= np.maximum(
            1, pairs.max(axis=1, keepdims=True) / np.iinfo(np.uint16).max
        )
        yield pa.record_batch(
            {
                "page": batch["page"][:1],
                "counters": [np.rint(pairs).astype("<u2").tobytes()],
            }
        )

    partials = shards.groupBy("shard").applyInArrow(
        count_by_page, "page long, places array<short>, counts array<long>"
    )
    counters = np.zeros(((2 << slot_bits) // _PAGE_SIZE, _PAGE_SIZE), np.uint16)
    for page, page_bytes in (
        partials.groupBy("page")
        .applyInArrow(sum_page, "page long, counters binary")
        .collect()
    ):
        counters[page] = np.frombuffer(page_bytes, "<u2")
    return counters.ravel()


def _learn_weights(shards: DataFrame, model: BitModel) -> np.ndarray:
    """Learn mixing weights online in each shard, then take their curvature-weighted average across shards."""
    model_broadcast = shards.sparkSession.sparkContext.broadcast(vars(model))

    def fit_shard(shard: pa.Table) -> pa.Table:
        grams = shard["gram"].to_numpy().view(np.uint64)
        counts = shard["count"].to_numpy()
        order = np.argsort(hash64(grams))
        weights, curvature = BitModel(**model_broadcast.value).learn(
            grams[order], counts[order]
        )
        equations = np.concatenate([curvature, curvature @ weights[:, :, None]], axis=2)
        return pa.table({"place": np.arange(equations.size), "term": equations.ravel()})

    terms = shards.groupBy("shard").applyInArrow(fit_shard, "place long, term double")
    term_sums = (
        terms.groupBy("place")
        .agg(F.sum("term").alias("term"))
        .toArrow()
        .sort_by("place")
    )
    model_broadcast.unpersist()
    equations = term_sums["term"].to_numpy().reshape(GATES, len(model.orders), -1)

    # Round away floating-point differences caused by nondeterministic summation order.
    return np.linalg.solve(equations[:, :, :-1], equations[:, :, -1:])[:, :, 0].round(4)
