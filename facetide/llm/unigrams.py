"""A word-unigram model with add-one smoothing, used as a baseline for other language models."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log10,
    log2,
    octet_length,
    when,
    xxhash64,
)

from facetide.llm.arrays import split_text_batches
from facetide.llm.frames import MaterializedTable, row_key, store, text_bytes

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = b""

_COUNTING_BATCH_BYTES = 16 << 20
_SCORING_BATCH_BYTES = 8 << 20

# Each word uses ceil(byte length / _BYTES_PER_SLOT) slots of the broadcast budget.
_BYTES_PER_SLOT = 32


def count_tokens(docs: DataFrame) -> MaterializedTable:
    """Return the corpus-wide ``count`` of each ``token``, including one end-of-text token per text.

    Texts are ASCII-lowercased and split on ASCII whitespace.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _COUNTING_BATCH_BYTES):
            yield pa.record_batch(
                pc.value_counts(_words(batch["text"])[0]).flatten(), ["token", "count"]
            )
            yield pa.record_batch({"token": [_END_TOKEN], "count": [len(batch)]})

    partial_counts = docs.select(text_bytes()).mapInArrow(
        count_partition, "token binary, count long"
    )
    counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    return store(
        counts,
        tokens=F.sum("count"),
        ends=F.sum(when(col("token") == lit(_END_TOKEN), col("count"))),
    )


def score_unigrams(
    docs: DataFrame, vocabulary: MaterializedTable, broadcast_words: int = 250_000
) -> DataFrame:
    """Score each text by summing ``log10((c + 1) / (N + V + 1))`` over its tokens.

    ``c`` is the token's vocabulary count, ``N`` the total token count and ``V`` the vocabulary size. Returns one row per
    distinct ``row_key`` with ``n_tokens``, ``n_known`` (tokens with ``c > 0``), ``train_tokens`` and ``base_score``.

    The ``broadcast_words`` most frequent words use a broadcast lookup, which removes skew and keeps most tokens out of
    the shuffle. Long words count as several, which also bounds the broadcast's size in bytes. The remaining words are
    joined, so the vocabulary can be arbitrarily large.

    A null or empty text has only the end-of-text token, and long texts are never truncated. Rows with the same id and
    text are deduplicated, even if the id is null. With an empty vocabulary every score is 0. Empty input produces
    empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        most_frequent_tokens(vocabulary.rows, broadcast_words)
    )
    end_count = vocabulary.totals["ends"] or 0
    total_tokens = vocabulary.totals["tokens"] or 0

    def look_up_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield a null-token summary row per text for its end token and frequent words, plus a row per rare word."""
        for batch in split_text_batches(batches, _SCORING_BATCH_BYTES):
            words, row_indices = _words(batch["text"])
            vocab_indices = (
                pc.index_in(words, broadcast_vocab.value["token"])
                .fill_null(-1)
                .to_numpy()
            )
            is_rare = vocab_indices < 0
            vocab_log_counts = np.append(
                np.log10(broadcast_vocab.value["count"].to_numpy() + 1), 0
            )
            hit_counts = np.bincount(row_indices[~is_rare], minlength=len(batch))
            log_counts = np.bincount(
                row_indices, vocab_log_counts[vocab_indices], len(batch)
            ).astype(float)
            rare_words = words.filter(is_rare)
            yield pa.record_batch(
                [
                    batch["row_key"],
                    pa.nulls(len(batch), pa.binary()),
                    hit_counts,
                    log_counts,
                ],
                column_names,
            )
            zero_columns = np.zeros(len(rare_words), np.int64), np.zeros(
                len(rare_words)
            )
            yield pa.record_batch(
                [
                    batch["row_key"].take(row_indices[is_rare]),
                    rare_words,
                    *zero_columns,
                ],
                column_names,
            )

    texts = docs.select(row_key(), text_bytes())
    schema = (
        texts.select("row_key")
        .schema.add("token", "binary")
        .add("found", "long")
        .add("log_counts", "double")
    )
    column_names = schema.names
    partial_scores = texts.mapInArrow(look_up_frequent_words, schema).withColumn(
        "is_text", col("token").isNull()
    )

    # Salt null join keys so they don't all land in one task. The leading space ensures they still match no token.
    salted_key = concat(lit(" "), xxhash64("row_key")).cast("binary")
    joined = partial_scores.withColumn("token", coalesce("token", salted_key)).join(
        vocabulary.rows, "token", "left"
    )

    num_copies = count_if("is_text")
    broadcast_hits = F.sum("found")
    aggregated = joined.groupBy("row_key").agg(
        ((broadcast_hits + count("*")) / num_copies).cast("long").alias("n_tokens"),
        ((broadcast_hits + count("count")) / num_copies + int(end_count > 0))
        .cast("long")
        .alias("n_known"),
        (F.sum(coalesce(log10(col("count") + 1), "log_counts")) / num_copies).alias(
            "log_counts"
        ),
    )
    score = (
        col("log_counts")
        + math.log10(end_count + 1)
        - col("n_tokens") * math.log10(total_tokens + vocabulary.count + 1)
    )
    return aggregated.withColumns(
        {"train_tokens": lit(total_tokens).cast("long"), "base_score": score}
    ).drop("log_counts")


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into ASCII-lowercased words, and return the words with their source row indices."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = word_lists.flatten().view(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), pc.list_parent_indices(word_lists).to_numpy()[is_word]


def most_frequent_tokens(counts: DataFrame, max_slots: int) -> pa.Table:
    """Return the tokens with the highest count per slot that fit within ``max_slots`` 32-byte slots.

    The cutoff is computed from a histogram to avoid sorting the vocabulary.
    """
    slots = greatest(ceil(octet_length("token") / _BYTES_PER_SLOT), lit(1))
    frequency_bin = floor(8 * log2(col("count") / slots))
    histogram = (
        counts.groupBy(frequency_bin.alias("level"))
        .agg(F.sum(slots).alias("places"))
        .toArrow()
    )
    histogram = histogram.sort_by([("level", "descending")])
    excluded_bins = histogram["level"].to_numpy()[
        np.cumsum(histogram["places"].to_numpy()) > max_slots
    ]
    return (
        counts.filter(frequency_bin > int(excluded_bins.max(initial=-1)))
        .toArrow()
        .combine_chunks()
    )
