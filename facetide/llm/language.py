"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are stored bit-sliced, with one
bit per language in each slot, so the AND of an n-gram's slots gives all languages that contain it. A text is assigned
the language with the most hits after correcting for expected false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from facetide.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    iter_sorted_groups,
    split_text_batches,
)
from facetide.llm.frames import doc_id, store, text_bytes

UNDETERMINED = "und"

_ORDERS = (1, 2, 3, 5)
_SLOT_BITS = 21

# The two Bloom filter hashes are bit fields of a single 64-bit hash, starting at these offsets.
_PROBE_SHIFTS = (64 - _SLOT_BITS, 64 - 2 * _SLOT_BITS)

# Minimum frequency for an n-gram to be added to a language's filter. This bounds the filter's fill ratio.
_MIN_RATE = 1e-6

# Minimum frequency relative to the language that uses the n-gram most. This excludes foreign-language quotations.
_MIN_RELATIVE_RATE = 0.1

# Every eight languages take 2 MiB, so this caps the broadcast at 256 MiB.
_MAX_LANGUAGES = 1_024

_BATCH_BYTES = 128 << 10
_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101


@dataclass(frozen=True)
class _Letters:
    """Concatenated texts as lowercase code points, with non-letters mapped to 0.

    Each text is zero-padded so that no n-gram spans two texts and its length is a multiple of eight.
    """

    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Letters":
        prefix = " " * max(_ORDERS)
        decoded = (prefix + text.decode(errors="replace") for text in texts.to_pylist())
        padded = [text + " " * (8 - len(text) % 8) for text in decoded]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        alphabet = np.flatnonzero(np.bincount(code_points))
        lowercase_lookup = np.zeros(alphabet[-1] + 1, np.uint64)
        lowercase_lookup[alphabet] = [
            ord(char.lower()[0]) if char.isalpha() else 0 for char in map(chr, alphabet)
        ]
        return cls(
            lowercase_lookup.take(code_points),
            lengths_to_offsets([len(text) for text in padded])[:-1],
        )

    def gram_ends(self) -> np.ndarray:
        """Return a mask of valid n-gram end positions: each letter and the position just after each word."""
        is_letter = self.codes != 0
        return is_letter | np.roll(is_letter, 1)

    def gram_hashes(self) -> Iterator[np.ndarray]:
        """For each n-gram order, yield the hashes of the n-grams ending at each position."""
        hashes = np.full(len(self.codes), GOLDEN_RATIO)
        for order in range(1, max(_ORDERS) + 1):
            hashes = np.roll(hashes, 1)
            hashes ^= self.codes
            hashes *= GOLDEN_RATIO
            if order in _ORDERS:
                yield hashes

    def count_bit(self, masks: np.ndarray, bit: int) -> np.ndarray:
        """Count the one-byte masks with ``bit`` set in each text, using a popcount over eight masks at a time."""
        lanes = masks.view(np.uint64) & np.uint64(_LOW_BIT_OF_EACH_BYTE << bit)
        return np.add.reduceat(
            np.bitwise_count(lanes), self.starts // 8, dtype=np.int64
        )


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters for ``languages``. Language ``i`` uses bit ``i % 8`` of the slots in plane ``i // 8``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, languages: tuple[str, ...], planes: np.ndarray) -> "LanguageFilters":
        fill_ratios = [
            np.count_nonzero(planes[i // 8] & (1 << i % 8)) / planes.shape[1]
            for i in range(len(languages))
        ]
        return cls(languages, planes, np.array(fill_ratios) ** len(_PROBE_SHIFTS))

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's best-matching language and its n-gram hit rate, corrected for false positives."""
        letters = _Letters.of(texts)
        gram_ends = letters.gram_ends().view(np.uint8)
        gram_counts = letters.count_bit(gram_ends, 0) * len(_ORDERS)
        hits = np.zeros((len(texts), len(self.languages)))
        for hashes in letters.gram_hashes():
            probes = [
                (hashes >> np.uint64(shift)).view(np.int64) & ((1 << _SLOT_BITS) - 1)
                for shift in _PROBE_SHIFTS
            ]
            for plane_index, plane in enumerate(self.planes):
                masks = (
                    np.bitwise_and.reduce([plane.take(slots) for slots in probes])
                    * gram_ends
                )
                for language in range(
                    8 * plane_index, min(8 * plane_index + 8, len(self.languages))
                ):
                    hits[:, language] += letters.count_bit(masks, language % 8)
        fp_rates = self.false_positive_rates
        scores = (hits / np.maximum(gram_counts, 1)[:, None] - fp_rates) / (
            1 - fp_rates
        )
        scores = np.column_stack([scores, np.full(len(texts), -np.inf)])
        best_indices = np.where(
            gram_counts > 0, scores.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.max(axis=1).clip(0, 1))], ["lang_pred", "score"]
        )


def train_filters(
    labelled_docs: DataFrame, texts_per_language: int = 1_000
) -> LanguageFilters:
    """Train Bloom filters on the rows with non-null ``text`` and ``lang``.

    Each language is trained on at most ``texts_per_language`` full texts, sampled by hashing its texts into that many
    buckets and taking the smallest hash in each. Duplicates therefore count once, and the sample is independent of
    ids and row order. If there are no labelled rows, the result contains no languages.
    """
    spark = labelled_docs.sparkSession
    valid_docs = labelled_docs.filter(col("lang").isNotNull() & col("text").isNotNull())
    hashed = valid_docs.select(col("lang").cast("string"), text_bytes()).withColumn(
        "draw", xxhash64("text")
    )
    buckets = hashed.groupBy("lang", pmod("draw", lit(texts_per_language)))
    sample_keys = store(
        buckets.agg(F.min("draw").alias("draw")).select("lang", "draw")
    ).rows
    languages = sorted(
        lang
        for (lang,) in sample_keys.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has more values than the {_MAX_LANGUAGES} languages that the filters hold"
        )

    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")).cast("int")
        - 1
    )
    sample = hashed.join(
        broadcast(sample_keys.withColumn("language", language_index)), ["lang", "draw"]
    )
    planes = np.zeros((-(-len(languages) // 8), 1 << _SLOT_BITS), np.uint8)
    masks = _build_filter_masks(
        _count_grams(sample.select("language", "text").distinct())
    ).toArrow()
    planes[masks["plane"].to_numpy(), masks["slot"].to_numpy()] = masks[
        "mask"
    ].to_numpy()
    return LanguageFilters.of(tuple(languages), planes)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score``, the fraction of its n-grams found in that language.

    Predictions use only the text, which is never truncated. Null, empty and letterless texts get ``und`` with score 0,
    as do all texts if the filters contain no languages. Ties go to the first language in code-point order.
    Null and duplicate ids are preserved. Empty input produces empty output.
    """
    return _with_prediction(docs.select(doc_id(), "text"), filters).select(
        "row.doc_id", "verdict.*"
    )


def filter_identified(
    docs: DataFrame, filters: LanguageFilters, min_score: float
) -> DataFrame:
    """Return the full rows to which ``identify_languages`` assigns a language scoring at least ``min_score``."""
    prediction = col("verdict")
    is_identified = (prediction["lang_pred"] != UNDETERMINED) & (
        prediction["score"] >= min_score
    )
    return _with_prediction(docs, filters).filter(is_identified).select("row.*")


def _with_prediction(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    filters_broadcast = docs.sparkSession.sparkContext.broadcast(vars(filters))

    @arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        model = LanguageFilters(**filters_broadcast.value)
        batches = split_text_batches([pa.record_batch({"text": texts})], _BATCH_BYTES)
        return pa.concat_arrays([model.classify(batch["text"]) for batch in batches])

    # Mark the UDF nondeterministic so Spark does not duplicate the call in every filter on its result.
    prediction = classify.asNondeterministic()(text_bytes())
    return docs.select(struct("*").alias("row"), prediction.alias("verdict"))


def _count_grams(sample: DataFrame) -> DataFrame:
    """Count the occurrences of each hashed ``gram`` per ``language``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, group in iter_sorted_groups(batches, "language"):
            for batch in split_text_batches(group, 8 * _BATCH_BYTES):
                letters = _Letters.of(batch["text"])
                gram_ends = letters.gram_ends()
                grams, counts = np.unique(
                    [hashes[gram_ends] for hashes in letters.gram_hashes()],
                    return_counts=True,
                )
                languages = np.full(len(grams), language, np.int32)
                yield pa.record_batch(
                    {
                        "language": languages,
                        "gram": grams.view(np.int64),
                        "count": counts,
                    }
                )

    partial = sample.sortWithinPartitions("language").mapInArrow(
        count_partition, "language int, gram long, count long"
    )
    return store(
        partial.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    ).rows


def _build_filter_masks(gram_counts: DataFrame) -> DataFrame:
    """Return the ``mask`` for each ``plane`` and ``slot`` that has at least one language bit set."""
    totals = gram_counts.groupBy("language").agg(F.sum("count").alias("total"))
    rates = gram_counts.join(broadcast(totals), "language").withColumn(
        "rate", col("count") / col("total")
    )
    frequent = rates.filter(col("rate") >= _MIN_RATE).withColumn(
        "top", F.max("rate").over(Window.partitionBy("gram"))
    )
    slots = [
        shiftrightunsigned("gram", shift).bitwiseAND((1 << _SLOT_BITS) - 1)
        for shift in _PROBE_SHIFTS
    ]
    bits = frequent.filter(col("rate") >= _MIN_RELATIVE_RATE * col("top")).select(
        shiftright("language", 3).alias("plane"),
        explode(array(*slots).cast("array<int>")).alias("slot"),
        call_function("shiftleft", lit(1), col("language") % 8).alias("bit"),
    )
    return bits.groupBy("plane", "slot").agg(bit_or("bit").alias("mask"))
