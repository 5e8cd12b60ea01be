"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002)."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode
from xxhash import xxh64_intdigest

from facetide.llm.frames import filter_by_keep_flags, row_key, store, text_bytes
from facetide.llm.hamming import CELL_SIZE, find_spanning_edges
from facetide.operators.identities import connected_components

_HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle is counted. Text with
    fewer than ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the ``row_key`` and ``fingerprint`` of every row."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    texts = docs.select(row_key(), text_bytes())
    return texts.mapInArrow(
        fingerprint_batches, texts.select("row_key").schema.add("fingerprint", "long")
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``fingerprint``, ``component_id`` (the component's smallest id) and
    ``row_key``. Fingerprints are deduplicated before the search, which has no false negatives.

    Null text is treated as empty, and its fingerprint of 0 is matched like any other. Long text is not truncated, and
    duplicate rows are preserved. ``component_id`` is null only if every id in the component is null. Empty input
    returns an empty result.
    """
    fingerprints = store(compute_fingerprints(docs, shingle_words)).rows
    min_doc_id = F.min("row_key.doc_id").alias("first_id")
    doc_count = count("*").alias("copies")
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint").agg(min_doc_id, doc_count)
    ).rows
    edges = find_spanning_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, cell_size
    )
    endpoints = explode(array("high", "low")).alias("fingerprint")
    roots = (
        connected_components(store(edges).rows)
        .select(endpoints, col("low").alias("root"))
        .distinct()
    )

    # Most documents are singletons and need no component label.
    duplicates = distinct_fingerprints.join(roots, "fingerprint", "left").filter(
        col("root").isNotNull() | (col("copies") > 1)
    )
    members = store(duplicates.withColumn("root", coalesce("root", "fingerprint"))).rows
    components = store(
        members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    labels = store(
        components.joined_to(members, "root").select("fingerprint", "component_id")
    )
    return labels.joined_to(fingerprints, "fingerprint", "left").select(
        "row_key.doc_id",
        "fingerprint",
        coalesce("component_id", "row_key.doc_id").alias("component_id"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Keep the full row with the smallest id in each component. Rows with the same id and text are deduplicated."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_by_keep_flags(
        docs, groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )
