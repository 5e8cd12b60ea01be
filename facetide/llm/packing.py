"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling", 2024). The
packing algorithm follows Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from facetide.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    expand_counts,
    iter_sorted_groups,
    split_text_batches,
)
from facetide.llm.frames import doc_id, store, text_bytes
from facetide.llm.tokens import Encoder, load_tokenizer, broadcast_tokenizer

_BATCH_BYTES = 4 << 20

# Number of low bits in a sequence id reserved for the per-shard counter. The high bits hold the shard number.
_SERIAL_BITS = 32


class BestFitPacker:
    """Best-fit bin packer that keeps at most ``open_bins`` bins open, indexed by free space.

    Bit ``f`` of a bitset is set when some bin has ``f`` free space. The best fit for an item is the lowest set bit at
    or above its size, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._vacancies = open_bins
        self._bins_with_free: list[list[int]] = [[] for _ in range(capacity)]
        self._bitset = 0
        self._opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, and return the bin id and the item's offset within it.

        If no bin has room, open a new one, first closing the fullest bin if the open-bin limit has been reached.
        """
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"a piece of {size} tokens cannot go into sequences of {self._capacity}"
            )
        if self._bitset >> size:
            bin_id, free_space = self._take_tightest(size)
        else:
            if not self._vacancies:
                self._take_tightest(0)
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if remaining := free_space - size:
            self._bins_with_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self._vacancies -= 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, size: int) -> tuple[int, int]:
        candidate_bits = self._bitset >> size
        free_space = size + (candidate_bits & -candidate_bits).bit_length() - 1
        bins = self._bins_with_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._vacancies += 1
        return bins.pop(), free_space


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids`` (token
    ids encoded as little-endian uint32 bytes). Every piece after a document's first has exactly ``capacity`` tokens.

    Null or empty text produces one piece containing only ``end_id``, and long text produces as many as needed. Rows
    are processed independently, even if their ids are null or duplicated. Empty input returns an empty result.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_text_batches(batches, _BATCH_BYTES):
            encoder = encoder or Encoder(load_tokenizer(tokenizer_broadcast.value))
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            token_counts = np.diff(offsets) + 1
            row_idx, piece_idx = expand_counts(-(-token_counts // capacity))
            end = (token_counts[row_idx] - 1) % capacity + 1 + piece_idx * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(
                        ids, ids.itemsize * lengths_to_offsets(length)
                    ),
                }
            )

    texts = docs.select(
        doc_id(), make_valid_utf8(text_bytes().cast("string")).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    open_bins: int = 16_384,
    shard_pieces: int = 65_536,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, without exceeding ``capacity``.

    ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are overwritten, and
    all other columns are preserved.

    Pieces are randomly assigned to shards of about ``shard_pieces`` rows, and each shard is streamed through its own
    packer. Within a shard, pieces are processed in rounds of about ``open_bins``, longest first, so bins opened by
    long pieces are still open for short ones. Ties are broken by the random key, which spreads out copies of the same
    document. The keys are materialized first so that task retries produce the same packing.
    """
    payload = pieces.drop("sequence_id", "offset")
    random_key = xxhash64(monotonically_increasing_id())
    keyed_pieces = store(
        payload.select(struct("*").alias("piece"), random_key.alias("draw"))
    )
    num_shards = max(1, math.ceil(keyed_pieces.count / shard_pieces))
    num_rounds = max(1, math.ceil(keyed_pieces.count / num_shards / open_bins))
    sorted_pieces = (
        keyed_pieces.rows.withColumn("shard", pmod("draw", lit(num_shards)))
        .repartition(num_shards, "shard")
        .sortWithinPartitions(
            "shard",
            pmod(xxhash64("draw"), lit(num_rounds)),
            desc("piece.length"),
            "draw",
        )
    )

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, group in iter_sorted_groups(batches, "shard"):
            packer = BestFitPacker(capacity, open_bins)
            for batch in group:
                lengths = (
                    batch["piece"].field("length").fill_null(0).to_numpy().tolist()
                )
                bin_id, offset = np.array(
                    [packer.place(length) for length in lengths]
                ).T
                sequence_id = (shard << _SERIAL_BITS) + bin_id
                yield pa.record_batch(
                    {
                        "piece": batch["piece"],
                        "sequence_id": sequence_id,
                        "offset": offset,
                    }
                )

    schema = (
        keyed_pieces.rows.select("piece")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_pieces.mapInArrow(pack_shards, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for the attention mask."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
