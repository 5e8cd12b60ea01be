import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from facetide.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_split,
    pack,
)
from facetide.llm.queries import packed_pieces, packing_layout
from facetide.llm.tokens import Encoder, default_tokenizer_path
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"ab Z9.,!'\n\t\r\x1c\x85\xa0\u2003\u3000\ufeffé中😀",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return tokenizer, Encoder(tokenizer)


def expected_pieces(tokenizer, rows):
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(sorted(range(len(token_ids), 0, -1024))):
            start = max(0, end - 1024)
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                token_ids[start:end].tobytes()
            )


def filled_sequences(packed_rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(max_examples=500)
@example(["\n\n", "a \n\n<|endoftext|>"])
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_best_fit_selects_tightest_bin_and_closes_fullest(sizes, max_open_bins):
    packer = BestFitPacker(12, max_open_bins)
    bin_loads = []
    for size in sizes:
        load = max((load for load in bin_loads if load + size <= 12), default=0)
        if load or len(bin_loads) == max_open_bins:
            bin_loads.remove(load or max(bin_loads))
        if load + size < 12:
            bin_loads.append(load + size)
        assert packer.place(size)[1] == load


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="cannot go"):
        BestFitPacker(8, 2).place(9)


def test_packs_all_documents_with_low_padding_overhead(
    spark, larger_data, sample_documents, tokenizer
):
    packed_rows = packed_pieces(spark, larger_data).collect()
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        expected_pieces(tokenizer, rows)
    )
    sequence_lengths = filled_sequences(packed_rows, 1024)
    assert len(sequence_lengths) <= 1.02 * sequence_lengths.total() / 1024


def test_edge_cases(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(0, 60_000)),
    ]
    rows += [(5, " a" * 1023), (6, " a" * 1024)]
    packed_rows = packing_layout(documents(spark, rows)).collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        expected_pieces(tokenizer, rows)
    )
    filled_sequences(packed_rows, 1024)
    assert packing_layout(documents(spark, [])).collect() == []


def test_heavily_duplicated_piece_is_distributed_across_shards(spark):
    pieces_df = with_conflicting_columns(
        table(spark, [(7, 3)] * 300, "doc_id long, length int")
    )
    packed_rows = pack(pieces_df, 10, open_bins=2, shard_pieces=50).collect()
    assert filled_sequences(packed_rows, 10).total() == 900
    assert max(Counter(row.sequence_id >> 32 for row in packed_rows).values()) < 100


def test_assembled_sequences_preserve_token_ids(spark, tokenizer):
    rows = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(12)]
    pieces_df = tokenize_and_split(
        documents(spark, rows), default_tokenizer_path(), 64, end_id=50_256
    )
    token_ids_by_doc = defaultdict(list)
    for sequence in assemble_sequences(pack(pieces_df, 64)).collect():
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        for doc_id, part in zip(sequence.doc_ids, parts):
            token_ids_by_doc[doc_id] += part.tolist()
    assert {
        doc_id: tokenizer.decode(token_ids)
        for doc_id, token_ids in token_ids_by_doc.items()
    } == dict(rows)
