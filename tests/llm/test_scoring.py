import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from facetide.llm.bit_model import (
    BOUNDARY,
    REFINEMENT_RATE,
    SEGMENT_BYTES,
    counter_indices,
)
from facetide.llm.context_mixing import score_texts, train_model
from facetide.llm.queries import language_model_scores
from facetide.llm.unigrams import count_tokens, most_frequent_tokens, score_unigrams
from tests.llm.corpus import to_multiset, documents, generate_text

TRAINING_ROWS = [
    (0, None),
    (1, ""),
    (None, "Ka ka"),
    (None, "Ka ka"),
    *((n, generate_text(n, 200)) for n in range(2, 30)),
]


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def unigram_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total()
    for doc_tokens in map(tokens, texts):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        yield len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, pytest.approx(score)


def extract_byte_ngrams(text):
    padded = bytes([BOUNDARY] * 4) + (text or "").encode() + bytes([BOUNDARY])
    return np.array(
        [int.from_bytes(padded[i : i + 5], "little") for i in range(len(padded) - 4)],
        np.uint64,
    )


def reference_log_probability(model, text):
    """Compute the log10 probability of a text sequentially, one bit at a time."""
    log_odds, gates = model.offers(extract_byte_ngrams(text))
    total = 0.0
    for position, bit in np.ndindex(gates.shape):
        if position % SEGMENT_BYTES == bit == 0:
            refinement_weights = np.zeros((8, len(log_odds) + 1))
        bit_log_odds = log_odds[:, position, bit]
        inputs = np.array(
            [model.weights[gates[position, bit]] @ bit_log_odds, *bit_log_odds]
        )
        probability = 1 / (1 + math.exp(-inputs[0] - refinement_weights[bit] @ inputs))
        refinement_weights[bit] += REFINEMENT_RATE * (1 - probability) * inputs
        total += math.log10(probability)
    return total


@pytest.fixture(scope="module")
def model(spark):
    return train_model(documents(spark, TRAINING_ROWS), slot_bits=18)


def test_query_scores_every_document(spark, larger_data, sample_documents):
    docs = sorted(sample_documents, key=lambda doc: doc["doc_id"])
    holdout_mask = [zlib.crc32(b"%d" % doc["doc_id"]) % 7 == 2 for doc in docs]
    texts = [doc["text"] for doc in docs]
    expected = unigram_scores(
        [text for text, held_out in zip(texts, holdout_mask) if not held_out], texts
    )
    actual = sorted(language_model_scores(spark, larger_data).collect())
    assert [row[:6] for row in actual] == [
        (doc["doc_id"], held_out, *e)
        for doc, held_out, e in zip(docs, holdout_mask, expected)
    ]
    assert all(-math.inf < row.score < 0 for row in actual)
    assert np.median([row.bits_per_byte for row in actual if row.held_out]) < 2.6


@pytest.mark.parametrize("broadcast_words", [0, 40, 100_000])
@pytest.mark.parametrize("training", [TRAINING_ROWS, []], ids=["trained", "untrained"])
def test_unigram_scores_match_reference_on_edge_cases(spark, training, broadcast_words):
    texts = [
        None,
        "",
        " \t",
        "KA\x0blo  É unseen\xa0word \x1cka",
        generate_text(77, 50_000),
        "new " * 100,
    ]
    docs_df = documents(spark, [*enumerate(texts), (3, texts[3])])
    actual = sorted(
        score_unigrams(
            docs_df, count_tokens(documents(spark, training)), broadcast_words
        ).collect()
    )
    assert [row[1:] for row in actual] == list(
        unigram_scores([text for _, text in training], texts)
    )


def test_counters_include_every_training_bit(model):
    indices = counter_indices(
        np.concatenate([extract_byte_ngrams(text) for _, text in TRAINING_ROWS]),
        model.orders,
        18,
    )
    assert np.array_equal(
        model.counters, np.bincount(indices.ravel(), minlength=len(model.counters))
    )


def test_next_byte_probabilities_sum_to_one(model):
    ngrams = np.array(
        [int.from_bytes(b" kal" + bytes([byte]), "little") for byte in range(256)],
        np.uint64,
    )
    log_odds, gates = model.offers(ngrams)
    mixed_log_odds = np.einsum("gbp,pgb->gb", model.weights[gates], log_odds)
    assert np.prod(1 / (1 + np.exp(-mixed_log_odds)), axis=1).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_scores_match_sequential_reference(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "é😀\0"),
        (3, "é😀\0"),
        (None, generate_text(50, 20)),
        (5, generate_text(51, 400)),
    ]
    actual = to_multiset(
        row[:2] for row in score_texts(documents(spark, rows), model).collect()
    )
    assert actual == [
        (doc_id, pytest.approx(reference_log_probability(model, text), rel=2e-3))
        for doc_id, text in to_multiset(rows)
    ]


def test_unseen_text_compresses_better_than_shuffled_text_and_weights_are_trained(
    spark, model
):
    text = generate_text(60, 400_000)
    shuffled = "".join(random.Random(0).sample(text[:5_000], 5_000))
    original_row, shuffled_row = sorted(
        score_texts(documents(spark, enumerate([text, shuffled])), model).collect()
    )
    assert original_row.bits_per_byte < 2 < 5 < shuffled_row.bits_per_byte
    assert not np.allclose(model.weights, model.weights[0])


def test_empty_tables(spark, model):
    assert score_texts(documents(spark, []), model).collect() == []
    assert (
        score_unigrams(
            documents(spark, []), count_tokens(documents(spark, []))
        ).collect()
        == []
    )
    untrained_model = train_model(documents(spark, []), slot_bits=14)
    assert score_texts(
        documents(spark, [(1, "abc")]), untrained_model
    ).first().bits_per_byte == pytest.approx(8)


def test_most_frequent_tokens_include_long_common_token(spark):
    # A synthetic URL appears in every document, while a much longer token appears in only two.
    url = "http://site.example/" + "a" * 70
    oversized_token = "z" * 5_000
    rows = [(n, f"{url} own{n} {oversized_token * (n < 2)}") for n in range(60)]
    frequent_tokens = most_frequent_tokens(
        count_tokens(documents(spark, rows)).rows, 10
    )
    assert sorted(frequent_tokens["token"].to_pylist()) == [b"", url.encode()]
