import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from facetide.llm.language import (
    LanguageFilters,
    identify_languages,
    filter_identified,
    train_filters,
)
from facetide.llm.queries import document_languages
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

# Ten synthetic languages, more than fit in a single bit plane of the filters.
SYLLABLES = {
    f"l{lang_index}": [
        "".join(random.Random(f"{lang_index} {n}").choices(alphabet, k=2))
        for n in range(12)
    ]
    for lang_index, alphabet in enumerate(
        ["abcdefghiklmnop"] * 8 + ["абвгдежз", "山川日月水火木金"]
    )
}


def make_labelled_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, "text string, lang string"))


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (generate_text(seed, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    return train_filters(
        make_labelled_df(spark, [*rows, (None, "none"), ("unlabelled", None)])
    )


def test_held_out_accuracy(spark, larger_data, sample_documents):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    predictions = document_languages(spark, larger_data).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.95
    )


def test_edge_cases(spark, filters):
    rows = [
        (lang, generate_text(99, 30, syllables).upper())
        for lang, syllables in SYLLABLES.items()
    ]
    rows += [("und", None), ("und", ""), ("und", "12 ?! ² 😀"), rows[0]]
    rows += [
        (
            "l3",
            generate_text(1, 20_000, SYLLABLES["l2"])
            + " "
            + generate_text(1, 60_000, SYLLABLES["l3"]),
        )
    ]
    ids = [None, *range(1, len(rows) - 1), 1]
    predictions = identify_languages(
        documents(spark, zip(ids, (text for _, text in rows))), filters
    ).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        zip(ids, (lang for lang, _ in rows))
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


def test_drops_unknown_language_and_non_alphabetic_texts(spark, filters):
    docs_df = documents(
        spark,
        [
            (1, generate_text(50, 40, SYLLABLES["l0"])),
            (2, "zzyx wvuq rrst"),
            (3, "404"),
            (4, None),
        ],
    )
    assert (
        filter_identified(docs_df, filters, 0.4).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_batch_predictions_match_individual_predictions(filters):
    texts = [generate_text(seed, seed, SYLLABLES["l1"]).encode() for seed in range(12)]
    batch_predictions = filters.classify(pa.array(texts)).to_pylist()
    assert batch_predictions == [
        filters.classify(pa.array([text]))[0].as_py() for text in texts
    ]


def test_saturated_filter_false_positives_do_not_inflate_score(filters):
    planes = filters.planes.copy()
    planes[0] |= np.random.default_rng(0).random(planes.shape[1]) < 0.8
    unknown_language_text = "".join(map(chr, range(0x5000, 0x9000))).encode()
    assert (
        LanguageFilters.of(filters.languages, planes)
        .classify(pa.array([unknown_language_text]))[0]["score"]
        .as_py()
        < 0.05
    )


def test_ties_break_alphabetically_and_training_ignores_duplicates(spark):
    rows = [
        ("same words", "b"),
        ("same words", "a"),
        ("other", "c"),
        ("more", "c"),
        ("yet again", "c"),
    ]
    baseline = train_filters(make_labelled_df(spark, rows), texts_per_language=2)
    assert baseline.classify(pa.array([b"same words"]))[0]["lang_pred"].as_py() == "a"
    assert np.array_equal(
        baseline.planes,
        train_filters(make_labelled_df(spark, rows[::-1] + rows[2:3] * 50), 2).planes,
    )


def test_empty_tables(spark, filters):
    assert identify_languages(documents(spark, []), filters).collect() == []
    untrained = train_filters(make_labelled_df(spark, []))
    assert identify_languages(
        documents(spark, [(1, "words")]), untrained
    ).collect() == [(1, "und", 0.0)]
