"""Tests for language identification on held-out texts, including closely related languages."""

import random

import numpy as np
import pytest

from beatbook.llm import languages
from tests.llm.corpora import collect_multiset, make_documents_df

SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages labelled with real codes. Languages in the same family share all but two syllables.
SYLLABLES = {
    "da": "en er de sk lig hed øj",
    "nb": "en er de sk lig het øy",
    "sv": "en er de sk lig och är",
    "es": "la os que ra do ción ñ",
    "pt": "la os que ra do ção nh",
    "xx": "ко ли на да ст ва пр",
}


def make_samples(texts_per_language: int, num_words: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)

    def make_text(lang: str) -> str:
        return " ".join(
            "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
        )

    return [
        (doc_id, make_text(lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * texts_per_language)
    ]


def identify_languages(spark, model, rows) -> list:
    return (
        make_documents_df(spark, rows, SCHEMA)
        .select("lang", model.identify(spark).alias("found"))
        .collect()
    )


@pytest.fixture(scope="module")
def training():
    rows = make_samples(40, 60, seed=0)
    return [
        *rows,
        *[rows[0]] * 200,
        (None, None, "fr"),
        (1, "1 2 3", "fr"),
        (2, "unlabelled", None),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return languages.fit(
        make_documents_df(spark, training, SCHEMA), texts_per_language=30
    )


def test_trains_pairwise_classifiers_between_and_within_families(model):
    assert model.families == [["da", "nb", "sv"], ["es", "pt"], ["xx"]]
    assert [weights.shape[1] for weights in model.weights] == [3, 3, 1, 0]


@pytest.mark.parametrize(("count", "words"), [(50, 8), (1, 30_000)])
def test_held_out_accuracy(spark, model, count, words):
    predictions = identify_languages(spark, model, make_samples(count, words, seed=1))
    assert np.mean([row.lang == row.found.lang for row in predictions]) >= 0.97
    assert all(0 < row.found.score <= 1 for row in predictions)


def test_model_is_independent_of_row_order_and_ids(spark, model, training):
    rows = [(0, text, lang) for _, text, lang in reversed(training)]
    retrained = languages.fit(
        make_documents_df(spark, rows, SCHEMA).repartition(5), texts_per_language=30
    )
    assert all(
        np.array_equal(*pair)
        for pair in zip(model.weights, retrained.weights, strict=True)
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    for name, original in {
        "trained": model,
        "untrained": languages.fit(make_documents_df(spark, [], SCHEMA)),
    }.items():
        languages.save_model(spark, original, str(tmp_path / name))
        loaded = languages.load_model(spark, str(tmp_path / name))
        assert loaded.families == original.families
        assert all(
            np.array_equal(*pair)
            for pair in zip(original.weights, loaded.weights, strict=True)
        )


@pytest.mark.parametrize("step", [1, 3, 50])
def test_features_preserve_ngrams_across_chunk_boundaries(monkeypatch, step):
    words = make_samples(1, 20, seed=3)[0][1].encode().split()
    expected = languages.features(words)
    monkeypatch.setattr(languages, "BYTES_PER_STEP", step)
    assert all(
        np.array_equal(*pair)
        for pair in zip(languages.features(words), expected, strict=True)
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, text, "da") for text in (None, "", " 12 ?! \U0001f600")]
    assert {tuple(row.found) for row in identify_languages(spark, model, rows)} == {
        ("und", 0.0)
    }


def test_filter_keeps_only_confident_predictions(spark, model):
    confident_rows = make_samples(2, 30, seed=2)
    docs_df = make_documents_df(
        spark,
        [
            *confident_rows,
            confident_rows[0],
            (None, None, None),
            (99, "漢字 漢字", "da"),
        ],
        SCHEMA,
    )
    assert collect_multiset(
        languages.filter_by_language_score(docs_df, model)
    ) == collect_multiset(
        make_documents_df(spark, [*confident_rows, confident_rows[0]], SCHEMA)
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "text", "en")], ("en", 1.0))]
)
def test_fewer_than_two_languages(spark, rows, expected):
    model = languages.fit(make_documents_df(spark, rows, SCHEMA))
    assert identify_languages(spark, model, [(1, "word", None)])[0].found == expected
    assert identify_languages(spark, model, []) == []


def test_rejects_too_many_unrelated_labels(spark):
    with pytest.raises(ValueError, match="machines"):
        languages.fit(
            make_documents_df(
                spark, [(n, "text", f"label {n}") for n in range(50)], SCHEMA
            )
        )
