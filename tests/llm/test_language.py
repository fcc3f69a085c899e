"""Tests for language identification on synthetic languages and held-out documents."""

import pytest
from pyspark.sql import functions as F

from ledgersieve.llm import language, queries
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values


@pytest.fixture(scope="module")
def training(spark):
    languages = ["bb"] * 40 + ["aa"] * 30 + ["cc"] * 20
    rows = [
        (n, f"Cookie notice\n{generate_text(n, lang=lang)}", lang)
        for n, lang in enumerate(languages)
    ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def dictionaries(training):
    return language.fit_dictionaries(training)


def predict_languages(spark, texts, dictionaries, **options):
    predictions = language.identify_language(
        documents(spark, texts), dictionaries, **options
    )
    return [row[1:] for row in values(predictions, "doc_id", "lang_pred", "accepted")]


def test_dictionaries_are_bounded_deterministic_and_exclude_boilerplate(
    training, dictionaries
):
    assert list(dictionaries) == ["bb", "aa", "cc"]
    assert not any(b"cookie" in content for content in dictionaries.values())
    assert language.fit_dictionaries(training.repartition(3)) == dictionaries
    assert len(language.fit_dictionaries(training, dictionary_chars=500)["aa"]) <= 500
    with pytest.raises(ValueError, match="more than 2"):
        language.fit_dictionaries(training, max_languages=2)


def test_identifies_unseen_texts_regardless_of_case_and_label(spark, dictionaries):
    texts = [generate_text("new", 30, lang).upper() for lang in SYLLABLES]
    assert predict_languages(spark, texts, dictionaries) == [
        (lang, True) for lang in SYLLABLES
    ]


def test_prediction_uses_full_text_not_prefix(spark, dictionaries):
    text = f"{generate_text('start', 3000, 'aa')} {generate_text('rest', 9000, 'cc')}"
    assert predict_languages(spark, [text], dictionaries) == [("cc", True)]


def test_rejects_low_margins_and_breaks_ties_by_most_common_language(
    spark, dictionaries
):
    mixed_text = " ".join(
        generate_text(n, 20, lang) for n in range(200, 220) for lang in ("bb", "cc")
    )
    tied, low_margin = predict_languages(
        spark, ["ψ", mixed_text], dictionaries, min_margin=0.1
    )
    assert tied == ("bb", False) and not low_margin[1]


def test_single_language_is_scored_against_no_dictionary_baseline(spark, dictionaries):
    texts = [generate_text("new"), "Ψυχή και λόγος"]
    assert predict_languages(spark, texts, {"aa": dictionaries["aa"]}) == [
        ("aa", True),
        ("aa", False),
    ]


def test_handles_edge_case_rows(spark, dictionaries):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (11, "12 + 3 = ½ €")])
    )
    assert list(language.fit_dictionaries(docs)) == ["aa"]
    predictions = language.identify_language(docs, dictionaries)
    undetermined = predictions.filter(
        "lang_pred = 'und' AND score = 0 AND NOT accepted"
    )
    assert values(undetermined, "doc_id") == [None, 5, 6, 7, 11]
    accepted_docs = language.filter_identified_languages(docs, dictionaries)
    assert accepted_docs.dtypes == docs.dtypes
    assert values(accepted_docs, "doc_id") == [None, 1, 1, 2, 2, 8]


def test_language_is_undetermined_without_training_data(spark):
    assert language.fit_dictionaries(documents(spark, [])) == {}
    assert predict_languages(spark, [generate_text(0)], {}) == [("und", False)]
    assert predict_languages(spark, [], {}) == []


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_source, tmp_path
):
    docs = queries.read_table(spark, sample_source, "documents")
    report = queries.document_languages(spark, sample_source)
    scored_docs = docs.join(report, "doc_id")
    hits = values(
        scored_docs.filter("held_out").selectExpr("lang = lang_pred AS hit"), "hit"
    )
    assert sum(hits) > 0.97 * len(hits) > 200

    relabelled_docs = scored_docs.withColumn("lang", F.expr("if(held_out, 'zz', lang)"))
    relabelled_docs.select(*docs.columns).write.parquet(f"{tmp_path}/documents.parquet")
    assert values(queries.document_languages(spark, str(tmp_path))) == values(report)
