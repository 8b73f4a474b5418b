"""Tests for the language and toxicity classifiers on holdout and synthetic documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hoopmart.llm import language, queries, toxicity
from hoopmart.session import create_small_df
from tests.llm import made_up
from tests.llm.tables import assert_rows, read_texts

SYLLABLES = {
    "aa": "ka lo mi su",
    "bb": "ter ung sch ei",
    "ru": "да не то ми",
    "ja": "の か 語 日",
}


@pytest.mark.parametrize(
    "query", [queries.predicted_languages, queries.toxicity_scores]
)
@pytest.mark.parametrize("corpus", ["awkward_corpus", "empty_corpus"])
def test_every_row_has_holdout_flag_and_score(spark, request, query, corpus):
    data_dir = request.getfixturevalue(corpus)
    expected = [
        (doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0, True)
        for doc_id, _ in read_texts(data_dir)
    ]
    result_df = query(spark, data_dir).selectExpr(
        "doc_id", "held_out", "score between 0 and 1"
    )
    assert_rows(result_df, expected)


def test_language_accuracy_on_holdout_set(spark, sample_tables):
    docs_df = queries.read_table(spark, sample_tables, "documents")
    holdout_df = (
        queries.predicted_languages(spark, sample_tables)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert holdout_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_mixed_language_texts_are_segmented_into_spans(spark):
    rows = [
        (n, made_up.generate_text(n, 80, s), lang)
        for lang, s in SYLLABLES.items()
        for n in range(9)
    ]
    rows += [(None, "123", "digits"), (1, None, "none"), (2, "ka lo", None)]
    model = language.train(
        create_small_df(spark, rows, "doc_id long, text string, lang string"), 5
    )
    assert model.languages == sorted(SYLLABLES)

    aa_text = made_up.generate_text(20, 40, SYLLABLES["aa"])
    bb_text = made_up.generate_text(21, 8, SYLLABLES["bb"])
    texts = [
        f"{aa_text}. {bb_text} 😀 да{aa_text}",
        f"{aa_text} ei {aa_text}",
        "語の日",
        "αβγ",
        None,
        "4 + 4",
    ]
    docs_df = made_up.documents(spark, list(enumerate(texts)), clashing=True)
    predictions_df = language.identify_languages(docs_df, model).sort("doc_id")
    mixed, noisy, japanese, unknown, *non_alphabetic = predictions_df.collect()
    spans = [(mixed.text[start:stop], lang) for start, stop, lang in mixed.lang_spans]
    assert spans == [(aa_text, "aa"), (bb_text, "bb"), ("да", "ru"), (aa_text, "aa")]
    assert mixed.lang_pred == "aa" and 0.7 < mixed.lang_score < 1
    assert (noisy.lang_pred, noisy.lang_score, japanese.lang_pred) == ("aa", 1, "ja")
    assert unknown.lang_pred in SYLLABLES
    assert [(row.lang_pred, row.lang_score) for row in non_alphabetic] == [
        ("und", 0)
    ] * 2


@pytest.mark.parametrize("penalty", [0, 7, 60, 5000])
def test_span_scores_match_reference_viterbi(penalty):
    scores = np.random.default_rng(penalty).integers(-9, 1, (3, 1500), dtype=np.int32)
    bounds = np.array([0, 0, 1, 64, 65, 900, 1500, 1500])
    starts, stops, languages = language.decode_language_spans(scores, bounds, penalty)
    path = np.repeat(languages, stops - starts)
    for start, stop in zip(bounds, bounds[1:]):
        best_scores = np.zeros(3)
        for column in scores.T[start:stop]:
            best_scores = np.maximum(best_scores, best_scores.max() - penalty) + column
        doc_path = path[start:stop]
        path_score = scores[
            doc_path, np.arange(start, stop)
        ].sum() - penalty * np.count_nonzero(np.diff(doc_path))
        assert path_score == best_scores.max()


def test_toxicity_recall_and_false_positive_rate_on_holdout_set(spark, data_root):
    labels_df = queries.read_table(spark, data_root / "sf0.1", "labels")
    holdout_df = queries.toxicity_scores(spark, data_root / "sf0.1").filter("held_out")
    positive_rates = dict(
        holdout_df.join(labels_df, "doc_id").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_toxicity_is_detected_at_any_position_but_not_across_documents(spark):
    # "Zorblat" is a made-up insult.
    texts = [
        (n, made_up.generate_text(n, 30) + " zorblat" * (n % 4 == 0))
        for n in range(400)
    ]
    labels_df = spark.range(400).selectExpr("id as doc_id", "int(id % 4 = 0) as toxic")
    model = toxicity.train(
        made_up.documents(spark, texts, clashing=True), labels_df, max_rows=300
    )
    expected = {
        "nice " * 400_000 + "ZORBLAT!": True,
        "a zor": False,
        "blat b": False,
        None: False,
    }
    docs_df = create_small_df(spark, zip(expected), "text string").coalesce(1)
    assert_rows(
        docs_df.select("text", toxicity.score(model) >= 0.5), list(expected.items())
    )


def test_single_class_labels_give_constant_score(spark):
    docs_df = made_up.documents(
        spark, [(n, made_up.generate_text(n, 9)) for n in range(9)]
    )
    model = toxicity.train(docs_df, docs_df.select("doc_id", lit(0).alias("toxic")))
    assert_rows(
        docs_df.select(F.round(toxicity.score(model), 3)).distinct(), [(0.048,)]
    )
