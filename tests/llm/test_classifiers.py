"""Tests for the quality and toxicity classifiers. All abusive and corrupted text is synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmill.llm import queries
from starmill.llm.examples import sample_labelled_documents
from starmill.llm.logistic import Features, predict
from starmill.llm.quality import drop_low_quality, fit_quality, score_quality
from starmill.llm.toxicity import _fit_chain, fit_toxicity, score_toxicity
from starmill.operators.frames import create_local_df
from tests.llm.support import (
    CLASHING_NAMES,
    documents,
    sorted_tuples,
    with_clashing_columns,
    words,
)

EDGE_CASE_ROWS = [(1, None), (1, None), (None, ""), (2, "w1 w2 é " * 100_000)]


def label_table(spark, rows, *label_columns):
    return create_local_df(
        spark, rows, {"doc_id": "bigint"} | dict.fromkeys(label_columns, "int")
    )


@pytest.mark.parametrize(
    ("query", "label", "among"),
    [
        (queries.quality_scores, "quality", "true"),
        # Corrupted sample documents inherit the source text's toxic label, even if no abusive content remains.
        (queries.toxicity_scores, "toxic", "quality = 1 OR toxic = 0"),
    ],
)
def test_predicts_both_classes_accurately_on_held_out_documents(
    spark, large_dir, query, label, among
):
    scores_df = query(spark, large_dir).where("held_out").select("doc_id", "score")
    eval_pdf = scores_df.join(
        queries.read_table(spark, large_dir, "labels").where(among), "doc_id"
    ).toPandas()
    is_correct = (eval_pdf["score"] >= 0.5) == eval_pdf[label]
    assert is_correct.groupby(eval_pdf[label]).mean().min() > 0.95
    assert ((eval_pdf["score"] - eval_pdf[label]) ** 2).mean() < 0.01


def test_sample_is_bounded_and_deduplicated_without_truncating_text(spark):
    docs_df = documents(
        spark,
        [
            (1, "same"),
            (2, "same"),
            (3, None),
            (4, "unknown"),
            (5, "odd"),
            (None, "no id"),
        ],
    )
    labels_df = label_table(
        spark,
        [(1, 0), (2, 1), (3, 0), (3, 0), (4, None), (5, 7), (None, 1), (9, 1)],
        "y",
    )
    sample_df = sample_labelled_documents(
        docs_df, labels_df, ["y"], 10, 100
    ).selectExpr("string(text)", "labels")
    assert sorted_tuples(sample_df) == [("", [0]), ("same", [1])]
    assert sample_labelled_documents(docs_df, labels_df, ["y"], 1, 100).count() == 1
    assert sample_labelled_documents(docs_df, labels_df, ["y"], 10, 3).count() == 1


def test_quality_score_uses_full_text(spark):
    rng = random.Random(12)

    def make_text(is_high_quality: int, num_words: int = 80) -> str:
        return (" " if is_high_quality else "$$$ ###").join(words(rng, num_words, 300))

    train_df = documents(spark, [(n, make_text(n % 2)) for n in range(200)])
    model = fit_quality(
        train_df, label_table(spark, [(n, n % 2) for n in range(200)], "quality")
    )
    clean_text = make_text(1)
    test_df = with_clashing_columns(
        documents(
            spark,
            [
                (1, clean_text),
                (2, make_text(0)),
                (3, f"{make_text(1, 500)} {make_text(0, 20_000)}"),
            ],
        )
    )
    assert sorted_tuples(drop_low_quality(test_df, model)) == [
        (1, clean_text, *CLASHING_NAMES)
    ]
    scores = [
        score
        for _, _, score in sorted_tuples(
            score_quality(documents(spark, EDGE_CASE_ROWS), model)
        )
    ]
    assert scores[0] == scores[1] == scores[3] and all(
        0 <= score <= 1 for score in scores
    )


@pytest.mark.parametrize(("labels", "side"), [([], 0), ([(1, 1)], 1), ([(2, 0)], -1)])
def test_scores_are_defined_with_insufficient_labels(spark, labels, side):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    scored_df = score_quality(
        docs_df, fit_quality(docs_df, label_table(spark, labels, "quality"))
    )
    scored_df = score_toxicity(
        scored_df, fit_toxicity(docs_df, label_table(spark, labels, "toxic"))
    )
    assert (
        np.sign(
            np.array(scored_df.select("score", "toxicity.toxic").collect()) - 0.5
        ).tolist()
        == [[side, side]] * 4
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    labels_df = label_table(spark, [(1, 1, 1)], "quality", "toxic")
    assert score_quality(docs_df, fit_quality(docs_df, labels_df)).collect() == []
    assert score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)).collect() == []


def test_classifier_chain_uses_earlier_predictions_as_features(spark):
    """A linear bag-of-words model alone cannot detect that a text contains both an insult and a threat."""
    rng, texts, labels = random.Random(13), [], []
    for doc_id in range(3000):
        has_insult, has_threat = rng.random() < 0.4, rng.random() < 0.4
        toxic_tokens = [
            f"in{rng.randrange(12)}" for _ in range(has_insult * rng.randint(1, 5))
        ]
        toxic_tokens += [
            f"th{rng.randrange(12)}" for _ in range(has_threat * rng.randint(1, 5))
        ]
        texts.append(
            (doc_id, " ".join(words(rng, 20, 200) + toxic_tokens).title() + "!")
        )
        labels.append(
            (
                doc_id,
                int(has_insult),
                int(has_threat),
                None if doc_id % 10 == 0 else int(has_insult and has_threat),
            )
        )
    docs_df = documents(spark, texts)
    categories = ["insult", "threat", "severe"]
    chain = fit_toxicity(
        docs_df, label_table(spark, labels[:2000], *categories), categories
    )
    assert chain.weights["severe"][-3:-1].min() > 3
    scores = dict(
        score_toxicity(docs_df, chain)
        .where(F.col("doc_id") >= 2000)
        .select("doc_id", "toxicity")
        .collect()
    )
    for doc_id, has_insult, has_threat, _ in labels[2000:]:
        assert [round(score) for score in scores[doc_id]] == [
            has_insult,
            has_threat,
            has_insult * has_threat,
        ]


def test_detects_rare_toxic_terms_despite_many_common_toxic_terms(spark):
    common_toxic = [
        " ".join(f"c{word_id}" for word_id in range(i % 30, 1500, 30))
        for i in range(600)
    ]
    rare_toxic = [f"r{i}" for i in range(10)]
    non_toxic = [f"w{i}" for i in range(100)]
    texts = [*common_toxic, *rare_toxic * 12, *non_toxic * 20]
    docs_df = documents(
        spark, [(doc_id, f"{text} {doc_id}") for doc_id, text in enumerate(texts)]
    )
    labels_df = label_table(
        spark,
        [(doc_id, int(text not in non_toxic)) for doc_id, text in enumerate(texts)],
        "toxic",
    )
    scored_df = score_toxicity(
        documents(spark, enumerate(rare_toxic + non_toxic)),
        fit_toxicity(docs_df, labels_df),
    )
    assert (
        sorted(row["text"] for row in scored_df.where("toxicity.toxic > 0.5").collect())
        == rare_toxic
    )


def test_classifier_chain_avoids_label_leakage_from_overfitted_model():
    random_labels = np.random.default_rng(14).integers(0, 2, 400).astype(float)
    one_feature_per_row = Features.dense(3 * np.eye(400))
    first_weights, second_weights = _fit_chain(
        one_feature_per_row,
        0,
        np.stack([random_labels, random_labels], axis=1),
        folds=4,
    )
    assert (
        predict(one_feature_per_row, first_weights).round() == random_labels
    ).all() and second_weights[-2] <= 0.1
