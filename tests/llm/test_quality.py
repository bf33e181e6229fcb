"""Tests for the quality classifier: solver optimality and accuracy on held-out labels."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.nbsvm import dual_coordinate_descent
from riskloom.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    fit_quality_model,
    ngram_features,
    quality_score,
)
from riskloom.sources.catalog import read_table
from tests.helpers import pairwise_auc, query_records
from tests.llm.corpus import (
    assert_columns_untouched,
    generate_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def sample_text(seed, length=30):
    """Generate synthetic text. Every fourth seed gives low-quality text in uppercase with exclamation marks."""
    return (
        generate_text(seed, length) + "."
        if seed % 4
        else generate_text(seed, length).upper().replace(" ", "!! ")
    )


def make_labelled_docs(spark, count=200):
    docs = table(spark, [(n, sample_text(n)) for n in range(count)])
    return docs, table(spark, [(n, int(n % 4 > 0)) for n in range(count)], LABEL_SCHEMA)


def test_solver_approximately_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(300, 6)) / 3
    labels = np.sign(inputs @ rng.normal(size=6) + 0.3 + rng.normal(size=300) / 4)

    def objective(params):
        return (
            params @ params / 2
            + np.maximum(1 - labels * (inputs @ params[:6] + params[6]), 0).sum()
        )

    solution = np.append(
        *dual_coordinate_descent(
            [np.arange(6)] * 300, list(inputs), labels, 6, 1.0, seed=0
        )
    )
    assert objective(solution) <= 1.02 * min(
        objective(solution + step) for step in rng.normal(size=(3000, 7)) / 10
    )


def test_features_are_distinct_and_independent_of_other_texts_in_batch():
    texts = ["same same", "same", "", "Word, WORD!! 12 é", "same same"]
    features, offsets = ngram_features(pa.array(texts))
    for text, doc_features in zip(texts, np.split(features, offsets[1:-1])):
        assert len(set(doc_features)) == len(doc_features) > 0 and np.array_equal(
            doc_features, ngram_features(pa.array([text]))[0]
        )


def test_log_count_ratios_and_scores_match_reference(spark):
    def extract_features(doc_id):
        return set(ngram_features(pa.array([sample_text(doc_id)]))[0].tolist())

    negatives, positives = (
        [extract_features(n) for n in range(200) if (n % 4 > 0) == label]
        for label in (False, True)
    )

    def log_count_ratio(feature):
        negative_rate, positive_rate = (
            sum(feature in doc for doc in class_docs) / len(class_docs) + 2 / 200
            for class_docs in (negatives, positives)
        )
        return math.log(positive_rate / negative_rate)

    model = fit_quality_model(*make_labelled_docs(spark))
    docs = table(spark, [(n, sample_text(n)) for n in range(190, 210)])
    for doc_id, score in docs.select("doc_id", quality_score(model)).collect():
        ratios = {
            feature: log_count_ratio(feature) for feature in extract_features(doc_id)
        }
        assert model.ratios[list(ratios)] == pytest.approx(
            list(ratios.values()), abs=1e-5
        )
        weighted_sum = sum(
            float(model.weights[feature]) * value for feature, value in ratios.items()
        )
        margin = weighted_sum / max(math.hypot(*ratios.values()), 1) + model.bias
        assert score == pytest.approx(
            1 / (1 + math.exp(-model.slope * margin - model.shift)), abs=1e-5
        )
    assert drop_low_quality(table(spark, []), model, 0.3).count() == 0


def test_all_negative_labels_drop_every_document(spark):
    docs, labels = make_labelled_docs(spark, 20)
    assert (
        drop_low_quality(
            docs, fit_quality_model(docs, labels.filter("quality = 0")), 0.3
        ).count()
        == 0
    )


def test_scores_and_filters_untruncated_texts_and_edge_case_rows(spark):
    model = fit_quality_model(*make_labelled_docs(spark))
    mixed_quality_text = sample_text(1, 500) + " " + sample_text(0, 50_000)
    rows = [
        (1, sample_text(901)),
        (1, sample_text(901)),
        (None, sample_text(903)),
        (2, sample_text(904)),
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            [
                *rows,
                (3, None),
                (4, ""),
                (5, mixed_quality_text),
                (6, sample_text(1, 50_000)),
            ],
        )
    )
    scores = dict(docs.select("doc_id", quality_score(model)).collect())
    assert (
        min(scores[1], scores[None], scores[6]) > 0.7
        and scores[2] < 0.3
        and 0 < scores[3] == scores[4] < 1
    )
    assert scores[5] < scores[6] - 0.2
    result = drop_low_quality(docs, model, 0.3)
    retained_rows = result.collect()
    assert {row.doc_id for row in retained_rows} == {
        doc_id for doc_id, score in scores.items() if score >= 0.3
    }
    assert_columns_untouched(result, docs, retained_rows)


def test_duplicate_rows_and_invalid_labels_do_not_change_model(spark):
    docs, labels = make_labelled_docs(spark)
    noisy_docs = docs.union(docs).union(
        table(spark, [(500, "disputed"), (501, "unmarked"), (None, "no id")])
    )
    invalid_labels = table(
        spark,
        [(500, 0), (500, 1), (501, None), (501, 7), (None, 0), (999, 0)],
        LABEL_SCHEMA,
    )
    baseline = fit_quality_model(docs, labels)
    noisy = fit_quality_model(noisy_docs, labels.union(labels).union(invalid_labels))
    assert np.array_equal(baseline.weights, noisy.weights) and (
        baseline.bias,
        baseline.slope,
    ) == (noisy.bias, noisy.slope)


@pytest.mark.parametrize(
    "training, expected",
    [
        (TrainingConfig(), 151 / 152),
        (TrainingConfig(max_rows=8), 0.9),
        (TrainingConfig(max_indicators=0), 0.5),
    ],
)
def test_score_is_smoothed_prior_for_single_class_or_empty_sample(
    spark, training, expected
):
    docs, labels = make_labelled_docs(spark)
    model = fit_quality_model(docs, labels.filter("quality = 1"), training)
    assert model.probabilities(
        *ngram_features(pa.array(["anything", ""]))
    ) == pytest.approx(expected)


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in query_records(data_dir, "FROM labels")
    }
    rows = queries.quality_scores(spark, data_dir).collect()
    assert len(rows) == len(query_records(data_dir, "SELECT doc_id FROM documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.95
    )
    assert (
        pairwise_auc(
            [labels[row.doc_id] for row in held_out_rows],
            [row.score for row in held_out_rows],
        )
        >= 0.95
    )


def test_held_out_labels_do_not_leak_into_production_model(spark, small_dir):
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    baseline, flipped_model = (
        queries.fit_production_quality_model(docs, labels_df)
        for labels_df in (labels, flipped_labels)
    )
    assert (
        np.array_equal(baseline.weights, flipped_model.weights)
        and baseline.weights.any()
    )
