"""Tests that the quality classifier is accurate and calibrated on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from modelkeel.llm import quality, queries
from modelkeel.llm.corpus import SCHEMAS, read_corpus
from modelkeel.llm.text_statistics import STATISTICS, measure
from tests.helpers import collect_by_key, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    generate_prose,
)


def _fit(spark, rows, labels):
    stats_df = documents(spark, rows).withColumn(
        "statistics", quality.text_statistics()
    )
    return quality.fit_quality_model(
        stats_df, spark.createDataFrame(labels, SCHEMAS["labels"])
    )


def _scores(spark, model, rows):
    return [
        row[0]
        for row in documents(spark, rows)
        .select(model.score(quality.text_statistics()))
        .collect()
    ]


def _make_synthetic_text(seed):
    """Return clean prose for even seeds and one of three corrupted variants for odd seeds."""
    text = generate_prose(seed, 20 + seed % 200)
    corrupted_texts = [
        text.replace(" ", "#$# "),
        text.upper(),
        " ".join(f"{word} " * 6 for word in text.split()),
    ]
    return corrupted_texts[seed % 3] if seed % 2 else text


def test_statistics_match_known_values_and_are_independent_of_batching():
    actual = dict(
        zip(STATISTICS, measure(pa.array(["Go go go go go!\n#"]))[0], strict=True)
    )
    assert actual["log_words"] == pytest.approx(np.log(7))
    assert (
        actual["words_said_again"] ** 2
        == pytest.approx(2 / 6)
        == actual["words_ending_in_symbol"] ** 2
    )
    texts = pa.array(text or "" for text in EDGE_CASE_TEXTS)
    assert np.array_equal(
        measure(texts),
        np.vstack([measure(texts[i : i + 1]) for i in range(len(texts))]),
    )
    assert np.isfinite(measure(texts)).all() and not measure(texts)[0].any()


def test_isotonic_curve_pools_adjacent_violators():
    knots, probabilities = quality.isotonic_curve(
        np.array([0.0, 1, 2, 3]), np.array([1.0, 1, 3, 1]), np.array([0.0, 1, 1, 1])
    )
    assert (knots.tolist(), probabilities.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])


def test_model_is_accurate_and_calibrated_despite_noisy_and_invalid_labels(
    spark, tmp_path
):
    labels = [(seed, (1 - seed % 2) ^ (seed % 11 == 0)) for seed in range(900)]
    labels += [(0, 1), (1, None), (2, -1), (None, 1), (10**9, 0)]
    model = _fit(
        spark, [(seed, _make_synthetic_text(seed)) for seed in range(900)], labels
    )
    quality.save_model(spark, model, f"{tmp_path}/model.json")
    held_out = [(seed, _make_synthetic_text(seed)) for seed in range(1000, 1300)]
    scores = np.array(
        _scores(spark, quality.load_model(spark, f"{tmp_path}/model.json"), held_out)
    )
    assert (scores[::2].mean(), scores[1::2].mean()) == pytest.approx(
        (10 / 11, 1 / 11), abs=0.03
    )
    accepted_docs = collect_by_key(
        quality.filter_by_quality(documents(spark, held_out), model), "doc_id"
    )
    assert len(set(accepted_docs) ^ set(range(1000, 1300, 2))) <= 3 and {
        row["score"] for row in accepted_docs.values()
    } == {"extra"}
    edge_case_scores = _scores(spark, model, make_edge_case_rows())
    assert len(edge_case_scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in edge_case_scores
    )

    points = np.random.default_rng(0).normal(size=(20, len(STATISTICS)))
    fourier_features = model.features(
        pa.array(list(points * model.scale + model.mean))
    )[:, :512]
    rbf_kernel = np.exp(-np.square(points[:, None] - points).mean(axis=2) / 2)
    assert np.abs(fourier_features @ fourier_features.T - rbf_kernel).mean() < 0.05


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    model = _fit(spark, [(1, "some text"), (2, None)], labels)
    assert _scores(spark, model, [(3, "other"), (None, None)]) == [score, score]
    assert records(quality.filter_by_quality(documents(spark, []), model)) == []


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    scored = collect_by_key(queries.quality_scores(spark, data_dir), "doc_id")
    labels_df = read_corpus(spark, data_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored.items()
    )
    held_out = [row for row in records(labels_df) if scored[row["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [scored[row["doc_id"]]["predicted"] == row["quality"] for row in held_out]
        )
        > 0.95
    )

    is_held_out = F.col("doc_id").isin([row["doc_id"] for row in held_out])
    corrupted_labels_df = labels_df.withColumn(
        "quality", F.when(is_held_out, 0).otherwise(F.col("quality"))
    )
    corrupted_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus(spark, data_dir).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored = collect_by_key(queries.quality_scores(spark, str(tmp_path)), "doc_id")
    assert [rescored[doc_id]["score"] for doc_id in scored] == pytest.approx(
        [row["score"] for row in scored.values()]
    )
