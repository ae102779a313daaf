"""Tests for the compression-based quality classifier. The corrupted texts defined here are synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard

from pitchframe.llm import jobs, recipe
from pitchframe.llm.compression import (
    LEVEL,
    SEGMENT_BYTES,
    Classifier,
    score_quality,
    split_segments,
    train_classifier,
)
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import assert_same_rows, read_table, collect_rows, collect_column


def shouting(rng: random.Random, length: int) -> str:
    return "!! ".join(prose(rng, length).upper().split())


def stuttering(rng: random.Random, length: int) -> str:
    return f"{prose(rng, 1)} " * length


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def labelled_rows():
    rng = random.Random(0)
    text_generators = [prose, prose, prose, shouting, stuttering]
    return [
        (
            doc_id,
            text_generators[doc_id % 5](rng, rng.randint(80, 400)),
            int(doc_id % 5 < 3),
        )
        for doc_id in range(600)
    ]


@pytest.fixture(scope="module")
def corpus(spark, labelled_rows):
    return documents(
        spark, [row[:2] for row in labelled_rows] + make_edge_case_documents()
    )


@pytest.fixture(scope="module")
def classifier(spark, labelled_rows, corpus):
    edge_case_labels = [(None, 1), (1, None), (9_000, 0), (9_000, 1), (77_777, 1)]
    return recipe.train_quality_classifier(
        corpus, labels(spark, [row[::2] for row in labelled_rows] + edge_case_labels)
    )


def test_segments_cover_the_text_evenly():
    for size in (0, 1, SEGMENT_BYTES, SEGMENT_BYTES + 1, 10 * SEGMENT_BYTES - 1):
        text = random.Random(size).randbytes(size)
        segments = list(split_segments(text))
        assert b"".join(segments) == text and len(segments) == math.ceil(
            size / SEGMENT_BYTES
        )
        assert all(
            size // len(segments) <= len(segment) <= SEGMENT_BYTES
            for segment in segments
        )


def test_edge_case_scores_match_reference_implementation(spark, classifier):
    def get_compressed_size(text: bytes, dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
        )
        return sum(
            len(compressor.compress(segment)) for segment in split_segments(text)
        )

    def score_document(doc_id: int | None, text: bytes) -> tuple:
        good_bytes, bad_bytes = (
            get_compressed_size(text, dictionary)
            for dictionary in (
                classifier.dictionaries.good,
                classifier.dictionaries.bad,
            )
        )
        size, (intercept, margin_weight, gap_weight) = (
            max(len(text), 1),
            classifier.calibration,
        )
        ratio_gap = max(
            classifier.usual_ratio - min(good_bytes, bad_bytes, len(text)) / size, 0
        )
        logit = (
            intercept
            + margin_weight * math.asinh(100 * (bad_bytes - good_bytes) / size)
            + gap_weight * 10 * ratio_gap
        )
        return doc_id, 1 / (1 + math.exp(-logit)), len(text), good_bytes, bad_bytes

    expected = [
        score_document(doc_id, (text or "").encode())
        for doc_id, text, _ in make_edge_case_documents()
    ]
    assert_same_rows(
        collect_rows(
            score_quality(documents(spark, make_edge_case_documents()), classifier)
        ),
        expected,
    )


def test_classifies_unseen_documents_on_full_text_at_any_length(spark, classifier):
    rng = random.Random(1)
    good_texts = [prose(rng, length) for length in (150, 2_000, 200_000)]
    bad_texts = [
        shouting(rng, 150),
        stuttering(rng, 50_000),
        f"{prose(rng, 3_000)} {shouting(rng, 100_000)}",
        "",
    ]
    result_df = score_quality(
        documents(spark, list(enumerate(good_texts + bad_texts))), classifier
    ).orderBy("doc_id")
    assert [score > 0.5 for score in collect_column(result_df, "score")] == [
        True
    ] * len(good_texts) + [False] * len(bad_texts)
    assert [
        good_bytes < bad_bytes
        for good_bytes, bad_bytes in collect_rows(result_df, "good_bytes", "bad_bytes")
    ][:4] == [True] * 3 + [False]


def test_training_is_independent_of_held_out_labels_and_partitioning(
    spark, labelled_rows, corpus, classifier
):
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, _, label in labelled_rows
    ]
    retrained = recipe.train_quality_classifier(
        corpus.repartition(3), labels(spark, [*flipped_labels, (9_000, 0)])
    )
    assert retrained.dictionaries == classifier.dictionaries and np.array_equal(
        retrained.calibration, classifier.calibration
    )


def test_handles_empty_input_and_single_class_labels(spark, corpus):
    untrained_classifier = train_classifier(documents(spark, []), labels(spark, []))
    assert score_quality(documents(spark, []), untrained_classifier).isEmpty()
    assert set(
        collect_column(score_quality(corpus, untrained_classifier), "score")
    ) == {0.5}
    positive_only_classifier = train_classifier(
        corpus, labels(spark, [(5 * i, 1) for i in range(100)]), max_documents=6
    )
    assert all(
        0 <= score <= 1
        for score in collect_column(
            score_quality(corpus, positive_only_classifier), "score"
        )
    )


def test_held_out_accuracy_and_calibration(spark, data_root):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_table(data_root / "sf0.1", "labels")
    }
    results = collect_rows(jobs.compression_scores(spark, str(data_root / "sf0.1")))
    assert len(results) == 10_000
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in results
    )
    assert all(predicted == (score >= 0.3) for _, _, score, predicted, *_ in results)
    held_out_results = [
        (true_labels[doc_id], score, predicted)
        for doc_id, held_out, score, predicted, *_ in results
        if held_out and doc_id in true_labels
    ]
    confusion_matrix = Counter(
        (label, predicted) for label, _, predicted in held_out_results
    )
    assert (
        confusion_matrix[1, 1] > 99 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 9 * confusion_matrix[0, 1]
    ), confusion_matrix
    assert (
        np.mean([(label - score) ** 2 for label, score, _ in held_out_results]) < 0.015
    )


def test_saved_classifier_reproduces_scores_without_labels(spark, data_root, tmp_path):
    model_file = str(tmp_path / "classifier.json")
    expected_df = jobs.compression_scores(spark, str(data_root / "sf0.01"), model_file)
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.01" / "documents.parquet"
    )
    assert sorted(
        collect_rows(jobs.compression_scores(spark, str(tmp_path), model_file))
    ) == sorted(collect_rows(expected_df))


def test_rejects_classifier_saved_with_different_zstd_version(classifier, monkeypatch):
    model_json = classifier.to_json()
    monkeypatch.setattr(zstandard, "ZSTD_VERSION", (0, 0, 1))
    with pytest.raises(ValueError, match="Fit it anew"):
        Classifier.from_json(model_json)
