"""Tests for toxicity tagging. The insults are made-up nonsense words."""

import itertools
import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pitchframe.llm import jobs, recipe, toxicity
from pitchframe.llm.crf import ChainModel, fit_chain
from pitchframe.llm.toxic_cues import mark_toxic_words
from pitchframe.llm.toxicity import Tagger, drop_toxic, score_toxicity, train_tagger
from pitchframe.llm.word_features import SPANS_TYPE, Words
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import read_table, collect_rows, collect_column

INSULTS = ["grubnik", "zorfwad", "blaggert", "snorkle"]


def make_toxic_text(rng: random.Random, length: int = 60) -> str:
    words = prose(rng, length).split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(length), insult)
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def quoted(text: str, spans: list[dict]) -> list[str]:
    return [text[span["start"] : span["end"]] for span in spans]


@pytest.fixture(scope="module")
def labelled_rows():
    rng = random.Random(0)
    return [
        (doc_id, make_toxic_text(rng) if doc_id % 6 == 0 else prose(rng, 60))
        for doc_id in range(360)
    ]


@pytest.fixture(scope="module")
def tagger(spark, labelled_rows):
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in labelled_rows]
        + [(None, 1), (1, None), (9_000, 1)],
    )
    return recipe.train_toxicity_tagger(
        documents(spark, labelled_rows + make_edge_case_documents()), labels_df
    )


def test_marginals_match_sum_over_all_tag_sequences():
    rng = np.random.default_rng(0)
    lengths = [1, 7, 2, 4, 1, 8]
    model = ChainModel(rng.normal(size=12), rng.normal(size=(2, 2)))
    features = rng.integers(12, size=(2, sum(lengths)))
    expected = []
    for emissions in np.split(
        model.weights[features].sum(axis=0), np.cumsum(lengths)[:-1]
    ):
        tag_sequences = np.array(list(itertools.product((0, 1), repeat=len(emissions))))
        weights = np.exp(
            [
                tags @ emissions + model.transitions[[0, *tags[:-1]], tags].sum()
                for tags in tag_sequences
            ]
        )
        expected += list(weights @ tag_sequences / weights.sum())
    is_first = np.array(
        [position == 0 for length in lengths for position in range(length)]
    )
    assert model.marginals(features, is_first) == pytest.approx(expected)


def test_crf_learns_that_ambiguous_token_continues_span():
    neutral, span_start, ambiguous = 0, 1, 2
    tokens = np.array(
        [[neutral, span_start, ambiguous, neutral, neutral, ambiguous] * 50]
    )
    tags = np.array([False, True, True, False, False, False] * 50)
    is_first = np.arange(len(tags)) % 6 == 0
    model = fit_chain(
        tokens, is_first, tags, feature_count=3, penalty=0.1, iterations=100
    )
    assert model.marginals(tokens, is_first) == pytest.approx(
        tags.astype(float), abs=0.05
    )


def test_spans_and_tags_round_trip():
    texts = ["🙂 Één, twee;drie", "", "...", "vier ÉÉN"]
    words = Words(pa.array(texts))
    tags = np.array([True, True, False, False, True])
    spans = words.to_spans(tags)
    assert list(map(quoted, texts, spans.to_pylist())) == [
        ["Één, twee"],
        [],
        [],
        ["ÉÉN"],
    ]
    assert words.to_tags(pa.chunked_array([spans])).tolist() == tags.tolist()
    assert (
        len(set(words.hashes())) == 4
        and words.hashes()[0] == Words(pa.array(["één"])).hashes()[0]
    )
    malformed_spans = [
        [{"start": 13, "end": 99}, {"start": 3, "end": 3}],
        None,
        [{"start": None, "end": 2}],
        [None],
    ]
    assert words.to_tags(pa.chunked_array([malformed_spans], spans.type)).tolist() == [
        False,
        False,
        True,
        False,
        False,
    ]


def test_rare_words_in_duplicated_toxic_text_are_not_marked(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, make_toxic_text(rng, 20) if doc_id % 2 else prose(rng, 20))
        for doc_id in range(3_000)
    ]
    rows += [
        (10_001 + 2 * i, f"xylophone quartz grubnik zorfwad copy {i}")
        for i in range(12)
    ]
    marked = mark_toxic_words(
        documents(spark, rows),
        labels(spark, [(doc_id, doc_id % 2) for doc_id, _ in rows]),
    )
    marked_words = {
        word
        for text, _, spans in collect_rows(marked)
        for span in quoted(text, spans)
        for word in span.split()
    }
    assert marked_words == set(INSULTS)


def test_tagger_learns_from_annotated_spans(spark):
    rng, rows = random.Random(2), []
    for i in range(300):
        prefix, is_toxic = prose(rng, 6), i % 3 == 0
        text = f"{prefix} {'rotten' if is_toxic else 'fresh'} turnip {prose(rng, 6)}"
        rows.append(
            (
                text,
                [(len(prefix) + 1, len(prefix) + 14)] if is_toxic else None,
                is_toxic,
            )
        )
    trained = train_tagger(
        spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}, toxic boolean")
    )
    texts = ["kaka, you ROTTEN turnip! kalo", "kaka fresh turnip kalo"]
    results = collect_rows(
        score_toxicity(documents(spark, list(enumerate(texts))), trained).orderBy(
            "doc_id"
        )
    )
    assert [
        (score > 0.5, quoted(texts[doc_id], spans)) for doc_id, score, spans in results
    ] == [(1, ["ROTTEN turnip"]), (0, [])]


def test_edge_case_rows_are_non_toxic_and_trailing_insults_are_detected(spark, tagger):
    rng = random.Random(3)
    long_text = (
        f"🙂 {prose(rng, 150_000)} Grubnik kaka zorfwad kaka blaggert, kaka snorkle."
    )
    docs = documents(
        spark, [*make_edge_case_documents(), (1, long_text), (2, make_toxic_text(rng))]
    )
    results = collect_rows(score_toxicity(docs, tagger))
    assert Counter(doc_id for doc_id, *_ in results) == Counter(
        collect_column(docs, "doc_id")
    )
    assert all(
        0 <= score <= 1 and (score >= 0.5) == bool(spans) == (doc_id in (1, 2))
        for doc_id, score, spans in results
    )
    assert [
        quoted(long_text, spans) for doc_id, _, spans in results if doc_id == 1
    ] == [["Grubnik", *INSULTS[1:]]]
    non_toxic_docs = drop_toxic(docs, tagger)
    assert non_toxic_docs.columns == docs.columns and non_toxic_docs.count() == len(
        make_edge_case_documents()
    )


@pytest.fixture(scope="module")
def wavering_tagger() -> Tagger:
    """Return a tagger with random weights, so each word's tag depends on the neighbouring tags."""
    weights = (
        np.random.default_rng(4)
        .normal(0, 0.5, 1 << toxicity.FEATURE_BITS)
        .astype(np.float32)
    )
    return Tagger(
        ChainModel(weights, np.array([[1.0, -1.5], [-0.5, 0.8]])),
        np.array([-4.0, 0.5, 0.4]),
    )


def test_score_is_computed_from_marginals_of_distinct_words(wavering_tagger):
    text = prose(random.Random(5), 300)
    words = Words(pa.array([text]))
    marginals_by_word = defaultdict(list)
    for word, marginal in zip(
        text.split(),
        wavering_tagger.chain.marginals(toxicity._extract_features(words), words.first),
    ):
        if marginal > 0.05:
            marginals_by_word[word].append(marginal)
    expected_count = sum(map(np.mean, marginals_by_word.values()))
    logit = (
        -4
        + 0.5 * math.log(1 + expected_count)
        + 0.4 * math.log(1 + 100 * expected_count / 301)
    )
    assert toxicity._tag_batch(words, wavering_tagger)[0].as_py()[
        "score"
    ] == pytest.approx(1 / (1 + np.exp(-logit)))


@pytest.mark.parametrize("chunk_chars", [1, 23, 400])
def test_chunked_tagging_matches_unchunked(wavering_tagger, chunk_chars):
    rng = random.Random(6)
    for text in (
        f"🙂 {prose(rng, 200)}{' .' * 300}{'x' * 500} {prose(rng, 100)}",
        "...",
        "one",
    ):
        unchunked = toxicity._tag_batch(Words(pa.array([text])), wavering_tagger)
        chunked = toxicity._tag_in_chunks(text, wavering_tagger, chunk_chars)
        assert chunked.field("spans") == unchunked.field("spans")
        assert chunked[0].as_py()["score"] == pytest.approx(
            unchunked[0].as_py()["score"], rel=1e-12
        )


def test_tags_large_text_with_bounded_memory(tagger):
    texts = pa.chunked_array(
        [[f"{prose(random.Random(7), 100_000)} " * 40 + " ".join(INSULTS)]]
    )
    tracemalloc.start()
    [tagged] = toxicity._tag_block(texts, tagger)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tagged[0].as_py()["spans"] and peak < 5 * texts.nbytes


def test_training_is_independent_of_held_out_labels_and_partitioning(
    spark, labelled_rows, tagger
):
    flipped_labels = [
        (doc_id, int((doc_id % 6 == 0) != (zlib.crc32(str(doc_id).encode()) % 5 == 0)))
        for doc_id, _ in labelled_rows
    ]
    docs = documents(spark, labelled_rows + make_edge_case_documents()).repartition(3)
    retrained = recipe.train_toxicity_tagger(
        docs, labels(spark, [*flipped_labels, (9_000, 1)])
    )
    assert np.array_equal(retrained.chain.weights, tagger.chain.weights)
    assert np.allclose(retrained.calibration, tagger.calibration)


def test_empty_documents_and_labels(spark):
    untrained = recipe.train_toxicity_tagger(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, []), untrained).isEmpty()
    assert collect_rows(
        score_toxicity(documents(spark, [(1, "grubnik")]), untrained)
    ) == [(1, 0.0, [])]


def test_held_out_precision_and_recall(spark, data_root):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table(data_root / "sf0.1", "labels")
    }
    results = collect_rows(
        jobs.toxicity_scores(spark, str(data_root / "sf0.1")),
        "doc_id",
        "held_out",
        "predicted",
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in results
    )
    confusion_matrix = Counter(
        (true_labels[doc_id], predicted)
        for doc_id, held_out, predicted in results
        if held_out and doc_id in true_labels
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 19 * confusion_matrix[0, 1]
    )
