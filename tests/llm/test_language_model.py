import math
import random
from collections import Counter

import pytest

from pitchframe.llm import duckdb_sql, jobs, language_model
from pitchframe.llm.count_tables import STORED_RUN_NGRAMS
from pitchframe.llm.language_model import count_ngrams, score_documents
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def ngram_counts(words: list[bytes], order: int) -> Counter:
    return Counter(
        tuple(words[i : i + n])
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )


def expected_scores(
    rows: list[tuple], corpus: list[tuple] | None, order: int
) -> list[tuple]:
    def tokenize(row: tuple) -> list[bytes]:
        return (row[1] or "").lower().encode().split()

    counts, corpus_word_count = Counter(), 0
    for row in rows if corpus is None else corpus:
        counts.update(ngram_counts(tokenize(row), order))
        corpus_word_count += len(tokenize(row))

    def score_ngram(ngram: tuple, held_out_counts: Counter, total: int) -> float:
        count = counts[ngram] - held_out_counts[ngram]
        if len(ngram) == 1:
            return (count + 1) / (total + 1)
        return (
            count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
            if count
            else 0.4 * score_ngram(ngram[1:], held_out_counts, total)
        )

    results = []
    for row in rows:
        words = tokenize(row)
        held_out_words = words if corpus is None else []
        held_out_counts, total = ngram_counts(
            held_out_words, order
        ), corpus_word_count - len(held_out_words)
        ngrams = (
            tuple(words[max(0, end - order) : end]) for end in range(1, len(words) + 1)
        )
        log_score = math.fsum(
            math.log(score_ngram(ngram, held_out_counts, total)) for ngram in ngrams
        )
        unseen_count = sum(
            counts[(word,)] == held_out_counts[(word,)] for word in words
        )
        results.append(
            (
                row[0],
                len(words),
                unseen_count,
                log_score,
                math.exp(-log_score / len(words)) if words else None,
            )
        )
    return results


def test_scores_match_hand_computed_values(spark):
    corpus = documents(spark, [(1, "a b c"), (2, "a b d"), (3, "b c")])
    docs = documents(spark, [(7, "A b c"), (8, "z b c a")])
    scores = dict(collect_rows(score_documents(docs, corpus), "doc_id", "log_score"))
    assert scores[7] == pytest.approx(math.log(3 / 9 * 2 / 2 * 1 / 2))
    assert scores[8] == pytest.approx(
        math.log(1 / 9 * (0.4 * 4 / 9) * (0.4 * 2 / 3) * (0.4**2 * 3 / 9))
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_with_many_blocks_and_shards(spark, order):
    rng = random.Random(order)
    rows = [
        (doc_id, prose(rng, rng.randrange(60))) for doc_id in range(300)
    ] + make_edge_case_documents()
    rows += [(1_000 + i, "the same words over and over") for i in range(150)]
    result = score_documents(
        documents(spark, rows), order=order, block_bytes=3_000, shard_ngrams=5_000
    )
    assert_same_rows(collect_rows(result), expected_scores(rows, None, order))


def test_scores_against_separate_corpus(spark):
    rng = random.Random(0)
    corpus = [(doc_id, prose(rng, 50)) for doc_id in range(100)]
    for training_rows in (corpus, []):
        result = score_documents(
            documents(spark, make_edge_case_documents()),
            documents(spark, training_rows),
            shard_ngrams=20_000,
        )
        assert_same_rows(
            collect_rows(result),
            expected_scores(make_edge_case_documents(), training_rows, 3),
        )


@pytest.mark.parametrize("max_fan_out", [3, 5])
def test_scores_match_reference_with_limited_fan_out(spark, max_fan_out):
    rng = random.Random(max_fan_out)
    rows = [
        (doc_id, prose(rng, rng.randrange(60))) for doc_id in range(300)
    ] + make_edge_case_documents()
    rows += [(1_000 + i, "the same words over and over") for i in range(150)]
    shard_ngrams = sum(len((row[1] or "").split()) for row in rows) // 20
    limits = {
        "block_bytes": 3_000,
        "shard_ngrams": shard_ngrams,
        "max_fan_out": max_fan_out,
    }
    assert_same_rows(
        collect_rows(score_documents(documents(spark, rows), **limits)),
        expected_scores(rows, None, 3),
    )
    scored_against_corpus = score_documents(
        documents(spark, rows[:2]), documents(spark, rows), **limits
    )
    assert_same_rows(
        collect_rows(scored_against_corpus), expected_scores(rows[:2], rows, 3)
    )


def test_hash_collisions_do_not_produce_invalid_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_KEY_BITS", 12)
    rng = random.Random(0)
    scores = score_documents(
        documents(spark, [(doc_id, prose(rng, 50)) for doc_id in range(100)])
    )
    assert all(
        -math.inf < log_score < 0 for (log_score,) in collect_rows(scores, "log_score")
    )


def test_empty_input_and_null_text(spark):
    assert score_documents(documents(spark, [])).isEmpty()
    assert collect_rows(score_documents(documents(spark, [(1, None)]))) == [
        (1, 0, 0, 0.0, None)
    ]


def test_job_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_matches_sql(
        jobs.backoff_scores(spark, str(data_dir)),
        data_dir,
        duckdb_sql.BACKOFF_SCORES_SQL,
    )


def test_stored_partial_counts_give_same_scores_as_full_corpus(spark, tmp_path):
    rng = random.Random(9)
    limits = {"block_bytes": 3_000, "shard_ngrams": 1_000, "max_fan_out": 3}
    corpus = [(doc_id, prose(rng, rng.randrange(60))) for doc_id in range(180)] + [
        (None, None),
        (1, ""),
    ]
    rows = [(doc_id, prose(rng, rng.randrange(40))) for doc_id in range(30)] + corpus[
        -9:
    ]
    count_ngrams(documents(spark, corpus[:140]), order=3, **limits).write.parquet(
        str(tmp_path), mode="append"
    )
    count_ngrams(documents(spark, corpus[160:]), order=4).write.parquet(
        str(tmp_path), mode="append"
    )
    counts = spark.read.parquet(str(tmp_path))
    remaining_docs = documents(spark, corpus[140:160])

    result = score_documents(
        documents(spark, rows), remaining_docs, counts=counts, **limits
    )

    assert_same_rows(collect_rows(result), expected_scores(rows, corpus, 3))
    with pytest.raises(ValueError, match="order 4"):
        score_documents(documents(spark, rows), order=4, counts=counts)


def test_stored_counts_contain_each_ngram_once_with_bounded_row_size(spark):
    word_count = 2 * STORED_RUN_NGRAMS + 1
    corpus = documents(spark, [(1, " ".join(map(str, range(word_count))))] * 3)
    full_row = (STORED_RUN_NGRAMS, 3 * STORED_RUN_NGRAMS)
    expected = [
        (1, *full_row),
        (1, *full_row),
        (1, 1, 3),
        (2, *full_row),
        (2, *full_row),
    ]
    assert_same_rows(
        collect_rows(count_ngrams(corpus, order=2), "length", "size", "occurrences"),
        expected,
    )


def test_all_words_are_unseen_with_empty_counts(spark):
    rows = [(1, "a b a"), (2, None)]
    counts = count_ngrams(documents(spark, [(1, " ")]))
    assert_same_rows(
        collect_rows(score_documents(documents(spark, rows), counts=counts)),
        expected_scores(rows, [], 3),
    )
