import hashlib
import itertools
import random
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from pitchframe.llm import jobs, periodic_runs
from pitchframe.llm.periodic_runs import find_runs, summarise_runs
from pitchframe.llm.suffixes import build_lcp_array, build_suffix_array
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import assert_same_rows, read_table, collect_rows


def brute_force_periodic_runs(
    text: str | None, min_length: int = 6, min_repeats: int = 4
) -> tuple[int, list[dict], str]:
    """Return the word count, periodic runs and collapsed text by comparing the text with each shift of itself."""
    words = (text or "").encode().split()
    vocabulary: dict[bytes, int] = {}
    word_ids = np.array(
        [vocabulary.setdefault(word, len(vocabulary)) for word in words]
    )
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        long_enough = lengths >= max(min_length, min_repeats * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            periods.setdefault(span, period)
    runs = sorted(
        (start, period, length) for (start, length), period in periods.items()
    )
    dropped = {
        position
        for start, period, length in runs
        for position in range(start + period, start + length)
    }
    collapsed = b" ".join(
        word for position, word in enumerate(words) if position not in dropped
    ).decode()
    return (
        len(words),
        [{"start": s, "length": length, "period": p} for s, p, length in runs],
        collapsed,
    )


def summary(doc_id: int | None, text: str | None) -> tuple:
    _, runs, collapsed = brute_force_periodic_runs(text)
    top_run = max(
        runs, key=lambda run: Fraction(run["length"], run["period"]), default=None
    )
    top_run_fields = (
        (*top_run.values(), 1000 * top_run["length"] // top_run["period"])
        if top_run
        else (None,) * 4
    )
    runs_csv = "".join("{start},{length},{period}\n".format(**run) for run in runs)
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (runs_csv, collapsed)
        ),
    )


def make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = make_nested_repeats(rng, depth - 1) + make_nested_repeats(rng, 0)
    return (
        make_nested_repeats(rng, 0)
        + (unit * 6)[: rng.randint(len(unit), 6 * len(unit))]
    )


def assert_equals_brute_force(spark, texts, **limits) -> None:
    actual = sorted(
        collect_rows(find_runs(documents(spark, list(enumerate(texts))), **limits))
    )
    assert actual == [
        (doc_id, *brute_force_periodic_runs(text, **limits))
        for doc_id, text in enumerate(texts)
    ]


def test_suffix_and_lcp_arrays_match_brute_force():
    rng = random.Random(0)
    for symbols in (
        [9],
        [0] * 70 + [9],
        *([*rng.choices([0, 1], [5, 1], k=size), 9] for size in range(1, 90)),
    ):
        suffix_array, ranks = build_suffix_array(np.array(symbols))
        suffixes = sorted(symbols[start:] for start in range(len(symbols)))
        assert [symbols[start:] for start in suffix_array] == suffixes and list(
            ranks[suffix_array]
        ) == list(range(len(suffix_array)))
        expected_lcp = [
            next(n for n in itertools.count() if a[n] != b[n])
            for a, b in itertools.pairwise(suffixes)
        ]
        assert build_lcp_array(np.array(symbols), suffix_array).tolist() == [
            0,
            *expected_lcp,
            0,
        ]


def test_runs_match_hand_computed_values(spark):
    texts = [
        "so ha ha ha ha ha ha ok",
        "ha ha ha ha ha",
        "x a b a b a b a b a\ny",
        "a b a b a b a",
        "Ha ha " * 3,
    ]
    result = collect_rows(
        find_runs(documents(spark, list(enumerate(texts)))).orderBy("doc_id"),
        "runs",
        "collapsed",
    )
    assert result[0] == ([{"start": 1, "length": 6, "period": 1}], "so ha ok")
    assert result[2] == ([{"start": 1, "length": 9, "period": 2}], "x a b y")
    assert [result[n] for n in (1, 3, 4)] == [([], texts[n].strip()) for n in (1, 3, 4)]


def test_all_short_texts_over_two_word_vocabulary_match_brute_force(spark):
    texts = [
        " ".join(words)
        for size in range(13)
        for words in itertools.product("ab", repeat=size)
    ]
    assert_equals_brute_force(spark, texts)


@pytest.mark.parametrize(("min_length", "min_repeats"), [(6, 4), (0, 2), (11, 3)])
def test_nested_and_overlapping_runs(spark, min_length, min_repeats):
    rng = random.Random(min_length)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 2_000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        " ".join(
            make_nested_repeats(rng, rng.randint(1, 4)) + make_nested_repeats(rng, 2)
        )
        for _ in range(300)
    ] + [" ".join(fibonacci[-1])]
    texts.append(" ".join(f"w{i} {'a ' * rng.randint(4, 9)}" for i in range(200)))
    assert_equals_brute_force(
        spark, texts, min_length=min_length, min_repeats=min_repeats
    )


def test_many_distant_maximal_pairs_do_not_take_quadratic_time(spark):
    text = " ".join(f"w{i} a a a a a a" for i in range(30_000))
    [(runs,)] = collect_rows(find_runs(documents(spark, [(1, text)])), "runs")
    assert runs == [
        {"start": 7 * i + 1, "length": 6, "period": 1} for i in range(30_000)
    ]


def test_finds_long_period_in_long_text_with_bounded_memory():
    unit = f"start {prose(random.Random(1), 99_999)} "
    tracemalloc.start()
    [result] = periodic_runs._find_runs_in_block(
        pa.table({"doc_id": [1], "text": [f"x {unit * 5}y"]}), 6, 4
    )
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {"start": 1, "length": 500_000, "period": 100_000} in result["runs"][
        0
    ].as_py()
    assert peak < 120 * 500_000


def test_summarises_edge_case_rows_and_tied_runs(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "a b " * 6 + "c " * 6),
        (2, "a b c " * 4 + "a " + "d e " * 4 + "d"),
    ]
    result = collect_rows(summarise_runs(find_runs(documents(spark, rows))))
    assert_same_rows(result, [summary(doc_id, text) for doc_id, text, *_ in rows])
    assert sorted(row[:6] for row in result if row[0] in (1, 2)) == [
        (1, 2, 0, 12, 2, 6000),
        (2, 2, 13, 9, 2, 4500),
    ]


def test_empty_input_and_invalid_min_repeats(spark):
    assert summarise_runs(find_runs(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="two periods"):
        find_runs(documents(spark, []), min_repeats=1)


def test_job_matches_brute_force_without_shuffle(spark, data_root, capsys):
    result = jobs.repeated_runs(spark, str(data_root / "sf0.01"))
    docs = read_table(data_root / "sf0.01", "documents")
    assert_same_rows(
        collect_rows(result),
        [(row["doc_id"], *brute_force_periodic_runs(row["text"])) for row in docs],
    )
    result.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_keep_layout_preserves_whitespace_around_runs(spark):
    cases = {
        "  Title\n\n"
        + "hä " * 6
        + "hä\n\n\tNext one \n": "  Title\n\nhä\n\n\tNext one \n",
        "a b\r\n" * 5 + "End": "a b\r\nEnd",
        "x\v" * 9: "x\v",
        " no  run\nhere ": " no  run\nhere ",
        " \n": " \n",
        None: "",
    }
    result = find_runs(documents(spark, list(enumerate(cases))), keep_layout=True)
    assert sorted(collect_rows(result, "doc_id", "collapsed")) == list(
        enumerate(cases.values())
    )


def test_texts_without_runs_match_collapsed_texts_ignoring_whitespace(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    cleaned = collect_rows(jobs.texts_without_runs(spark, data_dir))
    normalized = [
        (doc_id, b" ".join(text.encode().split()).decode())
        for doc_id, text, _ in cleaned
    ]
    assert sorted(normalized) == sorted(
        collect_rows(jobs.repeated_runs(spark, data_dir), "doc_id", "collapsed")
    )
    assert any(n_runs for *_, n_runs in cleaned)
