import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from pitchframe.llm.arrays import (
    lengths_to_offsets,
    union_trees,
    pack_runs,
    unpack_runs,
)
from pitchframe.llm.tasks import ROW_BYTES, map_each_group, iter_text_blocks
from pitchframe.llm.tokenizing import Encoder, _is_wordwise
from tests.llm.corpus import expected_component_ids, tokenizer_path
from tests.support import collect_rows


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 200), st.integers(0, 63)), min_size=1))
def test_pack_runs_round_trips_any_length_and_bit_width(run_specs):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [rng.integers(2**bits, size=length) for length, bits in run_specs]
    )
    runs = pack_runs(values, lengths_to_offsets([length for length, _ in run_specs]))
    assert [len(unpack_runs([run])) for run in runs] == [
        length for length, _ in run_specs
    ]
    assert unpack_runs(runs).tolist() == values.tolist()


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_trees_finds_connected_components(edges):
    adjacency = [
        [(a, b) in edges or (b, a) in edges for b in range(20)] for a in range(20)
    ]
    assert union_trees(
        np.arange(20), *np.array(edges).T
    ).tolist() == expected_component_ids(range(20), adjacency)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 500), max_size=8), max_size=8))
def test_text_blocks_preserve_rows_in_order_with_bounded_size(batch_lengths):
    texts = [["x" * length for length in lengths] for lengths in batch_lengths]
    batches = [
        pa.record_batch({"text": pa.array(batch, pa.string())}) for batch in texts
    ]
    blocks = [block["text"].to_pylist() for block in iter_text_blocks(batches, 400)]
    assert list(itertools.chain(*blocks)) == list(itertools.chain(*texts))
    assert all(
        block and sum(len(text) + ROW_BYTES for text in block[:-1]) < 400
        for block in blocks
    )


def test_map_each_group_handles_groups_spanning_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    df = spark.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    sizes_df = map_each_group(
        df,
        "key",
        lambda group: [{"key": group["key"][:1], "n": [len(group)]}],
        "key long, n long",
    )
    assert sorted(collect_rows(sizes_df)) == [(key, 2 * key + 1) for key in range(20)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    encoder = Encoder.from_file(tokenizer_path(name), 7)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    edge_cases = st.sampled_from(
        [
            " ",
            "\n",
            "\v",
            "\x1c",
            "\u00a0",
            "\u0301",
            "'s",
            "'",
            "Σ",
            "İ",
            "<|endoftext|>",
        ]
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(edge_cases | st.text(max_size=5)).map("".join))
    def assert_encoding_matches(text):
        (token_ids,) = encoder.encode(pa.chunked_array([[text]]))
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            7,
        ]

    assert_encoding_matches()


def test_encoder_uses_full_text_when_tokenizer_matches_across_words():
    base_tokenizer, phrase_tokenizer, replace_tokenizer = (
        Tokenizer.from_file(tokenizer_path()) for _ in range(3)
    )
    phrase_tokenizer.add_tokens(["new york"])
    replace_tokenizer.normalizer = normalizers.Sequence(
        [base_tokenizer.normalizer, normalizers.Replace("new york", "nyc")]
    )
    assert _is_wordwise(base_tokenizer.to_str())
    for tokenizer in (phrase_tokenizer, replace_tokenizer):
        (token_ids,) = Encoder(tokenizer.to_str(), 7).encode(
            pa.chunked_array([["in new york"]])
        )
        assert token_ids.tolist() == [
            *tokenizer.encode("in new york", add_special_tokens=False).ids,
            7,
        ]
