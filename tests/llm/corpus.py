"""Small test corpora and related helpers. All text is synthetic."""

import os
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    block bucket cell component component_id copies digest fingerprint group host ids kept key n_words node part path
    perspective rank row row_hash rule salt score shard size spans tagged target toxic trusted turns verdict weight
""".split()

_DOCUMENTS = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
_SYLLABLES = "ka lo mi ne su ra ti po ve du".split()
VOCABULARY = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "é")]


def prose(
    rng: random.Random, length: int, vocabulary: Sequence[str] = VOCABULARY
) -> str:
    return " ".join(
        rng.choices(
            vocabulary, [1 / (rank + 1) for rank in range(len(vocabulary))], k=length
        )
    )


def make_edge_case_documents(first_id: int = 9_000) -> list[tuple]:
    """Build rows covering nulls, blank, short and very long texts, ties, duplicates and unusual characters."""
    rng = random.Random(first_id)
    duplicate_text = prose(rng, 40)
    texts = [
        None,
        "",
        " \t\n\v\f\r ",
        "One",
        "one TWO",
        "no\u00a0break\u2003space \u0085 ÉTÉ Été 東京 🙂🙂 e\u0301 \u0301x it's <|endoftext|> \x00 \x1c",
        "x" * 30_000,
        prose(rng, 70_000),
        duplicate_text,
        duplicate_text,
    ]
    rows = [(first_id + i, text, ("web", None)[i % 2]) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        (None, prose(rng, 30), "web"),
        (first_id + 3, prose(rng, 25), "books"),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` rows, with extra columns to catch name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENTS.names, row)) for row in rows], _DOCUMENTS
    )
    return with_clashing_columns(spark.createDataFrame(table))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def tokenizer_path(file_name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / file_name)


def expected_token_ids(
    texts: Sequence[str | None], end_id: int, tokenizer_file: str = "word_bpe_49k.json"
) -> list[list[int]]:
    """Encode each full text directly with the reference tokenizer and append ``end_id``."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def expected_component_ids(
    ids: Sequence[int | None], adjacency: Sequence[Sequence[bool]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component by traversing the adjacency matrix."""
    component_ids: dict[int, int | None] = {}
    for start in range(len(ids)):
        if start in component_ids:
            continue
        visited, frontier = {start}, [start]
        while frontier:
            new_neighbors = {
                neighbor
                for neighbor, has_edge in enumerate(adjacency[frontier.pop()])
                if has_edge
            } - visited
            visited |= new_neighbors
            frontier += new_neighbors
        component_ids |= dict.fromkeys(
            visited,
            min((ids[node] for node in visited if ids[node] is not None), default=None),
        )
    return [component_ids[node] for node in range(len(ids))]


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan
        for name in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )
