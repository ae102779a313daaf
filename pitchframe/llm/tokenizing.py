"""Encode texts as token ids using a ``tokenizers`` definition file."""

import json
import struct
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchframe.llm.columns import to_valid_utf8
from pitchframe.llm.tasks import ROW_BYTES

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 64 << 20
# Normalizers and pre-tokenizers that process each whitespace-delimited word independently of its neighbours.
_WORDWISE_STEPS = {
    "NFC",
    "NFD",
    "NFKC",
    "NFKD",
    "Lowercase",
    "StripAccents",
    "BertNormalizer",
    "BertPreTokenizer",
}
_WORDWISE_STEPS |= {
    "Whitespace",
    "WhitespaceSplit",
    "Punctuation",
    "Digits",
    "ByteLevel",
}
_WORDWISE_PATTERNS = {
    r"\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}
_SPACING_PROBE = " One two,  3\t's\n\nÉté\r\nΣΑΣ \v\f(東京)! \u0301a "


@dataclass(frozen=True)
class Encoder:
    """A serialised tokenizer that can be sent to executors, with its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Encoder":
        """Load the tokenizer from a file, which only needs to exist on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.ChunkedArray) -> list[np.ndarray]:
        """Return the untruncated token ids of each text, appending ``end_id`` as the only special token."""
        encoded = _get_worker_tokenizer(self.definition).encode(texts.combine_chunks())
        pa.default_memory_pool().release_unused()
        end_bytes = struct.pack("<I", self.end_id)
        return [
            np.frombuffer(ids + end_bytes, TOKEN_DTYPE)
            for ids in encoded.to_numpy(False)
        ]


def salt_and_measure_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``doc_id``, ``text`` and ``salt``, and the total size of its rows in bytes.

    The salt distinguishes rows that share an id, and is 0 if all ids are unique. Otherwise it comes from the
    row's position in its sorted partition, so it is deterministic across task retries.
    """
    size = F.sum(
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_BYTES
    )
    stats_by_id = docs.groupBy("doc_id").agg(
        F.count("*").alias("rows"), size.alias("bytes")
    )
    max_rows_per_id, total_bytes = stats_by_id.agg(
        F.max("rows"), F.sum("bytes")
    ).first()

    texts = docs.select(
        F.col("doc_id").cast("bigint"), to_valid_utf8("text").alias("text")
    )
    if (max_rows_per_id or 0) <= 1:
        return texts.withColumn("salt", F.lit(0)), total_bytes or 0
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.withColumn("salt", F.monotonically_increasing_id()), total_bytes


class _CachingTokenizer:
    """Encodes texts as token ids packed into bytes.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words, so each distinct
    word is encoded once and stored in a size-bounded cache. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        probe = pa.array([_SPACING_PROBE])
        self._drops_spacing = _is_wordwise(definition) and self._word_by_word(
            probe
        ).equals(self._at_once(probe))

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        return (
            self._word_by_word(texts) if self._drops_spacing else self._at_once(texts)
        )

    def _at_once(self, texts: pa.StringArray) -> pa.BinaryArray:
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_numpy(False)
        )
        return pa.array(
            [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded], pa.binary()
        )

    def _word_by_word(self, texts: pa.StringArray) -> pa.BinaryArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._of_distinct_words(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _of_distinct_words(self, words: pa.StringArray) -> pa.BinaryArray:
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        new_entries = pa.table({"word": misses, "ids": self._at_once(misses)})
        batch_entries = pa.concat_tables([hits, new_entries]).combine_chunks()
        self._known = (
            pa.concat_tables([self._known, new_entries])
            if self._known.nbytes < _MAX_CACHE_BYTES
            else batch_entries
        )
        return (
            batch_entries["ids"]
            .take(pc.index_in(words, batch_entries["word"]))
            .combine_chunks()
        )


def _is_wordwise(definition: str) -> bool:
    """Return true if no normalizer, pre-tokenizer or added token can match across whitespace."""

    def is_wordwise_step(step: dict) -> bool:
        if step["type"] == "Sequence":
            return all(
                map(
                    is_wordwise_step,
                    step.get("normalizers") or step.get("pretokenizers") or [],
                )
            )
        return (
            step["type"] in _WORDWISE_STEPS
            or step.get("pattern", {}).get("Regex") in _WORDWISE_PATTERNS
        )

    config = json.loads(definition)
    all_single_words = all(
        token["content"].split() == [token["content"]]
        for token in config["added_tokens"]
    )
    return all_single_words and all(
        map(
            is_wordwise_step,
            filter(None, [config["normalizer"], config["pre_tokenizer"]]),
        )
    )


@lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str) -> _CachingTokenizer:
    return _CachingTokenizer(definition)
