"""Encode the same bytes with a byte-level ``tokenizers`` tokenizer (A) and a SentencePiece model (B)."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitchframe.llm.arrays import lengths_to_offsets
from pitchframe.llm.fragments import A_ENDS, B_ENDS

PIECE_SPACE = "▁"

_IDS_TYPE = pa.list_(pa.int32())
_MAX_CACHE_BYTES = 64 << 20
_WORD_BATCH_SIZE = 10_000


class EncodedBatch(NamedTuple):
    """Tokens for a batch of concatenated texts. ``marks[i]`` flags which tokenizers end a token at byte ``i``.

    If either tokenizer fails to round-trip a text, its ``fits`` entry is false and it has no tokens.
    """

    a_ids: pa.ListArray
    b_ids: pa.ListArray
    marks: np.ndarray
    text_bounds: np.ndarray
    fits: np.ndarray


@dataclass(frozen=True)
class TokenizerPair:
    """Both tokenizers in a serialised form that can be sent to executors.

    Input texts are UTF-8 bytes with a leading space. A encodes that space as part of the text, while B adds its own.
    Special token strings are treated as plain text.
    """

    a_definition: str
    b_model: bytes

    @classmethod
    def from_files(cls, a_file: str, b_file: str) -> "TokenizerPair":
        """Load both tokenizers from files, which only need to exist on the driver."""
        return cls(Path(a_file).read_text(encoding="utf-8"), Path(b_file).read_bytes())

    def encode(self, texts: Sequence[bytes]) -> EncodedBatch:
        return _load_pair(self).encode(texts)

    def word_starts(self, text: bytes) -> np.ndarray:
        """Return the offsets where splitting the text changes neither tokenization, followed by its length."""
        return _load_pair(self).word_starts(text, np.array([0, len(text)]))


class _CachingTokenizerPair:
    """Encodes each distinct word once and stores its token ids in a size-bounded cache."""

    def __init__(self, pair: TokenizerPair):
        self._a = Tokenizer.from_str(pair.a_definition)
        self._b = SentencePieceProcessor(model_proto=pair.b_model)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._spellings = {
            "a_ids": _byte_level_token_bytes(self._a),
            "b_ids": _sentencepiece_token_bytes(self._b),
        }
        self._lengths = {
            column: pc.binary_length(vocab).to_numpy()
            for column, vocab in self._spellings.items()
        }
        self._cuts_at_spaces = _splits_before_spaces(self._a) and not any(
            b" " in piece.lstrip(b" ") for piece in self._spellings["b_ids"].to_pylist()
        )
        self._known = self._spell_out(pa.array([], pa.binary()))

    def word_starts(self, content: bytes, text_bounds: np.ndarray) -> np.ndarray:
        """Return word start offsets. A word starts at a space that follows a non-whitespace character."""
        if not self._cuts_at_spaces:
            return text_bounds
        values = np.frombuffer(content, np.uint8)
        is_start = np.append(values == ord(" "), True)
        spaces = np.flatnonzero(is_start[:-1])
        is_start[spaces] = ~_build_whitespace_suffix_table()[
            values.take(spaces - 2, mode="clip"), values[spaces - 1]
        ]
        is_start[text_bounds] = True
        return np.flatnonzero(is_start)

    def encode(self, texts: Sequence[bytes]) -> EncodedBatch:
        content, text_bounds = b"".join(texts), lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64)
        )
        starts = self.word_starts(content, text_bounds)
        buffers = [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.binary(), len(starts) - 1, buffers
        ).dictionary_encode()
        encodings = self._look_up(words.dictionary)
        word_indices = words.indices.to_numpy()

        word_offsets = np.searchsorted(starts, text_bounds)
        is_lossless = np.logical_and.reduceat(
            encodings["fits"].to_numpy()[word_indices], word_offsets[:-1]
        )
        word_indices = word_indices[np.repeat(is_lossless, np.diff(word_offsets))]
        word_offsets, text_bounds = (
            lengths_to_offsets(np.diff(bounds) * is_lossless)
            for bounds in (word_offsets, text_bounds)
        )

        end_flags = np.zeros(text_bounds[-1] + 1, dtype=np.uint8)
        token_ids = []
        for column, flag in (("a_ids", A_ENDS), ("b_ids", B_ENDS)):
            ids_by_word = encodings[column].combine_chunks().take(word_indices)
            end_flags[
                np.cumsum(self._lengths[column].take(ids_by_word.values.to_numpy()))
            ] |= flag
            token_ids.append(
                pa.ListArray.from_arrays(
                    ids_by_word.offsets.take(word_offsets), ids_by_word.values
                )
            )
        pa.default_memory_pool().release_unused()
        return EncodedBatch(*token_ids, end_flags[1:], text_bounds, is_lossless)

    def _look_up(self, words: pa.BinaryArray) -> pa.Table:
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        new_entries = [
            self._spell_out(misses.slice(i, _WORD_BATCH_SIZE))
            for i in range(0, len(misses), _WORD_BATCH_SIZE)
        ]
        batch_entries = pa.concat_tables([hits, *new_entries]).combine_chunks()
        has_capacity = self._known.get_total_buffer_size() < _MAX_CACHE_BYTES
        self._known = (
            pa.concat_tables([self._known, *new_entries])
            if has_capacity
            else batch_entries
        )
        return batch_entries.take(pc.index_in(words, batch_entries["word"]))

    def _spell_out(self, words: pa.BinaryArray) -> pa.Table:
        strings = words.cast(pa.string()).to_pylist()
        # B returns no tokens for an empty string, so get the ids of a trailing space by encoding it after a letter.
        space_ids = self._b.encode("a ")[len(self._b.encode("a")) :]
        b_ids = (
            self._b.encode([word[1:] for word in strings], num_threads=1)
            if strings
            else []
        )
        ids = {
            "a_ids": pa.array(
                [
                    self._a.encode(word, add_special_tokens=False).ids
                    for word in strings
                ],
                _IDS_TYPE,
            ),
            "b_ids": pa.array(
                [token_ids or space_ids for token_ids in b_ids], _IDS_TYPE
            ),
        }
        decoded = (
            pa.ListArray.from_arrays(
                ids[c].offsets, self._spellings[c].take(ids[c].values)
            )
            for c in ids
        )
        is_lossless = pc.and_(
            *(pc.equal(pc.binary_join(tokens, b""), words) for tokens in decoded)
        )
        return pa.table({"word": words, **ids, "fits": is_lossless})


@lru_cache(maxsize=1)
def _load_pair(pair: TokenizerPair) -> _CachingTokenizerPair:
    return _CachingTokenizerPair(pair)


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer's configuration guarantees that words are tokenized independently."""
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    only_special = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        config.get("type") == "ByteLevel"
        and config["use_regex"]
        and not tokenizer.normalizer
        and only_special
    )


def _byte_level_token_bytes(tokenizer: Tokenizer) -> pa.BinaryArray:
    """Return each token's raw bytes. The vocabulary maps visible bytes to themselves and the rest to U+0100 onwards."""
    remapped_bytes = [
        value
        for value in range(256)
        if not chr(value).isprintable() or value == ord(" ")
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    added = {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    entries = enumerate(
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return pa.array(
        added.get(i) or entry.translate(byte_decoder).encode("latin-1", "ignore")
        for i, entry in entries
    )


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> pa.BinaryArray:
    def decode_piece(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(token_id)
            else piece.replace(PIECE_SPACE, " ").encode()
        )

    return pa.array(map(decode_piece, range(model.get_piece_size())), pa.binary())


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of byte pairs that may end a character either tokenizer treats as whitespace."""
    table = np.zeros((256, 256), dtype=bool)
    for character in (
        *filter(str.isspace, map(chr, range(0x3001))),
        "\u180e",
        PIECE_SPACE,
    ):
        *prefix, last_byte = character.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table
