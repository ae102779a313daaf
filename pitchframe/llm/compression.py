"""Text quality classification using zstandard dictionaries trained on good and bad text.

See Frank, Chui and Witten, "Text Categorization Using Compression Models", 2000. A dictionary helps only at
the start of a frame, so each text is compressed in short segments and their sizes are summed. The classifier is
trained on a bounded sample and has a fixed size. Scoring runs within each partition, without a shuffle.
"""

import json
from base64 import b64decode, b64encode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.columns import null_to_empty
from pitchframe.llm.optimise import fit_logistic, sigmoid
from pitchframe.llm.tasks import map_text_blocks
from pitchframe.sources.scratch import materialize

LEVEL = 3
SEGMENT_BYTES = 1024

_BLOCK_BYTES = 4 << 20
_CALIBRATION_PENALTY = 0.01
_SIZE_FIELDS = ("n_bytes", "good_bytes", "bad_bytes")
_SIZE_SCHEMA = ", ".join(f"{name} bigint" for name in _SIZE_FIELDS)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The zstandard dictionaries trained on good and on bad text."""

    good: bytes
    bad: bytes

    def sizes(self, texts: pa.ChunkedArray) -> np.ndarray:
        """Return a (3, n) array of byte sizes: uncompressed, and compressed with the good and bad dictionaries."""
        compressors = [_build_compressor(self.good), _build_compressor(self.bad)]
        sizes = [
            [
                len(text),
                *(
                    sum(len(cctx.compress(segment)) for segment in split_segments(text))
                    for cctx in compressors
                ),
            ]
            for text in texts.to_pylist()
        ]
        return np.array(sizes, dtype=np.int64).reshape(-1, len(_SIZE_FIELDS)).T


@dataclass(frozen=True)
class Classifier:
    """Compression dictionaries and the coefficients that map a text's sizes to the probability that it is good.

    The main feature is the difference between the two compressed sizes, per byte of text. Highly repetitive text
    compresses equally well with either dictionary, so the calibration also uses how far the compression ratio
    falls below ``usual_ratio``, the median for good text.
    """

    dictionaries: CompressionDictionaries
    usual_ratio: float
    calibration: np.ndarray

    def scores(self, sizes: np.ndarray) -> np.ndarray:
        return sigmoid(
            (_build_features(sizes, self.usual_ratio) * self.calibration).sum(axis=1)
        )

    def to_json(self) -> str:
        """Serialise the classifier so that a later run can reproduce its scores without the labels."""
        dictionaries = {
            label: b64encode(content).decode()
            for label, content in vars(self.dictionaries).items()
        }
        params = {
            "usual_ratio": self.usual_ratio,
            "calibration": self.calibration.tolist(),
        }
        return json.dumps(
            {
                "compressor": _compressor_settings(),
                **params,
                "dictionaries": dictionaries,
            },
            indent=1,
        )

    @classmethod
    def from_json(cls, text: str) -> "Classifier":
        """Load a classifier from JSON. Raises ``ValueError`` if it was calibrated with other compressor settings."""
        saved = json.loads(text)
        if saved["compressor"] != _compressor_settings():
            raise ValueError(
                f"Calibrated with {saved['compressor']}, not {_compressor_settings()}. Fit it anew."
            )
        dictionaries = CompressionDictionaries(
            **{
                label: b64decode(content)
                for label, content in saved["dictionaries"].items()
            }
        )
        return cls(dictionaries, saved["usual_ratio"], np.array(saved["calibration"]))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_segments: int = 6_000,
    dictionary_bytes: int = 1 << 16,
) -> Classifier:
    """Train a classifier on the ``text`` of each ``doc_id`` whose ``quality`` is labelled 1 (good) or 0 (bad).

    At most ``max_documents`` are sampled. Half are used to train the dictionaries, with up to ``max_segments``
    each, and the other half are held out to calibrate the score. Sampling is by hash, so the same rows always
    produce the same classifier.

    Null labels and ids are skipped, null text is treated as empty, and identical texts are deduplicated. A text
    with conflicting labels is treated as bad. With no labels, every text scores 0.5.
    """
    doc_labels = labels.select(
        "doc_id", (F.col("quality").cast("int") > 0).alias("good")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.min("good").alias("good"))
    doc_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    sample = (
        _select_binary_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.min("good").alias("good"))
    )
    sample = materialize(sample.withColumn("rank", F.xxhash64("text")))

    is_train = F.col("rank") % 2 == 0
    train_sets = (
        sample.filter(is_train & (F.col("good") == is_good))
        for is_good in (True, False)
    )
    dictionaries = CompressionDictionaries(
        *(
            _train_dictionary(texts, max_segments, dictionary_bytes)
            for texts in train_sets
        )
    )
    return _calibrate(dictionaries, sample.filter(~is_train), max_documents)


def score_quality(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full ``text`` is good.

    ``n_bytes``, ``good_bytes`` and ``bad_bytes`` are the sizes used for the score. Null text is treated as empty,
    with a compression ratio of zero. Long texts need no memory beyond the text itself. Identical texts score the
    same, duplicate rows and null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    score_block = partial(_score_block, classifier=classifier)
    return map_text_blocks(
        _select_binary_texts(docs),
        score_block,
        f"doc_id bigint, score double, {_SIZE_SCHEMA}",
        _BLOCK_BYTES,
    )


def split_segments(text: bytes) -> Iterator[bytes]:
    """Split the text into evenly sized segments of at most ``SEGMENT_BYTES``."""
    n_segments = -(-len(text) // SEGMENT_BYTES)
    offsets = (len(text) * i // max(n_segments, 1) for i in range(n_segments + 1))
    return (text[start:end] for start, end in pairwise(offsets))


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint"),
        null_to_empty("text").cast("binary").alias("text"),
    )


def _compressor_settings() -> dict:
    return {
        "zstandard": list(zstandard.ZSTD_VERSION),
        "level": LEVEL,
        "segment_bytes": SEGMENT_BYTES,
    }


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        LEVEL, dict_data, write_content_size=False, write_dict_id=False
    )


def _train_dictionary(
    texts: DataFrame, max_segments: int, dictionary_bytes: int
) -> bytes:
    def split_block(block: pa.Table) -> Iterator[dict]:
        yield {
            "segment": [
                segment
                for text in block["text"].to_pylist()
                for segment in split_segments(text)
            ]
        }

    segments = map_text_blocks(
        texts.select("text"), split_block, "segment binary", _BLOCK_BYTES
    )
    samples = (
        segments.orderBy(F.xxhash64("segment"))
        .limit(max_segments)
        .toArrow()["segment"]
        .to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=200, d=6, split_point=1, level=LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to the raw samples as the dictionary.
        return b"".join(samples)[:dictionary_bytes]


def _calibrate(
    dictionaries: CompressionDictionaries, held_out: DataFrame, max_documents: int
) -> Classifier:
    """Calibrate scores on held-out texts. See Platt, "Probabilistic Outputs for Support Vector Machines", 1999."""

    def compute_sizes(block: pa.Table) -> Iterator[dict]:
        yield {
            "rank": block["rank"],
            "good": block["good"],
            **dict(zip(_SIZE_FIELDS, dictionaries.sizes(block["text"]))),
        }

    text_sizes = map_text_blocks(
        held_out,
        compute_sizes,
        f"rank bigint, good boolean, {_SIZE_SCHEMA}",
        _BLOCK_BYTES,
    )
    sample = text_sizes.orderBy("rank").limit(max_documents).toArrow()
    is_good = sample["good"].to_numpy()
    sizes = np.stack([sample[name].to_numpy() for name in _SIZE_FIELDS])
    median_ratio = (
        float(np.median(_compression_ratios(sizes)[is_good])) if is_good.any() else 0.0
    )
    # Smooth the targets away from 0 and 1 to avoid overconfidence on a small, separable sample.
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    calibration = fit_logistic(
        _build_features(sizes, median_ratio), targets, _CALIBRATION_PENALTY
    )
    return Classifier(dictionaries, median_ratio, calibration)


def _score_block(block: pa.Table, classifier: Classifier) -> Iterator[dict]:
    sizes = classifier.dictionaries.sizes(block["text"])
    yield {
        "doc_id": block["doc_id"],
        "score": classifier.scores(sizes),
        **dict(zip(_SIZE_FIELDS, sizes)),
    }


def _compression_ratios(sizes: np.ndarray) -> np.ndarray:
    return sizes.min(axis=0) / np.maximum(sizes[0], 1)


def _build_features(sizes: np.ndarray, median_ratio: float) -> np.ndarray:
    """Return per-text features: an intercept, the good dictionary's margin, and the shortfall from the median ratio.

    Large margins are damped so that obviously bad texts don't flatten the slope that decides borderline cases.
    """
    n_bytes, good_bytes, bad_bytes = sizes
    margin = (bad_bytes - good_bytes) / np.maximum(n_bytes, 1)
    shortfall = np.maximum(median_ratio - _compression_ratios(sizes), 0)
    return np.column_stack(
        [np.ones(len(n_bytes)), np.arcsinh(100 * margin), 10 * shortfall]
    )
