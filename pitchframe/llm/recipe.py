"""Production settings for the corpus operators, shared by the standalone jobs and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.compression import Classifier, train_classifier
from pitchframe.llm.mixing import cyclic_weights, plan_mix
from pitchframe.llm.packing import pack_documents
from pitchframe.llm.quality import QualityModel, fit_quality_model
from pitchframe.llm.tokenizer_pair import TokenizerPair
from pitchframe.llm.tokenizing import Encoder
from pitchframe.llm.toxic_cues import mark_toxic_words
from pitchframe.llm.toxicity import Tagger, train_tagger
from pitchframe.llm.url_filter import Rule

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

TOKENIZER_NAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
PACKED_END_ID = 1
STORED_END_ID = 2
ALIGNED_TOKENIZER_NAMES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

MIN_QUALITY_SCORE = 0.3

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_encoder(end_id: int, tokenizer_path: str | None = None) -> Encoder:
    """Load an encoder from ``tokenizer_path``, or from the default tokenizer in ``TOKENIZER_DIR``."""
    return Encoder.from_file(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
        end_id,
    )


def load_tokenizer_pair(
    a_path: str | None = None, b_path: str | None = None
) -> TokenizerPair:
    """Load two tokenizers, using the default in ``TOKENIZER_DIR`` for any omitted path."""
    paths_and_defaults = zip((a_path, b_path), ALIGNED_TOKENIZER_NAMES)
    return TokenizerPair.from_files(
        *(
            path or os.path.join(os.environ["TOKENIZER_DIR"], name)
            for path, name in paths_and_defaults
        )
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model that contrasts documents whose ``quality`` label is 1 with the full corpus."""
    return fit_quality_model(docs, labels.filter(F.col("quality") == 1))


def is_held_out() -> Column:
    """Return a predicate for the 20% of ``doc_id`` values whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_tagger(docs: DataFrame, labels: DataFrame) -> Tagger:
    """Train a tagger on the ``toxic`` labels, excluding the holdout set."""
    return train_tagger(mark_toxic_words(docs, labels.filter(~is_held_out())))


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Train a classifier on the ``quality`` labels, excluding the holdout set."""
    return train_classifier(docs, labels.filter(~is_held_out()))


def build_mix_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    return plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES, seed
    )


def build_packed_sequences(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    return pack_documents(
        docs, load_encoder(PACKED_END_ID, tokenizer_path), SEQUENCE_TOKENS
    )
