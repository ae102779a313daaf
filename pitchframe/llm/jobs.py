"""Jobs that run the corpus operators on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``conversations``
(conv_id, turn, role, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm import (
    alignment,
    chat,
    compression,
    embedding_dedup,
    language_model,
    packing,
    periodic_runs,
    quality,
    recipe,
    simhash,
    token_links,
    token_store,
    toxicity,
    url_filter,
)
from pitchframe.llm.recipe import read_table
from pitchframe.llm.tasks import map_partitions
from pitchframe.llm.tokenizing import TOKEN_DTYPE
from pitchframe.sources.files import FileSystem
from pitchframe.sources.scratch import materialize, new_scratch_path


def backoff_scores(
    spark: SparkSession, data_dir: str, order: int = 3, counts_dir: str | None = None
) -> DataFrame:
    """Score each document with Stupid Backoff, using the n-gram counts of all other documents.

    If ``counts_dir`` is set, the ``ngram_counts`` output saved there is used instead.
    """
    counts = spark.read.parquet(counts_dir) if counts_dir else None
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), order=order, counts=counts
    )


def ngram_counts(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Count the n-grams of all documents, so that other corpora can be scored without rereading this one."""
    return language_model.count_ngrams(read_table(spark, data_dir, "documents"), order)


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return recipe.build_mix_plan(read_table(spark, data_dir, "documents"), seed)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, and return each piece's position and checksum."""
    sequences = recipe.build_packed_sequences(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )
    return packing.list_pieces(sequences).drop("ids")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with each participant in turn as the assistant, along with the spans to train on."""
    return chat.render_perspectives(read_table(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and keep those that resemble the ones labelled as good."""
    docs = read_table(spark, data_dir, "documents")
    return quality.assess_quality(
        docs, recipe.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate its toxic spans. A fifth of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(
        docs, recipe.train_toxicity_tagger(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", predicted, "spans"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to the links between its host and hosts covered by a rule."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.filter_urls(
        pages, url_filter.extract_host_links(pages), recipe.URL_RULES
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all token ids to Parquet, then read them back and return each document's offset and checksum."""
    out_dir = out_dir or new_scratch_path(spark, "tokens")
    encoder = recipe.load_encoder(recipe.STORED_END_ID, tokenizer_file)
    token_store.write_tokens(read_table(spark, data_dir, "documents"), encoder, out_dir)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    stored_tokens = token_store.read_tokens(
        token_store.create_small_batch_session(spark), out_dir
    )
    return materialize(map_partitions(stored_tokens, _with_checksums, schema), spark)


def embedding_groups(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.98
) -> DataFrame:
    """Group each label's vectors by cosine similarity, and mark the lowest id in each group as kept."""
    return embedding_dedup.find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine
    )


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    a_file: str | None = None,
    b_file: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Align two tokenizers on each document, and summarise how frequent its token links are across the corpus.

    If ``out_dir`` is set, the aligned ``stretches`` and the ``link_counts`` of all id pairs are written there.
    """
    docs = read_table(
        token_store.create_small_batch_session(spark), data_dir, "documents"
    )
    stretches = alignment.align_documents(
        docs, recipe.load_tokenizer_pair(a_file, b_file)
    )
    counts = token_links.count_links(stretches)
    if out_dir:
        stretches.write.parquet(f"{out_dir}/stretches")
        counts.write.parquet(f"{out_dir}/link_counts")
    return materialize(token_links.summarise_texts(stretches, counts), spark)


def repeated_runs(
    spark: SparkSession, data_dir: str, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Return each document's repeated runs, and its text with every run collapsed to one occurrence."""
    return periodic_runs.find_runs(
        read_table(spark, data_dir, "documents"), min_length, min_repeats
    )


def texts_without_runs(
    spark: SparkSession, data_dir: str, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Collapse every repeated run in each document to one occurrence, preserving line and paragraph breaks."""
    runs = periodic_runs.find_runs(
        read_table(spark, data_dir, "documents"),
        min_length,
        min_repeats,
        keep_layout=True,
    )
    return runs.selectExpr("doc_id", "collapsed AS text", "size(runs) AS n_runs")


def compression_scores(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Score each document's quality with the compression classifier. A fifth of the labels is held out.

    The first run with a ``model_file`` saves the classifier there. Later runs load it and need no labels.
    """
    docs = read_table(spark, data_dir, "documents")
    if model_file and FileSystem(spark, model_file).exists(model_file):
        classifier = compression.Classifier.from_json(
            FileSystem(spark, model_file).read_text(model_file)
        )
    else:
        classifier = recipe.train_quality_classifier(
            docs, read_table(spark, data_dir, "labels")
        )
        if model_file:
            FileSystem(spark, model_file).create_text(model_file, classifier.to_json())
    scores = compression.score_quality(docs, classifier)
    predicted = (
        (F.col("score") >= recipe.MIN_QUALITY_SCORE).cast("int").alias("predicted")
    )
    return scores.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        predicted,
        *scores.columns[2:],
    )


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        ids, offsets = (
            batch["ids"].values.to_numpy().astype(TOKEN_DTYPE),
            batch["ids"].offsets.to_pylist(),
        )
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        yield {
            **{name: batch[name] for name in ("doc_id", "start", "n_tokens")},
            "ids_crc32": checksums,
        }
