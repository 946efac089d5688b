"""Full-table queries for each corpus operator, with production parameters and compact output.

Every query takes ``(spark, sf_dir)``, where ``sf_dir`` holds one ``<table>.parquet`` per table.
"""

from __future__ import annotations

import hashlib
import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import pii
from spikewatch.llm.alignment import align_tokenizers
from spikewatch.llm.copies import mark_exact_duplicates, remove_white_space
from spikewatch.llm.decontamination import find_contamination
from spikewatch.llm.frames import whole_text
from spikewatch.llm.jaccard import cluster_near_duplicates
from spikewatch.llm.lines import remove_repeated_lines
from spikewatch.llm.mixing import mix_sources, tempered_weights
from spikewatch.llm.neighbours import find_nearest_neighbours
from spikewatch.llm.sharding import document_size, write_shards
from spikewatch.llm.substrings import remove_repeated_passages
from spikewatch.llm.token_files import read_token_files, write_token_files
from spikewatch.llm.toxicity import THRESHOLD, Model, score_toxicity, train_toxicity
from spikewatch.sources.scratch import new_scratch_path
from spikewatch.sources.tables import get_table_path

SHARDS = 24
FOLDS = 5
NEIGHBOURS = 20
QUERY_STRIDE = 20
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(get_table_path(sf_dir, name))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to 24 size-balanced shards and return each document's shard and slot."""
    sharded_df = write_shards(
        _read_texts(spark, sf_dir), new_scratch_path(spark, "shards"), SHARDS
    )
    return sharded_df.select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return cluster_near_duplicates(_read_texts(spark, sf_dir), count_links=True)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    return score_toxicity(
        _read_texts(spark, sf_dir), toxicity_model(spark, sf_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> Model:
    """Train the toxicity model on four of five folds, holding out the fifth for evaluation."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return train_toxicity(_read_texts(spark, sf_dir), train_labels)


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to token files and return a per-document summary of those files."""
    return write_and_summarise_tokens(
        _read_texts(spark, sf_dir), new_scratch_path(spark, "tokens")
    )


def write_and_summarise_tokens(
    docs: DataFrame,
    path: str,
    order: Column | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to ``path`` and read back each document's position, length and checksum."""
    tokenizer_path = _tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(docs, path, tokenizer_path, END_ID, by_word=True, order=order)
    return read_token_files(docs.sparkSession, path, "ids_crc32 BIGINT", zlib.crc32)


def pii_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a hash of plain PII, plus all spans, obfuscated or not."""
    pii_df = pii.find_pii(_read_texts(spark, sf_dir))
    pii_df = pii_df.withColumn(
        "plain", F.expr("filter(pii, span -> NOT span.disguised)")
    )
    counts = [
        f"bigint(size(filter(plain, s -> s.kind = '{k}'))) AS n_{k}"
        for k in pii.PII_KINDS
    ]
    return pii_df.select(
        "doc_id",
        *map(F.expr, counts),
        F.sha2(_format_spans("plain"), 256).alias("base_sha256"),
        _format_spans("pii").alias("spans"),
        F.expr("bigint(size(pii) - size(plain)) AS n_disguised"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages; return total and removed word counts and the kept text's hash."""
    cleaned_df = remove_repeated_passages(
        _read_texts(spark, sf_dir), keep_spacing=False
    )
    return cleaned_df.select("doc_id", "n_words", "n_removed", _kept_text_digest())


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines; return total and removed line counts and the kept text's hash."""
    cleaned_df = remove_repeated_lines(_read_texts(spark, sf_dir), short_repeats=True)
    return cleaned_df.select("doc_id", "n_lines", "n_removed", _kept_text_digest())


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(embeddings, queries, NEIGHBOURS)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sampling order of a temperature-weighted source mix covering every document."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, matched-item summary and contamination flag."""
    overlap_df = find_contamination(
        _read_texts(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark exact duplicates, ignoring whitespace and keeping the longest text in each group."""
    content = remove_white_space(whole_text())
    docs = _read_texts(spark, sf_dir).withColumn("text_sha256", F.sha2(content, 256))
    marked_df = mark_exact_duplicates(
        docs, content=content, prefer=F.length(whole_text())
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_alignment(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level/SentencePiece token alignment and how typical it is."""
    tokenizer_paths = (_tokenizer_path(name, tokenizer_dir) for name in ALIGNED_FILES)
    alignment = align_tokenizers(
        _read_texts(spark, sf_dir), *tokenizer_paths, describe=_sha256_or_empty
    )
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")


def _sha256_or_empty(listing: bytes) -> str:
    return hashlib.sha256(listing).hexdigest() if listing else ""


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def _format_spans(spans_col: str) -> Column:
    formatted = F.expr(
        f"transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end))"
    )
    return F.array_join(formatted, ",")


def _kept_text_digest() -> Column:
    return F.sha2("kept_text", 256).alias("kept_sha256")
