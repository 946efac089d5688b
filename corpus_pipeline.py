"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize documents.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables
``documents``, ``labels`` and ``benchmark``. All stages except the last return rows of ``docs`` and
preserve its columns, regardless of their names; mixing adds one column. Texts are never truncated,
and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import mixing
from spikewatch.llm.decontamination import drop_contaminated
from spikewatch.llm.jaccard import drop_near_duplicates
from spikewatch.llm.queries import (
    read_corpus_table,
    write_and_summarise_tokens,
    toxicity_model,
)
from spikewatch.llm.toxicity import drop_toxic
from spikewatch.sources.scratch import new_scratch_path, scratch_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    Each row is classified independently by its text. Null text is treated as empty.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Repeated rows are reduced to one. Rows with null or blank text, or without an id, are never
    treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with benchmark items is 5% or more.

    Each row is checked independently by its text. Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: mixing.Weights | None = None,
) -> DataFrame:
    """Interleave sources according to their target ``weights`` and add a ``position`` column.

    By default each source is weighted by its size, so all rows are kept. Custom weights downsample
    overrepresented sources. Rows are never repeated, and rows without a source are treated as a
    single source. An existing ``position`` column is overwritten.
    """
    return mixing.assign_mix_positions(
        docs, mixing.natural_weights(docs) if weights is None else weights
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location, length and checksum.

    The token stream is ordered by the ``position`` from the mixing stage, or by ``doc_id`` if that
    column is absent. Every row is written; null or empty text yields only the end-of-document token.
    """
    order = F.col("position") if "position" in docs.columns else None
    return write_and_summarise_tokens(docs, new_scratch_path(spark, "tokens"), order)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", encode_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, weights: mixing.Weights | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *filter_stages, encode_stage = (
        dict(STAGES) | {"mixing": partial(mix_sources, weights=weights)}
    ).values()
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_tables(spark, "corpus-stages") as materialize:
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return encode_stage(spark, docs, sf_dir)
