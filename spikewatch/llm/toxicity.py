"""Train a toxicity classifier on labelled documents and use it to score or filter a corpus."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.llm import frames
from spikewatch.llm.toxicity_model import ConstantModel, ToxicityModel, fit

SAMPLE_DOCS = 4000
SAMPLE_BYTES = 2**24
THRESHOLD = 0.5

Model = ToxicityModel | ConstantModel


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> Model:
    """Fit a model to the :func:`training_sample` on an executor, using only text as input.

    ``labels`` maps each ``doc_id`` to ``toxic`` (1 or 0). The sample limits also bound the size of
    the model, which is collected and later broadcast. If the sample lacks either class, the model
    always predicts the fraction of toxic labels, or 0 if there are no labels.
    """
    toxic_fraction = (
        _deduplicate_labels(labels).agg(F.avg(F.col("toxic").cast("double"))).first()[0]
        or 0.0
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        if batch_list := list(batches):
            texts, is_toxic = pa.Table.from_batches(batch_list).columns
            yield [
                [
                    pickle.dumps(
                        fit(texts.combine_chunks(), is_toxic.to_numpy(), toxic_fraction)
                    )
                ]
            ]

    sample = training_sample(docs, labels, sample_docs, sample_bytes)
    single_partition = sample.repartition(1).sortWithinPartitions("toxic", "text")
    model_rows = frames.map_batches(
        single_partition, train_partition, "model BINARY"
    ).collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else ConstantModel(toxic_fraction)
    )


def training_sample(
    docs: DataFrame, labels: DataFrame, sample_docs: int, sample_bytes: int
) -> DataFrame:
    """Return a stratified sample of untruncated labelled texts.

    Each class gets at most half of ``sample_docs`` and ``sample_bytes``, sampled by a hash of
    ``doc_id``. Null labels are ignored, and a document is toxic if any of its labels is.
    """
    deduped_labels = _deduplicate_labels(labels)
    id_hash = F.xxhash64("doc_id")
    class_samples = (
        deduped_labels.filter(c).orderBy(id_hash).limit(sample_docs // 2)
        for c in ("toxic", "!toxic")
    )
    cumulative_window = Window.partitionBy("toxic").orderBy(id_hash, "text")
    return (
        docs.select("doc_id", "text")
        .filter(f"text IS NULL OR octet_length(text) <= {sample_bytes // 2}")
        .join(F.broadcast(reduce(DataFrame.union, class_samples)), "doc_id")
        .withColumn("text", frames.whole_text())
        .distinct()
        .withColumn("bytes", F.sum(F.octet_length("text") + 1).over(cumulative_window))
        .filter(F.col("bytes") <= sample_bytes // 2)
        .select("text", "toxic")
    )


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add a ``score`` from 0 to 1: the maximum toxicity over all windows of the full text.

    A text with no words is scored as a single window of padding. Rows are scored independently, on
    their text only, without a shuffle. Empty input returns no rows, and an existing ``score``
    column is replaced.
    """
    return frames.unpack_row(_with_scores(docs, model), "score")


def drop_toxic(
    docs: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their original columns."""
    return frames.unpack_row(
        _with_scores(docs, model).filter(F.col("score") < threshold)
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    non_null_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return non_null_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )


def _with_scores(docs: DataFrame, model: Model) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> frames.Columns:
        return [broadcast_model.value.scores(texts)]

    return frames.with_text_results(frames.pack_row(docs), score_batch, "score DOUBLE")
