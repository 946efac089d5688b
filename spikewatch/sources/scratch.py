"""Materialize and cache intermediate results in ways that tolerate executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from spikewatch.sources.folders import join_path, delete
from spikewatch.sources.tables import overwrite_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE_SETTING = "spark.spikewatch.scratchScope"

Materializer = Callable[[DataFrame], DataFrame]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    scope_dir = spark.conf.get(_SCOPE_SETTING, None) or join_path(
        _get_checkpoint_dir(spark), "spikewatch"
    )
    return join_path(scope_dir, f"{purpose}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return a DataFrame that reads it.

    The table is kept until an enclosing :func:`scratch_scope` exits, so use this for data that a
    returned DataFrame depends on. Otherwise, use :func:`scratch_tables`.
    """
    return overwrite_folder(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the block exits."""
    scratch_dir = new_scratch_path(spark, purpose)
    table_ids = count()
    try:
        yield lambda rows: overwrite_folder(
            rows, join_path(scratch_dir, str(next(table_ids)))
        )
    finally:
        delete(spark, scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch tables that the session created within the block."""
    outer_scope_dir = spark.conf.get(_SCOPE_SETTING, "")
    scope_dir = new_scratch_path(spark, "job")
    spark.conf.set(_SCOPE_SETTING, scope_dir)
    try:
        yield
    finally:
        spark.conf.set(_SCOPE_SETTING, outer_scope_dir)
        delete(spark, scope_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a block. Lineage is preserved, so lost partitions are recomputed."""
    was_cached = rows.is_cached
    try:
        yield rows if was_cached else rows.persist()
    finally:
        if not was_cached:
            rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Local mode falls back to the warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return checkpoint_dir or join_path(
        spark.conf.get("spark.sql.warehouse.dir"), "scratch"
    )
