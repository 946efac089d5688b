"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from spikewatch.llm.memory import limit_arrow_batch_size, iter_chunk_slices
from spikewatch.session import add_package_to_worker_path, get_shuffle_partitions

LAST_ID = 2**63 - 1

# Python callbacks return their results as a list of columns: Arrow arrays, NumPy arrays or lists.
Columns = Sequence[Sequence]


def pack_row(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with working columns."""
    return rows.select(F.struct("*").alias("row"), *_alias_columns(working_columns))


def unpack_row(packed_df: DataFrame, *kept: str, **new_columns: Column) -> DataFrame:
    """Reverse :func:`pack_row`, appending the ``kept`` working columns and ``new_columns``."""
    results = {name: F.col(name) for name in kept} | new_columns
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return packed_df.select(
        *_alias_columns({name: F.col("row")[name] for name in names} | results)
    )


def whole_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by the empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key_columns() -> dict[str, Column]:
    """Return a non-null composite key that distinguishes documents with duplicate or null ids."""
    return {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)),
        "version": F.xxhash64("text"),
    }


def constant(values: list, kind: DataType | str) -> Column:
    """Build an array that Catalyst constant-folds into a single literal, regardless of length."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def bucket_count(spark: SparkSession, size: float, bucket_size: float) -> int:
    """Return enough buckets to keep each within ``bucket_size`` and use the whole cluster."""
    return max(math.ceil(size / bucket_size), get_shuffle_partitions(spark))


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    **totals: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group to one task.

    Each total pairs an aggregate function that can merge its own results (sum, min, max) with its
    input column. Groups are salted by the ``spread`` columns, so the final aggregation sees only
    one row per salt.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(*spread), F.lit(num_salts)))
    partial_totals = salted.groupBy(*keys, "salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
    )
    group_window = Window.partitionBy(*keys)
    group_totals = partial_totals.withColumns(
        {
            name: agg_func(F.col(name)).over(group_window)
            for name, (agg_func, _) in totals.items()
        }
    )
    return salted.join(group_totals, [*keys, "salt"]).drop("salt")


def with_text_results(
    packed_df: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *input_columns: str,
) -> DataFrame:
    """Apply ``compute`` to ``row.text`` and return ``row`` plus the columns of ``schema``.

    ``compute`` receives a few megabytes of texts per call, followed by their ``input_columns``.
    """
    arrow_schema = _prepare_workers(packed_df.sparkSession, schema)

    def compute_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            _to_record_batch(
                compute(*(column[chunk] for column in columns)), arrow_schema
            ).to_struct_array()
            for chunk in iter_chunk_slices(columns[0])
        )
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic, or Catalyst re-evaluates it for each filter on its result.
    compute_udf = F.arrow_udf(compute_in_chunks, schema).asNondeterministic()
    results = packed_df.select(
        "row", compute_udf(whole_text("row.text"), *input_columns).alias("result")
    )
    return results.select("row", "result.*")


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``compute``."""
    arrow_schema = _prepare_workers(rows.sparkSession, schema)
    return rows.mapInArrow(
        lambda batches: (_to_record_batch(c, arrow_schema) for c in compute(batches)),
        schema,
    )


def map_groups(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    compute: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each group of one DataFrame, or cogroup of two. Each must fit in memory."""
    arrow_schema = _prepare_workers(dfs[0].sparkSession, schema)

    def process_group(*tables: pa.Table) -> pa.Table:
        return pa.table(_to_record_batch(compute(*tables), arrow_schema))

    first, *rest = (df.groupBy(*keys) for df in dfs)
    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda left, right: process_group(left, right), schema
        )
    return first.applyInArrow(lambda table: process_group(table), schema)


def stream_groups(
    rows: DataFrame,
    key: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each group through ``compute`` in batches, so it need not fit in memory."""
    arrow_schema = _prepare_workers(rows.sparkSession, schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in compute(batches))

    return rows.groupBy(key).applyInArrow(process_group, schema)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks that each hold a few megabytes of ``text``."""
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _prepare_workers(spark: SparkSession, schema: str) -> pa.Schema:
    add_package_to_worker_path(spark)
    limit_arrow_batch_size(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
