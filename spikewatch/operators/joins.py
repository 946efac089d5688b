"""Joining a large, skewed fact table to a lookup table that grows with it."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.keys import quoted, null_safe_join_condition
from spikewatch.operators.bloom import BITS_PER_KEY, BloomFilter
from spikewatch.session import get_shuffle_partitions
from spikewatch.sources.scratch import materialize

HOT_KEYS = 10_000

_BYTE_SIZE = re.compile(r"(-?\d+)\s*([kmgtp]?)b?")
# Skip measuring a lookup whose plan size estimate exceeds this multiple of the broadcast threshold.
_HOPELESS = 16
_FEWEST_SALTS = 8
_SALTS_PER_TASK = 32
_ROWS_PER_SALT = 32
_HASHED_BYTES_PER_TASK = 32 * 1024**2


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
    spread: Sequence[Column | str] | None = None,
    whole_table: bool = False,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Run a skew-resistant left or inner join that scans ``facts`` once.

    ``lookup`` must have at most one row per key. It is broadcast if its measured size is within the
    session's ``spark.sql.autoBroadcastJoinThreshold``. Otherwise the join is salted: each key's
    fact rows are distributed across several salts, and its lookup row is replicated for each:

    * With ``key_counts``, a materialized table of keys and their ``row_count`` such as the series
      inventory, only the :data:`HOT_KEYS` most frequent keys are salted, in proportion to size.
    * Without it, all keys get as many salts as keep the replicated lookup within a quarter of the
      facts' estimated size, and at least eight. Adaptive query execution splits any partition
      that is still too large.

    The salt is a hash of the ``spread`` columns, by default all fact columns. To avoid measuring
    the lookup again, pass the sum of its :func:`row_bytes` as ``lookup_bytes``.

    Set ``whole_table`` if ``facts`` is a stored, unfiltered table, so its size estimate is reliable.
    If eight replicas of the lookup then fit within that quarter and need at most 32 MB per task, a
    shuffled hash join replaces the sort-merge join. Fact rows are streamed rather than buffered, so
    eight salts are enough.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner': {how!r}")
    keys = list(keys)
    if whole_table and lookup_bytes is None:
        lookup_bytes = _measured_bytes(lookup)
    if fits_broadcast(lookup, lookup_bytes):
        return facts.join(F.broadcast(lookup), keys, how)

    num_partitions = get_shuffle_partitions(facts.sparkSession)
    use_hash_join = False
    if key_counts is None:
        max_replicas = _estimated_bytes(facts) // (4 * _estimated_bytes(lookup) + 1)
        if whole_table and max_replicas >= _FEWEST_SALTS:
            use_hash_join = (
                lookup_bytes * _FEWEST_SALTS <= num_partitions * _HASHED_BYTES_PER_TASK
            )
        num_salts = F.lit(
            _FEWEST_SALTS
            if use_hash_join
            else max(min(max_replicas, num_partitions), _FEWEST_SALTS)
        )
        salted_facts, salted_lookup = (
            side.withColumn("salts", num_salts) for side in (facts, lookup)
        )
    else:
        hot_keys = _find_hot_keys(key_counts, keys, _SALTS_PER_TASK * num_partitions)
        salted_facts, salted_lookup = (
            _with_salt_counts(side, hot_keys, keys) for side in (facts, lookup)
        )
    # The input partition ID distinguishes duplicate rows and is stable across task retries.
    salt_hash = F.xxhash64(
        F.spark_partition_id(), *(spread or map(quoted, facts.columns))
    )
    salted_facts = salted_facts.withColumn("salt", F.pmod(salt_hash, "salts")).drop(
        "salts"
    )
    salted_lookup = salted_lookup.withColumn(
        "salt", F.expr("explode(sequence(0L, salts - 1))")
    ).drop("salts")
    # Without a hint, Spark estimates the replicated lookup at the original's compressed size and
    # broadcasts it. Unlike a hash join, a sort-merge join can spill, so it handles any replica count.
    join_hint = "shuffle_hash" if use_hash_join else "merge"
    return salted_facts.join(salted_lookup.hint(join_hint), [*keys, "salt"], how).drop(
        "salt"
    )


def screened_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a :func:`lookup_join` where few fact rows match, without shuffling the rest.

    If the lookup is too large to broadcast, a Bloom filter of its keys selects the candidate rows.
    A left join scans ``facts`` again for the remaining rows, so it should be a stored table.
    """
    if fits_broadcast(lookup):
        return lookup_join(facts, lookup, keys, how)
    materialized_lookup = materialize(lookup, "lookup")
    candidates, unmatched = BloomFilter(materialized_lookup, keys).split(facts)
    # The lookup's replication factor depends on the candidates' size, known only once materialized.
    joined = lookup_join(
        materialize(candidates, "candidates"), materialized_lookup, keys, how
    )
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def fits_broadcast(table: DataFrame, size: int | None = None) -> bool:
    """Return whether the uncompressed ``size`` of ``table`` is within the broadcast threshold.

    The size is measured if not provided.
    """
    threshold = _broadcast_threshold(table.sparkSession)
    if _estimated_bytes(table) > _HOPELESS * threshold:
        return False
    return (_measured_bytes(table) if size is None else size) <= threshold


def row_bytes(*columns: str) -> Column:
    """Return the uncompressed row size of the given SQL expressions, used to measure lookups."""
    return F.expr(f"octet_length(to_json(struct({', '.join(columns)})))")


def bloom_filter_fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the Bloom filter for :func:`screened_join` is within the broadcast threshold."""
    return lookup.count() * BITS_PER_KEY // 8 <= _broadcast_threshold(
        lookup.sparkSession
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = _BYTE_SIZE.fullmatch(setting.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _measured_bytes(table: DataFrame) -> int:
    return table.select(F.sum(row_bytes("*"))).first()[0] or 0


def _estimated_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _find_hot_keys(key_counts: DataFrame, keys: list[str], max_salts: int) -> DataFrame:
    frequent_keys = key_counts.filter(f"row_count > {_ROWS_PER_SALT}")
    num_salts_sql = f"least(ceil(row_count / {_ROWS_PER_SALT}), {max_salts}) AS salts"
    return (
        frequent_keys.orderBy(F.desc("row_count"), *keys)
        .limit(HOT_KEYS)
        .selectExpr(*keys, num_salts_sql)
    )


def _with_salt_counts(rows: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    join_condition = null_safe_join_condition("rows", "hot", keys)
    joined = rows.alias("rows").join(
        F.broadcast(hot).alias("hot"), join_condition, "left"
    )
    return joined.selectExpr("rows.*", "coalesce(hot.salts, 1) AS salts")
