"""Read and write many small text files through Spark, on any storage that Spark supports.

Files are written in sets. Each set is a folder that is replaced as a whole::

    <set>/ending=0a/shelf=3/name=Atlas-9c1f.../part-....txt    one text, stored verbatim
    <set>/_index/files/                                       each file's name, size, SHA-256, keys

Spark's text writer appends a non-empty line separator to every row. To preserve the exact content,
each text is written without its last byte (its ``ending``), and that byte is used as the separator.
This takes one write per distinct ``ending``, of which UTF-8 allows 192, and each write reads only
its own texts. Each ``shelf`` partition is a shard holding the files of one task, so folder sizes
stay bounded as the set grows.

On a mounted disk, tasks read and write the same layout directly, which is many times faster; see
:mod:`spikewatch.sources.mounted_files`. In that case all endings are written together, and each is
split into as many shards as its file count requires.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import accumulate, batched, chain, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spikewatch.sources import folders, mounted_files, releases
from spikewatch.sources.folders import Entry, join_path
from spikewatch.sources.scratch import new_scratch_path
from spikewatch.sources.tables import (
    create_literal_df,
    create_empty_df,
    overwrite_folder,
)

FILES_PER_TASK = range(50, 10_000)
FILES_PER_SHELF = 2000

_INDEX = "_index/files"
_EMPTY = "none"
_LABEL_LENGTH = 60
_THREADS = 8
_FOLDERS_PER_CALL = 256
# Disable Hadoop's hidden checksum files on local disks, since any edit would invalidate them.
_PLAIN_FILES = {
    "compression": "none",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")
_MARKER = re.compile(r"_SUCCESS|\..*\.crc", re.DOTALL)
_FILES = "path STRING, content BINARY"
_PLACE = ["set_path", "name"]
_DRAFTED = "%s/set_name=%s/shelf=%s/name=%s/part-00000.c000.txt"
_SHELVED = r"^(.*)/ending=[^/]*/shelf=[^/]*/name=([^/]*)/part-[^/]*c\d+\.txt$"

ProgressCallback = Callable[[int, int], None]


class FolderListing(NamedTuple):
    """A recursive folder listing. ``files`` holds files outside any set, keyed by relative path."""

    sets: list[str]
    files: dict[str, Entry]


def write_text_sets(
    files: DataFrame,
    folder: str,
    keys: Sequence[str],
    extra_sets: Collection[str] = (),
    on_progress: ProgressCallback | None = None,
) -> None:
    """Atomically replace sets in ``folder``, writing one UTF-8 file per distinct value of ``keys``.

    Args:
        files: Rows with the ``keys``, a ``set_name`` (letters, digits and hyphens), a
            human-readable ``label`` for the file name, and the ``text``. A null text produces an
            empty file. Duplicate rows for a file are deduplicated by taking the maximum text.
        folder: The parent folder of the sets. Its other entries are unaffected.
        keys: The columns that identify a file. They are stored in the set's index.
        extra_sets: Sets to replace even if ``files`` has no rows for them.
        on_progress: Called after the first batch and periodically afterwards, with the written and
            total file counts. If it raises, the write is aborted and nothing changes.
    """
    spark = files.sparkSession
    with releases.release(spark, folder) as draft:
        work_dir = join_path(draft, "_work")
        local_dir = mounted_files.get_local_path(spark, work_dir)
        partition_cols = [] if local_dir else ["ending"]
        staged = overwrite_folder(
            _assign_file_names(files, keys),
            join_path(work_dir, "texts"),
            partition_cols,
        )
        counts = dict(staged.groupBy("ending").count().collect())

        write_fn = _write_to_local_disk if local_dir else _write_by_ending
        with closing(write_fn(staged, counts, local_dir or work_dir)) as batch_counts:
            for written_count in accumulate(batch_counts):
                if on_progress:
                    on_progress(written_count, sum(counts.values()))
        for ending in counts:
            _move_to_sets(spark, join_path(work_dir, ending), draft, f"ending={ending}")

        index_df = staged.selectExpr(
            "set_name", "name", "size", "sha2(text, 256) AS sha256", *keys
        )
        index_df = index_df.hint("rebalance", "set_name")
        index_df.write.partitionBy("set_name").parquet(join_path(work_dir, "index"))
        for set_name in set(extra_sets) - _move_to_sets(
            spark, join_path(work_dir, "index"), draft, _INDEX
        ):
            index_df.drop("set_name").limit(0).write.parquet(
                join_path(draft, set_name, _INDEX)
            )
        folders.delete(spark, work_dir)


def list_folder(spark: SparkSession, folder: str) -> FolderListing:
    """Recursively list the sets and other files in ``folder``, including files that Spark skips.

    Only commit markers, checksums, drafts and replaced sets are excluded. Raises an error if the
    folder is missing or Spark is still writing to it. Folders at the same depth are listed in
    parallel batches, and files inside a set are not listed.
    """
    if not folders.exists(spark, location := releases.current(spark, folder)):
        raise FileNotFoundError(f"there is no folder {folder}")
    listing, level_entries = FolderListing([], {}), folders.list_entries(
        spark, location
    )
    prefixes = {entry.parent: "" for entry in level_entries}
    with ThreadPoolExecutor(_THREADS) as pool:
        while prefixes:
            next_prefixes = {}
            for parent, entries in groupby(level_entries, lambda entry: entry.parent):
                next_prefixes |= _scan_folder(
                    spark, parent, list(entries), prefixes[parent], listing
                )
            batches, prefixes = batched(next_prefixes, _FOLDERS_PER_CALL), next_prefixes
            level_entries = chain(
                *pool.map(lambda batch: folders.list_entries(spark, *batch), batches)
            )
    return listing


def read_text_sets(spark: SparkSession, sets: Sequence[str], keys: str) -> DataFrame:
    """Read the ``keys`` (a DDL string) and ``text`` of every file in ``sets``.

    A missing indexed file fails the job, so a partial result is never mistaken for a complete one.
    Edited files are read with their current content, and files not in the index are ignored.
    """
    if not sets:
        return create_empty_df(spark, f"{keys}, text STRING")
    missing_error = F.raise_error(
        F.expr("concat('the file ', name, ' is missing from ', set_path)")
    )
    text = F.coalesce(
        _decode_utf8("content"), F.when(F.col("size") == 0, "").otherwise(missing_error)
    )
    joined_df = _indexed(spark, sets, keys).join(
        _read_shard_files(spark, sets), _PLACE, "left"
    )
    return joined_df.select(*StructType.fromDDL(keys).names, text.alias("text"))


def audit_text_sets(spark: SparkSession, sets: Sequence[str], keys: str) -> DataFrame:
    """Verify every file in ``sets`` against its index. Only hashes are shuffled, never contents.

    Returns the indexed ``keys``, ``size`` and ``sha256``, the actual ``path``, and a ``status``:

    * ``intact``: identical to what was written. If the index has no hashes, only sizes are checked.
    * ``altered``: edited or truncated.
    * ``missing``: deleted or emptied. Files that were written empty are never reported as missing.
    * ``stray``: in a shard but not in the index (such as an editor backup), and so never read.
    """
    actual_df = _read_shard_files(spark, sets).selectExpr(
        *_PLACE,
        "path",
        "length(content) AS found_size",
        "sha2(content, 256) AS found_sha256",
    )
    status_expr = """CASE WHEN size IS NULL THEN 'stray'
                     WHEN path IS NULL AND size > 0 THEN 'missing'
                     WHEN found_size != size OR found_sha256 != sha256 THEN 'altered'
                     ELSE 'intact' END AS status"""
    joined_df = _indexed(spark, sets, keys).join(actual_df, _PLACE, "full")
    return joined_df.selectExpr(
        *StructType.fromDDL(keys).names, "size", "sha256", "path", status_expr
    )


def read_standalone_files(
    spark: SparkSession, files: Mapping[str, Entry], others: Collection[str] = ()
) -> DataFrame:
    """Read the ``path`` and full ``text`` of each file, replacing invalid UTF-8 with U+FFFD.

    ``others`` holds the paths of everything else in the same :class:`FolderListing`. Folders that
    contain none of them are passed to Spark whole, which is far cheaper than passing each file.
    """
    if not files:
        return create_empty_df(spark, "path STRING, text STRING")
    non_empty = {path: file for path, file in files.items() if file.size}
    visible = {
        path: file for path, file in non_empty.items() if not _is_hidden(file.name)
    }
    copies = _copy_hidden_files(
        spark, {p: file for p, file in non_empty.items() if p not in visible}
    )
    uris = dict.fromkeys(files) | {
        path: file.uri for path, file in (visible | copies).items()
    }
    paths_df = create_literal_df(spark, uris.items(), "path STRING, uri STRING")
    locations = _find_covering_paths(visible, others) | {
        copy.parent for copy in copies.values()
    }
    contents_df = _contents(spark, sorted(locations)).toDF("uri", "content")
    read_error = F.raise_error(
        F.expr("concat('the file ', path, ' could not be read')")
    )
    text = F.coalesce(
        _decode_utf8("content"), F.when(F.isnull("uri"), "").otherwise(read_error)
    )
    return paths_df.join(contents_df, "uri", "left").select("path", text.alias("text"))


def literally(path: str) -> str:
    """Escape glob characters so that Spark's readers match ``path`` literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def _assign_file_names(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate files and add ``size``, ``ending`` and a ``name`` unique on any file system."""
    label = F.left(
        F.regexp_replace("label", "[^A-Za-z0-9]+", "-"), F.lit(_LABEL_LENGTH)
    )
    key_hash = F.left(F.sha2(F.to_json(F.struct(*keys)), 256), F.lit(32))
    last_byte = "lower(hex(substring(binary(text), -1)))"
    return (
        files.groupBy("set_name", *keys)
        .agg(F.expr("max(label) AS label"), F.expr("coalesce(max(text), '') AS text"))
        .withColumn("name", F.concat_ws("-", label, key_hash))
        .withColumn("size", F.expr("bigint(octet_length(text))"))
        .withColumn("ending", F.expr(f"IF(size > 0, {last_byte}, '{_EMPTY}')"))
    )


def _write_to_local_disk(
    staged: DataFrame, counts: Mapping[str, int], folder: str
) -> Iterator[int]:
    """Write one shard and then all others to a mounted disk, yielding each batch's file count.

    A write that is cancelled immediately then has only one shard to roll back, whatever its size.
    """
    if not counts:
        return
    shard_counts = (
        f"'{ending}', {math.ceil(n / FILES_PER_SHELF)}" for ending, n in counts.items()
    )
    shard_id = F.expr(f"pmod(xxhash64(name), map({', '.join(shard_counts)})[ending])")
    path_col = F.format_string(_DRAFTED, "ending", "set_name", shard_id, "name").alias(
        "path"
    )

    def write_batch(texts_df: DataFrame, count: int) -> int:
        files_df = _repartition_by_name(texts_df, count).select(
            path_col, F.expr("binary(text) AS content")
        )
        return mounted_files.write_files(files_df, folder)

    rarest_ending = min(counts, key=counts.get)
    is_first_shard = (F.col("ending") == rarest_ending) & (shard_id == 0)
    first_count = write_batch(
        staged.filter(is_first_shard), min(counts[rarest_ending], FILES_PER_SHELF)
    )
    yield first_count
    if remaining_count := sum(counts.values()) - first_count:
        yield write_batch(staged.filter(~is_first_shard), remaining_count)


def _write_by_ending(
    staged: DataFrame, counts: Mapping[str, int], folder: str
) -> Iterator[int]:
    """Run one Spark write per ending, several in parallel, yielding each write's file count."""

    def write_ending(ending: str) -> int:
        texts_df = _repartition_by_name(
            staged.filter(F.col("ending") == ending), counts[ending]
        )
        _write_ending_group(texts_df, ending, join_path(folder, ending))
        return counts[ending]

    pool = ThreadPoolExecutor(_THREADS)
    try:
        yield from pool.map(write_ending, counts)
    finally:
        pool.shutdown(cancel_futures=True)


def _repartition_by_name(texts_df: DataFrame, count: int) -> DataFrame:
    # Opening files dominates the cost, so size partitions by file count rather than bytes.
    parallelism = min(
        texts_df.sparkSession.sparkContext.defaultParallelism,
        count // FILES_PER_TASK.start,
    )
    return texts_df.repartition(
        max(parallelism, math.ceil(count / FILES_PER_TASK.stop)), "name"
    )


def _write_ending_group(texts_df: DataFrame, ending: str, path: str) -> None:
    drop_last_byte = (
        "IF(size > 0, string(substring(binary(text), 1, int(size) - 1)), NULL) AS text"
    )
    sharded_df = texts_df.selectExpr(
        "set_name", "spark_partition_id() AS shelf", "name", drop_last_byte
    )
    writer = sharded_df.write.partitionBy("set_name", "shelf", "name").options(
        **_PLAIN_FILES
    )
    if ending == _EMPTY:
        # The CSV writer skips a row containing only a null, which produces an empty file.
        writer.option("extension", "txt").csv(path)
    else:
        writer.options(lineSep=chr(int(ending, 16)), encoding="ISO-8859-1").text(path)


def _move_to_sets(
    spark: SparkSession, written: str, draft: str, target: str
) -> set[str]:
    """Move each partition of ``written`` to ``target`` within its set, and return the set names."""
    partitions = (
        name.partition("=") for name in folders.list_entry_names(spark, written)
    )
    set_names = {name for column, _, name in partitions if column == "set_name"}
    for name in set_names:
        folders.move(
            spark,
            join_path(written, f"set_name={name}"),
            join_path(draft, name, target),
        )
    return set_names


def _indexed(spark: SparkSession, sets: Sequence[str], keys: str) -> DataFrame:
    """Read the indexes of ``sets``, adding each file's ``set_path``."""
    schema = f"name STRING, size BIGINT, sha256 STRING, {keys}"
    if not sets:
        return create_empty_df(spark, f"{schema}, set_path STRING")
    index_df = spark.read.schema(schema).parquet(
        *(literally(join_path(path, _INDEX)) for path in sets)
    )
    set_path = F.regexp_extract("_metadata.file_path", f"^(.*)/{_INDEX}/[^/]*$", 1)
    return index_df.withColumn("set_path", set_path)


def _read_shard_files(spark: SparkSession, sets: Sequence[str]) -> DataFrame:
    """Read the files in the shards of ``sets``. Files not written by Spark get an empty name."""
    join_key_cols = {
        name: F.regexp_extract("path", _SHELVED, n) for n, name in enumerate(_PLACE, 1)
    }
    shards = _list_subfolders(
        spark, [e.path for e in _list_subfolders(spark, sets, "ending=")], "shelf="
    )
    if shards and mounted_files.get_local_path(spark, shards[0].path):
        return mounted_files.read_files(spark, shards, _is_hidden).withColumns(
            join_key_cols
        )
    # Pass the shard folders so that Spark distributes the file listing across executors.
    return _contents(spark, [shard.path for shard in shards]).withColumns(join_key_cols)


def _list_subfolders(
    spark: SparkSession, parents: Sequence[str], prefix: str
) -> list[Entry]:
    entry_batches = (
        folders.list_entries(spark, *batch)
        for batch in batched(parents, _FOLDERS_PER_CALL)
    )
    return [
        entry
        for entry in chain(*entry_batches)
        if entry.is_folder and entry.name.startswith(prefix)
    ]


def _scan_folder(
    spark: SparkSession,
    location: str,
    entries: Sequence[Entry],
    prefix: str,
    listing: FolderListing,
) -> dict[str, str]:
    """Add one folder to ``listing`` and return the path prefix of each subfolder to scan next."""
    subfolders = {entry.name: entry.path for entry in entries if entry.is_folder}
    if "_temporary" in subfolders:
        raise OSError(f"the files in {location} are only partly written")
    if _INDEX.partition("/")[0] in subfolders and folders.exists(
        spark, join_path(location, _INDEX)
    ):
        listing.sets.append(location)
        return {}
    if subfolders.pop(releases.METADATA_DIR, None):
        subfolders |= releases.get_unswapped_paths(spark, location)
    files = (
        entry
        for entry in entries
        if not (entry.is_folder or _MARKER.fullmatch(entry.name))
    )
    listing.files.update({prefix + file.name: file for file in files})
    return {path: f"{prefix}{name}/" for name, path in subfolders.items()}


def _find_covering_paths(
    files: Mapping[str, Entry], others: Collection[str]
) -> set[str]:
    """Return a small set of paths in the listed folder that cover ``files`` but not ``others``."""
    if len(files) == 1:
        # The listed path may be the file itself rather than its parent folder.
        return {file.path for file in files.values()}
    excluded_paths = {
        ancestor
        for path in others
        for ancestor in accumulate(path.split("/"), "{}/{}".format)
    }

    def find_highest_ancestor(path: str, depth: int) -> str:
        parent, _, name = path.rpartition("/")
        should_stop = depth == 0 or parent in excluded_paths or _is_hidden(name)
        return path if should_stop else find_highest_ancestor(parent, depth - 1)

    return {
        find_highest_ancestor(file.path, path.count("/") + 1)
        for path, file in files.items()
    }


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def _copy_hidden_files(
    spark: SparkSession, hidden: Mapping[str, Entry]
) -> dict[str, Entry]:
    """Copy hidden files to scratch space under visible names, since Spark's readers skip them."""
    if not hidden:
        return {}
    scratch_dir = new_scratch_path(spark, "hidden-files")
    paths = list(hidden)

    def copy_file(index: int) -> None:
        folders.copy(
            spark, hidden[paths[index]].path, join_path(scratch_dir, str(index))
        )

    with ThreadPoolExecutor(_THREADS) as pool:
        list(pool.map(copy_file, range(len(paths))))
    return {
        paths[int(file.name)]: file for file in folders.list_entries(spark, scratch_dir)
    }


def _contents(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read the URI and binary content of every non-empty file at or under ``locations``."""
    if not locations:
        return create_empty_df(spark, _FILES)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(list(map(literally, locations)))
    return files_df.selectExpr("_metadata.file_path AS path", "content")


def _decode_utf8(content: str) -> Column:
    return F.make_valid_utf8(F.col(content).cast("string"))
