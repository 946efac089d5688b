"""Atomic replacement of folder entries that preserves the last committed versions.

New entries are staged in a draft folder next to the existing ones. A single marker file then
commits the draft, and its entries are swapped in by renaming::

    <folder>/<name>                                   current entry, visible to any reader
    <folder>/_spikewatch/pending/<job>/<name>         staged by a resumable job
    <folder>/_spikewatch/drafts/<version>/<name>      in progress, or committed and awaiting swap
    <folder>/_spikewatch/replaced/<version>/<name>    entry replaced by release <version>

A failure before the marker is written changes nothing. After that, :func:`current` resolves the new
entries wherever they are, and the next release of the same names completes the swap. This requires
storage with atomic folder renames, and a single writer per name at a time.

Output from earlier runs is never deleted. Replaced entries remain until your own retention policy
removes them; :func:`list_replaced_versions` lists them.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from spikewatch.sources import folders
from spikewatch.sources.folders import join_path

METADATA_DIR = "_spikewatch"

_PENDING_DIR = f"{METADATA_DIR}/pending"
_DRAFTS_DIR = f"{METADATA_DIR}/drafts"
_REPLACED_DIR = f"{METADATA_DIR}/replaced"
_COMMITTED = "_COMMITTED"


@contextmanager
def release(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a draft folder whose entries replace those in ``folder`` if the block succeeds.

    Entries with other names are unaffected. DataFrames that read from the draft are invalid once
    the block exits.
    """
    version_id = _new_version_id()
    draft_dir = join_path(folder, _DRAFTS_DIR, version_id)
    try:
        yield draft_dir
        names = sorted(set(folders.list_entry_names(spark, draft_dir)) - {METADATA_DIR})
        _complete_swaps(spark, folder, names)
    except BaseException:
        folders.delete(spark, draft_dir)
        raise
    folders.touch(spark, join_path(draft_dir, _COMMITTED))
    for name in names:
        _swap_in(spark, folder, version_id, name)
    folders.delete(spark, draft_dir)


@contextmanager
def replacement(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the draft path for a :func:`release` of the single entry at ``path``."""
    folder, name = folders.split(spark, path)
    with release(spark, folder) as draft_dir:
        yield join_path(draft_dir, name)


def get_pending_path(folder: str, job: str) -> str:
    """Return the path where ``job`` stages entries for :func:`promote`.

    Unlike a draft, this folder is kept after a failure.
    """
    return join_path(folder, _PENDING_DIR, job)


def promote(spark: SparkSession, folder: str, job: str, names: Collection[str]) -> None:
    """Atomically release the entries ``names`` that ``job`` staged in :func:`get_pending_path`.

    A single rename commits them. If interrupted, calling this again completes the remaining steps.
    """
    _complete_swaps(spark, folder, names)
    pending_dir = get_pending_path(folder, job)
    version_id = _new_version_id()
    if folders.exists(spark, pending_dir):
        draft_dir = join_path(folder, _DRAFTS_DIR, version_id)
        folders.touch(spark, join_path(pending_dir, _COMMITTED))
        folders.move(spark, pending_dir, draft_dir)
        _complete_swaps(spark, folder, names)
        # What remains was staged by the job's earlier attempts. Retain it like any earlier output.
        folders.move(
            spark, draft_dir, join_path(folder, _REPLACED_DIR, version_id, METADATA_DIR)
        )


def current(spark: SparkSession, path: str) -> str:
    """Return the path of the latest committed version: ``path``, unless a swap was interrupted."""
    folder, name = folders.split(spark, path)
    return get_unswapped_paths(spark, folder).get(name, path)


def get_unswapped_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of each entry of ``folder`` that is committed but not yet swapped in."""
    versions = _get_unswapped_versions(spark, folder)
    return {
        name: join_path(folder, _DRAFTS_DIR, version_id, name)
        for name, version_id in versions.items()
    }


def list_replaced_versions(spark: SparkSession, path: str) -> list[str]:
    """List the paths of earlier versions of the entry at ``path``, oldest first."""
    folder, name = folders.split(spark, path)
    version_ids = sorted(
        folders.list_entry_names(spark, join_path(folder, _REPLACED_DIR))
    )
    version_paths = (
        join_path(folder, _REPLACED_DIR, version_id, name) for version_id in version_ids
    )
    return [
        version_path
        for version_path in version_paths
        if folders.exists(spark, version_path)
    ]


def previous(spark: SparkSession, path: str) -> str | None:
    """Return the path of the version before the :func:`current` one, if it is still retained."""
    if current(spark, path) != path and folders.exists(spark, path):
        return path
    return next(reversed(list_replaced_versions(spark, path)), None)


def _new_version_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _complete_swaps(spark: SparkSession, folder: str, names: Collection[str]) -> None:
    for name, version_id in _get_unswapped_versions(spark, folder).items():
        if name in names:
            _swap_in(spark, folder, version_id, name)


def _get_unswapped_versions(spark: SparkSession, folder: str) -> dict[str, str]:
    versions = {}
    for version_id in folders.list_entry_names(spark, join_path(folder, _DRAFTS_DIR)):
        names = folders.list_entry_names(
            spark, join_path(folder, _DRAFTS_DIR, version_id)
        )
        if _COMMITTED in names:
            versions |= {
                name: version_id
                for name in names
                if name not in (_COMMITTED, METADATA_DIR)
            }
    return versions


def _swap_in(spark: SparkSession, folder: str, version_id: str, name: str) -> None:
    live_path = join_path(folder, name)
    if folders.exists(spark, live_path):
        folders.move(
            spark, live_path, join_path(folder, _REPLACED_DIR, version_id, name)
        )
    folders.move(spark, join_path(folder, _DRAFTS_DIR, version_id, name), live_path)
