"""An exact Jaccard self-join on word shingles, with adaptive multi-match prefix filtering.

Identical texts are deduplicated before the join. Each distinct text gets a prefix of its rarest
shingles (see :mod:`~spikewatch.llm.shingles`), and similar texts always share a shingle of their
minimal prefixes. Each such shingle has a leader, the most representative text that contains it,
which is the blocking key: near duplicates share hundreds of shingles, but only a few leaders.

Each leader's group is compared in tiles of bounded size, one task each. The filter step reads only
the prefixes, and keeps the pairs that share enough prefix shingles and pass the signature filter.
Full shingle sets are then shuffled for verification, but only for texts in those candidate pairs.
Both steps emit one row per text; pairs are never materialized. In a large group, one that spans
several tiles, each text is first verified against the leader alone. Texts resolved by that check
are marked ``settled`` and aren't compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm import frames, ragged
from spikewatch.llm.components import find_component_roots, find_local_roots
from spikewatch.llm.leaders import find_leaders
from spikewatch.llm.shingles import build_ordered_shingle_sets
from spikewatch.operators.joins import lookup_join
from spikewatch.sources.scratch import Materializer, materialize, scratch_tables

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TILE_TEXTS = 512

# A text with more shingles than this occupies more than one slot in a tile.
_SHINGLES_PER_SLOT = 1024
_MATRIX_COLUMNS = 4096
_ROWS_PER_BATCH = 10_000
_TILE_KEYS = ("leader", "low", "high")
_CANDIDATES_SCHEMA = (
    "leader BIGINT, low BIGINT, high BIGINT, place INT, partners BINARY, digest BINARY"
)
_LINKS_SCHEMA = "digest BINARY, node BIGINT, root BIGINT, links BIGINT"


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    count_links: bool = False,
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set holds its distinct
    shingles of ``width`` words, or a single shingle of all its words if it is shorter. Two documents
    are linked if their Jaccard similarity is at least ``percent`` percent. ``component_id`` is the
    smallest id in the connected component.

    ``count_links`` adds ``n_links``, the exact number of other rows that a row is linked to. In a
    large group of near duplicates, texts close enough to the leader to guarantee a clique are
    counted directly, and compared only with the remaining texts. For clustering alone, a link to
    the leader is sufficient.

    Null and blank texts have empty sets and no links. Duplicate rows count as copies, and rows that
    share an id are one node. Rows with a null id have no links and get a null component. Long texts
    are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            f"width must be positive and percent from 1 to 100: {width}, {percent}"
        )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        _text_digest().alias("digest"),
        frames.whole_text().alias("text"),
    )
    with scratch_tables(docs.sparkSession, "jaccard-join") as store:
        doc_digests = store(
            texts.select("doc_id", "digest", F.octet_length("text").alias("size"))
        )
        text_stats = doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            F.count("doc_id").alias("copies"),
            F.count("*").alias("row_count"),
            F.max("size").alias("size"),
        )
        n_bytes = text_stats.agg(F.sum("size")).first()[0] or 0
        ordered = build_ordered_shingle_sets(
            texts.drop("doc_id"), n_bytes, width, percent
        ).join(text_stats, "digest")
        # Precompute these columns so that the full sets are read only for verification.
        summary_exprs = (
            "size(shared) AS n_shared",
            "slice(shared, 1, base + matches - 1) AS prefix",
        )
        shingle_sets = store(ordered.selectExpr("*", *summary_exprs))
        eligible = shingle_sets.filter("base IS NOT NULL AND node IS NOT NULL")

        link_results = _find_links(
            eligible, percent, count_links, tile_texts * _SHINGLES_PER_SLOT, store
        )
        links = link_results.select("node", "root").filter("root < node")
        link_counts = link_results.groupBy("digest").agg(F.sum("links").alias("links"))
        by_text = store(
            shingle_sets.select("digest", "node", "n_shingles", "copies", "row_count")
            .join(link_counts, "digest", "left")
            .join(find_component_roots(links, store), "node", "left")
        )
        clusters = lookup_join(
            doc_digests.drop("size"), by_text, ["digest"], "inner", key_counts=by_text
        )
        is_linkable = "n_shingles > 0 AND doc_id IS NOT NULL"
        columns = [f"if({is_linkable}, coalesce(root, node), doc_id) AS component_id"]
        if count_links:
            columns.append(
                f"if({is_linkable}, copies - 1 + coalesce(links, 0), 0) AS n_links"
            )
        return materialize(
            clusters.selectExpr("doc_id", "n_shingles", *columns), "near-duplicates"
        )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest id in each cluster from :func:`cluster_near_duplicates`.

    Ties on id go to the text that sorts first. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(docs, **options)
    canonical_ids = clusters.filter("doc_id = component_id").select(
        F.col("doc_id").alias("doc")
    )
    packed = frames.pack_row(docs, doc=F.col("doc_id").cast("long"))
    deduplicated = (
        packed.filter("doc IS NOT NULL")
        .withColumn(
            "place", F.expr("row_number() OVER (PARTITION BY doc ORDER BY row.text)")
        )
        .filter("place = 1")
        .join(canonical_ids, "doc", "left_semi")
    )
    return frames.unpack_row(deduplicated).union(docs.filter("doc_id IS NULL"))


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))


def _row_count() -> Column:
    return F.count("*").alias("row_count")


def _meets_threshold_sql(overlap: str, size_sum: str, percent: int) -> str:
    """Build the SQL predicate for the Jaccard threshold from two sets' overlap and summed sizes."""
    return f"{100 + percent} * ({overlap}) >= {percent} * ({size_sum})"


def _find_links(
    eligible: DataFrame,
    percent: int,
    count_links: bool,
    capacity: int,
    store: Materializer,
) -> DataFrame:
    """Return rows that map a text to a ``root`` in its cluster, with a partial count of ``links``."""
    members = store(_build_candidate_groups(eligible, percent))
    groups = members.groupBy("leader").agg(_row_count(), F.sum("room").alias("room"))
    large_groups = store(groups.filter(f"room > {capacity}").drop("room"))
    if large_groups.isEmpty():
        unsliced = members.selectExpr(
            "*", "false AS settled", "1 AS open", "0 AS closed"
        )
        return store(_compare_in_tiles(unsliced, eligible, percent))

    overlaps = _compute_leader_overlaps(members, large_groups, eligible)
    if count_links:
        members, known_links = _find_cliques(
            members, overlaps, eligible, percent, store
        )
    else:
        members, known_links = _link_to_leaders(members, overlaps, percent, store)
    tile_links = _compare_in_tiles(
        _assign_slices(members, capacity, store), eligible, percent
    )
    return store(tile_links.unionByName(known_links, allowMissingColumns=True))


def _build_candidate_groups(eligible: DataFrame, percent: int) -> DataFrame:
    """Return one row per text and ``leader``; ``room`` is the tile capacity that the text uses."""
    return (
        find_leaders(eligible, percent)
        .withColumn("room", F.greatest("n_shared", F.lit(_SHINGLES_PER_SLOT)))
        .withColumn("leader", F.explode("leaders"))
        .selectExpr(
            "node",
            "room",
            "leader",
            "filter(leaders, other -> other < leader) AS earlier",
        )
    )


def _compute_leader_overlaps(
    members: DataFrame, large_groups: DataFrame, eligible: DataFrame
) -> DataFrame:
    """Compute each large-group member's ``overlap`` with the leader's shared shingles (``core``)."""
    shingle_sets = eligible.select("node", "n_shingles", "shared")
    join_on_leader = partial(
        lookup_join, keys=["leader"], how="inner", key_counts=large_groups
    )
    member_sets = join_on_leader(members.select("node", "leader"), large_groups).join(
        shingle_sets, "node"
    )
    leaders = shingle_sets.toDF("leader", "leader_shingles", "core").join(
        large_groups, "leader", "left_semi"
    )
    return join_on_leader(member_sets, leaders).selectExpr(
        "* EXCEPT (shared, core)",
        "bigint(size(array_intersect(shared, core))) AS overlap",
        "bigint(size(core)) AS core",
    )


def _link_to_leaders(
    members: DataFrame, overlaps: DataFrame, percent: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the members, with ``party`` set for those linked to their leader, and those links."""
    similar = overlaps.filter(
        _meets_threshold_sql("overlap", "n_shingles + leader_shingles", percent)
    )
    linked_members = store(
        similar.selectExpr("node", "leader", "leader AS party").distinct()
    )
    links = linked_members.selectExpr(
        "greatest(node, leader) AS node", "least(node, leader) AS root"
    )
    return members.join(linked_members, ["node", "leader"], "left"), links


def _find_cliques(
    members: DataFrame,
    overlaps: DataFrame,
    eligible: DataFrame,
    percent: int,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the members, with their clique id in ``party``, and the links within each clique.

    Texts with ``a`` and ``b`` of a core's ``c`` shingles share at least ``a + b - c``. So all texts
    for which an overlap of ``2a - c`` meets the threshold, against a text of equal size, form a
    clique. A text joins only the clique of its largest group, so that no link is counted twice.
    """
    is_close = F.expr(
        _meets_threshold_sql("2 * overlap - core", "2 * n_shingles", percent)
    )
    cliques = store(
        overlaps.groupBy("node", "leader", "row_count")
        .agg(F.every(is_close).alias("is_close"))
        .filter("is_close")
        .groupBy("node")
        .agg(F.max_by("leader", F.struct("row_count", "leader")).alias("party"))
    )
    texts = eligible.select("digest", "node", "copies").join(cliques, "node")
    aggregations = (
        F.min("node").alias("root"),
        F.sum("copies").alias("total"),
        _row_count(),
    )
    totals = store(texts.groupBy("party").agg(*aggregations))
    with_totals = lookup_join(texts, totals, ["party"], "inner", key_counts=totals)
    # Treat texts in the same clique as already compared in any other tile that they share.
    earlier_leaders = F.array_compact(F.array_append("earlier", F.col("party")))
    return (
        members.join(cliques, "node", "left").withColumn("earlier", earlier_leaders),
        with_totals.selectExpr("digest", "node", "root", "total - copies AS links"),
    )


def _assign_slices(members: DataFrame, capacity: int, store: Materializer) -> DataFrame:
    """Mark each large group's biggest ``party`` as ``settled``, and compute the slice counts.

    ``closed`` is the number of slices for settled members, and ``open`` the number for the rest.
    """
    large_groups = store(
        members.groupBy("leader", "party")
        .agg(_row_count(), F.sum("room").alias("room"))
        .groupBy("leader")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("room").alias("total"),
            F.expr(
                "max(struct(room, party)) FILTER (WHERE party IS NOT NULL) AS largest"
            ),
        )
        .filter(f"total > {capacity}")
        .selectExpr(
            "leader",
            "row_count",
            "largest.party AS settled_party",
            f"ceil((total - coalesce(largest.room, 0)) / {capacity}) AS open",
            f"ceil(largest.room / {capacity}) AS closed",
        )
    )
    return (
        lookup_join(
            members, large_groups.drop("row_count"), ["leader"], key_counts=large_groups
        )
        .withColumn("settled", F.expr("party = settled_party"))
        .fillna({"settled": False, "open": 1, "closed": 0})
    )


def _compare_in_tiles(
    members: DataFrame, eligible: DataFrame, percent: int
) -> DataFrame:
    """Hash-partition each group into slices, and compare each slice pair unless both are settled."""
    tiled = (
        members.join(eligible.drop("shared"), "node")
        .filter("open > 0")
        .selectExpr(
            "*",
            "if(settled, open + pmod(hash(node), closed), pmod(hash(node), open)) AS slice",
            "explode(sequence(0, if(settled, open, open + closed) - 1)) AS other",
        )
        .selectExpr("*", "least(slice, other) AS low", "greatest(slice, other) AS high")
    )
    filtered = _map_tiles(
        tiled, _TextSignature, partial(_filter_candidates, percent), _CANDIDATES_SCHEMA
    )
    candidates = eligible.join(filtered, "digest")
    return _map_tiles(
        candidates, _Candidate, partial(_verify_candidates, percent), _LINKS_SCHEMA
    )


class _TextSignature(NamedTuple):
    """A text in the tile of slices ``low`` and ``high``. ``earlier`` lists its smaller leader ids."""

    leader: int
    low: int
    high: int
    slice: int
    node: int
    digest: bytes
    n_shingles: int
    n_shared: int
    matches: int
    signature: bytes
    prefix: np.ndarray
    earlier: np.ndarray


class _Candidate(NamedTuple):
    """A text in a candidate pair. ``partners`` is a bitmap indexed by tile position (``place``)."""

    leader: int
    low: int
    high: int
    place: int
    partners: bytes | None
    node: int
    digest: bytes
    copies: int
    n_shingles: int
    shared: np.ndarray


def _map_tiles(
    df: DataFrame, row_type: type, func: Callable[[list], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each tile, passed as ``row_type`` tuples sorted by node."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[frames.Columns]:
        rows = chain.from_iterable(
            map(
                row_type,
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns),
            )
            for batch in batches
        )
        results = chain.from_iterable(
            func(list(t)) for _, t in groupby(rows, attrgetter(*_TILE_KEYS))
        )
        return (list(zip(*chunk)) for chunk in batched(results, _ROWS_PER_BATCH))

    tiles = (
        df.select(*row_type._fields)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "node")
    )
    return frames.map_batches(tiles, process_partition, schema)


def _filter_candidates(percent: int, tile: list[_TextSignature]) -> Iterator[tuple]:
    """Yield texts in pairs that pass the prefix and signature filters and share no earlier leader."""
    positions = [
        [i for i, m in enumerate(tile) if m.slice == s]
        for s in (tile[0].low, tile[0].high)
    ]
    if not all(positions):
        return
    sides = [[tile[i] for i in side] for side in positions]
    min_matches = np.minimum.outer(*([m.matches for m in side] for side in sides))
    mask = (
        _intersection_sizes(*([m.prefix for m in side] for side in sides))
        >= min_matches
    )
    mask &= _intersection_sizes(*([m.earlier for m in side] for side in sides)) == 0
    mask &= _is_similar(_overlap_upper_bounds(*sides), *sides, percent)

    is_pair = np.zeros((len(tile), len(tile)), bool)
    is_pair[np.ix_(*positions)] = (
        np.triu(mask, 1) if tile[0].low == tile[0].high else mask
    )
    has_partners = is_pair.any(axis=1)
    for position in np.flatnonzero(has_partners | is_pair.any(axis=0)).tolist():
        partners = (
            np.packbits(is_pair[position]).tobytes() if has_partners[position] else None
        )
        yield *tile[position][: len(_TILE_KEYS)], position, partners, tile[
            position
        ].digest


def _verify_candidates(percent: int, tile: list[_Candidate]) -> Iterator[tuple]:
    """Verify a tile's pairs, yielding each linked text's smallest reachable node and link count."""
    rows = np.flatnonzero([text.partners is not None for text in tile])
    is_pair = _unpack_bit_matrix([tile[i].partners for i in rows])[
        :, [text.place for text in tile]
    ]
    columns = np.flatnonzero(is_pair.any(axis=0))
    sides = [tile[i] for i in rows], [tile[i] for i in columns]
    overlaps = _intersection_sizes(*([text.shared for text in side] for side in sides))
    verified = np.nonzero(_is_similar(overlaps, *sides, percent) & is_pair[:, columns])
    left = rows[verified[0]]
    right = columns[verified[1]]
    copies = np.array([t.copies for t in tile])
    link_counts = np.bincount(
        np.append(left, right), copies[np.append(right, left)], len(tile)
    )
    for text, root, count in zip(
        tile, find_local_roots(len(tile), left, right), link_counts
    ):
        if count:
            yield text.digest, text.node, tile[root].node, int(count)


def _is_similar(
    overlaps: np.ndarray, left: list, right: list, percent: int
) -> np.ndarray:
    size_sums = np.add.outer(
        *([text.n_shingles for text in side] for side in (left, right))
    )
    return 100 * overlaps >= percent * (size_sums - overlaps)


def _overlap_upper_bounds(
    left: list[_TextSignature], right: list[_TextSignature]
) -> np.ndarray:
    """Bound each pair's intersection size using the Hamming distance between their signatures."""
    lhs, rhs = (
        np.float32(1) - 2 * _unpack_bit_matrix([m.signature for m in s])
        for s in (left, right)
    )
    distances = (lhs.shape[1] - lhs @ rhs.T).astype(np.int64) // 2
    return (
        np.add.outer(*([m.n_shared for m in s] for s in (left, right))) - distances
    ) // 2


def _unpack_bit_matrix(packed: list[bytes]) -> np.ndarray:
    return np.unpackbits(np.frombuffer(b"".join(packed), np.uint8)).reshape(
        len(packed), -1
    )


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of bounded width."""
    sizes = np.zeros((len(left), len(right)), np.int64)
    if not any(map(len, left)) or not any(map(len, right)):
        return sizes
    sets = [*left, *right]
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    row = ragged.sequence_indices([len(items) for items in sets])
    column = encoded.indices.to_numpy()
    for start in range(0, len(encoded.dictionary), _MATRIX_COLUMNS):
        stop = min(start + _MATRIX_COLUMNS, len(encoded.dictionary))
        in_range = (column >= start) & (column < stop)
        incidence = np.zeros((len(sets), stop - start), np.float32)
        incidence[row[in_range], column[in_range] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes
