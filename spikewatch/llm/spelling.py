"""Group the spelling variants in a corpus using k-d trees over letter-count vectors.

A single edit removes at most one letter from a word's counts and adds at most one, so the L1
distance is at most two. One tree is built per word length, and words of that length and the next
probe it within this radius. The resulting candidates are then verified by comparing letter order.

Spark builds the top levels of each tree: it splits every oversized cell on a letter count, and
routes a probe word only to the child cells within its search radius. Each remaining subtree is
built and searched in a single task by :mod:`~spikewatch.llm.letter_trees`. A cell that can't be
split on letter counts (e.g. many anagrams), or has too many probes, is hash-partitioned into tiles.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.llm import frames, ragged
from spikewatch.llm.letter_trees import letter_matrix, find_one_edit_pairs
from spikewatch.operators.joins import lookup_join
from spikewatch.sources.scratch import Materializer, materialize, scratch_tables

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE = 2
CELL_LETTERS = 2**19

# A cell is split only if the smaller child gets at least this fraction of its words.
_MIN_SPLIT_FRACTION = 1 / 8
_PROBES_PER_WORD = 3
_SAMPLE_WORDS_PER_SPLIT = 1000
_PAIR_SCHEMA = "word STRING, n BIGINT, near STRING, near_n BIGINT"

# Each word is indexed in the tree for its length, and probes that tree and the next shorter one.
# "surplus" and "deficit" are its remaining distance budgets above and below a cell's bounding box.
_INDEX_PROBE_ROLES_SQL = """inline(array(
    struct(length(word), true, 0, 0),
    struct(length(word), false, 1, 1),
    struct(length(word) - 1, false, 1, 0)
)) AS (length, is_indexed, surplus, deficit)"""
_LETTER_COUNT_SQL = "length(word) - length(replace(word, letter)) AS times"


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Run :func:`extract_words`, :func:`frequent_words` and :func:`group_variants` on ``docs``."""
    return group_variants(frequent_words(extract_words(docs)))


def extract_words(docs: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern``, lowercasing only A to Z.

    Null and empty texts produce no words, and long texts are not truncated. Duplicate rows each
    contribute their words. Other columns are ignored, regardless of their names.
    """
    lowercased = F.translate(
        frames.whole_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    matches = F.regexp_extract_all(lowercased, F.lit(pattern), 0)
    return docs.select("doc_id", F.explode(matches).alias("word"))


def frequent_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` and its count ``n``, filtered by length (in code points) and count."""
    long_words = occurrences.filter(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(
    word_counts: DataFrame,
    dominance: float = DOMINANCE,
    cell_letters: int = CELL_LETTERS,
) -> DataFrame:
    """Return each ``word`` with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A
    word's ``form`` is its most frequent neighbour if that is at least ``dominance`` times as
    frequent, and null otherwise. Ties go to the lexicographically smallest word. ``root`` is the
    last word in the chain of forms.

    ``word_counts`` has the columns ``word`` and ``n`` (its count). Counts of duplicate words are
    summed. Null and empty words and those without a positive count are dropped, other columns are
    ignored, and empty input returns no rows. ``cell_letters`` limits the task size and doesn't
    affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            f"dominance must be above 1, or forms could run in circles: {dominance}"
        )
    with scratch_tables(word_counts.sparkSession, "spelling") as materializer:
        words = materializer(_vocabulary(word_counts))
        symmetric_pairs_sql = "stack(2, word, n, near, near_n, near, near_n, word, n) AS (word, n, near, m)"
        neighbours = (
            _find_near_pairs(words, cell_letters, materializer)
            .selectExpr(symmetric_pairs_sql)
            .unionByName(words, allowMissingColumns=True)
            .groupBy("word", "n")
            .agg(
                F.expr("count(near) AS n_near"),
                F.expr("max(m) AS most"),
                F.expr("min(struct(-m, near)) FILTER (WHERE near IS NOT NULL) AS best"),
            )
        )
        is_dominant = F.col("most") >= dominance * F.col("n")
        form = F.when(is_dominant, F.col("best.near"))
        form_n = F.when(is_dominant, F.col("most"))
        forms = neighbours.select(
            "word",
            form.alias("form"),
            F.coalesce(form, "word").alias("root"),
            "n",
            "n_near",
            form_n.alias("form_n"),
        )
        return materialize(
            _resolve_roots(materializer(forms), materializer), "spelling-variants"
        )


def find_near_pairs(
    word_counts: DataFrame, cell_letters: int = CELL_LETTERS
) -> DataFrame:
    """Return each word pair at edit distance one, once: ``word``, ``n``, ``near`` and ``near_n``.

    A word has at most two neighbours per position and letter, so the number of pairs is linear in
    the number of words. ``word_counts`` is interpreted as in :func:`group_variants`.
    """
    with scratch_tables(word_counts.sparkSession, "spelling") as materializer:
        pairs = _find_near_pairs(
            materializer(_vocabulary(word_counts)), cell_letters, materializer
        )
        return materialize(pairs, "near-words")


def _vocabulary(word_counts: DataFrame) -> DataFrame:
    totals = (
        word_counts.filter("word != ''")
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    return totals.filter("n > 0")


def _find_near_pairs(
    words: DataFrame, cell_letters: int, materializer: Materializer
) -> DataFrame:
    assignments = words.selectExpr("*", _INDEX_PROBE_ROLES_SQL).selectExpr(
        "* EXCEPT (length)", "string(length) AS cell"
    )
    while True:
        cells = materializer(_cell_sizes(assignments))
        oversized_cells = cells.filter(F.col("indexed_letters") > cell_letters).select(
            "cell", "words"
        )
        if (
            oversized_cells.isEmpty()
            or (
                splits := materializer(_choose_splits(assignments, oversized_cells))
            ).isEmpty()
        ):
            break
        assignments = materializer(_apply_splits(assignments, splits))
    return frames.stream_groups(
        _assign_tiles(assignments, cells, cell_letters),
        "tile",
        _search_tile,
        _PAIR_SCHEMA,
    )


def _cell_sizes(assignments: DataFrame) -> DataFrame:
    """Return the size of each cell that has at least one indexed word."""
    sizes = assignments.groupBy("cell").agg(
        F.expr("count_if(is_indexed) AS words"),
        F.expr("sum(length(word)) FILTER (WHERE is_indexed) AS indexed_letters"),
        F.expr("sum(length(word)) FILTER (WHERE NOT is_indexed) AS seeking_letters"),
    )
    return sizes.filter("words > 0")


def _choose_splits(assignments: DataFrame, oversized_cells: DataFrame) -> DataFrame:
    """Choose a split ``letter`` and count threshold ``cut`` for each splittable cell.

    Words with at least ``cut`` occurrences of the letter belong to the upper child. The split is
    chosen from a sample of the cell's words, and only affects how words are distributed to tasks.
    """
    is_sampled = F.pmod(F.xxhash64("word"), "words") < _SAMPLE_WORDS_PER_SPLIT
    sample = lookup_join(
        assignments.filter("is_indexed"), oversized_cells, ["cell"], "inner"
    ).filter(is_sampled)
    # Every word gets an empty-string letter, whose count is therefore the sample size.
    histograms = (
        sample.selectExpr(
            "*", "explode(array_union(split(word, ''), array(''))) AS letter"
        )
        .groupBy("cell", "letter", F.expr(_LETTER_COUNT_SQL))
        .count()
        .withColumn("words", F.max("count").over(Window.partitionBy("cell")))
    )
    upper_size = F.sum("count").over(
        Window.partitionBy("cell", "letter").orderBy(F.desc("times"))
    )
    return (
        histograms.withColumn(
            "smaller", F.least(upper_size, F.col("words") - upper_size)
        )
        .filter(F.col("smaller") >= _MIN_SPLIT_FRACTION * F.col("words"))
        .groupBy("cell")
        .agg(F.expr("max(struct(smaller, letter, times)) AS best"))
        .selectExpr("cell", "best.letter", "best.times AS cut")
    )


def _apply_splits(assignments: DataFrame, splits: DataFrame) -> DataFrame:
    """Reassign the words of each split cell to the child cells within their distance budget."""

    def build_cell_sql(
        suffix: str, surplus_cost: str = "0", deficit_cost: str = "0"
    ) -> str:
        budget_sql = (
            f"surplus - {surplus_cost} AS surplus, deficit - {deficit_cost} AS deficit"
        )
        return f"struct(cell || '{suffix}' AS cell, {budget_sql})"

    lower_sql = build_cell_sql("<", surplus_cost="greatest(times - cut + 1, 0)")
    upper_sql = build_cell_sql(">", deficit_cost="greatest(cut - times, 0)")
    cells_sql = f"inline(if(letter IS NULL, array({build_cell_sql('')}), array({lower_sql}, {upper_sql})))"
    return (
        lookup_join(assignments, splits, ["cell"])
        .selectExpr("*", _LETTER_COUNT_SQL)
        .selectExpr("word", "n", "is_indexed", cells_sql)
        .filter("surplus >= 0 AND deficit >= 0")
    )


def _assign_tiles(
    assignments: DataFrame, cells: DataFrame, cell_letters: int
) -> DataFrame:
    """Assign words to tiles, each pairing a shard of a cell's index with a shard of its probes."""
    grids = cells.selectExpr(
        "cell",
        f"ceil(indexed_letters / {cell_letters}) AS rows",
        f"ceil(seeking_letters / {_PROBES_PER_WORD * cell_letters}) AS columns",
    )
    num_tiles = grids.selectExpr("coalesce(sum(rows * columns), 0)").first()[0]
    return (
        lookup_join(assignments, grids, ["cell"], "inner")
        .selectExpr(
            "*",
            "pmod(xxhash64(word), if(is_indexed, rows, columns)) AS own",
            "explode(sequence(0, if(is_indexed, columns, rows) - 1)) AS other",
        )
        .selectExpr(
            "concat_ws(' ', cell, if(is_indexed, own * columns + other, other * columns + own))"
            " AS tile",
            "word",
            "n",
            "is_indexed",
        )
        # Tiles are small but CPU-intensive, so their partitions must not be coalesced by size.
        .repartition(
            frames.bucket_count(assignments.sparkSession, num_tiles, 1), "tile"
        )
    )


def _search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
    tile = pa.concat_batches(list(batches))
    indexed = tile.filter(tile["is_indexed"])
    probes = tile.filter(pc.invert(tile["is_indexed"]))
    if not len(indexed):
        return
    index_matrix = letter_matrix(indexed["word"].to_pylist())
    for _, rows in ragged.groups(pc.utf8_length(probes["word"]).to_numpy()):
        probe_matrix = letter_matrix(probes["word"].take(rows).to_pylist())
        for probe_rows, index_rows in find_one_edit_pairs(probe_matrix, index_matrix):
            left = probes.take(rows[probe_rows])
            right = indexed.take(index_rows)
            yield [left["word"], left["n"], right["word"], right["n"]]


def _resolve_roots(forms: DataFrame, materializer: Materializer) -> DataFrame:
    """Resolve each ``root`` to the end of its chain of forms by pointer jumping.

    Only the intermediate words of a chain are processed, and each iteration doubles the jump
    distance. Counts grow geometrically along a chain, so chains are short and need few iterations.
    """
    variants = forms.filter("form IS NOT NULL").select("word", "root")
    parents = variants.selectExpr("root AS word").distinct()
    pointers = materializer(variants.join(parents, "word").toDF("root", "further"))
    while True:
        next_hops = lookup_join(
            pointers, pointers.toDF("further", "beyond"), ["further"]
        )
        if next_hops.filter("beyond IS NOT NULL").isEmpty():
            break
        pointers = materializer(
            next_hops.selectExpr("root", "coalesce(beyond, further) AS further")
        )
    resolved = lookup_join(forms, pointers, ["root"]).withColumn(
        "root", F.coalesce("further", "root")
    )
    return resolved.select(*forms.columns)
