"""Corpus query tests against reference SQL, and end-to-end pipeline tests."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spikewatch.llm import queries, queries_sql
from spikewatch.llm.mixing import tempered_weights
from spikewatch.sources.scratch import scratch_tables
from spikewatch.sources.tables import get_table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    huge_text,
    assign_doc_ids,
    generate_words,
    results,
)
from tests.support import assert_same_rows, index_by_key, records, read_table_rows

SQL_QUERY_NAMES = [
    name for name in vars(queries_sql) if name.isupper() and not name.startswith("_")
]


@pytest.mark.parametrize(
    "name", [name for name in vars(queries) if name.upper() in SQL_QUERY_NAMES]
)
def test_query_matches_reference_sql(spark, small_tables, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{get_table_path(small_tables, table)}'"
        )
    expected = (
        connection.sql(getattr(queries_sql, name.upper())).to_arrow_table().to_pylist()
    )
    assert_same_rows(getattr(queries, name)(spark, small_tables), expected)


def test_removes_one_and_two_line_duplicates(spark, output):
    long_line = " ".join(generate_words(1, 60))
    texts = [long_line, long_line, "a\nb", "new\na\nb", "c\nd\nc"]
    frame(spark, assign_doc_ids(texts)).write.parquet(
        get_table_path(output, "documents")
    )
    expected = [(0, long_line), (1, ""), (0, "a\nb"), (2, "new"), (1, "c\nd")]
    actual = queries.repeated_lines(spark, output).orderBy("doc_id").collect()
    assert [(row.n_removed, row.kept_sha256) for row in actual] == [
        (n_removed, hashlib.sha256(text.encode()).hexdigest())
        for n_removed, text in expected
    ]


def test_shards_and_source_mix_include_every_document(spark, small_tables):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(small_tables, "documents")
    }
    shards = index_by_key(queries.document_shards(spark, small_tables), "doc_id")
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in shards.items()
    } == {doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()}
    assert {row["shard"] for row in shards.values()} == set(range(24))
    doc_sizes = [row["size"] for row in shards.values()]
    for shard in range(24):
        shard_size = sum(
            row["size"] for row in shards.values() if row["shard"] == shard
        )
        assert abs(shard_size - sum(doc_sizes) / 24) <= 0.02 * sum(
            doc_sizes
        ) / 24 + max(doc_sizes)
    first_epoch_df = queries.source_mix(spark, small_tables).filter("epoch = 0")
    assert index_by_key(first_epoch_df, "doc_id").keys() == texts.keys()


def test_each_stage_removes_expected_rows_and_handles_edge_cases(
    spark, medium_tables, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    clean_texts = [" ".join(generate_words(seed, 60)) for seed in range(200)]
    expected_removals = {
        # These insults are synthetic test data.
        "toxicity": [
            (901, f"{clean_texts[0][:200]} you stupid idiot, pathetic worthless scum")
        ],
        "near_duplicates": [
            (902, clean_texts[1]),
            (902, clean_texts[1]),
            (903, f"{clean_texts[2]} more"),
        ],
        "decontamination": [
            (904, read_table_rows(medium_tables, "benchmark")[0]["text"])
        ],
    }
    rows = [
        *assign_doc_ids([*EDGE_CASE_TEXTS[:4], *clean_texts, huge_text()]),
        (None, "no id"),
    ]
    rows += sum(expected_removals.values(), [])
    source = F.expr(
        "CASE WHEN doc_id > 150 THEN 'large' WHEN doc_id > 70 THEN 'small' END"
    )
    docs_df = frame(spark, rows).withColumn("source", source)
    *filters, (_, encode) = corpus_pipeline.STAGES
    with scratch_tables(spark, "stages") as materialize:
        for name, stage in filters:
            output_df = materialize(stage(spark, docs_df, medium_tables))
            assert output_df.columns == docs_df.columns + ["position"] * (
                name == "mixing"
            )
            removed_df = docs_df.exceptAll(output_df.drop("position"))
            assert results(removed_df, "doc_id", "text") == expected_removals.get(
                name, []
            )
            if name == "mixing":
                downsampled_df = stage(
                    spark, docs_df, medium_tables, tempered_weights(docs_df)
                ).drop("position")
                assert (
                    results(docs_df.exceptAll(downsampled_df), "source").count(
                        ("large",)
                    )
                    >= 10
                )
            docs_df = output_df
        stream_df = encode(spark, docs_df, medium_tables).orderBy("start")
        assert (
            stream_df.select("doc_id").collect()
            == docs_df.sort("position").select("doc_id").collect()
        )
    unmixed_stream_df = encode(spark, frame(spark, rows[::-1]), medium_tables).orderBy(
        "start"
    )
    assert [row.doc_id for row in unmixed_stream_df.take(3)] == [
        doc_id for doc_id, _ in rows[:3]
    ]


def test_default_mixing_keeps_all_rows_with_many_small_sources(spark, small_tables):
    source = (
        "if(id < 10000, concat('large', id % 7 DIV 2), concat('tiny', id)) AS source"
    )
    docs_df = spark.range(11_000).selectExpr("id AS doc_id", source)
    mixed_rows = corpus_pipeline.mix_sources(spark, docs_df, small_tables).collect()
    assert sorted(row.doc_id for row in mixed_rows) == list(range(11_000))
    assert len({row.position for row in mixed_rows}) == 11_000


def _filtered_doc_ids(spark, tables_dir: str) -> set[int]:
    """Return IDs that pass the toxicity model, then the deduplication and decontamination SQL."""
    non_toxic_df = (
        queries.toxicity_scores(spark, tables_dir)
        .filter("predicted = 0")
        .select("doc_id")
    )
    retained_ids = non_toxic_df.toArrow()
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW benchmark AS FROM '{get_table_path(tables_dir, 'benchmark')}'"
    )
    for sql, predicate in [
        (queries_sql.NEAR_DUPLICATES, "doc_id = component_id"),
        (queries_sql.BENCHMARK_OVERLAP, "NOT contaminated"),
    ]:
        connection.register("kept", retained_ids)
        retained_docs_sql = f"FROM '{get_table_path(tables_dir, 'documents')}' SEMI JOIN kept USING (doc_id)"
        connection.execute(f"CREATE OR REPLACE TABLE documents AS {retained_docs_sql}")
        retained_ids = connection.sql(
            f"SELECT doc_id FROM ({sql}) WHERE {predicate}"
        ).to_arrow_table()
    return set(retained_ids["doc_id"].to_pylist())


def test_pipeline_produces_contiguous_token_stream(spark, small_tables):
    rows = sorted(
        records(corpus_pipeline.run(spark, small_tables)), key=lambda row: row["start"]
    )
    assert (
        0.4
        < len(index_by_key(rows, "doc_id"))
        / len(read_table_rows(small_tables, "documents"))
        < 0.9
    )
    assert {row["doc_id"] for row in rows} == _filtered_doc_ids(spark, small_tables)
    end_offsets = [row["start"] + row["n_tokens"] for row in rows]
    assert [row["start"] for row in rows] == [0, *end_offsets[:-1]]


def test_pipeline_handles_empty_tables(spark, small_tables, output):
    for table in ("documents", "labels", "benchmark"):
        empty_df = queries.read_corpus_table(spark, small_tables, table).limit(0)
        empty_df.write.parquet(get_table_path(output, table))
    assert corpus_pipeline.run(spark, output).collect() == []
