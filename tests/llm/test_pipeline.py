"""Tests for each corpus pipeline stage on synthetic, edge-case and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from riskloom.sources import files
from riskloom.sources.scratch import get_shared_dir, store
from tests.llm.corpus import (
    assert_columns_untouched,
    generate_text,
    table,
    with_conflicting_columns,
)

DOC_SCHEMA = "doc_id long, text string, source string"
CLEAN_DOCS = [
    (n, generate_text(n, 60) + ".", ["books", "web", None][n % 3]) for n in range(120)
]
# Synthetic low-quality documents, exact duplicates and near duplicates.
LOW_QUALITY_DOCS = [
    (200 + n, generate_text(-n, 60).upper().replace(" ", "!! "), "web")
    for n in range(40)
]
DUPLICATE_DOCS = [
    (300 + n, text.replace(" ", "\n"), source) for n, text, source in CLEAN_DOCS[:10]
] + CLEAN_DOCS[:3]
NEAR_DUPLICATE_DOCS = [
    (400 + n, text + " two more", source) for n, text, source in CLEAN_DOCS[5:20]
]
EDGE_CASE_DOCS = [
    (None, generate_text("no id", 60), "web"),
    (500, generate_text("long", 20_000), "books"),
    (501, None, None),
    (502, "", "web"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = with_conflicting_columns(
        table(
            spark,
            CLEAN_DOCS
            + LOW_QUALITY_DOCS
            + DUPLICATE_DOCS
            + NEAR_DUPLICATE_DOCS
            + EDGE_CASE_DOCS,
            DOC_SCHEMA,
        )
    )
    docs.write.parquet(str(path / "documents.parquet"))
    labels = [(row[0], 1) for row in CLEAN_DOCS[:80] + EDGE_CASE_DOCS[2:]] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS[:30]
    ]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_each_stage_drops_expected_rows_and_run_chains_stages(spark, folder):
    input_docs = docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_id_counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name)
        rows = docs.collect()
        assert_columns_untouched(docs, input_docs, rows)
        stage_id_counts.append(Counter(row.doc_id for row in rows))
    expected_by_stage = [
        CLEAN_DOCS + DUPLICATE_DOCS + NEAR_DUPLICATE_DOCS + EDGE_CASE_DOCS,
        CLEAN_DOCS + NEAR_DUPLICATE_DOCS + EDGE_CASE_DOCS[:3],
        CLEAN_DOCS + EDGE_CASE_DOCS[:3],
    ]
    assert stage_id_counts[:3] == [
        Counter(row[0] for row in rows) for rows in expected_by_stage
    ]
    assert (
        stage_id_counts[3].keys() <= stage_id_counts[2].keys()
        and max(stage_id_counts[3].values()) == 2
    )

    chunks = corpus_pipeline.run(spark, folder).collect()
    assert (
        Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
        == stage_id_counts[3]
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in chunks if chunk.start == 0
    )
    assert not any(
        name.startswith("corpus-stages")
        for name in files.list_child_names(spark, get_shared_dir(spark))
    )


def test_mix_is_deterministic_and_repeated_docs_rarely_share_a_sequence(spark, folder):
    docs = table(
        spark,
        [(n, generate_text(n, 100), ["books", "web"][n % 2]) for n in range(800)],
        DOC_SCHEMA,
    )
    mixed_docs = corpus_pipeline.mix(spark, docs, folder)
    assert (
        mixed_docs.collect()
        == corpus_pipeline.mix(spark, docs.repartition(5), folder).collect()
    )
    first_chunks = (
        corpus_pipeline.pack(spark, store(mixed_docs, "mix"), folder)
        .where("start = 0")
        .toPandas()
    )
    sequence_counts = (
        first_chunks[first_chunks.duplicated("doc_id", keep=False)]
        .groupby("doc_id")
        .sequence_id.nunique()
    )
    assert len(sequence_counts) > 300 and (sequence_counts == 1).mean() < 0.05


def test_all_negative_labels_drop_every_document(spark, tmp_path):
    table(spark, [(n, 0) for n in range(20)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert (
        corpus_pipeline.filter_quality(
            spark, table(spark, CLEAN_DOCS, DOC_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_empty_output_for_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, table(spark, [], DOC_SCHEMA), folder
        ).collect()
        == []
    )
