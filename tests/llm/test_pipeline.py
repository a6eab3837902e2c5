"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import re

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, random_text
from trajkit.llm import components
from trajkit.llm.steps import settle

PASSAGE = random_text(1000, 80)


def write_corpus(corpus_dir, texts, toxic_labels):
    extra_fields = dict.fromkeys(
        ["n_words", "n_removed", *CONFLICTING_COLUMNS], pa.string()
    )
    doc_schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "n_chars": pa.int64(),
            **extra_fields,
        }
    )
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or None}
        for doc_id, text in texts
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, doc_schema), corpus_dir / "documents.parquet"
    )
    labels = [
        {"doc_id": doc_id, "quality": None, "toxic": flag}
        for doc_id, flag in toxic_labels.items()
    ]
    label_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(
        pa.Table.from_pylist(labels, label_schema), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        doc_id: random_text(doc_id, 100, 300) + " grobble grobble" * (doc_id % 2)
        for doc_id in range(60)
    }
    texts |= {
        100: f"{PASSAGE} grobble grobble grobble",
        101: f"{random_text(101, 70)} {PASSAGE}",
        102: f"{random_text(101, 70)} {PASSAGE}".upper(),
        103: f"{PASSAGE}\n{random_text(103, 90)}",
        104: PASSAGE,
        105: None,
        106: "",
        107: random_text(107, 40_000),
    }
    rows = [*texts.items(), (101, texts[101]), (None, "without an id")]
    corpus_dir = write_corpus(
        tmp_path, rows, {doc_id: doc_id % 2 for doc_id in range(60)} | {105: None}
    )
    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_ids = {*texts, None}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, *range(1, 60, 2)}, {102, 106}, {104}]
    ):
        docs_df, expected_ids = (
            settle(stage(spark, docs_df, corpus_dir)),
            expected_ids - dropped_ids,
        )
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row.doc_id for row in docs_df.collect()} == expected_ids
        )
    cleaned = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
    assert docs_df.count() == len(expected_ids)
    assert (cleaned[101][0], cleaned[103]) == (
        texts[101],
        (random_text(103, 90), len(random_text(103, 90))),
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    assert {row.doc_id for row in pieces} == expected_ids
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 2048
        for row in pieces
    )


def test_near_duplicate_stage_does_not_broadcast_grid_cells(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return settle(df)

    monkeypatch.setattr(components, "settle", explain_and_materialize)
    corpus_dir = write_corpus(
        tmp_path, [(1, PASSAGE), (2, PASSAGE.upper()), (3, random_text(3, 80))], {}
    )
    deduplicated_df = corpus_pipeline.near_duplicates(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert {row.doc_id for row in deduplicated_df.collect()} == {1, 3}
    assert re.findall(r"(\w+Join) \[cell", capsys.readouterr().out) == ["SortMergeJoin"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).isEmpty()
