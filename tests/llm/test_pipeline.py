"""End-to-end tests of the five-stage pipeline. The injected duplicates, benchmark text and email are synthetic."""

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.llm.test_packing import (
    PIECE_COLUMNS,
    validate_sequence_lengths,
    expected_pieces,
)

BENCHMARK_TEXT = generate_text(30, "item")


def write_corpus(spark, data_dir, docs_df):
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))


def test_pipeline_applies_all_stages_and_skips_them_on_rerun(
    spark, tmp_path, monkeypatch
):
    clean_rows = [(doc_id, generate_text(120, doc_id), "en") for doc_id in range(20)]
    injected_rows = [
        (30, clean_rows[3][1], "en"),
        (31, f"{clean_rows[4][1]} and a tail", None),
        (32, f"{generate_text(50, 32)} {BENCHMARK_TEXT} {generate_text(50, 33)}", "en"),
        (33, "write to jo@example.org today", "en"),
    ]
    docs_df = documents(
        spark, with_edge_case_rows(clean_rows + injected_rows), clashing=True
    )
    write_corpus(spark, tmp_path, docs_df)
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_dfs = [
        docs_df,
        *(
            spark.read.parquet(str(stage_dir))
            for stage_dir in sorted((tmp_path / "out").glob("[1-4]-*"))
        ),
    ]
    assert [df.schema.simpleString() for df in stage_dfs] == [
        docs_df.schema.simpleString()
    ] * 5
    dropped_or_changed_ids = [
        rows(before_df.exceptAll(after_df), "doc_id")
        for before_df, after_df in zip(stage_dfs, stage_dfs[1:])
    ]
    assert dropped_or_changed_ids == [
        [(800,), (801,), (802,), (803,), (805,)],
        [(30,), (31,), (901,)],
        [(32,)],
        [(33,)],
    ]
    assert rows(stage_dfs[4].exceptAll(stage_dfs[3]), "text", "n_chars") == [
        ("write to [EMAIL] today", 22)
    ]
    assert_same_rows(
        rows(packed_df, *PIECE_COLUMNS),
        expected_pieces(rows(stage_dfs[4], "doc_id", "text"), 2048),
    )
    validate_sequence_lengths(packed_df, 2048)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    ) == rows(packed_df)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, documents(spark, []))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
