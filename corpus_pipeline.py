"""Turn raw documents into packed training sequences in five stages, writing Parquet after each stage.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Every stage except the last preserves its input columns, including any extra ones. All stages accept nulls in
any column and duplicate rows, and return an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wardbook import build_session
from wardbook.llm.decontamination import drop_contaminated
from wardbook.llm.jaccard import drop_near_duplicates
from wardbook.llm.language import keep_identified, train_language_model
from wardbook.llm.packing import tokenize_and_chunk, pack_chunks
from wardbook.llm.queries import PACKING_TOKENIZER, is_held_out
from wardbook.llm.sanitising import sanitise
from wardbook.llm.tables import read_table
from wardbook.llm.tokenizing import tokenizer_path
from wardbook.sources.files import HadoopPath
from wardbook.sources.scratch import resolve_output_dir
from wardbook.sources.sinks import publish


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the training labels."""
    return keep_identified(docs, train_language_model(docs.where(~is_held_out())))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact and near duplicates. Texts without words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask identifiers and the terms that reveal them. Keeps every row and updates `n_chars` if present."""
    return sanitise(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and position in a sequence. Null text is treated as empty."""
    return pack_chunks(tokenize_and_chunk(docs, tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", sanitise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each to its own directory under `output`.

    Passing the output directory of an interrupted run resumes it after the last completed stage.
    """
    output_dir = resolve_output_dir(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (stage_name, stage) in enumerate(STAGES, start=1):
        stage_dir = f"{output_dir}/{stage_number}-{stage_name}"
        if not HadoopPath(spark, stage_dir).is_finished():
            publish(stage(spark, docs, sf_dir), stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets one folder per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
