"""Queries that run each operator with production settings on a full table from a corpus directory.

For operators with large outputs, the job reads the output back and returns summary statistics and hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    equal_null,
    length,
    lit,
    sha1,
    sha2,
    size,
    transform,
)

from wardbook.llm import chat, identifiers
from wardbook.llm.decontamination import find_leaks
from wardbook.llm.embeddings import find_near_duplicate_vectors
from wardbook.llm.jaccard import cluster_near_duplicates
from wardbook.llm.language import identify_languages, train_language_model
from wardbook.llm.packing import tokenize_and_chunk, pack_chunks
from wardbook.llm.sanitising import find_personal_data
from wardbook.llm.tables import read_table
from wardbook.llm.token_counts import count_tokens
from wardbook.llm.token_files import read_token_files, write_token_files
from wardbook.llm.tokenizing import tokenizer_path
from wardbook.llm.warc import read_archive, write_archive
from wardbook.sources.scratch import materialize, resolve_output_dir
from wardbook.sources.sinks import publish

STREAM_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def formatted_chats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Format all conversations for training and return hashes of their turns and loss-span text."""
    return write_and_summarize_conversations(
        read_table(spark, data_dir, "conversations"), output
    )


def write_and_summarize_conversations(
    turns_df: DataFrame, output: str | None = None
) -> DataFrame:
    """Format turns as conversations, write them to `output`, and summarise each from the written data."""
    written_df = publish(chat.format_turns(turns_df), output)
    parsed_df = written_df.select(
        "conv_id",
        chat.parse_turns(col("text")).alias("turns"),
        chat.extract_loss_text(col("text"), col("loss_spans")).alias("under_loss"),
        length("text").cast("bigint").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("under_loss").cast("bigint").alias("loss_chars"),
        sha2("under_loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def token_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to binary token files and return each stored document's offset, length and checksum."""
    output_dir = resolve_output_dir(spark, output)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(STREAM_TOKENIZER),
        output_dir,
    )
    written_df = read_token_files(spark, output_dir)
    return written_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain benchmark passages, with the matched item and position."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training to evaluate the language model."""
    return equal_null(crc32(col("doc_id").cast("string")) % 5, lit(0))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs_df, train_language_model(docs_df.where(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks_df = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), tokenizer_path(PACKING_TOKENIZER)
    )
    return pack_chunks(chunks_df.drop("token_ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and connected component at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate links and cluster at Jaccard similarity >= 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's direct identifier counts, a hash of their spans, and all spans to redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in identifiers.PII_TYPES
        ),
        sha2(format_spans(filter_spans(*identifiers.PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 4,096-token context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def web_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and return each stored record's type and full payload digest."""
    output_dir = resolve_output_dir(spark, output)
    write_archive(read_table(spark, data_dir, "pages"), output_dir)
    payload_cols = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    records_df = materialize(
        read_archive(spark, output_dir).withColumns(payload_cols).drop("url", "payload")
    )
    responses_df = records_df.where("record_type = 'response'")
    originals_df = responses_df.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original"),
        *payload_cols,
    )
    revisits_df = (
        records_df.where("record_type = 'revisit'")
        .drop(*payload_cols)
        .join(originals_df.distinct(), "refers_to")
    )
    combined_df = responses_df.unionByName(revisits_df, allowMissingColumns=True)
    return combined_df.select(
        "page_id", *payload_cols, "record_type", col("original").alias("refers_to")
    )
