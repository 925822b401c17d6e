"""Test token IDs, counts and files against the tokenizer libraries' encoding of the full text."""

import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.physical_plans import get_physical_plan
from wardbook.llm import queries
from wardbook.llm.token_counts import TokenCountTable, count_tokens
from wardbook.llm.token_files import read_token_files, write_token_files
from wardbook.llm.tokenizing import Encoder, tokenizer_path

TOKENIZERS = [
    queries.STREAM_TOKENIZER,
    queries.PACKING_TOKENIZER,
    queries.COUNTING_TOKENIZER,
]
FRAGMENTS = [
    *" \n\t\r.,;:!?'sAé1▁  　́\x1c七",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
    "<s>",
]


@cache
def library(name):
    """Return a reference function that encodes a full text directly with the tokenizer library."""
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@cache
def encoder(name, cache_bytes=1 << 20):
    return Encoder(
        Path(tokenizer_path(name)).read_bytes(), name.endswith(".model"), cache_bytes
    )


def encode_texts(text_encoder, texts):
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_pre_tokenization_preserves_token_ids(name, texts):
    assert encode_texts(encoder(name), texts) == [library(name)(text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pre_tokenization_splits_words_for_default_tokenizers(name):
    pre_tokens, _ = encoder(name).pre_tokens(pa.array(["one two, two"]))
    assert pre_tokens.to_pylist()[1:] == [b" two", b",", b" two"]


def test_pre_tokenization_is_skipped_when_merges_cross_word_boundaries():
    cross_word_tokenizer = Tokenizer(
        models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    )
    assert encode_texts(
        Encoder(cross_word_tokenizer.to_str().encode(), False), ["a a a"]
    ) == [[2, 2, 0]]


def test_cache_respects_size_limit_and_preserves_token_ids():
    small_cache_encoder = encoder(queries.STREAM_TOKENIZER, 2000)
    for texts in [
        *([generate_text(300, seed % 3)] for seed in range(6)),
        EDGE_CASE_TEXTS,
    ]:
        assert encode_texts(small_cache_encoder, texts) == [
            library(queries.STREAM_TOKENIZER)(text) for text in texts
        ]
        assert small_cache_encoder.cache.nbytes <= 2000


def test_token_count_table_matches_only_inserted_keys():
    known_keys = sorted(
        {word.encode() for word in generate_text(3000, 1).split()}
        | {b"fifteen_letters", b"a"}
    )
    token_counts = np.arange(len(known_keys)) % 7
    table = TokenCountTable(pa.array(known_keys), token_counts)
    unknown_keys = [
        b"a\x00",
        b"fifteen_letters!",
        b"fifteen_letters and more",
        b"UPPER",
    ]
    assert table.look_up(pa.array(known_keys + unknown_keys)).tolist() == [
        *token_counts,
        -1,
        -1,
        -1,
        -1,
    ]


@pytest.mark.parametrize(
    "name, entries",
    [(queries.COUNTING_TOKENIZER, 1 << 17), (queries.STREAM_TOKENIZER, 3)],
)
def test_edge_case_token_counts_match_reference_for_any_table_size(
    spark, name, entries
):
    input_rows = with_edge_case_rows(
        with_ids(generate_text(50, seed % 4) for seed in range(20))
    )
    counts_df = count_tokens(
        documents(spark, input_rows, clashing=True), tokenizer_path(name), entries
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library(name)(text)))
        for doc_id, text in input_rows
    ]
    assert_same_rows(counts_df.collect(), expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_sample_corpus_token_counts_match_reference(spark, small_dir):
    expected = []
    for doc_id, text in read_sample_rows(small_dir, "documents", "doc_id", "text"):
        token_count = len(library(queries.COUNTING_TOKENIZER)(text))
        expected.append((doc_id, len(text.encode()), token_count, token_count > 4096))
    assert_same_rows(queries.token_counts(spark, small_dir).collect(), expected)


def test_shards_form_contiguous_stream_ordered_by_doc_id(spark, tmp_path):
    name = queries.STREAM_TOKENIZER
    output_dir = tmp_path / "token stream"
    input_rows = with_edge_case_rows(
        [(seed * 37 % 101 - 50, generate_text(30, seed)) for seed in range(60)]
    )
    docs_df = documents(spark, input_rows, clashing=True)
    manifest = sorted(
        write_token_files(
            docs_df, tokenizer_path(name), str(output_dir), shards=5
        ).collect()
    )
    expected = [(doc_id, [*library(name)(text), 0]) for doc_id, text in input_rows]
    expected.sort(
        key=lambda row: (row[0] is not None, row[0], np.array(row[1], "<u2").tobytes())
    )

    stream, start_offsets = [], []
    for shard in manifest:
        assert shard.base == len(stream)
        start_offsets += (
            shard.base
            + np.memmap(output_dir / f"{shard.name}.offsets", "<u8", "r")[:-1]
        ).tolist()
        stream += np.memmap(output_dir / f"{shard.name}.tokens", "<u2", "r").tolist()
    assert len(manifest) == 5 and stream == [
        token for _, ids in expected for token in ids
    ]
    assert (
        start_offsets
        == np.cumsum([0, *(len(ids) for _, ids in expected[:-1])]).tolist()
    )

    # Simulate an orphan file left by a failed task attempt.
    (output_dir / "shard-000001-lost.tokens").write_bytes(b"\x01\x00")
    stored_rows = rows(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "token_ids"
    )
    assert [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, ids in stored_rows
    ] == expected
    assert [start for start, _, _ in stored_rows] == start_offsets
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, tokenizer_path(name), str(output_dir))


def test_sample_corpus_token_stream_matches_reference(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(small_dir, "documents", "doc_id", "text")
    ):
        ids = [*library(queries.STREAM_TOKENIZER)(text), 0]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert rows(queries.token_stream(spark, small_dir)) == expected


def test_empty_input_produces_no_counts_or_shards(spark, tmp_path):
    empty_df = documents(spark, [])
    path = tokenizer_path(queries.STREAM_TOKENIZER)
    assert count_tokens(empty_df, path).collect() == []
    assert write_token_files(empty_df, path, str(tmp_path)).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
