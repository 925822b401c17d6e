"""Test sequence packing: each chunk is placed once, sequences have no gaps, and their count is near optimal."""

import math
import multiprocessing
import subprocess
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    with_ids,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.llm.test_tokens import checksum, library
from wardbook.llm import queries
from wardbook.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from wardbook.llm.packing_plan import (
    pack_best_fit,
    group_lengths_linearly,
    plan_batches,
)
from wardbook.llm.tokenizing import tokenizer_path

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def count_sequences(batches):
    return sum(batch.count for batch in batches)


def expected_pieces(input_rows, capacity):
    for doc_id, text in input_rows:
        token_ids = [*library(queries.PACKING_TOKENIZER)(text), 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), checksum(chunk)


def validate_sequence_lengths(packed_df, capacity):
    """Assert that chunks are contiguous and within capacity, and return the token count of each sequence."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id] and offset + length <= capacity
        token_counts[sequence_id] += length
    assert sorted(token_counts) == list(range(len(token_counts)))
    return token_counts


def test_linear_grouping_makes_equal_sized_groups_keyed_by_max_length():
    groups = group_lengths_linearly({90: 1, 80: 3, 70: 1, 60: 4}, 3)
    assert {max_length: list(queue) for max_length, queue in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 1), (70, 1), (60, 1)],
        60: [(60, 3)],
    }


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 5) | st.integers(1, 10**10)),
    st.integers(1, 40),
)
def test_plan_places_every_chunk_exactly_once(histogram, num_groups):
    placed_counts = Counter()
    for batch in plan_batches(histogram, 100, num_groups, 0.1):
        assert batch.count > 0 and 0 <= batch.room == 100 - sum(
            length * per_sequence for length, per_sequence in batch.runs
        )
        for length, per_sequence in batch.runs:
            placed_counts[length] += per_sequence * batch.count
    assert placed_counts == histogram


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=80))
def test_histogram_best_fit_matches_per_chunk_best_fit(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not any(free >= length for free in free_space):
            free_space.append(50)
        free_space[
            free_space.index(min(free for free in free_space if free >= length))
        ] -= length
    assert [
        batch.room
        for batch in pack_best_fit([], Counter(lengths), 50)
        for _ in range(batch.count)
    ] == sorted(free_space)


def plan_after_forking():
    """Fork the same way Spark session startup does, then run the planner."""
    subprocess.run(["true"], preexec_fn=lambda: None, check=True)
    plan_batches(dict.fromkeys(range(1, 2049), 3), 2048, 512, 1 / 16)


def test_planning_does_not_hang_after_fork(monkeypatch):
    monkeypatch.setenv("OPENBLAS_NUM_THREADS", "8")
    process = multiprocessing.get_context("spawn").Process(
        target=plan_after_forking, daemon=True
    )
    process.start()
    process.join(timeout=60)
    assert process.exitcode == 0


def test_planner_solves_best_fit_worst_case():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert count_sequences(pack_best_fit([], histogram, 1000)) == 1100
    assert count_sequences(plan_batches(histogram, 1000, 512, 1 / 16)) == 900


def test_plan_for_billion_chunks_is_within_third_of_a_percent_of_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.2, 1, 100_000).astype(int) % 2048 + 1
    histogram = {
        length: count * 10_000 for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        count_sequences(plan_batches(histogram, 2048, 512, 1 / 16))
        < 1.0033 * lengths.sum() * 10_000 / 2048
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    input_rows = with_edge_case_rows(
        with_ids(
            [
                *(generate_text(seed, seed) for seed in range(60)),
                *["a hot length"] * 200,
            ]
        )
    )
    chunks_df = tokenize_and_chunk(
        documents(spark, input_rows, clashing=True),
        tokenizer_path(queries.PACKING_TOKENIZER),
        128,
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr(
            "*", "1 AS rank", "2 AS slot", "3 AS block", "'old' AS offset"
        ),
        128,
    )
    assert_same_rows(rows(packed_df, *PIECE_COLUMNS), expected_pieces(input_rows, 128))
    assert set(rows(packed_df, "rank", "slot", "block")) == {(1, 2, 3)}

    token_counts = validate_sequence_lengths(packed_df, 128)
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.token_ids, "<u2")
        assert len(token_ids) == sequence.n_tokens == token_counts[sequence.sequence_id]
        actual += [
            (p.doc_id, p.piece, checksum(token_ids[p.offset : p.offset + p.length]))
            for p in sequence.pieces
        ]
    assert_same_rows(
        actual, [(row[0], row[1], row[4]) for row in expected_pieces(input_rows, 128)]
    )


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, small_dir):
    packed_df = queries.packed_pieces(spark, small_dir)
    texts = read_sample_rows(small_dir, "documents", "doc_id", "text")
    assert_same_rows(rows(packed_df, *PIECE_COLUMNS), expected_pieces(texts, 2048))
    token_counts = validate_sequence_lengths(packed_df, 2048)
    assert len(token_counts) <= math.ceil(sum(token_counts.values()) / 2048) + 1
    assert rows(pack_chunks(packed_df.repartition(3))) == rows(packed_df)


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    path = tokenizer_path(queries.PACKING_TOKENIZER)
    assert pack_chunks(tokenize_and_chunk(documents(spark, []), path)).collect() == []
    with pytest.raises(ValueError, match="no length between 1 and 4"):
        pack_chunks(
            tokenize_and_chunk(documents(spark, [(1, generate_text(9, 1))]), path), 4
        )
