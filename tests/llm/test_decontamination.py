"""Test the q-gram filter against brute-force alignment. Benchmark items and their edited copies are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    with_ids,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from wardbook.llm import queries
from wardbook.llm.decontamination import MatchConfig, drop_contaminated, find_leaks

BENCHMARK_SCHEMA = "item_id bigint, text string"


def apply_random_edits(text, num_edits, rng):
    chars = list(text)
    for _ in range(num_edits):
        position = rng.randrange(len(chars))
        chars[position : position + rng.randint(0, 1)] = rng.choice(["", "Q"])
    return "".join(chars)


def normalise_text(text):
    return "".join(f"{word} " for word in re.findall(r"[^\W_]+", text.lower()))


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from `passage` to any substring of `text`, using full dynamic programming."""
    text_chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[:-1] + (text_chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def brute_force_leaks(texts, items, config):
    for item_id, item in items:
        item = normalise_text(item)[:-1]
        last_start = max(0, len(item) - config.window)
        passages = [
            item[start : start + config.window]
            for start in {*range(0, last_start, config.stride), last_start}
        ]
        for doc_id, text in texts:
            distance = min(
                min_substring_edit_distance(passage, normalise_text(text))
                for passage in passages
            )
            if distance <= config.edit_budget(len(passages[0])):
                yield doc_id, item_id, distance


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(50, 25, error_rate=0.2, q=4, passages_per_block=4)],
)
def test_leaks_and_edit_distances_match_brute_force(spark, matching):
    rng = random.Random(1)
    items = with_ids(
        generate_text(num_words, num_words, "abcd") for num_words in (7, 11, 14, 20)
    )
    texts = with_ids(
        f"{generate_text(seed % 3 * 4, seed, 'abcd')} {apply_random_edits(item, seed, rng)} {generate_text(seed % 2 * 4, -seed, 'abcd')}"
        for _, item in items
        for seed in range(30)
    )
    expected = list(brute_force_leaks(texts, items, matching))
    assert 20 < len(expected) < len(texts)
    leaks_df = find_leaks(
        documents(spark, texts),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        matching,
    )
    assert_same_rows(rows(leaks_df, "doc_id", "item_id", "edits"), expected)


def test_handles_edge_case_rows_reformatted_copies_and_partial_items(spark):
    item = generate_text(60, "item")
    short_item = generate_text(12, "short")
    reformatted_item = item.upper().replace(" ", " |\n")
    texts = [
        f"😀 intro: {reformatted_item}!",
        f"{generate_text(200_000, 1)} {item[100:200]}",
        item[100:160],
        short_item[: len(short_item) // 2],
        short_item[len(short_item) // 2 :],
        "la " * 20_000,
    ]
    items = [
        (1, item),
        (1, item),
        (2, short_item),
        (None, "la " * 40),
        (4, None),
        (5, ""),
        (6, "said twice"),
    ]
    docs = documents(spark, with_edge_case_rows(with_ids(texts)), True)
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    leaks = rows(find_leaks(docs, benchmark_df))
    assert [leak[:3] for leak in leaks] == [(0, 1, 0), (1, 1, 0), (5, None, 0)]
    assert texts[0][leaks[0][3] : leaks[0][4]] == reformatted_item
    assert rows(drop_contaminated(docs, benchmark_df)) == rows(
        docs.where("(doc_id IN (0, 1, 5)) IS NOT TRUE")
    )


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, generate_text(30, 1))])
    benchmark_df = spark.createDataFrame([(1, generate_text(30, 1))], BENCHMARK_SCHEMA)
    assert (
        find_leaks(docs.limit(0), benchmark_df).collect()
        == find_leaks(docs, benchmark_df.limit(0)).collect()
        == []
    )
    assert rows(drop_contaminated(docs, benchmark_df.limit(0))) == rows(docs)


def test_finds_leaks_in_sample_corpus(spark, sample_dir):
    items = [
        (item_id, normalise_text(text))
        for item_id, text in read_sample_rows(
            sample_dir, "benchmark", "item_id", "text"
        )
    ]
    texts = [
        (doc_id, normalise_text(text))
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item.strip() in text
    ]
    assert len(expected) > 10
    assert_same_rows(
        rows(queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_id"), expected
    )
