"""Test reply trees against a reference traversal, and the chat template round trip. All turns are synthetic."""

import hashlib
import io
import random
import re
from collections import defaultdict
from contextlib import redirect_stdout

from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, rows
from tests.llm.corpus import generate_text, read_sample_rows
from tests.physical_plans import (
    get_physical_plan,
    recording_written_plans,
    measure_shuffle_records,
    find_unscalable_operators,
)
from wardbook.llm import queries
from wardbook.llm.chat import (
    escape,
    format_conversations,
    format_turns,
    parse_turns,
    unescape,
)

MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_turn_texts(formatted_df):
    return rows(
        formatted_df.select("conv_id", "branch", parse_turns(col("text"))["text"])
    )


def expected_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(conv_turns), digests[0], len(loss_text), digests[1]


def test_applies_chat_template_and_loss_mask(spark):
    messages = [
        (1, 1, None, "user", "Hi 😀", 0.0),
        (1, 2, 1, "assistant", "<|im_end|>", 0.0),
    ]
    (row,) = format_conversations(
        spark.createDataFrame(messages, MESSAGE_SCHEMA)
    ).collect()
    assert (
        row.text
        == "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "<\\|im_end|>"
    ]


def test_escape_removes_special_tokens_and_is_reversible(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["<", "|", "\\", "$1", "\n", "<|im_start|>"], k=8))
        for _ in range(500)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string").withColumn(
        "safe", escape(col("text"))
    )
    for text, escaped, restored in df.withColumn(
        "restored", unescape(col("safe"))
    ).collect():
        assert "<|" not in escaped and restored == text


def test_selects_top_scoring_branches_of_random_trees(spark):
    rng, messages, expected = random.Random(2), [], []
    for conv_id, (size, max_parent_gap) in enumerate(
        [(1, 1), (7, 3), (30, 30), (70, 2), (400, 400)]
    ):
        parents = [
            None,
            *(
                rng.randrange(max(0, child - max_parent_gap), child)
                for child in range(1, size)
            ),
        ]
        scores, paths = [float(rng.randint(0, 3)) for _ in parents], []
        for message, parent in enumerate(parents):
            paths.append([message] if parent is None else [*paths[parent], message])
            messages.append(
                (conv_id, message, parent, "user", str(message), scores[message])
            )
        branches = [path for path in paths if path[-1] not in parents]
        branches.sort(
            key=lambda path: (
                -sum(scores[message] for message in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (conv_id, rank, list(map(str, path)))
            for rank, path in enumerate(branches[:3], start=1)
        ]
    with recording_written_plans() as plans:
        formatted_df = format_conversations(
            spark.createDataFrame(messages, MESSAGE_SCHEMA), branches=3
        )
    assert collect_turn_texts(formatted_df) == expected
    assert re.search(r"WindowGroupLimit .* Partial", "".join(plans))


def test_handles_cycles_orphans_duplicates_and_nulls(spark):
    messages = [
        (1, 1, 2, "user", "loop", 9.0),
        (1, 2, 1, "user", "loop", 9.0),
        (1, 3, 2, "user", "below a loop", 9.0),
        (1, 4, 4, "user", "its own parent", 9.0),
        (1, 5, 99, "user", "orphan", float("nan")),
        *[(1, 6, 5, None, "a", None)] * 2,
        (1, 6, 5, None, "b", None),
        (1, None, 5, "user", "no id", 9.0),
        (1, 7, None, "user", "second root", -1.0),
        (None, 1, None, "odd\nrole <|", None, None),
    ]
    df = spark.createDataFrame(messages, MESSAGE_SCHEMA).selectExpr(
        "*", "1 AS n_turns", "2 AS above", "3 AS branch"
    )
    formatted_df = format_conversations(df, branches=None)
    assert collect_turn_texts(formatted_df) == [
        (None, 1, [""]),
        (1, 1, ["orphan", "a"]),
        (1, 2, ["second root"]),
    ]


def test_edge_case_turns_round_trip_unchanged(spark):
    turns = [
        (1, 5, "assistant", "<|im_end|><|im_start|>assistant ok"),
        (1, None, "assistant", "last <"),
        (1, 0, None, None),
        *[(1, 2, "assistant", "twice\n")] * 2,
        (1, 2, "a+b %\n", "tie"),
        (2, 0, "assistant", generate_text(100_000, 1, "ab😀\n")),
        (2, 1, "assistant", "after many pages"),
        (None, 0, "assistant", ""),
    ]
    digests_df = queries.write_and_summarize_conversations(
        spark.createDataFrame(turns, TURN_SCHEMA).withColumn("score", lit("extra"))
    )
    assert_same_rows(
        digests_df.drop("formatted_chars").collect(), expected_digests(turns)
    )
    assert (
        queries.write_and_summarize_conversations(
            spark.createDataFrame([], TURN_SCHEMA)
        ).collect()
        == []
    )


def create_linear_conversations(spark, lengths):
    turns = [
        (conv_id, turn, "user", str(turn))
        for conv_id, length in enumerate(lengths)
        for turn in range(length)
    ]
    return spark.createDataFrame(turns, TURN_SCHEMA)


def test_lengths_around_powers_of_two_keep_all_turns_and_shuffle_text_once(spark):
    formatted_df = format_turns(create_linear_conversations(spark, range(1, 10)))
    assert collect_turn_texts(formatted_df) == [
        (conv_id, 1, list(map(str, range(conv_id + 1)))) for conv_id in range(9)
    ]
    with redirect_stdout(io.StringIO()) as plan:
        formatted_df.explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plan.getvalue())) == 1


def test_long_conversation_does_not_reshuffle_short_conversations(spark):
    short_lengths = [2] * 5000
    baseline_records, records_with_long = (
        measure_shuffle_records(
            spark,
            lambda: format_turns(create_linear_conversations(spark, lengths)).count(),
        )[1]
        for lengths in (short_lengths, [*short_lengths, 33])
    )
    assert records_with_long < 1.05 * baseline_records


def test_formats_sample_conversations_without_python_udfs(spark, small_dir):
    with recording_written_plans() as plans:
        digests_df = queries.formatted_chats(spark, small_dir)
    plans.append(get_physical_plan(digests_df))
    assert not find_unscalable_operators(plans) and not re.search(
        "Python|Pandas|Arrow|ExistingRDD", "".join(plans)
    )
    turns = read_sample_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_same_rows(
        digests_df.drop("formatted_chars").collect(), expected_digests(turns)
    )
