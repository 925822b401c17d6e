"""Convert reply trees into training conversations using only DataFrame functions.

Self-joins on the parent-child edges find every root-to-leaf path and its score. Only the selected paths are
then expanded and joined to their message text. Each turn is formatted as

    <|im_start|>ROLE
    TEXT<|im_end|>

The role is URL-encoded. The text is escaped by adding a backslash wherever `<` and `|` are separated by zero
or more backslashes. Escaped text cannot contain a turn marker, and removing one backslash reverses the escape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    first,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    nanvl,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zeroifnull,
)

from wardbook.operators.joins import join_aggregate, union_by_name
from wardbook.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_MESSAGE_KEYS = ["conv_id", "message_id"]
_BRANCH_KEYS = ["conv_id", "branch"]
_SELECTED_BRANCH_COLUMNS = [*_BRANCH_KEYS, "leaf_id", "score"]
_MAX_DOUBLING_PASSES = 63
_SENTINEL_POSITION = (1 << 63) - 1
_PAGE_SIZE = 1024


def format_turns(
    turns: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows as linear conversations, each turn replying to the previous.

    The output is as in `format_conversations`. All rows are included, even duplicates. Null turns sort last,
    and rows with the same turn are ordered by role, then text. Each text is shuffled once.
    """
    turn = coalesce(col("turn").cast("bigint"), lit(_SENTINEL_POSITION))
    contents = _join_message_contents(turns, turn.alias("message_id"))
    conv_window = Window.partitionBy("conv_id")
    edge_columns = {
        "parent_id": lag("message_id").over(conv_window.orderBy("message_id")),
        "score": lit(0.0),
        "replies": count("*").over(conv_window) - 1,
    }
    edges = contents.select(*_MESSAGE_KEYS).distinct().withColumns(edge_columns)
    return _render_paths(
        _gather_single_path_trees(_select_paths(edges, 1), contents), loss_roles
    )


def format_conversations(
    messages: DataFrame,
    branches: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of each conversation, or all paths if `branches` is None.

    `messages` must contain `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are ranked by
    mean message score, with ties broken by longer path, then smaller leaf id. Returns `conv_id`, `branch` (1 is
    the best), `leaf_id`, `score`, the formatted `text`, and `loss_spans`: the end-exclusive code point ranges of
    the text from `loss_roles`. Trees can be any size, but each path must fit in one row.

    A null role or text is treated as empty, and a null or NaN score as 0. Null is a valid conversation id. A
    message with a null or unknown parent is a root. Duplicate message ids are resolved by keeping the first row
    ordered by parent, score, role and text. Messages without an id, and those in or below a cycle, are dropped.
    Other columns are ignored, and empty input returns no rows.
    """
    score = nanvl(zeroifnull(col("score").cast("double")), lit(0.0)).alias("score")
    messages = _join_message_contents(
        messages.where(isnotnull("message_id")), "message_id", "parent_id", score
    )
    edges = _deduplicate_messages(messages, "parent_id", "score")
    reply_counts = edges.groupBy("conv_id").agg(count("parent_id").alias("replies"))
    edges = join_aggregate(edges, reply_counts, "conv_id", "inner")
    contents = _deduplicate_messages(
        messages, "parent_id", "score", "role", "text"
    ).drop("parent_id", "score")
    return _render_paths(
        _select_paths(edges, branches)
        .join(contents, _MESSAGE_KEYS)
        .repartition(*_BRANCH_KEYS),
        loss_roles,
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into (`role`, `text`) structs, restoring the original values exactly."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text = turn.substr(
            length(role) + 2, length(turn) - length(role) - 1 - len(TURN_END)
        )
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by `loss_spans`, unescaped and concatenated without separators.

    Seeking to a code point is a linear scan, so the text is split into pages and each span reads only its own.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        first_page, last_page = (
            floor(span[bound] / _PAGE_SIZE).cast("int") for bound in ("start", "end")
        )
        page_text = array_join(
            transform(sequence(first_page, last_page), lambda page: get(pages, page)),
            "",
        )
        return unescape(
            page_text.substr(
                span["start"] % _PAGE_SIZE + 1, span["end"] - span["start"]
            )
        )

    # Wrap the pages in a single-element array so they are computed once rather than once per span.
    wrapped_pages = array(
        regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)
    )
    parts = transform(
        wrapped_pages,
        lambda pages: transform(loss_spans, lambda span: extract_span(pages, span)),
    )
    return array_join(parts[0], "")


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _join_message_contents(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` with null-filled role and text, wrapping `conv_id` in a struct for null-safe joins."""
    contents = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    ]
    return messages.select(struct("conv_id").alias("conv_id"), *columns, *contents)


def _deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    deduplicated = messages.groupBy(*_MESSAGE_KEYS).agg(
        F.min(struct(*columns)).alias("least")
    )
    return deduplicated.select(*_MESSAGE_KEYS, "least.*")


def _select_paths(edges: DataFrame, branches: int | None) -> DataFrame:
    *jumps, last_pass = _build_jump_tables(materialize(edges))
    paths = union_by_name(
        [
            last_pass,
            *(
                jump.where(col("replies") < 2**level)
                for level, jump in enumerate(jumps)
            ),
        ]
    )
    return _expand_paths(
        materialize(_select_top_leaves(paths, jumps[0], branches)), jumps
    )


def _build_jump_tables(edges: DataFrame) -> list[DataFrame]:
    """Run pointer doubling from each message to its root, returning the jump table from every pass.

    After pass k, `parent_id` is the ancestor 2**k steps up, or null once the path segment includes the root, and
    `score` and `n_turns` are sums over that segment. Each pass is materialized, so losing an executor recomputes
    at most one. Trees with fewer than 2**k `replies` skip later passes, so a deep tree adds no work for the others.
    """
    tables = [edges.withColumn("n_turns", lit(1).cast("bigint"))]
    unresolved_count = None
    for level in range(_MAX_DOUBLING_PASSES):
        active = tables[-1].where(col("replies") >= 2**level)
        ancestors = active.select(
            "conv_id", col("message_id").alias("parent_id"), struct("*").alias("above")
        )
        extended = (
            active.where(isnotnull("parent_id"))
            .join(ancestors, ["conv_id", "parent_id"], "left")
            .select(
                *_MESSAGE_KEYS,
                "replies",
                "above.parent_id",
                (col("score") + zeroifnull("above.score")).alias("score"),
                (col("n_turns") + zeroifnull("above.n_turns")).alias("n_turns"),
            )
        )
        tables.append(
            materialize(
                extended.unionByName(active.where(isnull("parent_id"))).hint(
                    "rebalance"
                )
            )
        )
        unresolved_count, previous_count = (
            tables[-1].where(isnotnull("parent_id")).count(),
            unresolved_count,
        )
        # Depths are contiguous, so if no path reaches a root in this pass, all remaining paths lead into cycles.
        if unresolved_count in (0, previous_count):
            break
    return tables


def _select_top_leaves(
    paths: DataFrame, edges: DataFrame, branches: int | None
) -> DataFrame:
    """Rank root-to-leaf paths. Spark first limits each tree to `branches` rows within each task."""
    parents = edges.select("conv_id", col("parent_id").alias("message_id")).distinct()
    leaves = paths.where(isnull("parent_id")).join(parents, _MESSAGE_KEYS, "left_anti")
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("score"), desc("n_turns"), "leaf_id"
    )
    ranked = leaves.select(
        "conv_id",
        col("message_id").alias("leaf_id"),
        (col("score") / col("n_turns")).alias("score"),
        "n_turns",
    ).withColumn("branch", row_number().over(rank_window))
    return ranked if branches is None else ranked.where(col("branch") <= branches)


def _expand_paths(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Expand each path to one row per message with its `position`.

    Jumps are applied longest first, each doubling the rows. A path enters at the longest jump that fits within it.
    """
    leaf_rows = leaves.select(
        *_SELECTED_BRANCH_COLUMNS,
        col("leaf_id").alias("message_id"),
        col("n_turns").alias("position"),
    )
    path_rows = leaf_rows.limit(0)
    for level, jump in reversed(list(enumerate(jumps))):
        path_rows = path_rows.union(
            leaf_rows.where(col("position").between(2**level + 1, 2 ** (level + 1)))
        )
        ancestors = jump.where(isnotnull("parent_id")).select(
            *_MESSAGE_KEYS, "parent_id"
        )
        ancestor = struct(
            col("parent_id").alias("message_id"),
            (col("position") - 2**level).alias("position"),
        )
        self_and_ancestor = inline(array(struct("message_id", "position"), ancestor))
        path_rows = (
            path_rows.join(ancestors, _MESSAGE_KEYS, "left")
            .select(*_SELECTED_BRANCH_COLUMNS, self_and_ancestor)
            .where("position > 0")
        )
    return path_rows.union(leaf_rows.where("position = 1"))


def _gather_single_path_trees(path_rows: DataFrame, contents: DataFrame) -> DataFrame:
    """Attach path metadata to messages in single-path trees, shuffling text directly to the task that renders it."""
    step = struct("branch", "leaf_id", "score", "position").alias("step")
    combined = union_by_name(
        [path_rows.select(*_MESSAGE_KEYS, step), contents]
    ).repartition("conv_id")
    enriched = combined.withColumn(
        "step", first("step", ignorenulls=True).over(Window.partitionBy(*_MESSAGE_KEYS))
    )
    return enriched.where(isnotnull("text")).select("conv_id", "step.*", "role", "text")


def _render_paths(path_rows: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    """Render text and loss spans. Each path arrives in one partition, to avoid shuffling both raw and escaped text."""
    body = col("body")
    turn = concat(lit(TURN_START), url_encode("role"), lit("\n"), body, lit(TURN_END))
    cumulative_window = (
        Window.partitionBy(*_BRANCH_KEYS)
        .orderBy("position", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = path_rows.withColumn("body", escape(col("text")))
    turns = turns.withColumn(
        "end", F.sum(length(turn)).over(cumulative_window) - len(TURN_END)
    )
    span = struct((col("end") - length(body)).alias("start"), "end")
    formatted = turns.groupBy(*_SELECTED_BRANCH_COLUMNS).agg(
        array_join(
            sort_array(collect_list(struct("end", turn.alias("turn"))))["turn"], ""
        ).alias("text"),
        sort_array(collect_list(when(col("role").isin(*loss_roles), span))).alias(
            "loss_spans"
        ),
    )
    return formatted.withColumn("conv_id", col("conv_id.conv_id"))
