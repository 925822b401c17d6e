"""Test table operators against brute-force results on random data with nulls, ties, cycles and a skewed key."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, concat_ws, date_add, desc, lit

from tests.compare import assert_same_rows, rows
from wardbook import Period
from wardbook.operators.crosstab import (
    crosstab_cells,
    pivot_dynamic_columns,
    pivot_fixed_columns,
)
from wardbook.operators.hierarchy import resolve_roots, transitive_closure
from wardbook.operators.intervals import (
    compute_daily_totals,
    merge_date_ranges,
    join_events_to_intervals,
)
from wardbook.operators.joins import (
    full_outer_merge,
    cross_join_totals,
    fill_missing_counts,
)
from wardbook.operators.ranking import (
    latest_per_key,
    with_row_number_desc,
    top_n_per_key,
)
from wardbook.operators.reshape import collect_cells, pivot_cells, with_total_row

NEW_YEAR = date(2019, 1, 1)


@pytest.fixture(params=[1, 2])
def chance(request):
    return random.Random(request.param)


def test_daily_totals_accumulate_across_years(spark, chance):
    period = Period("2018-12-20", "2021-01-10")
    changes = [
        (NEW_YEAR + timedelta(chance.randint(-500, 900)), chance.randint(-3, 5), 1)
        for _ in range(400)
    ]
    df = spark.createDataFrame(
        [*changes, (None, 100, 100)], "day date, stock int, flow int"
    )

    days = [period.start + timedelta(offset) for offset in range(period.days)]
    expected = [
        (
            day,
            sum(stock for change_date, stock, _ in changes if change_date <= day),
            sum(flow for change_date, _, flow in changes if change_date == day),
        )
        for day in days
    ]
    assert (
        rows(compute_daily_totals(df, period, running=["stock"], daily=["flow"]))
        == expected
    )


def test_merges_overlapping_and_adjacent_date_ranges(spark, chance):
    horizon = 400
    ranges = []
    for row_id in range(120):
        first = chance.randint(0, 300)
        last = None if chance.random() < 0.02 else first + chance.randint(0, 6)
        ranges.append(
            (chance.choice(["hot", "hot", "cold", None]), first, last, row_id)
        )

    days_by_key = defaultdict(set)
    for key, first, last, _ in ranges:
        days_by_key[key].update(range(first, (horizon if last is None else last) + 1))
    expected = []
    for key, days in days_by_key.items():
        for start in (day for day in days if day - 1 not in days):
            end = next(day for day in range(start, horizon + 1) if day + 1 not in days)
            ids = [
                row_id
                for row_key, first, _, row_id in ranges
                if row_key == key and start <= first <= end
            ]
            last_day = None if end == horizon else NEW_YEAR + timedelta(end)
            expected.append(
                (key, NEW_YEAR + timedelta(start), last_day, len(ids), min(ids))
            )

    df = spark.createDataFrame(ranges, "key string, first int, last int, id long")
    ranges_df = df.withColumns(
        {column: date_add(lit(NEW_YEAR), column) for column in ("first", "last")}
    )
    assert_same_rows(
        merge_date_ranges(ranges_df, ["key"], "first", "last", "id").collect(), expected
    )


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_interval_join_picks_lowest_matching_id_for_any_slice_count(
    spark, chance, slices
):
    timestamps = [
        datetime(2019, 1, 1) + timedelta(hours=12 * chance.randint(0, 800))
        for _ in range(150)
    ]
    events = [
        (event_id, chance.choice([1, 1, 2, 3]), chance.choice(timestamps))
        for event_id in range(300)
    ]
    intervals = [
        (
            chance.choice([1, 1, 2]),
            chance.choice("ab"),
            interval_id,
            *chance.choices([*timestamps, *[None] * 12], k=2),
        )
        for interval_id in chance.sample(range(1000), 60)
    ]

    min_ids = {}
    for event in events:
        for key, group, interval_id, start, end in intervals:
            if key == event[1] and start and start <= event[2] <= (end or event[2]):
                min_ids[(*event, group)] = min(
                    interval_id, min_ids.get((*event, group), interval_id)
                )

    joined_df = join_events_to_intervals(
        spark.createDataFrame(events, "event long, key long, at timestamp_ntz"),
        spark.createDataFrame(
            intervals,
            "key long, kind string, id long, begins timestamp_ntz, ends timestamp_ntz",
        ),
        key="key",
        moment="at",
        group="kind",
        interval_id="id",
        slices=slices,
    )
    assert_same_rows(
        joined_df.collect(),
        [(*event, interval_id) for event, interval_id in min_ids.items()],
    )


def test_resolve_roots_handles_deep_hierarchies_and_excludes_cycles(spark, chance):
    parents = {node: node - 1 for node in range(1, 150)}
    parents |= {node: chance.randrange(-5, node) for node in range(150, 400)}
    parents |= {1000: 1000, 1001: 1002, 1002: 1003, 1003: 1001, 1004: 1003}

    expected = []
    for node in (node for node in parents if node < 1000):
        path = [node]
        while parents[path[0]] in parents:
            path.insert(0, parents[path[0]])
        expected.append((node, parents[path[0]], len(path), "/".join(map(str, path))))

    edges_df = spark.createDataFrame(
        [(*edge, str(edge[0])) for edge in parents.items()],
        "id long, parent long, path string",
    )
    resolved_df = resolve_roots(
        edges_df, {"path": lambda prefix, suffix: concat_ws("/", prefix, suffix)}
    )
    assert rows(resolved_df, "id", "parent", "steps", "path") == expected


def test_resolve_roots_terminates_when_input_has_only_cycles(spark):
    assert resolve_roots(
        spark.createDataFrame([(1, 2), (2, 1)], "id long, parent long")
    ).isEmpty()


def test_transitive_closure_returns_all_reachable_pairs(spark, chance):
    edges = {(node, node + 1) for node in range(20)} | {
        (chance.randrange(15, 40), chance.randrange(15, 40)) for _ in range(25)
    }
    closure = set(edges)
    while (
        new_pairs := {
            (source, target)
            for source, via in closure
            for edge_source, target in edges
            if edge_source == via
        }
        - closure
    ):
        closure |= new_pairs
    assert rows(
        transitive_closure(
            spark.createDataFrame(list(edges), "source long, target long")
        )
    ) == sorted(closure)


@pytest.mark.parametrize("block_size", [7, 1 << 20])
def test_blockwise_row_numbers_match_full_sort_per_key(spark, chance, block_size):
    input_rows = [
        (chance.choice([1, 1, 1, 2]), chance.choice([None, -1, 1, 2]), row_id)
        for row_id in range(-40, 160)
    ]
    row_counts, expected = Counter(), []
    for key, level, row_id in sorted(
        input_rows, key=lambda row: (row[1] is not None, row[1], row[2]), reverse=True
    ):
        row_counts[key] += 1
        expected.append((key, level, row_id, row_counts[key]))
    df = spark.createDataFrame(input_rows, "key long, level long, id long")
    assert_same_rows(
        with_row_number_desc(
            df, ["key"], "level", "id", "number", block_size
        ).collect(),
        expected,
    )


def test_top_rows_with_and_without_ties(spark):
    df = spark.createDataFrame(
        [("a", 3, 1), ("a", 3, 2), ("a", 2, 3), ("a", 1, 4), ("b", None, 5)],
        "key string, at int, id int",
    )
    assert rows(latest_per_key(df, ["key"], ["at", "id"]), "id") == [(2,), (5,)]
    assert rows(latest_per_key(df, ["key"], ["at"], ties=True), "id") == [
        (1,),
        (2,),
        (5,),
    ]
    assert rows(top_n_per_key(df, ["key"], [desc("at")], 2, ties=True), "id") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]


def test_full_outer_merge_keeps_unmatched_rows_and_prefers_left_values(spark):
    left_df = spark.createDataFrame(
        [(1, "x", "a"), (1, "x", "a"), (2, None, "b"), (3, "z", "c")],
        "id int, name string, note string",
    )
    right_df = spark.createDataFrame(
        [(1, "other", 10), (2, "y", 20), (4, "w", 40)], "id int, name string, bed int"
    )
    assert rows(full_outer_merge(left_df, right_df, "id")) == [
        (1, "x", "a", 10),
        (2, "y", "b", 20),
        (3, "z", "c", None),
        (4, "w", None, 40),
    ]


def test_totals_and_counts_handle_empty_input_and_missing_keys(spark):
    counts_df = spark.createDataFrame(
        [("a", 2), ("a", 1), ("b", 4)], "label string, n long"
    )
    assert rows(
        with_total_row(counts_df, "n", {"label": "sum"}, where=col("label") != "b")
    ) == [
        ("a", 3),
        ("b", 4),
        ("sum", 3),
    ]
    assert rows(with_total_row(counts_df.limit(0), "n", {"label": "sum"})) == [
        ("sum", 0)
    ]
    labels_df = spark.createDataFrame([("b",), ("c",)], "label string")
    assert rows(fill_missing_counts(labels_df, counts_df, ["label"])) == [
        ("b", 4),
        ("c", 0),
    ]
    assert rows(
        cross_join_totals(
            counts_df.selectExpr("max(n) AS most"),
            counts_df.limit(0).selectExpr("sum(n) AS none"),
        )
    ) == [(4, None)]


def test_pivot_deduplicates_values_in_order_and_accepts_arbitrary_column_names(spark):
    answers = [
        (1, "w", "b", 1),
        (1, "w", "a", 2),
        (1, "w", "b", 3),
        (1, "w", None, 0),
        (1, "W", "", 4),
        (2, "a.`b'", "c", 5),
    ]
    df = spark.createDataFrame(
        [*answers, (3, None, None, 6)],
        "id int, heading string, value string, place int",
    )
    cells_df = collect_cells(df, ["id"], order="place")

    pivoted_df = pivot_cells(cells_df)
    assert pivoted_df.columns == ["id", "W", "a.`b'", "w_2"]
    assert rows(pivoted_df) == [
        (1, "", None, "b,a"),
        (2, None, "c", None),
        (3, None, None, None),
    ]


def test_pivot_supports_thousands_of_columns(spark):
    df = spark.range(2500).selectExpr(
        "id % 2 AS line", "string(id) AS heading", "string(-id) AS value", "id"
    )
    even, odd = sorted(pivot_cells(collect_cells(df, ["line"], order="id")).collect())
    assert len(even) == 2501 and (even["2498"], even["2499"], odd["2499"]) == (
        "-2498",
        None,
        "-2499",
    )


def test_crosstab_totals_recompute_distinct_counts(spark):
    input_rows = [
        ("F", "tb", "p1"),
        ("F", "hiv", "p1"),
        ("M", "tb", "p1"),
        (None, "tb", "p2"),
        ("O", None, None),
    ]
    report_df = spark.createDataFrame(
        input_rows, "sex string, program string, patient string"
    )
    cells_df = crosstab_cells(
        report_df, ["sex"], ["program"], ["patient"], total_row=True, total_column=True
    )

    assert cells_df.where("count IS NULL").isEmpty()
    fixed_df = pivot_fixed_columns(
        cells_df, ["sex"], "program", {"tb": "tb", "hiv": "hiv"}, total_column=True
    )
    assert rows(fixed_df) == [
        (False, None, 1, 0, 1),
        (False, "F", 1, 1, 1),
        (False, "M", 1, 0, 1),
        (False, "O", 0, 0, 0),
        (True, None, 2, 1, 2),
    ]
    dynamic_df = pivot_dynamic_columns(cells_df, ["sex"], ["program"])
    assert dynamic_df.columns == ["is_total", "sex", "(none)", "(total)", "hiv", "tb"]
    assert rows(dynamic_df)[-2:] == [
        (False, "O", 0, 0, None, None),
        (True, None, 0, 2, 1, 2),
    ]
