"""Generate a fuzzed copy of the sample tables. All edge-case values are synthetic test data.

Keys stay unique and required columns stay non-null. Other columns may contain nulls, ties, boundary values,
case variants, or foreign keys that are dangling, mismatched or self-referencing.
"""

import json
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardbook.sources.schemas import REQUIRED_COLUMNS, TABLE_SCHEMAS

# Deduplication keys: rows that match on these columns are exact duplicates.
VERSIONED_TABLE_KEYS = {
    "lab_result": ("result_id", "lastupdated"),
    "billing_document": ("document_id", "kind", "fetched_at"),
    "appointment": ("uuid",),
}

EDGE_CASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2018-12-31 23:59:59.999999",
        "2019-01-01",
        "2019-01-31",
        "2019-01-31 00:00:01",
        "2019-02-28 12:00",
        "2019-03-10 02:30",
        "2019-06-05 11:00",
        "2019-06-05 11:00:00.5",
        "2019-11-03 01:30",
        "2019-12-01",
        "2019-12-31 23:59:59.5",
        "2020-01-01",
        "2020-01-15",
        "2020-01-15 08:00",
        "2020-03-07 20:30",
    )
]
EDGE_CASE_DATES = [
    date(2016, 2, 29),
    date(2018, 12, 31),
    date(2019, 1, 1),
    date(2019, 12, 31),
    date(2020, 1, 15),
    date(2020, 2, 1),
]
EDGE_CASE_NUMBERS = [
    0.0,
    -0.001,
    -3.5,
    0.125,
    2.675,
    1.005,
    7.0,
    10.0,
    11.9,
    20.0,
    100.0,
    1e15,
    1 / 7,
    1 / 30,
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "\t",
    "NULL",
    'a,"b"\\',
    " x\r\ny\r",
    "Inj. td 😀",
    "xinj TDx",
    "12.",
    " 15 ",
    "20\n",
    "0012",
    "Ω",
]


def _pick_edge_case_value(value, data_type, rng):
    if pa.types.is_timestamp(data_type):
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    if pa.types.is_date(data_type):
        return rng.choice(EDGE_CASE_DATES)
    if pa.types.is_floating(data_type):
        return rng.choice(EDGE_CASE_NUMBERS)
    if pa.types.is_boolean(data_type):
        return not value
    if pa.types.is_integer(data_type):
        return rng.choice([-7, 3, (value or 0) + 1, (value or 0) - 1])
    return rng.choice(
        [*EDGE_CASE_STRINGS, (value or "").upper(), f"0{value}", f"{value} "]
    )


def _corrupt_value(value, field, rng, rate, required=False):
    if pa.types.is_list(field.type):
        elements = [
            _corrupt_value(element, field.type.value_field, rng, rate, required=True)
            for element in value or []
        ]
        if elements and rng.random() < 3 * rate:
            duplicate = _corrupt_value(
                rng.choice(elements), field.type.value_field, rng, 0.2, required=True
            )
            elements = rng.choice(
                [[], elements[::-1], [*elements, duplicate], [*elements, duplicate]]
            )
        return elements
    random_value = rng.random()
    if (
        random_value < rate
        and not required
        and field.name not in ("voided", "preferred", "bed_id")
    ):
        return None
    if pa.types.is_struct(field.type):
        return value and {
            subfield.name: _corrupt_value(value[subfield.name], subfield, rng, rate)
            for subfield in field.type
        }
    return (
        _pick_edge_case_value(value, field.type, rng)
        if random_value > 1 - rate
        else value
    )


def _corrupt_table(table_name, rows, schema, rng, rate):
    excluded_columns = {schema.names[0], "uuid", "full_name", "beds"}
    for index, row in enumerate(rows):
        for field in schema:
            if field.name in excluded_columns:
                continue
            # Copying from a nearby row creates ties, mismatched foreign keys and repeated questions within a group.
            source_row = rows[index - rng.randint(1, 3)] if rng.random() < rate else row
            row[field.name] = _corrupt_value(
                source_row[field.name],
                field,
                rng,
                rate,
                field.name in REQUIRED_COLUMNS[table_name],
            )


def _add_duplicate_concept_names(tables, rng):
    """Duplicate half of the concepts with uppercase names and repoint some references to the duplicates.

    Also nest concept sets at random, which can create membership cycles.
    """
    concepts, duplicate_id_map = tables["concept"], {}
    for concept in rng.sample(concepts, len(concepts) // 2):
        duplicate_id_map[concept["concept_id"]] = concept["concept_id"] + 100_000
        concepts.append(
            concept
            | {
                "concept_id": duplicate_id_map[concept["concept_id"]],
                "full_name": concept["full_name"].upper(),
            }
        )
    for table_name, column in (
        ("obs", "concept_id"),
        ("obs", "value_coded"),
        ("clinical_orders", "concept_id"),
    ):
        for row in rng.sample(tables[table_name], len(tables[table_name]) // 5):
            row[column] = duplicate_id_map.get(row[column], row[column])
    concept_sets = [concept for concept in concepts if concept["class_name"] == "Set"]
    for child_set, parent_set in zip(
        rng.sample(concept_sets, 20), rng.sample(concept_sets, 20)
    ):
        child_set["member_of"] = [
            *child_set["member_of"],
            parent_set["full_name"].upper(),
        ]


def _add_cycles(rows, key_column, parent_column, rng):
    for length in (1, 2, 3, 7):
        start = rng.randrange(len(rows) - length)
        cycle_rows = rows[start : start + length]
        for row, parent_row in zip(cycle_rows, [*cycle_rows[1:], cycle_rows[0]]):
            row[parent_column] = parent_row[key_column]


def _fuzz_json_fields(value, rng):
    """Return a copy of parsed JSON with some fields nulled or dropped, edge-case quantities and unknown fields."""
    if isinstance(value, list):
        return [_fuzz_json_fields(element, rng) for element in value]
    if isinstance(value, float) and rng.random() < 0.2:
        return rng.choice([0, -1, 1.5])
    if not isinstance(value, dict):
        return value
    fuzzed_fields = {
        name: None if rng.random() < 0.04 else _fuzz_json_fields(field_value, rng)
        for name, field_value in value.items()
    }
    return {"extra": [1, {"id": "x"}]} | {
        name: field_value
        for name, field_value in fuzzed_fields.items()
        if rng.random() > 0.04
    }


def _corrupt_json_bodies(fetches, rng):
    for fetch in fetches:
        try:
            body = json.dumps(_fuzz_json_fields(json.loads(fetch["body"]), rng))
        except (TypeError, ValueError):
            continue
        malformed_bodies = [
            f"[{body}]",
            f"{body} x",
            body * 2,
            f"{body},{body}",
            body.replace('"', "'"),
            "null",
            body[:-1],
        ]
        fetch["body"] = (
            rng.choice([*malformed_bodies, f" {body}\n", "{}"])
            if rng.random() < 0.1
            else body
        )


def write_fuzzed_copy(source_dir, output_dir, seed, rate=0.03):
    rng = random.Random(seed)
    source_tables = {
        name: pq.read_table(Path(source_dir) / f"{name}.parquet")
        for name in TABLE_SCHEMAS
    }
    tables = {name: table.to_pylist() for name, table in source_tables.items()}

    _add_duplicate_concept_names(tables, rng)
    _corrupt_json_bodies(tables["billing_document"], rng)
    for name in REQUIRED_COLUMNS:
        _corrupt_table(name, tables[name], source_tables[name].schema, rng, rate)
    bed_tags_field = (
        source_tables["care_location"]
        .schema.field("beds")
        .type.value_type.field("tags")
    )
    for bed in (
        bed for location in tables["care_location"] for bed in location["beds"]
    ):
        bed["tags"] = _corrupt_value(bed["tags"], bed_tags_field, rng, 0.1)
    _add_cycles(tables["obs"], "obs_id", "obs_group_id", rng)
    _add_cycles(tables["clinical_orders"], "order_id", "previous_order_id", rng)

    for name, key_columns in VERSIONED_TABLE_KEYS.items():
        deduplicated_rows = list(
            {
                tuple(row[column] for column in key_columns): row
                for row in tables[name]
            }.values()
        )
        tables[name] = deduplicated_rows + rng.sample(
            deduplicated_rows, len(deduplicated_rows) // 20
        )
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_tables[name].schema),
            Path(output_dir) / f"{name}.parquet",
        )
