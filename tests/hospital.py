"""Build small hospital datasets row by row for tests. All people and records are synthetic."""

import itertools
from collections import defaultdict
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardbook import Period, Records
from wardbook.jobs import get_all_jobs
from wardbook.sources.schemas import TABLE_SCHEMAS, get_schema

JANUARY = Period.month(2019, 1)
DEFAULT_DATETIME = "2019-01-10 09:00"


def _coerce_value(value, data_type):
    """Recursively parse ISO strings in date and timestamp fields. `voided` and `preferred` default to False."""
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        with_defaults = {"voided": False, "preferred": False} | value
        return {
            field.name: _coerce_value(with_defaults.get(field.name), field.type)
            for field in data_type
        }
    if pa.types.is_list(data_type):
        return [_coerce_value(element, data_type.value_type) for element in value]
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value


class Hospital:
    """Test data builder. Methods add a row with defaults for required columns and return its id (1-based)."""

    def __init__(self, spark, folder):
        self.spark = spark
        self._folder = folder
        self._rows = defaultdict(list)
        self._copies = itertools.count()

    def add(self, table, **columns):
        column_names = get_schema(table).names
        assert set(columns) <= set(column_names), set(columns) - set(column_names)
        row = {column_names[0]: len(self._rows[table]) + 1} | columns
        self._rows[table].append(row)
        return row[column_names[0]]

    def row(self, table, row_id):
        """Return the stored row, which tests may modify in place, or an empty dict if there is none."""
        return next(
            (row for row in self._rows[table] if next(iter(row.values())) == row_id), {}
        )

    def concept(self, name, **columns):
        """Upsert a concept by exact name and return its id."""
        for row in self._rows["concept"]:
            if row["full_name"] == name:
                row.update(columns)
                return row["concept_id"]
        defaults = {
            "class_name": "Misc",
            "datatype": "N/A",
            "retired": False,
            "member_of": [],
        }
        return self.add("concept", full_name=name, **defaults | columns)

    def person(self, **columns):
        person_number = len(self._rows["person"]) + 1
        defaults = {
            "uuid": f"person-{person_number}",
            "gender": "F",
            "birthdate": "1990-06-15",
            "dead": False,
            "date_created": "2018-01-01",
            "names": [
                {
                    "given_name": "Test",
                    "middle_name": "T",
                    "family_name": f"Person{person_number}",
                }
            ],
            "identifiers": [{"identifier": f"P{person_number}"}],
            "addresses": [],
            "attributes": [],
            "conditions": [],
        }
        return self.add("person", **defaults | columns)

    def visit(self, patient, visit_type="OPD", started=DEFAULT_DATETIME, **columns):
        defaults = {"uuid": f"visit-{len(self._rows['visit']) + 1}", "attributes": []}
        return self.add(
            "visit",
            patient_id=patient,
            visit_type=visit_type,
            date_started=started,
            **defaults | columns,
        )

    def encounter(self, visit, encounter_type="Consultation", at=None, **columns):
        visit_row = self.row("visit", visit)
        at = at or visit_row.get("date_started", DEFAULT_DATETIME)
        defaults = {
            "patient_id": visit_row.get("patient_id", 1),
            "date_created": at,
            "providers": [],
            "bed_stays": [],
        }
        fields = {
            "visit_id": visit,
            "encounter_type": encounter_type,
            "encounter_datetime": at,
        }
        return self.add("encounter", **fields | defaults | columns)

    def contact(self, patient=None, visit_type="OPD", at=DEFAULT_DATETIME, **columns):
        """Add a consultation in a new visit, creating a patient unless one is given."""
        return self.encounter(
            self.visit(patient or self.person(), visit_type, at), **columns
        )

    def obs(
        self,
        encounter,
        question,
        value=None,
        *,
        answer=None,
        group=None,
        at=None,
        **columns,
    ):
        """Add an observation. `value` is numeric or text, and `answer` is the concept name of a coded value."""
        encounter_row = self.row("encounter", encounter)
        at = at or encounter_row.get("encounter_datetime", DEFAULT_DATETIME)
        defaults = {
            "person_id": encounter_row.get("patient_id", 1),
            "encounter_id": encounter,
            "concept_id": self.concept(question),
            "obs_group_id": group,
            "obs_datetime": at,
            "date_created": at,
            "value_coded": self.concept(answer) if answer else None,
            "value_text" if isinstance(value, str) else "value_numeric": value,
        }
        return self.add("obs", **defaults | columns)

    def diagnosis(self, encounter, name, certainty="Confirmed"):
        """Add a diagnosis obs group and return the id of its parent obs."""
        self.concept(name, class_name="Diagnosis")
        parent_obs_id = self.obs(encounter, "Visit Diagnoses")
        self.obs(encounter, "Coded Diagnosis", answer=name, group=parent_obs_id)
        self.obs(
            encounter, "Diagnosis Certainty", answer=certainty, group=parent_obs_id
        )
        return parent_obs_id

    def order(
        self,
        encounter,
        concept_name,
        order_type,
        action="NEW",
        previous=None,
        **columns,
    ):
        encounter_row = self.row("encounter", encounter)
        defaults = {
            "uuid": f"order-{len(self._rows['clinical_orders']) + 1}",
            "patient_id": encounter_row.get("patient_id", 1),
            "encounter_id": encounter,
            "concept_id": self.concept(concept_name),
            "order_type": order_type,
            "order_action": action,
            "previous_order_id": previous,
            "date_created": encounter_row.get("encounter_datetime", DEFAULT_DATETIME),
        }
        return self.add("clinical_orders", **defaults | columns)

    def prescription(self, encounter, name, start, end=None, **drug):
        return self.order(
            encounter,
            name,
            "Drug Order",
            drug={"name": name, "start_date": start, "end_date": end} | drug,
        )

    def enrollment(self, patient, program, enrolled, completed=None, **columns):
        fields = {
            "patient_id": patient,
            "program": program,
            "date_enrolled": enrolled,
            "date_completed": completed,
        }
        return self.add(
            "patient_program", **fields | {"states": [], "attributes": []} | columns
        )

    def result(self, test, value, saved=DEFAULT_DATETIME, **columns):
        defaults = {
            "patient_id": 1,
            "accession_id": 1,
            "accession_time": DEFAULT_DATETIME,
        }
        return self.add(
            "lab_result",
            concept_id=self.concept(test),
            value=value,
            lastupdated=saved,
            **defaults | columns,
        )

    def location(self, name, **columns):
        return self.add(
            "care_location", name=name, **{"tags": [], "beds": []} | columns
        )

    def data_dir(self):
        """Write a Parquet snapshot of all tables to a new directory and return its path."""
        snapshot_dir = self._folder / f"tables-{next(self._copies)}"
        snapshot_dir.mkdir()
        for table in TABLE_SCHEMAS:
            schema = to_arrow_schema(get_schema(table))
            typed_rows = [
                _coerce_value(row, pa.struct(schema)) for row in self._rows[table]
            ]
            pq.write_table(
                pa.Table.from_pylist(typed_rows, schema),
                snapshot_dir / f"{table}.parquet",
            )
        return str(snapshot_dir)

    def records(self):
        return Records(self.spark, self.data_dir())

    def run(self, job, **options):
        return get_all_jobs()[job](self.spark, self.data_dir(), **options)
