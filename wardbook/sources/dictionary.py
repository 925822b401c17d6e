"""The concept dictionary: the questions, answers, diagnoses, tests, drugs and sets that records reference.

Reports refer to concepts by name, while records store their ids. A name matches every concept with that full
name, case-insensitively and including retired concepts. The dictionary does not grow with the records, so the
names, sets and classes a report needs are resolved up front into `IN (...)` filters, which are pushed down to
the Parquet scan. A join is only needed to add the name of a row's question or answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exists, expr, lit, lower, when

from wardbook.functions.columns import ColumnLike, alias_columns, as_list

# The datatype of a question that groups other questions and has no value of its own.
_NO_VALUE = "N/A"


def display_name(prefer_short: bool = True) -> Column:
    """Return a concept's short name if preferred and not null, otherwise its full name."""
    return coalesce("short_name", "full_name") if prefer_short else col("full_name")


class ConceptDictionary:
    """Concept lookups and filters. `vocabulary` maps the names used in reports to site-specific names."""

    def __init__(
        self,
        concepts: DataFrame,
        apply_join_hint: Callable[[DataFrame], DataFrame],
        vocabulary: Mapping[str, str],
    ) -> None:
        self._concepts = concepts
        self._for_join = apply_join_hint
        self._vocabulary = {
            name.lower(): site_name.lower() for name, site_name in vocabulary.items()
        }
        self._ids: dict[str, list[int]] = {}
        self._groups: set[str] = set()

    def _as_stored(self, name: str) -> str:
        return self._vocabulary.get(name.lower(), name.lower())

    def is_named(self, *names: str) -> Column:
        """Return a predicate matching concepts with one of these full names."""
        return lower("full_name").isin([self._as_stored(name) for name in names])

    def is_member_of(self, set_name: str) -> Column:
        """Return a predicate matching direct members of the concept set."""
        return exists(
            "member_of", lambda parent: lower(parent) == self._as_stored(set_name)
        )

    def is_listed(self, names: Sequence[str], set_name: str | None) -> Column:
        """Return a predicate matching the named concepts, plus direct members of `set_name` if given."""
        is_named = self.is_named(*as_list(names))
        return is_named | self.is_member_of(set_name) if set_name else is_named

    def look_up(self, names: Iterable[str]) -> list[int]:
        """Return the ids of the named concepts. Results are cached, so batch all names into one call."""
        requested_names = {self._as_stored(name) for name in names}
        if uncached_names := sorted(requested_names - self._ids.keys()):
            lookup_df = self._concepts.select(
                lower("full_name").alias("name"), "concept_id", "datatype"
            )
            matches = lookup_df.where(col("name").isin(uncached_names)).collect()
            self._groups.update(
                concept.name for concept in matches if concept.datatype == _NO_VALUE
            )
            for name in uncached_names:
                self._ids[name] = [
                    concept.concept_id for concept in matches if concept.name == name
                ]
        return sorted(
            concept_id for name in requested_names for concept_id in self._ids[name]
        )

    def groups_among(self, questions: Sequence[str]) -> list[str]:
        """Return the questions that are grouping concepts."""
        self.look_up(questions)
        return [
            question
            for question in questions
            if self._as_stored(question) in self._groups
        ]

    def points_to(self, key: str, condition: Column) -> Column:
        """Return a pushdown predicate for rows whose `key` references a concept matching `condition`."""
        ids = [
            f"{concept_id}L"
            for (concept_id,) in self._concepts.where(condition)
            .select("concept_id")
            .collect()
        ]
        return expr(f"{key} IN ({', '.join(ids)})") if ids else lit(False)

    def asks(self, *questions: str) -> Column:
        """Return a predicate for rows whose `concept_id` is one of these questions, tests or orderable items."""
        return col("concept_id").isin(self.look_up(questions))

    def answers(self, *answers: str) -> Column:
        """Return a predicate for observations whose coded value is one of these answers."""
        return col("value_coded").isin(self.look_up(answers))

    def spelled(self, key: str, names: Sequence[str]) -> Column:
        """Map the concept id in `key` to the matching entry of `names`, preserving the caller's spelling."""
        names = as_list(names)
        self.look_up(names)
        cases = [when(col(key).isin(self.look_up([name])), name) for name in names]
        return coalesce(*cases, lit(None).cast("string"))

    def keep(self, df: DataFrame, key: str, condition: Column) -> DataFrame:
        """Filter to rows whose `key` references a concept matching `condition`."""
        return df.where(self.points_to(key, condition))

    def describe(
        self,
        df: DataFrame,
        key: str,
        *,
        where: Column | None = None,
        how: str = "left",
        **columns: ColumnLike,
    ) -> DataFrame:
        """Join to the dictionary on `key` to add concept columns, e.g. `answer="full_name"`."""
        concepts = self._concepts if where is None else self._concepts.where(where)
        lookup_df = concepts.select(
            col("concept_id").alias(key), *alias_columns(columns)
        )
        return df.join(self._for_join(lookup_df), key, how)
