"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016).

Masking an entity is not enough if it can be inferred from other terms. This risk is estimated from the corpus:

    disclosure(term, entity) = PMI(entity; term) / IC(entity)
                             = log(p(entity | term) / p(entity)) / log(1 / p(entity))

is the fraction of the entity's information content that the term reveals. It is 1 if the term never occurs
without the entity, and 0 if they are independent. Probabilities are relative document frequencies, and a term is
a case-insensitive alphanumeric run. In documents that mention an entity, terms whose disclosure score reaches a
threshold are generalised or removed. Documents with no entity mentions are left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    collect_list,
    count,
    explode,
    first,
    log,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from wardbook.llm.arrays import offsets_to_run_ids
from wardbook.llm.batches import Columns, map_texts
from wardbook.llm.identifiers import PREFILTER_PATTERN, Mention, find_identifiers
from wardbook.llm.tables import (
    row_key,
    ensure_min_partitions,
    materialize_lookup,
    select_id_and_text,
    unique_column_name,
)
from wardbook.llm.words import split_words
from wardbook.operators.joins import join_aggregate
from wardbook.sources.scratch import materialize

_DOC_ENTITIES_SCHEMA = (
    "key struct<id: bigint, hash: bigint>, entities array<string>, terms array<bigint>"
)
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, replacement: string>>"
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Disclosure thresholds and the phrases to redact in addition to direct identifiers.

    `protected` phrases, such as diagnoses, are masked like identifiers. A term scoring at least `generalise_at`
    is replaced by its entry in `broader_terms` (lower-case keys), falling back to [NUMBER], [NAME] or [WORD].
    A term scoring at least `remove_at` is removed. A term and an entity must co-occur in at least `min_support`
    distinct texts, since a single co-occurrence would give any rare word a spuriously high score.
    """

    generalise_at: float = 0.9
    remove_at: float = 0.99
    min_support: int = 3
    protected: Sequence[str] = ()
    broader_terms: Mapping[str, str] = field(default_factory=dict)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    replacement: str


def find_personal_data(
    docs_df: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return `doc_id` and redaction `spans` of (`kind`, `start`, `end`, `replacement`) for each input row.

    Offsets are in code points, end exclusive. Spans are sorted by start and then by kind: email, ip, card, phone,
    protected, term. Entity spans of different kinds may overlap, but term spans never overlap them.

    Null or empty text has no spans. Rows with null or duplicate ids are processed normally, and every row
    contributes to the probabilities. Other columns are ignored, and empty input returns no rows.
    """

    def find_spans(batch: pa.RecordBatch) -> Columns:
        spans_by_row = dict(
            _iter_redaction_spans(batch["text"], batch["revealing"], policy)
        )
        return batch["doc_id"], [spans_by_row.get(row, []) for row in range(len(batch))]

    annotated_df = _with_revealing_terms(
        select_id_and_text(docs_df), "revealing", policy
    )
    return map_texts(annotated_df, find_spans, f"doc_id bigint, spans {_SPANS_SCHEMA}")


def sanitise(
    docs_df: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """Redact the spans from `find_personal_data` in `text`, preserving all rows, columns and null texts.

    For modified rows, `length_column` is set to the new text length in code points.
    """
    revealing_col = unique_column_name(docs_df, "revealing")
    column_names = docs_df.columns

    def redact_batch(batch: pa.RecordBatch) -> Columns:
        spans_by_row = dict(
            _iter_redaction_spans(batch["text"], batch[revealing_col], policy)
        )
        is_changed = np.isin(np.arange(len(batch)), list(spans_by_row))
        redacted_texts = [
            _replace(batch["text"][row].as_py(), spans)
            for row, spans in spans_by_row.items()
        ]
        updates = {
            "text": redacted_texts,
            length_column: [len(text) for text in redacted_texts],
        }
        return [
            (
                pc.replace_with_mask(col, is_changed, pa.array(updates[name], col.type))
                if name in updates
                else col
            )
            for name, col in zip(column_names, batch.columns)
        ]

    return map_texts(
        _with_revealing_terms(docs_df, revealing_col, policy),
        redact_batch,
        docs_df.schema,
    )


def _with_revealing_terms(
    docs_df: DataFrame, output_col: str, policy: RedactionPolicy
) -> DataFrame:
    """Add an array column of (`term`, `disclosure`) for terms that reach a threshold, or null if none do."""
    texts_df = ensure_min_partitions(select_id_and_text(docs_df))
    doc_entities_df = materialize(_extract_entities_and_terms(texts_df, policy))
    key_col = unique_column_name(docs_df, "row_key")
    keys_df = doc_entities_df.select("key", F.col("key.hash").alias("text"))
    lookup_df = join_aggregate(
        keys_df,
        _find_revealing_terms(texts_df, doc_entities_df, policy),
        "text",
        "inner",
    )
    lookup_df = lookup_df.select(
        F.col("key").alias(key_col), F.col("revealing").alias(output_col)
    ).dropDuplicates([key_col])
    lookup_df = materialize_lookup(lookup_df, 4 * size(output_col) + 2)
    return (
        ensure_min_partitions(docs_df)
        .join(lookup_df, row_key() == F.col(key_col), "left")
        .drop(key_col)
    )


def _extract_entities_and_terms(
    texts_df: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the distinct entity and term hashes of each document that mentions an entity."""

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        matches = list(_iter_mentions(batch["text"], policy))
        words = split_words([text for _, text, _ in matches], str.isalnum)
        terms = pa.ListArray.from_arrays(words.offsets, words.hashes.view(np.int64))
        entities = [
            [f"{mention.kind}:{mention.value}" for mention in mentions]
            for _, _, mentions in matches
        ]
        return (
            batch["key"].take(np.array([row for row, _, _ in matches], np.int64)),
            entities,
            terms,
        )

    extracted_df = map_texts(
        texts_df.select(row_key().alias("key"), "text"),
        extract_batch,
        _DOC_ENTITIES_SCHEMA,
    )
    entity_hashes = transform("entities", lambda entity: xxhash64(entity))
    return extracted_df.withColumns(
        {"entities": array_distinct(entity_hashes), "terms": array_distinct("terms")}
    )


def _find_revealing_terms(
    texts_df: DataFrame, doc_entities_df: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the `revealing` terms for each `text` hash, omitting texts that have none."""
    distinct_texts_df = doc_entities_df.groupBy(F.col("key.hash").alias("text")).agg(
        count("*").alias("copies"),
        first("entities").alias("entities"),
        first("terms").alias("terms"),
    )
    mentions_df = distinct_texts_df.select(
        "text", "copies", explode("entities").alias("entity")
    )
    support = count("*").alias("support")
    has_min_support = F.col("support") >= policy.min_support
    # Merge entities that occur in the same set of texts, such as entries in a duplicated directory, into one subject.
    subjects_df = mentions_df.groupBy("entity").agg(
        bit_xor("text").alias("subject"), F.sum("copies").alias("with_subject"), support
    )
    mentions_df = join_aggregate(
        mentions_df, subjects_df.where(has_min_support), "entity", "inner"
    )
    mentions_df = mentions_df.select("text", "subject", "with_subject").distinct()
    contexts_df = materialize(
        mentions_df.join(distinct_texts_df.drop("entities"), "text")
    )
    contexts_df = contexts_df.withColumn("term", explode("terms")).drop("terms")
    pairs_df = contexts_df.groupBy("subject", "with_subject", "term").agg(
        F.sum("copies").alias("with_both"), support
    )
    pairs_df = materialize(pairs_df.where(has_min_support))

    prior = F.col("with_subject") / max(1, texts_df.count())
    disclosure = try_divide(
        log(F.col("with_both") / F.col("with_term") / prior), log(1 / prior)
    )
    revealing_df = (
        join_aggregate(
            pairs_df, _compute_document_frequencies(texts_df), "term", "inner"
        )
        .select("subject", "term", disclosure.alias("disclosure"))
        .where(F.col("disclosure") >= min(policy.generalise_at, policy.remove_at))
    )
    return (
        contexts_df.join(materialize_lookup(revealing_df, 3), ["subject", "term"])
        .groupBy("text", "term")
        .agg(F.max("disclosure").alias("disclosure"))
        .groupBy("text")
        .agg(collect_list(struct("term", "disclosure")).alias("revealing"))
    )


def _compute_document_frequencies(texts_df: DataFrame) -> DataFrame:
    """Count the documents containing each term. Each task shuffles one partial count per distinct term."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"].to_pylist(), str.isalnum)
        occurrences = pa.table(
            {
                "term": words.hashes.view(np.int64),
                "text": offsets_to_run_ids(words.offsets),
            }
        )
        counts = occurrences.group_by("term", use_threads=False).aggregate(
            [("text", "count_distinct")]
        )
        return (
            counts["term"].combine_chunks(),
            counts["text_count_distinct"].combine_chunks(),
        )

    partial_counts_df = map_texts(
        texts_df.select("text"), count_batch, "term bigint, documents bigint"
    )
    return partial_counts_df.groupBy("term").agg(F.sum("documents").alias("with_term"))


def _iter_mentions(
    texts: pa.Array, policy: RedactionPolicy
) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield (row index, text, mentions) for each text with at least one entity mention."""
    alternatives = "|".join(
        map(re.escape, sorted(filter(None, policy.protected), key=len, reverse=True))
    )
    pattern = re.compile(rf"(?<![^\W_])(?:{alternatives})(?![^\W_])", re.IGNORECASE)
    is_candidate = (
        texts.is_valid()
        if alternatives
        else pc.match_substring_regex(texts, PREFILTER_PATTERN)
    )
    for row in pc.indices_nonzero(is_candidate).to_pylist():
        text = texts[row].as_py()
        mentions = list(find_identifiers(text))
        if alternatives:
            mentions += [
                Mention("protected", *match.span(), match[0].lower())
                for match in pattern.finditer(text)
            ]
        if mentions:
            yield row, text, mentions


def _iter_redaction_spans(
    texts: pa.Array, revealing_terms: pa.Array, policy: RedactionPolicy
) -> Iterator[tuple[int, list[Span]]]:
    for row, text, mentions in _iter_mentions(texts, policy):
        spans = [
            Span(kind, start, end, f"[{kind.upper()}]")
            for kind, start, end, _ in mentions
        ]
        if revealing_terms[row].is_valid:
            scores = {
                entry["term"]: entry["disclosure"]
                for entry in revealing_terms[row].as_py()
            }
            spans += _find_term_spans(text, spans, scores, policy)
        yield row, sorted(spans, key=lambda span: span.start)


def _find_term_spans(
    text: str,
    masked_spans: list[Span],
    scores: Mapping[int, float],
    policy: RedactionPolicy,
) -> list[Span]:
    is_masked = np.zeros(len(text), bool)
    for span in masked_spans:
        is_masked[span.start : span.end] = True
    words = split_words([text], str.isalnum)
    spans = []
    for term, start, end in zip(
        words.hashes.view(np.int64).tolist(), words.starts.tolist(), words.ends.tolist()
    ):
        if term in scores and not is_masked[start:end].any():
            should_remove = scores[term] >= policy.remove_at
            spans.append(
                Span(
                    "term",
                    start,
                    end,
                    "" if should_remove else _generalise(text[start:end], policy),
                )
            )
    return spans


def _generalise(term: str, policy: RedactionPolicy) -> str:
    placeholder = (
        "[NUMBER]" if term.isdigit() else "[NAME]" if term.istitle() else "[WORD]"
    )
    return policy.broader_terms.get(term.lower(), placeholder)


def _replace(text: str, spans: list[Span]) -> str:
    """Apply span replacements, skipping spans that are fully covered by earlier ones."""
    parts, cursor = [], 0
    for span in spans:
        if span.end > cursor:
            parts += [text[cursor : span.start], span.replacement]
            cursor = span.end
    return "".join([*parts, text[cursor:]])
