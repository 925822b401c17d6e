"""Language identification using a bidirectional GRU over the bytes of lowercased text.

Texts are split into consecutive segments so that texts of any length can be batched together. The model
predicts language probabilities for every byte and averages them over the document.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from wardbook.llm import gru
from wardbook.llm.arrays import (
    to_flat_bytes,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
)
from wardbook.llm.batches import Columns, map_texts
from wardbook.llm.tables import ensure_min_partitions, select_id_and_text

UNDETERMINED = "und"
SEGMENT_BYTES = 64

_EXCERPT_CHARACTERS = 512
_SEGMENTS_PER_STEP = 96
# Segments per batch, chosen so that the network's working arrays fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 768


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and trained GRU weights. Takes 50 KB at 8 units, regardless of corpus size."""

    languages: tuple[str, ...]
    weights: gru.Weights

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        probabilities = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            probabilities[:, 1:] = self._pooled(texts) * _has_letter(texts)[:, None]
        labels = np.array([UNDETERMINED, *self.languages], object)
        return labels[probabilities.argmax(axis=1)], probabilities.max(axis=1).clip(
            max=1
        )

    def _pooled(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_flat_bytes(pc.utf8_lower(texts))
        segment_counts = -(-np.diff(offsets) // SEGMENT_BYTES)
        text_ids = offsets_to_run_ids(lengths_to_offsets(segment_counts))
        starts = offsets[text_ids] + ranges(0, segment_counts) * SEGMENT_BYTES
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            symbols = _extract_segments(
                data, starts[batch], offsets[text_ids[batch] + 1]
            )
            np.add.at(
                sums,
                text_ids[batch],
                gru.predict_position_probabilities(self.weights, symbols).sum(axis=0).T,
            )
        return sums / np.diff(offsets).clip(min=1)[:, None]


def train_language_model(
    labelled: DataFrame,
    rows_per_language: int = 1000,
    sample_rows: int = 20_000,
    units: int | None = None,
    steps: int = 200,
    learning_rate: float = 0.03,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns for `steps` steps of backpropagation through time.

    Samples about `rows_per_language` rows per language, up to `sample_rows` in total, and uses one excerpt of each.
    Sampling hashes `doc_id` and text across the whole table, so the same rows always produce the same model.
    `units` is the hidden size per direction. It defaults to two per language, clamped between 8 and 128.
    Rows with a null language or no letters are ignored. If no rows remain, the model has no languages.
    """
    row_hash = xxhash64("doc_id", "text")
    start = (
        pmod(row_hash, greatest(length("text") - _EXCERPT_CHARACTERS + 1, lit(1))) + 1
    )
    excerpt = substring("text", start.cast("int"), _EXCERPT_CHARACTERS)
    valid_docs = labelled.where(isnotnull("lang") & col("text").rlike(r"\p{L}")).select(
        "doc_id", "text", "lang"
    )
    language_counts = (
        valid_docs.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(sample_rows)
    )
    # Approximate each row's rank within its language from the hash, to avoid sorting a language in a single task.
    approx_rank = (row_hash / 2.0**64 + 0.5) * col("count")
    sample = (
        valid_docs.join(broadcast(language_counts), "lang")
        .where(approx_rank < rows_per_language)
        .select(
            approx_rank.alias("place"),
            col("lang").cast("string"),
            excerpt.alias("excerpt"),
        )
        .distinct()
        .orderBy("place", "lang")
        .limit(sample_rows)
        .collect()
    )
    languages, labels = np.unique(
        np.array([row.lang for row in sample], object), return_inverse=True
    )
    rng = np.random.default_rng(0)
    weights = gru.init_weights(
        units or min(max(2 * len(languages), 8), 128), len(languages), rng
    )
    if sample:
        excerpts = pc.utf8_lower(pa.array([row.excerpt for row in sample]))
        gru.train(
            weights, _iter_training_batches(excerpts, labels, rng), steps, learning_rate
        )
    return LanguageModel(tuple(languages), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and its probability `score` for each row, based only on the row's full text.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model has no
    languages. Ties are broken alphabetically by language. Null and duplicate ids get no special handling,
    other columns are ignored, and empty input returns no rows.
    """

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], *model.predict(batch["text"])

    return map_texts(
        ensure_min_partitions(select_id_and_text(docs)),
        predict_batch,
        "doc_id bigint, lang_pred string, score double",
    )


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter to rows whose predicted language is in `languages` (default: any) and scores at least `min_score`.

    The default threshold accepts text split evenly between two languages. Texts that are null or have no
    letters are dropped. If the model has no languages, all other texts are kept.
    """

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        if not model.languages:
            return batch.filter(_has_letter(batch["text"])).columns
        predicted, scores = model.predict(batch["text"])
        is_allowed = np.isin(
            predicted, list(model.languages if languages is None else languages)
        )
        return batch.filter(is_allowed & (scores >= min_score)).columns

    return map_texts(ensure_min_partitions(docs), filter_batch, docs.schema)


def _iter_training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of segments at random offsets. Segments near an excerpt's end are short, as at inference."""
    data, offsets = to_flat_bytes(excerpts)
    while True:
        indices = rng.integers(len(labels), size=_SEGMENTS_PER_STEP)
        starts = rng.integers(offsets[indices], offsets[indices + 1])
        yield _extract_segments(data, starts, offsets[indices + 1]), labels[indices]


def _extract_segments(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(SEGMENT_BYTES)[:, None]
    return np.where(
        positions < text_ends, data.take(positions, mode="clip"), np.intp(gru.PADDING)
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
