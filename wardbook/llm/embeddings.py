"""Find near-duplicate embeddings by cosine similarity using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, cosine similarity c corresponds to a distance of sqrt(2 - 2c). Each hash quantises a Gaussian
projection, and each table's bucket key combines several hashes, so nearby vectors collide in some of the tables.
Candidate pairs are then verified with the exact cosine similarity in double precision.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, equal_null, explode

from wardbook.llm.arrays import splitmix64
from wardbook.llm.candidates import candidate_groups, compute_hamming_threshold
from wardbook.llm.linking import cluster_similar_rows

# Quantisation step width as a multiple of the distance threshold.
_BUCKET_WIDTH_FACTOR = 4
# Each table uses enough projections that a vector collides with about this many unrelated vectors.
_FALSE_POSITIVES_PER_BUCKET = 64
_SKETCH_BITS = 256
# Fraction of the false-negative budget allocated to the sketch filter.
_SKETCH_MISS_FRACTION = 0.05


@dataclass(frozen=True)
class CosineSimilarity:
    """Links vectors of the same dimension whose cosine similarity is at least `threshold`."""

    threshold: float
    width: float
    projections: int
    tables: int
    max_sketch_distance: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float
    ) -> CosineSimilarity:
        """Size an index for `num_vectors` rows so that a pair at the threshold is found with probability `recall`."""
        if not 0 < threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")
        distance = math.sqrt(2 - 2 * threshold)
        miss_rate = 1 - recall
        width = _BUCKET_WIDTH_FACTOR * distance
        p_near, p_far = (
            _collision_probability(d, width) for d in (distance, math.sqrt(2))
        )
        projections = math.ceil(
            math.log(max(num_vectors / _FALSE_POSITIVES_PER_BUCKET, 8), 1 / p_far)
        )
        tables = math.ceil(
            math.log(miss_rate * (1 - _SKETCH_MISS_FRACTION), 1 - p_near**projections)
        )
        p_flip = math.acos(threshold) / math.pi
        max_distance = compute_hamming_threshold(
            [1 - p_flip, p_flip], _SKETCH_BITS, miss_rate * _SKETCH_MISS_FRACTION
        )
        return cls(threshold, width, projections, tables, max_distance)

    def size(self, content: Column) -> Column:
        return 8 * array_size(content)

    def sign(self, contents: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a validity mask, sketches (sign bits of separate projections) and one bucket code per table."""
        lengths = contents.value_lengths().fill_null(0).to_numpy()
        can_link = np.zeros(len(contents), bool)
        sketches = np.zeros((len(contents), _SKETCH_BITS // 8), np.uint8)
        buckets = np.zeros((len(contents), self.tables), np.uint64)
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == length)
            vectors = _as_matrix(contents.take(rows))
            is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            rows = rows[is_valid]
            unit_vectors = _l2_normalise(vectors[is_valid])
            planes, directions, shifts, salts = _generate_hash_family(
                length, self.projections, self.tables
            )
            codes = salts
            for direction, shift in zip(directions, shifts):
                bins = np.floor(unit_vectors @ direction / self.width + shift).astype(
                    np.int64
                )
                codes = splitmix64(codes + bins.view(np.uint64))
            can_link[rows], sketches[rows], buckets[rows] = (
                True,
                np.packbits(unit_vectors @ planes > 0, axis=1),
                codes,
            )
        return can_link, sketches.view(np.uint64), buckets

    def candidate_groups(self, nodes: DataFrame) -> DataFrame:
        """Build candidate groups, shuffling only the sketch to each bucket rather than the full vector."""
        entries = nodes.select(explode("codes").alias("bucket"), "node", "sketch")
        return candidate_groups(entries, self.max_sketch_distance)

    def are_linked(
        self, contents: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        vectors = _as_matrix(contents)
        norms = np.linalg.norm(vectors, axis=1)
        return (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= self.threshold
        )

    def are_central(self, contents: pa.Array, is_reference: np.ndarray) -> np.ndarray:
        """Flag vectors within half the threshold angle of the reference centroid, with a margin for rounding."""
        unit_vectors = _l2_normalise(_as_matrix(contents))
        centroid = unit_vectors[is_reference].sum(axis=0)
        return (
            unit_vectors @ centroid
            > np.linalg.norm(centroid) * math.cos(math.acos(self.threshold) / 2) + 1e-9
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.99
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows, returning `vec_id`, `n_links`, `component_id` and `kept` for each.

    Pairs below the threshold are never linked. A pair at the threshold is found with probability at least
    `recall`, and more similar pairs with higher probability. `component_id` is the minimum id in the connected
    component, and rows with that id are marked `kept`.

    Null, empty or zero vectors, and those containing null or non-finite values, are never linked; nor are vectors
    of different dimensions. Identical vectors and duplicate rows are linked to each other. `component_id` is null
    only if every id in the component is null. Other columns are ignored, and empty input returns no rows.
    """
    df = embeddings.select(
        col("vec_id").cast("bigint").alias("id"), col("embedding").alias("content")
    )
    clustered = cluster_similar_rows(
        df, CosineSimilarity.sized_for(df.count(), threshold, recall)
    )
    return clustered.select(
        col("key.id").alias("vec_id"),
        "n_links",
        col("class_id").alias("component_id"),
        equal_null("key.id", "class_id").alias("kept"),
    )


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points `distance` apart collide in one quantised projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


@lru_cache(maxsize=4)
def _generate_hash_family(
    length: int, projections: int, tables: int
) -> tuple[np.ndarray, ...]:
    """Generate sketch hyperplanes, directions, shifts and table salts, seeded by `length` so all tasks agree."""
    rng = np.random.default_rng(length)
    return (
        rng.normal(size=(length, _SKETCH_BITS)),
        rng.normal(size=(projections, length, tables)),
        rng.uniform(size=(projections, tables)),
        rng.integers(1 << 64, size=tables, dtype=np.uint64),
    )


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert to a float64 matrix with NaN for nulls, scaling rows by powers of two to keep squares in range."""
    matrix = (
        vectors.flatten()
        .cast(pa.float64())
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
