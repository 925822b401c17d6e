"""Test the Jaccard and cosine similarity joins against brute force, and their cost on large clusters."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, lower

from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    brute_force_components,
    documents,
    with_ids,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.physical_plans import recording_written_plans, find_unscalable_operators
from wardbook.llm import candidates, linking, tiles
from wardbook.llm.components import connected_components
from wardbook.llm.embeddings import CosineSimilarity, find_near_duplicate_vectors
from wardbook.llm.jaccard import (
    ShingleSimilarity,
    drop_near_duplicates,
    cluster_near_duplicates,
)

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def replace_random_words(text, num_replacements, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{rng.random()}"
    return " ".join(words)


def expected_text_components(input_rows):
    word_lists = [(text or "").lower().split() for _, text in input_rows]
    shingle_sets = [
        {hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]

    def is_linked(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    return brute_force_components([doc_id for doc_id, _ in input_rows], is_linked)


def make_vector_at_cosine(vector, cosine, rng):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.fixture
def meeting_rows(monkeypatch):
    """Record the row count of each `arrange_meetings` result: bucket screening first, then group verification."""
    row_counts = []

    def arrange_and_count(*args):
        arranged_df = tiles.arrange_meetings(*args)
        row_counts.append(arranged_df.count())
        return arranged_df

    for module in (candidates, linking):
        monkeypatch.setattr(module, "arrange_meetings", arrange_and_count)
    return row_counts


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 400)),
        (600, 601),
        (601, 600),
        (7, 7),
    ]
    expected = [
        *((node, 0) for node in chain),
        *((node, 300) for node in [*range(300, 400), 500]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    assert_same_rows(components_df.collect(), [*expected, (600, 600), (601, 600)])


def test_text_clusters_and_link_counts_match_brute_force(spark, small_dir):
    base_text = generate_text(150, "base")
    passage = generate_text(60, "passage")
    words = generate_text(400, "chain").split()
    texts = [
        *(text for (text,) in read_sample_rows(small_dir, "documents", "text")),
        *(replace_random_words(base_text, seed % 5, seed) for seed in range(380)),
        *(f"{passage} {generate_text(seed % 25, seed)}" for seed in range(100)),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 10)),
        # Sharing 4 of 5 shingles is exactly at the Jaccard threshold; sharing 3 of 4 is below it.
        *(
            "a b c d e f g h i",
            "A  b\nc d e f g h",
            "a b c d e f g",
            "two words",
            "TWO words",
            None,
            "",
        ),
    ]
    input_rows = with_edge_case_rows(with_ids(texts))
    with recording_written_plans() as plans:
        clusters_df = cluster_near_duplicates(
            documents(spark, input_rows, clashing=True)
        )
    assert_same_rows(clusters_df.collect(), expected_text_components(input_rows))
    assert not find_unscalable_operators(plans)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text = generate_text(60, 1)
    retained_rows = [(1, text), (None, "no id"), (7, None), (7, None), (8, " ")]
    duplicate_rows = [(1, text), (None, text), (2, f"{text} tail"), (None, "no id")]
    docs = documents(
        spark,
        [*retained_rows, *duplicate_rows, (5, "same id"), (5, "SAME ID")],
        clashing=True,
    )
    deduplicated_df = drop_near_duplicates(docs).withColumn("text", lower("text"))
    assert rows(deduplicated_df) == rows(
        documents(spark, [*retained_rows, (5, "same id")], clashing=True)
    )


def test_large_near_duplicate_cluster_has_linear_cost(spark, meeting_rows):
    docs = spark.range(20_000).select(
        col("id").alias("doc_id"), concat(lit(generate_text(80, 1)), "id").alias("text")
    )
    assert rows(
        cluster_near_duplicates(docs).groupBy("class_id", "n_links").count()
    ) == [(0, 19_999, 20_000)]
    num_screened, num_verified = meeting_rows
    num_leaves = 20_000 * ShingleSimilarity().trees
    assert num_screened < num_leaves / 10 and num_verified == 0


def test_lsh_forest_uses_longest_prefixes_that_meet_target_recall():
    for recall in (0.9, 0.9999, 0.999999):
        lengths = np.array(ShingleSimilarity(recall=recall, trees=16).prefix_lengths())
        assert np.prod(1 - 0.8**lengths) <= (1 - recall) / 2
        lengths[lengths.argmin()] += 1
        assert np.prod(1 - 0.8**lengths) > (1 - recall) / 2
    with pytest.raises(ValueError, match="cannot reach"):
        ShingleSimilarity(threshold=0.1, trees=4).prefix_lengths()


def test_signature_agreement_estimates_jaccard_similarity():
    texts = [
        " ".join(generate_text(104, seed).split()[:length])
        for seed in range(200)
        for length in (104, 84)
    ]
    signatures = ShingleSimilarity().sign(pa.array(texts))[2].view(np.uint8)
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(
        0.8, abs=0.01
    ) and agreement.std() == pytest.approx(0.025, abs=0.005)


def test_vector_join_meets_recall_at_threshold_without_false_positives(spark):
    rng, vectors = np.random.default_rng(1), []
    for cosine in [0.9001] * 600 + [0.8999] * 300:
        vectors.append(rng.normal(size=64))
        vectors.append(7 * make_vector_at_cosine(vectors[-1], cosine, rng))
    actual = rows(
        find_near_duplicate_vectors(
            spark.createDataFrame(
                with_ids(v.tolist() for v in vectors), EMBEDDING_SCHEMA
            )
        )
    )
    assert (
        np.mean(
            [row[1:] == (1, row[0] // 2 * 2, row[0] % 2 == 0) for row in actual[:1200]]
        )
        > 0.97
    )
    assert actual[1200:] == [(vec_id, 0, vec_id, True) for vec_id in range(1200, 1800)]


def test_dense_cluster_and_edge_case_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=32)
    vectors = np.array(
        [
            make_vector_at_cosine(centre, cosine, rng)
            for cosine in np.linspace(0.88, 1, 400)
        ]
    )
    vectors = np.concatenate(
        [vectors, vectors[[0, 399, 399]], rng.normal(size=(100, 32))]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    expected = brute_force_components(
        range(len(vectors)), lambda i, j: cosines[i, j] >= 0.9
    )

    singletons = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None, 2.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2 + [[1.0, 2.0, 0.0]]
    collinear_rows = [
        (700, [1.0, 2.0]),
        (700, [1.0, 2.0]),
        (701, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    expected += [(vec_id, vec_id, 0) for vec_id in range(600, 613)] + [
        (vec_id, 700, 3) for vec_id, _ in collinear_rows
    ]
    df = spark.createDataFrame(
        [
            *with_ids(vectors.tolist()),
            *enumerate(singletons, start=600),
            *collinear_rows,
        ],
        EMBEDDING_SCHEMA,
    )
    result_df = find_near_duplicate_vectors(
        df.selectExpr("*", "1 AS id", "2 AS kept", "3 AS content"), recall=1 - 1e-7
    )
    assert_same_rows(rows(result_df, "vec_id", "component_id", "n_links"), expected)


def test_lsh_index_grows_with_vector_count():
    small, large = (
        CosineSimilarity.sized_for(num_vectors, 0.9, 0.99)
        for num_vectors in (10**4, 10**8)
    )
    assert small.projections < large.projections and small.tables < large.tables < 400


def test_handles_empty_vector_table(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], EMBEDDING_SCHEMA)
        ).collect()
        == []
    )
