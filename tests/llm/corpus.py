"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

import random

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "?!… ***",
    "  two  spaces\tand\r\na break \n ",
    "It's<|endoftext|> <s>marked</s> <|startoftext|>, isn't it?!",
    "İstanbul ΟΔΟΣ straße é ́ ﬁn ▁ piece  no  break　 \u0085 end",
    "文字だけの文。 😀 👩‍👩‍👧 \x00 nul",
    "x" * 5000,
]

# Names that the operators use for their own intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row_key",
    "score",
    "lang_pred",
    "node",
    "revealing",
    "rank",
    "slot",
    "block",
    "odd.name",
)


def generate_text(num_words, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_ids(texts):
    return list(enumerate(texts))


def with_edge_case_rows(rows):
    """Return `rows` plus the edge-case texts, a very long text, a duplicate row, a duplicate id and a null id."""
    long_text = generate_text(40_000, "long")
    extra_rows = [
        (900, long_text),
        (901, "said twice"),
        (901, "said twice"),
        (901, "same id"),
        (None, "has no id"),
    ]
    return [*rows, *enumerate(EDGE_CASE_TEXTS, start=800), *extra_rows]


def documents(spark, rows, clashing=False):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    full_rows = [
        (row[0], row[1], row[2] if len(row) > 2 else None, None, len(row[1] or ""))
        for row in rows
    ]
    df = spark.createDataFrame(full_rows, DOCUMENT_SCHEMA)
    return (
        df.selectExpr(
            "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
        )
        if clashing
        else df
    )


def read_sample_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def brute_force_components(ids, is_linked):
    """Return (id, lowest id in its connected component, degree) per row. `is_linked` takes two row indices."""
    indices = range(len(ids))
    neighbours = [[j for j in indices if j != i and is_linked(i, j)] for i in indices]
    component_ids = {}
    for i in sorted(indices, key=lambda i: (ids[i] is None, ids[i])):
        stack = [i]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = ids[i]
                stack += neighbours[node]
    return [(ids[i], component_ids[i], len(neighbours[i])) for i in indices]
