"""Test PII detection against reference regexes and the disclosure formula. All personal data is synthetic."""

import hashlib
import math
import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    with_ids,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from wardbook.llm import queries
from wardbook.llm.identifiers import PREFILTER_PATTERN, PII_TYPES, find_identifiers
from wardbook.llm.sanitising import RedactionPolicy, find_personal_data, sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- (é0a",
    "x.y",
    "@b.c",
    "1.",
    "255.",
    "256",
    "1.2.3",
    "4111111111111111",
    "0000000",
    "+1 (555) 010",
]


def is_valid(pii_type, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    luhn_sum = sum(digits[-1::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in text.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[pii_type]


def find_reference_spans(text):
    matches = [
        (pii_type, match)
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=3).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert [mention[:3] for mention in find_identifiers(text)] == find_reference_spans(
        text
    )
    assert re.search(PREFILTER_PATTERN, text) or not find_reference_spans(text)


def test_long_repetitive_inputs_are_scanned_in_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 10**6 + "@",
        "1" * 10**6,
        "+1" + " " * 10**6,
        "9" * 10**5 + ".1.1.1",
        "a@" * 10**5,
    ):
        assert list(find_identifiers(text)) == []
    assert time.process_time() - start_time < 5


def test_redacts_or_generalises_only_pii_and_disclosing_terms(spark):
    filler_texts = [f"mail the {generate_text(6, seed)}" for seed in range(200)]
    disclosing_texts = [
        f"Quillon{punctuation} the oboist outside Zembla: mail jo@example.org"
        for punctuation in ",;."
    ]
    other_texts = [
        "an oboist outside Zembla",
        *["Xanthe pays with 4111-1111-1111-1111"] * 5,
        "call +1 (555) 010-9999 or 10.0.0.1@example.org",
    ]
    docs_df = documents(
        spark,
        with_edge_case_rows(with_ids([*disclosing_texts, *other_texts, *filler_texts])),
        clashing=True,
    )
    sanitised_df = sanitise(
        docs_df,
        RedactionPolicy(broader_terms={"oboist": "musician"}),
        length_column="n_chars",
    )
    expected = [
        *(
            f"{punctuation} the musician [WORD] [NAME]: mail [EMAIL]"
            for punctuation in ",;."
        ),
        "an oboist outside Zembla",
        *["Xanthe pays with [CARD]"] * 5,
        "call [PHONE] or [EMAIL]",
    ]
    actual = rows(sanitised_df)
    assert [(row[1], row[4]) for row in actual[1:11]] == [
        (text, len(text)) for text in expected
    ]
    assert actual[:1] + actual[11:] == rows(docs_df.where("doc_id < 10 IS NOT TRUE"))


def test_flagged_terms_match_disclosure_formula(spark):
    rng = random.Random(1)
    protected = ["gout", "mumps", "flu"]
    vocabulary = [*protected, *(f"w{i}" for i in range(40))]
    texts = [" ".join(rng.sample(vocabulary, 6)) for _ in range(150)]
    texts += texts[:20]
    texts_by_word = {
        word: [text for text in texts if word in text.split()] for word in vocabulary
    }

    def discloses(term, entity):
        cooccurrences = [text for text in texts_by_word[term] if entity in text.split()]
        prior = len(texts_by_word[entity]) / len(texts)
        return (
            len(set(cooccurrences)) >= 3
            and math.log(len(cooccurrences) / len(texts_by_word[term]) / prior)
            / -math.log(prior)
            >= 0.2
        )

    expected = [
        (doc_id, term)
        for doc_id, text in enumerate(texts)
        for term in set(text.split()) - set(protected)
        if any(discloses(term, entity) for entity in set(text.split()) & set(protected))
    ]
    pii_rows = find_personal_data(
        documents(spark, with_ids(texts)), RedactionPolicy(0.2, protected=protected)
    ).collect()
    flagged_terms = [
        (row.doc_id, texts[row.doc_id][span.start : span.end])
        for row in pii_rows
        for span in row.spans
        if span.kind == "term"
    ]
    assert len(expected) > 20
    assert_same_rows(flagged_terms, expected)


def test_sample_corpus_pii_matches_reference_spans(spark, sample_dir):
    actual_by_doc_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans, row = sorted(
            find_reference_spans(text), key=lambda span: span[1]
        ), actual_by_doc_id.pop(doc_id)
        serialised_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("term")
            )
            == serialised_spans
        )
        assert spans or not row.spans
    assert not actual_by_doc_id
