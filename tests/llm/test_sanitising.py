"""Tests for PII detection and redaction. All addresses, numbers and names in this file are fictitious."""

import hashlib
import math
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rollbook.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from rollbook.llm.queries import personal_data_spans
from rollbook.llm.sanitising import RedactionPolicy, find_personal_data, sanitise
from rollbook.llm.tables import read_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, generate_text

CARD_NUMBER = "4111111111111111"

# Unoptimised reference regexes for each identifier type.
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.+- (é٣0",
    "7",
    "255",
    "256",
    "1.2.",
    "10.0.0.1",
    "b.org",
    "x@y.z",
    CARD_NUMBER,
    "+1 (555) 010",
    "-9999",
]


def plain_identifiers(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in reversed(match) if digit in "0123456789"]
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *m.span())
        for kind in PII_PATTERNS
        for m in re.finditer(PII_PATTERNS[kind], text)
        if is_valid(kind, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_detectors_match_reference_regexes(text):
    assert find_identifiers(text) == plain_identifiers(text)


@pytest.mark.parametrize("run", ["a", "1", "1.", "a.", "1 ", "+1", "a@"])
def test_long_repetitive_input_is_scanned_in_linear_time(run):
    start_time = time.process_time()
    find_identifiers(f"@ {run * 300_000}.1.1.1")
    assert time.process_time() - start_time < 10


def test_prefilter_matches_all_identifiers_but_not_ordinary_numbers(frame):
    rng = random.Random(0)
    minimal_identifiers = [
        "a@b.c",
        "0.0.0.0",
        "0" * 14,
        " ".join("0" * 14),
        "+1234567890",
    ]
    texts = minimal_identifiers + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(1, 7)))
        for _ in range(20_000)
    ]
    non_pii_texts = [
        "in 2024, 3.14 or 1,200.50",
        "ask @someone",
        "version 1.2.3",
        "+5 points",
        "2024-01-15",
    ]
    cases = [(text, True) for text in texts if plain_identifiers(text)] + [
        (text, False) for text in non_pii_texts
    ]
    assert all(map(plain_identifiers, minimal_identifiers))
    cases_df = frame("text string, wanted boolean", cases)
    assert (
        cases_df.filter(col("text").rlike(PREFILTER_PATTERN) != col("wanted")).collect()
        == []
    )


def test_quasi_identifiers_are_generalised_or_removed_and_other_terms_preserved(
    documents,
):
    rows = [
        (1, "Él: ann@mail.example of Zyxcombe, a Trombonist, says hello"),
        (2, "hello from the trombonist ANN@mail.example in zyxcombe today"),
        (3, "bob@mail.example is a loner with unheardof words"),
        *((10 + n, f"hello trombone {generate_text(n, 9)}") for n in range(40)),
    ]
    results = {row.doc_id: row for row in find_personal_data(documents(rows)).collect()}
    assert (
        results[1].text
        == "[REMOVED]: [EMAIL] [REMOVED] [REMOVED], a Trom…, [REMOVED] hello"
    )

    # Common words are no longer identifying once they also occur in documents without email addresses.
    rows += [
        (100 + n, "Él of a says from the in today is with words") for n in range(5)
    ]
    results = {row.doc_id: row for row in find_personal_data(documents(rows)).collect()}
    assert results[1].text == "Él: [EMAIL] of [REMOVED], a Trom…, says hello"
    assert results[1].spans == [
        ("email", 4, 20),
        ("removed", 24, 32),
        ("generalised", 36, 46),
    ]
    assert results[2].text == "hello from the trom… [EMAIL] in [REMOVED] today"
    assert results[3].text == "[EMAIL] is a [REMOVED] with [REMOVED] words"
    assert all(
        (results[doc_id].text, results[doc_id].spans) == (text, [])
        for doc_id, text in rows[3:]
    )


@pytest.mark.parametrize("copies, distant", [(1, "quokka"), (3, "[REMOVED]")])
def test_redacts_nearby_terms_and_repeatedly_cooccurring_distant_terms(
    documents, copies, distant
):
    filler = "hello " * 12
    texts = [f"Zyxcombe ann@mail.example {filler}quokka zyxcombe"] * copies + [
        f"Wrenfield{CARD_NUMBER} hello"
    ]
    results = find_personal_data(
        documents(list(enumerate(texts + ["hello there"] * 40)))
    ).collect()
    expected = [f"[REMOVED] [EMAIL] {filler}{distant} [REMOVED]"] * copies + [
        "[REMOVED][CARD] hello"
    ]
    assert [row.text for row in sorted(results)] == expected + ["hello there"] * 40


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("reach", [2, 10])
def test_disclosure_matches_brute_force(documents, reach):
    rng = random.Random(2)
    texts = [
        f"a{n} b{n % 4} w{n} q{n % 7}@mail.example c{n} w1 d{n} w2 p{n}@mail.example"
        for n in range(10)
    ]
    for _ in range(150):
        person_ids = rng.sample(range(12), rng.choice([0, 0, 1, 1, 2]))
        terms = [f"w{rng.randrange(30)}" for _ in range(3)] + [
            f"w{n}" for n in person_ids if rng.random() < 0.8
        ]
        texts += [
            " ".join(terms + [f"p{n}@mail.example" for n in person_ids])
        ] * rng.choice([1, 1, 3])

    def probability(*items: str) -> float:
        return sum(set(items) <= set(text.split()) for text in texts) / len(texts)

    def discloses_entity(term: str, entity: str, words: list[str]) -> bool:
        first, last = sorted([words.index(term), words.index(entity)])
        words_between = sum("@" not in word for word in words[first + 1 : last])
        if probability(term, entity) == 1 / len(texts) and words_between >= reach:
            return False
        return math.log(
            probability(term, entity) / probability(term) / probability(entity)
        ) >= -0.6 * math.log(probability(entity))

    expected = [
        (doc_id, term)
        for doc_id, words in enumerate(map(str.split, texts))
        for term in words
        if "@" not in term
        and any(
            discloses_entity(term, entity, words) for entity in words if "@" in entity
        )
    ]
    results = find_personal_data(
        documents(list(enumerate(texts))),
        RedactionPolicy(max_disclosure=0.6, reach=reach),
    ).collect()
    flagged = [
        (n, texts[n][start:end])
        for n, spans, _ in results
        for kind, start, end in spans
        if kind != "email"
    ]
    assert 20 < len(expected) < 300
    assert_rows_equal(flagged, expected)


def test_sanitise_preserves_schema_and_redacts_all_identifiers_in_edge_cases(documents):
    redactions = {
        f"at 10.0.0.17 {CARD_NUMBER}": "at [IP] [UNCOVERED]",
        "ask Jo  Bloggs or JO BLOGGS, not Mojo Bloggs": "ask Jo  Bloggs or [NAME], not Mojo Bloggs",
        f"{CARD_NUMBER}@mail.example, +1 (555) 010-9999.": "[EMAIL], [PHONE].",
    }
    docs = documents(
        make_edge_case_rows() + [(None, text, "web") for text in redactions]
    )
    sanitised_texts = {
        row.text
        for row in sanitise(docs, RedactionPolicy(names=["Jo Bloggs"])).collect()
    }
    assert sanitised_texts - {text for _, text, _ in make_edge_case_rows()} == {
        "[REMOVED] [IP] [UNCOVERED]",
        "[REMOVED] [REMOVED]  [REMOVED] [REMOVED] [NAME], [REMOVED] [REMOVED] [REMOVED]",
        "[EMAIL], [PHONE].",
    }

    non_pii_rows = [(None, "ask at Mojo or Bloggs, not Jo", "web")]
    docs = docs.union(documents(non_pii_rows))
    sanitised_df = sanitise(docs, RedactionPolicy(names=["Jo Bloggs"]))
    assert sanitised_df.dtypes == docs.dtypes
    expected = (
        make_edge_case_rows()
        + non_pii_rows
        + [(None, text, "web") for text in redactions.values()]
    )
    assert_rows_equal(sanitised_df.select("doc_id", "text", "source"), expected)


def test_sample_report_includes_all_reference_matches(spark, sample):
    report = {row.doc_id: row for row in personal_data_spans(spark, sample).collect()}
    for doc_id, text in (
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    ):
        spans = plain_identifiers(text)
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
        assert report[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(span_strings).encode()).hexdigest(),
        )
        assert set(span_strings) <= set(report[doc_id].spans.split(",")) and bool(
            span_strings
        ) == bool(report[doc_id].spans)


def test_empty_input(documents):
    assert find_personal_data(documents([])).collect() == []
