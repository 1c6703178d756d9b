"""Tests for PII detection. All names, numbers and addresses are synthetic."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from molinete.llm import pii, queries, spans
from molinete.llm.pii_examples import generate_synthetic_examples
from molinete.llm.segments import FEATURE_BITS, Tokens
from molinete.llm.semi_crf import LabelledLine, SemiCrf, _Lattice
from molinete.llm.tables import TextCorpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    format_spans,
    sha256,
    with_extra_columns,
)
from tests.support.lakes import read_rows


def find_rule_spans(text):
    def extract_digits(candidate):
        return [int(character) for character in candidate if character.isdigit()]

    def is_valid_card_number(candidate):
        luhn_sum = sum(
            sum(divmod(n * (1 + i % 2), 10))
            for i, n in enumerate(extract_digits(candidate)[::-1])
        )
        return 12 <= len(extract_digits(candidate)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": ("[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    matched_spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(matched_spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def finder(spark, medium_lake):
    return pii.PiiFinder.fit(TextCorpus(spark, medium_lake).documents())


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"@._+- (é😀٣", "a", "b.c", "1.", "255.", "256", "0000", "4242"]
        )
    )
)
def test_rules_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert spans.find_all(pii.RULES, pa.array([text])).get(0, []) == find_rule_spans(
        text
    )


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    line = "a 1 2-3 b 4"
    weights = rng.normal(0.45, 0.3, (2**FEATURE_BITS, 2))
    model = SemiCrf(("x", "y"), weights, rng.normal(0, 1, (2, 2)))
    tokens = Tokens([line])
    ((token_starts, lengths),) = tokens.candidates()
    scores = model.scores(tokens.features(token_starts, lengths))
    token_ends = token_starts + lengths

    def enumerate_segmentations(start, previous_kind):
        yield 0.0, []
        for segment in np.flatnonzero(token_starts >= start):
            for kind in range(2):
                transition_score = (
                    model.transitions[previous_kind, kind]
                    if token_starts[segment] == start
                    else 0
                )
                for score, rest in enumerate_segmentations(token_ends[segment], kind):
                    yield scores[segment, kind] + transition_score + score, [
                        (segment, kind),
                        *rest,
                    ]

    segmentations = list(enumerate_segmentations(0, 0))
    weights = np.zeros_like(scores)
    for score, entities in segmentations:
        for entity in entities:
            weights[entity] += math.exp(score)
    marginals, _ = _Lattice([LabelledLine(line, [])], model.kinds).marginals(model)
    assert marginals == pytest.approx(
        weights / sum(math.exp(score) for score, _ in segmentations)
    )
    char_starts, char_ends = (
        offsets - tokens.line_starts[0] for offsets in (tokens.starts, tokens.ends)
    )
    _, best_path = max(segmentations)
    expected = [
        (char_starts[token_starts[i]], char_ends[token_ends[i] - 1], "xy"[kind])
        for i, kind in best_path
    ]
    assert model.decode([line]) == [expected]


def test_exact_match_accuracy_on_unseen_synthetic_lines(finder):
    examples = generate_synthetic_examples([], 1000, seed=99)
    decoded = finder.model.decode(
        [example.line for example in examples], finder.penalty
    )
    assert (
        np.mean(
            [
                predicted == example.spans
                for predicted, example in zip(decoded, examples)
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("We wrote to Dr. Quillon about it.", [("name", "Quillon")]),
        ("😀\nAsk Maria Ostrander first", [("name", "Maria Ostrander")]),
        ("Name: JOHN SMITH", [("name", "JOHN SMITH")]),
        ("ask Dr. O'Brien", [("name", "O'Brien")]),
        ("Name: Иван Петров", [("name", "Иван Петров")]),
        ("ask Dr. Łukasiewicz about it", [("name", "Łukasiewicz")]),
        ("Name: 王小明", [("name", "王小明")]),
        ("Name: سمير حداد", [("name", "سمير حداد")]),
        ("THE SOFTWARE IS PROVIDED WITHOUT WARRANTY. Nobody reads that.", []),
        ("They live at 42 Larch Street, by the park", [("address", "42 Larch Street")]),
        ("Please call (212) 555-0147 tonight", [("phone", "(212) 555-0147")]),
        ("SSN: 987-65-4320 was on file", [("national_id", "987-65-4320")]),
        ("who was born on 14 March 1971 in town", [("birth_date", "14 March 1971")]),
        (
            "mail kim [at] example [dot] org now",
            [("email", "kim [at] example [dot] org")],
        ),
        (
            "kim@example.org from 192.0.2.7",
            [("email", "kim@example.org"), ("ip", "192.0.2.7")],
        ),
        ("In version 3.2.11, of 2021-04-05, the price was $1,200.50 at 10:30:00.", []),
        ("It is under the General Public License, and page 12 has 300 words.", []),
    ],
)
def test_detects_entities_without_false_positives(finder, text, expected):
    (detected_spans,) = finder.find(pa.array([text]))
    assert [
        (kind, text[start:end]) for start, end, kind, _ in detected_spans
    ] == expected


@pytest.mark.parametrize(
    "before, name",
    [("", "Quillon"), ("so ", "ΝΙΚΟΣ"), ("so ", "דנה"), ("dear ", "kim")],
)
def test_model_learns_names_in_any_script_and_case(before, name):
    span = spans.Span(len(before), len(before + name), "name")
    example = LabelledLine(f"{before}{name} was here", [span])
    assert SemiCrf.fit([example] * 100).decode([example.line]) == [[span]]


def test_report_includes_all_rule_spans_with_few_false_positives(spark, medium_lake):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, medium_lake).collect()
    }
    n_false_positives = 0
    for document in read_rows(medium_lake, "documents"):
        row, expected = rows_by_id[document["doc_id"]], find_rule_spans(
            document["text"]
        )
        counts = [
            [kind for *_, kind in expected].count(rule_kind)
            for rule_kind in pii.RULE_KINDS
        ]
        assert row[1:-1] == (*counts, sha256(format_spans(expected)))
        assert all(format_spans([span]) in row.spans.split(",") for span in expected)
        n_false_positives += bool(row.spans) and not expected
    assert n_false_positives <= 2


def test_scan_and_redact_handle_edge_case_rows(spark, finder):
    rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        (1, "7 " * 20_000),
        (2, "9" * 50_000),
    ]
    assert [row.spans for row in finder.scan(documents(spark, rows)).collect()] == [
        []
    ] * len(rows)
    docs_df = with_extra_columns(
        documents(spark, [(1, "to kim@example.org!")] * 2), "spans"
    )
    assert finder.redact(docs_df).collect() == [(1, "to [REDACTED]!", "own spans")] * 2


def test_fit_and_scan_accept_empty_input(spark):
    empty_df = documents(spark, [])
    assert pii.PiiFinder.fit(empty_df, n_invented=50).scan(empty_df).collect() == []
