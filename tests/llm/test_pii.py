"""All names, addresses, numbers and passwords here are made up for the tests."""

import re
import tracemalloc
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagelake.llm.arrays import SpanHasher, span_hashes
from stagelake.llm.pii import bootstrap_tagger, train_tagger
from stagelake.llm.pii_annotation import annotate
from stagelake.llm.pii_patterns import pattern_spans
from stagelake.llm.skip_chain import Graph, SkipChainCRF
from tests.helpers import to_multiset, make_df, get_physical_plan
from tests.llm.corpus import make_documents_df, generate_text

TEXT_FRAGMENTS = [
    *"a.@_+- (0",
    "12",
    "255",
    "256",
    "1.2.3.4",
    "x@y.z",
    "4111111111111111",
    "+49 30 1234",
    "é",
    "٣",
]


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        doubled = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == reference_spans(text)


def test_pattern_matching_takes_linear_time_on_long_runs():
    text = "a" * 10**6 + " @ " + "1" * 10**6 + " " + "0" * 10**5 + ".1.2.3"
    assert [span.kind for span in pattern_spans(text)] == ["ip"]


@pytest.mark.parametrize(
    "skips, tolerance", [([[], []], 1e-5), ([[0, 1], [2, 3]], 0.03)]
)
def test_marginals_are_exact_on_chain_and_approximate_with_cycles(skips, tolerance):
    rng = np.random.default_rng(0)
    crf = SkipChainCRF(
        np.arange(4), rng.normal(size=(3, 4)), rng.normal(scale=0.5, size=(2, 3, 3))
    )
    edges = [np.array([[0, 1, 2], [1, 2, 3]]), np.array(skips, int)]
    exact = np.zeros((3, 4))
    for labels in map(np.array, product(range(3), repeat=4)):
        pairwise_score = sum(
            weights[labels[nodes[0]], labels[nodes[1]]].sum()
            for weights, nodes in zip(crf.pairwise, edges)
        )
        exact[labels, range(4)] += np.exp(
            crf.unary[labels, range(4)].sum() + pairwise_score
        )
    marginals = crf.marginals(Graph(np.arange(4)[None], np.full(4, -1), edges))
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(
        make_documents_df(
            spark, [(seed, generate_text(seed, 150)) for seed in range(500)]
        )
    )


def get_model_entities(tagger, text):
    return [(kind, text[start:end]) for kind, start, end in tagger.tag([text])[1][0]]


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions(tagger):
    body = f"{generate_text(1, 5000)} then Quillon left, {generate_text(2, 5000)} and QUILLON waved"
    with_intro = f"hello, my name is Marta Quillon and {body}"
    assert get_model_entities(tagger, with_intro) == [
        ("name", "Marta Quillon"),
        ("name", "Quillon"),
        ("name", "QUILLON"),
    ]
    assert get_model_entities(tagger, f"we live in Quillon and {body}") == []
    assert tagger.tag([with_intro, body])[1][1] == tagger.tag([body])[1][0]

    chain_only_crf = replace(
        tagger.field,
        pairwise=tagger.field.pairwise * np.array([1, 1, 0, 0])[:, None, None],
    )
    skip_chain_f1, chain_only_f1 = (
        compute_holdout_f1(replace(tagger, field=crf))
        for crf in (tagger.field, chain_only_crf)
    )
    assert skip_chain_f1 > 0.85 and skip_chain_f1 > chain_only_f1 + 0.1


def compute_holdout_f1(tagger):
    texts, true_spans = zip(
        *(annotate(generate_text(seed, 200), seed) for seed in range(9000, 9200))
    )
    expected = {(i, span) for i, spans in enumerate(true_spans) for span in spans}
    predicted = {
        (i, span)
        for spans in tagger.tag(texts)
        for i, doc_spans in enumerate(spans)
        for span in doc_spans
    }
    return 2 * len(expected & predicted) / (len(expected) + len(predicted))


def test_email_local_part_is_tagged_only_when_full_address_is_present(tagger):
    mention = f"{generate_text(3)} then rosa.lind answered"
    assert get_model_entities(tagger, f"from rosa.lind@mail.example and {mention}") == [
        ("email", "rosa.lind")
    ]
    assert get_model_entities(tagger, mention) == []


def test_spans_use_code_point_offsets_and_redaction_merges_overlaps(spark, tagger):
    text = "🙂 é jo@mail.example and +1 10.20.30.40 555, password: x7Kq92LmPz and so on"
    docs = make_documents_df(spark, [(1, text)])
    spans = docs.select(tagger.spans()).first()[0]
    assert [
        (span.kind, text[span.start : span.end], span.by_pattern) for span in spans
    ] == [
        ("email", "jo@mail.example", True),
        ("phone", "+1 10.20.30.40 555", True),
        ("ip", "10.20.30.40", True),
        ("secret", "x7Kq92LmPz", False),
    ]
    redacted = "🙂 é [EMAIL] and [PHONE], password: [SECRET] and so on"
    assert tagger.redact(docs).select("text", "n_chars").first() == (
        redacted,
        len(redacted),
    )
    assert get_physical_plan(tagger.redact(docs)).count("over_blocks") == 1


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)).map(sorted)),
    st.integers(1, 50),
)
def test_span_hashes_are_independent_of_window_size(spans, window_size):
    codes, (starts, ends) = (
        np.arange(40, dtype=np.uint32) % 7,
        np.array(spans, np.int64).reshape(-1, 2).T,
    )
    assert (
        span_hashes(codes, starts, ends, window_size).tolist()
        == SpanHasher(codes)(starts, ends).tolist()
    )


def test_long_text_is_tagged_as_single_graph_within_memory_budget(tagger):
    text = f"hello, my name is Marta Quillon and {generate_text(1, 5000) * 150} then Quillon left"
    tracemalloc.start()
    entities, (_, peak_bytes) = (
        get_model_entities(tagger, text),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert entities == [("name", "Marta Quillon"), ("name", "Quillon")]
    assert peak_bytes < 32 * len(text)


def test_redaction_leaves_rows_without_pii_unchanged(tagger, odd_docs):
    assert to_multiset(tagger.redact(odd_docs)) == to_multiset(odd_docs)


def test_tagger_learns_context_from_manual_annotations(spark):
    words = sorted(
        {word.strip(".,").capitalize() for word in generate_text(1, 200).split()}
    )
    rows = [(f"patient {word} came", [("name", 8, 8 + len(word))]) for word in words]
    rows += [(f"ward {word} closed", None) for word in words] + [(None, None)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    tagger = train_tagger(make_df(spark, rows, schema))
    assert get_model_entities(tagger, "patient Okoro is on ward Lime now") == [
        ("name", "Okoro")
    ]
