"""Tests for PII sanitisation against reference regexes. All personal data is synthetic."""

import hashlib
import math
import random
import re

import pytest

from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    with_conflicting_columns,
)
from tests.rows import values
from voltweave.llm.identifiers import IDENTIFIERS, EntityKind
from voltweave.llm.privacy import DisclosurePolicy, sanitise, term_disclosures
from voltweave.llm.queries import read_corpus_table, personal_data


def passes_luhn(digits):
    return (
        sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, _: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda _, d: 14 <= len(d) <= 19 and passes_luhn(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 10 <= len(digits) <= 15),
}


def find_reference_spans(text):
    matches = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def test_sample_matches_reference_patterns_without_python_udfs(sample):
    def expected_row(doc_id, text):
        spans = find_reference_spans(text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        return doc_id, *counts, hashlib.sha256(serialised_spans.encode()).hexdigest()

    rows = values(
        read_corpus_table(sample.spark, sample.folder, "documents"), "doc_id", "text"
    )
    result_df = personal_data(sample.spark, sample.folder)
    assert "Python" not in get_executed_plan(result_df)
    assert_same_rows(
        [row[:6] for row in result_df.collect()], [expected_row(*row) for row in rows]
    )


def test_random_fragments_match_reference_patterns(make):
    rng = random.Random(1)
    fragments = "a@b.c|x|@|.|+|1|255|256|0000000000001|1.2.3.4|4111 1111 1111 1111|555-0100 12| |(|😀|é"
    texts = ["".join(rng.choices(fragments.split("|"), k=n % 25)) for n in range(1500)]
    rows = sanitise(make_documents(make, texts)).orderBy("doc_id").collect()
    spans = [
        [tuple(span)[:3] for span in row.spans if span.kind != "term"] for row in rows
    ]
    assert spans == [find_reference_spans(text) for text in texts]
    assert {span[2] for row in spans for span in row} == set(REFERENCE_PATTERNS)


def test_sanitises_edge_case_and_very_long_texts(make):
    cases = {
        **{
            text: text
            for text in (
                *EDGE_CASE_TEXTS,
                "7" * 200_000,
                "a" * 200_000 + "@",
                "1-" * 100_000,
            )
        },
        "\ufeff😀 a@b.org, \ufeff+378282246310005.": "\ufeff😀 [email], \ufeff[phone].",
        "10.0.0.1; " * 20_000: "[ip]; " * 20_000,
    }
    docs = with_conflicting_columns(
        make_documents(make, [*cases] * 2), "spans", "digest", "term"
    )
    result_df = sanitise(docs).orderBy("doc_id")
    assert values(result_df, "sanitised_text") == [*cases.values()] * 2
    assert (
        result_df.columns == [*docs.columns, "sanitised_text"]
        and sanitise(docs.limit(0)).isEmpty()
    )


def test_quasi_identifiers_are_redacted_or_generalised_in_any_context(make):
    generator = TextGenerator(2)

    def make_texts_containing(phrase, count):
        return [
            f"{generator.text(200)} the {phrase} the {generator.text(200)}"
            for _ in range(count)
        ]

    texts = [
        "Ask Quenby of Thornwick about Zidomax, or the archivist.",
        *make_texts_containing("Quenby of Thornwick q@mail.example", 6),
        *make_texts_containing("Zidomax for dragonpox", 6),
        *make_texts_containing("Thornwick Zidomax", 2),
        *make_texts_containing("Quenby of Q@mail.example", 14),
        *make_texts_containing("archivist once@mail.example", 1) * 50,
        *make_texts_containing("of for", 300),
    ]
    docs = make_documents(make, texts)
    policy = DisclosurePolicy(kinds=(*IDENTIFIERS, EntityKind("illness", "dragonpox")))
    generalisations = [("Thornwick", "a town"), ("zidomax", "Quenby")]
    taxonomy = make.table("term string, broader string", generalisations)
    sanitised = values(
        sanitise(docs, policy, taxonomy).orderBy("doc_id"), "sanitised_text"
    )
    assert (
        sanitised[0]
        == "Ask [removed] of a town about [illness-related], or the archivist."
    )
    assert sanitised[-300:] == texts[-300:]


def test_disclosure_is_mutual_information_over_information_content(make):
    texts_with_ip = [
        f"{word} clue 10.0.0.1" for word in ("one", "two", "three", "three")
    ]
    docs = make_documents(make, [*texts_with_ip, "clue" + " filler" * 91])
    prior = 6 / 100
    information = -math.log(prior)

    def expected_rows(clue_posterior, other_posterior):
        posteriors = {
            "clue": clue_posterior,
            **dict.fromkeys(("one", "three", "two"), other_posterior),
        }
        return [
            (
                term,
                pytest.approx((math.log(posterior) + information) / information),
                "ip",
            )
            for term, posterior in posteriors.items()
        ]

    unsmoothed_df = term_disclosures(docs, DisclosurePolicy(smoothing=0))
    assert sorted(unsmoothed_df.collect()) == expected_rows(3 / 4, 1)
    expected_smoothed = expected_rows((3 * 3 / 4 + prior) / 4, (1 + prior) / 2)
    assert sorted(term_disclosures(docs).collect()) == expected_smoothed


def test_redacts_names_in_shared_footers_and_near_rare_emails(make):
    generator = TextGenerator(3)
    padding = "to the " * 10

    def make_signed_texts(name, count):
        footer = f"{padding}{name} desk{count}@mail.example {padding}"
        return [f"{generator.text(100)} {footer}" for _ in range(count)]

    clean_texts = [f"{generator.text(100)} {padding * 2}" for _ in range(400)]
    texts = [
        *make_signed_texts("Quenby", 100),
        *make_signed_texts("Orlavine", 2),
        *make_signed_texts("Tessick", 1),
        *clean_texts,
    ]
    expected = [
        re.sub(
            "Orlavine|Tessick", "[email-related]", re.sub(r"desk\S+", "[email]", text)
        )
        for text in texts
    ]
    sanitised = values(
        sanitise(make_documents(make, texts)).orderBy("doc_id"), "sanitised_text"
    )
    assert sanitised == [text.replace("Quenby", "[removed]") for text in expected]
