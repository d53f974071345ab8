"""Test PII sanitisation against a reference based on regexes and term counts. All names and numbers are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
import regex

from gradecast.llm.pii import DisclosurePolicy, sanitise
from tests.llm.corpora import frame, make_prose

FRAGMENTS = [
    *"@.-+ (5é😀a",
    "ann",
    "ex.org",
    "255",
    "256",
    "007",
    "1.2.",
    "4111 1111 1111 1111",
    "+49 30 5550100",
]
LONG_RUNS = [
    "a" * 200_000 + " @",
    "1" * 200_000 + ".2",
    "1 " * 50_000,
    "a@b" + ".c" * 50_000,
    "+1" + " " * 100_000,
]


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 16 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_identifiers(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_terms(text: str) -> set[str]:
    words = [word.lower() for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text)]
    return {term for word in words for term in (word, word[:2] + "*")}


def reference_revealing_terms(
    texts: list[str], max_disclosure: float
) -> dict[str, list[tuple]]:
    """Return the revealing term spans for each text by scoring every co-occurring entity-term pair."""
    word_matches = {
        text: list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)) for text in texts
    }
    terms = {text: reference_terms(text) for text in texts}
    doc_frequency = Counter(term for text in texts for term in terms[text])
    texts_by_entity = defaultdict(list)
    risky_terms = defaultdict(set)
    for text in texts:
        identifiers = [
            (kind, text[start:end].lower())
            for kind, start, end in reference_identifiers(text)
        ]
        for entity in {
            (kind, value if kind in ("email", "ip") else str(extract_digits(value)))
            for kind, value in identifiers
        }:
            texts_by_entity[entity].append(text)
    for entity_texts in texts_by_entity.values():
        information_content = math.log(len(texts) / len(entity_texts))
        identifier_line_terms = reference_terms(
            " ".join(
                line
                for text in entity_texts
                for line in text.split("\n")
                if reference_identifiers(line)
            )
        )
        for term, n_cooccurrences in Counter(
            term for text in entity_texts for term in terms[text]
        ).items():
            pmi = information_content + math.log(
                n_cooccurrences
                / (doc_frequency[term] + (term not in identifier_line_terms))
            )
            if pmi >= max_disclosure * information_content > 0:
                for text in entity_texts:
                    risky_terms[text].add(term)

    def find_revealing_spans(text: str) -> list[tuple]:
        identifier_offsets = {
            offset
            for _, start, end in reference_identifiers(text)
            for offset in range(start, end)
        }
        return sorted(
            (
                (
                    "removed"
                    if m[0].lower()[:2] + "*" in risky_terms[text]
                    else "generalised"
                ),
                *m.span(),
            )
            for m in word_matches[text]
            if m[0].lower() in risky_terms[text]
            and identifier_offsets.isdisjoint(range(*m.span()))
        )

    return {text: find_revealing_spans(text) for text in texts}


@pytest.fixture(scope="module")
def letters() -> list[tuple]:
    """Return three documents naming one person, exact duplicates of another document, and an unrelated similar name."""
    same_person_docs = [
        (
            500 + n,
            f"Zofia Kalowicz wrote {n} times: z.k@Example.org\n{make_prose(30, n)}",
        )
        for n in range(3)
    ]
    return [
        *same_person_docs,
        *[(510, "Quentin is at 10.0.0.1")] * 5,
        (520, "Kalowska has no address."),
    ]


@pytest.mark.parametrize("max_disclosure", [0.9, 0.6])
def test_pii_spans_match_reference(spark, rows, letters, max_disclosure):
    rng = random.Random(0)
    fuzz_docs = [(None, "".join(rng.choices(FRAGMENTS, k=30))) for _ in range(300)]
    docs = [row for row in rows if row[0] != 37] + letters + fuzz_docs
    actual = sanitise(frame(spark, docs), DisclosurePolicy(max_disclosure)).collect()
    assert Counter(row[:2] for row in actual) == Counter(docs)
    expected = reference_revealing_terms(
        [text or "" for _, text in docs], max_disclosure
    )
    for row in actual:
        assert row.identifiers == reference_identifiers(row.text or "")
        assert row.revealing_terms == expected[row.text or ""]
        assert row.identifiers or row.sanitised_text == (row.text or "")
    kinds = {
        span.kind for row in actual for span in row.identifiers + row.revealing_terms
    }
    assert kinds == {*REFERENCE_RULES, "generalised", "removed"}


def test_redacts_names_linked_to_identifiers_and_handles_long_runs(
    spark, odd_rows, letters
):
    docs = odd_rows + letters + list(enumerate(LONG_RUNS, 600))
    actual = dict(
        sanitise(frame(spark, docs)).select("doc_id", "sanitised_text").collect()
    )
    assert actual[500].startswith("<REMOVED> ka* <REMOVED> 0 <REMOVED>: <EMAIL>\n")
    assert (actual[510], actual[520]) == (
        "<REMOVED> <REMOVED> <REMOVED> <IP>",
        "Kalowska has no address.",
    )
    assert [actual[600 + n] for n in range(5)] == [
        *LONG_RUNS[:3],
        "<EMAIL>",
        LONG_RUNS[4],
    ]


@pytest.mark.parametrize("endings", [[""], ["", ""], ["", "."]])
def test_generalises_name_when_email_occurs_in_only_one_or_two_documents(
    spark, endings
):
    texts = [f"Write to Quentin at q@example.org{ending}" for ending in endings] + [
        "Write to us at the quay."
    ] * 20
    actual = sanitise(frame(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    expected = [
        text.replace("Quentin", "qu*").replace("q@example.org", "<EMAIL>")
        for text in texts
    ]
    assert [row.sanitised_text for row in actual] == expected


@pytest.mark.parametrize(("n_others", "distant"), [(20, "Quartz"), (2000, "qu*")])
def test_terms_outside_identifier_lines_require_more_evidence(spark, n_others, distant):
    texts = ["Quartz for sale\nAsk Quentin: q@example.org"] + [
        "Ask for the quay sale"
    ] * n_others
    actual = sanitise(frame(spark, list(enumerate(texts)))).filter("doc_id = 0").first()
    assert actual.sanitised_text == f"{distant} for sale\nAsk qu*: <EMAIL>"


def test_sanitises_every_entry_in_near_duplicate_contact_lists(spark):
    n_entries = 30_000
    contact_list = "".join(f"Zé{n} u{n}@example.org\n" for n in range(n_entries))
    docs = [(n, contact_list + "." * n) for n in range(3)] + [(3, "Zéro")]
    actual = dict(
        sanitise(frame(spark, docs)).select("doc_id", "sanitised_text").collect()
    )
    assert actual == {n: "zé* <EMAIL>\n" * n_entries + "." * n for n in range(3)} | {
        3: "Zéro"
    }
