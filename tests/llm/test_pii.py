"""Tests for PII detection and pseudonymization. All names, addresses, numbers and secrets are synthetic."""

from __future__ import annotations

import re
import time
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm import pii_detection
from gridloom.llm.person_names import GIVEN_NAMES
from gridloom.llm.pii import assign_surrogates, replace_pii
from gridloom.llm.pii_detection import find_mentions, iban_remainder, luhn_remainder
from gridloom.llm.queries import pseudonymized_documents, read_corpus_table
from gridloom.llm.surrogates import propose_surrogate, format_surrogate
from gridloom.runtime import working_tables
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_text, table, with_conflicting_columns

KEY = b"a key made up for the tests"

# Maps each sample text to the kind of its single PII mention, which is marked with angle brackets.
ANNOTATED_SAMPLES = {
    "Write to <Jo.Doe+x@mail.example.com>.": "email",
    "an <müller.3@büro.example.org>, bitte": "email",
    "<JO@MAIL7.EXAMPLE.COM>!!": "email",
    "call +1 (<017) 555-7713> now": "phone",
    "call <202-555-0142>.": "phone",
    "+44 <20 7946 0958>": "phone",
    "+1<2025550142>": "phone",
    "card <4111 1111 1111 1111>": "card",
    "card <9807915762804490>$$$": "card",
    "card <378282246310005>": "card",
    "SSN <078-05-1120>": "ssn",
    "pay <DE89 3704 0044 0532 0130 00> today": "iban",
    "from <192.0.2.17>.": "ipv4",
    "from <2001:db8::8a2e:370:7334>": "ipv6",
    'TOKEN = "<9233A8ECF7C5B09FE5949719B6B82BC439E9329B>"!!': "secret",
    "db_password=<c1f6c02f845bf3028d>### and": "secret",
    "AKIA<IOSFODNN7EXAMPLE>": "secret",
    "ghp_<madeUp0123456789madeUp0123456789abcd>": "secret",
    "ask Dr. <Okafor> first": "surname",
    "call (<202) 555 0142>": "phone",
    "Tel.: <030 23125000>": "phone",
    "tél. <01 99 00 12 34>.": "phone",
    "SSN: <078051120>": "ssn",
    "Passport no. <X1234567>, issued": "id_number",
    "on <00:00:5E:00:53:AF>.": "mac",
    "postgres://<admin:madeUp1>@db.example.com/x": "secret",
}

# Maps each street address to the regex its surrogate must match.
STREET_PATTERNS = {
    "221B Old Baker Street": r"[1-9]\d\d[A-Z] [A-Z][a-z]+ [A-Z][a-z]+ Street",
    "12, rue de la Grande-Paix": r"[1-9]\d, rue de la [A-Z][a-z]+-[A-Z][a-z]+",
    "Calle del Álamo, 7": r"Calle del [A-Z][a-z]+, [1-9]",
    "Mühlenstraße 12a": r"[A-Z][a-z]+straße [1-9]\d[a-z]",
}


def shape(text: str) -> str:
    return re.sub(r"[^\W_]", "x", text)


@pytest.mark.parametrize(("marked", "kind"), ANNOTATED_SAMPLES.items())
def test_detects_mention_and_surrogate_preserves_kind_and_format(marked, kind):
    prefix, original, suffix = re.split("[<>]", marked)
    [mention] = find_mentions(prefix + original + suffix)
    assert mention[:3] == (len(prefix), len(prefix + original), kind)

    surrogate = format_surrogate(
        kind, original, propose_surrogate(KEY, kind, mention.value, 0)
    )
    assert surrogate != original and [
        detected.kind for detected in find_mentions(prefix + surrogate + suffix)
    ] == [kind]
    assert kind in ("surname", "ipv6") or (shape(surrogate), surrogate.isupper()) == (
        shape(original),
        original.isupper(),
    )
    assert propose_surrogate(
        b"another key", kind, mention.value, 0
    ) != propose_surrogate(KEY, kind, mention.value, 0)


@pytest.mark.parametrize(("address", "form"), STREET_PATTERNS.items())
def test_street_surrogate_replaces_name_and_number_and_preserves_street_type(
    address, form
):
    [mention] = find_mentions(f"at {address}, then")
    assert mention[:3] == (3, 3 + len(address), "street")
    surrogate = format_surrogate(
        "street", address, propose_surrogate(KEY, "street", mention.value, 0)
    )
    assert re.fullmatch(form, surrogate) and not re.search(
        "Old|Baker|Grande|Paix|Álamo|Mühlen", surrogate
    )


@pytest.mark.parametrize(
    "text",
    [
        "phone 2024-03-14, hotel 1234567, passport CONTROL,2024",
        "backup 24-03-14-10-30-15 of order 078051120",
        "3 Streets, Wall Street 2008, 12 rue",
        "https://example.com:8080/a and https://example.com:80?to=@home",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_mentions(text) == []


def test_no_false_positives_on_ordinary_text():
    clean_text = "On 2024-03-14 at 10:30:15, version 4.0.1 cost $1,234.50 (+3.14159265). The secret: patience. Anna. Next"
    assert (
        find_mentions(
            f"{clean_text} 1.2.3.4.5 0.1234567890123456 1710412345678 std::vector @home Paul Paul"
        )
        == []
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *STREET_PATTERNS,
                *re.split("[<>]", "<".join(ANNOTATED_SAMPLES)),
                *" -.:\né1aA",
            ]
        ),
        max_size=8,
    )
)
def test_rule_prefilter_does_not_drop_mentions(fragments):
    texts = [
        "".join(fragments),
        " ".join(fragments),
        " ".join(fragments).upper(),
        " ".join(fragments).lower(),
    ]
    with mock.patch.object(pii_detection, "_rules_for", lambda _: pii_detection._RULES):
        expected = [*map(find_mentions, texts)]
    assert [*map(find_mentions, texts)] == expected


def test_detects_adjacent_mentions():
    kinds = [
        mention.kind
        for mention in find_mentions(
            "+1 (017) 555-7713 4111111111111111 192.0.2.1 a@example.com"
        )
    ]
    assert kinds == ["phone", "card", "ipv4", "email"]


@pytest.mark.parametrize(
    "unit",
    ["a", "a.", "1", "1 ", "1.", "a:", "token=", "eyJ-", "Aa ", "A", "1 Aa ", "://a:"],
)
def test_adversarial_input_avoids_catastrophic_backtracking(unit):
    start = time.process_time()
    find_mentions(unit * 100_000 + " @ 12")
    assert time.process_time() - start < 10


def test_surrogates_preserve_checksum_validity_gender_and_script():
    for attempt in range(20):
        assert (
            luhn_remainder(propose_surrogate(KEY, "card", "4111111111111111", attempt))
            == 0
        )
        assert (
            iban_remainder(
                propose_surrogate(KEY, "iban", "de89370400440532013000", attempt)
            )
            == 1
        )
    for name, kind in GIVEN_NAMES.items():
        surrogate = propose_surrogate(KEY, kind, name, 0)
        assert (
            GIVEN_NAMES[surrogate] == kind
            and ord(surrogate[0]) >> 8 == ord(name[0]) >> 8
        )
    assert re.fullmatch("[а-я]+на", propose_surrogate(KEY, "female_name", "анна", 5))
    assert re.fullmatch("[а-я]+ова", propose_surrogate(KEY, "surname", "петрова", 0))


def test_resolves_collisions_when_surrogate_space_is_exhausted(spark):
    entities = [("phone", f"{n:02}") for n in range(60)] + [
        (kind, name) for name, kind in GIVEN_NAMES.items()
    ]
    with working_tables(spark) as materialize:
        assignments = collect_sorted_rows(
            assign_surrogates(
                table(spark, entities, "kind string, value string"), KEY, materialize
            )
        )
    assert [row[:2] for row in assignments] == sorted(entities)
    assert len(
        {row[2] for row in assignments} | {value for _, value in entities}
    ) == 2 * len(entities)


def test_surrogates_are_consistent_across_documents_and_formats(spark):
    texts = [
        "Maria Okafor | 202-555-0142 | jo@example.com",
        "Ms. Okafor | OKAFOR | +1 (202) 555-0142 | JO@EXAMPLE.COM",
    ]
    pseudonymized_df = replace_pii(
        table(spark, enumerate([*texts, "Иван Петров; Петров"])), KEY
    )
    first, second, third = (
        text for _, text in collect_sorted_rows(pseudonymized_df, "doc_id", "text")
    )
    given_name, surname, area_code, number, email = re.fullmatch(
        r"(\w+) (\w+) \| (\d+)-([\d-]+) \| (\S+)", first
    ).groups()
    assert not {given_name, surname, number, email} & {
        "Maria",
        "Okafor",
        "555-0142",
        "jo@example.com",
    }
    assert (
        second
        == f"Ms. {surname} | {surname.upper()} | +1 ({area_code}) {number} | {email.upper()}"
    )
    assert (
        re.fullmatch(r"[А-Я][а-я]+ ([А-Я][а-я]+ов); \1", third)
        and "Петров" not in third
    )


def test_name_surrogate_and_gender_are_consistent_across_titles(spark):
    pseudonymized_df = replace_pii(
        table(
            spark, enumerate(["Ms. Tendai Okafor", "Dr. Tendai Okafor", "Dr. Tendai"])
        ),
        KEY,
    )
    first, second, third = (
        text.split()[1:]
        for _, text in collect_sorted_rows(pseudonymized_df, "doc_id", "text")
    )
    assert (
        first == second
        and third == first[:1]
        and GIVEN_NAMES[first[0].lower()] == "female_name"
    )


def test_handles_edge_case_rows_and_long_texts(spark):
    long_text = generate_text(300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "clean"),
        (4, f"{long_text} 192.0.2.17"),
        *[(None, "😀 192.0.2.17")] * 2,
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "row row_no mentions spans edits pii_spans"
    )
    actual = collect_sorted_rows(
        replace_pii(docs), "doc_id", "text", "pii_spans.start", "row"
    )
    surrogate_ip = actual[0][1][2:]
    assert surrogate_ip != "192.0.2.17" and actual == [
        *[(None, f"😀 {surrogate_ip}", [2], "clash")] * 2,
        *[(doc_id, text, [], "clash") for doc_id, text in rows[:3]],
        (4, f"{long_text} {surrogate_ip}", [len(long_text) + 1], "clash"),
    ]
    assert replace_pii(table(spark, [])).isEmpty()


def test_replaces_all_pii_in_sample_documents_and_preserves_other_text(
    spark, medium_dir
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|\b[0-9a-fA-F]{16,}\b"
    )
    before = dict(
        collect_sorted_rows(
            read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
        )
    )
    after = dict(
        collect_sorted_rows(
            pseudonymized_documents(spark, medium_dir), "doc_id", "text"
        )
    )
    originals, surrogates = (
        set(pii_pattern.findall("\n".join(texts.values()))) for texts in (before, after)
    )
    assert len(originals) == len(surrogates) > 50 and not originals & surrogates
    assert [pii_pattern.sub("", text) for text in before.values()] == [
        pii_pattern.sub("", text) for text in after.values()
    ]
