"""Tests for format-preserving, consistent, reversible pseudonyms. All identifiers are synthetic."""

from __future__ import annotations

import random
import re
import unicodedata
from datetime import datetime
from itertools import combinations

import hypothesis
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm import queries
from starcast.llm.feistel import FeistelCycle
from starcast.llm.identifier_formats import FIRST_DATE, IDENTIFIER_FORMATS, LAST_DATE
from starcast.llm.pseudonyms import pseudonymize, restore, substitute_identifiers
from starcast.llm.tables import read_corpus_table
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_edge_case_documents
from tests.support import settings, collect_tuples

KEY = b"made up for the tests"

IDENTIFIERS = {
    "Jo.Müller-7@mail.example.com": "email",
    "иван.Петров@пример.com": "email",
    "δοκιμή@παράδειγμα.ελ": "email",
    "अजय.शर्मा@डाटा.भारत": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "ES91 2100 0418 4502 0005 1332": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "078-05-1120": "ssn",
    "192.0.2.17": "ipv4",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "+33 (0)1 99 00 12 34": "phone",
    "+49 30 23125 1": "phone",
    "1984-02-29": "date",
    "25/12/2001": "date",
    "31.01.1999": "date",
}


def pseudonym(text, key=KEY):
    return substitute_identifiers(text, key)[0]


def shape(text):
    return [
        category if category[0] in "LMN" else c
        for c in text
        for category in [unicodedata.category(c)]
    ]


@pytest.mark.parametrize("size", [2, 3, 10, 26, 101, 1000])
def test_permutation_is_a_single_invertible_cycle(size):
    cycle = FeistelCycle(KEY, "test", size)
    visited = [0]
    for _ in range(size):
        visited.append(cycle.step(visited[-1]))
    assert sorted(visited[1:]) == list(range(size))
    assert [cycle.step(value, -1) for value in visited[1:]] == visited[:-1]


@pytest.mark.parametrize(("value", "kind"), IDENTIFIERS.items())
def test_pseudonym_is_a_different_valid_value_in_the_same_format(value, kind):
    text, [(detected_kind, start, end)] = substitute_identifiers(
        f"é see {value}, then", KEY
    )
    replacement = text[start:end]
    assert (detected_kind, text) == (kind, f"é see {replacement}, then")
    assert replacement != value and shape(replacement) == shape(value)
    assert IDENTIFIER_FORMATS[kind].number(replacement) is not None
    assert substitute_identifiers(text, KEY, -1)[0] == f"é see {value}, then"
    assert pseudonym(value, b"another key") != replacement


def test_pseudonyms_have_valid_luhn_and_iban_checksums():
    card = [int(digit) for digit in pseudonym("4111111111111111")]
    assert (
        sum(card[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in card[::2])
    ) % 10 == 0
    iban = pseudonym("DE89370400440532013000")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


@pytest.mark.parametrize(
    "text",
    """4111111111111112 DE00370400440532013000 666-05-1120 256.1.1.1 1.2.3.4.5 2023-02-29 13/13/2001
    1234-05-06 v4.0 a@b x4111111111111111 3.14159 100,000""".split(),
)
def test_invalid_identifiers_are_unchanged(text):
    assert substitute_identifiers(text, KEY) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(text):
        return re.sub(r"\D", "", pseudonym(text))

    assert get_pseudonym_digits("4111-1111-1111-1111") == get_pseudonym_digits(
        "4111111111111111"
    )
    assert get_pseudonym_digits("+1 (202) 555-0143") == "1" + get_pseudonym_digits(
        "202-555-0143"
    )
    assert pseudonym("JO@EXAMPLE.COM") == pseudonym("jo@example.com").upper()


@hypothesis.settings(deadline=None)
@given(st.dates(FIRST_DATE, LAST_DATE))
def test_date_pseudonyms_are_consistent_across_formats(date):
    numeric_formats = "%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%d.%m.%Y"
    formats = {f"{date:{fmt}}": fmt for fmt in numeric_formats}
    formats[f"{date.day}-{date.month}-{date.year}"] = "%d-%m-%Y"
    formats[f"{date:%B} {date.day}, {date.year}"] = "%B %d, %Y"
    (new_date,) = {
        datetime.strptime(pseudonym(text), fmt).date() for text, fmt in formats.items()
    }
    assert new_date != date
    for text in (*formats, f"{date.day}/{date.month}/{date.year}", f"{date:%d %B %Y}"):
        assert substitute_identifiers(pseudonym(text), KEY, -1)[0] == text


@pytest.mark.parametrize("value", IDENTIFIERS)
def test_adjacent_number_does_not_change_pseudonym(value):
    for number in (1, 7, 24, 100, 365, *range(1900, 2100), 12345):
        assert pseudonym(f"{number} {value}") == f"{number} {pseudonym(value)}"
        with_suffix = pseudonym(f"{value} {number} EUR")
        assert with_suffix.startswith(pseudonym(value))
        assert with_suffix.endswith(f" {number} EUR") or value.startswith("+49")
        assert (
            substitute_identifiers(with_suffix, KEY, -1)[0] == f"{value} {number} EUR"
        )


def test_pseudonymizes_emails_in_non_latin_scripts():
    assert not re.search("иван|петров|пример", pseudonym("иван.петров@пример.com"))
    assert pseudonym("ИВАН@ПРИМЕР.РФ") == pseudonym("иван@пример.рф").upper()
    assert (
        pseudonym("请联系jo@example.com谢谢")
        == f"请联系{pseudonym('jo@example.com')}谢谢"
    )
    assert not re.search("用户|例子", pseudonym("用户@例子.公司"))


def test_every_valid_identifier_substring_is_replaced():
    rng = random.Random(0)
    for _ in range(300):
        values = rng.choices([*IDENTIFIERS, "2019", "100", "12", "pay", "EUR"], k=5)
        text = rng.choice([" ", " ", ", "]).join(values)
        pseudonymized, findings = substitute_identifiers(text, KEY)
        assert [kind for kind, *_ in findings] == list(
            filter(None, map(IDENTIFIERS.get, values))
        )
        assert substitute_identifiers(pseudonymized, KEY, -1)[0] == text
        boundaries = [match.start() for match in re.finditer(r"(?<!\w)|(?!\w)", text)]
        for start, end in combinations(boundaries, 2):
            for pattern, validate in IDENTIFIER_FORMATS.values():
                if re.fullmatch(pattern, text[start:end]) and validate(text[start:end]):
                    assert pseudonymized[start:end] != text[start:end]


def test_warns_when_using_the_default_key(spark, small_dir):
    with pytest.warns(UserWarning, match="anybody can reverse"):
        queries.pseudonymized_texts(spark, small_dir)


def test_edge_case_rows_round_trip(spark):
    pii_text = " and ".join(IDENTIFIERS)
    rows = [
        *EDGE_CASE_ROWS,
        (10, f"{LONG_TEXT} {pii_text}", "", "", 0),
        (None, pii_text, "", "", 0),
    ]
    docs = make_edge_case_documents(spark, rows)
    pseudonymized = pseudonymize(docs, KEY)
    changed = [row for row in pseudonymized.collect() if row.pseudonyms]
    assert [[p.kind for p in row.pseudonyms] for row in changed] == [
        [*IDENTIFIERS.values()]
    ] * 2
    assert {row.text[-len(pii_text) :] for row in changed} == {pseudonym(pii_text)}
    assert collect_tuples(
        restore(pseudonymized, KEY).drop("pseudonyms")
    ) == collect_tuples(docs)
    assert pseudonymize(pseudonymized, KEY).columns == pseudonymized.columns
    assert pseudonymize(make_edge_case_documents(spark, []), KEY).collect() == []


def test_replaces_all_emails_phones_and_ips_in_sample_data(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir).select("doc_id", "text")
    with settings(spark, {queries.PSEUDONYM_KEY_CONF: KEY.decode()}):
        result = queries.pseudonymized_texts(spark, medium_dir).select("doc_id", "text")
    pii_pattern = re.compile(r"\S+@[\w.]+|\(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+")
    before = {
        value for row in docs.collect() for value in pii_pattern.findall(row.text)
    }
    after = {
        value for row in result.collect() for value in pii_pattern.findall(row.text)
    }
    assert before and before.isdisjoint(after)
    assert collect_tuples(result) == [
        (doc_id, pseudonym(text)) for doc_id, text in collect_tuples(docs)
    ]
    assert collect_tuples(restore(result, KEY)) == collect_tuples(docs)
