"""PII formats: how each identifier type is matched, validated, ranked and unranked back to text."""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache
from itertools import pairwise
from typing import NamedTuple

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = "|".join(_MONTHS)

# Country codes grouped by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_LENGTHS = {
    code: n for n, codes in _IBAN_COUNTRIES.items() for code in codes.split()
}

# Calling codes grouped by (min, max) national number length. Unlisted codes have three digits.
_CALLING_CODES = {
    (6, 11): "39 49",
    (7, 9): "46 353",
    (7, 10): "95",
    (7, 13): "43",
    (8, 8): "45 47 53 65 852",
    (8, 9): "32 36 51 66 971 972",
    (8, 10): "20 60 64 82",
    (8, 12): "62",
    (9, 9): "27 31 33 34 40 41 48 56 61 93 94 351 380 420 421 966",
    (9, 10): "44 63 81 84 92",
    (10, 10): "1 7 30 52 57 58 90 91 98",
    (10, 11): "54 55 86",
}
_PHONE_LENGTHS = {
    code: n for n, codes in _CALLING_CODES.items() for code in codes.split()
}
_DEFAULT_PHONE_LENGTHS = (7, 12)

# Issuer prefixes of the major card networks.
_CARD_ISSUER_PREFIX = re.compile(r"2[2-7]|3[04-8]|4|5[1-5]|6011|6[245]")
_YEAR_PREFIX = re.compile(r"19|20")

# Accents and vowel signs, which are part of a word but are not matched by ``\w``.
_COMBINING_MARKS = "".join(
    c for c in map(chr, range(0x300, 0x3100)) if unicodedata.category(c)[0] == "M"
)

# Code point boundaries of the 1-, 2-, 3- and 4-byte UTF-8 ranges.
_UTF8_BOUNDARIES = (0, 0x80, 0x800, 0x10000, 0x110000)

_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


class RankedValue(NamedTuple):
    """A value encoded as its rank within the domain of its format.

    Attributes:
        number: Rank of the value.
        size: Domain size, the exclusive upper bound on the rank.
        write: Converts a rank to text in the value's layout, or None if it doesn't fit the format.
        group: Distinguishes formats of the same identifier type that have the same domain size.
        doubt: Penalty score. When matches of the same type overlap, the lower score wins.
        n_optional: Number of trailing digits that may belong to the text following the value.
    """

    number: int
    size: int
    write: Callable[[int], str | None]
    group: str = ""
    doubt: int = 0
    n_optional: int = 0


def _rank_parts(
    parts: Sequence, domains: Sequence[Sequence], formatter: Callable
) -> RankedValue | None:
    """Rank the parts as a mixed-radix number, or return None if any is outside its domain."""
    if any(part not in domain for part, domain in zip(parts, domains)):
        return None
    rank = 0
    for part, domain in zip(parts, domains):
        rank = rank * len(domain) + domain.index(part)

    def unrank(rank: int) -> str:
        decoded_parts = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            decoded_parts.append(domain[index])
        return formatter(decoded_parts[::-1])

    return RankedValue(rank, math.prod(map(len, domains)), unrank) if parts else None


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_digits(template: str, digits: str) -> str:
    digit_iter = iter(digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), template)


def _rank_digits(digits: str, formatter: Callable[[str], str | None]) -> RankedValue:
    return RankedValue(
        int(digits), 10 ** len(digits), lambda n: formatter(f"{n:0{len(digits)}d}")
    )


def _luhn_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _rank_card(text: str) -> RankedValue | None:
    """Rank a card number. Pseudonyms keep its prefix class: card issuer, year or neither."""

    def get_prefix_penalty(number: str) -> int:
        return (
            0
            if _CARD_ISSUER_PREFIX.match(number)
            else 2 if _YEAR_PREFIX.match(number) else 1
        )

    def format_card(payload: str) -> str | None:
        same_prefix_class = get_prefix_penalty(payload) == get_prefix_penalty(digits)
        return (
            _replace_digits(text, payload + _luhn_digit(payload))
            if same_prefix_class
            else None
        )

    digits = _extract_digits(text)
    if digits[-1] != _luhn_digit(digits[:-1]):
        return None
    penalty = 2 * get_prefix_penalty(digits) + (" " in text and "-" in text)
    return _rank_digits(digits[:-1], format_card)._replace(doubt=penalty)


def _rank_iban(text: str) -> RankedValue | None:
    def format_iban(account: str) -> str:
        account = _replace_digits(text[4:], account)
        numeric_iban = "".join(
            str(int(c, 36)) for c in f"{account}{text[:2]}00" if c != " "
        )
        return f"{text[:2]}{98 - int(numeric_iban) % 97:02d}{account}"

    account = _extract_digits(text[4:])
    length = len(text.replace(" ", ""))
    if length != _IBAN_LENGTHS.get(text[:2], length):
        return None
    is_valid = account and format_iban(account) == text
    return _rank_digits(account, format_iban) if is_valid else None


def _rank_ssn(text: str) -> RankedValue | None:
    parts = [int(part) for part in text.split("-")]
    return _rank_parts(
        parts, _SSN_PARTS, lambda new_parts: "{:03d}-{:02d}-{:04d}".format(*new_parts)
    )


def _rank_phone(text: str) -> RankedValue | None:
    """Rank the national number only. Numbers without a calling code are assumed North American."""
    digits = _extract_digits(text)
    code, prefix = "1", digits[:-10]
    if text[0] == "+":
        code = next(
            (digits[:n] for n in (1, 2) if digits[:n] in _PHONE_LENGTHS), digits[:3]
        )
        prefix = code + "0" if re.match(rf"\+{code}\W?\(0\)", text) else code
    national = digits[len(prefix) :]
    if not 8 <= len(code + national) <= 15:
        return None
    min_length, max_length = _PHONE_LENGTHS.get(code, _DEFAULT_PHONE_LENGTHS)
    ranked = _rank_digits(
        national, lambda new_digits: _replace_digits(text, prefix + new_digits)
    )
    penalty = 0 if min_length <= len(national) <= max_length else 1
    return ranked._replace(
        group=code, doubt=penalty, n_optional=max(len(national) - min_length, 0)
    )


def _rank_ipv4(text: str) -> RankedValue | None:
    octets = text.split(".")
    domains = [_OCTETS_BY_DIGITS[len(octet)] for octet in octets]
    return _rank_parts(
        [int(octet) for octet in octets],
        domains,
        lambda parts: ".".join(map(str, parts)),
    )


def _to_lowercase(character: str) -> str:
    lower = character.lower()
    return lower if len(lower) == 1 and lower.upper() == character else character


def _character_class(character: str) -> tuple[str, str, bool]:
    """Return (script, category, has uppercase form), using the frozen Unicode 3.2 names."""
    script = unicodedata.ucd_3_2_0.name(character, "").partition(" ")[0]
    upper = character.upper()
    return (
        script,
        unicodedata.category(character),
        upper != character == _to_lowercase(upper),
    )


@cache
def _build_alphabets(n_bytes: int) -> dict[tuple, str]:
    chars_by_class = defaultdict(list)
    for character in map(chr, range(*_UTF8_BOUNDARIES[n_bytes - 1 : n_bytes + 1])):
        if (
            character.isalnum() or character in _COMBINING_MARKS
        ) and character == _to_lowercase(character):
            chars_by_class[_character_class(character)].append(character)
    return {
        char_class: "".join(characters)
        for char_class, characters in chars_by_class.items()
    }


@cache
def _get_alphabet(character: str) -> str:
    """Return the lowercase letters or digits that can replace a character, if any."""
    lower = _to_lowercase(character)
    return _build_alphabets(bisect_right(_UTF8_BOUNDARIES, ord(lower))).get(
        _character_class(lower), ""
    )


def _rank_email(text: str) -> RankedValue | None:
    """Rank everything before the top-level domain. Case is preserved but doesn't affect the rank."""
    # In scripts written without spaces, the preceding words can run into an ASCII address.
    for prev_char, next_char in pairwise(text.partition("@")[0]):
        if (
            next_char.isascii()
            and next_char.isalnum()
            and unicodedata.category(prev_char) == "Lo"
        ):
            return None
    prefix, _, tld = text.rpartition(".")
    alphabets = {
        i: _get_alphabet(c) for i, c in enumerate(prefix) if len(_get_alphabet(c)) > 1
    }

    def format_email(replacements: list[str]) -> str:
        characters = list(text)
        for i, lower in zip(alphabets, replacements):
            characters[i] = (
                lower if text[i] == _to_lowercase(text[i]) else lower.upper()
            )
        return "".join(characters)

    ranked = _rank_parts(
        [_to_lowercase(text[i]) for i in alphabets], [*alphabets.values()], format_email
    )
    return ranked and ranked._replace(doubt=0 if tld.isascii() else 1)


def _date_shape(day: date) -> str:
    return str((day.month < 10, day.day < 10, day.day <= 12, day.day == day.month))


@cache
def _group_dates_by_shape() -> dict[str, list[date]]:
    dates_by_shape = defaultdict(list)
    for day in map(
        date.fromordinal, range(FIRST_DATE.toordinal(), LAST_DATE.toordinal() + 1)
    ):
        if day.month <= day.day:
            dates_by_shape[_date_shape(day)].append(day)
    return dates_by_shape


def _rank_date(text: str) -> RankedValue | None:
    """Rank a date among those with the same day and month widths, so pseudonyms fit any layout.

    A day that is also a valid month maps to another such day, and swapping the day and month swaps
    them in the pseudonym too. An ambiguous date like ``05/03/2001`` therefore stays consistent with
    the same date in other layouts, whether it was meant as day-first or month-first.
    """
    parts = re.split(r"([^0-9A-Za-z]+)", text)
    first, separator = parts[:2]
    if first.isdigit() and len(first) == 4:
        order = "ymd"
    elif first.isalpha() or (separator in "/-" and int(first) <= 12):
        order = "mdy"
    else:
        order = "dmy"
    fields = dict(zip(order, parts[::2]))
    y, m, d = (
        _MONTHS.index(f) + 1 if f.isalpha() else int(f) for f in map(fields.get, "ymd")
    )
    try:
        canonical_date = date(y, d, m) if d < m <= 12 else date(y, m, d)
    except ValueError:
        return None
    if not FIRST_DATE <= canonical_date <= LAST_DATE:
        return None
    domain = _group_dates_by_shape()[_date_shape(canonical_date)]

    def unrank(rank: int) -> str:
        new_fields = dict(zip("ydm" if d < m else "ymd", domain[rank].timetuple()))
        new_parts = list(parts)
        new_parts[::2] = [
            (
                _MONTHS[new_fields[name] - 1]
                if original.isalpha()
                else f"{new_fields[name]:0{len(original)}d}"
            )
            for name, original in fields.items()
        ]
        return "".join(new_parts)

    return RankedValue(
        bisect_left(domain, canonical_date),
        len(domain),
        unrank,
        _date_shape(canonical_date),
    )


class IdentifierFormat(NamedTuple):
    """A regex that finds candidate identifiers, and a function that validates and ranks them."""

    pattern: str
    number: Callable[[str], RankedValue | None]


# Ordered by precedence, since any four digit groups can look like a card. Digits are ASCII only.
IDENTIFIER_FORMATS = {
    "email": IdentifierFormat(
        rf"(?u:[\w{_COMBINING_MARKS}.%+-]{{1,64}}+@(?:[\w{_COMBINING_MARKS}-]{{1,63}}\.){{1,8}}"
        rf"(?:[A-Za-z]{{2,24}}|[^\W\d_A-Za-z][\w{_COMBINING_MARKS}]{{1,23}}))",
        _rank_email,
    ),
    "iban": IdentifierFormat(r"[A-Z]{2}\d\d(?: ?[A-Z0-9]){11,30}", _rank_iban),
    "phone": IdentifierFormat(
        r"(?:1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .-]?\(?\d\)?){6,14}[ .-]?\d",
        _rank_phone,
    ),
    "ssn": IdentifierFormat(r"\d{3}-\d\d-\d{4}", _rank_ssn),
    "ipv4": IdentifierFormat(r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _rank_ipv4),
    "date": IdentifierFormat(
        r"\d{4}[-/]\d\d?[-/]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{4}"
        rf"|(?:{_MONTH_PATTERN}) \d\d?,? \d{{4}}|\d\d? (?:{_MONTH_PATTERN}),? \d{{4}}",
        _rank_date,
    ),
    "card": IdentifierFormat(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", _rank_card
    ),
}
