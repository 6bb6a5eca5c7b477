"""Replace personal identifiers (PII) with format-preserving pseudonyms.

Email addresses, IBANs, payment cards, US social security numbers, IPv4 addresses, phone numbers
and dates are detected by regex and validated by checksum or range. Each is ranked among the valid
values of its format and mapped to another by a keyed Feistel permutation, so card numbers keep a
valid check digit and dates remain valid. The mapping is deterministic across documents and runs,
needs no lookup table or shuffle, and is reversible with the key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from starcast.llm.batches import apply_text_udf
from starcast.llm.feistel import FeistelCycle
from starcast.llm.identifier_formats import IDENTIFIER_FORMATS, RankedValue

# An identifier must not be adjacent to a letter or digit, but a date may be followed by a time.
_END_BOUNDARY = r"(?:(?![^\W_])|(?=T\d\d:))"
_PATTERNS = {
    name: re.compile(f"(?a)(?:{kind.pattern}){_END_BOUNDARY}")
    for name, kind in IDENTIFIER_FORMATS.items()
}
_START = re.compile(
    rf"(?a)(?<![^\W_])(?={'|'.join(kind.pattern for kind in IDENTIFIER_FORMATS.values())})"
)
_GROUP_END = re.compile(r"(?<=\w)\b|\Z")

_FINDING_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "pseudonyms": pa.list_(_FINDING_TYPE)})


class IdentifierMatch(NamedTuple):
    """A text span holding a valid identifier. On overlap, the lower rank takes precedence."""

    rank: tuple[int, int]
    start: int
    end: int
    kind: str
    value: RankedValue


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the identifiers in ``text`` and record their spans in the ``pseudonyms`` column.

    Each entry has a ``kind`` and the pseudonym's ``start`` and exclusive ``end``, as character
    offsets into the new text. An identifier never maps to itself. Matches that fail validation are
    left unchanged. An adjacent number does not affect an identifier's pseudonym, unless the two
    parse as another card of a known network. For variable-length phone formats, a short trailing
    number may be replaced along with the phone number.

    Null and empty texts are unchanged, and long texts are scanned in full. Rows are processed
    independently, including duplicates and rows with a null id. An existing ``pseudonyms`` column
    is overwritten and other columns are preserved. Empty input yields no rows.
    """
    result = _substitute_text_column(key, 1)
    return docs.withColumns(
        {"text": result["text"], "pseudonyms": result["pseudonyms"]}
    )


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Restore the identifiers in ``text`` that ``pseudonymize`` replaced using the same key.

    Rows are handled as in ``pseudonymize``. Pseudonyms are detected again from the text, so one
    that happens to form a more likely card number with an adjacent number is restored incorrectly.
    """
    return docs.withColumn("text", _substitute_text_column(key, -1)["text"])


def substitute_identifiers(
    text: str, key: bytes, direction: int = 1
) -> tuple[str, list[tuple[str, int, int]]]:
    """Permute each identifier by one step and return the new text and (kind, start, end) spans."""
    parts, spans, input_pos, output_pos = [], [], 0, 0
    for _, start, end, kind, value in _find_identifiers(text):
        number = _step_cycle(value, value.number, key, kind, direction)
        while (replacement := value.write(number)) is None:
            number = _step_cycle(value, number, key, kind, direction)
        parts += [text[input_pos:start], replacement]
        output_pos += start - input_pos + len(replacement)
        spans.append((kind, output_pos - len(replacement), output_pos))
        input_pos = end
    return "".join([*parts, text[input_pos:]]), spans


def _step_cycle(
    value: RankedValue, number: int, key: bytes, kind: str, direction: int
) -> int:
    """Return the next number in the cycle. Optional digits do not affect the preceding digits."""
    tweak = f"{kind}{value.group}"
    scale = 10**value.n_optional
    permuted = FeistelCycle(key, tweak, value.size // scale).step(
        number // scale, direction
    )
    while scale > 1:
        plaintext_prefix = number // scale if direction > 0 else permuted
        scale = scale // 10
        digit_cycle = FeistelCycle(
            key, f"{tweak}:{value.size // scale}:{plaintext_prefix}", 10
        )
        permuted = 10 * permuted + digit_cycle.step(number // scale % 10, direction)
    return permuted


def _find_candidate_matches(text: str) -> Iterator[IdentifierMatch]:
    """Yield all valid identifiers. Patterns can overmatch, so each group boundary is tried too."""
    for start in map(re.Match.start, _START.finditer(text)):
        for precedence, (kind, pattern) in enumerate(_PATTERNS.items()):
            if longest_match := pattern.match(text, start):
                for end in map(
                    re.Match.start,
                    _GROUP_END.finditer(text, start, longest_match.end()),
                ):
                    full_match = pattern.fullmatch(text, start, end)
                    if value := full_match and IDENTIFIER_FORMATS[kind].number(
                        full_match[0]
                    ):
                        yield IdentifierMatch(
                            (precedence, value.doubt), start, end, kind, value
                        )


def _find_identifiers(text: str) -> list[IdentifierMatch]:
    """Return the best-ranked disjoint matches, each extended as far as possible without overlap."""
    candidates = sorted(_find_candidate_matches(text))
    covered_positions = set()
    selected = {}

    def select_if_disjoint(candidate: IdentifierMatch, start: int) -> None:
        if start < candidate.end and covered_positions.isdisjoint(
            range(start, candidate.end)
        ):
            covered_positions.update(range(start, candidate.end))
            selected[candidate.start] = candidate

    for candidate in candidates:
        select_if_disjoint(candidate, candidate.start)
    for candidate in candidates:
        if (
            current := selected.get(candidate.start)
        ) and current.rank == candidate.rank:
            select_if_disjoint(candidate, current.end)
    return [selected[start] for start in sorted(selected)]


def _substitute_text_column(key: bytes, direction: int) -> Column:
    if not key:
        raise ValueError("pseudonyms need a key that isn't empty")

    def substitute_batch(texts: pa.Array) -> list[tuple]:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        return [
            substitute_identifiers(text, key, direction) if is_candidate else (text, [])
            for text, is_candidate in zip(texts.to_pylist(), candidate_mask)
        ]

    return apply_text_udf(make_valid_utf8("text"), substitute_batch, _RESULT_TYPE)
