"""Apply the fill-in-the-middle (FIM) transformation for infilling training (Bavarian et al., 2022).

Texts are never split into arrays. Instead, the units in each text are counted and used to build a
per-row regex, ``(unit{a}+)(unit{b-a}+)(.*)``, whose single match captures the prefix, middle and
suffix for the replacement to reorder. Possessive quantifiers keep no backtracking state, so
matching takes linear time and constant stack space. Only built-in expressions are used, with no
shuffle. Random values are derived from a hash of the id, so task retries produce the same rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    format_string,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    when,
)

from starcast.llm.batches import sanitize_text

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Each pattern matches at any position before the end, so its matches cover the entire text.
UNIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++",
    "line": r"[^\n]*+\n|[^\n]++",
    "character": r"(?s:.)",
}

# Section order for each form: prefix (0), middle (1) and suffix (2).
_LAYOUTS = {PSM: (0, 2, 1), SPM: (2, 0, 1)}


@dataclass(frozen=True)
class InfillSettings:
    """Sampling rates, split granularity and section markers for the FIM transformation.

    Attributes:
        unit: Split granularity: ``word`` (including leading whitespace), ``line`` or ``character``.
        infill_percent: Probability, in percent, that a text is transformed.
        suffix_first_percent: Probability, in percent, that a transformed text uses the SPM form.
        markers: Sentinel tokens that precede the prefix, middle and suffix. They must not overlap.
        seed: Random seed for choosing forms and split points.
    """

    unit: str = "word"
    infill_percent: int = 50
    suffix_first_percent: int = 80
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    seed: int = 42

    def __post_init__(self) -> None:
        if self.unit not in UNIT_PATTERNS:
            raise ValueError(f"the unit must be one of {', '.join(UNIT_PATTERNS)}")
        has_nested_marker = any(a in b for a, b in permutations(self.markers, 2))
        pairs = product(self.markers, repeat=2)
        if has_nested_marker or any(
            a.endswith(b[:n]) for a, b in pairs for n in range(1, len(b))
        ):
            raise ValueError(
                "markers that can overlap can't be told apart in the output"
            )


DEFAULT_INFILL_SETTINGS = InfillSettings()


def fill_in_middle(
    docs: DataFrame, settings: InfillSettings = DEFAULT_INFILL_SETTINGS
) -> DataFrame:
    """Apply FIM and return each row's ``doc_id``, unit count ``n``, ``form`` and ``output`` text.

    Two split points are sampled from the ``n + 1`` unit boundaries, so any section may be empty.
    The ``psm`` form is prefix, suffix, middle, each preceded by its marker; ``spm`` puts the suffix
    first; ``plain`` leaves the text unchanged. Texts that contain a marker always stay plain, so
    ``restore`` can reconstruct every text exactly.

    Null text is treated as empty, empty text stays plain, and long texts are never truncated. Rows
    with the same id, including a null id, get the same random values. Other columns are ignored,
    and empty input returns no rows.
    """
    unit_pattern = UNIT_PATTERNS[settings.unit]
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    digest = sha2(concat(lit(f"{settings.seed}:"), doc_id), 256)
    prepared_df = docs.select(
        "doc_id", sanitize_text().alias("text"), digest.alias("digest")
    ).withColumns(
        {
            "n": regexp_count("text", lit(unit_pattern)).cast("bigint"),
            "form": _choose_form(settings),
        }
    )
    split_points = [_random_draw(draw_index) % (col("n") + 1) for draw_index in (0, 1)]
    start = least(*split_points)
    end = greatest(*split_points)
    group_template = f"((?>{unit_pattern}){{%d}}+)"
    pattern = format_string(
        rf"\A{group_template}{group_template}((?s:.*+))", start, end - start
    )
    fim_text = regexp_replace("text", pattern, _replacement_template(settings))
    output = when(col("form") == PLAIN, col("text")).otherwise(fim_text)
    return prepared_df.select("doc_id", "n", "form", output.alias("output"))


def _random_draw(draw_index: int) -> Column:
    return conv(substring("digest", 8 * draw_index + 1, 8), 16, 10).cast("bigint")


def _choose_form(settings: InfillSettings) -> Column:
    text = col("text")
    is_ineligible = reduce(or_, map(text.contains, settings.markers), text == "")
    return (
        when((_random_draw(2) % 100 >= settings.infill_percent) | is_ineligible, PLAIN)
        .when(_random_draw(3) % 100 < settings.suffix_first_percent, SPM)
        .otherwise(PSM)
    )


def _replacement_template(settings: InfillSettings) -> Column:
    escaped_markers = [
        re.sub(r"\W|\d", r"\\\g<0>", marker) for marker in settings.markers
    ]
    psm, spm = (
        "".join(f"{escaped_markers[i]}${i + 1}" for i in _LAYOUTS[form])
        for form in (PSM, SPM)
    )
    return when(col("form") == PSM, psm).otherwise(spm)


def split_sections(
    output_col: str = "output", settings: InfillSettings = DEFAULT_INFILL_SETTINGS
) -> list[Column]:
    """Extract the prefix, middle and suffix of a FIM text, each from its marker up to the next."""

    def extract_section(marker: str) -> Column:
        remainder = substring_index(output_col, marker, -1)
        return reduce(
            lambda acc, delimiter: substring_index(acc, delimiter, 1),
            settings.markers,
            remainder,
        )

    return [extract_section(marker) for marker in settings.markers]


def restore(
    fim_df: DataFrame, settings: InfillSettings = DEFAULT_INFILL_SETTINGS
) -> DataFrame:
    """Recover ``prefix``, ``middle``, ``suffix`` and the original ``text`` from FIM output.

    Reads ``output`` and ``form``. The sections are null for plain rows. Other columns are kept.
    """
    names = ("prefix", "middle", "suffix")
    is_fim = col("form") != PLAIN
    sections = {
        name: when(is_fim, section)
        for name, section in zip(names, split_sections("output", settings))
    }
    return fim_df.withColumns(sections).withColumn(
        "text", coalesce(concat(*names), "output")
    )
