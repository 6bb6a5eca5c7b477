"""Lexicon-based sentiment scoring for tips and photo captions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, lit, lower, replace, split, when


@dataclass(frozen=True)
class Lexicon:
    """Lowercase positive (+1) and negative (-1) sentiment words."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    @classmethod
    def from_text(cls, positive: str, negative: str) -> Lexicon:
        """Build a lexicon from two whitespace-separated word lists."""
        return cls(tuple(positive.split()), tuple(negative.split()))


# Lexicon used for the model's features.
STANDARD_LEXICON = Lexicon.from_text(
    positive="""
        accessible adoring adoringly advanced amazing best comfort comfortable crisp delicious
        excellent fancy fantastic favorite fresh friendly good great juicy love nice polite
        professional professionally satisfying strong well worth yummy
    """,
    negative="""
        bad bland burnt delay delayed expensive fail lack messy poor poorly sad saddest slow slowest
    """,
)

# Smaller lexicon used for the exploratory report. The spelling "favorate" is intentional.
EXPLORATORY_LEXICON = Lexicon.from_text(
    positive="""
        accessible adoring adoringly advanced amazing best comfort comfortable delicious excellent
        fancy fantastic favorate friendly good great love nice polite professional professionally
        well yummy
    """,
    negative="bad delay delayed expensive fail messy poor poorly sad saddest slow slowest",
)

# Characters removed from anywhere in a word when ``strip`` is set.
PUNCTUATION = "!,."


def tokenize(text: Column | str, strip: bool = False) -> Column:
    """Lowercase the text and split it on each space. Other whitespace stays in the tokens."""
    cleaned = lower(text)
    if strip:
        for char in PUNCTUATION:
            cleaned = replace(cleaned, lit(char))
    return split(cleaned, " ")


def polarity(token: Column, lexicon: Lexicon = STANDARD_LEXICON) -> Column:
    """Return 1 for a positive word, -1 for a negative word and 0 for any other token."""
    return (
        when(token.isin(*lexicon.positive), 1)
        .when(token.isin(*lexicon.negative), -1)
        .otherwise(0)
    )


def lexicon_score(
    text: Column | str, lexicon: Lexicon = STANDARD_LEXICON, strip: bool = False
) -> Column:
    """Sum the polarities of all tokens in the text. Returns 0 for null text.

    A token like ``great!`` only matches with ``strip``, which removes punctuation first.
    """
    score = aggregate(
        tokenize(text, strip), lit(0), lambda acc, token: acc + polarity(token, lexicon)
    )
    return coalesce(score, lit(0))
