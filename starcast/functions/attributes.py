"""Numeric encoders for a business's attribute map, state and check-in map.

Keys and values must match exactly, including case and whitespace. A null map is treated as empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    btrim,
    coalesce,
    find_in_set,
    get,
    lit,
    map_contains_key,
    map_values,
    nullif,
    regexp_extract_all,
    regexp_substr,
    try_element_at,
    when,
)

# Categories in ordinal encoding order (1-based).
NOISE_LEVELS = ("quiet", "average", "loud", "very_loud")
ATTIRE_LEVELS = ("casual", "formal", "dressy")

# States in ordinal encoding order (1-based). Saved models depend on these positions, so do not
# change the list, even though AZ is missing and SD is misspelled as DS.
STATES = tuple("""
    AL AK AR AS CA CO CT DE DC FL GA GU HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT
    NE NV NH NJ NM NY NC ND MP OH OK OR PA PR RI SC DS TN TX TT UT VT VA VI WA WV WI WY
    """.split())

# Representations of true after string, boolean and numeric values are cast to string.
TRUE_LITERALS = ("True", "true", "1")

_DICT_ENTRY_PATTERN = r"""(?sx)
    (?: \A \s* \{ (?= .* \} \s* \z ) | (?! \A ) \G )        # first, or right after another entry
    \s* u? (['"]) (.*?) \1 \s* : \s*                        # group 2: the name
    (   u? ' (?: [^'\\]++ | \\. )*+ '                       # group 3: the value
      | u? " (?: [^"\\]++ | \\. )*+ "
      | [^,}]*+
    ) \s* [,}]
"""
_TRUE_LITERAL_PATTERN = r"""\A(?:True|u?'True'|u?"True")\z"""
_WHITESPACE = " \t\n\v\f\r"


def _get_attribute(attributes: Column | str, key: str) -> Column:
    return try_element_at(attributes, lit(key))


def _ordinal_encode(
    value: Column | str, levels: Sequence[str], default: float
) -> Column:
    """Return the 1-based position of a value in ``levels``, or ``default`` if not found."""
    if not levels:
        return lit(default)
    position = find_in_set(value, lit(",".join(levels)))
    return coalesce(nullif(position, lit(0)), lit(default))


def int_attribute(attributes: Column | str, key: str, default: int = 0) -> Column:
    """Parse an attribute of one to nine ASCII digits as an integer, else return ``default``."""
    digits = regexp_substr(_get_attribute(attributes, key), lit(r"\A[0-9]{1,9}\z"))
    return coalesce(digits.cast("int"), lit(default))


def noise_level(attributes: Column | str, default: float = 2.5) -> Column:
    """Encode noise from 1 (quiet) to 4 (very loud). Unknown values default to the midpoint."""
    return _ordinal_encode(
        _get_attribute(attributes, "NoiseLevel"), NOISE_LEVELS, default
    )


def attire_level(attributes: Column | str, default: int = 0) -> Column:
    """Encode the dress code as 1 (casual), 2 (formal) or 3 (dressy)."""
    return _ordinal_encode(
        _get_attribute(attributes, "RestaurantsAttire"), ATTIRE_LEVELS, default
    )


def flag_attribute(attributes: Column | str, key: str, default: float = 0.5) -> Column:
    """Encode a boolean attribute: 1 if true, 0 for null or other values, ``default`` if absent."""
    return (
        when(_get_attribute(attributes, key).isin(*TRUE_LITERALS), 1.0)
        .when(map_contains_key(attributes, key), 0.0)
        .otherwise(default)
    )


def nested_flag(
    attributes: Column | str, key: str, flag_name: str, default: int = -1
) -> Column:
    """Extract a flag from an attribute holding a Python dict literal, like ``{'lot': True}``.

    Returns 1 for True (quoted or not) or an unquoted number equal to 1, and 0 for any other value.
    Returns ``default`` if the entry is missing or the attribute is not a dict. Spark parses the
    string once for all flags in the same select.
    """
    keys, values = (
        regexp_extract_all(
            _get_attribute(attributes, key), lit(_DICT_ENTRY_PATTERN), group
        )
        for group in (2, 3)
    )
    value = btrim(
        get(values, (array_position(keys, flag_name) - 1).cast("int")), lit(_WHITESPACE)
    )
    number = when(value.rlike(r"[0-9.]\z"), value.try_cast("double"))
    is_true = value.rlike(_TRUE_LITERAL_PATTERN) | number.eqNullSafe(1)
    return coalesce(is_true.cast("int"), lit(default))


def state_code(
    state: Column | str, states: Sequence[str] = STATES, default: int = 0
) -> Column:
    """Encode a state as its 1-based position in ``states``."""
    return _ordinal_encode(state, states, default)


def checkin_total(time_counts: Column | str) -> Column:
    """Sum the non-null counts in a check-in map. Returns 0 for a null or empty map.

    The total is exact whenever it fits in 64 bits, even if partial sums don't. On overflow it is
    null instead of raising an error, so a single bad record can't block a stream.
    """
    zero = lit(0).cast("decimal(38, 0)")
    total = aggregate(
        array_compact(map_values(time_counts)), zero, lambda acc, x: acc + x
    )
    return coalesce(total, zero).try_cast("bigint")
