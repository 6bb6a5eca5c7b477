"""Names of the key columns that most tables share."""

USER = "user_id"
BUSINESS = "business_id"

# Composite key for ratings and predictions.
PAIR = [USER, BUSINESS]

# Composite key for similarities, with the smaller business id first.
BUSINESS_PAIR = ["business_a", "business_b"]


def id_columns(columns: list[str]) -> list[str]:
    """Return the column names that end in ``_id``."""
    return [name for name in columns if name.endswith("_id")]
