"""Measure filter overlap by counting removals at each step of every filter ordering.

A document's *mask*, the bitmask of filters it fails, determines its outcome at every step. Each
mask therefore maps to one big integer with a 64-bit counter per step and outcome, and summing these
integers counts all outcomes at once. A counter never exceeds the row count, so it cannot carry into
the next. Spark pre-aggregates document counts by ``part`` and mask, so even a heavily skewed group
has only one term per mask in its sum.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if, expr, lit, regexp_extract_all

from starcast.llm.batches import prepare_workers
from starcast.llm.tables import checkpoint_to_table
from starcast.operators.skew import HotKeys

# Failure condition for each filter, as a SQL predicate over ``text`` and the ``words`` array.
DEFAULT_RULES = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 2L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}

# Seven filters produce 35,280 steps per ``part``; eight would produce about nine times as many.
MAX_FILTERS = 7

_OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
_COUNTER_DTYPE = np.dtype("<i8")
_ORDER_SEPARATOR = ">"


def compute_filter_masks(
    docs: DataFrame,
    rules: Iterable[str] = DEFAULT_RULES.values(),
    part_col: str = "source",
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` as a string, and ``mask`` of failed filters.

    Bit ``i`` is set if rule ``i`` evaluates to true; false and null both pass. The bit after the
    last rule marks exact duplicates: it is set if any row with a smaller id has the same text.
    Texts are compared by SHA-256 digest, so they are read once and never shuffled.

    A null text or part is treated as empty, and long texts are never truncated. Rows that share an
    id are not duplicates of each other, and rows with a null id are excluded from duplicate
    detection. Other columns are ignored, and empty input returns no rows.
    """
    bit_exprs = [f"if({rule}, {1 << bit}, 0)" for bit, rule in enumerate(rules)]
    texts_df = docs.selectExpr(
        "doc_id", f"nvl(string(`{part_col}`), '') AS part", "nvl(text, '') AS text"
    )
    words = regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)
    masks_df = checkpoint_to_table(
        texts_df.withColumn("words", words).selectExpr(
            "doc_id",
            "part",
            "sha2(text, 256) AS digest",
            f"{' + '.join(['0', *bit_exprs])} AS mask",
        )
    )
    digest_counts_df = masks_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    duplicates_df = checkpoint_to_table(digest_counts_df.where("n > 1"))
    hot_keys = HotKeys.from_counts(duplicates_df, "digest", "n")
    return hot_keys.look_up(
        masks_df, duplicates_df, "digest", duplicates_df.count()
    ).selectExpr(
        "doc_id", "part", f"mask + if(doc_id > first, {1 << len(bit_exprs)}, 0) AS mask"
    )


def with_label_flags(
    masks_df: DataFrame, labels_df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Add a flag column per condition, true if any label for the row's ``doc_id`` satisfies it.

    Flags replace existing columns of the same name and are null for rows with no label or no id.
    """
    masks_df = masks_df.drop(*conditions)
    flags_df = labels_df.groupBy("doc_id").agg(
        *(bool_or(c).alias(name) for name, c in conditions.items())
    )
    hot_keys = HotKeys.find(masks_df, ["doc_id"])
    labelled_df = hot_keys.join(
        masks_df.where("doc_id IS NOT NULL"), flags_df, ["doc_id"]
    )
    return labelled_df.unionByName(
        masks_df.where("doc_id IS NULL"), allowMissingColumns=True
    )


def audit_filters(
    masks_df: DataFrame, filter_names: Sequence[str], flag_cols: Sequence[str] = ()
) -> DataFrame:
    """Count document outcomes for each ``part``, ``filter_order`` and 1-based ``step``.

    ``masks_df`` has one row per document with its ``part`` and ``mask``, whose bits correspond to
    ``filter_names``. ``filter_order`` is the concatenated names, separated by ``>`` unless every
    name is a single character. The following counts are reported, even when zero:

    * ``kept``: documents remaining after this step.
    * ``removed``: documents removed by this step. For each flag in ``flag_cols``, ``NAME_lost``
      counts the removed documents with that flag set.
    * ``redundant``: documents that fail this step's filter but were removed earlier.
    * ``unique_fails``: documents that fail only this step's filter.
    * ``shapley``: this filter's removals summed over all orderings. Dividing by the number of
      orderings gives the filter's Shapley value, its fair share of all removals.

    Rows are not deduplicated. A null part is treated as empty, a null mask as 0 and a null flag as
    false. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < len(set(filter_names)) == len(filter_names) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters with different names"
        )
    separator = "" if all(len(name) == 1 for name in filter_names) else _ORDER_SEPARATOR
    if separator and any(separator in name for name in filter_names):
        raise ValueError(f"a filter's name mustn't hold {separator}")
    n_filters = len(filter_names)
    lost_cols = [f"{flag}_lost" for flag in flag_cols]

    def audit_group(counts: pa.Table) -> pa.Table:
        counters = _get_packed_counters(n_filters)
        orders = counters.orders
        group_masks = counts["mask"].to_pylist()
        totals, *flag_totals = (
            counters.sum(group_masks, counts[col].to_pylist())
            for col in ("n", *lost_cols)
        )
        shapley = np.zeros(n_filters, np.int64)
        np.add.at(shapley, orders.ravel(), totals["removed"])
        order_labels = [
            separator.join(filter_names[index] for index in order) for order in orders
        ]
        return pa.table(
            {
                "part": pa.repeat(counts["part"][0], orders.size),
                "filter_order": np.repeat(order_labels, n_filters),
                "step": np.tile(
                    np.arange(1, n_filters + 1, dtype=np.int32), len(orders)
                ),
                **totals,
                **{
                    name: outcomes["removed"]
                    for name, outcomes in zip(lost_cols, flag_totals)
                },
                "shapley": shapley[orders.ravel()],
            }
        )

    prepare_workers(masks_df.sparkSession)
    group_keys = (
        "nvl(string(part), '') AS part",
        f"nvl(mask, 0) & {(1 << n_filters) - 1} AS mask",
    )
    flag_counts = (
        count_if(flag).alias(name) for flag, name in zip(flag_cols, lost_cols)
    )
    counts_df = masks_df.groupBy(*map(expr, group_keys)).agg(
        F.count("*").alias("n"), *flag_counts
    )
    metric_fields = ", ".join(
        f"`{name}` bigint" for name in (*_OUTCOMES, *lost_cols, "shapley")
    )
    schema = f"part string, filter_order string, step int, {metric_fields}"
    return counts_df.groupBy("part").applyInArrow(audit_group, schema)


class PackedCounters:
    """Lookup table from each filter mask to an integer that packs its outcomes at every step.

    Attributes:
        orders: Filter indices, with one row per ordering.
        packed: Packed integers, indexed by mask. Each field is 1 if the outcome applies, else 0.
    """

    def __init__(self, n_filters: int):
        self.orders = np.array(list(permutations(range(n_filters))))
        self.packed = [self._pack(mask) for mask in range(1 << n_filters)]

    def _pack(self, mask: int) -> int:
        fails = mask >> self.orders & 1
        cum_fails = fails.cumsum(axis=1)
        is_only_failure = mask == 1 << self.orders
        outcomes = (
            cum_fails == 0,
            fails & (cum_fails == 1),
            fails & (cum_fails > 1),
            is_only_failure,
        )
        return int.from_bytes(np.array(outcomes, _COUNTER_DTYPE).tobytes(), "little")

    def sum(self, masks: Sequence[int], counts: Sequence[int]) -> dict[str, np.ndarray]:
        """Total each outcome at every step of every ordering, given the row count per mask."""
        if sum(counts) > np.iinfo(_COUNTER_DTYPE).max:
            raise OverflowError("so many documents would overflow the fields")
        total = sum(self.packed[mask] * count for mask, count in zip(masks, counts))
        n_bytes = len(_OUTCOMES) * self.orders.size * _COUNTER_DTYPE.itemsize
        fields = np.frombuffer(total.to_bytes(n_bytes, "little"), _COUNTER_DTYPE)
        return dict(zip(_OUTCOMES, fields.reshape(len(_OUTCOMES), -1)))


@cache
def _get_packed_counters(n_filters: int) -> PackedCounters:
    return PackedCounters(n_filters)
