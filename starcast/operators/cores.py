"""Compute the k-core of the bipartite user-business rating graph by iterative peeling.

Each pass removes the entities with too few ratings and decrements their neighbours' degrees. Where
removals cascade along a long chain, that alone would take one pass per edge. So if peeling is slow
to converge, adjacent entities are grouped into subgraphs, which merge from pass to pass, and each
subgraph is peeled to convergence within one task. The number of passes is then logarithmic in the
chain's length, up to the maximum subgraph size.
"""

from __future__ import annotations

from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    struct,
    when,
    xxhash64,
)

from starcast.columns import BUSINESS, PAIR, USER
from starcast.operators.id_codes import PairEncoder
from starcast.operators.ratings import (
    ENTITY_KEY,
    SIDES,
    to_entity_key,
    explode_by_side,
    filter_labelled,
    other_side,
)
from starcast.operators.skew import HotKeys
from starcast.session import add_package_to_worker_path
from starcast.sources.scratch import IterationState

# Most matrices converge within this many simple passes, which are far cheaper than subgraph passes.
_SIMPLE_PEELING_PASSES = 8

# A subgraph has at most this many entities, each with a degree below ``_LOW_DEGREE_FACTOR * k``.
_MAX_SUBGRAPH_SIZE = 10_000
_LOW_DEGREE_FACTOR = 4


def find_k_core(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return the users and businesses of the largest subgraph where each has at least ``k`` ratings.

    ``n_core`` counts an entity's distinct ratings within the core and ``n_all`` all of them.
    """
    pair_encoder = PairEncoder.of(ratings)
    encoded = pair_encoder.encode(filter_labelled(ratings).select(PAIR))
    core = _find_encoded_k_core(
        encoded.selectExpr(*(f"bigint({key}) AS {key}" for key in PAIR)), k
    )
    users, businesses = (
        id_encoder.decode(core.where(col("side") == SIDES[key]), "entity_id")
        for key, id_encoder in (
            (USER, pair_encoder.users),
            (BUSINESS, pair_encoder.businesses),
        )
    )
    return users.union(businesses).select(core.columns)


def _find_encoded_k_core(rated_pairs: DataFrame, k: int) -> DataFrame:
    hot, core_state, pair_state, subgraph_state = HotKeys.find(rated_pairs), *(
        IterationState() for _ in range(3)
    )
    pairs = pair_state.advance(rated_pairs.distinct())
    subgraphs = None
    degrees = explode_by_side(pairs).groupBy(ENTITY_KEY).count()
    core = core_state.advance(
        degrees.selectExpr(*ENTITY_KEY, "count AS n_core", "count AS n_all")
    )
    for n_passes in count():
        removed = core.where(f"n_core < {k}")
        if not (n_removed := removed.count()):
            return core
        remaining = core.where(f"n_core >= {k}")
        if n_passes >= _SIMPLE_PEELING_PASSES:
            pairs = pair_state.advance(
                _join_pairs_with_subgraphs(pairs, core, subgraphs, hot, k)
            )
            subgraphs = subgraph_state.advance(
                _peel_and_merge_subgraphs(pairs, k, seed=n_passes)
            )
            cascaded = (
                subgraphs.where("falls")
                .select(ENTITY_KEY)
                .join(remaining, ENTITY_KEY, "left_semi")
            )
            removed = removed.select(ENTITY_KEY).union(cascaded)
            n_removed = n_removed + cascaded.count()
            remaining = remaining.join(cascaded, ENTITY_KEY, "left_anti")
        decrements = (
            _get_adjacent_entities(pairs, removed, n_removed, hot)
            .groupBy(ENTITY_KEY)
            .count()
        )
        with_decrements = remaining.join(decrements, ENTITY_KEY, "left")
        core = core_state.advance(
            with_decrements.selectExpr(
                *ENTITY_KEY, "n_core - nvl(count, 0) n_core", "n_all"
            )
        )


def _select_side(entities: DataFrame, key: str, *columns: str) -> DataFrame:
    side_entities = entities.where(col("side") == SIDES[key])
    return side_entities.selectExpr(
        f"entity_id AS {key}", *(f"{c} AS {SIDES[key]}_{c}" for c in columns)
    )


def _get_adjacent_entities(
    pairs: DataFrame, entities: DataFrame, n_entities: int, hot: HotKeys
) -> DataFrame:
    """Return the opposite endpoint of every edge incident to ``entities``, one row per edge."""

    def get_opposite_endpoints(key: str) -> DataFrame:
        incident_pairs = hot.look_up(
            pairs, _select_side(entities, key), key, n_entities, "left_semi"
        )
        return to_entity_key(incident_pairs, other_side(key)).select(ENTITY_KEY)

    return get_opposite_endpoints(USER).union(get_opposite_endpoints(BUSINESS))


def _join_pairs_with_subgraphs(
    pairs: DataFrame, core: DataFrame, subgraphs: DataFrame | None, hot: HotKeys, k: int
) -> DataFrame:
    """Return the remaining pairs with each endpoint's degree and, if that is low, its subgraph id."""
    subgraph_id = xxhash64(*ENTITY_KEY)
    if subgraphs is not None:
        core = core.join(subgraphs, ENTITY_KEY, "left")
        subgraph_id = coalesce("patch", subgraph_id)
    core = core.withColumn(
        "patch", when(col("n_core") < _LOW_DEGREE_FACTOR * k, subgraph_id)
    )
    pairs = pairs.select(PAIR)
    for key in PAIR:
        pairs = hot.join(
            pairs, _select_side(core, key, "n_core", "patch"), [key], "inner"
        )
    return pairs


def _peel_and_merge_subgraphs(pairs: DataFrame, k: int, seed: int) -> DataFrame:
    """Merge adjacent subgraphs of low-degree entities, then peel each merged subgraph.

    Returns each entity's new subgraph id in ``patch`` and whether it was removed in ``falls``.
    """
    add_package_to_worker_path(pairs.sparkSession)
    endpoints = pairs.dropna().selectExpr(f"""stack(2,
            'user', {USER}, user_n_core, user_patch, {BUSINESS}, business_patch,
            'business', {BUSINESS}, business_n_core, business_patch, {USER}, user_patch
        ) AS (side, entity_id, n_core, patch, partner, next_patch)""")
    # Star contraction: a seeded hash picks the merge targets, and the others join an adjacent one.
    is_merge_target = f"xxhash64({seed}, {{}}) > 0".format
    entities = endpoints.groupBy(*ENTITY_KEY, "n_core", "patch").agg(
        collect_list("partner").alias("partners"),
        expr(f"min(next_patch) FILTER (WHERE {is_merge_target('next_patch')}) AS host"),
    )
    merges = entities.groupBy("patch").agg(
        expr(f"if({is_merge_target('patch')}, patch, nvl(min(host), patch)) AS host"),
        F.count("*").alias("size"),
    )
    cumulative_size = "sum(size) OVER (PARTITION BY host ORDER BY patch != host, patch)"
    merges = merges.selectExpr(
        "patch", f"if({cumulative_size} <= {_MAX_SUBGRAPH_SIZE}, host, patch) AS grown"
    )
    return (
        entities.join(merges, "patch")
        .groupBy("grown")
        .agg(collect_list(struct(*ENTITY_KEY, "n_core", "partners")).alias("members"))
        .select(col("grown").alias("patch"), inline(_apply_peeling_udf("members", k)))
    )


def _apply_peeling_udf(column: str, k: int) -> Column:
    @arrow_udf("array<struct<side: string, entity_id: bigint, falls: boolean>>")
    def peel_subgraphs(subgraphs: pa.Array) -> pa.Array:
        return pa.array([_peel_subgraph(members.as_py(), k) for members in subgraphs])

    return peel_subgraphs(column)


def _peel_subgraph(members: list[dict], k: int) -> list[dict]:
    """Flag the members that are removed even if every entity outside the subgraph remains."""
    degrees = {
        (member["side"], member["entity_id"]): member["n_core"] for member in members
    }
    adjacency = {}
    for entity, member in zip(degrees, members):
        (opposite_side,) = set(SIDES.values()) - {member["side"]}
        adjacency[entity] = [
            (opposite_side, id)
            for id in member["partners"]
            if (opposite_side, id) in degrees
        ]
    removal_queue = [entity for entity, degree in degrees.items() if degree < k]
    for entity in removal_queue:
        for neighbour in adjacency[entity]:
            degrees[neighbour] -= 1
            if degrees[neighbour] == k - 1:
                removal_queue.append(neighbour)
    return [
        {"side": side, "entity_id": id, "falls": degree < k}
        for (side, id), degree in degrees.items()
    ]
