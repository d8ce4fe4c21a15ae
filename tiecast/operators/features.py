"""Features and labels of candidate pairs for the link prediction model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    col,
    desc,
    expr,
    format_string,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tiecast.defaults import NUM_GROUPS, SEED, TRAIN_SHARE
from tiecast.functions import indices
from tiecast.functions.packing import Packing
from tiecast.functions.pairs import group_pair_key, pair_uniform_hash
from tiecast.operators.candidates import pair_scores
from tiecast.operators.graph import Graph
from tiecast.operators.groups import GROUP_PAIR_COLUMNS
from tiecast.operators.lanes import MIN_LANE_ROWS, Lanes
from tiecast.schemas import CHANNELS, PAIR
from tiecast.session import fits_broadcast, collect_aggregates
from tiecast.sources.scratch import materialize

# The scaled features, in feature vector order. Side a is the node with the smaller id.
NUMERIC_FEATURES = (
    "degree_a",
    "degree_b",
    "preferential_attachment",
    "common_neighbors",
    "adamic_adar",
    "jaccard",
    "degree_weighted_adamic_adar",
    "links",
    "potential",
    "group_link_odds",
    "total_messages_a",
    "total_messages_b",
    "total_calls_a",
    "total_calls_b",
    "total_files_a",
    "total_files_b",
)


def group_indicators(num_groups: int = NUM_GROUPS) -> dict[str, Column]:
    """One-hot encode each endpoint's group. These unscaled features follow the numeric ones."""
    return {
        f"group_{side}_{group}": expr(f"double(group_{side} = {group})")
        for side in "ab"
        for group in range(num_groups)
    }


def label_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `linked`, true if there is an edge for the pair. Duplicate edges add no rows."""
    positives = edges.select(PAIR).distinct().withColumn("linked", lit(True))
    return pairs.join(positives, PAIR, "left").fillna(False, "linked")


def drop_known_edges(
    pairs: DataFrame,
    edges: DataFrame,
    profiles: DataFrame | None = None,
    min_lane_rows: int = MIN_LANE_ROWS,
) -> DataFrame:
    """Return the pairs without an edge, with `linked` false and, if given, their `profiles`.

    If the edges are too large to broadcast, they are unioned with the pairs and sorted so that each
    edge directly precedes its matching pairs. Unlike a join on the pair, this leaves the rows
    partitioned by `node_a`, as the join with that node's profile requires. A node with more than
    `min_lane_rows` pairs and more than a fixed fraction of a partition is treated as a hot key:
    its pairs and edges are both salted by the other endpoint.

    Both strategies have anti join semantics: duplicate pairs are preserved, and a null endpoint
    matches no edge.
    """
    links = materialize(edges.select(PAIR).dropna().distinct())
    unlinked = pairs.withColumn("linked", lit(False))
    if fits_broadcast(pairs.sparkSession, links.count()):
        unlinked = unlinked.join(broadcast(links), PAIR, "left_anti")
        return unlinked if profiles is None else attach_profiles(unlinked, profiles)

    salting_a, salting_b = Lanes.sampled(
        pairs.select(PAIR).union(links), PAIR, min_lane_rows
    )
    combined = unlinked.unionByName(
        links.withColumn("linked", lit(True)), allowMissingColumns=True
    )
    ordered_window = Window.partitionBy(salting_a.keys).orderBy(
        "node_b", desc("linked")
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unlinked = (
        salting_a.deal(combined, xxhash64("node_b"))
        .withColumn(
            "last_linked",
            F.max(when(col("linked"), col("node_b"))).over(running_window),
        )
        .filter("ifnull(last_linked <> node_b, true)")
        .drop("last_linked")
    )
    if profiles is None:
        return unlinked.drop(salting_a.column)
    # Each partition has few profiles, so a hash join is cheap and avoids sorting all its pairs.
    hint = (
        "broadcast"
        if fits_broadcast(pairs.sparkSession, profiles.count())
        else "shuffle_hash"
    )
    if hint != "broadcast" and _can_be_packed(profiles, pairs):
        unlinked = _join_packed_profiles(
            unlinked, profiles, (salting_a, salting_b), hint
        )
    return attach_profiles(unlinked, profiles, (salting_a, salting_b), hint)


def _can_be_packed(profiles: DataFrame, pairs: DataFrame) -> bool:
    """Check that all profile attributes are non-null bigints and not yet joined to the pairs."""
    attributes = profile_attributes(profiles).drop("node")
    return (
        all(dtype == "bigint" for _, dtype in attributes.dtypes)
        and {"degree_a", "degree_b"}.isdisjoint(pairs.columns)
        and attributes.filter(
            " OR ".join(f"`{name}` IS NULL" for name in attributes.columns)
        ).isEmpty()
    )


def _join_packed_profiles(
    pairs: DataFrame, profiles: DataFrame, saltings: Sequence[Lanes], hint: str
) -> DataFrame:
    """Join both endpoints' profiles, bit-packed because the first is shuffled with every pair."""
    packing, packed = _pack_attributes(profiles)
    for side, other_side, salting in zip("ab", "ba", saltings):
        packed_profiles = packed.toDF(*(f"{name}_{side}" for name in packed.columns))
        pairs = salting.join(
            pairs, packed_profiles, xxhash64(f"node_{other_side}"), "left", hint
        )
    return _unpack_attributes(pairs, packing)


def profile_attributes(profiles: DataFrame) -> DataFrame:
    """Select the per-`node` attributes that the features need, aliased to their feature names."""
    totals = (f"{channel} AS total_{channel}" for channel in CHANNELS)
    return profiles.selectExpr("node", "group_id AS group", "degree", *totals)


def pair_scores_with_profiles(
    graph: Graph,
    profiles: DataFrame,
    flagged: DataFrame | None = None,
    materialize_pairs: bool = False,
) -> DataFrame:
    """Return the graph's `pair_scores` with the `profile_attributes` of both endpoints.

    A profile is shuffled with every path that ends at its node, so it is bit-packed (into one word
    for all but the most active nodes) and unpacked after the paths are aggregated per pair.
    Set `materialize_pairs` if the result is read repeatedly; the pairs are stored still packed.
    """
    packing, packed = _pack_attributes(profiles)
    pairs = pair_scores(graph.with_traits(packed), flagged=flagged)
    return _unpack_attributes(
        materialize(pairs) if materialize_pairs else pairs, packing
    )


def _pack_attributes(profiles: DataFrame) -> tuple[Packing, DataFrame]:
    attributes = profile_attributes(profiles)
    used_bits = collect_aggregates(
        attributes, **{name: f"bit_or(`{name}`)" for name in attributes.columns[1:]}
    )
    packing = Packing.of(used_bits.asDict())
    return packing, attributes.selectExpr("node", *packing.pack())


def _unpack_attributes(pairs: DataFrame, packing: Packing) -> DataFrame:
    packed_columns = (f"{word}_{side}" for word in packing.words for side in "ab")
    return pairs.selectExpr("*", *packing.unpack("_a"), *packing.unpack("_b")).drop(
        *packed_columns
    )


def attach_profiles(
    pairs: DataFrame,
    profiles: DataFrame,
    saltings: Sequence[Lanes] = tuple(map(Lanes, PAIR)),
    hint: str = "",
) -> DataFrame:
    """Add the group, degree and traffic totals of both endpoints. An unknown node fails the job.

    The join is skipped if the columns already exist, as they do after `pair_scores_with_profiles`.
    """
    attributes = profile_attributes(profiles)
    for side, other_side, salting in zip("ab", "ba", saltings):
        side_profiles = attributes.toDF(
            *(f"{name}_{side}" for name in attributes.columns)
        )
        if not set(side_profiles.columns) <= set(pairs.columns):
            pairs = salting.join(
                pairs, side_profiles, xxhash64(f"node_{other_side}"), "left", hint
            )
        error_message = format_string("node %d has no profile", f"node_{side}")
        pairs = _require_not_null(pairs, f"degree_{side}", error_message)
    return pairs


def attach_group_links(pairs: DataFrame, group_links: DataFrame) -> DataFrame:
    """Add `links` and `potential` of the endpoints' groups. An unknown group pair fails the job."""
    # Safe to broadcast: one row per group pair (15 for five groups), regardless of graph size.
    lookup = broadcast(group_links.select(*GROUP_PAIR_COLUMNS, "links", "potential"))
    joined = pairs.select("*", *group_pair_key()).join(
        lookup, GROUP_PAIR_COLUMNS, "left"
    )
    error_message = format_string(
        "groups %d and %d have no link count", *GROUP_PAIR_COLUMNS
    )
    return _require_not_null(joined, "links", error_message).drop(*GROUP_PAIR_COLUMNS)


def _require_not_null(df: DataFrame, column: str, error_message: Column) -> DataFrame:
    return df.filter(assert_true(col(column).isNotNull(), error_message).isNull())


def pair_features(
    pairs: DataFrame,
    profiles: DataFrame,
    group_links: DataFrame,
    integer_division: bool = True,
) -> DataFrame:
    """Return the shard, groups, label and numeric features of scored pairs, excluding self-pairs.

    `pairs` has the columns of `candidates.pair_scores`. Degrees, traffic and link counts include
    the edge being predicted, so this label leakage inflates a model's validation metrics; see
    `evaluation.heldout_link_recall` for a leakage-free evaluation.

    By default two features use integer division, which is what saved models expect.
    """
    enriched_pairs = attach_profiles(pairs.filter("node_a < node_b"), profiles)
    return derive_features(enriched_pairs, group_links, integer_division)


def derive_features(
    enriched_pairs: DataFrame, group_links: DataFrame, integer_division: bool = True
) -> DataFrame:
    """Compute `pair_features` for pairs that already have profile columns, without a shuffle."""
    degrees = col("degree_a").cast("double"), col("degree_b").cast("double")
    odds = indices.group_link_odds(col("links"), col("potential"), integer_division)
    derived_columns = {
        "preferential_attachment": indices.preferential_attachment(*degrees),
        "jaccard": zeroifnull(indices.jaccard(col("common_neighbors"), *degrees)),
        "degree_weighted_adamic_adar": indices.degree_weighted_adamic_adar(
            col("adamic_adar"), *degrees, integer_division
        ),
        "group_link_odds": zeroifnull(odds),
    }
    return (
        attach_group_links(enriched_pairs, group_links)
        .withColumns(derived_columns)
        .selectExpr(
            *PAIR,
            "shard",
            "group_a",
            "group_b",
            "double(linked) AS label",
            *(f"double({name}) AS {name}" for name in NUMERIC_FEATURES),
            *{"flagged"}.intersection(enriched_pairs.columns),
        )
    )


def split_examples(
    examples: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add `split`, 'train' or 'validation', independently of partitioning and row order."""
    is_train = pair_uniform_hash(seed) < train_share
    return examples.withColumn("split", when(is_train, "train").otherwise("validation"))
