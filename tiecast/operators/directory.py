"""Derive current and point-in-time group membership from the member directory's change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, when

from tiecast.defaults import NUM_GROUPS
from tiecast.functions.pairs import explode_endpoints
from tiecast.functions.validity import is_valid_change
from tiecast.operators.cleaning import deduplicate_records
from tiecast.operators.groups import attach_group
from tiecast.operators.ordering import add_row_numbers, add_running_maxima
from tiecast.sources.scratch import materialize


def get_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the valid changes, with a null `group_id` for deletes."""
    return changes.filter(is_valid_change()).selectExpr(
        "node", "changed_at", "change_id", "if(removed, NULL, group_id) AS group_id"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each node's latest `get_valid_changes` row, by time, then id. Null times sort first."""
    latest = F.max(struct("changed_at", "change_id", "group_id")).alias("latest")
    return changes.groupBy("node").agg(latest).select("node", "latest.*")


def get_deleted_nodes(changes: DataFrame) -> DataFrame:
    """Return the nodes whose latest valid change is a delete."""
    return (
        get_latest_changes(get_valid_changes(changes))
        .filter("group_id IS NULL")
        .select("node")
    )


def group_history(node_groups: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per continuous period in a group, numbered by time.

    `valid_from` is null for a node's initial group. `valid_to` is exclusive, and null for the
    current period.
    """
    deduped_changes = (
        get_valid_changes(changes)
        .groupBy("node", "changed_at")
        .agg(max_by("group_id", "change_id").alias("group_id"))
    )
    changed_nodes = materialize(deduped_changes.select("node").distinct())
    initial_groups = node_groups.join(changed_nodes, "node", "left_semi")
    transitions = (
        _with_adjacent_value(
            deduped_changes.unionByName(initial_groups, allowMissingColumns=True),
            "group_id",
            -1,
        )
        .filter("NOT group_id <=> beside")
        .drop("beside")
    )
    periods = _with_adjacent_value(transitions, "changed_at", 1).filter(
        "group_id IS NOT NULL"
    )
    numbered_periods = add_row_numbers(periods, ["node"], ["changed_at"]).selectExpr(
        "node",
        "int(rank) AS period",
        "group_id",
        "changed_at AS valid_from",
        "beside AS valid_to",
    )
    unchanged_periods = node_groups.join(changed_nodes, "node", "left_anti").withColumn(
        "period", lit(1)
    )
    return numbered_periods.unionByName(unchanged_periods, allowMissingColumns=True)


def _with_adjacent_value(changes: DataFrame, column: str, offset: int) -> DataFrame:
    """Add `beside`, the lead (`offset` > 0) or lag (`offset` < 0) of `column` per node over time."""
    numbered = materialize(
        add_row_numbers(changes, ["node"], ["changed_at"]).drop("rank_total")
    )
    shifted = numbered.selectExpr(
        "node", f"rank - ({offset}) AS rank", f"{column} AS beside"
    )
    return numbered.join(shifted, ["node", "rank"], "left").drop("rank")


def repair_feed_groups(
    feed: DataFrame, changes: DataFrame, node_groups: DataFrame
) -> DataFrame:
    """Resolve the group of both endpoints as of each record's event time, along with its source.

    Sources in order of precedence: the directory ('change'), the group from `node_groups`
    ('vote'), the group reported in the record ('record') and 'none'.
    """
    complete_records = feed.filter(
        "a IS NOT NULL AND b IS NOT NULL AND event_time IS NOT NULL"
    )
    records = complete_records.select("record_id", "event_time", "a", "b", "x_a", "x_b")
    repaired = deduplicate_records(records).join(
        _join_changes_as_of(records, get_valid_changes(changes)), "record_id", "left"
    )
    group_cols, source_cols = [], []
    for side in "ab":
        repaired = attach_group(repaired, node_groups, side, f"vote_{side}")
        change, voted_group, reported_group = (
            col(f"{name}_{side}") for name in ("change", "vote", "x")
        )
        reported_group = when(reported_group.between(0, NUM_GROUPS - 1), reported_group)
        group = when(change.isNotNull(), change["group_id"]).otherwise(
            coalesce(voted_group, reported_group)
        )
        source = (
            when(change.isNotNull(), "change")
            .when(voted_group.isNotNull(), "vote")
            .when(reported_group.isNotNull(), "record")
            .otherwise("none")
        )
        group_cols.append(group.alias(f"group_{side}"))
        source_cols.append(source.alias(f"source_{side}"))
    return repaired.select("record_id", "a", "b", *group_cols, *source_cols)


def _join_changes_as_of(records: DataFrame, changes: DataFrame) -> DataFrame:
    """As-of join each endpoint to its latest change, omitting records with no match.

    Changes and records are unioned into one timeline per node and the latest change is
    forward-filled, so a node with many of both costs their sum rather than their product.
    """
    endpoints = (
        records.select(
            "record_id", "event_time", explode_endpoints("{0} AS node, '{0}' AS side")
        )
        .join(changes.select("node"), "node", "left_semi")
        .distinct()
    )
    change_events = changes.selectExpr(
        "node",
        "changed_at AS event_time",
        "struct(changed_at, change_id, group_id) AS change",
    )
    # Changes have a null record_id, so they sort before records with the same timestamp.
    timeline = add_running_maxima(
        endpoints.unionByName(change_events, allowMissingColumns=True),
        ["node"],
        ["event_time", "record_id"],
        latest=col("change"),
    )
    return (
        timeline.filter("record_id IS NOT NULL AND latest IS NOT NULL")
        .groupBy("record_id")
        .agg(
            *(
                expr(f"max(if(side = '{side}', latest, NULL)) AS change_{side}")
                for side in "ab"
            )
        )
    )
