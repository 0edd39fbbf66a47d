"""Resolve dependencies between schedules, given as links of `schedule_id, waits_for_id, lag_days`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.operators.calendars import BusinessCalendar
from duewise.operators.graph import add_weights, connected_components, longest_paths
from duewise.operators.resolve import STATUS_OK, resolve_schedules
from duewise.operators.skew import salted_join
from duewise.workspace import stage, stage_counted

# Larger than the number of days between any two dates with four-digit years.
_DATE_RANGE = 1 << 23


def compute_stages(links: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each linked schedule's dependency count (`n_waits_for`) and 0-based topological `stage`.

    A schedule in or downstream of a cycle is `blocked` and has a null stage.
    """
    edges = _build_edges(links, schedules)
    constraints = _with_parent_rows(edges).withColumn("floor", F.lit(0).cast("bigint"))
    depths = longest_paths(
        constraints.withColumn("weight", F.lit(1).cast("bigint")), add_weights
    )
    parent_counts = constraints.groupBy("node").agg(
        F.count("parent").cast("int").alias("n_waits_for")
    )
    return parent_counts.join(depths, "node", "left").select(
        F.col("node").alias("schedule_id"),
        "n_waits_for",
        F.isnull("value").alias("blocked"),
        F.col("value").cast("int").alias("stage"),
    )


def compute_ready_dates(
    links: DataFrame, schedules: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Return `own_date`, the dependency-adjusted `ready_date` and `delay_days` per valid linked schedule.

    A dependency is satisfied `lag_days` open days after the upstream schedule is ready. A schedule is
    never ready if it is in or downstream of a cycle, or if the calendar ends before a lag has elapsed.

    A date is encoded as the number of open days up to it, times `_DATE_RANGE`, plus the date itself
    if it is a closed day. This preserves date order and turns applying a lag into an addition.
    """
    resolved = resolve_schedules(
        _filter_linked_schedules(links, schedules), calendar
    ).filter(F.col("status") == STATUS_OK)
    own_dates = calendar.lookup_day(
        resolved.select("schedule_id", F.col("derived_date").alias("own_date")),
        F.col("own_date"),
        open_no="opens_through",
        is_open="is_open",
    )
    closed_day_offset = F.when(F.col("is_open"), 0).otherwise(
        F.unix_date("own_date") + _DATE_RANGE // 2
    )
    encoded_date = (
        F.coalesce("open_no", F.lit(0)).cast("bigint") * _DATE_RANGE + closed_day_offset
    )
    valid_schedules = stage(
        own_dates.select("schedule_id", "own_date", encoded_date.alias("floor"))
    )

    edges = _build_edges(links, valid_schedules)
    nodes = valid_schedules.withColumnRenamed("schedule_id", "node").join(
        _with_parent_rows(edges).select("node").distinct(), "node", "left_semi"
    )
    constraints = edges.unionByName(
        nodes.select("node", "floor"), allowMissingColumns=True
    )
    node_values = nodes.join(longest_paths(constraints, _apply_lag), "node", "left")

    value = F.col("value")
    node_values = calendar.lookup_open_day(
        node_values, _open_no(value).try_cast("int"), "open_day"
    )
    epoch_day = (value % _DATE_RANGE - _DATE_RANGE // 2).cast("int")
    ready_date = F.when(value % _DATE_RANGE == 0, F.col("open_day")).otherwise(
        F.date_from_unix_date(epoch_day)
    )
    return node_values.select(
        F.col("node").alias("schedule_id"),
        "own_date",
        ready_date.alias("ready_date"),
        F.datediff(ready_date, "own_date").alias("delay_days"),
    )


def find_connected_groups(links: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return `group_id` (smallest id), `group_size` and `n_owners` of each linked schedule's connected component."""
    edges = _build_edges(links, schedules).select("node", "parent").toDF("a", "b")
    components = connected_components(edges).withColumnRenamed("node", "schedule_id")
    members, n_rows = stage_counted(
        components.join(schedules.select("schedule_id", "owner_id"), "schedule_id")
    )
    group_stats = members.groupBy("component").agg(
        F.min("schedule_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("owner_id").alias("n_owners"),
    )
    joined = salted_join(
        members, group_stats, ["component"], spread_by="schedule_id", n_rows=n_rows
    )
    return joined.select("schedule_id", "group_id", "group_size", "n_owners")


def _filter_linked_schedules(links: DataFrame, schedules: DataFrame) -> DataFrame:
    linked_ids = links.select(
        F.explode(F.array("schedule_id", "waits_for_id")).alias("schedule_id")
    )
    return schedules.join(linked_ids.distinct(), "schedule_id", "left_semi")


def _build_edges(links: DataFrame, schedules: DataFrame) -> DataFrame:
    """Stage one edge `node, parent, weight` per linked pair of distinct schedules, using the maximum lag."""
    max_lag = F.greatest(F.max("lag_days"), F.lit(0)).cast("bigint")
    edges, n_rows = stage_counted(
        links.filter(F.col("schedule_id") != F.col("waits_for_id"))
        .groupBy(
            F.col("schedule_id").alias("node"), F.col("waits_for_id").alias("parent")
        )
        .agg(max_lag.alias("weight"))
    )
    for endpoint, other_endpoint in (("node", "parent"), ("parent", "node")):
        known_ids = schedules.select(F.col("schedule_id").alias(endpoint))
        edges = salted_join(
            edges, known_ids, [endpoint], spread_by=other_endpoint, n_rows=n_rows
        )
    return stage(edges)


def _with_parent_rows(edges: DataFrame) -> DataFrame:
    """Append a row for each edge's parent node, with a null `parent`."""
    parents = edges.select(F.col("parent").alias("node"))
    return edges.unionByName(parents, allowMissingColumns=True)


def _open_no(value: Column) -> Column:
    return F.call_function("div", value, F.lit(_DATE_RANGE))


def _apply_lag(value: Column, lag: Column) -> Column:
    return F.when(lag > 0, add_weights(_open_no(value), lag) * _DATE_RANGE).otherwise(
        value
    )
