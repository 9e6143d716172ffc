"""Check captures against URL blocklists and allowlists as of each fetch date.

Each list is a change log, `[list_name, entry, dated, action]`. The action is `block`, `allow` or
`remove` and applies from the start of its UTC day until the entry's next change. An entry is a
domain, which also matches its subdomains, with an optional path prefix, which matches on whole
segments. Scheme, user, port, query and fragment are ignored, and hosts are case-insensitive.
Times may be dates, timestamps, strings or Unix epoch seconds, and default to UTC without a zone.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    lag,
    lead,
    lit,
    lower,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    when,
)

from halfstar.functions.times import utc_date
from halfstar.llm.columns import packed, unpack_row
from halfstar.operators.joins import lookup_join
from halfstar.runtime import materialize

# In ascending order of precedence, used to resolve same-day changes to an entry.
ACTIONS = ("remove", "allow", "block")

HOST_AND_PATH_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)
TIME_WITH_ZONE_PATTERN = r":[\d.]+ ?[A-Za-z+-]"

VISIT_KEY = ["host", "path", "day"]
MATCHED_RULE_COLUMNS = ["list_name", "entry", "valid_from", "valid_to"]


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log into `[list_name, entry, blocked, valid_from, valid_to]` intervals.

    `valid_to` is exclusive, and null for open intervals. Changes without a host, a date or a known
    action are ignored, as are those that leave the entry's state unchanged. Changes are first
    deduplicated to one per day, which bounds an entry's history however often it is reported.
    """
    host, path = _parse_host_and_path(col("entry"))
    action_rank = array_position(lit(list(ACTIONS)), lower("action"))
    valid_changes = changes.filter(
        (size(host) > 0) & col("dated").isNotNull() & (action_rank > 0)
    )
    daily_changes = valid_changes.select(
        "list_name",
        _format_entry(host, path).alias("entry"),
        _utc_day(changes, "dated").alias("valid_from"),
        action_rank.alias("action"),
    )
    daily_changes = daily_changes.groupBy("list_name", "entry", "valid_from").agg(
        F.max("action").alias("action")
    )

    entry_window = Window.partitionBy("list_name", "entry").orderBy("valid_from")
    transitions = daily_changes.withColumn(
        "before", lag("action", 1, 0).over(entry_window)
    )
    transitions = transitions.filter("action != before")
    state = element_at(lit(list(ACTIONS)), col("action").cast("int"))
    intervals = transitions.withColumn(
        "valid_to", lead("valid_from").over(entry_window)
    )
    return intervals.filter(state != "remove").select(
        "list_name",
        "entry",
        (state == "block").alias("blocked"),
        "valid_from",
        "valid_to",
    )


def flag_blocked_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add `blocked` and the matching rule's columns to each `[url, fetched_at, ...]` row.

    Active entries are ranked by longest domain, then longest path, then `block` before `allow`,
    then list name. A capture with no matching entry, URL or time is not blocked and has nulls in
    `list_name`, `entry`, `valid_from` and `valid_to`. These five columns overwrite existing ones
    of the same name. Duplicate captures are preserved. If `changes` is empty nothing is blocked,
    and if `captures` is empty no rows are returned.
    """
    intervals = materialize(build_validity_intervals(changes))
    max_depths = (
        coalesce(F.max(size(part)), lit(0))
        for part in _parse_host_and_path(col("entry"))
    )
    max_labels, max_segments = intervals.agg(*max_depths).first()

    # Truncate URLs to the maximum entry depth, so captures with the same prefix share one lookup.
    host, path = _parse_host_and_path(col("url"))
    keyed_captures = packed(
        captures,
        host=F.slice(host, 1, max_labels),
        path=F.slice(path, 1, max_segments),
        day=_utc_day(captures, "fetched_at"),
    )
    visits = materialize(keyed_captures.select(VISIT_KEY).distinct())
    joined = lookup_join(
        keyed_captures, materialize(_join_rules_as_of(visits, intervals)), VISIT_KEY
    )
    blocked = coalesce("blocked", lit(False))
    return unpack_row(
        joined, blocked=blocked, **{name: col(name) for name in MATCHED_RULE_COLUMNS}
    )


def _join_rules_as_of(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each visit to the highest-precedence matching rule active on its day."""
    n_labels = explode(sequence(lit(1), size("host")))
    n_segments = explode(sequence(lit(0), size("path")))
    entry = _format_entry(
        F.slice("host", 1, col("labels")), F.slice("path", 1, col("segments"))
    )
    candidates = visits.filter(size("host") > 0).withColumn("labels", n_labels)
    candidates = candidates.withColumn("segments", n_segments).withColumn(
        "entry", entry
    )

    is_active = "valid_from <= day AND (valid_to IS NULL OR day < valid_to)"
    active_rules = lookup_join(candidates, intervals, "entry").filter(is_active)
    precedence = -col("labels"), -col("segments"), ~col("blocked")
    best_rule = F.min(struct(*precedence, *MATCHED_RULE_COLUMNS, "blocked")).alias(
        "winner"
    )
    fields = (f"winner.{name}" for name in ("blocked", *MATCHED_RULE_COLUMNS))
    return active_rules.groupBy(VISIT_KEY).agg(best_rule).select(*VISIT_KEY, *fields)


def _utc_day(df: DataFrame, col_name: str) -> Column:
    """Return the UTC date of a time column, regardless of its type or the session time zone."""
    time, ((_, dtype),) = col(col_name), df.select(col_name).dtypes
    if dtype in ("date", "timestamp_ntz"):
        return time.cast("date")
    day = utc_date(time.cast("timestamp"))
    if dtype == "string":
        return when(time.rlike(TIME_WITH_ZONE_PATTERN), day).otherwise(
            time.cast("date")
        )
    return day


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels (top-level domain first) and path segments."""
    host, path = (regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2))
    labels = reverse(array_remove(split(lower(host), r"\."), ""))
    return labels, array_remove(split(path, "/"), "")


def _format_entry(host: Column, path: Column) -> Column:
    return concat_ws("/", array_join(reverse(host), "."), path)
