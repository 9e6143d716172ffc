"""Forward as-of join from each prediction request to the next rating for the same user and movie.

An equi-join on user and movie would produce a cross product of requests and ratings for hot keys.
Instead, both are unioned and partitioned by key and period, and a window function finds the next
rating for each request. A window partition has at most three rows per second of its period,
regardless of skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    last,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from halfstar.functions.numbers import clamp
from halfstar.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from halfstar.operators.joins import lookup_join
from halfstar.runtime import materialize
from halfstar.sources.tables import USER_MOVIE_KEY

SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

# Weeks are numbered from the Unix epoch. Out-of-range times are clamped to the first or last week.
MAX_WEEK = 1 << 13


def with_week(events: DataFrame) -> DataFrame:
    """Add a `week` column derived from the event time of each request or rating."""
    epoch_seconds = coalesce(unix_seconds("requested_at"), "ts")
    return events.withColumn(
        "week", clamp(floor(epoch_seconds / SECONDS_PER_WEEK), 0, MAX_WEEK).cast("int")
    )


def filter_to_matchable_weeks(history: DataFrame, new_events: DataFrame) -> DataFrame:
    """Filter `history` to the weeks that can match the requests or ratings in `new_events`.

    Whole weeks are kept, so any match found in the result is the earliest one for its request.
    """
    week = col("week")
    adjacent_week = when(col("request_id").isNull(), week - 1).otherwise(week + 1)
    weeks = (
        with_week(new_events)
        .select(explode(array(week, adjacent_week)))
        .distinct()
        .collect()
    )
    return history.filter(week.isin([week_number for (week_number,) in weeks]))


def match_outcomes(
    requests: DataFrame, ratings: DataFrame, horizon: int = SECONDS_PER_WEEK
) -> DataFrame:
    """Return `[request_id, user_id, movie_id, rating, ts]` for matches within `horizon` seconds.

    Each request matches the earliest rating for its user and movie at or after the request time.
    Ties are broken by the lowest rating.
    """
    request_second = unix_seconds("requested_at")
    has_fractional_second = unix_micros("requested_at") % MICROS_PER_SECOND != 0
    valid_requests = requests.dropna(subset=list(USER_MOVIE_KEY)).select(
        "request_id",
        *USER_MOVIE_KEY,
        (request_second + has_fractional_second.cast("bigint")).alias("second"),
        (request_second + horizon).alias("deadline"),
    )

    period = floor(col("second") / horizon)
    request_times = valid_requests.select(
        *USER_MOVIE_KEY, "second", period.alias("period")
    ).distinct()
    # A rating can also match a request from the previous period, so emit it in both periods.
    candidate_ratings = (
        ratings.groupBy(*USER_MOVIE_KEY, col("ts").alias("second"))
        .agg(F.min("rating").alias("rating"))
        .select(
            *USER_MOVIE_KEY,
            "second",
            explode(array(period, period - 1)).alias("period"),
            struct("rating", col("second").alias("ts")).alias("offer"),
        )
    )
    backfill_window = (
        Window.partitionBy(*USER_MOVIE_KEY, "period")
        .orderBy(desc("second"), col("offer").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_ratings = materialize(
        candidate_ratings.unionByName(request_times, allowMissingColumns=True)
        .withColumn("answer", last("offer", ignorenulls=True).over(backfill_window))
        .filter(col("offer").isNull() & col("answer").isNotNull())
        .select(*USER_MOVIE_KEY, "second", "answer.*")
    )
    matched = lookup_join(
        valid_requests, next_ratings, [*USER_MOVIE_KEY, "second"]
    ).filter(col("ts") <= col("deadline"))
    return matched.select("request_id", *USER_MOVIE_KEY, "rating", "ts")
