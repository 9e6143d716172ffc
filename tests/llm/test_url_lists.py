"""Test point-in-time URL blocklists against a brute-force replay of the change log."""

import random
import re
from datetime import UTC, date, datetime, timedelta

import pytest

from halfstar.llm.url_lists import flag_blocked_captures, build_validity_intervals
from halfstar.runtime import literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, physical_plan

CHANGES_SCHEMA = "list_name STRING, entry STRING, dated DATE, action STRING"
CAPTURES_SCHEMA = "page_id BIGINT, url STRING, fetched_at TIMESTAMP"


def day(n):
    return date(2024, 1, 1) + timedelta(n)


def timestamp_at_day(days):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days)


def test_builds_validity_intervals_from_changes(spark):
    changes = [
        ("ads", "a.example", day(0), "remove"),
        ("ads", "A.example.", day(1), "block"),
        ("ads", "https://a.example/", day(2), "BLOCK"),
        ("ads", "a.example", day(3), "remove"),
        ("ads", "a.example", day(5), "remove"),
        ("ads", "a.example", day(5), "allow"),
        (None, "a.example/x//y/", day(2), "block"),
        ("ads", None, day(1), "block"),
        ("ads", "", day(1), "block"),
        ("ads", "a.example", None, "block"),
        ("ads", "a.example", day(9), None),
        ("ads", "a.example", day(9), "ponder"),
    ]
    expected = [
        ("ads", "a.example", True, day(1), day(3)),
        ("ads", "a.example", False, day(5), None),
        (None, "a.example/x/y", True, day(2), None),
    ]
    assert_same_rows(
        build_validity_intervals(literal_table(spark, changes, CHANGES_SCHEMA)),
        expected,
    )


def replay_changes(changes, host, path, as_of_date):
    state = {}
    for name, entry, change_date, action in sorted(
        changes, key=lambda c: (c[2], "rab".index(c[3][0]))
    ):
        if change_date <= as_of_date:
            state[name, entry] = action
    matches = []
    for (name, entry), action in state.items():
        domain, _, path_prefix = f"{entry}/".partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/"[1:].startswith(
            path_prefix
        )
        if is_match and action != "remove":
            matches.append(
                (-len(domain), -len(path_prefix), action != "block", name, entry)
            )
    return (not min(matches)[2], *min(matches)[3:]) if matches else (False, None, None)


def test_matches_brute_force_with_skewed_host(spark, no_broadcast):
    rng = random.Random(1)
    hosts = ["a.example"] * 4 + [
        "b.a.example",
        "c.b.a.example",
        "ba.example",
        "d.example",
    ]
    paths = ["", "", "/x", "/xy", "/x/y", "/x/y/z"]
    changes = [
        (
            name,
            rng.choice(hosts) + rng.choice(paths[:5]),
            day(rng.randrange(20)),
            action,
        )
        for name in ("ads", "spam")
        for action in ("block", "allow", "remove", "remove") * 12
    ]
    visits = [
        (rng.choice(hosts), rng.choice(paths), rng.uniform(-2, 22)) for _ in range(400)
    ]
    rows = [
        (i, f"http://{host}{path}?q=/x", timestamp_at_day(t))
        for i, (host, path, t) in enumerate(visits)
    ]
    captures = literal_table(spark, rows, CAPTURES_SCHEMA)
    flagged = flag_blocked_captures(
        captures, literal_table(spark, changes, CHANGES_SCHEMA)
    )
    expected = [
        (i, *replay_changes(changes, h, p, timestamp_at_day(t).date()))
        for i, (h, p, t) in enumerate(visits)
    ]
    assert_same_rows(
        flagged.select("page_id", "blocked", "list_name", "entry"), expected
    )
    assert not re.search("Python|Arrow|Pandas|NestedLoop", physical_plan(flagged))


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_result_is_independent_of_time_type_and_session_time_zone(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    times = [
        timestamp_at_day(0.5),
        timestamp_at_day(0.95),
        timestamp_at_day(1.04),
        timestamp_at_day(1.95),
    ]
    cases = [
        ("TIMESTAMP", times),
        ("TIMESTAMP_NTZ", [time.replace(tzinfo=None) for time in times]),
        ("BIGINT", [int(time.timestamp()) for time in times]),
        (
            "STRING",
            [
                "2024-01-01",
                "2024-01-02T07:00:00+09:00",
                "2024-01-02 01:00",
                "2024-01-02",
            ],
        ),
    ]
    for sql_type, values in cases:
        change_rows = [("ads", "a.example", values[2], "block")]
        changes = literal_table(
            spark, change_rows, CHANGES_SCHEMA.replace("DATE", sql_type)
        )
        rows = [(i, "http://a.example", time) for i, time in enumerate(values)]
        captures = literal_table(
            spark, rows, CAPTURES_SCHEMA.replace("TIMESTAMP", sql_type)
        )
        flagged = flag_blocked_captures(captures, changes).select(
            "page_id", "valid_from"
        )
        assert_same_rows(flagged, [(0, None), (1, None), (2, day(1)), (3, day(1))])


def test_interval_boundaries_and_edge_case_captures(spark):
    changes = [
        ("ads", "a.example", day(1), "block"),
        ("ads", "a.example", day(2), "remove"),
    ]
    changes = with_conflicting_columns(literal_table(spark, changes, CHANGES_SCHEMA))
    blocked = [
        (1, "http://a.example", timestamp_at_day(1)),
        (1, "http://a.example", timestamp_at_day(1)),
        (
            None,
            " HTTPS://user:x@WWW.A.Example.:8080/p#f",
            timestamp_at_day(2) - timedelta(seconds=0.001),
        ),
        (
            3,
            "http://" + "x." * 20_000 + "a.example" + "/y" * 20_000,
            timestamp_at_day(1.5),
        ),
    ]
    allowed = [
        (4, "http://a.example", timestamp_at_day(2)),
        (5, "http://a.example", timestamp_at_day(1) - timedelta(seconds=1)),
        (6, "http://a.example@b.example/a.example", timestamp_at_day(1)),
        (7, "http://a.example", None),
        (8, None, timestamp_at_day(1)),
        (9, "", timestamp_at_day(1)),
    ]
    captures = with_conflicting_columns(
        literal_table(spark, blocked + allowed, CAPTURES_SCHEMA)
    )
    flagged = flag_blocked_captures(captures, changes).select(
        "page_id", "blocked", "valid_to", "host"
    )
    expected = [(row[0], True, day(2), "extra") for row in blocked]
    assert_same_rows(
        flagged, expected + [(row[0], False, None, "extra") for row in allowed]
    )
    assert (
        flag_blocked_captures(captures, changes.limit(0)).where("NOT blocked").count()
        == 10
    )
    assert flag_blocked_captures(captures.limit(0), changes).isEmpty()
