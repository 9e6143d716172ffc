"""Small input tables of edge-case rows. All data, including the malformed lines, is synthetic."""

import datetime
import math
import random

LARGEST_ID = 2**63 - 1
NEW_YEAR_2024 = 1_704_067_200
SECONDS_PER_WEEK = 7 * 86_400

TITLES = [
    "Paper Harbor (1995)",
    "Tin Sky (a.k.a. Lead Sky) (1988)",
    "Orbit: Part 2001 (1970)",
    "Gate (7) (1999)",
    "Gate (07)",
    "Saga (2001-2003)",
    "Saga ( 1999 )",
    "Wide（1999）",
    "Digits (١٩٩٩)",
    '"Open quote (2021)',
    "Long " * 400 + "(2019)",
    "Far future (123456789012345678901234567890)",
    "",
    None,
]
GENRES = [
    "Drama",
    "Drama|Comedy",
    "drama",
    " Heist | Drama |",
    "Comedy|Comedy",
    "Féerie",
    "",
    None,
]
EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 3.75, 3.76, 10.0]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -5,
    1_600_000_000_000,
    253_402_300_799,
    253_402_300_800,
    LARGEST_ID,
]

RATING_LINES = [
    "1::10::4.5::946684800",
    "1::10::4.5::946684800",
    " 2 :: +3 :: -1 :: 007 ",
    "",
    "user::movie::stars::time",
    "3::4",
    "3::4::5::6::web",
    "3,4,5,6",
    "4:::5::4,5::NA",
    "12.0::5::4.::1e3",
    "9223372036854775807::-9223372036854775808::.5::9223372036854775808",
    "5::\t6::3::١٢",
    "5::6::" + "9" * 400 + "::1",
    "5::6::3::7 ",
    "::::::",
]
MOVIE_LINES = [
    '1::"Q" t (1999)::A',
    "2::x::y::z",
    "3::short",
    "abc::t::g",
    "",
    " 4 :: padded (2001) :: Drama ",
    "500::First (2024)::Drama",
    "500::Second (2024)::",
    "5.0::fraction::g",
    "0::Paper Harbor (1995)::Drama",
    "13",
]


def to_utc_datetime(seconds: float) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(seconds, datetime.UTC)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table except the archives."""
    rng = random.Random(7)
    catalogue_ids = [*range(28), -3, LARGEST_ID]
    movies = [
        (m, TITLES[i % len(TITLES)], GENRES[i % len(GENRES)])
        for i, m in enumerate(catalogue_ids)
    ]
    movie_ids = [*catalogue_ids[1:], 900, 901]
    user_ids = [*range(40), -LARGEST_ID, LARGEST_ID, LARGEST_ID - 1]

    def maybe_edge_case(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.04 else value

    def make_rating(users, movies, start_ts, span_seconds):
        return (
            maybe_edge_case(rng.choice(users), [None]),
            maybe_edge_case(rng.choice([1, *rng.sample(movies, 2)]), [None]),
            maybe_edge_case(rng.randint(1, 10) / 2, EDGE_CASE_RATINGS),
            maybe_edge_case(
                start_ts + rng.randrange(span_seconds), EDGE_CASE_TIMESTAMPS
            ),
        )

    ratings = [
        make_rating(user_ids, movie_ids, 1_560_000_000, 130_000_000) for _ in range(900)
    ]
    ratings += [
        (100 + i, 1000 + i // 2, rng.randint(1, 10) / 2, 1_650_000_000)
        for i in range(60)
    ]
    ratings += [row for row in ratings[:300] for _ in range(2)]
    ratings += [(user, movie, 1.5, ts) for user, movie, _, ts in ratings[:60]]

    id_pools = [*user_ids[:12], 7000, 7001], [*movie_ids[:6], 0, 8000]
    events = [
        make_rating(*id_pools, NEW_YEAR_2024, 3 * SECONDS_PER_WEEK) for _ in range(250)
    ] + ratings[:30]
    events += [(50, 2, 4.0, NEW_YEAR_2024), (50, 2, 3.0, NEW_YEAR_2024)]
    feed = [
        (i % 240, *event, to_utc_datetime(NEW_YEAR_2024 + rng.randrange(60) * 43_200))
        for i, event in enumerate(events)
    ]
    feed += feed[:25]

    queries = [make_rating(*id_pools, 0, 1)[:2] for _ in range(120)]
    queries = [
        (*pair, NEW_YEAR_2024 + rng.random() * 2 * SECONDS_PER_WEEK) for pair in queries
    ]
    queries += [
        (50, 2, NEW_YEAR_2024 + offset)
        for offset in (-SECONDS_PER_WEEK - 0.5, -SECONDS_PER_WEEK, -0.5, 0, 0.5)
    ]
    requests = [
        (i, user, movie, to_utc_datetime(ts))
        for i, (user, movie, ts) in enumerate(queries)
    ]

    return {
        "ratings": ratings,
        "movies": movies,
        "rating_feed": feed,
        "score_requests": requests,
        "rating_lines": [
            (i, f"r{i // 24}.dat", line) for i, line in enumerate(RATING_LINES * 2)
        ],
        "movie_lines": [(i, "m.dat", line) for i, line in enumerate(MOVIE_LINES)],
    }
