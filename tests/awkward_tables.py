"""Small edge-case datasets for all nine input tables.

All data is synthetic, including the deliberately malformed lines.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.support import add_file

# Includes ids that differ only in case or whitespace, need quoting, are non-ASCII, or are in both lists.
USERS = [f"u{i}" for i in range(30)] + [
    "U1",
    " u1",
    'a,"b"',
    "two\nlines",
    "ü",
    "😀",
    "same",
    "",
]
BUSINESSES = [f"b{i}" for i in range(20)] + ["B1", "b1 ", "x\\y", "￥", "𝔟", "same"]

TEXTS = [
    None,
    "",
    " ",
    "Great food, great!",
    "GOOD  good\tgood bad",
    "go.od nice? fresh, favorate favorite",
    "slow\u00a0slow slow\nslow slow",
    "délicious 美味 😀 bland",
    "good " * 3000 + "burnt",
]

ATTRIBUTES = [
    None,
    {},
    {
        "RestaurantsPriceRange2": "2",
        "NoiseLevel": "loud",
        "RestaurantsAttire": "dressy",
    },
    {
        "RestaurantsPriceRange2": "04",
        "GoodForKids": "true",
        "RestaurantsTakeOut": "TRUE",
    },
    {
        "RestaurantsPriceRange2": "3",
        "BusinessParking": "{'garage': True, 'lot': False}",
    },
    {
        "RestaurantsPriceRange2": " 1",
        "GoodForKids": None,
        "NoiseLevel": "Quiet",
        "Mood": None,
    },
    {
        "RestaurantsPriceRange2": "12345678901",
        "BusinessParking": "None",
        "Mood": "x" * 3000,
    },
    {
        "RestaurantsReservations": "1",
        "BusinessParking": """{u'valet':None,"street" : 'True'}""",
    },
]


def random_ratings(seed: int, n: int = 260) -> list[tuple]:
    """Generate ratings with a hot business key, a hot user key, duplicates and null stars."""
    rng = random.Random(seed)

    def random_stars() -> float | None:
        return rng.choice([1.0, 2.0, 3.0, 4.0, 4.0, 5.0, 5.0, 5.0, None])

    rows = [
        (rng.choice(USERS), rng.choice(BUSINESSES), random_stars()) for _ in range(n)
    ]
    rows += [(user, "b0", random_stars()) for user in USERS]
    rows += [("u0", business, random_stars()) for business in BUSINESSES]
    rows += [("u2", "b2", 4.0)] * 40
    rows += [("fan", business, 5.0) for business in BUSINESSES[:6]]
    new_id = f"only in {seed}"
    rows += [
        (new_id, "b1", 3.0),
        ("u1", new_id, 2.0),
        (f"also {new_id}", f"also {new_id}", 1.0),
    ]
    return rows + [("silent", "unrated", None)]


def _build_line_rows(lines_by_feed: dict[str, list[str]]) -> list[tuple]:
    lines = [
        (feed, line)
        for feed, feed_lines in lines_by_feed.items()
        for line in feed_lines
    ]
    return [
        (3 * i, feed, f"{feed}-{i % 2}", line) for i, (feed, line) in enumerate(lines)
    ]


def csv_lines() -> list[tuple]:
    """Return rating and pair lines, including headers, malformed lines and fractional stars."""
    valid = [f"u{i % 7},b{i % 11},{1 + i % 5}" for i in range(30)]
    edge_cases = [
        "user_id,business_id,stars",
        "user_id,business_id",
        "",
        "u1",
        ",b1,3",
        "u1;b1;3",
    ]
    edge_cases += [
        "u1,b3, 4.5 ,more",
        "u3,b4,3.7",
        "u4,b4,3.7",
        "u1,b5,6",
        "new,b1,2",
        "u1,new,NaN",
    ]
    return _build_line_rows(
        {
            "ratings": edge_cases + valid + edge_cases,
            "pairs": edge_cases + valid,
            "other": ["u1,b1,5"],
        }
    )


def json_lines() -> list[tuple]:
    """Return multiple versions of existing and new records, mixed with invalid lines."""
    invalid_lines = [
        "",
        " \t",
        "null",
        "[1]",
        '{"business_id": "b1", "sta',
        '{"business_id": ""}',
        "{}",
    ]
    records = {
        "user": [
            {"user_id": "u1", "review_count": 3, "useful": 9, "average_stars": 4},
            {"user_id": "u1", "useful": None},
            {"user_id": "u1", "useful": "7"},
            {"user_id": "new", "average_stars": 3.25, "friends": [{"user_id": "u2"}]},
        ],
        "business": [
            *(
                {"business_id": f"b{i}", "attributes": a}
                for i, a in enumerate(ATTRIBUTES)
            ),
            {
                "business_id": "b2",
                "stars": 4.5,
                "state": "NV",
                "attributes": {"GoodForKids": True},
            },
            {
                "business_id": "néw",
                "is_open": 1,
                "attributes": {"RestaurantsPriceRange2": 3},
            },
            {"business_id": "b3", "review_count": 2.0},
        ],
        "tip": [{"business_id": "b1", "text": text, "photo_id": "p"} for text in TEXTS],
        "photo": [
            {"business_id": "b1", "photo_id": "p", "caption": text} for text in TEXTS
        ],
        "checkin": [
            {"business_id": "b1", "time": {"Mon-1": 5, "Tue-2": None}},
            {"business_id": "b1", "time": {"Mon-1": 2**40}},
            {"business_id": "b2"},
            {"business_id": "new", "time": {}},
            {"business_id": "b3", "time": {"Mon-1": "few"}},
        ],
        "Tip": [{"business_id": "b1"}],
    }
    return _build_line_rows(
        {
            feed: [*map(json.dumps, feed_records), *invalid_lines]
            for feed, feed_records in records.items()
        }
    )


def write_edge_case_tables(data_dir: Path) -> None:
    """Write the nine tables as three files each, so that streaming sources have multiple files."""
    rng = random.Random(0)
    choice = rng.choice
    base_time = datetime(2022, 1, 1, tzinfo=timezone.utc)
    timestamps = [
        None,
        *(base_time + timedelta(hours=h) for h in (-1, 0, 23, 24, 25, 24 * 70)),
    ]
    active_ids = [*BUSINESSES[::2], "no profile"]
    tables = {
        "train_ratings": random_ratings(1),
        "val_ratings": random_ratings(2, n=60),
        "user_profiles": [
            (
                user,
                choice([None, 0, 3, 40]),
                choice([None, 0, 0, 7]),
                choice([None, 0.0, 2.5, 4.25]),
            )
            for user in USERS[3:]
        ],
        "businesses": [
            (
                business,
                choice([None, 0, 12, 90]),
                choice([None, 0.0, 3.5, 5.0]),
                choice([None, "", "NV", "NV", "nv", "AZ", "WY"]),
                choice([None, 0, 1, 1]),
                choice([None, 36.1, 43.7]),
                choice([None, -115.2, -79.4]),
                ATTRIBUTES[i % len(ATTRIBUTES)],
            )
            for i, business in enumerate(BUSINESSES[1:])
        ],
        "tips": [
            (choice(active_ids), choice(TEXTS), choice(timestamps), choice(timestamps))
            for _ in range(120)
        ],
        "photos": [
            (f"p{rng.randrange(40)}", choice(active_ids), choice(TEXTS))
            for _ in range(50)
        ],
        "checkins": [
            (
                business,
                choice([None, {}, {"Mon-9": None}, {"Mon-9": 2, "Fri-18": 2**33}]),
            )
            for business in active_ids
        ],
        "csv_lines": csv_lines(),
        "json_lines": json_lines(),
    }
    for name, rows in tables.items():
        for part in range(3):
            add_file(data_dir, name, rows[part::3])
