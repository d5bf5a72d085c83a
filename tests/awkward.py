"""Small edge-case tables with extreme values, nulls, duplicates and skewed keys.

Each hot key holds about a third of the rows. All names, addresses and malformed lines are synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from starloom.functions.epoch import DAY_MS, MIN_EPOCH_MS, MAX_EPOCH_MS, MINUTE_MS

NAN, INFINITY = float("nan"), float("inf")
INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
NEW_YEAR_MS = 1_609_459_200_000
EDGE_CASE_TIMES_MS = [
    None,
    0,
    -1,
    -500,
    -1500,
    -DAY_MS - 500,
    MIN_EPOCH_MS,
    MIN_EPOCH_MS - 1,
    MAX_EPOCH_MS,
    MAX_EPOCH_MS + 1,
]
EDGE_CASE_TIMES_MS += [LONG_MAX, -LONG_MAX - 1]
TEXTS = [
    None,
    None,
    "",
    " ",
    "Great café!",
    "GREAT staff, don't wait",
    "awful\nslow 2day",
    "好 😀",
]
# Two of these are nonexistent or ambiguous in US Pacific time because of DST transitions.
DATETIMES = [
    datetime(2021, 3, 14, 2, 30),
    datetime(2020, 11, 1, 1, 30),
    datetime(2021, 1, 1),
]
DATETIMES += [
    datetime(2021, 1, 1, 0, 0, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
]
OPENING_HOURS = [
    "9AM–5PM",
    "11AM-2PM, 5-9PM",
    "4PM–2AM",
    "12–12AM",
    "12:30PM–12:30AM",
    "Closed",
    "closed",
]
OPENING_HOURS += [
    "Open 24 hours",
    "9AM–5PM, ",
    "13–5PM",
    "9:60AM–5PM",
    "9AM–5",
    "9AM–5PM\n",
    "",
    None,
]
MALFORMED_LINES = [
    "",
    "  ",
    "null",
    "3",
    '"text"',
    "[{}]",
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
]
MALFORMED_LINES += [
    '{"a":1,}',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":1}]',
    '{"a":1',
    '{"a":01}',
    "<html>",
]
MALFORMED_LINES += [
    '{"text":"raw\ttab"}',
    '{"a":1} x',
    "{}",
    ' {"rating":2}\r',
    '{"a":\n1}',
]
MALFORMED_LINES += [
    '{"rating":1,"rating":2,"name":"a","name":null}',
    '{"Rating":3,"r\\u0061ting":4}',
]
EDGE_CASE_JSON_VALUES = [
    None,
    0,
    0.0,
    1,
    -7,
    3.0,
    3.5,
    True,
    False,
    "",
    " ",
    "0",
    " 4.5 ",
    "1e1",
    "4,5",
    "NaN",
]
EDGE_CASE_JSON_VALUES += [
    "false",
    "[]",
    [],
    {},
    [None],
    ["x", None],
    ["x", 1],
    [[]],
    [["x", None], None],
    [[1]],
]
EDGE_CASE_JSON_VALUES += [
    {"text": 0},
    {"text": "0"},
    {"text": [1]},
    {"z": 1.0, "a": "é"},
    LONG_MAX,
    2**63,
]


def tables(seed=7):
    rng = random.Random(seed)
    return {
        "review_records": review_records(rng),
        "business_records": business_records(rng),
        "raw_lines": raw_lines(rng),
        "listing_pages": listing_pages(),
        **make_shop_tables(rng),
    }


def random_skewed_id(rng, prefix, count):
    """Return a random ID that is the hot key a third of the time and occasionally null or empty."""
    if rng.random() < 1 / 3:
        return f"{prefix}0"
    return rng.choice([None, "", "same", *[f"{prefix}{n}" for n in range(1, count)]])


def review_time(rng):
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_TIMES_MS)
    day = rng.choice([-400, -40, -1, 0, 0, 0, 1, 28, 29, 72, 100])
    return (
        NEW_YEAR_MS
        + day * DAY_MS
        + rng.randrange(6) * 30 * MINUTE_MS
        + rng.choice([0, 0, 1])
    )


def review_records(rng):
    ratings = [None, NAN, INFINITY, 0.0, -1.0, 6.0, 1.5, 4.25] + [
        1.0,
        2.0,
        3.0,
        4.0,
        5.0,
    ] * 5
    rows = [
        {
            "gmap_id": random_skewed_id(rng, "b", 45),
            "user_id": random_skewed_id(rng, "u", 60),
            "name": rng.choice([None, "", "Ann", "ann", "Ann ", "Zoë", "😀", "～"]),
            "review_time": review_time(rng),
            "rating": rng.choice(ratings),
            "text": rng.choice(TEXTS),
            "pics": rng.choice([None, None, [], [None], [{"url": ["p"]}]]),
            "resp": rng.choice(
                [None, {"time": review_time(rng), "text": rng.choice(TEXTS)}]
            ),
            "state": rng.choice(
                ["Alaska", "Alaska", "Alabama", "Ohio", "", "007", "a/b=c"]
            ),
            "loaded_at": rng.choice(DATETIMES),
        }
        for _ in range(900)
    ]
    return rows + rows[:60] + [rows[5]] * 100


def position(rng):
    if rng.random() < 0.15:
        return rng.choice(
            [(None, None), (0.0, 5.0), (NAN, 1.0), (95.0, 1.0), (40.0, -75.0)]
        )
    latitude, longitude = rng.choice(
        [(40.0, -75.0), (40.0, -75.0), (52.0, 180.0), (89.996, 10.0)]
    )
    if rng.random() < 0.8:
        latitude += rng.uniform(-0.003, 0.003)
        longitude += rng.uniform(-0.004, 0.004)
    return latitude, longitude - 360 if longitude > 180 else longitude


def business_records(rng):
    listings = []
    for _ in range(150):
        latitude, longitude = position(rng)
        entries = [
            None,
            [],
            ["Sunday"],
            *[["Monday", hours] for hours in OPENING_HOURS],
        ]
        listings.append(
            {
                "name": rng.choice(
                    [None, "", " ", "Blue  Café", " blue café", "Inn", "INN"]
                ),
                "description": rng.choice([None, "", "Quiet"]),
                "address": rng.choice([None, "", *[f"{n} Elm St" for n in range(12)]]),
                "latitude": latitude,
                "longitude": longitude,
                "category": rng.choice(
                    [
                        None,
                        [],
                        [""],
                        [None, "Bar"],
                        ["Bar", "Bar"],
                        ["Bar", "Inn"],
                        ["Inn"],
                    ]
                ),
                "price": rng.choice([None, "", "$", "€€"]),
                "hours": rng.choice(
                    [None, [], rng.sample(entries, 4), rng.sample(entries, 2)]
                ),
                "state": rng.choice(["Alaska", "Ohio"]),
            }
        )
    rows = []
    for record_no in rng.sample(range(-50, 10**12), 330):
        gmap_id = random_skewed_id(rng, "b", 150)
        rows.append(
            {
                **rng.choice(listings[:3] if gmap_id == "b0" else listings),
                "record_no": record_no,
                "gmap_id": gmap_id,
                "avg_rating": rng.choice([None, 0.0, NAN, 4.5]),
                "num_of_reviews": rng.choice([None, 0, 12, 14, LONG_MAX]),
                "loaded_at": rng.choice(DATETIMES),
            }
        )
    return rows


def raw_lines(rng):
    def to_fuzzed_json(fields):
        sampled = {name: value for name, value in fields.items() if rng.random() < 0.95}
        fuzzed = {
            k: rng.choice(EDGE_CASE_JSON_VALUES) if rng.random() < 0.2 else v
            for k, v in sampled.items()
        }
        return json.dumps(fuzzed, ensure_ascii=rng.random() < 0.5)

    def make_review():
        return {
            "user_id": random_skewed_id(rng, "u", 9),
            "name": rng.choice(["Ann", "Zoë"]),
            "time": review_time(rng),
            "rating": rng.randrange(6),
            "text": rng.choice(TEXTS),
            "pics": None,
            "resp": rng.choice([None, {"text": rng.choice(TEXTS)}]),
            "gmap_id": random_skewed_id(rng, "b", 45),
        }

    def make_business():
        return {
            "name": rng.choice(["Inn", "Café"]),
            "gmap_id": f"b{rng.randrange(50)}",
            "latitude": 40.1234567,
            "longitude": "-75.5",
            "category": ["Bar", "Café"],
            "avg_rating": 4.5,
            "num_of_reviews": 3,
            "hours": [["Monday", "9AM–5PM"]],
        }

    line_counts = {
        "review-Alaska.0001.json.gz": 300,
        "review-North-Dakota.0002.json.gz": 101,
        "review-New York+%20.json.gz": 42,
        "meta-Alaska.0001.json.gz": 70,
        "meta-Ohio.0003.json.gz": 90,
        "meta-review-Arizona.0002.json.gz": 63,
        "Review-Ohio.json.gz": 5,
        "review-Ohio.json.gz.tmp": 5,
    }
    rows = []
    for file_no, (name, num_lines) in enumerate(line_counts.items()):
        factories = [
            fn
            for marker, fn in (("eview-", make_review), ("meta-", make_business))
            if marker in name
        ]
        lines = [to_fuzzed_json(rng.choice(factories)()) for _ in range(num_lines)]
        if num_lines > 50:
            lines[20 : 20 + len(MALFORMED_LINES)] = MALFORMED_LINES
        for line_no, line in enumerate(lines, 1):
            landed_at = datetime(2024, 4, 1 + file_no % 3) - timedelta(
                hours=line_no % 2
            )
            rows.append((name, line_no, landed_at, line))
    return [
        *rows,
        ("review-Alabama.0001.json.gz", 1, datetime(2024, 4, 9), "only a broken line"),
    ]


def make_listing_page(*rows):
    cells = ["".join(f"<td>{cell}</td>" for cell in row) for row in rows]
    return (
        f"<table></table><table>{''.join(f'<tr>{row}</tr>' for row in cells)}</table>"
    )


def link(name, host="files"):
    return f'<a href="https://{host}.example.org/{name}">download</a>'


def listing_pages():
    alaska = (
        "Alaska",
        link("review-Alaska.0001.json.gz"),
        link("meta-Alaska.0001.json.gz"),
    )
    arizona = (
        "Arizona",
        link("meta-review-Arizona.0002.json.gz"),
        link("meta-gone.json.gz"),
    )
    alabama = ("Alabama", link("review-Ohio.json.gz.tmp"), "")
    ohio = ("Ohio", link("Review-Ohio.json.gz"), link("meta-Ohio.0003.json.gz"))
    pages = [
        make_listing_page(alaska, ohio, alaska),
        make_listing_page(arizona, alabama),
        None,
        "<p>down",
    ]
    return [
        (n, "https://example.org", DATETIMES[0], html) for n, html in enumerate(pages)
    ]


def make_shop_tables(rng):
    def random_timestamp():
        hours = rng.choice([0, 0, 0, 1, 24, 25, 144, 168])
        timestamp = rng.choice(DATETIMES[:2])
        timestamp += timedelta(hours=hours, microseconds=rng.choice([0, 0, 1]))
        return None if rng.random() < 0.1 else timestamp

    def random_fk(count):
        return 1 if rng.random() < 1 / 3 else rng.choice([None, -5, *range(count + 3)])

    def random_ids(count):
        return rng.sample(range(-(10**15), 10**15), count)

    names = [None, "", "Kim", "Kim", "Lee ", "😀" * 100, "x" * 101]
    emails = [None, "", "x" * 101, *["busy@example.org"] * 20, "Busy@example.org"]
    emails += [f"user{n}@example.org" for n in range(20, 60)]
    prices = [
        None,
        "",
        " 12 ",
        "+.5",
        "7.",
        "-4.005",
        "0.004999",
        "99999999.994",
        "99999999.995",
    ]
    prices += [
        "1e3",
        "1,5",
        "$3",
        ".",
        "1.2.3",
        "٣",
        "5\n",
        "\t5",
        "0" * 50 + "1",
        "9" * 50,
    ]
    counts = [None, 0, -3, 1, 2, 5, INT_MAX, INT_MAX + 1, -INT_MAX - 1, -INT_MAX - 2]
    stored_prices = list(
        map(Decimal, ("0.00", "0.01", "9.99", "9.99", "99999999.99", "-2"))
    )
    quantities = [1, 1, 1, 2, 3, 5, 0, -2] * 9 + [INT_MAX, INT_MAX, -INT_MAX - 1]
    requests = [(n, random_fk(60), random_fk(50), DATETIMES[0]) for n in random_ids(10)]
    return {
        "shop_users": [
            (n, "Kim", f"user{n}@example.org", random_timestamp())
            for n in [*range(30), 99]
        ],
        "shop_products": [
            (
                n,
                rng.choice(["Mug", "Tée"]),
                rng.choice(stored_prices),
                rng.randint(-2, 30),
                None,
            )
            for n in [*range(25), 77]
        ],
        "shop_orders": [
            (
                n,
                random_fk(30),
                random_fk(25),
                rng.choice(quantities),
                random_timestamp(),
            )
            for n in random_ids(900)
        ],
        "user_inserts": [
            (n, rng.choice(names), rng.choice(emails), random_timestamp())
            for n in random_ids(200)
        ],
        "product_inserts": [
            (
                n,
                rng.choice(names),
                rng.choice(prices),
                rng.choice(counts),
                random_timestamp(),
            )
            for n in random_ids(300)
        ],
        "order_inserts": [
            (n, random_fk(30), random_fk(25), rng.choice(counts), random_timestamp())
            for n in random_ids(300)
        ],
        "delete_requests": requests + requests[:3],
    }
