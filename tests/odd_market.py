"""Generate a small marketplace dataset covering edge cases and data quality issues.

All data is synthetic, including the corrupted text. Only the source guarantees hold: lookup
tables have unique keys, and rows that share a key are exact duplicates.
"""

import math
import random
from datetime import datetime, timedelta

from tests.builders import make_file_lines, csv_header

CITIES = [
    "são josé",
    "sa\N{COMBINING TILDE}o jose\N{COMBINING ACUTE ACCENT}",
    "SAO JOSE ",
    ' vila "nova", zona b',
    "porto \\ sp",
    "two\nlines",
    "ends in return\r",
    "\N{FULLWIDTH TILDE}",
    "\N{CITYSCAPE}",
    "null",
    "",
]
STATES = ["SP", "SP", "RJ", "AM", "sp", "RJ ", "XX"]
STATUSES = ["delivered"] * 12 + [
    "Delivered",
    "shipped",
    "approved",
    "canceled",
    "unavailable",
]
CATEGORIES = ["toys", "toys", "Toys", "books", "pc_gamer", "unlisted", "nameless"]
AMOUNTS = ["10.00", "10.00", "0.10", "0.20", "99.99", "1234.56", "0.00", "-10.00"]

# Timestamps on both sides of each default period boundary, plus one in a Sao Paulo DST gap.
BOUNDARY_TIMESTAMPS = [
    "2017-10-15 00:30:00",
    "2018-07-31 23:59:59.999999",
    "2018-08-01 00:00:00",
    "2018-08-09 23:59:59.5",
    "2018-08-10 00:00:00",
    "2018-08-31 23:59:59",
    "2018-09-01 00:00:00",
    "2018-09-03 23:59:59.999999",
    "2018-09-04 00:00:00",
    "2018-10-03 23:00:00",
    "2018-10-04 00:00:00",
]

BAD_FIELDS = [
    "",
    '""',
    '"open',
    'in"side',
    '"a"b',
    '"a,""b"""',
    " 1",
    "+1",
    "1.",
    "1.234",
    "1e3",
    "1234567890",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "2018-02-30 10:00:00",
    "2018-08-01 24:00:00",
    "2018-08-01 10:00:60",
    "0000-01-01 00:00:00",
    "2018-8-1 10:00:00",
    "2018-08-01T10:00:00",
    "a,b",
    "back\\",
]


class _RandomGenerator(random.Random):
    def maybe(self, value, null_probability=0.06):
        return None if self.random() < null_probability else value

    def hot(self, values):
        """Sample from ``values`` with skew, returning the first over a third of the time."""
        return values[0] if self.random() < 0.35 else self.choice(values)

    def after(self, start: datetime, min_days: float, max_days: float) -> datetime:
        return start + timedelta(days=self.uniform(min_days, max_days))


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = _RandomGenerator(seed)
    prefixes = [f"{rng.randrange(100, 30000):05d}" for _ in range(60)]
    prefix_pool = [*prefixes, "1184", "99999", "0123456", "", prefixes[1].lstrip("0")]
    sellers = [f"s{n}" for n in range(25)]
    products = [f"p{n}" for n in range(60)]
    customers = [f"u{n}" for n in range(120)]
    orders = [_generate_order(rng, f"o{n}") for n in range(620)]
    tables = {
        "shop_orders": orders[:580],
        "order_items": _generate_order_items(rng, orders, products, sellers),
        "sellers": [
            (
                s,
                *(
                    rng.maybe(rng.choice(values))
                    for values in (prefix_pool, CITIES, STATES)
                ),
            )
            for s in sellers[:-2]
        ],
        "shop_customers": [
            (
                f"c-o{n}",
                *(
                    rng.maybe(rng.hot(values))
                    for values in (customers, prefix_pool, STATES)
                ),
            )
            for n in range(10, 620)
        ],
        "products": [
            (
                p,
                rng.maybe(rng.choice(CATEGORIES)),
                rng.maybe(rng.choice([0, 300, 9000])),
            )
            for p in products[:-3]
        ],
        "category_translation": [
            ("toys", "toys in English"),
            ("books", ' "books", in English '),
            ("pc_gamer", "overridden"),
            ("nameless", None),
            ("unused", "unused"),
        ],
        "geolocation": _generate_geolocations(rng, prefixes),
        "order_updates": _generate_order_updates(rng, orders[480:]),
    }
    return {**tables, "source_lines": _generate_landing_lines(rng, tables)}


def _generate_order(rng: _RandomGenerator, order_id: str) -> tuple:
    purchased_at = rng.choice(
        [
            datetime.fromisoformat(rng.choice(BOUNDARY_TIMESTAMPS)),
            rng.after(datetime(2017, 1, 1), 0, 640),
            rng.after(datetime(2017, 1, 1), 0, 640),
            rng.after(datetime(2018, 7, 20), 0, 50),
        ]
    )
    day_ranges = [(0, 0), (-0.3, 2), (-1, 9), (-2, 25), (5, 30)]
    timestamps = [
        rng.maybe(rng.after(purchased_at, *day_range)) for day_range in day_ranges
    ]
    if rng.random() < 0.02:
        timestamps[3] = rng.after(purchased_at, 80, 120)
    if rng.random() < 0.03:
        timestamps[3:] = [None, rng.after(purchased_at, 60, 600)]
    return (
        order_id,
        rng.maybe(f"c-{order_id}"),
        rng.maybe(rng.choice(STATUSES)),
        *timestamps,
    )


def _generate_order_items(
    rng: _RandomGenerator, orders: list[tuple], products: list[str], sellers: list[str]
) -> list[tuple]:
    rows = []
    for index, (order_id, _, _, purchased_at, *_) in enumerate(orders):
        for item_id in range(
            1, 1 + (70 if index % 150 == 9 else rng.choice([0, 1, 1, 2, 2, 4]))
        ):
            ship_by = (purchased_at or datetime(2018, 1, 1)) + timedelta(
                days=rng.choice([1, 3, 3, 700])
            )
            row = (
                order_id,
                item_id,
                rng.hot(products),
                rng.hot(sellers),
                rng.maybe(ship_by),
            )
            amounts = (rng.maybe(rng.choice(AMOUNTS)), rng.maybe(rng.choice(AMOUNTS)))
            rows += [row + amounts] * rng.choice([1] * 12 + [2, 3])
    rng.shuffle(rows)
    return rows


def _generate_geolocations(rng: _RandomGenerator, prefixes: list[str]) -> list[tuple]:
    # Two cities, plus edge cases near the antimeridian and the North Pole.
    regions = [
        (-23.5, -46.6),
        (-23.5, -46.6),
        (-3.1, -60.0),
        (10.0, 179.95),
        (89.7, 0.0),
    ]
    centres = {}
    for prefix in prefixes:
        lat, lng = rng.choice(regions)
        centres[prefix] = (
            lat + rng.gauss(0, 0.15),
            (lng + rng.gauss(0, 0.2) + 180) % 360 - 180,
        )
    rows = []
    for _ in range(700):
        prefix = rng.hot(prefixes)
        lat, lng = (degrees + rng.gauss(0, 0.01) for degrees in centres[prefix])
        lat, lng = rng.choice([(lat, lng)] * 60 + [(lng, lat), (-lat, lng), (0.0, 0.0)])
        default_city = f"town {prefixes.index(prefix) + rng.choice([0, 0, 1])}"
        city = rng.choice(CITIES) if prefix in prefixes[:12] else default_city
        row = tuple(
            map(rng.maybe, (prefix, lat, lng, city, rng.choice(["SP"] * 5 + STATES)))
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return [
        *rows,
        (prefixes[20], math.nan, 1.0, "!", "SP"),
        (prefixes[21], 1.0, math.inf, "!", "SP"),
        (prefixes[22], None, 1.0, "!", "SP"),
        ("99999", 1.0, 1.0, None, "SP"),
    ]


def _generate_order_updates(rng: _RandomGenerator, orders: list[tuple]) -> list[tuple]:
    rows = []
    for update_id in rng.sample(range(1, 5000), 700):
        base_order = rng.hot(orders)
        state = list(
            base_order if rng.random() < 0.8 else _generate_order(rng, base_order[0])
        )
        state[2] = rng.maybe(rng.choice(STATUSES[9:]))
        # Whole-day offsets produce tied timestamps and gaps of exactly one week between updates.
        changed_at = datetime(2018, 10, 1, 0, 30) + timedelta(
            days=rng.randrange(-20, 40)
        )
        changed_at += timedelta(seconds=rng.choice([0, 0, 0.5, 4000]))
        lag = timedelta(seconds=rng.choice([1, 3600, 3600.9, 3601, 900000, -0.5]))
        rows += [(update_id, *state, changed_at, changed_at + lag)] * rng.choice(
            [1, 1, 1, 2]
        )
    rng.shuffle(rows)
    return rows


def _generate_landing_lines(
    rng: _RandomGenerator, tables: dict[str, list[tuple]]
) -> list[tuple]:
    def make_csv_line(row: tuple, quote_all: bool) -> str:
        texts = [
            f"{v:%Y-%m-%d %H:%M:%S}" if isinstance(v, datetime) else v for v in row
        ]
        texts = ["" if v is None else str(v).replace("\n", " ") for v in texts]
        fields = [
            (
                '"' + text.replace('"', '""') + '"'
                if quote_all or set(text) & set('",')
                else text
            )
            for text in texts
        ]
        if rng.random() < 0.15:
            fields[rng.randrange(len(fields))] = rng.choice(BAD_FIELDS)
        return ",".join(fields) + rng.choice(["", "", "\r"])

    lines = []
    for table in ("shop_orders", "order_items", "shop_customers", "geolocation"):
        for index, path_template in enumerate(
            ["a/{}", "a/again/{}_dataset_2", "B/{}_dataset"]
        ):
            path = f"in/{path_template.format(table)}.csv"
            body = [
                make_csv_line(row, index == 1)
                for row in rng.choices(tables[table], k=300)
            ]
            body += [
                "",
                "\r",
                "\r\r",
                None,
                csv_header(table),
                csv_header(table) + "\r",
            ]
            rng.shuffle(body)
            lines += make_file_lines(
                path, "\N{BYTE ORDER MARK}" * (index % 2) + csv_header(table), *body
            )
    return [
        *lines,
        *make_file_lines("in/sellers.csv", csv_header("sellers") + "\r"),
        *make_file_lines("in/shop_orders.csv.bak", csv_header("shop_orders"), "x"),
        *make_file_lines("in/shop_orders.csv/NOTES.CSV", "x", "y"),
        *make_file_lines(
            "in/odd name.v2.csv.csv",
            'a,,"b,c",a,A',
            "1,2.5,2018-01-01 00:00:00,x,",
            "-0,1,,,",
        ),
        *make_file_lines("in/misquoted.csv", 'a,"b', "1,2"),
        *make_file_lines("in/headless.csv", None, "1,2"),
        *make_file_lines("in/z/headless.csv", "a,b_zip_code_prefix", "1" * 19 + ",2"),
        *make_file_lines("in/_dataset.csv", "a", "1"),
        ("in/late_start.csv", 5, "1,2"),
    ]
