"""Small synthetic input tables with invalid values, ties and string edge cases."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, time, timedelta

from tests.support import OWN_SELLER, sunday

NAN = float("nan")
# The last two values sort differently by code point than by UTF-16 code unit.
PRODUCTS = [
    "101",
    "102",
    "103",
    "104",
    "105",
    "106",
    "107",
    "108",
    "",
    "None",
    "O'Neil",
    "a b ",
    "Ａ",
    "\U0001f600",
]
MALFORMED_PRODUCT_CODES = [
    " 101",
    "102.0",
    "00103",
    " 0104.0 ",
    "000",
    "999",
    "nan",
    None,
]
SELLERS = [
    OWN_SELLER,
    OWN_SELLER,
    "Café",
    "Café",
    " CAFÉ ",
    "Straße",
    "STRASSE",
    "a  b",
    "a\tb",
    "Ａ",
    "\U0001f600",
]
SNAPSHOTS = [date(2024, 12, 29), date(2025, 3, 23), date(2025, 3, 30), date(2025, 4, 6)]
BAD_DATES = [
    None,
    "",
    "n/a",
    "2025-02-30",
    "2025",
    "2025-03",
    "0000-01-02",
    "12025-03-30",
]
BAD_DATES += [" 2025-03-30", "2025-03-30\n", "2025-03-30 x"]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "sales_history": _make_sales_rows(rng),
        "buy_box": _make_share_rows(rng),
        "published_report": _make_report_rows(rng, [-6, -5, -3, -2, -1, 0], 0.8),
        "report_batches": [
            (batch_id, *row)
            for batch_id, week_offsets in [
                (9, [0, -2, 1]),
                (2, [-1]),
                (5, [-1, 0]),
                (7, [-4]),
            ]
            for row in _make_report_rows(rng, week_offsets, 0.3)
        ],
        "run_requests": _make_request_rows(),
    }


def _format_date_randomly(rng: random.Random, day: date) -> str | None:
    variants = [
        day.isoformat(),
        f"{day.year}-{day.month}-{day.day}",
        rng.choice(BAD_DATES),
    ]
    return rng.choices(variants, [20, 4, 1])[0]


def _make_sales_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for product in [*PRODUCTS, None]:
        last_offset = rng.choice([1, 1, 0, 0, -1, -3, -15, -40])
        n_weeks = rng.choice([1, 3, 12, 26, 40, 75, 90])
        base_sales = rng.uniform(5, 500)
        for offset in range(last_offset - n_weeks + 1, last_offset + 1):
            day = sunday(offset) + timedelta(days=rng.choices([0, 3], [30, 1])[0])
            typical_sales = round(base_sales * rng.uniform(0.5, 1.5), 4)
            for snapshot in SNAPSHOTS[: 2 if product == "108" else 4]:
                for _ in range(
                    rng.choices([0, 1, 2], [2, 20, 1])[0] * (day <= snapshot)
                ):
                    sales = rng.choices(
                        [typical_sales, typical_sales * 9, 0.0, -3.5, None, NAN],
                        [50, 1, 1, 1, 1, 1],
                    )[0]
                    rows.append(
                        (
                            product,
                            _format_date_randomly(rng, snapshot),
                            _format_date_randomly(rng, day),
                            sales,
                        )
                    )
    rows += [
        ("midweek", "2025-04-06", "2025-03-04", 5.0),
        ("undated", "2025-04-06", None, 5.0),
    ]
    rows += [
        ("unpriced", "2025-04-06", "2025-03-30", None),
        (None, "2025-02-02", "2025-02-02", 1.0),
    ]
    rng.shuffle(rows)
    return rows


def _make_share_rows(rng: random.Random) -> list[tuple]:
    rows = []
    periods = [(sunday(offset), "Weekly") for offset in range(-16, 2)]
    periods += [
        (date(2025, 3, 24), "Weekly"),
        (date(2025, 3, 31), "Weekly"),
        (date(2025, 3, 5), "Daily"),
    ]
    periods += [
        (date(2025, 2, 1), "Monthly"),
        (date(2025, 3, 1), "Monthly"),
        (date(2025, 3, 2), "Monthly"),
    ]
    for product in [*PRODUCTS, *MALFORMED_PRODUCT_CODES, "midweek", "unpriced"]:
        product_sellers = rng.sample([*SELLERS, "", None], rng.randint(1, 6))
        for day, reporting_range in periods:
            for seller in product_sellers:
                for _ in range(rng.choices([0, 1, 2, 3], [3, 10, 3, 1])[0]):
                    period = _format_date_randomly(rng, day)
                    time_suffix = rng.choices(
                        ["", " 00:00:00", "T00:00:00", " 06:30:00", " 24:00:00"],
                        [20, 2, 2, 1, 1],
                    )[0]
                    percents = [
                        round(rng.uniform(1, 99), 2),
                        50.0,
                        100.0,
                        0.0,
                        -1.0,
                        150.0,
                        None,
                        NAN,
                    ]
                    loaded_at = datetime.combine(
                        day, time(rng.choice([0, 23]))
                    ) + timedelta(rng.choice([1, 7, 8, 40]))
                    rows.append(
                        (
                            product,
                            seller,
                            rng.choices(percents, [12, 8, 2, 1, 1, 1, 1, 1])[0],
                            period and period + time_suffix,
                            rng.choices(["Main", "Other", "main", None], [20, 4, 1, 1])[
                                0
                            ],
                            rng.choices([reporting_range, "Weekly ", None], [30, 1, 1])[
                                0
                            ],
                            rng.choices([loaded_at, None], [12, 1])[0],
                        )
                    )
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _make_report_rows(
    rng: random.Random, week_offsets: list[int], coverage: float
) -> list[tuple]:
    rows = []
    for week in map(sunday, week_offsets):
        for product in [*PRODUCTS, "nan", None]:
            anchor = rng.choices(
                [100.0, round(rng.uniform(1, 900), 2), -100.0, None], [6, 6, 1, 1]
            )[0]
            for seller in rng.sample(
                [*SELLERS, None], rng.randint(1, 4) * (rng.random() < coverage)
            ):
                percent = rng.choice([50.0, 50.0, 25.0, 0.0, 120.0, None])
                lost_sales = (
                    None
                    if None in (anchor, percent)
                    else round(anchor * percent / 100, 2)
                )
                reported_lost_sales = rng.choices([lost_sales, 7.0, None], [12, 1, 1])[
                    0
                ]
                run_date = week + timedelta(rng.choices([3, 7], [9, 1])[0])
                flag = rng.choice([0.0, 1.0, None])
                row = (
                    product,
                    seller,
                    percent,
                    str(week),
                    anchor,
                    reported_lost_sales,
                    flag,
                    str(run_date),
                )
                rows += [row] * rng.choices([1, 2], [9, 1])[0]
    return rows


def _make_request_rows() -> list[tuple]:
    start_dates = [
        "2025-03-30",
        "2025-03-30",
        "2025-03-16",
        "2025-03-31",
        "2020-01-05",
        "2025-3-23",
        "2025-02-30",
        None,
        7,
    ]
    bodies = [
        json.dumps({"projectId": "p", "startDate": start_date})
        for start_date in start_dates
    ]
    bodies += [
        None,
        "",
        "[]",
        "{}",
        '{"projectId": "p", "startDate": "2025-03-09"',
        '{"startDate": "2025-03-02"}',
    ]
    return [
        (request_id, datetime(2025, 4, 1), body)
        for request_id, body in enumerate(bodies)
    ]
