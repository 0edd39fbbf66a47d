"""Small input tables in which nearly every row is an edge case.

All text is synthetic, including the deliberately malformed values. The data is skewed: one owner,
one rule, one text, one link hub and one schedule per feed each account for about a third of their table.
"""

import datetime as dt
import random

from tests.support import day, parse_timestamp

N_SCHEDULES = 1500
HOT_SCHEDULE_ID = 3

SUBJECTS = [
    "",
    "",
    "",
    "Valuation ",
    "Payday 2 ",
    "Report on idle balances: ",
    "éon Monday ",
    "_day 4 ",
]
RULES = [
    "occurs every day",
    "Occurs daily",
    "occurs EVERY BUSINESS DAY",
    "every business day or every day",
    "every 1 weeks on Sunday",
    "every 2 weeks on monday",
    "every two weeks on Saturday",
    "every two weeks, later every 3 weeks on Mondays or on Friday",
    "every 0 weeks on Monday",
    "every 000000000005 weeks on Tuesday",
    "every 10000 weeks on Tuesday",
    "every 2 wee\u212as on Monday",
    "every 2 weeks on Thurs",
    "every\u00a02 weeks on\tFriday",
    "the first business day of every month",
    "the first business day of every 2 months",
    "the first business day of every 5 months",
    "the last business day of every month",
    "the last business day of every 3 months",
    "the last business day of every 0 months",
    "the last business day of every 12 months",
    "the f\u0130rst business day",
    "day 31 of every month",
    "day 30 of every 2 months",
    "day 29 of every 12 months",
    "day 007 of every quarter",
    "day 0 of every month",
    "day 32 of every month",
    "day 2147483647 of every month",
    "day 99999999999 of every month",
    "day \uff11\uff15 of every month",
    "Monday 5 of every month",
    "the first of every month, not day 9",
    "on day 12 in each cycle",
    "the first of each month",
    "when the desk asks",
    "occurs evrey day",
    "occurs every dy",
]
EDGE_CASE_DATES = [
    "31-Feb-24",
    "29-Feb-23",
    "29-Feb-24",
    "07-Xyz-25",
    "00-Jan-25",
    "05-Mar-202",
    "05-Mar-20245",
    "05-March-24",
    "5 Sept 2024",
    "5 Mar 24",
    "123-Mar-24",
    "2024-03-05",
    "01-Jan-0000",
    "further notice",
]
EDGE_CASE_START_DATES = [
    None,
    "",
    "  ",
    "TBD",
    "2025-02-30",
    "0000-00-00",
    "0000-01-01",
    "2025-1-5",
    "\t2025-01-05",
    "2025-01-05\n",
    "2025-01-05T10:00",
    " 2025-01-31 ",
    "1970-01-01",
    "1969-12-30",
    "2099-12-31",
]
NOTES = [
    "",
    "",
    "",
    '. Say "done", then C:\\temp\\',
    ". One\r\ntwo\rthree\n",
    " \U0001f4c5\ufeff ",
    ". Was effective 01-Jan-20",
]
LABELS = [
    "Daily",
    "Weekly",
    "Every other Week",
    "Monthly",
    "Quarterly",
    "Every 6 Months",
    "Annually",
    "One-Time",
    "Irregular",
    "monthly",
    "Monthly ",
    "",
    None,
]
MARKETS = ["A", "A", "B", "C", "a", "", "Z", None]

# Months omitted from the house calendar, which also has only one business day in October 2025.
MISSING_MONTHS = {(2024, 3), (2025, 2), (2025, 8), (2025, 9), (2026, 1)}


def generate_edge_case_rows(
    seed: int = 7, missing_months: set = MISSING_MONTHS
) -> dict[str, list[tuple]]:
    """Generate rows for every input table. The output is deterministic for the given arguments."""
    rng = random.Random(seed)
    schedules = _schedules(rng)
    return {
        "schedules": schedules,
        "recurrence_texts": [(row[4],) for row in schedules],
        "effective_dates": [
            (
                rng.choice([None, 1, rng.randrange(200)]),
                rng.choice([None, *[_date(rng)] * 20]),
            )
            for _ in range(900)
        ],
        "business_dates": _generate_house_days(rng, missing_months),
        "trade_dates": _generate_market_days(rng),
        "holidays": [
            *[
                (rng.choice("ABD"), _date(rng), rng.choice([None, "Rest"]))
                for _ in range(300)
            ],
            ("E", None, "Undated"),
        ],
        "calendar_notices": _inject_duplicates(rng, _generate_notices(rng)),
        "schedule_changes": _inject_duplicates(rng, _generate_changes(rng, schedules)),
        "completions": _inject_duplicates(rng, _generate_completions(rng)),
        "schedule_links": _inject_duplicates(rng, _links(rng)),
        "export_lines": _generate_export_lines(rng),
    }


def _date(rng: random.Random) -> dt.date:
    random_date = day("2023-10-01") + dt.timedelta(days=rng.randrange(1150))
    month_start = random_date.replace(day=1)
    return rng.choice(
        [random_date, random_date, month_start, month_start - dt.timedelta(days=1)]
    )


def _random_date_text(rng: random.Random) -> str:
    random_date = _date(rng)
    formatted_dates = [f"{random_date:%d-%b-%y}"] * 4 + [
        f"{random_date:%d-%b-%Y}",
        f"{random_date.day}-{random_date:%b-%y}",
        f"{random_date.day} {random_date:%B %Y}",
        f"{random_date:%d %b %Y}",
    ]
    return rng.choice([*formatted_dates, rng.choice(EDGE_CASE_DATES)])


def _random_schedule_content(rng: random.Random) -> tuple:
    text = rng.choice(SUBJECTS) + rng.choice(RULES)
    if rng.random() < 0.85:
        text += f" effective {_random_date_text(rng)}"
    if rng.random() < 0.25:
        text += f" until {_random_date_text(rng)}"
    if rng.random() < 0.3:
        text += f" For {rng.choice([0, 1, 2, 3, 5, 12, '007', 400, 9999, 10000])} Occurrences"
    text = rng.choice([*[text + rng.choice(NOTES)] * 40, None, "", "  "])
    start_date = rng.choice([*[str(_date(rng))] * 4, rng.choice(EDGE_CASE_START_DATES)])
    owner = rng.choice([None, *[rng.randrange(60)] * 12])
    return (owner, rng.choice(MARKETS), rng.choice(LABELS), text, start_date)


def _schedules(rng: random.Random) -> list[tuple]:
    hot_content = (
        1,
        "A",
        "Monthly",
        "Occurs day 15 of every month effective 01-Apr-24",
        "2024-04-01",
    )
    contents = [
        hot_content if rng.random() < 0.33 else _random_schedule_content(rng)
        for _ in range(N_SCHEDULES)
    ]
    contents[HOT_SCHEDULE_ID] = (
        2,
        "B",
        "Daily",
        "Occurs every business day",
        "2024-12-01",
    )
    contents[4] = (2, "B", None, 'x,"' * 7000 + " every day effective 02-Jun-25", None)
    snapshot_time = parse_timestamp("2025-07-02")
    return [
        (
            schedule_id,
            *content,
            snapshot_time - dt.timedelta(hours=rng.choice([0, rng.randrange(15000)])),
        )
        for schedule_id, content in enumerate(contents)
    ]


def _generate_open_days(
    rng: random.Random, start_date: str, end_date: str
) -> list[dt.date]:
    ordinals = range(day(start_date).toordinal(), day(end_date).toordinal() + 1)
    dates = map(dt.date.fromordinal, ordinals)
    return [
        date for date in dates if rng.random() < (0.93 if date.weekday() < 5 else 0.03)
    ]


def _generate_house_days(rng: random.Random, missing_months: set) -> list[tuple]:
    excluded_months = {*missing_months, (2025, 10)}
    dates = _generate_open_days(rng, "2023-12-13", "2026-08-19")
    business_dates = [
        date for date in dates if (date.year, date.month) not in excluded_months
    ]
    return _inject_duplicates(
        rng, [(date,) for date in [*business_dates, day("2025-10-15"), None]]
    )


def _generate_market_days(rng: random.Random) -> list[tuple]:
    rows = [
        ("A", str(date))
        for date in _generate_open_days(rng, "2023-11-20", "2026-10-01")
    ]
    rows += [
        ("B", f" {date} ")
        for date in _generate_open_days(rng, "2024-06-01", "2025-09-10")
        if date.month != 1
    ]
    rows += [
        ("C", "2025-03-03"),
        ("", "2025-03-04"),
        ("", "2025-03-09"),
        ("Z", "closed"),
    ]
    return _inject_duplicates(
        rng, rows + [("A", date_text) for date_text in EDGE_CASE_START_DATES[:12]]
    )


def _generate_notices(rng: random.Random) -> list[tuple]:
    dates = [None, day("2027-05-05"), *(_date(rng) for _ in range(40))]
    timestamps = [
        parse_timestamp(f"2025-01-0{day_of_month}") for day_of_month in (1, 2, 3)
    ]
    return [
        (
            notice_id,
            rng.choice("AABCZ"),
            rng.choice(dates),
            rng.random() < 0.4,
            rng.choice(timestamps),
        )
        for notice_id in range(250)
    ]


def _generate_changes(rng: random.Random, schedules: list[tuple]) -> list[tuple]:
    rows = []
    shared_content = _random_schedule_content(rng)
    for change_id in rng.sample(range(-50, 2000), 900):
        schedule_id = rng.choice(
            [HOT_SCHEDULE_ID, rng.randrange(40), rng.randrange(N_SCHEDULES + 200)]
        )
        unchanged = schedules[schedule_id % N_SCHEDULES][1:6]
        content = rng.choice(
            [
                unchanged,
                unchanged,
                shared_content,
                _random_schedule_content(rng),
                (None,) * 5,
            ]
        )
        is_delete = rng.random() < 0.15
        offset = dt.timedelta(
            days=rng.choice([-3, 0, 0, 9, 90, rng.randrange(95)]),
            minutes=15 * rng.randrange(12),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        changed_at = parse_timestamp("2025-07-02") + offset
        received_at = changed_at + dt.timedelta(
            hours=rng.choice([0, 0, 24, 24.001, 900])
        )
        content = (content[0], None, None, None, None) if is_delete else content
        rows.append(
            (change_id, schedule_id, is_delete, *content, changed_at, received_at)
        )
    return rows


def _generate_completions(rng: random.Random) -> list[tuple]:
    rows = []
    for completion_id in range(3000):
        outlier_id = rng.choice([None, 10**12, *[rng.randrange(N_SCHEDULES)] * 3])
        schedule_id = rng.choice(
            [*[HOT_SCHEDULE_ID] * 3, *[rng.randrange(300)] * 5, outlier_id]
        )
        completed_at = parse_timestamp("2024-12-20") + dt.timedelta(
            hours=6 * rng.randrange(820)
        )
        received_at = completed_at + dt.timedelta(days=rng.choice([0, 0, 0, 120]))
        rows.append(
            (
                completion_id,
                schedule_id,
                rng.choice([None, *[completed_at] * 30]),
                received_at,
            )
        )
    return rows


def _links(rng: random.Random) -> list[tuple]:
    edges = [(schedule_id + 1, schedule_id) for schedule_id in range(100, 170)]
    edges += [(schedule_id, HOT_SCHEDULE_ID) for schedule_id in range(1000, 1300)]
    edges += [(200 + i, 200 + (i + 1) % 3) for i in range(3)] + [(203, 202), (200, 204)]
    edges += [(rng.randrange(300, 900), rng.randrange(300, 900)) for _ in range(550)]
    edges += [(5, 5), (6, None), (7, 10**12), (10**12, 8), *edges[:30]]
    lags = [None, -1, 0, 0, 1, 1, 2, 5, 40]
    return [(*edge, rng.choice([*lags * 9, 2**31 - 1])) for edge in edges]


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    valid_fields = [
        "",
        '""',
        "T-1",
        " T-2 ",
        '"a,b"',
        '"say ""hi"""',
        '""""',
        "back\\",
        '"back\\"',
        "é;x",
    ]
    malformed_fields = ['a"b', '"open', '"a"b', ' "a"', '"""']
    start_dates = [
        "",
        '""',
        "2025-01-05",
        '" 2025-01-05 "',
        " ",
        "2025-02-30",
        "2025-01-05\r",
    ]
    lines = ["", ",,,", "a;b;c;d", 'T-3,Daily,"' + '""x,' * 6000 + '",2025-01-05']
    for _ in range(400):
        leading_fields = rng.choices(
            valid_fields * 5 + malformed_fields, k=rng.choice([2, 3, 3, 3, 3, 3, 4])
        )
        lines.append(",".join([*leading_fields, rng.choice(start_dates)]))
    header = "\ufeffTask Ref,Frequency,Recurrence Text,Start Date"
    return [
        (file_name, line_number, line)
        for file_name in ("one.csv", "two.csv")
        for line_number, line in enumerate([header, *lines], start=1)
    ]


def _inject_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
