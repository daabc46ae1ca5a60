"""Small test tables covering edge cases and malformed rows. All data, including the defects, is synthetic."""

from __future__ import annotations

import math
from datetime import date
from random import Random

from gridloom.schema import CURTAILMENT, REPORT_MEASURES, REPORTS, ReportSpec
from tests.builders import (
    TIME_LABELS,
    slot_timestamp,
    make_feed_line,
    march_date,
    make_release_page,
    make_source_state,
    make_fact_row,
)

INT_MAX = 2**31 - 1
EDGE_CASE_CELLS = [
    "",
    " 7 ",
    "07",
    "7.0",
    "7.5",
    "-3",
    "+4",
    "NaN",
    "1e3",
    '"12"',
    "\t5",
    "٣",
    "-",
    str(INT_MAX),
    str(INT_MAX + 1),
]
EDGE_CASE_LABELS = [
    "",
    "24:00",
    "0:07",
    "1:05",
    "01:05",
    " 1:05",
    '"2:10"',
    "--:--",
    "23:55",
]
SERIES_LABELS = [
    "Sun",
    "SUN ",
    " sun",
    "Wind",
    '"Gas, all"',
    '"The ""new"" one"',
    "Énergie",
    "énergie",
    " ",
    'a"b',
    '"a"b',
]
FILE_NAME_TEMPLATES = [
    "{}.csv",
    "Area 7 {} (1).CSV",
    "_{}%20+=#?.csv",
    ".{}/ü:*[x].c-s_v",
    "é" * 120 + "{}.csv",
]


def _generate_history(rng: Random) -> list[dict]:
    """Generate fact rows spanning both DST transitions, a month boundary and several day boundaries."""
    slot_ranges = [
        (1, date(2023, 11, 4), 200, 900),
        (2, march_date(9), 0, 800),
        (3, date(2024, 2, 29), 150, 500),
    ]
    slot_ranges += [
        (3, march_date(7), 100, 1000),
        (4, march_date(9), 270, 330),
        (99, march_date(11), 0, 40),
    ]
    rows = []
    for source_id, day, start_slot, end_slot in slot_ranges:
        values, gap_end, null_run_end = {}, 0, 0
        for slot in range(start_slot, end_slot):
            near_midnight = (slot + 9) % 288 < 18
            for name in REPORT_MEASURES:
                if name not in values or rng.random() < (
                    0.02 if near_midnight else 0.15
                ):
                    values[name] = rng.choice(
                        [0, 50, 60, 100, 120, 121]
                        if "demand" in name
                        else [-5, 0, 20, 24, 30]
                    )
            if "wind_curtail_mw" not in values or rng.random() < 0.1:
                values |= {
                    name: rng.choice([None, math.nan, 0.0, 0.0, 1.5, 12.25, -1.5])
                    for name in CURTAILMENT
                }
            if rng.random() < (0.05 if near_midnight else 0.006):
                gap_end = slot + rng.choice([1, 5, 12, 13])
            if rng.random() < (0.05 if near_midnight else 0.006):
                null_run_end = slot + rng.choice([1, 4, 12, 14])
            if slot < gap_end:
                continue
            row = make_fact_row(
                source_id,
                day,
                slot,
                operator_id=77 if source_id == 99 or slot > 850 else 1,
                **values,
            )
            if slot < null_run_end:
                row["demand_actual"] = None
            if rng.random() < 0.05:
                row[rng.choice(REPORT_MEASURES)] = rng.choice(
                    [None, -999, 70000, INT_MAX, -INT_MAX - 1]
                )
            if rng.random() < 0.02:
                row["time_label"] = rng.choice(
                    ["", "a,b", 'say "x"', "1:\r\n05", " 1:05 "]
                )
            rows.append(row)
    duplicates = [row for row in rows if rng.random() < 0.05]
    duplicates += 3 * [
        row
        for row in rows
        if (row["report_date"], row["hour_no"]) == (date(2023, 11, 5), 1)
    ]
    rows += [
        row
        | rng.choice([{}, {"demand_actual": 1}, {"wind_mw": None}, {"operator_id": 2}])
        for row in duplicates
    ]
    invalid_keys = [
        {"hour_no": 24},
        {"hour_no": -1},
        {"interval_no": 0},
        {"interval_no": 13},
        {"hour_no": INT_MAX},
    ]
    rows += [row | rng.choice(invalid_keys) for row in rng.sample(rows, 40)]
    return [
        *rows,
        make_fact_row(5, march_date(9), 0, hour_no=24),
        make_fact_row(6, march_date(14), 3),
    ]


def _generate_report_text(rng: Random, spec: ReportSpec) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(
            [
                None,
                "",
                "\ufeff",
                "\r\n\r\n",
                "<html>Error</html>",
                "Title\n" + "a,1\n" * len(spec.series),
            ]
        )
    labels = list(
        rng.choice(
            [
                TIME_LABELS,
                TIME_LABELS[:24] + TIME_LABELS[12:],
                [*TIME_LABELS, "24:00", ""],
                *[TIME_LABELS[:9] + TIME_LABELS[-3:]] * 6,
            ]
        )
    )
    for _ in range(rng.choice([0, 0, 3])):
        labels[rng.randrange(12)] = rng.choice(EDGE_CASE_LABELS)
    lines = [[rng.choice(["Title", "", '"Area, north"']), *labels]]
    for series_index in range(len(spec.series) + rng.choice([0] * 30 + [-1, 1])):
        cells = [str(rng.randrange(-2, 4)) for _ in labels]
        if rng.random() < 0.15:
            cells[rng.randrange(12)] = rng.choice(EDGE_CASE_CELLS)
        if rng.random() < 0.05:
            cells = rng.choice(
                [[], cells[:5], [*cells, "x", "9"], [*cells[:3], '"4,5']]
            )
        series_label = (
            rng.choice([*SERIES_LABELS, ""])
            if rng.random() < 0.3
            else SERIES_LABELS[series_index]
        )
        lines.append([series_label, *cells])
    line_ending = rng.choice(["\n", "\r\n", "\r", "\r\r\n"])
    return (
        rng.choice(["", "", "\ufeff", "\ufeff\n"])
        + line_ending.join(map(",".join, lines))
        + rng.choice(["", line_ending])
    )


def _generate_report_files(rng: Random) -> list[dict]:
    files = []
    for source_id, day in [
        (1, march_date(6)),
        (99, march_date(11)),
        *((s, march_date(d)) for s in (2, 3) for d in (9, 10, 12, 13, 14)),
    ]:
        for spec in REPORTS:
            for _ in range(rng.choice([0, *[1] * 15, *[2] * 8, 3])):
                keyword = rng.choice(
                    [spec.name_word, spec.name_word.upper(), "-".join(spec.name_word)]
                )
                template = rng.choice(
                    FILE_NAME_TEMPLATES * 8 + ["{}.csv.crdownload", "batteries.csv"]
                )
                files.append(
                    {
                        "file_id": len(files) * 7 % 1009,
                        "source_id": source_id,
                        "report_date": day,
                        "file_name": template.format(keyword),
                        "landed_at": slot_timestamp(
                            day, rng.choice([200, 312, 312, 315, 432, 432, 433])
                        ),
                        "csv_text": _generate_report_text(rng, spec),
                    }
                )
    return files + rng.sample(files, 8)


def _generate_feed_lines(rng: Random) -> list[dict]:
    lines = []
    for source_id, hours in [
        (2, [0, 1, 23, 24]),
        (3, [1, 2, 24]),
        (5, [0, 24]),
        (99, [0, 23]),
    ]:
        slots = [
            (march_date(d), h, i)
            for d in (8, 9, 10, 11)
            for h in hours
            for i in (1, 2, 3, 8, 9, 12)
        ]
        values = {slot: ("1.5", None) for slot in slots}
        for fetch_day in (10, 11, 12, 13):
            release_slots = [
                slot
                for slot in slots[: rng.randrange(len(slots) // 2, len(slots))]
                if rng.random() < 0.8
            ]
            for slot in release_slots + rng.sample(
                release_slots[len(release_slots) // 2 :], rng.choice([0, 3])
            ):
                if rng.random() < 0.3:
                    values[slot] = tuple(
                        rng.choices(
                            [
                                None,
                                "",
                                "n/a",
                                "0",
                                "-2",
                                "1.50",
                                " 12.25",
                                "1,5",
                                '"',
                                "3\n",
                            ],
                            k=2,
                        )
                    )
                day, hour, interval = slot
                hour_text = rng.choice([hour, f"{hour}.0"])
                lines.append(
                    make_feed_line(
                        source_id,
                        march_date(fetch_day),
                        day,
                        hour_text,
                        interval,
                        *values[slot],
                    )
                )
            invalid_keys = [
                (None, 1, 1),
                ('Note, "see"\nbelow', 1, 1),
                ("2024-02-30 00:00:00", 1, 1),
                ("2024-03-20 24:00:00", 1, 1),
            ]
            invalid_keys += [
                ("2024-03-20", 1, 1),
                (march_date(20), 25, 1),
                (march_date(20), 1, 0),
                (march_date(20), "1.5", 1),
                (march_date(20), 1, None),
            ]
            lines += [
                make_feed_line(source_id, march_date(fetch_day), *fields)
                for fields in rng.sample(invalid_keys, 3)
            ]
    lines += [
        make_feed_line(4, march_date(11), march_date(10), 0, 1, 5),
        make_feed_line(4, march_date(12), "#REF!", 0, 1),
    ]
    lines += [
        make_feed_line(1, march_date(1), march_date(1), 0, 1, 5),
        make_feed_line(1, march_date(2), "", 0, 1),
        make_feed_line(1, march_date(3), march_date(1), 0, 1, 5),
    ]
    # Use widely spaced IDs so that a single release spans several blocks.
    return [line | {"line_id": 9001 * index} for index, line in enumerate(lines)]


def _generate_release_pages(rng: Random) -> list[dict]:
    """Generate pages with tied fetch times and tokens that recur, differ only in case or whitespace, or are missing."""
    tokens = ["May", "May", "may", "May ", "June &amp; July", "", None]
    pages = [
        make_release_page(
            rng.choice([2, 99]),
            slot_timestamp(march_date(1), rng.randrange(40)),
            rng.choice(tokens),
        )
        for _ in range(60)
    ]
    return [
        *pages,
        make_release_page(2, slot_timestamp(march_date(2)), None) | {"html": None},
        make_release_page(3, slot_timestamp(march_date(2)), "May", href=None),
    ]
