"""Small input tables with nulls, ties, duplicates, skewed keys and malformed strings.

All names, addresses, files and requests are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from random import Random

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 3, 7, 22)

TEXTS = [
    None,
    "",
    " ",
    "NA",
    "ab",
    "ba",
    "Ab",
    "aab",
    "é",
    "e\u0301",
    "\uff5e",
    "😀a",
    "a😀",
    "#x",
]
QUOTED_TEXTS = [
    'say "hi"',
    "a\tb",
    "a|b",
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    '"',
]
PRICES = [
    *[
        "$8.75 ",
        "$10.00",
        "$30.00",
        "8.75$",
        "$ 21.5",
        "$8",
        "$8.755",
        "$-8.755",
        "+.5",
        "7.",
    ],
    *[
        "$1,204.50",
        "$8,75",
        "-$8.75",
        "€8.75",
        "$",
        "comped",
        "1e2",
        "$5\n",
        "\t5",
        "",
        None,
    ],
    "99999999999999999",
]
CHOICE_DESCRIPTIONS = [
    "[Rice, [Kale, 'Fig']]",
    "[Rice, Rice],",
    "[\tFig]",
    "[]",
    ",",
    *QUOTED_TEXTS,
    "",
    None,
]
FILE_NAMES = [
    *[
        "scan.pdf",
        "../scan.pdf",
        " scan.pdf",
        "Scan.PDF",
        "my résumé.txt",
        "my_resume.txt",
    ],
    *[
        "ﬁnal\xa0½.jpeg",
        "заметка.txt",
        "a.txt.exe",
        "txt",
        ".json",
        "a.txt ",
        "a.txt\n",
        "a.jpég",
    ],
    *[
        "C:\\x\\y.JPG",
        "a\x1cb / c.png",
        "n" * 251 + ".txt",
        "n" * 252 + ".txt",
        "日本",
        "",
        None,
    ],
]
BAD_BODIES = [
    *[
        None,
        "",
        "{}",
        "null",
        '{"data": null}',
        '{"data": [1, 2]}',
        "[1,2,3,4,5,6,7,8,9]",
    ],
    '{"data": [1,2,3,4,5,6,7,8,9]',
    '{"data": [1,2,3,4,5,6,7,8,"9"]}',
    '{"Data": [1,2,3,4,5,6,7,8,9]}',
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "order_lines": _make_order_lines(rng),
        "site_users": _make_site_users(rng),
        "students": _make_students(rng),
        "subjects": _make_subjects(rng),
        "subject_tests": _make_subject_tests(rng),
        "baby_names": _make_baby_names(rng),
        "employees": _make_employees(rng),
        "departments": [
            (1, "Ops", "Arl", "AA"),
            (2, "Ops", None, "AB"),
            (3, None, "", None),
            (8, "Unstaffed", "Arl", "AA"),
        ],
        "wine_samples": _make_wine_samples(rng),
        "web_requests": _make_web_requests(rng),
        "log_entries": _make_log_entries(rng),
        "grid_cells": _make_grid_cells(rng),
    }


def _skewed_choice(rng: Random, hot_value: object, other_values: list) -> object:
    return hot_value if rng.random() < 0.4 else rng.choice(other_values)


def _ids(rng: Random, count: int) -> list[int]:
    """Return unique, non-contiguous IDs in random order, including some negative ones."""
    return rng.sample(range(-count // 10, count), count)


def _make_order_lines(rng: Random) -> list[tuple]:
    return [
        (
            line_no,
            _skewed_choice(rng, 7, [None, *range(60)]),
            _skewed_choice(rng, 1, [None, 999, *range(40)]),
            rng.choice([None, -1, 0, 1, 1, 1, 1, 2, 2, 3, 300]),
            _skewed_choice(
                rng, "Bottled Fizz", ["Garden Millet Pot", *TEXTS, *QUOTED_TEXTS]
            ),
            rng.choice(CHOICE_DESCRIPTIONS),
            rng.choice(PRICES),
        )
        for line_no in _ids(rng, 300)
    ]


def _make_site_users(rng: Random) -> list[tuple]:
    return [
        (
            user_id,
            rng.choice([*TEXTS, "éMILE dU bois", " lead"]),
            _skewed_choice(
                rng, "none@example.test", [None, "", "A@example.test", f"u{user_id}"]
            ),
            rng.choice([None, -1, 17, 18, 40, 999]),
            rng.choice(["M", "M", "F", "F", "m", "F ", "X", "", None]),
            _skewed_choice(rng, "baker", TEXTS + QUOTED_TEXTS),
        )
        for user_id in _ids(rng, 120)
    ]


def _make_students(rng: Random) -> list[tuple]:
    jobs = [*TEXTS, *QUOTED_TEXTS, "at hOME", "3d PRINTER", "пЕКАРЬ"]
    return [
        (
            seat_id,
            *[rng.choice(TEXTS) for _ in range(3)],
            rng.choice([None, 17, 18, 2**62]),
            rng.choice([None, 0, 2**31 - 1]),
            rng.choice([None, NAN, INF, 10.0, 12.5, 1e-7, 3e12]),
            rng.choice([None, True, False]),
            *[rng.choice(jobs) for _ in range(3)],
            None,
        )
        for seat_id in [-3, -2, *range(1, 40), 43, 50]
    ]


def _make_subjects(rng: Random) -> list[tuple]:
    return [
        (
            row_no,
            rng.choice([1, 1, 1, 2, 2, 3]),
            _skewed_choice(rng, "7", [None, "007", "7 ", "", *map(str, range(40))]),
            rng.choice([None, "Io"]),
            rng.choice(TEXTS),
        )
        for row_no in _ids(rng, 150)
    ]


def _make_subject_tests(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(250):
        started = START_TIME + timedelta(
            minutes=rng.randrange(300), microseconds=rng.randrange(2)
        )
        ended = started.replace(microsecond=0) + timedelta(
            minutes=rng.choice([-1, 0, 1, 3, 25])
        )
        subject_id = _skewed_choice(rng, "7", [None, "007", "nobody", "1", "2", "3"])
        score = _skewed_choice(
            rng, 50.0, [None, NAN, INF, -INF, 0.0, -0.0, rng.random() * 100]
        )
        bounds = [None if rng.random() < 0.05 else bound for bound in (started, ended)]
        rows.append((subject_id, rng.choice([None, 1, 2, 3]), score, *bounds))
    return rows + rows[:20] + rows[:1] * 40


def _make_baby_names(rng: Random) -> list[tuple]:
    names = [*TEXTS, *QUOTED_TEXTS, *[f"n{number}" for number in range(12)]]
    return [
        (
            row_no,
            rng.choice([None, 5]),
            _skewed_choice(rng, "ab", names),
            rng.choice([None, 2004, 2005, 2006, 2007, 2009, 2010, 2011]),
            rng.choice(["F"] * 12 + ["M", "", None]),
            rng.choice(["AA"] * 12 + ["AB", None]),
            rng.choice([None, -5, 0, 5, 5, rng.randrange(200)]),
        )
        for row_no in _ids(rng, 400)
    ]


def _make_employees(rng: Random) -> list[tuple]:
    ids = _ids(rng, 300)
    chain_ids = ids[:70]
    cycle_ids = ids[70:81]
    star_ids = ids[81:180]
    other_ids = ids[180:]
    managers = {
        **dict(zip(chain_ids, [None, *chain_ids], strict=False)),
        **dict(zip(cycle_ids, [cycle_ids[-1], *cycle_ids], strict=False)),
        **dict.fromkeys(star_ids, chain_ids[5]),
        **{
            emp_id: rng.choice([None, emp_id, 9999, *rng.sample(ids, 6)])
            for emp_id in other_ids
        },
    }
    salaries = [None, -50_000, 50_000, 100_000, 150_000, 2**31 - 1]
    return [
        (
            employee_id,
            rng.choice(TEXTS),
            rng.choice([*salaries, rng.randrange(10**6), rng.randrange(10**6)]),
            manager_id,
            _skewed_choice(rng, 1, [None, 2, 3, 4]),
        )
        for employee_id, manager_id in managers.items()
    ]


def _make_wine_samples(rng: Random) -> list[tuple]:
    rows = []
    for sample_id in _ids(rng, 200):
        class_index = rng.randrange(3)
        features = [rng.gauss(3 * class_index, 1) for _ in range(9)] + [
            float(rng.randrange(3))
        ]
        invalid_value = rng.choice([None, NAN, INF])
        features = [
            invalid_value if rng.random() < 0.02 else value for value in features
        ]
        sparse_feature = 1.5 if not rows else None
        target = None if rng.random() < 0.05 else (-4, 10, 25)[class_index]
        rows.append((sample_id, *features, sparse_feature, None, 0.1, target))
    return rows


def _make_web_requests(rng: Random) -> list[tuple]:
    rows = []
    for request_id in _ids(rng, 400):
        received_at = START_TIME + timedelta(minutes=7 * rng.randrange(40))
        route = rng.choice(
            ["upload"] * 4 + ["download"] * 2 + ["list", "predict", "predict"]
        )
        class_mean = 3 * rng.randrange(3)
        valid_body = json.dumps({"data": [rng.gauss(class_mean, 2) for _ in range(9)]})
        rows.append(
            (
                request_id,
                received_at,
                route,
                _skewed_choice(
                    rng, "scan.pdf", [*FILE_NAMES, *[f"f{request_id}.png"] * 4]
                ),
                rng.choice([None, None, 10, 10, 16_000_000, 16_000_001]),
                rng.choice(
                    [None, b"", b"same", b"same", rng.randbytes(request_id % 50)]
                ),
                _skewed_choice(rng, valid_body, [valid_body, *BAD_BODIES]),
            )
        )
    return rows + rows[::7]


def _make_log_entries(rng: Random) -> list[tuple]:
    extremes = [2**31 - 1, -(2**31), 2**30]
    return [
        (
            log_id,
            _skewed_choice(rng, 1, [None, *range(2, 30)]),
            _skewed_choice(rng, 0, [None, 50, 103, 97, *extremes, *range(-6, 7)]),
            rng.choice([None, rng.randrange(-50, 50), rng.randrange(1000) - log_id]),
            _skewed_choice(rng, "A", [None, "", " ", "a", "🔔", "()", *"BCD()[]"]),
        )
        for log_id in _ids(rng, 400)
    ] + [(1000, 99, None, None, None)]


def _make_grid_cells(rng: Random) -> list[tuple]:
    rows = [
        (
            grid_id,
            row + offset,
            col + offset,
            rng.choice(["1"] * 6 + ["0", "0", "1 ", None]),
        )
        for grid_id, offset in [(1, 0), (2, -6), (3, 2**31 - 12)]
        for row in range(12)
        for col in range(12)
    ]
    return rows + [(*row[:3], "0") for row in rows[::9]] + rows[::11] + [(4, 0, 0, "0")]
