"""Generate small edge-case tables with nulls, ties, duplicates and malformed text.

All names, responses and corrupted files here are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from reelstock.sources.tables import MOVIE_COLUMNS
from tests.support import write_tables

# Daylight saving time starts on this night in the test session time zone (02:00 jumps to 03:00).
START_TIME = datetime(2025, 3, 9, 1, 57)

NUMBERS = [
    *(
        "7.5",
        "7.6",
        " 7.6 ",
        "+8",
        "10",
        "7.600e+00",
        ".5",
        "5.",
        "100",
        "300.5",
        "301.5",
        "2.5e9",
    ),
    *(
        "2.5E9",
        "0",
        "-0",
        "-5",
        "1e15",
        "1e400",
        "NaN",
        "Infinity",
        "8d",
        "7,9",
        "$1,200",
        "N/A",
    ),
    *("8\n", "\t8", "８", "", "  ", None),
]
DATES = [
    *(
        "6/9/15",
        "06/09/15",
        "1/1/16",
        "1/1/17",
        "12/25/24",
        "1/1/25",
        "3/4/00",
        "2/29/00",
        "2/29/01",
    ),
    *(
        "7/7/74",
        "7/7/75",
        "5/5/21",
        "13/45/99",
        "0/0/19",
        "6/9/2015",
        "2015-06-09",
        " 6/9/15",
    ),
    *("6/9/15\n", "", None),
]
TEXTS = [
    *(
        "Alpha",
        "alpha",
        "Épsilon",
        "～",
        "🎞",
        'Beta, the "Sequel"',
        '"',
        '""',
        "Delta\nTwo",
        "a\r\nb",
    ),
    *("a\rb", " padded ", " ", "tab\there", "back\\", '\\"', "#1", "null", "", None),
]
PEOPLE = [
    *(
        "Ann Lee",
        "ann lee",
        "Ann  Lee",
        "Ann Lee ",
        " Ann Lee",
        "Bob",
        "Cy",
        "Dee",
        "Eli",
        "Zoë",
    ),
    *("Zoe\u0308", "Zoe", "～", "🎞", "", " "),
]
GENRES = [
    "Drama",
    "Drama",
    "Drama ",
    " Drama",
    "drama",
    "Action",
    "Comedy",
    "War",
    "*",
    "",
    " ",
]
RESPONSE_BODIES = [
    *(
        "{}",
        " {\n} ",
        "[]",
        '[{"id":1}]',
        "null",
        '"busy"',
        "7",
        "",
        "<html>wait</html>",
        None,
    ),
    *(
        '{"id":5,',
        '{"id":5} x',
        '{"id":5}{"id":6}',
        '{"id":5},{"id":6}',
        '{"id":5}}',
        "{'id':5}",
    ),
    *('{"name":"a\nb"}', '{"seller":{"id":3,"description":"x"}}', '{"ID":4,"Price":1}'),
]
ID_FORMATS = [
    "{}",
    "{}",
    "{}",
    "00{}",
    " {},x ",
    "\t{}\r",
    "{} ,x",
    '"{}"',
    "-{}",
    "+{}",
    "{}.0",
    ",{}",
]
INVALID_IDS = ["", " ", "pid", "１２", "9223372036854775808", None]
STATUSES = [
    "404",
    "FAIL (TimeoutError)",
    "FAIL (Unknown)",
    "FAIL (Ti",
    "fail",
    " 404",
    None,
]
NON_BATCH_FILE_NAMES = ["Products_1.json", "products_1.json.tmp"]
PIDS = [*range(60), 5_000_000_000, 2**63 - 1]


def _random_list_cell(random: Random, items: list[str], max_items: int) -> str | None:
    return random.choice(
        [None, *["|".join(random.choices(items, k=random.randint(0, max_items)))] * 9]
    )


def _random_movie(random: Random) -> dict:
    row = dict.fromkeys(MOVIE_COLUMNS)
    row.update(
        {name: random.choice(TEXTS) for name in ("title", "tagline", "overview")}
    )
    row.update(
        {
            name: random.choice(random.choice([NUMBERS, NUMBERS[:13]]))
            for name in ("vote_average", "budget", "revenue", "runtime")
        }
    )
    row.update(
        movie_id=random.choice([7, random.randrange(90), random.randrange(90)]),
        cast_list=_random_list_cell(random, PEOPLE, 7),
        director=_random_list_cell(random, PEOPLE, 2),
        genres=_random_list_cell(random, GENRES, 4),
        release_date=random.choice(DATES),
        release_year=random.choice(
            ["2015", "2015.0", "1925", "2025", "x", "3/3/33", None]
        ),
    )
    if random.random() < 0.1:
        row["title"] = random.choice([row["release_date"], "4/22/48"])
    return row


def _random_movie_file(random: Random) -> str:
    text = io.StringIO()
    text.write(random.choice(["", "\ufeff"]) + ",".join(MOVIE_COLUMNS).upper() + "\r\n")
    for _ in range(random.randint(0, 14)):
        fields = list(_random_movie(random).values())
        fields = random.choice(
            [fields] * 6
            + [
                fields[:5],
                [*fields, ""],
                ["x", *fields[1:]],
                ["007", *fields[1:]],
                [" "],
            ]
        )
        record = io.StringIO()
        csv.writer(
            record, quoting=random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        text.write(
            record.getvalue()[:-2] + random.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
        )
    return random.choice([text.getvalue(), text.getvalue().rstrip("\r\n")])


def _random_product_details(random: Random) -> dict:
    return {
        "name": random.choice(["Bút bi", "Bút bi", "bút bi ", 'a"\\\n🎁', None]),
        "url_key": "but-bi",
        "price": random.choice([5000, 5000, 5000.0, 0, 12.5, None]),
        "description": random.choice(["<p>x</p>", "<p>x</p>", "", None]),
    }


def _random_json_object(random: Random, pid: int, **extra_fields) -> dict:
    payload_id = random.choice(
        [pid, pid, pid, str(pid), random.choice(PIDS[:12]), None, "x", 1.5]
    )
    fields = {"id": payload_id, **_random_product_details(random), **extra_fields}
    return {key: value for key, value in fields.items() if random.random() < 0.9}


def _dumps_with_random_format(random: Random, value) -> str:
    return json.dumps(
        value, ensure_ascii=random.random() < 0.5, indent=random.choice([None, 2])
    )


def _random_image_list(random: Random) -> list | None:
    image_urls = [f"img{random.randrange(70)}" for _ in range(2)]
    return random.choice(
        [
            None,
            [],
            ["a"],
            image_urls,
            image_urls[:1],
            ["", None, image_urls[0]],
            *[["blank", "blank"]] * 4,
        ]
    )


def _random_request(
    random: Random, log_id: int, run_id: int, pid: int, attempt: int
) -> dict:
    status = random.choice([200, 200, 200, 404, 429, 429, 429, 500, None])
    images = random.choice(
        [None, [], [{"base_url": "a"}], [None, {}, {"base_url": ""}, {"base_url": "b"}]]
    )
    stock = random.choice([1, "1", True, {"left": 1}, [1], None])
    product_json = _dumps_with_random_format(
        random, _random_json_object(random, pid, images=images, stock=stock)
    )
    fetched_at = START_TIME + timedelta(
        seconds=15 * random.randrange(60), milliseconds=random.choice([0, 0, 5])
    )
    return {
        "log_id": log_id,
        "run_id": run_id,
        "pid": pid,
        "attempt": attempt,
        "fetched_at": fetched_at,
        "logged_at": fetched_at
        + timedelta(seconds=random.choice([0, 5, 600, 601, 90_000])),
        "elapsed_ms": random.choice([None, -1, 0, 250, 15_000, 30_000, 400_000]),
        "http_status": status,
        "retry_after": random.choice(
            ["2.9", " 30", "-3", "-0.5", "1e1", "soon", "", None]
        ),
        "error_type": random.choice([None] * 8 + ["TimeoutError", "PayloadError"]),
        "jitter": random.choice([1.0, 1.37, None]),
        "body": random.choice(
            [product_json, product_json, random.choice(RESPONSE_BODIES)]
        ),
    }


def _random_fetch_log(random: Random) -> list[dict]:
    log_ids = iter(random.sample(range(5000), 5000))
    rows = []
    for _ in range(170):
        run_id = random.choice([3, random.randrange(34)])
        pid = random.choice([7, random.choice(PIDS), random.choice(PIDS)])
        for attempt in range(
            random.choice([0, 1, 1, 1, 2, 8]), random.choice([2, 3, 4, 10])
        ):
            if random.random() < 0.9:
                rows.append(
                    _random_request(random, next(log_ids), run_id, pid, attempt)
                )
    return rows + random.choices(rows, k=40)


def _random_run(random: Random, run_id: int) -> dict:
    started_at = START_TIME + timedelta(minutes=random.randrange(8))
    duration = timedelta(milliseconds=random.choice([5, 1004, 1005, -1005, 4_000_000]))
    return {
        "run_id": run_id,
        "node": random.choice(["a", "a", "b"]),
        "started_at": started_at,
        "ended_at": random.choice([started_at + duration] * 4 + [None]),
        "exit_code": random.choice([0, 0, 1, -9, None]),
        "start_batch": random.choice([0, 1, 2, 2, 5, 5, 1000]),
        "carried_rows": random.choice([0, 997, 999, 1000]),
    }


def _random_batch_file(random: Random, file_id: int) -> dict:
    items = [
        random.choice(
            [
                _random_json_object(
                    random, random.choice(PIDS), images_url=_random_image_list(random)
                )
            ]
            * 9
            + [None, {}, 3, "text", [{"id": 1}]]
        )
        for _ in range(random.randint(0, 6))
    ]
    valid_json = _dumps_with_random_format(
        random, random.choice([items] * 5 + [items + [None] * 1000])
    )
    suffix = random.choice(
        ["001", "1", "002", "010", "999", "1000", "000", "old", "1 copy", "", "-1"]
    )
    return {
        "file_id": file_id,
        "folder": random.choice(["a", "B", "b", "c", "é", f"only{file_id}"]),
        "file_name": random.choice(
            [f"products_{suffix}.json"] * 8 + NON_BATCH_FILE_NAMES
        ),
        "content": random.choice(
            [valid_json] * 12
            + [
                valid_json[:-1],
                valid_json + "]",
                valid_json * 2,
                "{}",
                "null",
                "",
                None,
            ]
        ),
    }


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    random = Random(seed)

    def random_id_text() -> str | None:
        formatted_id = random.choice(ID_FORMATS).format(random.choice(PIDS))
        return random.choice([formatted_id] * 9 + [random.choice(INVALID_IDS)])

    movies = [_random_movie(random) for _ in range(150)]
    contents = [_random_movie_file(random) for _ in range(16)]
    stored_products = [
        {
            "batch": batch,
            "slot": slot,
            "id": random.choice([None, *PIDS[::2]]),
            "images_url": _random_image_list(random),
            **_random_product_details(random),
        }
        for batch, size in (
            (2, 5),
            (3, 1001),
            (6, 1000),
            (999, random.choice([994, 997])),
        )
        for slot in range(2, 2 * size + 2, 2)
    ]
    for row in stored_products[40:]:
        row["images_url"] = random.choice([None, [], ["blank"], ["a"]])
    return write_tables(
        folder,
        movies=movies + random.choices(movies, k=25),
        movie_files=[
            (file_id, START_TIME + timedelta(hours=random.randrange(3)), content)
            for file_id, content in enumerate([*contents, contents[0], "", "\n", None])
        ],
        id_lines=[
            (line_no, random_id_text())
            for line_no in random.sample(range(-50, 10**7), 200)
        ],
        fetch_log=_random_fetch_log(random),
        crawl_runs=[_random_run(random, run_id) for run_id in range(2, 40)],
        stored_products=stored_products,
        failure_log=[(random_id_text(), random.choice(STATUSES)) for _ in range(70)],
        batch_files=[_random_batch_file(random, file_id) for file_id in range(70)],
    )
