"""Small test tables dominated by edge cases: ties, duplicates, nulls, boundary timestamps and adversarial strings.

All data is synthetic, including the malformed payloads and contact details.
"""

import json
import random

from rosterflow.schema import DATA_FIELDS
from tests.support import at, message, profile, request, response, uid, user

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "  padded ",
        "None",
        "null",
        "007",
        "%NULL",
        "%0A",
        "\\N",
        "#hash",
        "\ufeffmark",
        "\0",
        '""',
    ),
    *(
        'say "hi", \\o/',
        "ends in \\",
        "tab\there",
        "two\nlines",
        "cr\r",
        "crlf\r\n",
        "\u2028",
        "Zoë",
        "Zoe\u0308",
        "😀",
    ),
]
_DATES = [
    *(
        "2010-01-31T08:05:09.123Z",
        "2009-12-31T23:59:59.999Z",
        "2010-05-01T00:00:00.000Z",
        "2024-02-29T12:00:00.000Z",
    ),
    *(
        "1994-03-31T23:00:00.000Z",
        "1994-04-01T00:00:00.000Z",
        "2024-03-31T23:59:59.999Z",
        "2024-04-01T00:00:00.000Z",
    ),
    *(
        "2023-02-29T00:00:00.000Z",
        "2010-01-31T24:00:00.000Z",
        "2016-12-31T23:59:60.000Z",
        "0000-01-01T00:00:00.000Z",
    ),
    *(
        "2010-01-31",
        "2010-01-31T08:05:09Z",
        "2010-01-31T08:05:09.123Z\n",
        " 2010-01-31T08:05:09.123Z",
    ),
]
_VALUES = {
    "first_name": ["Ann", "Anna", " Ann ", "Nan", "Änn", "😀nn"],
    "last_name": ["Lee", "Lea", "Le", "LEE"],
    "gender": ["female", "male", "Female"],
    "address": [
        *(
            "1 Quay Row, Lundo, Verra, Ostia",
            "2 Hill, Upper, Mora, Verra, Ostia",
            "3 Way, None, Verra, Brend",
        ),
        *(
            "None None, Lundo, Verra, None",
            "Lundo, Verra, Ostia",
            "no separator",
            ", , , ",
            "a,b,c,d",
            "4 Way, A, B, ",
        ),
    ],
    "post_code": ["4711", " 4711", "04711"],
    "email": [
        *(f"u{number}@mail.example" for number in range(40)),
        *(" U1@Mail.Example ", "@x.y", "a@b", "a@@b.c", "a@ B "),
    ],
    "username": ["ann1", "ann2"],
    "dob": _DATES,
    "registered_date": _DATES,
    "phone": [f"555-01{number:02d}" for number in range(60)]
    + ["(555) 0101", "n/a", "٥٥٥"],
    "picture": ["https://img.example/1.jpg"],
}
# Seconds after the start time, on and near window, session, hour and day boundaries.
_TIMES = [0, 0.001, 1, 60, 299.999, 300, 1800, 3600, 3600.001, 4200, 5400.002]
_TIMES += [86_399.999, 86_400, 15 * 86_400, 16 * 86_400]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    requests = [
        request(
            request_id,
            rng.choice([1, 1, 1, 2, 9]),
            at(rng.choice([-0.000001, 0, 5, 5, 59.999999, 60, 86_400])),
        )
        for request_id in range(1, 90)
    ]
    return {
        "ingest_runs": [
            {"run_id": 1, "run_type": "scheduled", "started_at": at(0)},
            {"run_id": 2, "run_type": "manual", "started_at": at(86_399)},
            {"run_id": 3, "run_type": "Scheduled", "started_at": at(days=3)},
        ],
        "api_requests": requests,
        "api_responses": _add_duplicates(rng, _make_responses(rng, requests)),
        "typed_responses": _make_typed_responses(rng),
        "topic_messages": _add_duplicates(rng, _make_messages(rng)),
        "consumer_commits": _make_commits(),
        "stored_users": _make_stored_users(rng),
        "user_imports": _add_duplicates(
            rng,
            [
                {"import_seq": seq, "id": _make_dirty_id(rng, 40, 80), **_fields(rng)}
                for seq in range(-5, 45)
            ],
        ),
        "pair_reviews": _make_pair_labels(),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _fields(rng: random.Random) -> dict:
    return {
        field: rng.choice(EDGE_CASE_STRINGS if rng.random() < 0.2 else values)
        for field, values in _VALUES.items()
    }


def _make_dirty_id(rng: random.Random, low: int, high: int) -> str | None:
    uuid = uid(rng.randrange(low, high))
    return rng.choice(
        [
            *[uuid] * 12,
            uuid.upper(),
            None,
            "",
            f"{uuid}\n",
            f" {{{uuid}}}",
            uuid.replace("-", ""),
        ]
    )


def _make_stored_users(rng: random.Random) -> list[dict]:
    return [
        *(
            user(number, at(rng.choice(_TIMES)), **_fields(rng))
            for number in range(10, 70)
        ),
        *(
            user(100 + n, at(0.000001), **dict.fromkeys(DATA_FIELDS, text))
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ),
        user(1, registered_date="0001-01-01T00:00:00.000Z", address="x, Early")
        | {"id": uid(1).upper()},
        user(2, registered_date="9999-12-31T23:59:59.999Z", address="x, Late")
        | {"id": "no uuid"},
        user(3, registered_date="1582-10-10T00:00:00.000Z", address="x, Julian")
        | {"id": ""},
    ]


def _make_pair_labels() -> list[dict]:
    labels = [(n, n // 2, label) for n, label in enumerate([True, False, None] * 25)]
    labels += [
        (300, 301, True),
        (302, 301, True),
        (302, 303, True),
        (303, 300, False),
        (301, 300, False),
    ]
    labels += [(304, 304, False), (300, 304, False), (300, 302, None)]
    return [
        {
            "review_id": n,
            "id_a": uid(a),
            "id_b": uid(b),
            "same_person": label,
            "held_out": n > 50,
        }
        for n, (a, b, label) in enumerate(labels)
    ]


def _double_encode_json(value) -> str:
    return json.dumps(json.dumps(value))


def _make_messages(rng: random.Random) -> list[dict]:
    def make_payload():
        record = {"id": _make_dirty_id(rng, 0, 25), **_fields(rng)}
        patch = {
            key: value
            for key, value in record.items()
            if key == "id" or rng.random() < 0.3
        }
        return rng.choice(
            [
                *(
                    record,
                    record,
                    record,
                    patch,
                    patch,
                    {"id": uid(5), "phone": rng.choice(["1", 1, "2"])},
                ),
                *({"id": uid(5)}, {"ID": uid(5)}, {"id": 5}, {}, None, None),
                record
                | {
                    "post_code": 4711,
                    "gender": True,
                    "phone": {"home": [1, None]},
                    "Email": "x",
                    "a.b": [],
                },
                rng.choice(
                    [
                        "",
                        " \t\r\n",
                        "junk",
                        "null",
                        "17",
                        '"ok"',
                        "[]",
                        b"\xff\xfe",
                        json.dumps(record)[:-9],
                    ]
                ),
                rng.choice(
                    [
                        [record],
                        [None, record, 3, patch, [record]],
                        [json.dumps(record), {}, record],
                    ]
                ),
                rng.choice(
                    [
                        _double_encode_json(record),
                        json.dumps([record, record])[:-3],
                        _double_encode_json([record]),
                    ]
                ),
            ]
        )

    rows = []
    for topic, partition, offset, count in [
        ("users_created", 0, 0, 200),
        ("users_created", 1, 2**31 - 70, 120),
        ("users_created", 7, 65_500, 60),
        ("users_created_test", 0, 0, 10),
        ("007", 0, 5, 2),
        ("a/b=c", 0, 5, 1),
    ]:
        for _ in range(count):
            offset += rng.choice([1, 1, 1, 1, 2, 9])
            timestamp, key = at(rng.choice(_TIMES)), rng.choice(
                [None, b"\xff", _make_dirty_id(rng, 0, 40)]
            )
            rows.append(
                message(
                    offset,
                    make_payload(),
                    partition=partition,
                    time=timestamp,
                    key=key,
                    topic=topic,
                )
            )
    resent = [
        row | {"msg_partition": 8, "msg_offset": 10**6 * index}
        for index, row in enumerate(rows[:15])
    ]
    return rows + resent


def _make_commits() -> list[dict]:
    columns = (
        "batch_id",
        "msg_partition",
        "start_offset",
        "end_offset",
        "committed_at",
    )
    ranges = [
        (0, 0, 0, 64, at(10)),
        (0, 1, 0, 2**31, at(10.5)),
        (1, 0, 60, 300, at(days=1)),
        (2, 0, 300, 300, at(days=2)),
        (3, 0, 200, 100, at(days=3)),
        (4, 5, 0, 10, at(days=3)),
        (5, 8, -5, 2**62, at(days=40)),
        (6, 0, 300, 900, None),
        (7, 7, 65_500, 65_510, at(days=-2)),
    ]
    return [
        dict(zip(columns, values, strict=True), planned_at=at(0)) for values in ranges
    ]


def _make_profile(rng: random.Random) -> dict:
    location = profile()["location"] | {
        "postcode": rng.choice([4711, "007", None]),
        "city": rng.choice(
            ["Lundo", "Lundo", "lundo", "Mora", "A", "B", "C", "D", None]
        ),
        "state": rng.choice(["Verra", None]),
        "country": rng.choice(["Ostia", "Ostia", "Brend", None]),
    }
    return profile(
        location=location,
        email=rng.choice(EDGE_CASE_STRINGS),
        login={"username": rng.choice(["ann1", None])},
    )


def _make_responses(rng: random.Random, requests: list[dict]) -> list[dict]:
    bodies = [
        None,
        "",
        " ",
        "<html>",
        "null",
        "[1]",
        '{"results": null}',
        '{"results": {"0": 1}}',
        '{"Results": []}',
    ]
    bodies += [
        '{"results": [{"gender"',
        '{"a.b": 1, "a": {"b": 2, "": [[], [[{"deep": [1.5]}]]]}}',
    ]
    first_results = [
        None,
        False,
        0,
        "",
        [],
        {},
        True,
        7,
        "text",
        profile(name=None),
        profile(login="zoe"),
        profile(dob={}),
    ]
    rows = [response(100 + index, body=body) for index, body in enumerate(bodies)]
    rows += [
        response(200 + index, result, _make_profile(rng))
        for index, result in enumerate(first_results)
    ]
    for request_row in requests[5:]:
        http_outcome = rng.choice([*[200] * 9, 399, 400, 429, 599, 600]), None
        status, error = rng.choice(
            [
                *[http_outcome] * 9,
                (None, None),
                (None, "refused"),
                (200, ""),
                (429, "reset"),
            ]
        )
        finished_at = request_row["requested_at"] + (
            at(rng.choice([-1, 0, 0.25, 10, 10.000001])) - at(0)
        )
        results = [_make_profile(rng) for _ in range(rng.choice([0, 1, 1, 1, 1, 3]))]
        rows.append(
            response(
                request_row["request_id"],
                *results,
                status=status,
                error=error,
                time=finished_at,
            )
        )
    return rows


def _make_typed_responses(rng: random.Random) -> list[dict]:
    def make_typed_profile() -> dict:
        record = _make_profile(rng)
        record["location"]["postcode"] = "007"
        return record

    incomplete = [
        make_typed_profile() | {parent: None}
        for parent in ("name", "location", "login", "dob", "registered", "picture")
    ]
    incomplete.append(
        make_typed_profile()
        | {"location": {"street": None, "city": "Mora", "country": "Ostia"}}
    )
    result_lists = [
        None,
        [],
        [None, make_typed_profile()],
        *([first, make_typed_profile()] for first in incomplete),
    ]
    result_lists += [
        [make_typed_profile() for _ in range(rng.randint(1, 6))] for _ in range(25)
    ]
    return [
        {"archive_id": archive_id, "results": results}
        for archive_id, results in enumerate(result_lists)
    ]
