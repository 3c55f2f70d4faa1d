"""Generate a small warehouse in which nearly every row is an edge case.

All data is synthetic, and much of the text is deliberately corrupted. One skewed address accounts for
over a third of the rows, counts are small enough to tie, and timestamps fall into daylight-saving gaps.
"""

import math
import random
from datetime import datetime, timedelta

from beatbook.sources.tables import INCIDENT_FIELDS, TEXT_FIELDS

HEADER = ",".join(INCIDENT_FIELDS)
PLACEHOLDER_TEXTS = [None, "", " \t", '""', "UNKNOWN", "unknown", "07"]

TEXTS = {
    "category": ["THEFT/PETTY"] * 3
    + [
        "BRAWL",
        "DUMPING, ROADSIDE",
        "ÉVASION",
        "LOSS OF GOODS",
        "ZEAL",
        "𝔸 RITE",
        "ｚ",
    ],
    "descript": [
        "TAKING OF CART",
        'SO-CALLED "LOAN", DISPUTED',
        "IN\\OUT OF",
        "of of crêpe",
        "123",
        "cart CART",
    ],
    "day_of_week": ["Monday", "Monday", "Tuesday", "Friday", "Sunday", "Fri"],
    "pd_district": ["NORTH", "NORTH", "ISLE OF TARN", "MÖRVELL"],
    "resolution": ["NONE", "NONE", "NONE", "DETAINED, CHARGED", "DETAINED", "FINED"],
    "address": ["100 Block of HOT ST"] * 7
    + [
        "A ST / B AV",
        "B AV / A ST",
        "A ST / A ST",
        "A ST /",
        "/ B AV",
        "A ST/B AV / C RD",
        "41ST O'HARA",
        "/",
    ],
}
EDGE_CASE_TIMESTAMPS = [
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 11, 7, 1, 30),
    datetime(2022, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 2, 29),
]
TIME_OFFSETS = [timedelta(0)] * 4 + [
    timedelta(days=days) for days in (-7, 1, 7, 14, 28, 29)
]
TIME_OFFSETS += [
    timedelta(days=7, microseconds=1),
    timedelta(seconds=0.5),
    timedelta(hours=5),
]


def generate_tables(seed=3):
    rng = random.Random(seed)
    incidents = [{"incident_id": 7 * i - 50, **_make_incident(rng)} for i in range(500)]
    incidents += [{**incidents[0], "incident_id": 2**40 + i} for i in range(20)]
    return {
        "incidents": incidents,
        "incident_lines": _make_export_lines(rng),
        "encoded_lines": _make_encoded_lines(rng),
        "code_book": _make_code_book(),
        "incident_feed": _make_feed(rng),
        "unlabeled_incidents": [
            {"report_id": i, **_make_incident(rng)} for i in range(120)
        ]
        + [
            {"report_id": -1},
            {"report_id": -2, "pd_district": "NEW", "address": "NEW RD"},
        ],
        "prediction_log": _make_prediction_log(rng),
    }


def _make_incident(rng):
    def random_coord(centre):
        edge_cases = [None, math.nan, -999.0, math.inf, 0.0, -0.001, 90.0]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.15
            else round(centre + rng.choice([0, 0, 1, 2, 3, 5, 6]) / 500, 4)
        )

    ts = (
        None
        if rng.random() < 0.05
        else rng.choice(EDGE_CASE_TIMESTAMPS) + rng.choice(TIME_OFFSETS)
    )
    texts = {name: _make_text(rng, name) for name in TEXT_FIELDS}
    return {"ts": ts, **texts, "x": random_coord(-33.501), "y": random_coord(41.301)}


def _make_text(rng, field):
    if rng.random() < 0.12:
        return rng.choice(PLACEHOLDER_TEXTS)
    text = rng.choice(TEXTS[field])
    variants = [
        text.lower(),
        f' "{text}"\u3000',
        text.replace(" ", "\u00a0"),
        text.replace(" ", " \t"),
    ]
    return rng.choice(variants) if rng.random() < 0.3 else text


def csv_line(incident):
    """Serialize an incident as a well-formed CSV export line."""
    fields = [f"{incident['ts']:%Y-%m-%d %H:%M:%S}" if incident.get("ts") else ""]
    fields += [
        "" if incident.get(name) is None else str(incident[name])
        for name in INCIDENT_FIELDS[1:]
    ]
    return ",".join(
        '"{}"'.format(field.replace('"', '""')) if set(field) & set('",') else field
        for field in fields
    )


def _make_export_lines(rng):
    corruptions = [
        lambda line: "",
        lambda line: " \u00a0\t",
        lambda line: HEADER,
        lambda line: line[: rng.randrange(len(line))],
        lambda line: line + line,
        lambda line: line + ",",
        lambda line: line + "e3",
        lambda line: line.replace('"', ""),
        lambda line: line.replace(",", ',"', 1),
        lambda line: line.replace(",", ',x"', 1),
        lambda line: "2023-02-29" + line[10:],
        lambda line: f'"{line[:19]}"{line[19:]}',
    ]
    lines = []
    for file_name, num_rows in (("a.csv", 330), ("b.csv", 120), ("header_only.csv", 0)):
        texts = [csv_line(_make_incident(rng)) for _ in range(num_rows)]
        texts = [HEADER] + [
            rng.choice(corruptions)(text) if rng.random() < 0.25 else text
            for text in texts + texts[:9]
        ]
        lines += [
            {"file_name": file_name, "line_no": line_no, "line": text}
            for line_no, text in enumerate(texts, 1)
        ]
    rng.shuffle(lines)
    return [{"line_id": i, **line} for i, line in enumerate(lines)]


def _make_encoded_lines(rng):
    lines = []
    for _ in range(300):
        label = rng.choice([0, 0, 1, 2, 10, 999_999_999])
        codes = [
            rng.randrange(6) + label % 5,
            rng.randrange(7),
            rng.randrange(3),
            rng.randrange(9),
            label,
        ]
        lines.append(rng.choice([", ", ",", " ,  "]).join(map(str, codes)))
    lines += ["1, 1, 1, 1, 3"] * 6 + [
        "2, 2, 2, 2, 4",
        "1, 1, 1, 1, 5",
        "2, 1, 2, 2, 5",
        " 007, 01, 0, 3, 02 ",
    ]
    lines += [
        "",
        " ",
        "1, 2, 3",
        "1, 2, 3, 4,",
        "1, 2, 3, 4, 5, 6",
        "None, 2, 3, 4, 5",
        "-1, 2, 3, 4, 5",
    ]
    lines += [
        "1.0, 2, 3, 4, 5",
        "1, 2, 3, 4, 1234567890",
        "1 2, 3, 4, 5, 6",
        "1, 2, 3, 4, 5\n",
    ]
    return [{"line_id": 3 * i, "line": line} for i, line in enumerate(lines)]


def _make_code_book():
    """Build a stale code book with non-contiguous codes, duplicate and unnormalized terms, and no districts."""
    codes = {
        "hour": {0: "02", 1: "00", 2: "23"},
        "day": {0: "Monday", 1: "TUESDAY", 5: "Sunday"},
        "address": {
            8: "100 Block of Hot St",
            3: "100 Block of Hot St",
            1: "A St / B Av",
            4: "Gone Rd",
        },
        "category": {
            0: "Brawl",
            1: "Dumping, Roadside",
            10: "Theft/petty",
            11: "Theft/petty",
        },
        "weather": {0: "Brawl"},
    }
    return [
        {"feature": name, "code": code, "term": term}
        for name in codes
        for code, term in codes[name].items()
    ]


def _make_feed(rng):
    messages = []
    for i in range(400):
        kind = rng.choice(
            ["open"] * 5 + ["amend", "amend", "void", "void", "VOID", "Open"]
        )
        fields = {} if kind == "void" else _make_incident(rng)
        delay = rng.choice(
            [
                timedelta(hours=-1),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
            ]
        )
        sent_at = (fields.get("ts") or rng.choice(EDGE_CASE_TIMESTAMPS)) + delay
        incident_id = rng.choice(
            [6, 7 * rng.randrange(40) - 50, 10_000 + rng.randrange(60)]
        )
        messages.append(
            {
                "message_id": i,
                "incident_id": incident_id,
                "kind": kind,
                "sent_at": sent_at,
                **fields,
            }
        )
    messages += rng.choices(messages, k=60)
    rng.shuffle(messages)
    return messages


def _make_prediction_log(rng):
    codes = [0, 0, 1, 1, 2, 10, -1, 2**40, None]
    probs = [0.0, 0.1, 0.3, 0.7, 0.99, 1.0, 1.5, -0.2, 1e-16, math.nan, None]
    rows = [
        {
            "case_id": case_id,
            "model_name": model,
            "scored_at": rng.choice(EDGE_CASE_TIMESTAMPS),
            "label": rng.choice(codes),
            "prediction": None if model == "broken" else rng.choice(codes),
            "probabilities": rng.choice(
                [None, [], rng.choices(probs, k=2)] + [rng.choices(probs, k=11)] * 4
            ),
        }
        for case_id in range(90)
        for model in rng.sample(
            ["tree", "Tree", "linear/v 2", "broken"], rng.randint(1, 4)
        )
    ]
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows
