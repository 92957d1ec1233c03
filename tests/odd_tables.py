"""Small randomly generated tables with many edge cases.

All content, including the malformed strings and the contact details, is synthetic. Values are
drawn from short lists to produce key collisions, timestamp ties and rows on window boundaries.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import ArrayType, DataType, StructType

from adloom.schemas import (
    DATE,
    DECIMAL,
    ENTITY_SCHEMAS,
    INPUT_SCHEMAS,
    LONG,
    TIMESTAMP_NTZ,
    REPORT_SCHEMA,
)
from adloom.vocabulary import DIMENSIONS, FACT_KEY, PRESETS

TENANTS = [
    {"client_id": "0042", "account_id": "act_1", "initial_load_days": 2000},
    {"client_id": "0042", "account_id": "act_1", "initial_load_days": 2000},
    {"client_id": "o'ña/x=1 %2F", "account_id": "1", "database_name": ""},
    {"client_id": "", "account_id": "act_act_02"},
    {"client_id": "Newcomer", "account_id": "02", "initial_load_days": 1500},
    {"client_id": "newcomer", "account_id": "4", "initial_load_days": 0},
    {"client_id": "typo", "account_id": "1 "},
    {"client_id": "bare", "account_id": "act_"},
    {"client_id": "draft", "account_id": ""},
]
AD_ACCOUNTS = [
    {"list_pos": 5, "id": "act_1", "account_id": "1", "time_zone": "Asia/Kathmandu"},
    {"list_pos": 2, "id": "act_1", "account_id": "", "time_zone": "America/New_York"},
    {"list_pos": 3, "account_id": "act_02", "time_zone": "europe/madrid"},
    {"list_pos": 4, "id": "act_4", "time_zone": "+05:00"},
    {"list_pos": 1, "id": "act_", "time_zone": "Asia/Tokyo"},
]

_ACCOUNTS = ["1", "1", "1", "02", "3", ""]
_IDS = [1, 2, 3, -4, 2**63 - 1]
_DAYS = [
    *(date(2024, 1, 31) - timedelta(days) for days in range(26)),
    *map(
        date.fromisoformat,
        ["2020-12-29", "2020-12-30", "2023-01-22", "2023-01-23", "2023-02-21"],
    ),
]
_COUNTS = [0, 1, 3, 8, 40, 200_001, -2, 10**15]
_AMOUNTS = [
    "0",
    "0.01",
    "1.005",
    "12.5",
    "7.000001",
    "30",
    "-3.25",
    "999999999999.999999",
]
_WELL_FORMED = {
    LONG: [*map(str, _COUNTS), "007", "-0", "1200"],
    DECIMAL: _AMOUNTS,
    DATE: [day.isoformat() for day in _DAYS],
    TIMESTAMP_NTZ: [
        "2024-01-29T23:30:00-0530",
        "2024-02-29T00:00:59+1400",
        "2023-11-05T01:30:00-0045",
    ],
}
_MALFORMED = [
    *(
        "",
        " 1",
        "1\n",
        "+1",
        "1e3",
        "1.",
        ".5",
        "1,204",
        "١٢",
        "NaN",
        "9" * 19,
        "0.1234567",
    ),
    *(
        "2024-02-30",
        "2024-1-5",
        "2024-01-05 ",
        "2024-01-29T24:00:00+0000",
        "2024-01-29T10:00:00Z",
    ),
    *("2023-02-29T10:00:00+0100", "2024-01-29T10:00:00+01:00"),
]
_WORDS = ["a", "A", "", ' "quoted",\r\n\\  ñ̃😀\x00']
_TEXTS = {
    "id": ["1", "01", "2", "x", ""],
    "effective_status": ["ACTIVE", "ACTIVE", "ACTIVE", "PAUSED", "active", "ACTIVE "],
    "action_type": ["purchase", "purchase", "lead", "Purchase"],
    "countries": ["US", "DE", ""],
    "country": ["US", "DE", "us", ""],
    "platform_position": ["feed", "story", "unknown", "start", "converted", ""],
    "name": ["email", "phone_number", "full_name", "Email", *_WORDS],
    "values": [
        "a@mail.example",
        " A@MAIL.example ",
        "É@mail.example",
        "+1 (555) 0100",
        "15550100",
        "",
    ],
    "url_tags": [
        "utm_source=a&utm_medium=b=c&utm_source=z",
        "utm_source&utm_source=&xutm_medium=1&utm_campaign=two\nlines",
        "UTM_SOURCE=a&& utm_medium=b",
    ],
}


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def value(self, name: str, data_type: DataType, raw: bool, malformed_rate: float):
        if self.chance(0.1):
            return None
        if isinstance(data_type, StructType):
            return self.record(data_type, raw, malformed_rate)
        if isinstance(data_type, ArrayType):
            return [
                self.value(name, data_type.elementType, raw, 0.2)
                for _ in range(self.pick(range(4)))
            ]
        if data_type == LONG and name.endswith("id"):
            return self.pick(_IDS)
        if data_type not in _WELL_FORMED:
            return self.pick(_TEXTS.get(name, _WORDS))
        if raw:
            return self.pick(
                _MALFORMED if self.chance(malformed_rate) else _WELL_FORMED[data_type]
            )
        convert = {LONG: int, DECIMAL: Decimal, DATE: date.fromisoformat}.get(data_type)
        return convert and convert(self.pick(_WELL_FORMED[data_type]))

    def record(
        self, schema: StructType, raw: bool, malformed_rate: float = 0.02
    ) -> dict:
        return {
            f.name: self.value(f.name, f.dataType, raw, malformed_rate) for f in schema
        }

    def landed(self, rows: list[dict], id_column: str = "record_id") -> list[dict]:
        """Add an ID, account and load sequence to each row, then duplicate some and shuffle."""
        with_metadata = [
            {"load_seq": self.pick([1, 2, 2, 5, 5]), **row, id_column: index - 3}
            | {"account_id": self.pick(_ACCOUNTS)}
            for index, row in enumerate(rows)
        ]
        with_duplicates = with_metadata + [
            row for row in with_metadata if self.chance(0.1)
        ]
        return self.random.sample(with_duplicates, len(with_duplicates))

    def snapshots(self, entity: str) -> list[dict]:
        rows = self.landed(
            [self.record(ENTITY_SCHEMAS[entity], True, 0.15) for _ in range(90)]
        )
        return [
            *rows,
            {"record_id": -9, "account_id": self.pick(["02", "3"]), "load_seq": 6},
        ]

    def stored_facts(self) -> list[dict]:
        client_accounts = [
            ("0042", "1"),
            ("0042", "1"),
            ("o'ña/x=1 %2F", "1"),
            ("", "02"),
            ("0042 ", "3"),
        ]
        rows = [
            self.record(REPORT_SCHEMA, False)
            | dict(
                zip(
                    ("client_id", "account_id"), self.pick(client_accounts), strict=True
                )
            )
            | {"date_start": self.pick(_DAYS), "load_seq": self.pick([1, 2, 5, 6])}
            for _ in range(500)
        ]
        return list(
            {(row["client_id"], *map(row.get, FACT_KEY)): row for row in rows}.values()
        )

    def page(self) -> dict:
        records = []
        for _ in range(self.pick(range(12))):
            record = self.record(REPORT_SCHEMA, True) | {
                "date_start": self.pick(_WELL_FORMED[DATE][:3])
            }
            record |= {
                name: self.pick(["1", "1", "2", "2", None, "no", "nope"])
                for name in FACT_KEY[:3]
            }
            for name in (*DIMENSIONS, "Spend", "load_seq", "a.b `c`", "", "año"):
                record[name] = self.pick(["x", "", None])
            records.append(
                {name: value for name, value in record.items() if not self.chance(0.05)}
            )
        page_no = self.pick([1, 1, 1, 2, 2, 3])
        paging = (
            {"next": "more"}
            if self.chance(0.2)
            else self.pick([{}, {"next": None}, None, 7])
        )
        body = json.dumps({"data": records, "paging": paging})
        malformed_bodies = [
            None,
            "",
            body[:-1],
            body + "x",
            f"[{body}]",
            '{"data":[null]}',
            '{"data":{}}',
        ]
        request_id = self.pick(range(50))
        return {
            "request_id": request_id,
            "preset": [*PRESETS, "ads_insights_moon"][
                (request_id + self.chance(0.1)) % 8
            ],
            "report_day": _DAYS[request_id % 3],
            "page_no": page_no,
            "body": self.pick(malformed_bodies) if self.chance(0.2) else body,
        }

    def shapeless(self, depth: int = 0):
        node_type = (
            self.pick(["leaf", "leaf", "object", "list"]) if depth < 3 else "leaf"
        )
        if node_type == "object":
            return {
                self.pick(["a", "a", "A b", "a__a"]): self.shapeless(depth + 2)
                for _ in "12"
            }
        if node_type == "list":
            return [self.shapeless(depth + 1) for _ in range(self.pick(range(3)))]
        return self.pick([None, '{"a":"text"}', *_WORDS])

    def answered_record(self, edge: str, day: date) -> dict:
        if edge != "insights":
            return {
                "id": self.pick(["1", "01", "2", "", None]),
                self.pick("aab"): self.shapeless(),
            }
        record = self.record(REPORT_SCHEMA, True) | {
            "date_start": str(day + timedelta(self.chance(0.1)))
        }
        record |= {
            name: self.pick(["1", "2", None] * 5 + ["12x"]) for name in FACT_KEY[:3]
        }
        plays = self.value("plays", REPORT_SCHEMA["actions"].dataType, True, 0.2)
        return record | {
            "ad_name": self.pick([None, *_WORDS]),
            "video_play_actions": plays,
        }

    def call(self) -> list[dict]:
        edge = self.pick(["ads", "campaigns", "lookup", "leads", *["insights"] * 6])
        day = self.pick([*_DAYS[:9], *(date(2023, 12, n) for n in range(1, 7))])
        request = {
            "account_id": self.pick([*_ACCOUNTS, "4"]),
            "load_seq": self.pick([1, 2, 5]),
            "edge": edge,
            "object_id": self.pick(["1", "01", "2", None]),
            "report_level": self.pick(["ad"] * 6 + ["campaign", "Ad", None]),
            "since_date": day,
            "until_date": self.pick([day] * 6 + [day + timedelta(6), None]),
        }
        error_bodies = ['{"error":{"code":17}}'] * 9 + [
            '{"error":{"code":"17"}}',
            '{"data":[',
            None,
        ]
        rows, page_count = [], self.pick([1, 1, 2, 3])
        for page_no in range(self.pick([0, 1, 1]), page_count + self.pick([1, 1, 2])):
            records = [
                self.answered_record(edge, day) for _ in range(self.pick(range(5)))
            ]
            success_body = json.dumps(
                {
                    "data": records,
                    "paging": {"next": "more"} if page_no < page_count else {},
                }
            )
            failed_attempts = [
                self.pick(error_bodies)
                for _ in range(self.pick([0] * 30 + [1, 1, 2, 2, 3]))
            ]
            rows += [
                request | {"page_no": page_no, "body": body}
                for body in (*failed_attempts, success_body)
            ]
        request_id = self.pick(range(9))
        return [
            row | {"request_id": request_id} for row in rows if not self.chance(0.02)
        ]

    def responses(self) -> list[dict]:
        rows = [row for _ in range(150) for row in self.call()]
        with_ids = [row | {"record_id": index} for index, row in enumerate(rows)]
        return with_ids + [row for row in with_ids if self.chance(0.1)]

    def event(self) -> dict:
        day_offset = self.pick([0, 0, 1, 7, 28, 29, 56, 68, 68, 75, 76, 83])
        ts = datetime(2023, 11, 5, self.pick([5, 5, 5, 6])) + timedelta(
            day_offset, 0, self.pick([0, 0, 1])
        )
        event_types = [
            "view",
            "view",
            "view",
            "click",
            "signup",
            "purchase",
            "CLICK",
            None,
        ]
        return self.record(INPUT_SCHEMAS["ad_events"], False) | {
            "ts": ts,
            "received_at": ts + timedelta(self.pick([0, 0, 0, 9, 60])),
            "event_type": self.pick(event_types),
        }

    def lookup(self) -> dict:
        return self.record(INPUT_SCHEMAS["ad_lookups"], False) | {
            "ad_id": self.pick(_IDS),
            "error_code": self.pick([None, None, 0, 17]),
        }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    load_times = [datetime(2024, 1, 29, 23, 59), datetime(2024, 1, 30, 0, 1)]
    reports = [
        generator.record(REPORT_SCHEMA, True)
        | {"loaded_at": generator.pick(load_times)}
        for _ in range(500)
    ]
    stored_facts = generator.stored_facts()
    for report in reports[:300]:
        fact = generator.pick(stored_facts[:60])
        report |= {name: fact[name] for name in FACT_KEY} | {
            "date_start": str(fact["date_start"])
        }
    generator.random.shuffle(reports)
    return {
        "tenants": TENANTS,
        "ad_accounts": AD_ACCOUNTS,
        **{entity: generator.snapshots(entity) for entity in ENTITY_SCHEMAS},
        "ad_lookups": generator.landed([generator.lookup() for _ in range(25)]),
        "insights": stored_facts,
        "landed_insights": generator.landed(reports),
        "report_pages": generator.landed([generator.page() for _ in range(160)]),
        "ad_events": generator.landed(
            [generator.event() for _ in range(900)], "event_id"
        ),
        "api_responses": generator.responses(),
    }
