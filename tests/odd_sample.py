"""Small test tables in which most rows are edge cases. All data, including the corrupt text, is synthetic."""

import datetime
import json
import math
import random

from tests.samples import FIELDS, HANDLING_BY_REPORT, START, Sample, page

# Values are raw JSON text, so that digits, escapes and duplicate keys reach the library verbatim.
FALSY = ["null", "false", "0", "0.00", "0e5", "-0.0", '""']
TRUTHY = ["true", "1", '"false"', '"0"', "[]", "{}", "2.5", '"[1]"']
EDGE_CASE_TEXTS = [
    *["a,b", 'say "hi"', "two\nlines", "cr\r\nlf", " pad "],
    *["é", "e\u0301", "📦", "\uffee", "back\\slash", "${x}", "#"],
]
EDGE_CASE_VALUES = [
    *FALSY,
    *TRUTHY,
    *map(json.dumps, EDGE_CASE_TEXTS),
    *[
        "7",
        "-3",
        "1.0",
        "1e2",
        "1005e-3",
        "12345678901234567890123",
        "9999999999999999.994",
        "9999999999999999.995",
    ],
    *[
        '"12.345"',
        '"-0.005"',
        '"1e2"',
        '" 5"',
        '"5\\n"',
        '"+5"',
        '".5"',
        '"N/D"',
        '"$1,000.00"',
        '"٣"',
    ],
    *[
        '"true"',
        '"TRUE"',
        '"2026-02-30"',
        '"2026-2-3"',
        '"2026-02-03T00"',
        '"2026-02-03\\n"',
    ],
    *['"0000-01-01"', '"1500-03-01"', '"2024-02-29"'],
    *['[1,{"a":null}]', '{"b":[1.10],"a":"\\u00e9"}'],
]
MALFORMED_BODIES = [
    *[
        None,
        "",
        " ",
        "<html>down</html>",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"data":[1',
        '{"a":1} x',
        '{"a":1}}',
    ],
    *[
        "[1]]",
        "1,2",
        '{"a":1},2] x',
        "1 2",
        "\ufeff{}",
        '{"a":"raw\ttab"}',
        "01",
        "[1]\x00",
    ],
]
EDGE_CASE_DOCUMENTS = [
    *[" null ", "7", "true", '"text"', '""', "[]", "[1,null]", "{}"],
    *['{"data":{"success":false}}', '[{"success":false}]'],
    *[
        '{"success":false,"error":"boom"}',
        '{"success":false,"error":""}',
        '{"success":false,"error":{"code":1}}',
    ],
]
WEEKS = ["2026-02-23", "2026-03-02", "2026-03-09", "2026-03-16", "2026-03-23"]
EDGE_CASE_WEEKS = [
    "2/3/2026",
    "2026/03/02",
    "",
    "W1",
    "w1",
    "2026-02-30",
    'a"b`c.d',
    "categoriaCuenta",
    "run_id",
]
AMOUNTS = [
    "1.005",
    "2.675",
    "0.125",
    "-0.125",
    "8.345",
    "-0.001",
    "3e-11",
    "100",
    "1234567.891",
    "0.01",
    "100.01",
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, -0.0, 1e300, 2**45 + 0.125]
EDGE_CASE_DURATIONS = [None, 0, -5, 1000, 1000, 2000, 30000, 30001, 9_000_000]


def build_edge_case_sample(seed=7):
    return _SampleBuilder(random.Random(seed)).build()


class _SampleBuilder:
    def __init__(self, rng):
        self.chance = rng
        self.pick = rng.choice
        self.sample = Sample()

    def build(self):
        run_ids = iter(self.chance.sample(range(-200, 300_000), 2000))
        for report in HANDLING_BY_REPORT:
            for _ in range(120 if report == "cash_inflow" else 60):
                self.add_run(report, next(run_ids))
        for tenant_id, num_pages, last_has_next in (
            (5, 200, False),
            (6, 202, True),
            (7, 180, False),
            (8, 179, False),
        ):
            bodies = [
                page([{"ID interno": n % 150}], n < num_pages or last_has_next)
                for n in range(1, num_pages + 1)
            ]
            self.sample.run(
                "customers", *bodies, tenant_id=tenant_id, run_id=next(run_ids)
            )
        self.sample.reply(
            self.sample.run("customers", run_id=next(run_ids)),
            page([]),
            page_no=2**31 - 1,
        )
        responses = self.sample.responses
        for response, response_id in zip(
            responses, self.chance.sample(range(-500, 10_000), len(responses))
        ):
            response["response_id"] = response_id
        responses += [
            *self.chance.sample(responses, 80),
            *[responses[0]] * (len(responses) // 2),
        ]
        self.chance.shuffle(responses)
        self.sample.lines = [
            self.order_line(line_id)
            for line_id in self.chance.sample(range(-50, 1000), 300)
        ]
        return self.sample

    def sometimes(self, probability):
        return self.chance.random() < probability

    def add_run(self, report, run_id):
        # Use few distinct timestamps to force ties. Some fall in a daylight saving time gap.
        days = self.pick([0, 3, 6, 7, 13, 14, 20])
        seconds = self.pick([0, 0, 0.6])
        requested_at = START + datetime.timedelta(days=days, hours=2, seconds=seconds)
        request = self.sample.run(
            report,
            run_id=run_id,
            at=requested_at,
            tenant_id=self.pick([1, 1, 1, 2, 2, 3, -4, self.chance.randint(10, 30)]),
            subsidiary=self.pick([None, "", "2", "2", "2", "0", "02", " 2", "a/b=ñ"]),
        )
        num_pages = (
            self.chance.randint(1, 3) if HANDLING_BY_REPORT[report] == "paged" else 1
        )
        for page_no in range(
            1, num_pages + 1 + (num_pages > 1 and self.sometimes(0.3))
        ):
            for _ in range(self.pick([0, *[1] * 15, 2, 2, 3])):
                self.add_attempt(request, page_no, num_pages)

    def add_attempt(self, request, page_no, num_pages):
        body = self.document(request["report"], page_no, num_pages)
        if self.sometimes(0.12):
            body = self.pick(MALFORMED_BODIES + EDGE_CASE_DOCUMENTS * 2)
        self.sample.reply(
            request,
            body,
            after=self.pick([1, 1, 2, 3, 600, 600.001, 90_000]),
            page_no=page_no,
            subsidiary=None if request["run_id"] % 10 == 0 else request["subsidiary"],
            status=(
                self.pick([None, 199, 204, 299, 300, 429, 429, 500])
                if self.sometimes(0.08)
                else 200
            ),
            transport_error=self.pick(["reset", ""]) if self.sometimes(0.02) else None,
            elapsed_ms=self.pick([*EDGE_CASE_DURATIONS, self.chance.randint(1, 5000)]),
        )

    def document(self, report, page_no, num_pages):
        handling = HANDLING_BY_REPORT[report]
        records = [self.record(report) for _ in range(self.pick([0, 1, 3, 5, 8]))]
        data = f"[{','.join(records)}]"
        if self.sometimes(0.1):
            data = self.pick([*FALSY, *TRUTHY, self.record(report)])
        if report not in FIELDS:
            if self.sometimes(0.15):
                return self.object(
                    [("data", self.pick(FALSY + TRUTHY)), ("periods", data)]
                )
            data = self.object([("periods", data)])
        elif handling == "single_row" and self.sometimes(0.8):
            data = self.record(report)
        if self.sometimes(
            {"unchanged": 0.9, "data_or_self": 0.3, "matrix": 0.2}.get(handling, 0.03)
        ):
            return data
        success = self.pick(FALSY) if self.sometimes(0.08) else "true"
        members = [("success", success), ("count", self.claim(len(records)))]
        if handling == "paged":
            members += [
                ("chunk", self.claim(page_no)),
                ("totalRecords", self.claim(len(records))),
            ]
            members += [("totalChunks", self.claim(num_pages))]
            members += [
                ("hasNextChunk", self.pick(TRUTHY if page_no < num_pages else FALSY))
            ]
        return (
            self.pick(["", "\n", " \t"])
            + self.object([*members, ("data", data)])
            + self.pick(["", "\r\n"])
        )

    def claim(self, actual):
        variants = [f"{actual}.0", f"{actual}e0", f"{actual}.5", f'"{actual}"']
        edge_cases = [*variants, "null", "true", "[1]", "9", "3000000000", "1e30", "-1"]
        return self.pick(edge_cases) if self.sometimes(0.3) else str(actual)

    def object(self, members):
        """Serialize a JSON object, randomly dropping members, duplicating a key, escaping keys or adding newlines."""
        members = [member for member in members if not self.sometimes(0.02)]
        if members and self.sometimes(0.1):
            members.insert(0, (self.pick(members)[0], self.pick(EDGE_CASE_VALUES)))
        escaped = self.sometimes(0.2)
        separator = self.pick([",", ",", ",\r\n  "])
        return (
            "{"
            + separator.join(
                f"{json.dumps(key, ensure_ascii=escaped)}:{value}"
                for key, value in members
            )
            + "}"
        )

    def record(self, report):
        if self.sometimes(0.02):
            return self.pick(["null", "0", '"x"', "[]", "{}", "false"])
        if report not in FIELDS:
            weeks = [
                self.pick(EDGE_CASE_WEEKS if self.sometimes(0.15) else WEEKS)
                for _ in range(self.pick([1, 1, 1, 3]))
            ]
            return self.object([(week, self.figures()) for week in weeks])
        members = [
            (label, self.value(name, field_type))
            for label, name, field_type in FIELDS[report]
        ]
        if self.sometimes(0.1):
            members.append(
                (
                    self.pick(["Region", "nombre", "", "a.b"]),
                    self.pick(EDGE_CASE_VALUES),
                )
            )
        if report == "purchase_orders":
            weeks = [
                (
                    self.pick(EDGE_CASE_VALUES)
                    if self.sometimes(0.2)
                    else json.dumps(self.pick(WEEKS))
                )
                for _ in range(4)
            ]
            entries = [
                self.object(
                    [("Semana", week), ("Importe", self.value("amount", "decimal"))]
                )
                for week in weeks
            ]
            members.append(
                (
                    "Semanas",
                    self.pick([f"[{','.join(entries)},null]"] * 5 + entries[:1]),
                )
            )
        return self.object(members)

    def figures(self):
        if self.sometimes(0.04):
            return self.pick(["null", "5", '"x"', "[]", "{}", "false"])
        choices = AMOUNTS * 20 + FALSY * 4 + ['"12.5"', "true", "[]"]
        metrics = ("accountsReceivable", "salesOrders", "totalInflow")
        return self.object([(name, self.pick(choices)) for name in metrics])

    def value(self, name, field_type):
        if self.sometimes(0.15):
            return self.pick(EDGE_CASE_VALUES)
        if field_type == "decimal":
            return self.pick(["10", "10", "10", "10.005", '"20"', "-2.5"])
        if field_type == "date":
            age = datetime.timedelta(days=self.pick([-20, 10, 11, 40, 41, 70, 71, 400]))
            return json.dumps(str(START.date() - age))
        if field_type == "flag":
            return self.pick(['"true"', '"true"', '"false"'])
        if name == "stage":
            return self.pick(['"Ganada"', '"Perdida"', '"Abierta"'])
        is_identifier = name.lower().endswith(("id", "_no", "_ref", "item"))
        return json.dumps(
            str(self.chance.randint(1, 8))
            if is_identifier
            else self.pick(["Norte"] * 5 + ["norte"])
        )

    def order_line(self, line_id):
        texts = [None, "", *EDGE_CASE_TEXTS]
        return {
            "line_id": line_id,
            "tenant_id": self.pick([1, 1, 1, 2, -4]),
            "subsidiary": self.pick([None, "", "2", "2", "2", "02", "0"]),
            "doc_no": self.pick(texts),
            "doc_date": self.pick(
                [None, datetime.date(2025, 12, 31), datetime.date(2026, 1, 1)]
            ),
            "sales_region": self.pick(texts),
            "item": self.pick(texts),
            "quantity": self.pick([None, 0, -1, 2**31 - 1]),
            "amount": self.pick([*EDGE_CASE_DOUBLES, *map(float, AMOUNTS)]),
            "billed": self.pick([None, "true", "true", "TRUE", "T", " true", "false"]),
            "memo": self.pick([*texts, "long " * 8000]),
        }
