"""Generate small input tables with many edge cases. All data is synthetic, including the corrupt values.

Each column samples from a few typical values, so that keys often collide, and occasionally from edge cases.
"""

import random
from collections.abc import Sequence
from decimal import Decimal

from slotstar.sources import tables as inputs
from tests.workbook_builder import build_workbook

NAN, INFINITY = float("nan"), float("inf")

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "#hidden",
    "NA",
    "null",
    "a\nb",
    'say "hi", ok',
    "é",
    "�",
    "\U0001f600",
]
EDGE_CASE_TOKENS = (
    "M|M1|M2|m2|M3|m3|MX|M\n|M\U0001f600|MXX|M 1A|M m2|M M3|B1|b2|B3|B4|B5|B1 B3|MOD4|mod04|MOD004|MOD9|MOD09|MOD10|"
    "MOD010|MOD011|MOD12|MOD13|MOD016|MOD17|MOD0|MOD07\t| MOD07|MOD07 M|"
).split("|")
EDGE_CASE_KEYS = [
    *(
        "#SPLUS12345",
        "410000002/410000003",
        "0410000001",
        "410000001-1A",
        "410000004 410000005 410000006",
        "123",
    ),
    *(
        "10000000",
        "10000001",
        "010000000",
        "000",
        "9" * 24,
        "n.v.t.",
        "",
        "٤١٠٠٠٠٠٠١",
        "410000006_410000007",
    ),
]
EDGE_CASE_EXPORT_DATES = [
    *(
        "29-2-2015",
        "29-2-2016",
        "31-4-2015 00:00",
        "2016-1-1",
        "2015-13-01",
        "0-1-2015",
        "1-1-0000",
        "3-2-15",
        "",
    ),
    *(
        " 3-2-2015",
        "3-2-2015\n",
        "2015-02-03T00:00",
        "3/2/2015",
        "#3-2-2015",
        "٣-2-2015",
        "003-2-2015",
        "5-10-1582",
    ),
]
EDGE_CASE_CLOCK_TIMES = [
    *(
        "8:45:00",
        "0:00:00",
        "2:30:00",
        "23:59:59",
        "15:00:01",
        "24:00:00",
        "08:60:00",
        "08:45:60",
        "8:5:00",
        "08:45",
    ),
    *("008:45:00", " 08:45:00", "08:45:00\n", "noon", "#08:45:00", ""),
]
EDGE_CASE_SALES_DATES = [
    *(
        "29/2/2011",
        "2/29/2012",
        "13/13/2010",
        "01-01-68",
        "01-01-69",
        "1/1/00",
        "1/1/0000",
        "1/2-2010",
        "0/1/2010",
    ),
    *(
        "1/1/201",
        "001/1/2010",
        " 1/1/2010",
        "1/1/2010 ",
        "1/1/2010\n",
        "2010-01-01",
        "1.1.2010",
        "pending",
        "",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        "1,204.50",
        "-1,2,3",
        "0.005",
        "-0.005",
        "0,125",
        "2.675",
        " 7 ",
        "\t7",
        "7\n",
        "+7",
        "1e3",
        ".5",
        "5.",
        "1.2.3",
    ),
    *(
        "-",
        "",
        "n/a",
        "007",
        "-0",
        "9999999999999999.99",
        "9999999999999999.995",
        "1" + "0" * 16,
        "9" * 45,
        "٧",
    ),
]


class _EdgeCaseSampler(random.Random):
    def pick(
        self,
        typical_values: Sequence,
        edge_cases: Sequence = EDGE_CASE_TEXTS,
        odd_share: float = 0.12,
    ):
        if self.random() >= odd_share:
            return self.choice(typical_values)
        return None if self.random() < 0.25 else self.choice(edge_cases)

    def amount(self) -> Decimal | None:
        return self.pick(
            [Decimal(self.randrange(-500, 90_000)) / 100],
            [Decimal(0), Decimal("9999999999999999.99")],
        )

    def numbered(self, rows: list[dict], id_column: str) -> list[dict]:
        """Duplicate some rows, then assign every row a unique, non-contiguous ID in random order."""
        rows = rows + self.choices(rows, k=len(rows) // 4)
        row_ids = self.sample(range(-(2**40), 2**61), len(rows))
        return [{**row, id_column: row_id} for row, row_id in zip(rows, row_ids)]


def _generate_export_line(rng: _EdgeCaseSampler) -> dict:
    programme = rng.pick(
        ["AB", "AB", "CD", f"P{rng.randrange(14)}"],
        ["ab", "", "#AB", "�", "\U0001f600"],
        0.05,
    )
    name = f"{programme} {rng.pick(['MOD07', 'M 1A'], EDGE_CASE_TOKENS, 0.2)} {rng.choice(['Signals/HC01', 'Ethics/WC02'])}"
    host_keys = ["410000001", "410000002", "410000008"]
    dates = [f"{day}-2-2015 00:00" for day in range(2, 8)]
    dates += ["2015-03-29 00:00:00", "2014-12-31", "2016-01-01 00:00:00"]
    return {
        "export_year": rng.choice(["2013-2014", "2014-2015", "", "odd/label=*"]),
        "activity_name": rng.pick(
            [name], ["MOD07", "AB MOD07", "MOD07 Signals", *EDGE_CASE_TEXTS], 0.04
        ),
        "description": rng.pick(["Signals"], [*EDGE_CASE_TEXTS, "long " * 2000]),
        "hostkey_1": rng.pick(host_keys, EDGE_CASE_KEYS, 0.25),
        "hostkey_2": rng.pick(["#SPLUS0EEE1E"] * 3 + ["410000001"], EDGE_CASE_KEYS[:3]),
        "activity_type": rng.pick(["HC", "WC", "PRA"], ["hc", "HC ", *EDGE_CASE_TEXTS]),
        "activity_date": rng.pick(dates, EDGE_CASE_EXPORT_DATES),
        "time_from": rng.pick(
            ["08:45:00", "10:45:00", "12:30:00", "13:45:00", "15:45:00"],
            EDGE_CASE_CLOCK_TIMES,
        ),
        "time_to": rng.pick(
            ["10:30:00", "12:30:00", "15:30:00", "16:54:00", "17:30:00"],
            EDGE_CASE_CLOCK_TIMES,
        ),
        "group_size": rng.pick(
            ["30", "5"],
            ["0", "007", "999999999", "1000000000", "-5", " 5", "5.0", "ca. 20"],
        ),
        "room": rng.pick(
            ["NH 101", "NH 102", "ZZ NH 101", "CR 1"],
            ["ZZ ", "ZZ ZZ 1", "AZZ B", "zz NH", *EDGE_CASE_TEXTS],
        ),
    }


def _generate_college_row(rng: _EdgeCaseSampler) -> dict:
    edge_case_fractions = [
        0.0,
        1.0,
        -0.01,
        1.01,
        NAN,
        INFINITY,
        0.5763888888888888,
        0.74999999,
        0.015625,
        1e300,
    ]
    return {
        "date_serial": rng.pick(
            [*range(42037, 42043), 42092, 42370],
            [0, -1, 1, 100_000, 100_001, 2**31 - 1],
        ),
        "start_fraction": rng.pick(
            [hour / 24 for hour in (8.5, 10, 12, 14, 18)], edge_case_fractions
        ),
        "end_fraction": rng.pick(
            [hour / 24 for hour in (10, 12, 16.5, 18, 21)], edge_case_fractions
        ),
        "school_year": rng.pick(["2014-2015"], odd_share=0.04),
        "calendar_week": rng.pick([6], [0, -1, 53], 0.04),
        "activity": rng.pick(["L", "P"]),
        "class_code": rng.pick(
            ["EA1VA", "EA1DA", "EB2V", "EV123"],
            ["V", "ea1va", "EA1VA  ", *EDGE_CASE_TEXTS],
        ),
        "educ_code": rng.pick(["EA", "EA", "EB", f"E{rng.randrange(14)}"]),
        "course_code": rng.pick(["C.1", "C.2"]),
        "teacher_name": rng.pick(["Alder, A.", "Birch, B.", "Cedar, C."]),
        "academy": rng.pick(["North"], odd_share=0.03),
        "place": rng.pick(["Town"], odd_share=0.03),
        "room": rng.pick(["B3.24"]),
        "remarks": rng.pick([None]),
    }


def _generate_course_teacher(rng: _EdgeCaseSampler) -> tuple:
    course = rng.pick(
        ["410000001", "410000002"],
        ["00410000008", "410000001 ", "0", "123", "9" * 24, "", "none"],
        0.4,
    )
    return (
        rng.pick([2014, 2015], [2016, 0]),
        course,
        rng.pick(["Signals"]),
        rng.pick(["T1", "T2", "T3"]),
    )


def _generate_wholesale_line(rng: _EdgeCaseSampler) -> dict:
    return {
        "order_id": rng.randrange(60),
        "order_date_day": rng.pick(
            ["1/3/1997", "11-26-97", "12/31/2002"], EDGE_CASE_SALES_DATES, 0.4
        ),
        "customer_name": rng.pick(["Acme", "acme", "Acme "], odd_share=0.3),
        "customer_country": rng.pick(["Northia", "Southia"]),
        "product_name": rng.pick(["Tea", "Jam"], [*EDGE_CASE_TEXTS, "x" * 40_000], 0.3),
        "product_category": rng.pick(["Drinks", "Spreads"]),
        "order_price_total": rng.amount(),
        "product_order_price_total": rng.amount(),
    }


def _generate_store_line(rng: _EdgeCaseSampler) -> dict:
    return {
        "order_id": rng.choice([7, rng.randrange(150)]),
        "order_date": rng.pick(["30/12/2010", "01-01-11"], EDGE_CASE_SALES_DATES, 0.3),
        "ship_date": rng.pick(
            ["1/1/2011", "02-01-11", "4/1/2011"], EDGE_CASE_SALES_DATES
        ),
        "order_quantity": rng.pick([1, 20], [0, -3]),
        "sales_amount": rng.amount(),
        "unit_price": rng.amount(),
        "profit": rng.pick(
            [f"{rng.uniform(-2000, 2000):,.2f}"], EDGE_CASE_NUMBERS, 0.4
        ),
        "discount": rng.pick(["0,04"], EDGE_CASE_NUMBERS, 0.4),
        "shipping_cost": rng.pick(["13,49"], EDGE_CASE_NUMBERS),
        "product_base_margin": rng.pick(["0,8"], EDGE_CASE_NUMBERS),
        "customer_name": rng.pick(["Ann", "Bob", "Cy"], odd_share=0.3),
        "province": rng.pick(["East", "West"]),
        "sales_region": rng.pick(["Lakes"]),
        "customer_segment": rng.pick(["Trade"]),
        "product_name": rng.pick(["Desk", "Lamp"]),
        "product_category": rng.pick(["Furnishing"]),
        "product_subcategory": rng.pick(["Desks", "Lamps"]),
    }


def _generate_exam(rng: _EdgeCaseSampler) -> dict:
    age = float(rng.randrange(18, 90))
    bmi = rng.uniform(17, 40)
    sex = rng.pick(["female", "male"], ["Male", ""])
    chol = 2 + 0.03 * age + 0.08 * bmi + 0.4 * (sex == "male") + rng.gauss(0, 0.8)
    non_finite_values = [NAN, INFINITY, -INFINITY]
    return {
        "chol": rng.pick([round(chol, 1)], non_finite_values, 0.05),
        "age": rng.pick([age], non_finite_values, 0.05),
        "bmi": rng.pick([bmi], non_finite_values, 0.05),
        "sex": sex,
        "alcohol": rng.pick(["none", "moderate", "heavy"], ["�", "\U0001f600", "it's"]),
    }


def _generate_birth(rng: _EdgeCaseSampler) -> dict:
    parity = rng.pick([1, 2, 3], [0, -1], 0.05)
    urban = rng.pick(["city", "town", "rural"], ["City", "", "o'clock"])
    is_home_birth = rng.random() < 0.2 + 0.3 * ((parity or 0) > 1) + 0.3 * (
        urban == "rural"
    )
    non_home_label = rng.pick(
        ["hospital"],
        ["First line child birth, at home", "first line child birth, at home "],
    )
    return {
        "urban": urban,
        "child_birth": (
            "first line child birth, at home" if is_home_birth else non_home_label
        ),
        "age_cat": rng.pick(["25-29", "30-34", "35 plus"], ["�", "\U0001f600"]),
        "parity": parity,
        "etnicity": rng.pick(["Dutch", "Other"], ["dutch", "Dutch "]),
    }


def _generate_text_file(
    rng: _EdgeCaseSampler,
    separator: str,
    typical_values: Sequence[str],
    edge_cases: Sequence[str],
) -> bytes:
    def format_field(value: str) -> str:
        needs_quotes = any(char in value for char in f'{separator}"\r\n')
        return (
            '"' + value.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.2
            else value
        )

    def generate_record() -> str:
        csv_edge_cases = ["", "NA", " NA", "#7", "é\x85ÿ", 'a;b,"c"', "a\r\nb\r", '"']
        values = [
            rng.pick([value], [*edge_cases, *csv_edge_cases])
            for value in typical_values
        ]
        values = rng.pick([values], [values[:-1], [*values, ""], [], [" "]]) or []
        return separator.join(format_field(value or "") for value in values)

    line_ending = rng.choice(["\r\n", "\n", "\r"])
    lines = [
        separator.join(['"Host\nkey"'] * 2),
        *(generate_record() for _ in range(rng.choice([0, 5, 60]))),
    ]
    return (
        rng.choice(["", line_ending])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    ).encode("latin-1", "replace")


def _generate_export_files(rng: _EdgeCaseSampler) -> list[dict]:
    edge_case_ids = ["0007", "9" * 18, "9" * 19, "-7", " 7", "seven"]
    sale_fields = [
        "50001",
        "1/3/1997",
        "Acme",
        "Northia",
        "Tea",
        "Drinks",
        "70.5",
        "-25.50",
    ]
    layouts = {
        "activities": (
            ",",
            [
                "AB MOD07 x",
                "x",
                "1",
                "2",
                "HC",
                "3-2-2015",
                "8:45:00",
                "9:30:00",
                "9",
                "NH 1",
            ],
            [],
        ),
        "wholesale": (
            ";",
            sale_fields,
            [*edge_case_ids, *EDGE_CASE_NUMBERS, *EDGE_CASE_SALES_DATES],
        ),
        "returns": (";", ["7", "Returned"], edge_case_ids),
        "other": (";", ["7", "Returned"], []),
    }
    contents = [
        (kind, _generate_text_file(rng, *layout))
        for kind, layout in layouts.items()
        for _ in range(8)
    ]
    contents += [*contents[::5], *((kind, b"") for kind in layouts)]
    rng.shuffle(contents)
    return _build_file_rows(contents, "csv")


def _generate_workbook_files() -> list[dict]:
    teachers_xlsx = build_workbook(
        {
            1: ["Banner"],
            4: ["Year", "Course"],
            5: [2017, 410000001, "Signals", "T1", "Alder"],
        }
    )
    college_xlsx = build_workbook(
        {1: ["CLASS", "DATE"], 2: ["EA1VA", 42038], 4: ["EA1VA", 42038]},
        share_text=False,
    )
    contents = [
        *(
            ("teachers", content)
            for content in (
                teachers_xlsx,
                teachers_xlsx,
                teachers_xlsx[:200],
                b"",
                build_workbook({}),
            )
        ),
        *(("college", content) for content in (college_xlsx, b"not a workbook")),
        ("other", college_xlsx),
    ]
    return _build_file_rows(contents, "xlsx")


def _build_file_rows(contents: list[tuple[str, bytes]], extension: str) -> list[dict]:
    return [
        {"file_name": f"{index}.{extension}", "kind": kind, "file_bytes": content}
        for index, (kind, content) in enumerate(contents)
    ]


def tables(seed: int = 1) -> dict[inputs.Table, list[dict]]:
    """Generate the rows for every input table."""
    rng = _EdgeCaseSampler(seed)
    english_columns = (
        "collegeyear",
        "course",
        "coursename",
        "teachernr",
        "teacher_lastname",
    )
    dutch_columns = ("collegejaar", "cursus", "cursusnaam", "medewerker")
    programmes = [
        ("AB", "B Zoology"),
        ("AB", "B Art"),
        ("AB", None),
        ("CD", "B"),
        ("P1", None),
    ]
    programmes += [(None, "M Lost"), ("X", "M Unused")]
    sessionless_export = {"export_year": "2099-2100"}
    return {
        inputs.UNI_ACTIVITIES: rng.numbered(
            [sessionless_export, *(_generate_export_line(rng) for _ in range(2500))],
            "line_no",
        ),
        inputs.UNI_PROGRAMMES: [
            {"abbreviation": abbreviation, "full_name": full_name}
            for abbreviation, full_name in programmes * 2
        ],
        inputs.COURSE_TEACHERS_EN: [
            dict(
                zip(
                    english_columns,
                    (
                        *_generate_course_teacher(rng),
                        rng.pick(["Alder", "Birch", "Docent"], ["docent", ""], 0.3),
                    ),
                )
            )
            for _ in range(60)
        ],
        inputs.COURSE_TEACHERS_NL: [
            dict(zip(dutch_columns, _generate_course_teacher(rng))) for _ in range(30)
        ],
        inputs.COLLEGE_ACTIVITIES: rng.numbered(
            [_generate_college_row(rng) for _ in range(1200)], "line_no"
        ),
        inputs.WHOLESALE_LINES: [_generate_wholesale_line(rng) for _ in range(200)] * 2,
        inputs.STORE_ORDER_LINES: rng.numbered(
            [_generate_store_line(rng) for _ in range(400)], "row_id"
        ),
        inputs.STORE_RETURNS: [
            {
                "order_id": rng.choice([7, rng.randrange(200)]),
                "status": rng.pick(["Returned"], ["Lost", "returned"], 0.4),
            }
            for _ in range(120)
        ],
        inputs.CHOLESTEROL_EXAMS: rng.numbered(
            [_generate_exam(rng) for _ in range(400)], "exam_id"
        ),
        inputs.BIRTHS: rng.numbered(
            [_generate_birth(rng) for _ in range(1200)], "birth_id"
        ),
        inputs.EXPORT_FILES: _generate_export_files(rng),
        inputs.WORKBOOK_FILES: _generate_workbook_files(),
    }
