"""Generate a small dataset of edge cases. All data, including the corrupted records, is synthetic.

Rows are sampled from short lists of edge-case values to cover combinations of ties, duplicates, nulls and
boundary values. The data is skewed towards one customer, one product and one duplicated order line.
"""

import random
from datetime import datetime, timedelta

from tests.support import make_order_line, write_tables

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
UTF_16_SORT_MISMATCH_CHARS = "\N{FULLWIDTH TILDE}\N{TEACUP WITHOUT HANDLE}"

COUNTRIES = [
    *["United Kingdom"] * 4,
    *[
        "united kingdom\t",
        "Germany",
        f"{NBSP}GERMANY{WIDE_SPACE}",
        "France",
        "USA",
        "usa",
        "Türkiye",
    ],
    *["X", "", " ", "L" * 50, "L" * 51, None],
]
CODES = [
    *["A"] * 5,
    "a ",
    "B",
    "B",
    "C",
    "D|E",
    "F",
    "G",
    *UTF_16_SORT_MISMATCH_CHARS,
    " ",
    None,
]
NAMES = [
    *["MUG"] * 4,
    f"mug{NBSP}",
    'Tin, 7"',
    "café\\n",
    "木製\nspoon",
    "",
    "\t",
    None,
]
PRICES = [
    *["2.5"] * 6,
    "0.005",
    "1.005",
    "0.25",
    "0.2501",
    "25",
    "24.9999",
    "0",
    "-1.005",
    None,
]
QUANTITIES = [1, 1, 1, 2, 2, 2, 3, 40_000_000_000, -1, -1, -2, -7, 0, None]

# Because of DST, the second timestamp does not exist in New York and the third is ambiguous.
TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 45),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 31, 23, 59, 59, 999_999),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
    datetime(2025, 1, 2),
]
TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 30, 60, 91, 24 * 60, 24 * 60 + 1, 7 * 24 * 60)
]
DELAYS = [timedelta(hours=hours) for hours in (1, 24, 48, 72, 72.01, 1500)]

LOAD_DATES = ["2024-02-01", "2024-03-01", "2024-03-02", "2024-06-01", "2024-09-01"]
TOTALS = [
    "10",
    "10",
    "10.004",
    "10.005",
    "-0.004",
    "-0.005",
    "1000000.004",
    "1000000.005",
    "10000000.01",
    None,
]

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
CSV_FIELDS = [
    ["1", "2", '"3"', "NA", "\\x41"],
    ["A", "B", " A", '"N/A"', "\\\\n"],
    [
        *[
            "MUG",
            "Café £",
            '"Tin, 7"""',
            '""""',
            '""',
            '"two\nlines"',
            '","',
            " ",
            "nan",
            "NaN",
            "end\\",
        ],
        *[
            "\\xe9\\t\\xZZ",
            "\\" + "u20ac",
            "\\" + "ud800",
            "\\\\x41",
            "\\x4eA",
            '7" tin',
            '"open',
            '"a"b',
            ' "a"',
        ],
        '"' + 'long ""text"", ' * 900 + '"',
    ],
    [
        *["1", "2", "3.0", '"4"'] * 5,
        "-1",
        "0",
        "",
        "1.00",
        "+1",
        " 1",
        "1 ",
        '"1\n"',
        "two",
        "9" * 19,
        "9" * 12,
    ],
    [
        *["3/10/2024 2:30", "03/01/2024 09:05", "2024-02-29 23:59:59", "NULL"] * 5,
        *[
            "2/30/2024 1:00",
            "2023-02-29 00:00:00",
            "1/1/2024 24:00",
            "1/1/24 1:00",
            "2024-01-01",
            "1/1/2024 1:5",
        ],
    ],
    [
        *["2.5", "1.005", "3", "0.0001"] * 5,
        "0",
        "-2",
        "N/A",
        ".5",
        "5.",
        "1.00001",
        "1e3",
        "9" * 15,
    ],
    [*["1", "2.0", "3", "-4"] * 5, "", "NaN", "1.5", "x"],
    [
        "United Kingdom",
        "united kingdom",
        "France",
        '"Korea, Republic of"',
        "USA\\xa0",
        "USA",
        "NA",
        "",
    ],
]


def write_edge_case_tables(data_dir, seed=1):
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        order_lines=generate_edge_case_lines(seed),
        order_csv=_generate_csv_records(rng),
        legacy_lines=_generate_legacy_lines(rng),
        customer_loads=_generate_customer_loads(rng),
        product_loads=_generate_product_loads(rng),
        country_tiers=[
            ("United Kingdom", "Anchor", "Isles"),
            ("Germany", "Steady", "Continent"),
            ("GERMANY ", "Trial", 'Other "side", east'),
            ("USA", "Growth", "NA"),
            ("Türkiye", "Steady", "Continent"),
            ("Fiji", "", " Pacific"),
        ],
    )


def generate_edge_case_lines(seed=1):
    rng, rows = random.Random(seed), []
    for _ in range(1500):
        sold_at = rng.choice(TIMESTAMPS) + rng.choice(TIME_OFFSETS)
        stock_code = rng.choice(CODES)
        rows.append(
            make_order_line(
                invoice_no=rng.choice(
                    [None, "hot", *map(str, range(rng.randrange(60)))]
                ),
                stock_code=stock_code,
                description=(
                    rng.choice(NAMES)
                    if stock_code in ("A", "B", None)
                    else f"{stock_code} item"
                ),
                quantity=rng.choice(QUANTITIES),
                invoice_date=sold_at if rng.random() < 0.95 else None,
                unit_price=rng.choice(PRICES),
                customer_id=rng.choice(
                    [None, 7, 7, 7, -1, rng.randrange(5), *rng.sample(range(200), 3)]
                ),
                country=rng.choice(COUNTRIES),
                source_file=rng.choice(["a.csv", "a.csv", "a.csv", "A.csv", "b.csv"]),
                landed_at=sold_at + rng.choice(DELAYS),
            )
        )
    rows += (
        [make_order_line(customer_id=7)] * 300
        + [make_order_line(customer_id=7, quantity=-1)] * 2
        + rng.sample(rows, 100)
    )
    rows.append(make_order_line(quantity=None, source_file="without sales.csv"))
    rng.shuffle(rows)
    return rows


def _generate_csv_records(rng):
    def generate_records(count):
        return [
            ",".join(rng.choice(values) for values in CSV_FIELDS) for _ in range(count)
        ]

    files = {
        "usual.csv": [
            HEADER,
            *generate_records(400),
            HEADER,
            "",
            "1,2,3",
            ",,,,,,,",
            generate_records(1)[0] + ",extra",
        ],
        "quoted header.csv": [
            '"Quantity","a,b",NA',
            "1,2,",
            "2,x,1/1/2024 1:00",
            "3.5,,2024-01-01 01:00:00",
        ],
        "broken header.csv": ['Invoice"No,Quantity', *generate_records(5)],
        "only header.csv": [HEADER],
        "blank header.csv": ["", "12", "1/1/2024 1:00"],
    }
    numbered_records = [
        (name, *record) for name, texts in files.items() for record in enumerate(texts)
    ]
    numbered_records += [
        ("no header.csv", *record) for record in enumerate(generate_records(5), start=3)
    ]
    return [
        (name, number, text.encode("iso-8859-1"))
        for name, number, text in numbered_records
    ]


def _generate_legacy_lines(rng):
    timestamps_ns = [
        0,
        -1,
        -999,
        -1000,
        -1001,
        999,
        1_710_037_800_000_001_999,
        -(2**63) + 1,
        2**63 - 1,
        None,
    ]
    return [
        (
            "1",
            "A",
            rng.choice(NAMES),
            2,
            sold_at,
            rng.choice(PRICES),
            rng.randrange(3),
            "France",
            exported_at,
        )
        for sold_at, exported_at in zip(timestamps_ns * 2, reversed(timestamps_ns * 2))
    ]


def _generate_customer_loads(rng):
    rows = []
    for customer_id in [None, *range(60)]:
        values = None
        for load_date in LOAD_DATES:
            for _ in range(30 if customer_id == 7 else rng.choice([0, 1, 1, 1, 2, 3])):
                if values is None or rng.random() < 0.6:
                    frequency = rng.choice([1, 2, 0, 10_000, 10_001, None])
                    last_purchase = rng.choice([*TIMESTAMPS, None])
                    values = (
                        rng.choice(COUNTRIES),
                        rng.choice(TOTALS),
                        frequency,
                        last_purchase,
                    )
                rows.append((load_date, customer_id, *values))
    return [*rows, ("2024-04-01", 1, "France", "5", 1, None)]


def _generate_product_loads(rng):
    ranks = [1, 1, 1, 2, 5, 6, 0, None]
    rows = [
        (
            load_date,
            *map(
                rng.choice,
                (COUNTRIES, CODES, NAMES, ["High", None], TOTALS, [3, None], ranks),
            ),
        )
        for load_date in LOAD_DATES[1:]
        for _ in range(40)
    ]
    valid_rows = [("2024-07-01", "France", "A", "MUG", "Low", "10", 1, 1)]
    return (
        rows
        + rows[:10]
        + valid_rows * 10
        + [("2024-08-01", *valid_rows[0][1:-1], 2)] * 11
    )
