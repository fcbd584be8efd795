"""Generate random tables with low-cardinality keys, so blanks, duplicates, ties and near matches overlap.

The malformed values are intentional, synthetic test data.
"""

from __future__ import annotations

from random import Random

from takerate.sources.tables import LINE_COLUMNS, REPORT_REQUIRED_COLUMNS
from tests.building import LOGISTICS, PENALTY, RETURN, SALE, day, line, make_timestamp

BARCODES = [None, "", "01", "1", "1 ", "～", "\U0001f600", *(f"B{n}" for n in range(9))]
PRODUCTS = [None, "", "q1", " Q1", *(f"Q{n}" for n in (1, 2, 3, 10, 11))]
LISTINGS = [None, "", "Q1", *(f"N{n}" for n in range(5))]
OPERATION_TYPES = (
    [SALE] * 9 + [RETURN, LOGISTICS] * 3 + [None, "", PENALTY, "продажа", " Возврат "]
)

EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "0",
    "-5",
    "nan",
    "inf",
    "1e999",
    "1 234,5",
    "15%",
    "12d",
    "7\n",
]
EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "05.03.2024",
    "2024-04-31",
    "2024-03",
    "2024-3-5",
    "2024-03-05\t",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    'say "hi", \\ ok',
    "two\nlines\r\nthree\r",
    "ё\U0001f600",
    "007",
]
CREATE_DATES = [
    "01.02.2023",
    "31.02.2023",
    "1.2.2023",
    "01.02.2023 ",
    "2023-02-01",
    None,
]
CARD_TIMES = [
    None,
    "",
    "2024-03-02T03:00:00Z",
    "2024-03-02T24:00:00Z",
    "2024-03-02 03:00:00",
]
PHOTO_LISTS = [
    None,
    [],
    [None],
    [{"big": None, "url": "u"}],
    [{"big": "", "url": "u"}],
    [{}],
]
PHOTO_CELLS = [
    *(None, "", " ", "[]", "junk", "null", '["big"]', '{"big":"b"}', "[{'big':'b'}]"),
    *('[{"big":"b"', '[{"big":7}]', '[{"big":null,"url":"u"}]'),
    *('[{"big":"b","url":"u"},5]', '[{"url":"u\\/1"}]'),
]


def generate_messy_rows(seed: int) -> dict[str, list]:
    """Generate rows for all six source tables, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    return {
        "operations": [
            row for n in range(940) for row in [_line(rng, n)] * choice([1] * 9 + [2])
        ],
        "barcode_map": [
            (choice(BARCODES[:-2]), choice(PRODUCTS), _random_amount(rng, "40,5"))
            for _ in range(20)
        ],
        "products": [
            (choice(PRODUCTS[:-1]), *rng.choices(EDGE_CASE_TEXTS, k=5))
            for _ in range(8)
        ],
        "cards": [
            (
                choice(LISTINGS[:-1]),
                choice(CARD_TIMES),
                choice(CARD_TIMES),
                choice(EDGE_CASE_TEXTS),
                photos,
            )
            for photos in rng.sample(PHOTO_CELLS, len(PHOTO_CELLS))
        ],
        "card_feed": [_random_card_edit(rng) for _ in range(80)],
        "sheet_rows": [
            (f"odd-{n}", *row) for n in range(14) for row in _random_workbook(rng)
        ],
    }


def _random_amount(rng: Random, *valid_values: str) -> str | None:
    return rng.choice(EDGE_CASE_NUMBERS if rng.random() < 0.15 else valid_values)


def _line(rng: Random, index: int) -> dict:
    choice, load_day = rng.choice, index // 12 - 60
    line_day = day(load_day - choice([0, 1, 1, 1, 2, 9, 31]))
    time_of_day = choice(["", "T23:30+03", " x"])
    return line(
        choice(BARCODES + ["B0"] * 8),
        choice(OPERATION_TYPES),
        choice(EDGE_CASE_DATES) if rng.random() < 0.08 else f"{line_day}{time_of_day}",
        _random_amount(rng, "100", "100,0", "1e2", " 250.50 ", "1999,99"),
        _random_amount(rng, "80", "79,5", "61.25", "12"),
        _random_amount(rng, "0", "5", "12,5"),
        rrd_id=choice(
            [None, "", str(index), str(index), str(rng.randrange(index + 1)), "7"]
        ),
        nm_id=choice(LISTINGS),
        sa_name=choice(EDGE_CASE_TEXTS),
        subject_name=choice([None, "", "Mugs", "Mugs", "Mugs", "mugs"]),
        loaded_at=make_timestamp(load_day, hour=23),
    )


def _random_card_edit(rng: Random) -> tuple:
    choice = rng.choice
    edited_at = choice(
        [
            None,
            make_timestamp(2),
            *(make_timestamp(rng.randrange(-9, 9), hour) for hour in (0, 23)),
        ]
    )
    return choice(LISTINGS), edited_at, choice(EDGE_CASE_TEXTS[:3]), choice(PHOTO_LISTS)


def _random_workbook(rng: Random) -> list[tuple]:
    choice = rng.choice
    lines = [_line(rng, rng.randrange(900)) for _ in range(25)]
    barcode_mappings = [
        {"barcode": barcode, "qr": choice(PRODUCTS)} for barcode in BARCODES
    ]
    products = [
        {"qr": choice(PRODUCTS), "create_date": create_date}
        for create_date in CREATE_DATES
    ]
    tabs = [
        _random_tab(rng, "operations", LINE_COLUMNS, lines),
        _random_tab(rng, "match", ("barcode", "qr"), barcode_mappings),
        _random_tab(rng, "products", REPORT_REQUIRED_COLUMNS["products"], products),
        _random_tab(
            rng, "cards", ("nmID", "createdAt", "updatedAt", "photos"), [{}, {}]
        ),
        choice([[], [("notes", []), ("notes", ["a"])], [("Operations", ["barcode"])]]),
    ]
    return [row for rows in rng.sample(tabs, len(tabs)) for row in rows]


def _random_tab(
    rng: Random, name: str, columns: tuple[str, ...], rows: list[dict]
) -> list[tuple]:
    """Generate a tab that may be absent or header-only, with shuffled, missing, blank or duplicate headers."""
    choice = rng.choice
    header = rng.sample(columns, len(columns) - (rng.random() < 0.2))
    header += choice([[], [], [None], [None, choice(columns)]])
    data_rows = [
        [row.get(column, choice([None, "other"])) for column in header] for row in rows
    ]
    ragged_rows = [
        choice([cells] * 5 + [cells[:2], [], [*cells, "x"], header])
        for cells in data_rows
    ]
    row_limit = choice([0, 1, None, None, None, None])
    return [(name, cells) for cells in [header, *ragged_rows][:row_limit]]
