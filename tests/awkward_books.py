"""Edge-case rows for every table. All names, text values and malformed lines are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from grandlivre.schemas import LINE_COLUMNS
from tests.helpers import line

EDGE_CASE_TEXTS = [
    "",
    " ",
    "&",
    " & ",
    "A & B",
    "007",
    "nan",
    "NULL",
    "a nan  NaT b",
    "²½",
    "٣٤٥ caisse",
    "55 bank charges",
    "12MK3",
    "MK0638 working repas",
    "af 17",
    "-- évaluation à l’hôtel, ça",
    "Straße ﬁne",
    "e\N{COMBINING ACUTE ACCENT}te\N{COMBINING ACUTE ACCENT}",
    "\N{NO-BREAK SPACE}\tpadded  ",
    'pipe | "quote" \\ slash, comma',
    '"',
    "two\nlines\r\nand\rmore\n",
    "#first",
    "WINTER\rWk🏺 AUTUMN\n",
    "倉庫の東",
    "OLD run ink END " * 300,
]
MAX_AMOUNT = "9999999999999999.99"
FOREIGN_CURRENCY = {"doc_currency": "XTS", "local_currency": "EUR"}

POSTED = [
    *[
        line(
            10 + i, "1.00", text=text, header_text=text, reference=text, assignment=text
        )
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ],
    *[
        line(50 + i, "-1.00", doc_type=text, text=None)
        for i, text in enumerate(EDGE_CASE_TEXTS[:6])
    ],
    *[
        {**line(60 + i, offset_acct=1), column: None}
        for i, column in enumerate(LINE_COLUMNS)
    ],
    {**dict.fromkeys(LINE_COLUMNS), "amount": Decimal("3.00")},
    dict.fromkeys(LINE_COLUMNS),
    *[line(80, "0.00", doc_type="#1")] * 3,
    *[
        line(81, MAX_AMOUNT, gl_account=601),
        line(81, MAX_AMOUNT, gl_account=601),
        line(82, f"-{MAX_AMOUNT}"),
    ],
    *[line(90 + vendor, offset_acct=vendor, text=None) for vendor in range(1, 9)],
    # Corrections: a cycle with an incoming edge, a chain, a self-reference and a zero-padded number.
    *[
        line(doc, reference=reference)
        for doc, reference in [(100, "101"), (101, "100"), (102, "101")]
    ],
    *[line(doc, reference=str(doc - 1)) for doc in range(104, 120)],
    *[line(121, reference="121"), line(122, reference="0121")],
    # Near-duplicate invoices 30 and 31 days apart, and a payment that settles one and a half of them.
    *[
        line(doc, "7.00", offset_acct=9, reference=reference, posting_date=posting_date)
        for doc, reference, posting_date in [
            (131, "f-1", date(2019, 1, 1)),
            (130, "F 1", date(2019, 1, 31)),
            (132, "F1", date(2019, 2, 1)),
        ]
    ],
    line(133, "-10.50", offset_acct=9, posting_date=date(2018, 9, 30)),
    *[
        line(140, amount, amount_doc=Decimal(5), **FOREIGN_CURRENCY)
        for amount in ("0.00", "2.00", "4.00")
    ],
    *[
        line(141, posting_date=posting_date)
        for posting_date in (date(1900, 1, 1), date(9999, 12, 31))
    ],
]
PARKED = [
    line(None),
    line(10, "2.00", gl_account=None),
    line(83),
    line(83, None),
    line(7, None),
]

_EXPORT_LINE = '81.0\tGJ\t\t15032019\t29022020\t\t600\t\t \t"x\t-1.5\tA'
RAW_LINES = [
    _EXPORT_LINE,
    _EXPORT_LINE,
    f"\N{BYTE ORDER MARK}{_EXPORT_LINE}",
    f"\N{BYTE ORDER MARK}\N{BYTE ORDER MARK}{_EXPORT_LINE}",
    "\t" * 11,
    "\N{BYTE ORDER MARK}",
    "** end",
    " ",
    _EXPORT_LINE.replace("29022020", "29022019"),
    _EXPORT_LINE.replace("15032019", "15031899"),
    _EXPORT_LINE.replace("-1.5", "1.5\n"),
    _EXPORT_LINE.replace("600", "9" * 19),
]

_MAP_ROWS = {
    "account_map": [
        (600, 6, "Old"),
        (600, 61, "&"),
        (601, 7, "Gone"),
        (601, None, None),
        (None,),
    ],
    "header_map": [
        ("", "GJ"),
        ("nan", "&"),
        ("NULL", None),
        (None, "Orphan"),
        ("Straße fin", "X"),
    ],
    "code_map": [("", "Vide"), ("007", "42"), ("42", "Straße")],
    "vendor_map": [
        *[
            (1, "Aube"),
            (1, "&"),
            (2, "&"),
            (3, ""),
            (4, 'Pont | "Neuf"'),
            (5, "pont-neuf"),
        ],
        *[
            (6, "Gone"),
            (6, None),
            (7, "Pönt Neuß"),
            (9, "AB"),
            (10, "É"),
            (None, "Nobody"),
        ],
    ],
}
ROWS = {
    "gl_posted": POSTED,
    "gl_parked": PARKED,
    "opening_balances": [
        (600, Decimal(5)),
        (600, Decimal(-7)),
        (None, Decimal(1)),
        (602, None),
    ],
    "gl_export_lines": [
        (10**9 + i, "odd.txt", raw_line) for i, raw_line in enumerate(RAW_LINES)
    ],
    "documents": [(10**9 + i, text) for i, text in enumerate([*EDGE_CASE_TEXTS, None])],
    **{
        name: [(10**9 + i, *row) for i, row in enumerate(rows)][::-1]
        for name, rows in _MAP_ROWS.items()
    },
}
