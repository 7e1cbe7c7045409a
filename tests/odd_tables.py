"""Generate small input tables by sampling from pools of edge-case values.

All data is synthetic, including the tax IDs, the addresses, and the deliberately corrupted
text and archives.
"""

import io
import random
import unicodedata
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from claimbook.layouts import REGISTER_FIELDS

CLAIMS_DESCRIPTION = "Despesas com Eventos / Sinistros"
STATEMENT_HEADER = [
    "DATA",
    "REG_ANS",
    "CD_CONTA_CONTABIL",
    "DESCRICAO",
    "VL_SALDO_INICIAL",
    "VL_SALDO_FINAL",
]
REGISTER_HEADER = [
    name.upper() if name in ("registro_operadora", "cnpj", "uf") else name.title()
    for name in REGISTER_FIELDS
]
VALID_CNPJS = [
    "11222333000181",
    "11222333000262",
    "00123456000149",
    "00001234000153",
    "98765432000198",
]

VALID_IDS = [f"{i * 37:06d}" for i in range(1, 31)]
EDGE_CASE_IDS = [
    " 000037",
    "000074\t",
    "\xa0000111",
    "37",
    "0000037",
    "",
    " ",
    "ÿ",
    "😀",
    "Ａ",
]
CNPJS = [
    *VALID_CNPJS * 3,
    *(
        "11.222.333/0001-81",
        "123456000149",
        "123456000149.0",
        "123456000149.0.0",
        "1234000153",
        "191",
    ),
    *(
        "11222333000182",
        "00000000000000",
        "77777777777777",
        "112223330001810",
        "11222333000181x",
    ),
    *(" 11222333000181", "１１222333000181", ".0", "", " ", None, None),
]
NAMES = [
    *(
        "SAÚDE BOA LTDA",
        "Saude Boa Ltda.",
        unicodedata.normalize("NFD", "SAÚDE BOA LTDA"),
        "SAÚDE BOAS LTDA",
    ),
    *(
        "PLANOS 100% VIDA S.A.",
        "D'OESTE (.*) S/A",
        'A "B"; C',
        "DUAS\nLINHAS",
        "FIM\r\nDE\rLINHA",
        "BARRA\\",
        "A_B",
    ),
    *(
        "ASSOCIAÇÃO MÉDICA DO VALE DO RIO VERDE",
        "ASSOCIACAO MEDICA DO VALE DO RIO VERDES",
        "😀 VIDA 😀",
    ),
    *("X" * 300, '"', '""', '\\"', "#1", "null", "AB", "", " ", None, None),
]
STATES = ["SP", "SP", "RJ", "MG", "BA", "AM", "sp", "ND", "", None]
MODALITIES = ["Cooperativa", "Seguro", "Dental", "DESCONHECIDO", "", None]
LEAF_ACCOUNTS = [
    "411111011",
    "411111012",
    "411121011",
    "412111011",
    "511111011",
    "41%_11011",
    "41111101 ",
    "é11111011",
]
OTHER_ACCOUNTS = [
    "4",
    "41",
    "4111",
    "411111",
    "41111101",
    "41%",
    "9",
    "411111011 ",
    " 411111011",
    "",
]
ISO_DATES = ["2024-10-01", "2025-01-01", "2025-02-15", "2025-04-01", "2025-07-01"]
EDGE_CASE_DATES = [
    *(
        "0001-01-01",
        "1582-10-10",
        "2024-02-29",
        "2025-02-29",
        "0000-01-01",
        "2025-13-01",
        "2025-1-1",
    ),
    *(
        " 2025-01-01",
        "2025-01-01\n",
        "2025-01-01 00:00",
        "2025/04/01",
        "2025/04-01",
        "01/04/2025",
    ),
    *("31/02/2025", "01/01/0999", "٢٠٢٥-01-01", "+2025-01-01", "", None),
]
VALID_AMOUNTS = ["100,50", "100,5", "250", "7,25", "-40,00"]
EDGE_CASE_AMOUNTS = [
    *(
        "1.234,56",
        "1234,56",
        "100.50",
        "0",
        "-0,00",
        "0,004",
        "0,005",
        "-1.234,565",
        "+5",
        ",5",
        "5,",
        "\xa012,5\t",
    ),
    *(
        "9999999999999999,99",
        "9999999999999999,995",
        "1" * 40,
        "0" * 40 + "1",
        "1e3",
        "1,2,3",
        "NaN",
        "n/d",
    ),
    *("R$ 5,00", "(5,00)", "1 000", "٣", "-", ",", "", None),
]
ACCOUNT_DESCRIPTIONS = [
    *[CLAIMS_DESCRIPTION] * 6,
    *(
        CLAIMS_DESCRIPTION.upper(),
        f"\xa0{CLAIMS_DESCRIPTION}\n",
        f"{CLAIMS_DESCRIPTION} - Internações",
        f'{CLAIMS_DESCRIPTION};\r\n"outros"',
    ),
    *(
        "Despesas com Eventos/Sinistros",
        "Despesas com\xa0Eventos / Sinistros",
        "Receitas",
        "",
        " ",
        None,
    ),
]
SEARCH_TERMS = [
    *(
        None,
        "",
        " ",
        "%",
        "_",
        "%%",
        "___",
        "saúde",
        "SAUDE",
        "sa_de",
        "boa%ltda",
        "ltda%boa",
        "100%",
        "(.*)",
    ),
    *(
        "\\",
        "a_b",
        "s\nl",
        "s_l",
        "😀",
        "😀_v",
        "0001",
        "1x",
        "1X",
        ".",
        "\N{COMBINING ACUTE ACCENT}",
    ),
    *("x" * 299, "x" * 301, "x%x%y", "nobody"),
]
FILE_NAMES = [
    *(
        "1T2025.zip",
        "1t_2025.ZIP",
        "2-trimestre.zip",
        "3 t.zip",
        "4º.zip",
        "2nd.zip",
        "a&amp;b_3tri.zip",
    ),
    *(
        "2011t.zip",
        "5T2025.zip",
        "1total.zip",
        "1T2025.csv",
        "3T_4T.zip",
        "old/2T2024.zip",
        "&#52;T.zip",
    ),
]
ANCHOR_TEMPLATES = [
    *['<a href="{}">file</a>'] * 4,
    "<A class=x HREF='{}'><b>file</b></A>",
    "<a href={} >parent</a>",
    '<a\ntitle="a > href=b" data-href="no" href = "{}"></a>',
    '<a href="{}">The <i>Par</i>ent folder</a>',
    '<a title="Parent" href="{}"><img alt="Parent"></a> Parent',
    '<!-- <a href="{}">old</a> -->',
    "<script>write('<a href=\"{}\">x</a>')</script>",
    '<abbr href="{}">x</abbr><a href="">x</a><a name=top>x</a><a href>1 < 2</a>',
]


def to_csv_text(
    records: list[list[str | None]], quote_all: bool = False, line_end: str = "\n"
) -> str:
    """Format the records as semicolon-delimited CSV text."""

    def format_field(value: str | None) -> str:
        value = value or ""
        needs_quotes = quote_all or any(char in value for char in ';"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return "".join(";".join(map(format_field, record)) + line_end for record in records)


def build_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Return the bytes of a ZIP archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


class _RandomDataGenerator(random.Random):
    def mostly(
        self, common_values: list, edge_cases: list, edge_case_rate: float = 0.25
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def operator(self) -> str | None:
        return self.mostly(VALID_IDS[:1] * 15 + VALID_IDS, [*EDGE_CASE_IDS, None], 0.15)

    def balance_line(self) -> list[str | None]:
        return [
            self.mostly(ISO_DATES, EDGE_CASE_DATES),
            self.operator(),
            self.mostly(LEAF_ACCOUNTS[:3], [*OTHER_ACCOUNTS, None]),
        ]

    def amount(self) -> str | None:
        return self.mostly(VALID_AMOUNTS, EDGE_CASE_AMOUNTS, 0.35)

    def statement(self) -> list[str | None]:
        return [
            *self.balance_line(),
            self.choice(ACCOUNT_DESCRIPTIONS),
            self.amount(),
            self.amount(),
        ]

    def details(self) -> dict:
        pools = {
            "cnpj": CNPJS,
            "razao_social": NAMES,
            "uf": STATES,
            "modalidade": MODALITIES,
        }
        return {name: self.choice(pool) for name, pool in pools.items()}

    def listing(self) -> dict:
        contacts = {
            "registro_operadora": self.mostly(
                VALID_IDS[:25], [*EDGE_CASE_IDS[:3], *EDGE_CASE_IDS[5:], None]
            ),
            "endereco_eletronico": self.mostly(
                [None, ""], ["a@x.example", " A@X.example", "11222333"]
            ),
            "ddd": self.choice(["1", "12", " 12", "", None]),
            "telefone": self.choice(["23", "3", "3\t", "4", "5", "", None]),
            "data_registro_ans": self.choice(ISO_DATES),
        }
        return dict.fromkeys(REGISTER_FIELDS) | self.details() | contacts

    def page(self, hrefs: list[str]) -> str:
        return (
            "<html>"
            + "\n".join(self.choice(ANCHOR_TEMPLATES).format(href) for href in hrefs)
            + "</html>"
        )


def _generate_pages(rng: _RandomDataGenerator) -> list[tuple]:
    pages = []
    for i in range(14):
        root_url = f"https://portal.example/c{i}/"
        cross_root_url = f"https://portal.example/c{i + 1}/deep/deep"
        root_html = rng.page(
            [
                "2023",
                "2024/",
                "/2025/",
                "2025/",
                "0999/",
                "20256/",
                "deep",
                cross_root_url,
            ]
        )
        pages.append((root_url, root_url, None if i == 3 else root_html))
        for year in rng.sample(["0999", "2022", "2023", "2024", "2025"], 4):
            listing_html = rng.page(
                [*rng.choices(FILE_NAMES, k=rng.randrange(7)), root_url]
            )
            pages.append(
                (
                    f"{root_url}{year}/",
                    root_url,
                    rng.mostly([listing_html], [None, ""], 0.1),
                )
            )
        pages += [
            (root_url + "deep/" * depth, root_url, rng.page(["deep/", "deep"]))
            for depth in range(1, 6)
        ]
    return pages


def _generate_archive(rng: _RandomDataGenerator) -> bytes | None:
    records = [
        STATEMENT_HEADER,
        *(rng.statement() for _ in range(rng.randrange(1, 30))),
    ]
    text = to_csv_text(records, rng.random() < 0.5, rng.choice(["\n", "\r\n", "\n\n"]))
    valid_archives = [
        build_zip({"data.csv": text}),
        build_zip(
            {
                "notes.txt": "x",
                "sub/": "",
                "sub/DATA.CSV": "\N{BYTE ORDER MARK}" + text,
                "b.xlsx": "x",
            }
        ),
        build_zip(
            {
                "data.csv": to_csv_text(
                    [[*record[::-1], "extra"] for record in records]
                ).rstrip("\n")
            }
        ),
    ]
    edge_cases = [
        *(
            None,
            b"",
            b"<html>Not found</html>",
            valid_archives[0][:-30],
            build_zip({}),
            build_zip({"notes.txt": text}),
        ),
        build_zip({"a.xlsx": "x", "data.csv": text}),
        build_zip({"data.csv": text}, zipfile.ZIP_STORED).replace(
            b"REG_ANS", b"REG_ANZ"
        ),
        build_zip({"data.csv": (text + "ã").encode("latin-1", "replace")}),
        build_zip({"data.csv": text.replace("DESCRICAO", "Descricao")}),
        build_zip({"data.csv": text + ";" * 6}),
        build_zip(
            {"data.csv": text + f'2025-01-01;000037;41;{CLAIMS_DESCRIPTION}\n""\n \n'}
        ),
        build_zip({"data.csv": to_csv_text([record[1:5] for record in records])}),
        *(
            build_zip({"data.csv": to_csv_text(records[:1])}),
            build_zip({"data.csv": ""}),
        ),
    ]
    return rng.mostly(valid_archives, edge_cases, 0.4)


def _generate_register_file(rng: _RandomDataGenerator) -> bytes | None:
    records = [
        REGISTER_HEADER,
        *(list(rng.listing().values()) for _ in range(rng.randrange(1, 6))),
    ]
    text = to_csv_text(records, rng.random() < 0.5, rng.choice(["\n", "\r\n"]))
    edge_cases = [
        *(
            None,
            b"",
            to_csv_text(records[:1]).encode(),
            text.replace("CNPJ", "Cnpj").encode(),
        ),
        to_csv_text([record[::-1] for record in records]).encode(),
        to_csv_text(
            [[], *records, records[1][:3], [], [*records[1], "extra"]]
        ).encode(),
    ]
    return rng.mostly(
        [text.encode(), text.encode("utf-8-sig"), text.encode("latin-1", "replace")],
        edge_cases,
        0.4,
    )


def _generate_facts(rng: _RandomDataGenerator) -> list[tuple]:
    quarters = [
        date(year, month, 1) for year in (2023, 2024, 2025) for month in (1, 4, 7, 10)
    ][:-1]
    edge_case_values = ["0", "-0.01", "-5000", "0.05", "1234567.89"]
    rows = [(quarters[0], VALID_IDS[3], "41", Decimal("9999999999999999.99"))] * 2
    for reg_ans in VALID_IDS[:1] * 12 + VALID_IDS + EDGE_CASE_IDS:
        edge_case_dates = [
            date(1, 1, 1),
            date(1582, 10, 10),
            date(2024, 2, 29),
            date(2024, 12, 31),
        ]
        for day in rng.sample(quarters, rng.choice([2, 9, 10, 11, 11])) + rng.sample(
            edge_case_dates, rng.randrange(2)
        ):
            for _ in range(rng.randrange(1, 5)):
                value = rng.mostly(
                    [str(100 * day.month), str(50 * day.month)], edge_case_values, 0.1
                )
                rows.append(
                    (
                        day,
                        reg_ans,
                        rng.mostly(LEAF_ACCOUNTS, OTHER_ACCOUNTS),
                        Decimal(value),
                    )
                )
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-100, 10_000), len(rows)), rows)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, skewed so that one operator has about a third of the balances."""
    rng = _RandomDataGenerator(seed)
    pages = _generate_pages(rng)
    file_names = [
        name.replace("&amp;", "&").replace("&#52;", "4") for name in FILE_NAMES
    ]
    urls = [
        url + name
        for url, _, _ in pages
        if url[-2].isdigit()
        for name in rng.sample(file_names, 11)
    ]
    start = datetime(2025, 1, 1)
    timestamps = [
        start + timedelta(days=day, microseconds=offset)
        for day in (0, 1, 6, 7, 40)
        for offset in (-1, 0)
    ]
    return {
        "portal_pages": pages,
        "statement_archives": [(url, start, _generate_archive(rng)) for url in urls],
        "statement_lines": [
            (
                line_id,
                f"file{rng.randrange(6)}.csv",
                rng.choice(timestamps),
                *rng.statement(),
            )
            for line_id in rng.sample(range(-100, 10_000), 3000)
        ],
        "register_rows": [
            {"line_no": line_no} | rng.listing()
            for line_no in rng.sample(range(-9, 500), 90)
        ],
        "register_files": [
            (f"part{i}.csv", _generate_register_file(rng)) for i in range(40)
        ],
        "staged_expenses": [
            (
                *rng.balance_line(),
                rng.choice(CNPJS),
                rng.choice(NAMES),
                rng.choice("123"),
                "2025",
                rng.amount(),
            )
            for _ in range(1500)
        ]
        + [(), (), ("",) * 8],
        "dim_operators": [
            {"reg_ans": reg_ans} | rng.details()
            for reg_ans in VALID_IDS[:20] + VALID_IDS[23:28] + EDGE_CASE_IDS[2:]
        ],
        "fact_expenses": _generate_facts(rng),
        "search_requests": [
            (
                request_id,
                text,
                rng.mostly([None, 1, 2], [0, -1, 2**31 - 1]),
                rng.mostly([None, 1, 3, 100], [0, 101]),
            )
            for request_id, text in enumerate(SEARCH_TERMS * 4)
        ],
        "cnpj_lookups": [
            (lookup_id, rng.choice([*CNPJS, "unknown"])) for lookup_id in range(200)
        ],
        "line_filings": [
            (line_id, rng.randrange(4), rng.choice([None, 1, 2]))
            for line_id in range(-100, 10_000)
            if line_id % 50
        ],
    }
