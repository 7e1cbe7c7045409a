"""Single-process reference implementations, over lists of rows, of jobs that cannot be expressed in SQL."""

import io
import math
import re
import unicodedata
import zipfile
import zlib
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from html.parser import HTMLParser
from itertools import combinations

QUARTER_PATTERN = re.compile(
    r"(?<!\d)([1-4])[\s_-]?(t(?=\d|\b)|tri|º|st|nd|rd|th)", re.IGNORECASE
)


class _AnchorParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found, self.is_open = [], False

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.found.append({"href": dict(attrs).get("href"), "text": ""})
            self.is_open = True

    def handle_endtag(self, tag):
        self.is_open &= tag != "a"

    def handle_data(self, data):
        is_script = self.cdata_elem is not None
        if self.is_open and not is_script:
            self.found[-1]["text"] += data


def links(html: str | None) -> list[str]:
    parser = _AnchorParser()
    parser.feed(html or "")
    parser.close()
    return [
        anchor["href"]
        for anchor in parser.found
        if anchor["href"] and "Parent" not in anchor["text"]
    ]


def catalog(pages: list[dict]) -> list[tuple]:
    """Return (base_url, ano, file_name, trimestre, url, recency) for each linked quarterly archive."""
    html_by_url = {page["url"]: page["html"] for page in pages}
    rows = []
    for base_url in (page["url"] for page in pages if page["url"] == page["base_url"]):
        years = {
            link.strip("/")
            for link in links(html_by_url[base_url])
            if re.fullmatch("/*[0-9]{4}/*", link)
        }
        files = [
            (
                base_url,
                int(year),
                name,
                int(QUARTER_PATTERN.search(name)[1]),
                f"{base_url}{year}/{name}",
            )
            for year in years
            for name in dict.fromkeys(links(html_by_url.get(f"{base_url}{year}/")))
            if name.lower().endswith(".zip") and QUARTER_PATTERN.search(name)
        ]
        files.sort(key=lambda file: (-file[1], -file[3]))
        rows += [(*file, recency) for recency, file in enumerate(files, 1)]
    return rows


def compute_depths(edges: list[tuple], roots: set) -> dict:
    depths, frontier, depth = {}, roots, 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            dst for src, dst in edges if src in frontier and dst not in depths
        }, depth + 1
    return depths


def records(text: str) -> list[list[str | None]]:
    """Parse semicolon-delimited CSV text into records.

    Each field is an optional quoted prefix, unquoted text and a terminator. Only LF and CRLF separate records.
    """
    field_pattern = re.compile(r'("(?:[^"]|"")*+(?:"|\Z))?(.*?)(;|\r?\n|\Z)', re.DOTALL)
    rows, row, pos = [], [], 0
    while pos < len(text) or row:
        quoted, unquoted, terminator = (match := field_pattern.match(text, pos)).groups(
            ""
        )
        unescaped = re.match(r'"?((?:[^"]|"")*)', quoted)[1].replace('""', '"')
        if row or quoted or unquoted or terminator == ";":
            row.append(unescaped + unquoted or None)
        if row and terminator != ";":
            rows.append(row)
            row = []
        pos = match.end()
    return rows


def open_zip(content: bytes | None) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None


def read_archive(content: bytes | None) -> tuple[str, list[str] | None, list[dict]]:
    """Return (status, header, records) for the first data file in a ZIP archive. Only CSV is parsed."""
    archive = open_zip(content)
    if archive is None:
        return "not_zip", None, []
    names = [
        name for name in archive.namelist() if re.search(r"\.(csv|xlsx)$", name.lower())
    ]
    if not names or names[0].lower().endswith("xlsx"):
        return "workbook" if names else "no_member", None, []
    try:
        header, *rows = records(archive.read(names[0]).decode("utf-8-sig")) or [[]]
    except UnicodeDecodeError:
        return "bad_encoding", None, []
    except (zipfile.BadZipFile, zlib.error):
        return "damaged", None, []
    if "DESCRICAO" not in header:
        return "no_description", None, []
    if any(len(row) > len(header) for row in rows):
        return "long_record", None, []
    return "ok", header, [defaultdict(lambda: None, zip(header, row)) for row in rows]


def is_claims(record: dict) -> bool:
    return "despesas com eventos / sinistros" in (record["DESCRICAO"] or "").lower()


def is_iso_date(text: str | None) -> bool:
    try:
        return date.fromisoformat(text or "").isoformat() == text
    except ValueError:
        return False


def parse_balance(text: str | None) -> Decimal | None:
    if text is None:
        return None
    normalized = text.replace(".", "").replace(",", ".").strip()
    zero = Decimal("0.00")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", normalized):
        return zero
    value = Decimal(normalized).quantize(
        zero, context=Context(prec=200, rounding=ROUND_HALF_UP)
    )
    return value if 0 < abs(value) < 10**16 else zero


def ingest(archives: list[dict]) -> list[tuple]:
    """Return (url, record_no, source_file, data_str, reg_ans, account, title, opening, closing) per claims record."""
    return [
        (
            *(archive["url"], record_no, archive["url"].split("/")[-1]),
            *(
                record["DATA"],
                record["REG_ANS"],
                record["CD_CONTA_CONTABIL"],
                record["DESCRICAO"].strip(),
            ),
            *(
                parse_balance(record["VL_SALDO_INICIAL"]),
                parse_balance(record["VL_SALDO_FINAL"]),
            ),
        )
        for archive in archives
        for record_no, record in enumerate(read_archive(archive["zip_bytes"])[2], 1)
        if is_claims(record)
    ]


def read_register_file(content: bytes | None) -> tuple[str, list, list[list]]:
    """Parse a register CSV as UTF-8, falling back to Latin-1, and return (encoding, header, records)."""
    content = (content or b"").removeprefix(b"\xef\xbb\xbf")
    encoding = (
        "utf-8" if content.decode("utf-8", "ignore").encode() == content else "latin-1"
    )
    header, *rows = records(content.decode(encoding)) or [[]]
    return encoding, header, rows


def scan_register(files: list[dict]) -> list[tuple]:
    """Return (file_name, record_no, encoding, id, cnpj, name, modality, state) per register record."""
    required_columns = [
        "REGISTRO_OPERADORA",
        "CNPJ",
        "Razao_Social",
        "Modalidade",
        "UF",
    ]
    results = []
    for file in files:
        encoding, header, rows = read_register_file(file["csv_bytes"])
        if set(required_columns) <= set(header):
            for record_no, row in enumerate(rows, 1):
                results.append(
                    (
                        file["file_name"],
                        record_no,
                        encoding,
                        *map(dict(zip(header, row)).get, required_columns),
                    )
                )
    return results


def sigma_clip(values: list[Decimal]) -> tuple:
    """Iteratively remove values more than three standard deviations from the mean.

    Return (input count, retained count, iterations that removed outliers, mean, standard deviation).
    """
    retained, iterations = [Fraction(value) for value in values], 0
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return (
                len(values),
                len(retained),
                iterations,
                float(mean),
                math.sqrt(variance),
            )
        retained, iterations = inliers, iterations + 1


def find_similar_pairs(
    operators: list[dict], threshold: float = 0.8
) -> dict[tuple[str, str], float]:
    trigrams = {}
    for operator in operators:
        name = re.sub(
            "[^a-z0-9]",
            "",
            unicodedata.normalize("NFD", operator["razao_social"] or "").lower(),
        )
        if len(name) >= 3:
            trigrams[operator["reg_ans"]] = {
                name[i : i + 3] for i in range(len(name) - 2)
            }
    pairs = combinations(sorted(trigrams), 2)
    jaccard_scores = (
        ((a, b), len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    )
    return {
        pair: similarity
        for pair, similarity in jaccard_scores
        if similarity >= threshold
    }
