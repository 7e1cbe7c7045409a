"""PII detection and masking for email and IP addresses and card and phone numbers, including obfuscated ones."""

from collections.abc import Iterator

import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.types import ArrayType

from claimbook.layouts import FLAG, INT, TEXT, build_schema
from claimbook.llm.disguises import TRANSDUCERS
from claimbook.llm.frames import apply_row_udf, text_or_empty

SPANS_TYPE = ArrayType(build_schema(kind=TEXT, start=INT, end=INT, disguised=FLAG))


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


# Pattern and validator for each PII type. (*SKIP) does not affect the matches. It avoids retrying
# from every later position within a failed run of characters, which would be quadratic.
DETECTORS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PII_TYPES = tuple(DETECTORS)


def _detect_pii(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in DETECTORS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    plain_spans = set(_detect_pii(text))
    deobfuscated_spans = set()
    rewrites = []
    normalized = text
    for transducer in TRANSDUCERS:
        rewrites.append(transducer.rewrite(normalized))
        normalized = rewrites[-1].text
    if normalized != text:
        for kind, *span in _detect_pii(normalized):
            for rewrite in reversed(rewrites):
                span = rewrite.source_span(*span)
            deobfuscated_spans.add((kind, *span))
    sorted_spans = sorted(
        plain_spans | deobfuscated_spans,
        key=lambda span: (PII_TYPES.index(span[0]), span),
    )
    return [(*span, span not in plain_spans) for span in sorted_spans]


def _mask_text(text: str) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        _find_spans(text), key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def with_pii_spans(docs: DataFrame) -> DataFrame:
    """Add ``spans`` (kind, start, end, disguised) for the full text of each document, ordered by kind and start.

    The detectors run on the raw text, taking the leftmost non-overlapping matches of each PII type and
    dropping those that fail validation. They run again after normalizing HTML and URL escapes, homoglyphs,
    invisible characters, spelled-out digits and at/dot obfuscation; new spans are marked ``disguised``. Offsets
    are always code points in the original text, end exclusive. Null and empty texts have no spans.
    """
    return docs.withColumn(
        "spans", apply_row_udf(_find_spans, SPANS_TYPE, text_or_empty())
    )


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span with a placeholder such as '<EMAIL>'. Overlapping spans share the first one's placeholder.

    A text without PII is unchanged, including null.
    """
    return docs.withColumn(
        "text", coalesce(apply_row_udf(_mask_text, TEXT, text_or_empty()), "text")
    )
