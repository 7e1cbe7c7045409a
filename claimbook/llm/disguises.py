"""Transducers that reverse common identifier obfuscations and map output offsets back to the source text."""

from __future__ import annotations

import html
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote

import regex

# Maps Cyrillic letters, Greek letters and punctuation to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(zip("асԁеһіјорԛѕԝху", "acdehijopqswxy")),
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY")),
    **dict(zip("αικορυν", "aikopuv")),
    **dict(zip("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ")),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("。｡", "."),
}
# The digits from 0 to 9 in English, German, Spanish, French and Portuguese.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "zero um dois três quatro cinco seis sete oito nove",
)
# The words for '@' and '.' in those languages.
AT_NAMES = "at|arroba|arobase"
DOT_NAMES = "dot|punkt|punto|point|ponto"


class RewriteResult(NamedTuple):
    """A transducer's output. ``edits`` holds (start, end, source start, source end) for each length-changing edit."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty output span back to its span in the input."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        n_prior_edits = bisect_right(self.edits, position, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[n_prior_edits - 1] if n_prior_edits else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


class Transducer(NamedTuple):
    """Replaces each match of ``pattern`` with the result of ``emit`` and leaves other text unchanged.

    ``may_match`` is a much cheaper prefilter that must accept every text containing a match.
    """

    pattern: regex.Pattern
    emit: Callable[[str], str]
    may_match: Callable[[str], bool]

    def rewrite(self, text: str) -> RewriteResult:
        """Rewrite the text in a single pass, recording edits that change its length."""
        edits = []

        def replace(match: regex.Match) -> str:
            replacement = self.emit(match[0])
            if len(replacement) != len(match[0]):
                start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
                edits.append((start, start + len(replacement), *match.span()))
            return replacement

        return RewriteResult(
            self.pattern.sub(replace, text) if self.may_match(text) else text, edits
        )


def _unescape(escape: str) -> str:
    return html.unescape(unquote(escape))


def _normalize_character(character: str) -> str:
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else HOMOGLYPHS.get(character, character)


def _bracketed_pattern(alternatives: str) -> str:
    return rf" {{0,3}}[(\[{{<] ?(?i:{alternatives}) ?[)\]}}>] {{0,3}}"


_ESCAPE = r"&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});|&commat;|&period;|%40"
_WORD_TO_DIGIT = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"plus": "+"}
_DIGIT_WORDS = frozenset(map(str.encode, _WORD_TO_DIGIT))
_LETTERS_ONLY_TABLE = regex.sub(rb"[^A-Za-z\x80-\xff]", b" ", bytes(range(256)))
_LETTER = r"[A-Za-z\x80-\U0010ffff]"
_DIGIT_NAME = f"(?<!{_LETTER})(?i:{'|'.join(_WORD_TO_DIGIT)})(?!{_LETTER})"
_DIGIT_SEPARATOR = "[ ().-]{0,3}"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_DOT = _bracketed_pattern(rf"{DOT_NAMES}|\.") + "|(?i: dot |_dot_|-dot-)(?=[A-Za-z0-9])"
# The other words for '.' are common in prose, so they match only in a domain that has no other dot.
_AMBIGUOUS_DOT = rf" (?i:{DOT_NAMES}|\.) (?=[a-z]{{2}})"
_DOMAIN_DOT = f"(?={_AMBIGUOUS_DOT})(?<=[A-Za-z0-9]@(?:{_DOMAIN_LABEL}{_AMBIGUOUS_DOT}){{0,3}}{_DOMAIN_LABEL}){_AMBIGUOUS_DOT}"
# A bare 'at' is an ordinary word, unless it is upper-case before a domain or the domain is also obfuscated.
_AT = (
    rf"{_bracketed_pattern(AT_NAMES + '|@')}| AT (?={_DOMAIN_LABEL}\.\w)"
    f"|(?i: at |_at_|-at-)(?!(?i:the|an?)[ _-])(?=[A-Za-z0-9-]{{1,63}}(?:{_DOT}))"
    f"| (?!(?i:at) )(?i:{AT_NAMES}|@) (?={_DOMAIN_LABEL}(?:{_DOT}|{_AMBIGUOUS_DOT}))"
)
# A spelled-out digit matches next to another one or inside a number. A lone one at a number's edge is treated as prose.
_SPELLED_DIGIT = (
    f"{_DIGIT_NAME}(?:[ -](?={_DIGIT_NAME})|(?={_DIGIT_SEPARATOR}{_DIGIT_NAME})|(?<={_DIGIT_NAME}{_DIGIT_SEPARATOR}{_LETTER}+)"
    f"|(?<=[0-9+]{_DIGIT_SEPARATOR}{_LETTER}+)(?={_DIGIT_SEPARATOR}[0-9])|(?<=[0-9][.-]{_LETTER}+)|(?=[.-][0-9]))"
)


def _name_to_digit(name: str) -> str:
    return _WORD_TO_DIGIT.get(name.rstrip(" -").lower(), name)


def _may_have_obfuscated_email(text: str) -> bool:
    lowercased = text.lower()
    return " AT " in text or any(
        marker in lowercased for marker in (*"([{<@", "dot", "arroba", "arobase")
    )


def _has_digit_name(text: str) -> bool:
    return not _DIGIT_WORDS.isdisjoint(
        text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    )


# Each transducer depends on the output of the earlier ones. Accented Latin letters are not treated as obfuscation.
TRANSDUCERS = (
    Transducer(
        regex.compile(_ESCAPE), _unescape, lambda text: "&" in text or "%" in text
    ),
    Transducer(
        regex.compile(r"[^\x00-\x7f\xc0-ɏ]"),
        _normalize_character,
        lambda text: not text.isascii(),
    ),
    Transducer(regex.compile(_AT), lambda _: "@", _may_have_obfuscated_email),
    Transducer(
        regex.compile(f"{_DOT}|{_DOMAIN_DOT}"),
        lambda _: ".",
        _may_have_obfuscated_email,
    ),
    Transducer(regex.compile(_SPELLED_DIGIT), _name_to_digit, _has_digit_name),
)
