"""Extract links from directory index pages and parse quarters from archive file names."""

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split_part,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from claimbook.functions.text import as_column, null_if_empty

# Anchor text that identifies the parent directory link on an index page.
PARENT_LABEL = "Parent"

# Quarter formats in file names: 1T2025, 2t, 3-trimestre, 4º, 1st. Digits within a year do not match.
QUARTER_PATTERN = r"(?iU)(?<![0-9])([1-4])[\s_-]?(?:t(?=[0-9]|\b)|tri|º|st|nd|rd|th)"

# Regex fragments for HTML tags. Quantifiers are possessive or lazy, so a page of any length is scanned once.
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
_NAME_END = r"(?=[\s/>])"

# Matches a comment, a whole script or style element, an opening or closing anchor tag (group 2), or any other tag.
_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)"
    rf"|<(script|style){_NAME_END}{_ATTRIBUTES}>.*?(?:</\1\s*+>|\z)"
    rf"|(</?a{_NAME_END}{_ATTRIBUTES}>)"
    rf"|<[/!?]?[a-z]{_ATTRIBUTES}(?:>|\z)"
)

# Match an opening anchor tag, and that tag plus the text up to the next anchor tag.
_ANCHOR_TAG = rf"<a{_NAME_END}{_ATTRIBUTES}>"
_ANCHOR = rf"(?i){_ANCHOR_TAG}(?:[^<]++|<(?!/?a{_NAME_END}))*+"

# Capture an anchor's first href value (group 1), whether double-quoted, single-quoted or unquoted.
_HREF_NAME = r"href(?=[\s/>=])"
_OTHER_ATTRIBUTES = rf"(?:[\s/]++|(?!{_HREF_NAME})[^\s/>=]++(?:\s*+=\s*+{_VALUE})?)*+"
_UNQUOTED_VALUE = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
_HREF = rf"(?i)\A<a{_OTHER_ATTRIBUTES}{_HREF_NAME}\s*+=\s*+{_UNQUOTED_VALUE}"

# Maps every named HTML entity to its hex-encoded UTF-8 value. Some legacy names need no semicolon.
_NAMED_ENTITIES = ",".join(
    f"&{name}:{text.encode().hex()}" for name, text in html5.items()
)
# HTML decodes numeric references in the C1 control range (128 to 159) as Windows-1252 where defined.
_C1_CHARACTERS = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(0x80, 0xA0)
)
# Matches a character reference or plain text. A name followed by '=' instead of ';' is a query parameter.
_ENTITY_TOKEN_PATTERN = r"&#[0-9]++;?|&#[xX]\p{XDigit}++;?|&\p{Alnum}++[;=]?|&|[^&]++"


def decode_entities(text: Column) -> Column:
    """Decode character references using HTML attribute rules, leaving unknown entities unchanged."""

    def decode_token(token: Column) -> Column:
        decimal_digits = null_if_empty(
            regexp_extract(token, r"\A&#0*([0-9]{1,7});?\z", 1)
        )
        hex_digits = null_if_empty(
            regexp_extract(token, r"(?i)\A&#x0*([0-9a-f]{1,6});?\z", 1)
        )
        code_point = coalesce(decimal_digits, conv(hex_digits, 16, 10)).cast("int")
        is_valid_code_point = code_point.between(1, 0x10FFFF) & ~code_point.between(
            0xD800, 0xDFFF
        )
        decoded_numeric = (
            when(
                code_point.between(0x80, 0x9F),
                substr(lit(_C1_CHARACTERS), code_point - 0x7F, lit(1)),
            )
            .when(
                is_valid_code_point,
                decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"),
            )
            .otherwise("\N{REPLACEMENT CHARACTER}")
        )
        entry = split_part(lit(_NAMED_ENTITIES), concat(token, lit(":")), lit(2))
        decoded_named = unhex(null_if_empty(substring_index(entry, ",", 1))).cast(
            "string"
        )
        is_numeric = token.rlike(r"\A&#.")
        return (
            when(~token.startswith("&"), token)
            .when(is_numeric, decoded_numeric)
            .otherwise(coalesce(decoded_named, token))
        )

    tokens = regexp_extract_all(text, lit(_ENTITY_TOKEN_PATTERN), 0)
    return when(
        text.contains("&"), array_join(transform(tokens, decode_token), "")
    ).otherwise(text)


def extract_links(html: Column | str) -> Column:
    """Extract non-empty hrefs in document order, excluding parent directory links.

    Links inside comments and scripts are ignored. An unclosed anchor ends at the next anchor.
    """

    def extract_href(anchor: Column) -> Column:
        anchor_text = regexp_replace(anchor, rf"(?i)\A{_ANCHOR_TAG}", "")
        href = decode_entities(regexp_extract(anchor, _HREF, 1))
        return when(~decode_entities(anchor_text).contains(PARENT_LABEL), href)

    stripped_html = regexp_replace(html, _MARKUP, "$2")
    anchors = regexp_extract_all(stripped_html, lit(_ANCHOR), 0)
    return F.filter(transform(anchors, extract_href), lambda href: href != "")


def extract_link_year(link: Column | str) -> Column:
    """Extract the four-digit year from a year directory link; null for any other link."""
    return null_if_empty(regexp_extract(link, r"\A/*([0-9]{4})/*\z", 1))


def extract_archive_quarter(file_name: Column | str) -> Column:
    """Extract the first matching quarter (1 to 4) from a ZIP file name; null for non-ZIP files or no match."""
    quarter = null_if_empty(regexp_extract(file_name, QUARTER_PATTERN, 1)).cast("int")
    return when(as_column(file_name).rlike(r"(?i)\.zip\z"), quarter)


def base_name(url: Column | str) -> Column:
    """Return the part of a URL after its last slash."""
    return substring_index(url, "/", -1)
