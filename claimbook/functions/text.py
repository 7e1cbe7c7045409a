"""String trimming, padding and normalization."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.types import StringType

# Every code point with the Unicode White_Space property.
WHITESPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)


def as_column(value: Column | str) -> Column:
    """Return a Column, treating a string as a column name as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` strips only spaces."""
    text = as_column(text)
    # Fast path: nearly all values start and end with visible ASCII, and this check costs a quarter of a trim.
    starts_visible, ends_visible = (
        substring(text.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return when(starts_visible & ends_visible, text).otherwise(
        btrim(text, lit(WHITESPACE))
    )


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Return whether the string is neither null nor empty. Whitespace-only strings count as non-empty."""
    return coalesce(as_column(text) != "", lit(False))


def zero_pad(text: Column | str, width: int) -> Column:
    """Left-pad with zeros to ``width``. Unlike ``lpad``, this never truncates longer strings."""
    return lpad(text, greatest(F.length(text), lit(width)), "0")


def char_ngrams(text: Column | str, length: int) -> Column:
    """Return all character n-grams of the given ``length`` in order, including duplicates."""
    # Consume one character per match so that the scan never advances into the middle of a surrogate pair.
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1)


def _normalize_nfd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, form="NFD")


def folded(text: Column | str) -> Column:
    """Lowercase the text and strip accents, so that 'SAÚDE' matches 'saude'."""
    # Spark has no built-in Unicode normalization, so that step runs in an Arrow UDF.
    decomposed = arrow_udf(_normalize_nfd, StringType())(text)
    return lower(regexp_replace(decomposed, r"\p{Mn}", ""))


def name_match_key(name: Column | str) -> Column:
    """Normalize a legal name into a match key of lowercase, unaccented letters and digits."""
    return regexp_replace(folded(name), "[^a-z0-9]", "")
