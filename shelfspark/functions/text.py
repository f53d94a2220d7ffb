"""Column expressions for text cleanup, keys, prices, JSON fields and ISO times.

Everything here builds built-in Spark expressions, so it runs inside
whole-stage code generation.  Regex classes are spelled out with Unicode
properties because Java's ``\\w`` and ``\\s`` are ASCII-only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it.
WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
# A word character: Unicode letter, Unicode number or underscore.
WORD = r"[\p{L}\p{N}_]"
NOT_WORD_BEFORE = r"(?<![\p{L}\p{N}_])"
NOT_WORD_AFTER = r"(?![\p{L}\p{N}_])"

# Words removed from titles before the rule key is hashed.
LISTING_PREFIX_WORDS = ["pre-owned", "used", "authentic", "genuine", "vintage", "rare"]
CONDITION_WORDS = ["excellent", "good", "fair", "poor", "condition"]


def whole_words(words: list[str]) -> str:
    return NOT_WORD_BEFORE + "(" + "|".join(words) + ")" + NOT_WORD_AFTER


def strip_ws(c: Column) -> Column:
    """Remove outer whitespace of any kind (tabs and Unicode spaces included)."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def blank_to_null(c: Column) -> Column:
    """NULL for NULL or empty text, else the value (``c`` is evaluated once)."""
    return F.nullif(c, F.lit(""))


def first_present(*cols: Column) -> Column:
    """The first value that is neither NULL nor empty text."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def rule_title(title: Column) -> Column:
    """Clean a title for the rule key.

    Lower-case; drop listing words, a size with its number and condition words;
    turn other symbols into spaces; collapse and strip whitespace.
    """
    t = F.lower(F.coalesce(title, F.lit("")))
    t = F.regexp_replace(t, whole_words(LISTING_PREFIX_WORDS), "")
    t = F.regexp_replace(t, NOT_WORD_BEFORE + rf"(size|sz){WS}*\p{{Nd}}+" + NOT_WORD_AFTER, "")
    t = F.regexp_replace(t, whole_words(CONDITION_WORDS), "")
    t = F.regexp_replace(t, r"[^\p{L}\p{N}_\p{IsWhite_Space}\x{1C}-\x{1F}]", " ")
    t = F.regexp_replace(t, rf"{WS}+", " ")
    return strip_ws(t)


def rule_brand(brand: Column) -> Column:
    return strip_ws(F.lower(F.coalesce(brand, F.lit(""))))


def image_host(url: Column) -> Column:
    """Last two dot-separated labels of the URL authority, case and port kept.

    NULL or empty URL gives ``unknown``; a URL without ``//`` gives ``""``.
    """
    authority = F.regexp_extract(url, r"//([^/]*)", 1)
    host = F.substring_index(authority, ".", -2)
    return F.when(url.isNull() | (F.length(url) == 0), F.lit("unknown")).otherwise(host)


def rule_key(brand: Column, title: Column, host: Column) -> Column:
    return F.md5(F.concat_ws("|", rule_brand(brand), rule_title(title), host))


def attribute_part(c: Column) -> Column:
    return F.lower(F.regexp_replace(F.coalesce(c, F.lit("")), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))


def attribute_key(brand: Column, title: Column, category: Column, size: Column, color: Column) -> Column:
    """SHA-256 of five trimmed, lower-cased attributes joined by ``|``."""
    parts = [attribute_part(c) for c in (brand, title, category, size, color)]
    return F.sha2(F.concat_ws("|", *parts), 256)


def canonical_part(c: Column) -> Column:
    """Lower-case, keep only a-z, 0-9 and space, collapse spaces, strip."""
    t = F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), r"[^a-z0-9 ]", "")
    return F.trim(F.regexp_replace(t, r" +", " "))


def canonical_size(size: Column) -> Column:
    return F.coalesce(size, F.lit("None"))


def canonical_string(brand: Column, title: Column, size: Column) -> Column:
    return F.concat_ws("|", canonical_part(brand), canonical_part(title), canonical_size(size))


PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def decimal_text_to_cents(text: Column) -> Column:
    """Plain decimal text times 100, rounded half to even, as bigint; other text gives NULL."""
    as_double = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
    return F.bround(as_double * F.lit(100.0), 0).try_cast("bigint")


def utc_iso(ts: Column) -> Column:
    """UTC ISO-8601 text: ``YYYY-MM-DDTHH:MM:SS+00:00`` with ``.ffffff`` only when micros are non-zero.

    Built from epoch microseconds on a time-zone-free timestamp, so the session
    time zone never shifts the text.
    """
    micros = F.unix_micros(ts)
    frac = F.pmod(micros, F.lit(1_000_000))
    whole_seconds = F.floor(micros / F.lit(1_000_000))
    wall = F.timestamp_add("SECOND", whole_seconds, F.expr("make_timestamp_ntz(1970, 1, 1, 0, 0, 0)"))
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(base, fraction, F.lit("+00:00")))


def with_json_fields(df, text_col: str, paths: dict[str, str], prefix: str = "_j_"):
    """Parse ``text_col`` once and add one VARIANT column ``<prefix><name>`` per JSON path.

    Later expressions read these columns instead of walking the whole
    document again, which keeps generated code small and each path read once.
    """
    v = F.try_parse_json(text_col)
    return df.select("*", *[F.try_variant_get(v, path, "variant").alias(f"{prefix}{name}") for name, path in paths.items()])


def text_of(at: Column) -> Column:
    """A VARIANT value as text if it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(at) == "STRING", at.cast("string"))


def integer_of(at: Column) -> Column:
    """A VARIANT value as bigint if it is a JSON integer that fits 64 bits, else NULL."""
    return F.when(F.schema_of_variant(at).isin(INTEGER_TYPES), at.cast("bigint"))


def _variant_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON string, else NULL."""
    at = _variant_at(v, path)
    return F.when(F.schema_of_variant(at) == "STRING", at.cast("string"))


INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def json_integer(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON integer that fits 64 bits, else NULL."""
    at = _variant_at(v, path)
    return F.when(F.schema_of_variant(at).isin(INTEGER_TYPES), F.try_variant_get(v, path, "bigint"))
