"""Cleaning functions for free-text place names: whitespace, accents, encoding errors and prefixes."""

import json
import sys
import unicodedata
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    encode,
    from_json,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    sort_array,
    split,
    transform,
    translate,
    try_element_at,
    try_validate_utf8,
    upper,
    when,
)

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Characters that may fold to several ASCII characters: the three Latin-1 fractions, and anything outside
# Latin-1 except combining marks.
_UNCOMMON_CHARACTER_PATTERN = r"[^\x00-\xBB\xBF-\xFF\x{300}-\x{36F}]"

# Bytes 0x80 to 0x9F decoded as Latin-1 and as Windows-1252. Unassigned bytes keep their code point.
_HIGH_BYTES = bytes(range(0x80, 0xA0))
_AS_LATIN_1 = _HIGH_BYTES.decode("latin-1")
_AS_WINDOWS_1252 = "".join(
    bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in _HIGH_BYTES
)

# Placeholders for unknown places in the billing feeds, and the feeds' region name prefixes, longest first.
UNKNOWN_PLACES = ("S/I", "")
REGION_PREFIXES = ("REGIÓN DEL ", "REGIÓN DE ", "REGIÓN ")


@cache
def _build_ascii_mapping() -> dict[str, str]:
    """Map each non-ASCII character to the ASCII part of its NFKD decomposition, if it has one."""
    decomposable = filter(
        unicodedata.decomposition, map(chr, range(0x80, sys.maxunicode + 1))
    )
    mapping = {
        c: unicodedata.normalize("NFKD", c).encode("ascii", "ignore").decode()
        for c in decomposable
    }
    return {character: form for character, form in mapping.items() if form}


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing Unicode whitespace; `trim` removes only spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def fold_accents(text: Column | str) -> Column:
    """Apply NFKD and drop non-ASCII characters, so `Peñón` becomes `Penon` and `ﬁ` becomes `fi`.

    Spark has no Unicode normalization, so this uses a lookup table. Latin-1 text takes a fast path with
    a single `translate`; other text falls back to a per-character lookup in the full mapping.
    """
    mapping = _build_ascii_mapping()
    latin1_mapping = {
        c: form for c, form in mapping.items() if ord(c) <= 0xFF and len(form) == 1
    }
    lookup_map = from_json(
        lit(json.dumps(mapping, ensure_ascii=False)), "map<string,string>"
    )
    mapped_chars = transform(
        split(text, ""), lambda c: coalesce(try_element_at(lookup_map, c), c)
    )
    folded = when(
        rlike(text, lit(_UNCOMMON_CHARACTER_PATTERN)), array_join(mapped_chars, "")
    ).otherwise(
        translate(text, "".join(latin1_mapping), "".join(latin1_mapping.values()))
    )
    return regexp_replace(folded, r"[^\x00-\x7F]", "")


def normalize_key(text: Column | str) -> Column:
    """Strip whitespace and convert to uppercase, preserving accents."""
    return upper(strip(text))


def name_join_key(name: Column | str) -> Column:
    """Build the join key for a place name: unaccented, stripped, uppercase, and null if empty."""
    return nullif(normalize_key(fold_accents(name)), lit(""))


def sort_words(key: Column | str) -> Column:
    """Sort the alphanumeric tokens of a name key so that matching ignores word order."""
    return array_join(sort_array(regexp_extract_all(key, lit("[A-Z0-9]+"), 0)), " ")


def repair_encoding(text: Column | str) -> Column:
    """Fix mojibake where the entire string is UTF-8 decoded as Windows-1252. Other text is unchanged."""
    is_windows_1252 = rlike(text, lit(rf"\A[\x00-\x7F\xA0-\xFF{_AS_WINDOWS_1252}]*\z"))
    as_latin_1 = translate(
        when(is_windows_1252, _to_column(text)), _AS_WINDOWS_1252, _AS_LATIN_1
    )
    return coalesce(
        try_validate_utf8(encode(as_latin_1, "ISO-8859-1").cast("string")), text
    )


def canonical_name(
    name: Column | str,
    prefixes: Sequence[str] = (),
    replacements: Mapping[str, str] | None = None,
    null_values: Sequence[str] = UNKNOWN_PLACES,
) -> Column:
    """Strip and uppercase a name, map `null_values` to null, remove `prefixes`, then apply `replacements`."""
    cleaned = normalize_key(name)
    for placeholder in null_values:
        cleaned = nullif(cleaned, lit(placeholder))
    for old, new in {**dict.fromkeys(prefixes, ""), **(replacements or {})}.items():
        cleaned = replace(cleaned, lit(old), lit(new))
    return cleaned
