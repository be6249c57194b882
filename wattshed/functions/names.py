"""Normalization, tokens, aliases and keyword flags for matching school and company names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sort_array,
    trim,
)

from wattshed.functions.text import fold_accents

# Stop words that do not identify an entity: legal forms and connectors.
LEGAL_WORDS = (
    "s sa saa spa ltda limitada soc sociedad anonima cia compania company inc corp corporacion "
    "fundacion inmobiliaria comercial servicios"
).split()
CONNECTOR_WORDS = "de del la el los las y e en para por a".split()

# Generic words found in most school names, and the registry's abbreviations for two of them.
GENERIC_SCHOOL_WORDS = (
    "colegio escuela esc liceo l instituto centro educacional educacion educativa educativo parvulario "
    "jardin infantil basica media bicentenario politecnico tecnico profesional tp especial"
).split()
SCHOOL_ABBREVIATIONS = {"esc": "escuela", "l": "liceo"}

# Words that meet the minimum length but are too common to indicate a match on their own.
WEAK_WORDS = ("santa", "santo")

# Keywords that flag a company as a school operator or a higher-education institution.
EDUCATION_WORDS = "colegio escuela esc liceo educacional educacion educativa educativo parvulario".split()
EDUCATION_PHRASES = ("jardin infantil",)
HIGHER_EDUCATION_WORDS = ("universidad", "duoc", "inacap")
HIGHER_EDUCATION_PHRASES = ("instituto profesional",)

# Shorter aliases and tokens produce too many false positives.
MIN_LENGTH = 4


def _any_word_pattern(words: Sequence[str]) -> str:
    return rf"\b(?:{'|'.join(words)})\b"


def _remove_words(text: Column | str, words: Sequence[str]) -> Column:
    return trim(regexp_replace(text, _any_word_pattern(words) + " ?", ""))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove accents, punctuation, legal forms and connectors. Never returns null.

    An ampersand is equivalent to the connector `y`, so it is treated as a word separator.
    """
    cleaned = regexp_replace(lower(fold_accents(name)), "[^a-z0-9]+", " ")
    return coalesce(_remove_words(cleaned, LEGAL_WORDS + CONNECTOR_WORDS), lit(""))


def name_core(norm_name: Column | str) -> Column:
    """Return the core name: the normalized name with generic school words removed."""
    return _remove_words(norm_name, GENERIC_SCHOOL_WORDS)


def name_aliases(
    norm_name: str, core_name: str, abbreviations: Mapping[str, str] | None = None
) -> Column:
    """Return sorted, distinct aliases for matching: the normalized name, core name and one per abbreviation."""
    expanded = [
        regexp_replace(norm_name, _any_word_pattern([old]), new)
        for old, new in (abbreviations or {}).items()
    ]
    aliases = F.filter(
        array(norm_name, core_name, *expanded),
        lambda alias: length(alias) >= MIN_LENGTH,
    )
    return sort_array(array_distinct(aliases))


def distinctive_tokens(core_name: Column | str) -> Column:
    """Return the distinct blocking tokens of a core name. Names that share a token are match candidates."""
    tokens = regexp_extract_all(
        _remove_words(core_name, WEAK_WORDS), lit(rf"\w{{{MIN_LENGTH},}}"), 0
    )
    return array_distinct(tokens)


def has_keyword(
    norm_name: Column | str, words: Sequence[str], phrases: Sequence[str] = ()
) -> Column:
    """Check whether a normalized name contains any of `words` as a whole word or any of `phrases` as a substring."""
    return rlike(norm_name, lit("|".join([_any_word_pattern(words), *phrases])))
