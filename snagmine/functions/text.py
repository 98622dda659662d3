"""Tokenization and noise filtering rules for free text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation that is removed rather than replaced with a space.
DELETED_CHARACTERS = '!"#()*+,;=?[]`{|}'

# Tokens are delimited by these four whitespace characters. At most one dot, colon, tilde and hyphen
# are then stripped from each end, in that order from the outside in.
SEPARATOR = r"[ \t\n\r]"
TRAILING_MARKS = r"-?~?:?\.?"
LEADING_MARKS = r"\.?:?~?-?"

# Kinds of token that carry no information about a bug. Each pattern must match the whole token, and the
# first match determines the kind. This is only a noise filter: it does not detect all PII.
NOISE_PATTERNS = {
    "ticket": r"\d{4}-\d{4}-\d{4}",
    "email": r"\w+@[\w.]+",
    "phone": r"(\d{1,3}[\x20-\x2E]){2}\d{4,10}",
    "number": r"\d{10}",
    "date": r"(0?[1-9]|1[0-2])[-/](0?[1-9]|[12]\d|3[01])[-/.](\d\d){1,2}",
    "time": r"(0[1-9]|[12]\d)(:\d\d){2}",
    "short_time": r"\d\d?:\d\d",
    "long_time": r"(0[1-9]|[12]\d)(:\d\d){2}.\d{3}",
    "run": r"\.{3,}|>{3,}|-{3,}",
    "tag": r"<.+>",
    "inflected": r"\w*(ed|ly|ing)",
    "link": r"(http|ftp).*",
}
NOISE_KINDS = tuple(NOISE_PATTERNS)

# Default text for a bug that has neither a description nor a resolution.
EMPTY_TEXT_PLACEHOLDER = "no history"


def bug_text(description: Column, resolution: Column) -> Column:
    """Concatenate a bug's description and resolution."""
    text = F.concat_ws(" ", description, resolution)
    return F.when(text == "", EMPTY_TEXT_PLACEHOLDER).otherwise(text)


def normalize(text: Column) -> Column:
    """Lowercase the text and remove punctuation, so ``Foo(Bar)`` becomes ``foobar``."""
    punctuation_pattern = (
        "[" + "".join("\\" + character for character in DELETED_CHARACTERS) + "]"
    )
    return F.regexp_replace(F.lower(text), punctuation_pattern, "")


def split_and_trim(text: Column) -> Column:
    """Normalize and split text into candidate tokens of any length, stripping punctuation around separators."""
    padded = F.concat_ws("", F.lit(" "), normalize(text), F.lit(" "))
    return F.split(padded, TRAILING_MARKS + SEPARATOR + LEADING_MARKS)


def is_token(piece: Column) -> Column:
    """Return whether a candidate token has at least two characters."""
    return F.length(piece) > 1


def tokenize(text: Column) -> Column:
    """Split text into tokens, preserving their order. Null yields an empty array."""
    return F.filter(split_and_trim(text), is_token)


def raw_words(text: Column) -> Column:
    """Split text on spaces into non-empty words, without any cleaning. Null yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")


def _matches_noise_pattern(token: Column, kinds: Iterable[str]) -> Column:
    alternatives = "|".join(NOISE_PATTERNS[kind] for kind in kinds)
    return token.rlike(rf"(?s)\A(?:{alternatives})\z")


def is_noise(token: Column, kinds: Iterable[str] = NOISE_KINDS) -> Column:
    """Return whether a token matches any of the given noise kinds."""
    # Cheap prefilter: every noise token passes one of these checks, while most words pass none.
    has_indicator = (
        (token < "a")
        | token.contains("@")
        | token.startswith("http")
        | token.startswith("ftp")
    )
    has_suffix = token.endswith("ed") | token.endswith("ly") | token.endswith("ing")
    return (has_indicator | has_suffix) & _matches_noise_pattern(token, kinds)


def noise_kind(token: Column) -> Column:
    """Return a token's noise kind, or null if it is not noise."""
    return F.when(
        is_noise(token),
        F.coalesce(
            *(
                F.when(_matches_noise_pattern(token, [kind]), kind)
                for kind in NOISE_PATTERNS
            )
        ),
    )


def term_hash(term: Column) -> Column:
    """Return the first 32 bits of a term's MD5 digest as an unsigned integer."""
    return F.conv(F.substring(F.md5(term), 1, 8), 16, 10).cast("bigint")
