"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from snagmine.llm.spans import matches

# The possessive quantifiers and lookbehinds do not change what matches. They keep matching time linear and stack depth
# constant on long character runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Cheap single-pass prefilter: every valid entity contains a match for this pattern.
PREFILTER_PATTERN = (
    r"[0-9@](?:(?<=@)|(?<=\+[0-9])|\.[0-9]++\.[0-9]++\.[0-9]|(?:[ -]?[0-9]){15})"
)
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"


def may_contain_entities(text: Column) -> Column:
    """Check whether text may contain PII. False for nulls and most texts where `entity_spans` would find nothing."""
    return F.coalesce(text.rlike(PREFILTER_PATTERN), F.lit(False))


def entity_spans(text: Column) -> Column:
    """Return the valid matches of `PATTERNS` as ``(start, end, kind, entity)``, ordered by kind and then start.

    ``entity`` is the normalised address or number, independent of formatting. Spans of different kinds may overlap.
    """

    def find_spans(kind: str) -> Column:
        valid_matches = F.filter(
            matches(text, PATTERNS[kind]), lambda match: _is_valid(kind, match["value"])
        )
        return F.transform(valid_matches, lambda match: _as_entity(kind, match))

    return F.concat(*map(find_spans, PATTERNS))


def _as_entity(kind: str, match: Column) -> Column:
    normalised = (
        _digits(match["value"])
        if kind in ("card", "phone")
        else F.lower(match["value"])
    )
    entity = F.concat(F.lit(f"{kind}:"), normalised).alias("entity")
    return F.struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        entity,
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _passes_luhn(digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, pos_from_right: Column) -> Column:
        return (
            F.when(
                pos_from_right % 2 == 1, F.translate(digit, "0123456789", "0246813579")
            )
            .otherwise(digit)
            .cast("int")
        )

    weighted_digits = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), apply_luhn_weight
    )
    return (
        F.aggregate(weighted_digits, F.lit(0), lambda total, value: total + value) % 10
        == 0
    )
