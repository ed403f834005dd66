"""Regex patterns for PII detection, and the features used to score candidate matches.

Quantifiers are possessive or bounded, and matches begin only at the start of a character run, so
no input can cause catastrophic backtracking or a stack overflow.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    coalesce,
    concat,
    conv,
    create_map,
    forall,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_like,
    regexp_replace,
    reverse,
    size,
    split,
    when,
)

_DIGIT = "[0-9]"
_MAX_FEATURE = 99


@dataclass(frozen=True)
class PatternDetector:
    """A regex detector for one kind of PII.

    ``pattern`` runs only on texts that match the ``hint`` prefilter, and ``valid`` optionally
    validates each match. ``cues`` are context keywords that tend to precede true positives.
    """

    kind: str
    pattern: str
    hint: str = _DIGIT
    valid: Callable[[Column], Column] | None = None
    cues: str = ""


def _keep_characters(value: Column, char_class: str) -> Column:
    return regexp_replace(value, f"[^{char_class}]+", "")


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return length(_keep_characters(value, "0-9")).between(min_digits, max_digits)


def _passes_luhn(value: Column) -> Column:
    return call_function("luhn_check", _keep_characters(value, "0-9"))


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(_keep_characters(value, "A-Z0-9"), "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_card(value: Column) -> Column:
    return _has_digit_count(value, 16, 19) & _passes_luhn(value)


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


# Formats that are always redacted.
RULE_BASED_DETECTORS = (
    PatternDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    PatternDetector(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", valid=_is_ip
    ),
    PatternDetector("card", "[0-9](?:[ -]?[0-9])++", valid=_is_card),
    PatternDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        valid=lambda value: _has_digit_count(value, 8, 15),
    ),
)

# High-recall detectors; their spans overlap and most are false positives.
CANDIDATE_DETECTORS = (
    PatternDetector(
        "local_phone",
        r"(?=[(0-9])(?<![\w+])\(?[0-9][0-9 ()./-]{5,18}[0-9](?!\w)",
        cues="phone|tel|tél|call|mobile|cell|fax|whatsapp",
    ),
    PatternDetector(
        "card_number",
        r"[0-9](?<!\w.)(?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4,6}){2,3})(?!\w)",
        cues="card|visa|amex|karte|carte|tarjeta",
    ),
    PatternDetector(
        "national_id",
        r"[0-9](?<!\w.)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?!\w)",
        cues="ssn|social security|tax id|taxpayer|passport",
    ),
    PatternDetector(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        cues="iban|account|konto|compte|cuenta",
    ),
    PatternDetector(
        "birth_date",
        r"[0-9](?<!\w.)[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{1,4}(?!\w)",
        cues="born|birth|dob|geboren|naissance|nacimiento",
    ),
    PatternDetector(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])",
        hint="[:=]",
        cues="ip|host|client|address",
    ),
    PatternDetector(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        hint=r"[\w+/-]",
        cues="token|secret|key|bearer|auth|credential",
    ),
    PatternDetector(
        "password",
        r"""(?<=[:=] ?["']?)[^\s"',;]{6,}+""",
        hint="[:=]",
        cues="passw|pwd|passphrase|mot de passe|contraseña",
    ),
    PatternDetector(
        "spelled_email",
        r"(?i)(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++){0,4}",
        hint=r"[\])]",
        cues="mail|contact|write",
    ),
)

KINDS = tuple(detector.kind for detector in RULE_BASED_DETECTORS + CANDIDATE_DETECTORS)

_NON_PII_CUES = (
    "order|invoice|isbn|sku|part|serial|tracking|ticket|version|build|commit|sha|md5|checksum|uuid"
    "|total|price|population|published|updated|released|pages|timestamp"
)


def features(span: Column) -> Column:
    """Return an array of small integer features describing a candidate's format and context."""
    kind, value, before, after = (
        span[name] for name in ("kind", "value", "before", "after")
    )

    def cue_distance(cues: Column) -> Column:
        last_cue_pattern = concat(lit(r"(?s)^.*(?<!\p{L})(?:"), cues, lit(r")\p{L}*"))
        lowercased = lower(before)
        distance = length(regexp_replace(lowercased, last_cue_pattern, lit("")))
        return when(regexp_like(lowercased, last_cue_pattern), distance).otherwise(
            _MAX_FEATURE
        )

    cues_by_kind = create_map(
        *(lit(text) for d in CANDIDATE_DETECTORS for text in (d.kind, d.cues))
    )
    char_classes = ("0-9", "a-z", "A-Z", "g-zG-Z", " ", "-", ".", "/", ":", "(", "_")
    format_patterns = (
        "^[3-6]",
        "^0",
        "^(?:19|20)[0-9]{2}\\b",
        "::",
        r"(?i)dot|\.[a-z]",
        r"^[<$*{]|\($",
    )
    is_card = kind == "card_number"
    format_features = [
        *(kind == detector.kind for detector in CANDIDATE_DETECTORS),
        length(value),
        *(length(_keep_characters(value, char_class)) for char_class in char_classes),
        *(value.rlike(pattern) for pattern in format_patterns),
        regexp_count(value, lit("[0-9]+")),
        length(regexp_extract(value, "[0-9]+", 0)),
        length(regexp_extract(reverse(value), "[0-9]+", 0)),
        size(array_distinct(split(value, ""))),
        when(kind == "iban", _passes_mod_97(value)).otherwise(
            is_card & _passes_luhn(value)
        ),
    ]
    context_features = [
        cue_distance(cues_by_kind[kind]),
        cue_distance(lit(_NON_PII_CUES)),
        *(
            before.rlike(suffix)
            for suffix in ("""[:=] ?["']?$""", "[$€£#] ?$", "[0-9][ ./-]$")
        ),
        after.rlike("^[./-][0-9]"),
    ]
    int_features = (
        coalesce(feature.cast("int"), lit(0))
        for feature in format_features + context_features
    )
    return array(*(least(feature, lit(_MAX_FEATURE)) for feature in int_features))
