"""Detect PII and credentials using regular expressions and validation checks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cohortlens.llm.columns import let
from cohortlens.llm.spans import find_match_spans


@dataclass(frozen=True)
class Detector:
    """A detection rule for one kind of identifier.

    Matches of ``pattern`` that fail ``is_valid`` are dropped without a retry. ``hint`` is a cheaper
    prefilter: texts that do not match it are skipped. ``canonical`` normalises values for comparison.
    """

    kind: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.").try_cast("array<int>")
    return forall(octets, lambda octet: octet.isNotNull() & (octet <= 255))


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        weighted = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
        total = aggregate(
            weighted, lit(0), lambda s, n: s + when(n > 9, n - 9).otherwise(n)
        )
        return when(length(digits).between(12, 19), total % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The possessive quantifiers and lookbehinds do not change what matches. They prevent stack
# overflows and rescanning from every character on very long runs of letters or digits.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
BASE_DETECTORS = (
    Detector("email", _EMAIL_PATTERN, "@"),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", _is_ip_address),
    Detector(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card_number, _extract_digits
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "[0-9]",
        _is_phone_number,
        _extract_digits,
    ),
)

# Published formats of AWS access key ids, GitHub tokens, Slack tokens and JSON Web Tokens.
_TOKEN_FORMATS = (
    r"A[KS]IA[0-9A-Z]{16}(?![A-Za-z0-9])",
    r"gh[pousr]_[A-Za-z0-9]{36,}+",
    r"xox[abprs]-[A-Za-z0-9-]{10,}+",
    r"eyJ[\w-]++\.eyJ[\w-]++\.[\w-]*+",
)
_ACCESS_TOKEN_PATTERN = rf"(?<![\w-])(?:{'|'.join(_TOKEN_FORMATS)})"
_KEY_LABEL_PATTERN = "[A-Z ]{1,20}PRIVATE KEY-----"
_PRIVATE_KEY_PATTERN = (
    f"-----BEGIN{_KEY_LABEL_PATTERN}(?:[^-]++|-(?!----))*+-----END{_KEY_LABEL_PATTERN}"
)
# Match values assigned to these names. Require a digit to avoid matching prose after a colon.
_SECRET_NAME_PATTERN = "(?i:token|secret|password|passwd|(?:api|access|secret)[_-]?key)"
_ASSIGNED_SECRET_PATTERN = (
    r"""(?<=["' :=])(?=[^\s"',;:=0-9]*+[0-9])"""
    rf"""(?<={_SECRET_NAME_PATTERN}["']? ?[:=] ?["']?)[^\s"',;]{{8,}}+"""
)
SECRET_DETECTOR = Detector(
    "secret",
    f"{_PRIVATE_KEY_PATTERN}|{_ASSIGNED_SECRET_PATTERN}|{_ACCESS_TOKEN_PATTERN}",
    hint=r"[0-9_-]|A[KS]IA|eyJ",
)
DEFAULT_DETECTORS = (*BASE_DETECTORS, SECRET_DETECTOR)


def find_identifiers(
    text: Column, detectors: Sequence[Detector] = DEFAULT_DETECTORS
) -> Column:
    """Find identifiers in non-null text, sorted by start position and then by detector order.

    Each match is a struct of ``start``, ``rank`` (the detector's index), ``end``, ``kind`` and the
    canonical ``value``. Matches of different kinds may overlap.
    """
    hints = list(dict.fromkeys(detector.hint for detector in detectors))

    def detect(rank: int, detector: Detector, has_hint: Column) -> Column:
        matches = find_match_spans(text, detector.pattern)
        spans = transform(
            F.filter(matches, lambda match: detector.is_valid(match["value"])),
            lambda match: struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
                lit(detector.kind).alias("kind"),
                detector.canonical(match["value"]).alias("value"),
            ),
        )
        return when(has_hint[hints.index(detector.hint)], spans).otherwise(array())

    def detect_all(has_hint: Column) -> Column:
        return sort_array(
            concat(*(detect(*pair, has_hint) for pair in enumerate(detectors)))
        )

    return let(array(*(text.rlike(hint) for hint in hints)), detect_all)
