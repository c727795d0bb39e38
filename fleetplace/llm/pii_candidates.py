"""Regex-based generators of candidate PII spans, and the features used to classify them.

Patterns use Java regex syntax. Their quantifiers are possessive or bounded, and they cannot restart inside a run that
has already failed to match, so they run in linear time and do not overflow the stack on text of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetplace.functions.literals import name_array
from fleetplace.llm.expressions import (
    array_sum,
    let,
    extract_matches,
    named_struct,
    running,
)

_CONTEXT_BEFORE = 48
_CONTEXT_AFTER = 16
# Sentinel distance, in words, used when no cue is found.
_NO_CUE_DISTANCE = 9


@dataclass(frozen=True)
class CandidateGenerator:
    """A ``kind`` of PII, a high-recall ``pattern`` that matches it, and the ``cues`` that tend to precede it.

    A match that satisfies ``is_certain`` is treated as PII regardless of the model's score.
    """

    kind: str
    pattern: str
    cues: str
    is_certain: Callable[[Column], Column] = lambda value: F.lit(False)


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_checksum(digits: Column) -> Column:
    """Compute the Luhn checksum of a string of digits. It is a multiple of 10 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.ascii(
                F.when(
                    position % 2 == 1, F.translate(digit, "0123456789", "0246813579")
                ).otherwise(digit)
            )
            - 48
        )

    return array_sum(F.transform(extract_matches(F.reverse(digits), "."), weight_digit))


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card_number(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda digits: F.length(digits).between(14, 19)
        & (luhn_checksum(digits) % 10 == 0),
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(10, 15)


def _with_word_boundaries(pattern: str) -> str:
    return f"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])"


# Whole-word context cues in English, German, French and Spanish for each kind of PII and for non-PII numbers.
_EMAIL_CUES = "e?mail|contact|write|reach|kontakt|courriel|correo"
_IP_CUES = "ip(?:v[46])?|address|host|client|login|server|adresse|dirección"
_CARD_CUES = (
    r"(?:master)?cards?|visa|amex|credit|debit|pay|paid|payment|\w*karte|carte|tarjeta"
)
_PHONE_CUES = (
    r"(?:cell)?phone|t[eé]l|t[eé]l[eé](?:ph|f)on\w*|call|ring|mobile?|cell|fax|dial|(?:hot|help|land)?line|reach"
    "|contact|rufnummer|handy|appelez|llame|móvil"
)
_IDENTITY_CUES = r"ssn|social security|tax(?:payer)?|passport|licen[cs]e no|\w*ausweis\w*|passeport|pasaporte"
_BANK_CUES = "iban|account|bank|transfer|konto|compte|cuenta"
_BIRTH_CUES = r"born|birth(?:day|date)?|dob|geboren|geburts\w+|née?|naissance|naci(?:d[oa]|ó|miento)"
_ADDRESS_CUES = r"live[sd]?|resid\w+|home|address|ship|wohn\w+|habite|vive"
_NON_PII_CUES = (
    r"(?:order|invoice|version|release|build|isbn|serial|part|item|ticket|page|section|error|code|offset|case)s?"
    r"|tracking|ref|total|price|timestamp|published|updated|due|population|hash|bestell\w+|rechnung\w*|commande|facture"
    "|pedido|factura"
)
_UNITS = "km|kg|ms|bytes|USD|EUR|times|samples|rows|units|users|people|seconds"
_AT = r"(?: ?[\[({]at[\])}] ?| @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"

BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_CUES,
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _IP_CUES,
        _is_ipv4_address,
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[\x20-]?[0-9])++", _CARD_CUES, _is_card_number
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _PHONE_CUES, _is_phone_number
    ),
)
GENERATORS = (
    *BASE_GENERATORS,
    CandidateGenerator(
        "email", rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++", _EMAIL_CUES
    ),
    CandidateGenerator(
        "ip",
        _with_word_boundaries(r"(?<!:)\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}"),
        _IP_CUES,
    ),
    CandidateGenerator(
        "card",
        _with_word_boundaries(r"\d{4}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})"),
        _CARD_CUES,
    ),
    CandidateGenerator(
        "phone",
        _with_word_boundaries(
            r"(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,8}(?:[ .-]\d{2,4}){0,3}"
        ),
        _PHONE_CUES,
    ),
    CandidateGenerator(
        "phone",
        _with_word_boundaries(
            r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{4}"
        ),
        _PHONE_CUES,
    ),
    CandidateGenerator("phone", _with_word_boundaries(r"\d{10,11}"), _PHONE_CUES),
    CandidateGenerator(
        "identity",
        _with_word_boundaries(r"\d{3}([ -])\d{2}\1\d{4}|[A-Z]?\d{8,9}"),
        _IDENTITY_CUES,
    ),
    CandidateGenerator(
        "iban",
        _with_word_boundaries(r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?"),
        _BANK_CUES,
    ),
    CandidateGenerator(
        "birth_date",
        _with_word_boundaries(r"\d{1,4}([./-])\d{1,2}\1\d{2,4}"),
        _BIRTH_CUES,
    ),
    CandidateGenerator(
        "street",
        _with_word_boundaries(
            r"\d{1,5}(?: [A-Z][a-z]++){1,3} (?:Street|Avenue|Road|Lane|St|Ave|Rd)"
        ),
        _ADDRESS_CUES,
    ),
)
# A text must contain one of these characters for any generator to match.
_PREFILTER_PATTERN = r"[0-9@:\])}]"
# Shorter matches are dropped unless they are certain.
_MIN_CHARS = 7


def candidates(text: Column) -> Column:
    """Return all candidate spans in a text, with ``start``, ``generator``, ``end``, ``is_certain`` and ``features``.

    Each generator produces leftmost, non-overlapping matches; spans from different generators often overlap.
    """

    def add_features(span: Column) -> Column:
        return span.dropFields("value", "before", "after", "cue_distance").withField(
            "features", _extract_features(span)
        )

    all_spans = F.concat(
        *(
            _generate_candidates(text, index, generator)
            for index, generator in enumerate(GENERATORS)
        )
    )
    eligible_spans = F.filter(
        all_spans,
        lambda span: span["is_certain"] | (span["end"] - span["start"] >= _MIN_CHARS),
    )
    return F.when(
        text.rlike(_PREFILTER_PATTERN), F.transform(eligible_spans, add_features)
    ).otherwise(F.array())


def candidate_kind(candidate: Column) -> Column:
    """Return the kind of PII that the candidate's generator detects."""
    return name_array(generator.kind for generator in GENERATORS)[
        candidate["generator"]
    ]


def _generate_candidates(
    text: Column, generator_index: int, generator: CandidateGenerator
) -> Column:
    """Return one generator's spans. Spark does not report match offsets, so derive them from match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return named_struct(
                start=end - F.length(matches[i]),
                generator=F.lit(generator_index),
                end=end,
                is_certain=generator.is_certain(matches[i]),
                value=matches[i],
                before=F.right(gaps[i], F.lit(_CONTEXT_BEFORE)),
                after=F.left(gaps[i + 1], F.lit(_CONTEXT_AFTER)),
                cue_distance=_cue_distance(
                    F.right(gaps[i], F.lit(_CONTEXT_BEFORE)), generator.cues
                ),
            )

        return F.transform(
            running(
                F.transform(
                    matches, lambda value, i: F.length(gaps[i]) + F.length(value)
                )
            ),
            build_span,
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, generator.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(extract_matches(text, generator.pattern), build_spans_if_matched)


def _cue_distance(before: Column, cues: str) -> Column:
    """Count the words after the last cue in the same sentence, ignoring any word truncated by the context window."""
    sentence = F.regexp_replace(
        F.lower(before), rf"(?sU)^.*\w{{4}}[.!?]\s|^(?=.{{{_CONTEXT_BEFORE}}})\w+", ""
    )

    def count_words_after_cue(segments: Column) -> Column:
        return F.when(
            F.size(segments) > 1,
            F.regexp_count(F.element_at(segments, -1), F.lit(r"(?U)\w+")),
        )

    return F.least(
        let(F.split(sentence, rf"(?U)\b(?:{cues})\b"), count_words_after_cue),
        F.lit(_NO_CUE_DISTANCE),
    )


def _extract_features(span: Column) -> Column:
    value = span["value"]
    before = span["before"]
    after = span["after"]
    format_features = [
        span["generator"],
        F.length(value),
        F.length(extract_digits(value)),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        *(
            F.size(extract_matches(value, pattern))
            for pattern in ("[0-9]+", " ", r"\.", "-", "/", ":", r"[+(]", "[A-Za-z]+")
        ),
        value.startswith("0"),
        value.contains("::"),
        _is_card_number(value),
    ]
    non_pii_cue_distance = _cue_distance(before, _NON_PII_CUES)
    context_features = [
        span["cue_distance"],
        non_pii_cue_distance,
        span["cue_distance"] < non_pii_cue_distance,
        before.rlike(r"[\p{L}\p{N}_/=#]\z"),
        after.rlike(r"^[\p{L}\p{N}_/]"),
        before.rlike(r"[0-9)][ .:,-]?\z|\+\z"),
        after.rlike(r"^[ .:,-]?[0-9]"),
        before.rlike(r"[$€£] ?\z") | after.rlike(rf"^ ?(?:€|(?:{_UNITS})\b)"),
    ]
    return F.array(
        *(feature.cast("int") for feature in format_features + context_features)
    )
