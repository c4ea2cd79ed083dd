"""Labelling functions for PII detection. Each votes 1 (PII), -1 (not PII) or 0 (abstain) on a candidate.

They are column expressions over a candidate's ``kind``, ``value``, ``valid`` flag and left context (``before``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Common given and family names in the most widely spoken languages.
GIVEN_NAMES = """
    Ahmed Aisha Ali Alice Amit Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima Francisco François Hans Hiroshi Ibrahim Isabel Ivan Jacques James Jane Javier Jean
    Jennifer Jessica Jing John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Louis Lucía Lukas Manuel María
    Maria Marie Mary Matthew Michael Ming Mohammed Monika Muhammad Nathalie Nicolas Olga Olivia Omar Patricia Paul Pedro
    Peter Philippe Pierre Priya Rahul Richard Robert Sabine Sarah Sergei Sophie Stefan Susan Thomas Ursula Wei William
    Wolfgang Yuki
""".split()
FAMILY_NAMES = """
    Bernard Chen Davis Dubois Fernández Fischer García González Gupta Hassan Hernández Huang Ivanov Johnson Jones Khan
    Kim Kumar Lee Li Liu López Martin Martínez Miller Müller Nguyen Okafor Patel Pérez Rodríguez Rossi Santos Sato
    Schmidt Schneider Sharma Silva Singh Smith Suzuki Tanaka Wang Williams Wilson Wu Yang Zhang
""".split()

# Access token prefixes of well-known services.
TOKEN_PREFIXES = ("AKIA", "AIza", "eyJ", "gh[pousr]_", "glpat-", "sk[-_]", "xox[abp]-")

# Gazetteer pattern for each kind: common top-level domains, card issuer prefixes, calling codes, IBAN country codes,
# well-known access token prefixes, given names and street types.
_GAZETTEER_PATTERNS = {
    "email": r"(?i)\.(com|org|net|edu|gov|info|io|[a-z]{2})$",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|62|65|35)",
    "phone": r"^\+(1|7|2[07]|3[0-49]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "iban": r"^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
    "secret": f"^({'|'.join(TOKEN_PREFIXES)})",
    "name": f"^({'|'.join(GIVEN_NAMES)}) ",
    "address": r" (Street|St|Avenue|Ave|Road|Rd|Lane|Drive)$",
}
# Kinds for which a gazetteer miss is a negative vote rather than an abstention.
_CLOSED_LIST_KINDS = ("card", "iban", "address")

# Conventional formats for each kind.
_FORMAT_PATTERNS = {
    "email": r"^[A-Za-z][^@]{1,63}@",
    "ip": r"^[1-9][0-9]{0,2}(\.(0|[1-9][0-9]{0,2})){3}$",
    "card": r"^[0-9]{4}([ -][0-9]{4}){3}$",
    "phone": r"^(\+[0-9]{1,3} |\([0-9]{3}\) |[0-9]{3}-[0-9]{3}-[0-9]{4}$)",
    "iban": r"^.{15,42}$",
    "secret": r"^([0-9a-f]{32,64}$|[A-Z0-9]{20}$|(?=.*?[a-z][A-Z])(?=.*?[0-9][A-Za-z]))",
    "address": r"^[1-9]",
}
# Matches placeholder values, and words joined into a path or slug.
_PLACEHOLDER = r"(?i)(\w)\1{7}|^[a-z]{3,20}([/_-][a-z]{3,20}){2}"

# Context keywords that precede a value of each kind (positive) or an unrelated number or code (negative).
_POSITIVE_CUES = {
    "email": "e-?mail|contact|write to|correo|courriel",
    "ip": "ip|host|server|client|address",
    "card": "card|visa|mastercard|amex|tarjeta|carte|karte",
    "phone": "phone|tel|call|mobile|fax|teléfono|téléphone|telefon",
    "ssn": "ssn|social security",
    "iban": "iban|account|cuenta|compte|konto",
    "secret": "token|secret|key|apikey|password|passwd|bearer|credential",
    "name": "mrs?|ms|dr|prof|dear|name is|signed|sra?|mme|herr|frau",
    "address": "address|lives at|ship to|located at",
}
_NEGATIVE_CUES = "version|release|order|invoice|isbn|serial|tracking|commit|checksum|sha1|sha256|md5|href|src"


class Labeler(NamedTuple):
    """A labelling function. ``accuracy`` is its prior accuracy, assumed before any data is seen."""

    name: str
    vote: Callable[[], Column]
    accuracy: float


def _matches(column: str, patterns: Mapping[str, str]) -> Column:
    conditions = (
        when(col("kind") == kind, col(column).rlike(pattern))
        for kind, pattern in patterns.items()
    )
    return coalesce(*conditions, lit(False))


def _preceding_cue_pattern(cues: str, max_words_between: int = 2) -> str:
    return rf"(?iU)(?<![^\W_])({cues})(\W+\w+){{0,{max_words_between}}}\W+$"


def _label_by_validity() -> Column:
    return when(col("valid"), 1).when(~col("valid"), -1).otherwise(0)


def _label_by_format() -> Column:
    return (
        when(col("value").rlike(_PLACEHOLDER), -1)
        .when(_matches("value", _FORMAT_PATTERNS), 1)
        .otherwise(0)
    )


def _label_by_gazetteer() -> Column:
    return (
        when(_matches("value", _GAZETTEER_PATTERNS), 1)
        .when(col("kind").isin(*_CLOSED_LIST_KINDS), -1)
        .otherwise(0)
    )


def _label_by_family_name() -> Column:
    return _matches("value", {"name": f" ({'|'.join(FAMILY_NAMES)})$"}).cast("int")


def _label_by_digits() -> Column:
    return -_matches("value", {"secret": "^[^0-9]*+$"}).cast("int")


def _label_by_context() -> Column:
    has_positive_cue = _matches(
        "before",
        {
            kind: _preceding_cue_pattern(cues, 0 if kind == "name" else 2)
            for kind, cues in _POSITIVE_CUES.items()
        },
    )
    return (
        when(has_positive_cue, 1)
        .when(col("before").rlike(_preceding_cue_pattern(_NEGATIVE_CUES)), -1)
        .otherwise(0)
    )


LABELERS = (
    Labeler("check", _label_by_validity, 0.99),
    Labeler("layout", _label_by_format, 0.7),
    Labeler("digits", _label_by_digits, 0.6),
    Labeler("gazetteer", _label_by_gazetteer, 0.85),
    Labeler("family_name", _label_by_family_name, 0.85),
    Labeler("context", _label_by_context, 0.9),
)
