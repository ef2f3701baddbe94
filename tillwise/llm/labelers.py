"""PII candidate patterns and the labeling functions that vote on their matches.

A candidate is a row with ``kind``, ``value`` and the text ``before`` and ``after`` it. A labeler is a column
expression that evaluates to 1 for PII, -1 for non-PII and 0 to abstain.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    coalesce,
    col,
    concat,
    conv,
    forall,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from tillwise.functions.literals import typed_literal


class CandidatePattern(NamedTuple):
    """A regex for PII candidates. ``hint`` is a prefilter and must match every text that ``pattern`` matches."""

    kind: str
    hint: str
    pattern: str


DIGIT_PATTERN = "[0-9]"
OBFUSCATED_AT_PATTERN = r"[\[(](?i:at)[\])]"
OBFUSCATED_DOT_PATTERN = r" ?[\[(](?i:dot)[\])] ?"
# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
BASE_PATTERNS = (
    CandidatePattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidatePattern("ip", DIGIT_PATTERN, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    CandidatePattern("card", DIGIT_PATTERN, r"[0-9](?:[ -]?[0-9])++"),
    CandidatePattern("phone", DIGIT_PATTERN, r"\+[0-9][ ().0-9-]+[0-9]"),
)
EXTENDED_PATTERNS = (
    CandidatePattern(
        "mailbox",
        OBFUSCATED_AT_PATTERN,
        rf"(?<![\w.+-])[\w.+-]++ ?{OBFUSCATED_AT_PATTERN} ?[\w-]++(?:(?:\.|{OBFUSCATED_DOT_PATTERN})[\w-]++)++",
    ),
    CandidatePattern(
        "host", ":", r"(?<![\w:])\p{XDigit}{1,4}(?::{1,2}\p{XDigit}{1,4}){2,7}(?![\w:])"
    ),
    CandidatePattern(
        "account",
        DIGIT_PATTERN,
        r"[0-9](?<!\w.)(?:[0-9]{3}(?:[ -][0-9]{4}){3}|[0-9]{11,18})(?!\w)",
    ),
    CandidatePattern(
        "telephone",
        DIGIT_PATTERN,
        r"(?=[+(\d])(?<!\w)(?:\+\d{1,3} )?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\w)",
    ),
    CandidatePattern(
        "ssn", DIGIT_PATTERN, r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"
    ),
    CandidatePattern(
        "iban",
        DIGIT_PATTERN,
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidatePattern("secret", DIGIT_PATTERN, r"(?<!\w)(?=\w{20})[A-Za-z_]*+[0-9]\w*+"),
    CandidatePattern(
        "name", r"\p{Lu}", r"\p{Lu}(?<![\p{L}\p{N}].)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}"
    ),
)
CANDIDATE_PATTERNS = BASE_PATTERNS + EXTENDED_PATTERNS

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    alice ana andreas anna antonio barbara carlos carmen catherine charles claire daniel david elena elizabeth emma
    francisco hans isabel isabelle jacques james jane javier jean jennifer john josé juan julia klaus laura linda
    lucía luis manuel maria marie mary maría michael michel monika nathalie nicolas patricia paul pedro peter philippe
    pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
""".split()
# Words indicating that a capitalised phrase names an organisation, a place or a work rather than a person.
NON_PERSON_WORDS = """
    agency association avenue bank city college commons company corporation council county department foundation group
    hotel inc institute lake licence license limited ministry museum park public reserved rights river road school
    society software states street united university version
""".split()
# Common top-level domains in email addresses.
TOP_LEVEL_DOMAINS = "at au be br ca ch cn com de edu es eu fr gov in info io it jp mx net nl org pl ru se uk us".split()
# Prefixes of the major card networks, common country calling codes, and prefixes of well-known access tokens.
CARD_PREFIXES = "^(4|5[1-5]|2[2-7]|3[0457-8]|6[0245])"
CALLING_CODES = r"^\+(1|7|3[0-49]|4[13-9]|5[2457]|6[145]|8[126]|91)"
TOKEN_PREFIXES = "^(AKIA|ASIA|AIza|gh[opsu]_|github_pat_|[ps]k_(live|test)_)"
# Context words that typically precede PII, and those that precede other numbers and codes.
PII_CONTEXT_WORDS = """
    account address call card carte compte contact correo courriel cuenta dear dr email fax frau herr iban ip karte key
    konto madame mail mobile monsieur mr mrs ms name password phone secret señor señora ssn tarjeta tel telefon
    telephone teléfono token téléphone
""".split()
NON_PII_CONTEXT_WORDS = """
    barcode build chapter checksum commit digest doi ean figure hash invoice isbn model order part patent release
    revision section serial sha sku timestamp tracking version
""".split()
# Units indicating that the preceding number is a measurement.
UNITS = "bytes dollars eur euros gb hz kb kg km mb meters miles ms ns percent seconds usd years".split()


def passes_base_rule() -> Column:
    """Return whether a base pattern match passes validation, or null for other candidate kinds."""
    n_digits = length(_extract_digits())
    has_valid_octets = forall(
        split("value", r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    rules = {
        "email": lit(True),
        "ip": has_valid_octets,
        "card": when(n_digits.between(14, 19), _passes_luhn()).otherwise(False),
        "phone": n_digits.between(10, 15),
    }
    return _dispatch_by_kind(rules)


def build_labelers() -> dict[str, Column]:
    """Build the labelers, keyed by name: three pattern-based, two lookup-based and two context-based."""
    value = col("value")
    value_words = extract_words("value")
    preceding_words = F.slice(reverse(extract_words("before")), 1, 3)
    format_checks = {
        **dict.fromkeys(
            ("email", "ip", "card", "phone", "mailbox", "telephone"), lit(True)
        ),
        "host": value.contains("::") | (regexp_count(value, lit(":")) == 7),
        "account": length(_extract_digits()).between(15, 16),
        "ssn": ~value.rlike("^(000|666|9)|-00-|0000$"),
        "secret": regexp_count(value, lit("[A-Za-z][0-9]")) >= 2,
    }
    lookup_checks = {
        **dict.fromkeys(
            ("email", "mailbox"),
            _contains_any(F.slice(value_words, -1, 1), TOP_LEVEL_DOMAINS),
        ),
        **dict.fromkeys(("card", "account"), value.rlike(CARD_PREFIXES)),
        **dict.fromkeys(("phone", "telephone"), value.rlike(CALLING_CODES)),
        "secret": value.rlike(TOKEN_PREFIXES),
    }
    passes_checksum = _dispatch_by_kind(
        {"card": _passes_luhn(), "account": _passes_luhn(), "iban": _passes_mod_97()}
    )
    is_name = col("kind") == "name"
    is_iban = col("kind") == "iban"
    is_person = _contains_any(value_words, GIVEN_NAMES) & ~_contains_any(
        value_words, NON_PERSON_WORDS
    )
    is_placeholder = value.rlike(
        r"^(0|127|255)\.|(?i)example$|xxxx"
    ) | _extract_digits().rlike(r"^(.)\1{7}|^0?12345678")
    has_non_pii_context = _contains_any(
        preceding_words, NON_PII_CONTEXT_WORDS
    ) | _contains_any(F.slice(extract_words("after"), 1, 1), UNITS)
    never = lit(False)
    return {
        "format": _vote(
            _dispatch_by_kind(format_checks), ~_dispatch_by_kind(format_checks)
        ),
        "checksum": _vote(passes_checksum, is_iban),
        "placeholder": _vote(never, is_placeholder),
        "known_prefix_or_ending": _vote(_dispatch_by_kind(lookup_checks), never),
        "known_name": _vote(
            is_name & is_person,
            is_name & ~_contains_any(F.slice(preceding_words, 1, 1), PII_CONTEXT_WORDS),
        ),
        "personal_context": _vote(
            _contains_any(preceding_words, PII_CONTEXT_WORDS), never
        ),
        "harmless_context": _vote(never, has_non_pii_context),
    }


def extract_words(column: str) -> Column:
    """Extract all runs of letters as lowercase words."""
    return regexp_extract_all(lower(column), lit(r"\p{L}+"), 0)


def _vote(is_pii: Column, is_non_pii: Column) -> Column:
    return when(is_pii, 1).when(is_non_pii, -1).otherwise(0)


def _dispatch_by_kind(checks: Mapping[str, Column]) -> Column:
    """Evaluate the check for the candidate's ``kind``, or return null if there is none."""
    return coalesce(
        *(when(col("kind") == kind, check) for kind, check in checks.items())
    )


def _contains_any(words: Column, keywords: list[str]) -> Column:
    return arrays_overlap(words, typed_literal(keywords, "array<string>"))


def _extract_digits() -> Column:
    return regexp_replace("value", "[^0-9]", "")


def _passes_luhn() -> Column:
    reversed_digits = reverse(regexp_extract_all("value", lit(DIGIT_PATTERN), 0)).cast(
        "array<int>"
    )
    terms = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    total = aggregate(
        terms, lit(0), lambda acc, term: acc + when(term > 9, term - 9).otherwise(term)
    )
    return total % 10 == 0


def _passes_mod_97() -> Column:
    rearranged = regexp_replace("value", "^(.{4})(.*)$", "$2$1")
    numbers = transform(
        regexp_extract_all(rearranged, lit("[A-Z0-9]"), 0),
        lambda char: conv(char, 36, 10),
    )
    return (
        aggregate(
            numbers, lit(0), lambda acc, number: concat(acc, number).cast("int") % 97
        )
        == 1
    )
