"""Regex matchers that find candidate PII spans, and the labeling functions that vote on each candidate.

A labeler is a column expression that returns 1 (PII), -1 (not PII) or 0 (abstain). The patterns use possessive
quantifiers and start guards, so they run in linear time and cannot overflow the stack on texts of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    coalesce,
    conv,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from riskloom.llm.columns import evaluate_once

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "address", "name")
LABELERS = ("layout", "checksum", "gazetteer", "context")

# Gazetteer terms that indicate PII when a candidate contains them.
GIVEN_NAMES = """
    ahmed alice ana andrea andreas anna anne antonio barbara bob camille carlos carmen charles claire daniel david
    elena elizabeth emily emma fatima francisco françois george hans helen isabel jacques james jane javier jean
    jennifer jessica john jorge josé joseph juan julia jürgen karen klaus laura linda lucía luis lukas manuel margaret
    maria maría marie mary matthew michael michel miguel mohammed monika nathalie nicolas olivia patricia paul pedro
    peter petra philippe pierre priya richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
"""
MAIL_PROVIDERS = (
    "aol gmail gmx googlemail hotmail icloud outlook proton protonmail yahoo yandex"
)
STREET_WORDS = "ave avenida avenue blvd boulevard calle lane rd road rue street"
# Gazetteer terms that indicate a false positive.
SHARED_MAILBOXES = "admin info noreply postmaster sales support webmaster"
NON_PERSON_WORDS = """
    airport avenue bank church city college company customer department hospital hotel inc lake ltd museum park river
    road school service square station street team university
"""
PLACEHOLDERS = "changeme dummy example placeholder redacted sample your"
# Keywords shortly before a candidate that indicate either its PII kind or a non-PII identifier.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel e-mail email mail write",
    "ip": "address client host ip login",
    "card": "amex card carte kreditkarte mastercard tarjeta visa",
    "phone": "call fax mobile phone tel telefon teléfono téléphone",
    "ssn": "security ssn taxpayer",
    "iban": "account compte cuenta iban konto transfer",
    "secret": "api_key apikey bearer key passwd password secret token",
    "address": "address adresse dirección live lives ship",
}
HONORIFICS = "dr frau herr madame monsieur mr mrs ms prof señor señora"
TITLES = f"dear signed {HONORIFICS}"
PASSWORD_KEYS = "api_key apikey passwd password secret"
NON_PII_KEYWORDS = (
    "build checksum commit invoice isbn order part release serial sku tracking version"
)

# Capitalised words that start a phrase or a salutation rather than a name.
PHRASE_OPENERS = "customer hiring madam our sir the this valued your"

# The conventional format of each PII kind.
FORMAT_PATTERNS = {
    "email": r"[^@]{1,64}(?:@|[\[(]at[\])]).{1,255}(?:\.|[\[(]dot[\])] ?)[A-Za-z]{2,24}",
    "ip": r"(?:(?:0|[1-9][0-9]{0,2})\.){3}(?:0|[1-9][0-9]{0,2})|[23Ff][0-9A-Fa-f]{3}:.+",
    "card": r"[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5}",
    "phone": r"(?:\+[1-9][0-9]{0,2}[ .-]?)?(?:\([0-9]{1,4}\)[ .-]?)?[0-9](?:[ .-]?[0-9]){6,12}",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4})(?: ?[A-Z0-9]){0,24}[0-9]",
    "secret": r"(?:AKIA|ghp_|sk-|sk_live_|xox[bp]-|-----BEGIN )(?s:.+)",
    "address": r"[1-9].+",
    "name": rf"(?!(?i:{'|'.join(PHRASE_OPENERS.split())}) )\S++(?: \S++){{0,3}}+",
}


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return value.contains(":") | forall(
        split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        terms = transform(
            reversed_digits,
            lambda digit, i: digit + i % 2 * (digit - 9 * (digit > 4).cast("int")),
        )
        return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0

    return evaluate_once(
        _extract_digits(value),
        lambda digits: when(length(digits).between(14, 19), passes_luhn(digits)),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_ssn(value: Column) -> Column:
    return ~value.rlike(r"\A(?:000|666|9)|-00-|0000\z")


def _is_iban(value: Column) -> Column:
    rearranged = regexp_replace(regexp_replace(value, " ", ""), r"\A(.{4})(.*)", "$2$1")
    numbers = transform(
        split(rearranged, ""), lambda char: conv(char, 36, 10).cast("int")
    )
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )
    return remainder == 1


CHECKSUMS = {
    "ip": _is_ip,
    "card": _is_card,
    "phone": _is_phone,
    "ssn": _is_ssn,
    "iban": _is_iban,
}


@dataclass(frozen=True)
class PatternMatcher:
    """Defines candidates as the leftmost non-overlapping matches of ``pattern`` in texts that pass prefilter ``clue``.

    Matches of a ``base`` matcher that pass their kind's checksum are treated as PII regardless of the votes.
    """

    kind: str
    pattern: str
    clue: str
    base: bool = False


def _regex_alternation(words: str) -> str:
    return f"(?iu:{'|'.join(words.split())})"


# Cheap checks that let most texts skip most patterns.
PREFILTERS: dict[str, Callable[[Column], Column]] = {
    "at_sign": lambda text: text.contains("@"),
    "spelled_at": lambda text: text.contains("[at]") | text.contains("(at)"),
    "digit": lambda text: text.rlike("[0-9]"),
    "hex_groups": lambda text: text.rlike(":[0-9A-Fa-f]{0,4}:"),
    "assignment": lambda text: text.rlike(
        f"[=:](?<={_regex_alternation(PASSWORD_KEYS)} ?.)"
    ),
    "private_key": lambda text: text.contains("PRIVATE KEY-----"),
    "anything": lambda text: lit(True),
}

_MAILBOX = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_NOT_IN_NUMBER = r"(?<![\w+(.-])(?<![0-9)] )"
_HEX = "[0-9A-Fa-f]{1,4}"
_IP_VERSION_6 = f"{_HEX}(?:(?::{_HEX}){{7}}|(?::{_HEX}){{0,5}}:(?::{_HEX}){{1,6}})"
_AFTER_KEY = rf"""(?<={_regex_alternation(PASSWORD_KEYS)} ?[=:] ?["']?)"""
_PEM_KEY_MARKER = "[A-Z ]{0,20}PRIVATE KEY-----"
_HONORIFIC = f"(?:{'|'.join(HONORIFICS.title().split())})"
_NO_SHOUT_BEFORE = r"(?<!\p{L}|\p{Lu}\W\W?)"
_NO_SHOUT_AFTER = r"(?!\p{L}|\W\W?\p{Lu}{2})"
_UPPERCASE_NAME = (
    rf"(?:{'|'.join(GIVEN_NAMES.upper().split())})(?: \p{{Lu}}{{2,}}+){{1,2}}+"
)

PATTERN_MATCHERS = (
    PatternMatcher(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        "at_sign",
        base=True,
    ),
    PatternMatcher(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "digit", base=True
    ),
    PatternMatcher("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", "digit", base=True),
    PatternMatcher("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "digit", base=True),
    PatternMatcher(
        "email",
        rf"(?<!{_MAILBOX}){_MAILBOX}++ ?[\[(]at[\])] ?{_DOMAIN_LABEL}(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_LABEL})++",
        "spelled_at",
    ),
    PatternMatcher(
        "phone",
        rf"(?=[(0-9]){_NOT_IN_NUMBER}(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[.-]\d{{4}}(?![\w-])",
        "digit",
    ),
    PatternMatcher(
        "ssn", rf"(?=[0-9]){_NOT_IN_NUMBER}\d{{3}}-\d{{2}}-\d{{4}}(?![\w-])", "digit"
    ),
    PatternMatcher(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)",
        "digit",
    ),
    PatternMatcher(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
        "digit",
    ),
    PatternMatcher(
        "address",
        rf"\d(?<![\w.].)\d{{0,4}}+,? (?:rue |avenue )?{_CAPITALISED}(?: {_CAPITALISED}){{0,3}}",
        "digit",
    ),
    PatternMatcher(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_regex_alternation(TITLES)} ){_CAPITALISED}(?: {_CAPITALISED})++",
        "anything",
    ),
    PatternMatcher("ip", rf"(?<![\w:]){_IP_VERSION_6}(?![\w:])", "hex_groups"),
    PatternMatcher(
        "secret",
        rf"-----BEGIN {_PEM_KEY_MARKER}(?:[A-Za-z0-9+/=\s]++-----END {_PEM_KEY_MARKER})?",
        "private_key",
    ),
    # Context keywords and the gazetteer find candidates that have no distinctive format.
    PatternMatcher(
        "phone",
        rf"(?=0)(?<=\b{_regex_alternation(CONTEXT_KEYWORDS['phone'])}[.:]? )0\d{{1,4}}(?: ?\d){{5,10}}+(?![\w-])",
        "digit",
    ),
    PatternMatcher(
        "secret",
        rf"""{_AFTER_KEY}(?![\w-]{{20}}|{_regex_alternation(PLACEHOLDERS)}\b)[^\s"',;]{{6,}}+""",
        "assignment",
    ),
    PatternMatcher(
        "name",
        rf"(?=\p{{Lu}})(?<=\b{_HONORIFIC}\.? ){_CAPITALISED}(?! {_CAPITALISED})",
        "anything",
    ),
    PatternMatcher(
        "name",
        rf"(?=\p{{Lu}}{{2}}){_NO_SHOUT_BEFORE}{_UPPERCASE_NAME}{_NO_SHOUT_AFTER}",
        "anything",
    ),
)


def passes_checksum(kind: str, value: Column) -> Column:
    """Return whether ``value`` passes the checksum for ``kind``. Always true for kinds without a checksum."""
    return (
        coalesce(CHECKSUMS[kind](value), lit(False)) if kind in CHECKSUMS else lit(True)
    )


def votes(kind: str, value: Column, left_context: Column) -> Column:
    """Return the votes of all ``LABELERS`` on a candidate, given the text immediately preceding it."""
    return array(
        _layout_vote(kind, value),
        _checksum_vote(kind, value),
        _gazetteer_vote(kind, value),
        _context_vote(kind, left_context),
    )


def _vote(is_positive: Column | bool, is_negative: Column | bool) -> Column:
    return when(lit(is_negative), -1).when(lit(is_positive), 1).otherwise(0)


def _layout_vote(kind: str, value: Column) -> Column:
    is_match = value.rlike(rf"\A(?:{FORMAT_PATTERNS[kind]})\z")
    # Name and address formats are too generic to confirm PII, and secrets have too many formats to rule one out.
    return _vote(
        False if kind in ("address", "name") else is_match,
        False if kind == "secret" else ~is_match,
    )


def _checksum_vote(kind: str, value: Column) -> Column:
    return (
        when(passes_checksum(kind, value), 1).otherwise(-1)
        if kind in CHECKSUMS
        else lit(0)
    )


def _gazetteer_vote(kind: str, value: Column) -> Column:
    def contains_any(words: str) -> Column:
        return arrays_overlap(
            split(lower(value), r"\P{L}+"), split(lit(" ".join(words.split())), " ")
        )

    match kind:
        case "email":
            return _vote(
                contains_any(MAIL_PROVIDERS + GIVEN_NAMES),
                contains_any(SHARED_MAILBOXES),
            )
        case "secret":
            return _vote(False, contains_any(PLACEHOLDERS))
        case "address":
            return _vote(contains_any(STREET_WORDS), False)
        case "name":
            return _vote(contains_any(GIVEN_NAMES), contains_any(NON_PERSON_WORDS))
    return lit(0)


def _context_vote(kind: str, left_context: Column) -> Column:
    def is_preceded_by(keywords: str) -> Column:
        """Return whether a keyword is the last or second-to-last word before the candidate."""
        return left_context.rlike(
            rf"(?<!\p{{L}}){_regex_alternation(keywords)}(?:\P{{L}}++\p{{L}}++)?\P{{L}}*+\z"
        )

    if kind == "name":
        return _vote(
            left_context.rlike(
                rf"(?<!\p{{L}})(?:{_regex_alternation(TITLES)}\.?|(?i:name(?: is|:))) \z"
            ),
            False,
        )
    return _vote(
        is_preceded_by(CONTEXT_KEYWORDS[kind]), is_preceded_by(NON_PII_KEYWORDS)
    )
