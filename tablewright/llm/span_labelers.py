"""Candidate PII span extraction and weak supervision labeling functions.

Each labeling function returns 1 for PII, -1 for non-PII, or 0 to abstain.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# The base kinds, which have fixed definitions, must come first.
KINDS = ("email", "ip", "card", "phone", "national_id", "credential", "address", "name")
BASE_KINDS = KINDS[:4]

# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = frozenset(
    """alice ana andreas anna antonio barbara bob camille carlos carmen charles claire daniel david elena elizabeth
    emily emma francisco hans isabel jacques james jane javier jean jennifer john jose josé juan julia jürgen karl
    klaus laura linda lucía luis maria marie mary maría michael michel monika nicolas oliver patricia paul peter
    pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang""".split()
)
# Capitalised words that are not part of a person's name.
_NON_NAME_WORDS = frozenset(
    """airport apache avenue bank city college commons company copyright corporation court creative foundation
    general group hospital hotel inc institute international license limited museum national new park policy privacy
    public reserved rights road school service software square states street terms the united university""".split()
)
_STREET_WORDS = frozenset(
    "ave avenida avenue boulevard calle drive lane place rd road rue street strasse straße".split()
)
_MAIL_PROVIDERS = frozenset(
    "aol gmail gmx hotmail icloud orange outlook proton web yahoo yandex".split()
)
_ROLE_MAILBOXES = (
    "admin",
    "info",
    "noreply",
    "no-reply",
    "sales",
    "support",
    "webmaster",
)
# Leading digits of American Express, Visa, Mastercard and Discover cards.
_CARD_ISSUER_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
_CALLING_CODES = ("+1", "+33", "+34", "+39", "+41", "+43", "+44", "+49", "+52")
# Access key prefixes of widely used services.
_KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "glpat-", "sk_live_", "xoxb-")
_RESERVED_IP_PREFIXES = ("0.", "127.", "255.")

# Context keywords: words that precede each PII kind, precede non-PII numbers, or may follow a span.
_CONTEXT_KEYWORDS = {
    "email": frozenset("contact correo courriel email mail mailto write".split()),
    "ip": frozenset("client host ip login server".split()),
    "card": frozenset(
        "amex card carte credit kreditkarte mastercard tarjeta visa".split()
    ),
    "phone": frozenset(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone".split()
    ),
    "national_id": frozenset("security ssn taxpayer".split()),
    "credential": frozenset("apikey bearer key passwd password secret token".split()),
    "address": frozenset(
        "address adresse dirección home live lives living resides".split()
    ),
    "name": frozenset(
        "contact dear dr frau herr madame monsieur mr mrs ms name patient prof señor señora signed".split()
    ),
}
_NON_PII_KEYWORDS = frozenset(
    "build checksum commit hash invoice isbn item order part release serial sha sku token tracking version".split()
)
_PERSON_VERBS = frozenset("asked lives replied said says told works wrote".split())
_UNITS = frozenset("bytes dollars eur euros kg km miles units usd".split())
_CONTEXT_CHARS = 40

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r"[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++"
)
_NUMERIC_RUN_PATTERN = re.compile(r"[0-9+(][0-9 ()./+-]*")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE_PATTERN = re.compile(
    r"(?<![0-9])(?:(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}|0[1-9](?:[ .][0-9]{2}){4})(?![0-9])"
)
_NATIONAL_ID_PATTERN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_KEY_CHARACTERS = string.ascii_letters + string.digits + "_-"
_KEY_PATTERN = re.compile(r"[A-Za-z0-9_-]*+")
_MIN_KEY_LENGTH = 20
_CHARACTER_RUN_PATTERN = re.compile(r"[0-9]+|[A-Z]?[a-z]+|[A-Z]+")
_ASSIGNMENT_PATTERN = re.compile(r"""[=:] ?["']?\Z""")
_CAPITALISED_WORD_PATTERN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"
_ADDRESS_PATTERN = re.compile(rf"[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}")
_NAME_PATTERN = re.compile(
    rf"({_CAPITALISED_WORD_PATTERN})(?:(?<=Mr|Ms|Dr)\.|(?<=Mrs)\.)? ({_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{0,2}})"
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGIT_PATTERN = re.compile("[^0-9]+")


class Span(NamedTuple):
    """The code point range ``[start, end)``. ``base`` is true if it matches its kind's fixed definition."""

    kind: str
    start: int
    end: int
    base: bool = False


class Mention(NamedTuple):
    """A span's text and surrounding context, as passed to the labeling functions."""

    kind: str
    value: str
    before: str
    after: str


def candidates(text: str) -> Iterator[Span]:
    """Yield all base spans, plus looser matches that may also be PII. Runs in time linear in the text length."""
    yield from (
        Span("email", start, end, True)
        for start, end in _find_email_addresses(text, _DOMAIN_PATTERN)
    )
    if "[at]" in text or "(at)" in text:
        yield from (
            Span("email", start, end)
            for start, end in _find_email_addresses(
                text, _OBFUSCATED_DOMAIN_PATTERN, gap=" "
            )
        )
    numeric_runs = list(_NUMERIC_RUN_PATTERN.finditer(text))
    yield from (
        Span("credential", start, end)
        for start, end in _find_key_candidates(text, numeric_runs)
    )
    for run in numeric_runs:
        if address_match := _ADDRESS_PATTERN.match(text, run.start()):
            yield Span("address", *address_match.span())
        if run.end() - run.start() >= len("0.0.0.0"):
            yield from _find_numeric_candidates(text, *run.span())
    for name_match in _NAME_PATTERN.finditer(text):
        yield Span(
            "name",
            name_match.start(
                2 if name_match[1].lower() in _CONTEXT_KEYWORDS["name"] else 1
            ),
            name_match.end(),
        )


def _find_email_addresses(
    text: str, domain_pattern: re.Pattern, gap: str = ""
) -> Iterator[tuple[int, int]]:
    """Yield email address offsets. Matching the domain first avoids starting a scan at every letter."""
    min_start = cursor = 0
    while domain_match := domain_pattern.search(text, cursor):
        prefix = text[min_start : domain_match.start()].removesuffix(gap)
        start = min_start + len(prefix.rstrip(_MAILBOX_CHARACTERS))
        if start < min_start + len(prefix):
            yield start, domain_match.end()
            min_start = cursor = domain_match.end()
        else:
            min_start = cursor = domain_match.start() + 1


def _find_key_candidates(
    text: str, numeric_runs: list[re.Match]
) -> Iterator[tuple[int, int]]:
    """Yield the offsets of long runs of access key characters around ``numeric_runs``."""
    end = 0
    for run in numeric_runs:
        if run.start() >= end and run[0][0].isdigit():
            start = end + len(text[end : run.start()].rstrip(_KEY_CHARACTERS))
            end = _KEY_PATTERN.match(text, run.start()).end()
            if end - start >= _MIN_KEY_LENGTH:
                yield start, end


def _find_numeric_candidates(text: str, start: int, end: int) -> Iterator[Span]:
    for kind, pattern, min_digits, max_digits in (
        ("ip", _IP_PATTERN, 4, 12),
        ("card", _CARD_PATTERN, 13, 19),
        ("phone", _PHONE_PATTERN, 7, 15),
    ):
        for match in pattern.finditer(text, start, end):
            is_base = _is_well_formed(kind, match[0])
            if is_base or min_digits <= len(_extract_digits(match[0])) <= max_digits:
                yield Span(kind, *match.span(), is_base)
    for kind, pattern in (
        ("phone", _LOCAL_PHONE_PATTERN),
        ("national_id", _NATIONAL_ID_PATTERN),
    ):
        yield from (
            Span(kind, *match.span()) for match in pattern.finditer(text, start, end)
        )


def _extract_digits(value: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", value)


def _words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_well_formed(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "credential":
        # Random strings switch between digits, uppercase and lowercase far more often than words do.
        return len(_CHARACTER_RUN_PATTERN.findall(value)) >= len(value) / 5
    digits = _extract_digits(value)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _passes_luhn(digits)
    if kind == "national_id":
        return (
            "000" < digits[:3] < "900"
            and digits[:3] != "666"
            and digits[3:5] != "00"
            and digits[5:] != "0000"
        )
    return 10 <= len(digits) <= 15


def strict_format(mention: Mention) -> int:
    """Regex: vote on whether the value has a valid format and checksum for its kind.

    Digits alone are not evidence of a phone number, and a random string is a credential only in an assignment.
    """
    if (
        mention.kind in ("name", "address")
        or mention.kind == "phone"
        and mention.value.isdigit()
    ):
        return 0
    if mention.kind != "email" and not _is_well_formed(mention.kind, mention.value):
        return -1
    return int(
        mention.kind != "credential" or bool(_ASSIGNMENT_PATTERN.search(mention.before))
    )


def inside_token(mention: Mention) -> int:
    """Regex: vote non-PII if the span is part of a longer identifier or word."""
    return -bool(
        re.search(r"(\w|\d[.-])\Z", mention.before)
        or re.match(r"\w|[.-]\d", mention.after)
    )


def known_personal(mention: Mention) -> int:
    """Gazetteer: vote PII for given names, street words, mail providers, card issuers, calling codes and key prefixes."""
    if prefixes := {
        "card": _CARD_ISSUER_PREFIXES,
        "phone": _CALLING_CODES,
        "credential": _KEY_PREFIXES,
    }.get(mention.kind):
        return int(mention.value.startswith(prefixes))
    gazetteer = {
        "name": _GIVEN_NAMES,
        "address": _STREET_WORDS,
        "email": _MAIL_PROVIDERS,
    }.get(mention.kind, frozenset())
    return int(not gazetteer.isdisjoint(_words(mention.value)))


def known_impersonal(mention: Mention) -> int:
    """Gazetteer: vote non-PII for non-person names, role mailboxes and reserved IP addresses."""
    if mention.kind == "name":
        return -(not _NON_NAME_WORDS.isdisjoint(_words(mention.value)))
    return -mention.value.startswith(
        {"email": _ROLE_MAILBOXES, "ip": _RESERVED_IP_PREFIXES}.get(mention.kind, ())
    )


def words_before(mention: Mention) -> int:
    """Context: vote based on the nearest keyword among the three words before the span."""
    for word in _words(mention.before)[:-4:-1]:
        if word in _CONTEXT_KEYWORDS[mention.kind] or word in _NON_PII_KEYWORDS:
            return 1 if word in _CONTEXT_KEYWORDS[mention.kind] else -1
    return 0


def word_after(mention: Mention) -> int:
    """Context: vote PII for a name followed by a verb like "said", and non-PII for other kinds followed by a unit."""
    next_word = _words(mention.after)[:1]
    if mention.kind == "name":
        return int(not _PERSON_VERBS.isdisjoint(next_word))
    return -(not _UNITS.isdisjoint(next_word))


# Prior accuracy of each labeling function.
LABELERS = {
    strict_format: 0.9,
    inside_token: 0.9,
    known_personal: 0.75,
    known_impersonal: 0.8,
    words_before: 0.9,
    word_after: 0.75,
}


def extract_evidence(text: str, span: Span) -> tuple[int, ...]:
    """Return each labeling function's vote on a span, followed by four surface features that none of them use."""
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    mention = Mention(span.kind, text[span.start : span.end], before, after)
    features = (
        before.rstrip().endswith(":"),
        before[-1:] in "\n",
        after[:1] in ".,;\n",
        mention.value.isalnum(),
    )
    return (*(labeler(mention) for labeler in LABELERS), *map(int, features))
