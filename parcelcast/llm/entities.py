"""PII detection using regex patterns with validators, plus known given names, titles and introductory phrases."""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from parcelcast.llm.person_names import GIVEN_NAMES, INTRODUCTIONS, TITLES, UNKNOWN
from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class Entity(NamedTuple):
    """An entity mention spanning the code point offsets ``[start, end)``."""

    start: int
    end: int
    kind: str
    gender: str = UNKNOWN


def strip_separators(value: str) -> str:
    """Remove all non-digit characters."""
    return "".join(filter(str.isdigit, value))


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_checksum(iban: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_card(value: str) -> bool:
    """Validate a card number. Any 16-digit number passes, since a mistyped card number is still sensitive."""
    digits = strip_separators(value)
    return len(digits) == 16 or (digits[0] in "23456" and luhn_checksum(digits) == 0)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(value) >= 7 and bool(strip_separators(value))


def _with_number_boundaries(pattern: str) -> str:
    """Wrap a pattern in lookarounds so it cannot match inside a word or a longer number."""
    return rf"(?<![0-9A-Za-z_]|[0-9][.-])(?:{pattern})(?![0-9A-Za-z_]|[.-][0-9])"


# Context keywords that precede a date of birth, and street name suffixes.
_BIRTH_CUES = (
    r"born(?: on)?|date of birth|birth ?date|dob|geboren am|née? le|nacid[oa] el"
)
_STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St"

# Maps each entity kind to its (pattern, validator). Earlier entries take precedence.
_ENTITY_RULES: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (r"(?<![\w.%+-])[.%+-]*+\K[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}", bool),
    "credential": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?\K"""
        r"(?:(?<==)|(?=[A-Za-z+/_-]*+[0-9]))[A-Za-z0-9+/_-]{6,}|\bAKIA\K[A-Z0-9]{16,}",
        bool,
    ),
    "iban": (
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        lambda value: iban_checksum(value) == 1,
    ),
    "birth_date": (
        rf"(?i:\b(?:{_BIRTH_CUES})):? ++\K"
        + _with_number_boundaries(
            r"[12][0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][12][0-9]{3}"
        ),
        bool,
    ),
    "street_address": (
        rf"\b[1-9][0-9]{{0,4}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}}?(?= (?:{_STREET_TYPES})\b)",
        bool,
    ),
    "ipv4": (
        _with_number_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "ipv6": (
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _is_ipv6,
    ),
    "card": (
        _with_number_boundaries(
            r"(?<!\+)[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
        ),
        _is_card,
    ),
    "ssn": (_with_number_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"), bool),
    "phone": (
        _with_number_boundaries(
            r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
            r"|\+[0-9](?:[ .()-]{0,2}[0-9]){7,14}"
            r"|0[1-9][0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{3,4}"
            r"|0[1-9](?:[ .][0-9]{2}){4}"
        ),
        bool,
    ),
}
_PATTERNS = {
    kind: regex.compile(pattern) for kind, (pattern, _) in _ENTITY_RULES.items()
}

_GENDER_OF_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_GENDER_OF_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_ANY_NAME = "|".join(_GENDER_OF_NAME)
_ANY_TITLE = "|".join(_GENDER_OF_TITLE)
_PROPER_NOUN = (
    rf"(?!(?:{_ANY_TITLE})\b)(?:O'|Ma?c)?\p{{Lu}}\p{{Ll}}+(?:-\p{{Lu}}\p{{Ll}}+)?"
)
_PERSON = regex.compile(
    rf"\b(?:(?P<title>{_ANY_TITLE})\.? (?:(?P<given>{_PROPER_NOUN}) )?|(?P<given>{_ANY_NAME}) )"
    rf"(?:(?P<middle>{_ANY_NAME}) |\p{{Lu}}\. )?(?P<surname>{_PROPER_NOUN})\b"
)
_ANY_INTRODUCTION = "|".join(INTRODUCTIONS)
_INTRODUCED_NAME = regex.compile(
    rf"(?i:\b(?:{_ANY_INTRODUCTION}))\s++(?P<given>{_PROPER_NOUN})(?: (?P<surname>{_PROPER_NOUN}))?\b"
)
_NAME_PAIR = regex.compile(
    rf"\b(?=(?P<given>{_PROPER_NOUN}) (?P<surname>{_PROPER_NOUN})\b)"
)
_NO_LETTER = regex.compile(r"@.*|\P{L}")
_CAPITALISED = regex.compile(r"\b(?:O')?\p{Lu}\p{L}++(?:-\p{Lu}\p{L}++)?")

# RE2 prefilter pattern that matches every text containing an entity.
ENTITY_HINT = (
    rf"[0-9@=]|AKIA|(?:{_ANY_TITLE}|{_ANY_NAME})\.? [^a-z]|(?i:{_ANY_INTRODUCTION})"
)


def find_entities(text: str) -> list[Entity]:
    """Return all entity mentions, sorted by offset. Mentions never overlap."""
    entities, masked_text = [], text
    for kind, (_, is_valid) in _ENTITY_RULES.items():
        mentions = [
            Entity(*match.span(), kind)
            for match in _PATTERNS[kind].finditer(masked_text)
            if is_valid(match[0])
        ]
        masked_text = replace_mentions(
            masked_text,
            mentions,
            ["\0" * (mention.end - mention.start) for mention in mentions],
        )
        entities += mentions
    email_local_parts = {
        _NO_LETTER.sub("", text[e.start : e.end]).lower()
        for e in entities
        if e.kind == "email"
    }
    return sorted(entities + _find_name_mentions(masked_text, email_local_parts))


def replace_mentions(text: str, mentions: list[Entity], replacements: list[str]) -> str:
    """Replace each mention with the corresponding replacement. Mentions must be sorted by offset."""
    segments, prev_end = [], 0
    for mention, replacement in zip(mentions, replacements, strict=True):
        segments += text[prev_end : mention.start], replacement
        prev_end = mention.end
    return "".join(segments) + text[prev_end:]


def _find_person_names(
    text: str, email_local_parts: set[str]
) -> Iterator[dict[str, str | None]]:
    """Yield names identified by a title, a known given name, an introductory phrase or a matching email local part."""
    yield from (
        match.groupdict()
        for pattern in (_PERSON, _INTRODUCED_NAME)
        for match in pattern.finditer(text)
    )
    for match in _NAME_PAIR.finditer(text) if email_local_parts else ():
        given, surname = (
            _NO_LETTER.sub("", part).lower() for part in match.group("given", "surname")
        )
        if email_local_parts & {given + surname, surname + given, given[0] + surname}:
            yield match.groupdict()


def _find_name_mentions(text: str, email_local_parts: set[str]) -> list[Entity]:
    """Find every capitalised occurrence of a detected name part, including standalone and all-caps occurrences."""
    name_parts: dict[str, tuple[str, str]] = {}
    for person in _find_person_names(text, email_local_parts):
        genders = (
            _GENDER_OF_TITLE.get(person.get("title"), UNKNOWN),
            _GENDER_OF_NAME.get(person["given"], UNKNOWN),
        )
        gender = next(
            (candidate for candidate in genders if candidate != UNKNOWN), UNKNOWN
        )
        for group, kind in (
            ("given", "given_name"),
            ("middle", "given_name"),
            ("surname", "surname"),
        ):
            if person.get(group):
                name_parts.setdefault(person[group].lower(), (kind, gender))
    words = _CAPITALISED.finditer(text) if name_parts else ()
    return [
        Entity(*word.span(), *name_parts[word[0].lower()])
        for word in words
        if word[0].lower() in name_parts
    ]
