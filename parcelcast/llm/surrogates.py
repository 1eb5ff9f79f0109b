"""Keyed PII surrogates that preserve each value's type, script, gender and format."""

import hashlib
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from itertools import count

import regex

from parcelcast.llm.entities import (
    Entity,
    strip_separators,
    iban_checksum,
    luhn_checksum,
)
from parcelcast.llm.person_names import (
    GIVEN_NAMES,
    SURNAME_ENDINGS,
    SYLLABLE_LETTERS,
    UNKNOWN,
)
from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_NAME_KINDS = ("given_name", "surname")
# Entity kinds whose surrogates are sampled from a pool. All others are permuted.
_POOLED_KINDS = (*_NAME_KINDS, "street_address", "birth_date")
_NUMBER_KINDS = ("card", "phone", "ssn")
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# A phone number's country code or trunk prefix, which is preserved.
_DIAL_PREFIX = regex.compile(r"\+[17]|1(?=[ .(-])|\+[0-9]{2}|0")
_DIGIT_RUN = regex.compile("[0-9]+")
_LETTER_RUN = regex.compile(r"(\p{L}+)")

# Number of collisions after which a generated name gets longer, so that the pool is never exhausted.
ATTEMPTS_PER_LENGTH = 16
# A text can contain nearly every value of a short format. Past this limit, surrogates need only differ from each other.
_MAX_ATTEMPTS_TO_AVOID_ORIGINALS = 256


class KeyedSampler:
    """Pseudorandom sampling and permutation that is deterministic for a given secret and looks random without it."""

    def __init__(self, secret: str) -> None:
        self._key = hashlib.sha256(secret.encode()).digest()
        self._alphabets: dict[str, str] = {}

    def pick(self, context: str, options: Sequence[Sequence[str]]) -> list[str]:
        """Sample one item from each sequence in ``options``."""
        indexes = [0] * len(options)
        self._sweep(context, indexes, options, range(len(options)), 1)
        return [pool[index] for pool, index in zip(options, indexes)]

    def permute(
        self, context: str, symbols: Sequence, alphabets: Sequence[Sequence]
    ) -> list:
        """Map a symbol sequence to another over the same alphabets, using a bijection with no fixed points.

        The value is encrypted with a forward and a backward pass, incremented by one and then decrypted.
        """
        indexes = [
            alphabet.index(symbol) for symbol, alphabet in zip(symbols, alphabets)
        ]
        positions = [i for i, alphabet in enumerate(alphabets) if len(alphabet) > 1]
        passes = ((f"forth:{context}", positions), (f"back:{context}", positions[::-1]))
        for pass_context, order in passes:
            self._sweep(pass_context, indexes, alphabets, order, 1)
        for i in positions[-1:]:
            indexes[i] += 1
        for pass_context, order in reversed(passes):
            self._sweep(pass_context, indexes, alphabets, order, -1)
        return [alphabet[index] for alphabet, index in zip(alphabets, indexes)]

    def scramble(
        self, context: str, value: str, get_alphabet: Callable[[str], str] | None = None
    ) -> str:
        """Substitute a value's letters and digits, preserving script and case. Other characters are unchanged."""
        return "".join(
            self.permute(
                context, value, list(map(get_alphabet or self._alphabet, value))
            )
        )

    def _sweep(
        self,
        context: str,
        indexes: list[int],
        alphabets: Sequence[Sequence],
        order: Sequence[int],
        sign: int,
    ) -> None:
        """Shift each index in place by a keyed hash of the preceding unshifted indexes. ``sign=-1`` inverts this."""
        hasher = hashlib.blake2b(
            f"{len(indexes)}:{context}".encode(), key=self._key, digest_size=8
        )
        for i in order:
            old_index = indexes[i]
            indexes[i] = (
                old_index + sign * int.from_bytes(hasher.digest(), "big")
            ) % len(alphabets[i])
            hasher.update(f":{old_index if sign > 0 else indexes[i]}".encode())

    def _alphabet(self, character: str) -> str:
        if character not in self._alphabets:
            block_start = ord(character) & -128
            candidates = (
                map(chr, range(block_start, block_start + 128))
                if character.isalnum()
                else character
            )
            char_class = (unicodedata.category(character), _unicode_script(character))
            matches = (
                char
                for char in candidates
                if (unicodedata.category(char), _unicode_script(char)) == char_class
            )
            self._alphabets[character] = "".join(matches)
        return self._alphabets[character]


class SurrogateGenerator:
    """Generate surrogates for the entities in one text.

    Mentions of the same value share a surrogate regardless of formatting. A surrogate that collides with another one,
    or with any original value in the text, is resampled. ``preassigned`` holds existing assignments as
    (kind, value, surrogate) tuples.
    """

    def __init__(
        self,
        sampler: KeyedSampler,
        text: str,
        entities: Sequence[Entity],
        preassigned: Iterable[Sequence[str]] = (),
    ) -> None:
        self._choices = sampler
        self._text = text
        self._entities = entities
        self._originals = {self._identity(entity) for entity in entities}
        self._names = {
            self._identity(entity): entity
            for entity in entities
            if entity.kind in _NAME_KINDS
        }
        self._chosen = {
            (kind, value): surrogate for kind, value, surrogate in preassigned
        }
        self._issued = set(self._chosen.values())

    def pooled_values(self) -> list[tuple[str, str, str]]:
        """Return (kind, value, gender) for each name, street and date, whose surrogates can collide across texts."""
        pooled = (entity for entity in self._entities if entity.kind in _POOLED_KINDS)
        return sorted(
            {(entity.kind, self._identity(entity), entity.gender) for entity in pooled}
        )

    def of(self, entity: Entity) -> str:
        """Return the replacement text for a mention."""
        value = self._text[entity.start : entity.end]
        surrogate = self._settled(entity)
        if entity.kind in (*_NUMBER_KINDS, "iban"):
            return _apply_original_format(value, surrogate)
        if entity.kind == "street_address":
            house_number = self._choices.scramble(
                f"house:{surrogate}", value.partition(" ")[0], _house_number_alphabet
            )
            return f"{house_number} {surrogate.title()}"
        if entity.kind != "credential" and value.isupper():
            return surrogate.upper()
        return surrogate.title() if entity.kind in _NAME_KINDS else surrogate

    def _identity(self, entity: Entity) -> str:
        """Return the normalised value shared by all mentions of an entity. For an address, this is the street."""
        value = self._text[entity.start : entity.end]
        if entity.kind == "street_address":
            value = value.partition(" ")[2]
        if entity.kind == "phone" and (prefix := _DIAL_PREFIX.match(value)):
            value = value[prefix.end() :]
        if entity.kind in _NUMBER_KINDS:
            return strip_separators(value)
        return (
            value.replace(" ", "")
            if entity.kind in ("iban", "credential")
            else value.lower()
        )

    def _settled(self, entity: Entity) -> str:
        canonical_value = self._identity(entity)
        attempts = count()
        while (entity.kind, canonical_value) not in self._chosen:
            attempt = next(attempts)
            surrogate = self.draw(entity, canonical_value, attempt)
            is_original = (
                surrogate in self._originals
                and attempt < _MAX_ATTEMPTS_TO_AVOID_ORIGINALS
            )
            if not is_original and surrogate not in self._issued:
                self._chosen[entity.kind, canonical_value] = surrogate
                self._issued.add(surrogate)
        return self._chosen[entity.kind, canonical_value]

    def draw(self, entity: Entity, value: str, attempt: int) -> str:
        """Generate a candidate surrogate matching the entity's kind and gender, without checking for collisions."""
        context = f"{entity.kind}:{attempt}"
        scramble = self._choices.scramble
        if entity.kind in _NAME_KINDS:
            return self._name(entity, value, attempt)
        if entity.kind == "email":
            return self._email(context, value)
        if entity.kind == "birth_date":
            return self._date(f"{context}:{value}", value, attempt)
        if entity.kind == "street_address":
            return " ".join(
                self._name(entity, word, attempt) for word in value.split(" ")
            )
        if entity.kind == "card":
            body = value[0] + scramble(context, value[1:-1])
            return body + str((luhn_checksum(value) - luhn_checksum(body + "0")) % 10)
        if entity.kind == "iban":
            country = value[:2]
            account = scramble(context, value[4:])
            return (
                f"{country}{98 - iban_checksum(f'{country}00{account}'):02d}{account}"
            )
        if entity.kind == "ipv4":
            raw_octets = value.split(".")
            octets = list(map(int, raw_octets))
            permuted = self._choices.permute(
                context, octets, [_OCTETS_BY_WIDTH[len(str(octet))] for octet in octets]
            )
            return ".".join(
                str(octet).zfill(len(raw)) for octet, raw in zip(permuted, raw_octets)
            )
        is_hex = entity.kind == "ipv6" or not value.lower().strip("0123456789abcdef")
        return scramble(context, value, _hex_alphabet if is_hex else None)

    def _name(self, entity: Entity, value: str, attempt: int) -> str:
        script = _unicode_script(value[0])
        context = f"{entity.kind}:{attempt}:{value}"
        n_extra = attempt // ATTEMPTS_PER_LENGTH
        if entity.kind == "given_name" and (script, entity.gender) in GIVEN_NAMES:
            return "-".join(
                self._choices.pick(
                    context, [GIVEN_NAMES[script, entity.gender]] * (1 + n_extra)
                )
            ).lower()
        if script not in SURNAME_ENDINGS:
            return self._choices.scramble(context, value + value[-1] * n_extra)
        endings = SURNAME_ENDINGS[script].get(
            entity.gender, SURNAME_ENDINGS[script][UNKNOWN]
        )
        return "".join(
            self._choices.pick(
                context, [*SYLLABLE_LETTERS[script] * (2 + n_extra), endings]
            )
        )

    def _date(self, context: str, value: str, attempt: int) -> str:
        """Generate a date in a nearby year, valid for day-first or month-first input. Retries widen the year range."""
        max_year_shift = 5 + attempt

        def get_field_options(field: str) -> list[str]:
            number = int(field)
            if len(field) == 4:
                return [
                    f"{year:04d}"
                    for year in range(
                        max(number - max_year_shift, 1), number + max_year_shift + 1
                    )
                ]
            return [
                str(option).zfill(len(field))
                for option in (range(13, 29) if number > 12 else range(1, 13))
            ]

        fields = iter(
            self._choices.pick(
                context, list(map(get_field_options, _DIGIT_RUN.findall(value)))
            )
        )
        return _DIGIT_RUN.sub(lambda _: next(fields), value)

    def _email(self, context: str, address: str) -> str:
        """Generate an address with the same top-level domain, reusing the surrogates of names found in the text."""
        local_part, domain = address.split("@")
        host, _, tld = domain.rpartition(".")
        scrambled = self._choices.scramble(f"{context}:{domain}", local_part)
        parts = []
        offset = 0
        for part in _LETTER_RUN.split(local_part):
            name_entity = self._names.get(part)
            parts.append(
                self._settled(name_entity)
                if name_entity
                else scrambled[offset : offset + len(part)]
            )
            offset += len(part)
        return f"{''.join(parts)}@{self._choices.scramble(context, host)}.{tld}"


def _unicode_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


def _hex_alphabet(character: str) -> str:
    return next(
        (
            alphabet
            for alphabet in ("0123456789", "abcdef", "ABCDEF")
            if character in alphabet
        ),
        character,
    )


def _house_number_alphabet(digit: str) -> str:
    """Return the allowed replacements for a digit. Only zero maps to zero, which avoids introducing a leading zero."""
    return digit if digit == "0" else "123456789"


def _apply_original_format(value: str, symbols: str) -> str:
    """Replace the trailing letters and digits of ``value`` with ``symbols``, preserving its prefix and separators."""
    remaining = list(symbols)
    return "".join(
        reversed(
            [
                remaining.pop() if remaining and char.isalnum() else char
                for char in reversed(value)
            ]
        )
    )
