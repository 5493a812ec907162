"""Keyed surrogate generation that preserves an entity's type, gender, script and format."""

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Sequence
from string import digits

from tallyhouse.llm.entities import (
    GIVEN_NAMES,
    STREET_WORD,
    iban_remainder,
    luhn_checksum,
)

# After this many collisions, treat the format as saturated and extend the surrogate by a character.
ATTEMPTS_PER_LENGTH = 6

# (vowels, consonants) for each script.
_ALPHABETS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоуыя", "бвгджзклмнпрстфхчш"),
    "GREEK": ("αεηιουω", "βγδζθκλμνξπρστφχ"),
}
_HEX_DIGITS = "0123456789abcdef"


class _KeyedRandom:
    """HMAC-seeded PRNG whose output can't be reproduced or linked to its seed without the key."""

    def __init__(self, key: bytes, *seed: object) -> None:
        self._state = hmac.digest(key, repr(seed).encode(), "sha256")

    def pick(self, options: Sequence[str] | range) -> str | int:
        self._state = hashlib.sha256(self._state).digest()
        return options[int.from_bytes(self._state[:8]) % len(options)]


def generate_surrogate(key: bytes, entity_type: str, value: str, attempt: int) -> str:
    """Generate a canonical surrogate for a canonical value. Each attempt is independent."""
    rng = _KeyedRandom(key, entity_type, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    match entity_type:
        case "given_name":
            return _next_given_name(key, value)
        case "email":
            mailbox, _, tld = value.rpartition(".")
            return f"{_randomize_text(rng, 'a' * extra_length + mailbox)}.{tld}"
        case "ipv4":
            return ".".join(
                str(_random_octet(rng, octet, extra_length > 0))
                for octet in value.split(".")
            )
        case "ipv6":
            groups = ":0000" * 7 if extra_length else value[4:]
            return value[:4] + "".join(
                c if c == ":" else rng.pick(_HEX_DIGITS) for c in groups
            )
        case "card":
            payload = value[0] + _randomize_text(rng, value[1:-1] + "0" * extra_length)
            return payload + str(-luhn_checksum(payload + "0") % 10)
        case "iban":
            account = _randomize_text(rng, value[4:] + "0" * extra_length)
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
        case "phone" | "ssn":
            return rng.pick("2345678") + _randomize_text(
                rng, value[1:] + "0" * extra_length
            )
        case "address":
            parts = re.split(f"({STREET_WORD})", value)
            parts[::2] = [_randomize_text(rng, part) for part in parts[::2]]
            leading_digits = rng.pick(digits[1:]) + _randomize_text(
                rng, "0" * extra_length
            )
            return re.sub("[0-9]", leading_digits, "".join(parts), count=1)
        case "secret" if set(value) <= set(_HEX_DIGITS) and not value.isdigit():
            return "".join(
                rng.pick(_HEX_DIGITS) for _ in range(len(value) + extra_length)
            )
        case _:
            return _randomize_text(rng, value + "an" * extra_length)


def render_surrogate(
    entity_type: str, original_text: str, value: str, surrogate: str
) -> str:
    """Format the surrogate for `value` with the case, prefix and punctuation of `original_text`."""
    if entity_type in ("given_name", "surname"):
        return surrogate.upper() if original_text.isupper() else surrogate.title()
    if entity_type in ("email", "ipv6"):
        return surrogate.upper() if original_text.isupper() else surrogate
    if entity_type in ("phone", "card", "iban", "ssn"):
        characters = list(original_text)
        positions = [i for i, c in enumerate(original_text) if c.isalnum()][
            -len(value) :
        ]
        for i, replacement in zip(positions, surrogate, strict=False):
            characters[i] = replacement
        return "".join(characters) + surrogate[len(value) :]
    return surrogate


def _next_given_name(key: bytes, name: str) -> str:
    """Map a name one-to-one to its successor in a keyed cycle of the same script and gender."""
    group = next(names for names in GIVEN_NAMES.values() if name in names)
    cycle = sorted(
        group, key=lambda candidate: hmac.digest(key, candidate.encode(), "sha256")
    )
    return cycle[(cycle.index(name) + 1) % len(cycle)]


def _random_octet(rng: _KeyedRandom, octet: str, allow_any_length: bool) -> int:
    same_length_range = range(10 ** (len(octet) - 1), min(10 ** len(octet), 255))
    return rng.pick(range(1, 255) if allow_any_length else same_length_range)


def _randomize_text(rng: _KeyedRandom, text: str) -> str:
    """Randomize each digit and letter within its character class, preserving other characters."""
    return "".join(_randomize_character(rng, character) for character in text)


def _randomize_character(rng: _KeyedRandom, character: str) -> str:
    if not character.isalpha():
        return rng.pick(digits) if character.isalnum() else character
    script = _unicode_script(character)
    if script in _ALPHABETS:
        vowels, consonants = _ALPHABETS[script]
        base_letter = unicodedata.normalize("NFD", character.lower())[0]
        letters = vowels if base_letter in vowels else consonants
    else:
        block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
        letters = [c for c in block if c.isalpha() and _unicode_script(c) == script]
    return (
        rng.pick(letters).upper() if character.isupper() else rng.pick(letters).lower()
    )


def _unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]
