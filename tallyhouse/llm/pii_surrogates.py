"""Generate keyed surrogates for PII entities and format them to match the original mentions."""

import hashlib
import hmac
import re
import string
import unicodedata
from collections.abc import Sequence

from tallyhouse.llm.pii_detection import (
    GIVEN_NAMES,
    NAME_CLASS,
    iban_check_digits,
    luhn_check_digit,
    pesel_check_digit,
)

# The vowels and consonants of each script.
_ALPHABETS = {
    "LATIN": ("aeiou", "bcdfghklmnprstvwz"),
    "CYRILLIC": ("аеиоу", "бвгдзклмнпрстх"),
    "GREEK": ("αεηιου", "βγδζθκλμνπρτφχ"),
}
_OCTETS_BY_DIGITS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
# Allow a longer surrogate after this many collisions, so a small value space cannot be exhausted.
_ATTEMPTS_PER_LENGTH = 4


class _KeyedRandom:
    """A deterministic PRNG seeded from a key and labels, unpredictable without the key."""

    def __init__(self, key: bytes, *labels: object):
        self._state = hmac.digest(key, repr(labels).encode(), "sha256")

    def pick(self, choices: Sequence):
        self._state = hashlib.sha256(self._state).digest()
        return choices[int.from_bytes(self._state[:8], "big") % len(choices)]

    def like(self, text: str) -> str:
        """Randomize digits and letters, keeping each letter's script, case and vowel/consonant type."""
        return "".join(map(self._like_character, text))

    def _like_character(self, character: str) -> str:
        if character.isdecimal():
            return self.pick(string.digits)
        if not character.isalpha():
            return character
        script = _get_unicode_script(character)
        if script in _ALPHABETS:
            vowels, consonants = _ALPHABETS[script]
            base_letter = unicodedata.normalize("NFD", character.lower())[0]
            letters = vowels if base_letter in vowels else consonants
        else:
            nearby_chars = map(
                chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1)
            )
            letters = [
                char
                for char in nearby_chars
                if char.isalpha() and _get_unicode_script(char) == script
            ]
        letter = self.pick(letters)
        return letter.upper() if character.isupper() else letter.lower()


def _get_unicode_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


def generate_surrogate(key: bytes, kind: str, entity: str, attempt: int) -> str:
    """Generate a synthetic entity of the same kind and format that passes that kind's validation."""
    rng = _KeyedRandom(key, kind, entity, attempt)
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    match kind:
        case "given_name":
            # A keyed cyclic permutation maps each name to a different one without collisions.
            names = GIVEN_NAMES[NAME_CLASS[entity]].lower().split()
            names.sort(key=lambda name: hmac.digest(key, name.encode(), "sha256"))
            return names[names.index(entity) - 1]
        case "surname":
            return rng.like(entity + (entity * extra_length)[:extra_length])
        case "email":
            local_part, _, domain = entity.partition("@")
            domain_name, _, tld = domain.rpartition(".")
            domain_name = _KeyedRandom(key, "site", domain_name).like(domain_name)
            return f"{rng.like(local_part + '0' * extra_length)}@{domain_name}.{tld}"
        case "card":
            payload = entity[0] + rng.like(entity[1:-1])
            return payload + luhn_check_digit(payload)
        case "iban":
            account = rng.like(entity[4:])
            return entity[:2] + iban_check_digits(entity[:2], account) + account
        case "pesel":
            month = int(entity[2:4]) // 20 * 20 + rng.pick(range(1, 13))
            birth_date = f"{rng.like('00')}{month:02d}{rng.pick(range(1, 29)):02d}"
            payload = (
                birth_date
                + rng.like("000")
                + rng.pick(string.digits[int(entity[9]) % 2 :: 2])
            )
            return payload + pesel_check_digit(payload)
        case "ipv4":
            widths = map(len, entity.split("."))
            octet_ranges = [
                range(256) if extra_length else _OCTETS_BY_DIGITS[width]
                for width in widths
            ]
            return ".".join(str(rng.pick(octet_range)) for octet_range in octet_ranges)
        case "phone" | "ssn":
            return rng.pick("2345678") + rng.like(entity[1:] + "0" * extra_length)
        case _ if re.fullmatch("[0-9a-f:]+|[0-9A-F]+", entity):
            alphabet = "0123456789ABCDEF" if entity.isupper() else "0123456789abcdef"
            alphabet = string.digits if entity.isdecimal() else alphabet
            return re.sub(
                "[^:]", lambda _: rng.pick(alphabet), entity + "0" * extra_length
            )
        case _:
            return rng.like(entity + "0" * extra_length)


def format_like_mention(mention: str, kind: str, surrogate: str) -> str:
    """Format ``surrogate`` with the separators, digit script and letter case of ``mention``."""
    if kind in ("secret", "ipv4"):
        return surrogate
    if kind in ("card", "iban", "pesel", "phone", "ssn"):
        surrogate_chars = iter(surrogate)

        def replace_char(match: re.Match) -> str:
            new_char = next(surrogate_chars)
            return (
                chr(ord(match[0]) - int(match[0]) + int(new_char))
                if match[0].isdecimal()
                else new_char
            )

        return re.sub(r"\w", replace_char, mention) + "".join(surrogate_chars)
    if mention.isupper():
        return surrogate.upper()
    case_template = mention.ljust(len(surrogate))
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(case_template, surrogate)
    )
