"""Detect PII and credentials in text using regular expressions, checksums and name lists."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

# Common given names by gender and script.
GIVEN_NAMES = {
    (
        "female",
        "Latin",
    ): """Agnieszka Alice Anna Barbara Camille Carmen Charlotte Chloé Claire
        Elena Elizabeth Emily Emma Ewa Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen
        Katarzyna Laura Linda Lisa Lucía Maria Marie Mary Monika Nathalie Olivia Patricia Priya
        Sabine Sarah Sofia Sophie Susan Ursula""",
    (
        "male",
        "Latin",
    ): """Ahmed Alejandro Andreas Andrzej Antonio Carlos Charles Daniel David
        François George Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Krzysztof
        Louis Lukas Manuel Matthew Michael Miguel Nicolas Pablo Paul Peter Pierre Piotr Rahul
        Richard Robert Stefan Thomas William Wolfgang""",
    (
        "female",
        "Cyrillic",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "male",
        "Cyrillic",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("female", "Greek"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("male", "Greek"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}
NAME_CLASS = {
    name.lower(): key for key, names in GIVEN_NAMES.items() for name in names.split()
}

# Honorifics, and surname suffixes that indicate gender.
_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sra|Pani"
_GENDERED_SUFFIX_PATTERN = regex.compile(
    r"(?i)(?<=..)(?:[sc]k[ai]|ová|[oe]va?|[оеё]ва?|ина?|ск(?:ий|ая)|ο[ςυ]|ης?)$"
)

_GIVEN_NAME_PATTERN = "|".join(
    form for name in NAME_CLASS for form in (name.title(), name.upper())
)
_CAPITALISED_WORD_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+"
_PERSON_PATTERN = regex.compile(
    rf"\b(?=\p{{Lu}})(?:(?:{_TITLES})\.? (?:(?P<given>{_GIVEN_NAME_PATTERN})[ -]){{0,3}}"
    rf"|(?:(?P<given>{_GIVEN_NAME_PATTERN})[ -]){{1,3}})(?:\p{{Lu}}\. )?"
    rf"(?P<surname>{_CAPITALISED_WORD_PATTERN})(?:-(?P<surname>{_CAPITALISED_WORD_PATTERN}))?"
)
_NAME_WORD_PATTERN = regex.compile(rf"\b{_CAPITALISED_WORD_PATTERN}")

# Both prefilters use RE2 syntax. Text that matches neither contains no mentions.
PERSON_PREFILTER_PATTERN = rf"(?:{_TITLES}|{_GIVEN_NAME_PATTERN})\.?[ -]\p{{Lu}}"
IDENTIFIER_PREFILTER_PATTERN = (
    r"\p{Nd}|@|AKIA|gh[opsu]_|sk-|xox|(?i:pass|pwd|secret|token|key)|:\w+:"
)


class Mention(NamedTuple):
    """A text span referring to an entity. ``entity`` is the normalized form of all its variants."""

    start: int
    end: int
    kind: str
    entity: str


def digits_of(text: str) -> str:
    """Extract the decimal digits of any script from ``text`` and convert them to ASCII."""
    return "".join(str(int(character)) for character in text if character.isdecimal())


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit for a card number."""
    weighted_digits = (
        int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted_digits) % 10)


def pesel_check_digit(payload: str) -> str:
    """Compute the check digit for a PESEL (Polish national ID number)."""
    return str(
        -sum(int(digit) * (1, 3, 7, 9)[i % 4] for i, digit in enumerate(payload)) % 10
    )


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02d}"


def _parse_card_number(text: str) -> str | None:
    number = digits_of(text)
    return (
        number
        if number[0] in "23456" and luhn_check_digit(number[:-1]) == number[-1]
        else None
    )


def _parse_pesel(text: str) -> str | None:
    number = digits_of(text)
    has_valid_date = 1 <= int(number[2:4]) % 20 <= 12 and 1 <= int(number[4:6]) <= 31
    return (
        number
        if has_valid_date and pesel_check_digit(number[:-1]) == number[-1]
        else None
    )


def _parse_iban(text: str) -> str | None:
    number = text.replace(" ", "")
    return number if iban_check_digits(number[:2], number[4:]) == number[2:4] else None


def _parse_ipv4(text: str) -> str | None:
    octets = list(map(int, text.split(".")))
    return ".".join(map(str, octets)) if max(octets) < 256 else None


# Each entry is (kind, pattern, parser). The parser normalizes the capture group to an entity, or
# returns None for a false positive. Earlier entries take precedence when matches overlap. Phone
# country codes and key prefixes are outside the capture group, so they are preserved.
_IDENTIFIER_FORMATS: tuple[tuple[str, str, Callable[[str], str | None]], ...] = (
    (
        "email",
        r"(?<![\w.+-])([\w.+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})\b",
        str.lower,
    ),
    ("secret", r"\bAKIA([0-9A-Z]{16})\b", str),
    ("secret", r"\b(?:gh[opsu]_|sk-|xox[abp]-)([A-Za-z0-9_-]{20,})", str),
    (
        "secret",
        r"""(?i)(?:password|passwd|pwd|secret|token|api[_-]?key)["']? ?"""
        r"""(?:= ?["']?|: ?["']|: ?(?=\S{0,64}\d))(\w[^\s"',;]{4,}\w)""",
        str,
    ),
    (
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _parse_iban,
    ),
    (
        "card",
        r"\b(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
        _parse_card_number,
    ),
    ("ipv4", r"(?<!\w)(?<!\d\.)((?:[0-9]{1,3}\.){3}[0-9]{1,3})\b(?!\.\d)", _parse_ipv4),
    ("ipv6", r"(?i)\b((?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4})\b", str.lower),
    (
        "ipv6",
        r"(?i)\b([23f][\da-f]{3}(?::[\da-f]{1,4}){0,5}:(?::[\da-f]{1,4}){1,6})\b",
        str.lower,
    ),
    ("ssn", r"\b(\d{3}-\d{2}-\d{4})\b", digits_of),
    ("phone", r"((?:\(\d{3}\) ?|\b\d{3}[.-])\d{3}[.-]\d{4})\b", digits_of),
    (
        "phone",
        r"(?<!\w)\+(?:[17]|\d{3}(?=[ -])|\d{2})[ -]?((?:\d[ .-]?){6,11}\d)\b",
        digits_of,
    ),
    ("pesel", r"\b(\d{11})\b", _parse_pesel),
)


def find_mentions(text: str, include_names: bool = True) -> list[Mention]:
    """Return the non-overlapping PII mentions in ``text``, sorted by position."""
    covered, mentions = bytearray(len(text)), []
    for mention in (
        *_find_identifiers(text),
        *(_find_person_names(text) if include_names else ()),
    ):
        if not any(covered[mention.start : mention.end]):
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            mentions.append(mention)
    return sorted(mentions)


def _find_identifiers(text: str) -> Iterator[Mention]:
    for kind, pattern, parse_entity in _IDENTIFIER_FORMATS:
        for match in re.finditer(pattern, text):
            if entity := parse_entity(match[1]):
                yield Mention(*match.span(1), kind, entity)


def _find_person_names(text: str) -> Iterator[Mention]:
    """Yield all mentions of names that appear at least once with a title or known given name."""
    detected_names = {
        name.lower()
        for match in _PERSON_PATTERN.finditer(text)
        for name in match.captures("given") + match.captures("surname")
    }
    for word in _NAME_WORD_PATTERN.finditer(text) if detected_names else ():
        if word[0].lower() not in detected_names:
            continue
        if word[0].lower() in NAME_CLASS:
            yield Mention(*word.span(), "given_name", word[0].lower())
        else:
            # Exclude the suffix to preserve gender and let family members share one surrogate.
            stem = _GENDERED_SUFFIX_PATTERN.sub("", word[0])
            yield Mention(
                word.start(), word.start() + len(stem), "surname", stem.lower()
            )
