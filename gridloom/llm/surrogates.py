"""Keyed surrogates for PII that preserve the entity type, format, script and gender of the original value."""

from __future__ import annotations

import hmac
import ipaddress
import re
import string
from collections.abc import Callable, Sequence
from itertools import count
from typing import Any

from gridloom.llm.person_names import (
    FEMALE_NAME,
    NAME_KINDS,
    SCRIPTS,
    SURNAME,
    Script,
    detect_script,
)
from gridloom.llm.pii_detection import iban_remainder, luhn_remainder
from gridloom.llm.streets import GENERIC_PART_PATTERN

ChoiceFn = Callable[[Sequence], Any]

# Widen the format by one step after this many collisions, so the search for an unused surrogate always terminates.
_ATTEMPTS_PER_WIDTH = 6
_LISTED_NAME_ATTEMPTS = 2


def _make_keyed_chooser(key: bytes, message: str) -> ChoiceFn:
    """Return a deterministic, HMAC-based choice function that is unpredictable without the key."""
    seed = hmac.digest(key, message.encode(), "sha256")
    counter = count()
    return lambda options: options[
        int.from_bytes(hmac.digest(seed, b"%d" % next(counter), "sha256"))
        % len(options)
    ]


def _randomize_characters(value: str, choose: ChoiceFn) -> str:
    """Randomize digits and letters, preserving script and case. Hexadecimal input remains hexadecimal."""
    is_hex = any(map(str.isdigit, value)) and all(
        character in string.hexdigits for character in value
    )

    def replace_character(character: str) -> str:
        if not character.isalpha():
            return choose(string.digits) if character.isalnum() else character
        script = None if character.isascii() else detect_script(character)
        letter = choose(
            script.consonants + script.vowels
            if script
            else string.ascii_lowercase[: 6 if is_hex else 26]
        )
        return letter.upper() if character.isupper() else letter

    return "".join(map(replace_character, value))


def _generate_syllables(script: Script, attempt: int, choose: ChoiceFn) -> str:
    return "".join(
        choose(script.consonants) + choose(script.vowels)
        for _ in range(2 + attempt // 3)
    )


def _generate_name(kind: str, value: str, attempt: int, choose: ChoiceFn) -> str:
    script = detect_script(value)
    if kind != SURNAME and attempt < _LISTED_NAME_ATTEMPTS:
        return choose(script.given_names(kind))
    stem = _generate_syllables(script, attempt, choose)
    if kind != SURNAME:
        return stem + (
            script.female_ending if kind == FEMALE_NAME else script.male_ending
        )
    return (
        stem
        + choose(script.consonants)
        + next(filter(value.endswith, script.surname_endings), "")
    )


def _generate_street(value: str, attempt: int, choose: ChoiceFn) -> str:
    """Generate a house number and street name, preserving the street type."""

    def replace_word(match: re.Match) -> str:
        if match[0][0].isdigit():
            return choose("123456789") + _randomize_characters(match[0][1:], choose)
        generic = re.search(GENERIC_PART_PATTERN, match[0])[0]
        return (
            generic
            if generic == match[0]
            else _generate_syllables(SCRIPTS["LATIN"], attempt, choose) + generic
        )

    return re.sub(r"\w+", replace_word, value)


def _generate_email(value: str, choose: ChoiceFn) -> str:
    """Generate an email address under a reserved example domain (RFC 2606), so it cannot belong to a real person."""
    local_part, _, domain = value.rpartition("@")
    host, *_, tld = domain.split(".")
    return f"{_randomize_characters(f'{local_part}@{host}', choose)}.example.{tld if tld in ('org', 'net') else 'com'}"


def _generate_ipv4(value: str, extra_width: int, choose: ChoiceFn) -> str:
    octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
    return ".".join(
        str(choose(range(256) if extra_width else octet_ranges[len(octet)]))
        for octet in value.split(".")
    )


def _generate_ipv6(choose: ChoiceFn) -> str:
    """Generate an IPv6 address in the range reserved for documentation (RFC 3849)."""
    return ipaddress.IPv6Address(
        0x20010DB8 << 96 | choose(range(1 << 48)) << 48 | choose(range(1 << 48))
    ).compressed


def propose_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Return a candidate surrogate in the same normalized form as `value`. Increment `attempt` for a new candidate."""
    choose = _make_keyed_chooser(key, f"{kind} {attempt} {value}")
    extra_width = attempt // _ATTEMPTS_PER_WIDTH
    padding = "0" * extra_width
    if kind in NAME_KINDS:
        return _generate_name(kind, value, attempt, choose)
    if kind == "email":
        return _generate_email(padding + value, choose)
    if kind in ("ipv4", "ipv6"):
        return (
            _generate_ipv4(value, extra_width, choose)
            if kind == "ipv4" and extra_width < 3
            else _generate_ipv6(choose)
        )
    if kind == "street":
        return _generate_street(padding + value, attempt, choose)
    if kind == "mac":
        return f"02{choose(range(1 << 40)):010x}{padding}"
    if kind == "card":
        body = value[0] + _randomize_characters(value[1:-1] + padding, choose)
        return f"{body}{-luhn_remainder(body + '0') % 10}"
    if kind == "iban":
        account = _randomize_characters(value[4:] + padding, choose)
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        )
    return _randomize_characters(value + padding, choose)


def _match_case(original: str, new: str) -> str:
    if original.isupper():
        return new.upper()
    return new.capitalize() if original[0].isupper() else new


def format_surrogate(kind: str, original: str, surrogate: str) -> str:
    """Format a surrogate with the separators and capitalization of the original mention."""
    if kind == "secret":
        return surrogate
    if kind in ("phone", "card", "ssn", "iban", "id_number", "mac"):
        characters = iter(surrogate)
        surrogate = "".join(
            next(characters) if char.isalnum() else char for char in original
        ) + "".join(characters)
    if kind == "street":
        return "".join(
            map(
                _match_case,
                re.split(r"([ -])", original),
                re.split(r"([ -])", surrogate),
            )
        )
    return _match_case(original, surrogate)
