"""Detect PII and secrets in text. Patterns use bounded or possessive quantifiers, so matching takes linear time."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import regex

from gridloom.llm import streets
from gridloom.llm.person_names import GIVEN_NAMES, SURNAME, TITLES, detect_script


class Mention(NamedTuple):
    """A text span and the entity it refers to. `value` is the normalized form shared by all its spellings."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 for a valid account number."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _normalize_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text)).lower()


def _normalize_card(text: str) -> str | None:
    """Normalize a card number. 16-digit numbers skip the Luhn check, since a mistyped number is still sensitive."""
    digits = _normalize_alphanumeric(text)
    return (
        digits
        if len(digits) == 16 or (digits[0] in "3456" and not luhn_remainder(digits))
        else None
    )


def _normalize_iban(text: str) -> str | None:
    return (
        _normalize_alphanumeric(text)
        if iban_remainder(_normalize_alphanumeric(text)) == 1
        else None
    )


def _normalize_ipv6(text: str) -> str | None:
    try:
        return (
            ipaddress.IPv6Address(text).compressed
            if len(_normalize_alphanumeric(text)) >= 6
            else None
        )
    except ValueError:
        return None


def _normalize_national_phone(text: str) -> str | None:
    return (
        None
        if re.fullmatch(
            r"[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,3}\.){3}[0-9]{1,3}", text
        )
        else _normalize_alphanumeric(text)
    )


def _normalize_mac(text: str) -> str | None:
    """Normalize a MAC address. Matches with neither a letter nor five colons are rejected as likely timestamps."""
    return (
        _normalize_alphanumeric(text)
        if text.count(":") == 5 or not _normalize_alphanumeric(text).isdigit()
        else None
    )


class _DetectionRule(NamedTuple):
    kind: str
    hint: re.Pattern
    """Cheap prefilter pattern. The rule can only match if this is found in the text's ASCII with `_FILLER_BYTES` removed."""
    pattern: re.Pattern
    """The first capture group is replaced; key prefixes and country codes are preserved."""
    value: Callable[[str], str | None]
    cues: list[bytes]
    """Optional prefilter keywords. If set, the rule can only match if the text's lowercased ASCII contains one."""


def _to_ascii(text: str) -> bytes:
    return text.encode("ascii", "ignore")


def _compile_rule(
    kind: str,
    hint: str,
    pattern: str,
    value: Callable[[str], str | None],
    cues: Sequence[str] = (),
) -> _DetectionRule:
    return _DetectionRule(
        kind,
        re.compile(hint.encode()),
        re.compile(pattern),
        value,
        [*map(_to_ascii, cues)],
    )


_SECRET_LABEL = r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret|private)[_-]?key)[\"']? {0,4}"
_QUOTED_SECRET = r"[:=] {0,4}[\"']((?=[^\"'\n]{0,64}\w)[^\"'\n]{4,4096}+)[\"']"
_UNQUOTED_SECRET = r"(?:=|[:=] {0,4}(?=\S{0,64}[0-9]))([^\s\"',;&]{5,4096}[^\W_])"
_SECRET_CUES = ["passw", "pwd", "secret", "token", "key"]
_KEY_PREFIX = r"gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_(?:live|test)_|sk-|AIza|eyJ|Bearer "
_KEY_BODY = r"((?=[\w.-]{0,64}[0-9])[\w-]{16,}+(?:\.[\w-]{8,}+)*+)"
_KEY_CUES = ["_", "glpat-", "xox", "sk-", "aiza", "eyj", "bearer "]
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_COUNTRY_CODE = r"(?<![\w+])\+(?:[0-9]{1,3}[ -]|[17]|[0-9]{2})"
_NORTH_AMERICAN_PHONE = r"[0-9]{3}(?:\) ?[0-9]{3}[ .-]|[.-][0-9]{3}[.-])[0-9]{4}"
_GENERIC_PHONE = r"[0-9](?:\)?[ .-]?[0-9]){6,13}"
_PHONE = rf"\(?({_NORTH_AMERICAN_PHONE}|{_GENERIC_PHONE})(?!\w|\.[0-9])"
# Numbers with no distinctive format are only matched when preceded by a label.
_PHONE_LABEL = r"\b(?i:t[eé]l|(?:t[eé]l[eé])?phone|tel[eé]fono?|mobile|fax)"
_SSN_LABEL = r"\b(?i:ssn|social security)"
_DOCUMENT_LABEL = (
    r"\b(?i:passe?port|pasaporte|reisepass|driv(?:er'?s|ing) licen[cs]e|tax id)"
)
_LABEL_SUFFIX = r"(?i: (?:number|no|nr))?[.:# ]{1,4}+"
_DOCUMENT_NUMBER = r"((?=[A-Z0-9-]{0,16}[0-9]{4})[A-Z0-9-]{6,20}+)\b"
_HEX = "[0-9a-fA-F]"
_DIGITS = "[0-9][0-9]"
_MANY_DIGITS = "[0-9](?:-?[0-9]){12}"

# If two matches have the same span, the earlier rule takes precedence.
_RULES = [
    _compile_rule(*fields)
    for fields in [
        (
            "secret",
            "PRIVATEKEY-",
            r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s++([\w+/=\s]{32,}+)",
            str,
        ),
        ("secret", "[:=]", _SECRET_LABEL + _QUOTED_SECRET, str, _SECRET_CUES),
        ("secret", "[:=]", _SECRET_LABEL + _UNQUOTED_SECRET, str, _SECRET_CUES),
        ("secret", "A[KS]IA", r"\bA[KS]IA([A-Z0-9]{16})\b", str),
        ("secret", "[0-9]", rf"\b(?:{_KEY_PREFIX}){_KEY_BODY}", str, _KEY_CUES),
        (
            "secret",
            "://",
            r"://([^\s/:@]{0,64}+:(?=[^\s/@]{0,64}[^\W_])[^\s/?#@]{1,256}+)@",
            str,
        ),
        (
            "email",
            "@",
            r"(?<![\w%+-])(\w[\w.%+-]{0,127}+@(?:[\w-]{1,63}+\.){1,8}[^\W\d_]{2,24})(?!\w)",
            str.lower,
        ),
        (
            "iban",
            _DIGITS,
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
            _normalize_iban,
        ),
        ("phone", _DIGITS, _COUNTRY_CODE + _PHONE, _normalize_alphanumeric),
        (
            "card",
            _MANY_DIGITS,
            r"(?<![\w+])(?<![0-9]\.)([0-9]{13,19})\b",
            _normalize_card,
        ),
        (
            "card",
            _MANY_DIGITS,
            r"\b([0-9]{4}([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))\b",
            _normalize_card,
        ),
        (
            "ssn",
            _DIGITS,
            r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
            _normalize_alphanumeric,
        ),
        (
            "phone",
            _DIGITS,
            rf"(?<![\w+])({_NORTH_AMERICAN_PHONE})\b",
            _normalize_alphanumeric,
        ),
        (
            "phone",
            "[0-9](?:[).-]{0,2}[0-9]){6}",
            rf"{_PHONE_LABEL}{_LABEL_SUFFIX}(?:1[ -])?{_PHONE}",
            _normalize_national_phone,
        ),
        (
            "ssn",
            "[0-9]{9}",
            _SSN_LABEL + _LABEL_SUFFIX + r"([0-9]{3} ?[0-9]{2} ?[0-9]{4})\b",
            _normalize_alphanumeric,
        ),
        (
            "id_number",
            "[0-9]{4}",
            _DOCUMENT_LABEL + _LABEL_SUFFIX + _DOCUMENT_NUMBER,
            _normalize_alphanumeric,
        ),
        (
            "ipv4",
            r"[0-9]\.[0-9]",
            rf"(?<!\w)(?<![0-9]\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.[0-9])",
            str,
        ),
        (
            "ipv6",
            ":[0-9A-F]{0,4}:",
            rf"(?<![\w:])((?:{_HEX}{{0,4}}:){{2,7}}{_HEX}{{1,4}})(?![\w:])",
            _normalize_ipv6,
        ),
        (
            "mac",
            "(?:[:-][0-9A-F]{0,2}){5}",
            rf"(?<![\w:-])((?:{_HEX}{{2}}[:-]){{5}}{_HEX}{{2}})(?![\w:-])",
            _normalize_mac,
        ),
        ("street", "[0-9]", streets.NUMBER_FIRST_PATTERN, str.lower),
        (
            "street",
            "[0-9]",
            streets.NUMBER_LAST_PATTERN,
            str.lower,
            streets.NUMBER_LAST_CUES,
        ),
    ]
]
# Removed from a text's ASCII before prefiltering, which leaves only a few percent of typical prose to scan.
_FILLER_BYTES = f"{string.ascii_lowercase} ".encode()

_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?\b"
_NAME_LOOKAHEAD = regex.compile(
    rf"\p{{Lu}}(?<!\w.)\p{{Ll}}{{1,30}}+(?=(\.?) (?:\p{{Lu}}\. )?({_NAME})(?: ({_NAME}))?)"
)
_CAPITALISED_WORD = regex.compile(rf"\b(?:{_NAME}|\p{{Lu}}{{2,30}}\b)")


def _find_name_mentions(text: str, given_names: Mapping[str, str]) -> Iterator[Mention]:
    """Find names that start with a title or known given name, then yield each capitalized occurrence of their parts."""
    kind_by_part: dict[str, str] = {}
    for match in _NAME_LOOKAHEAD.finditer(text):
        prefix, (dot, first, second) = match[0].lower(), (
            part and part.lower() for part in match.groups()
        )
        if prefix in TITLES and second:
            kind_by_part |= {
                first: given_names.get(first, TITLES[prefix]),
                second: given_names.get(second, SURNAME),
            }
        elif prefix in TITLES:
            kind_by_part.setdefault(first, given_names.get(first, SURNAME))
        elif prefix in given_names and not dot and first != prefix:
            kind_by_part |= {
                prefix: given_names[prefix],
                first: given_names.get(first, SURNAME),
            }
    for match in _CAPITALISED_WORD.finditer(text) if kind_by_part else ():
        if (
            (part := match[0].lower()) in kind_by_part
            and part not in TITLES
            and detect_script(part)
        ):
            yield Mention(*match.span(), kind_by_part[part], part)


def _rules_for(text: str) -> Iterator[_DetectionRule]:
    """Yield the rules whose prefilters pass. Prefiltering is much cheaper than running the full patterns."""
    ascii_text = _to_ascii(text)
    stripped = ascii_text.translate(None, _FILLER_BYTES)
    lowered = ascii_text.lower()
    for rule in _RULES:
        if rule.hint.search(stripped) and (
            not rule.cues or any(cue in lowered for cue in rule.cues)
        ):
            yield rule


def find_mentions(
    text: str, given_names: Mapping[str, str] = GIVEN_NAMES
) -> list[Mention]:
    """Return the mentions in a text, in order. Overlaps are resolved by earliest start, then longest match."""
    candidates = [
        Mention(*match.span(1), rule.kind, value)
        for rule in _rules_for(text)
        for match in rule.pattern.finditer(text)
        if (value := rule.value(match[1]))
    ]
    mentions: list[Mention] = []
    for mention in sorted(
        [*candidates, *_find_name_mentions(text, given_names)],
        key=lambda m: (m.start, -m.end),
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions
