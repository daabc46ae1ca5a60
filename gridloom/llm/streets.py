"""Regex patterns for English, French, Spanish and German street addresses."""

from __future__ import annotations

# Street types, and the particles that may precede a street name.
_ENGLISH_STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Terrace"
_FRENCH_STREET_TYPES = "rue|avenue|boulevard|impasse|quai"
_SPANISH_STREET_TYPES = "calle|avenida|paseo"
_GERMAN_STREET_TYPES = "straße|strasse|gasse|allee"
_PARTICLES = "de|del|des|du|la|las|los"

_NAME = r"[A-ZÀ-ÖØ-Þ][^\W\d_]{1,30}"
_NAME_AFTER_STREET_TYPE = rf"(?: (?:{_PARTICLES})){{0,2}} {_NAME}(?:[ -]{_NAME})?"
# Starting the pattern with a plain character class makes the search several times faster.
_HOUSE_NUMBER = r"[0-9](?<![\w.+-].)[0-9]{0,4}[A-Za-z]?"

NUMBER_FIRST_PATTERN = rf"({_HOUSE_NUMBER}(?:(?: {_NAME}){{1,3}} (?:{_ENGLISH_STREET_TYPES})|,? (?i:{_FRENCH_STREET_TYPES}){_NAME_AFTER_STREET_TYPE}))\b"
NUMBER_LAST_PATTERN = rf"\b((?:(?i:{_SPANISH_STREET_TYPES}){_NAME_AFTER_STREET_TYPE},?|{_NAME}(?:{_GERMAN_STREET_TYPES})) {_HOUSE_NUMBER})(?!\w|[.-][0-9])"
NUMBER_LAST_CUES = [
    f"{kind} " for kind in f"{_SPANISH_STREET_TYPES}|{_GERMAN_STREET_TYPES}".split("|")
]

GENERIC_PART_PATTERN = rf"(?:^(?:{_ENGLISH_STREET_TYPES.lower()}|{_FRENCH_STREET_TYPES}|{_SPANISH_STREET_TYPES}|{_PARTICLES})|{_GERMAN_STREET_TYPES}|)$"
"""Matches the non-identifying suffix (street type or particle) of a lowercase word, or the empty string if it has none."""
