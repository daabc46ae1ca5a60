"""Reference data for detecting and replacing personal names, by script and gender."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

FEMALE_NAME = "female_name"
MALE_NAME = "male_name"
GIVEN_NAME = "given_name"
SURNAME = "surname"
NAME_KINDS = (FEMALE_NAME, MALE_NAME, GIVEN_NAME, SURNAME)


class Script(NamedTuple):
    """Common given names in a writing system, and the components used to generate surrogate names."""

    female: str
    male: str
    consonants: str
    vowels: str
    female_ending: str
    male_ending: str
    surname_endings: tuple[str, ...]
    """Suffixes that indicate a surname's gender or origin. Surrogates preserve the original suffix."""

    def given_names(self, kind: str) -> list[str]:
        """Return the given names for a gender, or for both genders if it is unknown."""
        return (
            {FEMALE_NAME: self.female, MALE_NAME: self.male}
            .get(kind, f"{self.female} {self.male}")
            .split()
        )


SCRIPTS = {
    "LATIN": Script(
        "alice amanda anna barbara camille carmen claudia elizabeth emily emma fatima isabel jane jennifer jessica "
        "julia laura linda lucía maria marie maría mary monika olivia patricia priya sabine sarah sophie susan",
        "ahmed andrew antonio bob carlos daniel david françois george hans jacques james javier john joseph josé "
        "juan klaus matthew michael miguel paul peter pierre richard robert stefan thomas william wolfgang",
        "bdfgklmnprstv",
        "aeiou",
        "na",
        "ro",
        ("ova", "eva", "ska", "ski", "ov", "ev", "ez", "son"),
    ),
    "CYRILLIC": Script(
        "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
        "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        "бвгдзклмнпрст",
        "аеиоу",
        "на",
        "мир",
        ("ская", "ский", "ова", "ева", "ина", "ов", "ев", "ин", "енко"),
    ),
    "GREEK": Script(
        "άννα γεωργία ειρήνη ελένη κατερίνα μαρία σοφία",
        "γιάννης γιώργος δημήτρης κώστας νίκος πέτρος χρήστος",
        "βγδκλμνπρτφχ",
        "αειο",
        "νία",
        "νίος",
        ("όπουλος", "οπούλου", "άκης", "άκη", "ος", "ης", "ας", "ου"),
    ),
}

# Maps each honorific to the kind of given name that follows it.
TITLES = {
    **dict.fromkeys(
        "mrs ms frau madame mme señora sra госпожа κυρία".split(), FEMALE_NAME
    ),
    **dict.fromkeys("mr herr monsieur señor sr господин κύριος".split(), MALE_NAME),
    **dict.fromkeys("dr prof".split(), GIVEN_NAME),
}

GIVEN_NAMES = {
    name: kind
    for script in SCRIPTS.values()
    for kind in (FEMALE_NAME, MALE_NAME)
    for name in script.given_names(kind)
}


def detect_script(word: str) -> Script | None:
    """Return the script of the word's first letter, or None if the script is unsupported."""
    return SCRIPTS.get(unicodedata.name(word[0], "").partition(" ")[0])
