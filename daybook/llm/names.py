"""Given names for detecting people in text, and letters and suffixes for generating surrogates."""

from dataclasses import dataclass

# A capitalised word that follows one of these titles is treated as a name.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Mlle",
    "Sr",
    "Sra",
)


@dataclass(frozen=True)
class NameStyle:
    """Naming rules for one gender in one Unicode script. Letters and endings are lower case."""

    script: str
    gender: str
    consonants: str
    vowels: str
    given_ending: str
    family_ending: str
    # Regex matching the family name suffixes that indicate this gender.
    family_marks: str
    given_names: tuple[str, ...]


_LATIN = {"script": "Latin", "consonants": "bdfgklmnprstvz", "vowels": "aeiou"}
_CYRILLIC = {"script": "Cyrillic", "consonants": "бвгдзклмнпрстф", "vowels": "аеиоу"}
_GREEK = {"script": "Greek", "consonants": "βγδζθκλμνπρστφ", "vowels": "αεηιο"}

# Common given names in English, Spanish, French, German, Russian and Greek. A family name uses
# the first style that matches both its script and its suffix (``family_marks``).
NAME_STYLES = (
    NameStyle(
        **_LATIN,
        gender="female",
        given_ending="lina",
        family_ending="nova",
        family_marks="[oe]va|ska",
        given_names=tuple(
            """Alice Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma Hannah
            Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María
            Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah Sophie Susan Ursula""".split()
        ),
    ),
    NameStyle(
        **_LATIN,
        gender="male",
        given_ending="bert",
        family_ending="ford",
        family_marks="",
        given_names=tuple(
            """Andreas Andrew Antonio Carlos Charles Daniel David Diego François George Hans Henry
            Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Matthew Michael Miguel
            Pablo Paul Peter Philippe Pierre Richard Robert Stefan Thomas William""".split()
        ),
    ),
    NameStyle(
        **_CYRILLIC,
        gender="female",
        given_ending="лина",
        family_ending="нова",
        family_marks="[ая]",
        given_names=tuple(
            "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split()
        ),
    ),
    NameStyle(
        **_CYRILLIC,
        gender="male",
        given_ending="слав",
        family_ending="нов",
        family_marks="",
        given_names=tuple(
            "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split()
        ),
    ),
    NameStyle(
        **_GREEK,
        gender="female",
        given_ending="νίκη",
        family_ending="πούλου",
        family_marks="[^ς]",
        given_names=tuple("Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split()),
    ),
    NameStyle(
        **_GREEK,
        gender="male",
        given_ending="δωρος",
        family_ending="δάκης",
        family_marks="",
        given_names=tuple("Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split()),
    ),
)
