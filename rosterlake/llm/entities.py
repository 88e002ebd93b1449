"""Spark expressions for detecting personally identifiable information (PII) in text.

Quantifiers in these patterns are possessive or bounded, so matching takes linear time and little stack on any input.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.llm.columns import let, extract_matches

OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
COUNTRY_CODE_PATTERN = r"\+(?:\d{1,3}(?=\D)|[17]|\d\d)"

# Country codes grouped by the length of their international bank account numbers (IBANs).
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    27: "FR|GR|IT",
    28: "CY|HU|PL",
    31: "MT",
}

# Identifier patterns, in order of precedence. Check digits aren't validated, because a mistyped identifier is
# still PII.
EMAIL = r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){0,8}\.\p{L}{2,24}+"
IBAN_PATTERN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, codes in IBAN_COUNTRIES_BY_LENGTH.items()
)
NUMERIC_ID_PATTERNS = {
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ip_address": rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}",
    "social_security": r"\d{3}-\d\d-\d{4}",
    "phone": r"\+\d(?:[ .()-]{0,2}+\d){7,14}+|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
}

# A name is a title and one or two capitalised words, or one of these given names and a capitalised word.
TITLES = {
    "female": "Mrs Ms Miss Mme Mlle Frau Sra Srta".split(),
    "male": "Mr Herr Sr Sir".split(),
    "neutral": "Mx Dr Prof".split(),
}
GIVEN_NAMES = {
    "female": """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Isabel Jane Jennifer Julia Laura
        Linda Lucía Maria María Marie Mary Monika Patricia Petra Sabine Sarah Sofia Sophie Susan Ursula
        Анна Елена Ирина Мария Наталья Ольга Татьяна Ελένη Κατερίνα Μαρία Σοφία""".split(),
    "male": """Andreas Antonio Carlos Charles Daniel David François Hans Jacques James Javier Jean John José Joseph Juan
        Jürgen Klaus Luis Manuel Michael Michel Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang
        Александр Алексей Андрей Владимир Дмитрий Иван Сергей Γιάννης Γιώργος Δημήτρης Νίκος""".split(),
}
FEMALE_SURNAME_SUFFIX_PATTERN = r"(?:ва|на|ая|ου|ού|η)\z"

# One or two capitalised words following any of these phrases (case-insensitive) are treated as a name.
INTRODUCTIONS = (
    "my name is",
    "ich heiße",
    "mein name ist",
    "je m['’]appelle",
    "me llamo",
    "меня зовут",
    "με λένε",
)

NAME_WORD_PATTERN = r"\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?+(?![\p{L}\p{N}])"
TITLE_PATTERN = rf"(?:{'|'.join(chain(*TITLES.values()))})\.? "
GIVEN_NAME_PATTERN = rf"(?:{'|'.join(chain(*GIVEN_NAMES.values()))})"
FULL_NAME_PATTERN = rf"(?:{TITLE_PATTERN}(?:{NAME_WORD_PATTERN} )?|{GIVEN_NAME_PATTERN} (?:{GIVEN_NAME_PATTERN} )?){NAME_WORD_PATTERN}(?:-{NAME_WORD_PATTERN})?"
INTRODUCED_NAME_PATTERN = rf"(?<=\b(?iu:{'|'.join(INTRODUCTIONS)}) ){NAME_WORD_PATTERN}(?: {NAME_WORD_PATTERN})?(?:-{NAME_WORD_PATTERN})?"

_NUMBER_PATTERN = rf"(?=[\d+(])(?<!\d\.)(?:{'|'.join(NUMERIC_ID_PATTERNS.values())})|(?=[A-Z]{{2}}\d)(?:{IBAN_PATTERN})"
_IDENTIFIER_PATTERN = (
    rf"(?<![._%+-]){EMAIL}|(?:{_NUMBER_PATTERN})(?![\p{{L}}\p{{N}}]|\.\d)"
)
_NAME_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){FULL_NAME_PATTERN}|(?=\p{{Lu}}){INTRODUCED_NAME_PATTERN}"
_WORD_START_PATTERN = r"(?<![a-z\p{L}\p{N}])"

# Patterns for PII detection and replacement. The latter also matches single words, as part of a name may appear alone.
PII_PATTERN = rf"{_WORD_START_PATTERN}(?:{_IDENTIFIER_PATTERN}|{_NAME_PATTERN})"
REPLACEMENT_CANDIDATE_PATTERN = (
    rf"{_WORD_START_PATTERN}(?:{_IDENTIFIER_PATTERN}|{NAME_WORD_PATTERN})"
)


def extract_pii_mentions(text: Column) -> Column:
    """Return an array of the PII mentions in a text, or null if the text is null.

    Each mention has its ``surface`` text, its ``kind``, and a normalized ``value`` shared by all variants of an entity.
    Each word of a name is a separate entity, whose ``form`` holds its gender and whether it is a given or family name.
    """
    return F.flatten(
        F.transform(
            F.array_distinct(extract_matches(text, PII_PATTERN)), _parse_entities
        )
    )


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, r"\D+", "")


def _parse_entities(found: Column) -> Column:
    def build_id_mentions(kind: str, value: Column) -> Column:
        return F.array(_build_mention(found, kind, value, F.lit("")))

    normalized_values = {
        "ip_address": found,
        "phone": extract_digits(F.regexp_replace(found, COUNTRY_CODE_PATTERN, "")),
    }
    entities = F.when(found.contains("@"), build_id_mentions("email", F.lower(found)))
    entities = entities.when(
        found.rlike(rf"\A(?:{IBAN_PATTERN})\z"),
        build_id_mentions("iban", F.replace(found, F.lit(" "))),
    )
    for kind, pattern in NUMERIC_ID_PATTERNS.items():
        matches_pattern = found.rlike(rf"\A(?:{pattern})\z")
        entities = entities.when(
            matches_pattern,
            build_id_mentions(kind, normalized_values.get(kind, extract_digits(found))),
        )
    words = extract_matches(
        F.regexp_replace(found, rf"\A{TITLE_PATTERN}", ""), NAME_WORD_PATTERN
    )
    return entities.otherwise(
        let(words, lambda name_words: _parse_name_mentions(found, name_words))
    )


def _parse_name_mentions(found: Column, words: Column) -> Column:
    title = F.regexp_extract(found, r"\A\p{L}+", 0)
    form_from_title = F.coalesce(
        *(
            F.when(title.isin(titles), f"{gender} given")
            for gender, titles in TITLES.items()
        )
    )

    def build_name_mention(word: Column, index: Column) -> Column:
        # Infer a family name's gender from its suffix alone, since relatives of either gender may share it.
        form = (
            F.when(word.isin(GIVEN_NAMES["female"]), "female given")
            .when(word.isin(GIVEN_NAMES["male"]), "male given")
            .when((index == 0) & form_from_title.isNull(), "neutral given")
            .when((index == 0) & (F.size(words) > 1), form_from_title)
            .when(word.rlike(FEMALE_SURNAME_SUFFIX_PATTERN), "female family")
            .otherwise("male family")
        )
        return _build_mention(word, "name", word, form)

    return F.transform(words, build_name_mention)


def _build_mention(surface: Column, kind: str, value: Column, form: Column) -> Column:
    return F.struct(
        surface.alias("surface"),
        F.lit(kind).alias("kind"),
        value.alias("value"),
        form.alias("form"),
    )
