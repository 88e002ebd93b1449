"""Spark expressions that generate format-preserving surrogate values. Output is deterministic for a given seed."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.llm.columns import let, extract_matches, total
from rosterlake.llm.entities import COUNTRY_CODE_PATTERN, extract_digits


class Script(NamedTuple):
    """The letters of a writing system, and the stems and endings used to generate synthetic names in it."""

    vowels: str
    consonants: str
    stems: str
    endings: tuple[str, ...]


# Each script lists its endings in the order of these forms.
NAME_FORMS = (
    "female given",
    "male given",
    "neutral given",
    "female family",
    "male family",
)
SCRIPTS = {
    "Cyrillic": Script(
        "аеиоу",
        "бвгдзклмнпрстф",
        "Бор Вел Гал Дар Зор Кир Люб Мил Рад Свет Стан Яр",
        ("ина ана ена", "ослав омир ий", "уша еня", "ова ева", "ов ев"),
    ),
    "Greek": Script(
        "αειου",
        "βγδθκλμνπρτφχ",
        "Αλκ Ανδρ Δημ Ευγ Θεοδ Καλλ Λεων Μελ Νικ Παυλ Στεφ Φιλ",
        ("ία ίνα", "ος ίας", "ι ιο", "ίδου άκη", "ίδης άκης"),
    ),
    "Latin": Script(
        "aeiou",
        "bcdfghklmnprstvz",
        "Ad Alb Bern Cor Dor Em Fab Gerh Hel Jul Leon Luc Marc Nor Ros Val",
        (
            "ina ella iana ette ika ine",
            "io ian ius ert ando ik",
            "y en is",
            *["son ez berg ton ard ini mann ley"] * 2,
        ),
    ),
}

# Add one digit to a phone number or email local part after this many consecutive collisions.
ATTEMPTS_PER_EXTRA_DIGIT = 6


def generate_surrogate(
    kind: Column, value: Column, name_form: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a surrogate of the same kind, preserving script, length, checksum validity or gender as applicable.

    Email addresses use the reserved domain ``example.org``, and IBANs keep their country code. Names get longer with
    each attempt, so the candidates are never exhausted.
    """
    padding = F.repeat(
        F.lit("0"), F.floor(attempt / ATTEMPTS_PER_EXTRA_DIGIT).cast("int")
    )
    email_prefix = F.concat(
        F.substring_index(value, "@", 1), padding, F.regexp_extract(value, "@[^.]+", 0)
    )
    card_payload = F.concat(
        F.left(value, F.lit(1)), _scramble_text(F.substring(value, 3, 32), seed)
    )
    account = F.upper(_scramble_text(F.substring(value, 5, 32), seed))
    octets = (
        1 + _seeded_randint(seed, 0, 223),
        _seeded_randint(seed, 1, 256),
        _seeded_randint(seed, 2, 256),
        1 + _seeded_randint(seed, 3, 254),
    )
    ssn_parts = (
        1 + _seeded_randint(seed, 0, 665),
        1 + _seeded_randint(seed, 1, 99),
        1 + _seeded_randint(seed, 2, 9999),
    )
    return (
        F.when(
            kind == "email",
            F.concat(_scramble_text(email_prefix, seed), F.lit(".example.org")),
        )
        .when(
            kind == "iban",
            let(account, lambda bban: _build_iban(F.left(value, F.lit(2)), bban)),
        )
        .when(kind == "card", let(card_payload, _with_luhn_digit))
        .when(kind == "ip_address", F.concat_ws(".", *octets))
        .when(kind == "social_security", F.format_string("%03d%02d%04d", *ssn_parts))
        .when(kind == "phone", _scramble_text(F.concat(value, padding), seed))
        .otherwise(
            _select_by_script(
                value,
                [
                    _generate_name(script, name_form, seed, attempt)
                    for script in SCRIPTS.values()
                ],
            )
        )
    )


def format_surrogate(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the original mention's separators and country code, or its letter case."""
    country_code = F.regexp_extract(mention, COUNTRY_CODE_PATTERN, 0)
    national_number = F.regexp_replace(mention, COUNTRY_CODE_PATTERN, "")
    template = F.regexp_replace(national_number, r"[A-Z\d]", "0")

    def fill_placeholder(char: Column, index: Column) -> Column:
        position = F.length(extract_digits(F.left(template, index + 1)))
        return F.when(char == "0", F.substring(surrogate, position, 1)).otherwise(char)

    extra_digits = F.substr(surrogate, F.length(extract_digits(template)) + 1)
    formatted_number = F.concat(
        country_code,
        F.array_join(F.transform(_split_characters(template), fill_placeholder), ""),
        extra_digits,
    )
    case_matched = F.when(mention == F.upper(mention), F.upper(surrogate)).otherwise(
        surrogate
    )
    return F.when(
        kind.isin("iban", "card", "social_security", "phone"), formatted_number
    ).otherwise(case_matched)


def _seeded_randint(seed: Column, salt: Column | int, upper_bound: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(upper_bound)).cast("int")


def _pick(choices: Sequence[str], seed: Column, salt: Column | int) -> Column:
    return F.split(F.lit(" ".join(choices)), " ")[
        _seeded_randint(seed, salt, len(choices))
    ]


def _split_characters(text: Column) -> Column:
    return extract_matches(text, "(?s).")


def _select_by_script(text: Column, variants: Sequence[Column]) -> Column:
    """Return the variant for the first entry of ``SCRIPTS`` found in ``text``, defaulting to the last variant."""
    script_matches = (text.rlike(rf"\p{{Is{name}}}") for name in SCRIPTS)
    return F.coalesce(*map(F.when, script_matches, variants[:-1]), variants[-1])


def _scramble_text(text: Column, seed: Column) -> Column:
    """Randomise digits and replace letters with pronounceable text in the same script. Preserve other characters."""

    def replace_char(char: Column, index: Column) -> Column:
        letters = [
            F.when(index % 2 == 0, _pick(script.consonants, seed, index)).otherwise(
                _pick(script.vowels, seed, index)
            )
            for script in SCRIPTS.values()
        ]
        digit = _pick(string.digits, seed, index)
        letter = _select_by_script(char, letters)
        return (
            F.when(char.rlike(r"\p{N}"), digit)
            .when(char.rlike(r"\p{L}"), letter)
            .otherwise(char)
        )

    return F.array_join(F.transform(_split_characters(text), replace_char), "")


def _generate_name(
    script: Script, name_form: Column, seed: Column, attempt: Column
) -> Column:
    def generate_syllable(_: Column, index: Column) -> Column:
        return F.concat(
            _pick(script.vowels, seed, 2 * index),
            _pick(script.consonants, seed, 2 * index + 1),
        )

    infix = F.array_join(
        F.transform(F.array_repeat(F.lit(0), attempt), generate_syllable), ""
    )
    endings = (_pick(choices.split(), seed, -1) for choices in script.endings)
    ending = F.coalesce(
        *(
            F.when(name_form == form, ending)
            for form, ending in zip(NAME_FORMS, endings, strict=True)
        )
    )
    return F.concat(_pick(script.stems.split(), seed, -2), infix, ending)


def _build_iban(country_code: Column, bban: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (acc * F.when(char_value < 10, 10).otherwise(100) + char_value) % 97

    remainder = F.aggregate(
        _split_characters(F.concat(bban, country_code, F.lit("00"))),
        F.lit(0),
        update_mod97,
    )
    return F.format_string("%s%02d%s", country_code, 98 - remainder, bban)


def _with_luhn_digit(digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, index_from_right: Column) -> Column:
        return (
            F.when(
                index_from_right % 2 == 0,
                F.translate(digit, string.digits, "0246813579"),
            )
            .otherwise(digit)
            .cast("int")
        )

    checksum = total(
        F.transform(_split_characters(F.reverse(digits)), apply_luhn_weight), "int"
    )
    return F.concat(digits, F.pmod(-checksum, F.lit(10)).cast("string"))
