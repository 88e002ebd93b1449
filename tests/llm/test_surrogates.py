"""Test that surrogates preserve format, gender, script, coreference and uniqueness. All PII is synthetic."""

import re
from collections import Counter

import pytest

from rosterlake.llm.surrogates import assign_surrogates, replace_personal_data
from tests.scale import simulate_large_scale, get_physical_plan

ENTITIES_SCHEMA = "kind string, value string, form string"

# Pairs of (input text, expected output regex). Backreferences mark mentions of the same entity.
CASES = [
    (
        "to ann.42@mail.example.com, (ann.42@mail.example.com).",
        r"to ([a-z]{3}\.\d\d@[a-z]{4}\.example\.org), \(\1\)\.",
    ),
    ("ANN.42@MAIL.EXAMPLE.COM!!", r"[A-Z]{3}\.\d\d@[A-Z]{4}\.EXAMPLE\.ORG!!"),
    ("иван@почта.example", r"[а-я]{4}@[а-я]{5}\.example\.org"),
    (
        "+1 (202) 555-0143 or 202.555.0143.",
        r"\+1 \((\d{3})\) (\d{3})-(\d{4}) or \1\.\2\.\3\.",
    ),
    (
        "ring +44 20 7946 0958%%% or +442079460958",
        r"ring \+44 (\d\d) (\d{4}) (\d{4})%%% or \+44\1\2\3",
    ),
    (
        "4000 1234 1234 1234 is 4000123412341234",
        r"(4\d{3}) (\d{4}) (\d{4}) (\d{4}) is \1\2\3\4",
    ),
    ("from 203.0.113.7.", r"from \d{1,3}(\.\d{1,3}){3}\."),
    ("number 900-12-3456", r"number \d{3}-\d\d-\d{4}"),
    (
        "Then Laura Quill left. Ms. Quill, or Laura",
        r"Then ([A-Z][a-z]+[ae]) ([A-Z][a-z]+) left\. Ms\. \2, or \1",
    ),
    (
        "Mr Zed Quill met Peter Quill",
        r"Mr [A-Z][a-z]+[^ae] (\w+) met [A-Z][a-z]+[^ae] \1",
    ),
    (
        "Ольга Выдумова и Иван Выдумов",
        r"[А-Я][а-я]+на [А-Я][а-я]+ва и [А-Я][а-я]+[вйр] [А-Я][а-я]+в",
    ),
    (
        "ask Dr. Kit McQuill-Nib",
        r"ask Dr\. [A-Z][a-z]+(y|en|is) [A-Z][a-z]+-[A-Z][a-z]+",
    ),
    ("Νίκος Πλαστός", r"[Α-Ω]\w+ς [Α-Ω]\w+ς"),
    ("Word " * 20_000 + "203.0.113.9", r"(Word ){20000}[\d.]+"),
    (
        "NL00 TEST 1234 1234 12 or NL00TEST1234123412",
        r"(NL\d\d) ([A-Z]{4}) (\d{4}) (\d{4}) (\d\d) or \1\2\3\4\5",
    ),
    (
        "DE00 1234 1234 1234 1234 00 IBAN DE00123412341234123401",
        r"DE\d\d( \d{4}){4} \d\d IBAN DE\d{20}",
    ),
    (
        "My name is Tavi Nib. Ask Tavi",
        r"My name is ([A-Z][a-z]+(?:y|en|is)) [A-Z][a-z]+\. Ask \1",
    ),
    (
        "je m'appelle Tavi, me llamo Sr. Nib",
        r"je m'appelle [A-Z][a-z]+(y|en|is), me llamo Sr\. [A-Z][a-z]+",
    ),
    ("Меня зовут Выдумка", r"Меня зовут [А-Я][а-я]+"),
]
ORIGINAL_PII_PATTERN = r"(?i)ann\.42|иван|555.0143|7946|1234|203\.0\.113|3456|Laura|Quill|Zed|Nib|Peter|Ольга|Выдум|Νίκος|Πλαστός|Tavi"
NON_PII_TEXT = (
    "Apache License, Version 2.0. Build 1.2.3.4.5 of 2024-01-15, 999.1.1.1, ab1234123412341234cd. Laura sings. "
    "Part DE12345 and XX00123412341234123400. The enemy name is Secret, and my name is unknown."
)


@pytest.fixture(scope="module")
def rows(odd_rows):
    return [
        *enumerate(text for text, _ in CASES),
        (100, NON_PII_TEXT),
        (None, CASES[0][0]),
        (3, CASES[3][0]),
        *odd_rows,
    ]


@pytest.fixture(scope="module")
def replaced(documents, rows):
    return replace_personal_data(documents(rows), "one secret").collect()


@pytest.fixture(scope="module")
def texts(replaced):
    return {row.doc_id: row.text for row in replaced}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_surrogate_replaces_pii_and_preserves_format(texts, number):
    assert re.fullmatch(CASES[number][1], texts[number]) and not re.search(
        ORIGINAL_PII_PATTERN, texts[number]
    )


def test_surrogates_are_consistent_across_documents(replaced, texts):
    assert texts[1][:-2].lower() in texts[0]
    assert texts[8].split()[2] == texts[9].split()[2]
    assert (
        Counter(row.text for row in replaced)[texts[0]]
        == Counter(row.text for row in replaced)[texts[3]]
        == 2
    )
    assert {
        (row.n_entities, *row.kinds) for row in replaced if row.doc_id in (3, 9)
    } == {(1, "phone"), (3, "name")}


def test_surrogate_card_number_passes_luhn_check(texts):
    digits = map(int, reversed(texts[5].split()[-1]))
    assert (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )


@pytest.mark.parametrize("number", [14, 15])
def test_surrogate_iban_has_valid_check_digits(texts, number):
    iban = texts[number].split()[-1]
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_text_without_pii_is_unchanged(replaced, odd_rows):
    non_pii_rows = Counter(
        (row.doc_id, row.text) for row in replaced if not row.n_entities
    )
    assert non_pii_rows == Counter([(100, NON_PII_TEXT), *odd_rows])


def test_surrogates_are_deterministic_per_secret(
    spark, documents, rows, replaced, texts
):
    with simulate_large_scale(spark):
        rerun_df = replace_personal_data(documents(rows[::-1]), "one secret")
        assert Counter(row.text for row in rerun_df.collect()) == Counter(
            row.text for row in replaced
        )
    assert "Python" not in get_physical_plan(
        rerun_df
    ) and "Arrow" not in get_physical_plan(rerun_df)
    assert (
        replace_personal_data(documents(rows[:1]), "another secret").first().text
        != texts[0]
    )


def test_surrogates_do_not_collide_with_each_other_or_originals(frame):
    entities = [("name", f"Name{number}", "female given") for number in range(150)]
    entities += [
        ("name", f"{stem}ina", "female given") for stem in ("Ad", "Cor", "Ros", "Val")
    ]
    surrogates = dict(
        assign_surrogates(frame(ENTITIES_SCHEMA, *entities), "secret")
        .select("value", "surrogate")
        .collect()
    )
    assert len(set(surrogates.values())) == len(
        entities
    ) and surrogates.keys().isdisjoint(surrogates.values())


def test_empty_input_returns_no_rows(documents):
    assert replace_personal_data(documents([]), "secret").collect() == []
