"""Test text statistics and distances against brute force, and quality filtering on clean and low-quality text."""

import math
import random
import statistics
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from rosterlake.llm.divergence import (
    assess_quality,
    drop_low_quality,
    jensen_shannon_distance,
    learn_references,
)
from tests.llm.prose import COMMON_WORDS, generate_prose, split_words
from tests.scale import counted_rows, get_physical_plan

SCHEMA = "doc_id long, text string, lang string"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic test vocabulary.
RARE_WORDS = ["".join(letters) for letters in product("wxyz", *[ascii_lowercase] * 3)]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def clean_rows():
    rng = random.Random(8)
    languages = enumerate(["en", "en", "de"] * 40)
    return [
        (doc_id, generate_prose(rng, rng.choice([12, 60, 400]), lang), lang)
        for doc_id, lang in languages
    ]


def test_counts_match_brute_force(frame, with_clashes, odd_rows):
    rng = random.Random(9)
    fragments = ["a ", "a ", "a\n", "b ", "b\r\n", "\n", "#😀\t", "<é>\x0b", "1 "]
    rows = odd_rows + [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(150)
    ]
    quality_df = assess_quality(
        with_clashes(frame(SCHEMA, *((*row, rng.choice(["en", None])) for row in rows)))
    )
    actual = quality_df.select("row.doc_id", *COUNT_COLUMNS, "kept").collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual) and None not in {
        row.kept for row in actual
    }


def test_jensen_shannon_distance_matches_definition(frame):
    pairs = [([1, 1], [5, 5]), ([1, 0], [0, 2]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distance = jensen_shannon_distance(F.col("one"), F.col("other"))
    actual = [
        row[0]
        for row in frame("one array<int>, other array<int>", *pairs)
        .select(distance)
        .collect()
    ]
    assert actual == [0, 1, pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))), None]


def test_references_contain_common_words_per_language(frame, clean_rows):
    references = learn_references(frame(SCHEMA, *clean_rows)).collect()
    assert {reference.lang for reference in references} == {"en", "de"}
    for reference in references:
        texts = [
            text
            for _, text, lang in clean_rows
            if lang == reference.lang and len(text) >= 80
        ]
        counts, common_words = Counter(
            split_words(" ".join(texts))
        ), reference.common_words.split(",")
        assert set(COMMON_WORDS[reference.lang]) <= set(common_words)
        assert reference.word_shares[1:] == pytest.approx(
            [counts[word] / counts.total() for word in common_words]
        )


def test_references_match_brute_force_across_word_distributions(
    frame, odd_rows, either_scale
):
    rng = random.Random(11)
    vocabularies = {
        "flat": RARE_WORDS,
        "mostly numbers": [*map(str, range(40))] * 200 + RARE_WORDS[:300],
        "few words": ["one"] * 50 + ["two", "3"],
        "no letters": ["1", "2.", "|"],
        None: ["unlabelled"],
    }
    rows = [
        (1, " ".join(rng.choices(words, k=200)), lang)
        for lang, words in vocabularies.items()
        for _ in range(21)
    ]
    rows += [(2, " ".join([*map(str, range(20))] * 9 + RARE_WORDS[:400]), "tied")] * 10
    rows += [
        (doc_id, text, "few words") for doc_id, text in odd_rows if len(text or "") < 80
    ]
    rows += [(3, " " * 90, lang) for lang in ("blank", "few words")] * 11 + [
        (4, generate_prose(rng, 50), "too small")
    ]
    references = learn_references(frame(SCHEMA, *rows).repartition(3)).collect()
    assert sorted(reference.lang for reference in references) == [
        "few words",
        "flat",
        "mostly numbers",
        "tied",
    ]
    for reference in references:
        texts = [
            text
            for _, text, lang in rows
            if lang == reference.lang and len(text or "") >= 80
        ]
        counts = Counter(split_words(" ".join(texts)))
        common_words = sorted(
            filter(str.isalpha, counts), key=lambda word: (-counts[word], word)
        )[:16]
        frequencies = [counts[word] / counts.total() for word in common_words]
        assert (reference.n_documents, reference.common_words) == (
            len(texts),
            ",".join(common_words),
        )
        assert reference.word_shares == pytest.approx(
            [1 - sum(frequencies), *frequencies]
        )
        median_space_ratio = statistics.median(
            math.floor(1000 * text.count(" ") / len(text) + 0.5) / 1000
            for text in texts
        )
        assert reference.char_shares[0] == pytest.approx(median_space_ratio)


def test_rare_words_are_not_shuffled(spark, frame):
    common_words = RARE_WORDS[:20] * 10
    rows = [
        (start, " ".join(common_words + RARE_WORDS[start::100]), "en")
        for start in range(100)
    ]
    with counted_rows(spark) as row_counts:
        [reference] = learn_references(frame(SCHEMA, *rows).coalesce(2)).collect()
    assert reference.common_words == ",".join(RARE_WORDS[:16])
    assert 0 < row_counts["shuffled"] < len(RARE_WORDS) / 5


def test_drops_low_quality_text_and_keeps_prose_regardless_of_language_label(
    frame, with_clashes, clean_rows
):
    rng = random.Random(10)
    words = generate_prose(rng, 400).split()
    # The low-quality texts and the card number are synthetic test data.
    low_quality_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " | ".join(words),
        " ".join(word for word in words if word not in COMMON_WORDS["en"]),
        " ".join(str(rng.randrange(10**6)) for _ in words),
    ]
    valid_edge_cases = [
        (200, generate_prose(rng, 300, "de"), "en"),
        (201, generate_prose(rng, 300), None),
        (202, " ".join(f"語{chr(0x4E00 + i)}" for i in range(100)), "ja"),
        (203, generate_prose(rng, 25) + " 4000123412341234", "en"),
    ]
    rows = (
        clean_rows
        + valid_edge_cases
        + [(300, text, lang) for text in low_quality_texts for lang in ("en", None)]
    )
    docs_df = with_clashes(frame(SCHEMA, *rows))
    filtered_df = drop_low_quality(docs_df)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        row[0] for row in clean_rows + valid_edge_cases
    ]
    assert (
        filtered_df.columns == docs_df.columns
        and "Python" not in get_physical_plan(filtered_df)
        and "Arrow" not in get_physical_plan(filtered_df)
    )


def test_drops_short_keyword_lists_and_keeps_prose_of_same_length(frame):
    rng = random.Random(22)
    # Synthetic keyword lists, and synthetic prose with fewer than 20% common words.
    keywords = [
        word
        for word in generate_prose(rng, 20_000).split()
        if word.lower().rstrip(".") not in COMMON_WORDS["en"]
    ]
    common_words = [*COMMON_WORDS["en"], "on", "as", "at", "by", "be", "or"]

    def generate_text(length: int, common_ratio: float) -> str:
        return " ".join(
            rng.choice(common_words if rng.random() < common_ratio else keywords)
            for _ in range(length)
        )

    prose_rows = [
        (doc_id, generate_text(rng.choice([50, 60, 100, 400]), 0.18), "en")
        for doc_id in range(200)
    ]
    keyword_rows = [
        (1000 + length, generate_text(length, 0), lang)
        for length in (50, 60, 100)
        for lang in ("en", None)
    ]
    assert sorted(
        row.doc_id
        for row in drop_low_quality(frame(SCHEMA, *prose_rows, *keyword_rows)).collect()
    ) == [*range(200)]


def test_only_base_rules_apply_without_references(frame):
    assert assess_quality(frame(SCHEMA)).collect() == []
    rows = [
        (1, "A B C D E F G H I J", None),
        (2, "A B C D E F G H I J", "en"),
        (3, "too short", "en"),
    ]
    assert sorted(
        row.doc_id for row in drop_low_quality(frame(SCHEMA, *rows)).collect()
    ) == [1, 2]
