"""Generate test prose in two synthetic languages."""

import random
import re
import string

COMMON_WORDS = {
    "en": "the of and to a in is that it was".split(),
    "de": "der die und zu ein im ist das es war".split(),
}
SYLLABLES = {
    "en": "ka lo mi nu pe ra si to vu we".split(),
    "de": "bär dö fü gast heu jung kern licht mut nach".split(),
}


def generate_prose(rng: random.Random, word_count: int, lang: str = "en") -> str:
    """Generate sentences in which about a third of the words are common, each usually followed by a rare word."""
    words = []
    starts_sentence = True
    is_common = False
    for _ in range(word_count):
        is_common = rng.random() < (0.1 if is_common else 0.5)
        if is_common:
            word = rng.choices(COMMON_WORDS[lang], [1 / rank for rank in range(1, 11)])[
                0
            ]
        else:
            word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)))
        word = word.capitalize() if starts_sentence else word
        starts_sentence = rng.random() < 0.08
        words.append(word + (rng.choice([". ", ".\n"]) if starts_sentence else " "))
    return "".join(words).strip()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing only A-Z."""
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
