"""Full-text statistics as Spark column expressions. None of them triggers a shuffle, and all require non-null text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.llm.columns import WORD_PATTERN, let, total

NUMBER_PATTERN = r"\p{N}+"

# Order matters: each character is assigned to the first matching class.
CLASS_PATTERNS = {
    "lower": r"\p{Ll}+",
    "upper": r"\p{Lu}+",
    "symbol": r"[#*$%&|<>]+",
    "line_break": r"\s+",
    "punctuation": r"\p{P}+",
    "caseless": r"[\p{L}\p{M}]+",
    "number": NUMBER_PATTERN,
}
CHARACTER_CLASSES = ("space", *CLASS_PATTERNS, "other")


def count_character_classes(text: Column) -> Column:
    """Return a struct with the number of code points in each of the ``CHARACTER_CLASSES``.

    A run of digits counts once, so an account or telephone number doesn't make prose look like tabular data.
    Each class is counted by removing its matches. The most common go first, so later patterns scan less text.
    """

    def count_remaining(remaining: Column, counts: dict[str, Column]) -> Column:
        name = CHARACTER_CLASSES[len(counts)]
        if name in CLASS_PATTERNS:
            stripped = F.regexp_replace(remaining, CLASS_PATTERNS[name], "")
            return let(
                stripped,
                lambda rest: count_remaining(
                    rest, counts | {name: F.length(remaining) - F.length(rest)}
                ),
            )
        number_count = F.when(
            counts["number"] > 0, F.regexp_count(text, F.lit(NUMBER_PATTERN))
        ).otherwise(0)
        counts = counts | {"number": number_count, name: F.length(remaining)}
        return F.struct(
            *(counts[char_class].alias(char_class) for char_class in CHARACTER_CLASSES)
        )

    without_spaces = F.replace(text, F.lit(" "), F.lit(""))
    return let(
        without_spaces,
        lambda rest: count_remaining(
            rest, {"space": F.octet_length(text) - F.octet_length(rest)}
        ),
    )


def count_repeated_lines(text: Column) -> Column:
    """Count the lines that contain a word and duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines,
        lambda text_lines: F.size(text_lines) - F.size(F.array_distinct(text_lines)),
    )


def count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by duplicate n-grams of ``ngram_size`` words, including each first occurrence.

    Each word is hashed to one byte so an n-gram can be hashed in one step. The hash and start position are packed into
    a long for fast sorting. Only the few n-grams with duplicate hashes are then compared as text.
    """

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)
        return F.transform(
            starts,
            lambda pos: F.shiftleft(
                F.xxhash64(F.substring(word_hashes, pos, ngram_size)), 32
            ).bitwiseOR(pos),
        )

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        text = F.concat_ws(
            " ", *(F.element_at(words, start + offset) for offset in range(ngram_size))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        return total(
            _zip_with_next(
                starts,
                lambda start, next_start: F.least(
                    next_start - start, F.lit(ngram_size)
                ),
            ),
            "int",
        )

    word_hashes = F.encode(
        F.array_join(F.transform(words, lambda word: F.char(F.crc32(word))), ""),
        "ISO-8859-1",
    )
    candidates = _find_duplicates(
        let(word_hashes, hash_ngrams),
        lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0,
    )
    duplicates = _find_duplicates(
        F.transform(candidates, resolve_ngram), lambda a, b: a["text"] == b["text"]
    )
    return F.when(F.size(words) <= ngram_size, 0).otherwise(
        let(F.sort_array(duplicates["start"]), count_covered_words)
    )


def _find_duplicates(
    entries: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return the entries that match at least one other entry. Matching entries must be adjacent when sorted."""

    def select_duplicates(sorted_entries: Column, matches_next: Column) -> Column:
        duplicates = F.filter(
            sorted_entries, lambda _, i: matches_next[i] | F.get(matches_next, i - 1)
        )
        return F.when(F.array_contains(matches_next, True), duplicates).otherwise(
            F.array()
        )

    def compare_adjacent(sorted_entries: Column) -> Column:
        return let(
            _zip_with_next(sorted_entries, is_match),
            lambda matches_next: select_duplicates(sorted_entries, matches_next),
        )

    return let(F.sort_array(entries), compare_adjacent)


def _zip_with_next(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to each value and its successor. The last value is paired with null."""
    return F.zip_with(values, F.slice(values, 2, F.size(values)), combine)
