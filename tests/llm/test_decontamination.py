"""Test that spaced-seed matching finds exactly the same overlaps as brute-force alignment."""

import random
import re
from collections import Counter

import pytest

from rosterlake.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.prose import generate_prose

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_overlaps(text: str | None, items: list) -> list[tuple]:
    tokens = re.findall(r"\w+", (text or "").lower())
    overlaps = set()
    for item_id, item_text in items:
        item_tokens = re.findall(r"\w+", (item_text or "").lower())
        min_matches = min(13, len(item_tokens))
        for offset in (
            range(-len(item_tokens), len(tokens)) if len(item_tokens) >= 7 else ()
        ):
            positions = range(
                max(offset, 0), min(offset + len(item_tokens), len(tokens))
            )
            matches = [
                pos for pos in positions if tokens[pos] == item_tokens[pos - offset]
            ]
            if window_starts := [
                i
                for i in range(len(matches) - min_matches + 1)
                if matches[i + min_matches - 1] - matches[i] < 16
            ]:
                last = window_starts[-1] + min_matches - 1
                overlaps.add(
                    (
                        matches[window_starts[0]],
                        matches[last] + 1,
                        item_id,
                        last - window_starts[0] + 1,
                    )
                )
    return sorted(overlaps)


@pytest.fixture(scope="module")
def items():
    rng = random.Random(11)
    texts = [generate_prose(rng, length) for length in (40, 25, 16, 13, 9, 4)]
    return [*enumerate(texts), (0, texts[0]), (6, texts[1]), (7, None), (8, "")]


@pytest.fixture(scope="module")
def leaky_rows(items, odd_rows):
    rng, rows = random.Random(12), list(odd_rows)
    for doc_id in range(300):
        passage = rng.choice(items[:6])[1].split()[
            rng.choice([0, 0, 3]) : rng.choice([99, 99, 18])
        ]
        for pos in rng.sample(
            range(len(passage)), min(rng.choice([0, 1, 3, 4, 8]), len(passage))
        ):
            passage[pos] = "other"
        prefix, suffix = (generate_prose(rng, rng.choice([0, 20])) for _ in range(2))
        rows.append(
            (
                doc_id,
                f"{prefix} {rng.choice([' ', ', ', ' - ']).join(passage).upper()} {suffix}",
            )
        )
    return (
        rows
        + [
            (None, items[0][1]),
            (9010, items[1][1]),
            (400, f"{generate_prose(rng, 20_000)} {items[2][1]}"),
        ]
        * 2
    )


def test_overlaps_match_brute_force(
    frame, documents, with_clashes, items, leaky_rows, either_scale
):
    actual = flag_contaminated(
        documents(leaky_rows), frame(BENCHMARK_SCHEMA, *items)
    ).collect()
    expected = Counter(
        (doc_id, *reference_overlaps(text, items)) for doc_id, text in leaky_rows
    )
    assert (
        Counter((row.doc_id, *map(tuple, row.overlaps)) for row in actual) == expected
    )
    assert all(
        row.item_ids == sorted({overlap.item_id for overlap in row.overlaps})
        for row in actual
    )
    assert (
        80
        < sum(row.contaminated for row in actual)
        == sum(bool(row.overlaps) for row in actual)
        < 220
    )


def test_only_contaminated_rows_are_dropped(frame, documents, items, odd_rows):
    docs_df = documents([*odd_rows, (9010, items[0][1]), (None, items[1][1])])
    clean_df = drop_contaminated(
        docs_df, frame(BENCHMARK_SCHEMA, (None, items[0][1]), *items[1:])
    )
    assert clean_df.columns == docs_df.columns
    assert Counter((row.doc_id, row.text) for row in clean_df.collect()) == Counter(
        odd_rows
    )


def test_long_benchmark_item_yields_single_overlap(frame, documents):
    long_text = generate_prose(random.Random(20), 30_000)
    [row] = flag_contaminated(
        documents([(1, f"Preface. {long_text}")]),
        frame(BENCHMARK_SCHEMA, (7, long_text)),
    ).collect()
    assert row.overlaps == [(1, 30_001, 7, 30_000)]


def test_scripts_without_spaces_are_matched_by_character(frame, documents):
    # Synthetic benchmark questions.
    items = [
        "小明有三个苹果又买了五个现在一共有几个",
        "このコーヒーはいくらですか",
        "แมวมีกี่ขาและกี่หาง",
    ]
    rows = [
        (0, f"Größe 42题目{items[0]}请回答"),
        (1, f"質問{items[1]}答え"),
        (2, f"ถาม{items[2]}"),
        (3, items[0].replace("五", "六")),
        (4, "小红今天去公园散步看见了很多漂亮的花"),
    ]
    actual = flag_contaminated(
        documents(rows), frame(BENCHMARK_SCHEMA, *enumerate(items))
    ).collect()
    expected = {
        0: [(4, 23, 0, 19)],
        1: [(2, 15, 1, 13)],
        2: [(3, 17, 2, 14)],
        3: [(0, 19, 0, 18)],
        4: [],
    }
    assert {row.doc_id: row.overlaps for row in actual} == expected


def test_empty_tables(frame, documents, items):
    assert (
        flag_contaminated(documents([]), frame(BENCHMARK_SCHEMA, *items)).collect()
        == []
    )
    assert flag_contaminated(
        documents(items[:1]), frame(BENCHMARK_SCHEMA)
    ).collect() == [(0, False, [], [])]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("111111",))
