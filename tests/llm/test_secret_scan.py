"""Test the secret-scanning automata against Python's re module. All credentials here are fake test values."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm.automaton import compile_anchored, compile_start_finder
from rosterlake.llm.secret_scan import (
    DEFAULT_RULES,
    SecretScanner,
    redact_secrets,
    scan_secrets,
)

PATTERNS = [
    "a(b|c)*d",
    "(ab){2,3}",
    "(?i:a)[^b]?c+",
    r"(a|ab)(c|bcd)\d*",
    "a{0,2}(b*|c)+d",
    "c.d",
]
EXAMPLES = {
    "assign": "Api_Key : 'made/up+value='",
    "access": "AKIA" + "X" * 16,
    "hex": "ab12" * 8,
    "github": "ghp_" + "x" * 36,
    "gitlab": "glpat-" + "x" * 20,
    "slack": "xoxb-1" + "x" * 20,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 24,
    "jwt": "eyJ" + "x" * 12 + ".eyJ" + "y" * 12 + "." + "z" * 12,
    "bearer": "Authorization: Bearer " + "x" * 24,
    "url_login": "db://someone:made-up@db.example",
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\n"
    + "made up\n" * 300
    + "-----END TEST PRIVATE KEY-----",
}
FRAGMENTS = [
    *"=: \"'\né😀g",
    "token",
    "SECRET",
    "passwd",
    "apikey",
    "to\u212aen",
    "AKIA",
    "A1B2C3",
    "0123abcd" * 2,
]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(DEFAULT_RULES)


def reference_spans(text: str | None, whole_kinds: tuple[str, ...] = ()) -> list[tuple]:
    spans = [
        (rule.kind, *match.span(0 if rule.kind in whole_kinds else "secret"))
        for rule in DEFAULT_RULES
        for match in re.finditer(
            f"{rule.context}(?P<secret>{rule.secret})", text or "", re.ASCII
        )
        if len(match["secret"].encode()) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_automata_match_python_regex():
    text = "".join(random.Random(13).choices("aaAbbccd1\n", k=3000))
    finder = compile_start_finder(PATTERNS)
    data = text.encode()
    is_match_start = finder.accepts[finder.states_after(data[::-1])[::-1]]
    for i, pattern in enumerate(map(re.compile, PATTERNS)):
        assert is_match_start[:, i].tolist() == [
            bool(pattern.match(text, start)) for start in range(len(text))
        ]
        anchored = compile_anchored(pattern.pattern)
        for start in range(300):
            expected_ends = [
                end
                for end in range(start, start + 40)
                if pattern.fullmatch(text, start, end)
            ]
            assert list(anchored.match_ends(data, start)) == expected_ends


def test_automata_are_minimal():
    assert len(compile_anchored("(a|b)*abb").transitions) == 5
    assert (
        len(compile_anchored("(a*b*)*").transitions)
        == len(compile_anchored("[ab]*").transitions)
        == 2
    )


@pytest.mark.parametrize("pattern", [r"\bkey", "a(?=b)", r"(a)\1", "a+?"])
def test_rejects_unsupported_regex_features(pattern):
    with pytest.raises(re.error):
        compile_anchored(pattern)


@pytest.mark.parametrize("kind", EXAMPLES)
def test_detects_each_secret_kind(scanner, kind):
    assert [
        span.kind for span in scanner.scan(pa.array([f"see {EXAMPLES[kind]} here"]))[0]
    ] == [kind]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_spans_match_per_rule_regex_search(scanner, texts):
    spans = scanner.scan(pa.array(texts))
    assert [spans.get(i, []) for i in range(len(texts))] == [
        reference_spans(text) for text in texts
    ]


def test_scans_full_text_of_every_row(documents, odd_rows):
    texts = [
        "é😀 " * 50_000 + " ".join(EXAMPLES.values()),
        "token" + " " * 3000 + "= " + "f" * 5000,
        "token=secret = swallowed-by-the-short-match",
        *["0123456789abcdef"] * 6,
    ]
    rows = odd_rows + list(enumerate(texts))
    actual = Counter(
        (row.doc_id, *map(tuple, row.secrets))
        for row in scan_secrets(documents(rows)).collect()
    )
    assert actual == Counter((doc_id, *reference_spans(text)) for doc_id, text in rows)
    assert scan_secrets(documents([])).collect() == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(
    documents, odd_rows
):
    redacted_df = redact_secrets(
        documents(
            [*odd_rows, (1, f"é token = '{'ab' * 20}' and {EXAMPLES['access']}.")]
        )
    )
    expected = [
        *((*row, 0) for row in odd_rows),
        (1, "é token = '[SECRET]' and [SECRET].", 3),
    ]
    assert Counter(
        redacted_df.select("doc_id", "text", "n_secrets").collect()
    ) == Counter(expected)
