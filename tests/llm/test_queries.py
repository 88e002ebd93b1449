"""Test the splits, digests and formatting that queries add on top of their operators, using the sample tables."""

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rosterlake.llm import queries
from tests.compare import assert_rows
from tests.llm.test_secret_scan import reference_spans
from tests.llm.test_simhash import reference_fingerprint


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def column(data_dir):
    """Return a function that reads a sample table column into a dict keyed by the table's first column."""

    def read_column(table_name: str, column_name: str) -> dict:
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        return dict(
            sorted(
                zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True)
            )
        )

    return read_column


def test_model_beats_unigram_baseline_on_ten_percent_holdout(spark, data_dir):
    rows = queries.class_model_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.95


def test_divergence_verdicts_match_quality_labels(spark, data_dir, column):
    labels = column("labels", "quality")
    rows = queries.quality_verdicts(spark, data_dir).collect()
    low_quality_kept, high_quality_kept = (
        [
            row.kept
            for row in rows
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        for label in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.99 and np.mean(low_quality_kept) < 0.1


def test_main_text_matches_article_content(spark, data_dir, column):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    expected = (
        (page_id, extract_article_text(page_html))
        for page_id, page_html in column("pages", "html").items()
    )
    assert_rows(
        queries.main_texts(spark, data_dir).select("page_id", "text"), *expected
    )


def test_fingerprints_are_formatted_as_16_hex_digits(spark, data_dir, column):
    expected = (
        (doc_id, f"{reference_fingerprint(text):016x}")
        for doc_id, text in column("documents", "text").items()
    )
    assert_rows(
        queries.simhash_components(spark, data_dir).drop("component_id"), *expected
    )


def test_secret_spans_reports_counts_digest_and_spans(spark, data_dir, column):
    def summarize_secrets(text: str) -> tuple:
        serialized_spans = ",".join(
            ":".join(map(str, span))
            for span in reference_spans(text, whole_kinds=("assign",))
        )
        return (
            *map(serialized_spans.count, ("assign", "access", "hex")),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = (
        (doc_id, *summarize_secrets(text))
        for doc_id, text in column("documents", "text").items()
    )
    assert_rows(queries.secret_spans(spark, data_dir), *expected)


def test_assignment_span_starts_at_keyword(spark, frame, tmp_path):
    # All credentials are fake. Each case is (text, counts, generic spans, extra spans).
    cases = [
        ("é😀 PassWord = 'made-up-value'", (1, 0, 0), "assign:3:28", ""),
        (f'token = "{"ab" * 16}"', (1, 0, 1), "assign:0:41,hex:9:41", ""),
        (
            f"AKIA{'X' * 12}SECRET=made-up-value",
            (1, 1, 0),
            "access:0:22,assign:16:36",
            "",
        ),
        (
            "apikey:12345678 db://someone:made-up@db.example",
            (1, 0, 0),
            "assign:0:15",
            ",url_login:21:37",
        ),
        ("password = 1234567", (0, 0, 0), "", ""),
        ("token=secret = swallowed-by-the-short-match", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    docs_df = frame("doc_id long, text string", *enumerate(text for text, *_ in cases))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = (
        (
            doc_id,
            *counts,
            hashlib.sha256(generic_spans.encode()).hexdigest(),
            generic_spans + extra_spans,
        )
        for doc_id, (_, counts, generic_spans, extra_spans) in enumerate(cases)
    )
    assert_rows(queries.secret_spans(spark, str(tmp_path)), *expected)


def test_token_store_round_trip_reports_offsets_and_checksums(spark, data_dir, column):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))
    offset = 0
    expected = []
    for doc_id, text in column("documents", "text").items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert_rows(queries.token_store_round_trip(spark, data_dir), *expected)


def test_packed_sequence_count_is_within_one_percent_of_optimal(spark, data_dir):
    pieces = queries.packed_sequences(spark, data_dir).collect()
    assert (
        len({piece.sequence_id for piece in pieces})
        < 1.01 * sum(piece.length for piece in pieces) / 2048
    )
