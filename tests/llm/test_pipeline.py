"""Test each stage on edge-case rows, and the full pipeline on documents with injected defects."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from rosterlake.llm.tables import DOCUMENT_COLUMNS
from tests.llm.prose import generate_prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_prose(random.Random(18), 30)

# Document IDs that each stage is expected to drop from odd_rows.
DROPPED_IDS_BY_STAGE = {
    "quality_rules": [9001, 9002, 9003, 9004, 9005, 9008, None],
    "simhash_near_dedup": [9002, 9003, 9009, None],
    "benchmark_decontamination": [],
    "secret_scan": [],
}


@pytest.fixture
def data_dir(frame, tmp_path) -> str:
    frame("item_id long, text string", (0, QUESTION)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, frame, with_clashes, odd_rows, data_dir, name, stage
):
    rows = [(*row, None, None, None) for row in odd_rows]
    result_df = stage(spark, with_clashes(frame(DOCUMENTS_SCHEMA, *rows)), data_dir)
    if name in DROPPED_IDS_BY_STAGE:
        assert tuple(result_df.columns) == DOCUMENT_COLUMNS
        output_rows = result_df.collect()
        assert Counter(output_rows) <= Counter(rows)
    else:
        output_rows = result_df.filter("piece = 0").collect()
    assert Counter(
        [row.doc_id for row in output_rows] + DROPPED_IDS_BY_STAGE.get(name, [])
    ) == Counter(row[0] for row in rows)
    assert stage(spark, frame(DOCUMENTS_SCHEMA), data_dir).collect() == []


def test_pipeline_applies_all_filters_and_redacts_secrets(spark, frame, data_dir):
    rng = random.Random(19)
    texts = {doc_id: generate_prose(rng, 200) for doc_id in range(20)}
    # The credential is a fake test value.
    texts_to_drop = [
        texts[0].upper(),
        texts[1].replace(" ", "  ", 3),
        f"{generate_prose(rng, 99)} {QUESTION}",
        "too short",
    ]
    input_texts = {
        **texts,
        2: f"{texts[2]} token={'k' * 60}",
        **dict(enumerate(texts_to_drop, start=20)),
    }
    docs_df = frame(
        DOCUMENTS_SCHEMA,
        *(
            (doc_id, text, "en", "web", len(text))
            for doc_id, text in input_texts.items()
        ),
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")

    clean_df = frame(
        "doc_id long, text string", *{**texts, 2: f"{texts[2]} token=[SECRET]"}.items()
    )
    actual_df = corpus_pipeline.run(spark, data_dir)
    expected_df = corpus_pipeline.pack_sequences(spark, clean_df, data_dir)
    digest_columns = ("doc_id", "piece", "length", "ids_crc32")
    assert sorted(actual_df.select(*digest_columns).collect()) == sorted(
        expected_df.select(*digest_columns).collect()
    )
