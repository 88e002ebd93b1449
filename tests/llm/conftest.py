"""Synthetic document fixtures for the corpus operator tests."""

import os
import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.prose import generate_prose

# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = (
    "id_key content_key row words tokens fingerprint component_id length ids start offset piece kept score held_out "
    "n_words n_tokens spans overlaps item_id entities host path rule verdict range _salt _piece"
).split()


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def with_clashes() -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds columns whose names collide with the operators' own, then repartitions."""
    return lambda df: df.withColumns(
        dict.fromkeys(CLASHING_COLUMNS, F.lit("clash"))
    ).repartition(3)


@pytest.fixture(scope="session")
def documents(frame, with_clashes) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from (doc_id, text) pairs and adds the colliding columns."""
    return lambda rows: with_clashes(frame("doc_id long, text string", *rows))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case rows: nulls, blank and very long texts, unusual characters, and duplicate rows and IDs."""
    rng = random.Random(1)
    duplicate_text = generate_prose(rng, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "  Two WORDS\n"),
        (
            9006,
            "Ünï ÇÖDÉ\u00a0stays İ \u212a 😀 中文 e\u0301 \x00 \x1c\x85\u2003  x <|endoftext|> it's 'll",
        ),
        (9007, generate_prose(rng, 30_000)),
        (9008, "x" * 20_000),
        (9009, duplicate_text),
        (9009, duplicate_text),
        (9010, generate_prose(rng, 30)),
        (9010, generate_prose(rng, 30)),
        (None, generate_prose(rng, 30)),
        (None, None),
        (-5, generate_prose(rng, 30)),
    ]
