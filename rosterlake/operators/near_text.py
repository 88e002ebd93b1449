"""Fuzzy matching of texts within edit distance 1, without comparing all pairs.

Two texts differ by one substitution exactly when deleting that position from both gives the same text, and by one
insertion exactly when deleting it from the longer gives the shorter. Joining the distinct texts on their
single-character deletion variants therefore yields only true matches, regardless of block size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.joins import lookup_join
from rosterlake.session import get_shuffle_parallelism
from rosterlake.storage.scratch import materialize

# Rows with the same text are salted into tiles of about this size, so no single task generates all their pairs.
TILE_ROWS = 256

# The prefix is the first third of a text. Addresses differ mostly near the start, so prefix and suffix are both selective.
PREFIX_FRACTION = 1 / 3

WHOLE_TEXT = 0


def find_pairs_within_one_edit(
    rows: DataFrame, id_col: str, block: Sequence[str], text: str
) -> DataFrame:
    """Return the unique pairs of rows that share a blocking key and whose texts are at most one edit apart.

    The result has ``id_a`` (the smaller ID), ``id_b``, the ``block`` columns and ``edit_distance``. Rows with a null
    text or blocking key never match.
    """
    records = materialize(
        rows.dropna(subset=[*block, text])
        .select(
            F.col(id_col).alias("id"),
            F.struct(*block).alias("block"),
            F.col(text).alias("text"),
        )
        .withColumn("text_id", F.xxhash64("block", "text"))
    )
    text_pairs = materialize(_match_text_pairs(records))

    def build_join_side(side: str, tile: Column) -> DataFrame:
        matched = lookup_join(
            records, text_pairs.withColumn("text_id", F.col(side)), ["text_id"], "inner"
        )
        return matched.select(
            "one",
            "other",
            tile.alias("tile"),
            F.struct("id", "block", "text").alias(f"{side}_row"),
        )

    assigned_tile = F.pmod(F.xxhash64("id"), "tiles")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    pairs = build_join_side("one", assigned_tile).join(
        build_join_side("other", all_tiles), ["one", "other", "tile"]
    )
    # Only hashes have been compared so far, so verify each pair against the actual values.
    return (
        pairs.filter(
            "one_row.block = other_row.block AND (one != other OR one_row.id < other_row.id)"
        )
        .select(
            F.least("one_row.id", "other_row.id").alias("id_a"),
            F.greatest("one_row.id", "other_row.id").alias("id_b"),
            "one_row.block.*",
            F.levenshtein("one_row.text", "other_row.text", threshold=1).alias(
                "edit_distance"
            ),
        )
        .filter("edit_distance >= 0")
    )


def _match_text_pairs(records: DataFrame) -> DataFrame:
    """Return the ID pairs of texts that are one edit apart, plus a self-pair for each duplicated text.

    ``one`` is the text with more rows, and ``tiles`` is the number of tiles those rows are split into.
    """
    texts = materialize(
        records.groupBy("block", "text", "text_id").agg(F.count("*").alias("holders"))
    )
    position = F.col("place")
    variant = F.when(position == WHOLE_TEXT, F.col("text")).otherwise(
        F.overlay("text", F.lit(""), position, 1)
    )
    # The planner can't tell that deletion variants far outnumber texts, hence the partition count and join hint.
    deletions = (
        _find_candidate_texts(texts)
        .repartition(get_shuffle_parallelism(records.sparkSession), "text_id")
        .distinct()
        .withColumn("place", F.explode(F.sequence(F.lit(WHOLE_TEXT), F.length("text"))))
        .select(
            F.xxhash64("block", variant).alias("remainder"),
            "text_id",
            "place",
            "holders",
        )
        .hint("merge")
    )
    # Both sides of this self-join have the same plan, so Spark shuffles the deletions only once.
    near_matches = (
        deletions.alias("a")
        .join(deletions.alias("b"), "remainder")
        .filter("(a.holders, a.text_id) > (b.holders, b.text_id)")
        .filter(
            (F.col("a.place") == F.col("b.place"))
            | (F.least("a.place", "b.place") == WHOLE_TEXT)
        )
        .select(
            F.col("a.text_id").alias("one"),
            F.col("b.text_id").alias("other"),
            "a.holders",
        )
    )
    exact_matches = texts.filter("holders > 1").select("text_id", "text_id", "holders")
    return (
        near_matches.union(exact_matches)
        .groupBy("one", "other")
        .agg(F.ceil(F.max("holders") / TILE_ROWS).alias("tiles"))
    )


def _find_candidate_texts(texts: DataFrame) -> DataFrame:
    """Return texts that share a prefix or suffix with another in their block. The result may contain duplicates.

    A single edit leaves either the prefix or the suffix intact, so no match is lost. Both lengths are based on the
    shorter text of a pair, which is either the same length as the current text or one character shorter.
    """
    signatures = []
    for length in (F.length("text"), F.length("text") - 1):
        prefix_length = (length * PREFIX_FRACTION).cast("int")
        prefix = F.left("text", prefix_length)
        suffix = F.right("text", length - prefix_length)
        signatures += [
            F.xxhash64("block", length, prefix),
            F.xxhash64("block", length, suffix),
        ]
    text_signatures = texts.withColumn("signature", F.explode(F.array(*signatures)))
    shared_signatures = text_signatures.groupBy("signature").count().filter("count > 1")
    return lookup_join(
        text_signatures, shared_signatures, ["signature"], "left_semi"
    ).drop("signature")
