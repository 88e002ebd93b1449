"""Detect benchmark contamination in training texts, tolerating token substitutions. Uses only Spark expressions.

A spaced seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions. Seeds from every position
of every text are joined with the benchmark seeds. Each hit yields a candidate alignment between a text and an item,
which is then verified token by token. If the benchmark seeds are small enough to broadcast, this takes a single scan.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.columns import (
    ROW_KEY,
    with_columns_evaluated_once,
    let,
    long_id,
    extract_matches,
    or_empty,
    row_key,
)
from rosterlake.operators.joins import Lookup, lookup_join

# In scripts without spaces between words, each character and its combining marks form one token.
UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Bopomofo",
    "Yi",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
)
# Japanese long vowel marks have no specific Unicode script. The range check skips the script lookup for most text.
UNSPACED_CHAR_CLASS = (
    r"[^\x00-෿]&&[ーｰ"
    + "".join(rf"\p{{Is{script}}}" for script in UNSPACED_SCRIPTS)
    + "]"
)
TOKEN_PATTERN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^[{UNSPACED_CHAR_CLASS}]]]]+|[\p{{L}}\p{{N}}]\p{{M}}*"
ITEM_KEY = ("item_key", "item_hash")
OVERLAPS_TYPE = "array<struct<start: int, end: int, item_id: long, n_matches: int>>"


@dataclass(frozen=True)
class OverlapRule:
    """A text overlaps an item where at least ``min_matches`` of ``window`` aligned tokens are equal.

    Raises ``ValueError`` unless the ``masks`` detect every such window, regardless of the substitution positions.
    """

    window: int = 16
    min_matches: int = 13
    masks: tuple[str, ...] = ("1110111", "111010000011")

    def __post_init__(self) -> None:
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(
            range(self.window), self.window - self.min_matches
        ):
            substitution_bits = sum(1 << position for position in positions)
            if all(shifted_mask & substitution_bits for shifted_mask in shifted_masks):
                raise ValueError(
                    f"The masks {self.masks} miss a window with substitutions at {positions}."
                )


DEFAULT_RULE = OverlapRule()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per verified alignment between a document (``ROW_KEY``) and a benchmark item (``item_id``).

    ``start`` and ``end`` (exclusive) are token offsets in the document; ``n_matches`` counts the matching tokens in
    that span. Tokens are lowercased runs of letters and digits, so case, punctuation and line breaks are ignored; in
    ``UNSPACED_SCRIPTS`` they are single characters. Items with fewer than ``min_matches`` tokens must match in full.
    Items shorter than every mask never match, since they would occur by chance. Null or empty texts on either side
    never match. Duplicate rows count once.
    """
    item_key_cols = (
        column.alias(name)
        for column, name in zip(row_key("item_id"), ITEM_KEY, strict=True)
    )
    items = Lookup.measure(
        benchmark.select(
            *item_key_cols, long_id("item_id"), _tokenize_text().alias("item_tokens")
        ).distinct()
    )
    item_seeds = _explode_seeds(
        items.rows.withColumn("length", F.size("item_tokens")),
        F.col("item_tokens"),
        rule.masks,
    )
    prefixed_cols = (
        F.col(name).alias(f"item_{name}") for name in ("position", "previous_seed")
    )
    item_seeds = item_seeds.select("seed", *ITEM_KEY, "length", *prefixed_cols)

    passages = _find_candidate_passages(
        docs.select(*row_key(), "text"), Lookup.measure(item_seeds), rule.masks
    )
    verified = with_columns_evaluated_once(
        items.join(passages, ITEM_KEY, "inner"), overlap=_verify_overlap(rule)
    )
    return (
        verified.filter("overlap IS NOT NULL")
        .select(*ROW_KEY, "item_id", "overlap.*")
        .distinct()
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, the matched ``item_ids`` and the ``overlaps``.

    See :func:`find_overlaps`. Rows with null or duplicate ids are evaluated on their own text, duplicate rows are
    preserved, and other columns are ignored. If the benchmark is empty, no rows are flagged.
    """
    overlaps_agg = F.sort_array(
        F.collect_list(F.struct("start", "end", "item_id", "n_matches"))
    ).alias("overlaps")
    overlaps_by_doc = (
        find_overlaps(docs, benchmark, rule).groupBy(*ROW_KEY).agg(overlaps_agg)
    )
    overlaps = F.coalesce("overlaps", F.array().cast(OVERLAPS_TYPE))
    return lookup_join(
        docs.select(long_id(), *row_key()), overlaps_by_doc, ROW_KEY, "left"
    ).select(
        "doc_id",
        (F.size(overlaps) > 0).alias("contaminated"),
        F.sort_array(F.array_distinct(overlaps["item_id"])).alias("item_ids"),
        overlaps.alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop rows in which :func:`find_overlaps` finds an overlap, preserving all columns."""
    contaminated_keys = find_overlaps(docs, benchmark, rule).select(*ROW_KEY).distinct()
    keyed_docs = docs.select(*row_key(), F.struct("*").alias("row"))
    return lookup_join(keyed_docs, contaminated_keys, ROW_KEY, "left_anti").select(
        "row.*"
    )


def _tokenize_text() -> Column:
    return extract_matches(F.lower(or_empty("text")), TOKEN_PATTERN)


def _explode_seeds(df: DataFrame, tokens: Column, masks: tuple[str, ...]) -> DataFrame:
    """Explode to one row per ``position`` and mask that fits there, adding ``seed`` and ``previous_seed``."""
    hashes = F.col("hashes")
    position = F.col("position")

    def compute_seed(mask: str, start: Column) -> Column:
        masked_hashes = (
            hashes[start + offset] for offset, bit in enumerate(mask) if bit == "1"
        )
        return F.when(
            start.between(0, F.size(hashes) - len(mask)),
            F.xxhash64(F.lit(int(mask, 2)), *masked_hashes),
        )

    previous_seeds = (
        F.when(F.col("mask") == index, compute_seed(mask, position - 1))
        for index, mask in enumerate(masks)
    )
    return (
        with_columns_evaluated_once(
            df, hashes=F.transform(tokens, lambda token: F.xxhash64(token))
        )
        .select("*", F.posexplode(hashes).alias("position", "token_hash"))
        .select(
            "*",
            F.posexplode(
                F.array(*(compute_seed(mask, position) for mask in masks))
            ).alias("mask", "seed"),
        )
        .filter("seed IS NOT NULL")
        .withColumn("previous_seed", F.coalesce(*previous_seeds))
    )


def _find_candidate_passages(
    texts: DataFrame, item_seeds: Lookup, masks: tuple[str, ...]
) -> DataFrame:
    """Return each alignment that has a seed hit, with the ``passage`` of the text aligned to the item."""
    hits = item_seeds.join(
        _explode_seeds(
            with_columns_evaluated_once(texts, tokens=_tokenize_text()),
            F.col("tokens"),
            masks,
        ),
        ["seed"],
        "inner",
    )
    # A copied passage produces a hit at every position, so only the first of each consecutive run is needed.
    hits = hits.filter("(previous_seed = item_previous_seed) IS NOT TRUE")
    alignment = F.struct(
        *ITEM_KEY, "length", (F.col("position") - F.col("item_position")).alias("shift")
    )
    if item_seeds.is_small:
        return hits.select(
            *ROW_KEY, F.inline(F.array(_with_passage(alignment)))
        ).distinct()
    # A shuffle would copy a text's tokens once per seed, so join back to the texts that have hits afterwards.
    alignments = hits.groupBy(*ROW_KEY).agg(
        F.collect_set(alignment).alias("alignments")
    )
    candidates = with_columns_evaluated_once(
        lookup_join(texts, alignments, ROW_KEY, "inner"), tokens=_tokenize_text()
    )
    return candidates.select(
        *ROW_KEY, F.inline(F.transform("alignments", _with_passage))
    )


def _with_passage(alignment: Column) -> Column:
    """Add the aligned ``passage`` and its start offset, ``first``. An item may extend past either end of the text."""
    start = F.greatest(alignment["shift"], F.lit(0))
    passage = F.slice(
        "tokens", start + 1, alignment["shift"] + alignment["length"] - start
    )
    return alignment.withField("first", start).withField("passage", passage)


def _verify_overlap(rule: OverlapRule) -> Column:
    """Return the span from a passage's first to its last window with enough matches, or null if there is none."""
    required_matches = F.least(F.col("length"), F.lit(rule.min_matches))

    def get_match_position(token: Column, index: Column) -> Column:
        position = F.col("first") + index
        return F.when(
            token == F.col("item_tokens")[position - F.col("shift")], position
        )

    def find_span(match_positions: Column) -> Column:
        def get_window_start(position: Column, index: Column) -> Column:
            return F.when(
                F.get(match_positions, index + required_matches - 1) - position
                < rule.window,
                index,
            )

        def build_span(window_starts: Column) -> Column:
            first = F.array_min(window_starts)
            last = F.array_max(window_starts) + required_matches - 1
            span = F.get(match_positions, first).alias("start"), (
                F.get(match_positions, last) + 1
            ).alias("end")
            return F.when(
                first.isNotNull(),
                F.struct(*span, (last - first + 1).alias("n_matches")),
            )

        return let(F.transform(match_positions, get_window_start), build_span)

    return let(F.array_compact(F.transform("passage", get_match_position)), find_span)
