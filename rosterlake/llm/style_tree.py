"""Main text extraction with site style trees, based on Yi, Liu and Li, "Eliminating noisy information in web pages".

Each host's DOMs are merged into one tree whose nodes are paths of tags and class names. A node is important if it
varies across the pages that contain it, either in its child layout (presentation) or in its text (content). Both are
measured as entropies using Spark aggregations keyed by node, so a very large host is distributed across all tasks.
Low-importance subtrees are then pruned from each page.

Entropy can't distinguish reader comments or rotating ads from an article, and is uninformative for hosts with few
pages. Elements whose markup identifies them as boilerplate are therefore removed too; see :mod:`rosterlake.llm.pruning`.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from rosterlake.llm.batches import map_text_batches, split_batches
from rosterlake.llm.columns import ROW_KEY, long_id, or_empty, row_key
from rosterlake.llm.dom import RUNNING_TEXT_TAGS, Element, Page
from rosterlake.llm.pruning import (
    DIGITS_PATTERN,
    extract_page_text,
    find_semantic_content,
)
from rosterlake.llm.urls import url_host
from rosterlake.operators.joins import lookup_join
from rosterlake.storage.scratch import write_scratch

# For a node with ``l`` layouts, content is weighted by ``ATTENUATION ** l`` and presentation by the remainder.
ATTENUATION = 0.9

# Deeper elements are merged into their ancestor at this depth. Their text is preserved.
MAX_TREE_DEPTH = 48

PARSING_BYTES = 1024**2
OCCURRENCE_SCHEMA = """id_key long, content_key long, path array<long>, layout long,
    features array<struct<feature: long, chars: long>>"""


def extract_main_text(
    pages: DataFrame, threshold: float = 0.3, min_pages: int = 3
) -> DataFrame:
    """Extract the main text from each row's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    A subtree found on at least ``min_pages`` pages is important if it scores at least ``threshold``, else unimportant.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.

    Null or empty HTML yields empty text. Pages without a host are treated as one site. Duplicate rows are all counted
    and returned, regardless of their ids. Empty input returns no rows, and other columns are ignored.
    """
    pages = _with_page_keys(pages)
    occurrences = write_scratch(extract_node_occurrences(pages)).rows
    tree = compute_node_importance(occurrences)
    node_flags = tree.where(F.col("pages") >= min_pages).select(
        "node", (F.col("importance") < threshold).alias("is_cut")
    )
    page_nodes = lookup_join(
        occurrences.select(*ROW_KEY, "node"), node_flags, ["node"], "inner"
    )
    cuts, keeps = (
        F.collect_set(F.when(F.col("is_cut") == is_cut, F.col("node")))
        for is_cut in (True, False)
    )
    page_nodes = page_nodes.groupBy(*ROW_KEY).agg(
        cuts.alias("cuts"), keeps.alias("keeps")
    )

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", PARSING_BYTES):
            texts = map(
                _prune_page,
                *(
                    batch[name].to_pylist()
                    for name in ("host", "html", "cuts", "keeps")
                ),
            )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    annotated_pages = lookup_join(pages, page_nodes, ROW_KEY, "left").drop(*ROW_KEY)
    texts = map_text_batches(
        annotated_pages, prune_batches, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_node_occurrences(pages: DataFrame) -> DataFrame:
    """Return one row per page and ``node``, with its ``path`` from the root, ``layout`` and own ``features``."""
    schema = to_arrow_schema(StructType.fromDDL(OCCURRENCE_SCHEMA))

    def extract_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", PARSING_BYTES):
            columns = (column.to_pylist() for column in batch.columns)
            rows = [
                (*key, *node)
                for *key, host, html in zip(*columns, strict=True)
                for node in _iter_nodes(host, html)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    occurrences = map_text_batches(
        _with_page_keys(pages).select(*ROW_KEY, "host", "html"),
        extract_nodes,
        OCCURRENCE_SCHEMA,
    )
    return occurrences.withColumn("node", F.element_at("path", -1))


def compute_node_importance(occurrences: DataFrame) -> DataFrame:
    """Return each merged-tree ``node`` whose subtree has text, with its ``pages`` count and three scores from 0 to 1.

    ``presentation`` is the entropy of its layouts. ``content`` is one minus the length-weighted mean entropy, across
    pages, of the text blocks in its subtree. ``importance`` combines the two. Entropies use ``pages`` as the log base.
    """
    pages = F.col("pages")
    count = F.col("count")
    chars = F.col("chars")
    layout_similarity = F.try_divide(
        F.sum(count * F.log(count)), F.sum(count) * F.log(F.sum(count))
    )
    nodes = write_scratch(
        occurrences.groupBy("node", "path", "layout")
        .count()
        .groupBy("node", "path")
        .agg(F.sum(count), F.count("*"), 1 - F.coalesce(layout_similarity, F.lit(0)))
        .toDF("node", "path", "pages", "layouts", "presentation")
    ).rows
    node_text_stats = (
        occurrences.select("node", F.inline("features"))
        .groupBy("node", "feature")
        .agg(F.count("*").alias("count"), F.sum(chars).alias("chars"))
        .groupBy("node")
        .agg(F.sum(chars).alias("chars"), F.sum(chars * F.log(count)).alias("entropy"))
    )
    repeated_chars = F.coalesce(F.try_divide("entropy", F.log(pages)), F.lit(0))
    subtree_scores = (
        node_text_stats.join(nodes, "node")
        .withColumn("node", F.explode("path"))
        .groupBy("node")
        .agg((1 - F.sum(repeated_chars) / F.sum(chars)).alias("content"))
    )
    weight = F.pow(ATTENUATION, "layouts")
    importance = (1 - weight) * F.col("presentation") + weight * F.col("content")
    score_columns = "presentation", "content", importance.alias("importance")
    return nodes.join(subtree_scores, "node").select(
        "node", "path", "pages", *score_columns
    )


def _with_page_keys(pages: DataFrame) -> DataFrame:
    host = url_host(F.col("url")).alias("host")
    return pages.select(
        *row_key("page_id", ("url", "html")),
        long_id("page_id"),
        "url",
        host,
        or_empty("html"),
    )


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _build_node_paths(host: str, page: Page) -> dict[Element, tuple[int, ...]]:
    """Map each element to its path in the host's style tree.

    Siblings with the same tag and names share a node, but unnamed containers are keyed by position.
    """
    paths = {page.elements[0]: (_hash(host),)}
    for parent in filter(lambda element: element.children, page.elements):
        path, unnamed_counts = paths[parent], Counter()
        for child in parent.children:
            unnamed_counts[child.tag] += not (
                child.names or child.tag in RUNNING_TEXT_TAGS
            )
            segment = f"{child.tag} {child.names or unnamed_counts[child.tag]}"
            paths[child] = (
                path
                if len(path) == MAX_TREE_DEPTH
                else (*path, _hash(segment, path[-1]))
            )
    return paths


def _iter_nodes(
    host: str, html: str
) -> Iterator[tuple[tuple[int, ...], int, list[tuple[int, int]]]]:
    """Yield each node's path, layout (a hash of its child sequence) and features (text block hashes and lengths).

    Numbers are treated as dates or counters and normalised, except in article elements without a class or id.
    """
    page = Page(html)
    content = find_semantic_content(page)
    paths = _build_node_paths(host, page)
    layouts = defaultdict(list)
    features = defaultdict(dict)
    for element in page.elements:
        layouts[paths[element]] += [
            f"{child.tag} {child.names}" for child in element.children
        ]
    for block in page.blocks:
        text = (
            block.text
            if block.element in content and not block.element.names
            else DIGITS_PATTERN.sub("0", block.text)
        )
        features[paths[block.element]][_hash(text)] = len(block.text)
    return (
        (path, _hash(",".join(layout)), list(features[path].items()))
        for path, layout in layouts.items()
    )


def _prune_page(
    host: str, html: str, cuts: list[int] | None, keeps: list[int] | None
) -> str:
    page = Page(html)
    paths = _build_node_paths(host, page)

    def find_elements(node_ids: set[int]) -> set[Element]:
        return {element for element, path in paths.items() if path[-1] in node_ids}

    return extract_page_text(
        page, find_elements(set(cuts or ())), find_elements(set(keeps or ()))
    )
