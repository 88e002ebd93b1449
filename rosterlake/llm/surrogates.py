"""PII pseudonymisation with realistic surrogate values, using only native Spark expressions.

Each entity maps to the same surrogate across the corpus regardless of spelling, so references stay consistent.
Surrogates are unique and never collide with a real value in the corpus. Only the distinct entities and the mention
lists are shuffled; the texts are shuffled only if those lists are too large to broadcast.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.columns import (
    ROW_KEY,
    with_columns_evaluated_once,
    long_id,
    extract_matches,
    row_key,
)
from rosterlake.llm.entities import REPLACEMENT_CANDIDATE_PATTERN, extract_pii_mentions
from rosterlake.llm.lookalikes import format_surrogate, generate_surrogate
from rosterlake.operators.joins import lookup_join
from rosterlake.storage.scratch import write_scratch

ENTITY_KEY = ("kind", "value")
MAX_ATTEMPTS = 64


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Return each row's ``doc_id``, full pseudonymised ``text``, and the ``n_entities`` and ``kinds`` replaced.

    Covers email addresses, telephone, card and social security numbers, IBANs, IPv4 addresses and names; see
    :mod:`rosterlake.llm.entities`. When a text contains a full name, standalone occurrences of its parts are replaced
    too. Anyone who knows ``secret`` can verify guesses of the original values, and it is visible in Spark query plans.

    Texts without PII, including null and empty ones, are returned unchanged. Duplicate rows get the same text
    regardless of their ids. Empty input returns no rows, and other columns are ignored.
    """
    keyed_docs = docs.select(*row_key(), long_id(), "text")
    mentions = write_scratch(
        keyed_docs.select(*ROW_KEY, F.inline(extract_pii_mentions(F.col("text"))))
    ).rows
    surrogates = assign_surrogates(
        mentions.groupBy(*ENTITY_KEY).agg(F.min("form").alias("form")), secret
    )
    formatted_surrogate = format_surrogate(
        F.col("surface"), F.col("kind"), F.col("surrogate")
    )
    replacements = (
        lookup_join(mentions.drop("form").distinct(), surrogates, ENTITY_KEY, "inner")
        .groupBy(*ROW_KEY)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("surface", formatted_surrogate))
            ).alias("replacements"),
            F.size(F.collect_set(F.struct(*ENTITY_KEY))).alias("n_entities"),
            F.sort_array(F.collect_set("kind")).alias("kinds"),
        )
    )
    replaced_text = _apply_replacements(F.col("text"), F.col("replacements"))
    return lookup_join(keyed_docs, replacements, ROW_KEY, "left").select(
        "doc_id",
        F.when(F.col("replacements").isNull(), F.col("text"))
        .otherwise(replaced_text)
        .alias("text"),
        F.coalesce("n_entities", F.lit(0)).cast("long").alias("n_entities"),
        F.coalesce("kinds", F.array().cast("array<string>")).alias("kinds"),
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value``, given its ``form``.

    A candidate is generated for each entity from a keyed hash, and rejected if it equals an original value or an
    assigned surrogate. If entities collide on an available candidate, the lowest value gets it. Unassigned entities
    are retried. Raises ``ValueError`` if a fixed-length format has too few available values for all its entities.
    """
    entities, pending_count = write_scratch(
        entities.select(*ENTITY_KEY, "form", F.lit(0).alias("attempt"))
    )
    seed = F.sha2(
        F.concat_ws("\0", F.lit(secret), *ENTITY_KEY, "attempt", F.lit(secret)), 256
    )
    candidate = generate_surrogate(
        *map(F.col, (*ENTITY_KEY, "form", "seed", "attempt"))
    )
    originals = entities.select(*ENTITY_KEY, F.col("value").alias("surrogate"))
    pending = entities
    assignments = [originals.limit(0)]
    while pending_count:
        if len(assignments) > MAX_ATTEMPTS:
            raise ValueError(
                f"{pending_count} entities found no free surrogate in {MAX_ATTEMPTS} attempts."
            )
        candidates = with_columns_evaluated_once(
            with_columns_evaluated_once(pending, seed=seed), surrogate=candidate
        )
        unique_candidates = candidates.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        reserved = reduce(DataFrame.unionByName, assignments, originals)
        assigned, assigned_count = write_scratch(
            unique_candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        )
        assignments.append(assigned)
        if pending_count := pending_count - assigned_count:
            unassigned = pending.join(assigned, list(ENTITY_KEY), "left_anti")
            pending = write_scratch(
                unassigned.withColumn("attempt", F.col("attempt") + 1)
            ).rows
    return reduce(DataFrame.unionByName, assignments)


def _apply_replacements(text: Column, replacements: Column) -> Column:
    """Apply all replacements in a single pass, so an inserted surrogate is never matched as an original value."""

    def replace_candidate(prefix: Column, candidate: Column) -> Column:
        return F.concat_ws(
            "", prefix, F.coalesce(F.try_element_at(replacements, candidate), candidate)
        )

    return F.array_join(
        F.zip_with(
            F.split(text, REPLACEMENT_CANDIDATE_PATTERN),
            extract_matches(text, REPLACEMENT_CANDIDATE_PATTERN),
            replace_candidate,
        ),
        "",
    )
