"""Reassemble CSV records with multiline quoted fields without reading each file in a single task.

Whether a line ends inside quotes depends on all preceding lines. However, each line either preserves that state,
toggles it, or sets it unconditionally. The current state is therefore the last one set, flipped once per toggle since.
Both are running aggregates that :func:`with_window_measures` computes in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.csv_text import continues_quoted_field, has_unclosed_quote
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.sequences import (
    with_window_measures,
    last_non_null,
    last_non_null_before,
    lag_value,
    running_sum,
)
from rosterlake.storage.scratch import materialize, write_scratch

# Two stray quotes can enclose most of a file, so multiline records above this size are treated as malformed.
MAX_RECORD_BYTES = 64 * 1024**2


def join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Merge each ``part`` file's ``record_text`` lines into records, keeping each record's first ``place``.

    Lines are merged only if the quote closes at the end of a field. Otherwise they remain separate, and the first
    is a malformed record. The merge is materialized, so it runs once no matter how often the result is read.
    """
    text = F.col("record_text")
    record_keys = ["part", "previous_end"]
    opens_quote = has_unclosed_quote(text)
    stays_open = has_unclosed_quote(F.concat(F.lit('"'), text))
    transitions_df = lines_df.withColumns(
        {
            "flips": opens_quote & ~stays_open,
            "sets": F.when(opens_quote == stays_open, opens_quote),
        }
    )
    ends_in_quotes = (F.zeroifnull("last_set") + F.col("flip_count")) % 2 != 0
    quote_state_df = write_scratch(
        with_window_measures(
            transitions_df,
            ["part"],
            ["place"],
            {"flip_count": running_sum(F.col("flips").cast("int"))},
            {
                "last_set": last_non_null(
                    F.col("sets").cast("int") - F.col("flip_count")
                )
            },
            {
                "continues": lag_value(ends_in_quotes),
                "previous_end": last_non_null_before(
                    F.when(~ends_in_quotes, lines_df.place)
                ),
            },
        )
        .select(
            *lines_df.columns,
            "continues",
            "previous_end",
            ends_in_quotes.alias("ends_inside")
        )
        .fillna({"continues": False, "previous_end": -1})
        .withColumn("is_spread", F.col("continues") | F.col("ends_inside"))
    ).rows

    # Filtering on a single stored flag lets each scan skip row groups with no matching lines.
    multiline_df = quote_state_df.filter("is_spread")
    single_line_df = quote_state_df.filter("NOT is_spread")
    has_valid_quoting = ~F.bool_and("ends_inside") & F.bool_and(
        ~F.col("continues") | continues_quoted_field(text)
    )
    is_valid = has_valid_quoting & (F.sum(F.octet_length(text) + 1) <= MAX_RECORD_BYTES)
    malformed_df = (
        multiline_df.groupBy(*record_keys)
        .agg(is_valid.alias("is_sound"))
        .filter("NOT is_sound")
    )
    multiline_df = lookup_join(multiline_df, malformed_df, record_keys, "left")
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", text)))["record_text"], "\n"
    )
    split_key = F.when(~F.col("is_sound"), F.col("place")).alias("apart")
    merged_df = multiline_df.groupBy(*record_keys, split_key).agg(
        F.min("place").alias("place"), merged_text.alias("record_text")
    )
    columns = ["part", "place", "record_text"]
    # Checkpointing preserves the small shuffle partitions; a Parquet scan would coalesce them.
    return single_line_df.select(columns).union(materialize(merged_df.select(columns)))
