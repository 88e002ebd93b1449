"""Read CSV extracts delivered by the regional systems, either from folders or from preloaded tables."""

import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import PurePosixPath
from typing import Protocol
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.csv_text import has_unclosed_quote
from rosterlake.operators.joins import Lookup, lookup_join
from rosterlake.session import create_local_df
from rosterlake.sources.multiline import join_quoted_lines
from rosterlake.sources.tables import SCHEMAS, read_table
from rosterlake.storage.folder import ListingEntry, Folder
from rosterlake.storage.scratch import write_scratch

log = logging.getLogger(__name__)

# Extracts are named employees_<region>.csv (case-sensitive).
EXTRACT_PREFIX = "employees_"
EXTRACT_SUFFIX = ".csv"

# Spark adds this marker to a folder once all part files have been written.
COMPLETION_MARKER = "_SUCCESS"

PART_SCHEMA = "part string, part_no int, file_id bigint, first_id bigint, header_place bigint, has_open_quotes boolean"


@dataclass(frozen=True)
class ExtractFile:
    """An extract in a run's folder. A large one may be a folder of part files that all start with the same header."""

    run_date: date
    name: str
    location: Folder
    arrived_at: datetime
    is_complete: bool

    @classmethod
    def all_in(cls, folder: Folder, run_date: date) -> list["ExtractFile"]:
        """List the entries in ``folder`` that match the extract naming convention."""
        entries = (
            entry for entry in folder.entries() if entry.name.startswith(EXTRACT_PREFIX)
        )
        return [
            cls._of(entry, folder, run_date)
            for entry in entries
            if entry.name.endswith(EXTRACT_SUFFIX)
        ]

    @classmethod
    def _of(cls, entry: ListingEntry, folder: Folder, run_date: date) -> "ExtractFile":
        location = folder / entry.name
        parts = location.entries() if entry.is_folder else []
        is_complete = not entry.is_folder or any(
            part.name == COMPLETION_MARKER for part in parts
        )
        return cls(
            run_date,
            entry.name,
            location,
            max(item.modified_at for item in parts or [entry]),
            is_complete,
        )

    @property
    def file_id(self) -> int:
        """Deterministic ID from the run date and file name, so a redelivered file replaces its earlier copy."""
        return int.from_bytes(
            hashlib.blake2b(
                f"{self.run_date}/{self.name}".encode(), digest_size=7
            ).digest()
        )


@dataclass(frozen=True)
class Delivery:
    """Raw, unparsed files delivered for one or more runs.

    ``files`` has ``file_id``, ``run_date``, ``file_name``, ``header_line`` and ``arrived_at``. ``lines`` has the
    data records as ``file_id``, ``record_text`` and a ``line_id`` that increases monotonically within each file.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Delivery":
        """Read the files for all runs from the ``extract_files`` and ``extract_lines`` tables."""
        return cls(
            read_table(spark, data_dir, "extract_files"),
            read_table(spark, data_dir, "extract_lines"),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str, run_date: date) -> "Delivery":
        """Read one run's extracts from a folder, matching them by file name."""
        return cls.from_files(spark, ExtractFile.all_in(Folder(spark, path), run_date))

    @classmethod
    def from_files(
        cls, spark: SparkSession, extracts: Sequence[ExtractFile]
    ) -> "Delivery":
        """Read any number of extracts in one scan. Quoted fields may span multiple lines.

        Lines are copied to scratch storage, so validation and loading see the same data even if a source file changes.
        An extract with mismatched part headers gets a null header, so it is rejected without blocking the others.
        """
        if not extracts:
            return cls(
                *(
                    create_local_df(spark, [], SCHEMAS[name])
                    for name in ("extract_files", "extract_lines")
                )
            )
        lines_df = write_scratch(_read_lines_with_position(spark, extracts)).rows
        parts_by_file_id = _group_parts_by_extract(lines_df, extracts)
        files = []
        parts = []
        for extract in extracts:
            extract_parts = parts_by_file_id[extract.file_id]
            header, *conflicting_headers = {part.header for part in extract_parts} or {
                None
            }
            if conflicting_headers:
                log.error(
                    "In %s, one part's header does not conform to another's.",
                    extract.location.path,
                )
                header = None
            files.append(
                (
                    extract.file_id,
                    extract.run_date,
                    extract.name,
                    header,
                    extract.arrived_at,
                )
            )
            for index, part in enumerate(extract_parts):
                first_id = index * ((2**63 - 1) // len(extract_parts))
                parts.append(
                    (
                        part.part,
                        len(parts),
                        extract.file_id,
                        first_id,
                        part.place,
                        part.has_open_quotes,
                    )
                )
        records_df = _records(
            lines_df,
            create_local_df(spark, parts, PART_SCHEMA),
            any(unclosed for *_, unclosed in parts),
        )
        return cls(create_local_df(spark, files, SCHEMAS["extract_files"]), records_df)

    def only(self, file_ids: Iterable[int]) -> "Delivery":
        """Filter to the given file IDs. Predicate pushdown skips most lines from other files."""
        predicate = F.col("file_id").isin(*file_ids)
        return Delivery(self.files.filter(predicate), self.lines.filter(predicate))


class DeliverySource(Protocol):
    """A source of delivered files for the daily runs."""

    def runs(self) -> dict[date, str]:
        """Map each run date, oldest first, to a fingerprint that changes when a file is added or redelivered."""

    def open(self, run_dates: Collection[date]) -> Delivery:
        """Read the files for one or more runs."""


class TableDeliverySource:
    """A delivery source backed by files already loaded into tables."""

    def __init__(self, delivery: Delivery):
        self._delivery = delivery
        self._listings = defaultdict(list)
        for run_date, file_id, arrived_at in self._delivery.files.select(
            "run_date", "file_id", "arrived_at"
        ).collect():
            self._listings[run_date].append((file_id, arrived_at))

    def runs(self) -> dict[date, str]:
        return {
            run_date: _fingerprint(listing)
            for run_date, listing in sorted(self._listings.items())
        }

    def open(self, run_dates: Collection[date]) -> Delivery:
        return self._delivery.only(
            file_id for run_date in run_dates for file_id, _ in self._listings[run_date]
        )


class FolderDeliverySource:
    """A delivery source backed by a folder with one ``yyyy-MM-dd`` subfolder per run."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, path)

    def extracts(self) -> dict[date, list[ExtractFile]]:
        """Return the extracts grouped by run date, oldest first."""
        run_dates = (
            parse_run_date(entry.name)
            for entry in self._root.entries()
            if entry.is_folder
        )
        return {
            run_date: self._extracts_of(run_date) for run_date in run_dates if run_date
        }

    def runs(self) -> dict[date, str]:
        return {
            run_date: _fingerprint(
                (extract.name, extract.arrived_at) for extract in extracts
            )
            for run_date, extracts in self.extracts().items()
        }

    def open(self, run_dates: Collection[date]) -> Delivery:
        extracts = [
            extract for run_date in run_dates for extract in self._extracts_of(run_date)
        ]
        return Delivery.from_files(self._root.spark, extracts)

    def _extracts_of(self, run_date: date) -> list[ExtractFile]:
        return ExtractFile.all_in(self._root / str(run_date), run_date)


def parse_run_date(folder_name: str) -> date | None:
    """Parse a folder name as a run date, or return ``None`` if it is not a valid ``yyyy-MM-dd`` date."""
    try:
        run_date = date.fromisoformat(folder_name)
    except ValueError:
        return None
    return run_date if str(run_date) == folder_name else None


def _fingerprint(listing: Iterable[tuple[object, datetime]]) -> str:
    lines = sorted(f"{file} {arrived_at}" for file, arrived_at in listing)
    return hashlib.blake2b("\n".join(lines).encode(), digest_size=8).hexdigest()


def _read_lines_with_position(
    spark: SparkSession, extracts: Sequence[ExtractFile]
) -> DataFrame:
    """Read lines with their ``part`` file and in-file sort key ``place`` (from block offset and task row number)."""
    escaped_paths = [
        re.sub(r"([\\*?\[\]{}])", r"\\\1", extract.location.path)
        for extract in extracts
    ]
    position = (
        F.shiftleft("_metadata.file_block_start", 10)
        + F.monotonically_increasing_id() % 2**33
    )
    lines_df = spark.read.text(escaped_paths, lineSep="\n").select(
        "_metadata.file_path", position, "value"
    )
    return lines_df.toDF("part", "place", "record_text")


def _group_parts_by_extract(
    lines_df: DataFrame, extracts: Sequence[ExtractFile]
) -> dict[int, list[Row]]:
    """Return each extract's sorted part files with their ``header``, its ``place`` and a ``has_open_quotes`` flag."""
    has_open_quotes = F.bool_or(has_unclosed_quote(F.col("record_text"))).alias(
        "has_open_quotes"
    )
    stats_df = (
        lines_df.filter(_strip_carriage_return() != "")
        .groupBy("part")
        .agg(F.min("place").alias("place"), has_open_quotes)
    )
    parts_df = lookup_join(lines_df, stats_df, ["part", "place"], "inner").withColumn(
        "header", _strip_carriage_return()
    )
    file_id_by_path = {
        _uri_to_path(extract.location.uri()): extract.file_id for extract in extracts
    }
    parts_by_file_id = defaultdict(list)
    for part in sorted(parts_df.collect()):
        path = _uri_to_path(part.part)
        parts_by_file_id[
            file_id_by_path[path if path in file_id_by_path else path.parent]
        ].append(part)
    return parts_by_file_id


def _records(lines_df: DataFrame, parts: DataFrame, any_open_quotes: bool) -> DataFrame:
    """Return the data records, skipping headers. Only part files where a line ends inside quotes are shuffled."""
    parts = Lookup.measure(parts)
    records_df = parts.join(lines_df, ["part"], "inner").filter("place > header_place")
    if any_open_quotes:
        # A part file's path can be longer than its lines, so use the part number as the key while sorting and storing.
        multiline_df = records_df.filter("has_open_quotes").select(
            F.col("part_no").alias("part"), "place", "record_text"
        )
        merged_df = join_quoted_lines(multiline_df).withColumnRenamed("part", "part_no")
        records_df = records_df.filter("NOT has_open_quotes").unionByName(
            parts.join(merged_df, ["part_no"], "inner")
        )
    line_id = F.col("first_id") + F.col("place")
    return records_df.select(
        line_id.alias("line_id"),
        "file_id",
        _strip_carriage_return().alias("record_text"),
    )


def _strip_carriage_return() -> Column:
    """Strip the trailing carriage return that a CRLF line ending leaves in ``record_text``."""
    text = F.col("record_text")
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _uri_to_path(uri: str) -> PurePosixPath:
    return PurePosixPath(unquote(urlsplit(uri).path))
