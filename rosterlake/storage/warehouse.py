"""Versioned Parquet tables with atomic commits.

Plain Parquet supports neither merges nor overwrites during a read. Every change is therefore written to a new
directory and committed with a small manifest that lists the table's current data paths::

    <warehouse>/<schema>/<table>/data/<write id>/...
    <warehouse>/<schema>/<table>/versions/0000000007.json

A job that fails before writing its manifest leaves the table unchanged, and readers get snapshot isolation. Drafts
provide multi-table transactions; see :meth:`Warehouse.drafting`. Each table supports one writer at a time.
"""

import copy
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlake.errors import MissingTableError
from rosterlake.functions.columns import quoted, validate_identifier, deterministic_salt
from rosterlake.session import get_shuffle_parallelism
from rosterlake.storage.folder import Folder
from rosterlake.storage.scratch import new_scratch_path

VersionMetadata = Mapping[str, object]

# Name of the single part written by a full overwrite.
WHOLE_TABLE_PART = "all"


@dataclass(frozen=True)
class TableLayout:
    """Physical layout of a table: partition columns for pruning, and clustering columns within each partition.

    ``derive`` adds derived columns that are used only for partitioning.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    derive: Callable[[DataFrame], DataFrame] = lambda df: df


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot: its schema, data paths by part name, and writer metadata (``notes``).

    Reserved metadata keys include ``partition_by``; ``private_parts``, the parts that only their writer reads;
    and ``view``, a query template over ``{rows}`` that defines the catalog view.
    """

    number: int
    schema: StructType
    parts: Mapping[str, str]
    notes: VersionMetadata

    @property
    def public_parts(self) -> dict[str, str]:
        """The parts that are visible to readers by default."""
        return self.parts_without(self.notes.get("private_parts", ()))

    @property
    def partition_by(self) -> tuple[str, ...]:
        """The partition column names."""
        return tuple(self.notes.get("partition_by", ()))

    def parts_without(self, names: Iterable[str]) -> dict[str, str]:
        """Return the part-to-path mapping, excluding the named parts."""
        excluded = set(names)
        return {name: path for name, path in self.parts.items() if name not in excluded}


DEFAULT_LAYOUT = TableLayout()
UNPUBLISHED = TableVersion(0, StructType(), {}, {})


class Warehouse:
    """A root directory of schemas and their tables. Both are created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.draft: str | None = None
        self.own_folders: set[str] = set()
        self._published_drafts = self.folder / "_published"

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark, label))

    def table(self, schema: str, name: str) -> "Table":
        """Return a handle to a table, which may not exist yet. Unsafe identifiers are rejected."""
        return Table(self, validate_identifier(schema), validate_identifier(name))

    def tables(self) -> list["Table"]:
        """List all existing tables."""
        candidates = (
            self.table(*path.split("/")[:2])
            for path in self.folder.matches("[^_]*/*/versions")
        )
        return [table for table in candidates if table.exists()]

    def drafting(self, draft: str) -> "Warehouse":
        """Return a warehouse handle whose writes are hidden from other jobs until :meth:`publish_draft` is called.

        An unpublished draft has no effect, and later writers don't build on it. A job restarted with the same
        draft name resumes that draft.
        """
        draft_warehouse = copy.copy(self)
        draft_warehouse.draft = draft
        return draft_warehouse

    def publish_draft(self) -> None:
        """Atomically make all of the draft's writes visible."""
        if not self.is_published(self.draft):
            self._published_drafts.write_note(f"{self.draft}.json", {})

    def is_published(self, draft: str | None) -> bool:
        """Return whether the draft's writes are visible to all readers."""
        return draft is None or self._published_drafts.holds(f"{draft}.json")

    def ensure_schema(self, schema: str) -> None:
        """Create a schema in the Spark catalog if it doesn't exist."""
        name = quoted(validate_identifier(schema))
        location = (self.folder / schema).path
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION :location",
            {"location": location},
        )

    def create_view(self, schema: str, name: str, query: str) -> None:
        """Create or update a view in the Spark catalog, creating its schema if needed."""
        view = (
            f"{quoted(validate_identifier(schema))}.{quoted(validate_identifier(name))}"
        )
        if self.spark.catalog.tableExists(view):
            # Unlike CREATE OR REPLACE, ALTER VIEW keeps the view available throughout the update.
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
        else:
            self.ensure_schema(schema)
            self.spark.sql(f"CREATE VIEW {view} AS {query}")


class Table:
    """A :class:`Warehouse` table, made up of named parts that can be read and overwritten independently."""

    def __init__(self, warehouse: Warehouse, schema: str, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.schema = schema
        self.name = name
        self.folder = warehouse.folder / schema / name
        self._versions = self.folder / "versions"
        self._last_seen = 0
        # Manifests are immutable, so they are safe to cache.
        self._read_version = lru_cache(maxsize=2)(self._read_version)

    def __str__(self) -> str:
        return f"{self.schema}.{self.name}"

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one. False if its schema is missing."""
        return self.version() is not UNPUBLISHED

    def version(self) -> TableVersion:
        """Return the latest version, or ``UNPUBLISHED``. Other jobs' unpublished drafts are ignored."""
        for version_number in range(self.next_number() - 1, 0, -1):
            version, draft = self._read_version(version_number)
            if draft == self.warehouse.draft or self.warehouse.is_published(draft):
                return version
        return UNPUBLISHED

    def next_number(self) -> int:
        """Return the next version number. Manifests are listed only if another writer has added one."""
        if self._versions.holds(_manifest_file_name(self._last_seen + 1)):
            self._last_seen = int(
                self._versions.last_match("*.json").removesuffix(".json")
            )
        return self._last_seen + 1

    def read(
        self, parts: Iterable[str] | None = None, version: TableVersion | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, or of the given parts. Later writes don't affect the result."""
        version = version or self.version()
        if version is UNPUBLISHED:
            raise MissingTableError(f"Table {self} does not exist.")
        part_names = list(version.public_parts if parts is None else parts)
        if missing := [name for name in part_names if name not in version.parts]:
            raise MissingTableError(f"Table {self} has no part(s) {missing}.")
        return self._scan(version, [version.parts[name] for name in part_names])

    def row_count(self) -> int:
        """Return the row count, which comes from Parquet metadata without a data scan."""
        return self.read().count()

    def is_smaller_than(self, threshold_bytes: int) -> bool:
        """Return whether the total file size is below ``threshold_bytes``, stopping early once it is reached."""
        sizes = ((self.folder / path).size() for path in self.version().parts.values())
        return all(
            running_total < threshold_bytes for running_total in accumulate(sizes)
        )

    def replace(
        self,
        df: DataFrame,
        layout: TableLayout = DEFAULT_LAYOUT,
        notes: VersionMetadata | None = None,
    ) -> int:
        """Overwrite the table with ``df``, which may be derived from it. Return the number of rows written."""
        version_number = self.next_number()
        df = layout.derive(df)
        write_dir, row_count = self._write(df, layout)
        parts = {WHOLE_TABLE_PART: write_dir} if row_count else {}
        self._publish(
            version_number,
            df.schema,
            parts,
            {**(notes or {}), "partition_by": layout.partition_by},
        )
        return row_count

    def append(
        self,
        df: DataFrame,
        load_id: str | None = None,
        notes: VersionMetadata | None = None,
    ) -> int:
        """Append rows without rewriting existing data. A repeated ``load_id`` is skipped, making retries idempotent."""
        version_number = self.next_number()
        current = self.version()
        part = f"load={load_id or uuid.uuid4().hex}"
        if part in current.parts or part in current.notes.get("compacted", ()):
            return 0
        if current.partition_by:
            raise ValueError(f"Table {self} is partitioned and can't be appended to.")
        df = self._in_stored_layout(df, current)
        write_dir, row_count = self._write(df, DEFAULT_LAYOUT)
        self._publish(
            version_number,
            df.schema,
            {**current.parts, part: write_dir},
            {**current.notes, **(notes or {})},
        )
        return row_count

    def compact(self) -> None:
        """Compact small appended files into larger ones. Load IDs are retained so appends stay idempotent."""
        current = self.version()
        if len(current.parts) > 1:
            compacted_loads = sorted(
                {*current.notes.get("compacted", ()), *current.parts}
                - {WHOLE_TABLE_PART}
            )
            self.replace(
                self.read(version=current).hint("rebalance"),
                notes={**current.notes, "compacted": compacted_loads},
            )

    def rewrite_files(
        self,
        find_matches: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        cluster_by: tuple[str, ...] = (),
        notes: VersionMetadata | None = None,
    ) -> None:
        """Atomically rewrite files with rows selected by ``find_matches``, applying ``transform`` to all their rows.

        This is a copy-on-write update: other files are untouched, and the table keeps its partition columns.
        """
        version_number = self.next_number()
        current = self.version()
        layout = TableLayout(current.partition_by, cluster_by)
        with_paths_df = self._scan(current, current.parts.values()).select(
            "*", F.col("_metadata.file_path").alias("_file")
        )
        relative_path = F.regexp_extract("_file", r".*/(data/[0-9a-f]{32}/.*)", 1)
        matched_files = {
            unquote(path)
            for [path] in find_matches(with_paths_df)
            .select("_file")
            .distinct()
            .select(relative_path)
            .collect()
        }
        write_dir, row_count = self._write(
            self._in_stored_layout(
                transform(self._scan(current, matched_files)), current
            ),
            layout,
        )
        # Spark can't read several partitioned root directories at once, so track leaf partition directories instead.
        partition_glob = "/*=*" * len(layout.partition_by)
        leaf_dirs = (
            self.folder.matches(current.parts[WHOLE_TABLE_PART] + partition_glob)
            if WHOLE_TABLE_PART in current.parts
            else []
        )
        paths = [
            *self._apart_from(
                matched_files,
                [*leaf_dirs, *current.parts_without([WHOLE_TABLE_PART]).values()],
            )
        ]
        paths += self.folder.matches(write_dir + partition_glob) if row_count else []
        self._publish(
            version_number,
            current.schema,
            {path: path for path in paths},
            {**current.notes, **(notes or {})},
        )

    def replace_parts(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        drop: Iterable[str] = (),
        notes: Callable[[], VersionMetadata] = dict,
    ) -> dict[str, str]:
        """Atomically overwrite the parts present in ``df`` and remove those listed in ``drop``.

        ``partition_cols`` determine a row's part name, e.g. ``run=2026-01-07/region=lakes``, and aren't stored as
        columns. ``notes`` is called after the data is written. Return the path of each part written.
        """
        version_number = self.next_number()
        current = self.version()
        write_dir = self._fresh_folder()
        schema = self._in_stored_layout(df.drop(*partition_cols), current).schema
        df.write.partitionBy(*partition_cols).parquet((self.folder / write_dir).path)
        part_names = (self.folder / write_dir).matches(
            "/".join(f"{column}=*" for column in partition_cols)
        )
        written_parts = {name: f"{write_dir}/{name}" for name in part_names}
        self._publish(
            version_number,
            schema,
            current.parts_without(drop) | written_parts,
            {**current.notes, **notes()},
        )
        return {name: (self.folder / path).path for name, path in written_parts.items()}

    def drop_parts(self, names: Iterable[str]) -> None:
        """Remove the named parts from the table."""
        current = self.version()
        parts = current.parts_without(names)
        if parts != current.parts:
            self._publish(self.next_number(), current.schema, parts, current.notes)

    def annotate(self, notes: VersionMetadata) -> None:
        """Update the table's metadata without changing its data."""
        current = self.version()
        if not notes.items() <= current.notes.items():
            self._publish(
                self.next_number(),
                current.schema,
                current.parts,
                {**current.notes, **notes},
            )

    def retired_folders(
        self, retained_versions: Iterable[TableVersion] = ()
    ) -> list[str]:
        """List unreferenced directories and files that can be deleted once no job is using the table.

        Paths referenced by the published version, a newer draft or any of ``retained_versions`` are excluded.
        """
        latest_number = self.next_number() - 1
        versions = [
            *retained_versions,
            self.version(),
            self._read_version(latest_number)[0] if latest_number else UNPUBLISHED,
        ]
        referenced_paths = {
            path for version in versions for path in version.parts.values()
        }
        return sorted(
            (self.folder / path).path
            for path in self._apart_from(
                referenced_paths, self.folder.matches("data/*")
            )
        )

    def reclaim(self, retained_versions: Iterable[TableVersion] = ()) -> list[str]:
        """Vacuum the :meth:`retired_folders` written through this warehouse instance and return the deleted paths.

        Data from earlier processes is never deleted, since it is known only through configuration and manifests.
        """
        owned_dirs = self.warehouse.own_folders
        unreferenced_paths = self.retired_folders(retained_versions)
        deleted_paths = [
            path
            for path in unreferenced_paths
            if any(f"{path}/".startswith(f"{folder}/") for folder in owned_dirs)
        ]
        for path in deleted_paths:
            Folder(self.spark, path).remove()
        return deleted_paths

    def expose(self) -> None:
        """Register the latest version as the catalog view ``schema.name`` for SQL access."""
        version = self.version()
        column_exprs = {name: quoted(name) for name in version.schema.names}
        if paths := list(version.public_parts.values()):
            pattern = paths[0] if len(paths) == 1 else "{" + ",".join(paths) + "}"
            source = f"parquet.{quoted((self.folder / pattern).path)}"
            column_exprs |= _partition_values(version, paths)
        else:
            source = f"(SELECT {', '.join(f'NULL AS {name}' for name in column_exprs.values())} WHERE false)"
        # Without the casts, Spark would infer partition column types from the directory names.
        subquery = f"(SELECT {', '.join(_cast_to_schema(column_exprs, version.schema))} FROM {source})"
        query = version.notes.get("view", "SELECT * FROM {rows}").format(rows=subquery)
        self.warehouse.create_view(self.schema, self.name, query)

    def _read_version(self, version_number: int) -> tuple[TableVersion, str | None]:
        manifest = self._versions.read_note(_manifest_file_name(version_number))
        return TableVersion(
            version_number,
            StructType.fromJson(manifest["schema"]),
            manifest["parts"],
            manifest["notes"],
        ), manifest.get("draft")

    def _scan(self, version: TableVersion, paths: Collection[str]) -> DataFrame:
        df = self.spark.read.schema(version.schema).parquet(
            *((self.folder / path).path for path in paths)
        )
        if partition_exprs := _partition_values(version, paths):
            return df.selectExpr(
                *_cast_to_schema(
                    {name: quoted(name) for name in df.columns} | partition_exprs,
                    version.schema,
                )
            )
        return df

    def _apart_from(
        self, excluded: Collection[str], paths: Iterable[str]
    ) -> Iterator[str]:
        """Yield the minimal set of directories and files that covers ``paths`` without ``excluded``."""
        ancestor_dirs = {
            str(parent) for path in excluded for parent in PurePosixPath(path).parents
        }
        pending = list(paths)
        for path in filter(lambda path: path not in excluded, pending):
            if path in ancestor_dirs:
                pending += [
                    f"{path}/{name}" for name in (self.folder / path).matches("[^_.]*")
                ]
            else:
                yield path

    def _fresh_folder(self) -> str:
        write_dir = f"data/{uuid.uuid4().hex}"
        self.warehouse.own_folders.add((self.folder / write_dir).path)
        return write_dir

    def _in_stored_layout(self, df: DataFrame, version: TableVersion) -> DataFrame:
        if version is UNPUBLISHED:
            return df
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in version.schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"Table {self} has the columns {expected_dtypes}, not {dict(df.dtypes)}."
            )
        return df.select(*map(quoted, expected_dtypes))

    def _write(self, df: DataFrame, layout: TableLayout) -> tuple[str, int]:
        write_dir = self._fresh_folder()
        observation = Observation()
        sort_cols = [*layout.partition_by, *layout.cluster_by]
        if layout.cluster_by:
            # Range-partition with a salt so that a skewed partition or cluster key is spread across many tasks.
            salted_df = df.withColumn("_scatter", deterministic_salt(df))
            df = salted_df.repartitionByRange(
                get_shuffle_parallelism(self.spark), *sort_cols, "_scatter"
            ).drop("_scatter")
        df = df.observe(observation, F.count("*").alias("rows"))
        if sort_cols:
            df = df.sortWithinPartitions(*sort_cols)
        df.write.partitionBy(*layout.partition_by).parquet(
            (self.folder / write_dir).path
        )
        return write_dir, observation.get["rows"]

    def _publish(
        self,
        version_number: int,
        schema: StructType,
        parts: Mapping[str, str],
        notes: VersionMetadata,
    ) -> None:
        """Commit a version by writing its manifest. Fails if a concurrent writer already used the version number."""
        manifest = {
            "schema": schema.jsonValue(),
            "parts": parts,
            "notes": notes,
            "draft": self.warehouse.draft,
        }
        self._versions.write_note(_manifest_file_name(version_number), manifest)
        self._last_seen = version_number


def publish(
    df: DataFrame, table: Table, layout: TableLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Overwrite ``table`` with ``df`` and return its new contents."""
    table.replace(df, layout)
    return table.read()


def create_scratch_table(spark: SparkSession, schema: str, name: str) -> Table:
    """Return a table in a new scratch warehouse, for jobs run without a warehouse."""
    return Warehouse.scratch(spark, name).table(schema, name)


def _manifest_file_name(version_number: int) -> str:
    return f"{version_number:010}.json"


def _partition_values(version: TableVersion, paths: Collection[str]) -> dict[str, str]:
    """Build SQL expressions that parse partition values from file paths. Filters on them still prune files.

    The result is empty for a single full-table write, where Spark's partition discovery applies.
    """
    if list(paths) == [version.parts.get(WHOLE_TABLE_PART)]:
        return {}
    extract_template = "regexp_extract(_metadata.file_path, '.*/{}=([^/]*)/', 1)"
    value_template = f"nullif(url_decode(url_decode(replace({extract_template}, '+', '%252B'))), '__HIVE_DEFAULT_PARTITION__')"
    return {
        name: value_template.format(validate_identifier(name))
        for name in version.partition_by
    }


def _cast_to_schema(values: Mapping[str, str], schema: StructType) -> list[str]:
    return [
        f"CAST({values[field.name]} AS {field.dataType.simpleString()}) {quoted(field.name)}"
        for field in schema
    ]
