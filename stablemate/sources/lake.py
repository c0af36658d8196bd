"""A directory of partitioned Parquet tables written by jobs. Every write is atomic."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stablemate.lists import explode_arrays
from stablemate.sources import files, scratch
from stablemate.sources.layout import (
    Scope,
    partition_matches_series,
    get_partition_columns,
    add_block_columns,
    drop_block_columns,
    write_partitions,
)
from stablemate.sources.manifests import (
    Manifest,
    IncompleteTableError,
    read_manifests,
    write_manifest,
)
from stablemate.sources.schemas import TABLE_SCHEMAS
from stablemate.sources.tables import ParquetFolderReader, TableReader, empty_table

GENERATION_GLOB = "generation=*"


class Lake:
    """Parquet tables under ``root``, written by one job at a time.

    A source table that has not been written to the lake yet falls back to ``seed``, which is never modified,
    or is empty if there is no seed. Processes that only serve the tables open the lake ``read_only``.

    Each write puts its partitions in a new *generation* folder, then commits a manifest that references them instead of
    the old ones. Readers see the old version until the commit, so a failed write needs no rollback. A generation is
    retained while either of the last two versions references it, so a running read survives one commit. After that, a
    run deletes the generations it wrote itself, but never those of other runs; :meth:`unused_folders` lists these.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: TableReader | None = None,
        read_only: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seed = seed
        self._read_only = read_only
        self._own_generations: dict[str, set[str]] = defaultdict(set)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        seed_dir: str | None = None,
        read_only: bool = False,
    ) -> "Lake":
        """Open the lake at ``root``. The most recent ``seed_dir`` is persisted and reused when omitted."""
        if seed_dir:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, seed_dir)
            files.write_text(
                spark,
                f"{root}/_seed",
                file_system.makeQualified(hadoop_path).toString(),
            )
        seed_dir = files.read_text(spark, f"{root}/_seed")
        return cls(
            spark,
            root,
            ParquetFolderReader(spark, seed_dir) if seed_dir else None,
            read_only,
        )

    @classmethod
    def temporary(cls, spark: SparkSession, data_dir: str | None = None) -> "Lake":
        """Create a lake in the shared scratch space, to run a job without modifying the tables in ``data_dir``."""
        return cls(
            spark,
            scratch.create_temp_folder(spark),
            open_tables(spark, data_dir) if data_dir else None,
        )

    def has(self, name: str) -> bool:
        """Return whether the complete table has been written to this lake."""
        return self._manifest(name).is_whole

    def read(self, name: str, scope: Scope | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``scope``. A partially built table requires a scope."""
        df = self.read_around(name, scope)
        return scope.inside(df) if scope and scope.applies_to(df.columns) else df

    def read_around(self, name: str, scope: Scope | None) -> DataFrame:
        """Read a superset of ``scope`` using pushed-down filters. Saves a join when the caller joins anyway."""
        df = self.read_partitions(name, scope)
        return df.filter(scope.bounds) if scope and scope.applies_to(df.columns) else df

    def read_partitions(self, name: str, scope: Scope | None) -> DataFrame:
        """Read all rows of the partitions that overlap ``scope``."""
        manifest = self._manifest(name)
        if manifest.schema is None:
            return self._initial(name)
        if scope and scope.applies_to(StructType.fromJson(manifest.schema).names):
            return self._scan(name, manifest, scope.reaches)
        return self._scan(name, self._whole(name, manifest), lambda folder: True)

    def read_series(self, name: str, series_id: int) -> DataFrame:
        """Read the rows of one series using only filters, without a join."""
        manifest = self._manifest(name)
        if manifest.schema is None:
            return self._initial(name).filter(f"series_id = {series_id:d}")
        df = self._scan(
            name, manifest, lambda folder: partition_matches_series(folder, series_id)
        )
        return df.filter(f"series_id = {series_id:d}")

    def within(self, scope: Scope | None) -> TableReader:
        """Return a reader that filters every table to ``scope``."""
        return _ScopedTables(self.spark, self, scope)

    def write(self, name: str, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._change(name, rows, kept=(), is_whole=True)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to an unseeded table, such as a log, and return them as read back from storage."""
        if name in TABLE_SCHEMAS:
            raise ValueError(
                f"{name} is a source table, whose rows are replaced by key"
            )
        existing_folders = set(self._manifest(name).folders)
        new_manifest = self._change(
            name, rows, kept=sorted(existing_folders), is_whole=True
        )
        return self._scan(
            name, new_manifest, lambda folder: folder not in existing_folders
        )

    def add_versions(self, name: str, rows: DataFrame) -> None:
        """Append a small batch to a source table whose readers select the latest version per key.

        Existing partitions are not rewritten: each gets one additional file, without a shuffle.
        """
        manifest = self._manifest(name)
        if manifest.schema is None:
            self._change(
                name, rows, kept=(), is_whole=True, neighbours=self._initial(name)
            )
        else:
            self._change(
                name,
                rows.coalesce(1),
                kept=manifest.folders,
                is_whole=True,
                is_laid_out=True,
            )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        scope: Scope | None,
        starts_empty: bool = True,
        lists: Sequence[str] = (),
        is_laid_out: bool = False,
    ) -> None:
        """Overwrite the data that :meth:`read` returns for ``scope``, rewriting only the affected partitions.

        All ``rows`` must be in scope. In-scope keys with no new rows are deleted. Unless ``starts_empty`` is true,
        a new table is marked incomplete, because its remaining keys have yet to be built.
        ``lists`` names parallel array columns, which are exploded into one row per index.
        Set ``is_laid_out`` for data read from a lake table: it is already clustered and can be copied without a shuffle.
        """
        manifest = self._manifest(name)
        commit = partial(self._change, name, rows, lists=lists, is_laid_out=is_laid_out)
        if scope is None or not scope.applies_to(rows.columns):
            commit(kept=(), is_whole=True)
        elif manifest.schema is None and name in TABLE_SCHEMAS:
            commit(
                kept=(), is_whole=True, neighbours=scope.outside(self._initial(name))
            )
        elif manifest.schema is None:
            commit(kept=(), is_whole=starts_empty)
        elif not scope.is_empty:
            retained_df = scope.outside(self._scan(name, manifest, scope.reaches))
            commit(
                kept=_get_out_of_scope_folders(manifest, scope),
                is_whole=manifest.is_whole,
                neighbours=retained_df,
            )

    def replace_partitions(self, name: str, rows: DataFrame, scope: Scope) -> None:
        """Overwrite the partitions of an existing table that :meth:`read_partitions` reads for ``scope``."""
        manifest = self._manifest(name)
        self._change(
            name, rows, _get_out_of_scope_folders(manifest, scope), manifest.is_whole
        )

    def unused_folders(self) -> list[str]:
        """List the generation folders that are no longer referenced. They are safe to delete while no job is writing."""
        table_names = {
            path.partition("/")[0]
            for path in files.list_names(self.spark, self.root, f"*/{GENERATION_GLOB}")
        }
        return sorted(
            f"{folder}/{generation}"
            for folder in map(self._folder, table_names)
            for generation in self._generations(folder)
            - _get_referenced_generations(read_manifests(self.spark, folder))
        )

    def _change(
        self,
        name: str,
        rows: DataFrame,
        kept: Sequence[str],
        is_whole: bool,
        lists: Sequence[str] = (),
        neighbours: DataFrame | None = None,
        is_laid_out: bool = False,
    ) -> Manifest:
        if self._read_only:
            raise PermissionError(f"{self.root} was opened read-only")
        table_folder = self._folder(name)
        old_manifest = next(
            iter(read_manifests(self.spark, table_folder)), None
        ) or self._claim(name)
        existing = self._generations(table_folder)
        generation = next(
            candidate
            for n in count(old_manifest.version + 1)
            if (candidate := f"generation={n}") not in existing
        )

        rows, retained_df = add_block_columns(rows), (
            None if neighbours is None else add_block_columns(neighbours)
        )
        write_partitions(
            rows, f"{table_folder}/{generation}", lists, retained_df, is_laid_out
        )
        self._own_generations[name].add(generation)
        pattern = "/".join(
            [
                generation,
                *(f"{column}=*" for column in get_partition_columns(rows.columns)),
            ]
        )
        folders = (*kept, *files.list_names(self.spark, table_folder, pattern))
        schema = (explode_arrays(rows, lists) if lists else rows).schema
        new_manifest = Manifest(
            old_manifest.version + 1, schema.jsonValue(), folders, is_whole
        )
        self._swap_in(name, new_manifest)

        for superseded in self._own_generations[name] - _get_referenced_generations(
            [old_manifest, new_manifest]
        ):
            file_system, hadoop_path = files.resolve_hadoop_path(
                self.spark, f"{table_folder}/{superseded}"
            )
            file_system.delete(hadoop_path, True)
            self._own_generations[name].remove(superseded)
        return new_manifest

    def _generations(self, table_folder: str) -> set[str]:
        return set(files.list_names(self.spark, table_folder, GENERATION_GLOB))

    def _claim(self, name: str) -> Manifest:
        """Create the lake marker and a new table's initial manifest before any data is written."""
        file_system, hadoop_path = files.resolve_hadoop_path(
            self.spark, f"{self.root}/_lake"
        )
        file_system.mkdirs(hadoop_path)
        write_manifest(self.spark, self._folder(name), Manifest())
        return Manifest()

    def _swap_in(self, name: str, manifest: Manifest) -> None:
        write_manifest(self.spark, self._folder(name), manifest)

    def _manifest(self, name: str) -> Manifest:
        return next(iter(read_manifests(self.spark, self._folder(name))), Manifest())

    def _whole(self, name: str, manifest: Manifest) -> Manifest:
        if not manifest.is_whole:
            raise IncompleteTableError(
                f"{name} has only been built for some series in {self.root}; run a full build"
            )
        return manifest

    def _scan(
        self, name: str, manifest: Manifest, partition_filter: Callable[[str], bool]
    ) -> DataFrame:
        table_folder = self._folder(name)
        schema = StructType.fromJson(manifest.schema).toNullable()
        if paths := [
            f"{table_folder}/{folder}"
            for folder in manifest.folders
            if partition_filter(folder)
        ]:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", table_folder)
                .parquet(*paths)
            )
        else:
            df = empty_table(self.spark, schema.toDDL())
        return drop_block_columns(df.selectExpr(*schema.names))

    def _initial(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise FileNotFoundError(f"{name} has not been built in {self.root}")
        return (
            self._seed.read(name)
            if self._seed
            else empty_table(self.spark, TABLE_SCHEMAS[name])
        )

    def _folder(self, name: str) -> str:
        return f"{self.root}/{name}"


def _get_out_of_scope_folders(manifest: Manifest, scope: Scope) -> list[str]:
    return [folder for folder in manifest.folders if not scope.reaches(folder)]


def _get_referenced_generations(manifests: Sequence[Manifest]) -> set[str]:
    return {
        folder.partition("/")[0]
        for manifest in manifests
        for folder in manifest.folders
    }


def open_tables(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a reader for the source tables in ``data_dir``, which is either a plain folder or a lake."""
    if files.exists(spark, f"{data_dir}/_lake"):
        return Lake.open(spark, data_dir, read_only=True)
    return ParquetFolderReader(spark, data_dir)


@dataclass(frozen=True)
class _ScopedTables:
    spark: SparkSession
    lake: Lake
    scope: Scope | None

    def read(self, name: str) -> DataFrame:
        return self.lake.read(name, self.scope)
