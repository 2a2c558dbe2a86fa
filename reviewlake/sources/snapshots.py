"""Parquet tables with atomic commits and incremental, merge-on-read upserts."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.functions.cleaning import FIRST_YEAR, LAST_YEAR
from reviewlake.operators.layout import FILE_ID, YearFilePartitioner
from reviewlake.operators.ranking import deduplicate_by_key
from reviewlake.operators.sizing import fits_broadcast
from reviewlake.session import (
    PARQUET_CODEC,
    WIDE_ROW_CODEGEN_SETTINGS,
    CONCURRENT_WRITER_SETTINGS,
    with_settings,
)
from reviewlake.sources import catalog, storage

UNKNOWN_YEAR = 0

_PARTITION = "stored_year"
_VERSION = "stored_version"
_FOLDER = "folder_year"
_IS_CHANGE = "_is_change"


def year_partition(year: Column) -> Column:
    """Return the partition for a year. Null and out-of-range years map to ``UNKNOWN_YEAR``.

    This bounds the number of partitions.
    """
    return F.when(year.between(FIRST_YEAR, LAST_YEAR), year).otherwise(UNKNOWN_YEAR)


@dataclass(frozen=True)
class MergeRule:
    """Rule for merging the versions of a row, which share the same ``key`` and year.

    The version with the highest ``order`` values is kept, with ties broken by the latest write.
    ``totals`` maps columns to a ``sum``, ``min`` or ``max`` computed over all versions instead.
    The ``newest`` columns always come from the latest write, even if that version ranks lower.
    """

    key: Sequence[str]
    order: Sequence[str] = ()
    totals: Mapping[str, str] = field(default_factory=dict)
    newest: Sequence[str] = ()

    def combine(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate to one row per key, aggregating the ``totals`` columns."""
        aggs = {
            name: F.call_function(func, F.col(name))
            for name, func in self.totals.items()
        }
        return deduplicate_by_key(versions_df, self.key, self.order or self.key, **aggs)


class SnapshotTable:
    """A manifest-based Parquet table with atomic updates.

    A plain Parquet overwrite deletes before it writes, so a failure in between loses data. Here,
    each update writes to a new directory and then publishes a small manifest listing all current
    directories. Data files are immutable, so an incomplete update is invisible to readers and safe
    to retry. Concurrent writers are not supported.

    ``commit`` overwrites whole year partitions. ``upsert`` writes only delta files, which are
    merged on read until ``compact`` rewrites the base files. ``year`` is the partition expression;
    without it the table has a single partition. Reading and compacting require only the path.
    """

    def __init__(self, spark: SparkSession, path: str, year: Column | None = None):
        self.spark = spark
        self.path = path
        self._is_divided = year is not None
        self._partition = F.lit(UNKNOWN_YEAR) if year is None else year_partition(year)
        self._written: list[storage.StagingDirectory] = []
        self.refresh()

    def refresh(self) -> None:
        """Reload the latest manifest to pick up commits from other instances."""
        defaults = {"version": 0, "last_batch": -1, "folders": {}, "changes": {}}
        self._manifest = defaults | next(iter(self._newest_manifests(1)), {})

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._manifest["version"] > 0

    @property
    def last_batch(self) -> int:
        """The highest committed ``batch_id``, or -1 if there is none."""
        return self._manifest["last_batch"]

    @property
    def schema(self) -> StructType:
        """The schema of the current snapshot."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        return StructType.fromJson(self._manifest["schema"])

    @property
    def folders(self) -> dict[int, str]:
        """The base directory of each partition, from its last full write."""
        return {
            int(partition): storage.join_path(self.path, directory)
            for partition, directory in self._manifest["folders"].items()
        }

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default), isolated from later commits."""
        return self._read(partitions, self.schema.names)

    def commit(
        self, df: DataFrame, batch_id: int | None = None, *, arranged: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged.

        Set ``arranged`` to skip the shuffle when the input is already partitioned by year.
        """
        new_dirs = self._write(df.withColumn(_PARTITION, self._partition), arranged)
        self._publish(
            batch_id, schema=df.schema.jsonValue(), **self._replacing(new_dirs)
        )

    def upsert(
        self,
        updates_df: DataFrame,
        rule: MergeRule,
        batch_id: int | None = None,
        *,
        arranged: bool = False,
    ) -> list[int]:
        """Upsert rows without reading existing data and return the affected partitions.

        A ``batch_id`` is applied at most once. Set ``arranged`` to skip the shuffle when the input
        is already deduplicated by key and partitioned by year.
        """
        if batch_id is not None and self.finish_if_committed(batch_id):
            return []
        df = updates_df if arranged else rule.combine(updates_df)
        if self.exists:
            df = df.select(
                *(F.col(c.name).cast(c.dataType) for c in self.schema.toNullable())
            )
        new_dirs = self._write(df.withColumn(_PARTITION, self._partition), arranged)
        base_dirs = self._manifest["folders"]
        delta_dirs = self._manifest["changes"]
        updated_deltas = {
            year: [*delta_dirs.get(year, ()), new_dirs[year]]
            for year in new_dirs.keys() & base_dirs
        }
        self._publish(
            batch_id,
            schema=df.schema.jsonValue(),
            rule=asdict(rule),
            folders=new_dirs | base_dirs,
            changes=delta_dirs | updated_deltas,
        )
        return sorted(map(int, new_dirs))

    def finish_if_committed(self, batch_id: int) -> bool:
        """Return whether the batch is already committed, refreshing the views if so.

        The run that committed it may have stopped before refreshing them.
        """
        if is_committed := batch_id <= self.last_batch:
            self._update_views()
        return is_committed

    def compact(self) -> list[int]:
        """Merge pending deltas into new base files and return the compacted partitions."""
        changed_years = sorted(map(int, self._manifest["changes"]))
        if changed_years:
            new_dirs = self._write(self._compacted(), arranged=True)
            self._publish(None, **self._replacing(new_dirs))
        else:
            # A compaction interrupted after publishing its manifest leaves views on stale files.
            self._update_views()
        return changed_years

    def superseded(self, retained_versions: int = 0) -> list[str]:
        """List data directories that no retained snapshot references.

        The latest snapshot and the ``retained_versions`` before it are retained.
        """
        referenced_dirs = {
            storage.join_path(self.path, directory)
            for manifest in self._newest_manifests(retained_versions + 1)
            for dirs in (manifest["folders"].values(), *manifest["changes"].values())
            for directory in dirs
        }
        data_dir = storage.join_path(self.path, "data")
        partition_dirs = [
            storage.join_path(data_dir, update_dir, name)
            for update_dir in storage.list_names(self.spark, data_dir)
            for name in storage.list_names(
                self.spark, storage.join_path(data_dir, update_dir)
            )
            if "=" in name
        ]
        return [
            directory
            for directory in partition_dirs
            if directory not in referenced_dirs
        ]

    def expire(self, retained_versions: int = 0) -> None:
        """Delete the ``superseded`` directories written by this instance.

        Directories from earlier runs are known only from storage listings and are never deleted.
        """
        owned_dirs = {staging_dir.path: staging_dir for staging_dir in self._written}
        for path in self.superseded(retained_versions):
            update_dir, _, name = path.rpartition("/")
            if update_dir in owned_dirs:
                owned_dirs[update_dir].remove(name)

    def serve(self, database: str | None, name: str) -> None:
        """Register the table as a SQL view that is refreshed on every commit.

        Without a database, the view is session-scoped and reflects only this session's commits.
        """
        self._create_view(database, name)
        marker = storage.join_path(
            self.path, "views", quote(json.dumps([database, name]), safe="")
        )
        if not storage.exists(self.spark, f"{marker}.view"):
            storage.publish_file(self.spark, f"{marker}.view", b"")

    def _create_view(self, database: str | None, name: str) -> None:
        root = storage.qualify_path(self.spark, self.path)

        def to_relation(dirs: list[str]) -> str:
            if not dirs:
                return f"(SELECT inline(CAST(array() AS array<struct<{self.schema.toDDL()}>>)))"
            return catalog.quoted(
                "parquet", storage.build_glob([f"{root}/{d}" for d in dirs])
            )

        query = self._current_rows(None, self.schema.names, to_relation)
        catalog.create_view(
            self.spark, database, name, f"SELECT * FROM ({query}) {self._alias}"
        )

    @property
    def _alias(self) -> str:
        """The table path as a quoted SQL alias, used to identify this table's views."""
        return catalog.quoted(storage.qualify_path(self.spark, self.path))

    def _update_views(self) -> None:
        """Refresh registered views, skipping any that were dropped or now read another table."""
        for marker in storage.list_names(
            self.spark, storage.join_path(self.path, "views")
        ):
            if marker.endswith(".view"):
                view = json.loads(unquote(marker.removesuffix(".view")))
                if catalog.get_view_query(self.spark, *view).endswith(self._alias):
                    self._create_view(*view)

    def _scan(self, dirs: list[str]) -> DataFrame:
        file_schema = self.schema.add(_PARTITION, "integer").add(_VERSION, "integer")
        paths = [storage.join_path(self.path, directory) for directory in dirs]
        return self.spark.read.schema(file_schema).parquet(*paths)

    def _read(self, partitions: Iterable[int] | None, columns: list[str]) -> DataFrame:
        scans: dict[str, DataFrame] = {}

        def to_relation(dirs: list[str]) -> str:
            name = f"scan_{len(scans)}"
            scans[name] = self._scan(dirs)
            return f"{{{name}}}"

        return self.spark.sql(
            self._current_rows(partitions, columns, to_relation), **scans
        )

    def _current_rows(
        self,
        partitions: Iterable[int] | None,
        columns: list[str],
        to_relation: Callable[..., str],
    ) -> str:
        """Build the merge-on-read query. ``to_relation`` maps directories to a SQL relation.

        If the deltas are small enough to broadcast, only base rows with a matching key are merged
        and the rest pass through an anti join. Otherwise, the semi and anti joins would each
        shuffle the base rows, so all rows of the changed years are merged in one shuffle instead.
        """
        base_dirs = self._manifest["folders"]
        delta_dirs = self._manifest["changes"]
        years = sorted(
            base_dirs if partitions is None else base_dirs.keys() & map(str, partitions)
        )
        changed_years = [year for year in years if year in delta_dirs]
        select_list = _quote_columns(columns)
        unchanged_dirs = [base_dirs[year] for year in years if year not in delta_dirs]
        queries = (
            [f"SELECT {select_list} FROM {to_relation(unchanged_dirs)}"]
            if unchanged_dirs or not changed_years
            else []
        )
        if changed_years:
            rule = MergeRule(**self._manifest["rule"])
            base = to_relation([base_dirs[year] for year in changed_years])
            pending_dirs = [
                directory for year in changed_years for directory in delta_dirs[year]
            ]
            delta = to_relation(pending_dirs)
            if fits_broadcast(self._scan(pending_dirs)):
                join_condition = " AND ".join(
                    f"old.`{name}` <=> new.`{name}`" for name in rule.key
                )
                queries.append(
                    f"SELECT {select_list} FROM {base} old ANTI JOIN {delta} new ON {join_condition}"
                )
                base = f"{base} old SEMI JOIN {delta} new ON {join_condition}"
            queries.append(
                _build_merge_sql(_build_versions_sql(base, delta), columns, rule)
            )
        return " UNION ALL ".join(queries)

    def _compacted(self) -> DataFrame:
        """Merge the changed partitions in the same shuffle that distributes rows to files."""
        base_dirs = self._manifest["folders"]
        delta_dirs = self._manifest["changes"]
        rule = MergeRule(**self._manifest["rule"])
        versions_df = self.spark.sql(
            _build_versions_sql("{old}", "{new}"),
            old=self._scan([base_dirs[year] for year in delta_dirs]),
            new=self._scan(
                [directory for dirs in delta_dirs.values() for directory in dirs]
            ),
        )
        key_hash = F.xxhash64(*rule.key)
        partitioner = YearFilePartitioner(
            versions_df, F.col(_PARTITION), F.approx_count_distinct(key_hash)
        )
        per_file_rule = replace(rule, key=[FILE_ID, *rule.key])
        merge_sql = _build_merge_sql(
            "SELECT * FROM {versions}", [*self.schema.names, _PARTITION], per_file_rule
        )
        return self.spark.sql(
            merge_sql,
            versions=partitioner.gather(partitioner.assign(versions_df, key_hash)),
        )

    def _write(self, df: DataFrame, arranged: bool) -> dict[str, str]:
        """Write evenly sized files and return the new directory for each partition."""
        staging_dir = storage.StagingDirectory(
            self.spark, storage.join_path(self.path, "data"), "update"
        )
        self._written.append(staging_dir)
        versioned_df = df.withColumns(
            {_VERSION: F.lit(self._manifest["version"] + 1), _FOLDER: F.col(_PARTITION)}
        )
        rebalance_cols = (
            [_FOLDER]
            if self._is_divided or self.folders.keys() - {UNKNOWN_YEAR}
            else []
        )
        output_df = (
            versioned_df
            if arranged
            else versioned_df.hint("rebalance", *rebalance_cols)
        )
        settings = WIDE_ROW_CODEGEN_SETTINGS | (
            CONCURRENT_WRITER_SETTINGS if arranged else {}
        )
        writer = (
            with_settings(output_df, settings).write.mode("append").partitionBy(_FOLDER)
        )
        writer.parquet(staging_dir.path, compression=PARQUET_CODEC)
        return {
            name.partition("=")[2]: f"data/{staging_dir.name}/{name}"
            for name in storage.list_names(self.spark, staging_dir.path)
            if name.startswith(f"{_FOLDER}=")
        }

    def _replacing(self, new_dirs: dict[str, str]) -> dict:
        delta_dirs = self._manifest["changes"]
        return {
            "folders": self._manifest["folders"] | new_dirs,
            "changes": {
                year: delta_dirs[year] for year in delta_dirs.keys() - new_dirs
            },
        }

    def _publish(self, batch_id: int | None, **entries) -> None:
        manifest = self._manifest | entries | {"version": self._manifest["version"] + 1}
        if batch_id is not None:
            manifest["last_batch"] = batch_id
        path = storage.join_path(
            self.path, "manifests", f"{manifest['version']:010d}.json"
        )
        storage.publish_file(self.spark, path, json.dumps(manifest).encode())
        self._manifest = manifest
        self._update_views()

    def _newest_manifests(self, count: int) -> list[dict]:
        if count < 1:
            raise ValueError("The number of retained versions cannot be negative")
        manifest_dir = storage.join_path(self.path, "manifests")
        names = [
            name
            for name in storage.list_names(self.spark, manifest_dir)
            if name.endswith(".json")
        ]
        paths = [storage.join_path(manifest_dir, name) for name in names[-count:]]
        return [json.loads(storage.read_text(self.spark, path)) for path in paths]


def _build_versions_sql(base: str, delta: str) -> str:
    return f"SELECT *, false AS {_IS_CHANGE} FROM {base} UNION ALL SELECT *, true FROM {delta}"


def _build_merge_sql(versions_sql: str, columns: list[str], rule: MergeRule) -> str:
    """Build the SQL that applies a merge rule.

    Each update writes a key at most once, so window partitions stay small. Rows whose key has no
    delta pass through unchanged, even if that key is duplicated.
    """
    order_by = ", ".join(f"`{name}` DESC" for name in [*rule.order, _VERSION])
    window_spec = f"PARTITION BY {_quote_columns(rule.key)} ORDER BY {order_by}"
    over_clause = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    has_change = f"max({_IS_CHANGE}) {over_clause}"
    aggs = {name: f"{func}(`{name}`)" for name, func in rule.totals.items()}
    aggs |= {name: f"max_by(`{name}`, {_VERSION})" for name in rule.newest}
    merge_exprs = {
        name: f"if({has_change}, {agg} {over_clause}, `{name}`)"
        for name, agg in aggs.items()
    }
    select_list = ", ".join(
        f"{merge_exprs.get(name, f'`{name}`')} AS `{name}`" for name in columns
    )
    rank_expr = f"if({has_change}, row_number() OVER ({window_spec}), 1) AS _place"
    ranked_sql = f"SELECT {select_list}, {rank_expr} FROM ({versions_sql})"
    return f"SELECT {_quote_columns(columns)} FROM ({ranked_sql}) WHERE _place = 1"


def _quote_columns(columns: Iterable[str]) -> str:
    return ", ".join(map(catalog.quoted, columns))
