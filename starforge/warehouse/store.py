"""The stored star: Spark tables that are published together.

A warehouse is a folder and the catalog schema over it.  Each table is written
by ``saveAsTable`` under a name of its own, and the live star is a set of views,
``{schema}.dim_film`` and so on, that point at the tables last published.  A
catalog need not outlive a session, so one small file in the folder
(``live.json``) names the live tables and their columns; it is replaced in one
step, and a later session finds the star through it.

A load that stops before that step leaves the old star live.  Tables that a
publication supersedes are dropped.  Spark then deletes the files of those that
this session (or a lasting catalog) created; others are only forgotten.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.plans.audit import column_counts
from starforge.plans.facts import Dimensions
from starforge.session import settings
from starforge.warehouse import fs

STAR_TABLES = ("dim_time", "dim_category", "dim_film", "dim_customer", "dim_store", "fact_revenue")

#: Tables derived from the fact's rows or kept for its refreshes; they leave with the fact that they describe.
FACT_COMPANIONS = ("fact_summary", "rental_log", "payment_log")

#: Writing to many folders takes time of its own, so even little data is spread over tasks.
SPREAD = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"}


@dataclass(frozen=True)
class TableVersion:
    """A stored table: its name in the star, its catalog name, and its columns in order.

    ``counts`` holds what was counted while the rows were written: ``n_rows``,
    ``top_id`` (the highest ``fact_id``) and the findings of the audit's column checks.
    """

    name: str
    table: str
    columns: tuple[str, ...]
    counts: dict
    partition_by: str | None = None

    @property
    def n_rows(self) -> int:
        return self.counts["n_rows"]

    @property
    def column_names(self) -> list[str]:
        return [c.split(" ")[0] for c in self.columns]


@dataclass
class Star:
    """The star's tables as DataFrames, with their row counts and what else was counted."""

    tables: dict[str, DataFrame]
    counts: dict[str, int]
    versions: dict[str, TableVersion] = field(default_factory=dict)

    def dims(self) -> Dimensions:
        names = ("dim_time", "dim_category", "dim_film", "dim_customer", "dim_store", "dim_staff", "copy_bridge",
                 "staff_stores")
        return Dimensions(**{name: self.tables.get(name) for name in names}, counts=dict(self.counts))


def _version(saved: dict) -> TableVersion:
    return TableVersion(**{**saved, "columns": tuple(saved["columns"])})


class Warehouse:
    """The tables in one folder.  One session at a time may change them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema = f"star_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {self._quoted(self.root)}")

    @staticmethod
    def _quoted(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def _named(self, version: TableVersion) -> str:
        """The table's full name; a session that doesn't know the table yet learns of it from its files."""
        name = f"{self.schema}.{version.table}"
        if not self.spark.catalog.tableExists(name):
            parts = f"PARTITIONED BY ({version.partition_by})" if version.partition_by else ""
            self.spark.sql(f"CREATE TABLE {name} ({', '.join(version.columns)}) USING parquet {parts} "
                           f"LOCATION {self._quoted(f'{self.root}/{version.table}')}")
            if version.partition_by:
                self.spark.sql(f"MSCK REPAIR TABLE {name}")
        return name

    # -- tables ------------------------------------------------------------

    def write_table(self, name: str, df: DataFrame, partition_by: str | None = None) -> TableVersion:
        """Write ``df`` as a new, unpublished version of table ``name``, counting it on the way.

        With ``partition_by`` each value of that column gets a folder.  Rows are
        rebalanced on it first: adaptive execution splits a hot value over tasks.
        """
        moment = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dt%H%M%S")
        table = f"{name}_{moment}_{uuid.uuid4().hex[:8]}"
        counted = Observation()
        rows = df.hint("rebalance", partition_by) if partition_by else df
        writer = rows.observe(counted, *column_counts(name, df.columns)).write.format("parquet")
        if partition_by:
            with settings(self.spark, SPREAD):
                writer.partitionBy(partition_by).saveAsTable(f"{self.schema}.{table}")
        else:
            writer.saveAsTable(f"{self.schema}.{table}")
        columns = tuple(f"{c} {kind}" for c, kind in df.dtypes)
        return TableVersion(name, table, columns, dict(counted.get), partition_by)

    def read(self, version: TableVersion) -> DataFrame:
        """The table's rows, columns in their declared order; columns that older files lack are null."""
        return self.spark.table(self._named(version)).select(*version.column_names)

    def append(self, version: TableVersion, rows: DataFrame) -> TableVersion:
        """Insert ``rows`` into the table; its files stay as they are."""
        counted, name = Observation(), self._named(version)
        rows = rows.select(*self.spark.table(name).columns)
        if version.partition_by:
            rows = rows.hint("rebalance", version.partition_by)
        with settings(self.spark, SPREAD):
            rows.observe(counted, *column_counts(version.name, rows.columns)).write.insertInto(name)
        return replace(version, counts=added_counts(version.counts, counted.get))

    def replace_partitions(self, version: TableVersion, rows: DataFrame, emptied: list[int]) -> None:
        """Put ``rows`` in the place of the partitions that they belong to, and empty those in ``emptied``."""
        name = self._named(version)
        rows = rows.select(*self.spark.table(name).columns)
        with settings(self.spark, {**SPREAD, "spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            rows.hint("rebalance", version.partition_by).write.insertInto(name, overwrite=True)
        nothing = ", ".join(f"CAST(NULL AS {kind})" for c, kind in rows.dtypes if c != version.partition_by)
        for value in emptied:
            self.spark.sql(f"INSERT OVERWRITE {name} PARTITION ({version.partition_by} = {value}) SELECT {nothing} WHERE false")

    def refresh_views(self) -> None:
        """Let this session's catalog know the live star, for queries in SQL."""
        self._show({}, self.live_versions())

    def add_columns(self, version: TableVersion, columns: list[str], after: str) -> TableVersion:
        """Declare further columns, after the one named; they are null in the rows that are there."""
        new = [c for c in columns if c.split(" ")[0] not in version.column_names]
        if new:
            self.spark.sql(f"ALTER TABLE {self._named(version)} ADD COLUMNS ({', '.join(new)})")
        kept = [c for c in version.columns if c not in columns]
        place = [c.split(" ")[0] for c in kept].index(after) + 1
        return replace(version, columns=(*kept[:place], *columns, *kept[place:]))

    def drop(self, versions) -> None:
        for version in versions:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.schema}.{version.table}")

    # -- what is live --------------------------------------------------------

    def _pointer(self) -> dict:
        return json.loads(fs.read_text(self.spark, f"{self.root}/live.json") or "{}")

    def _point(self, **parts) -> None:
        fs.replace_text(self.spark, f"{self.root}/live.json", json.dumps(
            {**self._pointer(), **parts}, default=asdict, indent=1))

    def live_versions(self) -> dict[str, TableVersion]:
        """The published tables; empty before the first publication."""
        return {name: _version(v) for name, v in self._pointer().get("live", {}).items()}

    def staged_versions(self) -> dict[str, TableVersion]:
        """Tables written for a publication that did not take place."""
        return {name: _version(v) for name, v in self._pointer().get("staged", {}).items()}

    def _unfinished(self) -> dict:
        return self._pointer().get("unfinished") or {}

    def record_staging(self, versions: dict[str, TableVersion]) -> None:
        """Note tables that are about to be checked and published; earlier ones of that kind are dropped."""
        earlier, live = self.staged_versions(), self.live_versions()
        self._point(staged=versions)
        used = {v.table for v in (*versions.values(), *live.values())}
        self.drop(v for v in earlier.values() if v.table not in used)

    def commit(self, versions: dict[str, TableVersion], without: tuple[str, ...] = (),
               replacing: dict[str, TableVersion] | None = None, adding: dict[str, TableVersion] | None = None,
               emptied: tuple | list = (), erase: bool = False) -> None:
        """Publish ``versions`` together; other tables stay live, but for those named in ``without``.

        Tables that are no longer live are dropped once the new ones are.  With
        ``erase`` their files go too, whichever session wrote them, and staged
        tables with them.

        Large live tables are changed in place: the rows in ``replacing`` take the
        place of the partitions they belong to, with those in ``emptied`` left
        empty, and the rows in ``adding`` are appended.  This is noted in the same
        step and done afterwards, or by the next run if this one stops (see :meth:`finish`).
        """
        self.finish()
        live, staged = self.live_versions(), self.staged_versions()
        merged = {name: v for name, v in live.items() if name not in without} | versions
        waiting = {} if erase or any(v in merged.values() for v in staged.values()) else staged
        used = {v.table for v in (*merged.values(), *waiting.values())}
        old = [v for v in (*live.values(), *staged.values()) if v.table not in used]
        due = {"replacing": replacing or {}, "adding": adding or {}, "emptied": list(emptied), "erased": old if erase else []}
        self._point(live=merged, staged=waiting, unfinished=due if any(due.values()) else None)
        self._show(live, merged)
        self.drop(old)
        self.finish()

    def _show(self, before: dict[str, TableVersion], live: dict[str, TableVersion]) -> None:
        """Point the star's views at its live tables."""
        for name, version in live.items():
            if before.get(name) != version or not self.spark.catalog.tableExists(f"{self.schema}.{name}"):
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.schema}.{name} AS "
                               f"SELECT {', '.join(version.column_names)} FROM {self._named(version)}")
        for name in before.keys() - live.keys():
            self.spark.sql(f"DROP VIEW IF EXISTS {self.schema}.{name}")

    def finish(self) -> None:
        """Do what a publication has left to do in the live tables; again, if it stopped on the way."""
        due = self._unfinished()
        if not due:
            return
        live = self.live_versions()
        replacing, adding = ({name: _version(v) for name, v in due[part].items()} for part in ("replacing", "adding"))
        for name, rows in replacing.items():
            self.replace_partitions(live[name], self.read(rows), due["emptied"])
        for name, rows in adding.items():
            live[name] = self.append(live[name], self.read(rows))
        for version in map(_version, due["erased"]):
            nothing = ", ".join(f"CAST(NULL AS {c.split(' ')[1]})" for c in version.columns)
            self.spark.sql(f"INSERT OVERWRITE {self._named(version)} SELECT {nothing} WHERE false")
            self.drop([version])
        self._point(live=live, unfinished=None)
        self.drop([*replacing.values(), *adding.values()])

    def star(self) -> Star:
        """The live star (without tables if nothing is published)."""
        return self.star_of(self.live_versions())

    def star_of(self, versions: dict[str, TableVersion]) -> Star:
        return Star({name: self.read(v) for name, v in versions.items()},
                    {name: v.n_rows for name, v in versions.items()}, dict(versions))


def added_counts(counts: dict, more: dict, sign: int = 1) -> dict:
    """Counts after rows counted as ``more`` came (or, with ``sign`` -1, went)."""
    total = {name: (counts.get(name) or 0) + sign * (more.get(name) or 0) for name in counts.keys() | more.keys()}
    if "top_id" in total:
        total["top_id"] = max(counts.get("top_id") or 0, more.get("top_id") or 0)
    return total
