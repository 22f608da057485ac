"""Published tables that readers switch to atomically.

A table is a folder ``<root>/<name>`` holding one sub-folder per version
(``data/version=N``) and a small ``manifest`` table listing the committed
versions. A new version is written completely first; appending its manifest
row is the commit, so a reader never sees a half-written table. Writing the
same version number again (a retried micro-batch, a rerun) is a no-op.

A table that changes month by month is a ``MonthlyTable``: its manifest names
the version that holds each month, so an update writes only the months that
change and a stop at any point leaves the table as it was before or after.

A table of which single lines change is a ``KeyedTable``: changed lines go to
small files that are merged in when the table is read.

Tables that belong together are a ``TableSet``: readers switch to all new ones
at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class PublishedTable:
    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.path = f"{root.rstrip('/')}/{name}"
        self._published: list[int] = []

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/manifest")
        except AnalysisException:
            return None

    def current_version(self) -> int | None:
        manifest = self._manifest()
        if manifest is None:
            return None
        return manifest.agg(F.max("version")).first()[0]

    def has_version(self, version: int) -> bool:
        manifest = self._manifest()
        return manifest is not None and manifest.where(F.col("version") == version).limit(1).count() > 0

    def version_before(self, version: int) -> int | None:
        """The newest committed version older than ``version``, if any."""
        manifest = self._manifest()
        if manifest is None:
            return None
        return manifest.where(F.col("version") < version).agg(F.max("version")).first()[0]

    def version_path(self, version: int) -> str:
        return f"{self.path}/data/version={version}"

    def read(self, version: int | None = None) -> DataFrame:
        if version is None:
            version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"table {self.name} has no committed version")
        return self.spark.read.parquet(self.version_path(version))

    def publish(self, df: DataFrame, version: int | None = None,
                partition_by: list[str] | None = None) -> tuple[int, int]:
        """Write ``df`` as a new version and commit it; returns (version, rows).

        With an explicit ``version`` that is already committed, nothing is
        written and the committed row count is returned.
        """
        if version is not None and self.has_version(version):
            rows = self._manifest().where(F.col("version") == version).first()["rows"]
            return version, rows
        if version is None:
            version = (self.current_version() or 0) + 1
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        self._published.append(version)
        rows = self.spark.read.parquet(self.version_path(version)).count()
        commit = self.spark.createDataFrame(
            [(int(version), int(rows))], "version long, rows long"
        ).withColumn("committed_at", F.current_timestamp())
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")
        return version, rows

    @contextmanager
    def reading(self, version: int | None = None) -> Iterator[DataFrame]:
        """The rows of a version that is not removed as long as the block runs."""
        mark = f"{self.path}/readers/{uuid.uuid4().hex}"
        while True:
            chosen = self.current_version() if version is None else version
            self.spark.createDataFrame([(chosen,)], "version long").coalesce(1).write.parquet(mark)
            # A version removed just before the mark was there is not read.
            if version is not None or chosen == self.current_version():
                break
            remove_folder(self.spark, mark)
        try:
            yield self.read(chosen)
        finally:
            remove_folder(self.spark, mark)

    def expire(self, keep: int = 2) -> list[int]:
        """Remove versions older than the newest ``keep`` that this object has
        published; returns them. One that somebody is ``reading`` stays until a
        later call."""
        manifest = self._manifest()
        versions = sorted(r.version for r in manifest.select("version").collect()) if manifest else []
        try:
            read = {r.version for r in self.spark.read.schema("version long").option(
                "recursiveFileLookup", "true").parquet(f"{self.path}/readers").collect()}
        except AnalysisException:
            read = set()
        old = [v for v in versions[:-keep] if v in self._published and v not in read]
        for version in old:
            remove_folder(self.spark, self.version_path(version))
            self._published.remove(version)
        return old


class MonthlyTable:
    """A table of which single months (column ``order_month``, never null) are
    replaced.

    New months are written beside the old ones, in a folder of their own. One
    appended manifest file then switches readers to all of them at once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _manifest(self) -> list[Row]:
        """Month, version and folder of what is current: a row per month."""
        try:
            manifest = self.spark.read.parquet(f"{self.path}/manifest")
        except AnalysisException:
            return []
        return (manifest.groupBy("order_month")
                .agg(F.max(F.struct("version", "written")).alias("last"))
                .select("order_month", "last.*").collect())

    def versions(self) -> dict[str, int]:
        """The version that holds each month; empty if nothing is committed."""
        return {r.order_month: r.version for r in self._manifest()}

    def read(self) -> DataFrame:
        folders = [f"{self.path}/data/written={r.written}/order_month={r.order_month}"
                   for r in self._manifest()]
        if not folders:
            raise FileNotFoundError(f"{self.path} has no committed month")
        return (self.spark.read.option("basePath", f"{self.path}/data").parquet(*folders)
                .withColumn("order_month", F.col("order_month").cast("string")).drop("written"))

    def replace_months(self, df: DataFrame) -> list[str]:
        """Put the months in ``df`` in place of the table's; returns them."""
        version = max(self.versions().values(), default=0) + 1
        written = f"v{version}-{uuid.uuid4().hex}"
        folder = f"{self.path}/data/written={written}"
        df.write.partitionBy("order_month").parquet(folder)
        commit = (self.spark.read.parquet(folder)
                  .select(F.col("order_month").cast("string")).distinct()
                  .withColumns({"version": F.lit(version), "written": F.lit(written)}))
        months = sorted(r.order_month for r in commit.collect())
        if months:
            commit.coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")
        return months


class KeyedTable:
    """A table whose lines, named by the columns ``key``, are replaced one by one.

    Changed lines are written whole, as a small table of their own; one appended
    manifest row makes them count. Readers take the last full copy, leave out
    the lines changed since and add their newest state. Once those make up a
    fifth of the table, the next change writes a new full copy, so reading stays
    cheap and, over time, writing follows what changes. Writing the same changes
    again leaves the same table. Full copies can be partitioned by text columns
    without nulls."""

    MANIFEST = "version long, folder string, full boolean, rows long"
    MOST_CHANGED = 0.2

    def __init__(self, spark: SparkSession, path: str, key: list[str],
                 partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.partition_by = partition_by or []

    def parts(self) -> list[Row]:
        """The last full copy and the changes since, oldest first."""
        try:
            rows = self.spark.read.schema(self.MANIFEST).parquet(f"{self.path}/manifest").collect()
        except AnalysisException:
            return []
        rows.sort(key=lambda r: r.version)
        return rows[max(i for i, r in enumerate(rows) if r.full):]

    def _stored(self, part: Row) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.path}/data/{part.folder}")
        return rows.withColumns({c: F.col(c).cast("string") for c in self.partition_by})

    def read(self) -> DataFrame:
        parts = self.parts()
        if not parts:
            raise FileNotFoundError(f"{self.path} has no committed lines")
        lines = self._stored(parts[0])
        if len(parts) == 1:
            return lines
        changes = reduce(DataFrame.unionByName, [
            self._stored(part).withColumn("_version", F.lit(part.version)) for part in parts[1:]])
        newest = (changes.groupBy(*self.key)
                  .agg(F.max_by(F.struct("_gone", *[c for c in lines.columns if c not in self.key]),
                                "_version").alias("line"))
                  .select(*self.key, "line.*"))
        return (lines.join(newest.select(*self.key), self.key, "left_anti")
                .unionByName(newest.where("NOT _gone").drop("_gone")))

    def _write(self, df: DataFrame, full: bool) -> int:
        parts = self.parts()
        version = parts[-1].version + 1 if parts else 1
        folder = f"v{version}-{uuid.uuid4().hex}"
        writer = df.write.partitionBy(*self.partition_by) if full else df.write
        writer.parquet(f"{self.path}/data/{folder}")
        rows = self.spark.read.parquet(f"{self.path}/data/{folder}").count()
        if rows or full:
            (self.spark.createDataFrame([(version, folder, full, rows)], self.MANIFEST).coalesce(1)
             .write.mode("append").parquet(f"{self.path}/manifest"))
        return rows

    def create(self, df: DataFrame) -> None:
        """Write the first or a new full copy."""
        self._write(df, full=True)

    def change(self, df: DataFrame, gone: DataFrame | None = None) -> int:
        """Put the lines of ``df`` in place of those with the same key or beside
        them, and take out the lines of ``gone``; returns how many there were."""
        if not self.parts():
            return self._write(df, full=True)
        lines = df.withColumn("_gone", F.lit(False))
        if gone is not None:
            lines = lines.unionByName(gone.withColumn("_gone", F.lit(True)))
        rows = self._write(lines, full=False)
        first, *changes = self.parts()
        if sum(part.rows for part in changes) > self.MOST_CHANGED * first.rows:
            self.create(self.read())
        return rows

    def bring_to(self, df: DataFrame) -> int:
        """Change the lines in which the table differs from ``df``; returns how
        many there were."""
        now = self.read()
        fresh = df.select(now.columns)
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in now.columns if c not in self.key]
        keys = [F.col(f"n.{c}") == F.col(f"o.{c}") for c in self.key]
        new = fresh.alias("n").join(now.alias("o"), [*keys, *same], "left_anti")
        return self.change(new, now.join(fresh, self.key, "left_anti"))


class Release:
    """One run's tables of a ``TableSet``, in a folder of their own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return it as stored."""
        df.write.parquet(f"{self.path}/{name}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


class TableSet:
    """Tables that are replaced together.

    Each run writes all of them to a new folder (``releases/...``). One appended
    row of ``current`` then switches readers to that folder, so a run that stops
    halfway changes nothing for them and is simply repeated. Whoever reads
    several tables takes one ``current()`` release and gets tables that fit each
    other, also while the next run goes on."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _last(self) -> Row | None:
        try:
            commits = self.spark.read.schema("number long, folder string").parquet(
                f"{self.root}/current")
        except AnalysisException:
            return None
        return commits.agg(F.max(F.struct("number", "folder")).alias("last")).first()["last"]

    def current(self) -> Release | None:
        """What the last complete run wrote, if there was one."""
        last = self._last()
        return last and Release(self.spark, f"{self.root}/releases/{last.folder}")

    def new_release(self) -> Release:
        return Release(self.spark, f"{self.root}/releases/{uuid.uuid4().hex}")

    def commit(self, release: Release) -> None:
        """Switch readers to ``release``."""
        last = self._last()
        row = (last.number + 1 if last else 1, release.path.rsplit("/", 1)[1])
        (self.spark.createDataFrame([row], "number long, folder string").coalesce(1)
         .write.mode("append").parquet(f"{self.root}/current"))


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table below ``root``, from the current release of a ``TableSet`` if
    there is one, else the newest version of the ``PublishedTable``."""
    release = TableSet(spark, root).current()
    return release.read(name) if release else PublishedTable(spark, root, name).read()
