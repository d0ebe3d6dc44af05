"""Writing tables: plain loads, published tables, and tables committed in parts.

Nothing here deletes data. A table has a name in the session's catalog, which is a view of its
latest version: a load writes a new folder and then switches the view, so readers see the old
rows until the new ones are complete, and a load that fails changes nothing for them. The name
lasts as long as the catalog does (across sessions with a metastore). A table built in parts
(one part per house, month or streaming micro-batch) is replaced part by part through commit
markers, so an interrupted load never leaves half a part visible and a rerun never appends a
part twice.
"""

from __future__ import annotations

import time
import uuid
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def switch_view(spark: SparkSession, name: str, relation: str, path: str, description: str = "") -> None:
    """Make the catalog name ``name`` show ``relation``, whose files lie in ``path``."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {_quoted(description)} "
        f"TBLPROPERTIES ('version_path' = {_quoted(path)}) AS SELECT * FROM {relation}"
    )


def version_path(spark: SparkSession, name: str) -> str | None:
    """The folder of the version that ``name`` shows; None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.sql(f"SHOW TBLPROPERTIES {name} ('version_path')").first()["value"]


def write_table(df: DataFrame, name: str, folder: str, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> None:
    """Truncating (``overwrite``) or appending load of ``df`` into the table ``name``.

    A truncating load writes a new version under ``folder``; an appending one adds to the
    version in place, or makes the first.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    spark = df.sparkSession
    path = version_path(spark, name) if mode == "append" else None
    path = path or f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    switch_view(spark, name, f"parquet.`{path}`", path)


class Warehouse:
    """Published tables of one run, under a folder this run owns.

    ``publish`` writes a table sorted within partitions on its cluster columns
    (Parquet min/max statistics then skip row groups on those keys) and returns
    it read back, which also cuts the lineage for every later reader. The
    catalog name ``gavel_<name>`` then shows this run's table instead of the
    previous run's.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _table_name(self, name: str) -> str:
        token = "".join(ch if ch.isalnum() else "_" for ch in self.root.rsplit("/", 1)[-1])
        return f"gavel_{token}_{name}"

    def publish(self, df: DataFrame, name: str, cluster_by: Sequence[str] = (),
                description: str | None = None, bucket_by: Sequence[str] = (),
                buckets: int | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back.

        With ``bucket_by`` the table is bucketed (hash-partitioned into files)
        on those columns and registered in the session catalog: later windows,
        aggregates and joins keyed on them read it already partitioned, with no
        shuffle. The bucket count defaults to the session's shuffle partitions.
        """
        out = df.sortWithinPartitions(*cluster_by) if cluster_by else df
        # Within a run a table can be written again; a folder from elsewhere is refused.
        mode = "overwrite" if name in self._written else "errorifexists"
        self._written.add(name)
        if bucket_by:
            n = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            # Each bucket is written by one task, so it is one file.
            out = df.repartition(n, *bucket_by)
            relation = self._table_name(name)
            (out.write.mode(mode).format("parquet").bucketBy(n, *bucket_by).sortBy(*(cluster_by or bucket_by))
             .option("path", self.path(name)).saveAsTable(relation))
            written = self.spark.table(relation)
        else:
            out.write.mode(mode).parquet(self.path(name))
            relation, written = f"parquet.`{self.path(name)}`", self.read(name)
        switch_view(self.spark, f"gavel_{name}", relation, self.path(name), description or "")
        return written

    def publish_clustered(self, df: DataFrame, name: str, cluster_by: Sequence[str], description: str = "",
                          files: int = 8, rows_per_file: int = 1_000_000) -> DataFrame:
        """Write ``df`` in files that each hold a range of the cluster columns, and return it read back.

        A lookup by these columns then opens few files: the others' least and greatest values rule
        them out. There are at least ``files`` files, as far as there are values to divide.
        """
        count = max(files, -(-df.count() // rows_per_file))
        out = df.repartitionByRange(count, *cluster_by).sortWithinPartitions(*cluster_by)
        out.write.mode("overwrite" if name in self._written else "errorifexists").parquet(self.path(name))
        self._written.add(name)
        switch_view(self.spark, f"gavel_{name}", f"parquet.`{self.path(name)}`", self.path(name), description)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def tables(self) -> list[str]:
        return sorted(self._written)


def file_layout(table: DataFrame, column: str) -> DataFrame:
    """How well the files of a Parquet table are clustered by ``column``, as one row.

    ``file_hits`` adds up, over all values of the column, the files whose least to greatest value
    spans it: those that a lookup must open. NULL counts as the least value.
    """
    value = F.struct(F.col(column).isNotNull().alias("known"), F.col(column).alias("value"))
    rows = table.select(F.col("_metadata.file_path").alias("file"), value.alias("v"))
    # One row for each file.
    spans = rows.groupBy("file").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count(F.lit(1)).alias("rows"))
    keys = rows.select("v").distinct()
    hits = keys.join(F.broadcast(spans), (F.col("v") >= F.col("low")) & (F.col("v") <= F.col("high"))).agg(F.count(F.lit(1)).alias("file_hits"))
    return spans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("files")).crossJoin(
        keys.agg(F.count(F.lit(1)).alias("key_count"))).crossJoin(hits).select("row_count", "key_count", "files", "file_hits")


class PartedTable:
    """A table assembled from independently committed parts.

    Each write of a part goes to a fresh attempt folder; a small marker written
    after it makes that attempt the part's visible version. Readers see only
    committed attempts, the latest per part. Optionally ``key`` columns give
    upsert semantics across parts: a key keeps the row of its latest commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _marker_root(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> dict[str, tuple[int, str]]:
        """part -> (sequence, attempt path) of its latest commit."""
        try:
            markers = (
                self.spark.read.schema("part string, seq long, path string")
                .option("recursiveFileLookup", "true")
                .json(self._marker_root)
            )
        except Exception as exc:  # no marker folder yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return {}
            raise
        latest = markers.groupBy("part").agg(F.max(F.struct("seq", "path")).alias("c"))
        return {r["part"]: (r["c"]["seq"], r["c"]["path"]) for r in latest.collect()}

    def is_committed(self, part: str) -> bool:
        return part in self.commits()

    def write_part(self, df: DataFrame, part: str) -> str:
        attempt = f"{self.root}/parts/{part}/attempt-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(attempt)
        seq = time.time_ns()
        marker = self.spark.createDataFrame([(part, seq, attempt)], "part string, seq long, path string")
        marker.coalesce(1).write.mode("errorifexists").json(f"{self._marker_root}/{part}-{seq}")
        return attempt

    def read(self, schema=None, key: Iterable[str] = (), group: Iterable[str] = (),
             tombstones: bool = False, without: str | None = None) -> DataFrame | None:
        """Committed rows; ``key`` keeps each key's row from its latest commit,
        ``group`` keeps all rows of each group's latest commit (a whole-group
        replace; a group whose latest rows are all tombstones disappears). ``tombstones`` keeps the
        rows that mark deleted keys; ``without`` leaves out one part."""
        commits = {part: commit for part, commit in self.commits().items() if part != without}
        if not commits:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read.option("mergeSchema", "true")
        # One scan however many parts there are.
        out = reader.parquet(*[path for _, path in sorted(commits.values())])
        key, group = list(key), list(group)
        if key or group:
            # One row for each part.
            order = self.spark.createDataFrame([(path.rsplit("/", 1)[1], seq) for seq, path in commits.values()], "_attempt string, _commit_seq long")
            attempt = F.element_at(F.split("_metadata.file_path", "/"), -2)
            out = out.withColumn("_attempt", attempt).join(F.broadcast(order), "_attempt").drop("_attempt")
        if key:
            w = Window.partitionBy(*key).orderBy(F.col("_commit_seq").desc())
            out = out.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
        if group:
            latest = F.max("_commit_seq").over(Window.partitionBy(*group))
            out = out.withColumn("_latest", latest).where(F.col("_commit_seq") == F.col("_latest")).drop("_latest")
        if "_tombstone" in out.columns and not tombstones:
            out = out.where(~F.coalesce(F.col("_tombstone"), F.lit(False))).drop("_tombstone")
        return out.drop("_commit_seq")
