"""A bucketed parquet table with atomic, idempotent upserts.

Plain parquet has no ``MERGE``.  This table keeps rows in ``n_buckets``
buckets by a hash of a bucket column.  An upsert rewrites only the buckets
holding touched keys, into a fresh version folder, then publishes a manifest
naming, for every bucket, the folder that holds its current rows.  A manifest
is written under another name and renamed to its own, final one, and readers
use the newest.  So they never see a half-written version, a writer that stops
at any step leaves the previous version readable, and no path that may be read
is ever overwritten.

Each manifest records the id of the micro-batch it applied; a replayed batch
(same or lower id) is skipped, which makes ``foreachBatch`` writers
exactly-once.  File operations go through the Hadoop FileSystem API, so the
table lives on any storage Spark can write (HDFS, S3, local files in tests).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import hadoop_fs

BUCKET = "_bucket"
#: Tasks that write each bucket, so that a large bucket is not bound to one.
WRITERS = 4


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = hadoop_fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def _publish(spark: SparkSession, path: str, text: str) -> None:
    """Write the new file ``path`` atomically (write a temp file, rename)."""
    tmp = f"{path}.tmp"
    _write_text(spark, tmp, text)
    fs, p = hadoop_fs(spark, path)
    _, t = hadoop_fs(spark, tmp)
    if fs.exists(p) or not fs.rename(t, p):
        raise OSError(f"could not publish {path}")


def newest_manifest(spark: SparkSession, root: str) -> dict | None:
    """The newest complete manifest of the table at ``root``."""
    fs, folder = hadoop_fs(spark, f"{root}/_manifests")
    if not fs.exists(folder):
        return None
    names = (status.getPath().getName() for status in fs.listStatus(folder))
    newest = max((n for n in names if n.endswith(".json")), default=None)
    return newest and json.loads(_read_text(spark, f"{root}/_manifests/{newest}"))


def publish_manifest(spark: SparkSession, root: str, version: int, text: str) -> None:
    _publish(spark, f"{root}/_manifests/{version:08d}.json", text)


def bucket_of(col: str, n_buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n_buckets)).cast("int")


class VersionedTable:
    """Bucketed parquet table at ``root`` keyed by ``keys``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 keys: Sequence[str], bucket_col: str, n_buckets: int = 64):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.keys, self.bucket_col, self.n_buckets = list(keys), bucket_col, n_buckets

    # -- state ---------------------------------------------------------------
    def manifest(self) -> dict:
        return newest_manifest(self.spark, self.root) or {"version": 0, "batch_id": -1, "buckets": {}, "info": {}}

    def exists(self) -> bool:
        return newest_manifest(self.spark, self.root) is not None

    def _frame(self, folders: dict) -> DataFrame:
        paths = [f"{self.root}/{p}" for p in folders.values()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """Current rows (a plain parquet scan of the current bucket folders)."""
        return self._frame(self.manifest()["buckets"])

    def read_buckets(self, buckets: Sequence[int]) -> DataFrame:
        m = self.manifest()["buckets"]
        return self._frame({b: m[str(b)] for b in buckets if str(b) in m})

    # -- writes --------------------------------------------------------------
    def upsert(self, updates: DataFrame, batch_id: int,
               merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
               info: dict | None = None) -> bool:
        """Merge ``updates`` (rows of the table schema) into the table.

        ``merge(old, new)`` combines the current rows of the touched buckets
        with the updates; by default an update replaces the row with the same
        key.  ``info`` is kept with the table: later manifests carry it on.
        Returns False when ``batch_id`` was already applied.
        """
        m = self.manifest()
        if batch_id <= m["batch_id"]:
            return False
        m["info"] = {**m.get("info", {}), **(info or {})}
        # The updates are used twice (touched buckets, then the merge); keep
        # them so they are computed once.
        new = updates.withColumn(BUCKET, bucket_of(self.bucket_col, self.n_buckets)).persist()
        try:
            touched = sorted(r[0] for r in new.select(BUCKET).distinct().collect())  # <= n_buckets
            if not touched:
                self._commit(m, batch_id, {})
                return True
            old = self.read_buckets(touched)
            merged = (merge or self.replace_by_key)(old, new.drop(BUCKET))
            version = m["version"] + 1
            folder = f"v-{version:08d}"
            (merged.withColumn(BUCKET, bucket_of(self.bucket_col, self.n_buckets))
             .repartition(BUCKET, self._writer())
             .write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.root}/{folder}"))
        finally:
            new.unpersist()
        written = {str(b): f"{folder}/{BUCKET}={b}" for b in touched}
        fs, _ = hadoop_fs(self.spark, self.root)
        for b in touched:   # a touched bucket may end up empty
            _, p = hadoop_fs(self.spark, f"{self.root}/{written[str(b)]}")
            if not fs.exists(p):
                written.pop(str(b))
                m["buckets"].pop(str(b), None)
        self._commit(m, batch_id, written, version)
        return True

    def replace_by_key(self, old: DataFrame, new: DataFrame) -> DataFrame:
        cols = [f.name for f in self.schema.fields]
        return old.join(new.select(*self.keys), self.keys, "left_anti").select(*cols).unionByName(
            new.select(*cols))

    def _writer(self):
        return F.pmod(F.xxhash64(*self.keys, F.lit(1)), F.lit(WRITERS))

    def overwrite(self, rows: DataFrame, batch_id: int = -1, info: dict | None = None) -> None:
        """Replace the whole table (used to seed it from a snapshot).

        ``info`` is kept with the table: later manifests carry it on.
        """
        held = self.manifest()
        m = {"version": 0, "batch_id": -1, "buckets": {}, "info": {**held.get("info", {}), **(info or {})}}
        version = held["version"] + 1
        folder = f"v-{version:08d}"
        (rows.select(*[f.name for f in self.schema.fields])
         .withColumn(BUCKET, bucket_of(self.bucket_col, self.n_buckets))
         .repartition(BUCKET, self._writer())
         .write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.root}/{folder}"))
        fs, p = hadoop_fs(self.spark, f"{self.root}/{folder}")
        written = {}
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith(f"{BUCKET}="):
                written[name.split("=", 1)[1]] = f"{folder}/{name}"
        self._commit(m, batch_id, written, version)

    def _commit(self, m: dict, batch_id: int, written: dict, version: int | None = None) -> None:
        version = version if version is not None else m["version"] + 1
        buckets = dict(m["buckets"])
        buckets.update(written)
        manifest = {"version": version, "batch_id": batch_id, "buckets": buckets,
                    "info": m.get("info", {}), "schema": self.schema.json()}
        publish_manifest(self.spark, self.root, version, json.dumps(manifest))
