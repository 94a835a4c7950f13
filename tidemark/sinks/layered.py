"""A parquet table that is changed by adding small layers.

A micro-batch writes its own rows and nothing else, so its cost does not depend
on the size of the table.  Reading brings the layers together: of several rows
with one key the newest counts, or their sums are added up.  Compaction, a step
of its own, writes the table as one layer again and keeps reading cheap.

As with :class:`~tidemark.sinks.versioned.VersionedTable`, a manifest names the
layers that count and the last micro-batch applied.  A layer that was not
finished is in no manifest, and a micro-batch that comes again is skipped.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import hadoop_fs
from tidemark.sinks.versioned import newest_manifest, publish_manifest

#: Layers that this process wrote, by table.  Only these are ever removed.
_written: dict[str, set[str]] = defaultdict(set)


class LayeredTable:
    """Table at ``root`` with one row for each value of ``keys``.

    Of the rows written for a key, the one with the greatest ``newest`` counts.
    If ``sums`` names columns instead, these are added up over all rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
                 newest: str | None = None, sums: Sequence[str] = ()):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.keys, self.newest, self.sums = list(keys), newest, list(sums)

    def manifest(self) -> dict:
        held = newest_manifest(self.spark, self.root)
        return held or {"version": 0, "batch_id": -1, "layers": [], "replaced": [], "info": {}}

    def exists(self) -> bool:
        return newest_manifest(self.spark, self.root) is not None

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """The rows that count; with ``keys`` (columns of the table's key) only those of these keys.

        Keys are looked up before the layers are brought together, so only their rows are shuffled.
        """
        layers = self.manifest()["layers"]
        if not layers:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*(f"{self.root}/{layer}" for layer in layers))
        if keys is not None:
            rows = rows.join(keys.distinct(), keys.columns, "left_semi")
        columns = [f.name for f in self.schema.fields]
        if self.sums:
            types = {f.name: f.dataType for f in self.schema.fields}
            return rows.groupBy(*self.keys).agg(*(F.sum(c).cast(types[c]).alias(c) for c in self.sums)).select(*columns)
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), self.newest).alias("row")).select("row.*")

    def append(self, rows: DataFrame, batch_id: int, info: dict | None = None) -> bool:
        """Add the rows of a micro-batch.  Returns False if ``batch_id`` was applied before.

        ``info`` is kept with the table; later manifests carry it on.
        """
        held = self.manifest()
        if batch_id <= held["batch_id"]:
            return False
        self._publish(held, layers=[*held["layers"], self._write(rows)], batch_id=batch_id,
                      info={**held["info"], **(info or {})})
        return True

    def overwrite(self, rows: DataFrame) -> None:
        """Let the table hold ``rows`` only, as before any micro-batch."""
        held = self.manifest()
        self._publish(held, layers=[self._write(rows)], batch_id=-1, replaced=held["layers"])

    def compact(self, layers: int = 16) -> bool:
        """Write the table as one layer if it has more than ``layers``.

        The old ones stay until the next compaction, for queries that read them
        now.  Then those that this process wrote are removed.
        """
        held = self.manifest()
        if len(held["layers"]) <= layers:
            return False
        self._publish(held, layers=[self._write(self.read())], replaced=held["layers"])
        for layer in _written[self.root] & set(held["replaced"]):
            fs, path = hadoop_fs(self.spark, f"{self.root}/{layer}")
            fs.delete(path, True)
            _written[self.root].discard(layer)
        return True

    def _write(self, rows: DataFrame) -> str:
        layer = f"layer-{uuid.uuid4().hex}"
        rows.select(*(F.col(f.name).cast(f.dataType) for f in self.schema.fields)).write.parquet(f"{self.root}/{layer}")
        _written[self.root].add(layer)
        return layer

    def _publish(self, held: dict, **changes) -> None:
        manifest = {**held, **changes, "version": held["version"] + 1}
        publish_manifest(self.spark, self.root, manifest["version"], json.dumps(manifest))
