"""Versioned Parquet tables that commit atomically and remain readable during writes."""

import json
from collections.abc import Callable
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presslens.operators.joins import lookup
from presslens.sources import files
from presslens.sources.corpus import write_corpus
from presslens.sources.tables import literal_table
from presslens.sources.workspace import materialize

_NUM_SLOTS = 3


class SnapshotTable:
    """A versioned table whose snapshots rotate through three directories under ``root``.

    A version is committed by writing its marker after its data. A failure in between leaves the
    previous version current, and readers of the previous version are unaffected by the next
    write. The marker stores the writer's ``progress``, so data and progress are committed
    atomically. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self._spark = spark
        self._root = root
        self._schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if nothing is committed."""
        marker = self._current()
        if marker is None:
            return literal_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            self._slot(marker["version"])
        )

    def progress(self) -> Any:
        """Return the progress stored with the latest commit, or ``None`` if there is none."""
        marker = self._current()
        return marker["progress"] if marker else None

    def publish(self, df: DataFrame, progress: Any) -> None:
        """Commit ``df``, which may be derived from :meth:`read`, as the new version."""
        marker = self._current()
        version = marker["version"] + 1 if marker else 0
        df.to(self._schema).write.mode("overwrite").parquet(self._slot(version))
        marker_json = json.dumps({"version": version, "progress": progress})
        files.write_marker(self._spark, self._marker(version), marker_json)

    def _current(self) -> dict | None:
        return _read_latest_marker(self._spark, self._marker)

    def _slot(self, version: int) -> str:
        return files.join(self._root, f"slot-{version % _NUM_SLOTS}")

    def _marker(self, version: int) -> str:
        return files.join(self._slot(version), "_published")


class BucketedTable:
    """A merge-on-read table of deltas, whose write cost scales roughly with the update size.

    ``combine`` reduces the rows for each ``key`` while preserving the table's schema, and must be
    associative and commutative. Rows are hash-bucketed by key. Each delta is sorted and written
    to the affected buckets, where it is compacted with the most recent deltas in the same or a
    smaller size tier. This keeps the number of deltas per bucket logarithmic.

    As with :class:`SnapshotTable`, an update is committed by its marker, leaves the previous
    version's files intact, and assumes a single writer. The first commit fixes ``n_buckets``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
        n_buckets: int = 8,
    ):
        self._spark = spark
        self._root = root
        self._schema = StructType.fromDDL(schema)
        self._key = key
        self._combine = combine
        self._n_buckets = n_buckets

    def read(self) -> DataFrame:
        """Read the current version by merging its deltas."""
        return self._combine(self._scan(dict(enumerate(self._current()["deltas"]))))

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for distinct ``keys``, listing and reading only their buckets."""
        deltas = self._current()["deltas"]
        key_buckets = keys.select(self._bucket(len(deltas))).distinct().collect()
        stored_df = self._scan({bucket: deltas[bucket] for (bucket,) in key_buckets})
        return self._combine(lookup(stored_df, keys, self._key, how="left_semi"))

    def progress(self) -> Any:
        """Return the progress stored with the latest commit, or ``None`` if there is none."""
        return self._current()["progress"]

    def merge(self, df: DataFrame, progress: Any) -> None:
        """Merge ``df`` into the table and commit a new version."""
        marker = self._current()
        deltas = marker["deltas"]
        bucket = self._bucket(len(marker["deltas"]))
        delta_df = materialize(self._combine(df).to(self._schema), "delta")
        slots, to_compact = [0] * len(deltas), {}
        for bucket_id, n_rows in delta_df.groupBy(bucket).count().collect():
            used_slots = {slot for slot, _ in deltas[bucket_id]}
            slots[bucket_id] = next(slot for slot in count() if slot not in used_slots)
            while (
                deltas[bucket_id]
                and deltas[bucket_id][-1][1].bit_length() <= n_rows.bit_length()
            ):
                to_compact.setdefault(bucket_id, []).append(deltas[bucket_id].pop())
                n_rows += to_compact[bucket_id][-1][1]
            deltas[bucket_id].append((slots[bucket_id], n_rows))
        if to_compact:
            delta_df = self._combine(delta_df.unionByName(self._scan(to_compact))).to(
                self._schema
            )
        bucketed_df = delta_df.withColumns(
            {"bucket": bucket, "slot": F.lit(slots)[bucket]}
        )
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "slot", self._key
        )
        write_corpus(sorted_df, self._root, ["bucket", "slot"])
        marker = {
            "version": marker["version"] + 1,
            "progress": progress,
            "deltas": deltas,
        }
        files.write_marker(
            self._spark, self._marker(marker["version"]), json.dumps(marker)
        )

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._key), n_buckets).cast("int")

    def _scan(self, deltas: dict[int, list]) -> DataFrame:
        paths = [
            files.join(self._root, f"bucket={bucket}", f"slot={slot}")
            for bucket, bucket_deltas in deltas.items()
            for slot, _ in bucket_deltas
        ]
        if not paths:
            return literal_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _current(self) -> dict:
        initial_marker = {
            "version": -1,
            "progress": None,
            "deltas": [[] for _ in range(self._n_buckets)],
        }
        return _read_latest_marker(self._spark, self._marker) or initial_marker

    def _marker(self, version: int) -> str:
        return files.join(self._root, f"_published-{version % _NUM_SLOTS}")


def _read_latest_marker(
    spark: SparkSession, marker_path: Callable[[int], str]
) -> dict | None:
    texts = [files.read_marker(spark, marker_path(slot)) for slot in range(_NUM_SLOTS)]
    markers = [json.loads(text) for text in texts if text]
    return max(markers, key=lambda marker: marker["version"], default=None)
