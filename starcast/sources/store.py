"""Publish a job's outputs atomically, so that readers never see a partial commit.

Overwriting a Parquet folder isn't atomic, and a merge can't overwrite the table it reads from.
Every write therefore goes to a new folder, and a small manifest, written last, lists the folders
that make up each output::

    OUTPUT/scored_pairs/00000002-5f1c9a0e/part-*.parquet
    OUTPUT/_manifests/00000002.json

If a job fails midway, the previous manifest remains current. Nothing is ever deleted, so readers
of older versions are unaffected; folders not referenced by the latest manifest can be cleaned up
by a retention policy. A store supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from starcast.sources.buckets import BUCKET, cluster_by_bucket
from starcast.sources.filesystem import Folder
from starcast.sources.scratch import releasing_shuffles, shared_folder

# Above this many folders, a table's newest folders are compacted to keep reads cheap.
MAX_FOLDERS = 16


class Store:
    """The named outputs under a root folder, as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self.version = 0
        self._manifest = {"batch_id": -1, "outputs": {}}
        manifest_files = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        if latest_file := max(manifest_files, default=None):
            self.version = int(latest_file.removesuffix(".json"))
            self._manifest = self._manifests.read_json(latest_file)

    @property
    def names(self) -> list[str]:
        """The names of the published outputs."""
        return list(self._manifest["outputs"])

    @property
    def batch_id(self) -> int:
        """The id of the last committed micro-batch, or -1 if there is none."""
        return self._manifest["batch_id"]

    def _output(self, name: str) -> dict:
        if name not in self.names:
            raise FileNotFoundError(
                f"{self.root} holds no published output named {name!r}"
            )
        return self._manifest["outputs"][name]

    def paths(self, name: str) -> list[str]:
        """Return the paths of an output's current folders, oldest first."""
        return [f"{self.root}/{folder}" for folder in self._output(name)["folders"]]

    def path(self, name: str) -> str:
        """Return the path of a single-folder output, such as a model or a CSV."""
        path, *extra_paths = self.paths(name)
        if extra_paths:
            raise ValueError(f"{name!r} spans several folders; read it with Store.read")
        return path

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table. Later commits don't affect the returned DataFrame."""
        return _read_table(self, self._output(name))

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator[Commit]:
        """Stage writes and publish them atomically if the block exits without an error."""
        commit = Commit(self, dict(self._manifest["outputs"]))
        yield commit
        manifest = {
            "batch_id": self.batch_id if batch_id is None else batch_id,
            "outputs": commit.outputs,
        }
        self._manifests.write_json(f"{self.version + 1:08d}.json", manifest)
        self.version, self._manifest = self.version + 1, manifest

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own commit and return the written table."""
        with self.commit() as commit:
            return commit.replace(name, df)

    def read_or_create(self, name: str, df: DataFrame) -> DataFrame:
        """Read a table, first creating it from ``df`` if it doesn't exist."""
        return self.read(name) if name in self.names else self.replace(name, df)


class Commit:
    """A set of staged writes that are published atomically."""

    def __init__(self, store: Store, outputs: dict):
        self.store = store
        self.outputs = outputs

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.store.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _write(
        self,
        name: str,
        df: DataFrame,
        after: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> None:
        folder = self._new_folder(name)
        with releasing_shuffles(self.store.spark):
            df.write.parquet(f"{self.store.root}/{folder}")
        schema = df.schema.jsonValue()
        self.outputs[name] = {
            "folders": [*after, folder],
            "key": list(key),
            "schema": schema,
        }

    def _folders(self, name: str) -> list[str]:
        return self.outputs.get(name, {}).get("folders", [])

    def sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each of an output's folders, oldest first."""
        spark, root = self.store.spark, self.store.root
        return [
            Folder(spark, f"{root}/{folder}").n_bytes()
            for folder in self._folders(name)
        ]

    def folder(self, name: str) -> str:
        """Return a new path for the caller to write to. Its files replace the named output."""
        self.outputs[name] = {"folders": [self._new_folder(name)]}
        return f"{self.store.root}/{self._folders(name)[0]}"

    def alias(self, name: str, target: str) -> None:
        """Publish the ``target`` output under ``name`` as well."""
        self.outputs[name] = self.outputs[target]

    def read(self, name: str) -> DataFrame:
        """Read a table, including the writes staged in this commit."""
        return _read_table(self.store, self.outputs[name])

    def read_buckets(self, name: str, bucket_filter: Column | None) -> DataFrame:
        """Read a table as in ``buckets.prune_buckets``, pushing the filter down to each folder."""
        return _read_table(self.store, self.outputs[name], bucket_filter).drop(BUCKET)

    def find(self, name: str) -> DataFrame | None:
        """Like ``read``, but return None if the table doesn't exist."""
        return self.read(name) if name in self.outputs else None

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written table."""
        self._write(name, df)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        self._write(name, df, after=self._folders(name))
        self._compact(name)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows into a table by key. Only ``df`` is written; it is merged on read.

        Keys must be non-null and unique within ``df``.
        """
        self._write(name, df, after=self._folders(name), key=key)
        self._compact(name)

    def _compact(self, name: str) -> None:
        """Compact the newest folders, skipping leading ones larger than all later ones combined.

        This prevents small changes from triggering a rewrite of a large table.
        """
        output = self.outputs[name]
        folders = self._folders(name)
        if len(folders) > MAX_FOLDERS:
            sizes = self.sizes(name)
            start = 0
            while start < len(folders) - 2 and sizes[start] > sum(sizes[start + 1 :]):
                start += 1
            compacted_df = _read_table(
                self.store, {**output, "folders": folders[start:]}
            )
            if BUCKET in output["key"]:
                compacted_df = cluster_by_bucket(compacted_df)
            self._write(name, compacted_df, after=folders[:start], key=output["key"])


def _read_table(store: Store, output: dict, only: Column | None = None) -> DataFrame:
    def scan(*folders: str) -> DataFrame:
        reader = store.spark.read.schema(StructType.fromJson(output["schema"]))
        df = reader.parquet(*(f"{store.root}/{folder}" for folder in folders))
        return df if only is None else df.where(only)

    (base_folder, *delta_folders), key = output["folders"], output["key"]
    if not (key and delta_folders):
        return scan(base_folder, *delta_folders)
    upserts_df = reduce(
        DataFrame.union,
        (
            scan(folder).select(*key, struct("*").alias("row"), lit(i).alias("turn"))
            for i, folder in enumerate(delta_folders)
        ),
    )
    latest_df = (
        upserts_df.groupBy(key).agg(max_by("row", "turn").alias("row")).select("row.*")
    )
    return latest_df.unionByName(
        scan(base_folder).join(upserts_df.select(key), key, "left_anti")
    )


def open_store(spark: SparkSession, output_dir: str | None, job: str) -> Store:
    """Open the store at ``output_dir``, defaulting to a new one under the shared folder."""
    return Store(
        spark, output_dir or f"{shared_folder(spark)}/starcast-{job}-{uuid.uuid4().hex}"
    )
