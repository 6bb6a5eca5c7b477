"""Save and load a bundle of tables, such as a model's components, in a single folder."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.session import run_in_parallel
from starcast.sources.filesystem import Folder
from starcast.sources.scratch import COMPRESSION, releasing_shuffles

_MANIFEST_FILE = "tables.json"


def write_tables(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, DataFrame],
    options: Mapping[str, Mapping[str, str]] | None = None,
) -> None:
    """Write named tables to a new folder, with a manifest of their schemas and sizes.

    ``options`` maps table names to additional writer options.
    """

    def write_table(name: str) -> None:
        writer = tables[name].write.options(**(options or {}).get(name, {}))
        writer.parquet(f"{path}/{name}", compression=COMPRESSION)

    write_actions = (partial(write_table, name) for name in tables)
    with releasing_shuffles(spark):
        run_in_parallel(spark, *write_actions)
    manifest = {
        name: dict(
            schema=df.schema.jsonValue(),
            n_bytes=Folder(spark, f"{path}/{name}").n_bytes(),
        )
        for name, df in tables.items()
    }
    Folder(spark, path).write_json(_MANIFEST_FILE, manifest)


def read_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the tables saved by ``write_tables``, validating their sizes against the manifest."""
    tables = {}
    for name, metadata in Folder(spark, path).read_json(_MANIFEST_FILE).items():
        if Folder(spark, f"{path}/{name}").n_bytes() != metadata["n_bytes"]:
            raise FileNotFoundError(
                f"{path}/{name} no longer has the files that were saved"
            )
        reader = spark.read.schema(StructType.fromJson(metadata["schema"]))
        tables[name] = reader.parquet(f"{path}/{name}")
    return tables
