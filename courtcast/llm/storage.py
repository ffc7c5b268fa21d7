"""Intermediate tables and binary files in the cluster's shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from courtcast.session import run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once to the shared folder and read them back, which cuts
    the lineage and survives lost executors."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's or file's address."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
