"""Files for Python workers on any machine: vocabularies sent to them, and a shared store."""

from __future__ import annotations

import os
import re

import pyarrow.fs as pafs
from pyspark import SparkFiles
from pyspark.sql import SparkSession


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a small file from the driver to every executor; ``shipped_path`` finds it there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def shipped_path(name: str) -> str:
    """Where this process finds a shipped file."""
    return SparkFiles.get(name)


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a shared folder or file, local or remote."""
    local = re.sub(r"^file:/+", "/", uri)
    return (pafs.LocalFileSystem(), local) if local.startswith("/") else pafs.FileSystem.from_uri(uri)
