"""Reuse of materialised job stages within a session.

Several screens and summaries start from the same expensive stage, such as
the fitted household model and its ranking. A stage is computed once per
session and input version, written to the shared checkpoint folder, and
read back by later queries. The key includes each input file's size and
modification time, so changed inputs are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from ..sources.tables import table_path

_STAGES: dict[tuple, Any] = {}


def _signature(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> tuple:
    """Name, size and modification time of every file of the tables, on any file system Spark reads."""
    found, jvm = [], spark.sparkContext._jvm
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        found.append((name, *sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)))
    return tuple(found)


def reuse(spark: SparkSession, name: str, data_dir: str, tables: Sequence[str], build: Callable[[], Any]) -> Any:
    """Return the stage ``name`` for these inputs, building it on first use."""
    key = (id(spark.sparkContext), name, data_dir.rstrip('/'), _signature(spark, data_dir, tables))
    if key not in _STAGES:
        _STAGES[key] = build()
    return _STAGES[key]


def clear() -> None:
    """Forget every kept stage, so the next query computes from its inputs."""
    _STAGES.clear()
