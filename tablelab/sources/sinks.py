"""Writers: tables, text lines, format exports and the per-row sink."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession

from tablelab.session import run_folder


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and return the table read back.

    Reading the written table also cuts the lineage, so later stages restart
    from the files rather than recomputing the job if an executor is lost.
    """
    path = write_parquet(df, run_folder(spark, name))
    return spark.read.parquet(path)


def write_text_lines(df: DataFrame, column: str, path: str, compression: str | None = None) -> str:
    """Write one UTF-8 line per row of a string column; empty lines are kept."""
    writer = df.select(column).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
    return path


def push_rows(df: DataFrame, sink: Callable[[Row], None]) -> None:
    """Hand every row to ``sink`` on the executors. The sink must tolerate task retries."""
    df.foreach(sink)


def push_partitions(df: DataFrame, sink: Callable[[Iterable[Row]], None]) -> None:
    """Hand each partition's rows to ``sink`` on the executors, for batched delivery."""
    df.foreachPartition(sink)


def local_folder(path: str) -> str:
    """The POSIX path of a ``file:`` or scheme-less folder; other file systems are refused."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        raise ValueError(f"{path} is not a POSIX folder; the drop sink needs a folder mounted on every worker")
    return path


class FolderDropSink:
    """Per-partition sink that delivers rows as JSON lines into a folder shared by the workers.

    Rows are written in batches of ``batch_size`` lines to a file named for
    the task attempt, which is then renamed to ``part-<partition>.jsonl``. A
    retried task replaces the earlier attempt's file, so every row is
    delivered exactly once whatever the number of attempts.
    """

    def __init__(self, folder: str, batch_size: int = 1000):
        self.folder = folder
        self.batch_size = batch_size

    def __call__(self, rows: Iterable[Row]) -> None:
        ctx = TaskContext.get()
        part, attempt = ctx.partitionId(), ctx.attemptNumber()
        tmp = os.path.join(self.folder, f".part-{part:05d}.attempt-{attempt}")
        with open(tmp, "w", encoding="utf-8") as out:
            batch = []
            for row in rows:
                batch.append(json.dumps(row.asDict(recursive=True), default=str))
                if len(batch) >= self.batch_size:
                    out.write("\n".join(batch) + "\n")
                    batch = []
            if batch:
                out.write("\n".join(batch) + "\n")
        os.replace(tmp, os.path.join(self.folder, f"part-{part:05d}.jsonl"))
