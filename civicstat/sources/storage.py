"""Files that tasks write and read themselves, where no table format fits.

A task may run twice, or be lost half-way. So each file is written under a
name of its own first and then moved to its place: readers see whole files
only, and a repeated task leaves what the first one left.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAMES_AT_ONCE = 10_000
READ_BYTES = 4 << 20  # of file content in one batch, and at most one file more


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that a folder's URI names (local without one) and the folder's path in it."""
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def put_file(system: fs.FileSystem, path: str, content: bytes | pa.Buffer) -> None:
    """Write one whole file, replacing what is there."""
    folder, _, name = path.rpartition("/")
    system.create_dir(folder, recursive=True)
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex[:12]}"
    with system.open_output_stream(unfinished) as sink:
        sink.write(content)
    system.move(unfinished, path)


def write_files(files: DataFrame, folder: str) -> int:
    """Write a file per row of ``files`` (path below ``folder``, content) and return their number.

    Text content is stored as UTF-8. Rows without a path or content write nothing.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        written = 0
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                put_file(system, f"{root}/{path}", content.as_buffer())
                written += 1
        yield pa.RecordBatch.from_arrays([pa.array([written], pa.int64())], names=["files"])

    whole = files.select("path", F.col("content").cast("binary").alias("content")).dropna()
    return whole.mapInArrow(write, "files long").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


def read_files(spark: SparkSession, folder: str, *globs: str) -> DataFrame:
    """A row per file below ``folder``: its path there and its content.

    Only files whose names match one of ``globs`` are read, all without any.
    Files and folders with names that begin with a dot or an underscore are
    left out. One task lists the names and many read the files, so small files
    need no task for every few of them.
    """

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        below = len(root.rstrip("/")) + 1
        for _ in batches:
            folders = [root]
            while folders:
                shown = [f for f in system.get_file_info(fs.FileSelector(folders.pop())) if f.base_name[0] not in "._"]
                folders += [f.path for f in shown if f.type == fs.FileType.Directory]
                wanted = [f for f in shown if f.type == fs.FileType.File and (not globs or any(fnmatchcase(f.base_name, g) for g in globs))]
                for begin in range(0, len(wanted), NAMES_AT_ONCE):
                    paths = [f.path[below:] for f in wanted[begin : begin + NAMES_AT_ONCE]]
                    yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(read, pa.binary())], names=["path", "content"])

        system, root = open_folder(folder)
        for batch in batches:
            paths, read, size = [], [], 0
            for path in batch.column(0).to_pylist():
                with system.open_input_file(f"{root.rstrip('/')}/{path}") as source:
                    read.append(source.read())
                paths.append(path)
                size += len(read[-1])
                if size >= READ_BYTES:
                    yield rows()
                    paths, read, size = [], [], 0
            yield rows()

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    listed = spark.range(1, numPartitions=1).mapInArrow(names, "path string")
    return listed.repartition(tasks, "path").mapInArrow(contents, "path string, content binary")
