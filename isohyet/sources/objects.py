"""Write, list and read files by explicit object key from within Spark tasks.

Spark's writers generate their own file names, and its readers collect the full listing on the driver and
skip directories such as ``_empty``. An archive has fixed keys and millions of files, so this module represents
the listing as a DataFrame, and each task handles the files in its partition.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC
from functools import reduce

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession

from isohyet import schemas
from isohyet.functions import exprs
from isohyet.operators.layout import repartition_for_parallelism, get_parallelism
from isohyet.sources.tasks import Record, map_records
from isohyet.sources.workspace import Folder, ScratchFolder

# File systems where uploads are atomic and a rename requires a copy.
OBJECT_STORES = ("s3", "gcs")

# File and directory names that Spark's readers ignore.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)


class ObjectFolder:
    """A root directory on a local, HDFS, S3 or GCS file system. Serializable for use in Spark tasks."""

    def __init__(self, spark: SparkSession, root: str):
        self.uri = Folder(spark, root).uri
        scheme, _, location = self.uri.partition(":")
        if scheme == "file":
            self._system = fs.LocalFileSystem()
            self._root = location
        else:
            self._system, self._root = fs.FileSystem.from_uri(
                f"{'s3' if scheme == 's3a' else scheme}:{location}"
            )

    def _path(self, key: str) -> str:
        if {"", ".", ".."} & set(key.split("/")):
            raise ValueError(f"not a plain relative key: {key!r}")
        return f"{self._root}/{key}"

    def size(self, key: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        return self._system.get_file_info(self._path(key)).size

    def open(self, key: str) -> NativeFile:
        return self._system.open_input_file(self._path(key))

    def get(self, key: str) -> bytes:
        with self.open(key) as file:
            return file.read()

    def pieces(self, key: str, chunk_size: int) -> Iterator[bytes]:
        """Stream the file in chunks of up to ``chunk_size`` bytes."""
        with self.open(key) as file:
            while chunk := file.read(chunk_size):
                yield chunk

    def put(self, key: str, content: bytes | Iterable[bytes]) -> int:
        """Write a file atomically and return its size. A retried task overwrites the same file."""
        path = self._path(key)
        if isinstance(content, bytes) and self._system.type_name in OBJECT_STORES:
            with self._system.open_output_stream(path, compression=None) as file:
                return file.write(content)

        parent_dir, name = posixpath.split(path)
        temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}.part"
        self._system.create_dir(parent_dir)
        file = self._system.open_output_stream(temp_path, compression=None)
        try:
            with file:
                size = sum(
                    map(
                        file.write, [content] if isinstance(content, bytes) else content
                    )
                )
        except BaseException:
            self._system.delete_file(temp_path)
            raise
        self._system.move(temp_path, path)
        return size

    def entries(
        self, prefix: str | None, recursive: bool
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield (key, file info) for each entry under ``prefix`` (the root if None), skipping in-progress writes."""
        base_dir = self._root if prefix is None else self._path(prefix)
        selector = fs.FileSelector(base_dir, allow_not_found=True, recursive=recursive)
        for info in self._system.get_file_info(selector):
            if not (
                info.base_name.startswith(".") and info.base_name.endswith(".part")
            ):
                yield info.path[len(self._root) + 1 :], info


def write_documents(documents: DataFrame, folder: ObjectFolder) -> DataFrame:
    """Write each ``json_text`` to its ``object_key``. Writes happen lazily, when the returned listing is evaluated."""

    def write_document(document: Record) -> Iterator[Record]:
        yield {
            **document,
            "size_bytes": folder.put(
                document["object_key"], document["json_text"].encode()
            ),
        }

    repartitioned = repartition_for_parallelism(
        documents.select("object_key", "json_text"), "object_key"
    )
    written = map_records(repartitioned, write_document, schemas.ARCHIVE_OBJECTS)
    return written.selectExpr(
        "object_key", "size_bytes", f"{schemas.UTC_NOW_SQL} AS modified_at", "json_text"
    )


def list_objects(prefixes: DataFrame, folder: ObjectFolder) -> DataFrame:
    """List every file under each ``prefix``, including the contents of JSON files.

    One task lists a prefix's direct children, which are then repartitioned and listed recursively in parallel.
    """

    def list_children(parent: Record) -> Iterator[Record]:
        for key, info in folder.entries(parent["prefix"], recursive=False):
            yield {**to_record(key, info), "is_file": info.is_file}

    def to_record(key: str, info: fs.FileInfo) -> Record:
        modified_at = info.mtime and info.mtime.astimezone(UTC).replace(tzinfo=None)
        return {"object_key": key, "size_bytes": info.size, "modified_at": modified_at}

    def list_files(child: Record) -> Iterator[Record]:
        entries = (
            ()
            if child["is_file"]
            else folder.entries(child["object_key"], recursive=True)
        )
        for file in (
            [child]
            if child["is_file"]
            else (to_record(key, info) for key, info in entries if info.is_file)
        ):
            if file["object_key"].endswith(".json"):
                file["json_text"] = folder.get(file["object_key"]).decode(
                    errors="replace"
                )
            yield file

    children = map_records(
        prefixes.select("prefix"),
        list_children,
        f"{schemas.ARCHIVE_OBJECTS}, is_file BOOLEAN",
    )
    return map_records(
        repartition_for_parallelism(children, "object_key"),
        list_files,
        schemas.ARCHIVE_OBJECTS,
    )


def list_data_files(
    spark: SparkSession, folder: ObjectFolder, scratch: ScratchFolder
) -> tuple[DataFrame, int]:
    """Return a recursive listing (``path``, ``size_bytes``) of the files visible to Spark's readers, and their count.

    The traversal is breadth-first, with the directories at each level listed in parallel.
    """

    def list_children(parent: Record) -> Iterator[Record]:
        for key, info in folder.entries(parent["path"], recursive=False):
            if info.type in (
                fs.FileType.File,
                fs.FileType.Directory,
            ) and not _HIDDEN_FILE_PATTERN.fullmatch(info.base_name):
                yield {"path": key, "size_bytes": info.size, "is_file": info.is_file}

    dirs = spark.range(1).selectExpr("string(NULL) AS path")
    n_dirs = 1
    listings = []
    n_files = 0
    while n_dirs:
        repartitioned = dirs.repartition(min(n_dirs, get_parallelism(dirs)))
        entries = map_records(
            repartitioned,
            list_children,
            "path STRING, size_bytes BIGINT, is_file BOOLEAN",
        )
        level, n_level_files, n_dirs = scratch.keep_measured(
            entries, *exprs("count_if(is_file)", "count_if(NOT is_file)")
        )
        listings.append(level.where("is_file").drop("is_file"))
        dirs = level.where("NOT is_file").select("path")
        n_files = n_files + n_level_files
    return reduce(DataFrame.unionByName, listings), n_files
