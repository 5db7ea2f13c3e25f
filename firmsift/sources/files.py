"""File system helpers for paths and folders of small named files, such as page sheets and checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from firmsift.session import get_shuffle_partitions

_FILE_LISTING_SCHEMA = (
    "source_dir string, uri string, file_name string, modified_ns bigint"
)
_NAMES_PER_BATCH = 10_000


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def is_direct_child(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `folder` is the parent of `path`, comparing fully qualified paths."""
    return _locate(spark, path)[1].getParent().equals(_locate(spark, folder)[1])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _locate(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


class ManagedFolder:
    """A folder created by the current run. The library never deletes any other folder."""

    def __init__(
        self, spark: SparkSession, path: str, make: Callable[[str], None]
    ) -> None:
        if exists(spark, path):
            raise FileExistsError(path)
        make(path)
        self.path = path

    def remove(self, spark: SparkSession) -> None:
        file_system, hadoop_path = _locate(spark, self.path)
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self, spark: SparkSession) -> None:
        file_system, hadoop_path = _locate(spark, self.path)
        file_system.deleteOnExit(hadoop_path)


def list_child_names(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Return the sorted names in a folder that match a glob pattern, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    statuses = file_system.listStatus(
        hadoop_path, _get_hadoop_class(spark, "fs.GlobFilter")(glob)
    )
    # Concatenate the paths in the JVM to avoid a Py4J call per path.
    paths = spark._jvm.scala.Predef.genericWrapArray(
        _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(statuses)
    )
    return sorted(
        path.rpartition("/")[2] for path in paths.mkString("\0").split("\0") if path
    )


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Return the text of a small file, or None if it does not exist."""
    file_system, file_path = FileSystem.from_uri(_to_arrow_uri(spark, path))
    try:
        with file_system.open_input_stream(file_path) as stream:
            return stream.read().decode()
    except FileNotFoundError:
        return None


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write text to a small file."""
    file_system, file_path = FileSystem.from_uri(_to_arrow_uri(spark, path))
    staging_path = f"{file_path}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(staging_path) as stream:
        stream.write(text.encode())
    file_system.move(staging_path, file_path)


def put_in_place(
    spark: SparkSession,
    folder: str,
    sources: Mapping[str, str],
    shared_source: str | None,
) -> None:
    """Move staged files to their final names in `folder` on the executors, copying `shared_source` for each target.

    A missing staged file is treated as already moved, so the call and its tasks are idempotent.
    """
    uri = _to_arrow_uri(spark, folder)

    def move_files(rows: Iterable[Row]) -> None:
        file_system, root = FileSystem.from_uri(uri)
        for name, source in rows:
            staging_path = f"{root}/{source}"
            if source == shared_source:
                staging_path = f"{staging_path}.{uuid.uuid4().hex}"
                file_system.copy_file(f"{root}/{source}", staging_path)
            if file_system.get_file_info(staging_path).type != FileType.NotFound:
                file_system.move(staging_path, f"{root}/{name}")

    spark.createDataFrame(
        pa.table({"name": list(sources), "source": list(sources.values())})
    ).foreachPartition(move_files)


def read_text_files(
    spark: SparkSession, folders: Sequence[str], name_pattern: str
) -> DataFrame:
    """Read the files in `folders` whose names match `name_pattern`, using the `page_files` table schema.

    `content` is null if a file cannot be read as UTF-8. The executors list and read the files directly, because
    Spark's file sources skip empty and unreadable files, and such a file may be the latest one for its page.
    """
    if missing := [str(folder) for folder in folders if not exists(spark, folder)]:
        raise FileNotFoundError(f"no such folder: {', '.join(missing)}")
    uris = {str(folder): _to_arrow_uri(spark, folder) for folder in folders}

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (row for batch in batches for row in batch.to_pylist()):
            file_system, root = FileSystem.from_uri(folder["uri"])
            files = [
                info
                for info in file_system.get_file_info(FileSelector(root))
                if info.is_file
            ]
            for start in range(0, len(files), _NAMES_PER_BATCH):
                chunk = files[start : start + _NAMES_PER_BATCH]
                yield pa.RecordBatch.from_pylist(
                    [
                        folder
                        | {"file_name": info.base_name, "modified_ns": info.mtime_ns}
                        for info in chunk
                    ]
                )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = {uri: FileSystem.from_uri(uri) for uri in uris.values()}
        for file in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            file_system, root = roots[file["uri"][0].as_py()]
            try:
                with file_system.open_input_stream(
                    f"{root}/{file['file_name'][0]}", compression=None
                ) as stream:
                    content = stream.read().decode()
            except (OSError, UnicodeDecodeError):
                content = None
            yield file.append_column("content", pa.array([content], pa.string()))

    folder_table = pa.table(
        {
            "source_dir": pa.array(uris.keys(), pa.string()),
            "uri": pa.array(uris.values(), pa.string()),
        }
    )
    return (
        spark.createDataFrame(folder_table)
        .mapInArrow(list_files, _FILE_LISTING_SCHEMA)
        .filter(F.rlike("file_name", F.lit(name_pattern)))
        .repartition(get_shuffle_partitions(spark), "source_dir", "file_name")
        .mapInArrow(read_files, f"{_FILE_LISTING_SCHEMA}, content string")
        .selectExpr(
            "xxhash64(source_dir, file_name) AS file_id",
            "source_dir",
            "file_name",
            "timestamp_micros(modified_ns div 1000) AS modified_at",
            "content",
        )
    )


def write_text_files(files: DataFrame, folder: str) -> None:
    """Write each row's `content` to `folder/file_name` from the executors, overwriting any existing file.

    Spark's built-in writers cannot set file names. Each file is staged under a hidden name and then renamed, so an
    interrupted write leaves either the old or the new content, and task retries are idempotent.
    """
    file_system, hadoop_path = _locate(files.sparkSession, folder)
    file_system.mkdirs(hadoop_path)
    uri = _to_arrow_uri(files.sparkSession, folder)

    def write_partition(rows: Iterable[Row]) -> None:
        target_fs, root = FileSystem.from_uri(uri)
        for name, content in rows:
            staging_path = f"{root}/.{uuid.uuid4().hex}.draft"
            with target_fs.open_output_stream(staging_path) as stream:
                stream.write(content.encode())
            target_fs.move(staging_path, f"{root}/{name}")

    files.select("file_name", "content").foreachPartition(write_partition)


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    return _locate(spark, path)[1].toUri().toASCIIString().replace("s3a://", "s3://", 1)


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path objects, for which PySpark has no wrapper."""
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")
