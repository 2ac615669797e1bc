"""File system helpers that use the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import posixpath
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join(base_path: str, *parts: str) -> str:
    """Join path components onto ``base_path``, which may be a URI."""
    return posixpath.join(base_path, *parts)


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a dataset is a single file or has a ``_SUCCESS`` marker, which interrupted jobs do not write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path) or exists(spark, join(path, SUCCESS_MARKER))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that equivalent paths can be compared."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def _java_array_to_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Fetch a Java array as strings without a Py4J call per element, as a large table can have a million files."""
    joined = (
        _java_class(spark, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(array)
        .mkString("\0")
    )
    return joined.split("\0") if joined else []


def input_files(df: DataFrame) -> list[str]:
    """Return the URIs of the input files of ``df``."""
    return _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(map(posixpath.basename, _java_array_to_strings(spark, paths)))


def row_group_sizes(spark: SparkSession, uri: str) -> list[int]:
    """Read the row count of each row group from a Parquet file's footer."""
    input_file_class = _java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    _, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    input_file = input_file_class.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(
        _java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
    ) as reader:
        return [row_group.getRowCount() for row_group in reader.getRowGroups()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raise ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
