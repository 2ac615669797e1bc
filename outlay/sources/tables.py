"""Read and write Parquet datasets, and resolve CSV or Parquet sources."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from outlay.schemas import SOURCE_TABLE_SCHEMAS
from outlay.sources import files
from outlay.sources.csv import scan_csv, scan_fields, split_malformed

# Repartition a scan if there are at least this many cores per row group and some row group has at least this many rows.
CORES_PER_ROW_GROUP = 4
LARGE_ROW_GROUP = 50_000


def dataset_path(folder: str, name: str) -> str:
    """Return the path of dataset ``name`` in ``folder``."""
    return files.join(folder, f"{name}.parquet")


def csv_fields_path(folder: str, name: str) -> str:
    """Return the path of dataset ``name`` when it was ingested from CSV and stored as raw string fields."""
    return dataset_path(folder, f"{name}.fields")


def scan_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file, folder or glob. Passing a schema avoids the schema inference job."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its declared schema if it has one.

    For a table stored as raw CSV fields, only well-formed records are returned.
    """
    schema = SOURCE_TABLE_SCHEMAS.get(name)
    fields_path = csv_fields_path(data_dir, name)
    if schema and files.exists(spark, files.join(fields_path, files.SUCCESS_MARKER)):
        return split_malformed(scan_parquet(spark, fields_path), schema)[0]
    return scan_parquet(spark, dataset_path(data_dir, name), schema)


def repartition_if_unsplittable(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan across all cores if its file layout would leave most of them idle.

    Each row group is read by one task, and single-node exporters write whole files as one or two row groups. In that
    case, a shuffle speeds up expensive per-row work. A source with enough files or row groups is returned unchanged.
    """
    spark = df.sparkSession
    input_uris = files.input_files(df)
    num_cores = spark.sparkContext.defaultParallelism
    split_threshold = num_cores // CORES_PER_ROW_GROUP
    if len(input_uris) > split_threshold:
        return df
    group_sizes = [
        size for uri in input_uris for size in files.row_group_sizes(spark, uri)
    ]
    if (
        len(group_sizes) > split_threshold
        or max(group_sizes, default=0) < LARGE_ROW_GROUP
    ):
        return df
    return df.repartition(
        num_cores, df.metadataColumn("_metadata")["row_index"]
    ).select(*df.columns)


def is_csv(path: str) -> bool:
    """Return whether ``path`` ends in .csv (case-insensitive). All other paths are treated as Parquet."""
    return path.rstrip("/").lower().endswith(".csv")


def choose_source(
    spark: SparkSession, explicit: str | None, candidates: Sequence[str]
) -> str:
    """Return the explicit path if given, otherwise the first candidate that exists."""
    path = explicit or next(
        (path for path in candidates if files.exists(spark, path)), None
    )
    if path is None:
        raise FileNotFoundError(
            f"no source was given and none of these exists: {list(candidates)}"
        )
    return path


def scan_source(
    spark: SparkSession, explicit: str | None, candidates: Sequence[str] = ()
) -> DataFrame:
    """Read the resolved source, inferring the format from its extension and the schema from its contents."""
    path = choose_source(spark, explicit, candidates)
    return scan_csv(spark, path) if is_csv(path) else scan_parquet(spark, path)


def scan_unconverted(spark: SparkSession, path: str) -> DataFrame:
    """Read a source without type conversion: Parquet with its own schema, CSV as raw string fields."""
    return scan_fields(spark, path) if is_csv(path) else scan_parquet(spark, path)


def _check_safe_to_overwrite(rows: DataFrame, path: str) -> None:
    """Raise if ``path`` contains input files of ``rows`` or anything other than a dataset written by Spark."""
    spark = rows.sparkSession
    names = files.list_names(spark, path)
    if not names:
        return
    if unknown := [name for name in names if not name.startswith(("part-", "_", "."))]:
        raise FileExistsError(
            f"{path} holds {unknown[0]}, which is not part of a dataset; it will not be replaced"
        )
    target = urlsplit(files.qualify_path(spark, path))
    for source in map(urlsplit, files.input_files(rows)):
        if source.netloc == target.netloc and source.path.startswith(f"{target.path}/"):
            raise ValueError(f"{path} is an input of the rows that would replace it")


def write_dataset(
    rows: DataFrame,
    path: str,
    compression: str = "snappy",
    folders_by: str | None = None,
) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any existing dataset, and read them back."""
    _check_safe_to_overwrite(rows, path)
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        path, mode="overwrite", partitionBy=folders_by, compression=compression
    )
    return scan_parquet(rows.sparkSession, path, rows.schema)


def write_summary(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write an aggregated table with ZSTD, which favours size over decompression speed, and read it back."""
    return write_dataset(rows, dataset_path(folder, name), compression="zstd")
