"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"output path already exists: {path}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a single small text file at exactly ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode("utf-8"))


def write_table(df: DataFrame, path: str, marked: bool = True) -> DataFrame:
    """Write a new Parquet directory, with a success marker if ``marked``, and read it back."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", marked).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_completed_folders(
    spark: SparkSession, parent: str, pattern: str = "*"
) -> list[str]:
    """Return the sorted names of matching directories in ``parent`` that have a success marker."""
    file_system, marker_glob = resolve_hadoop_path(
        spark, f"{parent}/{pattern}/{SUCCESS_MARKER}"
    )
    markers = file_system.globStatus(marker_glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)
