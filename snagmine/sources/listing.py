"""List the zero-byte files in a directory, which Spark's file scans silently skip."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.folders import qualify_path
from snagmine.scratch import create_local_df

# Spark treats files and directories with these prefixes as hidden.
HIDDEN_PREFIXES = ("_", ".")
# Hadoop input format class, key class and value class.
INPUT_FORMAT_CLASSES = (
    "org.apache.spark.input.StreamInputFormat",
    "java.lang.String",
    "org.apache.spark.input.PortableDataStream",
)
INPUT_FORMAT_SETTINGS = {
    "mapreduce.input.fileinputformat.input.dir.recursive": "true",
    "mapreduce.input.fileinputformat.list-status.num-threads": "16",
    "mapreduce.input.fileinputformat.split.maxsize": str(1 << 30),
}

_ENTRIES_SCHEMA = "path string, is_folder boolean"


def list_empty_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``name`` of each non-hidden, zero-byte file in a directory.

    Listing runs on executors: one task lists the root, then others list its subdirectories, returning only empty files.
    If only the JVM can access the file system, fall back to the files in the input splits minus those a scan reads.
    """
    try:
        file_system, root = FileSystem.from_uri(qualify_path(spark, directory))
        is_reachable = file_system.get_file_info(root).type == FileType.Directory
    except (OSError, pa.ArrowException):
        is_reachable = False
    if is_reachable:
        return _select_file_names(_list_files_distributed(spark, file_system, root))
    scanned_df = spark.read.load(directory, "binaryFile", recursiveFileLookup=True)
    return _select_file_names(_list_input_split_paths(spark, directory)).exceptAll(
        _select_file_names(scanned_df)
    )


def _select_file_names(files_df: DataFrame) -> DataFrame:
    return files_df.select(F.substring_index("path", "/", -1).alias("name"))


def _list_files_distributed(
    spark: SparkSession, file_system: FileSystem, root: str
) -> DataFrame:
    def expand_directories(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(
                    [not is_folder for is_folder in batch["is_folder"].to_pylist()]
                )
                for parent in batch["path"].filter(batch["is_folder"]).to_pylist():
                    child_entries = [
                        {"path": entry.path, "is_folder": not entry.is_file}
                        for entry in file_system.get_file_info(
                            FileSelector(parent, recursive=recursive)
                        )
                        if (
                            entry.size == 0
                            if entry.is_file
                            else entry.type == FileType.Directory and not recursive
                        )
                        if not any(
                            name.startswith(HIDDEN_PREFIXES)
                            for name in entry.path.removeprefix(parent).split("/")
                        )
                    ]
                    yield pa.RecordBatch.from_pylist(child_entries, batch.schema)

        return entries_df.mapInArrow(expand_batches, _ENTRIES_SCHEMA)

    top_level_df = expand_directories(
        create_local_df(spark, [(root, True)], _ENTRIES_SCHEMA), recursive=False
    )
    return expand_directories(
        top_level_df.repartition(spark.sparkContext.defaultParallelism, "path"),
        recursive=True,
    )


def _list_input_split_paths(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``path`` of every file using the ``binaryFiles`` input format, without opening any file."""
    jvm = spark._jvm
    hadoop_conf = jvm.org.apache.hadoop.conf.Configuration(
        spark._jsc.hadoopConfiguration()
    )
    for key, value in INPUT_FORMAT_SETTINGS.items():
        hadoop_conf.set(key, value)
    paths_rdd = spark._jsc.newAPIHadoopFile(
        directory, *map(jvm.java.lang.Class.forName, INPUT_FORMAT_CLASSES), hadoop_conf
    ).keys()
    paths_dataset = spark._jsparkSession.createDataset(
        paths_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("path")
