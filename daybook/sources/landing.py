"""Read drop folders on shared storage as the `landed_files` table."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.folders import FileSystemClient, get_task_filesystem

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_drop_folders(
    spark: SparkSession, root: str, streaming: bool = False
) -> DataFrame:
    """Return one row per file under `<root>/<source>/<folder>/<delivery>/`. Payloads are read only if selected.

    Each transfer has its own `<delivery>` folder, so a correction does not overwrite the original
    file. `file_id` is the hash of the last four path components.

    Spark's file source skips empty files and names that start with a dot or an underscore, so these are listed
    separately on the executors. Streaming reads have no such fallback and leave them to the nightly jobs.
    """
    root = root.rstrip("/")
    reader = spark.readStream if streaming else spark.read
    files = (
        reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(f"{root}/*/*/*/*")
    )
    # Use the metadata column so filters on path components are pushed down to the listing, before any file is opened.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    files = files.select(path.alias("path"), "modificationTime", "content")
    if not streaming:
        files = files.union(_find_skipped_files(spark, root))
    source, folder, delivery, name = (
        F.split_part("path", F.lit("/"), F.lit(n)) for n in range(-4, 0)
    )
    return files.select(
        F.xxhash64(source, folder, delivery, name).alias("file_id"),
        source.alias("source_name"),
        folder.alias("folder"),
        name.alias("file_name"),
        F.col("modificationTime").alias("arrived_at"),
        F.col("content").alias("payload"),
    )


def _find_skipped_files(spark: SparkSession, root: str) -> DataFrame:
    fs = FileSystemClient(spark, root)
    sources = (source for source in fs.children(root) if not fs.is_file(source))
    drop_folders = [
        folder.removeprefix(root)
        for source in sources
        for folder in fs.children(source)
    ]
    folders_df = spark.createDataFrame(
        pa.table({"folder": pa.array(drop_folders, pa.string())})
    )
    skipped_df = folders_df.mapInArrow(
        partial(_list_skipped_files, root=fs.uri(root)),
        "path string, ms long, bytes binary",
    )
    return skipped_df.select("path", F.timestamp_millis("ms"), "bytes")


def _list_skipped_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = get_task_filesystem(root)
    for folder in (
        base_path + name for batch in batches for name in batch["folder"].to_pylist()
    ):
        is_folder = fs.get_file_info(folder).type == FileType.Directory
        for entry in (
            fs.get_file_info(FileSelector(folder, recursive=True)) if is_folder else ()
        ):
            name = entry.base_name
            is_delivery_file = (
                entry.is_file and entry.path.removeprefix(folder).count("/") == 2
            )
            is_checksum = name.startswith(".") and name.endswith(".crc")
            # Spark treats a name such as `_a=b` as a partition directory, so it does not skip it.
            is_hidden = name.startswith(".") or name.startswith("_") and "=" not in name
            if is_delivery_file and not is_checksum and (is_hidden or entry.size == 0):
                with fs.open_input_stream(entry.path, compression=None) as stream:
                    row = {
                        "path": entry.path,
                        "ms": entry.mtime_ns // 10**6,
                        "bytes": stream.read(),
                    }
                yield pa.RecordBatch.from_pylist([row])
