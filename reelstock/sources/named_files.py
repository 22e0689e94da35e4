"""Write text files with caller-specified names to any file system that Spark supports.

Spark's writers cannot set file names, so tasks write part files in parallel to a hidden staging directory
next to the output. Each file's parts are concatenated there in task order, and only the complete file is
renamed into place. Readers therefore see either the old file or the new one, never a partial file.

If the directory is mounted on every node, the tasks also do the concatenation and renaming. Tasks cannot
access other Hadoop file systems, so driver threads do that work there.
"""

from __future__ import annotations

import os
import shutil
import uuid
import zlib
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path
from posixpath import dirname
from urllib.parse import unquote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, struct

import reelstock
from reelstock.sources import files
from reelstock.workspace import store_table

_MAX_CONCURRENT_RENAMES = 32
_COPY_BUFFER_BYTES = 1 << 20
_BYTES_PER_CHECKSUM = 512

# Pickle the package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(reelstock)


def concat_part_files(
    spark: SparkSession, fs: JavaObject, part_paths: Sequence[str], path: str
) -> None:
    """Concatenate ``part_paths`` into a new file in the same directory. The part files may be consumed.

    File systems with native concat, such as HDFS, just relink the blocks. Others allow only one output
    stream per file, so the bytes are copied through a small buffer.
    """
    hadoop = spark._jvm.org.apache.hadoop
    non_empty_parts = [
        part
        for part in map(hadoop.fs.Path, part_paths)
        if fs.getFileStatus(part).getLen()
    ]
    target = hadoop.fs.Path(path)
    if non_empty_parts and fs.hasPathCapability(target, "fs.capability.paths.concat"):
        sources = spark.sparkContext._gateway.new_array(
            hadoop.fs.Path, len(non_empty_parts)
        )
        sources[:] = non_empty_parts
        fs.create(target).close()
        fs.concat(target, sources)
        return
    with closing(fs.create(target)) as output_stream:
        for part in non_empty_parts:
            with closing(fs.open(part)) as input_stream:
                hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, _COPY_BUFFER_BYTES
                )


def _publish(
    spark: SparkSession, parts_dir: str, part_paths: Sequence[str], target: str
) -> None:
    merged_path = part_paths[0] if len(part_paths) == 1 else f"{parts_dir}/whole"
    if len(part_paths) != 1:
        concat_part_files(
            spark,
            files.resolve_hadoop_path(spark, parts_dir)[0],
            part_paths,
            merged_path,
        )
    files.replace_file(spark, merged_path, target)


def write_single_file(lines: DataFrame, path: str, header: str = "") -> None:
    """Write an optional ``header`` and a column of lines, in order, to a single UTF-8 file at ``path``.

    Lines end with LF. An existing file is replaced only after the new one is complete.
    """
    spark = lines.sparkSession
    with files.staging_folder(
        spark, dirname(files.qualify_path(spark, path))
    ) as staging:
        lines.write.text(
            parts_dir := f"{staging}/parts", compression="none", lineSep="\n"
        )
        part_paths = files.list_data_files(spark, parts_dir)
        files.write_text(spark, f"{parts_dir}/header", header and f"{header}\n")
        _publish(spark, parts_dir, [f"{parts_dir}/header", *part_paths], path)


def _rewrite_checksum(data_path: str, checksum_path: Path) -> None:
    """Regenerate the CRC sidecar file, since Hadoop rejects a local file with stale checksums."""
    with open(data_path, "rb") as data_file, open(checksum_path, "wb") as checksum_file:
        checksum_file.write(b"crc\0" + _BYTES_PER_CHECKSUM.to_bytes(4))
        while block := data_file.read(_BYTES_PER_CHECKSUM):
            checksum_file.write(zlib.crc32(block).to_bytes(4))


def _commit_file(part_paths: Sequence[str], target: Path) -> None:
    """Merge ``part_paths`` and rename the result to ``target``. Idempotent, so task retries are safe."""
    merged_path = part_paths[0]
    if len(part_paths) > 1:
        with open(
            merged_path := f"{merged_path}-{uuid.uuid4().hex}", "wb"
        ) as merged_file:
            for part_path in part_paths:
                with open(part_path, "rb") as part_file:
                    shutil.copyfileobj(part_file, merged_file, _COPY_BUFFER_BYTES)
    elif not os.path.exists(merged_path) and target.is_file():
        return
    target.parent.mkdir(parents=True, exist_ok=True)
    if (checksum_path := target.with_name(f".{target.name}.crc")).exists():
        _rewrite_checksum(merged_path, checksum_path)
    os.replace(merged_path, target)


def _write_from_tasks(in_order: DataFrame, staging: str, output: str) -> None:
    """Write part files and a manifest in one job, then commit the files in the manifest in a second."""
    spark = in_order.sparkSession
    staging_dir, output_dir = (
        files.get_local_path(spark, path) for path in (staging, output)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch_index, batch in enumerate(batches):
            os.mkdir(parts_dir := f"{staging_dir}/{uuid.uuid4().hex}")
            manifest_rows = []
            for name, rows in groupby(
                zip(batch["name"].to_pylist(), batch["content"]), itemgetter(0)
            ):
                with open(
                    part_path := f"{parts_dir}/{len(manifest_rows)}", "wb"
                ) as part_file:
                    part_file.writelines(
                        (content.as_py() or b"") + b"\n" for _, content in rows
                    )
                manifest_rows.append(
                    {
                        "name": name,
                        "task": partition_id,
                        "number": batch_index,
                        "part": part_path,
                    }
                )
            if manifest_rows:
                yield pa.RecordBatch.from_pylist(manifest_rows)

    binary_df = in_order.withColumn("content", col("content").cast("binary"))
    manifest_df = binary_df.mapInArrow(
        write_partition, "name string, task long, number long, part string"
    )
    (
        store_table(manifest_df, f"{staging}/listing")
        .repartition(spark.sparkContext.defaultParallelism, "name")
        .groupBy("name")
        .agg(
            sort_array(collect_list(struct("task", "number", "part")))["part"].alias(
                "parts"
            )
        )
        .foreach(
            lambda row: _commit_file(row["parts"], Path(f"{output_dir}/{row['name']}"))
        )
    )


def _write_through_hadoop(in_order: DataFrame, staging: str, output: str) -> None:
    spark = in_order.sparkSession
    writer = in_order.write.option(
        "mapreduce.fileoutputcommitter.algorithm.version", "2"
    )
    writer.partitionBy("name").text(
        f"{staging}/parts", compression="none", lineSep="\n"
    )

    def publish(escaped_name: str) -> None:
        parts_dir = f"{staging}/parts/name={escaped_name}"
        _publish(
            spark,
            parts_dir,
            files.list_data_files(spark, parts_dir),
            f"{output}/{unquote(escaped_name)}",
        )

    escaped_names = files.iter_partition_values(spark, f"{staging}/parts", "name")
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        for batch in batched(escaped_names, 100 * _MAX_CONCURRENT_RENAMES):
            list(pool.map(publish, batch))


def write_named_files(df: DataFrame, output: str, order_by: Sequence[str] = ()) -> None:
    """Write each row's ``content``, followed by LF, to the file ``name`` under ``output``.

    Rows with the same name are ordered by partition, then by ``order_by``. Existing files with these
    names are replaced, but only after all output has been staged.
    """
    spark = df.sparkSession
    write = (
        _write_from_tasks
        if files.get_local_path(spark, output)
        else _write_through_hadoop
    )
    with files.staging_folder(spark, output) as staging:
        write(
            df.sortWithinPartitions("name", *order_by).select("name", "content"),
            staging,
            output,
        )
