"""Tests for named output files: ordering, Hadoop file systems and crash recovery. All data is synthetic."""

import json
import os

import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    raise_error,
    spark_partition_id,
    when,
)

from reelstock.sources import files
from reelstock.sources.batch_files import read_flat_files
from reelstock.sources.crawl_folder import CrawlFolder
from reelstock.sources.flat_export import export_flat_files
from reelstock.sources.named_files import (
    concat_part_files,
    write_named_files,
    write_single_file,
)
from tests.support import make_df, splits_of

BATCHES = {1: [1, 2], 2: list(range(3, 60)), 1000: [60]}


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Mount ``tmp_path`` at a ViewFs URI that only Hadoop can open."""
    mount_table = f"table{abs(hash(tmp_path))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def crawl(spark, mounted) -> CrawlFolder:
    folder = CrawlFolder(spark, f"{mounted}/crawl")
    rows = [
        (batch, slot, pid)
        for batch, ids in BATCHES.items()
        for slot, pid in enumerate(ids)
    ]
    folder.inherit(
        make_df(spark, rows, "stored_products"),
        make_df(spark, [("07", "FAIL (a,b)")], "failure_log"),
    )
    return folder


def read_exported_batches(export_dir) -> dict:
    return {
        int(file.stem[9:]): [product["id"] for product in json.loads(file.read_bytes())]
        for file in export_dir.glob("*.json")
    }


def test_partitions_are_sorted_in_parallel_and_concatenated_in_order(
    many_tasks, tmp_path, mounted
):
    lines_df = (
        many_tasks.range(5000)
        .orderBy(desc("id"))
        .select(concat_ws(" ", "id", spark_partition_id()))
    )
    for path in (
        f"{mounted}/out/a file.txt",
        f"{tmp_path}/out/a file.txt",
        f"{mounted}/out/a file.txt",
    ):
        write_single_file(lines_df, path, header=path)
        header, *data_lines = files.read_text(
            many_tasks, f"{tmp_path}/out/a file.txt"
        ).splitlines()
        ids, partition_ids = zip(*map(str.split, data_lines))
        assert (
            header == path
            and list(map(int, ids)) == list(range(5000))[::-1]
            and len(set(partition_ids)) > 4
        )
    assert [
        name for name in os.listdir(tmp_path / "out") if not name.endswith(".crc")
    ] == ["a file.txt"]


def test_uses_native_concat_when_file_system_supports_it(spark, tmp_path):
    fs = spark._jvm.org.apache.hadoop.fs.RawLocalFileSystem()
    root = files.resolve_hadoop_path(spark, "file:///")[1]
    fs.initialize(root.toUri(), spark._jsc.hadoopConfiguration())
    assert fs.hasPathCapability(root, "fs.capability.paths.concat")
    for name, text in {
        "part-100000": "c",
        "part-00001": "a",
        "part-00002": "",
        "part-99999": "b",
    }.items():
        (tmp_path / name).write_text(text)
    concat_part_files(
        spark, fs, files.list_data_files(spark, str(tmp_path)), f"{tmp_path}/whole"
    )
    assert (tmp_path / "whole").read_text() == "abc"


def test_write_preserves_existing_file_on_failure_and_rejects_directory_target(
    spark, tmp_path
):
    (tmp_path / "result.csv").write_text("earlier")
    lines_df = spark.range(100).select(
        when(col("id") < 99, "line").otherwise(raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        write_single_file(lines_df, f"{tmp_path}/result.csv")
    assert (tmp_path / "result.csv").read_text() == "earlier"
    (tmp_path / "folder").mkdir()
    with pytest.raises(IsADirectoryError):
        write_single_file(lines_df.limit(0), f"{tmp_path}/folder")


def test_crashed_export_leaves_no_partial_files_and_can_be_retried(
    spark, crawl, tmp_path, mounted, monkeypatch
):
    def fail_on_second_batch(spark, source, target, replace_file=files.replace_file):
        if target.endswith("002.json"):
            raise ConnectionError
        replace_file(spark, source, target)

    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(files, "replace_file", fail_on_second_batch)
        export_flat_files(crawl, f"{mounted}/flat")
    assert all(
        BATCHES[batch] == ids
        for batch, ids in read_exported_batches(tmp_path / "flat").items()
    )
    with pytest.raises(ValueError, match="did not finish"):
        CrawlFolder(spark, f"{mounted}/flat").inherit_flat_files()
    with pytest.raises(FileExistsError):
        export_flat_files(CrawlFolder(spark, f"{mounted}/another"), f"{mounted}/flat")

    export_flat_files(crawl, f"{mounted}/flat")
    assert read_exported_batches(tmp_path / "flat") == BATCHES and not list(
        tmp_path.glob("flat/_*")
    )
    assert (
        tmp_path / "flat" / "fail_ids.csv"
    ).read_text() == 'pid,status/error\n7,"FAIL (a,b)"\n'


def test_export_reassembles_oversized_batch_and_skips_corrupt_batch(
    many_tasks, crawl, tmp_path
):
    next(tmp_path.glob("crawl/products/*/batch=1/part-*")).write_text("[{")
    with splits_of(many_tasks, 1000):
        export_flat_files(
            CrawlFolder(many_tasks, f"{tmp_path}/crawl"), f"{tmp_path}/flat"
        )
    assert read_exported_batches(tmp_path / "flat") == {
        2: BATCHES[2],
        1000: BATCHES[1000],
    }


def test_small_files_are_committed_on_executors_and_read_in_few_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        files, "replace_file", lambda *_: pytest.fail("Renamed outside the tasks.")
    )
    cores = spark.sparkContext.defaultParallelism
    files_df = spark.range(50 * cores).selectExpr(
        "id || '/products_1.json' AS name", "'[' || id || ']' AS content"
    )
    write_named_files(files_df, str(tmp_path))
    with splits_of(spark, 16 << 20):
        loaded_df = read_flat_files(spark, f"{tmp_path}/*")
        assert loaded_df.rdd.getNumPartitions() <= 2 * cores
    assert sorted(row.content for row in loaded_df.collect()) == sorted(
        f"[{n}]\n" for n in range(50 * cores)
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None and not list(
        tmp_path.glob("_*")
    )


def test_executors_concatenate_parts_in_order_and_overwrite_checksummed_file(
    spark, tmp_path
):
    files.write_text(spark, path := f"{tmp_path}/a b/é%.txt", "earlier")
    lines_df = spark.range(0, 600, numPartitions=3).selectExpr(
        "'é%.txt' AS name", "-id AS place", "'é' || id AS content"
    )
    write_named_files(lines_df, f"{tmp_path}/a b", ["place"])
    expected = [f"é{start + 199 - n}" for start in (0, 200, 400) for n in range(200)]
    assert [row.value for row in spark.read.text(path).collect()] == expected
