"""Tests for readers and writers on real files. All data is synthetic, and some is deliberately malformed."""

import csv
import io
import json
import os
import re
from itertools import pairwise
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, size, spark_partition_id

from reelstock import commands
from reelstock.concurrency import run_concurrently
from reelstock.functions.delimited import field_count, extract_raw_fields
from reelstock.plans.crawl.store import parse_batch_products, find_resume_points
from reelstock.sources import batch_files, catalog, delimited, failure_log, id_list
from reelstock.sources.keyed_table import DELETED_COLUMN, KeyedTable
from reelstock.sources.records import read_record_texts, read_records, transcode
from reelstock.sources.tables import load_table
from reelstock.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    shared_folder,
    temporary_tables,
)
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    make_df,
    get_physical_plan,
    splits_of,
    read_stored_batches,
    read_table_rows,
    collect_tuples,
)

TEXT_SCHEMA = "a string, b string, c string"


def edge_case_rows() -> list[tuple]:
    rng = Random(0)
    characters = [*"a ,\t\\\n\r#'🎞\ufeff\x00\uffff", '"', "\r\n"]
    return [
        tuple(
            "".join(rng.choices(characters, k=rng.randint(0, 4))) or None
            for _ in range(3)
        )
        for _ in range(3000)
    ]


@pytest.mark.parametrize("separator", [",", "\t"])
def test_csv_round_trip_preserves_fields(spark, tmp_path, separator):
    rows = edge_case_rows()
    delimited.write_csv(make_df(spark, rows, TEXT_SCHEMA), str(tmp_path), separator)
    assert_same_rows(read_csv_rows(tmp_path, ["a", "b", "c"], separator), rows)
    assert_same_rows(
        collect_tuples(
            delimited.read_csv(spark, str(tmp_path), TEXT_SCHEMA, separator)
        ),
        rows,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_transcode_round_trip_preserves_fields(spark, tmp_path, line_end):
    header = ["a", "a", "", "b"]
    rows = [*edge_case_rows(), ("1", "5\r"), (None,), tuple("abcdef")]
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    with splits_of(spark, 7000):
        transcode(spark, f"{tmp_path}/in.csv", f"{tmp_path}/tabs", ",", "\t")
        transcode(spark, f"{tmp_path}/tabs", f"{tmp_path}/back", "\t", ",")
    assert_same_rows(read_csv_rows(tmp_path / "back", header), rows)


def test_transcode_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(ValueError, match="different headers"):
        transcode(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out", ",", "\t")


def test_file_with_multiline_fields_is_split_across_tasks(spark, tmp_path):
    rows = [
        ("head",),
        *edge_case_rows()[:400],
        ("x,y\n\n" * 500, 'a"\n' * 300),
        *[("plain", "line")] * 200,
    ]
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(rows)
        file.write('\r\n5" disk,stray quote\nlast')
    with splits_of(spark, 500):
        records = (
            read_records(spark, str(tmp_path))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    records.sort(key=lambda record: record.record_no)
    assert [tuple(record.fields) for record in records] == [
        *rows,
        ('5" disk', "stray quote"),
        ("last",),
    ]
    assert records[0].record_no == 0 and len({record.task for record in records}) > 10


@pytest.mark.parametrize("max_marks", [1_000_000, 0], ids=["broadcast", "shuffled"])
def test_record_boundaries_match_python_csv_with_arbitrary_quoting(
    spark, tmp_path, monkeypatch, max_marks
):
    monkeypatch.setattr("reelstock.sources.records.MAX_BROADCAST_MARKS", max_marks)
    monkeypatch.setattr("reelstock.sources.records._STRETCH_BITS", 2)
    rng, expected = Random(1), {}
    for file_no in range(12):
        text = "".join(
            rng.choices(
                ['"', '""', ",", "a", "\n", "\r\n"],
                [2, 1, 3, 4, 3, 1],
                k=3 * file_no**3,
            )
        )
        (tmp_path / f"{file_no}.csv").write_bytes((text := f'{text}x",x'.encode()))
        lines = text.decode().split("\n")
        reader = csv.reader(f"{line}\n" for line in lines)
        texts = (
            "\n".join(lines[start:end])
            for start, end in pairwise([0, *(reader.line_num for _ in reader)])
        )
        expected[f"{file_no}.csv"] = [
            record for text in texts if (record := text.removesuffix("\r"))
        ]
    with splits_of(spark, 700):
        records = sorted(read_record_texts(spark, str(tmp_path)).collect())
    actual = {
        name: [row for row in records if row.file_path.endswith(f"/{name}")]
        for name in expected
    }
    assert {
        name: [row.record for row in rows] for name, rows in actual.items()
    } == expected
    assert all(rows[0].record_no == 0 for rows in actual.values())


@pytest.mark.parametrize("lookalikes", [0, 3, 40])
def test_only_ambiguous_lines_are_shuffled_above_broadcast_limit(
    many_tasks, tmp_path, monkeypatch, lookalikes
):
    monkeypatch.setattr("reelstock.sources.records.MAX_BROADCAST_MARKS", 20)
    rows = [("a", "b", "c"), ("short",), ("too", "wide", "by", "one")]
    rows += [
        (str(n), "one\n\ntwo\nthree" if n % 3 == 0 else 'a "plain", field', "x")
        for n in range(150)
    ]
    rows += [(str(n), "first\nlooks,quite,whole\nlast", "y") for n in range(lookalikes)]
    with open(tmp_path / "in.csv", "w", newline="") as file:
        csv.writer(file).writerows(rows)
    with splits_of(many_tasks, 1000):
        records_df = read_records(many_tasks, str(tmp_path))
        has_shuffle_join = bool(
            re.search("SortMergeJoin|ShuffledHashJoin", get_physical_plan(records_df))
        )
        actual = sorted(records_df.collect(), key=lambda record: record.record_no)
    assert [tuple(record.fields) for record in actual] == rows
    assert actual[0].record_no == 0 and has_shuffle_join == (lookalikes > 20)


def test_commands_clean_up_materialized_ambiguous_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reelstock.sources.records.MAX_BROADCAST_MARKS", 2)
    (source := tmp_path / "in.csv").write_text(
        "header\n" + f'1,"a\nb"{"," * 19}5\n' * 3
    )
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    tables_before = set(checkpoint_dir.glob("*/*"))
    assert collect_tuples(commands.total_revenue(spark, str(source))) == [(15, 3)]
    transcode(spark, str(source), f"{tmp_path}/out.csv", ",", ";", one_file=True)
    assert (tmp_path / "out.csv").read_text() == source.read_text().replace(",", ";")
    assert set(checkpoint_dir.glob("*/*")) == tables_before


def test_file_reports_use_no_python_udfs_or_intermediate_tables(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "header\n" + f'1,"a\nb"{"," * 12}War{"," * 7}5\n' * 3
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(catalog.read_catalog(spark, str(tmp_path))),
    )
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    tables_before = set(checkpoint_dir.glob("*/*"))
    assert collect_tuples(commands.total_revenue(spark, str(tmp_path))) == [(15, 3)]
    assert collect_tuples(commands.genre_counts(spark, str(tmp_path))) == [
        ("War", 3, 1)
    ]
    assert set(checkpoint_dir.glob("*/*")) == tables_before


@pytest.mark.parametrize("separator", [",", "|"])
def test_field_count_matches_extracted_fields_with_arbitrary_quoting(spark, separator):
    rng, record_col = Random(5), col("record")
    texts = [
        "".join(rng.choices(f'a""{separator}\r', k=rng.randint(0, 12)))
        for _ in range(3000)
    ]
    records_df = make_df(
        spark,
        [(text,) for text in [*texts, f'"a\n{separator}"{separator}b']],
        "record string",
    )
    is_mismatch = field_count(record_col, separator) != size(
        extract_raw_fields(record_col, separator)
    )
    assert records_df.where(is_mismatch).collect() == []


def test_reads_very_wide_record(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id\n" + "1," * 600_000)
    assert sorted(
        collect_tuples(read_records(spark, str(tmp_path)).select(size("fields")))
    ) == [(1,), (600_001,)]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_deliveries_from_files_and_table_match_python_csv(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    valid_rows = []
    invalid_count = 0
    for delivery in read_table_rows(data_dir, "movie_files"):
        path = tmp_path / f"{delivery['file_id']}.csv"
        path.write_bytes((delivery["content"] or "").encode())
        with open(path, newline="", encoding="utf-8") as file:
            for fields in [fields for fields in csv.reader(file) if fields][1:]:
                if len(fields) == 21 and fields[0].isascii() and fields[0].isdigit():
                    valid_rows.append(tuple(field or None for field in fields))
                else:
                    invalid_count += 1
    for source in (str(tmp_path), f"{data_dir}/movie_files.parquet"):
        records_df = catalog.read_deliveries(spark, source)
        assert_same_rows(
            collect_tuples(records_df.where("is_valid").select("fields.*")), valid_rows
        )
        assert records_df.where("is_valid").count() == len(valid_rows)
        assert (
            records_df.where("NOT is_valid AND record IS NOT NULL").count()
            == invalid_count
        )


def test_very_wide_delivery_record_does_not_corrupt_other_records(spark):
    rows = [("1", *[None] * 17, *row) for row in edge_case_rows()]
    content = io.StringIO()
    csv.writer(content).writerows([["header"], ["2"] * 30_000, *rows])
    records_df = catalog.parse_deliveries(
        make_df(spark, [(1, None, content.getvalue())], "movie_files")
    )
    assert_same_rows(
        collect_tuples(records_df.where("is_valid").select("fields.*")), rows
    )


def test_id_lines_keep_file_order_across_splits(spark, tmp_path):
    first = [str(n * 7919 % 1000) for n in range(1000)]
    second = ["id", "", " 5,x"]
    (tmp_path / "a.csv").write_text("\n".join(["42", *first]))
    (tmp_path / "b.csv").write_text("\r\n".join(["id", *second]))
    with splits_of(spark, 500):
        lines = sorted(collect_tuples(id_list.read_id_lines(spark, str(tmp_path))))
    assert lines == list(enumerate([*first, *second], 1))


def test_missing_id_list_raises_but_missing_failure_log_is_empty(spark, tmp_path):
    with pytest.raises(AnalysisException):
        id_list.read_id_lines(spark, f"{tmp_path}/none.csv")
    assert failure_log.read_failure_log(spark, f"{tmp_path}/none.csv").isEmpty()


def test_append_failures_is_idempotent_per_run_and_skips_empty_input(spark, tmp_path):
    path = tmp_path / "failures"
    failures_df = make_df(
        spark, [(4, "404"), (6, "FAIL (Timeout)")], "pid bigint, status string"
    )
    failure_log.append_failures(failures_df.limit(0), str(path), 1)
    assert not path.exists()
    for run_id in (2, 2, 3):
        failure_log.append_failures(failures_df, str(path), run_id)
    assert_same_rows(
        read_csv_rows(path, ["pid", "status/error"]),
        [("4", "404"), ("6", "FAIL (Timeout)")] * 2,
    )


def test_each_batch_is_one_json_array_in_slot_order(many_tasks, awkward_dir, tmp_path):
    products_df = load_table(many_tasks, awkward_dir, "stored_products")
    batch_files.write_batches(products_df.repartition(5, "id"), str(tmp_path))
    expected = {}
    for row in read_table_rows(awkward_dir, "stored_products"):
        del row["slot"]
        expected.setdefault(row.pop("batch"), []).append(row)
    assert read_stored_batches(tmp_path) == expected
    assert "🎁" in next((tmp_path / "batch=3").glob("part-*")).read_text(
        encoding="utf-8"
    )


def test_flat_batch_reader_tolerates_malformed_files(spark, tmp_path):
    contents = {
        "products_001.json": json.dumps([{"id": 5}, None, {"id": None}], indent=2),
        "products_002.json": '[{"id":6},{"id"',
        "products_2 copy+.json": '[{"id":"7"}]',
        "notes.json": '[{"id":8}]',
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    raw_files_df = batch_files.read_flat_files(spark, str(tmp_path))
    assert {row.file_name for row in raw_files_df.collect()} == set(contents) - {
        "notes.json"
    }
    assert sorted(
        collect_tuples(parse_batch_products(raw_files_df).select("id", "batch"))
    ) == [(5, 1), (7, None)]
    assert [
        row.batch for row in batch_files.unreadable_batches(raw_files_df).collect()
    ] == [2]
    assert collect_tuples(find_resume_points(raw_files_df).drop("folder")) == [
        (1, 1, 3, "products_001.json")
    ]


def test_large_json_arrays_are_split_and_malformed_files_are_skipped_entirely(
    spark, tmp_path
):
    names = ["}", '"}', "\\", '\\"},{"id":0}', "[{", "]", "🎁\n"]
    items = [
        {"id": n, "name": names[n % 7], "more": [{"id": -1}, {}]} for n in range(120)
    ]
    for index, non_object in {
        0: None,
        9: 3,
        10: "}]",
        50: [{"id": -2}],
        119: None,
    }.items():
        items[index] = non_object
    compact = json.dumps(items, separators=(",", ":"), ensure_ascii=False)
    indented = json.dumps(items, indent=1)
    valid = [compact, f" {indented}\n", json.dumps(items[:3]), f"[{' ' * 5000}]"]
    malformed = [
        compact[:-1],
        compact[:4000],
        compact + "}",
        compact * 2,
        f'{{"all":{compact}}}\n',
    ]
    malformed += [
        compact.replace(',{"id":70,', bad_json)
        for bad_json in ('{"id":70,', ',,{"id":70,', ',{"id:70,', ",{id:70,")
    ]
    for file_no, content in enumerate([*valid, *malformed], 1):
        (tmp_path / f"products_{file_no}.json").write_text(content, encoding="utf-8")
    assert "parquet" not in get_physical_plan(
        batch_files.read_flat_files(spark, str(tmp_path))
    )
    with splits_of(spark, 3000):
        raw_files_df = materialize(
            batch_files.read_flat_files(spark, str(tmp_path)), "pieces"
        )
    assert raw_files_df.where("file_name = 'products_1.json'").count() > 100

    items_df = batch_files.explode_batch_items(
        batch_files.filter_batch_files(raw_files_df)
    ).select("batch", "slot", "id", "name")
    assert sorted(collect_tuples(items_df)) == [
        (
            batch,
            slot,
            *((item["id"], item["name"]) if isinstance(item, dict) else (None, None)),
        )
        for batch, content in enumerate(valid, 1)
        for slot, item in enumerate(json.loads(content), 1)
    ]
    assert sorted(
        row.batch for row in batch_files.unreadable_batches(raw_files_df).collect()
    ) == [*range(5, 14)]
    resume_points_df = find_resume_points(
        raw_files_df.where("file_name < 'products_3'")
    ).drop("folder")
    assert collect_tuples(resume_points_df) == [(2, 2, 120, "products_002.json")]


def test_keyed_table_handles_replays_deletes_late_rows_and_snapshots(spark, tmp_path):
    schema = "key string, seen int"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], ["seen"], snapshot_every=2
    )

    def upsert(version: int, *changes: tuple) -> list[tuple]:
        table.upsert(
            make_df(spark, changes, f"{schema}, {DELETED_COLUMN} boolean"), version
        )
        return sorted(collect_tuples(table.read()))

    assert table.read().isEmpty() and table.next_version() == 0
    assert upsert(0, ("a", 5, False), ("b", 5, False)) == [("a", 5), ("b", 5)]
    assert upsert(1, ("a", 7, True)) == [("b", 5)]
    assert upsert(2, ("x", 1, False)) == [("b", 5), ("x", 1)]
    assert upsert(2, ("c", 1, False)) == [("b", 5), ("c", 1)]
    assert upsert(3, ("a", 6, False), ("b", 4, True)) == [("b", 5), ("c", 1)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "snapshot=2",
        "changes=3",
    }
    assert upsert(4, ("a", 8, False)) == [("a", 8), ("b", 5), ("c", 1)]
    assert collect_tuples(table.read(before=2)) == [("b", 5)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_tables_deletes_only_its_own_tables_on_exit(spark):
    outer_df = materialize(spark.range(3), "kept")
    with temporary_tables(spark) as folder:
        (temp_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "passing")
        )
        assert all(folder in path for path in temp_df.inputFiles())
    assert not os.path.exists(folder) and outer_df.count() == 3


def test_local_folder_fallback_requires_local_master():
    def make_fake_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert shared_folder(make_fake_session("local[8]")).startswith("file:")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(make_fake_session("yarn"))
