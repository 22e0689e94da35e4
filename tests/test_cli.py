"""End-to-end CLI tests on small synthetic files with hand-computed expected results."""

import csv
import io
import json
import os
from pathlib import Path

import pytest

from reelstock.cli import main
from reelstock.sources.tables import MOVIE_COLUMNS
from reelstock.streaming.catalog import HighRatedFeed
from tests.support import (
    answer,
    read_csv_rows,
    read_stored_batches,
    collect_tuples,
    write_tables,
)

FIELDS = "movie_id title cast_list director genres release_date vote_average budget revenue".split()
MOVIES = [
    dict(zip(FIELDS, values))
    for values in [
        (1, "Alpha", "Ann|Bob", "Dee", "Action|Drama", "6/9/15", "7.5", "100", "300.5"),
        (
            2,
            'Beta, the "Sequel"',
            "Ann| Cy",
            "Dee|Eli",
            "Drama",
            "12/25/24",
            "7.6",
            "100",
            "301.5",
        ),
        (3, "Gamma", "Bob |Ann", "Eli", "Comedy||Drama", "1/1/25", "8.1", "0", "2.5e9"),
        (4, "Delta\nTwo", None, None, None, "3/4/00", None, "50", "0"),
        (5, "Épsilon", "Cy|Cy", "Fay", "Action", "6/9/15", "5.0", "40", "10"),
        (6, "Zeta", "Bob", "Fay ", "Comedy", "2015-06-09", "N/A", "5", "10"),
        (7, "Eta", "Dan", "Gus", "Drama", "13/45/99", "9", "10", "-5"),
    ]
]


def write_catalog(path, movies, tail=""):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write("any,header\r\n")
        csv.DictWriter(file, MOVIE_COLUMNS).writerows(movies)
        file.write(tail)
    return path


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> list[list[str]]:
        main([str(arg) for arg in args])
        return list(csv.reader(io.StringIO(capsys.readouterr().out), delimiter="\t"))[
            1:
        ]

    return run_cli


@pytest.fixture(params=["csv", "table"])
def source(request, tmp_path):
    if request.param == "csv":
        return write_catalog(tmp_path / "movies.csv", MOVIES, tail="8,too,short\r\n")
    return f"{write_tables(tmp_path, movies=MOVIES)}/movies.parquet"


@pytest.mark.parametrize(
    ("command", "options", "ids"),
    [
        ("sort-movies", [], "215473"),
        ("sort-movies", ["--pivot", 26], "321547"),
        ("high-rated", [], "237"),
        ("high-rated", ["--threshold", 8.1], "7"),
        ("revenue-extremes", [], "53"),
    ],
)
def test_exports_write_complete_records_in_order(
    run, source, tmp_path, command, options, ids
):
    run(command, source, tmp_path / "out", *options)
    expected = [(n, *map(MOVIES[int(n) - 1].get, MOVIE_COLUMNS[1:])) for n in ids]
    assert (
        read_csv_rows(
            tmp_path / "out",
            ["any", "header"] if isinstance(source, Path) else MOVIE_COLUMNS,
        )
        == expected
    )


@pytest.mark.parametrize(
    ("command", "ids"),
    [("sort-movies", "215473"), ("high-rated", "237"), ("revenue-extremes", "53")],
)
def test_one_file_option_writes_single_named_file(
    many_tasks, run, source, tmp_path, command, ids
):
    run(command, source, tmp_path / "out" / "result.csv", "--one-file")
    with open(tmp_path / "out" / "result.csv", newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert header == (
        ["any", "header"] if isinstance(source, Path) else list(MOVIE_COLUMNS)
    )
    assert records == [
        [n, *(MOVIES[int(n) - 1].get(name) or "" for name in MOVIE_COLUMNS[1:])]
        for n in ids
    ]
    assert os.listdir(tmp_path / "out") == ["result.csv"]


def test_consolidate_orders_files_by_mtime_and_overwrites_output(spark, run, tmp_path):
    write_catalog(tmp_path / "in" / "a.csv", [], tail="8,too,short\r\n")
    header = ",".join(MOVIE_COLUMNS) + "\n"
    suffix = "," * 15 + "\n"
    run("consolidate", tmp_path / "in", tmp_path / "all.csv")
    assert (tmp_path / "all.csv").read_text() == header
    (invalid,) = spark.read.parquet(f"{tmp_path}/all.csv.quarantine").collect()
    assert (
        invalid.record == "8,too,short"
        and invalid.file_id
        and invalid.file_path.endswith("a.csv")
    )

    write_catalog(
        tmp_path / "in" / "a.csv", [{"movie_id": "007", "title": ' a"\r'}] * 2
    )
    os.utime(
        write_catalog(tmp_path / "in" / "b.csv", [{"movie_id": 9, "title": " é "}]),
        (0, 0),
    )
    run("consolidate", tmp_path / "in", tmp_path / "all.csv")
    assert (
        tmp_path / "all.csv"
    ).read_bytes().decode() == f"{header}9,,,,, é {suffix}" + f'007,,,,," a""\r"{suffix}' * 2


def test_wide_catalog_with_string_ids_preserves_all_data(run, tmp_path, caplog):
    header = ["ref", "ref", *MOVIE_COLUMNS[1:]]
    rows = [
        (f"tt{movie['movie_id']}", "extra", *map(movie.get, MOVIE_COLUMNS[1:]))
        for movie in MOVIES
    ]
    with open(tmp_path / "wide.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, delimiter=";").writerows([header, *rows, ("tt8", "1/1/24")])
    layout_options = ["--separator", ";", "--position", "revenue=22"]
    assert run("total-revenue", tmp_path / "wide.csv", *layout_options) == [
        ["2500000622", "5"]
    ]
    assert "1 records are not as wide as their header" in caplog.text
    run("sort-movies", tmp_path / "wide.csv", tmp_path / "out", *layout_options)
    assert read_csv_rows(tmp_path / "out", header, ";")[:3] == [
        rows[1],
        ("tt8", "1/1/24"),
        rows[0],
    ]
    with pytest.raises(ValueError, match="records of .*wide.csv are invalid"):
        run("all-reports", tmp_path / "wide.csv", tmp_path / "reports")


def test_page_failures_and_transcode(spark, run, tmp_path):
    (tmp_path / "ids.csv").write_text("id\n1\nx\n\n3\n-4\n3\n5\n6\n")
    run(
        "page",
        tmp_path / "ids.csv",
        tmp_path / "page",
        "--offset",
        2,
        "--block-size",
        3,
    )
    assert sorted(collect_tuples(spark.read.parquet(f"{tmp_path}/page"))) == [
        (4, 3, 1),
        (6, 3, 2),
        (7, 5, 3),
    ]

    (tmp_path / "log.csv").write_text(
        'pid,status/error\n7,404\n07,"FAIL (a,b)"\nx,404\n8\n'
    )
    run("failures", tmp_path / "log.csv", tmp_path / "summary")
    assert sorted(
        row[:2] for row in spark.read.parquet(f"{tmp_path}/summary").collect()
    ) == [(7, 2), (8, 1)]

    run("transcode", tmp_path / "log.csv", tmp_path / "tabs")
    (part,) = (tmp_path / "tabs").glob("part-*")
    assert part.read_text() == "pid\tstatus/error\n7\t404\n07\tFAIL (a,b)\nx\t404\n8\n"
    run("transcode", tmp_path / "log.csv", tmp_path / "log.tsv", "--one-file")
    assert (tmp_path / "log.tsv").read_text() == part.read_text()


def test_printed_reports(run, source):
    assert run("total-revenue", source) == [["2500000622", "5"]]
    assert [row[1:] for row in run("top-profit", source)] == [
        ['Beta, the "Sequel"', "202"],
        ["Alpha", "200"],
        ["Zeta", "5"],
        ["Épsilon", "-30"],
    ]
    assert len(run("top-profit", source, "--places", 1)) == 1
    assert run("top-people", source) == [
        ["director", "Dee", "2"],
        ["actor", "Ann", "3"],
    ]
    assert run("genre-counts", source) == [
        ["Drama", "4", "1"],
        ["Action", "2", "2"],
        ["Comedy", "2", "3"],
    ]


def test_all_reports_quarantines_invalid_records_and_overwrites_output(
    spark, run, tmp_path
):
    write_catalog(tmp_path / "in" / "a.csv", MOVIES, tail="8,too,short\r\n")
    assert ["sorted", "1", "2024-12-25", "6"] in run(
        "all-reports", tmp_path / "in", tmp_path / "out"
    )
    (invalid,) = spark.read.parquet(f"{tmp_path}/out/records/is_valid=false").collect()
    assert invalid.record == "8,too,short" and invalid.file_path.endswith("a.csv")

    write_catalog(tmp_path / "in" / "a.csv", MOVIES[:1])
    assert ["sorted", "1", "2015-06-09", "1"] in run(
        "all-reports", tmp_path / "in", tmp_path / "out"
    )
    assert not (tmp_path / "out" / "records" / "is_valid=false").exists()


def test_rejects_output_path_that_would_overwrite_input(run, source, tmp_path):
    with pytest.raises(ValueError, match="would replace the input"):
        run("high-rated", source, tmp_path)


def test_merge_upserts_last_record_from_latest_file(spark, run, source, tmp_path):
    newer_records = [
        {"movie_id": 1, "title": "second"},
        {"movie_id": 1, "title": "third"},
    ]
    write_catalog(tmp_path / "in" / "a.csv", newer_records)
    older_file = write_catalog(
        tmp_path / "in" / "b.csv", [{"movie_id": 1}, {"movie_id": 9, "title": "new"}]
    )
    os.utime(older_file, (0, 0))
    run("merge", source, tmp_path / "in", tmp_path / "out")
    merged_df = spark.read.parquet(f"{tmp_path}/out/catalog").filter("action <> 'kept'")
    assert sorted(collect_tuples(merged_df.select("title", "action"))) == [
        ("new", "inserted"),
        ("third", "replaced"),
    ]


def test_feed_ingests_each_file_once(spark, run, tmp_path):
    write_catalog(tmp_path / "in" / "a.csv", MOVIES[:2], tail="8,too,short\r\n")
    run("feed", tmp_path / "in", tmp_path / "out")
    write_catalog(tmp_path / "in" / "b.csv", MOVIES[1:])
    run("feed", tmp_path / "in", tmp_path / "out")
    feed = HighRatedFeed(spark, f"{tmp_path}/out")
    assert sorted(row.movie_id for row in feed.read().collect()) == [2, 2, 3, 7]
    assert [row.record for row in feed.read("quarantine").collect()] == ["8,too,short"]


def test_crawl_commands_share_one_folder(run, tmp_path):
    log = [
        answer(1),
        answer(2, http_status=503),
        answer(2, attempt=2),
        answer(3),
        answer(99),
    ]
    write_tables(tmp_path, fetch_log=log)
    folder = tmp_path / "crawl"
    options = ["--recorded-log", tmp_path / "fetch_log.parquet", "--batch-size", 2]
    (tmp_path / "ids.csv").write_text("id\n1\n2\nx\n")
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "more.csv").write_text('99\n1\n 3,"x\n"5"\n4\n')

    run("crawl", tmp_path / "ids.csv", folder, *options, "--max-attempts", 1)
    run("crawl-arrivals", tmp_path / "inbox", folder, *options)
    totals = [row[3:7] for row in run("retry-failed", folder, *options)]
    assert totals == [["2", "1", "0", "1"], ["2", "1", "1", "0"], ["1", "1", "0", "0"]]
    run("export", folder, tmp_path / "flat files")
    exported = {
        path.name: json.loads(path.read_bytes())
        for path in (tmp_path / "flat files").glob("*.json")
    }
    assert exported == {
        f"products_00{n}.json": read_stored_batches(folder / "products")[n]
        for n in (1, 2)
    }
    assert (
        tmp_path / "flat files" / "fail_ids.csv"
    ).read_text() == "pid,status/error\n4,404\n"
    assert (
        run("crawl", tmp_path / "inbox" / "more.csv", tmp_path / "flat files", *options)
        == []
    )
    with pytest.raises(FileExistsError):
        run("export", folder, tmp_path / "flat files")
    run("compact", folder, tmp_path / "compacted", "--batch-size", 3)
    assert [item["id"] for item in read_stored_batches(tmp_path / "compacted")[1]] == [
        1,
        3,
        2,
    ]


def test_every_listed_job_is_documented(run):
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name, _ in run("jobs") if f"`{name}`" not in job_docs] == []


def test_runs_listed_job_by_name(spark, run, sample_dir, tmp_path):
    assert "movies_top_profit" in [name for name, _ in run("jobs")]
    run("run", "movies_top_profit", sample_dir, tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 10
