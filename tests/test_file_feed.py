"""Tests for streaming ingestion of CSV files, using synthetic records."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelstock.sources.catalog import read_micro_batch, stream_file_paths
from reelstock.sources.tables import MOVIE_COLUMNS
from reelstock.streaming.catalog import HighRatedFeed
from reelstock.streaming.runner import run_available_now
from tests.support import make_df, splits_of, collect_tuples

OVERVIEW = 'two lines,\nand a "quote"'


def write_delivery(path: Path, ids: range) -> None:
    """Write a CSV file in which movies with even IDs have high ratings."""
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, MOVIE_COLUMNS)
        writer.writeheader()
        writer.writerows(
            {
                "movie_id": n,
                "vote_average": 9 - 5 * (n % 2),
                "overview": "plain" if n % 3 else OVERVIEW,
            }
            for n in ids
        )


def test_large_file_with_special_characters_in_name_is_split_across_tasks(
    spark, tmp_path
):
    write_delivery(tmp_path / "in" / "week [1] {a,b} 100%*.csv", range(3000))
    feed = HighRatedFeed(spark, f"{tmp_path}/out")
    with splits_of(spark, 20_000):
        run_available_now(
            spark, feed.job_for_files(stream_file_paths(spark, f"{tmp_path}/in"))
        )
    expected = [(n, "plain" if n % 3 else OVERVIEW) for n in range(0, 3000, 2)]
    assert (
        sorted(collect_tuples(feed.read().select("movie_id", "overview"))) == expected
    )
    assert len(feed.read().inputFiles()) > 4 and feed.read("quarantine").isEmpty()


def test_micro_batch_replay_after_crash_is_idempotent(spark, tmp_path):
    class FailingFeed(HighRatedFeed):
        def add_files(self, paths_df, batch_id):
            super().add_files(paths_df, batch_id)
            raise ConnectionError

    write_delivery(tmp_path / "in" / "a.csv", range(4))
    write_delivery(tmp_path / "in" / "b.csv", range(4, 8))
    paths_df = stream_file_paths(spark, f"{tmp_path}/in", max_files=1)
    output_dir = f"{tmp_path}/out"
    with pytest.raises(StreamingQueryException):
        run_available_now(spark, FailingFeed(spark, output_dir).job_for_files(paths_df))
    feed = HighRatedFeed(spark, output_dir)
    assert feed.read().count() == 2
    run_available_now(spark, feed.job_for_files(paths_df))
    assert sorted(row.movie_id for row in feed.read().collect()) == [0, 2, 4, 6]


def test_empty_micro_batch_returns_no_records(spark):
    assert read_micro_batch(make_df(spark, [], "path string")).isEmpty()
