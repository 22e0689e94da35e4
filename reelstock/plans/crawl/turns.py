"""Fetch a block of IDs in checkpointed rounds, with a persistent retry queue.

Each round processes the next chunk of new IDs together with the queue. It requests the new IDs and any
retries that become due meanwhile, without waiting for the rest. A single write then commits both the
completed lookups and the updated queue, including all due times and responses so far. A crash therefore
loses at most one round of requests.

A round waits for retries to become due only when no new IDs remain or the retry backlog is too large.

Each round is a Spark job, whose overhead exceeds the time a fast service needs for one chunk. When tasks
can journal responses themselves, a large run therefore uses *long*, multi-chunk rounds after the first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    from_json,
    lit,
    max_by,
    size,
    struct,
)

from reelstock.operators.batching import count_chunks, read_piece, write_id_chunks
from reelstock.sources import files
from reelstock.sources.service import (
    RESPONSE_TYPE,
    LOOKUP_STATE_SCHEMA,
    JournalConfig,
    JournalingService,
    DeferredRetryService,
    ProductService,
)
from reelstock.sources.tables import empty_table
from reelstock.sources.turn_notes import read_journal

MAX_WAITING = 10_000

_CHUNKS_PER_COUNT = 8
_SMALL_RUN_CHUNKS = 4
_CHUNKS_PER_LONG_ROUND = 256


def plan_rounds(
    spark: SparkSession,
    path: str,
    service: ProductService,
    id_count: int,
    chunk_size: int,
) -> tuple[int, int]:
    """Return ``(rounds with new IDs, chunks per round after the first)`` for the run at ``path``."""
    num_chunks = max(1, count_chunks(id_count, chunk_size))
    if (
        num_chunks > _SMALL_RUN_CHUNKS
        and isinstance(service, JournalingService)
        and files.get_local_path(spark, path)
    ):
        return (
            1 + count_chunks(num_chunks - 1, _CHUNKS_PER_LONG_ROUND),
            _CHUNKS_PER_LONG_ROUND,
        )
    return num_chunks, 1


def _queue_to_lookups(rows: DataFrame) -> DataFrame:
    """Convert retry queue entries to lookups, with a placeholder response per attempt made externally."""
    responses = array_repeat(
        from_json(lit("{}"), RESPONSE_TYPE), col("next_attempt") - 1
    )
    return rows.select("pid", responses.alias("answers"), "due_at")


def _run_round(
    service: ProductService,
    lookups: DataFrame,
    max_attempts: int,
    wait_for_retries: bool,
) -> DataFrame:
    if isinstance(service, DeferredRetryService):
        return service.take_turn(lookups, max_attempts, wait_for_retries)
    results = service.request(lookups.select("pid"), max_attempts)
    return results.withColumn("due_at", lit(None).cast("timestamp_ntz"))


@dataclass(frozen=True)
class CrawlRounds:
    """The rounds of one run, checkpointed as ``chunk=C/turn=T``. Only a chunk's first round has new IDs.

    If ``span`` exceeds 1, each C after the first covers ``span`` chunks and is processed in long rounds.
    """

    spark: SparkSession
    path: str
    chunks: int = 1
    span: int = 1

    def deal(self, ids: DataFrame, chunk_size: int) -> None:
        """Write the new IDs in chunks, unless they all fit in the first round."""
        if self.chunks > 1:
            write_id_chunks(
                ids,
                chunk_size * self.span,
                f"{self.path}/chunks",
                first_size=chunk_size,
            )

    def has_begun(self) -> bool:
        """Return whether the first round has been committed."""
        return files.is_committed(self.spark, self._folder(1, 0))

    def waiting(self) -> DataFrame:
        """Return the retry queue from the last committed round, updated with responses journaled since."""
        committed_rounds = self._saved()
        is_pending = col("due_at").isNotNull()
        queue = self._read(committed_rounds[-1:]).filter(is_pending)
        if not files.exists(
            self.spark, journal_path := self._notes(len(committed_rounds) + 1)
        ):
            return queue
        latest = max_by(struct(*queue.columns), size("answers")).alias("latest")
        states = queue.unionByName(read_journal(self.spark, journal_path))
        return states.groupBy("pid").agg(latest).select("latest.*").filter(is_pending)

    def take_all(
        self,
        service: ProductService,
        max_attempts: int,
        ids: DataFrame | None,
        queue: DataFrame | None,
    ) -> DataFrame:
        """Resume after the last committed round, run all lookups to completion and return them.

        The new ``ids`` and any externally stored retry ``queue`` are needed only for the first round.
        """
        rounds = self._saved()
        while True:
            chunk, round_index = rounds[-1] if rounds else (0, 0)
            lookups = self._read(rounds[-1:]).filter(col("due_at").isNotNull())
            if not rounds and queue is not None:
                lookups = _queue_to_lookups(queue)
            if wait_for_retries := self._must_wait(chunk, lookups):
                rounds.append((chunk, round_index + 1))
            elif chunk < self.chunks:
                rounds.append((chunk + 1, 0))
                new_ids = (
                    read_piece(self.spark, f"{self.path}/chunks", chunk + 1)
                    if self.chunks > 1
                    else ids
                )
                lookups = lookups.unionByName(new_ids, allowMissingColumns=True)
            else:
                return self._read(rounds).filter(col("due_at").isNull())
            self._take_last(rounds, service, lookups, max_attempts, wait_for_retries)

    def _take_last(
        self,
        rounds: list[tuple[int, int]],
        service: ProductService,
        lookups: DataFrame,
        max_attempts: int,
        wait_for_retries: bool,
    ) -> None:
        (chunk, round_index), journal_path = rounds[-1], self._notes(len(rounds))
        is_long_round = (
            self.span > 1 and chunk > 1 and isinstance(service, JournalingService)
        )
        if is_long_round and (
            local_journal_path := files.get_local_path(self.spark, journal_path)
        ):
            with files.folder_until_done(self.spark, journal_path) as work_dir:
                journal = JournalConfig(
                    local_journal_path,
                    files.get_local_path(self.spark, work_dir),
                    MAX_WAITING,
                )
                wait_for_retries = wait_for_retries or chunk == self.chunks
                results = service.take_long_turn(
                    lookups, max_attempts, wait_for_retries, journal
                )
                files.writer_with_commit_marker(results).parquet(
                    self._folder(chunk, round_index)
                )
        else:
            results = _run_round(service, lookups, max_attempts, wait_for_retries)
            files.writer_with_commit_marker(results).parquet(
                self._folder(chunk, round_index)
            )

    def _notes(self, number: int) -> str:
        return f"{self.path}/notes/{number}"

    def _must_wait(self, chunk: int, pending_retries: DataFrame) -> bool:
        if chunk == self.chunks:
            return not pending_retries.isEmpty()
        return (
            chunk > 0
            and chunk % _CHUNKS_PER_COUNT == 0
            and pending_retries.count() > MAX_WAITING
        )

    def _folder(self, chunk: int, round_index: int) -> str:
        return f"{self.path}/chunk={chunk}/turn={round_index}"

    def _saved(self) -> list[tuple[int, int]]:
        return [
            (chunk, round_index)
            for chunk in files.list_partition_numbers(self.spark, self.path, "chunk")
            for round_index in files.list_partition_numbers(
                self.spark, f"{self.path}/chunk={chunk}", "turn"
            )
            if files.is_committed(self.spark, self._folder(chunk, round_index))
        ]

    def _read(self, rounds: list[tuple[int, int]]) -> DataFrame:
        if not rounds:
            return empty_table(self.spark, LOOKUP_STATE_SCHEMA)
        return self.spark.read.schema(LOOKUP_STATE_SCHEMA).parquet(
            *(self._folder(*round_key) for round_key in rounds)
        )
