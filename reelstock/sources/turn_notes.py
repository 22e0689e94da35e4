"""The response journal that tasks write during ``take_long_turn``, in a folder mounted on all nodes.

Each task attempt appends to its own file: one JSON line per response, containing the full lookup state
at that point. Lines truncated by a crash are ignored.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelstock.sources import files
from reelstock.sources.service import LOOKUP_STATE_SCHEMA


@contextmanager
def noting(folder: str) -> Iterator[Callable[[list[dict]], None]]:
    """Yield a function that appends lookups to a new journal file in ``folder``."""
    encode = json.JSONEncoder(default=datetime.isoformat, separators=(",", ":")).encode
    with open(
        f"{folder}/{uuid.uuid4().hex}.json", "x", buffering=1, encoding="ascii"
    ) as file:
        yield lambda lookups: file.write(
            "".join(f"{encode(lookup)}\n" for lookup in lookups)
        )


def _iter_journal_entries(folder: str) -> Iterator[dict]:
    for path in Path(folder).rglob("*.json"):
        with open(path, "rb") as file:
            for line in file:
                if not line.endswith(b"\n"):
                    break
                try:
                    yield json.loads(line)
                except ValueError:
                    continue


def replay_journal(lookups: dict[int, dict], folder: str) -> Iterator[dict]:
    """Update pending ``lookups`` from the journal under ``folder``, removing and yielding completed ones."""
    for entry in _iter_journal_entries(folder):
        current = lookups.get(entry["pid"])
        if current is None or len(entry["answers"]) <= len(current["answers"] or ()):
            continue
        for response in entry["answers"]:
            response["fetched_at"] = response["fetched_at"] and datetime.fromisoformat(
                response["fetched_at"]
            )
        if entry["due_at"]:
            lookups[entry["pid"]] = entry | {
                "due_at": datetime.fromisoformat(entry["due_at"])
            }
        else:
            del lookups[entry["pid"]]
            yield entry


def read_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Read every lookup state journaled under ``folder``, using ``LOOKUP_STATE_SCHEMA``."""
    reader = files.tolerant_reader(spark).option("ignoreMissingFiles", "true")
    return reader.json(folder, LOOKUP_STATE_SCHEMA, mode="DROPMALFORMED")
