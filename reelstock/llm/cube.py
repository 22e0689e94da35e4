"""Balanced sampling with the cube method.

Implements Deville and Tillé, "Efficient balanced sampling: the cube method" (Biometrika 2004). In the
flight phase, inclusion probabilities follow an unbiased random walk in the null space of two
constraints, the expected number of units and their expected total size, until at most two units
are undecided. As in Chauvet's stratified variant (Survey Methodology 2009), each block runs its own
flight phase and the undecided units are pooled, so a stratum of any size shrinks 128-fold per level.
The final flight phase stops at 16 units, and the landing phase evaluates all of their roundings.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count_if, floor, lit, pmod, xxhash64

from reelstock.workspace import materialize_with_metrics

BLOCK_UNITS = 256
LANDING_UNITS = 16
_LANDING_SLACK = 0.01
_TOLERANCE = 1e-9


def _null_direction(sizes: np.ndarray) -> np.ndarray | None:
    """Return the null-space direction that moves the first unit most, or else the second, or else None."""
    centred = sizes - sizes.mean()
    sum_squares = centred @ centred or 1.0
    for pivot in range(min(2, len(sizes))):
        direction = centred * (-centred[pivot] / sum_squares) - 1 / len(sizes)
        direction[pivot] += 1
        if direction[pivot] > _TOLERANCE:
            return direction
    return None


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    max_undecided: int = 0,
) -> np.ndarray:
    """Round ``probs`` to 0 or 1 at random, leaving up to two, or ``max_undecided``, fractional.

    Each probability's expected value and both totals are preserved. Earlier units are decided first,
    so sort by descending size to leave the small ones for the landing phase.
    """
    probs = probs.copy()
    while (
        len(active := np.flatnonzero((probs > _TOLERANCE) & (probs < 1 - _TOLERANCE)))
        > max_undecided
    ):
        if (direction := _null_direction(sizes[active])) is None:
            break
        current = probs[active]
        magnitude = np.abs(direction)
        headroom = np.where(direction > 0, 1 - current, current)
        forward = 1 / (magnitude / headroom).max()
        backward = 1 / (magnitude / (1 - headroom)).max()
        step = forward if rng.random() * (forward + backward) < backward else -backward
        probs[active] = current + step * direction
    rounded = probs.round()
    rounded[active] = probs[active]
    return rounded


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator | None = None
) -> np.ndarray:
    """Round the few undecided ``probs`` by sampling from the roundings that best preserve both totals.

    Eligible roundings have a count error below two and a size error of at most 1% of the expected
    undecided size, or else the smallest achievable. Each is weighted by its probability under
    independent draws. Balance takes priority over unbiasedness: a unit too large for any balanced
    rounding is never selected, regardless of its inclusion probability.
    """
    active = np.flatnonzero(probs % 1)
    # One row per rounding, indexed by a bitmask of selected units: count error, size error, log probability.
    outcomes = np.zeros((1, 3))
    for prob, size in zip(probs[active], sizes[active]):
        down, up = (
            [delta, delta * size, np.log1p(-abs(delta))] for delta in (-prob, 1 - prob)
        )
        outcomes = np.concatenate([outcomes + down, outcomes + up])
    errors = np.where(abs(outcomes[:, 0]) < 2 - 1e-6, abs(outcomes[:, 1]), np.inf)
    (balanced,) = (
        errors
        <= max(errors.min(), _LANDING_SLACK * probs[active] @ sizes[active]) + 1e-6
    ).nonzero()
    noise = np.random.default_rng(rng).gumbel(size=len(balanced))
    rounded = probs.copy()
    rounded[active] = (
        balanced[np.argmax(outcomes[balanced, 2] + noise)] >> np.arange(len(active)) & 1
    )
    return rounded


def balanced_sample(
    units: DataFrame, seed: int = 0, block_units: int = BLOCK_UNITS
) -> DataFrame:
    """Return ``units`` with each ``chance`` rounded to 0 or 1, balanced within each ``stratum``.

    ``units`` has a unique ``doc_id``, a ``size``, and its stratum's row count in ``members``. In each
    stratum, the sampled count is within two of its expectation, and the sampled size within half of
    one unit's size. The sample depends only on ``seed`` and the rows, not on their partitioning.
    """
    if block_units < 4:
        raise ValueError(
            "A block must hold at least 4 units, since it may leave 2 undecided."
        )

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("doc_id", "ascending")])
        sizes = block["size"].to_numpy().astype(float)
        num_blocks = block["_blocks"][0].as_py()
        rng = np.random.default_rng(
            [seed % 2**64, num_blocks, block["doc_id"][0].as_py() % 2**64]
        )
        probs = run_flight_phase(
            block["chance"].to_numpy(),
            sizes,
            rng,
            LANDING_UNITS if num_blocks == 1 else 0,
        )
        if num_blocks == 1:
            probs = run_landing_phase(probs, sizes, rng)
        return block.set_column(block.column_names.index("chance"), "chance", [probs])

    is_undecided = col("chance") % 1 != 0
    num_blocks = ceil(col("members") / block_units)
    next_level_columns = {
        "_blocks": ceil(col("_blocks") / (block_units // 2)),
        "_block": floor(col("_block") / (block_units // 2)),
    }
    decided_dfs = [units.filter(~is_undecided)]
    pending = units.withColumns(
        {
            "_blocks": num_blocks,
            "_block": pmod(xxhash64("doc_id", lit(seed)), num_blocks),
        }
    )
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in pending.dtypes)
    while True:
        level_df = (
            pending.filter(is_undecided)
            .groupBy("stratum", "_block")
            .applyInArrow(sample_block, schema)
        )
        level_df, metrics = materialize_with_metrics(
            level_df, "cube-level", undecided=count_if(is_undecided)
        )
        decided_dfs.append(level_df.filter(~is_undecided).select(units.columns))
        if not metrics["undecided"]:
            return reduce(DataFrame.unionByName, decided_dfs)
        pending = level_df.withColumns(next_level_columns)
