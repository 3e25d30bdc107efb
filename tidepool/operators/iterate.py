"""Bounded iteration: repeat a step on each row until a condition holds.

Each round splits the working set into finished rows and rows that take one
more step. The input is checkpointed before the first round, so its sources
are read once. The loop is bounded: if rows remain after ``max_rounds`` the job
fails rather than running for ever. Every ``checkpoint_every`` rounds the
working set is checkpointed to the session's reliable checkpoint folder, so
the plan (lineage) stays short and a lost executor does not replay the loop.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root


class IterationNotConverged(RuntimeError):
    """Rows were still unfinished when the round limit was reached."""


def iterate_until(
    df: DataFrame,
    *,
    step: Mapping[str, Column],
    until: Column,
    max_rounds: int,
    counter: str = "steps",
    checkpoint_every: int = 4,
) -> DataFrame:
    """Apply ``step`` (column -> new value) to rows until ``until`` holds; count the steps taken.

    Returns every row with its final values and ``counter``. Raises
    :class:`IterationNotConverged` if rows are unfinished after ``max_rounds``.
    """
    checkpoint_root(df.sparkSession)
    current = df.withColumn(counter, F.lit(0).cast("long")).checkpoint()
    finished: list[DataFrame] = []
    for round_no in range(max_rounds + 1):
        finished.append(current.where(until))
        active = current.where(~until)
        if active.isEmpty():
            break
        if round_no == max_rounds:
            raise IterationNotConverged(f"rows still unfinished after {max_rounds} rounds")
        current = active.withColumns({**step, counter: F.col(counter) + 1})
        if (round_no + 1) % checkpoint_every == 0:
            current = current.checkpoint(eager=True)
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out
