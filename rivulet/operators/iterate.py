"""Bulk iteration: feed rows back through a step until a condition holds.

Each round applies ``step`` to the rows still running; rows that satisfy
``done`` leave with the number of rounds they took. The running rows are
checkpointed every round, so the plan stays one round deep however many rounds
run. ``max_rounds`` bounds the loop for rows that would never finish; they come
back with ``finished`` false.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import ensure_checkpoint_dir


def iterate_until(
    seeds: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    done: Callable[[], Column],
    max_rounds: int,
    trace: bool = False,
) -> DataFrame:
    """Run ``step`` on the rows of ``seeds`` until ``done()`` holds for each.

    Returns the final rows with ``rounds`` and ``finished``; with ``trace`` it
    returns every intermediate row instead, tagged with its ``round``."""
    ensure_checkpoint_dir(seeds.sparkSession)
    running = seeds
    outputs = []
    for round_no in range(1, max_rounds + 1):
        stepped = step(running).checkpoint(eager=True)
        tagged = stepped.withColumn("rounds", F.lit(round_no))
        if trace:
            outputs.append(tagged.withColumnRenamed("rounds", "round"))
        else:
            outputs.append(tagged.where(done()).withColumn("finished", F.lit(True)))
        running = stepped.where(~done())
        if running.isEmpty():
            break
    else:
        if not trace:
            outputs.append(running.withColumn("rounds", F.lit(max_rounds)).withColumn("finished", F.lit(False)))
    result = outputs[0]
    for frame in outputs[1:]:
        result = result.unionByName(frame)
    return result
