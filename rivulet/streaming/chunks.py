"""Count-based state per customer on a stream of card transactions.

One stateful processor keeps, per customer, the number of transactions seen, the
cumulative amount and the amounts of the chunk being filled. On every
micro-batch it takes the customer's new rows in arrival order and emits:

- ``every_nth`` rows: on every n-th transaction, the cumulative amount and
  count (never reset);
- ``chunk`` rows: when a chunk of n transactions is full, its sum, minimum,
  maximum, amounts and last line, after which the chunk starts empty again.

An unfinished chunk stays in state and emits nothing. Rows must reach the
stream in arrival order across micro-batches, as they do from a live topic or
from files landed in arrival order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT = (
    "kind string, customer_id string, line_no long, position long, cumulative_sum long, chunk_no long, "
    "chunk_sum long, chunk_min int, chunk_max int, amounts array<int>"
)
STATE = "position long, cumulative long, pending_amounts array<int>, pending_lines array<long>"
_COLUMNS = ["kind", "customer_id", "line_no", "position", "cumulative_sum", "chunk_no", "chunk_sum", "chunk_min",
            "chunk_max", "amounts"]


def _processor(n: int):
    def process(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["received_at", "line_no"])
        position, cumulative, pending, pending_lines = (
            state.get if state.exists else (0, 0, [], [])
        )
        amounts = rows["amount"].astype("int64").to_numpy()
        lines = rows["line_no"].astype("int64").to_numpy()
        positions = position + np.arange(1, len(rows) + 1)
        sums = cumulative + np.cumsum(amounts)
        out = []
        nth = positions % n == 0
        for p, s, ln in zip(positions[nth], sums[nth], lines[nth]):
            out.append(("every_nth", key[0], int(ln), int(p), int(s), None, None, None, None, None))
        buffer = list(pending) + amounts.tolist()
        buffer_lines = list(pending_lines) + lines.tolist()
        start = position - len(pending)
        whole = len(buffer) - len(buffer) % n
        for at in range(0, whole, n):
            chunk = buffer[at : at + n]
            start += n
            out.append(("chunk", key[0], int(buffer_lines[at + n - 1]), int(start), None, int(start // n), int(sum(chunk)),
                        int(min(chunk)), int(max(chunk)), [int(a) for a in chunk]))
        buffer, buffer_lines = buffer[whole:], buffer_lines[whole:]
        state.update((int(positions[-1]), int(sums[-1]), [int(a) for a in buffer], [int(x) for x in buffer_lines]))
        if out:
            yield pd.DataFrame(out, columns=_COLUMNS)

    return process


def count_state(txns: DataFrame, n: int) -> DataFrame:
    """Every-n-th totals and full chunks of ``n`` per customer, as a stream."""
    distinct = txns.dropDuplicates(["line_no"])
    return distinct.groupBy("customer_id").applyInPandasWithState(
        _processor(n), OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout
    )
