"""Landed response batches resolved as they stream in.

Keyed by batch (cityid, kind, batch_no), a small per-batch state decides when a
batch is released: at once when its first attempt is clean, or when the second
attempt of a flagged batch lands (even if it came first). Released batches keep
only a flag in state, so repeated landed rows are ignored and no batch is
released twice; the file sink and the checkpoint make the output exactly-once.

Rows may land up to ``DISORDER_DAYS`` out of the order in which they were received;
later ones are dropped. A released batch is forgotten once its copies would be
that late, so state holds the batches of a few days and those still owed a retry.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from turnout.functions.jsonbody import RETRY_MARKER
from turnout.streaming.schemas import API_RESPONSES_SCHEMA

# Ship this module's Python functions with the tasks by value, so that Python
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = "cityid int, kind string, batch_no int, attempt int, bodies array<string>"
DISORDER_DAYS = 7
STATE_SCHEMA = "released boolean, flagged boolean, seen_first boolean, second array<string>"


def _release(
    key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    cityid, kind, batch_no = key
    if state.exists:
        released, flagged, seen_first, second = state.get
    else:
        released, flagged, seen_first, second = False, False, False, None
    out = []
    rows = pd.concat(list(pdfs), ignore_index=True).sort_values(["attempt", "received_at"])
    if not released:
        for attempt, bodies in zip(rows["attempt"], rows["bodies"]):
            if released:
                break
            bodies = list(bodies)
            if attempt == 1 and not seen_first:
                seen_first = True
                flagged = any(RETRY_MARKER in b for b in bodies if b is not None)
                if not flagged:
                    out.append((1, bodies))
                    released = True
                elif second is not None:
                    out.append((2, list(second)))
                    released = True
            elif attempt == 2:
                if seen_first and flagged:
                    out.append((2, bodies))
                    released = True
                elif second is None:
                    second = bodies
    state.update((released, flagged, seen_first, None if released else second))
    newest = rows["received_at"].max()
    if released and not pd.isna(newest):
        state.setTimeoutTimestamp(int((newest + pd.Timedelta(days=DISORDER_DAYS)).timestamp() * 1000))
    yield pd.DataFrame(
        {
            "cityid": [cityid] * len(out),
            "kind": [kind] * len(out),
            "batch_no": [batch_no] * len(out),
            "attempt": [a for a, _ in out],
            "bodies": [b for _, b in out],
        }
    )


def start_resolved_responses_stream(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    checkpoint_path: str,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    source = (
        spark.readStream.schema(API_RESPONSES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_path)
    )
    in_time = source.withWatermark("received_at", f"{DISORDER_DAYS} days")
    resolved = in_time.groupBy("cityid", "kind", "batch_no").applyInPandasWithState(
        _release, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    return (
        resolved.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
