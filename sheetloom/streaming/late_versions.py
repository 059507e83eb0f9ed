"""Flag late versions as drops stream in.

A drop is *late* when a drop of the same path with a strictly greater
``modified`` had arrived strictly before it (smaller ``received_at``); its
``newer_drop_id`` is the one among those with the greatest ``modified``
(ties: smaller id).  This is the batch ``operators.versions.late_drops``, in the
same two steps, so that a path with a large share of all drops is spread over
its days:

* A stateful streaming operator keyed by path and day of arrival compares a drop
  with those that arrived earlier on its day.  A drop whose result changes,
  because an older arrival shows up later, is emitted again.
* Reading the result adds the newest version of all earlier days of the path, a
  running maximum over one row for each day.

State stays bounded by a watermark on ``received_at``: for each path and day it
holds the newest version among the drops behind the watermark, and the drops
received within the watermark delay with the result last emitted for each.  A
drop that arrives behind the watermark is still processed and emitted, with
``beyond_watermark`` set, because that newest version may have arrived after it
on the same day; those rows can be rechecked with the batch job.

Each micro-batch's rows are added to a log, where a replayed batch replaces its own
rows; of a drop that was emitted again the last row counts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sheetloom.streaming.drops_stream import log_batches, read_log

DAY_US = 86_400_000_000

STATUS_SCHEMA = (
    "drop_id bigint, path string, day bigint, modified_us bigint, newer_drop_id bigint, newer_modified_us bigint, "
    "lag_seconds bigint, beyond_watermark boolean"
)

STATE_SCHEMA = (
    "best_modified bigint, best_id bigint, "
    "buf_received array<bigint>, buf_modified array<bigint>, buf_id array<bigint>, buf_newer array<bigint>"
)


def _newer(candidate, best):
    """The newer of two versions ``(modified, drop_id)``: greater modified, then smaller id."""
    if best is None:
        return candidate
    if candidate[0] > best[0] or (candidate[0] == best[0] and candidate[1] < best[1]):
        return candidate
    return best


def _track(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    path, day = key
    watermark_us = state.getCurrentWatermarkMs() * 1000
    summary, entries = None, []
    if state.exists:
        best_modified, best_id, *buffered = state.get
        summary = None if best_modified is None else (best_modified, best_id)
        # Buffered drops carry the newer drop last emitted for them, if any.
        entries = [{"rec": r, "mod": m, "id": i, "old": newer, "new": False} for r, m, i, newer in zip(*buffered)]
    for pdf in batches:
        for r, m, i in zip(pdf["received_us"], pdf["modified_us"], pdf["drop_id"]):
            entries.append({"rec": int(r), "mod": int(m), "id": int(i), "old": None, "new": True})
    entries.sort(key=lambda e: e["rec"])

    out, running = [], summary
    for received, arrived in groupby(entries, key=lambda e: e["rec"]):
        together = list(arrived)
        for e in together:
            newer = running if running is not None and running[0] > e["mod"] else (None, None)
            if e["new"] or newer[1] != e["old"]:
                # Whole seconds from modified to arrival, rounded down.
                lag = (received - e["mod"]) // 1_000_000
                out.append((e["id"], path, day, e["mod"], newer[1], newer[0], lag, e["new"] and received < watermark_us))
            e["old"] = newer[1]
        for e in together:
            running = _newer((e["mod"], e["id"]), running)

    # Fold drops behind the watermark into the summary; keep the rest.
    keep = [e for e in entries if e["rec"] >= watermark_us]
    for e in entries:
        if e["rec"] < watermark_us:
            summary = _newer((e["mod"], e["id"]), summary)
    state.update((*(summary or (None, None)), *([e[field] for e in keep] for field in ("rec", "mod", "id", "old"))))
    if out:
        names = [field.split()[0] for field in STATUS_SCHEMA.split(", ")]
        rows = pd.DataFrame(out, columns=names)
        yield rows.astype({name: "Int64" for name in names if name not in ("path", "beyond_watermark")})


def late_status_updates(stream: DataFrame, delay: str) -> DataFrame:
    """Per arriving drop (and per buffered drop whose result changed) the newest
    version that arrived before it on its day, as an update-mode stream."""
    # The state function travels with the task by value, so executors need
    # not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    meta = stream.select("drop_id", "path", "modified", "received_at").withWatermark("received_at", delay)
    received = F.unix_micros("received_at")
    prepared = meta.select(
        "drop_id",
        "path",
        F.floor(received / DAY_US).alias("day"),
        "received_at",
        received.alias("received_us"),
        F.unix_micros("modified").alias("modified_us"),
    )
    return prepared.groupBy("path", "day").applyInPandasWithState(
        _track, STATUS_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def late_among_days(table: DataFrame) -> DataFrame:
    """The late drops of a status table, with versions of earlier days taken in."""
    version = lambda modified, drop_id: F.struct(F.col(modified).alias("modified_us"), (-F.col(drop_id)).alias("neg_id"))
    days = table.groupBy("path", "day").agg(F.max(version("modified_us", "drop_id")).alias("newest"))
    earlier = Window.partitionBy("path").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("path", "day", F.max("newest").over(earlier).alias("before"))
    same_day = F.when(F.col("newer_drop_id").isNotNull(), version("newer_modified_us", "newer_drop_id"))
    other_day = F.when(F.col("before.modified_us") > F.col("modified_us"), F.col("before"))
    return (
        table.join(before, ["path", "day"])
        .withColumn("newer", F.greatest(same_day, other_day))
        .where("newer is not null")
        .select("drop_id", "path", (-F.col("newer.neg_id")).alias("newer_drop_id"), "lag_seconds", "beyond_watermark")
    )


def stream_late_drops(stream: DataFrame, log_path: str, checkpoint: str, delay: str = "1 day") -> DataFrame:
    """Log the status of all drops; return the late drops when caught up.

    ``delay`` is the watermark delay: how much later than the latest arrival
    an older version may still arrive and be judged exactly.
    """
    log_batches(late_status_updates(stream, delay), log_path, checkpoint)
    log = read_log(stream.sparkSession, log_path, STATUS_SCHEMA)
    last = F.max_by(F.struct(*log.drop("batch_id").columns), "batch_id").alias("last")
    return late_among_days(log.groupBy("drop_id").agg(last).select("last.*"))
