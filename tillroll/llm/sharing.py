"""Which keys do several texts have? One pass over sorted (key, node) rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COLUMNS = "key long, node long, mark boolean, hub long, edge boolean"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the keys that come up twice or more in a task's sorted rows, and
    the hubs of its first and last key (``edge``), whose rows may go on in the
    tasks beside it."""

    def rows(key, node, mark, hub, edge):
        flags = np.full(len(key), edge)
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (key, node, mark, hub, flags)], names=["key", "node", "mark", "hub", "edge"]
        )

    open_run = None  # the first row of the last key seen, as arrays of one row
    told = False  # whether that row has been given out
    for batch in batches:
        if not batch.num_rows:
            continue
        part = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        if open_run is None:
            yield rows(*(x[:1] for x in part), part[1][:1], True)
        carried = open_run is not None and open_run[0][0] == part[0][0]
        if carried:
            part = [np.concatenate(pair) for pair in zip(open_run, part, strict=True)]
        key, node, mark = part
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(starts, len(key)))
        hub = np.repeat(node[starts], sizes)
        keep = np.repeat(sizes > 1, sizes)
        keep[0] &= not (carried and told)
        told = bool(sizes[-1] > 1)
        open_run = [x[starts[-1]][None] for x in part]
        yield rows(key[keep], node[keep], mark[keep], hub[keep], False)
    if open_run is not None:
        yield rows(*open_run, open_run[1], True)


def shared_keys(keyed: DataFrame) -> DataFrame:
    """(key, node, mark, hub, edge) of the ``keyed(key, node, mark)`` rows whose key
    other rows have too; ``hub`` is the smallest node with that key.

    Rows are dealt out by ranges of key and node together, so a key that very
    many nodes have is spread over several tasks. Each task gives its own hub
    for a key; :func:`join_edges` then joins the few hubs at the tasks' ends. Rows may
    come up twice, and a few keys of a single node may be among them."""
    parts = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = keyed.select("key", "node", "mark").repartitionByRange(parts, "key", "node")
    return dealt.sortWithinPartitions("key", "node").mapInArrow(_runs, _COLUMNS)


def join_edges(found: DataFrame) -> DataFrame:
    """One hub for keys that several tasks saw. ``found``: what
    :func:`shared_keys` gives, read twice, so stage it first."""
    ends = found.where("edge").groupBy("key").agg(F.min("hub").alias("first"), F.max("hub").alias("other"))
    ends = ends.where("first < other").select("key", "first")
    return found.join(ends, "key", "left").select("key", "node", "mark", F.coalesce("first", "hub").alias("hub"))
