"""Shared test helpers: wire rows made up for the tests, and comparisons."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

from adpulse.schemas import WIRE_SCHEMA

UTC = dt.timezone.utc


def event(ct, ts, job, track, bid, campaign=None, group=None, publisher=None):
    """One made-up tracking event as a JSON object."""
    return {
        "create_time": ct,
        "bid": bid,
        "campaign_id": campaign,
        "custom_track": track,
        "group_id": group,
        "job_id": job,
        "publisher_id": publisher,
        "ts": ts,
    }


def wire_rows(values, start_offset=0, partition=0, arrival=None):
    """Wire rows (key, value, topic, partition, offset, timestamp) for values.

    A value may be a dict (encoded as JSON), bytes, str or None.
    """
    rows = []
    arrival = arrival or dt.datetime(2024, 1, 1, 13, 0, 0, tzinfo=UTC)
    for i, v in enumerate(values):
        if isinstance(v, dict):
            body = json.dumps(v).encode("utf-8")
            key = None if v.get("job_id") is None else str(v["job_id"]).encode()
        elif isinstance(v, str):
            body, key = v.encode("utf-8"), None
        else:
            body, key = v, None
        rows.append((key, body, "tracking-events", partition, start_offset + i, arrival + dt.timedelta(seconds=i)))
    return rows


def wire_df(spark, values, **kw):
    return spark.createDataFrame(wire_rows(values, **kw), WIRE_SCHEMA)


def write_batches(folder, batches, first_index=0):
    """One parquet file per micro-batch, with increasing modification times."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema(
        [
            ("key", pa.binary()),
            ("value", pa.binary()),
            ("topic", pa.string()),
            ("partition", pa.int32()),
            ("offset", pa.int64()),
            ("timestamp", pa.timestamp("us", tz="UTC")),
        ]
    )
    os.makedirs(folder, exist_ok=True)
    offset = 1000 * first_index
    for i, values in enumerate(batches, start=first_index):
        rows = wire_rows(values, start_offset=offset)
        offset += len(values)
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table, path)
        stamp = 1_700_000_000 + 100 * i
        os.utime(path, (stamp, stamp))


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), 6)
    except ImportError:
        pass
    return v


def as_rows(records, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in records), key=repr)
