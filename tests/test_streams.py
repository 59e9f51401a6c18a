"""Streams: equal to their batch twins, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from crmworks.streaming import leases

LEASE = "seq long, id string, op string, name string, email string, initials string, user string, ts timestamp"


def land_in_chunks(df, folder, key, chunks, upto=None, start=0):
    """Write a table as several files ordered by `key`, as if it arrived over time."""
    bounds = df.agg(F.min(key), F.max(key)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // chunks + 1
    for i in range(start, chunks if upto is None else upto):
        part = df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/chunk={i:03d}")


def test_lease_hand_case(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, "R", "acquire", None, "a@x", None, "a", t0),
            (2, "R", "acquire", None, "b@x", None, "b", t0 + dt.timedelta(seconds=299)),
            (3, "R", "acquire", None, "b@x", None, "b", t0 + dt.timedelta(seconds=300)),
            (4, "R", "release", None, None, None, "c", t0 + dt.timedelta(seconds=301)),
            (5, "S", "acquire", None, None, None, "u1", t0),
            (6, "S", "acquire", None, "", None, "u2", t0 - dt.timedelta(seconds=5))]
    got = [(r.decision, r.holder) for r in
           leases.lease_decisions(spark.createDataFrame(rows, LEASE)).orderBy("seq").collect()]
    assert got == [("granted", "a@x"), ("denied", "a@x"), ("granted", "b@x"), ("released", None),
                   ("granted", "u1"), ("denied", "u1")]
