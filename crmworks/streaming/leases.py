"""Edit leases: decide each acquire or release request in arrival order, per record.

A record's lease is (holder, since). An acquire is denied while a different
person holds a lease under 300 seconds old (a negative age counts as under);
otherwise it is granted and the clock restarts. Anyone may release. A lease
older than 360 seconds no longer exists. The requester is the email, else the
user name.

The same transition runs in two places: a batch pass over a table sorted by
(record, arrival) with `mapInPandas`, and a Structured Streaming query with
`applyInPandasWithState`, which keeps each record's lease in the state store
across micro-batches and restarts from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from crmworks.functions.columns import present

HOLD = pd.Timedelta(seconds=300)
EXPIRE = pd.Timedelta(seconds=360)

DECISION_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("id", StringType()), StructField("op", StringType()),
    StructField("decision", StringType()), StructField("holder", StringType()),
    StructField("since", TimestampType()), StructField("set_by", LongType()),
])
STATE_SCHEMA = StructType([StructField("holder", StringType()), StructField("since", TimestampType()),
                           StructField("set_by", LongType())])
NO_LEASE = (None, None, None)


def requester(email, user):
    if isinstance(email, str) and email != "":
        return email
    return user if isinstance(user, str) else None


def decide(lease: tuple, rows: list[dict]) -> tuple[list[dict], tuple]:
    """Apply one record's requests (sorted by seq) to its lease; return decisions and the lease.

    A lease is its holder, its time and the seq of the request that set it.
    """
    holder, since, set_by = lease
    out = []
    for r in rows:
        ts = pd.Timestamp(r["ts"])
        if holder is not None and ts - since >= EXPIRE:
            holder, since, set_by = NO_LEASE
        if r["op"] == "acquire":
            who = requester(r.get("email"), r.get("user"))
            if holder is not None and holder != who and ts - since < HOLD:
                decision = "denied"
            else:
                holder, since, set_by, decision = who, ts, int(r["seq"]), "granted"
        elif r["op"] == "release":
            (holder, since, set_by), decision = NO_LEASE, "released"
        else:
            decision = "ignored"
        out.append({"seq": int(r["seq"]), "id": r["id"], "op": r["op"], "decision": decision, "holder": holder,
                    "since": since, "set_by": set_by})
    return out, (holder, since, set_by)


def _frame(rows: list[dict]) -> pd.DataFrame:
    cols = [f.name for f in DECISION_SCHEMA.fields]
    return pd.DataFrame({c: pd.Series([r.get(c) for r in rows], dtype=object) for c in cols})


def _batch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, lease, pending, out = None, NO_LEASE, [], []
    for batch in batches:
        names = list(batch.columns)
        for values in zip(*[batch[c].tolist() for c in names]):
            r = dict(zip(names, values))
            if r["id"] != key:
                if pending:
                    out.extend(decide(lease, pending)[0])
                key, lease, pending = r["id"], NO_LEASE, []
            pending.append(r)
            if len(pending) >= 5000:
                decided, lease = decide(lease, pending)
                out.extend(decided)
                pending = []
        if len(out) >= 10000:
            yield _frame(out)
            out = []
    if pending:
        out.extend(decide(lease, pending)[0])
    if out:
        yield _frame(out)


def lease_decisions(requests: DataFrame) -> DataFrame:
    """Batch twin: every request's decision, folding each record's requests in seq order."""
    n = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (requests.select("seq", "id", "op", "email", "user", "ts")
               .repartition(n, "id").sortWithinPartitions("id", "seq"))
    return ordered.mapInPandas(_batch_partition, DECISION_SCHEMA)


def edit_conflicts(requests: DataFrame) -> DataFrame:
    """Every denied request with the lease that stood in its way.

    The holder's name and initials come from the request that set the lease;
    without a name its user stands in, without initials the user's first two
    characters in upper case. `age_ms` is the lease's age at the request.
    """
    denied = lease_decisions(requests).where(F.col("decision") == F.lit("denied")).select("seq", "id", "holder", "since", "set_by")
    asked = requests.select("seq", "ts", F.when(present("email"), F.col("email")).otherwise(F.col("user")).alias("requested_by"))
    setter = requests.select(
        F.col("seq").alias("set_by"), F.when(present("name"), F.col("name")).otherwise(F.col("user")).alias("holder_name"),
        F.when(present("initials"), F.col("initials")).otherwise(F.upper(F.substring("user", 1, 2))).alias("holder_initials"))
    age = F.floor((F.unix_micros("ts") - F.unix_micros("since")) / 1000).cast("long")
    return denied.join(asked, "seq").join(setter, "set_by").select(
        "seq", "id", "requested_by", "holder", "holder_name", "holder_initials", "since", age.alias("age_ms"))


def held_at(decisions: DataFrame, at) -> DataFrame:
    """Records whose lease is still held at time `at` (no later release, under 300 s old)."""
    last = decisions.groupBy("id").agg(F.max_by(F.struct("holder", "since"), "seq").alias("s"))
    t = F.lit(at).cast("timestamp")
    age = F.unix_micros(t) - F.unix_micros(F.col("s.since"))
    return last.where(F.col("s.holder").isNotNull() & (age < F.lit(300_000_000))).select("id")


def _stream_group(key, pdfs, state):
    """Decide a record's new requests, or drop its lease when the timer set with it fires."""
    if state.hasTimedOut:
        state.remove()
        return
    lease = NO_LEASE
    if state.exists:
        holder, since, set_by = state.get
        lease = (holder, pd.Timestamp(since), set_by)
    rows = pd.concat(list(pdfs))
    decided, lease = decide(lease, rows[rows["time"].isna()].sort_values("seq").to_dict("records"))
    if lease[0] is not None:
        state.update((lease[0], lease[1].to_pydatetime(), lease[2]))
        ends = (lease[1] + EXPIRE).tz_localize("UTC") if lease[1].tzinfo is None else lease[1] + EXPIRE
        # a timer must lie ahead of the watermark
        state.setTimeoutTimestamp(max(int(ends.timestamp() * 1000), state.getCurrentWatermarkMs() + 1))
    elif state.exists:
        state.remove()  # a released record needs no state
    yield _frame(decided)


def stream_lease_decisions(requests_stream: DataFrame, late_by: str = "1 day") -> DataFrame:
    """Streaming decisions; each record's lease lives in the state store between micro-batches.

    A lease that nobody releases leaves the state once the watermark is past its
    end, which is `late_by` behind the newest request. Every request is decided,
    however late: Spark drops rows behind the watermark, so the requests
    themselves carry no event time, and a second row for each does. A request that
    is later than `late_by` may find an ended lease gone.
    """
    requests = requests_stream.select("seq", "id", "op", "email", "user", "ts")
    both = F.explode(F.array(F.lit(None).cast("timestamp"), F.col("ts")))
    return (requests.select("*", both.alias("time")).where("time IS NULL OR ts IS NOT NULL").withWatermark("time", late_by)
            .groupBy("id")
            .applyInPandasWithState(_stream_group, DECISION_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))
