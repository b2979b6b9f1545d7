"""Analytics over the recogniser request log.

The log has one row per request attempt: ``reply_id``, ``source``,
``chunk_index``, ``n_chunks``, ``attempt``, ``sent_at``, ``received_at``,
``http_status`` and ``body``. A log shipped twice repeats rows with the same
``reply_id``; such rows are identical.

Bodies are parsed once, map-side, into ``text`` and ``error_kind``, so later
shuffles move short texts instead of raw bodies. Copies of a row share their
chunk key, so per-chunk work removes them inside the same shuffle on
``(source, chunk_index)`` that groups the chunk; no separate shuffle on
``reply_id`` is needed. That key also spreads a recording with very many
chunks over all tasks, and per-source results are combined map-side before
the shuffle on ``source``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audioframe.functions import replies as R

CHUNK_KEY = ("source", "chunk_index")

# Reply outcomes of the status summary, beyond the error kinds.
OK = "ok"
OK_NULL = "ok_null"
OK_EMPTY = "ok_empty"

# Outcomes of retry resolution.
RESOLVED_OK = "ok"
RESOLVED_FAILED = "failed"
RESOLVED_EXHAUSTED = "exhausted"
RESOLVED_INCOMPLETE = "incomplete"

# Reason of a chunk that was never requested.
NEVER_SENT = "never_sent"

# How long an unanswered request counts as open by default.
DEFAULT_TIMEOUT_S = 60


def parse_replies(log: DataFrame) -> DataFrame:
    """Adds ``text`` and ``error_kind`` of every reply, from one parse of its body."""
    return R.read_replies(log)


def dedupe_reply_log(log: DataFrame) -> DataFrame:
    """One row per distinct ``reply_id``; copies are identical, so any one serves."""
    return log.dropDuplicates(["reply_id"])


def replies_by_chunk(log: DataFrame, columns: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """Parsed replies, one per ``reply_id``, hash-partitioned by chunk.

    Deduplicating on ``(source, chunk_index, reply_id)`` is the same as on
    ``reply_id`` because copies agree on every column, and it reuses the
    chunk partitioning so per-chunk aggregations that follow need no
    further shuffle. With ``tasks``, they are dealt to that many partitions;
    otherwise Spark chooses by compressed size.
    """
    parsed = parse_replies(log)
    if columns is not None:
        parsed = parsed.select(*dict.fromkeys([*CHUNK_KEY, "reply_id", *columns]))
    return parsed.repartition(*([tasks] if tasks else []), *CHUNK_KEY).dropDuplicates([*CHUNK_KEY, "reply_id"])


def extract_transcription(log: DataFrame) -> DataFrame:
    """reply_id, source, chunk_index, attempt, text and error_kind of every distinct reply."""
    return parse_replies(dedupe_reply_log(log.select(
        "reply_id", "source", "chunk_index", "attempt", "http_status", "body"))).select(
        "reply_id", "source", "chunk_index", "attempt", "text", "error_kind")


def _last(col: str) -> Column:
    return F.max_by(F.col(col), F.struct("attempt", "reply_id"))


def final_chunk_replies(log: DataFrame, tasks: int | None = None) -> DataFrame:
    """The deciding reply of every chunk: the largest attempt, then the largest reply_id.

    ``tasks`` is as in :func:`replies_by_chunk`.
    """
    d = replies_by_chunk(log, ["attempt", "http_status", "text", "error_kind"], tasks)
    last = F.max_by(F.struct("reply_id", "attempt", "http_status", "text", "error_kind"),
                    F.struct("attempt", "reply_id"))
    return (d.groupBy(*CHUNK_KEY)
             .agg(F.count(F.lit(1)).alias("n_attempts"), last.alias("_l"))
             .select(*CHUNK_KEY, "n_attempts", "_l.reply_id", "_l.attempt", "_l.http_status",
                     "_l.text", "_l.error_kind"))


def chunk_state(log: DataFrame) -> DataFrame:
    """Per chunk: attempts, last reply's text and error, expected chunks and times."""
    d = replies_by_chunk(log, ["attempt", "n_chunks", "sent_at", "received_at", "text",
                               "error_kind"])
    last = F.max_by(F.struct("text", "error_kind"), F.struct("attempt", "reply_id"))
    return (d.groupBy(*CHUNK_KEY)
             .agg(F.count(F.lit(1)).alias("n_attempts"), last.alias("_l"),
                  F.max("n_chunks").alias("n_chunks"), F.min("sent_at").alias("first_sent"),
                  F.max("received_at").alias("last_received"))
             .select(*CHUNK_KEY, "n_attempts", F.col("_l.text").alias("text"),
                     F.col("_l.error_kind").alias("error"), "n_chunks", "first_sent",
                     "last_received"))


def assemble_from_log(log: DataFrame, bucket_chunks: int | None = None) -> DataFrame:
    """Transcripts from the last attempt of every chunk: transcription, n_chunks, n_failed."""
    from audioframe.operators import transcripts as TR

    state = chunk_state(log).select(*CHUNK_KEY, "text", "error")
    kw = {} if bucket_chunks is None else {"bucket_chunks": bucket_chunks}
    return TR.assemble_transcripts(state, ["source"], **kw)


def transcription_progress(log: DataFrame) -> DataFrame:
    """Per source: expected, seen, done and failed chunks, first send and last reply."""
    s = chunk_state(log)
    done = F.col("error").isNull()
    out = s.groupBy("source").agg(
        F.max("n_chunks").alias("expected_chunks"),
        F.count(F.lit(1)).alias("seen"),
        F.count(F.when(done, F.lit(1))).alias("done"),
        F.min("first_sent").alias("first_sent"),
        F.max("last_received").alias("last_received"))
    return out.select(
        "source", F.col("expected_chunks").cast("int"), "seen", "done",
        (F.col("seen") - F.col("done")).alias("failed"), "first_sent", "last_received",
        (F.col("expected_chunks").isNotNull() & (F.col("done") == F.col("expected_chunks")))
        .alias("complete"))


def pending_chunks(log: DataFrame) -> DataFrame:
    """Chunks that still need a request: never sent, or whose last attempt failed.

    A source expects chunks 0 to m - 1, m its largest known ``n_chunks``;
    without one (live streams) the chunks seen. The expected chunks join the
    replies as rows of their own, so one grouping by chunk finds both kinds.
    """
    known = log.groupBy("source").agg(F.max("n_chunks").alias("m")).where(F.col("m").isNotNull())
    expected = known.where("m > 0").select("source", F.explode(F.sequence(F.lit(0), F.col("m") - 1)).alias("chunk_index"))
    none = F.lit(None)
    rows = (parse_replies(log).select(*CHUNK_KEY, "reply_id", "attempt", "error_kind")
            .unionByName(expected.select(*CHUNK_KEY, none.cast("long").alias("reply_id"), none.cast("int").alias("attempt"),
                                         none.cast("string").alias("error_kind")))
            .repartition(*CHUNK_KEY).dropDuplicates([*CHUNK_KEY, "reply_id"]))
    sent = F.col("reply_id").isNotNull()
    chunks = rows.groupBy(*CHUNK_KEY).agg(
        F.count("reply_id").alias("attempts_so_far"), F.count_if(~sent).alias("_expected"),
        F.max_by("error_kind", F.when(sent, F.struct("attempt", "reply_id"))).alias("_error"))
    reason = F.when(F.col("attempts_so_far") == 0, F.lit(NEVER_SENT)).otherwise(F.col("_error"))
    open_chunks = chunks.withColumn("reason", reason).where(F.col("reason").isNotNull())
    columns = ["source", F.col("chunk_index").cast("int"), "reason", "attempts_so_far"]
    beyond = open_chunks.where("_expected = 0").join(known, "source", "left_anti")
    return open_chunks.where("_expected > 0").select(*columns).unionByName(beyond.select(*columns))


def retry_outcomes(log: DataFrame, max_attempts: int = 4) -> DataFrame:
    """Resolve every chunk through rounds of retries, up to ``max_attempts`` rounds.

    Round r uses the logged reply of attempt r. A chunk resolves at its first
    reply that is not retryable; it is 'exhausted' when attempt
    ``max_attempts`` is still retryable and 'incomplete' when the next needed
    attempt was never logged. The rounds are evaluated together: per chunk,
    the first attempt in 1..max_attempts that is missing or not retryable
    decides, which is where the round-by-round process stops.
    """
    d = replies_by_chunk(log, ["attempt", "text", "error_kind"]) \
        .filter(F.col("attempt").between(1, max_attempts))
    # Replies of equal attempt: the largest reply_id answers that round.
    per_attempt = d.groupBy(*CHUNK_KEY, "attempt").agg(
        F.max_by(F.struct("text", "error_kind"), F.col("reply_id")).alias("r"))
    per_attempt = per_attempt.select(*CHUNK_KEY, "attempt", "r.text", "r.error_kind")
    stops = per_attempt.withColumn("_stop", F.when(~R.is_retryable("error_kind") |
                                                   F.col("error_kind").isNull(), F.col("attempt")))
    per_chunk = stops.groupBy(*CHUNK_KEY).agg(
        F.min("_stop").alias("first_stop"),
        F.sort_array(F.collect_list("attempt")).alias("attempts"),
        F.max_by(F.struct("text", "error_kind"),
                 F.when(F.col("_stop").isNotNull(), -F.col("attempt"))).alias("stop_reply"))
    # First attempt number missing from 1..max: the chunk waits for it.
    seq = F.sequence(F.lit(1), F.lit(max_attempts))
    first_gap = F.array_min(F.array_except(seq, F.col("attempts")))
    has_first = F.array_contains(F.col("attempts"), 1)
    gap = F.coalesce(first_gap, F.lit(max_attempts + 1))
    stop = F.coalesce(F.col("first_stop"), F.lit(max_attempts + 1))
    ok = F.col("stop_reply.error_kind").isNull()
    outcome = (F.when(stop < gap, F.when(ok, F.lit(RESOLVED_OK)).otherwise(F.lit(RESOLVED_FAILED)))
               .when(gap <= max_attempts, F.lit(RESOLVED_INCOMPLETE))
               .otherwise(F.lit(RESOLVED_EXHAUSTED)))
    rounds = F.when(stop < gap, stop).when(gap <= max_attempts, gap - 1).otherwise(F.lit(max_attempts))
    return (per_chunk.filter(has_first)
            .select(*CHUNK_KEY, rounds.cast("int").alias("rounds"), outcome.alias("outcome"),
                    F.when(outcome == RESOLVED_OK, F.col("stop_reply.text")).alias("text")))


def recognition_errors_by_source(log: DataFrame) -> DataFrame:
    """Failed replies per source and error kind: replies, chunks affected, last send."""
    d = replies_by_chunk(log, ["sent_at", "error_kind"]).filter(F.col("error_kind").isNotNull())
    per_chunk = d.groupBy("source", "error_kind", "chunk_index").agg(
        F.count(F.lit(1)).alias("n"), F.max("sent_at").alias("t"))
    return per_chunk.groupBy("source", "error_kind").agg(
        F.sum("n").cast("long").alias("n_replies"), F.count(F.lit(1)).alias("n_chunks"),
        F.max("t").alias("last_sent"))


def _latency_ms(sent: str = "sent_at", received: str = "received_at") -> Column:
    micros = F.unix_micros(F.col(received)) - F.unix_micros(F.col(sent))
    return F.floor(micros / 1000).cast("long")


_DAY_US = 86_400_000_000


def _day(col: str = "sent_at") -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / _DAY_US).cast("int"))


def recognizer_latency_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 latency per UTC day of sending and status.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so no group is ever collected; its rank error is at most
    ``1 / accuracy`` of the group size.
    """
    d = dedupe_reply_log(log.select("reply_id", "sent_at", "received_at", "http_status")) \
        .filter(F.col("received_at").isNotNull()) \
        .select(_day().alias("day"), "http_status", _latency_ms().alias("latency_ms"))
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("day", "http_status").agg(
        F.count(F.lit(1)).alias("n_replies"), q.alias("_q"), F.max("latency_ms").alias("max_ms")
    ).select("day", "http_status", "n_replies", F.col("_q")[0].alias("p50_ms"),
             F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms"), "max_ms")


def reconcile(expected: DataFrame, log: DataFrame) -> DataFrame:
    """Answered, missing and extra chunks of each recording in ``expected`` (path, expected_chunks).

    A chunk is answered when its last attempt is ok. The log is reduced to its
    answered chunks before it meets the recordings.
    """
    last = log.groupBy("source", "chunk_index").agg(
        F.max_by(F.struct("http_status", "body"), F.struct("attempt", "reply_id")).alias("r"))
    answered = R.read_replies(last.select("source", "chunk_index", "r.*")).filter(F.col("error_kind").isNull()) \
        .select("source", "chunk_index")
    inside = F.col("chunk_index").between(0, F.col("expected_chunks") - 1)
    return expected.join(answered, expected["path"] == answered["source"], "left") \
        .groupBy("path", "expected_chunks").agg(
            F.count(F.when(inside, 1)).alias("answered_chunks"),
            F.count(F.when(~inside, 1)).alias("extra_chunks")) \
        .select("path", "expected_chunks", "answered_chunks",
                (F.col("expected_chunks") - F.col("answered_chunks")).alias("missing_chunks"), "extra_chunks")


def daily_sources_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact successful replies, approximate distinct sources and chunks.

    The distinct counts are HyperLogLog++ sketches with relative standard
    deviation ``rsd``, merged map-side; copies of a reply change nothing.
    """
    d = log.filter(F.col("http_status") == 200).select(
        _day().alias("day"), "reply_id", "source", "chunk_index").dropDuplicates(["reply_id"])
    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.approx_count_distinct("source", rsd).alias("n_sources"),
        F.approx_count_distinct(F.struct("source", "chunk_index"), rsd).alias("n_chunks"))


def daily_recognition_volume(log: DataFrame, chunk_s: int = 30) -> DataFrame:
    """Per UTC day: requests, ok replies, retries, timeouts and nominal audio seconds."""
    d = replies_by_chunk(log, ["attempt", "sent_at", "http_status", "error_kind"]) \
        .withColumn("day", _day())
    ok = F.col("error_kind").isNull()
    per_chunk = d.groupBy("day", *CHUNK_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(ok, F.lit(1))).alias("ok"),
        F.count(F.when(F.col("attempt") > 1, F.lit(1))).alias("retries"),
        F.count(F.when(F.col("http_status").isNull(), F.lit(1))).alias("timeouts"))
    return per_chunk.groupBy("day").agg(
        F.sum("n").cast("long").alias("n_requests"), F.sum("ok").cast("long").alias("n_ok"),
        F.sum("retries").cast("long").alias("n_retries"),
        F.sum("timeouts").cast("long").alias("n_timeouts"),
        (F.count(F.when(F.col("ok") > 0, F.lit(1))) * chunk_s).cast("long").alias("audio_s"))


def peak_in_flight_requests(log: DataFrame, timeout_s: int = DEFAULT_TIMEOUT_S,
                            bucket_s: int = 60) -> DataFrame:
    """Per UTC day: the most requests open at one instant, and the first instant it happens.

    Requests are open from ``sent_at`` (inclusive) to ``received_at``
    (exclusive), or ``timeout_s`` after sending when no reply came. Each
    interval is cut at midnight, so a day starts with the requests still open
    from the day before. The count over time is a running sum of +1/-1
    events, computed as a two-level prefix sum: a sweep within each
    ``bucket_s`` bucket of the day, then a short sweep over the day's bucket
    totals. No single task sorts a whole day.
    """
    d = dedupe_reply_log(log.select("reply_id", "sent_at", "received_at"))
    s_us = F.unix_micros("sent_at")
    e_us = F.coalesce(F.unix_micros("received_at"), s_us + F.lit(timeout_s * 1_000_000))
    iv = d.select(s_us.alias("s"), e_us.alias("e")).filter(F.col("e") > F.col("s"))
    first_day = F.floor(F.col("s") / _DAY_US)
    last_day = F.floor((F.col("e") - 1) / _DAY_US)
    pieces = iv.select("s", "e", F.explode(F.sequence(first_day, last_day)).alias("day"))
    ps = F.greatest(F.col("s"), F.col("day") * _DAY_US)
    pe = F.least(F.col("e"), (F.col("day") + 1) * _DAY_US)
    events = pieces.select("day", F.explode(F.array(
        F.struct(ps.alias("t"), F.lit(1).alias("delta")),
        F.struct(pe.alias("t"), F.lit(-1).alias("delta")))).alias("ev")) \
        .select("day", "ev.t", "ev.delta")
    # Net change at each instant: a request ending at t is closed when one starting at t opens.
    bucket_us = bucket_s * 1_000_000
    per_instant = events.groupBy("day", "t").agg(F.sum("delta").alias("delta")) \
        .withColumn("bucket", F.floor(F.col("t") / bucket_us))
    wl = Window.partitionBy("day", "bucket").orderBy("t") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = per_instant.withColumn("run", F.sum("delta").over(wl)) \
        .filter(F.col("t") < (F.col("day") + 1) * _DAY_US)
    per_bucket = local.groupBy("day", "bucket").agg(
        F.sum("delta").alias("net"),
        F.max(F.struct(F.col("run"), (-F.col("t")).alias("neg_t"))).alias("best"))
    # Requests open at the start of each bucket: the net change of all earlier buckets.
    wb = Window.partitionBy("day").orderBy("bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    opened = per_bucket.withColumn("before", F.coalesce(F.sum("net").over(wb), F.lit(0)))
    cand = opened.select("day", F.struct((F.col("before") + F.col("best.run")).alias("peak"),
                                         F.col("best.neg_t").alias("neg_t")).alias("c"))
    return cand.groupBy("day").agg(F.max("c").alias("c")).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("c.peak").cast("long").alias("peak"),
        F.timestamp_micros(-F.col("c.neg_t")).alias("peak_at"))


def slowest_requests(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` slowest answered requests, ties broken by the smaller reply_id.

    ``orderBy(...).limit(k)`` plans as a top-k: each task keeps its own k
    best rows and only those reach the final merge.
    """
    d = dedupe_reply_log(log.select("reply_id", "source", "chunk_index", "attempt",
                                    "http_status", "sent_at", "received_at")) \
        .filter(F.col("received_at").isNotNull()) \
        .withColumn("latency_ms", _latency_ms())
    top = d.orderBy(F.col("latency_ms").desc(), F.col("reply_id").asc()).limit(k)
    w = Window.orderBy(F.col("latency_ms").desc(), F.col("reply_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "reply_id", "source",
                      "chunk_index", "attempt", "http_status", "latency_ms")


def reply_status_summary(log: DataFrame) -> DataFrame:
    """Replies per outcome with the chunks and sources they cover, and their share."""
    d = replies_by_chunk(log, ["error_kind", "text"])
    outcome = F.coalesce(F.col("error_kind"),
                         F.when(F.col("text").isNull(), F.lit(OK_NULL))
                         .when(F.col("text") == "", F.lit(OK_EMPTY)).otherwise(F.lit(OK)))
    per_chunk = d.groupBy(outcome.alias("outcome"), *CHUNK_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_outcome = per_chunk.groupBy("outcome").agg(
        F.sum("n").cast("long").alias("n_replies"), F.count(F.lit(1)).alias("n_chunks"),
        F.count_distinct("source").alias("n_sources"))
    total = Window.partitionBy()
    return per_outcome.withColumn(
        "share", F.col("n_replies") / F.sum("n_replies").over(total))
