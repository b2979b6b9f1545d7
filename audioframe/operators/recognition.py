"""Send prepared chunks to a recogniser and read the replies.

Recognition is the expensive, side-effecting step, so it runs once per chunk
in an Arrow-batched task that opens one recogniser session and reuses it.
Replies come back as status and body; the JSON is parsed by JVM expressions
(:mod:`audioframe.functions.replies`).
"""

from __future__ import annotations

import datetime
import uuid
from typing import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audioframe.functions import replies
from audioframe.operators.arrow_map import map_rows
from audioframe.operators.recognizers import Recognizer
from audioframe.sources.media import write_complete

# Default cap on simultaneous recogniser calls when a run asks for balancing.
DEFAULT_CONCURRENCY = 3

_REPLY_FIELDS = [T.StructField("_sent", T.BooleanType(), True),
                 T.StructField("http_status", T.IntegerType(), True),
                 T.StructField("body", T.StringType(), True),
                 T.StructField("attempts", T.IntegerType(), True)]


def balance_recognition(chunks: DataFrame, n: int = DEFAULT_CONCURRENCY,
                        keys: Sequence[str] = ("source", "chunk_index")) -> DataFrame:
    """Spread chunks over exactly ``n`` tasks, hashing on the chunk key.

    Each task sends its chunks one after another, so at most ``n`` recogniser
    calls run at once. Chunks of one recording may land in different tasks,
    which keeps a long recording from holding up a single task.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return chunks.repartition(n, *keys)


class _SessionFn:
    """Row function for ``map_rows`` that owns one recogniser session."""

    def __init__(self, recognizer: Recognizer):
        self.session = recognizer.open()

    def __call__(self, wav, chunk_index):
        if chunk_index is None or wav is None:
            yield (False, None, None, 0)
            return
        status, body, attempts = self.session.recognize(bytes(wav))
        yield (True, status, body, attempts)

    def close(self):
        self.session.close()


# Replies that a task holds before it writes them to a reply store.
STORE_EVERY = 50

_STORED_REPLY = pa.schema([
    ("reply_id", pa.int64()), ("source", pa.string()), ("chunk_index", pa.int32()), ("attempt", pa.int32()),
    ("sent_at", pa.timestamp("us", "UTC")), ("received_at", pa.timestamp("us", "UTC")), ("http_status", pa.int32()),
    ("body", pa.string())])


class _StoringSessionFn(_SessionFn):
    """A session whose replies are also written to a folder, in the request log's columns.

    They are written every ``STORE_EVERY`` replies and when the task ends or
    fails, so a run that stops midway has kept what it was told.
    """

    def __init__(self, recognizer: Recognizer, store: str):
        super().__init__(recognizer)
        self.store = store
        self.replies: list[dict] = []

    def __call__(self, wav, chunk_index, source, attempt):
        sent_at = datetime.datetime.now(datetime.timezone.utc)
        for sent, status, body, attempts in super().__call__(wav, chunk_index):
            if sent:
                received_at = None if status is None else datetime.datetime.now(datetime.timezone.utc)
                self.replies.append({
                    "reply_id": uuid.uuid4().int >> 65, "source": source, "chunk_index": chunk_index, "attempt": attempt,
                    "sent_at": sent_at, "received_at": received_at, "http_status": status, "body": body})
                if len(self.replies) >= STORE_EVERY:
                    self.flush()
            yield sent, status, body, attempts

    def flush(self):
        if self.replies:
            data = pa.BufferOutputStream()
            pq.write_table(pa.Table.from_pylist(self.replies, _STORED_REPLY), data)
            write_complete(f"{self.store.rstrip('/')}/replies-{uuid.uuid4().hex}.parquet", data.getvalue())
            self.replies = []

    def close(self):
        self.flush()
        super().close()


def send_chunks(chunks: DataFrame, recognizer: Recognizer, keep: Sequence[str], store: str | None = None) -> DataFrame:
    """One recogniser request per chunk row; placeholder rows pass without a request.

    Adds ``http_status``, ``body`` and ``attempts`` of each request, and
    ``_sent`` telling requested rows from placeholders. ``keep`` must include
    ``chunk_index``; ``wav`` is consumed. With ``store``, a folder that every
    executor reaches, each reply is also kept there under the row's ``source``
    and ``attempt``, in the columns of the request log.
    """
    if store is not None:
        return map_rows(chunks, keep, ["wav", "chunk_index", "source", "attempt"], _REPLY_FIELDS,
                        make_fn=lambda: _StoringSessionFn(recognizer, store))
    return map_rows(chunks, keep, ["wav", "chunk_index"], _REPLY_FIELDS,
                    make_fn=lambda: _SessionFn(recognizer))


def transcribe_chunks(chunks: DataFrame, recognizer: Recognizer,
                      keep: Sequence[str] = ("source",),
                      concurrency: int | None = None,
                      error: str | None = "error") -> DataFrame:
    """Text for every chunk from a pluggable recogniser.

    ``chunks`` has ``chunk_index``, ``wav`` and the ``keep`` columns, as
    ``prepare_chunks`` makes them. With ``concurrency`` set, chunks are first
    spread over that many tasks (``balance_recognition``). Each chunk gets
    ``text`` from the reply's ``transcription`` field and ``error`` set to the
    reply's error kind when the request failed. Placeholder rows (null
    ``chunk_index``) send nothing and keep their own ``error``.
    """
    keep = [c for c in keep if c not in ("chunk_index", "wav")]
    cols = list(dict.fromkeys([*keep, "chunk_index"] + ([error] if error else [])))
    src = chunks
    if concurrency is not None:
        src = balance_recognition(src, concurrency, [keep[0], "chunk_index"])
    sent = replies.read_replies(send_chunks(src, recognizer, cols), text="_text", kind="_kind")
    upstream = F.col(error) if error else F.lit(None).cast("string")
    return sent.select(
        *keep, "chunk_index",
        F.when(F.col("_sent"), F.col("_text")).alias("text"),
        F.when(F.col("_sent"), F.col("_kind")).otherwise(upstream).alias("error"),
        "http_status", "attempts")
