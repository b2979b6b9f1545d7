"""Audio table operators: probe, decode, resample, downmix, cut, encode.

Tables (see the README for the full schemas):

* *media*: any rows with a binary ``content`` column holding an encoded file.
* *audio*: decoded recordings, ``sample_rate``, ``channels``, ``n_frames`` and
  ``pcm`` (interleaved signed 16-bit little-endian).
* *chunks*: one row per fixed-length piece of a 16 kHz mono recording.

Per-recording signal work (header parsing, resampling, mixing) runs in
Arrow-batched Python tasks; cutting, WAV header assembly and header reading
are JVM expressions. ``prepare_chunks`` fuses decode to encode in one Python
pass that holds one chunk at a time, which is what the transcription jobs use.
"""

from __future__ import annotations

from typing import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audioframe.functions import decoders as D
from audioframe.functions import wav as wavlib
from audioframe.functions.sources import idiv
from audioframe.operators.arrow_map import map_rows
from audioframe.sources.media import MISSING_FILE, StoredBytes

_INT = T.IntegerType()
_LONG = T.LongType()
_STR = T.StringType()
_BIN = T.BinaryType()


def _fields(*pairs) -> list[T.StructField]:
    return [T.StructField(n, t, True) for n, t in pairs]


def _error_text(e: wavlib.WavError) -> str:
    return str(e)


# ---------------------------------------------------------------- probing

_PROBE_FIELDS = _fields(("sample_rate", _INT), ("channels", _INT), ("bits", _INT),
                        ("n_frames", _LONG), ("reason", _STR), ("error", _STR))


def _probe_row(content):
    try:
        info = wavlib.parse_wav(content if content is not None else b"")
    except wavlib.WavError as e:
        yield (None, None, None, None, e.reason, _error_text(e))
        return
    yield (info.sample_rate, info.channels, info.bits, info.n_frames, None, None)


def probe_audio(df: DataFrame, keep: Sequence[str], content: str = "content") -> DataFrame:
    """Header facts of every file without decoding its samples.

    Adds ``sample_rate``, ``channels``, ``bits``, ``n_frames``, and for files
    that cannot be decoded a ``reason`` code (``empty``, ``not_wav``,
    ``bad_header``, ``unsupported``) and an ``error`` message. Each header is
    read in the task that read the file, so no media byte is shuffled.
    """
    return map_rows(df, keep, [content], _PROBE_FIELDS, fn=_probe_row)


# --------------------------------------------------------------- decoding

_DECODE_FIELDS = _fields(("sample_rate", _INT), ("channels", _INT), ("bits", _INT),
                         ("n_frames", _LONG), ("pcm", _BIN), ("error", _STR))


def _decode_row(content):
    if content is None:
        yield (None, None, None, None, None, "no content")
        return
    try:
        info = wavlib.parse_wav(content)
    except wavlib.WavError as e:
        yield (None, None, None, None, None, _error_text(e))
        return
    pcm = wavlib.samples_int16(content, info).tobytes()
    yield (info.sample_rate, info.channels, info.bits, info.n_frames, pcm, None)


def decode_audio(df: DataFrame, keep: Sequence[str], content: str = "content",
                 spread: bool = False) -> DataFrame:
    """Decode media to 16-bit PCM, keeping a row with an ``error`` for bad files.

    8-bit samples become ``(v - 128) * 256``; 24 and 32-bit samples keep their
    top 16 bits. Adds ``duration_ms = floor(n_frames * 1000 / sample_rate)``.
    ``spread`` is as in :func:`probe_audio`.
    """
    out = map_rows(df, keep, [content], _DECODE_FIELDS, fn=_decode_row,
                   spread_key=keep[0] if spread else None)
    return out.withColumn("duration_ms", idiv(F.col("n_frames") * 1000, F.col("sample_rate")))


def _frames(pcm, channels) -> np.ndarray:
    return np.frombuffer(pcm, dtype="<i2").reshape(-1, channels)


_AUDIO_FIELDS = _fields(("sample_rate", _INT), ("channels", _INT), ("n_frames", _LONG),
                        ("pcm", _BIN))


def _resample_row(target):
    def fn(pcm, rate, channels):
        frames = _frames(pcm, channels)
        out = wavlib.resample_frames(frames, rate, target)
        yield (target, channels, out.shape[0], out.tobytes())
    return fn


def resample_audio(audio: DataFrame, keep: Sequence[str],
                   target_rate: int = wavlib.TARGET_RATE) -> DataFrame:
    """Bring every decoded recording to ``target_rate``; channels are kept.

    A windowed-sinc filter below the lower Nyquist limit suppresses content
    the new rate cannot hold. Recordings already at the target pass through
    unchanged. ``n_frames`` becomes ``floor(n * target / rate)``.
    """
    return map_rows(audio.filter(F.col("pcm").isNotNull()), keep,
                    ["pcm", "sample_rate", "channels"], _AUDIO_FIELDS,
                    fn=_resample_row(target_rate))


def _downmix_row(pcm, rate, channels):
    frames = _frames(pcm, channels)
    if channels == 1:
        yield (rate, 1, frames.shape[0], bytes(pcm))
        return
    yield (rate, 1, frames.shape[0], wavlib.to_int16(wavlib.downmix(frames)).tobytes())


def downmix_audio(audio: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Bring every decoded recording to one channel, the mean of its channels."""
    return map_rows(audio.filter(F.col("pcm").isNotNull()), keep,
                    ["pcm", "sample_rate", "channels"], _AUDIO_FIELDS, fn=_downmix_row)


_MONO_FIELDS = _fields(("sample_rate", _INT), ("channels", _INT), ("n_frames", _LONG),
                       ("pcm", _BIN), ("error", _STR))


def _mono_row(content):
    if content is None:
        yield (None, None, None, None, "no content")
        return
    try:
        info = wavlib.parse_wav(content)
    except wavlib.WavError as e:
        yield (None, None, None, None, _error_text(e))
        return
    pcm = wavlib.mono16k(content, info)
    yield (wavlib.TARGET_RATE, 1, len(pcm), pcm.tobytes(), None)


def to_mono16k(df: DataFrame, keep: Sequence[str], content: str = "content",
               spread: bool = False) -> DataFrame:
    """Decode, resample to 16 kHz and downmix in one pass, whole recordings at a time.

    ``spread`` is as in :func:`probe_audio`.
    """
    return map_rows(df, keep, [content], _MONO_FIELDS, fn=_mono_row,
                    spread_key=keep[0] if spread else None)


def _script_row(pcm, rate, channels):
    if pcm is None:
        yield (None,)
        return
    yield (wavlib.level_script(_frames(pcm, channels), rate),)


def level_reading(audio: DataFrame, keep: Sequence[str], pcm: str = "pcm",
                  rate: str = "sample_rate", channels: str = "channels",
                  name: str = "script") -> DataFrame:
    """The level-coded script of each row's samples: one character per whole 10 ms.

    The character is the channel mean at frame ``floor(p / 2) + k * p``,
    ``p = rate / 100``, divided by 256 and rounded. Level-coded audio is how
    test recordings carry a known text through the whole dataflow.
    """
    return map_rows(audio, keep, [pcm, rate, channels], _fields((name, _STR)), fn=_script_row)


# ----------------------------------------------------------------- cutting

def chunk_frames(chunk_ms: int, rate: int = wavlib.TARGET_RATE) -> int:
    """Frames in one chunk; raises unless ``chunk_ms`` is a whole number of frames."""
    return wavlib.chunk_frames(chunk_ms, rate)


def _n_chunks(n_frames: Column, w: int) -> Column:
    return F.when(n_frames > 0, F.floor((n_frames + (w - 1)) / w)).otherwise(F.lit(0)).cast("int")


def chunk_collection(audio: DataFrame, chunk_ms: int = wavlib.DEFAULT_CHUNK_MS,
                     pcm: str = "pcm", name: str = "chunks") -> DataFrame:
    """Adds ``chunks``: the recording's consecutive pieces as an array of PCM values.

    Input is 16 kHz mono. A recording with no frames gets an empty array. The
    last piece may be short and is not padded.
    """
    w = chunk_frames(chunk_ms)
    nbytes = F.length(F.col(pcm))
    k = _n_chunks((nbytes / 2).cast("long"), w)
    pieces = F.transform(
        F.sequence(F.lit(0), F.greatest(k - 1, F.lit(0))),
        lambda i: F.substring(F.col(pcm), i * (2 * w) + 1, 2 * w))
    return audio.withColumn(name, F.when(k > 0, pieces).otherwise(
        F.array().cast(T.ArrayType(_BIN))))


def explode_chunks(df: DataFrame, chunks: str = "chunks", index: str = "chunk_index",
                   value: str = "pcm") -> DataFrame:
    """One row per element of an array of chunks, with its 0-based position.

    A recording whose collection is empty keeps one row with null position and
    value instead of vanishing.
    """
    rest = [c for c in df.columns if c not in (chunks, value)]
    return df.select(*rest, F.posexplode_outer(F.col(chunks)).alias(index, value)) \
        .withColumn(index, F.col(index).cast("int"))


def chunk_audio(audio: DataFrame, chunk_ms: int = wavlib.DEFAULT_CHUNK_MS,
                pcm: str = "pcm") -> DataFrame:
    """Cut 16 kHz mono recordings into consecutive pieces, in JVM expressions.

    One row per chunk with ``chunk_index``, ``start_ms``, ``end_ms``
    (exclusive), ``n_frames`` and the chunk's ``pcm``. Zero-frame recordings
    give no rows. Suits recordings of moderate length; ``prepare_chunks`` cuts
    long recordings without holding them whole.
    """
    w = chunk_frames(chunk_ms)
    made = {pcm, "chunk_index", "start_ms", "end_ms", "n_frames"}
    rest = [c for c in audio.columns if c not in made]
    n = (F.length(F.col(pcm)) / 2).cast("long")
    k = _n_chunks(n, w)
    out = audio.select(*rest, F.col(pcm), n.alias("_n"), F.explode(
        F.when(k > 0, F.sequence(F.lit(0), k - 1)).otherwise(F.array().cast("array<int>"))
    ).alias("chunk_index"))
    start = F.col("chunk_index").cast("long") * w
    end = F.least(start + w, F.col("_n"))
    return out.select(
        *rest, F.col("chunk_index").cast("int").alias("chunk_index"),
        idiv(start * 1000, wavlib.TARGET_RATE).alias("start_ms"),
        idiv(end * 1000, wavlib.TARGET_RATE).alias("end_ms"),
        (end - start).alias("n_frames"),
        F.substring(F.col(pcm), (start * 2 + 1).cast("int"), 2 * w).alias(pcm))


# ---------------------------------------------------------------- encoding

def _le_hex(x: Column, width: int) -> Column:
    """Little-endian hex digits of a non-negative integer column."""
    x = x.cast("long")
    return F.concat(*[F.lpad(F.hex(F.shiftright(x, 8 * i) % 256), 2, "0") for i in range(width)])


def wav_header_expr(n_bytes: Column, rate: int = wavlib.TARGET_RATE, channels: int = 1,
                    bits: int = 16) -> Column:
    """The 44-byte PCM WAV header for ``n_bytes`` of sample data, as a binary column."""
    block = channels * bits // 8

    def le(v: int, width: int) -> str:
        return v.to_bytes(width, "little").hex()

    fixed = ("57415645" + "666d7420" + le(16, 4) + le(wavlib.WAVE_FORMAT_PCM, 2) + le(channels, 2)
             + le(rate, 4) + le(rate * block, 4) + le(block, 2) + le(bits, 2) + "64617461")
    return F.unhex(F.concat(F.lit("52494646"), _le_hex(n_bytes + 36, 4), F.lit(fixed),
                            _le_hex(n_bytes, 4)))


def encode_wav_chunks(chunks: DataFrame, pcm: str = "pcm", name: str = "wav") -> DataFrame:
    """Make every 16 kHz mono chunk a standalone 16-bit PCM WAV file.

    ``wav`` is the 44-byte header followed by the samples, so a full 30 s
    chunk is 960,044 bytes; ``n_bytes`` is its length.
    """
    body = F.col(pcm)
    wav = F.concat(wav_header_expr(F.length(body)), body)
    return chunks.withColumn(name, wav).withColumn("n_bytes", F.length(F.col(name)).cast("long"))


def _le_int(b: Column, offset: int, width: int) -> Column:
    """Unsigned little-endian integer at a 0-based byte offset of a binary column."""
    h = F.hex(F.substring(b, offset + 1, width))
    rev = F.concat(*[F.substring(h, 2 * (width - 1 - i) + 1, 2) for i in range(width)])
    return F.conv(rev, 16, 10).cast("long")


def wav_header_fields(df: DataFrame, wav: str = "wav") -> DataFrame:
    """Reads ``sample_rate``, ``channels`` and ``bits`` from plain 44-byte WAV headers."""
    b = F.col(wav)
    return df.withColumn("sample_rate", _le_int(b, 24, 4).cast("int")) \
             .withColumn("channels", _le_int(b, 22, 2).cast("int")) \
             .withColumn("bits", _le_int(b, 34, 2).cast("int"))


# ------------------------------------------------------- fused preparation

PREPARED_FIELDS = _fields(("chunk_index", _INT), ("start_ms", _LONG), ("end_ms", _LONG),
                          ("n_bytes", _LONG), ("wav", _BIN), ("error", _STR))


def _chunk_rows(data, recording, chunk_ms, skip=(), first=0, last=None):
    """Prepared rows of a recording's chunks; those in ``skip`` are listed without their audio."""
    w, n = wavlib.chunk_frames(chunk_ms), wavlib.resampled_length(recording.n_frames, recording.sample_rate)
    stop = -(-n // w) if last is None else last

    def row(i, body):
        j0, j1 = i * w, min((i + 1) * w, n)
        return (i, j0 * 1000 // wavlib.TARGET_RATE, j1 * 1000 // wavlib.TARGET_RATE, None if body is None else len(body), body, None)

    at = first
    for i in sorted(k for k in skip if first <= k < stop) + [stop]:
        for k, _, _, samples in wavlib.iter_chunks(data, recording, chunk_ms, at, i) if at < i else ():
            yield row(k, wavlib.encode_wav(samples))
        if i < stop:
            yield row(i, None)
        at = i + 1


def _prepare_row(chunk_ms, decoders):
    none = (None,) * (len(PREPARED_FIELDS) - 1)

    def fn(content, upstream_error, skip=None):
        if upstream_error is not None or content is None:
            yield none + (upstream_error or "no media",)
            return
        any_chunk = False
        try:
            for made in _chunk_rows(content, D.choose_decoder(content, decoders).open(content), chunk_ms, skip or ()):
                any_chunk = True
                yield made
        except Exception as e:  # Whatever a decoder raises fails its own recording only.
            yield none + (D.error_text(e),)
            return
        if not any_chunk:
            yield none + (None,)
    return fn


_SEGMENT_FIELDS = _fields(("_seg", _INT), ("_c0", _INT), ("_c1", _INT), ("_f0", _LONG),
                         ("_rate", _INT), ("_channels", _INT), ("_bits", _INT),
                         ("_frames", _LONG), ("_slice", _BIN), ("error", _STR))
_SEGMENT_INPUTS = [f.name for f in _SEGMENT_FIELDS]


def _segment_row(chunk_ms, per_segment, decoders):
    w = wavlib.chunk_frames(chunk_ms)
    none = (None,) * (len(_SEGMENT_FIELDS) - 1)
    whole = (None,) * (len(_SEGMENT_FIELDS) - 2)

    def fn(content, upstream_error):
        if upstream_error is not None:
            yield none + (upstream_error,)
            return
        if content is None:
            yield none + ("no media",)
            return
        try:
            decoder = D.choose_decoder(content, decoders)
            if not isinstance(decoder, D.WavDecoder):
                yield whole + (bytes(content), None)
                return
            info = decoder.open(content)
        except wavlib.WavError as e:
            yield none + (_error_text(e),)
            return
        n = wavlib.resampled_length(info.n_frames, info.sample_rate)
        if n == 0:
            yield none + (None,)
            return
        resampler = None if info.sample_rate == wavlib.TARGET_RATE \
            else wavlib.Resampler(info.sample_rate)
        n_chunks = -(-n // w)
        fb = info.frame_bytes
        for seg, c0 in enumerate(range(0, n_chunks, per_segment)):
            c1 = min(c0 + per_segment, n_chunks)
            j0, j1 = c0 * w, min(c1 * w, n)
            f0, f1 = (j0, j1) if resampler is None else resampler.input_span(j0, j1)
            f0, f1 = max(0, f0), min(info.n_frames, f1)
            piece = bytes(memoryview(content)[info.data_offset + f0 * fb:info.data_offset + f1 * fb])
            yield (seg, c0, c1, f0, info.sample_rate, info.channels, info.bits, info.n_frames,
                   piece, None)
    return fn


def _segment_chunks_row(chunk_ms, decoders):
    w, prepare = wavlib.chunk_frames(chunk_ms), _prepare_row(chunk_ms, decoders)
    resamplers: dict[int, wavlib.Resampler] = {}

    def fn(seg, c0, c1, f0, rate, channels, bits, frames, piece, error):
        if c0 is None:
            if piece is None:
                yield (None, None, None, None, None, error)
            else:
                yield from prepare(piece, None)
            return
        fb = channels * bits // 8
        # The piece holds frames from f0 on; offsets are counted from the recording's start.
        info = wavlib.WavInfo(rate, channels, bits, -f0 * fb, frames * fb)
        resampler = None
        if rate != wavlib.TARGET_RATE:
            resampler = resamplers.get(rate) or resamplers.setdefault(rate, wavlib.Resampler(rate))
        n = wavlib.resampled_length(frames, rate)
        for i in range(c0, c1):
            j0 = i * w
            j1 = min(j0 + w, n)
            body = wavlib.encode_wav(wavlib.mono16k_range(piece, info, j0, j1, resampler))
            yield (i, j0 * 1000 // wavlib.TARGET_RATE, j1 * 1000 // wavlib.TARGET_RATE,
                   len(body), body, None)
    return fn


def prepare_segmented(media: DataFrame, keep: Sequence[str], content: str, error: str,
                      chunk_ms: int, segment_chunks: int,
                      decoders: Sequence[D.Decoder] = D.DEFAULT_DECODERS) -> DataFrame:
    """``prepare_chunks`` for long recordings: cut them up first, then prepare the pieces anywhere.

    A cheap pass reads each header and cuts the samples into byte slices of
    ``segment_chunks`` chunks each, with the few frames around them that the
    resampler reads. The slices are shuffled by recording and segment, so
    the pieces of one long recording are prepared in many tasks at once. The
    chunks are the same, byte for byte, as those of the one-pass path, because
    each is computed from the same frames. This costs one shuffle of the
    recordings' bytes, so it suits inputs where a few recordings hold much of
    the audio. Formats other than WAV are not cut; they are prepared whole.
    """
    if segment_chunks < 1:
        raise ValueError("segment_chunks must be at least 1")
    segments = map_rows(media, keep, [content, error], _SEGMENT_FIELDS,
                        fn=_segment_row(chunk_ms, segment_chunks, decoders))
    spread_out = segments.repartition(F.col(keep[0]), F.col("_seg"))
    return map_rows(spread_out, keep, _SEGMENT_INPUTS, PREPARED_FIELDS,
                    fn=_segment_chunks_row(chunk_ms, decoders))


def _load_row(load):
    def fn(content):
        yield (None if content is None else load(content),)
    return fn


def prepare_chunks(media: DataFrame, keep: Sequence[str], content: str = "content",
                   error: str | None = None,
                   chunk_ms: int = wavlib.DEFAULT_CHUNK_MS, spread: bool = False,
                   segment_chunks: int | None = None,
                   decoders: Sequence[D.Decoder] = D.DEFAULT_DECODERS,
                   skip: str | None = None,
                   load: Callable[[object], bytes] | None = None) -> DataFrame:
    """Turn each recording into recogniser-ready WAV chunks in one pass.

    Decodes, resamples to 16 kHz, downmixes to mono, cuts ``chunk_ms`` pieces
    and encodes each as a 16-bit WAV file, holding one chunk of samples at a
    time so that long recordings need bounded memory. One row per chunk with
    ``chunk_index``, ``start_ms``, ``end_ms``, ``n_bytes`` and ``wav``. A
    recording with no frames gives one placeholder row with a null
    ``chunk_index``; an undecodable one, or a row whose ``error`` column is
    already set, gives one such row with ``error`` set. ``spread`` is as in
    :func:`probe_audio`. With ``segment_chunks``, recordings are first cut
    into pieces of that many chunks and the pieces are prepared in parallel
    (see :func:`prepare_segmented`); the rows are the same.

    ``decoders`` are asked in turn whether they read a recording's first
    bytes; one that none reads, or on which one fails, gives an error row.
    ``skip`` names a column of chunk indices, sorted or not, whose rows are
    listed with a null ``wav``: nothing is decoded for them. With ``load``,
    ``content`` only stands for the media, and ``load(content)`` gives its
    bytes in the task that prepares them.
    """
    chunk_frames(chunk_ms)
    src = media
    if error is None:
        src = media.withColumn("_upstream_error", F.lit(None).cast("string"))
        error = "_upstream_error"
    if load is not None:
        rest = list(dict.fromkeys([*keep, error, *([skip] if skip else [])]))
        src = map_rows(src, rest, [content], _fields((content, _BIN)), fn=_load_row(load), spread_key=keep[0] if spread else None)
        spread = False
    if segment_chunks is not None:
        if skip is not None:
            raise ValueError("give either segment_chunks or skip")
        return prepare_segmented(src, keep, content, error, chunk_ms, segment_chunks, decoders)
    return map_rows(src, keep, [content, error, *([skip] if skip else [])], PREPARED_FIELDS,
                    fn=_prepare_row(chunk_ms, decoders), spread_key=keep[0] if spread else None)


# ------------------------------------------------- preparation from storage

#: Chunks of a stored recording that one task reads by default: ten minutes.
FILE_SEGMENT_CHUNKS = 20

_OUTLINE_FIELDS = _fields(("_first", _INT), ("_last", _INT), ("_error", _STR))


def _outline_row(chunk_ms, per_segment, decoders):
    w = wavlib.chunk_frames(chunk_ms)

    def fn(path):
        try:
            with StoredBytes(path) as data:
                decoder = D.choose_decoder(data, decoders)
                recording = decoder.open(data)
            n = -(-wavlib.resampled_length(recording.n_frames, recording.sample_rate) // w)
        except FileNotFoundError:
            yield (None, None, MISSING_FILE)
            return
        except Exception as e:  # Whatever a decoder raises fails its own recording only.
            yield (None, None, D.error_text(e))
            return
        if n == 0:
            yield (None, None, None)
        step = per_segment if decoder.splittable else max(n, 1)
        for first in range(0, n, step):
            yield (first, min(first + step, n), None)
    return fn


def _stored_chunks_row(chunk_ms, decoders):
    none = (None,) * (len(PREPARED_FIELDS) - 1)

    def fn(path, first, last, error):
        if first is None:
            yield none + (error,)
            return
        try:
            with StoredBytes(path) as data:
                yield from _chunk_rows(data, D.choose_decoder(data, decoders).open(data), chunk_ms, (), first, last)
        except Exception as e:  # As above.
            yield none + (D.error_text(e),)
    return fn


def prepare_stored_files(files: DataFrame, keep: Sequence[str], path: str = "path",
                         chunk_ms: int = wavlib.DEFAULT_CHUNK_MS, segment_chunks: int = FILE_SEGMENT_CHUNKS,
                         decoders: Sequence[D.Decoder] = D.DEFAULT_DECODERS) -> DataFrame:
    """``prepare_chunks`` for files that are named, not loaded: no media byte enters a table or a shuffle.

    A first pass reads the headers and lists each recording's segments of
    ``segment_chunks`` chunks. Only those names and numbers are dealt out; each
    task then reads its own byte range from storage, one chunk at a time, so
    many tasks share a long recording and its length costs none of them memory.
    ``files`` needs the ``keep`` columns and ``path``, which every executor must
    reach. A missing file gives an error row.
    """
    if segment_chunks < 1:
        raise ValueError("segment_chunks must be at least 1")
    cols = list(dict.fromkeys([*keep, path]))
    outline = map_rows(files, cols, [path], _OUTLINE_FIELDS, fn=_outline_row(chunk_ms, segment_chunks, decoders))
    tasks = files.sparkSession.sparkContext.defaultParallelism
    dealt = outline.repartition(max(tasks, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))), path, "_first")
    return map_rows(dealt, keep, [path, "_first", "_last", "_error"], PREPARED_FIELDS, fn=_stored_chunks_row(chunk_ms, decoders))
