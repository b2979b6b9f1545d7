"""Per-recording audio helpers used inside Arrow-batched Spark tasks.

These are small NumPy routines: parse a RIFF/WAVE header, view the samples as
16-bit PCM, mix channels, resample block by block with a windowed-sinc filter,
and write WAV chunks. Spark partitions and shuffles the recordings; each task
calls these helpers on one recording at a time.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass
from typing import Iterator

import numpy as np

# Target format of every chunk sent to the recogniser.
TARGET_RATE = 16000
TARGET_CHANNELS = 1
TARGET_BITS = 16
DEFAULT_CHUNK_MS = 30000
WAV_HEADER_BYTES = 44

# Format codes of the "fmt " chunk: integer PCM and the extensible wrapper.
WAVE_FORMAT_PCM = 1
WAVE_FORMAT_EXTENSIBLE = 0xFFFE
SUPPORTED_BITS = (8, 16, 24, 32)
SUPPORTED_CHANNELS = (1, 2)

# Reasons a file cannot be decoded.
REASON_EMPTY = "empty"
REASON_NOT_WAV = "not_wav"
REASON_BAD_HEADER = "bad_header"
REASON_UNSUPPORTED = "unsupported"

# Resampler: zero crossings of the sinc kept on each side, and the Kaiser shape.
_SINC_ZEROS = 8
_KAISER_BETA = 8.0
_PASS_FRACTION = 0.92
# Output frames computed per vectorised step, bounding the temporary arrays.
_BLOCK_FRAMES = 1 << 15
# Neighbouring outputs of one matrix product: more of them share each read of the input, but multiply more zeros.
_BANK_OUTPUTS = 32


class WavError(ValueError):
    """A recording that cannot be decoded; ``reason`` says why."""

    def __init__(self, reason: str, detail: str):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason


@dataclass(frozen=True)
class WavInfo:
    sample_rate: int
    channels: int
    bits: int
    data_offset: int
    data_len: int

    @property
    def frame_bytes(self) -> int:
        return self.channels * self.bits // 8

    @property
    def n_frames(self) -> int:
        return self.data_len // self.frame_bytes

    def frames(self, data, start: int, stop: int) -> np.ndarray:
        """Frames ``[start, stop)`` of the file whose header this is."""
        return samples_int16(data, self, start, stop)


def parse_wav(data: bytes | memoryview) -> WavInfo:
    """Read the header of a RIFF/WAVE file holding integer PCM.

    Chunks other than "fmt " and "data" (LIST and the like) are skipped. A
    data chunk that declares more bytes than the file holds is read as far as
    it goes.
    """
    n = len(data)
    if n == 0:
        raise WavError(REASON_EMPTY, "no bytes")
    if bytes(data[:4]) != b"RIFF":
        raise WavError(REASON_NOT_WAV, "no RIFF tag")
    if n < 12 or bytes(data[8:12]) != b"WAVE":
        raise WavError(REASON_BAD_HEADER, "no WAVE tag")
    pos = 12
    fmt = None
    while pos + 8 <= n:
        cid = bytes(data[pos:pos + 4])
        size = int.from_bytes(data[pos + 4:pos + 8], "little")
        body = pos + 8
        if cid == b"fmt ":
            if size < 16 or body + 16 > n:
                raise WavError(REASON_BAD_HEADER, "fmt chunk cut off")
            tag, channels, rate, _byte_rate, _align, bits = struct.unpack("<HHIIHH", bytes(data[body:body + 16]))
            if tag == WAVE_FORMAT_EXTENSIBLE:
                if size < 40 or body + 40 > n:
                    raise WavError(REASON_BAD_HEADER, "extensible fmt chunk cut off")
                tag = int.from_bytes(data[body + 24:body + 26], "little")
            fmt = (tag, channels, rate, bits)
        elif cid == b"data":
            if fmt is None:
                raise WavError(REASON_BAD_HEADER, "data chunk before fmt chunk")
            tag, channels, rate, bits = fmt
            if tag != WAVE_FORMAT_PCM or bits not in SUPPORTED_BITS \
                    or channels not in SUPPORTED_CHANNELS or rate <= 0:
                raise WavError(REASON_UNSUPPORTED,
                               f"format {tag}, {channels} channels, {bits} bits, {rate} Hz")
            return WavInfo(rate, channels, bits, body, min(size, n - body))
        pos = body + size + (size & 1)
    if fmt is None:
        raise WavError(REASON_BAD_HEADER, "no fmt chunk")
    raise WavError(REASON_BAD_HEADER, "no data chunk")


def samples_int16(data: bytes | memoryview, info: WavInfo, start: int = 0,
                  stop: int | None = None) -> np.ndarray:
    """Frames ``[start, stop)`` as an ``(frames, channels)`` int16 array.

    8-bit unsigned samples become ``(v - 128) * 256``; 24 and 32-bit samples
    keep their top 16 bits.
    """
    stop = info.n_frames if stop is None else min(stop, info.n_frames)
    start = max(0, min(start, stop))
    width = info.bits // 8
    lo = info.data_offset + start * info.frame_bytes
    hi = info.data_offset + stop * info.frame_bytes
    raw = np.frombuffer(data[lo:hi], dtype=np.uint8)
    if width == 1:
        out = (raw.astype(np.int16) - 128) * 256
    elif width == 2:
        out = raw.view("<i2")
    else:
        top = raw.reshape(-1, width)[:, width - 2:width]
        out = np.ascontiguousarray(top).view("<i2").reshape(-1)
    return out.reshape(-1, info.channels)


def downmix(frames: np.ndarray) -> np.ndarray:
    """Mean over channels as float32, computed without int16 overflow."""
    total = frames[:, 0].astype(np.float32)
    for c in range(1, frames.shape[1]):
        total += frames[:, c]
    return total if frames.shape[1] == 1 else total / np.float32(frames.shape[1])


def resampled_length(n_frames: int, rate: int, target: int = TARGET_RATE) -> int:
    return n_frames * target // rate


class Resampler:
    """Windowed-sinc rate converter evaluated at exact rational positions.

    Output frame ``j`` sits at input position ``j * rate / target``. The filter
    cut-off is below the lower of the two Nyquist limits, so content that the
    target rate cannot hold is suppressed before it can alias. Each phase of
    the filter is normalised to unit gain, so a constant signal stays constant.
    Any output range can be computed on its own, which lets long recordings be
    processed in bounded blocks.
    """

    def __init__(self, rate: int, target: int = TARGET_RATE):
        self.rate = rate
        self.target = target
        g = math.gcd(rate, target)
        self.up = target // g
        self.down = rate // g
        fc = 0.5 * min(1.0, target / rate) * _PASS_FRACTION
        self.half = int(math.ceil(_SINC_ZEROS / (2.0 * fc)))
        self.offsets = np.arange(-self.half + 1, self.half + 1)
        frac = np.arange(self.up) / self.up
        d = self.offsets[None, :] - frac[:, None]
        # Kaiser window evaluated at the exact tap distances.
        r = np.clip(1.0 - (d / self.half) ** 2, 0.0, None)
        w = np.i0(_KAISER_BETA * np.sqrt(r)) / np.i0(_KAISER_BETA)
        h = 2 * fc * np.sinc(2 * fc * d) * w
        h /= h.sum(axis=1, keepdims=True)
        self.taps = h.astype(np.float32)
        # A window gives a whole number of filter periods, and enough outputs for one product.
        periods = -(-_BANK_OUTPUTS // self.up)
        self.window, self.step = self.up * periods, self.down * periods
        self.banks = self._tap_banks()

    def _tap_banks(self) -> list[tuple[int, np.ndarray]]:
        """Taps laid out so that matrix products compute ``window`` outputs per input window.

        Output ``q * window + r`` reads input from ``q * step + (r * down) // up``
        with the filter phase ``(r * down) % up``. A bank holds neighbouring
        outputs of a window: its offset in the window and, per output, the
        taps of every input that the bank reads.
        """
        banks = []
        for r0 in range(0, self.window, _BANK_OUTPUTS):
            r1 = min(self.window, r0 + _BANK_OUTPUTS)
            lead = r0 * self.down // self.up
            bank = np.zeros(((r1 - 1) * self.down // self.up - lead + 2 * self.half, r1 - r0), dtype=np.float32)
            for r in range(r0, r1):
                c, phase = divmod(r * self.down, self.up)
                bank[c - lead:c - lead + 2 * self.half, r - r0] = self.taps[phase]
            banks.append((lead, bank))
        return banks

    def input_span(self, j0: int, j1: int) -> tuple[int, int]:
        """Input frames needed for output frames ``[j0, j1)``."""
        b0 = (j0 * self.down) // self.up
        b1 = ((j1 - 1) * self.down) // self.up
        return b0 - self.half + 1, b1 + self.half + 1

    def run(self, x: np.ndarray, x_start: int, n_in: int, j0: int, j1: int) -> np.ndarray:
        """Output frames ``[j0, j1)`` from mono float32 ``x`` holding input ``[x_start, ...)``.

        Positions before 0 or at and after ``n_in`` repeat the edge samples.
        """
        span = self.banks[-1][0] + len(self.banks[-1][1])
        rows = max(1, _BLOCK_FRAMES // self.window)
        stop = -(-j1 // self.window)
        parts = []
        for q0 in range(j0 // self.window, stop, rows):
            q1 = min(q0 + rows, stop)
            first = q0 * self.step - self.half + 1 - x_start
            last = first + (q1 - 1 - q0) * self.step + span
            # Rows may reach past [j0, j1); those outputs are dropped, so any sample will do.
            read = x[max(first, 0):max(last, 0)]
            if first < 0 or last > len(x):
                read = np.pad(read, (max(-first, 0), max(last - len(x), 0)), mode="edge")
            windows = np.lib.stride_tricks.sliding_window_view(read, span)[::self.step]
            # Overlapping windows are copied apart, as fast matrix products need.
            parts.append(np.concatenate([np.ascontiguousarray(windows[:, a:a + len(bank)]) @ bank for a, bank in self.banks],
                                        axis=1).reshape(-1))
        out = np.concatenate(parts) if parts else np.empty(0, dtype=np.float32)
        lead = j0 - (j0 // self.window) * self.window
        return out[lead:lead + (j1 - j0)]


def to_int16(x: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(x), -32768, 32767).astype("<i2")


def mono16k_range(data, info, j0: int, j1: int, resampler: Resampler | None) -> np.ndarray:
    """Frames ``[j0, j1)`` of the recording as 16 kHz mono int16.

    ``info`` is a WAV header or another opened recording
    (:class:`audioframe.functions.decoders.Recording`).
    """
    if j1 <= j0:
        return np.empty(0, dtype="<i2")
    if resampler is None:
        frames = info.frames(data, j0, j1)
        if info.channels == 1:
            return np.ascontiguousarray(frames[:, 0]).astype("<i2", copy=False)
        return to_int16(downmix(frames))
    s0, s1 = resampler.input_span(j0, j1)
    lo, hi = max(0, s0), min(info.n_frames, s1)
    x = downmix(info.frames(data, lo, hi))
    return to_int16(resampler.run(x, lo, info.n_frames, j0, j1))


def chunk_frames(chunk_ms: int, rate: int = TARGET_RATE) -> int:
    """Frames per chunk; the chunk length must be a whole number of frames."""
    num = rate * chunk_ms
    if chunk_ms <= 0 or num % 1000:
        raise ValueError(f"chunk_ms={chunk_ms} is not a whole number of frames at {rate} Hz")
    return num // 1000


def iter_chunks(data, info, chunk_ms: int = DEFAULT_CHUNK_MS, first: int = 0, last: int | None = None
                ) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Yield ``(chunk_index, start_frame, end_frame, int16 samples)`` at 16 kHz mono.

    Chunks are consecutive and do not overlap; only the recording's last may be
    short and it is not padded. Only one chunk is held in memory at a time.
    With ``first`` and ``last``, only the chunks from one to before the other
    are read.
    """
    w = chunk_frames(chunk_ms)
    resampler = None if info.sample_rate == TARGET_RATE else Resampler(info.sample_rate)
    n = resampled_length(info.n_frames, info.sample_rate)
    stop = n if last is None else min(n, last * w)
    for i, j0 in enumerate(range(first * w, stop, w), first):
        j1 = min(j0 + w, n)
        yield i, j0, j1, mono16k_range(data, info, j0, j1, resampler)


def wav_header(n_frames: int, rate: int = TARGET_RATE, channels: int = TARGET_CHANNELS,
               bits: int = TARGET_BITS) -> bytes:
    """The 44-byte header of a plain PCM WAV file."""
    block = channels * bits // 8
    data_len = n_frames * block
    return struct.pack("<4sI4s4sIHHIIHH4sI", b"RIFF", 36 + data_len, b"WAVE", b"fmt ", 16,
                       WAVE_FORMAT_PCM, channels, rate, rate * block, block, bits,
                       b"data", data_len)


def encode_wav(samples: np.ndarray, rate: int = TARGET_RATE) -> bytes:
    """A standalone mono 16-bit WAV file holding ``samples``."""
    s = np.ascontiguousarray(samples, dtype="<i2")
    return wav_header(len(s), rate) + s.tobytes()


def level_script(samples: np.ndarray, rate: int) -> str:
    """Read a level-coded signal: one character per whole 10 ms.

    The character is the sample in the middle of each 10 ms (channel mean for
    multi-channel input) divided by 256 and rounded.
    """
    p = rate // 100
    if samples.ndim == 2:
        samples = downmix(samples)
    n = len(samples) // p
    if n == 0:
        return ""
    mid = samples[p // 2 + p * np.arange(n)].astype(np.float64)
    codes = np.clip(np.floor(mid / 256.0 + 0.5), 0, 0x10FFFF).astype(np.int64)
    return "".join(map(chr, codes.tolist()))


def resample_frames(frames: np.ndarray, rate: int, target: int = TARGET_RATE) -> np.ndarray:
    """All frames of an ``(n, channels)`` int16 array at ``target`` Hz, channel by channel."""
    if rate == target:
        return frames
    n = frames.shape[0]
    m = resampled_length(n, rate, target)
    out = np.empty((m, frames.shape[1]), dtype="<i2")
    if m == 0:
        return out
    r = Resampler(rate, target)
    for c in range(frames.shape[1]):
        x = frames[:, c].astype(np.float32)
        out[:, c] = to_int16(r.run(x, 0, n, 0, m))
    return out


def mono16k(data, info: WavInfo) -> np.ndarray:
    """The whole recording as 16 kHz mono int16."""
    resampler = None if info.sample_rate == TARGET_RATE else Resampler(info.sample_rate)
    n = resampled_length(info.n_frames, info.sample_rate)
    w = _BLOCK_FRAMES * 8
    return np.concatenate([mono16k_range(data, info, j0, min(j0 + w, n), resampler)
                           for j0 in range(0, n, w)] or [np.empty(0, dtype="<i2")])


def duration_ms(n_frames: int, rate: int) -> int:
    return n_frames * 1000 // rate
