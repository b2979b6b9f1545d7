"""Media formats that the preparation pass can read.

A decoder looks at the first bytes of a recording and says whether it reads
them; neither the name nor the content type of the media matters. Opened, it
gives the recording's rate, channels and length, and its samples block by block,
so that preparation never holds more than one chunk.

``data`` is the recording's bytes, or a stored file that reads a slice only when
it is taken (:class:`audioframe.sources.media.StoredBytes`). A decoder should
therefore slice it rather than copy it whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol, Sequence

import numpy as np

from audioframe.functions import wav as wavlib

#: Bytes from which a decoder must recognise its format.
HEAD_BYTES = 64


class Recording(Protocol):
    """What an opened recording offers."""

    sample_rate: int
    channels: int
    n_frames: int

    def frames(self, data, start: int, stop: int) -> np.ndarray:
        """Frames ``[start, stop)`` as int16, one column for each channel.

        Calls go forward through a recording, each reaching back by a few frames.
        """


class Decoder:
    """Reads one media format; must be picklable, as it runs in Spark tasks.

    ``splittable`` says that frames far into a recording can be read without
    those before them, so that several tasks may share one file.
    """

    splittable = False

    def accepts(self, head: bytes) -> bool:
        raise NotImplementedError

    def open(self, data) -> Recording:
        raise NotImplementedError


@dataclass(frozen=True)
class WavDecoder(Decoder):
    """Integer-PCM RIFF/WAVE files."""

    splittable = True

    def accepts(self, head: bytes) -> bool:
        return head.startswith(b"RIFF")

    def open(self, data) -> wavlib.WavInfo:
        return wavlib.parse_wav(data)


DEFAULT_DECODERS = (WavDecoder(),)


def choose_decoder(data, decoders: Sequence[Decoder] = DEFAULT_DECODERS) -> Decoder:
    """The first decoder that accepts the bytes; raises when none does."""
    if len(data) == 0:
        raise wavlib.WavError(wavlib.REASON_EMPTY, "no bytes")
    head = bytes(data[:HEAD_BYTES])
    for decoder in decoders:
        if decoder.accepts(head):
            return decoder
    raise wavlib.WavError(wavlib.REASON_NOT_WAV, "no decoder accepts these bytes")


def error_text(error: Exception) -> str:
    """How a failed decoder is reported."""
    return str(error) if isinstance(error, wavlib.WavError) else f"decoder failed: {type(error).__name__}: {error}"
