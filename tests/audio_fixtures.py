"""Level-coded WAV files built in the tests.

A script over [A-Za-z0-9 ] becomes audio where each character lasts 10 ms
at the 16-bit level ``code point * 256`` (stereo: +512 and -512). The level
recogniser reads the script back, so a transcript can be checked exactly.
"""

from __future__ import annotations

import struct

import numpy as np


def levels(script: str, rate: int, channels: int = 1) -> np.ndarray:
    per = rate // 100
    lv = np.repeat(np.array([ord(c) * 256 for c in script], dtype=np.int32), per)
    if channels == 1:
        return lv[:, None]
    return np.stack([lv + 512, lv - 512], axis=1)


def encode(frames16: np.ndarray, rate: int, bits: int = 16, extensible: bool = False,
           list_chunk: bool = False) -> bytes:
    """A WAV file holding int16-valued frames at the given sample width."""
    channels = frames16.shape[1]
    f = np.clip(frames16, -32768, 32767).astype(np.int64)
    if bits == 8:
        data = (np.clip((f // 256) + 128, 0, 255)).astype(np.uint8).tobytes()
    elif bits == 16:
        data = f.astype("<i2").tobytes()
    elif bits == 24:
        v = (f * 256).astype("<i4")
        data = v.view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
    else:
        data = (f * 65536).astype("<i4").tobytes()
    block = channels * bits // 8
    if extensible:
        fmt = struct.pack("<HHIIHHHHI16s", 0xFFFE, channels, rate, rate * block, block, bits,
                          22, bits, 0, struct.pack("<H", 1) + b"\x00" * 14)
    else:
        fmt = struct.pack("<HHIIHH", 1, channels, rate, rate * block, block, bits)
    body = b"WAVE" + b"fmt " + struct.pack("<I", len(fmt)) + fmt
    if list_chunk:
        info = b"INFOISFT\x06\x00\x00\x00tests\x00"
        body += b"LIST" + struct.pack("<I", len(info)) + info
    body += b"data" + struct.pack("<I", len(data)) + data
    return b"RIFF" + struct.pack("<I", len(body)) + body


def script_wav(script: str, rate: int = 16000, channels: int = 1, bits: int = 16,
               **kw) -> bytes:
    return encode(levels(script, rate, channels), rate, bits, **kw)


def pieces(script: str, chars_per_chunk: int = 3000) -> str:
    """The transcript the level recogniser gives: pieces of a chunk's length, one space apart."""
    return " ".join(script[i:i + chars_per_chunk] for i in range(0, len(script), chars_per_chunk))
