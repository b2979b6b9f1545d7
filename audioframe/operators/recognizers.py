"""Pluggable speech recognisers.

A recogniser is a small picklable factory. Each Spark task calls ``open()``
once and sends every chunk of its partition through the returned session, so
connections are reused within a task and never shared across processes.

A session answers ``recognize(wav) -> (http_status, body, attempts)``: the
status and body of the last attempt (status None when no reply came back) and
the number of requests made. The body is parsed in Spark, not here.
"""

from __future__ import annotations

import json
import random
import time
from dataclasses import dataclass, field

from audioframe.functions import wav as wavlib


class Recognizer:
    """Base factory; subclasses return a session from :meth:`open`."""

    def open(self):
        raise NotImplementedError


@dataclass(frozen=True)
class LevelRecognizer(Recognizer):
    """Reads level-coded audio: one character per 10 ms of 16 kHz mono 16-bit WAV.

    The character is the sample at frame ``80 + 160 k`` divided by 256 and
    rounded. It stands in for a speech model when checking a whole dataflow,
    because a known script encoded as levels must come back unchanged. Input
    that is not 16 kHz mono 16-bit WAV is rejected with status 400.
    """

    def open(self):
        return _LevelSession()


class _LevelSession:
    def recognize(self, wav: bytes):
        try:
            info = wavlib.parse_wav(wav)
        except wavlib.WavError as e:
            return 400, json.dumps({"error": str(e)}), 1
        if (info.sample_rate, info.channels, info.bits) != (wavlib.TARGET_RATE, 1, 16):
            return 400, json.dumps({"error": "expected 16 kHz mono 16-bit WAV"}), 1
        samples = wavlib.samples_int16(wav, info)[:, 0]
        text = wavlib.level_script(samples, wavlib.TARGET_RATE)
        return 200, json.dumps({"transcription": text}), 1

    def close(self):
        pass


@dataclass(frozen=True)
class HttpRecognizer(Recognizer):
    """POSTs each chunk as a multipart upload with one part named ``audio``.

    The endpoint is fixed when the factory is built on the driver. Requests
    have a timeout; connection errors, timeouts, 429 and 5xx replies are
    retried with exponential backoff and jitter up to ``max_attempts``.
    """

    endpoint: str
    timeout_s: float = 60.0
    max_attempts: int = 4
    backoff_s: float = 1.0
    headers: dict = field(default_factory=dict)

    def open(self):
        import requests

        s = requests.Session()
        s.headers.update(self.headers)
        return _HttpSession(self, s)


class _HttpSession:
    def __init__(self, cfg: HttpRecognizer, session):
        self.cfg = cfg
        self.session = session

    def recognize(self, wav: bytes):
        import requests

        status, body = None, None
        for attempt in range(1, self.cfg.max_attempts + 1):
            try:
                r = self.session.post(self.cfg.endpoint,
                                      files={"audio": ("chunk.wav", wav, "audio/wav")},
                                      timeout=self.cfg.timeout_s)
                status, body = r.status_code, r.text
            except requests.RequestException:
                status, body = None, None
            if status is not None and status != 429 and not 500 <= status <= 599:
                return status, body, attempt
            if attempt < self.cfg.max_attempts:
                time.sleep(self.cfg.backoff_s * (2 ** (attempt - 1)) * (1 + random.random()))
        return status, body, self.cfg.max_attempts

    def close(self):
        self.session.close()
