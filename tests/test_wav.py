"""WAV parsing, resampling, mixing, cutting and encoding helpers."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from audio_fixtures import levels, script_wav
from audioframe.functions import wav as W

SCRIPT = "Salom dunyo 123 "


@pytest.mark.parametrize("rate", [8000, 16000, 32000, 44100, 48000])
@pytest.mark.parametrize("channels", [1, 2])
@pytest.mark.parametrize("bits", [8, 16, 24, 32])
def test_every_format_reads_back_its_script(rate, channels, bits):
    data = script_wav(SCRIPT, rate, channels, bits)
    info = W.parse_wav(data)
    assert (info.sample_rate, info.channels, info.bits) == (rate, channels, bits)
    assert info.n_frames == len(SCRIPT) * (rate // 100)
    mono = W.mono16k(data, info)
    assert len(mono) == info.n_frames * 16000 // rate
    assert W.level_script(mono, 16000) == SCRIPT


def test_extensible_header_and_list_chunk_are_read():
    data = script_wav(SCRIPT, 44100, 2, 24, extensible=True, list_chunk=True)
    info = W.parse_wav(data)
    assert (info.sample_rate, info.channels, info.bits) == (44100, 2, 24)
    assert W.level_script(W.mono16k(data, info), 16000) == SCRIPT


@pytest.mark.parametrize("data,reason", [
    (b"", W.REASON_EMPTY),
    (b"ID3\x03\x00 not audio", W.REASON_NOT_WAV),
    (b"RIFF\x10\x00\x00\x00WAV", W.REASON_BAD_HEADER),
    (b"RIFF\x04\x00\x00\x00WAVE", W.REASON_BAD_HEADER),
])
def test_bad_files_have_a_reason(data, reason):
    with pytest.raises(W.WavError) as e:
        W.parse_wav(data)
    assert e.value.reason == reason


def test_float_samples_are_unsupported():
    data = bytearray(script_wav(SCRIPT))
    data[20:22] = (3).to_bytes(2, "little")  # format code 3: IEEE float, made up here
    with pytest.raises(W.WavError) as e:
        W.parse_wav(bytes(data))
    assert e.value.reason == W.REASON_UNSUPPORTED


def test_long_header_chunks_are_skipped():
    data = script_wav(SCRIPT)
    notes = b"LIST" + (100_000).to_bytes(4, "little") + bytes(100_000)
    assert W.parse_wav(data[:12] + notes + data[12:]).n_frames == len(SCRIPT) * 160


def test_zero_frame_file_decodes_empty():
    info = W.parse_wav(W.wav_header(0))
    assert info.n_frames == 0
    assert list(W.iter_chunks(W.wav_header(0), info)) == []


def _tone(freq, rate, seconds=0.5):
    t = np.arange(int(rate * seconds)) / rate
    return (10000 * np.sin(2 * np.pi * freq * t)).astype(np.int16)[:, None]


def test_resampling_keeps_in_band_tone_and_suppresses_alias():
    kept = W.resample_frames(_tone(1000, 48000), 48000)[:, 0].astype(float)
    gone = W.resample_frames(_tone(12000, 48000), 48000)[:, 0].astype(float)
    inner = slice(200, -200)
    assert np.sqrt(np.mean(kept[inner] ** 2)) > 6500
    assert np.sqrt(np.mean(gone[inner] ** 2)) < 100


def test_downmix_does_not_overflow_at_full_scale():
    frames = np.full((10, 2), 32767, dtype=np.int16)
    assert W.to_int16(W.downmix(frames)).tolist() == [32767] * 10


def test_encoded_chunk_round_trips():
    samples = np.arange(-500, 500, dtype=np.int16)
    data = W.encode_wav(samples)
    assert len(data) == 44 + 2 * len(samples)
    info = W.parse_wav(data)
    assert (info.sample_rate, info.channels, info.bits) == (16000, 1, 16)
    assert W.samples_int16(data, info)[:, 0].tolist() == samples.tolist()


@settings(max_examples=30, deadline=None)
@given(n_chars=st.integers(min_value=0, max_value=700),
       rate=st.sampled_from([8000, 16000, 44100, 48000]),
       chunk_ms=st.sampled_from([1000, 2000, 30000]))
def test_chunks_are_consecutive_and_cover_the_recording(n_chars, rate, chunk_ms):
    script = ("abc XYZ 09" * 80)[:n_chars]
    data = script_wav(script, rate)
    info = W.parse_wav(data)
    chunks = list(W.iter_chunks(data, info, chunk_ms))
    n = W.resampled_length(info.n_frames, rate)
    w = W.chunk_frames(chunk_ms)
    assert len(chunks) == -(-n // w)
    pos = 0
    for i, (idx, j0, j1, s) in enumerate(chunks):
        assert (idx, j0) == (i, pos) and len(s) == j1 - j0 and j1 - j0 <= w
        pos = j1
    assert pos == n
    joined = "".join(W.level_script(c[3], 16000) for c in chunks)
    assert joined == script


def test_chunk_length_must_be_whole_frames():
    assert W.chunk_frames(30000) == 480000
    for bad in (0, -10):
        with pytest.raises(ValueError):
            W.chunk_frames(bad)
    with pytest.raises(ValueError):
        W.chunk_frames(1, 44100)


@pytest.mark.parametrize("rate", [8000, 11025, 22050, 44056, 44100, 48000, 96000])
def test_resampler_agrees_with_the_filter_sum_of_each_frame(rate):
    rng = np.random.default_rng(rate)
    n = rate + 13
    x = rng.normal(0, 8000, n).astype(np.float32)
    r = W.Resampler(rate)
    m = W.resampled_length(n, rate)
    for j0, j1 in [(0, m), (7, m - 5), (m // 3, m // 3 + 1), (m - 1, m)]:
        s0, s1 = r.input_span(j0, j1)
        lo, hi = max(0, s0), min(n, s1)
        at, phase = np.divmod(np.arange(j0, j1) * r.down, r.up)
        reads = np.clip(at[:, None] + r.offsets, 0, n - 1)
        expected = (r.taps[phase] * x[reads]).sum(axis=1)
        out = r.run(x[lo:hi], lo, n, j0, j1)
        assert out.shape == (j1 - j0,)
        assert np.abs(out - expected).max() < 0.05


@pytest.mark.parametrize("rate", [8000, 44100, 48000])
def test_each_read_of_the_input_serves_many_outputs(rate):
    r = W.Resampler(rate)
    assert r.window % r.up == 0 and r.window * r.down == r.step * r.up
    assert min(bank.shape[1] for _, bank in r.banks) >= 32
