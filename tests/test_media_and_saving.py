"""Fetching, archiving, reading real folders, strict replies and the request log's reconciliation."""

from __future__ import annotations

import datetime
import os

import pytest

from audio_fixtures import script_wav
from audioframe.functions.replies import read_replies
from audioframe.operators.recognizers import HttpRecognizer, LevelRecognizer
from audioframe.operators.reply_log import daily_sources_approx, reconcile
from audioframe.plans import jobs as J
from audioframe.plans import transcribe as T
from audioframe.sources import media as M

DAY = datetime.datetime(2027, 1, 5, 12)


def _downloads(spark, *rows):
    return spark.createDataFrame(
        [(i, url, DAY + datetime.timedelta(minutes=i), status, "audio/wav", body)
         for i, (url, status, body) in enumerate(rows)],
        "fetch_id long, url string, fetched_at timestamp, http_status int, content_type string, content binary")


def test_a_later_fetch_of_equal_length_replaces_the_archived_file(spark, scratch_dir):
    for body in (b"RIFF-old", b"RIFF-new"):
        media = spark.createDataFrame([("youtu.be/a", body, "audio/wav")], "source string, content binary, content_type string")
        path = M.archive_media(media, f"file://{scratch_dir}/archive").collect()[0].absolute_path
        with open(path.removeprefix("file://"), "rb") as fh:
            assert fh.read() == body
    assert len(os.listdir(f"{scratch_dir}/archive")) == 1


def test_a_folder_and_a_link_list_on_disk_are_transcribed(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "inbox")
    os.makedirs(os.path.join(folder, "old"))
    for name, data in {"a.wav": script_wav("salom"), "_b.wav": script_wav("dunyo"), ".c.wav": b"",
                       "old/d.wav": script_wav("eski")}.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    links = os.path.join(scratch_dir, "links.txt")
    with open(links, "w", newline="") as fh:
        fh.write("\r\n youtu.be/ok\t\r\nyoutu.be/ok\nyoutu.be/gone\n/no/such.wav\n")
    fetcher = M.RecordedFetcher(_downloads(spark, ("youtu.be/ok", 200, script_wav("havola")), ("youtu.be/gone", 404, b"no")))
    out = T.transcribe_folder(spark, folder, links, fetcher, T.TranscribeOptions(LevelRecognizer()), f"{scratch_dir}/archive")
    rows = {r.source: r for r in out.collect()}
    assert {s.removeprefix(folder + "/"): r.transcription for s, r in rows.items() if r.error is None} == {
        "a.wav": "salom", "_b.wav": "dunyo", "youtu.be/ok": "havola"}
    assert {s.removeprefix(folder + "/") for s, r in rows.items() if r.error} == {".c.wav", "youtu.be/gone", "/no/such.wav"}


def test_a_recogniser_must_be_given(spark, scratch_dir):
    with pytest.raises(TypeError, match="recognizer"):
        J.transcribe_sources(spark, scratch_dir)


class _Reply:
    headers = {"content-type": "audio/wav"}

    def __init__(self, status, body=b"", text=""):
        self.status_code, self.content, self.text = status, body, text


class _Session:
    """Answers requests from a prepared list; an exception in it is raised."""

    def __init__(self, *answers):
        self.answers, self.calls = list(answers), []

    def _next(self, url, **kw):
        self.calls.append((url, kw))
        answer = self.answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        return answer

    get = post = _next


def test_http_fetcher_adds_a_scheme_and_reports_every_request_error():
    requests = pytest.importorskip("requests")
    fetch = M._HttpFetchFn(M.HttpFetcher(max_attempts=2, backoff_s=0))
    fetch.session = _Session(_Reply(503), _Reply(200, b"RIFF"))
    (body, _, _, attempts, status, error), = fetch("youtube.com/watch?v=a")
    assert (body, attempts, status, error) == (b"RIFF", 2, 200, None)
    assert fetch.session.calls[0][0] == "https://youtube.com/watch?v=a"
    fetch.session = _Session(requests.exceptions.ChunkedEncodingError(), requests.exceptions.InvalidURL())
    (body, _, _, attempts, status, error), = fetch("youtu.be/b")
    assert (body, attempts, status) == (None, 2, None) and "InvalidURL" in error


def test_http_recogniser_uploads_one_audio_part_and_retries():
    requests = pytest.importorskip("requests")
    session = HttpRecognizer("https://asr.example/run", max_attempts=3, backoff_s=0).open()
    session.session = _Session(requests.exceptions.ChunkedEncodingError(), _Reply(429), _Reply(200, text="{}"))
    assert session.recognize(b"RIFF") == (200, "{}", 3)
    assert list(session.session.calls[0][1]["files"]) == ["audio"]


def test_only_one_whole_json_object_is_a_valid_reply(spark):
    bodies = {'{"transcription": "x"}': None, ' {"transcription": null} ': None, "{}": "missing_field",
              '{"transcription": "x"} junk': "invalid_json", "{'transcription': 'x'}": "invalid_json",
              '{"transcription": "x"}, {}': "invalid_json", '"x"': "invalid_json", "": "invalid_json", "[1]": "invalid_json",
              '{"transcription": "x"}] junk': "invalid_json", '{"transcription": "x", "p": NaN}': "invalid_json",
              '{"transcription": "x"}} {': "invalid_json", None: "invalid_json"}
    df = spark.createDataFrame([(200, b) for b in bodies], "status int, body string")
    read = read_replies(df, "status")
    assert {r.body: r.error_kind for r in read.collect()} == bodies
    assert [r.text for r in read.where("error_kind IS NULL").collect()] == ["x", None]
    assert read._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2


def test_reconciled_log_counts_answers_inside_and_outside_the_recording(spark):
    ok, bad = '{"transcription": ""}', "oops"
    log = [(1, "a", 0, 1, 200, ok), (1, "a", 0, 1, 200, ok), (2, "a", 1, 1, 200, ok), (3, "a", 1, 2, 500, bad),
           (4, "a", 5, 1, 200, ok), (5, "gone", 0, 1, 200, ok)]
    log = spark.createDataFrame(log, "reply_id long, source string, chunk_index int, attempt int, http_status int, body string")
    expected = spark.createDataFrame([("a", 3), ("b", 0)], "path string, expected_chunks long")
    assert sorted(map(tuple, reconcile(expected, log).collect())) == [("a", 3, 1, 2, 1), ("b", 0, 0, 0, 0)]


def test_copies_of_a_reply_count_once_a_day(spark):
    rows = [(1, "a", 0, DAY, 200), (1, "a", 0, DAY, 200), (2, "a", 1, DAY, 200), (3, "b", 0, DAY, 500)]
    log = spark.createDataFrame(rows, "reply_id long, source string, chunk_index int, sent_at timestamp, http_status int")
    assert [tuple(r)[1:] for r in daily_sources_approx(log).collect()] == [(2, 1, 2)]
