"""Growing text log files give each line once.  The log texts here are made up."""

import datetime as dt

import pytest

from churnlab.streaming.log_files import ingest_logs, read_logs

STAMP = "2025-01-01 10:00:0{},000 | INFO | "
TEXT = "".join([STAMP.format(1) + "PIPELINE RUN STARTED\r\n", "\n", "Traceback é\n", "lone\rreturn\n", STAMP.format(2) + "done | é\n", "\n"])


@pytest.mark.parametrize("step", [23, 60])
def test_any_steps_equal_one_reading(spark, tmp_path, step):
    logs, table = tmp_path / "logs", str(tmp_path / "table")
    data = TEXT.encode()
    at = dt.datetime(2025, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp()
    want = [("a/runs.log", 1, at + 1, "INFO", "PIPELINE RUN STARTED"), ("a/runs.log", 2, None, None, ""),
            ("a/runs.log", 3, None, None, "Traceback é"), ("a/runs.log", 4, None, None, "lone\rreturn"),
            ("a/runs.log", 5, at + 2, "INFO", "done | é"), ("a/runs.log", 6, None, None, "")]
    (logs / "a").mkdir(parents=True)
    for end in [*range(step, len(data), step), len(data), len(data)]:
        (logs / "a" / "runs.log").write_bytes(data[:end])
        ingest_logs(spark, str(logs), table)
        got = sorted((r["source"], r["line_no"], r["ts"] and r["ts"].timestamp(), r["level"], r["message"])
                     for r in read_logs(spark, table).collect())
        assert got == want[:data[:end].count(b"\n")]
    (logs / "b").mkdir()
    (logs / "b" / "runs.log").write_bytes(b"new host\nunfinished")
    # A batch that was cut off does not count.
    (tmp_path / "table" / "_batch=99").mkdir()
    ingest_logs(spark, str(logs), table)
    assert sorted((r["source"], r["line_no"]) for r in read_logs(spark, table).collect()) == [*[w[:2] for w in want], ("b/runs.log", 1)]
