"""Expressions that parse run-log lines: ``yyyy-MM-dd HH:mm:ss,SSS | LEVEL | message``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlab.functions.time import parse_utc

# A stamped line: time, ' | ', level, ' | ', message (which may itself hold ' | ').
STAMPED = r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) \| ([^|]*?) \| (.*)"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"

RUN_STARTED = "PIPELINE RUN STARTED"
RUN_COMPLETED = "PIPELINE RUN COMPLETED"
RUN_FAILED = "PIPELINE RUN FAILED"
# The duration at the end of a success message: '... in 25.97s'.
DURATION = r"(?s)^.* in ([0-9]+(?:\.[0-9]+)?)s"
ROWS_READ = r"rows=([0-9]+)"
INGESTION_OK = "INGESTION: success"
STAGES = ["INGESTION", "PREPROCESSING", "EDA", "TRAINING", "EVALUATION", "MLOPS"]
# A stage name is the message text before the first ':' or ' ['.
STAGE_PREFIX = r"^(.*?)(?::| \[)"


def without_trailing_cr(line: Column) -> Column:
    """The line with one trailing carriage return removed."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def stamp_time(body: Column) -> Column:
    """Timestamp of a stamped line, or null (cut-off or invalid times included)."""
    text = F.regexp_extract(body, STAMPED, 1)
    return F.when(text != "", parse_utc(text, TIME_FORMAT))


def finish_status(message: Column) -> Column:
    """'success' or 'failed' for a run's finish message, else null."""
    return (F.when(message.startswith(RUN_COMPLETED), F.lit("success"))
            .when(message.startswith(RUN_FAILED), F.lit("failed")))


def success_duration(message: Column) -> Column:
    """Seconds in the final ' in <number>s' of a message, or null."""
    text = F.regexp_extract(message, DURATION, 1)
    return F.when(text != "", text.cast("double"))


def rows_read(message: Column) -> Column:
    text = F.regexp_extract(message, ROWS_READ, 1)
    return F.when(text != "", text.try_cast("bigint"))


def stage_name(message: Column) -> Column:
    """The pipeline stage a stamped message belongs to, or null."""
    prefix = F.regexp_extract(message, STAGE_PREFIX, 1)
    return F.when(prefix.isin(*STAGES), prefix)
