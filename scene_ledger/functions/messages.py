"""Log message formats: formatters for ledger messages and parsers for all log lines."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from scene_ledger.functions.text import (
    ColumnOrName,
    as_column,
    blank_if_null,
    regexp_extract_or_null,
    first_line,
)

# Lines logged by the workers' step tracker. With (?d), `.` matches anything but a line feed.
STEP_LINE = r"(?d)^Step '(.+?)' (succeeded in|skipped after|failed after) ([0-9]+\.[0-9]+) seconds\."
FAILED_STEP_START = r"(?d)^Step '(.+?)' failed after "
FAILED_STEP_WITH_REASON = (
    FAILED_STEP_START + r"[0-9]+\.[0-9]+ seconds\. Reason: ([^,]*)"
)
STEP_PREFIX = "Step '"
REASON_PREFIX = " Reason: "

# Lines logged by the ledger on job state changes.
FINAL_PREFIX = "Final status set to "
UPDATE_PREFIX = "Update started from "
RETRY_PREFIX = "Retrying job."
FINAL_LINE = r"^Final status set to (FINISHED|FAILED|SKIPPED)\z"
UPDATE_LINE = r"^Update started from ([0-9]+) to ([0-9]+)\z"
RETRY_LINE = r"(?d)^Retrying job\. Old worker ID: (.*?), new worker ID: (.*), attempt: ([0-9]+)\z"
RESTART_KINDS = ("retry", "update")

# Workers' abbreviations for data, water, snow and cloud cover.
COVER_METRICS = ("dc", "wc", "sc", "cc")


def final_line(status: ColumnOrName) -> Column:
    """Format the log message for a job's final status."""
    return F.concat(F.lit(FINAL_PREFIX), F.upper(status))


def update_line(old_processor: ColumnOrName, new_processor: ColumnOrName) -> Column:
    """Format the log message for a job's reassignment to another processor."""
    return F.format_string(f"{UPDATE_PREFIX}%d to %d", old_processor, new_processor)


def retry_line(
    old_worker: ColumnOrName, new_worker: ColumnOrName, attempt: ColumnOrName
) -> Column:
    """Format the log message for a retry of a failed job."""
    return F.format_string(
        f"{RETRY_PREFIX} Old worker ID: %s, new worker ID: %s, attempt: %d",
        blank_if_null(old_worker),
        blank_if_null(new_worker),
        attempt,
    )


def final_status(message: ColumnOrName) -> Column:
    """Extract the status from a final-status message; null for other messages."""
    has_final_prefix = as_column(message).startswith(FINAL_PREFIX)
    return F.when(
        has_final_prefix, F.lower(regexp_extract_or_null(message, FINAL_LINE))
    )


def restart_kind(message: ColumnOrName) -> Column:
    """Classify a job restart message as `retry` or `update`; null for other messages."""
    message = as_column(message)
    retry_case = F.when(message.startswith(RETRY_PREFIX), "retry")
    return retry_case.when(message.startswith(UPDATE_PREFIX), "update")


def is_skip_message(message: ColumnOrName) -> Column:
    """Check for a worker's skip reason. Case-sensitive, to exclude step and final-status lines."""
    return as_column(message).contains("Skip")


def extract_cover_metric(message: ColumnOrName, metric: str) -> Column:
    """Extract the first percentage logged for the metric, as in `cc: 68.8%`."""
    return F.regexp_extract(message, rf"{metric}:\s*([0-9.]+)%", 1).try_cast("double")


def template(message: ColumnOrName) -> Column:
    """Return the first line with every number masked as `#`."""
    return F.regexp_replace(first_line(message), "[0-9]+", "#")


def failure_signature(error: ColumnOrName) -> Column:
    """Return an error message's template with ASCII case and whitespace normalized."""
    masked = template(blank_if_null(error))
    lowercased = F.translate(masked, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, r"[ \t\r]+", " "))
