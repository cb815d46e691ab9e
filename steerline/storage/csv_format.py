"""The CSV dialect for all of this library's output. Any string round-trips unchanged."""

from steerline.functions.clock import format_utc_offset

_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": format_utc_offset(),
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Values may contain line breaks, so files are not splittable across tasks. Rows past this limit roll over to a new file.
ROWS_PER_FILE = 250_000

WRITE_OPTIONS = _DIALECT | {"maxRecordsPerFile": str(ROWS_PER_FILE)}

# For batches that must be written to a single file regardless of size.
NO_FILE_ROW_LIMIT = {"maxRecordsPerFile": "0"}

# An empty field is read as null regardless of nullValue. Setting it to a sentinel that no feed sends
# prevents a quoted "" from being read as null too.
READ_OPTIONS = _DIALECT | {
    "multiLine": "true",
    "nullValue": "\u0000null",
    "mode": "FAILFAST",
}

# For outputs whose timestamps have at most millisecond precision.
MILLISECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}


def write_options(file_format: str, num_columns: int) -> dict[str, str]:
    """Return a format's writer options. Single-column CSV uses the null sentinel, since readers skip empty lines."""
    if file_format != "csv":
        return {}
    return WRITE_OPTIONS | (
        {"nullValue": READ_OPTIONS["nullValue"]} if num_columns == 1 else {}
    )


def read_options(file_format: str) -> dict[str, str]:
    """Return the reader options for files written with :func:`write_options`."""
    return READ_OPTIONS if file_format == "csv" else {}
