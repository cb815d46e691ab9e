"""Admission control for file streams: which files are ingested, and how many per micro-batch."""

# By default Spark's file source skips files a week older than the newest it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options to ingest every file, oldest first, with an optional limit per micro-batch."""
    rate_limit = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": str(files_per_batch)}
    )
    return NO_FILE_AGE_LIMIT | rate_limit
