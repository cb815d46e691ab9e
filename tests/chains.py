"""Test harness for running a streaming workflow on rows delivered to an inbox."""

from datetime import timedelta
from pathlib import Path

from steerline.sources.inbox import Inbox
from steerline.streaming.workflow import Options, Workflow
from tests.support import table, utc

TRIGGER_INTERVAL = "20 milliseconds"


def minute(offset: float):
    """Return the timestamp ``offset`` minutes after 2025-03-10 12:00 UTC."""
    return utc("2025-03-10 12:00:00") + timedelta(minutes=offset)


class Chain:
    """Workflow test harness. Each :meth:`open` simulates a restart, keeping only state persisted under ``root``."""

    def __init__(
        self,
        spark,
        base_dir: Path,
        schema: str,
        files_per_batch: int | None = None,
        **options,
    ):
        self.spark = spark
        self.root = str(base_dir / "workflow")
        self.inbox = Inbox(spark, str(base_dir / "inbox"), schema)
        self.files_per_batch = files_per_batch
        self.options = Options(**{"buckets": 2} | options)

    def deliver(self, *rows: tuple) -> "Chain":
        self.inbox.deliver(table(self.spark, self.inbox.schema, rows).coalesce(1))
        return self

    def open(self, *steps, **sources) -> Workflow:
        source = self.inbox.stream(self.files_per_batch)
        return Workflow(source, steps or None, self.root, self.options, sources=sources)


def delete_last_commit(workflow: Workflow, step_index: int) -> None:
    """Delete a step's latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(
        workflow.sink(step_index).checkpoint.removeprefix("file:"), "commits"
    )
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
