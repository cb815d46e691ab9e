"""Hot reloading of a running workflow's steps from a folder of SQL files."""

import logging
import threading
from collections.abc import Mapping
from dataclasses import dataclass

from steerline.plans.step_files import read_step_files
from steerline.plans.steps import Step, StepValidationError, ParamValue
from steerline.streaming.workflow import Workflow

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Edit:
    """A change to a step's SQL or parameters, with the validation error if it was rejected."""

    number: int
    step: Step
    refusal: str | None


class StepFolderEditor:
    """Hot-swaps a step whenever its file or parameter values change.

    A rejected edit is reported once and leaves the workflow unchanged. Parameters can be changed while
    a step's file is invalid; they then apply to the SQL that is currently running.
    """

    def __init__(
        self,
        workflow: Workflow,
        folder: str,
        defaults: Mapping[str, ParamValue] | None = None,
    ):
        self.workflow = workflow
        self.folder = str(folder)
        self.defaults = defaults
        self._seen = dict(enumerate(workflow.steps, 1))

    def apply_edits(self) -> list[Edit]:
        """Poll the folder once, apply any changes and return the attempted edits."""
        steps = read_step_files(self.workflow.spark, self.folder, self.defaults)
        if len(steps) != len(self._seen):
            raise FileNotFoundError(
                f"{self.folder} has {len(steps)} steps, the workflow {len(self._seen)}"
            )
        edits = []
        for step_no, step in enumerate(steps, 1):
            previous = self._seen[step_no]
            running = self.workflow.steps[step_no - 1]
            self._seen[step_no] = step
            edited = running.edited(
                None if step.sql == previous.sql else step, step.params
            )
            if step != previous and edited != running:
                edits.append(Edit(step_no, edited, self._swap(step_no, edited)))
        return edits

    def follow(self, stop: threading.Event, poll_interval_s: float = 1.0) -> None:
        """Keep applying edits until ``stop`` is set, logging rejected edits and failed steps as they occur."""
        reported: set[str] = set()
        while not stop.wait(poll_interval_s):
            messages = {
                str(error).partition("\n")[0] for error in self.workflow.failures()
            }
            try:
                self.apply_edits()
            except FileNotFoundError as error:
                messages.add(str(error))
            for message in messages - reported:
                _logger.error(message)
            reported = messages

    def _swap(self, step_no: int, step: Step) -> str | None:
        try:
            self.workflow.swap(step_no, step)
        except StepValidationError as error:
            _logger.warning("%s; the old SQL keeps running", error)
            return str(error)
        _logger.info(
            "step %d swapped, generation %d", step_no, self.workflow.generation
        )
        return None
