"""Checkpoints for a run's completed steps, stored alongside the tables so that another process can resume."""

import logging
import time
from collections.abc import Callable
from typing import Any

from rosterlake.errors import RosterlakeError
from rosterlake.storage.folder import Folder

log = logging.getLogger(__name__)

RETRY_DELAYS_SECONDS = (1, 10)


class ProgressStore:
    """Stores the result of each completed step in its own JSON checkpoint file."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def finished(self, step: str) -> bool:
        """Return whether this or an earlier process completed the step."""
        return self.folder.holds(f"{step}.json")

    def outcome(self, step: str) -> Any:
        """Return the stored result of a completed step."""
        return self.folder.read_note(f"{step}.json")

    def record(self, step: str, result: Any) -> None:
        """Mark a step as completed and store its result."""
        self.folder.write_note(f"{step}.json", result)

    def once(self, step: str, action: Callable[[], Any]) -> Any:
        """Run a step unless it has already completed, and return its result.

        The process may crash between running the action and writing the checkpoint, so the action must be idempotent.
        """
        if self.finished(step):
            return self.outcome(step)
        result = with_retries(step, action)
        self.record(step, result)
        return result


def with_retries(step: str, action: Callable[[], Any]) -> Any:
    """Run a step, retrying on failure after each delay in ``RETRY_DELAYS_SECONDS``."""
    for delay in RETRY_DELAYS_SECONDS:
        try:
            return action()
        except RosterlakeError:
            # Data validation errors are deterministic, so a retry would fail the same way.
            raise
        except Exception:
            log.warning(
                "Step %s failed, and is tried again in %s s.",
                step,
                delay,
                exc_info=True,
            )
            time.sleep(delay)
    return action()
