"""Progress markers that distinguish resuming an interrupted run from rerunning a completed one."""

import json

from tallyshelf.sinks.files import Folder

_CLOSED_MARKER = "_CLOSED"
_SETTINGS_FILE = "_settings.json"


def save_or_verify_settings(folder: Folder, **settings: str | float | None) -> None:
    """Save the settings on first use, and raise if a later call passes different ones."""
    if not folder.is_marked(_SETTINGS_FILE):
        folder.publish_text(_SETTINGS_FILE, json.dumps(settings))
    elif (saved_settings := json.loads(folder.read_text(_SETTINGS_FILE))) != settings:
        raise ValueError(
            f"{folder.path} was begun with other settings: {saved_settings}"
        )


class RunJournal:
    """Track the completed steps of a run made up of idempotent steps.

    An interrupted run leaves its attempt open, and the same command then resumes with the
    remaining steps. After a closed attempt, the same command starts over and overwrites its output.
    An open attempt can only be resumed with its original `settings`.
    """

    def __init__(self, folder: Folder, **settings: str | float | None) -> None:
        attempt_number = max(map(int, folder.values("attempt")), default=1)
        if (folder / f"attempt={attempt_number}").is_marked(_CLOSED_MARKER):
            attempt_number += 1
        self._attempt = folder / f"attempt={attempt_number}"
        if self._attempt.names() == [_SETTINGS_FILE]:
            # No step completed, so a new attempt can safely use different settings.
            self._attempt = folder / f"attempt={attempt_number + 1}"
        save_or_verify_settings(self._attempt, **settings)

    def is_finished(self, step: str) -> bool:
        return self._attempt.is_marked(step)

    def finish(self, step: str) -> None:
        self._attempt.mark(step)

    def close(self) -> None:
        self._attempt.mark(_CLOSED_MARKER)
