"""Fault injection that interrupts a job at commit boundaries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from molinete.warehouse.folder import Folder

_STOP_REASON = "stopped by the test"


@contextmanager
def stopped(after_changes: int) -> Iterator[None]:
    """Inject a failure right after `after_changes` table commits and expect the block to raise it.

    With 0, the failure occurs after the first change's files are written but before they are
    committed.
    """
    original_create_text = Folder.create_text
    commit_counter = count(1)

    def commit_or_fail(folder: Folder, name: str, text: str) -> bool:
        commit_number = next(commit_counter)
        committed = commit_number <= after_changes and original_create_text(
            folder, name, text
        )
        if commit_number >= after_changes:
            raise RuntimeError(_STOP_REASON)
        return committed

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_STOP_REASON
    ):
        patch.setattr(Folder, "create_text", commit_or_fail)
        yield
