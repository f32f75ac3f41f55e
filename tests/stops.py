"""Fault injection helpers that fail a job between writing its data and committing it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from lexitally.sources.filesystem import Location
from lexitally.streaming.base import StreamJob

INJECTED_FAILURE_MESSAGE = "made-up stop"


@contextmanager
def stop_before_commit() -> Iterator[None]:
    """Inject and expect a failure after data is written, before it is marked complete or moved into place."""
    error = RuntimeError(INJECTED_FAILURE_MESSAGE)
    with (
        patch.object(Location, "make_empty_file", side_effect=error),
        patch.object(Location, "move_onto", side_effect=error),
        pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE),
    ):
        yield


@contextmanager
def stop_after_update(job: StreamJob) -> Iterator[None]:
    """Inject and expect a failure after a micro-batch's results are stored, before Spark commits the batch."""
    original_update = job.update

    def update_and_fail(*args: object) -> None:
        original_update(*args)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with patch.object(job, "update", update_and_fail), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
