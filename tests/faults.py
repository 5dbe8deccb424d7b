"""Fault injection at the points where a job could lose or duplicate data."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from haulsight.sources.filesystem import Folder


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_at_publish(number: int, after: bool = False) -> Iterator[None]:
    """Raise `Stopped` just before the job's `number`th publish of a store version, or just after if `after` is set."""
    original_publish = Folder.publish_text
    call_counter = count(1)

    def failing_publish(folder: Folder, name: str, text: str) -> None:
        should_fail = next(call_counter) == number
        if after or not should_fail:
            original_publish(folder, name, text)
        if should_fail:
            raise Stopped

    with patch.object(Folder, "publish_text", failing_publish):
        yield
