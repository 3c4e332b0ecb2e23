"""Fault injection helpers that interrupt jobs before, during and after a table commit."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from mailtally.storage.files import Location


class Stopped(Exception):
    """A failure injected by a test."""


@contextmanager
def stop_before_commit():
    """Inject and expect a failure after the job writes its rows but before it commits them."""
    with patch.object(Location, "publish_text", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        yield


@contextmanager
def stop_after_renames(renames: int):
    """Inject and expect a failure during a swap, after the given number of renames."""
    original_move_to = Location.move_to
    rename_counter = count()

    def move_or_fail(source, destination):
        if next(rename_counter) == renames:
            raise Stopped
        original_move_to(source, destination)

    with patch.object(Location, "move_to", move_or_fail), pytest.raises(Stopped):
        yield


@contextmanager
def stops_after_commits():
    """Yield a mutable set of path prefixes; each matching table fails once after recording a swap."""
    original_publish_text = Location.publish_text
    target_prefixes = set()
    failed_paths = set()

    def publish_and_fail(folder, name, text):
        original_publish_text(folder, name, text)
        should_fail = (
            folder.path.startswith(tuple(target_prefixes))
            and folder.path not in failed_paths
        )
        if name == "_swap.json" and should_fail:
            failed_paths.add(folder.path)
            raise Stopped

    with patch.object(Location, "publish_text", publish_and_fail):
        yield target_prefixes
