"""Simulate a job crash after its rows are written but before they are committed."""

from unittest import mock

from reelbook.files import HadoopFileSystem


class Stopped(Exception):
    """Raised to simulate process termination."""


def interrupt_before_commit(table_path: str, commit_number: int):
    """Return a context manager that makes the given commit to the table raise `Stopped`."""
    original_touch = HadoopFileSystem.touch

    def touch_or_raise(fs, path):
        if path.startswith(f"{table_path}/_commits/{commit_number:012d}"):
            raise Stopped(path)
        original_touch(fs, path)

    return mock.patch.object(HadoopFileSystem, "touch", touch_or_raise)
