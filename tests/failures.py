"""Fault injection helpers that interrupt a job between writes."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from undertone.sources.files import HadoopFolder


class Stop(Exception):
    """Raised to simulate the job being killed."""


def fail_after_commits(n_commits: int):
    """Fail after committing ``n_commits`` table versions. The next version is written but never renamed into place."""
    return stop_after_moves(
        n_commits, lambda path: "/step=" in path and "/_superseded/" not in path
    )


@contextmanager
def stop_after_moves(n_moves: int, is_counted=lambda path: True):
    """Allow ``n_moves`` file or directory renames whose target matches ``is_counted``, then raise ``Stop``."""
    original_move_to = HadoopFolder.move_to
    move_counter = count()

    def move_or_fail(source: HadoopFolder, target: HadoopFolder) -> None:
        if is_counted(target.path) and next(move_counter) >= n_moves:
            raise Stop
        original_move_to(source, target)

    with patch.object(HadoopFolder, "move_to", move_or_fail):
        yield
