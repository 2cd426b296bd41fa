"""Fault injection that fails a job after its data is written but before it is committed."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from habitscore.sources.files import Folder


class Stopped(Exception):
    pass


@contextmanager
def inject_commit_failure(folder_name, after=0):
    """Let the first ``after`` commits to folders named ``folder_name`` succeed, and raise ``Stopped`` on the rest."""
    original_publish = Folder.publish_text
    commit_counter = count()

    def publish_or_fail(folder, name, text):
        if folder.path.endswith(f"/{folder_name}") and next(commit_counter) >= after:
            raise Stopped(folder_name)
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail):
        yield
