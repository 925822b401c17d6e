"""Fault injection: crash a job after it has written its data but before it commits."""

import itertools
from unittest import mock

from wardbook.sources.files import HadoopPath


class Interrupted(Exception):
    pass


def fail_before_commit(after=0):
    """Return a patch that allows the first `after` control file writes and fails every later one."""
    original_create_text = HadoopPath.create_text
    call_counter = itertools.count()

    def create_text_or_fail(path, text):
        if next(call_counter) >= after:
            raise Interrupted(str(path))
        original_create_text(path, text)

    return mock.patch.object(HadoopPath, "create_text", create_text_or_fail)
