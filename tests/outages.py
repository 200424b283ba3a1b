"""Stopping a job in the middle of a commit, as the loss of a machine would."""

from collections.abc import Callable
from unittest import mock

from pyspark.errors import StreamingQueryException

from odograph.storage import files


class Outage(Exception):
    pass


def retry_with_outages(step: Callable[[], object]) -> None:
    """Repeat ``step`` until it gets through. It is stopped just before its first commit, and just after every one."""
    create_marker, attempts = files.create_marker, []

    def interrupted(spark, path: str) -> None:
        if attempts:
            create_marker(spark, path)
        attempts.append(path)
        raise Outage

    with mock.patch.object(files, "create_marker", interrupted):
        while True:
            try:
                step()
                break
            except (Outage, StreamingQueryException) as error:
                if not isinstance(error, Outage) and Outage.__name__ not in str(error):
                    raise
    assert attempts, "the step committed nothing"
