"""Fault injection for testing how a job recovers after a restart."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrame

from tallymill.session import session_settings
from tallymill.sinks.batches import BatchTable

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


@contextmanager
def stop_during_write(number: int) -> Iterator[None]:
    """Fail the ``number``-th batch write, leaving its data files without a success marker."""
    write_counter = count(1)
    original_write = BatchTable.write

    def write_or_fail(table: BatchTable, batch_id: int, df: DataFrame) -> None:
        should_fail = next(write_counter) == number
        with session_settings(
            df.sparkSession, _NO_SUCCESS_MARKER_OPTIONS if should_fail else {}
        ):
            original_write(table, batch_id, df)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "write", write_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
