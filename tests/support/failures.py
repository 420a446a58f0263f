"""Fault injection helpers that fail a job just before or after a table commit."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from limbwise.storage.folder import Folder


def stopped_before_commit(table: str) -> AbstractContextManager[None]:
    """Inject and expect a failure after a table's files are written, just before the commit."""
    return _inject_write_failure(table, commit_first=False)


def stopped_after_commit(table: str) -> AbstractContextManager[None]:
    """Inject and expect a failure just after a write to a table is committed."""
    return _inject_write_failure(table, commit_first=True)


@contextmanager
def _inject_write_failure(table: str, *, commit_first: bool) -> Iterator[None]:
    """Patch both commit paths to fail: moving a folder into the table and saving to it directly."""

    def wrap_commit(commit: Callable[..., None]) -> Callable[..., None]:
        def commit_or_fail(writer: object, path: str, *args: object) -> None:
            should_fail = f"/{table}/" in f"{path}/"
            if commit_first or not should_fail:
                commit(writer, path, *args)
            if should_fail:
                raise OSError("simulated stop")

        return commit_or_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Folder, "move_to", wrap_commit(Folder.move_to))
        patch.setattr(DataFrameWriter, "save", wrap_commit(DataFrameWriter.save))
        yield
