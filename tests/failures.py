"""Fault injection for simulating a crash just before a write is committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from holdlog.storage.files import Folder


@contextmanager
def stopped_at_write(number: int = 1) -> Iterator[None]:
    """Fail the `number`th table write between its data files and its commit marker, and expect the block to raise."""
    original_touch = Folder.touch
    write_counter = count(1)

    def touch_or_fail(folder: Folder, name: str) -> None:
        if next(write_counter) == number:
            raise OSError("stopped by the test")
        original_touch(folder, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "touch", touch_or_fail)
        yield
