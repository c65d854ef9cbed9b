"""Fault injection helpers that simulate a job crashing just before a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from tallyhouse.storage.folder import Folder


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stopping_before_commit(table: str, version: int) -> Iterator[None]:
    """Raise ``Stopped`` after a table version's data files are written but before its manifest is published."""
    original_publish_json = Folder.publish_json

    def publish_or_raise(folder: Folder, name: str, content: object) -> None:
        if folder.path(name).endswith(f"/{table}/_manifest/{version:08d}.json"):
            raise Stopped
        original_publish_json(folder, name, content)

    with patch.object(Folder, "publish_json", publish_or_raise):
        yield
