"""Versioned manifest that tracks a table's current data folders.

Spark cannot overwrite a folder that it is reading, and an interrupted overwrite leaves neither
the old data nor the new. Every write therefore goes to a new folder, which is committed to the
manifest only once the write is complete.
"""

from typing import Any

from tallyhouse.storage.folder import Folder


class Manifest:
    """A versioned JSON document (``_manifest/00000001.json``, ...). The highest ``version`` is current."""

    def __init__(self, folder: Folder):
        self._owner = folder
        self._folder = folder.subfolder("_manifest")
        self._known: dict[str, Any] = {"version": 0}

    def fresh_folder(self) -> str:
        """Return a unique folder name for a new write, relative to the table root."""
        return self._owner.fresh_name("data/write=")

    def current(self) -> dict[str, Any]:
        """Return the latest manifest content, or ``{"version": 0}`` before the first commit."""
        version = self._known["version"]
        if version == 0 or self._folder.exists(_version_file_name(version + 1)):
            for name in self._folder.names("*.json")[-1:]:
                self._known = self._folder.read_json(name)
        return self._known

    def update(self, **entries: Any) -> None:
        """Commit the next version, with the given entries replaced."""
        content = self.current() | entries
        content["version"] += 1
        self._folder.publish_json(_version_file_name(content["version"]), content)
        self._known = content


def _version_file_name(version: int) -> str:
    return f"{version:08d}.json"
