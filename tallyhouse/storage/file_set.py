"""Storage for non-table files, such as exports or fitted models."""

from collections.abc import Callable

from tallyhouse.storage.folder import Folder
from tallyhouse.storage.manifest import Manifest


class FileSet:
    """A set of files in any format that is replaced atomically."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._manifest = Manifest(folder)

    def exists(self) -> bool:
        """Return whether a version has been committed."""
        return self._manifest.current()["version"] > 0

    def replace(self, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` with a new folder path, commit it as the current version and return the path."""
        name = self._manifest.fresh_folder()
        write_fn(self._folder.path(name))
        self._manifest.update(data=[name])
        return self._folder.path(name)

    def current(self) -> str:
        """Return the path of the latest committed version."""
        state = self._manifest.current()
        if state["version"] == 0:
            raise FileNotFoundError(
                f"no files have been stored at {self._folder.location}"
            )
        return self._folder.path(state["data"][0])
