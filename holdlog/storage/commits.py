"""A commit log of empty marker files that record a table's completed writes.

Markers for later versions are stored in numbered subfolders; merge markers always stay at the top level.
Opening a table skips subfolders superseded by merges, so it stays fast as commits accumulate.
"""

from typing import NamedTuple

from holdlog.storage.files import Folder

MERGED_PREFIX = "merged_"
REVISING_PREFIX = "revising_"

VERSIONS_PER_FOLDER = 1_000


class Commit(NamedTuple):
    """A completed write containing all rows for versions `since` through `version`."""

    version: int
    is_merged: bool
    since: int
    name: str

    @classmethod
    def parse(cls, name: str) -> "Commit":
        since, version, suffix = name.removeprefix("v").split("-")
        return cls(int(version), suffix.startswith(MERGED_PREFIX), int(since), name)

    @property
    def marker(self) -> str:
        subfolder = 0 if self.is_merged else self.version // VERSIONS_PER_FOLDER
        return f"{subfolder}/{self.name}" if subfolder else self.name

    def absorbs(self, other: "Commit") -> bool:
        return (
            self.is_merged
            and self != other
            and self.since <= other.since
            and other.version <= self.version
        )


class CommitLog:
    """The commit markers in a folder. Markers without data files can also serve as a job bookmark."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def recent(self) -> list[Commit]:
        """Return sorted commits, including at least those active now or just before the last merge."""
        names = self.folder.names()
        merges = sorted(Commit.parse(name) for name in names if MERGED_PREFIX in name)
        first_unmerged_version = 0
        for merge in merges[:-1]:
            first_unmerged_version = (
                merge.version + 1
                if merge.since <= first_unmerged_version
                else first_unmerged_version
            )
        markers = self._markers(names, first_unmerged_version // VERSIONS_PER_FOLDER)
        return sorted(Commit.parse(marker.rpartition("/")[2]) for marker in markers)

    def markers(self) -> list[str]:
        """Return the paths of all markers, relative to the folder."""
        return self._markers(self.folder.names(), 0)

    def add(self, commit: Commit) -> None:
        self.folder.touch(self.folder.as_own(commit.marker))

    def bookmark(self) -> int | None:
        """Return the highest version that has a marker, or None if there are no markers."""
        names = self.folder.names()
        last_subfolder = max((int(name) for name in names if name.isdigit()), default=0)
        markers = self._markers(names, last_subfolder)
        return max(
            (Commit.parse(marker.rpartition("/")[2]).version for marker in markers),
            default=None,
        )

    def set_bookmark(self, version: int) -> None:
        if version != self.bookmark():
            self.folder.touch(Commit.parse(f"v0-{version}-bookmark").marker)

    def _markers(self, names: list[str], first_subfolder: int) -> list[str]:
        subfolders = [
            name for name in names if name.isdigit() and int(name) >= first_subfolder
        ]
        nested = [
            f"{subfolder}/{name}"
            for subfolder in subfolders
            for name in self.folder.child(subfolder).names()
        ]
        return [name for name in names if not name.isdigit()] + nested
