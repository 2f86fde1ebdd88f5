"""Versioned writes that replace stored data without deleting it.

Each version is written to the next numbered subfolder and committed with a completion marker. If a
job fails midway, the previous version remains current, and concurrent readers never lose their
files. Retention of superseded versions is left to the storage owner.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from accessmart.storage.folders import Folder

_COMPLETE = "_COMPLETE"


def _version_names(folder: Folder) -> list[str]:
    return [name for name in folder.names() if re.fullmatch(r"v\d{8}", name)]


@contextmanager
def new_version(folder: Folder) -> Iterator[Folder]:
    """Yield the folder for the next version, and commit it if the block succeeds."""
    latest_number = max((int(name[1:]) for name in _version_names(folder)), default=0)
    version = folder / f"v{latest_number + 1:08d}"
    yield version
    version.mark(_COMPLETE)


def complete_versions(folder: Folder) -> Iterator[Folder]:
    """Yield the committed versions, newest first."""
    for name in reversed(_version_names(folder)):
        if (folder / name / _COMPLETE).exists():
            yield folder / name


def current_version(folder: Folder) -> Folder | None:
    """Return the latest committed version, or None if there is none."""
    return next(complete_versions(folder), None)
