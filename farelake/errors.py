"""Exceptions for failures that require operator action."""

from collections.abc import Sequence


class LakeError(Exception):
    """Base class for expected job failures."""


class MissingDay(LakeError):
    """The input layer has no rows for the requested date."""


class IncompleteDay(LakeError):
    """A date partition has unreadable payloads, so rebuilding it would lose trips."""


class CheckpointMismatch(LakeError):
    """A streaming checkpoint does not match the data already in the sink."""


class RefreshStopped(LakeError):
    """A refresh was interrupted after the silver step. Rerun it to bring gold up to date."""


class ArchiveMismatch(LakeError):
    """Some archived partitions differ from the raw originals, so the originals were retained."""


class RemovalNeeded(LakeError):
    """The caller does not own the folders to be deleted, so their owner must remove them."""

    def __init__(self, paths: Sequence[str]) -> None:
        self.paths = list(paths)
        super().__init__(
            "the owner of these folders must now remove them: " + " ".join(self.paths)
        )
