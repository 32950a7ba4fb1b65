"""Crash-safe, in-place table rewrites through a staging directory.

Spark commits an overwrite by deleting the old files and then moving the new ones in. That is fine
when the rows can be recomputed from another layer, but not when the table is their only copy.
The new rows are therefore fully staged first, so that a later run can complete the overwrite
from the staged copy if this one is interrupted.
"""

from collections.abc import Callable

from farelake.sources.folders import Folder

StagingStep = Callable[[Folder], None]

_STAGING_FOLDER = "_staging"
_READY_MARKER = "_READY"
_APPLIED_MARKER = "_APPLIED"


def rewrite_via_staging(table: Folder, stage: StagingStep, apply: StagingStep) -> None:
    """Write the new rows to a staging directory with ``stage``, then ``apply`` them to the table."""
    staging_dir = (table / _STAGING_FOLDER).new_scratch()
    stage(staging_dir / "rows")
    (staging_dir / _READY_MARKER).touch()
    _apply_rewrite(staging_dir, apply)
    # Delete the marker first so that a partially deleted copy is never treated as complete.
    staging_dir.remove([staging_dir / _READY_MARKER, staging_dir])


def recover_pending_rewrites(table: Folder, apply: StagingStep) -> None:
    """Apply rewrites that earlier runs fully staged but did not finish applying."""
    for staging_dir in _list_pending_rewrites(table):
        _apply_rewrite(staging_dir, apply)


def find_pending_rewrite(table: Folder) -> Folder | None:
    """Return the data directory of a pending rewrite, if any. Readers must prefer its rows over the table's."""
    return next(
        (staging_dir / "rows" for staging_dir in _list_pending_rewrites(table)), None
    )


def _list_pending_rewrites(table: Folder) -> list[Folder]:
    staging_dirs = (
        table / _STAGING_FOLDER / name for name in (table / _STAGING_FOLDER).names()
    )
    return [
        folder
        for folder in staging_dirs
        if (folder / _READY_MARKER).exists() and not (folder / _APPLIED_MARKER).exists()
    ]


def _apply_rewrite(staging_dir: Folder, apply: StagingStep) -> None:
    apply(staging_dir / "rows")
    (staging_dir / _APPLIED_MARKER).touch()
