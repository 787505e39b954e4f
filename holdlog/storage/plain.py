"""Plain Parquet exports for consumers that do not support the commit log."""

import uuid

from pyspark.sql import DataFrame

from holdlog.storage.files import Folder

_PUBLISHED_MARKER = "_PUBLISHED"


def publish_parquet(df: DataFrame, path: str) -> str | None:
    """Replace the contents of `path` with `df`. Readers never see a partial export or a mix of two exports.

    Any previous export is moved to a hidden backup folder, whose path is returned.
    """
    parent_path, slash, name = path.rstrip("/").rpartition("/")
    parent = Folder(df.sparkSession, parent_path + slash or ".")
    entries = parent.child(name).names()
    if entries and _PUBLISHED_MARKER not in entries:
        raise FileExistsError(f"{path} holds other data; choose an empty folder")
    backup_name = (
        f"_retired-{name}-{uuid.uuid4().hex[:8]}"
        if parent.child(name).exists()
        else None
    )
    with parent.scratch() as staging_name:
        staged_path = f"{staging_name}/draft"
        df.write.parquet(f"{parent.path}/{staged_path}")
        parent.touch(f"{staged_path}/{_PUBLISHED_MARKER}")
        if backup_name:
            parent.rename(name, backup_name)
        parent.rename(staged_path, name)
    return backup_name and f"{parent.path}/{backup_name}"
