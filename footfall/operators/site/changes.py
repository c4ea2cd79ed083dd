"""File change events: ``add``, ``change`` and ``delete``. Only the latest event per path is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.operators.dedupe import dedupe_last

CHANGE_ORDER = ("changed_ts", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest event for each ``file_path``, with an ``is_deleted`` flag."""
    latest = dedupe_last(changes, ["file_path"], CHANGE_ORDER)
    return latest.selectExpr(
        "file_path", "body", *CHANGE_ORDER, "change_type = 'delete' AS is_deleted"
    )


def apply_changes(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge change events into the file table, setting ``origin`` to ``untouched``, ``changed`` or ``added``."""
    events = get_latest_changes(changes).withColumnRenamed("body", "new_body")
    merged = files.selectExpr("*", "true AS was_listed").join(
        events, "file_path", "full"
    )
    return merged.filter("is_deleted IS NOT TRUE").selectExpr(
        "file_path",
        "nvl2(change_id, new_body, body) AS body",
        "fs_created",
        "nvl(changed_ts, fs_modified) AS fs_modified",
        "git_modified",
        "CASE WHEN change_id IS NULL THEN 'untouched' WHEN was_listed THEN 'changed' ELSE 'added' END AS origin",
    )
