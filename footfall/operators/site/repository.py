"""Version control metadata for a site's files: gitignore status, and creation and commit timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    left,
    length,
    posexplode,
    transform,
)

from footfall.functions.gitignore import parse_rule
from footfall.functions.slugs import last_segment, prefixes
from footfall.operators.site.notes import with_ignore_status
from footfall.operators.skew import lookup_join
from footfall.runtime import materialize, ship_package

GITIGNORE = ".gitignore"


def parse_gitignore_rules(files: DataFrame) -> DataFrame:
    """Parse the ``body`` of each ``.gitignore`` into rules, keyed by folder (``scope``) and ``rule_line``."""
    ship_package(files.sparkSession.sparkContext)
    lines = files.filter(last_segment("file_path") == GITIGNORE).selectExpr(
        f"left(file_path, length(file_path) - {len(GITIGNORE)}) AS scope",
        "posexplode(split(trim(LEADING '\ufeff' FROM body), '\\n')) AS (place, line)",
    )
    parsed = lines.select(
        "scope", expr("place + 1L AS rule_line"), parse_rule("line").alias("rule")
    )
    return materialize(
        parsed.select("scope", "rule_line", "rule.*").filter("regex IS NOT NULL")
    )


def with_gitignore_status(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``is_gitignored`` and the ``rule_file`` and ``rule_line`` of each file's effective rule, if any.

    Among the rules that directly match a file or folder, the last one in the deepest ``.gitignore`` takes precedence.
    Paths under an excluded folder cannot be re-included. Each folder is evaluated once, against its ancestors' rules only.
    """
    entries = files.select(
        "file_path", posexplode(prefixes("file_path")).alias("depth", "entry")
    )
    entries = entries.withColumn("is_folder", expr("entry != file_path"))
    entry_key = ["entry", "is_folder"]
    ancestors = transform(
        prefixes("entry"),
        lambda path: left(path, length(path) - length(last_segment(path))),
    )
    scoped = (
        entries.select(*entry_key).distinct().withColumn("scope", explode(ancestors))
    )
    matched = lookup_join(scoped, rules, "scope").filter(
        "(is_folder OR NOT folders_only) AND regexp_like(substr(entry, length(scope) + 1), regex)"
    )
    entry_rules = matched.groupBy(*entry_key).agg(
        expr("max(struct(scope, rule_line, excludes)) AS rule")
    )
    applicable_rules = lookup_join(
        entries, entry_rules.filter("rule.excludes OR NOT is_folder"), entry_key
    )
    effective_rules = applicable_rules.groupBy("file_path").agg(
        expr("min_by(rule, depth) AS _rule")
    )
    return files.join(effective_rules, "file_path", "left").selectExpr(
        *files.columns,
        f"_rule.scope || '{GITIGNORE}' AS rule_file",
        "_rule.rule_line",
        "_rule.excludes IS TRUE AS is_gitignored",
    )


def compute_read_status(files: DataFrame, ignore_patterns: Sequence[str]) -> DataFrame:
    """Return each non-``.gitignore`` file's gitignore status and ``is_read``, which also applies ``ignore_patterns``."""
    paths = files.filter(last_segment("file_path") != GITIGNORE).select("file_path")
    statuses = with_gitignore_status(paths, parse_gitignore_rules(files))
    is_read = "NOT (is_gitignored OR is_ignored) AS is_read"
    return with_ignore_status(statuses, ignore_patterns).selectExpr(
        *statuses.columns, is_read
    )


def with_file_times(
    files: DataFrame, created: DataFrame | None = None, commits: DataFrame | None = None
) -> DataFrame:
    """Update ``fs_created`` from ``file_path, fs_created`` rows and ``git_modified`` from ``file_path, time`` rows.

    The earliest creation time and latest commit time are used for each path. Unmatched files keep their existing
    timestamps, and rows for paths not in ``files`` are ignored.
    """
    sources = {
        "fs_created": (created, F.min("fs_created")),
        "git_modified": (commits, F.max("time")),
    }
    for column, (times, agg_expr) in sources.items():
        if times is not None:
            joined = files.join(
                times.groupBy("file_path").agg(agg_expr.alias("_time")),
                "file_path",
                "left",
            )
            files = joined.withColumn(column, coalesce("_time", column)).drop("_time")
    return files
