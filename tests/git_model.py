"""Reference results for gitignore matching, obtained from ``git check-ignore``."""

from __future__ import annotations

import os
import shutil
import subprocess
from collections.abc import Iterable
from pathlib import Path

import pytest


def run_git_check_ignore(repo_dir: Path, paths: Iterable[str]) -> list[tuple]:
    """Run ``git init`` in ``repo_dir`` and return ``(file_path, rule_file, rule_line, is_gitignored)`` per path."""
    if not shutil.which("git"):
        pytest.skip("git is not installed")

    def run_git(*args: str, stdin: str = "") -> str:
        isolated_env = {"PATH": os.environ["PATH"], "GIT_CONFIG_NOSYSTEM": "1"}
        result = subprocess.run(
            ["git", *args],
            cwd=repo_dir,
            env=isolated_env,
            input=stdin.encode(),
            capture_output=True,
        )
        assert result.returncode in (0, 1), result.stderr
        return result.stdout.decode()

    run_git("init")
    paths_input = "".join(f"{path}\0" for path in paths)
    fields = run_git(
        "check-ignore",
        "--verbose",
        "--non-matching",
        "--stdin",
        "-z",
        stdin=paths_input,
    ).split("\0")
    return [
        (
            path,
            source or None,
            int(line) if line else None,
            bool(pattern) and not pattern.startswith("!"),
        )
        for source, line, pattern, path in zip(*[iter(fields)] * 4)
    ]
