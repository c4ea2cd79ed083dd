"""Test version-controlled sites: ``.gitignore`` matching against git, and page dates from supplied tables."""

from __future__ import annotations

import os
from itertools import product
from random import Random

import pytest

from footfall.operators.site.repository import compute_read_status
from footfall.plans.site import SiteSettings, build_site
from footfall.rules import SiteRules
from tests.git_model import run_git_check_ignore
from tests.support import assert_rows_equal, utc_timestamp, table, write_file

PATTERNS = r"""a
a/
/a
a/b
/a/b/
*.md
*.m?
x*
*
**
/*
*/
**/b
**/b/
a/**
a/**/
a/**/x.md
/**/y.png
a/*/x.md
a**
**.md
[a-c]
[!x].*
[^a]/
[]x].md
[z-a].md
[[:upper:]]*
[[:nothing:]]*
[x
x.md\
\#c
#c
\!d
e\ 
e  
 e
\*
*x*m*d
ñ*
/
!""".split("\n")
NAMES = [
    "x.md",
    "X.md",
    "y.png",
    "z.md",
    "#c",
    "!d",
    "e ",
    "e",
    "*",
    "].md",
    "[x",
    "ñu.md",
]


def test_gitignore_rules_match_git_check_ignore(spark, tmp_path):
    rng = Random(0)
    folders = ["", "a/", "b/", "a/b/", "b/a/", "a/b/a/"]
    gitignore_files = {f"{i}/.gitignore": pattern for i, pattern in enumerate(PATTERNS)}
    for i, folder in product(range(100, 160), folders[:4]):
        lines = [rng.choice(["", "!"]) + pattern for pattern in rng.sample(PATTERNS, 4)]
        bom = rng.choice(["", "\ufeff"])
        line_ending = rng.choice(["\n\n", "\r\n"])
        gitignore_files[f"{i}/{folder}.gitignore"] = bom + line_ending.join(lines)
    root_dirs = {path.split("/")[0] for path in gitignore_files}
    paths = [
        f"{root_dir}/{folder}{name}"
        for root_dir, folder, name in product(root_dirs, folders, NAMES)
    ]
    paths += [f"{root_dir}/b/b" for root_dir in root_dirs]
    files = dict.fromkeys(paths, "") | gitignore_files | {".gitignore": "# only\n*.png"}
    for path, body in files.items():
        write_file(tmp_path / path, body)

    actual_df = compute_read_status(
        table(
            spark,
            "file_path string, body string",
            [*files.items(), ("q/.gitignore", None)],
        ),
        ["0"],
    )
    expected = [
        (*row, not row[3] and not row[0].startswith("0/"))
        for row in run_git_check_ignore(tmp_path, paths)
    ]
    assert_rows_equal(actual_df, expected)


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    # The pattern and file name are a synthetic worst case for matching time.
    files_df = table(
        spark,
        "file_path string, body string",
        [(".gitignore", "*a" * 30 + "*b"), ("a" * 200, None)],
    )
    assert_rows_equal(compute_read_status(files_df, []).select("is_read"), [(True,)])


@pytest.mark.parametrize(
    ("order", "expected"),
    [
        (
            SiteRules.date_order,
            [("01:00", "01:00", "frontmatter"), ("02:00", "05:00", "git")],
        ),
        (("git", "filesystem"), [("23:00", "04:00", "git"), ("02:00", "05:00", "git")]),
    ],
)
def test_build_respects_gitignore_and_uses_supplied_timestamps(
    spark, tmp_path, order, expected
):
    file_contents = {
        ".gitignore": "*.local.md\nbuild/",
        "dated.md": f"---\ndate: {utc_timestamp('01:00').isoformat()}\n---\n[[twin]]",
        "docs/.gitignore": "!kept.local.md",
        "docs/kept.local.md": "",
        "docs/twin.md": "",
        "build/.gitignore": "!twin.md",
        "build/twin.md": "",
        "secret.local.md": "",
    }
    for path, body in file_contents.items():
        write_file(tmp_path / "content" / path, body)
        os.utime(tmp_path / "content" / path, (0, utc_timestamp("06:00").timestamp()))
    creation_times_df = table(
        spark,
        "file_path string, fs_created timestamp",
        [("docs/twin.md", utc_timestamp("02:00"))],
    )
    commit_log = [
        ("dated.md", "04:00"),
        ("docs/twin.md", "03:00"),
        *[("docs/twin.md", "05:00")] * 2,
        ("gone.md", "05:00"),
    ]
    commits_df = table(
        spark,
        "file_path string, time timestamp",
        [(path, utc_timestamp(time)) for path, time in commit_log],
    )

    settings = SiteSettings(
        str(tmp_path / "site"),
        SiteRules(build_time=utc_timestamp("23:00"), date_order=order),
    )
    index_df = build_site(
        spark, str(tmp_path / "content"), settings, creation_times_df, commits_df
    )
    dates = [
        (utc_timestamp(created), utc_timestamp(modified), source)
        for created, modified, source in [*expected, ("23:00", "06:00", "filesystem")]
    ]
    pages = [("dated", ["docs/twin"]), ("docs/twin", []), ("docs/kept.local", [])]
    actual_df = index_df.select(
        "slug", "links", "created", "modified", "modified_source"
    )
    assert_rows_equal(
        actual_df, [page + page_dates for page, page_dates in zip(pages, dates)]
    )


def test_unknown_date_source_is_rejected():
    with pytest.raises(ValueError, match="date_order"):
        SiteRules(date_order=("guess",))
