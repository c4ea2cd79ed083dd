"""Generators for edge-case input tables. All rows are synthetic, and malformed rows are intentional."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from random import Random

from tests.support import DAY, PAGES, utc_timestamp, make_event_line

DAYS = [DAY + timedelta(days=offset) for offset in (0, 1, 3)]

RAW_VALUES = {
    "user_id": ["u1", "u1", " U1\u00a0", "Ñandú", "u2", "a|b", "\u3000", "", None],
    "path": [
        "/",
        "/",
        " / ",
        "productos",
        "//Productos?x=1",
        "/a ?b",
        "/a/#top",
        "??",
        "HTTP://x/y",
        "file://z",
        None,
    ],
    "referrer": [
        "direct",
        "direct",
        "Google?q",
        "facebook ",
        "/",
        "site.com",
        "(Not Set)",
        "https://a//b",
        "",
        None,
    ],
    "device": ["mobile", "mobile", "Desktop", "\ttablet", "tablet", "toaster", None],
}
RAW_TIMES = [
    *[
        "{}T10:00:00Z",
        "{}T12:00:00+02:00",
        "{}T10:00:00",
        "{}T10:00:00.000Z",
        "{}T10:30:00.5Z",
    ]
    * 3,
    *["{}T00:00:00Z", "{}T23:59:59.999999Z", "{}T00:30:00+01:00", "{}T23:30:00-03:30"],
    *[
        "{}T24:00:00Z",
        "{}T10:00:61Z",
        "{} 10:00:00",
        " {}T10:00:00Z",
        "{}T10:00:00.1234567Z",
        "{}",
        "10:00:00",
    ],
    *["2025-02-30T10:00:00Z", "1999-01-01T00:00:00Z"],
]
EDGE_CASE_LINES = [
    *[
        "",
        " \t\u2003",
        "{}",
        "null",
        "5",
        "[{}]",
        '"{}"',
        "plain text",
        "{'ts': 1}",
        '{"ts": "cut',
    ],
    *[
        "{}{}",
        "{},",
        "{}]",
        "{}}",
        "{}] junk",
        '{},1] {"a"',
        '{"a": 01}',
        '{"": 1, "TS": true, "n": -1.5e3}',
    ],
    '{"ts": 7, "user_id": ["u1"], "path": {"path": "/"}, "device": null, "a": 1, "a": "one"}',
    '{"user_id": "first", "path": "\\/\\u00f1\\"", "nested": {"k": 1, "k": 2}, "user_id": "last"}',
]

FOLDERS = [
    *["", "", "a/", "a/b/", "a b/", "a-b/", "a/b/c/"],
    *["R&D 5%/", "private/", "a/private/", ".git/", "tags/", "z/y/"],
]
NAMES = [
    *["index.md", "_index.md", "one.md", "One.md", "two?.md", "two.md"],
    *["a b.md", "a-b.md", "one.html", "x.MD", "ñ+.png"],
]
FRONT_MATTER = [
    *[
        "",
        "",
        "---\n---",
        "---\n\n---",
        "+++\n+++",
        "---\ntitle: never closed",
        "--- \ntitle: no\n---",
    ],
    *[
        "---\n- a list\n---",
        "---\n# only a comment\n---",
        "---\ntitle: [broken\n---",
        "+++\ntitle = \n+++",
    ],
    "---\ntitle: 2026\ndraft: yes\ntags: a/b, ,a b,R&D, a/b\ndate: 2025-02-30\nenableToc: 'false'\n---",
    "---\ntitle: index\ntags:\ntag: [one, 7, '', '#', Two, a/b/c]\n"
    "modified: ''\nupdated: 2025-01-02T03:04:05+01:00\n---",
    "---\ntitle: 'One-two ÁB'\naliases: [./x, ../../../y z, /one, '../a/../b']\npermalink: /P q\npublish: 'true'\n---",
    "---\r\ntitle: ''\r\nalias: one, a/one\r\ndescription: See https://a.b/c?d=1 & more\r\nenableToc: false\r\n---",
    "---\ndraft: True\ncreated: 1970-01-01\nnested:\n  title: inner\n---",
    '+++\ntitle = "One one"\ntags = ["one", "a"]\ndraft = false\npublish = true\npublishDate = "2024-05-06"\n+++',
]
MARKDOWN = [
    *[
        "\n",
        "\n",
        "\n",
        "\n\n",
        "\r\n",
        " ",
        " ",
        " ",
        "\u00a0",
        "\u2028",
        "one",
        "two words",
        "Ñu",
        ". ",
        "... ",
        ".",
    ],
    *[
        "\n# One\n",
        "\n## *Two* `b`\n",
        "\n## Two b\n",
        "\n### ¿Qué?\n",
        "\n#### Deep\n",
        "\n####### no\n",
        "\n# \n",
    ],
    *[
        "\n```\n",
        "\n```py\n# code\n[[one]] #hid ^b\n```\n",
        "`",
        "`#in [[code]]`",
        "%%",
    ],
    *["%% #gone\n %%", "*", "\n - ", "\n> "],
    *[" #one", " #a/b/", " #12/3", " #1a", " #año📈", "#", " ^b\n", " x^y^b\n"],
    *["^c", "<b>", "</b>", "<", ">", "&", "'", '"'],
    *[
        "[[one]]",
        "[[ a b | label ]]",
        "[[a/b/|]]",
        "[[#One]]",
        "[[|]]",
        "[[# |x]]",
        "[[two#Two b|a|b]]",
        "[[index]]",
    ],
    *["![[one]]", "![[a/one#Two b]]", "![[#One]]", "![[two#^b]]"],
    *["![[#^y^b]]", "![[a/two#one]]", "![[ñ+.png]]", "![[/]]"],
    *["[a](../one.md#x)", "[ ](./a%20b.md)", "[x|y](%C3%B1+.png)", "[b](5%zz%20)"],
    *["[c](%ff%20)", "[d](../../)", "[e](#)"],
    *[
        "[f](mailto:a@b.c)",
        "![g](https://a.b/c.png)",
        "[h](a//_index.md)",
        "https://a.b/c?d",
        "[[",
    ],
    *["]]", "[", "](", ")", "!"],
    "word " * 40,
]
HTML = [
    *["text ", "a&amp;b ", "&lt;b&gt; ", "&amp;amp; ", "&copy "],
    *["&nope; ", "&notit; ", "&#65;&#x1F600; ", "&nbsp;", "'"],
    *[
        "<p>",
        "</p>",
        "<br/>",
        "<!DOCTYPE html>",
        " 1 < 2 ",
        "http://a.b/c?d=1 ",
        "<!-- <a href=no> -->",
    ],
    *[
        "<SCRIPT>'<a href=no>'</script >",
        "<style a=b>p{}</STYLE>",
        "<title>Title</title>",
    ],
    *["<scripted>", "<abbr href=no>"],
    *[
        "<a href=bare/>",
        "<A class='x>y' HREF=' #top '>",
        '<a title=" href=no" href="/a?b=1&amp;c" href=second>',
        "<a>",
    ],
    *[
        '<a data-href="no" href = "mailto:a@b.c">',
        '<a href="">',
        "<img\nsrc=a%20b.png>",
    ],
    *["<img href=no>", "<video src='//c'>"],
]
SEARCHES = [
    *[None, "", " ", "#", "o", "ONE", "one\ttw", "wor one"],
    *["#a", "#ONE", "#one wo", "#on wo", "# a/b", "ñu", "&amp", "."],
]


def make_all_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    views = page_views(rng)
    paths = sorted(
        {rng.choice(FOLDERS) + rng.choice(NAMES) for _ in range(130)}
        | {"only/deep/below/solo.md"}
    )
    return {
        "drop_lines": drop_lines(rng),
        "bronze_events": bronze_events(rng),
        "page_views": views,
        "view_batches": view_batches(rng, views),
        "bot_labels": [
            ("guest", True),
            ("guest", False),
            ("u1", False),
            ("u1", None),
            ("ñ", None),
            ("nobody", True),
        ],
        "funnel_specs": [
            ("plain", ["/", "/productos", "/carrito"]),
            ("repeat", ["/", "/blog", "/", "/carrito"]),
            ("hole", ["/blog", None, "/"]),
            ("late hole", [None, "/"]),
            ("unvisited", ["/nowhere", "/"]),
            ("empty", []),
            ("null", None),
        ],
        "note_files": [
            (path, make_note_body(rng), *make_file_times(rng)) for path in paths
        ],
        "note_changes": note_changes(rng, paths),
        "note_searches": list(enumerate(SEARCHES)),
        "pages": html_pages(rng),
    }


def make_raw_event(rng: Random, day) -> dict:
    event_date = rng.choice([day] * 6 + DAYS)
    ts = rng.choice(RAW_TIMES).format(event_date)
    return {"ts": ts} | {key: rng.choice(values) for key, values in RAW_VALUES.items()}


def drop_lines(rng: Random) -> list[tuple]:
    files = ["events-00.ndjson", "events-01 ñ+%20.ndjson", "Events-02.ndjson"]
    lines = [
        (day, rng.choice(files), json.dumps(make_raw_event(rng, day)))
        for day in DAYS[:2]
        for _ in range(400)
    ]
    lines += [
        (DAY, rng.choice(files), f"\u00a0{line} ") for line in EDGE_CASE_LINES * 2
    ]
    # Add a day with exactly 10% of lines quarantined, a day with only blank lines and a day with no valid lines.
    for second, page in enumerate("RPCKPCKxx"):
        lines.append(
            (
                DAYS[2],
                files[0],
                make_event_line(f"10:00:0{second}", path=PAGES[page], day=DAYS[2]),
            )
        )
    lines.append((DAYS[2], files[1], "oops"))
    lines += [
        (DAY + timedelta(days=4), files[0], ""),
        (DAY + timedelta(days=5), files[0], "[]"),
    ]
    rng.shuffle(lines)
    return [(7 * i - 100, *line) for i, line in enumerate(lines)]


def bronze_events(rng: Random) -> list[tuple]:
    rows = [
        (*make_raw_event(rng, day).values(), day) for day in DAYS for _ in range(400)
    ]
    rows.append((None, None, None, None, None, DAY + timedelta(days=4)))
    return [
        (i, *row, f"f{i % 3}", utc_timestamp(f"0{rng.randrange(3)}:00"), i % 3)
        for i, row in enumerate(rows)
    ]


def page_views(rng: Random) -> list[tuple]:
    """Generate views with a continuously active guest, gaps at timeout boundaries, and tied and pre-1970 timestamps."""
    gap_seconds = {
        "guest": [0, 0, 1, 20, 90.5, 299],
        "other": [0, 1, 40, 300, 900, 1799.999999, 1800, 1800.000001, 3600, 7201],
    }
    user_specs = [
        ("guest", utc_timestamp("20:00"), 500),
        ("", utc_timestamp("23:00"), 30),
        ("old", datetime(1969, 12, 31, 22, tzinfo=UTC), 20),
    ]
    user_specs += [
        (user, utc_timestamp("18:00", day), 60)
        for user in ("u1", "U1", "ñ", "a|b")
        for day in DAYS[::2]
    ]
    rows = {}
    for user, ts, count in user_specs:
        for _ in range(count):
            ts += timedelta(
                seconds=rng.choice(gap_seconds.get(user, gap_seconds["other"]))
            )
            path = rng.choice(
                [*map(PAGES.get, "RPPCCKKx"), "/productos/", "/a > /b", "/ñ|"]
            )
            loaded_at = ts + timedelta(
                seconds=rng.choice([60, 60, 3600, 10800, 10800.000001, 90000, -40000])
            )
            partition_date = max(
                DAY, ts.date() + timedelta(days=rng.choice([0] * 20 + [-1, 1]))
            )
            referrer = rng.choice(["direct", "facebook", "/", None])
            device = rng.choice(["mobile", "tablet", None])
            rows[user, ts, path] = (
                user,
                ts,
                path,
                referrer,
                device,
                partition_date,
                "file",
                loaded_at,
                1,
            )
    return rng.sample(list(rows.values()), len(rows))


def view_batches(rng: Random, views: list[tuple]) -> list[tuple]:
    rows = []
    for i, (user, ts, path, *_, loaded_at, _) in enumerate(
        rng.choices(views[:80], k=240)
    ):
        ts += timedelta(days=rng.choice([0, 0, 0, 30]))
        loaded_at += timedelta(hours=rng.choice([-1, 0, 0, 1]))
        rows.append(
            (
                i,
                user,
                ts,
                path,
                rng.choice(["direct", None]),
                None,
                f"load{i}",
                loaded_at,
                2,
            )
        )
    return rows + rows[::7]


def make_note_body(rng: Random) -> str | None:
    if rng.random() < 0.05:
        return rng.choice([None, "", " \n"])
    markdown = "".join(rng.choices(MARKDOWN, k=rng.choice([0, 5, 40, 90])))
    return f"{rng.choice(['', ' '])}{rng.choice(FRONT_MATTER)}\n{markdown}{rng.choice(['', '', ' [[solo]]'])}"


def make_file_times(rng: Random) -> tuple:
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    created_at = rng.choice([None, epoch, utc_timestamp("01:00")])
    return (
        created_at,
        utc_timestamp("02:00"),
        rng.choice([None, epoch, utc_timestamp("03:00"), utc_timestamp("04:00")]),
    )


def note_changes(rng: Random, paths: list[str]) -> list[tuple]:
    candidate_paths = [
        *rng.sample(paths, 20),
        "new/solo.md",
        "new.md",
        "templates/new.md",
    ]
    rows = []
    for i in range(60):
        change_type = rng.choice(["add", "change", "delete"])
        body = None if change_type == "delete" else make_note_body(rng)
        rows.append(
            (
                i,
                utc_timestamp(f"0{rng.randrange(4)}:00"),
                rng.choice(candidate_paths),
                change_type,
                body,
            )
        )
    return rows + rows[::9]


def html_pages(rng: Random) -> list[tuple]:
    suffixes = ["", "", "<!-- open <a href=no>", "<script><a href=no>", "<a href='cut"]
    pages = [
        None,
        "",
        *("".join(rng.choices(HTML, k=15)) + rng.choice(suffixes) for _ in range(40)),
    ]
    return [(page_id, None, html) for page_id, html in enumerate(pages)]
