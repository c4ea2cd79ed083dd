"""Test column expressions with hand-picked and exhaustive cases."""

from __future__ import annotations

import json
import time
from datetime import UTC, date, datetime
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest
import yaml
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    create_map,
    expr,
    get,
    lit,
    map_keys,
    size,
    sort_array,
    split,
    transform,
)

from footfall.functions import (
    events,
    funnel,
    globs,
    html,
    markdown,
    slugs,
    strict_json,
    times,
    yaml_scanner,
)
from footfall.functions.front_matter import decode_front_matter
from footfall.functions.ratios import safe_ratio
from footfall.operators.parsing import parse_lines, parse_ndjson
from footfall.operators.site.link_forms import parse_links
from tests.support import PAGES, assert_rows_equal, utc_timestamp, collect_rows, table


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression and maps each input string to its result."""

    def evaluate(expression, texts):
        df = table(spark, "text string", [(text,) for text in texts])
        return dict(collect_rows(df.select("text", expression(col("text")))))

    return evaluate


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (events.clean_text, {"  Ñu\t": "ñu", " ": None, "": None, None: None}),
        (events.clean_url_path, {"A//b?x": "a/b", "??": None, "a ?b": "a "}),
        (
            events.clean_path,
            {
                "productos": "/productos",
                "/A//b/?x=1": "/a/b/",
                "/a#top": "/a#top",
                "http://x": "/http:/x",
                "??": None,
            },
        ),
        (
            events.clean_referrer,
            {
                "Google": "google",
                "(not set)": None,
                "site.com": "/site.com",
                "//a": "/a",
            },
        ),
        (
            lambda text: events.clean_path(text, reject_urls=True),
            {" HTTPS://x": None, "file://y": None, "a": "/a"},
        ),
        (
            events.clean_device,
            {"mobile": "mobile", " TABLET": "tablet", "desk-top": None, None: None},
        ),
        (
            times.parse_event_time,
            {
                "2025-11-08T10:00:00": utc_timestamp("10:00"),
                "2025-11-08T12:00:00.25+02:00": utc_timestamp("10:00:00.25"),
                **dict.fromkeys(
                    [
                        "2025",
                        "10:15:00",
                        "03-01-2025 10:15:00",
                        "2025-11-08T10:00:00Z\n",
                    ]
                ),
                **dict.fromkeys(
                    [
                        "2025-02-29T00:00:00Z",
                        "0000-01-01T00:00:00Z",
                        "2025-11-08T10:00:00+25:00",
                    ]
                ),
            },
        ),
        (
            lambda text: times.event_date(times.parse_event_time(text)),
            {
                "1969-12-31T23:59:59.999999Z": date(1969, 12, 31),
                "2025-11-09T00:30:00+01:00": date(2025, 11, 8),
            },
        ),
        (
            times.parse_date_or_time,
            {"2025-01-02": datetime(2025, 1, 2, tzinfo=UTC), "2025-1-2": None},
        ),
        (
            lambda text: safe_ratio(lit(1), text.cast("int")),
            {"4": 0.25, "0": 0.0, None: 0.0},
        ),
        (
            lambda text: funnel.first_position(split(text, ""), "b"),
            {"abb": 1, "b": 0, "a": None},
        ),
        (
            slugs.slug_of,
            {
                "a/_index.md": "a/index",
                "a_index.md": "a_index",
                "b.png": "b.png",
                "R&D 5%?.html": "R-and-D-5-percent",
            },
        ),
        (slugs.short_slug, {"index": "/", "abc/index": "abc/", "reindex": "reindex"}),
        (
            slugs.percent_decode,
            {
                "a%20b+": "a b+",
                "%20%": "%20%",
                "%20%C3": "%20%C3",
                "%EF%BF%BD": "\ufffd",
            },
        ),
        (
            lambda text: markdown.extract_summary(text, target=10, cap=12),
            {
                "": "",
                ". a": "",
                "Abc. Defg. H": "Abc. Defg.",
                "A. . B": "A.",
                "📈" * 13: "📈" * 12 + "...",
            },
        ),
        (
            html.decode_entities,
            {
                "&amp;lt; &#65;": "&lt; A",
                "&amp &#65 &notit;": "&amp &#65 &notit;",
                None: None,
            },
        ),
        (
            html.decode_entities,
            {
                f"&#{'0' * 40}65;&#x{'0' * 40}1F600;": "A😀",
                "&#1;&#xFFFF;&#xFEFF;&#128;&NotEqualTilde;": "\x01\uffff\ufeff€\u2242\u0338",
                f"&#0;&#xD800;&#x110000;&#{'9' * 40};": "\ufffd" * 4,
            },
        ),
        (
            lambda page: transform(html.linking_tags(page), html.destination_of),
            {
                '<img alt="<script>" src="/i.png"><a href="/z">': ["/i.png", "/z"],
                "<a title='<!--' href=/a><!-- <a href=/b> --><script><a href=/c></script><a href=/d>": [
                    "/a",
                    "/d",
                ],
            },
        ),
        (
            markdown.inline_tags,
            {"#a✓ #b✔ #c☆ #d☄ #e🇪🇸 #📈": ["a", "b✔", "c", "d☄", "e", "📈"]},
        ),
        (
            lambda path: globs.first_matching_ignore_pattern(
                path, ["a", "**/b", "c?/**/*.{x,y}", "d/!(*.md)", "*/[Ee]", "(f)+"]
            ),
            {
                "a/z": "a",
                "ab": None,
                "z/b/z": "**/b",
                "c😀/.y": "c?/**/*.{x,y}",
                "c1/z/z.x/z": None,
                "d/z.md": None,
            }
            | {
                "d/z.mdx": "d/!(*.md)",
                "d/z/z": None,
                "z/e": "*/[Ee]",
                "z/e/z": None,
                "(f)+": "(f)+",
                "ff": None,
            },
        ),
        (
            html.destination_of,
            {"<a href='?a&copy=1&amp;b&amp'>": "?a&copy=1&b&", "<IMG SRC>": ""},
        ),
    ],
)
def test_known_cases(apply, expression, expected):
    assert apply(expression, expected) == expected


def test_funnel_rules_differ_as_documented(apply):
    steps = [PAGES[page_code] for page_code in "RPCK"]
    path_by_code = create_map(*(lit(text) for entry in PAGES.items() for text in entry))

    def compute_funnel_metrics(session):
        paths = transform(split(session, ""), lambda page_code: path_by_code[page_code])
        steps_reached = size(array_remove(funnel.funnel_flags(paths, steps), False))
        return array(steps_reached, funnel.funnel_completions(paths, steps))

    expected = {
        "RxPxCxK": [4, 1],
        "RPCKPCK": [4, 2],
        "RPCKCK": [4, 1],
        "RPCRK": [4, 0],
        "PRPCK": [1, 1],
        "RCPCK": [2, 1],
        "PCK": [0, 0],
    }
    assert apply(compute_funnel_metrics, expected) == expected


def count_passes(session: str, steps: str) -> int:
    completions, remaining_steps = 0, None
    for page_code in session:
        if page_code == steps[0]:
            remaining_steps = steps[1:]
        elif remaining_steps and page_code == remaining_steps[0]:
            completions += len(remaining_steps) == 1
            remaining_steps = remaining_steps[1:] or steps[1:]
    return completions


@pytest.mark.parametrize("steps", ["01", "012", "0123"])
def test_purchase_count_is_independent_of_session_chunking(apply, steps):
    rng = Random(0)
    sessions = ["".join(chars) for chars in product(f"{steps}|", repeat=6)]
    sessions += [
        "0" + "".join(rng.choices(f"{steps[1:] * 4}0|", k=60)) for _ in range(500)
    ]

    def count_chunked_purchases(session):
        chunks = transform(
            split(session, r"\|"),
            lambda chunk: array_remove(split(chunk, ""), "").cast("array<int>"),
        )
        transitions = transform(
            chunks, lambda visits: funnel.visits_to_transition(visits, steps)
        )
        return funnel.count_purchases(
            funnel.compose_transitions(transitions, steps), steps
        )

    assert apply(count_chunked_purchases, sessions) == {
        session: count_passes(session, steps) for session in sessions
    }


def test_json_parsing_matches_strict_python_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_with_stdlib(line):
        try:
            value = json.loads(line, parse_constant=reject_constant)
        except ValueError:
            return None, None
        if not isinstance(value, dict):
            return None, None
        return value["a"] if isinstance(value.get("a"), str) else None, sorted(value)

    # Fuzz the parser with randomly mutated synthetic lines.
    rng = Random(0)
    seed_lines = [
        '{"a": "x\\"\\\\ ñ\\u0022 ", "b": [1, {"a": null}]}',
        '{"a":7,"a":"7"," a":true}',
        '{"a":"b","a":-1.5e3}',
        '{"b":{},"c":[[],[{}],{"d":[0]}]}',
    ]
    tokens = [*'"\\{}[],: \t0-.', "", "", "NaN", "'", ',{"seal":""}', "]}"]
    lines = set(seed_lines)
    for _ in range(8000):
        line = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(line))
            line = (
                line[:position]
                + rng.choice(tokens)
                + line[position + rng.randint(0, 2) :]
            )
        lines.add(line)

    parsed_df = table(spark, "line string", [(line,) for line in lines]).withColumn(
        "p", strict_json.parse_object("line")
    )
    actual_df = parsed_df.select(
        "line",
        strict_json.get_string_field("p", "a"),
        sort_array(map_keys(strict_json.get_key_types("p"))),
    )
    assert [
        row for row in collect_rows(actual_df) if row[1:] != parse_with_stdlib(row[0])
    ] == []

    for line, members in collect_rows(
        parsed_df.select("line", strict_json.parse_raw_members("line"))
    ):
        expected_object = (
            None if parse_with_stdlib(line)[1] is None else json.loads(line)
        )
        assert expected_object == (
            None
            if members is None
            else {
                member["key"]: json.loads(member["value"]) for member in members[::-1]
            }
        )


def test_json_has_no_number_length_key_length_or_depth_limit(spark):
    extra_fields = [
        ("n", "1" * 1001),
        ("deep", "[" * 5000 + "]" * 5000),
        ("k" * 50_001, "true"),
        ("short", "0"),
    ]
    lines = [
        f'\ufeff{{"user_id": "u", "{key}": {value}}}' for key, value in extra_fields
    ]
    parsed_df = parse_ndjson(
        table(
            spark,
            "line string",
            [(line,) for line in [*lines, lines[1].replace("]}", "}")]],
        )
    )
    assert_rows_equal(
        parsed_df.selectExpr("user_id", "explode(extra)"),
        [("u", *field) for field in extra_fields],
    )


def test_huge_lines_and_unclosed_tags_are_parsed_in_one_pass(spark, apply):
    # All inputs are synthetic. Rescanning for every key, bracket or tag would take many minutes per input.
    wide_json = json.dumps({f"k{i}": i for i in range(100_000)}).replace(
        "}", ', "k0": "last"}'
    )
    nested_json = '{"k0":' + "[" * 400_000
    lines_df = table(
        spark,
        "line string",
        [
            (wide_json,),
            (nested_json,),
            (nested_json + "}",),
            (nested_json + "]" * 400_000 + "}",),
        ],
    )
    pages = [
        f"<a href=x>{prefix}{tag * 100_000}"
        for prefix, tag in (("", "<a b "), ("<script>", "</script "))
    ]
    start_time = time.perf_counter()
    parsed_df = parse_lines(lines_df).select(
        expr("size(extra)"), strict_json.get_key_types("payload")["k0"]
    )
    assert_rows_equal(
        parsed_df, [(100_000, "string"), (0, None), (0, None), (1, "array")]
    )
    assert list(apply(html.linking_tags, pages).values()) == [["<a href=x>"]] * 2
    note_df = table(
        spark, "file_path string, prose string", [("a.md", f"{pages[0]}[[end]]")]
    )
    assert_rows_equal(parse_links(note_df).select("target"), [("x",), ("end",)])
    assert time.perf_counter() - start_time < 60


def test_front_matter_follows_yaml_1_2(apply):
    def decode_text_fields(text):
        return dict(
            apply(lambda body: decode_front_matter(body)["texts"], [text])[text]
        )

    assert decode_text_fields(
        "---\na: yes\nb: 2025-01-02\nc: 1:30\nd: TRUE\ne: 'TRUE'\nf: ~\n---"
    ) == {
        "a": "yes",
        "b": "2025-01-02",
        "c": "1:30",
        "d": "true",
        "e": "TRUE",
    }
    assert decode_text_fields("+++\ndate = 2025-01-02T03:04:05Z\n+++") == {
        "date": "2025-01-02T03:04:05+00:00"
    }
    assert decode_text_fields("---\na: 1\na: 2\n---") == {}


def test_front_matter_handles_syntax_incompatible_with_yaml_1_1(apply):
    title_by_source = {
        "title: a\u2028b\x85c": "a\u2028b\x85c",
        r'title: "\ud83d\ude00 \\ud83d"': r"😀 \ud83d",
        r"title: '\ud83d\ude00 :)'": r"\ud83d\ude00 :)",
        "tags: [:x, ?y]\ntitle: t": "t",
        "title: !!str null": "null",
        "a: &name [1]\nb: &name t\ntitle: *name": "t",
        "x: &a.b 1\ny: &é t\ntitle: *é": "t",
        "x: [a]\t# note\ntitle:\tR&D\tnow\t": "R&D\tnow",
        "title: |-\n  \tR&D\u2028": "\tR&D\u2028",
        **{
            f"x: {flow}\ntitle: t": "t"
            for flow in (
                '{"a" :1}',
                "{a:, b}",
                "[a:]",
                "{: b}",
                '{"a"\n :1}',
                "{[a]:1}",
            )
        },
    }
    expected = {
        f"---\n{source}\ndraft: true\n---": [title, "true"]
        for source, title in title_by_source.items()
    }
    expected["---\ntitle: t\ndraft: !!str True\n---"] = ["t", "True"]
    actual = apply(lambda body: decode_front_matter(body)["texts"], expected)
    assert {
        body: [dict(fields)["title"], dict(fields)["draft"]]
        for body, fields in actual.items()
    } == expected


def test_colons_and_question_marks_in_flow_sequences_are_literal_unless_followed_by_separator(
    apply,
):
    body = "---\ntags: [:x, ?y, a:b, why? not, c:, ? d, 'e':f]\n---"
    lists = apply(lambda text: decode_front_matter(text)["lists"], [body])[body]
    assert lists == [("tags", [":x", "?y", "a:b", "why? not"])]


def test_yaml_scanner_matches_pyyaml_on_valid_and_malformed_front_matter(medium_tables):
    def parse_yaml_events(source, loader):
        try:
            return [
                (type(event), getattr(event, "value", None))
                for event in yaml.parse(source, loader)
            ]
        except yaml.YAMLError:
            return None

    bodies = (
        pq.read_table(f"{medium_tables}/note_files.parquet")["body"]
        .drop_null()
        .to_pylist()
    )
    sources = [body.split("---")[1] for body in bodies if body.startswith("---")]
    # Add synthetic malformed YAML.
    sources += [
        "a:\n\tb: 1",
        "a: b\n\tc",
        "a: 1\nb\nc: 2",
        "a: 1\nb\n",
        "a: [1",
        "a: b: c",
        "a: & b",
        "a: 'b",
    ]
    reference_loader = getattr(yaml, "CBaseLoader", yaml.BaseLoader)
    assert [
        source
        for source in sources
        if parse_yaml_events(source, yaml_scanner.Yaml12Loader)
        != parse_yaml_events(source, reference_loader)
    ] == []


def test_pathological_front_matter_does_not_raise(apply):
    # Both notes are synthetic.
    expected = {
        f"---\na: {'[' * 50_000}\n---": True,
        f"+++\nx = 0x{'f' * 4000}\n+++": False,
    }
    assert apply(lambda body: decode_front_matter(body)["is_bad"], expected) == expected


def test_very_long_inputs_are_fully_parsed(apply):
    note = (
        "# Top\n"
        + "line [ ` <\n" * 50_000
        + "```\n"
        + "code\n" * 50_000
        + "```\n#"
        + "a/" * 50_000
        + "z [[end]]"
    )
    page = "<a " + "b=c " * 50_000 + "href=end><!--" + "-" * 200_000

    def build_checks(text):
        prose = markdown.extract_prose(markdown.extract_content(text))
        return array(
            get(markdown.find_links(prose), 0) == "[[end]]",
            get(markdown.inline_tags(prose), 0).endswith("/z"),
            markdown.plain_text(text).endswith("z end"),
            array_join(markdown.split_by_headings(text), "") == text,
        )

    assert apply(build_checks, [note])[note] == [True] * 4
    assert (
        apply(
            lambda text: html.destination_of(get(html.linking_tags(text), 0)), [page]
        )[page]
        == "end"
    )
