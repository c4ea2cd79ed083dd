"""Tests for site builds from a directory tree, site settings and incremental rebuilds."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, input_file_name, raise_error

from footfall.cli import main
from footfall.operators.site import graph, search
from footfall.operators.site.catalog import DATE_DETAIL_COLUMNS
from footfall.operators.site.link_forms import parse_links
from footfall.plans.listings import LISTINGS, ListingTables
from footfall.plans.publishing import publish_reports, read_reports
from footfall.plans.site import (
    SiteSettings,
    build_listings,
    build_site,
    rebuild_site,
    refresh_listings,
    store_search_index,
)
from footfall.queries.site import search_notes
from footfall.rules import SiteRules
from footfall.runtime import configured
from footfall.sources.layers import write_table
from footfall.sources.tables import SCHEMAS
from footfall.sources.trees import read_documents
from tests.site_model import SiteModel
from tests.support import (
    DAY,
    assert_rows_equal,
    utc_timestamp,
    get_file_mtimes,
    get_executed_plan,
    table,
    write_file,
)

NOTES = {
    "index.md": "---\npublish: true\ntags: [home]\naliases: [start]\n---\nSee [[d]].",
    "a/_index.md": "---\ntitle: [made up and broken\n---\nStill here.",
    "a/b/c.md": "---\npublish: true\n---\n[[d]] and [up](../e.md)",
    "a/b/d.md": "Target.",
    "draft.md": "---\ndraft: true\n---",
    "private/secret.md": "Left out.",
    "a/.trash/old.md": "Left out.",
    "ñ 5%/logo?.png": "Not text.",
}


@pytest.fixture
def content(tmp_path):
    for path, body in NOTES.items():
        write_file(tmp_path / "content" / path, body)
    write_file(tmp_path / "content/empty.md")
    (tmp_path / "content/no files").mkdir()
    return str(tmp_path / "content")


def test_read_documents_includes_empty_and_underscore_prefixed_files(spark, content):
    expected_notes = [
        (path, f"{NOTES[path]}\n")
        for path in ("index.md", "a/_index.md", "a/b/c.md", "a/b/d.md", "draft.md")
    ]
    files = read_documents(spark, content, ignored=["private"]).select(
        "file_path", "body"
    )
    assert_rows_equal(
        files, [*expected_notes, ("empty.md", ""), ("ñ 5%/logo?.png", None)]
    )


def test_build_writes_all_tables_and_overwrites_previous_build(
    spark, content, tmp_path, caplog
):
    output = tmp_path / "site"
    index = build_site(spark, content, SiteSettings(str(output)))
    expected = [
        ("index", ["a/b/d"]),
        ("a/index", []),
        ("a/b/c", ["a/b/d", "e"]),
        ("a/b/d", []),
        ("empty", []),
    ]
    assert_rows_equal(index.select("slug", "links"), expected)
    assert_rows_equal(
        spark.read.json(f"{output}/content_index_json").select("slug", "links"),
        expected,
    )
    expected_counts = {
        "tag_index": 1,
        "folder_index": 5,
        "alias_map": 1,
        "recent_notes": 5,
        "bad_front_matter": 1,
    }
    assert {
        name: spark.read.parquet(f"{output}/{name}").count() for name in expected_counts
    } == expected_counts
    assert "unreadable front matter" in caplog.text

    main(
        [
            "site",
            "--content",
            content,
            "--output",
            str(output),
            "--opt-in",
            "--link-rule",
            "relative",
        ]
    )
    rebuilt = spark.read.parquet(f"{output}/content_index").select("slug", "links")
    assert_rows_equal(rebuilt, [("index", ["d"]), ("a/b/c", ["a/b/d", "a/e"])])


def test_adding_file_updates_links_without_reparsing_other_files(
    spark, content, tmp_path
):
    settings = SiteSettings(str(tmp_path / "site"))
    build_site(spark, content, settings)
    mtimes_before = get_file_mtimes(tmp_path / "site/catalog", "bucket=")
    changes = table(
        spark,
        SCHEMAS["note_changes"],
        [(1, utc_timestamp("10:00"), "x/d.md", "add", "A second d.")],
    )

    changed_pages = (
        rebuild_site(changes, settings)
        .filter("status != 'unchanged'")
        .select("slug", "status", "links")
    )
    assert_rows_equal(
        changed_pages,
        [
            ("x/d", "added", []),
            ("index", "changed", ["d"]),
            ("a/b/c", "changed", ["d", "e"]),
        ],
    )
    rewritten_files = (
        get_file_mtimes(tmp_path / "site/catalog", "bucket=").keys()
        - mtimes_before.keys()
    )
    assert len({path.parent for path in rewritten_files}) == 1
    assert_rows_equal(
        rebuild_site(changes, settings).select("status"), [("unchanged",)] * 6
    )


def test_rebuild_succeeds_on_retry_after_index_write_failure(
    spark, content, tmp_path, monkeypatch
):
    def fail_write(df, folder, name):
        return write_table(df.filter(raise_error("stopped").isNull()), folder, name)

    settings = SiteSettings(str(tmp_path / "site"), buckets=3)
    build_site(spark, content, settings)
    changes = table(
        spark,
        SCHEMAS["note_changes"],
        [(1, utc_timestamp("10:00"), "a/b/d.md", "change", "Reworded.")],
    )
    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr("footfall.plans.site.write_table", fail_write)
        rebuild_site(changes, settings)
    assert_rows_equal(
        rebuild_site(changes, settings).groupBy("status").count(),
        [("changed", 1), ("unchanged", 4)],
    )


@pytest.mark.parametrize(
    ("link_rule", "opt_in", "links"),
    [
        ("absolute", True, ["d", "e"]),
        ("relative", False, ["a/b/d", "a/e"]),
        ("shortest", True, ["a/b/d", "e"]),
    ],
)
def test_build_applies_each_link_rule(spark, tmp_path, link_rule, opt_in, links):
    files = table(
        spark,
        SCHEMAS["note_files"],
        [
            (path, body, None, utc_timestamp("09:00"), None)
            for path, body in NOTES.items()
        ],
    )
    rules = SiteRules(("private", "*/_*.md"), link_rule, opt_in)
    links_by_slug = dict(
        build_site(spark, files, SiteSettings(str(tmp_path), rules))
        .select("slug", "links")
        .collect()
    )
    assert links_by_slug["a/b/c"] == links
    assert set(links_by_slug) == {"index", "a/b/c"} | (set() if opt_in else {"a/b/d"})


def test_cli_builds_from_table_and_applies_changes(spark, odd_tables, tmp_path):
    main(
        [
            "site",
            "--table",
            f"{odd_tables}/note_files.parquet",
            "--output",
            str(tmp_path),
            "--now",
            "2020-01-01",
        ]
    )
    main(
        [
            "site",
            "--changes",
            f"{odd_tables}/note_changes.parquet",
            "--output",
            str(tmp_path),
            "--now",
            "2026-05-01",
        ]
    )
    index = spark.read.parquet(f"{tmp_path}/content_index").drop(*DATE_DETAIL_COLUMNS)
    model = SiteModel.from_folder(odd_tables).after_changes()
    for name in ("tag_index", "folder_index"):
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{name}").drop("bucket"),
            getattr(model, name)(),
        )
    full_build = model.site_build()
    assert_rows_equal(
        index.withColumns({name: array_join(name, " ") for name in ("tags", "links")}),
        full_build,
    )


def test_empty_pages_can_be_excluded_from_index(spark, content, tmp_path):
    index = build_site(
        spark,
        content,
        SiteSettings(str(tmp_path / "site"), SiteRules(index_empty=False)),
    )
    assert_rows_equal(
        index.select("slug"), [("index",), ("a/index",), ("a/b/c",), ("a/b/d",)]
    )


def test_unknown_link_rule_is_rejected():
    with pytest.raises(ValueError, match="link_rule"):
        SiteRules(link_rule="nearest")


def test_tags_can_be_excluded_from_graph(spark):
    pages = table(spark, "slug string, tags array<string>", [("a", ["x", "y"])])
    links = table(
        spark, "slug string, kind string, target_slug string", [("a", "internal", "a")]
    )
    assert_rows_equal(
        graph.build_site_edges(links, pages, hidden_tags=["x"]),
        [("a", "a", "link"), ("a", "tags/y", "tag")],
    )
    assert_rows_equal(
        graph.build_site_edges(links, pages, show_tags=False), [("a", "a", "link")]
    )


def test_parse_links_handles_all_link_forms(spark):
    lines = [
        r"| [[a#b\|c]] | ![d](e.png 'f (g)') [h][Name] [name][] [NAME] [undefined] [x][undefined] [i][j](#k)",
        """<A class="x" HREF='https://l?a&amp;b#m'>n</A> <a name="no-link">""",
        '[name]: first.md "title"',
        "[Name]: second.md",
    ]
    actual = parse_links(
        table(spark, "file_path string, prose string", [("note.md", "\n".join(lines))])
    )
    references = [
        ("reference", False, "first.md", None, label, "title", "internal")
        for label in ("h", "name", "NAME")
    ]
    expected = [
        ("wiki", False, "a", "b", "c", None, "internal"),
        ("markdown", True, "e.png", None, "d", "f (g)", "internal"),
        *references,
        ("markdown", False, None, "k", "j", None, "same_page"),
        ("html", False, "https://l?a&b", "m", None, None, "external"),
    ]
    assert_rows_equal(
        actual,
        [("note.md", position, *link) for position, link in enumerate(expected, 1)],
    )


def test_extra_link_forms_are_included_in_index_and_link_tables_when_enabled(
    spark, content, tmp_path
):
    lines = (
        '[a](d.md "title") [b][gone] <a href="draft">c</a> [[empty]]',
        "[gone]: nowhere.md 'title'",
    )
    write_file(tmp_path / "content/forms.md", *lines)
    index = build_site(spark, content, SiteSettings(str(tmp_path / "site")))
    assert_rows_equal(index.filter("slug = 'forms'").select("links"), [(["empty"],)])

    main(
        [
            "site",
            "--content",
            content,
            "--output",
            str(tmp_path / "site"),
            "--all-link-forms",
            "--link-tables",
        ]
    )
    expected = {
        "SELECT explode(links) FROM {content_index} WHERE slug = 'forms'": zip(
            ["a/b/d", "draft", "empty", "nowhere"]
        ),
        "SELECT slug, backlinks FROM {backlinks} WHERE source_slug = 'forms'": [
            ("a/b/d", 3),
            ("empty", 1),
        ],
        "SELECT reason FROM {broken_links} WHERE slug = 'forms'": zip(
            ["draft", "missing"]
        ),
        "SELECT dst, src_degree FROM {link_graph} WHERE src = 'forms'": [
            ("a/b/d", 2),
            ("empty", 2),
        ],
        "SELECT * FROM {link_targets} WHERE reference_links > 0": [
            ("forms", "nowhere", "missing", 1, 1, 1, 0, 0)
        ],
    }
    tables = {
        folder.name: f"parquet.`{folder}`" for folder in (tmp_path / "site").iterdir()
    }
    for sql, rows in expected.items():
        assert_rows_equal(spark.sql(sql.format(**tables)), rows)


def test_refresh_recomputes_only_affected_listings_even_after_interruption(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def get_rewritten_listings(name, key):
        new_files = get_file_mtimes(tmp_path / name).keys() - mtimes_before.keys()
        df = spark.read.parquet(
            *(str(path) for path in new_files if path.suffix == ".parquet")
        )
        return {row[key] for row in df.collect()}

    bodies = {
        "a/b/one.md": "#red/dark",
        "a/two.md": "#red",
        "c/three.md": "#blue",
        "d/four.md": "#green",
    }
    files = table(
        spark,
        SCHEMAS["note_files"],
        [(*note, None, utc_timestamp("09:00"), None) for note in bodies.items()],
    )
    events = [
        ("a/b/one.md", "delete", None),
        ("tags/blue.md", "add", "---\ntitle: Blues\n---"),
    ]
    changes = table(
        spark,
        SCHEMAS["note_changes"],
        [(n, utc_timestamp("10:00"), *event) for n, event in enumerate(events)],
    )
    settings = SiteSettings(str(tmp_path), buckets=1000, listings=tuple(LISTINGS))
    build_listings(files, settings)
    mtimes_before = get_file_mtimes(tmp_path)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(ListingTables, "_redo", interrupt)
        refresh_listings(changes, settings)

    removed = (
        refresh_listings(changes, settings)
        .filter("status = 'removed'")
        .select("listing")
    )
    assert_rows_equal(removed, zip(["red", "red/dark", "a/index", "a/b/index"]))
    assert get_rewritten_listings("tag_pages", "tag") == {"red", "blue"}
    assert get_rewritten_listings("folder_index", "folder_slug") == {
        "index",
        "a/index",
        "tags/index",
    }
    model = SiteModel(
        files.toArrow().to_pylist(), changes.toArrow().to_pylist()
    ).after_changes()
    for name in LISTINGS:
        assert_rows_equal(
            settings.stored_listings.read(spark, name), getattr(model, name)()
        )

    mtimes_after_refresh = [get_file_mtimes(tmp_path / name) for name in LISTINGS]
    assert refresh_listings(changes, settings).filter("listing_changed").isEmpty()
    assert [
        get_file_mtimes(tmp_path / name) for name in LISTINGS
    ] == mtimes_after_refresh


def test_publish_reports_upserts_reports_and_preserves_other_files(
    spark, content, tmp_path
):
    reports_dir = str(tmp_path / "reports")
    headline = "Usuarios únicos 3; sesiones 4; compras 1."
    with pytest.raises(FileNotFoundError):
        read_reports(spark, reports_dir)
    write_file(tmp_path / f"reports/{DAY}-reporte.md", "# Report", headline)
    write_file(tmp_path / "reports/notes.md", "Not a report.")
    write_file(tmp_path / "reports/.gitignore", "*")
    for day in (DAY, "2020-01-01"):
        write_file(
            tmp_path / f"content/reportes/{day}-reporte.md",
            "---",
            "date: 2020-01-02",
            "---",
            "Earlier.",
        )

    main(
        [
            "site",
            "--content",
            content,
            "--reports",
            reports_dir,
            "--output",
            str(tmp_path / "site"),
        ]
    )
    settings = SiteSettings(str(tmp_path / "site"))
    site = publish_reports(
        read_reports(spark, reports_dir), read_documents(spark, content), settings
    )
    actual = site.filter("slug LIKE 'reportes/%'").select(
        "title", "day", "headline", "folder_rank"
    )
    assert_rows_equal(
        actual,
        [
            (f"{DAY}-reporte", DAY, headline, 1),
            ("2020-01-01-reporte", None, None, None),
        ],
    )
    assert site.count() == 7


def test_postings_join_only_to_matching_terms(spark, tmp_path):
    words = spark.range(3000).selectExpr("id", "'rep' || (10000 + id) AS word")
    long_prefix = "x" * 100
    pages = words.selectExpr(
        "word AS slug",
        "'' AS title",
        f"word || 's {long_prefix}' || id AS text",
        "array('') AS tags",
    )
    index = store_search_index(pages, str(tmp_path))
    matched_postings = search.find_term_postings(
        index, words.selectExpr("word AS term", "false AS in_tags")
    )
    assert matched_postings.count() == 3000
    assert re.search(
        r"Join \[field#\d+, token#\d+\]", get_executed_plan(matched_postings)
    )

    searches = words.toDF("search_id", "query_text").union(
        spark.sql(f"VALUES (-1, '{long_prefix}2999')")
    )
    expected = words.union(spark.sql("VALUES (-1, 'rep12999')"))
    assert_rows_equal(
        search.search(index, searches).select("search_id", "slug"), expected
    )


def test_single_search_pushes_filter_down_to_index_scan(spark, tmp_path):
    schema = "slug string, title string, text string, tags array<string>"
    pages = table(
        spark, schema, [("a", "Other", "weekly report", []), ("b", "Reports", "", [])]
    )
    searches = table(spark, SCHEMAS["note_searches"], [(1, "REPO")])
    hits = search.search(store_search_index(pages, str(tmp_path)), searches)
    assert_rows_equal(hits, [(1, 1, "b", "title"), (1, 2, "a", "content")])
    assert "GreaterThanOrEqual(token,repo)" in get_executed_plan(hits)


def test_many_searches_push_filters_down_to_index_scan(spark, small_tables):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        assert (
            get_executed_plan(search_notes(spark, small_tables)).count(
                "GreaterThanOrEqual(token,"
            )
            > 16
        )


def test_tokens_are_counted_per_page_without_grouping_by_token(spark):
    schema = "slug string, title string, text string, tags array<string>"
    rows = [
        ("a", "Ñu", "b A\u2003a b b", ["x", "y"]),
        ("a", None, "a c", None),
        (None, "", " z ", []),
    ]
    postings = search.build_search_index(table(spark, schema, rows))
    expected = [
        ("title", "ñu", "a", 1, 1),
        ("content", "a", "a", 1, 3),
        ("content", "b", "a", 1, 3),
        ("content", "c", "a", 2, 1),
        ("tags", "x", "a", 1, 1),
        ("tags", "y", "a", 2, 1),
        ("content", "z", None, 1, 1),
    ]
    assert_rows_equal(postings, expected)
    assert not re.search(r"Aggregate\(keys?=\[[^]]*token#", get_executed_plan(postings))


def test_index_and_search_partition_counts_scale_with_site_size(spark, tmp_path):
    num_pages = 100 * spark.sparkContext.defaultParallelism
    pages = spark.range(num_pages).selectExpr(
        "string(id) AS slug", "'' AS title", "'aa ab' AS text", "array('t') AS tags"
    )
    index = store_search_index(pages, str(tmp_path), rows_per_task=100)
    rows_per_file = index.postings.groupBy(input_file_name()).count()
    assert rows_per_file.agg(F.max("count")).first()[0] < 150

    searches = table(spark, SCHEMAS["note_searches"], [(1, "a"), (2, "#t a")])
    hits = search.search(index, searches, rows_per_task=100)
    expected_slugs = sorted(map(str, range(num_pages)))[:8]
    assert_rows_equal(
        hits,
        [
            (search_id, rank, slug, "content")
            for search_id in (1, 2)
            for rank, slug in enumerate(expected_slugs, 1)
        ],
    )
    partition_counts = re.findall(
        r"hashpartitioning\([^)]*slug#\d+, (\d+)\)", get_executed_plan(hits)
    )
    assert partition_counts and min(map(int, partition_counts)) >= 2 * num_pages / 100
