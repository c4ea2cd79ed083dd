"""A slow, pure-Python reference implementation of the site rules, evaluated per note to verify the Spark queries."""

from __future__ import annotations

import re
import tomllib
from collections import Counter, defaultdict
from datetime import UTC, datetime, time, timedelta
from functools import cached_property
from html import unescape
from html.entities import html5
from html.parser import HTMLParser
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow.parquet as pq
import regex
import yaml

from footfall.functions.text import WHITE_SPACE

BUILD_TIME = datetime(2026, 5, 1, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
LINK_RE = re.compile(
    rf"(!?)(?:\[\[([^\[\]\n]+)\]\]|\[([^\[\]\n]*)\]\(([^{WHITE_SPACE}()]+)\))"
)
SCHEME_RE = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:")
TIMESTAMP_RE = re.compile(
    r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?", re.ASCII
)


class CoreLoader(yaml.SafeLoader):
    """A YAML loader that resolves only nulls and booleans, leaving all other scalars as strings."""

    yaml_implicit_resolvers = {}


CoreLoader.add_implicit_resolver(
    "tag:yaml.org,2002:null", re.compile(r"(~|null|Null|NULL|)$"), None
)
CoreLoader.add_implicit_resolver(
    "tag:yaml.org,2002:bool", re.compile(r"([tT]rue|TRUE|[fF]alse|FALSE)$"), None
)


class Link(NamedTuple):
    syntax: str
    is_embed: bool
    target: str | None
    anchor: str | None
    label: str | None
    kind: str


def trim(text):
    return text.strip(WHITE_SPACE)


def words(text):
    return [word for word in re.split(f"[{WHITE_SPACE}]", text) if word]


def safe(text):
    replacements = {
        **dict.fromkeys(WHITE_SPACE, "-"),
        "&": "-and-",
        "%": "-percent",
        "?": "",
        "#": "",
    }
    return "".join(replacements.get(char, char) for char in text)


def slugify_path(path):
    *folder, name = safe(re.sub(r"\.(md|html)\Z", "", path)).split("/")
    return "/".join([*folder, "index" if name == "_index" else name])


def shorten_urls(text):
    return re.sub(
        f"https?://([^{WHITE_SPACE}]*)", lambda match: match[1].partition("?")[0], text
    )


def normalize_and_escape(text):
    escapes = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#039;"}
    return "".join(
        escapes.get(char, char) for char in " ".join(words(shorten_urls(text)))
    )


def slugify_anchor(text):
    return "".join(regex.findall(r"[\p{L}\p{M}\p{Nd} _-]", text.lower())).replace(
        " ", "-"
    )


def parse_link(match):
    if match[2] is None:
        destination, label = match[4], match[3]
    else:
        destination, _, label = match[2].partition("|")
    target, _, anchor = map(trim, destination.partition("#"))
    kind = (
        "same_page"
        if not target
        else "external" if SCHEME_RE.match(target) else "internal"
    )
    syntax = "markdown" if match[2] is None else "wiki"
    return Link(
        syntax,
        bool(match[1]),
        target or None,
        anchor or None,
        trim(label) or None,
        kind,
    )


def extract_link_forms(prose):
    """Scan left to right and yield ``syntax, is_embed, target, anchor, label, title, kind`` for links of any syntax."""
    text = r"[^\[\]\n]"
    title = r"""(?: +(?:"([^"\n]*)"|'([^'\n]*)'))?"""
    definition_re = re.compile(
        rf"(?<![^\n])\[({text}+)\]: *([^{WHITE_SPACE}]+){title} *(?![^\n])"
    )
    wiki_re = re.compile(rf"!?\[\[({text}+)\]\]")
    inline_re = re.compile(rf"!?\[({text}*)\]\(([^{WHITE_SPACE}()]+){title}\)")
    reference_re = re.compile(
        rf"!?\[({text}*)\](?:(?!{inline_re.pattern})\[(?P<name>{text}*)\])?"
    )
    anchor_tag_re = re.compile(r"""(?i)<a\s(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*>""")
    definitions = {
        trim(match[1]).lower(): match
        for match in reversed(list(definition_re.finditer(prose)))
    }

    def make_link(syntax, match, destination, label="", titles=()):
        target, _, anchor = map(trim, destination.partition("#"))
        kind = (
            "same_page"
            if not target
            else "external" if SCHEME_RE.match(target) else "internal"
        )
        link_title = next(
            (candidate for candidate in titles if candidate is not None), None
        )
        return (
            syntax,
            match[0][0] == "!",
            target or None,
            anchor or None,
            trim(label) or None,
            link_title,
            kind,
        )

    pos = 0
    while pos < len(prose):
        if match := definition_re.match(prose, pos):
            pass
        elif match := wiki_re.match(prose, pos):
            yield make_link(
                "wiki", match, *match[1].replace("\\|", "|").partition("|")[::2]
            )
        elif match := inline_re.match(prose, pos):
            yield make_link("markdown", match, match[2], match[1], match.group(3, 4))
        elif match := reference_re.match(prose, pos):
            if definition := definitions.get(trim(match["name"] or match[1]).lower()):
                yield make_link(
                    "reference", match, definition[2], match[1], definition.group(3, 4)
                )
        elif match := anchor_tag_re.match(prose, pos):
            parser = LinkParser()
            parser.feed(match[0])
            yield from (
                make_link("html", match, destination) for _, destination in parser.found
            )
        pos = match.end() if match else pos + 1


def scalar_text(value):
    if value is None or isinstance(value, list | dict):
        return None
    return str(value).lower() if isinstance(value, bool) else str(value)


def bfs_distances(sources, adjacency, limit=None):
    """Return the breadth-first search distance to each reachable node, with the source nodes at distance 0."""
    distances, frontier, depth = dict.fromkeys(sources, 0), set(sources), 0
    while frontier and depth != limit:
        depth += 1
        frontier = {
            neighbour for node in frontier for neighbour in adjacency[node]
        } - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


def build_undirected_adjacency(edges):
    adjacency = defaultdict(set)
    for src, dst, *_ in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


class Note:
    def __init__(self, file):
        self.file = file
        self.path = file["file_path"]
        self.slug = slugify_path(file["file_path"])
        self.folder = self.slug.split("/")[:-1]
        self.is_index = self.slug.split("/")[-1] == "index"
        lines = trim(file["body"] or "").replace("\r\n", "\n").split("\n")
        self.keys, self.is_bad = {}, False
        if lines[0] in ("---", "+++") and lines[0] in lines[1:]:
            end = lines.index(lines[0], 1)
            self._decode(lines[0], "".join(f"{line}\n" for line in lines[1:end]))
            lines = lines[end + 1 :]
        self.content = re.sub("%%.*?%%", "", "\n".join(lines), flags=re.DOTALL)
        self.title = self.value("title") or self.path.split("/")[-1].removesuffix(".md")
        self.is_draft = self.value("draft") == "true"
        self.listed_tags = list(
            dict.fromkeys(filter(None, map(safe, self.entries("tags", "tag"))))
        )

    def _decode(self, delimiter, source):
        if source.strip():
            try:
                frontmatter = (
                    tomllib.loads(source)
                    if delimiter == "+++"
                    else yaml.load(source, CoreLoader)
                )
            except (ValueError, yaml.YAMLError):
                frontmatter = None
            self.is_bad = not isinstance(frontmatter, dict)
            self.keys = {} if self.is_bad else frontmatter

    def value(self, key):
        return scalar_text(self.keys.get(key)) or None

    def entries(self, *keys):
        value = next(
            (self.keys[key] for key in keys if self.keys.get(key) is not None), []
        )
        entries = (
            map(scalar_text, value)
            if isinstance(value, list)
            else map(trim, scalar_text(value).split(","))
        )
        return list(filter(None, entries))

    def time(self, keys, *columns):
        ts = next(
            filter(
                None, [*map(self.value, keys.split()), *map(self.file.get, columns)]
            ),
            EPOCH,
        )
        if isinstance(ts, str):
            try:
                ts = datetime.fromisoformat(ts) if TIMESTAMP_RE.fullmatch(ts) else EPOCH
            except ValueError:
                ts = EPOCH
        ts = ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)
        return BUILD_TIME if ts == EPOCH else ts

    @cached_property
    def modified(self):
        return self.time(
            "modified lastmod updated last-modified created date",
            "git_modified",
            "fs_modified",
        )

    @cached_property
    def open_lines(self):
        """The lines outside fenced code blocks, keyed by line number."""
        lines, in_code_block = {}, False
        for line_no, line in enumerate(self.content.split("\n")):
            if line.startswith("```"):
                in_code_block = not in_code_block
            elif not in_code_block:
                lines[line_no] = line
        return lines

    @cached_property
    def prose(self):
        return [re.sub("`.*?`", "", line) for line in self.open_lines.values()]

    @cached_property
    def links(self):
        return [
            parse_link(match) for line in self.prose for match in LINK_RE.finditer(line)
        ]

    @cached_property
    def inline_tags(self):
        segment = r"[\p{L}\p{M}\p{Nd}\p{Extended_Pictographic}_-]+"
        matches = (
            regex.match(f"#({segment}(/{segment})*)", word)
            for line in self.prose
            for word in line.split(" ")
        )
        return {
            match[1]
            for match in matches
            if match and not match[1].replace("/", "").isdecimal()
        }

    @cached_property
    def tags(self):
        return sorted({*self.listed_tags, *self.inline_tags})

    @cached_property
    def headings(self):
        matches = {
            line_no: re.match("(#{1,6}) (.*)", line)
            for line_no, line in self.open_lines.items()
        }
        return [
            (line_no, len(m[1]), trim(re.sub("[*`]", "", m[2])))
            for line_no, m in matches.items()
            if m
        ]

    @cached_property
    def text(self):
        def get_link_text(match):
            link = parse_link(match)
            display_text = link.label or (
                link.syntax == "wiki" and (link.target or link.anchor)
            )
            return "" if link.is_embed or not display_text else display_text

        lines = (
            LINK_RE.sub(get_link_text, line)
            for line in self.content.split("\n")
            if not line.startswith("```")
        )
        lines = (re.sub("</?[A-Za-z][^<>]*>", "", line) for line in lines)
        lines = (re.sub(r"\A *(#{1,6}|[-*>]) ", "", line) for line in lines)
        return normalize_and_escape(re.sub("[*`]", "", "\n".join(lines)))

    @cached_property
    def summary(self):
        if self.value("description"):
            return shorten_urls(self.value("description"))
        sentences = []
        for sentence in self.text.split(". "):
            candidate = [
                *sentences,
                sentence if sentence.endswith(".") else f"{sentence}.",
            ]
            if not sentence or (sentences and len(" ".join(candidate)) > 150):
                break
            sentences = candidate
        summary = " ".join(sentences)
        return f"{summary[:300]}..." if len(summary) > 300 else summary

    def fragment(self, anchor):
        if anchor is None:
            return trim(self.content)
        if anchor.startswith("^"):
            matching_lines = (
                line for line in self.open_lines.values() if line.endswith(anchor)
            )
            return next(
                (trim(line.removesuffix(anchor)) for line in matching_lines), None
            )
        for start, level, heading in self.headings:
            if slugify_anchor(heading) == slugify_anchor(anchor):
                end = next(
                    (
                        line_no
                        for line_no, depth, _ in self.headings
                        if line_no > start and depth <= level
                    ),
                    None,
                )
                return trim("\n".join(self.content.split("\n")[start:end]))
        return None

    @property
    def listing_order(self):
        return -self.modified.timestamp(), self.title.lower(), self.slug

    @cached_property
    def tokens(self):
        fields = {
            "title": self.title,
            "content": self.text,
            "tags": " ".join(self.tags),
        }
        return {field: words(text.lower()) for field, text in fields.items()}


class SiteModel:
    """Reference model of the site. Each method named after a query returns that query's expected rows."""

    def __init__(self, files, changes=(), searches=(), html_pages=()):
        self.files = files
        self.changes = changes
        self.searches = searches
        self.html_pages = html_pages
        segments = {file["file_path"]: file["file_path"].split("/") for file in files}
        self.slugs = {
            path: slugify_path(path)
            for path, parts in segments.items()
            if parts[0] not in ("private", "templates")
            and not any(part.startswith(".") for part in parts)
        }
        self.notes = [Note(file) for file in files if file["file_path"] in self.slugs]
        self.notes = sorted(
            (note for note in self.notes if note.path.endswith(".md")),
            key=lambda note: note.path,
        )
        self.pages = {note.slug: note for note in self.notes if not note.is_draft}
        self.note_slug_set = {note.slug for note in self.notes}
        self.assets = {
            slug for path, slug in self.slugs.items() if not path.endswith(".md")
        }
        self.named = defaultdict(set)
        for slug in self.slugs.values():
            self.named[slug.split("/")[-1]].add(slug)

    @classmethod
    def from_folder(cls, folder):
        table_names = ("note_files", "note_changes", "note_searches", "pages")
        return cls(
            *(
                pq.read_table(f"{folder}/{name}.parquet").to_pylist()
                for name in table_names
            )
        )

    def after_changes(self):
        return SiteModel(self._changed_files())

    def note_slugs(self):
        counts = Counter(self.slugs.values())
        for path, slug in self.slugs.items():
            short_slug = (
                slug.removesuffix("index") or "/"
                if slug.split("/")[-1] == "index"
                else slug
            )
            yield path, path.endswith(".md"), slug, short_slug, counts[slug]

    def ignored_files(self):
        for path in (file["file_path"] for file in self.files):
            *folders, name = parts = path.split("/")
            in_archive = folders and parts[0][:-1] == "archivo 202"
            matches = {
                "private": parts[0] == "private",
                "templates": parts[0] == "templates",
                ".obsidian": parts[0] == ".obsidian",
                "**/private": "private" in parts,
                "archivo 202?/**/*.{png,pdf}": in_archive
                and name.endswith((".png", ".pdf")),
                "informes/**/!(*.md)": folders[:1] == ["informes"]
                and not name.endswith(".md"),
                "*/*/[Pp]endientes.md": len(folders) == 2
                and name in ("Pendientes.md", "pendientes.md"),
            }
            pattern = next(filter(matches.get, matches), None)
            is_hidden = any(part[0] == "." for part in parts)
            yield path, pattern, is_hidden, is_hidden or bool(pattern)

    def note_metadata(self):
        for note in self.notes:
            list_fields = "\n".join(note.listed_tags), "\n".join(
                note.entries("aliases", "alias")
            )
            yield note.path, note.title, note.value("description"), note.value(
                "permalink"
            ), *list_fields, note.is_bad

    def note_dates(self):
        for note in self.notes:
            created = note.time("created date", "fs_created")
            yield note.path, created, note.modified, note.time(
                "published publishDate date"
            )

    def published_notes(self):
        for note in self.notes:
            is_published = self.pages.get(note.slug) is note
            yield note.path, note.slug, note.is_draft, note.value(
                "publish"
            ) == "true", is_published

    def note_text(self):
        return [(note.path, note.text) for note in self.notes]

    def note_summary(self):
        return [
            (note.path, note.summary, bool(note.value("description")))
            for note in self.notes
        ]

    def reading_time(self):
        return [
            (note.path, len(words(note.text)), ceil(len(words(note.text)) / 200))
            for note in self.notes
        ]

    def note_outline(self):
        for note in self.notes:
            toc = [
                (level, heading) for _, level, heading in note.headings if level <= 3
            ]
            seen = Counter()
            if len(toc) > 1 and note.keys.get("enableToc") is not False:
                for position, (level, heading) in enumerate(toc, 1):
                    slug = slugify_anchor(heading)
                    yield note.path, position, level - min(toc)[
                        0
                    ], heading, slug + f"-{seen[slug]}" * (slug in seen)
                    seen[slug] += 1

    def note_tags(self):
        for note in self.notes:
            yield from (
                (note.path, tag, tag in note.listed_tags, tag in note.inline_tags)
                for tag in note.tags
            )

    def note_links(self):
        return [
            (note.path, position, *link)
            for note in self.notes
            for position, link in enumerate(note.links, 1)
        ]

    def written_link_forms(self):
        return [
            (note.path, position, *link)
            for note in self.notes
            for position, link in enumerate(
                extract_link_forms("\n".join(note.prose)), 1
            )
        ]

    def resolve_links(self):
        for note in self.notes:
            for target in {
                link.target for link in note.links if link.kind == "internal"
            }:
                yield note.path, target, *self._resolve(note, target)

    def broken_links(self):
        for page in self.pages.values():
            for target, count in Counter(self._targets(page)).items():
                if target not in self.pages and target not in self.assets:
                    yield page.slug, target, count, (
                        "draft" if target in self.note_slug_set else "missing"
                    )

    def unlinked_files(self):
        linked = {
            target
            for slug, page in self.pages.items()
            for target in self._targets(page)
            if target != slug
        }
        published = [(page.path, slug, True) for slug, page in self.pages.items()]
        published += [
            (path, slug, False)
            for path, slug in self.slugs.items()
            if not path.endswith(".md")
        ]
        return [row for row in published if row[1] not in linked]

    def backlinks(self):
        counts = Counter(dst for _, dst in self._page_links)
        return [
            (dst, src, self.pages[src].title, counts[dst])
            for src, dst in self._page_links
        ]

    def link_graph(self):
        return [
            (src, dst, kind, self._degrees[src], self._degrees[dst])
            for src, dst, kind in self._edges
        ]

    def local_graphs(self):
        adjacency = build_undirected_adjacency(self._edges)
        for slug in self.pages:
            nodes = {slug, *adjacency[slug]}
            yield slug, len(nodes), self._degrees[slug], sum(
                dst in nodes for src in nodes for dst in self._out[src]
            )

    def local_graph_edges(self):
        def get_label(node):
            return (
                "#" + node.removeprefix("tags/")
                if node.startswith("tags/")
                else self.pages[node].title
            )

        adjacency = build_undirected_adjacency(self._edges)
        for src, dst, kind in self._edges:
            for slug in (
                {src, *adjacency[src]} & {dst, *adjacency[dst]} & self.pages.keys()
            ):
                yield slug, src, dst, kind, get_label(src), get_label(dst)

    def note_neighbourhood(self):
        adjacency = build_undirected_adjacency(self._edges)
        for seed in (
            page.slug
            for page in self.pages.values()
            if page.is_index and len(page.folder) < 2
        ):
            dist = bfs_distances([seed], adjacency, limit=3)
            yield from (
                (seed, node, hops, sum(dst in dist for dst in self._out[node]))
                for node, hops in dist.items()
            )

    def link_islands(self):
        adjacency = build_undirected_adjacency(self._page_links)
        unvisited = set(self.pages)
        while unvisited:
            component = sorted(bfs_distances([unvisited.pop()], adjacency))
            unvisited -= set(component)
            yield from (
                (slug, component[0], len(component), "index" in component)
                for slug in component
            )

    def alias_map(self):
        redirects = set()
        for page in self.pages.values():
            aliases = [
                slugify_path(f"{alias}.md")
                for alias in page.entries("aliases", "alias")
            ]
            for alias in [*aliases, *filter(None, [page.value("permalink")])]:
                resolved = alias.split("/")
                if alias.startswith(("./", "../")):
                    resolved = list(page.folder)
                    for segment in alias.split("/"):
                        resolved = (
                            resolved[:-1]
                            if segment == ".."
                            else resolved + [segment] * (segment != ".")
                        )
                redirects.add(("/".join(resolved).lstrip("/"), page.slug))
        counts = Counter(alias for alias, _ in redirects)
        return [
            (alias, slug, counts[alias], alias in self.pages)
            for alias, slug in redirects
        ]

    def resolve_embeds(self):
        for page in self.pages.values():
            for position, link in enumerate(page.links, 1):
                if not link.is_embed or link.kind == "external":
                    continue
                target = (
                    self._resolve(page, link.target)[2] if link.target else page.slug
                )
                if target in self.pages:
                    text = self.pages[target].fragment(link.anchor)
                    yield page.slug, position, target, (
                        "no_anchor" if text is None else "ok"
                    ), text
                elif target in self.note_slug_set or target not in self.assets:
                    yield page.slug, position, target, "no_note", None

    def embed_closure(self):
        embeds = {
            slug: set(self._targets(page, embeds=True)) & self.pages.keys()
            for slug, page in self.pages.items()
        }
        for slug, direct_embeds in embeds.items():
            distances = bfs_distances(direct_embeds, embeds)
            yield from (
                (slug, target, depth + 1, slug in distances)
                for target, depth in distances.items()
            )

    def tag_index(self):
        for tag, pages in self._tagged().items():
            latest_pages = sorted(pages, key=lambda page: page.listing_order)[:10]
            yield from (
                (tag, rank, page.slug, page.title, len(pages))
                for rank, page in enumerate(latest_pages, 1)
            )

    def tag_pages(self):
        for tag, pages in self._tagged().items():
            note = self.pages.get(f"tags/{tag}")
            header = (
                note.title if note and note.title != tag else f"Etiqueta: {tag}",
                note and note.summary,
                len(pages),
            )
            ranked = sorted(
                pages,
                key=lambda page: (
                    page.slug.split("/")[-1] != "index",
                    page.listing_order,
                ),
            )
            yield from (
                (tag, *header, rank, page.slug, page.title, page.modified)
                for rank, page in enumerate(ranked, 1)
            )

    def _tagged(self):
        pages_by_tag = defaultdict(set)
        for page in self.pages.values():
            for segments in (tag.split("/") for tag in page.tags):
                for depth in range(len(segments)):
                    pages_by_tag["/".join(segments[: depth + 1])].add(page)
        return pages_by_tag

    def folder_index(self):
        children = defaultdict(list)
        for folder, (title, modified) in self._folders.items():
            children[folder[:-1]].append(
                ("/".join([*folder, "index"]), True, title, modified)
            )
        for page in self.pages.values():
            if not page.is_index:
                children[tuple(page.folder)].append(
                    (page.slug, False, page.title, page.modified)
                )
        for folder, entries in children.items():
            entries.sort(
                key=lambda entry: (
                    not entry[1],
                    -entry[3].timestamp(),
                    entry[2].lower(),
                    entry[0],
                )
            )
            yield from (
                ("/".join([*folder, "index"]), *entry, rank)
                for rank, entry in enumerate(entries, 1)
            )

    def note_breadcrumbs(self):
        for page in self.pages.values():
            ancestors = [
                tuple(page.folder[: depth + 1]) for depth in range(len(page.folder))
            ]
            crumbs = [
                ("index", "Home"),
                *(
                    ("/".join([*path, "index"]), self._folders[path][0])
                    for path in ancestors
                ),
            ]
            crumbs += [] if page.is_index else [(page.slug, page.title)]
            for level, (crumb_slug, name) in enumerate(crumbs):
                yield page.slug, level, crumb_slug, name.replace(
                    "-", " "
                ), level == len(crumbs) - 1

    def recent_notes(self):
        for rank, page in enumerate(
            sorted(self.pages.values(), key=lambda page: page.listing_order)[:10], 1
        ):
            yield rank, page.slug, page.title, page.modified, page.summary, rank <= 3

    def search_index(self):
        for page in self.pages.values():
            for field, tokens in page.tokens.items():
                for token, count in Counter(tokens).items():
                    yield field, token, page.slug, tokens.index(token) + 1, count

    def search_notes(self):
        return [
            (search_id, rank, slug, field)
            for search_id, _, rank, slug, field in self._hits
        ]

    def search_snippets(self):
        for search_id, terms, _, slug, field in self._hits:
            if field == "tags":
                continue
            tokens = words(self.pages[slug].text)
            matched = [word.lower().startswith(tuple(terms)) for word in tokens]
            match_count, window_start = max(
                (sum(matched[i : i + 30]), i)
                for i in range(max(len(tokens) - 30, 0) + 1)
            )
            start = max(window_start - 30, 0)
            markup = [
                f'<span class="highlight">{word}</span>' if matched[i] else word
                for i, word in enumerate(tokens)
            ]
            snippet = (
                "..." * (start > 0)
                + " ".join(markup[start : start + 60])
                + "..." * (start + 60 < len(tokens))
            )
            yield search_id, slug, match_count, snippet

    def apply_note_changes(self):
        for file in self._changed_files():
            yield file["file_path"], file["body"], file["fs_modified"].astimezone(
                UTC
            ), file.get("origin", "untouched")

    def stream_note_changes(self):
        for note in self.after_changes().notes:
            yield note.path, note.slug, note.title, note.is_draft, note.file[
                "fs_modified"
            ].astimezone(UTC)

    def site_build(self):
        for page in self.pages.values():
            links = " ".join(sorted(set(self._targets(page))))
            yield page.slug, page.path, page.title, " ".join(
                page.tags
            ), links, page.text, page.summary, page.modified

    def site_rebuild(self):
        sites = self, self.after_changes()
        old, new = ({row[0]: row[1:6] for row in site.site_build()} for site in sites)
        yield from ((slug, "removed", *[None] * 5) for slug in old.keys() - new.keys())
        for slug, values in new.items():
            yield slug, (
                "added"
                if slug not in old
                else "unchanged" if values == old[slug] else "changed"
            ), *values

    def refresh_listings(self):
        def get_entries(site):
            tags = {
                ("tag", tag, slug): (*values, rank)
                for tag, _, _, _, rank, slug, *values in site.tag_pages()
            }
            return tags | {
                ("folder", folder, slug): tuple(values)
                for folder, slug, _, *values in site.folder_index()
            }

        def get_status(key):
            if key not in old or key not in new:
                return "added" if key in new else "removed"
            return (
                "changed"
                if old[key][:2] != new[key][:2]
                else "moved" if old[key] != new[key] else "unchanged"
            )

        old = get_entries(self)
        new = get_entries(self.after_changes())
        changed_listings = {
            key[:2] for key in old | new if get_status(key) != "unchanged"
        }
        return [
            (
                *key,
                get_status(key),
                *new.get(key, [None] * 3),
                key[:2] in changed_listings,
            )
            for key in old | new
        ]

    def publish_reports(self, headlines):
        reports = {
            f"reportes/{day}-reporte.md": (day, headline) for day, headline in headlines
        }
        files = {file["file_path"]: file for file in self.files}
        for path, (day, headline) in reports.items():
            modified = datetime.combine(day + timedelta(days=1), time(3), UTC)
            files[path] = {"file_path": path, "body": headline, "fs_modified": modified}
        site = SiteModel(list(files.values()))
        ranks = {
            slug: rank
            for folder, slug, *_, rank in site.folder_index()
            if folder == "reportes/index"
        }
        for slug, page in site.pages.items():
            report_fields = (
                (*reports[page.path], ranks[slug])
                if page.path in reports
                else [None] * 3
            )
            yield slug, page.path, page.title, page.modified, *report_fields

    def written_link_tables(
        self, extract_links=lambda page: extract_link_forms("\n".join(page.prose))
    ):
        flags_by_edge = defaultdict(list)
        for slug, page in self.pages.items():
            for syntax, _, target, _, _, title, kind in extract_links(page):
                if kind == "internal":
                    flags = (
                        1,
                        title is not None,
                        syntax == "reference",
                        syntax == "html",
                    )
                    flags_by_edge[slug, self._resolve(page, target)[2]].append(flags)
        backlink_counts = Counter(
            target for _, target in flags_by_edge if target in self.pages
        )
        slugs_by_status = {
            "note": self.pages,
            "asset": self.assets,
            "draft": self.note_slug_set,
        }
        for (slug, target), flags in flags_by_edge.items():
            status = next(
                (name for name, slugs in slugs_by_status.items() if target in slugs),
                "missing",
            )
            yield slug, target, status, *map(sum, zip(*flags)), backlink_counts[target]

    def html_page_links(self):
        for page in self.html_pages:
            parser = LinkParser()
            parser.feed(strip_elements(page["html"] or "", "script|style"))
            for position, (element, url) in enumerate(parser.found, 1):
                kind = (
                    "same_page"
                    if url.startswith("#")
                    else "external" if SCHEME_RE.match(url) else "internal"
                )
                yield page["page_id"], position, element, url, kind

    def html_page_text(self):
        def decode_entity(match):
            return (
                unescape(match[0])
                if match[1].startswith("#")
                else html5.get(match[1], match[0])
            )

        for page in self.html_pages:
            visible_text = re.sub(
                "<[/!]?[A-Za-z][^<>]*>",
                " ",
                strip_elements(page["html"] or "", "script|style|title"),
            )
            text = normalize_and_escape(
                re.sub(
                    r"&((?:#\d+|#[xX][\da-fA-F]+|\w+);)", decode_entity, visible_text
                )
            )
            yield page["page_id"], text, len(words(text)), ceil(len(words(text)) / 200)

    def _resolve(self, note, target):
        try:
            decoded = (
                target
                if re.search("%(?![0-9a-fA-F]{2})", target)
                else unquote(target, errors="strict")
            )
        except UnicodeDecodeError:
            decoded = target
        segments = decoded.split("/")
        name = slugify_path(
            "/".join(part for part in segments if part not in ("", ".", ".."))
        ).lstrip("/")
        if not name or decoded.endswith("/"):
            name = f"{name}/index".lstrip("/")
        levels_up = segments.count("..")
        candidates = self.named.get(name, ())
        shortest = (
            next(iter(candidates))
            if not levels_up and name != "index" and len(candidates) == 1
            else name
        )
        return (
            name,
            "/".join([*note.folder[: max(len(note.folder) - levels_up, 0)], name]),
            shortest,
        )

    def _targets(self, note, embeds=False):
        internal_links = [
            link
            for link in note.links
            if link.kind == "internal" and (link.is_embed or not embeds)
        ]
        return [self._resolve(note, link.target)[2] for link in internal_links]

    @cached_property
    def _page_links(self):
        return {
            (slug, dst)
            for slug, page in self.pages.items()
            for dst in self._targets(page)
            if dst in self.pages
        }

    @cached_property
    def _edges(self):
        tag_edges = [
            (slug, f"tags/{tag}", "tag")
            for slug, page in self.pages.items()
            for tag in page.tags
        ]
        return [*((src, dst, "link") for src, dst in self._page_links), *tag_edges]

    @cached_property
    def _degrees(self):
        return Counter(node for src, dst, _ in self._edges for node in {src, dst})

    @cached_property
    def _out(self):
        targets = defaultdict(list)
        for src, dst, _ in self._edges:
            targets[src].append(dst)
        return targets

    @cached_property
    def _folders(self):
        descendants, metadata = defaultdict(list), {}
        for page in self.pages.values():
            for depth in range(len(page.folder)):
                descendants[tuple(page.folder[: depth + 1])].append(page)
        for folder, pages in descendants.items():
            index_page = self.pages.get("/".join([*folder, "index"]))
            folder_name = max(page.path for page in pages).split("/")[len(folder) - 1]
            child_mtimes = [
                page.modified
                for page in pages
                if len(page.folder) == len(folder) + page.is_index
            ]
            title = (
                index_page.title
                if index_page and index_page.title != "index"
                else folder_name
            )
            metadata[folder] = title, (
                index_page.modified
                if index_page
                else max(child_mtimes, default=BUILD_TIME)
            )
        return metadata

    @cached_property
    def _hits(self):
        hits = []
        for search in self.searches:
            query = trim(search["query_text"] or "").lower()
            terms, fields, pages = (
                words(query.removeprefix("#")),
                ["title", "content"],
                list(self.pages.values()),
            )
            if query.startswith("#") and len(terms) == 1:
                fields = ["tags"]
            elif query.startswith("#") and terms:
                tag = terms.pop(0)
                pages = [page for page in pages if tag in page.tokens["tags"]]
            field_by_slug = {}
            for field in fields if terms else ():
                matches = []
                for page in pages:
                    tokens = list(enumerate(page.tokens[field]))
                    positions = [
                        next((i for i, token in tokens if token.startswith(term)), None)
                        for term in terms
                    ]
                    if None not in positions:
                        matches.append((min(positions), page.slug))
                for _, slug in sorted(matches)[:8]:
                    field_by_slug.setdefault(slug, field)
            hits += [
                (search["search_id"], terms, rank, *hit)
                for rank, hit in enumerate(field_by_slug.items(), 1)
            ]
        return hits

    def _changed_files(self):
        snapshot = {file["file_path"]: file for file in self.files}
        files = dict(snapshot)
        for change in sorted(
            self.changes, key=lambda change: (change["changed_ts"], change["change_id"])
        ):
            path = change["file_path"]
            origin = "changed" if path in snapshot else "added"
            files[path] = (
                snapshot.get(path, {})
                | change
                | {"fs_modified": change["changed_ts"], "origin": origin}
            )
            if change["change_type"] == "delete":
                del files[path]
        return list(files.values())


def strip_elements(html, tag_pattern):
    return re.sub(
        rf"(?is)<!--.*?(-->|\Z)|<({tag_pattern})(?![\w-]).*?(</\2\s*>|\Z)", "", html
    )


class LinkParser(HTMLParser):
    """Collects link destinations using the standard library's HTML parser."""

    CDATA_CONTENT_ELEMENTS = ()

    def __init__(self):
        super().__init__()
        self.found = []

    def handle_starttag(self, tag, attrs):
        url_attr = (
            "href"
            if tag == "a"
            else "src" if tag in ("img", "video", "audio", "iframe") else None
        )
        values = [value or "" for name, value in attrs if name == url_attr]
        if values:
            self.found.append((tag, trim(values[0])))
