"""Overrides that adapt PyYAML's YAML 1.1 scanner to YAML 1.2."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

import yaml

_BLANK, _FLOW_INDICATORS = "\0 \t\r\n", ",[]{}"
_NAME = re.compile(r"[^\0 \t\r\n,\[\]{}]+")
_INDENTING_TAB = re.compile(r"(?m)^\t[ \t]*+[^#\r\n\0]")

# Substitutions that control how the scanner classifies characters. Scanned values keep the original characters.
_IN_QUOTED_TEXT = dict.fromkeys("\x85\u2028\u2029", "x")
_BETWEEN_TOKENS = {**_IN_QUOTED_TEXT, "\t": " "}
_IN_PLAIN_TEXT = {**_BETWEEN_TOKENS, "?": "x"}

# Syntax that both versions may accept but parse differently: Unicode line breaks, anchors, and all but the simplest
# flow collections.
_MAY_DIFFER = re.compile(r"""[\x85\u2028\u2029&*]|[\[{](?![^\[\]{}:?"'#\n]*+[\]}])""")


def parse_events(source: str) -> list[yaml.Event]:
    """Parse a YAML 1.2 stream into events. Most front matter parses the same in 1.1, so it can use the C parser."""
    if hasattr(yaml, "CBaseLoader") and not _MAY_DIFFER.search(source):
        with suppress(yaml.YAMLError):
            return list(yaml.parse(source, yaml.CBaseLoader))
    return list(yaml.parse(source, Yaml12Loader))


class Yaml12Loader(yaml.BaseLoader):
    """Loader that follows the YAML 1.2 scanning rules.

    * Only line feeds and carriage returns are line breaks, and a tab is whitespace unless used as indentation.
    * Even in flow collections, ``?`` and ``:`` are plain text unless followed by whitespace or a flow indicator. A colon
      after a quoted or flow collection key always starts the value, and such a key may span lines or be empty.
    * Anchor names may contain any character except whitespace and flow indicators.
    * Characters above U+FFFF may be escaped as surrogate pairs, as in JSON.
    """

    _classes, _last_token = _BETWEEN_TOKENS, None

    def peek(self, index: int = 0) -> str:
        char = super().peek(index)
        if (
            char == "\t"
            and not self.flow_level
            and _INDENTING_TAB.match(self.buffer, self.pointer + index)
        ):
            return char
        return self._classes.get(char, char)

    def forward(self, length: int = 1) -> None:
        line = self.line
        column = self.column
        is_line_break = self.peek() in "\r\n"
        super().forward(length)
        if not is_line_break:
            self.line, self.column = line, column + length

    def fetch_more_tokens(self) -> None:
        super().fetch_more_tokens()
        self._last_token = self.tokens[-1]

    def check_key(self) -> bool:
        return self._is_indicator()

    def check_value(self) -> bool:
        last_token = self._last_token
        is_flow_end = isinstance(
            last_token, yaml.FlowSequenceEndToken | yaml.FlowMappingEndToken
        )
        is_quoted = isinstance(last_token, yaml.ScalarToken) and not last_token.plain
        return self._is_indicator() or (
            self.flow_level > 0 and (is_flow_end or is_quoted)
        )

    def check_plain(self) -> bool:
        return self.peek() in "?:" or super().check_plain()

    def fetch_value(self) -> None:
        if isinstance(
            self._last_token,
            yaml.FlowSequenceStartToken
            | yaml.FlowMappingStartToken
            | yaml.FlowEntryToken,
        ):
            self.tokens.append(yaml.KeyToken(self.get_mark(), self.get_mark()))
        super().fetch_value()

    def stale_possible_simple_keys(self) -> None:
        key = self.possible_simple_keys.get(0)
        if key and key.line != self.line:
            if key.required:
                raise yaml.MarkedYAMLError(
                    problem="a key has no colon on its line", problem_mark=key.mark
                )
            del self.possible_simple_keys[0]

    def next_possible_simple_key(self) -> int | None:
        return next(
            (key.token_number for key in self.possible_simple_keys.values()), None
        )

    def scan_anchor(self, token_class: type) -> yaml.Token:
        start_mark = self.get_mark()
        name_match = _NAME.match(self.buffer, self.pointer + 1)
        if not name_match:
            raise yaml.MarkedYAMLError(
                problem="an anchor or alias has no name", problem_mark=start_mark
            )
        self.forward(1 + len(name_match[0]))
        return token_class(name_match[0], start_mark, self.get_mark())

    def scan_plain(self) -> yaml.Token:
        with self._classing(_IN_PLAIN_TEXT):
            return super().scan_plain()

    def scan_block_scalar(self, style: str) -> yaml.Token:
        with self._classing(_IN_QUOTED_TEXT):
            return super().scan_block_scalar(style)

    def scan_flow_scalar(self, style: str) -> yaml.Token:
        with self._classing(_IN_QUOTED_TEXT):
            token = super().scan_flow_scalar(style)
        token.value = token.value.encode("utf-16-le", "surrogatepass").decode(
            "utf-16-le"
        )
        return token

    def _is_indicator(self) -> bool:
        return self.peek(1) in (
            _BLANK + _FLOW_INDICATORS if self.flow_level else _BLANK
        )

    @contextmanager
    def _classing(self, char_classes: Mapping[str, str]) -> Iterator[None]:
        self._classes = char_classes
        yield
        self._classes = _BETWEEN_TOKENS
