"""Operators for the reporting site: its Markdown notes, their links, navigation and search."""
