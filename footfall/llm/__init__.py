"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Each operator takes a DataFrame with an integer id and a text column, and reads no other columns unless documented,
so extra columns never collide with its internal ones. See ``README.md`` in this directory.
"""
