"""Default templates for the license scan."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and its label.

    A ``base`` template is a key phrase that must match exactly. Other templates allow fuzzy matches, which must
    contain the words in ``needs``: those that distinguish the notice from the notices of other licenses.
    """

    label: str
    text: str
    base: bool = False
    needs: str = ""


BASE_PHRASES = (
    LicenseTemplate("cc-by", "cc by", base=True),
    LicenseTemplate("gpl", "general public license", base=True),
    LicenseTemplate("reserved", "all rights reserved", base=True),
)

# Standard one-line notices and opening sentences of widely used public licenses.
NOTICES = (
    LicenseTemplate("agpl", "GNU Affero General Public License", needs="Affero"),
    LicenseTemplate(
        "apache-2.0", "Licensed under the Apache License, Version 2.0", needs="Apache 2"
    ),
    LicenseTemplate(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by",
        "Creative Commons Attribution 4.0 International License",
        needs="Attribution",
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "gfdl",
        "under the terms of the GNU Free Documentation License",
        needs="Documentation",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", needs="Lesser"),
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        needs="Mozilla",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# SPDX identifiers for the licenses above, keyed by label.
_SPDX_IDS = {
    "agpl": "AGPL",
    "apache-2.0": "Apache-2.0",
    "bsd": "BSD",
    "cc0": "CC0",
    "gfdl": "GFDL",
    "gpl": "GPL",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl-2.0": "MPL-2.0",
    "unlicense": "Unlicense",
}
SPDX_LINES = tuple(
    LicenseTemplate(label, f"SPDX-License-Identifier: {spdx_id}", needs=spdx_id)
    for label, spdx_id in _SPDX_IDS.items()
)

TEMPLATES = BASE_PHRASES + NOTICES + SPDX_LINES
