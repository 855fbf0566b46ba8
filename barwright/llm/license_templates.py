"""Templates for detecting common licenses: their standard notices and short license texts."""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text variant with its SPDX id (``license``) and category (``terms``).

    ``terms`` is one of ``LICENSE_CATEGORIES``.
    """

    license: str
    terms: str
    wording: str


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# GNU licenses as (SPDX id, name, version).
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons licenses as (code, name, category).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

LICENSE_TEMPLATES = (
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate("MIT", "permissive", "under the MIT License"),
    LicenseTemplate("MIT", "permissive", "under the terms of the MIT License"),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD),
    LicenseTemplate("BSD-2-Clause", "permissive", "the BSD 2-Clause License"),
    LicenseTemplate("BSD-3-Clause", "permissive", _BSD + _BSD_THIRD_CLAUSE),
    LicenseTemplate("BSD-3-Clause", "permissive", "the BSD 3-Clause License"),
    LicenseTemplate("Apache-2.0", "permissive", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "permissive", "the Apache License 2.0"),
    LicenseTemplate("MPL-2.0", "copyleft", "Mozilla Public License, v. 2.0"),
    LicenseTemplate("MPL-2.0", "copyleft", "Mozilla Public License Version 2.0"),
    LicenseTemplate("Unlicense", "public-domain", _UNLICENSE),
    LicenseTemplate(
        "CC0-1.0", "public-domain", "CC0 1.0 Universal Public Domain Dedication"
    ),
    LicenseTemplate("CC0-1.0", "public-domain", "licensed under CC0 1.0"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved."
    ),
    *(
        LicenseTemplate(spdx_id, "copyleft", text)
        for spdx_id, name, version in _GNU
        for text in (
            f"{name}, version {version}",
            f"{name} as published by the Free Software Foundation, either version {version}",
        )
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", category, text)
        for code, name, category in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for text in (
            f"licensed under CC {code} {version}",
            f"Creative Commons {name} {version}",
        )
    ),
)
