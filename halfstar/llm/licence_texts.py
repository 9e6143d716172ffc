"""Reference texts and names used to detect common licences, keyed by SPDX identifier."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PROPRIETARY = "LicenseRef-Proprietary"
UNRECOGNISED = "NOASSERTION"

# The version suffix that follows the family name in an identifier.
VERSION_SUFFIX_PATTERN = r"-(\d+)(\.\d+|-Clause)$"

# Maps each licence family to its space-separated versions, followed by the names used in notices.
LICENCE_FAMILIES = {
    "AGPL": ("3.0", "GNU Affero General Public License", "GNU AGPL", "AGPL"),
    "Apache": ("1.1 2.0", "Apache License", "Apache Software License"),
    "Artistic": ("1.0 2.0", "Artistic License"),
    "BSL": ("1.0", "Boost Software License"),
    "BUSL": ("1.1", "Business Source License"),
    "CC-BY": ("3.0 4.0", "CC BY", "Creative Commons Attribution"),
    "CC-BY-NC": ("3.0 4.0", "CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "CC-BY-NC-ND": (
        "3.0 4.0",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "CC-BY-NC-SA": (
        "3.0 4.0",
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ),
    "CC-BY-ND": ("3.0 4.0", "CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "CC-BY-SA": ("3.0 4.0", "CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "CDDL": ("1.0 1.1", "Common Development and Distribution License"),
    "Elastic": ("2.0", "Elastic License"),
    "EPL": ("1.0 2.0", "Eclipse Public License"),
    "EUPL": ("1.1 1.2", "European Union Public License", "EUPL"),
    "GFDL": ("1.1 1.2 1.3", "GNU Free Documentation License"),
    "GPL": ("1.0 2.0 3.0", "GNU General Public License", "GNU GPL", "GPL"),
    "LGPL": (
        "2.0 2.1 3.0",
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL",
    ),
    "MPL": ("1.0 1.1 2.0", "Mozilla Public License"),
    "PSF": ("2.0", "Python Software Foundation License"),
    "SSPL": ("1.0", "Server Side Public License"),
}

# Licence names that do not follow the "<name> <version>" pattern.
LICENCE_NAMES = {
    "0BSD": ("BSD Zero Clause License",),
    "Apache-2.0": ("Apache 2.0 License",),
    "BSD": ("BSD License",),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "BSD-4-Clause": (
        "BSD 4-Clause License",
        "4-Clause BSD License",
        "Original BSD License",
    ),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "MIT licensed"),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License",),
}

# Format strings for notices that give only a licence identifier.
IDENTIFIER_NOTICES = ("License: {}", "Licensed under {}")

# Boilerplate that can surround any licence name in a notice.
COMMON_PHRASES = (
    "This work is licensed under a license.",
    "The source code of this project is released under the license.",
    "This file is distributed and made available under the terms of the license.",
    "This software is provided under the international license, or any later version.",
)

# Terms that change what a licence permits when added to its standard text.
RESTRICTION_TERMS = (
    "affero",
    "commercial",
    "lesser",
    "library general",
    "nc",
    "nd",
    "no longer",
    "noderivatives",
    "noncommercial",
    "not",
    "sa",
    "sharealike",
)

GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution."""

BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

BSD_ADVERTISING_CLAUSE = """
All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder."""

BSD_DISCLAIMER = """
This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and
fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential
damages (including, but not limited to, procurement of substitute goods or services; loss of use,
data, or profits; or business interruption) however caused and on any theory of liability, whether
in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of
the use of this software, even if advised of the possibility of such damage."""

MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. The
Software is provided "as is", without warranty of any kind, express or implied, including but not
limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.
In no event shall the authors or copyright holders be liable for any claim, damages or other
liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the Software or the use or other dealings in the Software."""

ZERO_CLAUSE_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""

ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies."""

ZLIB_GRANT = """
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions: The
origin of this software must not be misrepresented; you must not claim that you wrote the original
software."""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

OLD_MOZILLA_HEADER = """
The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
may not use this file except in compliance with the License. You may obtain a copy of the License
at"""

MOZILLA_SECONDARY_LICENCES = """
"Secondary License" means either the GNU General Public License, Version 2.0, the GNU Lesser General
Public License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any later
versions of those licenses."""

ECLIPSE_SECONDARY_LICENCES = """
"Secondary License" means either the GNU General Public License, Version 2.0, or any later versions
of that license, including any exceptions or additional permissions as identified by the initial
Contributor."""

# The text of short licences, and the standard headers of long ones.
LICENCE_TEXTS = (
    ("0BSD", ZERO_CLAUSE_GRANT),
    ("AGPL-3.0", GNU_HEADER.format("Affero General", "3")),
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_THIRD_CLAUSE + BSD_DISCLAIMER),
    (
        "BSD-4-Clause",
        BSD_CONDITIONS + BSD_ADVERTISING_CLAUSE + BSD_THIRD_CLAUSE + BSD_DISCLAIMER,
    ),
    ("GPL-1.0", GNU_HEADER.format("General", "1")),
    ("GPL-2.0", GNU_HEADER.format("General", "2")),
    ("GPL-3.0", GNU_HEADER.format("General", "3")),
    ("ISC", ZERO_CLAUSE_GRANT + ISC_CONDITION),
    ("LGPL-2.0", GNU_HEADER.format("Library General", "2")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General", "3")),
    ("MIT", MIT_TEXT),
    ("MPL-1.1", OLD_MOZILLA_HEADER),
    ("MPL-2.0", MOZILLA_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("Zlib", ZLIB_GRANT),
    (PROPRIETARY, "All rights reserved."),
    (PROPRIETARY, "Proprietary and confidential."),
    (UNRECOGNISED, "For non-commercial use only."),
    (UNRECOGNISED, "Not for commercial use."),
)

# Excerpts unique to the full text of a long licence, and the families those texts cite by name.
GNU_FAMILIES = ("AGPL", "GFDL", "GPL", "LGPL")
FULL_TEXTS = (
    ("AGPL-3.0", "GNU Affero General Public License, Version 3, 19 November 2007"),
    ("EPL-2.0", ECLIPSE_SECONDARY_LICENCES),
    ("GFDL-1.2", "GNU Free Documentation License, Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License, Version 1.3, 3 November 2008"),
    ("GPL-1.0", "GNU General Public License, Version 1, February 1989"),
    ("GPL-2.0", "GNU General Public License, Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License, Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License, Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License, Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License, Version 3, 29 June 2007"),
    ("MPL-2.0", MOZILLA_SECONDARY_LICENCES),
)


class Template(NamedTuple):
    """A reference text for a licence, or for a whole family if it specifies no version.

    A name-only match is ignored if the file also matches a template that `cites` its family.
    """

    licence: str
    text: str
    is_name: bool = False
    cites: tuple[str, ...] = ()

    @property
    def family(self) -> str:
        """The licence identifier without its version suffix."""
        return re.sub(VERSION_SUFFIX_PATTERN, "", self.licence)

    @property
    def version(self) -> str | None:
        """The version or clause count that distinguishes the licence within its family, if any."""
        match = re.search(VERSION_SUFFIX_PATTERN, self.licence)
        return match and match[1] + match[2].removesuffix(".0").removesuffix("-Clause")


def licence_templates() -> Iterator[Template]:
    """Yield a template for every licence text, and for every name with and without its versions."""
    yield from (Template(*entry) for entry in LICENCE_TEXTS)
    yield from (Template(*entry, cites=GNU_FAMILIES) for entry in FULL_TEXTS)
    names_by_licence = dict(LICENCE_NAMES)
    for family, (versions, *names) in LICENCE_FAMILIES.items():
        names_by_licence[family] = names
        for version in versions.split():
            variants = [
                *(f"{name} {version}" for name in names),
                f"version {version} of the {names[0]}",
            ]
            names_by_licence[f"{family}-{version}"] = [
                *variants,
                *LICENCE_NAMES.get(f"{family}-{version}", ()),
            ]
    for licence, names in names_by_licence.items():
        notices = (notice.format(licence) for notice in IDENTIFIER_NOTICES)
        yield from (
            Template(licence, text, is_name=True) for text in (*names, *notices)
        )
