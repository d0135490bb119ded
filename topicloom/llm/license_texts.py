"""Reference texts of common short licenses and license notices, keyed by SPDX identifier."""

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so"""
_MIT_CONDITION = """, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software."""
_MIT_DISCLAIMER = """

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies."""
_ISC_DISCLAIMER = """

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""

_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ENDORSEMENT = """

3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution."""

FULL_TEXTS = {
    "MIT": _MIT_GRANT + _MIT_CONDITION + _MIT_DISCLAIMER,
    "MIT-0": _MIT_GRANT + "." + _MIT_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + "." + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Zlib": _ZLIB,
}

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License,
or (at your option) any later version."""

# Opening paragraphs of the standard source file headers for long licenses.
_HEADERS = {
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0-or-later": _GNU_HEADER.format("General", 2),
    "GPL-3.0-or-later": _GNU_HEADER.format("General", 3),
    "LGPL-3.0-or-later": _GNU_HEADER.format("Lesser General", 3),
    "AGPL-3.0-or-later": _GNU_HEADER.format("Affero General", 3),
}

# Unversioned names used for each license in titles and notices.
_LICENSE_NAMES = {
    "MIT": ["MIT"],
    "MIT-0": ["MIT No Attribution"],
    "ISC": ["ISC"],
    "0BSD": ["BSD Zero Clause"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "Zlib": ["zlib"],
    "Apache-2.0": ["Apache", "Apache License"],
    "MPL-2.0": ["MPL", "Mozilla Public License"],
    "GPL-2.0": ["GPL", "GNU GPL", "GNU General Public License"],
    "GPL-3.0": ["GPL", "GNU GPL", "GNU General Public License"],
    "LGPL-2.1": ["LGPL", "GNU Lesser General Public License"],
    "LGPL-3.0": ["LGPL", "GNU Lesser General Public License"],
    "AGPL-3.0": ["AGPL", "GNU Affero General Public License"],
    "CC0-1.0": ["CC0"],
    "CC-BY-4.0": ["CC BY", "Creative Commons Attribution"],
    "CC-BY-SA-4.0": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-ND-4.0": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "CC-BY-NC-4.0": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
}
_NOTICE_SUBJECTS = ["", "This work is ", "This project is ", "This software is "]
_NOTICE_VERBS = ["licensed", "released", "distributed"]


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX id, text) pairs for titled and untitled licenses, headers and notices."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    yield from _HEADERS.items()
    for spdx_id, text in FULL_TEXTS.items():
        yield spdx_id, text
        for title in _iter_license_aliases(spdx_id):
            yield spdx_id, f"{title}\n{text}"
            yield spdx_id, f"{title} ({spdx_id})\n{text}"
    prefixes = [
        f"{subject}{verb} under"
        for subject in _NOTICE_SUBJECTS
        for verb in _NOTICE_VERBS
    ]
    for spdx_id in _LICENSE_NAMES:
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for alias in _iter_license_aliases(spdx_id):
            yield from ((spdx_id, f"{prefix} {alias}.") for prefix in prefixes)


def _iter_license_aliases(spdx_id: str) -> Iterator[str]:
    """Yield the aliases of a license, such as "the Apache License version 2.0" or "GPL v3"."""
    names, version_number = _LICENSE_NAMES[spdx_id], spdx_id.rpartition("-")[2]
    if "." in version_number:
        numbers = sorted({version_number, version_number.removesuffix(".0")})
        versions = [
            prefix + number for prefix in ("", "v", "version ") for number in numbers
        ]
        names = [f"{name} {version}" for name in names for version in versions]
    for name in dict.fromkeys([spdx_id, *names]):
        yield from (name, f"the {name}")
        if "License" not in name:
            yield from (f"{name} License", f"the {name} License")
