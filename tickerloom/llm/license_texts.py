"""The built-in licence catalogue: full texts, standard headers, and one-line notices generated from templates."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Notice template: "[This <subject> is] <verb> under [the] <name>".
_NOTICE_SUBJECTS = ("work", "project", "software", "file", "content")
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")

# Copies of a licence are often truncated just before or after these lines, which follow its terms.
_END_OF_TERMS_MARKERS = (
    "END OF TERMS AND CONDITIONS",
    "For more information, please refer to <http://unlicense.org/>",
)


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield (identifier, category, text) for every text variant of each licence."""
    yield ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved."
    prefixes = ["", *(f"This {subject} is" for subject in _NOTICE_SUBJECTS)]
    for identifier, category, names, body in _iter_licenses():
        yield identifier, category, f"SPDX-License-Identifier: {identifier}"
        for prefix, verb, article, name in product(
            prefixes, _NOTICE_VERBS, ("", "the"), [identifier, *names]
        ):
            yield identifier, category, f"{prefix} {verb} under {article} {name}."
        if body:
            if not identifier.startswith("BSD"):
                yield identifier, category, body.split("\n\n")[0]
            for title, rights_notice in product(
                ["", names[0], f"The {names[0]}"], ("", "All rights reserved.")
            ):
                yield identifier, category, f"{title}\n\n{rights_notice}\n\n{body}"
        for text in _load_full_texts(identifier):
            yield identifier, category, text


def _load_full_texts(identifier: str) -> Iterator[str]:
    """Yield the licence's text from ``full_licenses``, if present, and variants truncated at the end of its terms."""
    file = files("tickerloom.llm") / "full_licenses" / f"{identifier}.txt"
    if file.is_file():
        text = file.read_text(encoding="utf-8")
        yield text
        for terms, end_marker, _ in map(text.partition, _END_OF_TERMS_MARKERS):
            if end_marker:
                yield from (terms, terms + end_marker)


def _iter_licenses() -> Iterator[tuple[str, str, list[str], str | None]]:
    """Yield each licence's identifier, category, common names, and full text or standard header, if any."""
    yield "MIT", "permissive", ["MIT License"], _MIT
    yield "ISC", "permissive", ["ISC License"], _ISC.format(condition=_ISC_CONDITION)
    yield "0BSD", "permissive", ["BSD Zero Clause License"], _ISC.format(condition="")
    yield "BSD-2-Clause", "permissive", ["BSD 2-Clause License"], _BSD.format(
        third_clause=""
    )
    yield "BSD-3-Clause", "permissive", ["BSD 3-Clause License"], _BSD.format(
        third_clause=_BSD_THIRD_CLAUSE
    )
    yield "Apache-2.0", "permissive", [
        "Apache License, Version 2.0",
        "Apache License 2.0",
    ], _APACHE_HEADER
    yield "MPL-2.0", "copyleft", [
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
    ], _MOZILLA_HEADER
    yield "CC0-1.0", "permissive", ["CC0", "CC0 1.0 Universal"], None
    yield "Unlicense", "permissive", [], None
    for short_name, name, versions in _GNU_LICENSES:
        for version in versions:
            names = [
                f"{name}, version {version}",
                f"{name} v{float(version)}",
                f"{short_name} v{version}",
            ]
            yield f"{short_name}-{float(version)}", "copyleft", names, _GNU_HEADER.format(
                name=name, version=version
            )
    for terms, (version, scope) in product(
        _CREATIVE_COMMONS_LICENSES, (("3.0", "Unported"), ("4.0", "International"))
    ):
        category = (
            "restricted"
            if "-N" in terms
            else "copyleft" if "SA" in terms else "permissive"
        )
        name = f"Creative Commons {' '.join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split('-'))} {version}"
        yield f"CC-{terms}-{version}", category, [
            name,
            f"{name} {scope} License",
            f"a {name} {scope} License",
        ], None
