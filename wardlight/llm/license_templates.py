"""Templates for common license statements, labeled with their SPDX identifiers.

Square brackets mark required phrases, which distinguish similar licenses and must all match.
"""

import re
from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    """One form of a license statement: a one-line `notice`, a file `header` or the full `terms`.

    If `opening` is nonzero, that many leading characters suffice to identify a truncated license.
    """

    license: str
    kind: str
    text: str
    opening: int = 0


def _build_template(spdx_id: str, kind: str, opening: str, rest: str) -> Template:
    return Template(spdx_id, kind, opening + rest, len(opening))


def _load_full_text_template(spdx_id: str, phrase: str) -> Template:
    """Load the full text from `licenses/` and mark the first occurrence of `phrase` as required."""
    text = (files("wardlight.llm") / "licenses" / f"{spdx_id}.txt").read_text("utf-8")
    # Strip punctuation: only words are compared, and square brackets in the file mark placeholders.
    normalized = " ".join(re.findall(r"[^\W_]+", text))
    before, after = normalized.split(phrase, 1)
    return Template(spdx_id, "terms", f"{before}[{phrase}]{after}")


_GNU_LICENSES = {
    "GPL-2.0": ("[GNU General] Public License", "2"),
    "GPL-3.0": ("[GNU General] Public License", "3"),
    "LGPL-2.1": ("[GNU Lesser] General Public License", "2.1"),
    "LGPL-3.0": ("[GNU Lesser] General Public License", "3"),
    "AGPL-3.0": ("[GNU Affero] General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Licenses stored as files, each with the phrase that distinguishes it from similar licenses.
_FULL_TEXT_REQUIRED_PHRASES = {
    "Apache-2.0": "Apache License Version 2 0",
    "MPL-2.0": "Mozilla Public License Version 2 0",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2",
    "GPL-3.0": "refers to version 3 of the GNU General",
    "LGPL-2.1": "this Lesser General Public License",
    "LGPL-3.0": "refers to version 3 of the GNU Lesser",
    "CC0-1.0": "associating CC0",
    "CC-BY-3.0": "Attribution 3 0 Unported",
    "CC-BY-SA-3.0": "Attribution ShareAlike 3 0 Unported",
    "CC-BY-SA-4.0": "this Creative Commons Attribution ShareAlike 4 0",
}

# License texts as published.
_MIT_OPENING = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""
_MIT_REST = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_OPENING = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, [provided] that the above copyright notice and this permission
    notice appear in all copies."""
_ISC_REST = """
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
    AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
    OF THIS SOFTWARE."""
_BSD_OPENING = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    [endorse or promote] products derived from this software without specific prior written
    permission."""
_BSD_REST = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""
_UNLICENSE_OPENING = """
    This is free and [unencumbered] software released into the public domain. Anyone is free to
    copy, modify, publish, use, compile, sell, or distribute this software, either in source code
    form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
    means."""
_UNLICENSE_REST = """
    In jurisdictions that recognize copyright laws, the author or authors of this software dedicate
    any and all copyright interest in the software to the public domain. We make this dedication for
    the benefit of the public at large and to the detriment of our heirs and successors. We intend
    this dedication to be an overt act of relinquishment in perpetuity of all present and future
    rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
    OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
    FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE
    FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
    ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
    SOFTWARE."""
_APACHE_HEADER = """
    Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_REST = """
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""
_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a
    copy of the MPL was not distributed with this file, You can obtain one at"""
_MOZILLA_REST = " http://mozilla.org/MPL/2.0"
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version [{version}] of the License,
    or (at your option) any later version."""
_GNU_REST = """
    This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
    the {name} for more details. You should have received a copy of the {name} along with this
    program. If not, {source}."""
_GNU_NOTICE = "Licensed under the {name}, version [{version}]"
_GNU_WEBSITE = "see https://www.gnu.org/licenses"
_GNU_ADDRESS = """write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor,
    Boston, MA 02110-1301 USA"""


def _build_gnu_header(spdx_id: str, name: str, version: str) -> Template:
    source = _GNU_WEBSITE if version == "3" else _GNU_ADDRESS
    rest = _GNU_REST.format(name=re.sub(r"[\[\]]", "", name), source=source)
    return _build_template(
        spdx_id, "header", _GNU_HEADER.format(name=name, version=version), rest
    )


TEMPLATES = (
    Template("MIT", "notice", "Released under the [MIT License]"),
    _build_template("MIT", "terms", _MIT_OPENING, _MIT_REST),
    Template("ISC", "notice", "Released under the [ISC License]"),
    _build_template("ISC", "terms", _ISC_OPENING, _ISC_REST),
    Template("BSD-2-Clause", "notice", "Released under the [BSD 2-Clause] License"),
    _build_template("BSD-2-Clause", "terms", _BSD_OPENING, _BSD_REST),
    Template("BSD-3-Clause", "notice", "Released under the [BSD 3-Clause] License"),
    _build_template(
        "BSD-3-Clause", "terms", _BSD_OPENING + _BSD_THIRD_CLAUSE, _BSD_REST
    ),
    Template(
        "Apache-2.0", "notice", "Licensed under the [Apache] License, Version [2.0]"
    ),
    _build_template("Apache-2.0", "header", _APACHE_HEADER, _APACHE_REST),
    Template(
        "MPL-2.0",
        "notice",
        "Licensed under the [Mozilla] Public License, Version [2.0]",
    ),
    _build_template("MPL-2.0", "header", _MOZILLA_HEADER, _MOZILLA_REST),
    _build_template("Unlicense", "terms", _UNLICENSE_OPENING, _UNLICENSE_REST),
    Template("CC0-1.0", "notice", "Dedicated to the public domain under [CC0] 1.0"),
    Template("LicenseRef-All-Rights-Reserved", "notice", "[All rights reserved]"),
    *(
        Template(spdx_id, "notice", _GNU_NOTICE.format(name=name, version=version))
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        _build_gnu_header(spdx_id, *name_and_version)
        for spdx_id, name_and_version in _GNU_LICENSES.items()
    ),
    *(
        _load_full_text_template(spdx_id, phrase)
        for spdx_id, phrase in _FULL_TEXT_REQUIRED_PHRASES.items()
    ),
    *(
        Template(f"CC-{code}-{version}", "notice", notice)
        for code, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for notice in (
            f"Licensed under [CC {code} {version}]",
            f"Licensed under a Creative Commons [{name} {version}] International License",
        )
    ),
)
