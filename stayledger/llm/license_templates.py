"""Templates for common licenses, using the wording that their stewards publish for reuse.

A license may appear as its full ``text``, a file header ``notice``, a one-line ``statement`` or an
SPDX ``tag``. Long texts are stored verbatim in the ``license_texts`` directory.
"""

from functools import cache
from importlib.resources import files
from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The reference text for one ``form`` of a ``license``.

    Notices of different licenses can differ in a single word, so a match must include every word
    of ``required``.
    """

    license: str
    form: str
    text: str
    required: str = ""


# One-line statements as (SPDX id, statement text, required words).
_STATEMENTS = [
    ("MIT", "Released under the MIT License", "MIT License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"),
    (
        "GPL-2.0",
        "licensed under the GNU General Public License, version 2",
        "GNU General 2",
    ),
    (
        "GPL-3.0",
        "licensed under the GNU General Public License, version 3",
        "GNU General 3",
    ),
    (
        "LGPL-2.1",
        "licensed under the GNU Lesser General Public License, version 2.1",
        "Lesser 2",
    ),
    (
        "LGPL-3.0",
        "licensed under the GNU Lesser General Public License, version 3",
        "Lesser 3",
    ),
    (
        "AGPL-3.0",
        "licensed under the GNU Affero General Public License, version 3",
        "Affero",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0", "Mozilla 2"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License", "BSD 3"),
    ("ISC", "Released under the ISC License", "ISC License"),
    ("CC0-1.0", "dedicated to the public domain under CC0 1.0", "CC0"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved", ""),
]

# Additional SPDX ids and common dual-license expressions that are only recognised in tags.
_SPDX_TAG_IDS = """AFL-3.0, Apache-1.1, Artistic-2.0, BSD-4-Clause, BSL-1.0, BUSL-1.1, CC-BY-3.0,
CC-BY-SA-3.0, CDDL-1.0, CDDL-1.1, EPL-1.0, EPL-2.0, EUPL-1.2, MIT-0, MS-PL, ODbL-1.0, OFL-1.1,
PostgreSQL, PSF-2.0, SSPL-1.0, WTFPL, Zlib, Apache-2.0 OR MIT, MIT OR Apache-2.0,
GPL-2.0 OR BSD-2-Clause, GPL-2.0 OR BSD-3-Clause, GPL-2.0 OR MIT"""

# Words that distinguish a full text from a similar license whose text is not bundled (GPL vs AGPL).
_DISTINGUISHING_WORDS = {"GPL-3.0": "concerning"}

# Creative Commons 4.0 license codes and the full names of their terms.
_CC_LICENSE_CODES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_TERM_NAMES = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {name} Public License as published by the Free Software Foundation, either version {version}
of the License, or (at your option) any later version."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE {liable} BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_UNLICENSE_DEDICATION = """In jurisdictions that recognize copyright laws, the author or authors of
this software dedicate any and all copyright interest in the software to the public domain. We make
this dedication for the benefit of the public at large and to the detriment of our heirs and
successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all
present and future rights to this software under copyright law."""


@cache
def standard_templates() -> tuple[LicenseTemplate, ...]:
    mit_disclaimer = _MIT_DISCLAIMER.format(liable="AUTHORS OR COPYRIGHT HOLDERS")
    unlicense_paragraphs = (
        _UNLICENSE,
        _UNLICENSE_DEDICATION,
        _MIT_DISCLAIMER.format(liable="AUTHORS"),
    )
    prose_templates = [
        *(_statement_template(*statement) for statement in _STATEMENTS),
        *(
            template
            for code in _CC_LICENSE_CODES
            for template in _creative_commons_templates(code)
        ),
        LicenseTemplate("MIT", "notice", _MIT),
        LicenseTemplate("ISC", "notice", _ISC),
        LicenseTemplate("Apache-2.0", "notice", _APACHE, "Apache"),
        _gnu_notice_template("GPL-2.0", "General", "2"),
        _gnu_notice_template("GPL-3.0", "General", "3"),
        _gnu_notice_template("LGPL-2.0", "Library General", "2"),
        _gnu_notice_template("LGPL-2.1", "Lesser General", "2.1"),
        _gnu_notice_template("LGPL-3.0", "Lesser General", "3"),
        _gnu_notice_template("AGPL-3.0", "Affero General", "3"),
        LicenseTemplate("BSD-2-Clause", "notice", _BSD),
        LicenseTemplate(
            "BSD-3-Clause", "notice", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"
        ),
        LicenseTemplate("MPL-2.0", "notice", _MOZILLA, "Mozilla"),
        LicenseTemplate("Unlicense", "notice", _UNLICENSE, "unencumbered"),
        _full_text_template("MIT", _MIT, mit_disclaimer),
        _full_text_template("ISC", _ISC, _ISC_DISCLAIMER, required="permission"),
        _full_text_template(
            "0BSD",
            _ISC.partition(", provided")[0],
            _ISC_DISCLAIMER,
            required="permission",
        ),
        _full_text_template("BSD-2-Clause", _BSD, _BSD_DISCLAIMER),
        _full_text_template(
            "BSD-3-Clause", _BSD, _BSD_THIRD_CLAUSE, _BSD_DISCLAIMER, required="endorse"
        ),
        _full_text_template(
            "Unlicense", *unlicense_paragraphs, required="unencumbered"
        ),
        *read_templates(files(__package__) / "license_texts"),
    ]
    spdx_ids = [
        *(template.license for template in prose_templates),
        *map(str.strip, _SPDX_TAG_IDS.split(",")),
    ]
    tag_templates = [
        LicenseTemplate(
            spdx_id, "tag", f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}"
        )
        for spdx_id in spdx_ids
    ]
    return (*prose_templates, *dict.fromkeys(tag_templates))


def read_templates(directory: Path) -> list[LicenseTemplate]:
    """Load full-text templates from ``<license>.txt`` files, as in the SPDX license list."""
    texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in directory.iterdir()
        if file.name.endswith(".txt")
    }
    return [
        _full_text_template(
            spdx_id, texts[spdx_id], required=_DISTINGUISHING_WORDS.get(spdx_id, "")
        )
        for spdx_id in sorted(texts)
    ]


def _full_text_template(
    license_id: str, *paragraphs: str, required: str = ""
) -> LicenseTemplate:
    return LicenseTemplate(license_id, "text", "\n\n".join(paragraphs), required)


def _statement_template(license_id: str, text: str, required: str) -> LicenseTemplate:
    """Build a statement template, requiring "under" if present so mere mentions do not match."""
    return LicenseTemplate(
        license_id, "statement", text, required + " under" * ("under" in text)
    )


def _gnu_notice_template(license_id: str, name: str, version: str) -> LicenseTemplate:
    text = _GNU.format(name=name, version=version)
    return LicenseTemplate(license_id, "notice", text, f"{name} {version}")


def _creative_commons_templates(code: str) -> list[LicenseTemplate]:
    title = "-".join(_CC_TERM_NAMES[term] for term in code.split("-"))
    notice = f"licensed under a Creative Commons {title} 4.0 International License"
    return [
        _statement_template(
            f"CC-{code}-4.0", f"Licensed under CC {code} 4.0", f"CC {code} 4"
        ),
        LicenseTemplate(f"CC-{code}-4.0", "notice", notice, f"{title} 4"),
    ]
