"""Default templates for licence scanning: public notices and short licence texts."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Common formats for one-sentence licence notices.
NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
)

# Maps Creative Commons condition abbreviations to their full names.
CREATIVE_COMMONS_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Maps each SPDX identifier (or licence family, if no version is given) to the names used in notices.
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD": ["the BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GPL": ["the GNU General Public License", "the GPL"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        f"CC-{abbreviation}-4.0": [
            f"CC {abbreviation} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        ]
        for abbreviation, full_name in CREATIVE_COMMONS_CONDITIONS.items()
    },
}

# Paragraphs shared by the two BSD licences.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# The recommended GNU licence header, with placeholders for the licence name and version.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

# Licence texts and file headers, split by paragraph. The first paragraph alone is enough to identify the licence.
LICENSE_TEXTS = {
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
        """The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software.""",
        """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
        TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
    ],
    "BSD-2-Clause": [_BSD_GRANT, _BSD_DISCLAIMER],
    "BSD-3-Clause": [
        f"""{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
        _BSD_DISCLAIMER,
    ],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        "http://www.apache.org/licenses/LICENSE-2.0",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    ],
    "GPL-2.0": [_GNU_HEADER.format("General", "2")],
    "GPL-3.0": [_GNU_HEADER.format("General", "3")],
    "LGPL-2.1": [_GNU_HEADER.format("Lesser General", "2.1")],
    "LGPL-3.0": [_GNU_HEADER.format("Lesser General", "3")],
    "AGPL-3.0": [_GNU_HEADER.format("Affero General", "3")],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "All-Rights-Reserved": ["All rights reserved."],
}

TEMPLATES = (
    *(
        Template(license_id, notice_format.format(name))
        for license_id, names in LICENSE_NAMES.items()
        for name in names
        for notice_format in NOTICE_FORMATS
    ),
    *(
        Template(license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in LICENSE_NAMES
    ),
    *(
        Template(license_id, paragraphs[0])
        for license_id, paragraphs in LICENSE_TEXTS.items()
    ),
    *(
        Template(license_id, "\n\n".join(paragraphs))
        for license_id, paragraphs in LICENSE_TEXTS.items()
        if len(paragraphs) > 1
    ),
)
