"""Default templates for licence detection: licence notices and short licence texts."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# SPDX identifiers of common licences, mapped to the names used in notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
}
# Common formats for a one-sentence notice.
_NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "Distributed under the terms of {}",
)

# Standard texts and file headers, as published by the licence stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

_GNU_HEADER = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

_GFDL_HEADER = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU
Free Documentation License, Version {} or any later version published by the Free Software Foundation; with no
Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts. A copy of the license is included in the section
entitled "GNU Free Documentation License"."""

_MPL_1_HEADER = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/"""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

TEMPLATES = (
    *(
        LicenseTemplate(spdx, notice_format.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for notice_format in _NOTICE_FORMATS
    ),
    *(
        LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in _LICENSE_NAMES
    ),
    LicenseTemplate("All-Rights-Reserved", "All rights reserved."),
    LicenseTemplate("AGPL-3.0", _GNU_HEADER.format("program", "Affero General", 3)),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER),
    LicenseTemplate("BSD-2-Clause", f"{_BSD_2}\n\n{_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "BSD-3-Clause", f"{_BSD_2}\n\n{_BSD_THIRD_CLAUSE}\n\n{_BSD_DISCLAIMER}"
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate("GFDL-1.2", _GFDL_HEADER.format("1.2")),
    LicenseTemplate("GFDL-1.3", _GFDL_HEADER.format("1.3")),
    LicenseTemplate("GPL-1.0", _GNU_HEADER.format("program", "General", 1)),
    LicenseTemplate("GPL-2.0", _GNU_HEADER.format("program", "General", 2)),
    LicenseTemplate("GPL-3.0", _GNU_HEADER.format("program", "General", 3)),
    LicenseTemplate("GPL-3.0", "GNU General Public License, Version 3, 29 June 2007"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("LGPL-2.0", _GNU_HEADER.format("library", "Library General", 2)),
    LicenseTemplate("LGPL-2.1", _GNU_HEADER.format("library", "Lesser General", "2.1")),
    LicenseTemplate("LGPL-3.0", _GNU_HEADER.format("program", "Lesser General", 3)),
    LicenseTemplate("LGPL-3.0", _GNU_HEADER.format("library", "Lesser General", 3)),
    LicenseTemplate(
        "LGPL-3.0", "GNU Lesser General Public License, Version 3, 29 June 2007"
    ),
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MPL-1.1", _MPL_1_HEADER),
    LicenseTemplate("MPL-2.0", _MPL_HEADER),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
