"""Default templates for license scanning."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text variant. Matches must contain all ``key_words``, which disambiguate licenses."""

    license: str
    name: str
    text: str
    key_words: str = ""


# Common prefixes of one-line license notices.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# SPDX identifier -> {license name as written in notices: required keywords}.
LICENSE_NAMES = {
    "MIT": {"the MIT License": "MIT License"},
    "ISC": {"the ISC License": "ISC License"},
    "BSD-2-Clause": {"the BSD 2-Clause License": "BSD 2"},
    "BSD-3-Clause": {"the BSD 3-Clause License": "BSD 3"},
    "Apache-2.0": {"the Apache License, Version 2.0": "Apache License 2"},
    "MPL-2.0": {"the Mozilla Public License, version 2.0": "Mozilla License 2"},
    "GPL-2.0": {"the GNU General Public License, version 2": "GNU General 2"},
    "GPL-3.0": {"the GNU General Public License, version 3": "GNU General 3"},
    "LGPL-2.1": {
        "the GNU Lesser General Public License, version 2.1": "GNU Lesser 2 1"
    },
    "LGPL-3.0": {"the GNU Lesser General Public License, version 3": "GNU Lesser 3"},
    "AGPL-3.0": {"the GNU Affero General Public License, version 3": "GNU Affero 3"},
    "CC0-1.0": {"CC0 1.0": "CC0"},
}

# Creative Commons conditions beyond attribution (BY), and their valid combinations.
CC_CONDITIONS = {"NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
CC_VARIANTS = ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))

# The standard grants and file headers of common licenses, without their warranty disclaimers.
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_TERMS = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_UNLICENSE_TERMS = """This is free and unencumbered software released into the public domain. Anyone
is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_UNLICENSE_DEDICATION = """In jurisdictions that recognize copyright laws, the author or authors of
this software dedicate any and all copyright interest in the software to the public domain. We make
this dedication for the benefit of the public at large and to the detriment of our heirs and
successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all
present and future rights to this software under copyright law."""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_UNLICENSE_DISCLAIMER = _MIT_DISCLAIMER.replace(" OR COPYRIGHT HOLDERS", "")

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

# The text after the grant in each short license, plus keywords that prevent a disclaimer from
# matching on its own.
_DISCLAIMERS_BY_LICENSE = {
    "MIT": (_MIT_DISCLAIMER, "granted"),
    "ISC": (_ISC_DISCLAIMER, "granted notice"),
    "BSD-2-Clause": (_BSD_DISCLAIMER, "retain reproduce"),
    "BSD-3-Clause": (_BSD_DISCLAIMER, "retain reproduce endorse"),
    "Unlicense": (f"{_UNLICENSE_DEDICATION} {_UNLICENSE_DISCLAIMER}", "unencumbered"),
}

_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}


def build_standard_templates() -> list[LicenseTemplate]:
    """Build templates for common grants, file headers, notices and full texts of short licenses."""
    base_templates = [
        LicenseTemplate("MIT", "terms", _MIT_TERMS),
        LicenseTemplate("ISC", "terms", _ISC_TERMS),
        LicenseTemplate("BSD-2-Clause", "terms", _BSD_TERMS),
        LicenseTemplate(
            "BSD-3-Clause", "terms", f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE}", "endorse"
        ),
        LicenseTemplate("Unlicense", "terms", _UNLICENSE_TERMS),
        LicenseTemplate("Apache-2.0", "header", _APACHE_HEADER, "Apache 2"),
        LicenseTemplate("MPL-2.0", "header", _MPL_HEADER, "Mozilla 2"),
        LicenseTemplate(
            "LicenseRef-Reserved",
            "notice",
            "All rights reserved",
            "All rights reserved",
        ),
    ]
    grants = {template.license: template.text for template in base_templates}
    full_texts = [
        LicenseTemplate(spdx_id, "text", f"{grants[spdx_id]} {disclaimer}", keywords)
        for spdx_id, (disclaimer, keywords) in _DISCLAIMERS_BY_LICENSE.items()
    ]
    gnu_headers = [
        LicenseTemplate(
            spdx_id,
            "header",
            _GNU_HEADER.format(kind=kind, version=version),
            f"{kind} {version}",
        )
        for spdx_id, (kind, version) in _GNU_LICENSES.items()
    ]
    notices = [
        LicenseTemplate(spdx_id, "notice", f"{prefix} {name}", keywords)
        for spdx_id, names in (LICENSE_NAMES | _build_cc_license_names()).items()
        for name, keywords in names.items()
        for prefix in NOTICE_PREFIXES
    ]
    return base_templates + full_texts + gnu_headers + notices


def _build_cc_license_names() -> dict[str, dict[str, str]]:
    names = {}
    for variant in CC_VARIANTS:
        short_name = "-".join(["BY", *variant])
        long_name = "-".join(["Attribution", *map(CC_CONDITIONS.get, variant)])
        names[f"CC-{short_name}-4.0"] = {
            f"CC {short_name} 4.0": f"CC {short_name} 4",
            f"a Creative Commons {long_name} 4.0 International License": f"Commons {long_name} 4",
        }
    return names
