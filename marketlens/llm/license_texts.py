"""Texts by which licences are recognised: standard notices and licence texts, under their SPDX identifiers."""

from __future__ import annotations

#: How notices call each licence.
NAMES = {
    "0BSD": "the BSD Zero Clause License",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "BSL-1.0": "the Boost Software License, Version 1.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0",
    "EPL-2.0": "the Eclipse Public License, version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)

#: Opening words of licence files and longer source headers.
TEXTS = [
    ("AGPL-3.0", _GNU_HEADER.format(name="the GNU Affero General Public License", version="3")),
    ("GPL-2.0", _GNU_HEADER.format(name="the GNU General Public License", version="2")),
    ("GPL-3.0", _GNU_HEADER.format(name="the GNU General Public License", version="3")),
    ("LGPL-2.1", _GNU_HEADER.format(name="the GNU Lesser General Public License", version="2.1")),
    ("LGPL-3.0", _GNU_HEADER.format(name="the GNU Lesser General Public License", version="3")),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        _BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means.",
    ),
]

NOTICES = ["Licensed under {name}", "Released under {name}", "SPDX-License-Identifier: {identifier}"]

#: ``(identifier, text)`` of every template.
TEMPLATES = TEXTS + [
    (identifier, notice.format(name=name, identifier=identifier)) for identifier, name in NAMES.items() for notice in NOTICES
]
