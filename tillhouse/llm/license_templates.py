"""Text templates for detecting common licences: their standard notices and the opening passages of their terms."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a ``license``, identified by its SPDX identifier where it has one."""

    license: str
    category: str
    text: str


_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    Public License as published by the Free Software Foundation, either version {} of the License, or (at your option)
    any later version."""

# Licences that are recognised by their terms as well as by their names.
_LICENSE_TERMS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": f"""{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
}

# SPDX identifier, category and common name of each licence.
_LICENSE_NAMES = [
    ("MIT", "permissive", "the MIT License"),
    ("Apache-2.0", "permissive", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "permissive", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "the BSD 3-Clause License"),
    ("ISC", "permissive", "the ISC License"),
    ("Unlicense", "public_domain", "the Unlicense"),
    ("MPL-2.0", "copyleft", "the Mozilla Public License, Version 2.0"),
    ("GPL-2.0", "copyleft", "the GNU General Public License, version 2"),
    ("GPL-3.0", "copyleft", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "copyleft", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "copyleft", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "copyleft", "the GNU Affero General Public License, version 3"),
    ("CC0-1.0", "public_domain", "Creative Commons CC0 1.0 Universal"),
    ("CC-BY-4.0", "permissive", "Creative Commons Attribution 4.0 International"),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    (
        "CC-BY-NC-4.0",
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    (
        "CC-BY-ND-4.0",
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    (
        "CC-BY-NC-SA-4.0",
        "restricted",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    (
        "CC-BY-NC-ND-4.0",
        "restricted",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
]

# Category for "All rights reserved" notices. Many licences begin with one, so it applies only if no licence is granted.
RESERVED = "reserved"

TEMPLATES = [
    *(
        Template(identifier, category, text)
        for identifier, category, name in _LICENSE_NAMES
        for text in (
            f"Licensed under {name}.",
            f"Licensed under {identifier}.",
            f"SPDX-License-Identifier: {identifier}",
            _LICENSE_TERMS.get(identifier),
        )
        if text
    ),
    Template("All-Rights-Reserved", RESERVED, "All rights reserved."),
]
