"""Licence notices as they commonly stand in files and pages, and the words that tell them apart."""

from __future__ import annotations

_CC_PARTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

# Identifier, short name, full name and version.
_GNU = [
    ("GPL-1.0", "GPL", "General", "1"),
    ("GPL-2.0", "GPL", "General", "2"),
    ("GPL-3.0", "GPL", "General", "3"),
    ("LGPL-2.0", "LGPL", "Library General", "2"),
    ("LGPL-2.0", "LGPL", "Lesser General", "2"),
    ("LGPL-2.1", "LGPL", "Lesser General", "2.1"),
    ("LGPL-3.0", "LGPL", "Lesser General", "3"),
    ("AGPL-3.0", "AGPL", "Affero General", "3"),
]

# Licences that are mostly named by title and version.
_TITLES = {
    "AFL-3.0": "Academic Free License",
    "Apache-1.0": "Apache License",
    "Apache-1.1": "Apache License",
    "Apache-2.0": "Apache License",
    "Artistic-1.0": "Artistic License",
    "Artistic-2.0": "Artistic License",
    "BSL-1.0": "Boost Software License",
    "CDDL-1.0": "Common Development and Distribution License",
    "CDDL-1.1": "Common Development and Distribution License",
    "CPL-1.0": "Common Public License",
    "EPL-1.0": "Eclipse Public License",
    "EPL-2.0": "Eclipse Public License",
    "EUPL-1.1": "European Union Public Licence",
    "EUPL-1.2": "European Union Public Licence",
    "MPL-1.0": "Mozilla Public License",
    "MPL-1.1": "Mozilla Public License",
    "MPL-2.0": "Mozilla Public License",
    "OFL-1.1": "SIL Open Font License",
    "OSL-3.0": "Open Software License",
}

_BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_CLAUSES = {
    "source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization.",
    "names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
}
_BSD = {"BSD-2-Clause": ("source", "binary"), "BSD-3-Clause": ("source", "binary", "names"), "BSD-4-Clause": ("source", "binary", "advertising", "names")}
_BSD_END = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'

_MIT_OPENING = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_MIT_GRANT = (
    f'{_MIT_OPENING} (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
_MIT_END = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED'
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_END = 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES'


def _templates() -> dict[str, list[str]]:
    out: dict[str, list[str]] = {
        "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
        "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
        "MIT": [
            "Released under the MIT License.",
            f"{_MIT_GRANT}, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. {_MIT_END}",
        ],
        "MIT-0": ["Released under the MIT No Attribution License.", f"{_MIT_GRANT}. {_MIT_END}"],
        "ISC": [
            "Released under the ISC License.",
            f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.",
        ],
        "0BSD": [f"{_ISC_GRANT}. {_ISC_END}"],
        "CC0-1.0": [
            "Licensed under CC0 1.0.",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
            "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal Public Domain Dedication.",
        ],
        "Unlicense": ["This is free and unencumbered software released into the public domain.", "Released under the Unlicense."],
        "Zlib": [
            "Released under the zlib License.",
            "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
        ],
        "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
        "BSD-3-Clause": ["Released under the BSD 3-Clause License."],
        "BSD-4-Clause": ["Released under the BSD 4-Clause License."],
    }
    for name, clauses in _BSD.items():
        for numbered in (True, False):
            body = " ".join(f"{i}. {_BSD_CLAUSES[c]}" if numbered else _BSD_CLAUSES[c] for i, c in enumerate(clauses, 1))
            out[name].append(f"{_BSD_OPENING}: {body} {_BSD_END}")
    for name, title in _TITLES.items():
        version = name.rsplit("-", 1)[1]
        out.setdefault(name, []).extend([f"Licensed under the {title}, Version {version}.", f"Licensed under the {title} {version}."])
    for version in ("1.0", "1.1"):
        out[f"MPL-{version}"].append(
            f'The contents of this file are subject to the Mozilla Public License Version {version} (the "License"); you may not use this file except in compliance with the License.'
        )
    for version in ("1.0", "2.0"):
        out[f"EPL-{version}"].append(f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v{version}")
    for version in ("1.1", "1.2"):
        out[f"EUPL-{version}"].append(f"Licensed under the EUPL, Version {version}.")
    for version in ("1.1", "1.2", "1.3"):
        out[f"GFDL-{version}"] = [
            f"Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version {version}"
        ]
    for part, words in _CC_PARTS.items():
        for version, scope in _CC_VERSIONS.items():
            out[f"CC-{part}-{version}"] = [
                f"Licensed under CC {part} {version}.",
                f"This work is licensed under a Creative Commons {words} {version} {scope} License.",
            ]
    for name, short, words, version in _GNU:
        out.setdefault(name, []).extend([
            f"This work is licensed under the GNU {words} Public License, version {version}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {words} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {words} Public License version {version} as published by the Free Software Foundation.",
        ])
        for title in (short, f"GNU {short}"):
            out[name].extend(f"Licensed under the {title}{joint}{version}." for joint in (", version ", " v", "v", "-"))
    return out


TEMPLATES = _templates()

# Notices that leave the version or variant open. They count only where no template above matches.
GENERAL = {
    "BSD": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", "Released under the BSD License.", _BSD_OPENING],
    "MIT": ["Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.", _MIT_OPENING],
} | {
    short: [
        f"This work is licensed under the GNU {words} Public License.",
        f"under the terms of the GNU {words} Public License as published by the Free Software Foundation",
    ]
    for short, words in (("GPL", "General"), ("LGPL", "Lesser General"), ("AGPL", "Affero General"))
} | {f"CC-{part}": [f"This work is licensed under a Creative Commons {words} License."] for part, words in _CC_PARTS.items()}

# Words that tell related licences apart, with what they stand for. A passage
# is named after a template only if it has the same ones in the same order.
TELLING = {
    **{f"{v}{n}": str(n) for n in range(1, 10) for v in ("", "v")},
    **{f"{short}v{n}": f"{short}{n}" for n in range(1, 4) for short in ("gpl", "lgpl", "agpl")},
    **dict.fromkeys(("noncommercial", "commercial", "nc"), "nc"),
    **dict.fromkeys(("sharealike", "alike", "sa"), "sa"),
    **dict.fromkeys(("noderivatives", "noderivs", "derivatives", "derivs", "nd"), "nd"),
    **{
        w: w
        for w in (
            "lesser library affero lgpl agpl gpl documentation apache mozilla eclipse european eupl boost academic artistic font mit isc zlib bsd cc0 unlicense "
            "advertising endorse substantial appear disclaims implied"
        ).split()
    },
}
