"""Wordings of common licences: whole texts, headers of source files, and short notices."""

from __future__ import annotations

from pathlib import Path

#: Sentences of each statement in their order.
RULES = {
    "MIT-text": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    ],
    "Apache-2.0-header": [
        'Licensed under the Apache License, Version 2.0 (the "License");',
        "you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at",
    ],
    "GPL-3.0-header": [
        "This program is free software:",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0-header": [
        "This program is free software;",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;",
        "either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0-header": [
        "This library is free software:",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1-header": [
        "This library is free software;",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;",
        "either version 2.1 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0-header": [
        "This program is free software:",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MPL-2.0-header": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ],
    "Unlicense-text": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
}
_BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
]
_BSD_END = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.'
_ISC = "Permission to use, copy, modify, and{} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
#: Where the terms begin and end in the whole texts; what stands around them differs between copies.
_TERMS = {
    "Apache-2.0": ("TERMS AND CONDITIONS FOR USE", "END OF TERMS"),
    "GPL-2.0": ("TERMS AND CONDITIONS FOR COPYING", "END OF TERMS"),
    "GPL-3.0": ("TERMS AND CONDITIONS\n", "END OF TERMS"),
    "LGPL-2.1": ("TERMS AND CONDITIONS FOR COPYING", "END OF TERMS"),
    "LGPL-3.0": ("0. Additional Definitions.", None),
    "MPL-2.0": ("1. Definitions", "Exhibit A - Source"),
    "CC0-1.0": ("Statement of Purpose", None),
}
#: How notices name each licence, without an article and "License" at the end.
_NAMES = {
    "MIT": ["MIT", "Expat"],
    "ISC": ["ISC"],
    "BSD": ["BSD", "BSD-style"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache Version 2.0", "Apache 2.0", "Apache 2", "ASL 2.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPLv2"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0", "EPL 2.0", "EPLv2"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0", "Creative Commons Zero"],
    "Unlicense": ["Unlicense"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
}
for _family, _versions in (("GPL", ("2", "3")), ("LGPL", ("2.1", "3")), ("AGPL", ("3",))):
    for _version in _versions:
        _full = _version if "." in _version else f"{_version}.0"
        _NAMES[f"{_family}-{_full}"] = [
            f"{name}{number}"
            for name in _NAMES[_family]
            for shown in {_version, _full}
            for number in (f" version {shown}", f" v{shown}", f" {shown}", f"v{shown}")
        ]
for _code, _words in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _reach in (("4.0", "International"), ("3.0", "Unported")):
        _NAMES[f"CC-{_code}-{_version}"] = [
            f"CC {_code} {_version}",
            f"Creative Commons {_words} {_version} {_reach}",
            f"Creative Commons {_words} {_version}",
            f"Creative Commons {_words} License {_version}",
        ]


def common_notices() -> dict[str, list[str]]:
    """How short notices name each licence, SPDX identifiers included."""
    return {
        name: [*forms, name, *((f"{name}-only", f"{name}-or-later") if "GPL-" in name else ())]
        for name, forms in _NAMES.items()
    }


def common_rules() -> list[tuple[str, list[str]]]:
    """Names and sentences of common licence statements, those that hold others first."""
    rules = []
    for name, (first, last) in _TERMS.items():
        text = (Path(__file__).parent / "licence_texts" / f"{name}.txt").read_text("utf-8")
        begin = text.index(first)
        rules.append((f"{name}-text", [text[begin : text.index(last, begin) if last else None]]))
    for holder in ("copyright holder", "University", "author", "authors", "copyright holders"):
        names = f"Neither the name of the {holder} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
        rules.append(("BSD-3-Clause-text", [*_BSD, names]))
    rules += [("BSD-2-Clause-text", [*_BSD, _BSD_END]), ("BSD-text", _BSD)]
    rules += [("ISC-text", [_ISC.format(other)]) for other in ("", "/or")]
    rules += RULES.items()
    return [*rules, ("All-rights-reserved", ["All rights reserved."])]
