"""Notice templates for common licenses, keyed by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    terms: str
    text: str


# Phrases from license names, standard notices and opening clauses, grouped by license category.
_LICENSE_TEXTS = {
    "permissive": {
        "Apache-2.0": [
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        ],
        "BSD-2-Clause": [
            "BSD 2-Clause License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
        ],
        "BSD-3-Clause": [
            "BSD 3-Clause License",
            "nor the names of its contributors may be used to endorse or promote products derived from this software "
            "without specific prior written permission",
        ],
        "BSL-1.0": ["Boost Software License, Version 1.0"],
        "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
        "CC0-1.0": ["CC0 1.0 Universal"],
        "ISC": [
            "under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ],
        "MIT": [
            "under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software",
        ],
        "Unlicense": [
            "This is free and unencumbered software released into the public domain."
        ],
    },
    "copyleft": {
        "AGPL-3.0": [
            "GNU Affero General Public License, version 3",
            "GNU Affero General Public License as published by the Free Software Foundation, either version 3",
        ],
        "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
        "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0"],
        "GPL-2.0": [
            "GNU General Public License, version 2",
            "GNU General Public License v2",
            "GNU General Public License as published by the Free Software Foundation; either version 2",
        ],
        "GPL-3.0": [
            "GNU General Public License, version 3",
            "GNU General Public License v3",
            "GNU General Public License as published by the Free Software Foundation, either version 3",
        ],
        "LGPL-2.1": [
            "GNU Lesser General Public License, version 2.1",
            "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1",
        ],
        "LGPL-3.0": [
            "GNU Lesser General Public License, version 3",
            "GNU Lesser General Public License as published by the Free Software Foundation, either version 3",
        ],
        "MPL-2.0": [
            "Mozilla Public License, v. 2.0",
            "Mozilla Public License Version 2.0",
        ],
    },
    "restricted": {
        "CC-BY-NC-4.0": [
            "CC BY-NC 4.0",
            "Creative Commons Attribution-NonCommercial 4.0",
        ],
        "CC-BY-NC-ND-4.0": [
            "CC BY-NC-ND 4.0",
            "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
        ],
        "CC-BY-NC-SA-4.0": [
            "CC BY-NC-SA 4.0",
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
        ],
        "CC-BY-ND-4.0": [
            "CC BY-ND 4.0",
            "Creative Commons Attribution-NoDerivatives 4.0",
        ],
        "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
    },
}

# License categories, ordered from least to most restrictive.
TERMS = tuple(_LICENSE_TEXTS)

TEMPLATES = tuple(
    LicenseTemplate(spdx_id, terms, text)
    for terms, licenses in _LICENSE_TEXTS.items()
    for spdx_id, texts in licenses.items()
    for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
)
