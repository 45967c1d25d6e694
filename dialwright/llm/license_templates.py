"""License names and standard notices used as templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text of two or more words that identifies a license.

    Attributes:
        label: The license identifier.
        text: The text to match, ignoring case and punctuation.
        verbatim: Whether to require the exact word sequence instead of a containment threshold.
    """

    label: str
    text: str
    verbatim: bool = False


LICENSE_NAMES = (
    Template("mit", "MIT License", verbatim=True),
    Template("apache", "Apache License", verbatim=True),
    Template("gpl", "General Public License", verbatim=True),
)

# Excerpts from standard license notices, plus short license names.
_NOTICES = {
    "agpl": ["GNU Affero General Public License", "SPDX-License-Identifier: AGPL"],
    "all-rights-reserved": ["All rights reserved"],
    "apache": [
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
        "SPDX-License-Identifier: Apache",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "BSD License",
        "SPDX-License-Identifier: BSD",
    ],
    "cc0": ["CC0 1.0"],
    "gpl": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "lgpl": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": ["Mozilla Public License", "SPDX-License-Identifier: MPL"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

# Creative Commons license terms, their combinations, and the versions in use.
_CC_TERM_NAMES = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_VERSIONS = (2, 3, 4)


def _build_cc_templates(code: str) -> list[Template]:
    names = [
        f"CC {code}",
        "Commons " + "-".join(_CC_TERM_NAMES[term] for term in code.split("-")),
    ]
    return [
        Template(f"cc-{code}", f"{name} {version}")
        for name in names
        for version in _CC_VERSIONS
    ]


STANDARD_TEMPLATES = (
    *LICENSE_NAMES,
    *(Template(label, text) for label, texts in _NOTICES.items() for text in texts),
    *(template for code in _CC_LICENSES for template in _build_cc_templates(code)),
)
