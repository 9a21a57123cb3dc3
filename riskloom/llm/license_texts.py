"""Reference data for licence scanning: licence names and excerpts from their standard texts and notices."""

from __future__ import annotations

from typing import NamedTuple


class License(NamedTuple):
    """A known licence. ``identifier`` is the SPDX id, or its stem for notices that specify no version."""

    identifier: str
    family: str
    names: tuple[str, ...]
    clauses: tuple[str, ...] = ()

    @property
    def tag(self) -> str:
        return f"SPDX-License-Identifier: {self.identifier}"


def _build_versioned_licenses(
    stem: str,
    family: str,
    names: tuple[str, ...],
    versions: tuple[str, ...],
    clauses: tuple[str, ...] = (),
) -> list[License]:
    """Return an unversioned licence plus one entry per version with its common spellings."""
    licenses = [License(stem, family, names, clauses)]
    for version in versions:
        version_forms = dict.fromkeys([version, version.removesuffix(".0")])
        separators = (", version ", ", v. ", " v", " ")
        spellings = [
            f"{name}{sep}{form}"
            for name in names
            for sep in separators
            for form in version_forms
        ]
        licenses.append(License(f"{stem}-{version}", family, tuple(spellings)))
    return licenses


def _build_cc_licenses(terms: str, title: str, family: str) -> list[License]:
    return _build_versioned_licenses(
        f"CC-{terms}",
        family,
        (f"CC {terms}", f"Creative Commons {title}"),
        ("3.0", "4.0"),
    )


# This phrase also appears in the copyright line of many open licences.
ALL_RIGHTS_RESERVED = "All rights reserved."

LICENSES = (
    License(
        "MIT",
        "MIT",
        ("MIT License", "MIT Licence"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction.",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    *_build_versioned_licenses(
        "Apache",
        "Apache",
        ("Apache License", "Apache Software License"),
        ("1.1", "2.0"),
        (
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.',
            "You may reproduce and distribute copies of the Work or Derivative Works thereof in any medium, with or "
            "without modifications, and in Source or Object form.",
        ),
    ),
    License(
        "BSD",
        "BSD",
        ("BSD License", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met.",
        ),
    ),
    License(
        "BSD-2-Clause",
        "BSD",
        ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    ),
    License(
        "BSD-3-Clause",
        "BSD",
        ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
        (
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
            "promote products derived from this software without specific prior written permission.",
        ),
    ),
    License(
        "ISC",
        "ISC",
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted.",
        ),
    ),
    *_build_versioned_licenses(
        "GPL",
        "GPL",
        ("GNU General Public License", "GNU GPL"),
        ("1.0", "2.0", "3.0"),
        (
            "You may copy and distribute verbatim copies of the Program's source code as you receive it.",
            "Developers that use the GNU GPL protect your rights with two steps.",
        ),
    ),
    *_build_versioned_licenses(
        "LGPL",
        "LGPL",
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
        ),
        ("2.0", "2.1", "3.0"),
        (
            "A program that contains no derivative of any portion of the Library, but is designed to work with the "
            'Library by being compiled or linked with it, is called a "work that uses the Library".',
            'A "Combined Work" is a work produced by combining or linking an Application with the Library.',
        ),
    ),
    *_build_versioned_licenses(
        "AGPL",
        "AGPL",
        ("GNU Affero General Public License", "GNU AGPL"),
        ("3.0",),
        (
            "Your modified version must prominently offer all users interacting with it remotely through a computer "
            "network an opportunity to receive the Corresponding Source of your version.",
        ),
    ),
    *_build_versioned_licenses(
        "GFDL",
        "GFDL",
        ("GNU Free Documentation License", "GNU FDL", "GFDL"),
        ("1.2", "1.3"),
        (
            "You may copy and distribute the Document in any medium, either commercially or noncommercially.",
        ),
    ),
    *_build_versioned_licenses(
        "MPL",
        "MPL",
        ("Mozilla Public License",),
        ("1.1", "2.0"),
        (
            "All distribution of Covered Software in Source Code Form, including any Modifications that You create "
            "or to which You contribute, must be under the terms of this License.",
        ),
    ),
    *_build_versioned_licenses(
        "EPL", "EPL", ("Eclipse Public License",), ("1.0", "2.0")
    ),
    *_build_cc_licenses("BY", "Attribution", "CC-BY"),
    *_build_cc_licenses("BY-SA", "Attribution-ShareAlike", "CC-BY-SA"),
    *_build_cc_licenses("BY-ND", "Attribution-NoDerivatives", "CC-BY-ND"),
    *_build_cc_licenses("BY-NC", "Attribution-NonCommercial", "CC-BY-NC"),
    *_build_cc_licenses("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "CC-BY-NC"),
    *_build_cc_licenses(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "CC-BY-NC"
    ),
    License(
        "CC0-1.0",
        "Public-Domain",
        ("CC0", "CC0 1.0 Universal", "Creative Commons Zero"),
        (
            "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and "
            "surrenders all of Affirmer's Copyright and Related Rights.",
        ),
    ),
    License(
        "Unlicense",
        "Public-Domain",
        ("Unlicense",),
        ("This is free and unencumbered software released into the public domain.",),
    ),
    License(
        "LicenseRef-Proprietary",
        "Proprietary",
        (),
        (
            ALL_RIGHTS_RESERVED,
            "No part of this publication may be reproduced, distributed, or transmitted in any form or by any "
            "means without the prior written permission of the publisher.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
)

# Common notices that declare a licence by name.
NOTICE_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "Licensed under the {}; you may not use this file except in compliance with the License.",
    "This Source Code Form is subject to the terms of the {}.",
    "You should have received a copy of the {} along with this program.",
    "The project is made available under the {}.",
    "These files are covered by the {}.",
    "Published under a {}, unless stated otherwise.",
    "This repository uses the {}.",
    "For details, read the {}.",
    "Image credit: the author, {}",
    "The data are provided in accordance with the {}.",
    "Reuse is permitted by the {}.",
)

# Sentences that mention a licence without granting it.
MENTION_TEMPLATES = (
    "This work is not licensed under the {}.",
    "These files are not covered by the {}.",
    "The code is no longer distributed under the {}.",
    "It was never released under the {}.",
    "The {} does not apply to the logo.",
    "Unlike the {}, our terms forbid resale.",
    "These terms are incompatible with the {}.",
    "Choose a free licence, such as the {}.",
    "Consider the {} instead.",
    "Critics have long debated the {}.",
)

# Cues near a licence name that indicate a grant, or a negated or passing mention. Negation takes precedence.
GRANT_CUES_BEFORE = (
    *(
        "under",
        "subject to",
        "governed by",
        "covered by",
        "allowed by",
        "permitted by",
        "terms of",
        "copy of",
    ),
    *(
        "accordance with",
        "pursuant to",
        "comes with",
        "uses",
        "license",
        "licensed",
        "shared as",
        "for details",
    ),
)
GRANT_CUES_AFTER = ("applies", "for details", "for more details")
NEGATION_CUES_BEFORE = (
    *(
        "not",
        "isn t",
        "aren t",
        "never",
        "no longer",
        "formerly",
        "unlike",
        "rather than",
        "instead of",
    ),
    *("such as", "for example", "compatible with", "incompatible with"),
)
NEGATION_CUES_AFTER = ("does not", "is not", "no longer", "instead")

# Licences outside the known families, and hard negatives that only share vocabulary with licence notices.
OTHER_LICENSE_NAMES = (
    "Open Government Licence v3.0",
    "Boost Software License, Version 1.0",
    "LaTeX Project Public License",
    "SIL Open Font License",
    "End User License Agreement",
    "Artistic License 2.0",
    "same terms as the original",
)
HARD_NEGATIVES = (
    "You need a driving license to rent a car.",
    "The restaurant is licensed to serve wine to the general public.",
    "The prisoner was released under supervision.",
    "Researchers at MIT published version 2 of the study.",
    "The Apache helicopter landed near the Apache web server's data centre.",
    "All seats are reserved, and human rights apply to all.",
    "A gnu watched the eclipse with lesser interest.",
    "The House of Commons debated attribution in the creative industries.",
    "Mozilla released a browser for BSD systems.",
    "Please reply by Monday and cc the ISC office.",
    "Everyone is permitted to copy and distribute verbatim copies of this license document.",
    "In no event shall the authors be liable for any claim, damages or other liability.",
    "If any provision of this agreement is held to be unenforceable, the rest remains in force.",
    "You may terminate your subscription at any time, with or without cause, by written notice.",
    "The source code of the program and its documentation can be found in the library.",
)
