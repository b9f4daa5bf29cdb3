"""Default licence notice and text templates for scanning, labelled by SPDX identifier."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One wording of a licence notice or text.

    A match must contain all ``required`` phrases, each at least two words taken from ``text``. If
    ``followed_by`` is not empty, one of its words must appear shortly after the match.
    """

    license: str
    category: str
    text: str
    required: tuple[str, ...] = ()
    followed_by: str = ""


PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
UNKNOWN = "unknown"
RESERVED = "reserved"

# Ordered from least to most restrictive.
CATEGORIES = (PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, UNKNOWN, RESERVED)

# Fallback identifier for a notice whose licence is not covered by the templates.
UNKNOWN_LICENSE = "LicenseRef-Unknown"

# Verbs used in notices of the form "<verb> under <licence name>".
_VERBS = ("Licensed", "Released", "Distributed", "Available", "Published")

# Licences matched by name: (identifier, category, names used in notices).
_NAMED_LICENSES = (
    ("MIT", PERMISSIVE, ("MIT License",)),
    ("ISC", PERMISSIVE, ("ISC License",)),
    ("Zlib", PERMISSIVE, ("zlib License",)),
    ("BSD-2-Clause", PERMISSIVE, ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD")),
    ("BSD-3-Clause", PERMISSIVE, ("BSD 3-Clause", "3-Clause BSD", "New BSD")),
    (
        "CC0-1.0",
        PUBLIC_DOMAIN,
        ("CC0", "Creative Commons CC0", "Creative Commons Zero"),
    ),
    ("Unlicense", PUBLIC_DOMAIN, ("Unlicense",)),
)

# Versioned licences: (short name, category, aliases, versions).
_VERSIONED_LICENSES = (
    (
        "Apache",
        PERMISSIVE,
        ("Apache License", "Apache Software License"),
        ("1.0", "1.1", "2.0"),
    ),
    ("MPL", COPYLEFT, ("Mozilla Public License",), ("1.1", "2.0")),
    ("EPL", COPYLEFT, ("Eclipse Public License",), ("1.0", "2.0")),
    ("GPL", COPYLEFT, ("GNU General Public License",), ("1.0", "2.0", "3.0")),
    ("LGPL", COPYLEFT, ("GNU Lesser General Public License",), ("2.0", "2.1", "3.0")),
    ("AGPL", COPYLEFT, ("GNU Affero General Public License",), ("3.0",)),
    ("GFDL", COPYLEFT, ("GNU Free Documentation License",), ("1.2", "1.3")),
    ("Elastic", RESTRICTED, ("Elastic License",), ("2.0",)),
)

# Creative Commons licence elements: (short name, full name, category).
_CREATIVE_COMMONS_ELEMENTS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# The grants and file headers below use the official wording.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)


def _versioned_licenses() -> (
    Iterator[tuple[str, str, tuple[str, ...], tuple[str, ...]]]
):
    yield from _VERSIONED_LICENSES
    for short_name, name, category in _CREATIVE_COMMONS_ELEMENTS:
        # Before 4.0, "NoDerivatives" was abbreviated and "ShareAlike" was often two words.
        legacy_name = name.replace("NoDerivatives", "NoDerivs").replace(
            "ShareAlike", "Share Alike"
        )
        names = (
            f"Creative Commons {spelling}"
            for spelling in dict.fromkeys([name, legacy_name, short_name])
        )
        yield f"CC-{short_name}", category, tuple(names), _CREATIVE_COMMONS_VERSIONS


def _notice_templates(
    identifier: str, category: str, names: Iterable[str]
) -> Iterator[LicenseTemplate]:
    """Yield "<verb> under", "License:" and dual-licence ("License or") templates for each name."""
    for name in names:
        for verb in _VERBS:
            yield LicenseTemplate(
                identifier, category, f"{verb} under {name}", (f"under {name}",)
            )
        for prefix in ("License:", "License or"):
            yield _exact_match_template(identifier, category, f"{prefix} {name}")


def _tag_templates(identifier: str, category: str) -> Iterator[LicenseTemplate]:
    for prefix in ("SPDX-License-Identifier:", "License:", "Licensed under"):
        yield _exact_match_template(identifier, category, f"{prefix} {identifier}")


def _exact_match_template(identifier: str, category: str, text: str) -> LicenseTemplate:
    return LicenseTemplate(identifier, category, text, (text,))


def _default_templates() -> Iterator[LicenseTemplate]:
    for identifier, category, names in _NAMED_LICENSES:
        yield from (
            *_tag_templates(identifier, category),
            *_notice_templates(identifier, category, names),
        )
    for short_name, category, names, versions in _versioned_licenses():
        unambiguous_names = [short_name, *names] if short_name.isupper() else names
        yield from _notice_templates(
            f"LicenseRef-{short_name}-Unknown-Version", UNKNOWN, unambiguous_names
        )
        for version in versions:
            identifier = f"{short_name}-{version}"
            spellings = [f"{name} {version}" for name in (short_name, *names)]
            yield from (
                *_tag_templates(identifier, category),
                *_notice_templates(identifier, category, spellings),
            )
            if short_name.endswith("GPL"):
                header = _GNU_HEADER.format(name=names[0], version=version)
                required = (
                    f"under the {names[0]}",
                    f"Foundation, either version {version}",
                )
                yield LicenseTemplate(identifier, category, header, required)
    yield _exact_match_template(UNKNOWN_LICENSE, UNKNOWN, "SPDX-License-Identifier:")
    for verb in _VERBS:
        notice = _exact_match_template(UNKNOWN_LICENSE, UNKNOWN, f"{verb} under")
        yield notice._replace(followed_by="license licenses proprietary EULA")
    yield LicenseTemplate("MIT", PERMISSIVE, _MIT_GRANT)
    yield LicenseTemplate("ISC", PERMISSIVE, _ISC_GRANT)
    yield LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_GRANT)
    yield LicenseTemplate(
        "BSD-3-Clause", PERMISSIVE, f"{_BSD_GRANT}\n\n{_BSD_THIRD_CLAUSE}"
    )
    yield LicenseTemplate(
        "Apache-2.0", PERMISSIVE, _APACHE_HEADER, ("Apache License 2.0",)
    )
    yield LicenseTemplate(
        "MPL-2.0", COPYLEFT, _MOZILLA_HEADER, ("Mozilla Public License 2.0",)
    )
    yield LicenseTemplate(
        "Unlicense", PUBLIC_DOMAIN, _UNLICENSE_GRANT, ("public domain",)
    )
    yield LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", RESERVED, "All rights reserved."
    )


DEFAULT_TEMPLATES = tuple(_default_templates())
