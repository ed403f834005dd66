"""Reference data for licence detection: names and standard notice text of common licences."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Licence:
    """A licence's SPDX ``identifier``, ``family``, and the names and sentences used to match it."""

    identifier: str
    family: str
    names: tuple[str, ...]
    sentences: tuple[str, ...] = ()


def _versioned_licences(
    base_id: str, family: str, names: tuple[str, ...], *versions: str
) -> list[Licence]:
    """Build an unversioned licence entry plus one entry per version."""
    licences = [Licence(base_id, family, names)]
    for version in versions:
        numbers = sorted({version, version.removesuffix(".0")})
        suffixes = [
            f"{prefix}{number}"
            for prefix in ("", "v", "version ")
            for number in numbers
        ]
        aliases = (
            f"{base_id}-{version}",
            *(f"{name} {suffix}" for name in names for suffix in suffixes),
        )
        licences.append(Licence(f"{base_id}-{version}", family, aliases))
    return licences


def _gnu_licences(base_id: str, name: str, *versions: str) -> list[Licence]:
    template = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {name} as published by the Free Software Foundation, either version {{}} of the "
        "License, or (at your option) any later version."
    )
    headers = [
        Licence(
            f"{base_id}-{version}",
            base_id.lower(),
            (f"{base_id}v{number}",),
            (template.format(number),),
        )
        for version in versions
        for number in [version.removesuffix(".0")]
    ]
    return (
        _versioned_licences(
            base_id, base_id.lower(), (name, f"GNU {base_id}", base_id), *versions
        )
        + headers
    )


def _creative_commons_licences(code: str, terms: str, family: str) -> list[Licence]:
    names = f"CC {code}", f"Creative Commons {terms}"
    return _versioned_licences(f"CC-{code}", family, names, "2.0", "3.0", "4.0")


# Known licences, with their public names and standard notice sentences.
LICENCES = (
    Licence(
        "MIT",
        "mit",
        (
            "MIT License",
            "MIT Licence",
            "License: MIT",
            "Identifier: MIT",
            "Expat License",
        ),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the '
            "Software without restriction.",
        ),
    ),
    Licence(
        "BSD",
        "bsd",
        ("BSD License", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met.",
        ),
    ),
    Licence("BSD-2-Clause", "bsd", ("BSD 2-Clause", "Simplified BSD License")),
    Licence("BSD-3-Clause", "bsd", ("BSD 3-Clause", "New BSD License")),
    Licence(
        "ISC",
        "isc",
        ("ISC License", "Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted.",
        ),
    ),
    *_versioned_licences(
        "Apache", "apache", ("Apache License", "Apache Software License"), "1.1", "2.0"
    ),
    *_versioned_licences("MPL", "mpl", ("Mozilla Public License", "MPL"), "1.1", "2.0"),
    *_versioned_licences("EPL", "epl", ("Eclipse Public License",), "1.0", "2.0"),
    *_gnu_licences("GPL", "GNU General Public License", "2.0", "3.0"),
    *_gnu_licences("LGPL", "GNU Lesser General Public License", "2.1", "3.0"),
    *_versioned_licences(
        "LGPL", "lgpl", ("GNU Library General Public License",), "2.0"
    ),
    *_gnu_licences("AGPL", "GNU Affero General Public License", "3.0"),
    *_versioned_licences(
        "GFDL", "gfdl", ("GNU Free Documentation License", "GFDL"), "1.2", "1.3"
    ),
    *_creative_commons_licences("BY", "Attribution", "cc-by"),
    *_creative_commons_licences("BY-SA", "Attribution-ShareAlike", "cc-by-sa"),
    *_creative_commons_licences("BY-ND", "Attribution-NoDerivatives", "cc-by-nd"),
    *_creative_commons_licences("BY-NC", "Attribution-NonCommercial", "cc-by-nc"),
    *_creative_commons_licences(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "cc-by-nc"
    ),
    *_creative_commons_licences(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "cc-by-nc"
    ),
    Licence(
        "CC0-1.0",
        "public-domain",
        ("CC0", "CC0 1.0 Universal", "Creative Commons Zero"),
    ),
    Licence(
        "Unlicense",
        "public-domain",
        ("Unlicense",),
        ("This is free and unencumbered software released into the public domain.",),
    ),
    Licence(
        "LicenseRef-Public-Domain",
        "public-domain",
        (),
        ("This work is in the public domain.", "Dedicated to the public domain."),
    ),
    Licence(
        "LicenseRef-Proprietary",
        "proprietary",
        (),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
)

# Templates for notices that grant a licence by name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {} License.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "This Source Code Form is subject to the terms of the {}.",
    "Use of this source code is governed by the {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Synthetic sentences that resemble licence notices but do not grant any known licence.
HARD_NEGATIVES = (
    "She studied at MIT and later taught there.",
    "The Apache web server listens on port 80.",
    "The museum is open to the general public.",
    "A driving license is required to rent the car.",
    "The premises are licensed under the liquor act.",
    "He was released under the terms of the agreement.",
    "Version 2.0 was released in March, and version 3 is planned.",
    "All seats are reserved, and all rights of way remain open.",
    "Send a copy by mail and cc the office in Raleigh, NC.",
    "The domain is open to the public.",
    "This work is creative, and its attribution is disputed.",
    "The software is free of charge for any person.",
    "Mozilla released a new version during the eclipse.",
    "The gnu is a lesser known antelope.",
)
UNKNOWN_NAMES = (
    "Example Public License",
    "Example Software License, Version 2.0",
    "Community Agreement 4.0",
    "General Terms, version 3",
    "End User License Agreement",
    "same license as the original",
)
