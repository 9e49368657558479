"""Notice templates for common licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice for a ``license``. Notices within a ``family`` are so similar that only the best match is reported."""

    license: str
    family: str
    text: str


# Maps (SPDX ID, family) to the license names used in short notices.
_NAMES = {
    ("MIT", "MIT"): ["the MIT License"],
    ("ISC", "ISC"): ["the ISC License"],
    ("Apache-2.0", "Apache"): [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
    ],
    ("BSD-2-Clause", "BSD"): ["the BSD 2-Clause License"],
    ("BSD-3-Clause", "BSD"): ["the BSD 3-Clause License"],
    ("MPL-2.0", "MPL"): ["the Mozilla Public License, version 2.0"],
    ("GPL-2.0", "GNU"): ["the GNU General Public License, version 2"],
    ("GPL-3.0", "GNU"): ["the GNU General Public License, version 3"],
    ("LGPL-3.0", "GNU"): ["the GNU Lesser General Public License, version 3"],
    ("AGPL-3.0", "GNU"): ["the GNU Affero General Public License, version 3"],
    ("CC0-1.0", "CC"): ["CC0 1.0"],
    ("CC-BY-4.0", "CC"): [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    ("CC-BY-SA-4.0", "CC"): [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    ("CC-BY-NC-4.0", "CC"): [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "Public License as published by the Free Software Foundation, either version {version} of the License, or "
    "(at your option) any later version."
)

# Opening text of the standard license headers, plus the "All rights reserved" notice.
_HEADERS = (
    LicenseTemplate(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "BSD",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate("GPL-2.0", "GNU", _GNU_HEADER.format(name="General", version=2)),
    LicenseTemplate("GPL-3.0", "GNU", _GNU_HEADER.format(name="General", version=3)),
    LicenseTemplate(
        "LGPL-3.0", "GNU", _GNU_HEADER.format(name="Lesser General", version=3)
    ),
    LicenseTemplate(
        "AGPL-3.0", "GNU", _GNU_HEADER.format(name="Affero General", version=3)
    ),
    LicenseTemplate(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "Reserved", "All rights reserved."
    ),
)

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, family, f"{verb} under {name}.")
        for (spdx_id, family), names in _NAMES.items()
        for name in names
        for verb in ("Licensed", "Released", "Distributed")
    ),
    *_HEADERS,
)
