"""Templates for common license notices, labelled with SPDX identifiers."""

from typing import NamedTuple

from ledgersieve.llm.license_texts import FULL_LICENSE_TEXTS


class Template(NamedTuple):
    """Reference text for a license: a short notice, a standard header or the full text."""

    license: str
    text: str


_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License"
)
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

_NOTICE_TEXTS = {
    "MIT": (
        "under the MIT License",
        "terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v. 2.0"),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "under CC0 1.0"),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
    **{
        spdx_id: (
            f"{name}, version {version}",
            f"{name} v{version}",
            _GNU_HEADER.format(name=name, version=version),
        )
        for spdx_id, name, version in _GNU_LICENSES
    },
    **{
        f"CC-{code}-{version}": (
            f"CC {code} {version}",
            f"Creative Commons {name} {version}",
        )
        for code, name in _CREATIVE_COMMONS_TERMS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
    },
}

TEMPLATES = (
    *(
        Template(spdx_id, text)
        for spdx_id, notices in _NOTICE_TEXTS.items()
        for text in notices
    ),
    *(Template(spdx_id, text) for spdx_id, text in FULL_LICENSE_TEXTS.items()),
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _NOTICE_TEXTS | FULL_LICENSE_TEXTS
    ),
)
