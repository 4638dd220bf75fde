"""Templates for detecting common licenses by name or by key passages of their published texts."""

from dataclasses import dataclass

# Ordered from least to most restrictive.
KINDS = ("public_domain", "permissive", "copyleft", "non_commercial", "proprietary")

# Maps a license to another license whose full text it contains.
INCLUDES = {"BSD-3-Clause": "BSD-2-Clause"}


@dataclass(frozen=True)
class LicenseTemplate:
    """A text that identifies a license. ``license`` is its SPDX identifier and ``kind`` is one of ``KINDS``."""

    license: str
    kind: str
    text: str

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(
                f"the kind of {self.license} must be one of {', '.join(KINDS)}"
            )


def _build_templates(license: str, kind: str, *texts: str) -> list[LicenseTemplate]:
    return [LicenseTemplate(license, kind, text) for text in texts]


def _build_gnu_templates(
    license: str, name: str, version: str
) -> list[LicenseTemplate]:
    return _build_templates(
        license,
        "copyleft",
        f"GNU {name} License, version {version}",
        f"GNU {name} License as published by the Free Software Foundation, either version {version} of the License",
    )


def _build_creative_commons_templates(
    code: str, name: str, kind: str
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(f"CC-{code}-{version}", kind, text)
        for version in ("3.0", "4.0")
        for text in (f"CC {code} {version}", f"Creative Commons {name} {version}")
    ]


_NOTICE_TEMPLATES = [
    *_build_templates("CC0-1.0", "public_domain", "CC0 1.0 Universal"),
    *_build_templates(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain",
    ),
    *_build_templates(
        "MIT",
        "permissive",
        "under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    *_build_templates(
        "Apache-2.0",
        "permissive",
        "Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    *_build_templates(
        "BSD-2-Clause",
        "permissive",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met""",
    ),
    *_build_templates(
        "BSD-3-Clause",
        "permissive",
        """nor the names of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission""",
    ),
    *_build_templates(
        "ISC",
        "permissive",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    *_build_creative_commons_templates("BY", "Attribution", "permissive"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_templates(
        "MPL-2.0",
        "copyleft",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    *_build_gnu_templates("GPL-2.0", "General Public", "2"),
    *_build_gnu_templates("GPL-3.0", "General Public", "3"),
    *_build_gnu_templates("LGPL-2.1", "Lesser General Public", "2.1"),
    *_build_gnu_templates("LGPL-3.0", "Lesser General Public", "3"),
    *_build_gnu_templates("AGPL-3.0", "Affero General Public", "3"),
    *_build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "non_commercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"
    ),
]

_SPDX_TAG_TEMPLATES = {
    notice.license: LicenseTemplate(
        notice.license, notice.kind, f"License-Identifier: {notice.license}"
    )
    for notice in _NOTICE_TEMPLATES
}

STANDARD_TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *_SPDX_TAG_TEMPLATES.values(),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved"
    ),
)
