"""Templates for license detection: SPDX tags, notices, file headers and full texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from pathlib import Path
from typing import NamedTuple

from shopwright.sources.folder import Location


class Template(NamedTuple):
    """Reference text for a license. A passage must contain the ``required`` phrases to match.

    Licenses and their versions can differ by a word or two, which a similarity score would miss.
    """

    license: str
    text: str
    required: tuple[str, ...] = ()


# Maps each license family to its versions and names used in notices. Brackets mark required words.
_FAMILIES = {
    "AGPL": (
        "3.0",
        "the GNU [Affero] General Public License, version [{}]",
        "the [AGPL v{}]",
    ),
    "Apache": (
        "1.1 2.0",
        "the [Apache] License, Version [{}]",
        "the [Apache {}] License",
    ),
    "BSD-2-Clause": ("", "the [BSD] [2-Clause] License"),
    "BSD-3-Clause": ("", "the [BSD] [3-Clause] License"),
    "CC0": ("1.0", "[CC0] {}", "the [CC0] {} Universal Public Domain Dedication"),
    "GFDL": ("1.2 1.3", "the GNU [Free Documentation] License, version [{}]"),
    "GPL": (
        "1.0 2.0 3.0",
        "the [GNU General] Public License, version [{}]",
        "the [GPL v{}]",
    ),
    "ISC": ("", "the [ISC] License"),
    "LGPL": (
        "2.0 2.1 3.0",
        "the GNU [Lesser] General Public License, version [{}]",
        "the GNU [Library] General Public License, version [{}]",
        "the [LGPL v{}]",
    ),
    "MIT": ("", "the [MIT] License"),
    "MPL": ("1.1 2.0", "the [Mozilla] Public License, version [{}]"),
}
# The Creative Commons licenses are combinations of these terms.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "under the terms of",
)
# GNU licenses that reuse the GPL 2.0 header with a different name and version.
_GNU_HEADERS = {
    "AGPL-3.0": ("GNU Affero General", "3"),
    "GPL-1.0": ("GNU General", "1"),
    "LGPL-2.0": ("GNU Library General", "2"),
    "LGPL-2.1": ("GNU Lesser General", "2.1"),
    "LGPL-3.0": ("GNU Lesser General", "3"),
}
_ALL_RIGHTS_RESERVED = Template(
    "LicenseRef-All-Rights-Reserved", "All rights reserved."
)
_LICENSE_TEXTS_DIR = Path(__file__).with_name("license_texts")


def standard_templates() -> list[Template]:
    """Return the built-in templates for common open licenses, with SPDX-style ids."""
    return [
        _ALL_RIGHTS_RESERVED,
        *_notice_templates(),
        *_gnu_header_templates(),
        *read_templates(_LICENSE_TEXTS_DIR),
    ]


def read_templates(folder: Location) -> list[Template]:
    """Read templates from ``<license id>.txt`` or ``<id>_<remark>.txt`` files in a local folder.

    If the text mentions the version at the end of its id, that phrase is required for a match.
    """

    def read_template(path: Path) -> Template:
        license_id = path.stem.partition("_")[0]
        text = path.read_text("utf-8")
        version_pattern = re.escape(license_id.rpartition("-")[2].removesuffix(".0"))
        version_phrases = re.findall(
            rf"(?i)\b(?:version|v\.)\s+{version_pattern}\b", text
        )
        return Template(license_id, text, tuple(version_phrases[:1]))

    return list(map(read_template, sorted(Path(folder).glob("*.txt"))))


def _notice_templates() -> Iterator[Template]:
    families = dict(_FAMILIES)
    for terms in _CC_COMBINATIONS:
        expanded_terms = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        names = (
            f"[CC {terms} {{}}]",
            f"a Creative [Commons {expanded_terms} {{}}] License",
        )
        families[f"CC-{terms}"] = _CC_VERSIONS, *names
    for family, (versions, *names) in families.items():
        for version in versions.split() or [""]:
            license_id = f"{family}-{version}".rstrip("-")
            tag = f"SPDX-License-Identifier: {license_id}"
            yield Template(license_id, tag, (tag,))
            for prefix, name in product(_NOTICE_PREFIXES, names):
                notice = f"{prefix} {name.format(version)}"
                yield Template(
                    license_id, notice, ("under", *re.findall(r"\[(.*?)]", notice))
                )


def _gnu_header_templates() -> Iterator[Template]:
    header = " ".join((_LICENSE_TEXTS_DIR / "GPL-2.0.txt").read_text("utf-8").split())
    for license_id, (name, version) in _GNU_HEADERS.items():
        text = header.replace("GNU General", name).replace(
            "version 2", f"version {version}"
        )
        yield Template(license_id, text, (name, f"version {version}"))
