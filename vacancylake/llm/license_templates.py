"""Text templates for detecting common licences, keyed by SPDX identifier.

`TEMPLATES` holds tags, notices, titles and short grants. `FULL_TEXTS` holds the unmodified published texts of the
long licences, loaded from the `license_texts` directory.
"""

from pathlib import Path

RIGHTS_RESERVED = "LicenseRef-Proprietary"

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. "
)

_BSD_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)

_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any "
    "direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, "
    "procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however "
    "caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or "
    "otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."
)

_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
)

_ISC_DISCLAIMER = (
    'The software is provided "as is" and the author disclaims all warranties with regard to this software including '
    "all implied warranties of merchantability and fitness. In no event shall the author be liable for any special, "
    "direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or "
    "profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection "
    "with the use or performance of this software."
)

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
)

_MIT_CONDITIONS = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
    'of the Software. The Software is provided "as is", without warranty of any kind, express or implied, including '
    "but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In "
    "no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in "
    "an action of contract, tort or otherwise, arising from, out of or in connection with the Software or the use or "
    "other dealings in the Software."
)


def _build_notices(*names: str) -> list[str]:
    return [
        f"{grant} under {name}"
        for name in names
        for grant in ("Licensed", "Released", "This work is licensed")
    ]


def _gnu_templates(
    code: str, name: str, release_dates: dict[str, str]
) -> dict[str, list[str]]:
    """Build the templates for each version of a GNU licence, given a mapping of version to release date."""
    return {
        f"{code}-{version}": [
            *_build_notices(
                f"the {name}, version {version}", f"the GNU {code} {version}"
            ),
            *(
                f"SPDX-License-Identifier: {code}-{version}-{suffix}"
                for suffix in ("only", "or-later")
            ),
            f"{name}, version {version}",
            f"{name}, version {version}, {date}",
            _GNU_NOTICE.format(name=name, version=version),
        ]
        for version, date in release_dates.items()
    }


def _creative_commons_templates() -> dict[str, list[str]]:
    conditions = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    }
    licenses = {}
    for code in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"):
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            title = f"{'-'.join(map(conditions.get, code.split('-')))} {version} {jurisdiction}"
            notices = _build_notices(
                f"CC {code} {version}", f"a Creative Commons {title} License"
            )
            licenses[f"CC-{code}-{version}"] = [title, *notices]
    return licenses


_WORDINGS = {
    **_gnu_templates(
        "AGPL", "GNU Affero General Public License", {"3.0": "19 November 2007"}
    ),
    **_gnu_templates(
        "GPL",
        "GNU General Public License",
        {"1.0": "February 1989", "2.0": "June 1991", "3.0": "29 June 2007"},
    ),
    **_gnu_templates(
        "LGPL", "GNU Library General Public License", {"2.0": "June 1991"}
    ),
    **_gnu_templates(
        "LGPL",
        "GNU Lesser General Public License",
        {"2.1": "February 1999", "3.0": "29 June 2007"},
    ),
    **_creative_commons_templates(),
    "Apache-2.0": [
        *_build_notices("the Apache License, Version 2.0"),
        "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "as is" basis, without warranties or conditions '
        "of any kind, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ],
    "BSD-2-Clause": [
        *_build_notices("the BSD 2-Clause License"),
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ],
    "BSD-3-Clause": [
        *_build_notices("the BSD 3-Clause License"),
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ],
    "CC0-1.0": [
        *_build_notices("CC0 1.0"),
        "CC0 1.0 Universal",
        "Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ],
    "EPL-2.0": [
        *_build_notices("the Eclipse Public License 2.0"),
        "Eclipse Public License - v 2.0",
    ],
    "ISC": [
        *_build_notices("the ISC License"),
        _ISC_GRANT + _ISC_DISCLAIMER,
        _ISC_GRANT,
    ],
    "MIT": [
        *_build_notices("the MIT License"),
        _MIT_GRANT + _MIT_CONDITIONS,
        _MIT_GRANT,
    ],
    "MPL-1.1": [
        *_build_notices("the Mozilla Public License, Version 1.1"),
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License.",
    ],
    "MPL-2.0": [
        *_build_notices("the Mozilla Public License, Version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

TEMPLATES = {
    name: [f"SPDX-License-Identifier: {name}", *templates]
    for name, templates in _WORDINGS.items()
}
TEMPLATES[RIGHTS_RESERVED] = [
    "All rights reserved.",
    "Copyright (c). All rights reserved.",
]

FULL_TEXTS = {
    path.stem: [path.read_text(encoding="utf-8")]
    for path in sorted(Path(__file__).parent.glob("license_texts/*.txt"))
}
