"""Text templates for detecting common licenses, keyed by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    form: str
    text: str


# One-line notice variants for each license.
_NOTICES = {
    "MIT": ["under the MIT License", "under the terms of the MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["under the ISC License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "Unlicense": ["released under the Unlicense"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}

# The name and version of each GNU license, and the header that all of them recommend.
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} as published by the Free Software Foundation, either version {} of the License, or (at
    your option) any later version."""

# The abbreviation and full name of each Creative Commons license.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# The grant clauses or standard headers of the remaining licenses.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: 1. Redistributions
    of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_TERMS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names
        of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
}


def standard_templates() -> list[Template]:
    """Return each license's ``notice``, ``terms`` (where short) and SPDX ``tag`` templates."""
    notices, terms = dict(_NOTICES), dict(_TERMS)
    for spdx_id, (title, version) in _GNU_LICENSES.items():
        notices[spdx_id] = [
            f"GNU {title}, version {version}",
            f"GNU {title} v{version}",
        ]
        terms[spdx_id] = _GNU_HEADER.format(title, version)
    for abbrev, title in _CREATIVE_COMMONS_LICENSES.items():
        notices[f"CC-{abbrev}-4.0"] = [
            f"CC {abbrev} 4.0",
            f"Creative Commons {title} 4.0",
        ]
    return [
        *(
            Template(spdx_id, "notice", text)
            for spdx_id, texts in notices.items()
            for text in texts
        ),
        *(Template(spdx_id, "terms", text) for spdx_id, text in terms.items()),
        *(
            Template(spdx_id, "tag", f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in notices
        ),
    ]
