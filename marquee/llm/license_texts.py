"""Wording of common license notices, without the copyright line, and of the short statements that name a license."""

from collections.abc import Iterator

NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MIT statement": "Released under the MIT License.",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "Apache-2.0 statement": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.""",
    "BSD statement": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
any later version.""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)
any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC0-1.0": """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
this work.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.""",
    "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom
the Software is furnished to do so, all subject to the following:""",
    "BSL-1.0 statement": "Distributed under the Boost Software License, Version 1.0.",
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "EPL-1.0": """All rights reserved. This program and the accompanying materials are made available under the terms of the
Eclipse Public License v1.0 which accompanies this distribution, and is available at
http://www.eclipse.org/legal/epl-v10.html""",
    "GPL-2.0-only": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License version 2 as published by the Free Software Foundation.""",
}

GNU = {"GPL": ("", "program", ("1", "2", "3")), "LGPL": ("Lesser ", "library", ("2.1", "3")), "AGPL": ("Affero ", "program", ("3",))}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
EDITIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
NAMES = {
    "MIT": ["the MIT License", "MIT"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"],
    "BSD": ["the BSD License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1", "the Mozilla Public License 1.1", "the MPL 1.1"],
    "EPL-1.0": ["the Eclipse Public License, version 1.0", "the Eclipse Public License 1.0", "the Eclipse Public License v1.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0", "the Eclipse Public License 2.0", "the Eclipse Public License v2.0"],
    "Zlib": ["the zlib License", "the zlib/libpng License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0", "the Creative Commons CC0 1.0 Universal License"],
    "Unlicense": ["the Unlicense"],
    "Artistic-2.0": ["the Artistic License 2.0", "the Artistic License, version 2.0"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
}
LEADS = ("Licensed under", "This work is licensed under", "Released under", "Distributed under the terms of")


def _add_families() -> None:
    """Notices and names of the GNU and Creative Commons licenses, which differ in few words."""
    for short, (kind, work, versions) in GNU.items():
        for v in versions:
            name, title = f"{short}-{v if '.' in v else v + '.0'}", f"GNU {kind}General Public License"
            later = f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the {title} as
published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version."""
            NOTICES.setdefault(f"{name}-or-later", later)
            numbers = dict.fromkeys((v, name.split("-")[1]))
            NAMES[name] = [f"the {title}{how}{n}" for n in numbers for how in (", version ", " v", " ")]
            NAMES[name] += [f"the {gnu}{short}{how}{n}" for n in numbers for gnu in ("", "GNU ") for how in ("v", " v", "-", " version ")]
            NAMES[f"{name}-or-later"] = [f"{title}{end}" for title in NAMES[name] for end in (" or later", " or any later version")]
        NAMES[short] = [f"the GNU {kind}General Public License", f"the GNU {short}", f"the {short}"]
    for short, title in CREATIVE_COMMONS.items():
        for v, edition in EDITIONS.items():
            name = f"CC-{short}-{v}"
            NOTICES.setdefault(name, f"This work is licensed under a Creative Commons {title} {v} {edition} License.")
            NAMES[name] = [f"CC {short} {v}", f"a Creative Commons {title} {v} License", f"the Creative Commons {title} {v} {edition} License"]
        NAMES[f"CC-{short}"] = [f"CC {short}", f"a Creative Commons {title} License"]


_add_families()


def statements() -> Iterator[tuple[str, str]]:
    """License and wording of the short statements that only name it."""
    for license_name, titles in NAMES.items():
        yield license_name, f"SPDX-License-Identifier: {license_name}"
        for title in titles:
            for lead in LEADS:
                yield license_name, f"{lead} {title}"
