"""Wording of common licences and licence notices, by name. Numbers stand for any version or year.

Full texts of long licences lie in `license_bodies`, a file for each.
"""

from importlib.resources import files

#: Words that name a licence. A short notice counts only where all those of its wording are there.
NAMING = frozenset("mit apache gnu lesser affero mozilla bsd isc eclipse boost zlib artistic unlicense creative commons cc by nc sa nd cc0 attribution noncommercial sharealike noderivatives".split())

LICENSES = {
    "MIT notice": "Released under the MIT License",
    "Apache notice": "Licensed under the Apache License, Version 2.0",
    "GPL notice": "This work is licensed under the GNU General Public License, version 3",
    "CC BY-NC notice": "Licensed under CC BY-NC 4.0",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "GPL": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License
for more details.""",
    "LGPL notice": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL notice": "This work is licensed under the GNU Affero General Public License, version 3",
    "MPL notice": "Licensed under the Mozilla Public License, Version 2.0",
    "EPL notice": "Licensed under the Eclipse Public License, Version 2.0",
    "BSL notice": "Distributed under the Boost Software License, Version 1.0",
    "BSD notice": "Released under the BSD License",
    "ISC notice": "Released under the ISC License",
    "Unlicense notice": "Released under the Unlicense",
    "CC0 notice": "Licensed under CC0 1.0",
    "CC BY notice": "Licensed under CC BY 4.0",
    "CC BY-SA notice": "Licensed under CC BY-SA 4.0",
    "CC BY-ND notice": "Licensed under CC BY-ND 4.0",
    "CC BY-NC-SA notice": "Licensed under CC BY-NC-SA 4.0",
    "CC BY-NC-ND notice": "Licensed under CC BY-NC-ND 4.0",
    "MPL": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. 3. This notice may not be removed or altered from any source distribution.""",
}
LICENSES["LGPL"] = LICENSES["GPL"].replace("GNU General", "GNU Lesser General").replace("GNU\nGeneral", "GNU Lesser General")
LICENSES["AGPL"] = LICENSES["GPL"].replace("GNU General", "GNU Affero General").replace("GNU\nGeneral", "GNU Affero General")
LICENSES |= {f"{body.name.removesuffix('.txt')} text": body.read_text("utf-8") for body in sorted(files(__package__).joinpath("license_bodies").iterdir(), key=lambda x: x.name) if body.name.endswith(".txt")}

# The Affero licence has the GPL's terms but for its name and section 13; its preamble differs too, which is left as it is here.
_before, _rest = LICENSES["GPL-3 text"].split("  13. Use with the GNU Affero General Public License.")
_after = _rest[_rest.index("  14. Revised Versions"):]
LICENSES["AGPL-3 text"] = (
    _before.replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC").replace("GNU General", "GNU Affero General")
    + """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this
License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely
through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source
of your version by providing access to the Corresponding Source from a network server at no charge, through some standard
or customary means of facilitating copying of software. """
    + _after.replace("GNU General", "GNU Affero General")
)
