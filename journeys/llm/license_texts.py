"""Texts of common licences and the notices that name one, as they are usually written."""

import re
from collections.abc import Iterator
from pathlib import Path

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: (licence id, text). The ids are those of the SPDX licence list.
LICENSES = (
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("BSD-2-Clause", f"{BSD_CONDITIONS}\n{BSD_DISCLAIMER}"),
    ("BSD-2-Clause", f"BSD 2-Clause License\n{BSD_CONDITIONS}\n{BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_CONDITIONS}\n{BSD_ENDORSEMENT}\n{BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"BSD 3-Clause License\n{BSD_CONDITIONS}\n{BSD_ENDORSEMENT}\n{BSD_DISCLAIMER}"),
)

#: How a notice may name a licence of a text, with the licence's name left open.
NOTICES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under {}",
    "Released under the {}",
    "This work is licensed under {}",
    "This work is licensed under the {}",
    "This project is licensed under the {}",
    "SPDX-License-Identifier: {}",
)

#: (licence id, names that notices give it)
NAMES = (
    ("MIT", "MIT", "MIT License"),
    ("Apache-2.0", "Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    ("BSD-2-Clause", "BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "ISC", "ISC License"),
    ("MPL-2.0", "MPL-2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
    ("GPL-2.0", "GPL-2.0", "GNU General Public License, version 2", "GNU GPL v2"),
    ("GPL-3.0", "GPL-3.0", "GNU General Public License, version 3", "GNU GPL v3"),
    ("LGPL-3.0", "LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("CC0-1.0", "CC0-1.0", "CC0 1.0"),
    ("CC-BY-4.0", "CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC-BY-NC-4.0", "CC BY-NC 4.0"),
)

#: Whole texts of longer licences, one file for each licence id.
FILES = Path(__file__).with_name("license_files")
#: What copies of a text differ in: the publisher's address over the years, a renamed licence and a blank to fill in.
VARIANTS = (
    (
        "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
        "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
        "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
        "675 Mass Ave, Cambridge, MA 02139, USA",
        "<https://fsf.org/>",
    ),
    ("GNU Lesser General", "GNU Library General"),
    ("Copyright [yyyy] [name of copyright owner]", ""),
)
#: Writing to the publisher was replaced by a link in later copies.
WRITE_TO = "write to the Free Software Foundation, Inc.,\n    <https://fsf.org/>"
#: What copies may leave out: a preface, instructions after the terms, and a closing note.
OPTIONAL = (
    r"^.*(?=CC0 1\.0 Universal)",
    r"^.*(?=Creative Commons Attribution 4\.0 International Public License\n)",
    r"(?<=END OF TERMS AND CONDITIONS).*",
    r"END OF TERMS AND CONDITIONS.*",
    r"=+\n\nCreative Commons is not a party.*",
)


def whole_texts() -> Iterator[tuple[str, str]]:
    """(licence id, text) of the longer licences, in all usual variants."""
    for file in sorted(FILES.glob("*.txt")):
        texts = [file.read_text(encoding="utf-8")]
        for written, *others in VARIANTS:
            texts += [text.replace(written, other) for text in texts if written in text for other in others]
        texts = [text.replace(WRITE_TO, "see <https://www.gnu.org/licenses/>") for text in texts]
        for part in OPTIONAL:
            texts += [re.sub(part, "", text, flags=re.DOTALL) for text in texts if re.search(part, text, re.DOTALL)]
        yield from ((file.stem, text) for text in dict.fromkeys(texts))
