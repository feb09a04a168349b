"""Built-in catalogue for the licence scan: digests of long licences, plus short licences, headers and notices.

For wider coverage, load additional texts, such as the SPDX licence list, with ``licenses_in_folder``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Licence and header texts as published.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at
your option) any later version."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

TEXTS = {
    "Apache-2.0": (APACHE_HEADER, APACHE_HEADER.partition("\n\n")[0]),
    "BSD-2-Clause": (BSD_CONDITIONS + BSD_DISCLAIMER,),
    "BSD-3-Clause": (BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER,),
    "GPL-2.0-or-later": (GPL_HEADER.format(2),),
    "GPL-3.0-or-later": (GPL_HEADER.format(3),),
    "ISC": (ISC,),
    "MIT": (MIT,),
    "MPL-2.0": (MPL_HEADER,),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
}

# The ``fingerprint`` of each long licence as published. Additional entries cover its terms without the appendix.
DIGESTS = (
    (
        "Apache-2.0",
        "b48f7d0924339f16fabf50e39ee91a358c55e641b2736af871e7b2f94c399f87",
        9863,
    ),
    (
        "Apache-2.0",
        "fbd703b5d5a1d4f583abfb290515afb9ddd801c6861302196c26a53d2922bcf7",
        8847,
    ),
    (
        "Apache-2.0",
        "8588242a265444e111d7e7cb814726f4a5e0232475ed82a576d18318d107bd27",
        8819,
    ),
    (
        "Artistic-1.0-Perl",
        "4834e699353522cfb463bd8b374752ecf02156bb3f5dfb53d0edb502a112a651",
        5797,
    ),
    (
        "CC0-1.0",
        "f3cde3e32dc7fe4173bcc75ba6b6192de0de3ab30f40209aadda37dc268c0076",
        6661,
    ),
    (
        "GFDL-1.2",
        "d3827e250a7f4d267f567f9699484691d22c04849d0f0e209e56accb20090555",
        19533,
    ),
    (
        "GFDL-1.3",
        "c545c674bffbd63e43a795243aef3be43e063e57e34f000674cff5179c8a7a57",
        21963,
    ),
    (
        "GPL-1.0",
        "4be3694d86a613c2c6d2fae4c63452019b14dc123b72c4ff89a7dc09de25f1b0",
        11730,
    ),
    (
        "GPL-1.0",
        "3e829fe07f2cb20fc8776e43a713b82c01e21031f3ff2376775650c35ca94c38",
        9380,
    ),
    (
        "GPL-2.0",
        "1393854cc559b9ee36cc316165fcc8d5cd255c34bedc7be56f3eac72624652c8",
        17078,
    ),
    (
        "GPL-2.0",
        "60d36fe68dc36323867ebbda03deec99989fb05ff359af7000482c0cb19c5a3c",
        14444,
    ),
    (
        "GPL-3.0",
        "3695e90f7fe4b461853cec533de5675ab2b6b1fcafcb504d6c64ded76f675d64",
        33329,
    ),
    (
        "GPL-3.0",
        "8c24ccf35998bd73317aa0801f6e6cbd865514baf55f246a48a8e890d1abc3d1",
        30891,
    ),
    (
        "LGPL-2.0",
        "f1b02b1f545e6e367fd460efb7fe5baf21905be75713d20ab70a7107c479d388",
        24072,
    ),
    (
        "LGPL-2.0",
        "bd3c152041f11104d95054a0f80ad410904a33c9c7fd2170dc4f5cc1315d9656",
        22219,
    ),
    (
        "LGPL-2.1",
        "dbd767c49e01f65368c897566b432546d3107760701aad01c53805761017d7b5",
        25157,
    ),
    (
        "LGPL-2.1",
        "171ad9f995886868ec0371bfba5e6f389510a6a28bdf2458f7c2fecab923a83f",
        23305,
    ),
    (
        "LGPL-3.0",
        "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
        7065,
    ),
    (
        "MPL-1.1",
        "c05b8249afa3d188a718df35eafad3ca25b6c3c02b3397a9de3a9a0c12029b95",
        22406,
    ),
    (
        "MPL-2.0",
        "4074582e336aeac91d2b04e03a142feabd6443bbdcea95252932ec1a657ebc4e",
        14300,
    ),
)

# Licence aliases used in titles and notices, keyed by SPDX identifier.
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("Simplified BSD License",),
    "BSD-3-Clause": ("New BSD License",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": (),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("The MIT License (MIT)",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
}

NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
NOTICE_VERBS = ("licensed", "released", "distributed", "available")
NOTICE_ARTICLES = ("", "the", "a", "the terms of the")


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in short licences, headers and notices, with one ``(license, text)`` row per variant."""
    rows = [(license_id, text) for license_id, texts in TEXTS.items() for text in texts]
    rows += [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in NAMES | TEXTS
    ]
    for license_id, aliases in NAMES.items():
        for title in (license_id, f"{license_id} License", *aliases):
            rows += [
                (license_id, f"{title}\n{text}") for text in TEXTS.get(license_id, ())
            ]
            rows += [
                (license_id, f"{subject} {verb} under {article} {title}.")
                for subject in NOTICE_SUBJECTS
                for verb in NOTICE_VERBS
                for article in NOTICE_ARTICLES
            ]
    return spark.createDataFrame(pa.table(list(zip(*rows)), ["license", "text"]))


def known_digests(spark: SparkSession) -> DataFrame:
    """Return the ``license``, binary ``digest`` and ``length`` of each built-in long licence variant."""
    rows = [
        (license_id, bytes.fromhex(digest), length)
        for license_id, digest, length in DIGESTS
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["license", "digest", "length"])
    )


def licenses_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``<license>.txt`` file in ``folder`` as a ``(license, text)`` row."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    # Spark URI-encodes the file name but leaves "+" literal, so escape it or url_decode would turn it into a space.
    file_name_sql = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return files.selectExpr(
        f"regexp_replace({file_name_sql}, '[.]txt$', '') AS license", "value AS text"
    )
