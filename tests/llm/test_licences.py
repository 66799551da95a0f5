from __future__ import annotations

from linewise.llm import licences
from tests.llm.conftest import ODD

MIT = """Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD3 = BSD2 + """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
   or promote products derived from this software without specific prior written permission.
"""
GPL3 = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""
GPL2 = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
"""
GNU = """This {what} is free software; you can redistribute it and/or
modify it under the terms of the GNU {name} General Public
License as published by the Free Software Foundation{version}
"""
LATER = "; either\nversion {} of the License, or (at your option) any later version."
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted{condition}.
"""
CONDITION = ", provided that the above\ncopyright notice and this permission notice appear in all copies"
ADVERTISING = """3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
     This product includes software developed by the University.
"""
MPL2 = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""
MPL1 = """The contents of this file are subject to the Mozilla Public License
Version 1.1 (the "License"); you may not use this file except in
compliance with the License.
"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software.
"""
ZLIB = """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:
"""
CC0 = """To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby
overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of
Affirmer's Copyright and Related Rights.
"""
EPL = """This program and the accompanying materials are made available under the
terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/
"""
CREATIVE_COMMONS = [
    ("Attribution", "CC-BY-4.0"),
    ("Attribution-ShareAlike", "CC-BY-SA-4.0"),
    ("Attribution-NonCommercial", "CC-BY-NC-4.0"),
    ("Attribution-NoDerivatives", "CC-BY-ND-4.0"),
    ("Attribution-NonCommercial-ShareAlike", "CC-BY-NC-SA-4.0"),
    ("Attribution-NonCommercial-NoDerivatives", "CC-BY-NC-ND-4.0"),
]
SHORT = [
    ("ISC License", "ISC"),
    ("Unlicense", "Unlicense"),
    ("zlib License", "Zlib"),
    ("BSD 2-Clause License", "BSD-2-Clause"),
    ("BSD 3-Clause License", "BSD-3-Clause"),
    ("GNU Affero General Public License v3.0", "AGPL-3.0-only"),
]
CASES = [
    (APACHE, ["Apache-2.0"]),
    (BSD2 + ADVERTISING + BSD3[len(BSD2) :].replace("3.", "4."), ["BSD-4-Clause"]),
    (GNU.format(what="library", name="Lesser", version=LATER.format("2.1")), ["LGPL-2.1-or-later"]),
    (GNU.format(what="library", name="Library", version=LATER.format("2")), ["LGPL-2.0-or-later"]),
    (GPL3.replace("GNU General", "GNU Lesser General"), ["LGPL-3.0-or-later"]),
    (GPL3.replace("GNU General", "GNU Affero General"), ["AGPL-3.0-or-later"]),
    (GNU.format(what="program", name="", version="; version 2\nof the License."), ["GPL-2.0-only"]),
    (GNU.format(what="program", name="", version=", version 3."), ["GPL-3.0-only"]),
    (GNU.format(what="program", name="", version=".").replace("License as", "License version 2 as"), ["GPL-2.0-only"]),
    (GNU.format(what="library", name="Lesser", version="; version 2.1 of the License."), ["LGPL-2.1-only"]),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nCopyright (C) 2007", ["LGPL-3.0-only"]),
    ("Licensed under the GNU General Public License v3.0 or later.", ["GPL-3.0-or-later"]),
    (ISC.format(condition=CONDITION), ["ISC"]),
    (ISC.format(condition=""), ["0BSD"]),
    (MPL2, ["MPL-2.0"]),
    (MPL1, ["MPL-1.1"]),
    (EPL, ["EPL-2.0"]),
    (UNLICENSE, ["Unlicense"]),
    (ZLIB, ["Zlib"]),
    (CC0, ["CC0-1.0"]),
    ("To the extent possible under law, J. Doe has waived all copyright and related or neighboring rights to Maps.", ["CC0-1.0"]),
    ("Distributed under the Boost Software License, Version 1.0. (See accompanying file)", ["BSL-1.0"]),
    *((f"This work is licensed under a Creative Commons {words} 4.0 International License.", [name]) for words, name in CREATIVE_COMMONS),
    *((f"This project is licensed under the {words}.", [name]) for words, name in SHORT),
    ("Released under CC0 1.0.", ["CC0-1.0"]),
    ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
    ("/* SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note) OR BSD-3-Clause */\nint x;", ["BSD-3-Clause", "GPL-2.0-only"]),
    ("# SPDX-License-Identifier: LGPL-2.1+\n# Released under the MIT License.", ["LGPL-2.1-or-later", "MIT"]),
    ("SPDX-License-Identifier: Artistic-2.0. SPDX-License-Identifier: NONE", ["Artistic-2.0"]),
    (GPL3, ["GPL-3.0-or-later"]),
    (GPL2, ["GPL-2.0-or-later"]),
    (MIT, ["MIT"]),
    (BSD2, ["BSD-2-Clause"]),
    (BSD3, ["BSD-3-Clause"]),
    (BSD3 + "\n" + MIT, ["BSD-3-Clause", "MIT"]),
    (BSD3.replace("the copyright holder", "Google Inc."), ["BSD-3-Clause"]),
    (BSD3.replace("the copyright holder", "the University"), ["BSD-3-Clause"]),
    (BSD3.replace("the copyright holder", "J. Doe & Sons, Ltd. (Example)"), ["BSD-3-Clause"]),
    ("A title without a stop\nReleased under the MIT License.\nMore text", ["MIT"]),
    ("Text. Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
    ("We discussed the MIT License and other licenses at length.", []),
    ("The above copyright notice and this permission notice shall be included in all copies.", []),
]


def test_texts_and_notices(spark, documents, stored):
    texts = [t for t, _ in CASES] + ODD
    rows = licences.document_licences(spark, stored(documents=documents(texts))).collect()
    assert {r["doc_id"]: r["licences"] for r in rows} == dict(enumerate([want for _, want in CASES] + [[]] * len(ODD)))


def test_order_of_sentences_matters(spark, documents, stored):
    grant, keep = MIT.split("\n\n")[1:3]
    rows = licences.document_licences(spark, stored(documents=documents([f"{keep}\n\n{grant}"]))).collect()
    assert rows[0]["sentence_ids"] == ["mit-keep-notice", "mit-grant"]
    assert rows[0]["licences"] == []


def test_empty_table(spark, documents, stored):
    assert licences.document_licences(spark, stored(documents=documents([]))).count() == 0
