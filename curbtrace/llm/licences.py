"""Find the licence of each file: its own notice, or that of the nearest folder above it.

A licence can be stated by its full text, a file header, a sentence or an SPDX line.  The whole text, its comments, its
paragraphs and its sentences are compared in this order with known notices by the cosine of their TF-IDF weights.
Licence files stand for their folder, and every folder inherits from its nearest ancestor that has a licence.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtrace.llm.frames import map_arrow, saved

#: Cosine from which on a passage counts as a notice.
SIMILAR = 0.6

#: Names by which sentences refer to each licence, by SPDX identifier.
NAMES = {
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD license", "0BSD license"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "two-clause BSD license"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "three-clause BSD license", "BSD-style license that can be found in the LICENSE file", "BSD license"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Zlib": ["zlib License"],
    "NCSA": ["University of Illinois/NCSA Open Source License"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Artistic-1.0": ["Artistic License 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License v. 2.0"],
    "CDDL-1.0": ["Common Development and Distribution License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero v1.0 Universal license"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL"],
}
#: The licences of the GNU project: short name, name and versions.
GNU = (
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")),
)
#: The Creative Commons licences.
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
STATEMENTS = ("Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.", "Distributed under the terms of the {}.", "License: {}", "{}")

#: Usual file headers and opening passages.
HEADERS = (
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""),
    ("Apache-2.0", """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.  See the NOTICE file distributed with this work for additional information regarding copyright ownership.
The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License."""),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-1.0", "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
#: Part of a GNU header that names the licence, and the rest of it.
GNU_TERMS = "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, {version}."
GNU_REST = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the {name} for more details.
You should have received a copy of the {name} along with this program.  If not, see <https://www.gnu.org/licenses/>."""
#: Section 13 of the AGPL, whose other sections are those of the GPL.
REMOTE_USE = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge, through some standard or customary means of facilitating copying of software.
"""

#: Claims of rights that count only where no licence is stated.
RESERVED = (("proprietary", "All rights reserved."),)
#: Every notice has one of these words; other passages aren't compared.
SPEAKS = re.compile("licen[cs]e|permission|permitted|rights reserved|public domain|all copyright|wtfpl|redistribute", re.IGNORECASE)
#: An SPDX line states its licence exactly.
SPDX = re.compile(r"SPDX-License-Identifier:[^\S\n]*(\(?[A-Za-z0-9][\w.+:-]*\)?(?:[^\S\n]+(?:AND|OR|WITH)[^\S\n]+\(*[A-Za-z0-9][\w.+:-]*\)*)*)")
#: Files whose notice holds for their folder.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"

_LINE_COMMENT = re.compile(r"\s*(#|//|;|--|%|\*|dnl\b|rem\b)", re.IGNORECASE)
_LONG_COMMENT = {"/*": "*/", "<!--": "-->", '"""': '"""', "'''": "'''", "{-": "-}", "(*": "*)"}


def _full_texts() -> Iterator[tuple[str, str]]:
    """The full text of each licence."""
    folder = resources.files(__package__).joinpath("notices")
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in folder.iterdir() if file.name.endswith(".txt")}
    yield from texts.items()
    gpl = texts["GPL-3.0"].replace("GNU Affero General", "GNU General").replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    start, end = gpl.index("  13. Use with"), gpl.index("  14. Revised")
    yield "AGPL-3.0", gpl[:start] + REMOTE_USE + gpl[end:]
    # The Creative Commons licences share their text but for the conditions that their names list.
    for short, name in COMMONS.items():
        if short != "BY-SA":
            yield f"CC-{short}-4.0", texts["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", name).replace("ShareAlike", name.partition("-")[2])


def _notices() -> Iterator[tuple[str, str]]:
    """All known notices with their SPDX identifiers."""
    yield from _full_texts()
    yield from HEADERS
    names = {licence: list(found) for licence, found in NAMES.items()}
    for short, name, versions in GNU:
        for v in versions:
            licence = f"{short}-{v if '.' in v else v + '.0'}"
            names.setdefault(licence, []).extend([f"{name}, version {v}", f"{name} v{v}", f"GNU {short} v{v}", f"{short}v{v}", f"{short} version {v}"])
            if short != "GFDL":
                for version in (f"either version {v} of the License, or (at your option) any later version", f"version {v} of the License"):
                    terms = GNU_TERMS.format(name=name, version=version)
                    yield licence, terms
                    yield licence, f"{terms}\n{GNU_REST.format(name=name)}"
    for short, name in COMMONS.items():
        for v in ("2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{short}-{v}"] = [f"CC {short} {v}", f"Creative Commons {name} {v} International License"]
    for licence, found in names.items():
        yield from ((licence, statement.format(name)) for name in found for statement in STATEMENTS if statement != "{}" or SPEAKS.search(name))


def _terms(text: str) -> Counter:
    """Words and pairs of neighbouring words."""
    found = re.findall(r"\w+", text.lower())
    return Counter(found + [f"{a} {b}" for a, b in zip(found, found[1:], strict=False)])


def _comments(text: str) -> Iterator[str]:
    """Comments of several usual languages; neighbouring comment lines are one comment."""
    lines, closing = [], None
    for line in text.split("\n"):
        if closing is None:
            bare = line.lstrip()
            opening = next((mark for mark in _LONG_COMMENT if bare.startswith(mark)), None)
            if opening:
                closing, line = _LONG_COMMENT[opening], bare[len(opening) :]
        if closing is not None:
            lines.append(line)
            if closing in line:
                yield "\n".join(lines)
                lines, closing = [], None
        elif _LINE_COMMENT.match(line):
            lines.append(line)
        elif lines:
            yield "\n".join(lines)
            lines = []
    if lines:
        yield "\n".join(lines)


def _sentences(text: str) -> Iterator[str]:
    """Lines, their sentences, and sentences that go on over several lines."""
    for paragraph in _paragraphs(text):
        for passage in (*paragraph.split("\n"), paragraph):
            if SPEAKS.search(passage):
                yield passage
                yield from re.split(r"(?<=[.!?;])\s+", passage)


def _paragraphs(text: str) -> list[str]:
    """Passages between lines without any word."""
    return re.split(r"\n(?:[^\w\n]*\n)+", text)


class Notices:
    """TF-IDF vectors of the known notices, listed by term."""

    def __init__(self):
        known = [*dict.fromkeys(_notices()), *RESERVED]
        terms = [_terms(text) for _, text in known]
        spread = Counter(term for found in terms for term in found)
        self.rarity = {term: 1 + math.log((1 + len(terms)) / (1 + n)) for term, n in spread.items()}
        self.unknown = 1 + math.log(1 + len(terms))
        self.names = [name for name, _ in known]
        self.weights = defaultdict(list)
        for k, found in enumerate(terms):
            for term, x in self._unit(found).items():
                self.weights[term].append((k, x))

    def _unit(self, terms: Counter) -> dict[str, float]:
        weights = {term: (1 + math.log(n)) * self.rarity.get(term, self.unknown) for term, n in terms.items()}
        size = math.sqrt(sum(x * x for x in weights.values())) or 1.0
        return {term: x / size for term, x in weights.items()}

    def closest(self, passage: str, reserved: bool = False) -> tuple[float, str]:
        """The most similar licence notice, or claim of reserved rights, with its cosine."""
        cosines = defaultdict(float)
        for term, x in self._unit(_terms(passage)).items():
            for k, y in self.weights.get(term, ()):
                cosines[k] += x * y
        first = len(self.names) - len(RESERVED)
        return max(((x, self.names[k]) for k, x in cosines.items() if (k >= first) == reserved), default=(0.0, ""))

    def best(self, passages: Iterable[str], reserved: bool = False) -> tuple[str, float] | None:
        """The best notice among ``passages``, if any is similar enough."""
        found = max((self.closest(x, reserved) for x in dict.fromkeys(passages) if SPEAKS.search(x)), default=(0.0, ""))
        return (found[1], min(found[0], 1.0)) if found[0] >= SIMILAR else None

    def notice(self, text: str) -> tuple[str | None, float | None]:
        """The licence that a text states, with the similarity of its notice.

        An SPDX line counts first.  Larger passages come before their parts, as licences share many sentences.
        """
        if exact := SPDX.search(text):
            # Notices don't tell "only" from "or later" either.
            return re.sub(r"(?<=\d)(-only|-or-later|\+)(?![\w.-])", "", exact[1]), 1.0
        if not SPEAKS.search(text):
            return None, None
        for passages in ([text], _comments(text), _paragraphs(text), _sentences(text)):
            if found := self.best(passages):
                return found
        return self.best(_sentences(text), reserved=True) or (None, None)


def file_licences(files: DataFrame) -> DataFrame:
    """``files`` (id, path, text) as rows (id, path, licence, similarity, inherited_from).

    ``inherited_from`` is the folder whose licence file holds for a file without a notice of its own.  Where a folder
    has several licence files the most similar notice counts, then the last in order of name.  A null text has no
    notice, and a null path no folder; a file without any licence has null there.
    """
    notices = Notices()

    def run(batch: pa.RecordBatch) -> dict:
        found = [notices.notice(t.as_py() or "") for t in batch["text"]]
        return {"id": batch["id"], "path": batch["path"], "licence": [x for x, _ in found], "similarity": [s for _, s in found]}

    rows = files.select("id", F.col("path").cast("string").alias("path"), "text")
    kind = rows.schema["id"].dataType.simpleString()
    rows = saved(map_arrow(rows, run, f"id {kind}, path string, licence string, similarity double"))
    # "/a/b/c.txt" lies in folder "/a/b", whose ancestors are "/a" and "".
    rows = rows.withColumn("folder", F.regexp_replace(F.concat(F.lit("/"), F.regexp_replace("path", "^/+", "")), "/[^/]*$", ""))
    stated = rows.where(F.regexp_like(F.regexp_extract("path", "[^/]*$", 0), F.lit(LICENCE_FILE)) & F.col("licence").isNotNull())
    stated = stated.groupBy(F.col("folder").alias("above")).agg(F.max(F.struct("similarity", "licence")).alias("stated"))
    # Folders, not files, look for their ancestors, so a folder with very many files is joined once.
    parts = F.split("folder", "/")
    above = F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/")))
    folders = rows.select("folder").where("folder is not null").distinct().select("folder", above.alias("above"))
    nearest = folders.join(stated, "above").groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", F.col("stated.licence").alias("licence"))).alias("nearest"))
    inherits = F.col("licence").isNull()
    return rows.join(nearest, "folder", "left").select("id", "path", F.coalesce("licence", "nearest.licence").alias("licence"), "similarity", F.when(inherits, F.col("nearest.above")).alias("inherited_from"))
