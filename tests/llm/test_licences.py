from importlib import resources

from curbtrace.llm.licences import Notices, file_licences

GNU_HEADER = """/* This file is part of Foo.
 *
 * Foo is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {name} as published by
 * the Free Software Foundation, either version {version} of the License, or
 * (at your option) any later version.
 *
 * Foo is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {name} for more details.
 *
 * You should have received a copy of the GNU {name}
 * along with Foo.  If not, see <http://www.gnu.org/licenses/>.
 */
int main() { return 0; }
"""


def test_own_notice_or_nearest_folder(spark):
    rows = [
        (1, "repo/LICENSE", "Some title\nReleased under the MIT License.\n"),
        (2, "repo/src/a.py", "plain text without any notice"),
        (3, "repo/src/b.py", "code; Licensed under the Apache License, Version 2.0. more code"),
        (4, "repo/vendor/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        (5, "repo/vendor/deep/er/c.c", None),
        (6, "other/d.py", "the licence of a driver is not a notice of this kind at all"),
        (7, None, "Licensed under CC BY-NC 4.0."),
        (8, "repo/vendored/e.c", ""),
        (9, "top.txt", "x" * 50_000),
    ]
    files = spark.createDataFrame([(*r, "x") for r in rows], "id long, path string, text string, folder string")
    got = {r.id: (r.licence, r.inherited_from) for r in file_licences(files).collect()}
    assert got == {
        1: ("MIT", None), 2: ("MIT", "/repo"), 3: ("Apache-2.0", None), 4: ("GPL-3.0", None), 5: ("GPL-3.0", "/repo/vendor"),
        6: (None, None), 7: ("CC-BY-NC-4.0", None), 8: ("MIT", "/repo"), 9: (None, None),
    }


def test_no_files(spark):
    assert file_licences(spark.createDataFrame([], "id long, path string, text string")).count() == 0


def test_usual_headers():
    notices = Notices()
    gnu = lambda name, version: notices.notice(GNU_HEADER.replace("{name}", name).replace("{version}", version))[0]
    assert gnu("General Public License", "3") == "GPL-3.0" and gnu("General Public License", "2") == "GPL-2.0"
    assert gnu("Lesser General Public License", "2.1") == "LGPL-2.1" and gnu("Affero General Public License", "3") == "AGPL-3.0"
    assert notices.notice("# SPDX-License-Identifier: Apache-2.0\nimport os\n") == ("Apache-2.0", 1.0)
    assert notices.notice("// SPDX-License-Identifier: GPL-2.0-or-later OR MIT\n") == ("GPL-2.0 OR MIT", 1.0)


def test_reserved_rights_count_only_without_a_licence():
    notices = Notices()
    reserved = "# Copyright 2020 Foo. All rights reserved.\n"
    assert notices.notice(reserved)[0] == "proprietary"
    assert notices.notice(f"{reserved}\n# Licensed under the Apache License, Version 2.0.\n")[0] == "Apache-2.0"
    assert notices.notice(f"{reserved}# Use of this source code is governed by a BSD-style\n# license that can be found in the LICENSE file.\n")[0] == "BSD-3-Clause"


def test_full_texts_as_files_and_comments():
    notices = Notices()
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in resources.files("curbtrace.llm").joinpath("notices").iterdir()}
    assert len(texts) > 20
    for licence, text in texts.items():
        comment = "".join(f"# {line}\n" for line in text.split("\n"))
        assert notices.notice(text)[0] == notices.notice(f"{comment}import os\n" + "value = compute(1)\n" * 50)[0] == licence
