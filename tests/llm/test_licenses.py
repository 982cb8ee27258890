"""Standard license headers and texts are recognised however their lines are wrapped."""

from __future__ import annotations

from pathlib import Path
from textwrap import fill, indent

import pytest

from loanlake.llm.licenses import find_licenses

APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
GNU = """This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as
published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."""
BSD = """Copyright (c) 2020, The Authors. All rights reserved. Redistribution and use in source and binary forms, with or
without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution."""
NAMES = """ 3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

HEADERS = [
    (APACHE, ["Apache-2.0"]), (MIT, ["MIT"]), (ISC, ["ISC"]), (MPL, ["MPL-2.0"]), (BSD, ["BSD-2-Clause"]),
    (BSD + NAMES, ["BSD-3-Clause"]),
    (GNU.format(";", "General Public License", ";", "2"), ["GPL-2.0"]),
    (GNU.format(":", "General Public License", ",", "3"), ["GPL-3.0"]),
    (GNU.format(";", "Lesser General Public License", ";", "2.1"), ["LGPL-2.1"]),
    (GNU.format(":", "Affero General Public License", ",", "3"), ["AGPL-3.0"]),
    ("This project is licensed under the MIT License - see the LICENSE.md file for details.", ["MIT"]),
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
    ("Copyright 2020 Example. All rights reserved.", ["proprietary"]),
    ("We were licensed under the old rules. The MIT people reserved all rights.", []),
]
FULL_TEXTS = {"Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0",
              "LGPL-2": "LGPL-2.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0"}


def licenses_of(spark, texts: list[str]) -> list[list[str]]:
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [row.licenses for row in sorted(rows, key=lambda row: row.doc_id)]


def test_standard_headers_in_any_wrapping(spark):
    for width, prefix in ((10_000, ""), (76, " * "), (50, "# ")):
        texts = [indent(fill(text, width), prefix) for text, _ in HEADERS]
        assert licenses_of(spark, texts) == [wanted for _, wanted in HEADERS]


def test_full_texts(spark):
    folder = Path("/usr/share/common-licenses")
    present = [name for name in FULL_TEXTS if (folder / name).exists()]
    if not present:
        pytest.skip("no license texts on this system")
    found = licenses_of(spark, [(folder / name).read_text() for name in present])
    assert dict(zip(present, found)) == {name: [FULL_TEXTS[name]] for name in present}
