"""Licence lookup: whole texts are brought to a canonical wording, digested, and
joined with the digests of known licences and notices."""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One-line notices by licence. A notice counts when a whole line says just this.
NOTICES: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
)

# Licences by the names that notices use for them.
NAMES: tuple[tuple[str, str], ...] = (
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", 'Apache License, Version 2.0 (the "License")'),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    *((f"{short}-{n}.0", f"GNU {name}General Public License{form}{n}") for short, name, n in (("GPL", "", 2), ("GPL", "", 3), ("LGPL", "Lesser ", 3)) for form in (", version ", " version ", " v")),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    *((f"CC-{kind}-4.0", f"CC {kind} 4.0") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    ("CC0-1.0", "CC0 1.0"),
)
SUBJECTS = ("", *(f"This {thing} is " for thing in ("work", "project", "program", "software", "library", "file", "code")))
VERBS = ("licensed under", "released under", "distributed under", "available under")

# The headers that licences ask for at the top of a file.
GNU_HEADER = """This {thing} is free software; you can redistribute it and/or modify it under the terms of the GNU {name}General Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This {thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name}General Public License for more details.
You should have received a copy of the GNU {name}General Public License along with this {thing}. If not, see <https://www.gnu.org/licenses/>."""
HEADERS: tuple[tuple[str, str], ...] = (
    *(
        (license_id, GNU_HEADER.format(thing=thing, name=name, version=version))
        for license_id, name, version in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"))
        for thing in ("program", "library")
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions
and limitations under the License.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public"),
)

# Spellings that mean the same in a licence, as (written, canonical). Both begin
# with the same three letters of a word, which find_licenses relies on.
EQUIVALENT_SPELLINGS: tuple[tuple[str, str], ...] = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sublicence", "sublicense"),
    ("sub license", "sublicense"),
    ("acknowledgement", "acknowledgment"),
    ("analogue", "analog"),
    ("favour", "favor"),
    ("fulfil", "fulfill"),
    ("merchantibility", "merchantability"),
    ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"),
    ("organisation", "organization"),
    ("copyright owner", "copyright holder"),
    ("per cent", "percent"),
    ("https", "http"),
)

# The part of a line that names the holder, up to a notice on the same line; wrapped sentences about "copyright notices" stay.
_NOTICE = r"\b(?:(?:licen[sc]ed|released|distributed|available) under|this [a-z]+ (?:is|code)|permission is|redistribution and|spdx-license)\b"
COPYRIGHT_LINE = rf"(?im)^[ \t#*/;-]*(copyright[ \t]*(\(c\)|©|<|\d{{4}})|\(c\)|©|all rights reserved)(?:(?!{_NOTICE})[^\n])*+"


def canonical(text: Column) -> Column:
    """Lower case without copyright lines, punctuation and spelling variants."""
    out = F.regexp_replace(text, COPYRIGHT_LINE, " ")
    out = F.trim(F.regexp_replace(F.lower(out), r"[^\p{L}\p{N}]+", " "))
    for written, same in EQUIVALENT_SPELLINGS:
        out = F.regexp_replace(out, rf"\b{written}\b", same)
    return out


def known_licenses() -> list[tuple[str, str]]:
    """(license_id, text) of the packaged licences, their headers and the one-line notices."""
    folder = resources.files(__package__) / "licenses"
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    notices = [(license_id, f"{subject}{verb} {the}{name}") for license_id, name in NAMES for subject in SUBJECTS for verb in VERBS for the in ("", "the ")]
    tags = [(license_id, f"SPDX-License-Identifier: {license_id}{end}") for license_id in sorted({k for k, _ in (*texts, *NAMES)}) for end in ("", "-only", "-or-later")]
    return sorted(texts) + list(NOTICES) + list(HEADERS) + notices + tags


def _start(text: Column) -> Column:
    """The first three letters of the first word outside copyright lines."""
    body = F.regexp_replace(text, COPYRIGHT_LINE, " ")
    return F.lower(F.regexp_extract(body, r"^[^\p{L}\p{N}]*([\p{L}\p{N}]{1,3})", 1))


def find_licenses(docs: DataFrame, known: Sequence[tuple[str, str]], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that are a known licence as a whole, or have a line that is one.

    Returns doc_id, scope ('document' or 'line'), line_no (from 1; 0 for a
    whole document) and license_id, one row per match and input row. ``known``
    is a catalogue written by hand, so its digests are few and are broadcast.
    Null, blank and unmatched texts give no row, as does a text made of
    copyright lines and punctuation only. Only texts that begin like a known
    one are digested; no other could match.
    """
    catalogue = docs.sparkSession.createDataFrame(list(known), "license_id string, text string")
    digests = (
        catalogue.select("license_id", canonical(F.col("text")).alias("body"))
        .filter("body != ''")
        .groupBy(F.sha2("body", 256).alias("digest"))
        .agg(F.min("license_id").alias("license_id"))
    )
    starts = [row.start for row in catalogue.select(_start(F.col("text")).alias("start")).distinct().collect() if row.start]
    lines = F.split("text", "\n")
    texts = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).filter("text is not null")
    # a text of one line is looked up once, as a whole document
    units = F.when(F.size(lines) > 1, F.concat(F.array("text"), lines)).otherwise(F.array("text"))
    return (
        texts.select("doc_id", F.posexplode(units).alias("line_no", "unit"))
        .withColumn("digest", F.when(_start(F.col("unit")).isin(starts), F.sha2(canonical(F.col("unit")), 256)))
        .join(F.broadcast(digests), "digest")
        .select("doc_id", F.when(F.col("line_no") == 0, "document").otherwise("line").alias("scope"), "line_no", "license_id")
    )
