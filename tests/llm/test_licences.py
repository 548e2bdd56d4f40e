"""Licence notices on small, made-up texts and on the sample tables."""

import re

from paddock.llm import licences
from tests.conftest import sf_dir

TEXTS = {
    1: "Some prose first.\nReleased under the MIT License.",
    2: "This project is licensed under the Apache License, Version 2.0 (see below).",
    3: "licensed under cc by-nc 4.0",
    4: "Licensed under CC BY-SA 4.0.\n\nLicensed under CC BY 4.0.",
    5: "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    6: "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
    7: "You need a license to drive in the state of Washington.\nThe terms of the general public are not in the library.",
    8: "",
    9: None,
    10: "the of " * 60_000 + "\nThis work is licensed under the GNU General Public License, version 3.",
}
WANT = {(1, 1, "mit"), (2, 0, "apache"), (3, 0, "cc-by-nc"), (4, 0, "cc-by-sa"), (4, 2, "cc-by"), (5, 0, "lgpl"), (6, 0, "bsd"), (10, 1, "gpl")}


def test_notices_and_odd_rows(spark):
    rows = [(k, t, "x") for k, t in TEXTS.items()]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, family string")
    model = licences.fit_licences(docs)
    assert {(r.doc_id, r.paragraph, r.family) for r in licences.licence_notices(docs, model).collect()} == WANT
    assert licences.licence_notices(docs.limit(0), licences.fit_licences(docs.limit(0))).count() == 0


def test_notices_wrapped_over_lines(spark):
    header = """# Copyright of the authors of {0}
#
# {0} is part of the tools.
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {1}General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    kinds = {1: ("gpl", ""), 2: ("lgpl", "Lesser "), 3: ("agpl", "Affero ")}
    texts = {k: header.format("x", name) for k, (_, name) in kinds.items()}
    texts[4] = texts[1] + "\n" + texts[1] + "\nReleased under the MIT License"
    texts[5] = "This program is free software: you can redistribute\n\nit and/or modify it under the terms of the GNU"
    texts[6] = texts[3].replace("# ", "").replace(" ", "\n")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {(r.doc_id, r.paragraph, r.family) for r in licences.licence_notices(docs, licences.fit_licences(docs)).collect()}
    assert {x for x in got if x[0] < 6} == {*((k, 3, f) for k, (f, _) in kinds.items()), (4, 3, "gpl"), (4, 10, "gpl"), (4, 14, "mit")}
    assert [f for k, _, f in got if k == 6] == ["agpl"]


def test_short_grants_titles_and_mentions(spark):
    granted = {
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "gpl",
        "SPDX-License-Identifier: Apache-2.0": "apache",
        "The tools are licensed under the GPL.": "gpl",
        "Released under the Apache License 2.0": "apache",
        "Distributed under the BSD license": "bsd",
        "MIT License": "mit",
        "                    GNU GENERAL PUBLIC LICENSE": "gpl",
        "GNU Lesser General Public License": "lgpl",
    }
    mentions = [
        "SPDX-License-Identifier: Zlib",
        "Many people prefer the MIT License to longer ones.",
        "The GNU General Public License was first published in 1989.",
        "The book was released under the name of the author's mother.",
        "under the",
    ]
    texts = [*granted, *mentions]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {texts[r.doc_id]: r.family for r in licences.licence_notices(docs, licences.fit_licences(docs)).collect()}
    assert got == granted


def test_notices_in_sample_documents(spark):
    patterns = {"mit": "MIT License", "apache": "Apache License, V", "cc-by-nc": "CC BY-NC 4", "gpl": "GNU General Public License, v"}
    want = set()
    for r in spark.read.parquet(f"{sf_dir('0.1')}/documents.parquet").where("text is not null").select("doc_id", "text").collect():
        want |= {(r.doc_id, i, f) for i, line in enumerate(r.text.split("\n")) for f, p in patterns.items() if re.search(p, line, re.I) and len(line) < 200}
    got = {(r.doc_id, r.paragraph, r.family) for r in licences.run_document_licences(spark, sf_dir("0.1")).collect()}
    assert len(want & got) >= 0.98 * len(want) and len(got - want) <= 0.02 * len(want)
