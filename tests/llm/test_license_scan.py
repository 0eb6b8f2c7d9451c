"""Licence notices are found with their family, and ordinary lines are not."""

from __future__ import annotations

import re
import textwrap

from tideload.llm.license_scan import document_licenses, find_licenses, fit
from tideload.tables import read_table

NOTICES = {"MIT": r"MIT License", "Apache": r"Apache License", "GPL": r"GNU General Public License", "Creative Commons": r"CC BY"}


def test_given_documents(spark, data_dir):
    found = {(r["doc_id"], r["line"], r["family"]) for r in document_licenses(spark, data_dir).where("confirmed").collect()}
    expected = {(r["doc_id"], i, family) for r in read_table(spark, data_dir, "documents").collect() for i, line in enumerate((r["text"] or "").split("\n"))
                for family, notice in NOTICES.items() if re.search(notice, line)}
    assert len(found & expected) >= 0.95 * len(expected) and len(found - expected) <= 0.02 * len(expected)


def test_odd_rows(spark, data_dir):
    model = fit(read_table(spark, data_dir, "documents"))
    rows = [(1, None), (2, ""), (3, "\n\nReleased under the MIT License.\n"), (3, "\n\nReleased under the MIT License.\n"), (4, "the terms of the and")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS line")
    assert [(r["doc"]["doc_id"], r["line"], r["family"]) for r in find_licenses(docs, model).collect()] == [(3, 2, "MIT")] * 2
    assert find_licenses(docs, fit(docs.limit(0))).where("confirmed").count() >= 2


def test_wrapped_notices_of_every_family(spark, data_dir):
    """File headers as they stand in source code, wrapped and behind comment signs."""
    headers = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\")",
        "Apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "GPL": "This file is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3",
        "LGPL": "The package is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "AGPL": "The server is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice appears",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "Boost": "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)",
        "CC0": "To the public domain this work is dedicated under the CC0 1.0 Public Domain Dedication",
        "MPL": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
    }
    rows = [(k, "/*\n * Copyright the authors\n *\n" + textwrap.fill(t, 70, initial_indent=" * ", subsequent_indent=" * ") + "\n */\nint main;") for k, t in headers.items()]
    rows = [r for row in rows for r in (row, ("other", "no line end after these words of another text"))]
    found = find_licenses(spark.createDataFrame(rows, "doc_id string, text string").coalesce(1), fit(read_table(spark, data_dir, "documents")))
    got = {(r["doc"]["doc_id"], r["line"], r["family"]) for r in found.where("confirmed").collect()}
    assert {(k, 3, k) for k in headers} <= got and all(k == family for k, _, family in got)
