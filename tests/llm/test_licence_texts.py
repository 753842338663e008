"""Licence statements as they stand in files."""

from __future__ import annotations

from shopseg.llm import licenses


def labels(spark, texts):
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r["labels"] for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_wrapped_statements(spark):
    texts = [
        "under the Mozilla Public\nLicense", "/* Mozilla Public   *\n *  License, v. 2.0 */", "# the Apache License,\n# Version 2.0", "-- All rights\n--reserved",
        "the Creative\n// Commons\n//\n// Attribution 4.0",
    ]
    assert labels(spark, texts) == ["mpl", "mpl-2.0", "apache,apache-2.0", "proprietary", "cc-by"]


def test_spdx_identifiers(spark):
    names = ["MIT", "Apache-2.0", "BSD-3-Clause", "MPL-2.0", "ISC", "GPL-2.0-only", "LGPL-2.1-or-later", "CC-BY-SA-4.0"]
    expected = ["mit", "apache-2.0", "bsd-3-clause", "mpl-2.0", "isc", "gpl-2.0", "lgpl-2.1", "cc-by-sa"]
    found = labels(spark, [f"// SPDX-License-Identifier: {n}\nint x;" for n in names] + ["# SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC", "SPDX is no MIT"])
    assert [f.removeprefix("cc-by,") for f in found] == [*expected, "apache-2.0,isc,mit", ""]


def test_licence_texts_without_a_name(spark):
    texts = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above",
        "you can redistribute it and/or modify\nit under the terms of the GNU Lesser General Public License as published by\nthe Free Software Foundation; either version 3 of the License",
    ]
    assert labels(spark, texts) == ["mit", "bsd", "isc", "lgpl-3.0"]
