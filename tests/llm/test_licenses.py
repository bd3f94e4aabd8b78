"""License texts without the license's name, and notices broken over lines."""

from pyspark.sql import functions as F

from wxforge.llm import licenses


def test_own_wording_and_wrapped_notices(spark):
    mit = """/* Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal */"""
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    rows = [(1, mit, {"mit"}), (2, bsd, {"bsd"}), (3, "subject to the terms of the Mozilla Public\n * License, v. 2.0", {"mpl"}),
            (4, "// GNU General\n// Public License", {"gpl"}), (5, "Permission is hereby granted to enter.", set()), (6, None, set())]
    rows += [(7, mit.replace(" * ", "-- ").replace("/* ", "-- "), {"mit"}), (8, bsd.replace("\n# ", "\n" + " " * 5000), {"bsd"}),
             (9, "-- GNU General\n-- Public License", {"gpl"})]
    rows += [(100 + i, sentence.upper().replace(" ", "\n# "), {label}) for i, (label, _, sentence) in enumerate(licenses.SENTENCES)]
    table = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    got = {r.doc_id: set(r.labels) for r in table.select("doc_id", licenses.detections(F.coalesce("text", F.lit("")))["label"].alias("labels")).collect()}
    assert {doc_id: want - got[doc_id] for doc_id, _, want in rows if want - got[doc_id]} == {}
    assert got[1] == {"mit"} and got[2] == {"bsd"} and got[5] == got[6] == set()


def test_every_name_is_found_without_other_words(spark):
    names = {"MPL-2.0": "mpl", "EPL-2.0": "epl", "BSL-1.0": "boost", "BSD-3-Clause": "bsd", "AGPL-3.0": "agpl", "CDDL-1.0": "cddl", "Expat License": "mit",
             "Common Development and Distribution License": "cddl", "European Union Public Licence": "eupl", "CC BY 4.0": "cc-by",
             "Creative Commons Attribution": "cc-by", "Creative Commons\nAttribution-ShareAlike": "cc-by-sa", "Mozilla - Public - License": "mpl",
             "Lesser General Public License": "lgpl", "wtfpl": "wtfpl", "CC0": "cc0", "ISC - licence": "isc", "a simple example": None}
    table = spark.createDataFrame([(name, f"x\n{name}") for name in names], "name string, text string")
    got = {r.name: set(r.labels) for r in table.select("name", licenses.detections(F.col("text"))["label"].alias("labels")).collect()}
    assert {name: got[name] for name, label in names.items() if (label not in got[name] if label else got[name])} == {}
