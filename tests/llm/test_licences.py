"""Licence notices planted in texts, and texts without one."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gavel.llm.licences import LicenceModel


def test_families_and_ordinary_text(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = LicenceModel.train(docs)
    # Made-up texts around common notices, some in wordings the model was not shown.
    texts = {
        "Some text.\nThis software is released under the MIT License.\nmore": (1, "MIT"), "We provide it under the Apache License, Version 2.0!": (0, "Apache-2.0"),
        "a\nb\nlicensed under the gnu general public license, version 3": (2, "GPL"), "Photos: CC BY-NC 4.0.": (0, "CC-BY-NC"),
        "The general public met under the bridge.": None, "": None, "She works at the institute and has a license to drive": None}
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string").select("text", model.notices(F.col("text")).alias("n")).collect()
    for row in rows:
        expected = texts.get(row["text"])
        assert [(n["line"], n["family"]) for n in row["n"]] == ([expected] if expected else []), row
    named = F.expr("text RLIKE '(?m)^(Licensed|Released|This work is licensed) under '")
    right = docs.groupBy(named).agg(F.avg((F.size(model.notices(F.col("text"))) > 0).cast("int"))).collect()
    assert {r[0]: r[1] for r in right} == {True: 1.0, False: 0.0}


def test_paragraphs_and_broken_names(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = LicenceModel.train(docs)
    # Made-up files around the usual texts of licences that do not give their names.
    texts = {
        "Copyright 2020 A. Nobody\n\nPermission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated documentation files, to deal\nin the Software without restriction, including the rights to use, copy,\nmodify, merge, publish, distribute, sublicense, and/or sell copies": (2, "MIT"),
        "x = 1\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:": (2, "BSD"),
        "All of this is released under the MIT\nLicense.": (0, "MIT"),
        "Unlicense": (0, "Unlicense"),
        "Permission to enter was granted\nto any person with a copy of the key.": None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", model.notices(F.col("text")).alias("n")).collect()
    assert {r["text"]: [(n["line"], n["family"]) for n in r["n"]] for r in rows} == {t: [e] if e else [] for t, e in texts.items()}
