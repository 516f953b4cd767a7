"""Recognise licences from the sentences of a text.

Texts are cut into sentences, which are normalised and looked up among known licence sentences.
The identifiers found in a text, in order, are matched against ordered rules: a rule fits where
its identifiers follow one another, and takes them away from later rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.tables import read_table

# Names that follow "licensed under", in normal form, and the licence they stand for.
NAMES = {
    "MIT": ["mit license", "mit licence", "mit"],
    "Apache-2.0": ["apache license 2.0", "apache 2.0 license", "apache-2.0 license", "apache-2.0"],
    "BSD-2-Clause": ["bsd 2-clause license", "2-clause bsd license", "simplified bsd license", "bsd-2-clause license"],
    "BSD-3-Clause": ["bsd 3-clause license", "3-clause bsd license", "new bsd license", "bsd-3-clause license"],
    "ISC": ["isc license"],
    "MPL-2.0": ["mozilla public license 2.0", "mozilla public license, version 2.0", "mpl 2.0", "mpl-2.0"],
    "GPL-2.0-only": ["gnu general public license, version 2", "gnu general public license v2.0", "gplv2", "gpl-2.0"],
    "GPL-3.0-only": ["gnu general public license, version 3", "gnu general public license v3.0", "gplv3", "gpl-3.0"],
    "LGPL-2.1-only": ["gnu lesser general public license, version 2.1", "lgplv2.1", "lgpl-2.1"],
    "LGPL-3.0-only": ["gnu lesser general public license, version 3", "lgplv3", "lgpl-3.0"],
    "CC-BY-NC-4.0": ["cc by-nc 4.0", "creative commons attribution-noncommercial 4.0 international license"],
    "CC-BY-SA-4.0": ["cc by-sa 4.0", "creative commons attribution-sharealike 4.0 international license"],
    "CC-BY-4.0": ["cc by 4.0", "creative commons attribution 4.0 international license"],
    "CC0-1.0": ["cc0 1.0", "cc0", "cc0 1.0 universal"],
}
# Names whose identifier differs from "<licence>-ref" in small letters.
REFERENCES = {"MIT": "mit-ref", "GPL-3.0-only": "gpl-3-ref", "CC-BY-NC-4.0": "cc-by-nc-4", "CC-BY-4.0": "cc-by-4",
              "Apache-2.0": "apache-2-ref"}
_gpl = "you can redistribute it and/or modify it under the terms of the gnu {}general public license as published by the free software foundation"
_later = "either version {} of the license, or (at your option) any later version"
# Known sentences in normal form: see ``normal``.
SENTENCES = {
    **{REFERENCES.get(k, f"{k.lower()}-ref"): [f"licensed under {n}" for n in names] for k, names in NAMES.items()},
    "apache-comply": ["you may not use this file except in compliance with the license"],
    "apache-copy": ["you may obtain a copy of the license at http://www.apache.org/licenses/license-2.0",
                    "you may obtain a copy of the license at https://www.apache.org/licenses/license-2.0"],
    "mit-grant": ["permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the software), to deal in the software without restriction, including without "
                  "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
                  "software, and to permit persons to whom the software is furnished to do so, subject to the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the software"],
    "isc-grant": ["permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                  "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "bsd-use": ["redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                "following conditions are met"],
    "bsd-endorse": ["neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                    "products derived from this software without specific prior written permission"],
    # The sentence ends at the mark of "v. 2.0".
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license, v"],
    "gpl-3-or-later": [f"this program is free software: {_gpl.format('')}, {_later.format(3)}"],
    "lgpl-3-or-later": [f"this {x} is free software: {_gpl.format('lesser ')}, {_later.format(3)}" for x in ("program", "library")],
    "gpl-grant": [_gpl.format("")],
    "lgpl-grant": [_gpl.format("lesser ")],
    "later-2": [_later.format(2)],
    "later-2.1": [_later.format(2.1)],
    "later-3": [_later.format(3)],
    "reserved": ["all rights reserved"],
}
SENTENCES["apache-2-ref"] += ["licensed under apache license, version 2.0", "licensed under apache license, version 2.0 (the license)"]
# Licence and the identifiers that show it, most specific first.
RULES = [
    ("Apache-2.0", ["apache-2-ref", "apache-comply", "apache-copy"]),
    ("Apache-2.0", ["apache-2-ref", "apache-comply"]),
    ("GPL-3.0-or-later", ["gpl-3-or-later"]),
    ("GPL-3.0-or-later", ["gpl-grant", "later-3"]),
    ("GPL-2.0-or-later", ["gpl-grant", "later-2"]),
    ("LGPL-3.0-or-later", ["lgpl-3-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-grant", "later-2.1"]),
    ("BSD-3-Clause", ["reserved", "bsd-use", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-use", "bsd-endorse"]),
    ("BSD-2-Clause", ["reserved", "bsd-use"]),
    ("BSD-2-Clause", ["bsd-use"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-2"]),
    *[(k, [REFERENCES.get(k, f"{k.lower()}-ref")]) for k in ("Apache-2.0", "GPL-3.0-only", *[
        k for k in NAMES if k not in ("Apache-2.0", "GPL-3.0-only")])],
    ("All-rights-reserved", ["reserved"]),
]
# Every known sentence holds one of these; texts without them are not cut up.
CLUES = (r"(?i)licen[sc]e|all rights reserved|permission notice|(?:released|distributed|available)\s+under|redistribut|"
         r"permission\s+is\s+hereby|any\s+later\s+version|endorse\s+or\s+promote")
# Ends of sentences: a mark before white space (not inside "2.0"), a colon before a list, a blank line (not before an
# address), or a line that a capital letter follows.
_mark = r"[.!?;][^\w\s]*(?=\s|$)|:(?=\s*\n\s*[0-9(-])|\n\s*\n(?!\s*https?://)"
END, JOINED_END = re.compile(_mark + r"|\n(?=\s*[A-Z])"), re.compile(_mark)
# Comment marks at the start of a line.
COMMENT = re.compile(r"^[ \t]*(?:/\*+|\*+/?|#+|//+|<!--)(?=\s|$)", re.M)
# Ways to say "licensed under", with or without a subject.
UNDER = re.compile(r"^(?:(?:this|the|our) (?:[\w-]+ ){1,4}?(?:is|are) )?(?:licensed|released|distributed|(?:made )?available) under "
                   r"(?:the terms of )?(?:(?:the|an?) )?")


def normal(sentence: str) -> str:
    """Lower case, single spaces, no quotes, no mark at the ends, and one wording for "licensed under"."""
    plain = " ".join(re.sub(r"[\"'“”]", "", sentence).lower().split()).strip(" .!?;:*#/-")
    return UNDER.sub("licensed under ", plain)


def sentences(text: str) -> Iterator[tuple[int, str]]:
    """Place and normal form of each sentence that holds a clue.

    Lines are read both as sentences of their own and as parts of a wrapped sentence.
    """
    clue, given = re.compile(CLUES), set()
    text = COMMENT.sub(lambda m: " " * len(m[0]), text)
    for ends in (END, JOINED_END):
        first = 0
        for last in [m.end() for m in ends.finditer(text)] + [len(text)]:
            if (first, last) not in given and clue.search(text, first, last):
                yield first, normal(text[first:last])
            given.add((first, last))
            first = last


def _explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(doc, place, s) for doc, text in zip(batch["doc_id"], batch["text"]) for place, s in sentences(text)]
        yield pd.DataFrame(rows, columns=["doc_id", "place", "sentence"])


def find_licenses(documents: DataFrame, known: DataFrame, rules: list[tuple[str, list[str]]]) -> DataFrame:
    """doc_id, licenses (in the order of the rules) and sentence_ids (in order of appearance).

    ``documents`` has doc_id and text, ``known`` sentence and sentence_id; other columns are ignored.
    Only documents with a licence give a row; null and empty texts have none, and repeated rows count
    once.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = (documents.select("doc_id", "text").where(F.col("text").rlike(CLUES))
             .mapInPandas(_explode, f"doc_id {kind}, place long, sentence string")
             .join(known, "sentence").select("doc_id", "place", "sentence_id").distinct())
    ids = F.transform(F.array_sort(F.collect_list(F.struct("place", "sentence_id"))), lambda x: x["sentence_id"])
    left, licenses = F.concat(F.lit("|"), F.array_join("sentence_ids", "||"), F.lit("|")), []
    for name, parts in rules:
        pattern = "|" + "||".join(parts) + "|"
        licenses.append(F.when(F.contains(left, F.lit(pattern)), F.lit(name)))
        left = F.replace(left, F.lit(pattern), F.lit("/"))
    return (found.groupBy("doc_id").agg(ids.alias("sentence_ids"))
            .select("doc_id", F.array_distinct(F.array_compact(F.array(*licenses))).alias("licenses"), "sentence_ids")
            .where(F.size("licenses") > 0))


def licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in the documents."""
    known = spark.createDataFrame([(s, k) for k, all_of in SENTENCES.items() for s in all_of],
                                  "sentence string, sentence_id string")
    return find_licenses(read_table(spark, data_dir, "documents"), known, RULES)
