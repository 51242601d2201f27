"""Licence detection by sentence rules.

Each sentence of a text is normalised and looked up in a table of known licence
sentences. The identifiers found, in text order, are matched against ordered
rules: a rule names a licence and the run of sentences that states it. Longer
rules come first and use up their sentences, so a full licence text is not also
reported as the short notice inside it. Sentences may be wrapped over several lines,
with comment marks before each. Everything happens within the row.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropgap.llm.common import read_corpus_table

# Licence sentences as published, by identifier.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-use": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software",
    "bsd-notice": "Licensed under the BSD 3-Clause License",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                 "the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                  "disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-name": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                "derived from this software without specific prior written permission",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl3-terms": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation, either version 3 of the License",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
}

_GPL = ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation")
# The same sentences as they stand in full texts and file headers.
VARIANTS = {
    "apache-notice": ["Licensed under the Apache License, Version 2.0 (the \"License\")",
                      "Licensed under the Apache License, Version 2.0 (the License)",
                      "This project is licensed under the Apache License, Version 2.0"],
    "apache-use": ["you may not use this file except in compliance with the License", "you may not use this work except in compliance with the License",
                   "you may not use this software except in compliance with the License"],
    "apache-copy": ["You may obtain a copy of the License at", "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0"],
    "mit-notice": ["This project is licensed under the MIT License", "This software is released under the MIT License"],
    "mit-grant": [SENTENCES["mit-grant"] + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                  "subject to the following conditions"],
    "mit-condition": ["The above copyright notice and this permission notice (including the next paragraph) shall be included in all "
                      "copies or substantial portions of the Software"],
    "gpl3-terms": [start + _GPL + end for start in ("This program is free software: ", "")
                   for end in (", either version 3 of the License, or (at your option) any later version",
                               ", either version 3 of the License, or any later version", ", version 3 of the License", ", version 3")],
    "cc-by-notice": [f"This work is licensed under {a} Creative Commons Attribution 4.0 International License" for a in ("a", "the")],
    "cc-by-sa-notice": [f"This work is licensed under {a} Creative Commons Attribution-ShareAlike 4.0 International License" for a in ("a", "the")],
    "cc-by-nc-notice": [f"This work is licensed under {a} Creative Commons Attribution-NonCommercial 4.0 International License" for a in ("a", "the")],
}

# Licences with the sentences that state them, longest runs first.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-notice", "apache-use", "apache-copy"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-notice"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-2"]),
    ("BSD-3-Clause", ["bsd-notice"]),
    ("GPL-3.0", ["gpl3-terms"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
]


# A sentence ends at its mark before white space, after the words that open a list of conditions, or at an empty line,
# which may have comment marks.
ENDS = r"[.!?;]+(?=\s|$)|(?<=conditions|are met):|(?:\r\n?+|\n)[^\p{L}\p{N}\r\n]*(?:\r\n?+|\n)"
# A program's or holder's name and an item number make a sentence longer than its published form by at most so much.
NAMES = 180


def normalised(sentence: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _unnamed(sentence: Column) -> Column:
    """A normalised sentence without its item number, and with the published words in place of a program's or holder's name."""
    for pattern, words in ((r"^[0-9a-c] (?=redistribution|neither)", ""), (r"^.{1,60} is free software(?= you)", "this program is free software"),
                           (r"^neither the name of .{1,100}? nor the names of (its|his|their|any) ", "neither the name of the copyright holder nor the names of its ")):
        sentence = F.regexp_replace(sentence, pattern, words)
    return sentence


def plain_words(sentence: str) -> str:
    """As :func:`normalised`, for a text at hand."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def anchors(sentences: Iterable[str]) -> list[str]:
    """A few words of which every one of these normalised sentences has one, so that other text needs no look-up.

    Words that a text may replace with a name are left aside.
    """
    left = [set(re.sub("^this program is free|copyright holder", "", s).split()) or {s} for s in sentences]
    found = []
    while left:
        # Long words are rare in other text; the commonest of them go first.
        counts = Counter(w for words in left for w in words if len(w) >= min(7, max(map(len, words))))
        best = max(counts, key=lambda w: (counts[w], len(w), w))
        found.append(best)
        left = [words for words in left if best not in words]
    return found


def find_licenses(docs: DataFrame, sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """``(doc_id, sentences, licenses)`` for every row: identifiers in text order, and licences by rule.

    Both are arrays, empty where nothing is found or the text is null. A known
    sentence starts with a line or after another sentence. It ends with its line, or
    is wrapped, over any number of lines, and ends at its mark or an empty line. Other
    columns of ``docs`` are not returned; rows with equal ids each get their own result.
    """
    listed = [(k, v) for k, v in (sentences or SENTENCES).items()]
    listed += [] if sentences else [(k, v) for k, vs in VARIANTS.items() for v in vs]
    rules = rules or RULES
    plain = {plain_words(v): k for k, v in reversed(listed) if plain_words(v)}
    known = F.create_map(*[F.lit(x) for kv in plain.items() for x in kv])
    longest = max(map(len, plain)) + NAMES
    name = lambda words: F.when(F.length(words) <= longest, F.element_at(known, _unnamed(words)))
    # Each line has a letter and a space at least, so a known sentence has no more lines.
    most_lines = longest // 2 + 1

    def names(part: Column) -> Column:
        lines = F.filter(F.transform(F.split(part, r"[\r\n]+"), normalised), lambda line: line != "")
        # From each line on, the rest of the sentence is looked up, or else the line alone.
        return F.transform(lines, lambda line, i: F.coalesce(
            F.when(i >= F.size(lines) - most_lines, name(F.array_join(F.slice(lines, i + 1, most_lines), " "))), name(line)))

    parts = F.split(F.coalesce(F.col("text"), F.lit("")), ENDS)
    likely = F.filter(parts, lambda p: F.lower(p).rlike("|".join(anchors(plain))))
    named = F.filter(F.flatten(F.transform(likely, names)), lambda k: k.isNotNull())
    left, found = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")), []
    for name, run in rules:
        wanted = " " + "  ".join(run) + " "
        found.append(F.when(F.contains(left, F.lit(wanted)), F.lit(name)))
        left = F.replace(left, F.lit(wanted), F.lit(" | "))
    return (docs.select("doc_id", named.alias("sentences"))
            .withColumn("licenses", F.array_sort(F.array_distinct(F.array_compact(F.array(*found))))))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences stated in each document."""
    return find_licenses(read_corpus_table(spark, folder, "documents"))
