"""Finding licences in text by the sentences that they are made of.

Every known licence sentence has an identifier, its place in ``SENTENCES``.  A
text becomes the sequence of identifiers of the known sentences in it, and a
licence is found where that sequence holds the ordered identifiers of one of
its rules.  All of it is column expressions over one row; nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules: a licence's SPDX identifier and its sentences in order.  A licence
#: may have several rules, such as a short notice and the full terms.
RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("MIT", ("Released under the MIT License.",)),
    ("MIT", ("Licensed under the MIT License.",)),
    ("MIT", ("This project is licensed under the MIT License.",)),
    ("MIT", ("This software is released under the MIT License.",)),
    (
        "MIT",
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        ),
    ),
    ("Apache-2.0", ("Licensed under the Apache License, Version 2.0.",)),
    ("Apache-2.0", ("This project is licensed under the Apache License, Version 2.0.",)),
    (
        "Apache-2.0",
        (
            "Licensed under the Apache License, Version 2.0 (the \"License\");",
            "you may not use this file except in compliance with the License.",
            "You may obtain a copy of the License at",
        ),
    ),
    ("GPL-3.0-only", ("This work is licensed under the GNU General Public License, version 3.",)),
    ("GPL-3.0-only", ("Licensed under the GNU General Public License, version 3.",)),
    (
        "GPL-3.0-or-later",
        ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",),
    ),
    (
        "GPL-2.0-or-later",
        ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",),
    ),
    (
        "LGPL-2.1-or-later",
        ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",),
    ),
    (
        "BSD-2-Clause",
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
            "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
        ),
    ),
    (
        "BSD-3-Clause",
        (
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        ),
    ),
    ("ISC", ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",)),
    ("MPL-2.0", ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",)),
    ("Unlicense", ("This is free and unencumbered software released into the public domain.",)),
    ("CC-BY-4.0", ("Licensed under CC BY 4.0.",)),
    ("CC-BY-4.0", ("This work is licensed under a Creative Commons Attribution 4.0 International License.",)),
    ("CC-BY-SA-4.0", ("Licensed under CC BY-SA 4.0.",)),
    ("CC-BY-SA-4.0", ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",)),
    ("CC-BY-NC-4.0", ("Licensed under CC BY-NC 4.0.",)),
    ("CC-BY-NC-4.0", ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",)),
    ("CC0-1.0", ("Licensed under CC0 1.0.",)),
)

#: Known sentences; an identifier is a place in this tuple, from 1.
SENTENCES: tuple[str, ...] = tuple(dict.fromkeys(s for _, sentences in RULES for s in sentences))

#: Every known sentence has one of these, in lower or upper case, so texts
#: without them have none.
HINTS = ("icen", "ermission", "edistribut", "nencumbered", "arrant")


#: The sentences as letters and digits in lower case, one space between words.
_KNOWN = tuple(re.sub(r"[\W_]+", " ", s.lower()).strip() for s in SENTENCES)

#: Any known sentence in text of that form, the longest at a place.  A notice
#: does not count after "not", nor where it goes on with "or any later version".
_ANY = (
    "(?<![^ ])(?<!not )(?:" + "|".join(sorted(_KNOWN, key=len, reverse=True)) + ")(?![^ ])"
    "(?! (?:of the license )?or (?:at your option )?(?:any )?(?:later|newer))"
)


def _identifiers(text: Column) -> Column:
    """Identifiers of the known sentences in ``text``, in order."""
    bare = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    known = F.array(*map(F.lit, _KNOWN))
    return F.transform(F.regexp_extract_all(bare, F.lit(_ANY), F.lit(0)), lambda s: F.array_position(known, s).cast("int"))


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row per row of ``docs``: the id column, ``licenses`` (SPDX identifiers
    of the licences found, sorted; empty for none) and ``sentences`` (the
    identifiers of known sentences, in the order of the text).

    Sentences are found anywhere in the text, however its lines are wrapped or
    marked as comments.  NULL and empty texts have no licence."""
    text = F.col("text")
    hinted = F.lit(False)
    for hint in HINTS:
        hinted = hinted | text.contains(hint) | text.contains(hint.upper())
    found = F.when(F.coalesce(hinted, F.lit(False)), _identifiers(text)).otherwise(F.array().cast("array<int>"))
    # ``inline`` makes Spark search the text once, not once for each rule.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select("id", F.inline(F.array(F.struct(found.alias("sentences")))))
    order = F.concat(F.lit(" "), F.array_join(F.col("sentences").cast("array<string>"), "  "), F.lit(" "))
    rows = rows.select("id", "sentences", F.inline(F.array(F.struct(order.alias("order")))))
    names = []
    for name, sentences in RULES:
        rule = " " + "  ".join(str(SENTENCES.index(s) + 1) for s in sentences) + " "
        names.append(F.when(F.col("order").contains(rule), F.lit(name)))
    return rows.select(F.col("id").alias(id_col), F.sort_array(F.array_distinct(F.array_compact(F.array(*names)))).alias("licenses"), "sentences")
