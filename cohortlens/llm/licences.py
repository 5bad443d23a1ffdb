"""Licence recognition from sequences of known sentences.

Each sentence of a text is normalised and looked up among the known licence sentences.  The
numbers found, in order, are then matched against rules that name a licence.  Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Normalised licence sentences; the place in the list is the sentence's number.
SENTENCES = (
    "licensed under the apache license version 2 0",
    "you may not use this file except in compliance with the license",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed"
    " on an as is basis without warranties or conditions of any kind either express or implied",
    "this work is licensed under the gnu general public license version 3",
    "this program is free software",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the"
    " free software foundation either version 3 of the license or at your option any later version",
    "released under the mit license",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction including without limitation"
    " the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to"
    " permit persons to whom the software is furnished to do so subject to the following conditions",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions"
    " of the software",
    "licensed under cc by nc 4 0",
    "licensed under cc by 4 0",
    "licensed under cc by sa 4 0",
    "this work is licensed under a creative commons attribution 4 0 international license",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following"
    " disclaimer",
    "this source code form is subject to the terms of the mozilla public license v 2 0",
    "all rights reserved",
    "licensed under the apache license version 2 0 the license",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the"
    " free software foundation",
    "either version 2 of the license or at your option any later version",
    "either version 3 of the license or at your option any later version",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by"
    " the free software foundation",
    "either version 2 1 of the license or at your option any later version",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by"
    " the free software foundation either version 3 of the license or at your option any later version",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by"
    " the free software foundation either version 3 of the license or at your option any later version",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following"
    " disclaimer in the documentation and or other materials provided with the distribution",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without"
    " specific prior written permission",
    "the name of the author may not be used to endorse or promote products derived from this software without specific"
    " prior written permission",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
    " provided that the above copyright notice and this permission notice appear in all copies",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"
    " provided that the above copyright notice and this permission notice appear in all copies",
    "this is free and unencumbered software released into the public domain",
    "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to"
    " this software to the public domain worldwide",
    "has waived all copyright and related or neighboring rights to this work",
    "this work is marked with cc0 1 0 universal",
    "licensed under cc0 1 0",
)
#: Sentences that count wherever they begin, as a copyright line or somebody's name often stands before them.
ANYWHERE = frozenset({26, 28, 29, 31, 32})
#: (licence, numbers of its sentences in order).  Other text may stand between them.  Where one rule goes on from another, the longer one counts.
RULES = (
    ("Apache-2.0", (0,)),
    ("Apache-2.0", (1, 2)),
    ("GPL-3.0", (3,)),
    ("GPL-3.0", (4, 5)),
    ("MIT", (6,)),
    ("MIT", (7, 8)),
    ("CC-BY-NC-4.0", (9,)),
    ("CC-BY-4.0", (10,)),
    ("CC-BY-SA-4.0", (11,)),
    ("CC-BY-4.0", (12,)),
    ("BSD", (13, 14)),
    ("MPL-2.0", (15,)),
    ("all-rights-reserved", (16,)),
    ("Apache-2.0", (17,)),
    ("GPL-2.0", (18, 19)),
    ("GPL-3.0", (18, 20)),
    ("LGPL-2.1", (21, 22)),
    ("LGPL-3.0", (21, 20)),
    ("LGPL-3.0", (23,)),
    ("AGPL-3.0", (24,)),
    ("BSD-2-Clause", (13, 14, 25)),
    ("BSD-3-Clause", (13, 14, 25, 26)),
    ("BSD-3-Clause", (13, 14, 25, 27)),
    ("ISC", (28,)),
    ("ISC", (29,)),
    ("Unlicense", (30,)),
    ("CC0-1.0", (31,)),
    ("CC0-1.0", (32,)),
    ("CC0-1.0", (33,)),
    ("CC0-1.0", (34,)),
)
#: Every known sentence has one of these parts; texts without any need no closer look.
MARKS = ("licen", "rights reserved", "permission", "software", "redistribution", "copyright", "cc0")
#: White space after a sentence ("v. 2.0" is none), or a line without letters and digits.
_ENDS = r"(?<=[.;:!?])(?!(?<=\bv\.)[^\p{L}\p{N}]+\d)\s+|\n[^\p{L}\p{N}\n]*\n"


def find_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``licence_sentences`` and ``licences`` added.

    ``licence_sentences`` holds the numbers of the known licence sentences in the text's order, and
    ``licences`` the distinct names, sorted, of the rules that fit: those whose sentences
    all stand in the text in the rule's order.  Case and punctuation do not matter.  A sentence
    begins and ends at a sentence end or a line break, and may run over line breaks in between, but not over blank
    lines.  One that counts only together with others may also begin within a line, as it
    does after a copyright holder's name in texts that have lost their line breaks.

    NULL, empty and other texts without licence sentences have two empty lists.  Columns that carry
    one of the added names are replaced; all others are kept, repeated rows too.
    """
    kept = docs.drop("licence_sentences", "licences")
    marked = F.col(text_col).rlike(f"(?i){'|'.join(MARKS)}")
    found = kept.withColumn("__found", _numbers(F.when(marked, F.col(text_col)).otherwise(F.lit(""))))
    order = F.concat(F.lit(" "), F.array_join(F.col("__found").cast("array<string>"), "  "), F.lit(" "))
    fitting = [F.when(order.rlike(_rule_pattern(rule)), F.lit(name)) for name, rule in RULES]
    return found.select(
        *kept.columns,
        F.col("__found").alias("licence_sentences"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*fitting)))).alias("licences"),
    )


def _rule_pattern(rule: tuple[int, ...]) -> str:
    """Matches the rule's numbers in order, unless a longer rule goes on from there before this one begins anew."""
    size = len(rule)
    following = sorted({str(longer[size]) for _, longer in RULES if len(longer) > size and longer[:size] == rule})
    unless = f"(?!(?:(?! {rule[0]} ).)* (?:{'|'.join(following)}) )" if following else ""
    return ".*".join(f" {number} " for number in rule) + unless


def _numbers(text: Column) -> Column:
    """The numbers of the known sentences in a text, in order.

    The text becomes lower-case words, so capitals are free to mark sentence ends (S) and line breaks (L).
    """
    ended = F.regexp_replace(F.regexp_replace(F.lower(text), _ENDS, " S "), "\n", " L ")
    plain = F.concat(F.lit("S "), F.regexp_replace(ended, r"[^\p{L}\p{N}]+", " "), F.lit(" S"))
    # A text that begins or ends with a mark or punctuation has two spaces there.
    plain = F.regexp_replace(plain, "  ", " ")
    known = F.create_map(*(F.lit(part) for pair in zip(SENTENCES, range(len(SENTENCES))) for part in pair))
    said = F.regexp_extract_all(plain, F.lit(_pattern()), F.lit(0))
    return F.transform(said, lambda x: F.try_element_at(known, F.regexp_replace(x, " L ", " ")))


def _pattern() -> str:
    """Matches any known sentence, the longest first."""
    partial = ANYWHERE | {number for _, rule in RULES if len(rule) > 1 for number in rule}
    longest = sorted(range(len(SENTENCES)), key=lambda number: -len(SENTENCES[number]))
    starts = {True: "(?<= )", False: "(?<=[SL] )"}
    said = (starts[number in partial] + SENTENCES[number].replace(" ", " (?:L )?") for number in longest)
    return f"(?:{'|'.join(said)})(?= [SL])"
