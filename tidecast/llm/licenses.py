"""Licence notices in documents, recognised sentence by sentence.

Texts are cut into sentences, each is normalised and looked up among sentences known
from licences, and the sequence of identifiers found is matched against rules in
order.  Unknown sentences between known ones are passed over, so copyright lines and
comment marks do no harm.  All work is in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.columns import let, whole_text

#: Sentences of licences and licence notices, as published, in normal form: lower case, single spaces, no end mark.
#: They are cut where texts are, so none has a sentence end inside.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-notice-2": "licensed under the mit license",
    "mit-grant": "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"software\"), to deal in the software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software, and to permit persons to whom the software is furnished to do so, subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-warranty": "the software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-2-notice": "licensed under the apache license, version 2.0",
    "apache-2-header": "licensed under the apache license, version 2.0 (the \"license\")",
    "apache-2-header-use": "licensed under the apache license, version 2.0 (the \"license\"); you may not use this file except in compliance with the license",
    "apache-2-use": "you may not use this file except in compliance with the license",
    "gpl-3-notice": "this work is licensed under the gnu general public license, version 3",
    "gpl-2-later": "this program is free software; you can redistribute it and/or modify it under the terms of the gnu general public license as published by the free software foundation; either version 2 of the license, or (at your option) any later version",
    "gpl-3-later": "you can redistribute it and/or modify it under the terms of the gnu general public license as published by the free software foundation, either version 3 of the license, or (at your option) any later version",
    "lgpl-2-later": "this library is free software; you can redistribute it and/or modify it under the terms of the gnu lesser general public license as published by the free software foundation; either version 2.1 of the license, or (at your option) any later version",
    "lgpl-3-later": "you can redistribute it and/or modify it under the terms of the gnu lesser general public license as published by the free software foundation, either version 3 of the license, or (at your option) any later version",
    "agpl-3-later": "you can redistribute it and/or modify it under the terms of the gnu affero general public license as published by the free software foundation, either version 3 of the license, or (at your option) any later version",
    "epl-2": "this program and the accompanying materials are made available under the terms of the eclipse public license 2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
    "cc0": "to the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license, v. 2.0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc-by-nc-4-notice": "licensed under cc by-nc 4.0",
    "cc-by-4-notice": "licensed under cc by 4.0",
    "cc-by-sa-4-notice": "licensed under cc by-sa 4.0",
    "cc-by-4": "this work is licensed under a creative commons attribution 4.0 international license",
    "cc-by-nc-4": "this work is licensed under a creative commons attribution-noncommercial 4.0 international license",
    "cc-by-sa-4": "this work is licensed under a creative commons attribution-sharealike 4.0 international license",
    "rights-reserved": "all rights reserved",
}
#: Sequences of identifiers and the licence they stand for.  The first that matches takes its sentences.
RULES = [
    ("MIT", ["mit-grant", "mit-condition", "mit-warranty"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2-header-use"]),
    ("Apache-2.0", ["apache-2-header", "apache-2-use"]),
    ("Apache-2.0", ["apache-2-header"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-2"]),
    ("ISC", ["isc-grant"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]),
    ("GPL-3.0-only", ["gpl-3-notice"]),
    ("LGPL-2.1-or-later", ["lgpl-2-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-later"]),
    ("AGPL-3.0-or-later", ["agpl-3-later"]),
    ("EPL-2.0", ["epl-2"]),
    ("CC0-1.0", ["cc0"]),
    ("MPL-2.0", ["mpl-2"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
]
#: A licence may also be named in a line of its own, by its identifier.
NAMED = {f"spdx-{name}": f"spdx-license-identifier: {name.lower()}" for name in dict(RULES)}
SENTENCES |= NAMED
RULES += [(name.removeprefix("spdx-"), [name]) for name in NAMED]
#: A notice that keeps all rights.  It counts only without a licence: many licences stand below such a line.
RESERVED = ("Proprietary", "rights-reserved")
HINT = "(?i)licen[cs]|permi(ssion|tted)|redistribut|copyright|unencumbered|warrant|reserved"  # each known sentence has one of these
#: White space after an end mark, but not within "v. 2.0", or a line with nothing but comment marks.
_SENTENCE_END = r"(?<=[.:!?])(?<!dentifier:)(?!(?<=\b[vV]\.)[\s*#/;|]+[0-9])\s+|\n[\s*#/;|]*\n"

#: A line that ends without a mark though the sentence below is another one: a copyright notice or a title.
_HEADING = r"(?im)^([ \t*#/;|-]*(?:(?:copyright[ \t]+(?=[(©0-9]|(?-i:[A-Z]))|\(c\)|©)[^\n]*|(?:the )?(?:mit|isc|(?:new |modified |simplified )?bsd) license[^\n]{0,20}))\n(?![ \t*#/;|-]*reserved)"


def normal_form(sentence: Column) -> Column:
    """Lower case, without comment marks, list numbers or end marks, and with single spaces and plain quotes."""
    plain = F.lower(F.regexp_replace(sentence, r"[\s*#/|]*\n[\s*#/;|]*|\s+", " "))
    plain = F.regexp_replace(F.regexp_replace(plain, "[“”`']+", '"'), r"^[\s*#/;|-]*(\(?[0-9a-z][.)]\s+)?|[\s.:;!*/]+$", "")
    plain = F.regexp_replace(plain, r"^(copyright|\(c\)|©).*\ball rights reserved$", "all rights reserved")
    return F.regexp_replace(plain, "neither the name of .* nor the names of", "neither the name of the copyright holder nor the names of")


def _identifiers(text: Column) -> Column:
    """Identifiers of the known sentences of ``text``, in order.

    Where a sentence is unknown, its lines are looked up: a notice may stand below a line
    without an end mark."""
    known = F.map_from_arrays(F.lit(list(SENTENCES.values())), F.lit(list(SENTENCES)))

    def look_up(sentence: Column) -> Column:
        return F.try_element_at(known, normal_form(sentence))

    def names(sentence: Column) -> Column:
        lines = F.when(F.contains(sentence, F.lit("\n")), F.filter(F.split(sentence, r"\n"), lambda line: line.rlike(HINT))).otherwise(F.array())
        return let(look_up(sentence), lambda name: F.when(name.isNotNull(), F.array(name)).otherwise(F.transform(lines, look_up)))

    hinted = F.filter(F.split(F.regexp_replace(text, _HEADING, "$1\n\n"), _SENTENCE_END), lambda s: s.rlike(HINT))
    return F.filter(F.flatten(F.transform(hinted, names)), lambda name: name.isNotNull())


def _matches(names: Column) -> Column:
    """Licences whose rules the identifiers fulfil; a sentence counts for one rule."""
    name, notice = RESERVED
    rules = F.array(*[F.struct(F.lit(rule).alias("name"), F.lit("".join(f"<{s}>" for s in ids)).alias("ids")) for rule, ids in RULES])
    start = F.struct(F.concat(F.lit(""), F.array_join(F.transform(names, lambda n: F.concat(F.lit("<"), n, F.lit(">"))), "")).alias("left"),
                     F.array().cast("array<string>").alias("found"))
    return F.aggregate(rules, start, lambda state, rule: F.when(F.contains(state["left"], rule["ids"]), F.struct(
        F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"), F.concat(state["found"], F.array(rule["name"])).alias("found"))).otherwise(state),
        lambda state: F.when((F.size(state["found"]) == 0) & F.contains(state["left"], F.lit(f"<{notice}>")), F.array(F.lit(name))).otherwise(state["found"]))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, sentence_ids, licenses) of every row: the known sentences in order, and the licences they make up.

    A notice may stand on a line of its own or be wrapped over several, so both lines
    and sentences are looked up.  Texts without a licence, empty or null ones give
    empty lists."""
    text = whole_text(text_col)
    none = F.array().cast("array<string>")

    def scan(names: Column) -> Column:
        return F.struct(names.alias("sentence_ids"), F.array_sort(F.array_distinct(_matches(names))).alias("licenses"))

    found = F.when(text.rlike(HINT), let(_identifiers(text), scan)).otherwise(
        F.struct(none.alias("sentence_ids"), none.alias("licenses")))
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")
