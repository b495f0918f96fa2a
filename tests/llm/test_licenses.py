"""License labels of known sentences, and base phrases against a brute-force search."""

import itertools
import random
import re

import pytest

from aerolake.llm.licenses import BASE, NAMES, RULES, scan_licenses, words_of

BSD = """Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met: """
LINES = {
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "Released under the MIT License.": "mit",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "Licensed under the GPL v2.": "gpl-2.0",
    "Released under GPLv3": "gpl-3.0",
    "Licensed under the LGPLv2.1 or later": "lgpl-2.1",
    "Distributed under AGPLv3.": "agpl-3.0",
    "See the PSF license": "python",
    "Licensed under commercial license": "proprietary",
    BSD + "1. Redistributions of source code must retain the above copyright notice.\nTHIS SOFTWARE IS PROVIDED BY": "bsd-2-clause",
    BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.": "bsd-3-clause",
    BSD + "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "x. 4. Neither the name of x may be used to endorse or promote products": "bsd-4-clause",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.": "isc",
    "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either\n"
    " * version 2.1 of the License, or (at your option) any later version.": "gpl,lgpl-2.1",
    "All rights reserved.": "reserved",
    "He was admitted to read the licence in the public house.": "",
}


def test_lines_and_base_phrases(spark):
    rng = random.Random(6)
    pool = ["cc", "BY", "general", "Public", "license", "all", "rights", "reserved", "é", "x-y"]
    texts = [*LINES, None, "", *[" ".join(rng.choices(pool, k=rng.randrange(60))) for _ in range(200)]]
    df = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id int, text string, score int")
    got = sorted(scan_licenses(df).collect(), key=lambda r: r.doc_id)
    assert [r.labels for r in got[:len(LINES)]] == list(LINES.values())
    for r in got:
        words = words_of(r.text)
        places = [(i, BASE[p]) for p in BASE for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in places})) and 0 <= r.score <= 1
    assert scan_licenses(df.where("false")).count() == 0


def readings(parsed):
    """Every string that a parsed expression matches; open repeats go one time beyond the least."""
    out = [""]
    for op, arg in parsed:
        match str(op):
            case "LITERAL":
                more = [chr(arg)]
            case "IN":
                more = [chr(c) for _, c in arg]
            case "SUBPATTERN":
                more = readings(arg[3])
            case "BRANCH":
                more = [x for branch in arg[1] for x in readings(branch)]
            case "MAX_REPEAT":
                low, high, part = arg
                more = ["".join(x) for n in range(low, min(high, low + 1) + 1) for x in itertools.product(readings(part), repeat=n)]
        out = [a + b for a in out for b in more]
    return out


@pytest.mark.parametrize("label", NAMES)
def test_every_mention_holds_a_keyword(label):
    keywords, name = NAMES[label]
    mentions = readings(re._parser.parse(name))
    assert mentions and all(re.fullmatch(name, m) and set(keywords.split()) & set(m.split()) for m in mentions)
    assert len(RULES) > 200
