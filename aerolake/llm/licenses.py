"""License scan: ordered signature rules over the words of a text.

Each rule is a regular expression for a characteristic sentence of one license, or for one way to
name it. A rule runs only if the text
holds one of its keywords, and every match holds one. A detection that lies inside another is dropped, and of two for the same words the one
of higher priority stays, so "Apache License" inside a full grant is not reported twice.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerolake.llm.rows import packed, unpacked
from aerolake.sources.tables import read_table

#: Phrases that are always reported, with their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licenses: label, keywords of which each mention holds one, and how their names read as lower-case words.
NAMES = {
    "apache-2.0": ("apache", r"apache(?: software)?(?: license)?(?: version)? (?:v ?)?2(?: 0)?"),
    "apache-1.1": ("apache", r"apache(?: software)?(?: license)?(?: version)? (?:v ?)?1 1"),
    "mit": ("mit", r"mit(?: x11)?"),
    "bsd-2-clause": ("bsd", r"(?:bsd 2 clause|(?:simplified|freebsd|2 clause|two clause) bsd)"),
    "bsd-3-clause": ("bsd", r"(?:bsd 3 clause|(?:new|revised|modified|3 clause|three clause) bsd)"),
    "bsd-4-clause": ("bsd", r"(?:bsd 4 clause|(?:original|4 clause|four clause) bsd)"),
    "gpl-2.0": ("gpl gpl2 gplv2 general", r"(?:gnu )?(?:gpl|general public license)(?: version)? ?v?2(?: 0)?(?: only| or later)?"),
    "gpl-3.0": ("gpl gpl3 gplv3 general", r"(?:gnu )?(?:gpl|general public license)(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    "lgpl-2.1": ("lgpl lgpl2 lgplv2 lesser", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version)? ?v?2 1(?: only| or later)?"),
    "lgpl-3.0": ("lgpl lgpl3 lgplv3 lesser", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    "agpl-3.0": ("agpl agpl3 agplv3 affero", r"(?:gnu )?(?:agpl|affero general public license)(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    "gfdl": ("documentation", r"(?:gnu )?free documentation license(?: version)?(?: 1 [123])?"),
    "mpl-1.1": ("mozilla", r"mozilla public license(?: version)? 1 1"),
    "mpl-2.0": ("mozilla", r"mozilla public license(?: version)? 2(?: 0)?"),
    "epl-1.0": ("eclipse", r"eclipse public license(?: version)? 1(?: 0)?"),
    "epl-2.0": ("eclipse", r"eclipse public license(?: version)? 2(?: 0)?"),
    "cddl": ("distribution", r"common development and distribution license(?: version)?(?: 1 [01])?"),
    "isc": ("isc", r"isc"),
    "zlib": ("zlib", r"zlib(?: libpng)?"),
    "boost": ("boost", r"boost software license(?: version)?(?: 1 0)?"),
    "unlicense": ("unlicense", r"(?:the )?unlicense"),
    "wtfpl": ("wtfpl", r"wtfpl"),
    "artistic-2.0": ("artistic", r"(?:perl )?artistic(?: license)? 2(?: 0)?"),
    "python": ("python psf", r"(?:psf|python software foundation|python)(?: license)?(?: version)?(?: 2)?"),
    "postgresql": ("postgresql", r"postgresql"),
    "ofl": ("font", r"(?:sil )?open font license(?: version)?(?: 1 1)?"),
    "odbl": ("database", r"open (?:data commons )?(?:open )?database license"),
    "cc0": ("cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    "cc-by-nc": ("nc", r"(?:creative commons )?cc by nc(?: [234] [05])?"),
    "cc-by-nc-sa": ("nc", r"(?:creative commons )?cc by nc sa(?: [234] [05])?"),
    "cc-by-nc-nd": ("nc", r"(?:creative commons )?cc by nc nd(?: [234] [05])?"),
    "cc-by-nd": ("nd", r"(?:creative commons )?cc by nd(?: [234] [05])?"),
    "cc-by-sa": ("sa", r"(?:creative commons )?cc by sa(?: [234] [05])?"),
    "cc-by": ("attribution", r"creative commons attribution(?: [234] [05])?"),
    "cc-by-sa-long": ("sharealike", r"creative commons attribution sharealike(?: [234] [05])?"),
    "cc-by-nc-long": ("noncommercial", r"creative commons attribution noncommercial(?: [234] [05])?"),
    "public-domain": ("domain", r"public domain"),
    "proprietary": ("proprietary commercial", r"(?:commercial |proprietary )+(?:software )?license"),
}
#: Ways to use a name, the surest first, with the score of a detection.
USES = [
    (r"spdx license identifier {}", 1.0),
    (r"licensed (?:to you )?under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?{}(?: license)?", 0.95),
    (r"(?:released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?{}(?: license)?", 0.9),
    (r"(?:subject to|governed by|covered by) (?:the )?(?:terms of (?:the )?)?{}(?: license)?", 0.85),
    (r"(?:redistribute|modify|copy|use)(?: it)? under (?:the )?(?:terms of (?:the )?)?{}(?: license)?", 0.85),
    (r"licen[cs]e (?:is )?(?:the )?{}", 0.7),
    (r"{} licen[cs]e", 0.6),
]

_BSD = "redistribution and use in source and binary forms(?: with or without modification)? (?:are|is) permitted provided that the following conditions are met"
_CLAUSES, _ENDORSE = " (?:(?!this software is provided).){0,1500}?", "be used to endorse or promote products"
_CC = "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons attribution"
_FSF = "as published by the free software foundation(?: either)?"


def _gnu(kind: str, version: str, date: str) -> str:
    """The notice in a file under a GNU license, or the head of the license's text."""
    name = f"gnu {kind}general public license"
    return f"(?:{name} {_FSF} version {version}(?= )|{name} version {version} (?:{_FSF}|{date}))"


#: Sentences of license texts and of the notices that licenses ask for: label, a word of each match, and the sentence.
TEXTS = [
    ("apache-2.0", "apache", "apache license version 2 0 january 2004"),
    ("apache-2.0", "apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0"),
    ("apache-1.1", "redistribution", f"{_BSD}{_CLAUSES}developed by the apache software foundation{_CLAUSES}{_ENDORSE}"),
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("bsd-4-clause", "redistribution", f"{_BSD}{_CLAUSES}all advertising materials mentioning features or use of this software{_CLAUSES}{_ENDORSE}"),
    ("bsd-3-clause", "redistribution", f"{_BSD}{_CLAUSES}{_ENDORSE}"),
    ("bsd-2-clause", "redistribution", _BSD),
    ("gpl-2.0", "gnu", _gnu("", "2", "june 1991")),
    ("gpl-3.0", "gnu", _gnu("", "3", "29 june 2007")),
    ("lgpl-2.1", "gnu", _gnu("lesser ", "2 1", "february 1999")),
    ("lgpl-3.0", "gnu", _gnu("lesser ", "3", "29 june 2007")),
    ("agpl-3.0", "gnu", _gnu("affero ", "3", "19 november 2007")),
    ("gfdl", "gnu", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-1.1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl-1.0", "eclipse", "eclipse public license v ?1 0"),
    ("epl-2.0", "eclipse", "eclipse public license v ?2 0"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("boost", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "do what the fuck you want to public license"),
    ("artistic-2.0", "establishes", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("python", "psf", "psf is making python(?: [0-9]+)* available to licensee"),
    ("postgresql", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("ofl", "font", "the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects"),
    ("odbl", "odbl", "the open database license odbl is a license agreement intended to allow users to freely share modify and use this database"),
    ("cc0", "jurisdictions", "the laws of most jurisdictions throughout the world automatically confer exclusive copyright and related rights"),
    ("cc-by", "exercising", f"{_CC} [34] 0"),
    ("cc-by-sa", "exercising", f"{_CC} sharealike [34] 0"),
    ("cc-by-nd", "exercising", f"{_CC} noderivatives [34] 0"),
    ("cc-by-nc", "exercising", f"{_CC} noncommercial [34] 0"),
    ("cc-by-nc-sa", "exercising", f"{_CC} noncommercial sharealike [34] 0"),
    ("cc-by-nc-nd", "exercising", f"{_CC} noncommercial noderivatives [34] 0"),
    ("proprietary", "confidential", "this software is the confidential and proprietary information of"),
]


class Rule(NamedTuple):
    label: str
    keywords: frozenset[str]
    pattern: re.Pattern
    score: float


class Detection(NamedTuple):
    start: int
    end: int
    label: str
    score: float


#: All rules in order of priority.
RULES = [Rule(label, frozenset([word]), re.compile(f"(?<= ){text}(?= )"), 1.0) for label, word, text in TEXTS]
RULES += [Rule(label, frozenset(keywords.split()), re.compile(f"(?<= ){use.format(f'(?:{name})')}(?= )"), score)
          for use, score in USES for label, (keywords, name) in NAMES.items()]
BASE_RULES = [Rule(label, frozenset(phrase.split()[-1:]), re.compile(f"(?<= ){phrase}(?= )"), 0.5) for phrase, label in BASE.items()]

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words_of(text: str | None) -> list[str]:
    """Runs of letters and digits, A-Z lower-cased; characters beyond ASCII are letters."""
    return WORD.findall((text or "").translate(UPPER))


def detect(words: list[str], rules: list[Rule]) -> list[Detection]:
    """All places where rules match, as word positions, in the order of the rules."""
    present = set(words)
    due = [r for r in rules if not r.keywords.isdisjoint(present)]
    if not due:
        return []
    line, starts, at = f" {' '.join(words)} ", [], 1
    for w in words:
        starts.append(at)
        at += len(w) + 1
    return [Detection(bisect_right(starts, m.start()) - 1, bisect_right(starts, m.end() - 1), r.label, r.score)
            for r in due for m in r.pattern.finditer(line)]


def settle(found: list[Detection]) -> list[Detection]:
    """Drop each detection that lies inside a longer or surer one; of equal ones the first stays.

    Taken by start, longest and surest first, only the detections still open can hold the next.
    """
    kept: list[Detection] = []
    open_: list[Detection] = []
    for d in sorted(found, key=lambda d: (d.start, -d.end, -d.score)):
        open_ = [k for k in open_ if k.end > d.start]
        if not any(k.end >= d.end for k in open_):
            kept.append(d)
            open_.append(d)
    return kept


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]
    for batch in batches:
        columns: list[list] = [[] for _ in names]
        for at in range(0, batch.num_rows, 500):
            for text in batch["text"].slice(at, 500).to_pylist():
                words = words_of(text)
                base, more = detect(words, BASE_RULES), settle(detect(words, RULES))
                starts, labels = [d.start for d in base], {d.label for d in base}
                for column, x in zip(columns, (
                        len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
                        ",".join(sorted(labels | {d.label for d in more})), max((d.score for d in [*base, *more]), default=0.0),
                        [d._asdict() for d in more]), strict=True):
                    column.append(x)
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("label", pa.string()), ("score", pa.float64())]))]
        yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, columns, kinds)], names=["row", *names])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``documents`` with the licenses that each whole text names.

    Adds n_words; n_base, first_word and last_word for the places of the base phrases;
    base_labels and labels, comma-joined; score, the surest detection's; and ``detections`` with
    word positions. A null text is an empty one: no words, no labels, score 0. These columns
    replace namesakes.
    """
    data = documents.select(packed(documents), "text")
    found = StructType.fromDDL("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                               "score double, detections array<struct<start: int, end: int, label: string, score: double>>")
    schema = StructType([data.schema["row"], *found.fields])
    return unpacked(data.mapInArrow(_scan, schema))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the base phrases' places and all license labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(documents).drop("text", "detections")
