"""Finding licence notices in documents by their rarest words.

Templates of notices are indexed by position, but only under their rarest words: those
that the fewest templates hold.  A document's words are looked up in that index; places
whose words stand as far apart as in the template point to the same start.  Where enough
of them agree, the template's key phrase must stand word for word, and the weight of all
its words found in place is the score.  Among equally rare words of a template the longer
one is indexed, then the earlier one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from stationstats.llm.frames import packed, unpacked
from stationstats.llm.words import Words, text_blocks

# Words are letters, digits and characters beyond ASCII; A-Z count as a-z.
IS_TERM = np.zeros(256, bool)
IS_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

RAREST = 5
AGREE = 0.6
MIN_SCORE = 0.7


@dataclass(frozen=True)
class Template:
    """A notice: its label, words, and a phrase in it that must stand word for word."""

    label: str
    words: str
    phrase: str


# Phrases that mark a licence by themselves.
PHRASES = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)

# Words of public licence notices, as the licences ask for them or as they are usually put.
NOTICES = (
    Template("agpl-3.0", "licensed under the gnu affero general public license version 3", "gnu affero general public license version 3"),
    Template("agpl-3.0", "gnu affero general public license as published by the free software foundation either version 3 of the"
                         " license or at your option any later version",
             "gnu affero general public license as published by the free software foundation either version 3"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("artistic-2.0", "licensed under the artistic license 2 0", "artistic license 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided"
                    " that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license version 1 0"),
    Template("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license",
             "creative commons attribution 4 0"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Template("cc-by-nc-4.0", "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
             "creative commons attribution noncommercial 4 0"),
    Template("cc-by-nc-nd-4.0", "licensed under cc by nc nd 4 0", "cc by nc nd 4 0"),
    Template("cc-by-nc-nd-4.0", "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0"
                                " international license", "creative commons attribution noncommercial noderivatives 4 0"),
    Template("cc-by-nc-sa-4.0", "licensed under cc by nc sa 4 0", "cc by nc sa 4 0"),
    Template("cc-by-nc-sa-4.0", "this work is licensed under a creative commons attribution noncommercial sharealike 4 0"
                                " international license", "creative commons attribution noncommercial sharealike 4 0"),
    Template("cc-by-nd-4.0", "licensed under cc by nd 4 0", "cc by nd 4 0"),
    Template("cc-by-nd-4.0", "this work is licensed under a creative commons attribution noderivatives 4 0 international license",
             "creative commons attribution noderivatives 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Template("cc-by-sa-4.0", "this work is licensed under a creative commons attribution sharealike 4 0 international license",
             "creative commons attribution sharealike 4 0"),
    Template("cc0-1.0", "has waived all copyright and related or neighboring rights to this work",
             "waived all copyright and related or neighboring rights"),
    Template("cddl-1.0", "the contents of this file are subject to the terms of the common development and distribution license",
             "common development and distribution license"),
    Template("epl-2.0", "made available under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
    Template("epl-2.0", "made available under the terms of the eclipse public license v 2 0", "eclipse public license v 2 0"),
    Template("eupl-1.2", "licensed under the eupl version 1 2", "eupl version 1 2"),
    Template("gfdl-1.3", "permission is granted to copy distribute and or modify this document under the terms of the gnu free"
                         " documentation license version 1 3", "gnu free documentation license version 1 3"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl-2.0", "gnu general public license as published by the free software foundation either version 2 of the"
                        " license or at your option any later version",
             "gnu general public license as published by the free software foundation either version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-3.0", "gnu general public license as published by the free software foundation either version 3 of the"
                        " license or at your option any later version",
             "gnu general public license as published by the free software foundation either version 3"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is"
                    " hereby granted", "permission to use copy modify"),
    Template("lgpl-2.1", "licensed under the gnu lesser general public license version 2 1",
             "gnu lesser general public license version 2 1"),
    Template("lgpl-2.1", "gnu lesser general public license as published by the free software foundation either version 2 1 of"
                         " the license or at your option any later version",
             "gnu lesser general public license as published by the free software foundation either version 2 1"),
    Template("lgpl-3.0", "licensed under the gnu lesser general public license version 3", "gnu lesser general public license version 3"),
    Template("lgpl-3.0", "gnu lesser general public license as published by the free software foundation either version 3 of the"
                         " license or at your option any later version",
             "gnu lesser general public license as published by the free software foundation either version 3"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and"
                    " associated documentation files", "permission is hereby granted free of charge"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
             "mozilla public license"),
    Template("ms-pl", "this source is subject to the microsoft public license", "microsoft public license"),
    Template("odbl-1.0", "this database is made available under the open database license", "open database license"),
    Template("ofl-1.1", "this font software is licensed under the sil open font license version 1 1",
             "sil open font license version 1 1"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software released into the public domain"),
    Template("zlib", "in no event will the authors be held liable for any damages arising from the use of this software",
             "in no event will the authors be held liable"),
)

MATCH = StructType([StructField("label", StringType()), StructField("first_word", LongType()),
                    StructField("score", DoubleType()), StructField("is_phrase", BooleanType())])


class TemplateIndex:
    """Postings of licence words: for each word that is among the rarest of some template,
    the templates and positions where it stands."""

    def __init__(self, templates: tuple[Template, ...]):
        held = Counter(word for t in templates for word in set(t.words.split()))
        self.entries, postings = [], []
        for number, t in enumerate(templates):
            words, phrase = t.words.split(), t.phrase.split()
            hashes = Words(pa.array([t.words])).hashes()
            weight = np.array([math.log((1 + len(templates)) / held[w]) for w in words])
            rare = sorted(range(len(words)), key=lambda i: (-weight[i], -len(words[i]), i))[:RAREST]
            at = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
            self.entries.append((t, hashes, weight / weight.sum(), at, len(phrase)))
            postings += [(int(hashes[i]), number, i) for i in rare]
        postings.sort()
        self.words, self.opens, self.sizes = np.unique(np.array([p[0] for p in postings], np.uint64), return_index=True, return_counts=True)
        self.template, self.position = np.array([p[1:] for p in postings], np.int64).reshape(-1, 2).T
        self.needed = AGREE * np.bincount(self.template, minlength=len(templates))

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Templates and starts on which enough of the rarest words agree, by template.  Every
        word is looked up once, whatever the number of templates."""
        word = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        places = np.flatnonzero(self.words[word] == hashes)
        sizes = self.sizes[word[places]]
        entry = np.arange(sizes.sum()) + np.repeat(self.opens[word[places]] - np.cumsum(sizes) + sizes, sizes)
        # A template may begin before the first word, by less than its length.
        before = self.position.max()
        span = len(hashes) + before
        keys = self.template[entry] * span + np.repeat(places, sizes) - self.position[entry] + before
        keys, agree = np.unique(keys, return_counts=True)
        keys = keys[agree >= self.needed[keys // span]]
        return keys // span, keys % span - before

    def find(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[Template, np.ndarray, np.ndarray, np.ndarray]]:
        """Documents, starts and scores of the templates found in the words of a block;
        ``first`` has each document's first word."""
        if not len(hashes) or not self.entries:
            return
        numbers, all_starts = self.candidates(hashes)
        for number in np.unique(numbers):
            template, wanted, weight, phrase_at, phrase_size = self.entries[number]
            starts = all_starts[numbers == number]
            # The phrase lies within one document; other words may be missing there.
            low, high = starts + phrase_at, starts + phrase_at + phrase_size
            inside = (low >= 0) & (high <= len(hashes))
            starts, low, high = starts[inside], low[inside], high[inside]
            doc = np.searchsorted(first, low, side="right")
            within = high <= first[doc]
            starts, doc = starts[within], doc[within]
            places = starts[:, None] + np.arange(len(wanted))
            same_doc = np.searchsorted(first, places, side="right") == doc[:, None]
            equal = same_doc & (hashes[np.clip(places, 0, len(hashes) - 1)] == wanted)
            score = np.minimum(equal @ weight, 1.0)
            good = equal[:, phrase_at:phrase_at + phrase_size].all(axis=1) & (score >= MIN_SCORE)
            yield template, doc[good] - 1, starts[good], score[good]


def find_licences(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``licences``, every place of every template: its label,
    first word (from 0; of a notice that begins before the text, 0), score, and whether it
    is a phrase that stands for itself.  Places are in order.

    Null and empty texts have no words and no places; repeated rows get the same; an empty
    table stays empty.  Input columns named like the results are replaced.
    """
    rows = packed(docs, text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            at = 0
            for texts in text_blocks(batch["text"]):
                words = Words(texts, IS_TERM, LOWER)
                found: list[list[dict]] = [[] for _ in range(len(texts))]
                for t, docs_of, starts, scores in index.find(words.hashes(), words.first):
                    for doc, start, score in zip(docs_of, starts, scores):
                        found[doc].append({"label": t.label, "first_word": max(0, int(start - words.first[doc])),
                                           "score": float(score), "is_phrase": t.words == t.phrase})
                for places in found:
                    places.sort(key=lambda m: (m["first_word"], m["label"]))
                yield pa.record_batch({"row": batch["row"].slice(at, len(texts)), "text": texts, "n_words": words.counts,
                                       "licences": pa.array(found, PLACES)})
                at += len(texts)

    schema = StructType([*rows.schema, StructField("n_words", LongType()), StructField("licences", ArrayType(MATCH))])
    return unpacked(rows.mapInArrow(scan, schema), docs, text, replaces_text=True)


PLACES = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("score", pa.float64()), ("is_phrase", pa.bool_())]))
