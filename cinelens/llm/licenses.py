"""Licences stated in texts: known sentences become identifiers, and ordered rules read the identifier sequence."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A version number as two groups; the second is empty if only the main version is named.
VERSION = r"(\d)(?: (\d))?"
LATER = rf"version {VERSION} (?:of the license )?or (?:at your option )?any later version(?: .*)?"
UNDER = r".*\b(?:released|licensed|distributed|available) under (?:the |a )?(?:terms of (?:the )?)?"
PUBLISHED = "as published by the free software foundation(?: inc)?"
GNU = {"gpl": "gnu general public license", "lgpl": "gnu (?:lesser|library) general public license", "agpl": "gnu affero general public license"}

#: Licence sentences by identifier, as patterns over lower-case words and numbers with single spaces; the first that
#: fits counts.  A notice that a semicolon cuts in two has an identifier for each half.
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy .*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all .*",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that .*",
    "as-is": r"(?:the|this) software is provided (?:by .* )?as is (?:and (?:any|the author)|without warranty) .*",
    "mit-name": UNDER + "mit license",
    "isc-name": UNDER + "isc license",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that .*",
    "bsd-source": r"(?:\d )?redistributions of source code must retain the above copyright notice .*",
    "bsd-binary": r"(?:\d )?redistributions in binary form must reproduce the above copyright notice .*",
    "bsd-names": r"(?:\d )?neither the names? of .* may be used to endorse or promote products .*",
    "bsd-clauses": UNDER + r"(?=.*\bbsd\b)(?:bsd )?(\d) clause(?: bsd)?(?: license)?",
    "bsd-name": UNDER + "bsd(?: style)? license",
    "apache-2": r".*\blicensed under the apache license version 2 0(?: the license)?",
    "apache-name": UNDER + r"apache(?: software)?(?: license)? (?:version |v)?2(?: 0)?(?: license)?",
    "apache-use": r"you may not use this file except in compliance with the license",
    **{f"{k}-later": rf".*\b{name} .*{LATER}" for k, name in GNU.items()},
    **{f"{k}-terms": rf".*\b{name} {PUBLISHED}" for k, name in GNU.items()},
    **{f"{k}-before": rf".*\b{name} (?:version |v){VERSION} (?:only )?{PUBLISHED}" for k, name in GNU.items()},
    **{f"{k}-after": rf".*\b{name} {PUBLISHED} version {VERSION}(?: of the license)?(?: only)?" for k, name in GNU.items()},
    "later": rf"(?:either )?{LATER}",
    "version": rf"version {VERSION}(?: of the license)?(?: only)?",
    "gpl-name": rf"{UNDER}{GNU['gpl']} (?:version |v){VERSION}",
    **{f"{k}-name": rf".*\b{GNU[k]} (?:version |v){VERSION}(?: .*)?" for k in ("lgpl", "agpl")},
    "cc": r".*\blicensed under (?:a |the )?(?:cc|creative commons) (by(?: nc| sa| nd){0,2}|zero|0) (\d) (\d)(?: (?:international|unported|generic))?(?: public)?(?: license)?",
    "mpl-2": r".*\bsubject to the terms of the mozilla public license v(?:ersion)? ?2 0",
    "reserved": r"(?:copyright .*)?all rights reserved",
}
#: Identifier sequences and the licence that they state; the first rule that fits at a place wins.
RULES = (
    (("mit-grant", "mit-notice", "as-is"), "MIT"),
    (("isc-grant", "as-is"), "ISC"),
    (("isc-grant",), "ISC"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "as-is"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "as-is"), "BSD-2-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("bsd-clauses",), "BSD-{}-Clause"),
    (("bsd-name",), "BSD"),
    (("apache-2", "apache-use"), "Apache-2.0"),
    (("apache-2",), "Apache-2.0"),
    (("apache-name",), "Apache-2.0"),
    (("mit-grant",), "MIT"),
    (("mit-name",), "MIT"),
    (("isc-name",), "ISC"),
    *(rule for k in GNU for rule in (
        ((f"{k}-terms", "later"), f"{k.upper()}-{{}}.{{}}-or-later"),
        ((f"{k}-terms", "version"), f"{k.upper()}-{{}}.{{}}-only"),
        ((f"{k}-terms",), k.upper()),
        ((f"{k}-later",), f"{k.upper()}-{{}}.{{}}-or-later"),
        *(((f"{k}-{form}",), f"{k.upper()}-{{}}.{{}}-only") for form in ("before", "after", "name")))),
    (("cc",), "CC-{}-{}.{}"),
    (("mpl-2",), "MPL-2.0"),
    (("spdx",), "{}"),
    (("reserved",), "proprietary"),
)
KNOWN = {name: re.compile(pattern) for name, pattern in SENTENCES.items()}
CUE = re.compile(r"licen[cs]e|permi(?:ssion|tted)|redistributi|as\s+is|all\s+rights\s+reserved|names?\s+of|version\s+\d", re.I | re.A)
#: The full stop of "v. 2.0" ends no sentence.
SENTENCE_END = re.compile(r"(?<=[.!?;:])(?<!\b[vV]\.)\s+(?=\S)|\n\s*\n")
#: A line that states the licence by its identifier.
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]*[A-Za-z0-9+](?:[ \t]+(?:AND|OR|WITH)[ \t]+[A-Za-z0-9.+-]*[A-Za-z0-9+])*)")
DENIED = re.compile(r"\b(?:not|never|no longer)(?: \w+)? (?:released|licensed|distributed|available) under\b")
#: What may follow a licence's name.
POINTER = re.compile(r"(?<=[a-z0-9]) (?:please )?(?:see|refer to|as found in) (?:the )?(?:\w+ )?(?:licen[cs]e|copying|file)\b.*")
#: The parts of a Creative Commons licence's full name and their short forms.
COMMONS = {"attribution": "by", "non ?commercial": "nc", "share ?alike": "sa", "no ?deriv(?:ative)?s": "nd"}
SCHEMA = "licenses array<string>, sentences array<string>, n_unread long"


def normalise(sentence: str) -> str:
    plain = POINTER.sub("", " ".join(re.findall(r"[a-z0-9]+", sentence.lower())))
    if "creative commons" in plain:
        for name, short in COMMONS.items():
            plain = re.sub(rf"\b{name}\b", short, plain)
    return plain


def recognise(text: str) -> list[tuple[str, tuple[str, ...]]]:
    """Identifiers of the text's licence sentences in order, each with the versions it names.

    A sentence that denies a licence has none.
    """
    found = []
    if CUE.search(text):
        for k, part in enumerate(SPDX.split(text)):
            if k % 2:
                found.append(("spdx", (part,)))
                continue
            for sentence in SENTENCE_END.split(part):
                if CUE.search(sentence) and not DENIED.search(plain := normalise(sentence)):
                    hit = next(((name, m.groups()) for name, known in KNOWN.items() if (m := known.fullmatch(plain))), None)
                    found += [hit] if hit else []
    return found


def conclude(found: list[tuple[str, tuple[str, ...]]]) -> tuple[list[str], int]:
    """The licences that the rules read from an identifier sequence, and how many identifiers no rule took.

    Reserved rights count only where no licence is stated.
    """
    names, at, unread = [], 0, 0
    while at < len(found):
        for sequence, license_name in RULES:
            if tuple(name for name, _ in found[at: at + len(sequence)]) == sequence:
                parts = [p if name == "spdx" else (p or "0").upper().replace(" ", "-") for name, groups in found[at: at + len(sequence)] for p in groups]
                names.append(license_name.format(*parts))
                at += len(sequence)
                break
        else:
            unread, at = unread + 1, at + 1
    return [name for name in dict.fromkeys(names) if name != "proprietary" or set(names) == {name}], unread


def licenses(text: Column | str) -> Column:
    """Licences, recognised sentences and unread sentences of a text column; a null text counts as empty."""

    @F.arrow_udf(SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            found = recognise(value.as_py() or "")
            names, unread = conclude(found)
            rows.append({"licenses": names, "sentences": [name for name, _ in found], "n_unread": unread})
        return pa.array(rows, pa.struct([("licenses", pa.list_(pa.string())), ("sentences", pa.list_(pa.string())), ("n_unread", pa.int64())]))

    return scan(text)


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document with the licences that it states; other columns are dropped."""
    return docs.select("doc_id", licenses("text").alias("l")).select("doc_id", "l.*")
