"""A small labelled training set for the PII tagger, for teams without their own labelled data.

All words, names, numbers and keys are synthetic and generated from templates.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.sources.tables import create_local_df

EXAMPLE_SCHEMA = "text string, spans array<struct<kind:string,start:long,end:long>>"

# Placeholders: 9 is a digit, X a hex digit, Z an alphanumeric, and W, N and U are lowercase,
# capitalized and uppercase words. Braces give a repeat count, and « » delimit the PII span.
PII_TEMPLATES = {
    "email": (
        "«W.W@W.com»",
        "«W99@W9.W.org»",
        "«W [at] W [dot] com»",
        "«W.W (at) W (dot) org»",
    ),
    "ip": (
        "«199.99.9.199»",
        "«99.199.199.99»",
        "«X{4}:X{3}:X{4}:X{4}:X{2}:X{4}:X{3}:X{4}»",
        "«2001:X{3}::X{4}:X{3}:X{4}»",
    ),
    "card": (
        "card «9{4} 9{4} 9{4} 9{4}»",
        "«9{4}-9{4}-9{4}-9{4}»",
        "card: «9{16}»",
        "Visa «9{16}»",
    ),
    "phone": (
        "«+1 (999) 999-9999»",
        "«+49 999 9{7}»",
        "«(999) 999-9999»",
        "«999-999-9999»",
        "call «999.999.9999»",
        "Tel: «0999 9{7}»",
        "phone «09 99 99 99 99»",
    ),
    "national_id": ("«999-99-9999»", "ssn: «999-99-9999»", "ssn «9{9}»"),
    "name": ("Mr. «N N»", "Dr. «N»", "Mrs «N»", "Prof. «N N»", "Ms. «N N-N»"),
    "secret": (
        'token = "«X{40}»"',
        "api_key = '«Z{32}»'",
        "password: «Z{11}9»",
        "Bearer «Z{48}»",
        "secret: «X{32}»",
        "key = «W_Z{24}»",
    ),
}
HEADING_TEMPLATE = " ".join("N" * 40)
PROSE_TEMPLATES = (*["W"] * 12, "W,", "W.", "W. N", "N", "N N", "W. N.")
NON_PII_TEMPLATES = (
    *(
        "U",
        "U U",
        "U!! U!!",
        "W | W",
        "W###",
        "W%%% W&&&",
        "(W)",
        '"W"',
        "W-W",
        "W: N",
        "W's",
    ),
    *(
        "9",
        "99",
        "999",
        "9999",
        "9.9",
        "99.99",
        "9,999",
        "99%",
        "$999",
        "(9999)",
        "9999-9999",
    ),
    *(
        "9{6}",
        "9{8}",
        "9{10}",
        "9{13}",
        "9{16}",
        "9{20}",
        "99 99 99",
        "9999 9999",
        "+9",
        "-99",
    ),
    *(
        "9999-99-99",
        "99.99.9999",
        "99/99/9999",
        "99:99",
        "99:99:99",
        "9.99.9",
        "9.9.9.9.9",
    ),
    *(
        "version 9.9.9",
        "order 9{12}",
        "isbn 999-9-999-99999-9",
        "commit X{40}",
        "sha X{32}",
    ),
    *(
        "W = 999",
        'W = "W"',
        "W_W",
        "W9",
        "U-U 9.9",
        "U-N-N: N-9.9",
        "@W",
        "W.com",
        "N (c) 9999 N",
    ),
    *("https://W.org/W/9{5}", "WWW", "NWWW", "UUU", "WWWWWW", "a", "de", "be", "="),
    *(
        "key W",
        "token W",
        "call W",
        "card W",
        "phone N",
        "secret W",
        "password W",
        "Dr W",
        "ms W",
    ),
    *(
        "N N N N N N N N N N N N",
        "N, N, N, N, N, N, N, N, N, N",
        "9 99 999 9999 99 9999 999 9 99",
    ),
)
ALPHABETS = {
    "9": string.digits,
    "X": "0123456789abcdef",
    "Z": string.ascii_letters + string.digits,
}
LETTERS = "eeeeaaiioouttnnsshhrrddllbcfgjkmpqvwyzéñü"
WORD_LENGTHS = (1, 2, 2, 2, 3, 3, 3, 4, 4, 5, 5, 6, 6, 7, 8, 9, 10, 12)


def generate_seed_examples(
    spark: SparkSession, count: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate synthetic text lines with hard negatives. Every other line also contains PII."""
    rng = Random(seed)
    lines = [_generate_example(rng, i % 2 == 0) for i in range(count)]
    headings = [
        (_expand_template(rng, HEADING_TEMPLATE), []) for _ in range(count // 100)
    ]
    return create_local_df(spark, [*lines, *headings], EXAMPLE_SCHEMA)


def _generate_example(rng: Random, include_pii: bool) -> tuple[str, list[dict]]:
    templates = [
        *rng.choices(PROSE_TEMPLATES, k=rng.randint(0, 8)),
        *rng.choices(NON_PII_TEMPLATES, k=2),
    ]
    kind = rng.choice(list(PII_TEMPLATES))
    if include_pii:
        templates.append(
            rng.choice(PII_TEMPLATES[kind]) + rng.choice(("", "", ",", "."))
        )
    rng.shuffle(templates)
    annotated = _expand_template(rng, " ".join(templates))
    spans = [
        {"kind": kind, "start": annotated.find("«"), "end": annotated.find("»") - 1}
    ]
    return re.sub("[«»]", "", annotated), spans if include_pii else []


def _expand_template(rng: Random, template: str) -> str:
    return re.sub(
        r"([9XZWNU])(?:\{(\d+)\})?",
        lambda match: _fill_placeholder(rng, match),
        template,
    )


def _fill_placeholder(rng: Random, match: re.Match) -> str:
    if match[1] in ALPHABETS:
        return "".join(rng.choices(ALPHABETS[match[1]], k=int(match[2] or 1)))
    word = "".join(rng.choices(LETTERS, k=rng.choice(WORD_LENGTHS)))
    return {"W": word, "N": word.capitalize(), "U": word.upper()}[match[1]]
