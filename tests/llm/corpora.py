"""Small test corpora. All words, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from repo_pulse.sources.tables import create_local_df

SYLLABLES = "ka lo mi ren tu sha vo né zi pla dor ün que ba fi gos".split()
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row_key start ends words group score target row item length rank spans ids".split()
)


def generate_text(rng: Random, num_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def edited(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = generate_text(rng, rng.choice([0, 1, 1, 2])).split()
    return " ".join(words)


def make_edge_case_corpus(seed: int = 1) -> list[tuple]:
    """Build a corpus with duplicates, shared passages, a frequent line and null/empty/long rows."""
    rng = Random(seed)
    passage = generate_text(rng, 70)
    frequent_line = generate_text(rng, 16)
    long_text = generate_text(rng, 6000)
    originals = [generate_text(rng, rng.randint(30, 200)) for _ in range(25)]
    texts = [
        *originals,
        *originals[:3] * 2,
        *(edited(rng, text, rng.randint(1, 4)) for text in originals[:12] * 2),
        *(
            f"{generate_text(rng, n)} {passage}\n{generate_text(rng, 20 - n)}"
            for n in range(0, 21, 4)
        ),
        *(f"{frequent_line}\n{generate_text(rng, 40)}" for _ in range(30)),
        *(
            long_text,
            edited(rng, long_text, 2),
            "echo " * 400,
            "x" * 700,
            "漢字🙂 " * 40,
        ),
        *(
            None,
            "",
            " \t\n",
            "one",
            "ONE",
            "one two",
            "one  two\n",
            "É",
            "é",
            "a b c\0d",
        ),
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    duplicate_row = (500, generate_text(rng, 60))
    null_id_rows = [(None, originals[5]), (None, generate_text(rng, 50)), (None, None)]
    extreme_id_rows = [(2**63 - 1, originals[6]), (-(2**63), originals[7])]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (500, originals[8]),
        *null_id_rows,
        *extreme_id_rows,
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a ``doc_id`` and ``text`` DataFrame with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, "doc_id long, text string")
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )
