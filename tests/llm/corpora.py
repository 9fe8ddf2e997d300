"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.operators.frames import create_small_dataframe

# Stop words and syllables for three synthetic languages.
LANGUAGES = {
    "en": ("the of and to in is".split(), "th er on an re he ed nd ha ing".split()),
    "de": (
        "der die und von mit ist".split(),
        "sch ung keit ver ge ä ü ß ber ein".split(),
    ),
    "fr": ("le la de et pour est".split(), "eau ou é è ç ment oi aux elle vi".split()),
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = """
    key keys row score label count part origin word rare component kept digest spans start end
    pieces rest rate copies described posteriors n_tokens ids held_out spots width block a.b
""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed: object, num_words: int, language: str = "en") -> str:
    """Generate sentences in a synthetic language, deterministically for a given seed."""
    rng, (stop_words, syllables) = random.Random(str(seed)), LANGUAGES[language]

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(stop_words)
        stem = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        return stem + rng.choice([""] * 9 + ["."])

    return " ".join(generate_word() for _ in range(num_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, duplicates, extreme IDs, and very long texts and words."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "ONE"),
        (6, "Ünïcode  😀 漢字  x\x00y \x1c it's  \n\n<|endoftext|> done "),
        (7, generate_prose(7, 60)),
        (7, generate_prose(7, 60)),
        (8, generate_prose(7, 60)),
        (9, generate_prose(9, 40)),
        (9, generate_prose("another", 50)),
        (None, generate_prose(10, 30)),
        (None, None),
        (-(2**63), generate_prose(11, 30_000)),
        (2**63 - 1, "ab" * 10_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence[object]], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id``, ``text``, extra and clashing columns."""
    df = create_small_dataframe(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).repartition(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
