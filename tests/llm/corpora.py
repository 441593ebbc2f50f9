"""Synthetic text generators and a query plan inspection helper for tests."""

from __future__ import annotations

import io
import random
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

FUNCTION_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is"],
    "de": ["der", "die", "und", "zu", "für", "ist"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "É\u00a0É \u2003 x\x1cy \x85",
    "😀 日本語 \x00 end",
]
_SYLLABLES = [
    "ba",
    "ker",
    "lo",
    "min",
    "sa",
    "tur",
    "vé",
    "ox",
    "ri",
    "pel",
    "an",
    "qui",
]


def prose(seed: int, words: int = 200, lang: str = "en") -> str:
    """Generate sentences of pseudo-words, with about 40% of the words drawn from the language's function words."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=3))
        word = rng.choice(FUNCTION_WORDS[lang]) if rng.random() < 0.4 else pseudo_word
        return {0: word.capitalize(), 11: f"{word}."}.get(position % 12, word)

    return " ".join(map(generate_word, range(words)))


def junk(seed: int, words: int = 200) -> str:
    """Generate low-quality text with one of four defects: symbols, all caps, a keyword list or repeated words."""
    clean_words = prose(seed, words).split()
    return [
        " ".join(f"{word}$$$" for word in clean_words),
        " ".join(f"{word.upper()}!!" for word in clean_words),
        " | ".join(word for word in clean_words if len(word) > 4),
        " ".join(word for word in clean_words[: words // 10] for _ in range(10)),
    ][seed % 4]


def has_python_stage(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in a Python worker."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return bool(re.search("EvalPython|InPandas|InArrow", plan.getvalue()))
