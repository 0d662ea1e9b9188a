"""Helpers for building small synthetic test corpora."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "row_key",
    "text_key",
    "found",
    "once",
    "label",
    "spans",
    "key",
    "odd.`name",
]

SYLLABLES = {
    "en": "th er an re on he in ed nd ha ing tion wh ly ou ea".split(),
    "de": "en sch ein ch ung keit ä ö ü ß ver pf tz lich ie au".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ще жи ть ля зд".split(),
}


def generate_text(seed, n_words, language="en"):
    rng = random.Random(f"{seed} {language}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(5)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def with_conflicting_columns(df):
    escaped_names = [name.replace("`", "``") for name in CONFLICTING_COLUMNS]
    return df.selectExpr("*", *(f"'extra' as `{name}`" for name in escaped_names))


def sort_rows(rows):
    """Return the rows of an iterable or DataFrame as tuples, sorted by repr to handle nulls."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )
