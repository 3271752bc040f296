"""Small test corpora. All texts, names, addresses and credentials here are synthetic."""

import random

from tests.helpers import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Possible input columns whose names collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = "kept score key row ids bucket node text_hash fingerprint spans vector fit label own _salt _rank".split()
EDGE_CASE_SCHEMA = ", ".join(
    [DOCUMENT_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMNS)]
)

_SYLLABLES = {
    "en": "th he in er an re on at nd ing".split(),
    "de": "sch ung keit ein ber ü ß ch ge ver".split(),
    "ru": "пр ст но ов ра ко на то ли ен".split(),
}


def generate_text(seed: int, words: int = 80, lang: str = "en") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    tokens = []
    for _ in range(words):
        word = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        starts_sentence = not tokens or "." in tokens[-1]
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0]
        tokens.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(tokens).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "two words",
    "1234 !!! ---",
    "Same Text É",
    "SAME TEXT É",
    "same text é",
    "it's  two  spaces,  \n\n we'll see\u0085 \x1c \x00 nul. ",
    "é ́ ΟΔΟΣ İİ 漢字かな 🙂🙂﻿ <|endoftext|>, done!?",
    "a b c a b c a b c\nline\nline\r\n \n \nline",
    "a" * 30_000,
    generate_text(0, words=250_000),
]

EDGE_CASE_ROWS = [
    *((doc_id, text, "en", "web", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (-5, generate_text(1), None, None, 3),
    (2**62, generate_text(2), "de", None, 3),
    (None, generate_text(3), None, "web", 3),
    (50, generate_text(4), "en", "web", 3),
    (50, generate_text(4), "en", "web", 3),
    (51, generate_text(5), "en", "web", 3),
    (51, generate_text(6), "en", "web", 3),
]


def make_documents_df(spark, rows):
    """Create a documents DataFrame, padding rows to five columns with nulls and adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [
        (*row, *[None] * (5 - len(row)), *CONFLICTING_COLUMNS) for row in rows
    ]
    return make_df(spark, padded_rows, EDGE_CASE_SCHEMA)
