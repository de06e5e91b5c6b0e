"""Small text collections for the tests. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = ("river stone quiet market window garden letter morning copper engine valley signal winter paper candle "
         "bridge forest yellow planet museum").split()


def prose(seed: int, n: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + (pick.choice([".", ",", "\n"]) if pick.random() < 0.1 else "") for _ in range(n))


#: Nulls, blanks, control characters, other scripts, repeats and one very long word and text.
ODD_TEXTS = [None, "", " \t\n\x0b\x0c\r ", "one", "a b c\x1cd", "Straße ÉCOLE ΣΟΦΟΣ İstanbul é 漢字 🎉",
             "x" * 5000, "same line\nsame line\n\nsame line \n", "a b c a b c a b c", "1 2 3 !!! ### $5",
             "the cat <|endoftext|> sat", prose(1), prose(1), prose(2, 4000)]


def frame(spark, texts, **columns):
    """A documents table with these texts; ``columns`` gives lists for other columns."""
    rows = [(columns.get("doc_id", range(len(texts)))[i], text, columns.get("lang", [None] * len(texts))[i],
             columns.get("source", [None] * len(texts))[i], None if text is None else len(text))
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
