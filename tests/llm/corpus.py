"""Small made-up documents for the tests of the text operators."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in (
        ("doc_id", T.LongType()), ("text", T.StringType()), ("lang", T.StringType()),
        ("source", T.StringType()), ("n_chars", T.LongType()),
    )]
)
SYLLABLES = "ba do ki lu me no pa ri so tu va we xi yo zu".split()


def sentence(rng, words):
    """Made-up prose of so many words."""
    picked = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(picked).capitalize() + "."


def frame(spark, texts, **columns):
    """Documents numbered from 0 with the given texts."""
    rows = [
        (i, t, columns.get("lang", [None] * len(texts))[i], "made-up", None if t is None else len(t))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Texts that break careless code: none, blank, one word, odd white space, one very long, characters
    of several bytes, combining marks, repeated rows and marker strings of tokenizers."""
    rng = random.Random(5)
    return [
        None, "", " \n\t ", "word", "Word", "two words", "a\x1fb\x0bc d e\x85f",
        sentence(rng, 9000), "İstanbul İ ΣΣ J̌ ﬁn \U0001f600\U0001f680 é",
        "don't I'LL <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> 12345 ... ?!", "x" * 3000, "same text twice", "same text twice",
    ]
