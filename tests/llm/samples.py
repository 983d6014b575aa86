"""Small test corpora. All texts are synthetic."""

import random

from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo mi ne su ta ri vo é ü".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "  lead and trail  \n\n",
    "it's we'll 'tis, they'd've\n\n\nnext\r\nline",
    "a\xa0 b \xa0c  \u3000d \u2028 e\x85 f\x1c g",
    "ÉCOLE Straße ｆｕｌｌ ﬁn e\u0301",
    "한국어 텍스트 日本語のテキスト 😀😀 👩‍🚀",
    "nul\x00byte 12345 3.14 a1b2",
    "a  <|endoftext|> b<|endoftext|>c <s> </s>",
    " " * 70 + "x" + "=" * 90 + "a" * 200,
]


def words(n: int, seed) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def generate_prose(n_words: int, seed) -> str:
    """Generate random words arranged into sentences and lines."""
    rng = random.Random(f"marks {seed}")
    parts = []
    starts_sentence = True
    for word in words(n_words, seed):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def make_corpus(spark, texts, n_partitions: int = 3):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, DOCS_SCHEMA, enumerate(texts)).repartition(n_partitions)
