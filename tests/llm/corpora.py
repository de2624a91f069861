"""Small test corpora. All texts are synthetic."""

import random
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tickframe.llm.queries import default_tokenizer_path
from tickframe.session import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "count",
    "label",
    "group",
    "start",
    "length",
    "spans",
    "signature",
    "word",
    "row",
)
CONFLICTING_COLUMNS += (
    "wanted_id",
    "text_hash",
    "n_shingles",
    "component_id",
    "with.dot",
)


def make_random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text. Texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def _make_word(word_id: int) -> str:
    return "".join(
        ("ba", "ke", "mi", "no", "pu", "ré", "sa", "ti", "vo", "zu")[int(digit)]
        for digit in str(word_id)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Return the text with the words at the given positions prefixed by ``mark``."""
    return " ".join(
        f"{mark}{word}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (id, text) rows, adding columns that collide with internal names."""
    extra_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    padded_rows = [(*row, None, *CONFLICTING_COLUMNS[1:]) for row in rows]
    return create_small_df(
        spark, padded_rows, f"doc_id long, text string, {extra_ddl}"
    ).repartition(3)


def deduplicate_rows(rows: list[tuple]) -> dict[int, str]:
    """Return the lexicographically greatest text per non-null id, ordered by id. Null texts become empty strings."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def reference_token_ids(text: str, tokenizer_path: str | None = None) -> list[int]:
    """Encode the full text with the tokenizers library and return its token ids."""
    return (
        _load_tokenizer(tokenizer_path or default_tokenizer_path())
        .encode(text, add_special_tokens=False)
        .ids
    )


@cache
def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


EDGE_CASE_ROWS = [
    (-5, None),
    (9001, ""),
    (9002, " \t\n"),
    (9003, None),
    (9004, "One"),
    (9005, "oNE\n"),
    (9006, "the same row twice, long enough for every operator to look at it"),
    (9006, "the same row twice, long enough for every operator to look at it"),
    (9007, "a first text of one id"),
    (9007, "a second text of one id"),
    (None, "a text without an id"),
    (9008, "É\u00a0é 漢字 🙂 \x00 <|endoftext|> e\u0301"),
    (2**40, make_random_text(99, 60_000)),
]
