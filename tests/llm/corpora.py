"""Small synthetic corpora and helpers for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

MAX_RANK = 2**63 - 1
# Column names the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "doc_rank Text_Hash found computed block bucket size copy start hash lost language score fit a.b"
).split()


def documents(
    spark: SparkSession, rows: list[tuple], **extra_columns: list
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples, with extra columns given as keyword arguments."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    )


def make_indexed_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a `documents` DataFrame with each row's input index in the `row` column."""
    return documents(spark, rows, row=pa.array(range(len(rows)), pa.int64()))


def collect_in_order(df: DataFrame) -> list[dict]:
    """Collect a DataFrame derived from `make_indexed_documents` in its original input order."""
    return df.toArrow().sort_by("row").to_pylist()


def get_doc_rank(doc_id: int | None) -> int:
    return MAX_RANK if doc_id is None else doc_id


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def positions_to_spans(positions: set[int]) -> list[dict]:
    """Merge consecutive positions into maximal half-open spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"e{rng.randrange(10**6)}"], [], [words[pos]] * 2]
        )
    return " ".join(words)


def generate_edge_case_corpus(seed: int = 0) -> list[tuple]:
    """Generate rows with exact and near duplicates, shared lines and passages, periodic text and other edge cases."""
    rng = random.Random(seed)
    passages = [generate_text(rng, length) for length in (9, 19, 20, 21, 60, 200)] + [
        "größe übermäßig 東京 🙂 " * 7
    ]
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "One",
        "one two three",
        "a" * 3000,
        "a" * 70,
        "ab " * 400,
        "x\0y " * 30,
    ]
    texts += [
        "\0" * 80,
        "é" * 40 + "a",
        "è" + "é" * 40,
        "no break " * 25,
        generate_text(rng, 30_000),
        generate_text(rng, 900, 2),
    ]
    for _ in range(70):
        parts = [
            rng.choice([generate_text(rng, rng.randrange(1, 40)), rng.choice(passages)])
            for _ in range(rng.randint(1, 6))
        ]
        texts.append(rng.choice(["\n", " ", "\r\n", " \n\t"]).join(parts))
    originals = [generate_text(rng, rng.randrange(50, 300)) for _ in range(8)]
    texts += originals + [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(6))
        for _ in range(60)
    ]
    texts += (
        [text.upper() for text in originals[:2]]
        + rng.sample(texts, 10)
        + [generate_text(rng, 900, 2)]
    )
    rng.shuffle(texts)
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [
        *rows,
        *rows[:5],
        (None, originals[0]),
        (None, generate_text(rng, 50)),
        (None, None),
        (rows[7][0], generate_text(rng, 70)),
    ]
