import random
from collections import Counter

import pyarrow as pa

from cellgauge.llm.census import process_with_hash_counts
from tests.llm.corpora import documents, generate_text


def test_counts_across_blocks_and_deduplicates_rows_before_shuffle(spark):
    class WordCountProcessor:
        def __init__(self, block):
            self.words = block.texts.raw.decode().split()
            self.hashes = block.texts.hashes(block.texts.words())

        def conclude(self, counts):
            return pa.table({"word": self.words, "total": counts.total})

    rng = random.Random(0)
    rows = [(doc_id, generate_text(rng, 20, 300)) for doc_id in range(50)]
    counts_df = process_with_hash_counts(
        documents(spark, rows + rows[:1] * 500),
        WordCountProcessor,
        "word string, total long",
        5,
        10_000,
    )
    expected = Counter(word for _, text in rows for word in text.split())
    assert Counter(map(tuple, counts_df.collect())) == {
        (word, count): count for word, count in expected.items()
    }
    assert (
        "row_number(), 1, Partial"
        in counts_df._jdf.queryExecution().executedPlan().toString()
    )
