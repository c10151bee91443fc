"""Tests that Python workers retain little memory beyond what the current batch needs."""

import re
from pathlib import Path

import pyarrow as pa

from meterfold.llm import arrays
from meterfold.llm.byte_bpe import ByteLevelBpe, resolve_tokenizer_path
from meterfold.llm.queries import BYTE_TOKENIZER
from meterfold.llm.tasks import apply_in_slices


def test_freed_memory_is_returned_to_os_between_batches(spark, settings):
    retained_blocks = []

    def measure_rss_then_allocate(texts):
        rss_match = re.search(
            r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text()
        )
        blocks = [b"x" * 50_000 for _ in range(4000)]
        retained_blocks.extend(blocks[::-100])
        return pa.array([int(rss_match[1]) // 1024] * len(texts))

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    texts_df = spark.range(2, numPartitions=1).selectExpr("string(id) AS text")
    (first_rss_mb,), (second_rss_mb,) = texts_df.select(
        apply_in_slices(measure_rss_then_allocate, "long", "text")
    ).collect()
    assert second_rss_mb - first_rss_mb < 50


def test_encoding_typical_texts_loads_only_one_vocabulary(plain_encoding, monkeypatch):
    monkeypatch.setattr("meterfold.llm.byte_bpe.Tokenizer", None)
    texts = ["First words  differ ", "\n\nÉté<|endoftext|> it's", " \t12", ""]
    token_ids, _ = ByteLevelBpe(resolve_tokenizer_path(BYTE_TOKENIZER)).encode(
        *arrays.to_utf8(pa.array(texts))
    )
    assert token_ids.tolist() == [
        token_id for text in texts for token_id in plain_encoding(text).ids
    ]
