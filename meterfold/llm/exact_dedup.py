"""Exact duplicates, found by a 128-bit content hash and confirmed byte by byte.

Only built-in functions are used. Groups are formed from the hashes alone, and only the texts that
share a hash are compared. Both steps salt their groups, so one text may fill much of the corpus.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterfold.llm.documents import (
    KEY,
    select_keyed_text,
    or_empty,
    filter_by_results,
    join_results,
)
from meterfold.llm.tasks import materialize_and_cleanup, with_group_aggregates
from meterfold.operators.relational import aggregate
from meterfold.sources.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]
ContentHash = Callable[[Column], Column]

_BLOOM_FILTER_WORDS = 1 << 20


def mark_exact_duplicates(
    documents: DataFrame,
    keep: KeepStrategy = "smallest",
    content_hash: ContentHash = F.md5,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows whose texts have the same bytes form a group, and the one with the smallest or largest
    ``doc_id`` is kept. The result does not depend on ``content_hash``; collisions only cost time.

    Null and empty texts are equal, and long texts are compared whole. Repeated rows all count in
    ``group_size``, and only one of them is kept. A row without an id is a group of its own. Other
    columns pass through unless they have the name of a result. An empty table stays empty.
    """
    return join_results(
        documents,
        _find_duplicates(documents, keep, content_hash),
        keep_id=F.coalesce("keep_id", "doc_id"),
        group_size=F.coalesce("group_size", F.lit(1)),
        kept=_is_kept(),
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """The rows that ``mark_exact_duplicates`` keeps, with their own columns unchanged."""
    return filter_by_results(
        documents, _find_duplicates(documents, keep, F.md5), _is_kept()
    )


def _is_kept() -> Column:
    return F.expr("is_first AND (keep_id IS NULL OR keep_id = doc_id)")


def _find_duplicates(
    documents: DataFrame, keep: KeepStrategy, content_hash: ContentHash
) -> DataFrame:
    """The ``keep_id`` and ``group_size`` of each document that shares its hash."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    contents = (
        select_keyed_text(documents)
        .filter("doc_id IS NOT NULL")
        .select(*KEY, or_empty("text").cast("binary").alias("bytes"))
    )

    def compute() -> DataFrame:
        hashed = materialize(
            contents.select(*KEY, content_hash(F.col("bytes")).alias("digest"))
        )
        groups = with_group_aggregates(
            hashed.withColumn("size", F.lit(1)), ["digest"], "doc_id", size=F.sum
        )
        suspects = materialize(
            groups.filter("size > 1").select(*KEY, "digest").distinct()
        )
        members = materialize(_join_candidate_contents(suspects, contents)).withColumns(
            {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
        )
        compared = with_group_aggregates(
            members, ["digest", "bytes"], "doc_id", keep_id=best, group_size=F.sum
        )
        return compared.select(*KEY, "keep_id", "group_size").distinct()

    return materialize_and_cleanup(documents.sparkSession, compute)


def _join_candidate_contents(suspects: DataFrame, contents: DataFrame) -> DataFrame:
    """Join the suspects to their bytes, without moving most other texts.

    The suspects grow with the corpus and are never broadcast. A sieve with a bit for each is, since
    it has a fixed number of words at most. The fuller it gets, the more texts pass it in vain.
    """
    word = f"pmod(version, {_BLOOM_FILTER_WORDS:d})"
    bit = "shiftleft(1L, int(version >>> 58))"
    sieve = aggregate(suspects, [F.expr(word).alias("word")], f"bit_or({bit}) AS bits")
    is_marked = F.expr(f"word = {word} AND bits & {bit} != 0")
    sifted = contents.join(F.broadcast(sieve), is_marked, "left_semi")
    return sifted.join(suspects.hint("merge"), KEY)
