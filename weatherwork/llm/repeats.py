"""Exact substring deduplication using suffix sorting.

Two kinds of text are excluded from the sort up front without affecting the result:
exact duplicates of an earlier text, and passages that provably contain no duplicate substring.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.llm.frames import (
    shuffle_join_lookup,
    with_running_totals,
    to_utf8_bytes,
)
from weatherwork.llm.parcels import ScratchStorage, scratch_space
from weatherwork.llm.suffix_sort import BLOCK_SIZE, find_repeated_ranges
from weatherwork.llm.winnowing import split_by_anchor, find_candidate_passages
from weatherwork.workspace import checkpoint, checkpoint_with_metrics

MIN_BYTES = 100
# Larger inputs are sorted in independent partitions to bound splitters, tasks and disk usage.
BLOCKS_PER_SORT = 2**15
# Approximate growth in total size after partitioning, since the partitions' passages overlap.
SPLIT_GROWTH = 5


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Deduplicate substrings, returning each row's id, `n_bytes`, `removed` spans and `kept` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` bytes that also
    starts earlier, in the same document or one with a smaller id. Spans are maximal and may end
    inside a multi-byte character. Null text is treated as empty. Null ids sort last, different
    texts with the same id are ordered by digest, and identical rows are treated as one document
    and get the same result. Other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    doc_id = F.col(id_col)
    text = to_utf8_bytes(text_col)
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    keyed_df = docs.select(
        F.struct(doc_id.isNull().alias("is_last"), doc_id.alias("id"), digest).alias(
            "doc"
        ),
        text.alias("text"),
        F.length(text).cast("long").alias("n_bytes"),
    )
    has_min_length = F.col("n_bytes") >= min_bytes
    ranges_by_doc = _find_ranges_in_distinct_texts(
        keyed_df.where(has_min_length), min_bytes, block_size
    )
    joined_df = shuffle_join_lookup(keyed_df, ranges_by_doc, "doc")
    full_span = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))
    )
    is_duplicate = F.col("ranges").isNull() & has_min_length
    removed_spans = F.when(is_duplicate, full_span).otherwise(
        F.coalesce(_merge_ranges(F.col("ranges")), F.array())
    )

    @F.arrow_udf("binary")
    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, texts.to_pylist(), spans.to_pylist()), pa.binary()
        )

    has_removals = F.size("removed") > 0
    return joined_df.withColumn("removed", removed_spans).select(
        F.col("doc.id").alias(id_col),
        "n_bytes",
        "removed",
        F.coalesce(
            strip_spans(F.when(has_removals, F.col("text")), "removed"), "text"
        ).alias("kept"),
    )


def _find_ranges_in_distinct_texts(
    keyed_df: DataFrame, min_bytes: int, block_size: int
) -> DataFrame:
    """Return sorted, possibly overlapping repeated `ranges` for the first `doc` of each text."""
    first_docs = (
        keyed_df.groupBy("doc.digest", "n_bytes")
        .agg(F.min("doc").alias("doc"))
        .drop("digest")
    )
    first_docs, metrics = checkpoint_with_metrics(first_docs, n_bytes=F.sum("n_bytes"))
    doc_offsets = with_running_totals(first_docs, ["doc"], origin=F.col("n_bytes"))
    doc_offsets = checkpoint(doc_offsets.select("doc", "origin"))
    with scratch_space(keyed_df.sparkSession) as scratch:
        distinct_docs = keyed_df.select("doc", "text").dropDuplicates(["doc"])
        texts = distinct_docs.join(doc_offsets.hint("merge"), "doc")
        texts = scratch.keep(texts.drop("doc"))
        passages = scratch.replace(
            find_candidate_passages(texts, metrics["n_bytes"] or 0, min_bytes)
        )
        ranges = _find_ranges_by_partition(passages, min_bytes, block_size, scratch)
        sorted_ranges = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
            "ranges"
        )
        ranges_by_doc = shuffle_join_lookup(
            doc_offsets, ranges.groupBy("origin").agg(sorted_ranges), "origin"
        )
        ranges_by_doc = ranges_by_doc.select(
            "doc", F.coalesce("ranges", F.array()).alias("ranges")
        )
        return scratch.replace(ranges_by_doc)


def _find_ranges_by_partition(
    passages: DataFrame, min_bytes: int, block_size: int, scratch: ScratchStorage
) -> DataFrame:
    """Run `find_repeated_ranges` on the passages, partitioning them if too large for one sort."""
    size_expr = F.sum(F.length("text"))
    n_bytes = passages.agg(size_expr).first()[0] or 0
    max_sort_bytes = BLOCKS_PER_SORT * block_size
    if n_bytes <= max_sort_bytes:
        return scratch.replace(
            find_repeated_ranges(passages, n_bytes, min_bytes, scratch, block_size)
        )
    partitioned_df = split_by_anchor(
        passages, min_bytes, SPLIT_GROWTH * n_bytes // max_sort_bytes
    )
    partitioned_df = partitioned_df.repartitionByRange(
        "part", "position"
    ).sortWithinPartitions("part")
    partitioned_df = scratch.replace(partitioned_df)
    range_dfs = []
    for part_id, n_bytes in partitioned_df.groupBy("part").agg(size_expr).collect():
        part_df = partitioned_df.where(F.col("part") == part_id)
        part_scratch = ScratchStorage(partitioned_df.sparkSession)
        range_dfs.append(
            part_scratch.replace(
                find_repeated_ranges(
                    part_df, n_bytes, min_bytes, part_scratch, block_size
                )
            )
        )
    return reduce(DataFrame.union, range_dfs)


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and ends must be in ascending order."""
    start_ranges = F.filter(
        ranges, lambda r, i: (i == 0) | (r.start > F.get(ranges, i - 1).end)
    )
    last_index = F.size(ranges) - 1
    end_ranges = F.filter(
        ranges, lambda r, i: (i == last_index) | (r.end < F.get(ranges, i + 1).start)
    )
    return F.zip_with(
        start_ranges, end_ranges, lambda first, last: first.withField("end", last.end)
    )


def _remove_spans(text: bytes | None, spans: list[dict]) -> bytes | None:
    if text is None:
        return None
    boundaries = [0, *(offset for span in spans for offset in span.values()), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
