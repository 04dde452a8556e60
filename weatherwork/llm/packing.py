"""Build training batches that minimize padding for a given number of length buckets."""

import base64
import os
import re
from collections import deque
from collections.abc import Iterator, Mapping
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.llm.arrays import (
    Batches,
    expand_ranges,
    to_list_array,
    rebatch_by_text_size,
)
from weatherwork.llm.frames import (
    shuffle_join_lookup,
    sanitize_text,
    with_running_totals,
    unpack,
)
from weatherwork.workspace import checkpoint, checkpoint_to_parquet

MAX_LENGTH = 8_192
N_BUCKETS = 16
TOKEN_BUDGET = 65_536

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokenizer can't handle very long words or whitespace runs, so text is encoded in chunks.
# Chunks end between a word and a space (already a token boundary), or else at 8,192 characters.
TEXT_CHUNK_PATTERN = re.compile(r".{1,8192}\Z|.{0,8191}\S(?= )|.{8192}", re.DOTALL)


def pack_documents(
    docs: DataFrame,
    vocab_path: str | None = None,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    keep_tokens: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and batch the resulting sequences. See `tokenize` and `assign_batches`."""
    sequences = tokenize(docs, vocab_path, max_length, keep_tokens, id_col, text_col)
    order_cols = [id_col, "token_start"]
    if not keep_tokens:
        return assign_batches(
            sequences, order_cols, "n_tokens", n_buckets, token_budget
        )
    # Batch assignment copies rows several times, so stage the tokens in Parquet and rejoin them.
    staged_df = checkpoint_to_parquet(
        sequences.withColumn("sequence_key", F.monotonically_increasing_id()), "tokens"
    )
    batched_df = assign_batches(
        staged_df.drop("tokens"), order_cols, "n_tokens", n_buckets, token_budget
    )
    assignments = checkpoint(batched_df.drop(*sequences.columns))
    return shuffle_join_lookup(staged_df, assignments, "sequence_key").drop(
        "sequence_key"
    )


def tokenize(
    docs: DataFrame,
    vocab_path: str | None = None,
    max_length: int = MAX_LENGTH,
    keep_tokens: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize texts into sequences with id, `token_start`, `n_tokens` and optionally `tokens`.

    `vocab_path` is a tiktoken rank file, by default `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`.
    An end-of-text token (the highest token id + 1) is appended to every text, so null or
    empty texts produce a one-token sequence. Texts over `max_length` tokens are split into
    several sequences. Input rows are not deduplicated.
    """
    path = Path(vocab_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    end_of_text = np.array([max(ranks.values()) + 1], dtype=np.uint32)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def tokenize_batches(batches: Batches) -> Batches:
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )
        for batch in rebatch_by_text_size(batches):
            encoded = [
                np.concatenate(
                    [
                        *map(
                            encoding.encode_to_numpy, TEXT_CHUNK_PATTERN.findall(text)
                        ),
                        end_of_text,
                    ]
                )
                for text in batch["text"].to_pylist()
            ]
            token_counts = np.array([len(tokens) for tokens in encoded])
            n_sequences = -(-token_counts // max_length)
            row_indices = np.repeat(np.arange(len(batch)), n_sequences)
            starts = (
                expand_ranges(np.zeros_like(token_counts), n_sequences) * max_length
            )
            lengths = np.minimum(token_counts[row_indices] - starts, max_length).astype(
                np.int32
            )
            columns = {
                "id": batch["id"].take(row_indices),
                "token_start": starts,
                "n_tokens": lengths,
            }
            if keep_tokens:
                tokens = np.concatenate(encoded).astype(np.int32)
                columns["tokens"] = to_list_array(np.cumsum([0, *lengths]), tokens)
            yield pa.record_batch(columns)

    schema = (
        "id long, token_start long, n_tokens int" + ", tokens array<int>" * keep_tokens
    )
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", id_col)


def assign_batches(
    sequences: DataFrame,
    order_cols: list[str],
    length_col: str = "n_tokens",
    n_buckets: int = N_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Add each sequence's `padded_length` and zero-based `bucket`, `batch_id` and `slot`.

    Each batch holds as many padded sequences from one bucket as fit in `token_budget`, sorted
    by `order_cols` with nulls first; only a bucket's last batch may be partial. Existing columns
    with the output names are replaced. Lengths must be between 1 and `token_budget`, which also
    limits the size of the histogram used to choose bucket boundaries.
    """
    rows = checkpoint(
        sequences.select(
            F.struct("*").alias("row"),
            F.col(length_col).alias("length"),
            F.struct(
                F.struct(*order_cols), length_col, F.monotonically_increasing_id()
            ).alias("order"),
        )
    )
    histogram = dict(rows.groupBy("length").count().limit(token_budget + 1).collect())
    if not all(
        length is not None and 1 <= length <= token_budget for length in histogram
    ):
        raise ValueError(
            f"{length_col} must lie between 1 and the token budget, {token_budget}"
        )
    bounds = find_optimal_bucket_bounds(histogram, n_buckets) or [token_budget]
    counts = list(_bucket_counts(histogram, bounds))
    batch_sizes = [token_budget // bound for bound in bounds]
    n_batches = [
        -(-count // batch_size) for count, batch_size in zip(counts, batch_sizes)
    ]

    def lookup_by_bucket(values) -> Column:
        return F.get(F.lit(list(values)), F.col("bucket"))

    bucket = sum(
        ((F.col("length") > bound).cast("int") for bound in bounds[:-1]), F.lit(0)
    )
    ranked_df = with_running_totals(
        rows.withColumn("bucket", bucket), ["bucket", "order"], rank=F.lit(1)
    )
    rank_in_bucket = F.col("rank") - lookup_by_bucket(accumulate(counts, initial=0))
    batch_offset = lookup_by_bucket(accumulate(n_batches, initial=0))
    batch_cols = {
        "padded_length": lookup_by_bucket(bounds),
        "batch_id": batch_offset
        + F.call_function("div", rank_in_bucket, lookup_by_bucket(batch_sizes)),
        "slot": (rank_in_bucket % lookup_by_bucket(batch_sizes)).cast("int"),
    }
    return unpack(ranked_df.withColumns(batch_cols), "bucket", *batch_cols)


def build_padded_batches(batched_df: DataFrame, pad_token: int) -> DataFrame:
    """Return one row per batch with padded `input_ids` and unpadded `lengths`. Requires `tokens`."""
    padding = F.array_repeat(
        F.lit(pad_token), F.col("padded_length") - F.col("n_tokens")
    )
    sequence = F.struct("slot", "n_tokens", F.concat("tokens", padding).alias("ids"))
    grouped_df = batched_df.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(sequence)).alias("rows")
    )
    return grouped_df.select(
        "batch_id",
        F.col("rows.ids").alias("input_ids"),
        F.col("rows.n_tokens").alias("lengths"),
    )


def find_optimal_bucket_bounds(
    histogram: Mapping[int, int], n_buckets: int
) -> list[int]:
    """Return at most `n_buckets` ascending bucket upper bounds that minimize padding.

    Uses dynamic programming. If `cum_counts[i]` sequences have one of the `i` shortest lengths,
    the padded size for the `j` shortest is the minimum over i < j of
    `costs[i] + lengths[j - 1] * (cum_counts[j] - cum_counts[i])`, where `costs` holds the
    padded sizes with one fewer bucket. Each `i` defines a linear function of the length, so
    maintaining their lower envelope (the convex hull trick) takes linear time per bucket.
    """
    if n_buckets < 1:
        raise ValueError("n_buckets must be at least 1")
    lengths = sorted(histogram)
    cum_counts = list(accumulate((histogram[length] for length in lengths), initial=0))
    costs = [length * count for length, count in zip([0, *lengths], cum_counts)]
    backpointers = [[0] * len(cum_counts)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        costs, split_points = _add_bucket(lengths, cum_counts, costs)
        backpointers.append(split_points)
    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return bounds[::-1]


def _add_bucket(
    lengths: list[int], cum_counts: list[int], costs: list[int]
) -> tuple[list, list]:
    """Return each prefix's minimum padded size with one more bucket, and that bucket's start."""

    def evaluate_line(i: int, length: int) -> int:
        return costs[i] - length * cum_counts[i]

    def is_dominated(a: int, b: int, c: int) -> bool:
        delta_ab = costs[b] - costs[a]
        delta_bc = costs[c] - costs[b]
        return delta_ab * (cum_counts[c] - cum_counts[b]) >= delta_bc * (
            cum_counts[b] - cum_counts[a]
        )

    hull, min_costs, split_points = deque(), [0], [0]
    for i, length in enumerate(lengths):
        while len(hull) > 1 and is_dominated(hull[-2], hull[-1], i):
            hull.pop()
        hull.append(i)
        while len(hull) > 1 and evaluate_line(hull[1], length) <= evaluate_line(
            hull[0], length
        ):
            hull.popleft()
        min_costs.append(evaluate_line(hull[0], length) + length * cum_counts[i + 1])
        split_points.append(hull[0])
    return min_costs, split_points


def _bucket_counts(histogram: Mapping[int, int], bounds: list[int]) -> Iterator[int]:
    for low, high in zip([0, *bounds], bounds):
        yield sum(count for length, count in histogram.items() if low < length <= high)
