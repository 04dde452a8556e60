"""Substring join between texts and names, using only equi-joins.

Testing every text against every name is quadratic. Instead, each name is indexed by
its longest prefix whose length is a power of two (the `stem` column). Every position
in a text is looked up in this prefix index to get candidate name lengths, and the
substrings of those lengths are then joined to the names. The cost scales with the
total length of the texts, regardless of how many names share a prefix.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.operators.joins import Lookup, lookup_join, repartition_by_row_count


def substring_join(
    texts: DataFrame, text_col: str, names: DataFrame, name_cols: list[str]
) -> DataFrame:
    """Join `texts` to `names` where `text_col` contains the value of every column in `name_cols`.

    Matching is literal and case-sensitive, and ignores word boundaries. Nulls never
    match, and an empty name matches every text.
    """
    prefix_lengths_agg = F.concat(
        *(F.collect_set(_prefix_length(F.col(name))) for name in name_cols)
    )
    name_lookup = Lookup.measure(
        names.dropna(subset=name_cols), name_cols, stem_lengths=prefix_lengths_agg
    )
    prefix_lengths = sorted(set(name_lookup.metrics["stem_lengths"])) or [0]

    text = F.col(text_col)
    keyed_texts = texts.where(text.isNotNull()).withColumn("text_key", F.xxhash64(text))
    distinct_texts = repartition_by_row_count(
        keyed_texts.select("text_key", text).distinct(), ["text_key"]
    )
    windows = distinct_texts.select(
        "text_key",
        F.explode(_candidate_substrings(text, prefix_lengths)).alias("window"),
    )
    matches = name_lookup.join_to(
        _find_matching_names(windows, name_lookup, name_cols), name_cols, costly=True
    )
    # Hash keys can collide, so verify each match against the original text.
    contains_all_names = reduce(
        and_, (text.contains(F.col(name)) for name in name_cols)
    )
    joined = lookup_join(keyed_texts, matches, ["text_key"]).where(contains_all_names)
    return joined.select(*texts.columns, *names.columns)


def _find_matching_names(
    windows: DataFrame, name_lookup: Lookup, name_cols: list[str]
) -> DataFrame:
    """Return the combinations of names, one per column, that occur in each text."""
    words = name_lookup.rows.select(
        F.posexplode(F.array(*name_cols)).alias("role", "word")
    )
    prefixes = words.select(
        _prefix_key(F.col("word")).alias("stem"), F.length("word").alias("length")
    )
    estimated_bytes = name_lookup.n_bytes * len(name_cols)
    substrings = (
        Lookup(
            prefixes.distinct(),
            estimated_bytes,
            max(name_lookup.metrics["stem_lengths"], default=1),
        )
        .join_to(windows.withColumn("stem", _prefix_key(F.col("window"))), ["stem"])
        .select("text_key", F.left("window", "length").alias("word"))
    )
    # Each collected set holds substrings of a single text, so it doesn't grow with table size.
    matches = (
        Lookup(words.distinct(), estimated_bytes, len(name_cols))
        .join_to(substrings, ["word"], costly=True)
        .groupBy("text_key")
        .agg(
            *(
                F.collect_set(F.when(F.col("role") == col_index, F.col("word"))).alias(
                    name
                )
                for col_index, name in enumerate(name_cols)
            )
        )
    )
    for name in name_cols:
        matches = matches.withColumn(name, F.explode(name))
    return matches


def _candidate_substrings(text: Column, prefix_lengths: list[int]) -> Column:
    """Extract, at every position, the longest substring that maps to each prefix length."""
    patterns = (
        f"(?s)(?=(.{{{length},{max(2 * length - 1, 0)}}}))" for length in prefix_lengths
    )
    return F.concat(
        *(F.regexp_extract_all(text, F.lit(pattern)) for pattern in patterns)
    )


def _prefix_key(word: Column) -> Column:
    return F.left(word, _prefix_length(word))


def _prefix_length(word: Column) -> Column:
    """Round the word's length down to a power of two, or return 0 for an empty string."""
    highest_bit = F.length(F.bin(F.length(word))) - 1
    return F.when(word == "", 0).otherwise(
        F.call_function("shiftleft", F.lit(1), highest_bit)
    )
