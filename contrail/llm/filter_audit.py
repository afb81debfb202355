"""How much each text filter removes, in every order of the filters, and each one's fair share of the removals."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import combinations, permutations
from math import comb, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.storage import stored
from contrail.session import ship_package
from contrail.sources.tables import table_path

# Each filter is a bit of a coalition: too short, repetitive, upper-case, symbols, a copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_UPPER_PERCENT = 2
SYMBOLS = "[#$%&*|]"
COPY = 1 << FILTERS.index("E")
EVERY = (1 << len(FILTERS)) - 1

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_filters(text: Column) -> Column:
    """The bits of the filters A to D that ``text`` fails."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    upper = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    failures = (
        F.size(words) < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        100 * upper.cast("long") > MOST_UPPER_PERCENT * F.char_length(text),
        text.rlike(SYMBOLS),
    )
    return reduce(Column.bitwiseOR, [F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(failures)])


def coalition_removals(counts: np.ndarray) -> np.ndarray:
    """For each coalition of filters how many documents it removes; ``counts`` has those failing exactly each one."""
    coalitions = np.arange(len(counts))
    return (coalitions[:, None] & coalitions[None, :] != 0).astype(np.int64) @ counts


def solved(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The exact solution of a regular system of linear equations."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for at in range(len(rows)):
        pivot = next(i for i in range(at, len(rows)) if rows[i][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [value / rows[at][at] for value in rows[at]]
        for i, row in enumerate(rows):
            if i != at and row[at]:
                rows[i] = [value - row[at] * base for value, base in zip(row, rows[at])]
    return [row[-1] for row in rows]


def shapley_values(removals: np.ndarray) -> list[Fraction]:
    """Each filter's Shapley value, by least squares.

    The values are the additive model that fits all coalitions' removals best under the Shapley kernel's weights,
    held to add up to what all filters remove. The last row and column carry that condition's multiplier.
    """
    players = len(removals).bit_length() - 1
    matrix = [[Fraction(0)] * (players + 1) for _ in range(players + 1)]
    right = [Fraction(0)] * (players + 1)
    for size in range(1, players):
        weight = Fraction(players - 1, comb(players, size) * size * (players - size))
        for members in combinations(range(players), size):
            removed = int(removals[sum(1 << i for i in members)])
            for i in members:
                right[i] += weight * removed
                for j in members:
                    matrix[i][j] += weight
    for i in range(players):
        matrix[i][players] = matrix[players][i] = Fraction(1)
    right[players] = Fraction(int(removals[-1]))
    return solved(matrix, right)[:players]


def order_steps(part: str, counts: pd.DataFrame) -> pd.DataFrame:
    """Every step of every order of the filters. ``counts`` has columns failed, n, good and toxic."""
    exact = np.zeros((EVERY + 1, 3), np.int64)
    np.add.at(exact, counts["failed"].to_numpy(), counts[["n", "good", "toxic"]].to_numpy())
    removals = coalition_removals(exact)
    documents, alone = exact[:, 0].sum(), removals[:, 0]
    shares = [int(value * factorial(len(FILTERS))) for value in shapley_values(alone)]
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, at in enumerate(order, 1):
            after = before | 1 << at
            removed, good, toxic = removals[after] - removals[before]
            redundant, unique = alone[1 << at] - removed, alone[EVERY] - alone[EVERY ^ 1 << at]
            name = "".join(FILTERS[i] for i in order)
            rows.append((part, name, step, documents - alone[after], removed, redundant, unique, good, toxic, shares[at]))
            before = after
    return pd.DataFrame(rows, columns=[field.split()[0] for field in AUDIT_SCHEMA.split(", ")])


def audit_filters(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part of the corpus, order of the filters and step: what the step's filter removes, and what that costs.

    ``df`` needs ``doc_id``, ``text`` and ``source``, whose values are the parts; ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``. Other columns are ignored. A null text is an empty one, a null source an empty
    string. A text is a copy if it stands under a smaller id; of rows that share text and id, one is the original,
    and rows without an id come last. A document is good (toxic) if any of its labels says so. No rows give no rows.

    Texts are read once and only their fingerprints are shuffled. What all 32 coalitions of filters remove follows
    from the number of documents that fail exactly each set of filters, and each step is a difference of two coalitions.
    """
    ship_package(df.sparkSession)
    text = F.coalesce("text", F.lit(""))
    judged = df.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("print"), failed_filters(text).alias("failed")
    )
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(name) == 1).cast("int")).alias(mark) for name, mark in (("quality", "good"), ("toxic", "toxic"))])
    rows = stored(judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged")

    # A text's rows differ in part and labels only, so counting its original apart tells how many copies each part has.
    about = ("part", "failed", "good", "toxic")
    every = rows.groupBy(*about).agg(F.count("*").alias("n"))
    original = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *about)).alias("original")
    originals = rows.groupBy("print").agg(original).select("original.*").groupBy(*about).agg(F.count("*").alias("n"))
    copy = F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed")
    counted = (
        originals.select("part", "failed", "good", "toxic", "n")
        .unionByName(originals.select("part", copy, "good", "toxic", (-F.col("n")).alias("n")))
        .unionByName(every.select("part", copy, "good", "toxic", "n"))
        .groupBy("part", "failed")
        .agg(F.sum("n").alias("n"), F.sum(F.col("good") * F.col("n")).alias("good"), F.sum(F.col("toxic") * F.col("n")).alias("toxic"))
    )
    # At most 32 rows a part.
    return counted.groupBy("part").applyInPandas(lambda key, counts: order_steps(key[0], counts), AUDIT_SCHEMA)


def document_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five filters' interaction over all documents, by source."""
    documents, labels = (spark.read.parquet(table_path(base_dir, name)) for name in ("documents", "labels"))
    return audit_filters(documents, labels)
