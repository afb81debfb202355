"""Removal of passages that stand earlier in the corpus, located with Aho-Corasick automata of repeated phrases."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.storage import stored
from contrail.session import ship_package
from contrail.sources.tables import table_path

WINDOW_WORDS = 20
PHRASE_WORDS = 8
# Documents on average whose repeated phrases share an automaton.
SHARD_DOCUMENTS = 500
# Document ids, of 8 bytes each, that may be sent to all executors.
SENT_IDS = 1_000_000
_PHRASES = WINDOW_WORDS - PHRASE_WORDS + 1
_KEYS = np.random.default_rng(5).integers(1, 1 << 63, WINDOW_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
# A word with the white space that follows it.
WORD = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    runs = max(0, len(hashes) - length + 1)
    total = sum((hashes[i : i + runs] * _KEYS[i] for i in range(length)), np.zeros(runs, np.uint64))
    total = (total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return total ^ (total >> np.uint64(29))


def telling_phrases(phrases: np.ndarray) -> np.ndarray:
    """For each window the place of its phrase of least hash, the first of equals. Equal windows have equal ones."""
    if len(phrases) < _PHRASES:
        return np.empty(0, np.int64)
    return sliding_window_view(phrases, _PHRASES).argmin(1) + np.arange(len(phrases) - _PHRASES + 1)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's telling phrases, with 2 for those it has more than once in these rows."""
    for batch in batches:
        shards, found = [], []
        for shard, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            phrases = run_hashes(word_hashes((text.as_py() or "").encode().split()), PHRASE_WORDS)
            mine = phrases[np.unique(telling_phrases(phrases))]
            found.append(mine)
            shards.append(np.full(len(mine), shard, np.int32))
        rows = pd.DataFrame({"shard": np.concatenate(shards), "phrase": np.concatenate(found).astype(np.int64)})
        counts = rows.groupby(["shard", "phrase"], sort=False).size().clip(upper=2).astype(np.int8).reset_index(name="n")
        yield pa.RecordBatch.from_pandas(counts, preserve_index=False)


def phrase_automaton(phrases: set[bytes]) -> ahocorasick.Automaton:
    """An automaton of phrases, each between single blanks."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(phrase.decode(), len(phrase.decode()))
    automaton.make_automaton()
    return automaton


def _locate(key: tuple, documents: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
    """The windows around every occurrence of a repeated phrase in a shard's documents."""
    unread = set(repeated["phrase"].tolist())
    parts = [pd.DataFrame({"window": np.empty(0, np.int64), "doc_id": pd.array([], "Int64"), "start": np.empty(0, np.int32)})]
    if unread and len(documents):
        texts, patterns = [], set()
        for doc_id, text in zip(documents["doc_id"], documents["text"]):
            words = (text or "").encode().split()
            if len(words) < WINDOW_WORDS:
                continue
            hashes = word_hashes(words)
            phrases = run_hashes(hashes, PHRASE_WORDS)
            places = np.unique(telling_phrases(phrases))
            # Each repeated phrase is spelled out where it is first met; the automaton finds all its other places.
            for at, phrase in zip(places.tolist(), phrases[places].astype(np.int64).tolist()) if unread else ():
                if phrase in unread:
                    unread.remove(phrase)
                    patterns.add(b" " + b" ".join(words[at : at + PHRASE_WORDS]) + b" ")
            texts.append((doc_id, " " + b" ".join(words).decode() + " ", hashes, phrases))
        automaton = phrase_automaton(patterns)
        for doc_id, text, hashes, phrases in texts if patterns else ():
            ends = np.array([end - length + 1 for end, length in automaton.iter(text)], np.int64)
            if not len(ends):
                continue
            blanks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
            located = np.zeros(len(phrases), bool)
            located[np.searchsorted(blanks, ends)] = True
            starts = np.flatnonzero(located[telling_phrases(phrases)])
            windows = run_hashes(hashes, WINDOW_WORDS)[starts].astype(np.int64)
            ids = pd.array([None if pd.isna(doc_id) else int(doc_id)] * len(starts), "Int64")
            parts.append(pd.DataFrame({"window": windows, "doc_id": ids, "start": starts.astype(np.int32)}))
    return pd.concat(parts, ignore_index=True)


def later_copies(df: DataFrame) -> DataFrame:
    """The ids of documents whose whole text is also that of a smaller id."""
    prints = stored(df.select("doc_id", F.unhex(F.sha2("text", 256)).alias("print")).filter("doc_id IS NOT NULL AND print IS NOT NULL"), "prints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return stored(prints.join(first, "print").filter("doc_id > first").select("doc_id").distinct(), "copies")


def repeated_windows(df: DataFrame) -> DataFrame:
    """``doc_id`` and ``starts``: where windows of 20 words begin whose words also begin earlier in the corpus.

    Earlier is a smaller id, or an earlier place in the same document. A copy of a whole earlier text repeats it
    throughout and has ``copied`` set instead of ``starts``; since its original comes first, no other document needs it.
    Among the rest, phrases that occur twice anywhere are
    found: each window is told by one of its phrases, so a repeated window has a repeated phrase. Then every
    shard of documents compiles the repeated phrases it holds into an automaton and streams its texts through it,
    and only windows around the occurrences are compared across the corpus.
    """
    ship_package(df.sparkSession)
    shards = max(1, df.count() // SHARD_DOCUMENTS)
    copies = later_copies(df)
    # The ids are sent to where the texts are read while they are few; beyond that texts are shuffled.
    few = copies.count() <= SENT_IDS
    originals = df.select("doc_id", "text").join(F.broadcast(copies) if few else copies, "doc_id", "left_anti")
    sharded = originals.select(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"), "text", "doc_id")
    phrases = stored(sharded.select("shard", "text").mapInArrow(_phrases, "shard int, phrase long, n byte"), "phrases")
    twice = phrases.groupBy("phrase").agg(F.sum("n").alias("n")).filter("n > 1").select("phrase")
    patterns = phrases.select("shard", "phrase").join(twice, "phrase", "left_semi")
    located = sharded.groupBy("shard").cogroup(patterns.groupBy("shard")).applyInPandas(_locate, "window long, doc_id long, start int")
    windows = stored(located, "windows")
    place = F.struct("doc_id", "start")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = windows.join(first.select("window", "first"), "window").filter(place > F.col("first"))
    starts = later.groupBy("doc_id").agg(F.collect_set("start").alias("starts")).withColumn("copied", F.lit(False))
    return starts.unionByName(copies.select("doc_id", F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("copied")))


def covered(words: int, starts: list[int] | None, copied: bool | None = False) -> np.ndarray:
    """Which of a document's words a window at one of ``starts`` covers; in a copy, all if they fill a window."""
    if copied:
        return np.full(words, words >= WINDOW_WORDS)
    edges = np.zeros(words + 1, np.int64)
    if starts:
        np.add.at(edges, starts, 1)
        np.add.at(edges, np.array(starts) + WINDOW_WORDS, -1)
    return np.cumsum(edges[:-1]) > 0


def cut_text(text: str | None, starts: list[int] | None, copied: bool | None = False) -> str | None:
    """The text without its covered words and the white space that follows each."""
    if not text or not (starts or copied):
        return text
    words = WORD.findall(text)
    head = text[: len(text) - sum(map(len, words))]
    return head + "".join(word for word, gone in zip(words, covered(len(words), starts, copied)) if not gone)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, starts, copied in zip(*map(batch.column, ("text", "starts", "copied"))):
            words = (text.as_py() or "").encode().split()
            gone = covered(len(words), starts.as_py(), copied.as_py())
            kept = [word for word, out in zip(words, gone.tolist()) if not out] if gone.any() else words
            rows.append((len(words), int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def removal_digests(df: DataFrame) -> DataFrame:
    """Each document's words, how many of them repeat earlier passages, and a digest of those that stay.

    ``df`` needs ``doc_id`` and ``text``; other columns are ignored. Null texts have no words. Rows that share an id
    are read as one document's versions: the same place in both is not a repeat. Documents without an id keep all
    their words. No rows give no rows.
    """
    joined = df.select("doc_id", "text").join(repeated_windows(df), "doc_id", "left")
    return joined.mapInArrow(_digests, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document once passages that stand earlier are removed."""
    return removal_digests(spark.read.parquet(table_path(base_dir, "documents")))


def remove_repeats(df: DataFrame) -> DataFrame:
    """``df`` with repeated passages cut out of ``text``; the rest of a text keeps its white space, and ``n_chars`` its meaning.

    Null texts, documents without an id and rows that share an id are treated as in ``removal_digests``. All rows and
    columns stay, whatever their names; ``n_chars`` is only filled in where ``df`` has it.
    """
    kept = df.columns
    # Longer than any column's name, and so different from all.
    marks = "".join(kept) + "_"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, found = batch.columns
            at = kept.index("text")
            texts = [cut_text(text.as_py(), **(found.as_py() or {"starts": None})) for text, found in zip(columns[at], found)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, kept)

    found = repeated_windows(df).select("doc_id", F.struct("starts", "copied").alias(marks))
    joined = df.join(found, "doc_id", "left").select(*kept, marks)
    cleaned = joined.mapInArrow(cut, df.schema)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in kept else cleaned
