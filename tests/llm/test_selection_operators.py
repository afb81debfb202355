"""Filter audit, source mix and importance sampling against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from contrail.llm import filter_audit, importance_sampling, source_mix

SCHEMA = "doc_id long, text string, source string, part string, n long, group int, first int, words int, block int, failed int"


def made_up(seed: int = 1, rows: int = 260) -> list[tuple[int, str | None, str | None]]:
    """Documents that fail each filter at times, with a large source, copies, blanks and nulls."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["É1", "漢字", "don't", "x_y", "the"]
    texts: list[str | None] = [None, "", " \t\n", "a", "A B C", "word " * 3000, "\x1c\x85\xa0 b"]
    while len(texts) < rows:
        text = " ".join(rng.choices(words[: rng.choice((20, 405))], k=rng.choice((1, 15, 19, 20, 150, 199, 200, 260, 700))))
        texts += [text] * rng.choice((1, 1, 1, 3)) + [text.upper()] * (rng.random() < 0.1) + [f"{text} #"] * (rng.random() < 0.2)
    sources = ["big"] * 4 + ["a", "é", "", "tiny", None]
    rng.shuffle(texts)
    return [(i, text, rng.choice(sources) if i else "rare") for i, text in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame([(*row, "p", 1, 2, 3, 4, 5, 6) for row in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_audit_equals_applying_the_filters_in_order(spark, empty):
    rows = made_up()
    rng = random.Random(2)
    labels = [(i, rng.randint(0, 1), rng.randint(0, 1)) for i, *_ in rows if i % 3] + [(10_000, 1, 1)]
    labelled = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {tuple(row)[:3]: tuple(row)[3:] for row in filter_audit.audit_filters(frame(spark, rows), labelled).collect()}
    good, toxic = ({row[0] for row in labels if row[at]} for at in (1, 2))
    seen, failing, parts = set(), {}, defaultdict(list)
    for i, text, source in rows:
        words, text = words_of(text), text or ""
        upper = sum("A" <= c <= "Z" for c in text)
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * upper > 2 * len(text), bool(set(text) & set("#$%&*|")), text in seen)
        failing[i] = {name for name, failed in zip("ABCDE", fails) if failed}
        seen.add(text)
        parts[source or ""].append(i)
    want, shares = {}, Counter()
    for part, ids in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in failing[i]}
                failed = sum(name in failing[i] for i in ids)
                alone = sum(failing[i] == {name} for i in ids)
                left -= gone
                shares[part, name] += len(gone)
                want[part, order, step] = [len(left), len(gone), failed - len(gone), alone, len(gone & good), len(gone & toxic)]
    assert found == {key: (*row, shares[key[0], key[1][key[2] - 1]]) for key, row in want.items()}
    assert all(any(name in failed for failed in failing.values()) for name in "ABCDE")
    assert filter_audit.audit_filters(empty, labelled).count() == 0


def shared_out(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets by sharing the excess anew until no source is above three times its size."""
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: (5, 2, 1)[at % 3] for at, name in enumerate(order)}
    full: set[str | None] = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[name] for name in full)
        unit = left / (sum(weight[name] for name in order if name not in full) or 1)
        above = {name for name in order if name not in full and unit * weight[name] > 3 * sizes[name]}
        if not above:
            return {name: 3 * sizes[name] if name in full else unit * weight[name] for name in order}
        full |= above


def test_mix_meets_targets_and_limits(spark, empty):
    rows = made_up(3) + [(10_000, "one two three", "aa"), (10_001, "", "b")]
    df = frame(spark, rows)
    found = {row["doc_id"]: row for row in source_mix.mix_shares(df).collect()}
    sizes, taken = Counter(), Counter()
    for i, text, source in rows:
        assert found[i]["size"] == len(words_of(text)) and 0 <= found[i]["taken"] <= 3 * found[i]["size"]
        sizes[source] += found[i]["size"]
        taken[source] += found[i]["taken"]
    targets = shared_out(sizes)
    for i, _, source in rows:
        assert found[i]["source_size"] == sizes[source] and found[i]["target"] == pytest.approx(targets[source])
    assert all(abs(taken[source] - target) <= 1 for source, target in targets.items())
    assert any(target == 3 * sizes[source] > 0 for source, target in targets.items())
    again = source_mix.mix_shares(df.repartition(7, "text")).collect()
    assert {row["doc_id"]: row for row in again} == found
    assert source_mix.mix_shares(empty).count() == source_mix.mix_sources(empty).count() == 0


def test_mix_fills_slots_with_pieces_of_one_source(spark):
    rows = made_up(4, rows=900)
    shares = {row["doc_id"]: row["taken"] for row in source_mix.mix_shares(frame(spark, rows)).collect()}
    slots, taken, lengths = defaultdict(list), Counter(), {i: len(words_of(text)) for i, text, _ in rows}
    for row in source_mix.mix_sources(frame(spark, rows)).collect():
        slots[row["shard"], row["slot"]].append((row["offset"], row["words"], row["source"]))
        taken[row["doc_id"]] += row["words"]
        assert row["words"] > 0 and row["start"] + row["words"] <= lengths[row["doc_id"]]
    assert sorted(slots) == [(at // source_mix.SHARD_BLOCKS, at % source_mix.SHARD_BLOCKS) for at in range(len(slots))]
    for pieces in slots.values():
        ends = list(itertools.accumulate((words for _, words, _ in sorted(pieces)), initial=0))
        assert [offset for offset, *_ in sorted(pieces)] == ends[:-1] and len({source for *_, source in pieces}) == 1
    lengths = [sum(words for _, words, _ in pieces) for pieces in slots.values()]
    assert max(lengths) == source_mix.BLOCK_WORDS and lengths.count(source_mix.BLOCK_WORDS) > 0.9 * len(lengths)
    assert all(taken[i] == n for i, n in shares.items())


@pytest.mark.parametrize("size", [1, 2, 3, 97, 1000])
def test_permuted_uses_every_place_once(spark, size):
    from pyspark.sql import functions as F

    places = [row[0] for row in spark.range(size).select(source_mix.permuted(F.col("id"), F.lit(size), F.lit(1))).collect()]
    assert sorted(places) == list(range(size))
    assert size < 97 or sum(a + 1 == b for a, b in itertools.pairwise(places)) < 10


def features(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words + [f"{a} {b}" for a, b in itertools.pairwise(words)]


def plain_draw(rows, target) -> dict[int, tuple]:
    """Weights, scores and ranks by sorting all documents."""
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    source, wanted = (Counter(bucket(f) for text in texts for f in features(text)) for texts in ([row[1] for row in rows], target))
    s_all, t_all = source.total(), wanted.total()
    found, eligible = {}, []
    for i, text, *_ in rows:
        own = [bucket(f) for f in features(text)]
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000)))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        found[i] = (i, len(own), weight, score)
        eligible += [(-score, i)] * ((len(own) + 1) // 2 >= 20)
    ranks = {i: at for at, (_, i) in enumerate(sorted(eligible)[: len(eligible) * 25 // 100], 1)}
    return {i: (*row, ranks.get(i)) for i, row in found.items()}


def test_draw_equals_sorting_everything(spark, empty, monkeypatch):
    rows = made_up(5)
    target = ["The w1 w2 w3 w4", "É1 w5", None, ""]
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    monkeypatch.setattr(importance_sampling, "SETTLED_KEYS", 5)
    found = {row["doc_id"]: tuple(row) for row in importance_sampling.draw_similar(frame(spark, rows), wanted).collect()}
    assert found == plain_draw(rows, target)
    assert importance_sampling.draw_similar(empty, wanted).count() == 0


def test_key_at_any_place_with_equal_keys(spark, monkeypatch):
    monkeypatch.setattr(importance_sampling, "SETTLED_KEYS", 3)
    rng = random.Random(6)
    keys = [(rng.randint(-3, 3), rng.randint(0, 9)) for _ in range(200)]
    df = spark.createDataFrame(keys, "first long, second long").repartition(5)
    for place in (1, 2, 57, 100, 199, 200):
        assert importance_sampling.key_at(df, place) == sorted(keys)[place - 1]
