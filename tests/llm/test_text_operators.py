"""Text operators against brute-force versions and exact round trips on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import time
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from contrail.llm import byte_bpe, main_text, near_copies, packing, repeated_passages, ring, storage, token_files, word_ids
from contrail.llm.storage import new_folder

SCHEMA = "doc_id long, text string, shard string, part int, starts int, label int, list int"


def texts() -> list[tuple[int, str | None]]:
    """Made-up documents: copies, near copies, shared passages, odd characters, blanks and a null."""
    rng = random.Random(3)
    words = ["ba", "ke", "lo.", "Mi", "nu,", "été", "x1", "don't", "漢字"]
    base = [" ".join(rng.choices(words, k=rng.choice((3, 19, 20, 60, 300)))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=25))
    rows = base + base[:8] + [f"{text}  \n{passage} {text[:40]}" for text in base[8:20]]
    near = base[30].split() * 3
    for at in range(6):
        copy = list(near)
        copy[at * 5] = "changed"
        rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "a", "İ. Σς 'S <|endoftext|>", "word " * 5000, "\x1c\x85\xa0 b"]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "s", 1, 2, 3, 4) for i, text in texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ring_fills_all_shards_evenly(documents, empty):
    rows = ring.shard_rows(documents, "doc_id", shards=7, virtual_nodes=16).collect()
    slots: dict[int, list[int]] = {}
    for row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
    sizes = [len(found) for found in slots.values()]
    assert len(rows) == len(texts()) and len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert ring.shard_rows(empty, "doc_id").count() == 0


def test_ring_moves_few_keys_when_a_shard_is_added():
    loads = {arc: 10 for arc in range(4096)}

    def owners(shards: int) -> dict[int, int]:
        nodes = ring.ring_nodes(shards, 256)
        at = [int(arc * len(nodes) / 4096) for arc in loads]
        counts: dict[int, int] = {}
        for node in at:
            counts[node] = counts.get(node, 0) + 10
        return {shard: sum(last - first + 1 for _, first, last, s, _ in ring.ring_routes(counts, nodes, shards) if s == shard) for shard in range(shards)}

    assert max(owners(16).values()) - min(owners(16).values()) <= 1
    assert set(owners(17)) == set(range(17))


def test_adding_a_shard_moves_few_rows(spark):
    keys = spark.range(40_000)
    before, after = (dict(ring.shard_rows(keys, "id", shards=shards).select("id", "shard").collect()) for shards in (40, 41))
    assert len(before) == len(after) == 40_000
    assert sum(before[key] != after[key] for key in before) <= 0.15 * 40_000


def test_word_ids_equal_the_library():
    encoder = word_ids.WordEncoder(word_ids.vocabulary_path(), memo_words=50)
    library = Tokenizer.from_file(word_ids.vocabulary_path())
    library.encode_special_tokens = True
    for _, text in texts():
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, documents, empty):
    folder = new_folder(spark, "test-tokens")
    manifest = token_files.write_token_files(documents, folder, word_ids.vocabulary_path())
    found = sorted(token_files.read_token_files(manifest, folder).collect())
    encoder, start = word_ids.WordEncoder(word_ids.vocabulary_path()), 0
    for row, (doc_id, text) in zip(found, texts(), strict=True):
        ids = encoder.encode(text) + (1).to_bytes(4, "little")
        assert tuple(row) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert token_files.write_token_files(empty, folder, word_ids.vocabulary_path()).count() == 0


def first_fit_decreasing(lengths: list[int], size: int) -> int:
    """How many sequences the plain method needs: each piece, longest first, into the first with room."""
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = next((at for at, left in enumerate(room) if left >= length), len(room))
        room[at:] = room[at:] or [size]
        room[at] -= length
    return len(room)


def test_packing_places_every_token_once(documents, empty):
    rows = packing.pack_documents(documents, word_ids.vocabulary_path(), size=64).collect()
    encoder, sequences, pieces = word_ids.WordEncoder(word_ids.vocabulary_path()), {}, {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        pieces.setdefault(row["doc_id"], []).append((row["piece"], row["start"], row["length"], row["ids_crc32"]))
    for placed in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(placed)]).tolist()]
        assert [offset for offset, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 64
    for doc_id, text in texts():
        ids = encoder.encode(text) + bytes(4)
        cuts = [ids[at : at + 256] for at in range(0, len(ids), 256)]
        assert sorted(pieces[doc_id]) == [(n, 64 * n, len(cut) // 4, zlib.crc32(cut)) for n, cut in enumerate(cuts)]
    assert len(sequences) <= first_fit_decreasing([row["length"] for row in rows], 64)
    assert packing.pack_documents(empty, word_ids.vocabulary_path()).count() == 0


def test_packing_swaps_the_smallest_piece_for_a_closer_pair():
    assert packing.pack_lengths({6: 1, 3: 1, 2: 2}, 10)[0] == ([6, 2, 2], 1)


def test_byte_bpe_equals_the_library():
    codec = byte_bpe.byte_codec(byte_bpe.ranks_path())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(5)
    made = ["".join(rng.choices(alphabet, k=rng.randint(1, 90))) for alphabet in ("ab", "the in", "é \n'st", "=-*", "漢字0 ") for _ in range(100)]
    for text in [text or "" for _, text in texts()] + made:
        ids = codec.encode(text).tolist()
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_byte_bpe_round_trip(documents, empty):
    ranks = byte_bpe.ranks_path()
    decoded = byte_bpe.decode_texts(byte_bpe.encode_texts(documents, ranks), ranks)
    assert dict(map(tuple, decoded.collect())) == {doc_id: text or "" for doc_id, text in texts()}
    assert byte_bpe.token_digests(empty, ranks).count() == 0


def test_repeated_passages_equal_brute_force(documents, empty):
    found = {row["doc_id"]: tuple(row)[1:] for row in repeated_passages.removal_digests(documents).collect()}
    seen: set[tuple[bytes, ...]] = set()
    removed = 0
    for doc_id, text in texts():
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(word for word, out in zip(words, gone) if not out)
        assert found[doc_id] == (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
        removed += sum(gone)
    assert removed > 500
    assert repeated_passages.removal_digests(empty).count() == 0


def test_repeats_are_cut_from_the_texts(documents):
    cleaned = {row["doc_id"]: row for row in repeated_passages.remove_repeats(documents).collect()}
    digests = {row["doc_id"]: row for row in repeated_passages.removal_digests(documents).collect()}
    assert len(cleaned) == len(texts()) and repeated_passages.remove_repeats(documents).columns == documents.columns
    for doc_id, text in texts():
        words = (cleaned[doc_id]["text"] or "").encode().split()
        assert (cleaned[doc_id]["text"] is None) == (text is None) and cleaned[doc_id]["starts"] == 2
        assert hashlib.sha256(b" ".join(words)).hexdigest() == digests[doc_id]["kept_sha256"]


def test_one_of_each_group_of_copies_stays(documents):
    groups = {row["doc_id"]: row["kept"] for row in near_copies.near_copies(documents).collect()}
    assert {row["doc_id"] for row in near_copies.remove_copies(documents).collect()} == {doc_id for doc_id, kept in groups.items() if kept}


def test_odd_pages_keep_their_article():
    """Made-up pages with unknown declarations and elements that are never closed."""
    article = "<article><p>One, two and three words of an article.</p></article>"
    for odd in ("<![foo[ x ]]>", "<![ endif]>", "<![endif]-->"):
        assert main_text.main_text(f"<body>{odd}{article}</body>").endswith("One, two and three words of an article.")
    started = time.perf_counter()
    assert main_text.main_text("<div>word, " * 16_000).count("word") > 0
    assert time.perf_counter() - started < 5


def test_cut_text_keeps_white_space():
    text = " a\n\nb " + "c " * 20 + " d\te "
    assert repeated_passages.cut_text(text, [2]) == " a\n\nb d\te "
    assert repeated_passages.cut_text(None, None) is None


def test_near_copies_equal_all_pairs(documents, empty):
    found = {row["doc_id"]: row for row in near_copies.near_copies(documents).collect()}
    sets = {}
    for doc_id, text in texts():
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets[doc_id] = {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {doc_id: new if label == old else label for doc_id, label in group.items()}
    for doc_id, shingles in sets.items():
        assert tuple(found[doc_id]) == (doc_id, len(shingles), group[doc_id], group[doc_id] == doc_id)
    assert near_copies.near_copies(empty).count() == 0


def test_documents_just_below_the_threshold_are_not_written_as_pairs(spark, monkeypatch):
    """Every two of these made-up texts share 72% of their shingles, so all pairs are likely and none is a link."""
    written = []

    def counted(df, job):
        table = storage.stored(df, job)
        written.append(table.count())
        return table

    monkeypatch.setattr(near_copies, "stored", counted)
    common = " ".join(f"shared{n}" for n in range(80))
    rows = [(doc_id, common + "".join(f" own{doc_id}x{n}" for n in range(15))) for doc_id in range(150)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(row["component_id"] for row in found) == list(range(150))
    assert max(written) <= near_copies.BANDS * len(rows)
