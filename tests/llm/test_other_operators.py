"""Vector search, page extraction and toxicity on small made-up rows."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pytest

from contrail.llm import adaptive_scan, kd_search, main_text, ring, toxicity


def vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    found = rng.normal(size=(n, 12)) + rng.normal(size=(6, 12))[rng.integers(0, 6, n)] * 3
    found[: n // 3] = found[0]
    return found


def test_top_products_are_exact_with_ties(spark):
    rows = np.floor(vectors(900) * 4).astype(int)
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, vector array<long>")
    queries = df.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    found = kd_search.top_products(queries, df, k=5).orderBy("query_id", "rank").collect()
    wanted = []
    for query in range(0, 900, 50):
        scores = rows @ rows[query]
        order = [at for at in np.lexsort((np.arange(900), -scores)) if at != query][:5]
        wanted += [(query, rank + 1, int(at), int(scores[at])) for rank, at in enumerate(order)]
    assert [tuple(row) for row in found] == wanted
    assert kd_search.top_products(queries, df.limit(0)).count() == 0
    assert kd_search.top_products(queries.limit(0), df).count() == 0


def test_adaptive_scan_finds_most_neighbours(spark):
    rows = vectors(3000).astype(np.float32)
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<float>")
    queries = df.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    found: dict[int, list] = {}
    for row in adaptive_scan.nearest_products(queries, df, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append(row)
    exact, hits = rows.astype(np.float64), 0
    for query in range(0, 3000, 50):
        scores = exact @ exact[query]
        least = np.sort(np.delete(scores, query))[-10]
        assert len(found[query]) == 10 and query not in [row["vec_id"] for row in found[query]]
        assert all(abs(row["score"] - scores[row["vec_id"]]) < 1e-9 for row in found[query])
        hits += sum(row["score"] >= least - 1e-9 for row in found[query])
    assert hits >= 0.9 * 600
    assert adaptive_scan.nearest_products(queries, df.limit(0)).count() == 0


def test_adaptive_scan_finds_most_neighbours_among_many_lists(spark):
    """Unit vectors of nearly even directions, which lists separate least."""
    rows = np.random.default_rng(6).normal(size=(50_000, 64)) * np.linspace(1.2, 0.8, 64)
    rows = (rows / np.linalg.norm(rows, axis=1)[:, None]).astype(np.float32)
    df = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(50_000), "embedding": list(rows)}), "vec_id long, embedding array<float>")
    queries = df.filter("vec_id % 250 = 0").withColumnRenamed("vec_id", "query_id")
    found = {(row["query_id"], row["vec_id"]) for row in adaptive_scan.nearest_products(queries, df).collect()}
    scores = rows[::250] @ rows.T
    scores[np.arange(200), np.arange(0, 50_000, 250)] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :20]
    assert sum((250 * at, int(vec_id)) in found for at, own in enumerate(nearest) for vec_id in own) >= 0.9 * 4000


def test_queries_are_not_repeated_for_their_lists_in_python():
    rows = vectors(3000)
    batch = pd.DataFrame({"query_id": np.arange(3000), "embedding": list(rows.astype(np.float32))})
    centroids = np.random.default_rng(3).normal(size=(40, 13))
    found = list(adaptive_scan._assign(iter([batch]), centroids, 1.0, 30))
    assert sum(len(part) for part in found) == 3000 and max(len(part) for part in found) <= adaptive_scan.BLOCK_ROWS
    assert all(len(set(lists)) == 30 for part in found for lists in part["lists"])


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0]), (None, [1.0]), (2, None), (3, [None]), (4, [float("nan")]), (5, [float("inf")]), (6, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [row["vec_id"] for row in kd_search.usable_vectors(df).collect()] == [1]


def test_main_text_keeps_the_article_only():
    page = """<body><nav><a href=x>Home</a></nav><div id=cookie-notice>We use cookies, really, yes.</div>
      <div class=story><h1>Title &amp; more</h1><p>First,  <b>bo</b>ld
      line<br>goes on.<p>Short.<ul><li>one<li>two</ul><form>Mail <input></form><script>var a="<p>no</p>"</script>
      <div class="comments"><p>Nice, very, very, very, very nice, thanks.</p></div></div>
      <div class=sidebar><p>Other, news, here.</p></div><footer>End</footer>"""
    assert main_text.main_text(page) == "Title & more\nFirst, bold line goes on.\nShort.\none\ntwo"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>a</nav>") == ""
    assert main_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_main_text_keeps_long_articles_whole():
    head, text = "<h1>Title</h1>", "<p>" + "word " * 50 + "</p>"
    listed = "<ul>" + "".join(f"<li>{'item ' * 12}</li>" for _ in range(150)) + "</ul>"
    links = "<div>" + "<a href=x>Another story altogether</a> " * 9 + "</div>"
    for page, lines in (
        (f"<article>{head}{text * 5}{listed}</article>{links}", 156),
        (f"<article>{head}<div>{text * 10}</div></article>{links}", 11),
        (f"<main>{head}<div>{text * 10}</div></main>{links}", 11),
        (f"<div>{head}{text * 5}{listed}{links}</div>", 156),
        (f"<div>{head}<div>{text * 10}</div>{links}</div>", 11),
        (f"<div>{head}<div>{text * 5}{listed}</div></div>{links}", 156),
        (f"<div>{head}<section>{text * 2}</section><div><div>{text * 10}</div></div>{listed}</div>{links}", 163),
    ):
        found = main_text.main_text(f"<body>{page}</body>").split("\n")
        assert len(found) == lines and found[0] == "Title"


def test_main_text_inside_wrappers_named_for_furniture():
    story = "<h1>Title</h1>" + "<p>A sentence of the story, with a comma.</p>" * 4
    wanted = "\n".join(["Title"] + ["A sentence of the story, with a comma."] * 4)
    aside = "<div class=sidebar><p>Other news, in short.</p></div><div class=comments><p>" + "Nice, very nice. " * 40 + "</p></div>"
    for wrapper in ("div class='content has-sidebar'", "form id=page", "div class=nav-open"):
        end = wrapper.split()[0]
        for inner in (f"<article>{story}</article>{aside}", f"<div>{story}</div>{aside}", f"<div class=with-widget>{story}</div>{aside}"):
            assert main_text.main_text(f"<body><{wrapper}>{inner}</{end}><footer>End</footer>") == wanted
    assert main_text.main_text(f"<article><div class='text no-sidebar'>{story}</div>{aside}</article>") == wanted
    assert main_text.main_text("<div class=cookie-notice><p>We use cookies.</p></div>") == ""


def test_main_text_of_rows(spark):
    df = spark.createDataFrame([(1, "u", "<p>é x</p>", 1), (2, None, None, 1)], "page_id long, url string, html string, text int")
    assert sorted(map(tuple, main_text.extract_main_text(df).collect())) == [(1, "u", "é x", 3), (2, None, "", 0)]


def test_toxicity_on_held_out_documents(spark):
    """Made-up texts; one of three made-up insults marks a toxic one."""
    rng = np.random.default_rng(4)
    rows = []
    for doc_id in range(900):
        words = rng.choice([f"w{i}" for i in range(300)], rng.integers(5, 80)).tolist()
        toxic = int(doc_id % 5 == 0)
        rows.append((doc_id, " ".join(words + [f"{rng.choice(['grumbo', 'snarfel', 'blotten'])}{doc_id % 7}"] * toxic), toxic))
    df = spark.createDataFrame([(i, text, None) for i, text, _ in rows] + [(900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, 1 - toxic, toxic) for i, _, toxic in rows if i < 600] + [(None, 1, 1), (5, None, 1)], "doc_id long, quality int, toxic int")
    found = {row["doc_id"]: row["rejected"] for row in toxicity.score_toxicity(df, labels).collect()}
    assert len(found) == 902 and not found[900] and not found[901]
    assert sum(found[i] != bool(toxic) for i, _, toxic in rows if i >= 600) <= 6
    kept = toxicity.remove_toxic(df, labels)
    assert kept.columns == df.columns and kept.count() == 902 - sum(found.values())
    assert not any(row["rejected"] for row in toxicity.score_toxicity(df, labels.limit(0)).collect())


@pytest.fixture
def stored_vectors(spark, tmp_path):
    """Made-up vectors, some of them unusable: missing, not finite or of another length."""
    rows = [(i, row.tolist()) for i, row in enumerate(vectors(200).astype(np.float32))]
    odd = {3: None, 20: [0.0] * len(rows[0][1]), 31: [float("nan")] * len(rows[0][1]), 40: [1.0, 2.0], 41: [5.0], 52: []}
    rows = [(i, odd.get(i, row)) for i, row in rows]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path), {i: np.array(row, np.float64) for i, row in rows if i not in odd or i == 20}


def _expected(kept, queries, k=20):
    """By brute force: each query's best ids and scores, ties to the smaller id."""
    for query in queries:
        scores = sorted((-float((kept[query] * row).sum()), i) for i, row in kept.items() if i != query)[:k]
        yield from [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]


def test_exact_search_of_a_table_rounds_components_down(spark, stored_vectors):
    folder, kept = stored_vectors
    kept = {i: np.floor(64 * row) for i, row in kept.items()}
    found = kd_search.nearest_embeddings(spark, folder).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in found] == list(_expected(kept, [i for i in sorted(kept) if i % 20 == 0]))


def test_approximate_search_of_a_table_leaves_out_zero_vectors(spark, stored_vectors):
    folder, kept = stored_vectors
    del kept[20]
    found = adaptive_scan.similar_embeddings(spark, folder).collect()
    want = {(query, i): score for query, _, i, score in _expected(kept, [i for i in sorted(kept) if i % 20 == 0])}
    assert 20 not in {row["query_id"] for row in found} | {row["vec_id"] for row in found}
    assert len(found) == len(want) and sum((row["query_id"], row["vec_id"]) in want for row in found) >= 0.9 * len(want)
    assert all(abs(row["score"] - kept[row["query_id"]] @ kept[row["vec_id"]]) < 1e-9 for row in found)


def test_documents_are_sharded_with_their_sizes_and_checksums(spark, tmp_path):
    texts = ["plain", "größer", "", None, "plain"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in ring.shard_documents(spark, str(tmp_path)).collect()}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        assert (found[doc_id]["size"], found[doc_id]["text_crc32"]) == (len(data) + 16, zlib.crc32(data))


def test_sharding_keeps_columns_whatever_their_names(spark):
    rows = [(i, i * 2, i * 3, i * 5, i * 7) for i in range(50)]
    df = spark.createDataFrame(rows, "_key long, _place long, _arc long, _row long, slot long")
    found = ring.shard_rows(df, "_key", shards=4)
    assert found.columns == ["_key", "_place", "_arc", "_row", "shard", "slot"]
    assert sorted(tuple(row)[:4] for row in found.collect()) == [row[:4] for row in rows]
