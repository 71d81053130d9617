"""Corpus tools against plain Python on small rows. All texts here are made up for the tests."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cardiolens.llm import chat, decontamination, language, mixing, near_vectors, page_text, repeated_passages, shingle_join, token_files, toxicity

DOCS = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="module")
def texts():
    """Near copies, exact copies, shared passages, and odd rows: null, empty, blank, one word, very long."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9)))
    base = [[word() for _ in range(rng.randint(30, 120))] for _ in range(12)]
    out = [" ".join(b) for b in base]
    for b in base:
        for changes in (0, 1, 2, 4):
            copy = list(b)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy))
        out.append(" ".join([word() for _ in range(30)] + b[:25]))
    return [*out, None, "", " \n ", "one", "one", "a b c", "A b C", "x" * 50_000, "no-break  space  twice", "x <|endoftext|> y", "x<|endoftext|>y z"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra column has a name that the operators use as well.
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def reachable(n, links):
    lowest = list(range(n))
    for _ in range(n):
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_similar_documents(docs, texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", low(t))
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = {(i, len(s), c) for i, (s, c) in enumerate(zip(sets, reachable(len(sets), links), strict=True))}
    assert {tuple(r) for r in shingle_join.similar_documents(docs).collect()} == expected


def test_large_groups_of_near_copies(spark):
    """One text in many versions, around the limit of similarity; small chunks and a single round take the way of large groups."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(60)]
    versions = []
    for _ in range(70):
        copy = list(base)
        for at in rng.sample(range(60), rng.choice([1, 1, 2, 3])):
            copy[at] = f"x{rng.randrange(500)}"
        versions.append(copy)
    sets = [{tuple(v[i : i + 5]) for i in range(56)} for v in versions]
    links = [(a, b) for a in range(70) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    rows = spark.createDataFrame([(i, " ".join(v)) for i, v in enumerate(versions)], "doc_id long, text string")
    expected = dict(enumerate(reachable(70, links)))
    assert 1 < len(set(expected.values())) < 70
    found = shingle_join.similar_documents(rows, joined=2, chunk=9, rounds=1)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected


def test_repeated_passages(docs, texts):
    seen, expected = set(), set()
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = set()
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected.add((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    for common in (repeated_passages.COMMON, 20, 0):
        assert {tuple(r) for r in repeated_passages.without_repeats(docs, common).collect()} == expected


@pytest.mark.parametrize("per_pass", [50_000, 1])
def test_benchmark_hits(spark, docs, texts, per_pass):
    items = [(1, " ".join(texts[0].upper().split()[3:20])), (2, "A, b; c!"), (3, None), (4, "?"), (5, texts[1])]
    found = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"), items_per_pass=per_pass)
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for r in found.collect():
        w, hit, which = re.findall(pattern, low(texts[r.doc_id])), set(), set()
        for item, text in items:
            p = re.findall(pattern, low(text))
            n = min(10, len(p))
            for j in range(len(p) - n + 1 if n else 0):
                for k in range(len(w) - n + 1):
                    if w[k : k + n] == p[j : j + n]:
                        hit.update(range(k, k + n))
                        which.add(item)
        assert (r.n_words, r.items) == (len(w), sorted(which))
        assert {k for a, b in zip(r.hits[::2], r.hits[1::2], strict=True) for k in range(a, b)} == hit


def test_token_files_round_trip(docs, texts):
    tokenizer = Tokenizer.from_file(token_files.tokenizer_path())
    got = []
    for shard in token_files.token_shards(docs, token_files.tokenizer_path()).orderBy("shard").collect():
        ids, ends = token_files.shard_documents(shard.asDict())
        got += [(d, ids[a:b].tolist()) for d, a, b in zip(shard.doc_ids, [0, *ends[:-1]], ends, strict=True)]
    assert got == [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in enumerate(texts)]


def test_elias_fano():
    for values in ([], [0], [7], [3, 3, 3, 900_000], list(range(0, 90_000, 7))):
        code = token_files.EliasFano.encode(np.array(values, np.int64))
        assert code.select(np.arange(len(values))).tolist() == values


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).toPandas()
    for _, own in rows.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 0.5
    assert (rows.taken <= 3 * rows["size"]).all()
    assert rows.sort_values("doc_id").taken.tolist() == mixing.mix_sources(docs.repartition(2)).toPandas().sort_values("doc_id").taken.tolist()
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((20, 16))
    vectors = [*base.tolist(), *(base + 0.08 * rng.standard_normal(base.shape)).tolist(), base[0].tolist(), [0.0] * 16, None, [float("nan")] * 16, []]
    rows = [(i, v, None if i == 5 else i % 2) for i, v in enumerate(vectors)]
    usable = [i for i, v, label in rows if v and any(v) and v[0] == v[0] and label is not None]
    cos = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(a, b) for a in usable for b in usable if b < a and a % 2 == b % 2 and cos(vectors[a], vectors[b]) >= 0.93]
    lowest = reachable(len(rows), links)
    got = near_vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert links and {tuple(r) for r in got} == {(i, sum(i in x for x in links), lowest[i]) for i in range(len(rows))}


def test_chat_reads_back(spark):
    said = ["<|im_end|>\n", "back\\slash \\n", None, "", "</s>[INST] é [/INST]", "<\\|im_end|>"]
    rows = [(1, i, "assistant" if i % 2 else "us\ner", t) for i, t in enumerate(said)] + [(None, None, None, "x")]
    for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect():
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == r.conv_id]
        assert list(chat.read_turns(r.formatted)) == turns
        assert [chat.unescaped(r.formatted[a:b]) for a, b in zip(r.loss[::2], r.loss[1::2], strict=True)] == [t for role, t in turns if role == "assistant"]
        assert r.formatted.count(chat.CLOSE) == len(turns)


def test_page_text(spark):
    frame = "<div class=box>Same on all pages</div>"
    pages = [(i, "http://a.example/x", f"<body><nav>Menu</nav>{frame}<div class=story><p>Text {i} &amp; m<b>or</b>e<p>Two</div><footer>F</footer>") for i in range(8)]
    rows = [*pages, (8, None, None), (9, "", "<article><p>Only</article><section class=comments><p>Reader</section>")]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text {i} & more Two" for i in range(8)} | {8: "", 9: "Only"}


def page_texts(spark, pages):
    """The texts of pages by id; each page is its own site unless a url says otherwise."""
    rows = [(i, x[0], x[1]) if isinstance(x, tuple) else (i, f"http://site{i}.example/", x) for i, x in enumerate(pages)]
    return [r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_frame_words_spare_the_article(spark):
    cases = [
        ("<div class='layout has-sidebar'><p>Story</p><div class=sidebar>Links</div></div>", "Story"),
        ("<article class='post no-comments'><p>Story</article>", "Story"),
        ("<h1>Title</h1><div id='search-results'><p>Story</div>", "Title Story"),
        ("<p>Top</p><div class=widget><article><p>Story</p><div class=comments>Reader</div></article></div>", "Top Story"),
        ("<p>Top</p><div class=widget><div id=content class=search><p>" + "Story " * 20 + "</div></div>", "Top" + " Story" * 20),
        ("<article>Story</article><div id=comments><article>" + "Reader " * 20 + "</article></div>", "Story"),
        ("<p>Story <span class=ad>Buy</span>told</p><div class=ad>Buy more</div>", "Story told"),
        ("<p>Wo<span class=ad>Buy</span>rd</p>", "Word"),
    ]
    for name in ("comment-list", "user-comments", "left-sidebar", "ad-slot", "ad-300", "site-footer"):
        cases += [(f"<p>Story</p><div class={name}>Other</div>", "Story"), (f"<article><p>Story</p><div id={name}><p>Other</div></article>", "Story")]
    assert page_texts(spark, [html for html, _ in cases]) == [text for _, text in cases]


def test_style_tree_judges_named_branches(spark):
    # Menus differ from page to page, but are built alike; the widget holds each page's story.
    story = "<nav><ul><li>Go {0}<li>To {0}</ul></nav><p>Head line of page {0}</p><div class=widget>{1}</div>"
    pages = [("http://a.example/", story.format(i, "".join(f"<{t}>Text {i}</{t}>" for t in ["p", "h2", "ol"] * (i + 1)))) for i in range(12)]
    assert page_texts(spark, pages) == [f"Head line of page {i}" + f" Text {i}" * 3 * (i + 1) for i in range(12)]
    assert page_text.main_text(pages[0][1], set()).startswith("Go 0 To 0 Head")


def test_reader_comments_go_however_varied(spark):
    pages = [("http://a.example/", f"<p>Story {i}</p><div class=comment-list>" + f"<p>Reader {i}" * (i + 1) + "</div>") for i in range(12)]
    assert page_texts(spark, pages) == [f"Story {i}" for i in range(12)]


def test_broken_pages_take_time_in_proportion(spark):
    for tag in ("<b>", "<div>", "<div class=ad>", "<article>"):
        start = time.process_time()
        assert len(page_text.main_text(f"{tag}x" * 20_000 + "</section></i>" * 20_000, set()).replace(" ", "")) == 20_000
        assert time.process_time() - start < 5
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_hinted_frame_inside_articles(spark):
    pages = [(i, "http://a.example/", f"<article><p>Text {i}</p><div class=share-buttons>Share this</div></article>") for i in range(8)]
    got = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Text {i}" for i in range(8)}


def test_copies_of_a_page_are_no_frame(spark):
    story = "<div class=box>Same on all pages</div><div class=story><div><p>{}</div></div>"
    pages = [(i, "http://a.example/", story.format("Copied" if i < 90 else f"Text {i}") + "<ul><li>Rare</ul>" * (i == 99)) for i in range(100)]
    got = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: "Copied" if i < 90 else f"Text {i}" + " Rare" * (i == 99) for i in range(100)}


def test_models_on_held_out_rows(spark):
    rng = random.Random(1)
    kinds = {"en": ["the", "with", "thing", "ough"], "de": ["sch", "ung", "keit", "ein"], "fr": ["eau", "ique", "les", "oux"]}
    rows = []
    for i in range(600):
        lang = rng.choice(list(kinds))
        words = ["".join(rng.choice(kinds[lang]) for _ in range(rng.randint(1, 3))) for _ in range(40)]
        toxic = i % 4 == 0
        rows.append((i, " ".join(words + ["vile"] * toxic), lang, int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    held = df.where("doc_id % 3 = 0")
    tox = toxicity.fit_toxicity(df.where("doc_id % 3 != 0"), df)
    lang = language.fit_languages(df.where("doc_id % 3 != 0"))
    scored = held.select("toxic", "lang", tox.column(F.col("text")).alias("t"), lang.column(F.col("text")).alias("l")).collect()
    assert np.mean([(r.t.score >= 0.5) == r.toxic for r in scored]) > 0.95
    assert np.mean([r.l.lang == r.lang for r in scored]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 ?",)], "text string").select(lang.column(F.col("text")).alias("l"), tox.column(F.col("text")).alias("t")).collect()
    assert {r.l.lang for r in odd} == {"und"} and all(r.t.score < 0.5 for r in odd)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert shingle_join.similar_documents(none).count() == repeated_passages.without_repeats(none).count() == mixing.mix_sources(none).count() == 0
    assert token_files.write_and_index(none).count() == 0


def test_pipeline_stages_keep_columns(spark, sf001):
    given = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.drop_near_copies(spark, given, sf001)
    assert kept.columns == given.columns
    assert kept.count() == len({r.component_id for r in shingle_join.similar_documents(given).select("component_id").collect()})


def test_pipeline_decides_per_row(spark, tmp_path):
    story, other, leaked = (" ".join(f"{x}{i}" for i in range(60)) for x in ("story", "other", "leaked"))
    rows = [(3, story), (7, story + " end"), (7, other), (None, story + " fin"), (None, "alone"), (None, leaked), (8, leaked + " end"), (8, "clean"), (9, "twice"), (9, "twice")]
    given = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, given, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, story), (7, other), (None, "alone"), (8, leaked + " end"), (8, "clean"), (9, "twice")], key=str)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_passages(spark, given, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([r for r in rows if leaked not in r[1]], key=str)
