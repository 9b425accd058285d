"""Text operators on small made-up rows, against brute-force versions."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from wardstat.llm.decontamination import contamination_report, drop_contaminated
from wardstat.llm.html_text import extract_pages, main_text
from wardstat.llm.mixing import mix, mixed_rows
from wardstat.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from wardstat.llm.personal_data import digest, spans_of
from wardstat.llm.sharding import shuffle_into_shards

STORY = " ".join(f"word{i}" for i in range(60))
DOCUMENTS = [
    (1, STORY, "en", "s1"),
    (2, STORY, "en", "s1"),
    (3, STORY.replace("word30", "other"), "en", "s2"),
    (4, " ".join(f"thing{i}" for i in range(80)), "de", "s2"),
    (5, None, None, None),
    (6, "", "en", "s3"),
    (7, "é short", "fr", "s3"),
    (8, "long " * 30_000, "en", "s1"),
    (None, "no id at all", "en", "s1"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def documents(spark):
    # Columns with names that the operators use themselves.
    clashing = {c: F.lit(1) for c in ("row", "shard", "slot", "size", "score", "spans")}
    return spark.createDataFrame(DOCUMENTS, SCHEMA).withColumns(clashing)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_have_equal_sizes_and_gapless_slots(spark, documents):
    rows = spark.range(1003).withColumn("slot", F.lit("old"))
    got = shuffle_into_shards(rows, 16).collect()
    assert sorted(r["id"] for r in got) == list(range(1003))
    slots = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(16)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {62, 63}
    assert {tuple(r) for r in got} == {tuple(r) for r in shuffle_into_shards(rows.repartition(5), 16).collect()}
    assert shuffle_into_shards(documents, 4).count() == len(DOCUMENTS)


def test_personal_data_plain_and_disguised():
    # Invented identifiers.
    text = "Ask jane.roe@mail.example.com or 10.0.0.1, not 10.0.0.999; +1 (555) 010-2030; card 4111 1111 1111 1111."
    assert [(k, text[s:e]) for k, s, e, _ in spans_of(text)] == [
        ("email", "jane.roe@mail.example.com"),
        ("ip", "10.0.0.1"),
        ("phone", "+1 (555) 010-2030"),
        ("card", "4111 1111 1111 1111"),
    ]
    hidden = "é jane (at) mail dot example dot com, +one five five five zero one zero two zero three zero"
    assert [(k, hidden[s:e], d) for k, s, e, d in spans_of(hidden)] == [
        ("email", "jane (at) mail dot example dot com", True),
        ("phone", "+one five five five zero one zero two zero three zero", True),
    ]
    assert spans_of("Look at the dot on the map at noon.") == spans_of(None) == spans_of("") == []


def test_personal_data_with_any_country_and_few_spelled_digits():
    # Invented identifiers.
    for hidden in ("anna at firma dot pl", "ken at mail dot example dot jp", "+44 20 7946 zero nine one", "+one 555 010 2030"):
        assert [(f"Ask {hidden}, please."[s:e], d) for _, s, e, d in spans_of(f"Ask {hidden}, please.")] == [(hidden, True)]
    assert spans_of("Look at the dot in the middle, one 5 and two 6.") == []
    assert [d for *_, d in spans_of("Call +1 555 010 2030 one day, or one 10.0.0.1 two.")] == [False, False]


def test_near_duplicates_link_on_full_sets(documents, empty):
    got = {r["doc_id"]: r for r in group_near_duplicates(documents).collect()}
    assert [got[i]["component_id"] for i in (1, 2, 3, 4, 5, 6, 7)] == [1, 1, 1, 4, 5, 6, 7]
    assert [got[i]["n_shingles"] for i in (1, 5, 6, 7, 8)] == [56, 0, 0, 1, 1]
    assert sorted(r["doc_id"] or 0 for r in drop_near_duplicates(documents).collect()) == [0, 1, 4, 5, 6, 7, 8]
    assert drop_near_duplicates(documents).columns[-1] in documents.columns
    assert group_near_duplicates(empty).count() == 0


def test_near_duplicates_among_many_that_share_most_text(spark):
    # Nearly all pairs are just below the limit, and few are just above it.
    draw = random.Random(4)
    texts = []
    for i in range(300):
        words = [f"w{j}" for j in range(260)]
        for j in draw.sample(range(5, 255), 5):
            words[j] = f"own{i}-{j}"
        texts.append(words)
    sets = [{tuple(words[j : j + 5]) for j in range(256)} for words in texts]
    group = list(range(300))
    for b in range(300):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 10 < len(set(group)) < 290
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in group_near_duplicates(docs).collect()} == dict(enumerate(group))


def test_passages_of_a_benchmark(spark, documents, empty):
    items = [(7, STORY[:120].upper()), (7, STORY[:120]), (8, "É, short!"), (9, "never seen words"), (10, None), (None, "long long")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in contamination_report(documents, benchmark).collect()}
    words = len(STORY[:120].split()) - 1  # the last word is cut
    assert [got[i]["n_hit"] for i in (1, 3, 4, 5, 6)] == [words, words, 0, 0, 0]
    assert got[1]["items_sha256"] == hashlib.sha256(b"7").hexdigest() and got[4]["items_sha256"] == hashlib.sha256(b"").hexdigest()
    assert not got[7]["contaminated"]  # only A-Z is put into lower case
    assert {r["doc_id"] for r in drop_contaminated(documents, benchmark).collect()} == {4, 5, 6, 7, 8, None}
    assert contamination_report(empty, benchmark).count() == 0


def test_mix_meets_targets_below_the_limit(spark, empty):
    texts = [(i, "w " * (1 + i % 50), "en", None if i % 10 == 0 else f"s{i % 3}") for i in range(2000)]
    docs = spark.createDataFrame(texts, SCHEMA)
    sums = mix(docs).groupBy("row.source").agg(
        F.sum(F.col("repeats") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")
    )
    rows = sums.collect()
    assert all(abs(r["taken"] - r["target"]) <= 2 and r["target"] <= 2 * r["size"] for r in rows)
    assert sum(r["target"] for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert mixed_rows(docs).columns == docs.columns and mixed_rows(empty).count() == 0


def test_main_text_leaves_out_what_surrounds_it():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>
      <article><h1>Head &amp; line</h1><p>A   long\n paragraph with <b>bold</b> words.<p>Short.</p>
      <div class="comments"><p>I liked this a lot, thank you.</p></div></article>
      <aside>More</aside><script>var x = "<p>no</p>";</script><footer>&copy; us</footer>"""
    assert main_text(page) == "Head & line\nA long paragraph with bold words.\nShort."
    assert main_text(None) == main_text("") == main_text("<nav>Menu</nav>") == ""


def test_main_text_keeps_all_parts_of_an_article():
    page = """<body><div class="site-header">Site</div><article class="commentary"><header class="entry-header"><h1>Title</h1></header>
      <p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold.</p><div class="social-history"><p>How people lived.</p></div>
      <p id="search-results-explained">What was found.</p><div class="share-buttons">Share</div></article></body>"""
    assert main_text(page) == "Title\nLet x=2 hold.\nHow people lived.\nWhat was found."


def test_main_text_keeps_short_lines_between_long_ones():
    long = "A long line of the story that goes on and on for quite a while, as such lines do. " * 3
    lines = ["Title", long.strip(), "Yes.", "No.", "Why?", "So.", "Well.", "Oh.", long.strip()]
    divs = "".join(f"<div>{line}</div>" for line in lines[1:])
    page = f"<body><div><div><a href=/>Home</a></div><div>Today</div></div><div><div><h1>Title</h1></div><div>{divs}</div></div></body>"
    assert main_text(page).split("\n") == lines
    assert main_text("".join(f"<article><p>{line}</p></article>" for line in lines)).split("\n") == lines


def test_digest_counts_plain_identifiers_only(spark, documents):
    # Invented identifiers.
    texts = [(1, "é a@b.example, c@d.example 10.0.0.1"), (2, "jane (at) mail (dot) com"), (3, None), (3, "+1 555 010 2030")]
    rows = digest(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [tuple(r)[:5] for r in rows] == [(1, 2, 1, 0, 0), (2, 0, 0, 0, 0), (3, 0, 0, 0, 0), (3, 0, 0, 0, 1)]
    assert [r["spans"] for r in rows] == ["email:2:13,email:15:26,ip:27:35", "email:0:24", "", "phone:0:15"]
    assert rows[0]["base_sha256"] == hashlib.sha256(b"email:2:13,email:15:26,ip:27:35").hexdigest()
    assert rows[1]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert len(digest(documents).collect()) == len(DOCUMENTS)


@pytest.mark.parametrize(
    "html, text",
    [
        ("<head><title>t</title><body><article><p>Story</article>", "Story"),
        ('<article><p>One<p class="advert">Buy<p>Two<ul><li class="ad">Buy<li>Item</ul></article>', "One\nTwo\nItem"),
        ('<article><div class="social-history">Stay</div><header class="entry-header">Title</header></article>', "Stay\nTitle"),
        *(
            (f'<article><p>Story</p><div class="{name}">x</div></article>', "Story")
            for name in ("reader-comments", "post-comments", "ad-slot", "newsletter-signup", "cookie-notice")
        ),
        ("<body><article><p>A long first story of many words</article><article><p>Short</article><div>Out</div>", "A long first story of many words\nShort"),
    ],
)
def test_main_text_of_pages_without_end_tags_and_with_inserted_parts(spark, html, text):
    pages = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    assert extract_pages(pages).collect()[0].text == text


def test_long_odd_texts_take_linear_time():
    """Texts made up so that a search for the end of each part would take hours."""
    assert spans_of("a dot " * 150_000) == []
    assert spans_of("one, two  " * 50_000) == []
    assert main_text("<article><i><div>" + "<b>" * 50_000 + "x</i>" * 50_000 + "</article>") == "x" * 50_000
