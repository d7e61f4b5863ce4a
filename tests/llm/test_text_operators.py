"""Line dedup, quality verdicts, decontamination, language ID, HTML and chat against plain versions and odd rows."""

import collections
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from marketlens.llm.chat_format import chat_windows, conversation_digests, read_windows
from marketlens.llm.decontamination import benchmark_overlap, contamination
from marketlens.llm.html_extraction import extract_text, main_text, minimum_cut
from marketlens.llm.language_id import language_of
from marketlens.llm.line_dedup import remove_boilerplate
from marketlens.llm.quality_rules import judge
from tests.llm.conftest import documents, numbered

LINE = "Subscribe to our weekly newsletter"


def test_only_lines_on_many_sites_go_and_one_document_keeps_them(spark):
    texts = [f"{LINE}\nown text number {k} is here" for k in range(5)] + ["a line that only one site repeats"] * 1
    docs = documents(spark, texts)
    same_site = documents(spark, [f"a line that only one site repeats\nmore {k}" for k in range(9)]).withColumns(
        {"doc_id": F.col("doc_id") + 100, "source": F.lit("one")}
    )
    got = {r.doc_id: r for r in remove_boilerplate(docs.unionByName(same_site)).collect()}
    assert got[0].text == texts[0] and [got[k].text for k in range(1, 5)] == [f"own text number {k} is here" for k in range(1, 5)]
    assert [got[k].n_removed for k in (0, 1, 5, 100, 108)] == [0, 1, 0, 0, 0]


def test_short_lines_go_when_they_stand_on_more_sites(spark):
    texts = [f"All rights reserved\n\nyes.\nown text number {k} is here" + "\nRead more now" * (k < 7) for k in range(12)]
    got = {r.doc_id: r.text for r in remove_boilerplate(documents(spark, texts)).collect()}
    assert got == {k: x.replace("All rights reserved\n", "") if k else x for k, x in enumerate(texts)}


def test_line_dedup_keeps_odd_rows_and_columns(odd, empty):
    got = remove_boilerplate(odd)
    assert got.columns == [*odd.columns, "n_lines", "n_removed"]
    assert got.drop("n_lines", "n_removed").exceptAll(odd).count() == 0 and got.count() == odd.count()
    assert remove_boilerplate(empty).count() == 0


def test_statistics_of_repeats_symbols_and_lines(spark, odd, empty):
    run = "alpha beta gamma delta epsilon"
    docs = documents(spark, [f"{run} x {run} y", f"one # two\none # two\n{numbered(12)}", numbered(9), "é ö " * 12])
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r for r in judge(docs, labels).collect()}
    assert (got[0].n_repeat_words, got[0].base_failed) == (10, True)
    assert (got[1].n_symbols, got[1].n_dup_lines, got[1].kept) == (2, 1, True)
    assert (got[2].n_words, got[2].kept) == (9, False)
    assert (got[3].n_words, got[3].word_chars) == (12, 36)
    assert judge(odd, labels).count() == odd.count() and judge(empty, labels).count() == 0


def test_words_that_trusted_documents_avoid_lower_the_verdict(spark):
    random.seed(1)
    plain = [f"{a}{b}" for a in ("ka", "lo", "mi", "te") for b in ("rin", "sol", "tam", "vek")]
    text = lambda bad: " ".join(random.choice(plain) if random.random() > bad else "vilestuff" for _ in range(80))
    docs = documents(spark, [text(0.2 if k % 4 == 0 else 0) for k in range(400)])
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 300")
    kept = {r.doc_id: r.kept for r in judge(docs, labels).collect()}
    assert sum(kept[k] for k in range(300, 400) if k % 4) >= 73 and not any(kept[k] for k in range(300, 400, 4))


def test_every_trusted_document_counts_for_the_verdict(spark):
    # Each trusted document has one of two words; neither may look avoided, whichever documents use it.
    words = ["brightword" if zlib.crc32(str(k).encode()) % 2 else "quietphrase" for k in range(200)]
    docs = documents(spark, [f"{w} {numbered(12)}" for w in words])
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    got = judge(docs, labels).collect()
    assert all(r.ratio_score > -0.001 and r.kept for r in got) and len(got) == 200


@pytest.mark.parametrize("block_chars", [20_000_000, 40])
def test_benchmark_windows_are_found_as_by_a_plain_search(spark, block_chars):
    item = numbered(15, "q")
    texts = [f"Start, {item.upper()}! end", numbered(12, "q"), "short item", "SHORT-item x", None, f"{numbered(400)} short item"]
    items = spark.createDataFrame([(1, item), (10, "Short, item"), (2, None), (3, "..."), (4, f"x {item}")], "item_id bigint, text string")
    got = {r.doc_id: r for r in contamination(benchmark_overlap(documents(spark, texts), items, block_chars=block_chars)).collect()}
    assert [(got[k].n_words, got[k].n_hit, got[k].items, got[k].contaminated) for k in range(6)] == [
        (17, 15, [1, 4], True), (12, 0, [], False), (2, 2, [10], True), (3, 2, [10], True), (0, 0, [], False), (402, 2, [10], False),
    ]
    hit = got[0].hits
    assert texts[0][hit[0].begin : hit[-1].end] == item.upper()


def test_decontamination_handles_odd_rows(spark, odd, empty):
    items = spark.createDataFrame([(None, "plain words here")], "item_id bigint, text string")
    got = contamination(benchmark_overlap(odd, items)).where("doc_id = 5").collect()
    assert [(r.n_hit, r.n_items) for r in got] == [(3, 0)] * 2
    assert benchmark_overlap(empty, items).count() == 0 == benchmark_overlap(odd, items.where("false")).where("size(hits) > 0").count()


def test_language_of_unseen_texts(spark, odd, empty):
    words = {"xx": ["schaft", "ungen", "lich", "keit"], "yy": ["eau", "tion", "elle", "ment"]}
    random.seed(2)
    made = [(k, " ".join("".join(random.choices(words[lang], k=2)) for _ in range(12)), lang) for k in range(80) for lang in words]
    docs = spark.createDataFrame([(n, *r[1:]) for n, r in enumerate(made)] + [(900, "12 !?", "xx"), (901, None, "yy"), (902, "Ж щ ю", None), (903, "½ ² 3 Ⅳ٣", "xx")],
                                 "doc_id bigint, text string, lang string")
    got = {r.doc_id: r for r in language_of(docs, F.col("doc_id") < 100).collect()}
    assert all(got[n].lang_pred == made[n][2] and 0 <= got[n].score <= 1 for n in range(100, 160))
    assert [(got[k].lang_pred, got[k].rejected) for k in (900, 901, 903)] == [("und", True)] * 3 and got[902].rejected
    assert not any(got[n].rejected for n in range(160))
    assert language_of(odd, F.lit(True)).count() == odd.count() and language_of(empty, F.lit(True)).count() == 0


def test_least_cut_is_found(spark):
    random.seed(3)
    for _ in range(60):
        n = random.randint(1, 7)
        costs = [(random.randint(0, 9), random.randint(0, 9)) for _ in range(n)]
        edges = [(a, b, random.randint(1, 5)) for a in range(n) for b in range(a + 1, n) if random.random() < 0.4]
        price = lambda x: sum(c[1] if on else c[0] for c, on in zip(costs, x)) + sum(w for a, b, w in edges if x[a] != x[b])
        least = min(price([k >> i & 1 for i in range(n)]) for k in range(2**n))
        assert abs(price(minimum_cut(costs, edges)) - least) < 1e-6


def test_article_text_without_page_furniture():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><p>Site name.</p></header>
    <nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>First  <b>bold</b>&nbsp;text<br>goes on.<p>Ok.
    <div class="ad-box">Buy now!</div><script>var t="</p>";</script><aside>More here.</aside><p>Last &lt;one&gt;.</p>
    <section id="comments"><p>Nice article, thanks for writing it.</p></section></article><form>Search</form><footer>&copy; x</footer>"""
    assert main_text(page) == "A & B\nFirst bold text goes on.\nOk.\nLast <one>."
    plain = "<div><a href=a>One</a> <a href=b>Two</a></div><div><p>%s</p><p>Yes.</p><p>%s</p></div><div><a href=c>Next</a></div>" % (
        ("A long sentence that says something. " * 6,) * 2)
    assert main_text(plain).split("\n")[1] == "Yes." and "Next" not in main_text(plain) and "One" not in main_text(plain)
    linked = "<div><a href=a>%s</a> %s</div>" % ("word " * 205, "It says something. " * 60)
    assert len(main_text(linked)) > 2000  # sentences count wherever they stand
    assert main_text("<div class=content-with-left-sidebar><p>%s</p></div>" % ("One sentence. " * 9)).startswith("One")
    assert main_text("<div class=sidebar-with-links><p>%s</p></div>" % ("One sentence. " * 9)) == ""
    assert main_text("") == main_text("<p") == main_text("<nav>x") == ""


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, None, None, "old"), (1, "u", "<article>x</article>", None)], "page_id bigint, url string, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == [(1, "u", "x"), (1, None, "")]
    assert extract_text(pages.where("false")).count() == 0
    assert extract_text(pages.withColumn("Main_Text", F.lit(3))).columns == ["page_id", "url", "Main_Text", "text"]


def conversation(spark, rows):
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")


def test_windows_learn_each_answer_once_and_stay_in_budget(spark):
    """Made-up turns, some of which look like marks of the template."""
    rows = [(1, 0, "system", "Be brief. <|end|>")]
    rows += [(1, k, "assistant" if k % 2 == 0 else "user", f"<|turn|> <\\|text|> {numbered(random.Random(k).randint(0, 40))}") for k in range(1, 601)]
    windows = read_windows(chat_windows(conversation(spark, rows), budget=200, history=40)).orderBy("segment", "window").collect()
    assert [(t.role, t.text) for w in windows for t in w.new_turns] == [r[2:] for r in rows]
    assert [t for w in windows for t in w.learned] == [r[3] for r in rows if r[2] == "assistant"]
    assert all(w.formatted.startswith("<|turn|>system<|text|>Be brief. <\\|end|><|end|>\n") for w in windows)
    count = lambda w: len(re.findall(r"\w+|[^\w\s]", re.sub(r"<\|(turn|text|end)\|>", "", w.formatted)))
    assert max(map(count, windows)) <= 200 and sum(w.new_begin > 60 for w in windows) > len(windows) / 2


@pytest.mark.parametrize("history", [0, 40, 1500])
def test_every_window_repeats_the_turns_that_fit_its_history(spark, history):
    """Made-up turns of 7 tokens each, their marks included."""
    rows = [(1, k, "assistant" if k % 2 else "user", f"turn number {k}") for k in range(900)]
    windows = chat_windows(conversation(spark, rows), budget=history + 150, history=history).orderBy("segment", "window").collect()
    done = 0
    for w in windows:
        old = re.findall(r"turn number (\d+)", w.formatted[: w.new_begin])
        assert list(map(int, old)) == list(range(max(0, done - history // 7), done))
        done += len(re.findall("turn number", w.formatted[w.new_begin :]))
    assert done == 900


def test_conversations_with_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 1, "assistant", "é" * 9000), (2, 5, "assistant", "")]
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(chat_windows(conversation(spark, rows))).collect()}
    assert got == {1: (3, 0), None: (1, 9000), 2: (1, 0)}
    assert chat_windows(conversation(spark, [])).count() == 0


def test_word_counts_agree_with_a_plain_count():
    from marketlens.llm.quality_rules import _repeated

    random.seed(4)
    for _ in range(200):
        words = [random.choice("abc").encode() for _ in range(random.randint(0, 40))]
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        n = collections.Counter(runs)
        assert _repeated(words) == len({k + j for k, r in enumerate(runs) if n[r] > 1 for j in range(5)})
