"""Learned operators on held-out rows, and web pages with known text."""

import time

import pytest

from martpulse.llm import html_text, language_id, quality
from martpulse.llm.page_samples import labelled_page

LETTERS = {"aa": "aeioubcdfg", "bb": "aeiouhjklm", "cc": "aeiounpqrs"}


def test_languages_of_held_out_texts(docs, prose, odd_texts, spark):
    rows = [(i, prose(i, 60, letters), lang) for i in range(60) for lang, letters in LETTERS.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(frame.where("doc_id < 40"))
    assert sorted(model.languages) == sorted(LETTERS)
    found = language_id.identify(frame.where("doc_id >= 40"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found)
    odd = {r["text"]: r for r in language_id.identify(docs(odd_texts), model).collect()}
    assert all((odd[t]["lang_pred"], odd[t]["score"]) == ("und", 0) for t in (None, "", " ", "12 34"))


def test_no_language_learned(spark, docs):
    model = language_id.learn(spark.createDataFrame([], "lang string, text string"))
    assert [r["lang_pred"] for r in language_id.identify(docs(["some text"]), model).collect()] == ["und"]


def test_quality_of_held_out_texts(spark, docs, prose, odd_texts):
    def text(i):
        words = prose(i, 30 + i).split()
        return [" ".join(words), "*** ".join(words), " ".join(w for w in words for _ in range(9))][max(0, i % 4 - 1)]

    frame = docs([text(i) for i in range(200)] + odd_texts)
    values = quality.measured(frame)
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(150)], "doc_id long, label int")
    found = quality.score(values, quality.fit(values.join(labels, "doc_id"))).collect()
    assert len(found) == 200 + len(odd_texts) and all(0 <= r["score"] <= 1 for r in found)
    held = [r for r in found if 150 <= r["doc_id"] < 200]
    assert sum(r["predicted"] == int(r["doc_id"] % 4 < 2) for r in held) >= 0.95 * len(held)


def test_quality_without_labels(docs):
    values = quality.measured(docs(["a text", None]))
    model = quality.fit(values.selectExpr("x", "1 as label").where("false"))
    assert [r["score"] for r in quality.score(values, model).collect()] == [0.5, 0.5]


PAGES = {
    "<html><body><nav><ul><li><a href='/a'>Menu</a></li></ul></nav><div class=ad>Buy!</div><article><h1>A  title</h1>"
    "<p><b>First &amp; bold<br><p>Second\n line</p></article><footer>&copy; site &middot; text.</footer>":
        "A title\nFirst & bold\nSecond line",
    "<div id='page'><header class='site-header'><a href='/'>Home</a></header><main><p>Long enough to be an article, with"
    " several words in it.</p><aside class='related'><a href='x'>Other story</a></aside><p>End.</p></main>"
    "<section class='comments'><p>I liked this article very much, thanks for writing it.</p></section></div>":
        "Long enough to be an article, with several words in it.\nEnd.",
    None: "", "": "", "<p": "", "<script>var a = '<p>no</p>'": "",
}


def test_main_text_of_pages(spark):
    frame = spark.createDataFrame([(i, p) for i, p in enumerate(PAGES)], "page_id long, html string")
    found = html_text.extract_text(frame).orderBy("page_id").collect()
    assert [r["text"] for r in found] == list(PAGES.values())


@pytest.mark.parametrize("piece, shown", [
    ('<svg class="i"/>', ""), ("<svg-icon></svg-icon>", ""), ("<button-group>in</button-group>", "in"), ("<button>", ""),
    ("<svg><text>no</text></svg>", ""), ("<script-x>in</script-x>", "in"), ("<script>no</script >", ""),
    ("<math><mi>x</mi><mo>=</mo><mn>1</mn><annotation encoding='tex'>no</annotation></math>", "x=1")])
def test_text_after_special_elements_is_read(piece, shown):
    nodes = html_text.parse(f"<p>one</p>{piece}<p>two</p>")
    assert sorted("".join(parts) for n in nodes for _, parts in n.runs) == sorted(filter(None, ["one", shown, "two"]))


def test_marginals_on_held_out_pages():
    model, right, total = html_text.learned_model(), 0, 0
    for seed in range(10_000, 10_200):
        nodes = html_text.parse(labelled_page(seed))
        for node, chance in zip(nodes, model.marginals(nodes)):
            if node.runs:
                total += 1
                right += (chance >= 0.5) == node.main
    assert right >= 0.97 * total


def test_marginals_equal_enumeration():
    """On a small tree, the messages give what summing over all labellings gives."""
    from itertools import product

    model = html_text.learned_model(50)
    nodes = html_text.parse("<div><p>one two</p><ul><li><a href=x>three</a></li></ul></div><footer>x</footer>")
    weights = {}
    for labels in product((0, 1), repeat=len(nodes) - 1):
        labels, w = (0, *labels), 1.0
        for i, node in enumerate(nodes[1:], 1):
            w *= model.turn(node.tag)[labels[node.parent]][labels[i]]
            w *= model.shown(node)[labels[i]]
        weights[labels] = w
    total = sum(weights.values())
    for i, chance in enumerate(model.marginals(nodes)):
        assert chance == pytest.approx(sum(w for x, w in weights.items() if x[i]) / total)


MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>Sport</a></li></ul>"
LAYOUTS = ["<div>{p}</div>", "<div><h1>A headline</h1>{p}</div>", "{p}", "<h1>A headline</h1>{p}",
           "<table><tr><td>" + MENU + "</td><td>{p}</td></tr></table>", "<div class='x1'><div class='qq-7'>{p}</div></div>"]


@pytest.mark.parametrize("layout", [*LAYOUTS, "{br}", "<div>{br}</div>"])
def test_article_in_layouts_without_names(prose, layout):
    """Paragraphs and bare text are kept, the menu and the footer are not, whatever holds the article."""
    model = html_text.learned_model()
    texts = [prose(i, 50) for i in range(3)]
    article = layout.format(p="".join(f"<p>{t}</p>" for t in texts), br="<br>".join(texts))
    want = [" ".join(texts)] if "<br>" in article else ["A headline"] * ("headline" in layout) + texts
    for page in ("{m}{a}<div class='footer'><p>Copyright 2020 Site</p></div>", "<nav>{m}</nav>{a}<footer>(c) Site</footer>"):
        found = model.text(f"<html><body>{page.format(m=MENU, a=article)}</body></html>")
        assert found.split("\n") == want


@pytest.mark.parametrize("piece", ["<button>", "<div>", "<svg>", "<li>", "<div><li></li>", "<td><div>", "<p>x", "<div></p>"])
def test_long_broken_pages_are_read_in_linear_time(piece):
    start = time.process_time()
    html_text.parse(piece * (400_000 // len(piece)))
    assert time.process_time() - start < 20
