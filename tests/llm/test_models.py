"""Toxicity, language model and page text on texts made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from feedcurator.llm import html_text, language_model, toxicity


def prose(rng, n, extra=()):
    words = ["".join(rng.choices(("ta", "ro", "mi", "se", "lu", "ka"), k=rng.choice((1, 2, 3, 4)))) for _ in range(n)]
    for word in extra:
        words.insert(rng.randrange(n), word)
    return " ".join(words)


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(1)
    # Made-up insults stand for toxic language.
    insult = lambda: [rng.choice(("grobnik", "zwelfup", "hexwort")) for _ in range(3)]
    rows = [(i, prose(rng, 80, insult() if i % 4 == 0 else ()), "x") for i in range(800)]
    documents = spark.createDataFrame([*rows, (900, None, ""), (901, "", ""), (None, "ta", "")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    classifier = toxicity.fit(documents, labels)
    found = {row.doc_id: row for row in toxicity.score_toxicity(documents, classifier).collect()}
    right = sum(found[i].predicted == (i % 4 == 0) for i in range(400, 800))
    assert right >= 380 and found[900].predicted == found[901].predicted == 0
    kept = toxicity.drop_toxic(documents, classifier)
    assert kept.columns == documents.columns and kept.count() == sum(not row.predicted for row in found.values())
    assert toxicity.score_toxicity(documents, toxicity.fit(documents, labels.limit(0))).count() == 803


def test_toxicity_is_found_in_each_language_and_at_any_length():
    rng = random.Random(3)
    # Made-up word starts stand for toxic language.
    languages = {"a": ("ta", "ro", "mi", "se"), "b": ("zu", "gel", "pfo", "nk")}
    toxic_starts = {"a": "vexgrob", "b": "pfzugel"}

    def text(language, toxic, n=200):
        word = lambda: "".join(rng.choices(languages[language], k=rng.randint(1, 4)))
        return " ".join((toxic_starts[language] if toxic and i % 20 == 7 else "") + word() for i in range(n))

    sample = {toxic: [text(language, toxic) for language in languages for _ in range(100 if toxic else 500)] for toxic in (True, False)}
    classifier = toxicity.train(sample[True], sample[False])
    gains = toxicity.Gains(classifier.ordinary, classifier.toxic)
    share = lambda texts: (classifier.score(np.array([gains.levels(x) for x in texts])) >= 0.3).mean()
    for language in languages:
        for n in (200, 20_000):
            many = 40 if n == 200 else 3
            assert share([text(language, True, n) for _ in range(many)]) >= 0.8, (language, n)
            assert share([text(language, False, n) for _ in range(many)]) <= 0.05, (language, n)
    assert share(["", None]) == 0


def test_base_scores_are_exact_and_the_model_is_better(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["of the"] * 5 + [prose(rng, 30)]), i % 7 == 2) for i in range(200)]
    rows += [(300, None, True), (301, " \n", None), (302, "Neverseen words", True)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    tokens = {doc: [*(text or "").lower().split(), None] for doc, text, _ in rows}
    counts = Counter(token for doc, _, held_out in rows if not held_out for token in tokens[doc])
    total = sum(counts.values())
    for row in found:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
    held_out = [row for row in found if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_automaton_probabilities_add_up_to_one():
    counts = np.random.default_rng(0).poisson(0.3, (6, 6, 6))
    assert np.allclose((10 ** language_model.backoff_automaton(counts).arcs).sum(axis=-1), 1)


@pytest.mark.parametrize("held_out", [lambda i: i % 7 == 2, lambda i: True])
def test_scores_follow_ngrams_of_rare_words(spark, monkeypatch, held_out):
    # Small blocks and tasks, so that counts come from many of each.
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 600)
    monkeypatch.setattr(language_model, "COUNTED", 300)
    rng = random.Random(4)
    rows = [(i, " ".join([prose(rng, 25), "the of the", rng.choice(("seldom seen words", "seen seldom words"))]), held_out(i)) for i in range(120)]
    rows += [(200, None, held_out(200)), (201, "Ta", held_out(201)), (202, "words seen seldom", True)]
    counts, texts = Counter(), {doc: [None, *(text or "").lower().split(), None] for doc, text, _ in rows}
    for doc, _, out in rows:
        for i in range(1, 0 if out else len(texts[doc])):
            counts.update(tuple(texts[doc][i - n : i + 1]) for n in range(min(i, 2) + 1))
    words = {gram: n for gram, n in counts.items() if len(gram) == 1}
    total, kinds = sum(words.values()), max(len(words), 1)

    def probability(history, word):
        if not history:
            return (counts[word,] or kinds) / (total + kinds)
        failure = language_model.FAILURE[len(history) - 1]
        return (counts[*history, word] + failure * probability(history[1:], word)) / (counts[history] + failure)

    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row.doc_id]
        want = sum(math.log10(probability(tuple(text[max(i - 2, 0) : i]), text[i])) for i in range(1, len(text)))
        assert row.score == pytest.approx(want)


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>"</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>
<div class="ad">Buy this now, it is a very good offer.</div><article><h1>Head &amp; line</h1><p>First   <b>long</b> paragraph of the
article, with some words.<p>Short.<p>Third paragraph, which is again somewhat longer.</article>
<div id="comments"><p>I do not agree with this at all, not one bit of it.</div><footer>All rights reserved by somebody.</footer>"""


def test_main_text_keeps_all_of_the_article(spark):
    want = "Head & line\nFirst long paragraph of the article, with some words.\nShort.\nThird paragraph, which is again somewhat longer."
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, "x"), (3, "v", "", "x"), (4, "w", "<p>One &lt; line", "x"), (5, "z", "<nav>x", None)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(1, want), (1, want), (2, ""), (3, ""), (4, "One < line"), (5, "")]
    assert all(r.n_chars == len(r.text) for r in found)


def test_short_sections_deep_inside_an_article_stay():
    long = "A paragraph that is long enough to be taken for the text of an article. " * 4
    menu = "".join(f"<div><a href=x>{i}</a></div>" for i in range(12))
    for opened in ("<p>word" * 9, "<b>" * 9, "<div>" * 9):
        page = f"<body><article><p>{long}</p>{opened}{menu}<section><i>Short.</i></section></article>"
        assert html_text.main_text(page).endswith("\n11\nShort.")
    page = html_text.PageLines()
    page.feed("<article>" + "<p>word" * 9)
    assert [name for name, *_ in page.open] == ["", "article", "p"]


@pytest.mark.parametrize("opened", ['<body class="has-sidebar">', '<body><main class="sidebar">', '<body><div class="wide with-sidebar">'])
def test_names_that_only_mention_a_sidebar_leave_the_text(opened):
    page = f'{opened}<p>The text of the page.</p><div class="left sidebar"><p>Other pages.</p></div>'
    assert html_text.main_text(page) == "The text of the page."
