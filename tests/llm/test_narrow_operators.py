"""Operators that judge or turn one row at a time, against plain Python."""

import base64
import os
import random
import re
from collections import Counter

import tiktoken
from pyspark.sql import functions as F

from rotaflow.llm import byte_bpe, html_text, quality_rules, url_rules
from tests.llm.samples import documents, texts, words

WORD = re.compile("[^\x20\x09-\x0d]+")


def _counts(text):
    words, text = WORD.findall(text or ""), text or ""
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts(spark):
    rows = texts() + ["a b c d e f g h i " * 3 + "x", "a\na\n\n b\na", "# * <b> |" * 9]
    frame = spark.createDataFrame([(t, 1) for t in rows], "text string, counts int")
    judged = quality_rules.judge_quality(frame)
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    assert judged.columns == ["text", "counts", "broken_rules"]
    found = Counter(tuple(r) for r in judged.select("text", *[f"counts.{n}" for n in names]).collect())
    assert found == Counter((t, *_counts(t)) for t in rows)


def test_good_documents_keep_their_columns(spark):
    clean = " ".join(f"the {w} of" for w in words(21, 60))
    frame = spark.createDataFrame([(clean, "x"), ("the*** cat### " * 40, "y"), (None, "z")],
                                  "text string, counts string")
    kept = quality_rules.good_documents(frame)
    assert [tuple(r) for r in kept.collect()] == [(clean, "x")]
    assert quality_rules.good_documents(frame.limit(0)).count() == 0


def _tiktoken():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def test_token_ids_equal_those_of_the_whole_pattern(spark):
    signs = ["a", "é", "'s", "'", " ", "  ", "\n", "\t", "\u3000", "\x1c", "12", "#", "\u0301", "中", "😀"]
    rng = random.Random(0)
    rows = texts() + ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(2000)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, text string")
    encoded = byte_bpe.encode_documents(frame)
    decode = byte_bpe.decoder(spark)
    whole = _tiktoken()
    for i, ids, data in encoded.select("i", "token_ids", decode(F.col("token_ids"))).collect():
        assert ids == whole.encode_ordinary(rows[i] or "")
        assert bytes(data) == (rows[i] or "").encode()


def test_very_long_white_space_is_encoded(spark):
    text = "a" + " " * 2_000_000 + "b"
    frame = spark.createDataFrame([(text,)], "text string")
    ids = byte_bpe.encode_documents(frame).withColumn(
        "data", byte_bpe.decoder(spark)(F.col("token_ids"))).first()
    assert bytes(ids["data"]).decode() == text


def _fits(rule, host, path):
    rule_host, slash, rest = rule.partition("/")
    return (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rest)


def test_longest_rule_decides(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "example.org/en/1/x": "allow", "com/fr/": "allow", "com/de/": "block",
             "a.example.org/e": "block", "com": "block"}
    hosts = ["org", "example.org", "a.example.org", "b.a.example.org", "xexample.org", "x.com", "net"]
    paths = ["", "/", "/es", "/es/", "/es/9", "/en/1", "/en/12/x", "/en/1/x/y", "/en/2", "/fr/é", "/de/"]
    urls = {f"http://{h.upper()}{p}{tail}": (h, p) for h in hosts for p in paths
            for tail in ("", "?q=/es/", "#://x/")}
    urls |= {"no scheme/es/": ("", ""), "": ("", ""), "x://": ("", "")}
    pages = spark.createDataFrame([(u, "old") for u in [*urls, None, *list(urls)[:5]]],
                                  "url string, verdict string")
    frame = spark.createDataFrame([(v, r) for r, v in rules.items()], "verdict string, rule string")
    found = url_rules.match_rules(pages, frame, slices=3).collect()
    assert len(found) == len(urls) + 6
    for url, host, path, rule, verdict in found:
        assert (host, path) == urls.get(url, ("", ""))
        fitting = [r for r in rules if _fits(r, host, path)]
        best = max(fitting, key=len, default=None)
        assert (rule, verdict) == (best, rules.get(best, "allow"))
    assert url_rules.match_rules(pages, frame.limit(0)).where("verdict <> 'allow'").count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div>%s<form><input><label>Mail</label></form>
<section id="comments"><p>First!</p></section><footer>&copy; us</footer></body>"""


def test_main_text():
    body = "<h2>A &amp; B</h2><p>One  <b>two</b>three<br>four<script>'</p>'</script><p>x &lt; y</p>"
    expected = "A & B\nOne twothree four\nx < y"
    assert html_text.main_text(PAGE % f"<article>{body}<div class='ad'>Buy</div></article>") == expected
    assert html_text.main_text(PAGE % f"<div class='content'>{body}</div>") == expected
    assert [html_text.main_text(x) for x in (None, "", "<nav>a</nav>", "plain")] == ["", "", "", "plain"]


def test_article_elements_are_kept():
    def text(body):
        return html_text.main_text(f"<nav>Menu</nav><article>{body}</article><footer>us</footer>")

    assert text('<div style="overflow:hidden" data-hidden="1"><p>a</div>') == "a"
    assert text("<p hidden>a<p style='color:red; display: none'>b<p style=visibility:hidden>c<p>d") == "d"
    assert text('<section id="search-methods"><h2 id="related-work">a</h2><p>b</section>') == "a\nb"
    assert text('<div id="related-posts"><p>a</div><p>b') == "b"


def test_skipped_elements_end_without_end_tags():
    def text(body):
        return html_text.main_text(f"<article><div>{body}</div><p>end</article><footer>us</footer>")

    assert text("<p class=ad>Buy<p>a") == text("<p class=ad>Buy<b>now</p>a") == "a\nend"
    assert text("<ul><li class=ad>Buy<ul><li>x</ul>y<li>a</ul>") == "a\nend"
    assert text("<ul><li>a<li class=ad>Buy</ul>") == text("a<p class=ad>Buy") == "a\nend"
    assert text("<table><tr><td class=ad>Buy</div>more<td>a<tr class=ad><td>b</table>") == "a\nend"
    assert text("<div class=ad><b><div>x</b></div>y</div>a") == "a\nend"
    assert text("<span class=ad>x<span>y</span>z</span>a") == "a\nend"


def test_short_parts_of_a_plain_article_are_kept():
    long, ad = "<p>" + "word " * 400, "<div class=ad>Buy</div>"
    for short in ("<p>short", "<div>short</div>", "<ul><li>short</ul>",
                  "<table><tr><td>short</table>"):
        for parts in ([long, short], [short, long], [long, short, long], [short, long, short]):
            page = f"<div id=top><div>{ad.join(parts)}</div>{ad}<div><p>us<p>2020</div></div>"
            assert html_text.main_text(page).split("\n") == [
                "short" if p is short else ("word " * 400).strip() for p in parts]


def test_names_of_wrappers_and_inline_elements_lose_no_text():
    text = html_text.main_text
    for name in ("layout has-sidebar", "no-sidebar", "sidebar-left", "with_ads", "widget-area"):
        assert text(f"<div class='{name}'><article><p>a<p>b</article></div><p>us") == "a\nb"
    assert text("<div class='no-sidebar'><div class='content'><p>a<p>b</div></div>") == "a\nb"
    assert text("<article><div class='ad-free'><p>a</div><p>b</article>") == "a\nb"
    line = "one <span class='search'>two</span> <a class='share-price' href='x'>three</a> four"
    assert text(f"<article><p>{line}</article>") == text(f"<div><p>{line}</div>") == "one two three four"
    assert text("<article><p>a <span class='ad'>Buy</span>b</article>") == "a b"
    for name in ("comments", "menu", "cookie-notice"):
        assert text(f"<div class='{name}'><div><p>{'word ' * 99}</div></div>") == ""
    assert text("<div class='comments'><article class='comment'><p>First!</article></div>") == ""


def test_links_between_articles_are_left_out():
    page = "<article><p>a</article>%s<main><p>b</main><a href='x'>more</a>"
    assert html_text.main_text(page % "<p><a href='x'>Related link</a></p>") == "a\nb"


def test_sections_of_a_plain_article_are_kept():
    words = ("word " * 40).strip()
    for section in ("<h2>End</h2><p>short", f"<p>short<p>{words}"):
        page = f"""<div id=top><div><div><p>{words * 9}<p>x</div><div class=ad>Buy</div><div>{section}
            </div><div class=ad>Buy</div><ul><li>note<li>note</ul></div><nav>a</nav><div><p>us<p>2020"""
        expected = section.replace("</h2>", "").replace("<h2>", "<p>").split("<p>")[1:]
        if section.startswith("<h2>"):
            expected = ["End", "short"]
        assert html_text.main_text(page).split("\n") == [words * 9, "x", *expected, "note", "note"]


def test_extract_text_replaces_a_column(spark):
    pages = spark.createDataFrame([("<p>a</p>", "old"), (None, None)], "html string, text string")
    assert [tuple(r) for r in html_text.extract_text(pages).collect()] == [("<p>a</p>", "a"), (None, "")]


def test_empty_documents_table(spark):
    assert byte_bpe.encode_documents(documents(spark).limit(0)).count() == 0
