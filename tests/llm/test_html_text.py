"""Main text of made-up pages whose articles are known."""

import time

from meterflow.llm import html_text

WORDS = "The river rose again last night, and the old bridge was closed to all traffic until noon."
SCHEMA = "page_id bigint, url string, html string, text string, host string, path string, n_chars int"


def extract(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "x", "y", "z", 1) for i, (u, h) in enumerate(rows)], SCHEMA).repartition(3)
    found = html_text.main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    return {r.page_id: (r.text, r.n_chars) for r in found.collect()}


def test_boilerplate_is_left_out_and_white_space_folded(spark):
    page = f"""<!DOCTYPE html><html><head><title>Site</title><script>if (a < b) w("</p><p>no</p>")</script></head>
    <body class="has-sidebar"><header><h1>Daily</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.</div>
    <div id="page"><div class="post post-17 comments-open"><h2>High &amp; low&nbsp;water</h2><p>{WORDS}
      <b>Nobody</b>\twas<br>hurt &lt;so far&gt;.<p class="ad">Buy boats!</p>
    <div class="post-gallery"><ul><li>one<li>two</ul></div><form><input value="a>b">Your mail</form>
    <section id="comments"><p>First! {WORDS * 9}</p></section></div><aside>{WORDS * 5}</aside></div>
    <footer>&copy; 2031</footer></body></html>"""
    text = f"High & low water\n\n{WORDS} Nobody was hurt <so far>.\n\none\n\ntwo"
    assert extract(spark, [("http://a.org/1", page)]) == {0: (text, len(text))}


def test_pages_follow_their_host(spark):
    def page(article, other):
        return f"<body><div class='c{len(article)}'><p>{article}</p></div><div class=x><p>{other}</p></div>"

    usual = [("http://a.org/", page(WORDS, "Short."))] * 5
    odd = page("Closed.", WORDS * 3)
    found = extract(spark, [*usual, ("http://A.org/x", odd), ("http://b.org/x", odd), (None, odd), ("http://a.org/", f"<td>{WORDS}")])
    assert [found[i][0] for i in range(9)] == [WORDS] * 5 + ["Closed."] + [" ".join([WORDS * 3])] * 2 + [WORDS]


def test_missing_empty_and_broken_pages(spark):
    rows = [(None, None), ("http://a.org/", None), ("http://a.org/", ""), ("u", "<nav>only a menu</nav>"), ("u", "no markup & 🙂"), ("u", f"<article>{WORDS}<!-- open")]
    assert [found[0] for _, found in sorted(extract(spark, rows).items())] == ["", "", "", "", "no markup & 🙂", WORDS]
    assert extract(spark, []) == {}


def test_long_pages_take_time_in_proportion():
    started = time.monotonic()
    for part in ("<", "<!--", "<a ", '<a x="', "<div>", "</b>", "<p>", "<![CDATA[", "<script>", "&", "text "):
        html_text.Page(part * 50_000).text("div/div")
    assert time.monotonic() - started < 30
