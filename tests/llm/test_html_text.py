import pytest

from screenlake.llm.html_text import extract_main_text, names_an_aside

# Pages made up for the test.
STORY = "<p>It was &eacute;arly &amp; cold,\n  so <b>they</b> stayed in.<p>Nobody<br>came by that whole day, nor the next one."
TEXT = "It was éarly & cold, so they stayed in.\n\nNobody came by that whole day, nor the next one."


def page(content):
    return (
        "<html><head><title>T</title><script>if (a</b>) '<p>'</script></head><body><nav><a href=/>Home</a></nav>"
        f"<div class='sidebar'>Popular stories and many more words</div><div class=\"post-12\">{content}"
        "<form>Your mail <input></form><div id=comments><p>First! I was here before all the others, hello.</div></div>"
        "<!-- <p>gone</p> --><footer>&copy; us</footer></body>"
    )


def test_pages(spark):
    rows = [(i, "https://a.example/x", page(STORY)) for i in range(5)]
    rows += [(5, "https://a.example/y", page("<p>Short.</p>")), (6, "https://a.example/z", None), (7, None, ""), (8, "odd", "plain  text <unclosed")]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found == {**dict.fromkeys(range(5), TEXT), 5: "Short.", 6: "", 7: "", 8: "plain text <unclosed"}
    assert extract_main_text(pages.limit(0)).count() == 0


WORDS = "It rained for the whole day and nobody went out."
ARTICLES = {
    "sections": (f"<div class=intro><p>Intro. {WORDS}</div><div class=body><p>{WORDS * 9}<p>{WORDS}</div><div class=end><p>End.</div>",
                 [f"Intro. {WORDS}", WORDS * 9, WORDS, "End."]),
    "steps": (f"<h1>How to</h1><p>{WORDS}<ol><li>{WORDS * 4}<li>{WORDS * 5}</ol><p>Done.", ["How to", WORDS, WORDS * 4, WORDS * 5, "Done."]),
    "table": (f"<h2>Prices</h2><p>{WORDS}<table><tr><td>{WORDS * 6}<td>12</table>", ["Prices", WORDS, WORDS * 6, "12"]),
    "class name": (f"<p>{WORDS}<div class=social-history><p>{WORDS}</div>", [WORDS, WORDS]),
    "formula": (f"<p>{WORDS} So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.", [f"{WORDS} So x=2 holds."]),
}


@pytest.mark.parametrize("content,blocks", ARTICLES.values(), ids=ARTICLES)
def test_every_block_of_an_article_stays(spark, content, blocks):
    """Without an article element, on a host where most pages have one part only."""
    rows = [(i, "https://b.example/x", page(f"<div class=body><p>{WORDS * 3}</div>")) for i in range(3)]
    rows += [(i, "https://b.example/y", page(content)) for i in range(3, 6)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id = 3").first()
    assert found["text"].split("\n\n") == blocks


def test_names_of_parts_beside_the_article():
    assert all(map(names_an_aside, ["ad", "ad-banner", "share-buttons", "site-header", "nav_2", "user-comments", "cookie-notice", "related-posts"]))
    assert not any(map(names_an_aside, ["social-history", "news", "advice", "navy", "search-engines-explained", "shared", "post", "main-content"]))
