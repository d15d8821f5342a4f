import html
import random
import re

from marktrail.llm import html_text
from marktrail.llm.html_text import common_lines, extract_text, page_lines
from marktrail.llm.jobs import page_texts

SCHEMA = "page_id long, url string, html string"


def longest(a, b):
    """Length of the longest common subsequence, by its recurrence."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for k, y in enumerate(b):
            row.append(last[k] + 1 if x == y else max(last[k + 1], row[k]))
    return row[-1]


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(3)
    for _ in range(500):
        a, b = ([draw.choice("abcdef") for _ in range(draw.randrange(14))] for _ in range(2))
        found = common_lines(a, b)
        assert found == sorted(set(found))
        assert len(found) == longest(a, b)
        left = iter(b)
        assert all(a[k] in left for k in found)


def test_large_alignments_are_split(monkeypatch):
    draw = random.Random(4)
    monkeypatch.setattr(html_text, "ALIGNED_BITS", 9)
    for _ in range(300):
        a, b = ([draw.choice("abcdef") for _ in range(draw.randrange(30))] for _ in range(2))
        found = common_lines(a, b)
        left = iter(b)
        assert len(found) == longest(a, b) and all(a[k] in left for k in found)


def text_of(page):
    return " ".join(line.text for line in page_lines(page) if not line.left_out)


def test_markup_decides_inside_marked_articles():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
      <nav><ul><li>Menu<li>More</ul></nav><div class="cookie-notice">Cookies?</div><script>var t="</p>";</script>
      <article><header><h1>Head&shy;line &amp; more</h1></header><p>One <b>bo</b>ld\n word.<br>Next<p class=ad>Buy!
      <p>Two&nbsp;&#8211; 3 &lt; 4</p><form>Mail <input></form><!-- hidden --><ul><li>a<li>b</ul></article>
      <section id="comments"><article class="comment">Nice!</article></section><footer>(c)</footer></body></html>"""
    assert text_of(page) == "Head\xadline & more One bold word. Next Two – 3 < 4 a b"
    assert [text_of(x) for x in (None, "", "1 < 2", "plain <i>text", "<nav>open")] == ["", "", "1 < 2", "plain text", ""]


def test_lines_shared_with_the_nearest_page_go(spark):
    def page(*lines):
        return "".join(f"<div>{line}</div>" for line in lines)

    rows = [
        (1, "http://a.example/news/1", page("Top", "first story", "Bottom")),
        (2, "http://a.example/news/2?x", page("Top", "second story", "told twice", "Bottom")),
        (3, "http://a.example/shop/9", page("Shop", "third story", "Bottom")),
        (4, "http://b.example/", page("Top", "alone on its host")),
        (5, "http://c.example/1", page("copy", "of a page")),
        (6, "http://c.example/2", page("copy", "of a page")),
        (7, None, None),
        (8, "http://d.example/1", "<nav>Menu</nav><article><p>Quoted</p><p>own 8</p></article>"),
        (9, "http://d.example/2", "<nav>Menu</nav><article><p>Quoted</p><p>own 9</p></article>"),
        (9, "http://d.example/2", "<nav>Menu</nav><article><p>Quoted</p><p>own 9</p></article>"),
        (None, "http://e.example/", page("no id")),
    ]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as text", "1 as key", "2 as rank", "3 as lines")
    found = sorted(((row["page_id"] or 0, row["text"]) for row in extract_text(table).collect()))
    assert found == [
        (0, "no id"),
        (1, "first story"),
        (2, "second story told twice"),
        (3, "Shop third story"),
        (4, "Top alone on its host"),
        (5, "copy of a page"),
        (6, "copy of a page"),
        (7, ""),
        (8, "Quoted own 8"),
        (9, "Quoted own 9"),
        (9, "Quoted own 9"),
    ]
    assert extract_text(table.limit(0)).collect() == []


def test_differencing_decides_inside_and_outside_marked_parts(spark):
    def page(k):
        quoted = "<p>Quoted</p>" if k < 2 else ""
        return f"<div>Top</div><article><p>Read more</p><p>story {k}</p>{quoted}</article><div>note {k}</div>"

    card = "<main><div>the story</div></main><article class=card>teaser</article>"
    rows = [(k, f"http://a.example/{k}", page(k)) for k in range(5)] + [(9, "http://b.example/", card)]
    found = {row["page_id"]: row["text"] for row in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        0: "story 0 Quoted note 0",
        1: "story 1 Quoted note 1",
        2: "story 2 note 2",
        3: "story 3 note 3",
        4: "story 4 note 4",
        9: "the story teaser",
    }


def test_versions_of_one_article_keep_it(spark):
    story = "".join(f"<p>Sentence {k} of a story that is told in several versions.</p>" for k in range(9))

    def page(text, marked):
        return f"<div>Menu</div>{'<article>' * marked}{text}{'</article>' * marked}<div>Bottom</div>"

    rows = []
    for host, marked in (("a", True), ("b", False)):
        rows += [(f"http://{host}.example/{k}", page(f"<p>Updated {k} minutes ago</p>{story}", marked)) for k in range(6)]
        rows += [(f"http://{host}.example/{k}", page(f"<p>Another story, number {k}</p>", marked)) for k in (6, 7, 8)]
    table = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], SCHEMA)
    found = {row["page_id"]: row["text"] for row in extract_text(table).collect()}
    told = " ".join(re.findall("<p>(.*?)</p>", story))
    for k in range(6):
        for first in (0, 9):
            assert f"Updated {k} minutes ago {told}" in found[first + k]
    # Menus go wherever another story is near.
    assert [k for k, text in found.items() if "Menu" in text] == [k for k in found if k % 9 < 2]


def test_copies_all_lose_the_same_lines(spark):
    def page(story):
        return f"<div>Menu</div><div>{story}</div><div>Bottom</div>"

    rows = [(k, f"http://a.example/{k}", page("copied" if 1 <= k <= 5 else f"own {k}")) for k in range(7)]
    found = {row["page_id"]: row["text"] for row in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: "own 0", 6: "own 6"} | dict.fromkeys(range(1, 6), "copied")


def test_job_returns_the_articles(spark, sf001):
    pages = {row["page_id"]: row["html"] or "" for row in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = page_texts(spark, sf001).collect()
    assert len(found) == len(pages)
    for row in found:
        article = re.search(r"(?s)<article>(.*)</article>", pages[row["page_id"]])
        blocks = re.sub(r"</?(?:p|h1|br)>", " ", article[1] if article else "")
        wanted = " ".join(html.unescape(re.sub(r"<[^>]+>", "", blocks)).split())
        assert (row["text"], row["n_chars"]) == (wanted, len(wanted))
