"""Main texts of made-up pages."""

from html import escape

import pytest

from creditlens.llm.page_text import extract_pages, main_text, parse
from tests.llm.conftest import prose

SCHEMA = "page_id long, url string, html string, text string, path string"
FRAME = """<!doctype html><html><head><title>t</title><style>p {{}}</style><script>if (a<b) "</p>"</script></head>
<body class="has-sidebar"><header><h1>Shop</h1></header><nav><a href="/">Home</a></nav><div id="cookie-bar">We use cookies</div>
{}<div class="sidebar-2">{}</div><section class="comments"><div>{}</div></section><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("html,text", [
    ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>One<br>two&nbsp; &lt;3 <b>bo</b>ld<p>next", "One two <3 bold\nnext"),
    ("<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><form>no</form></article>", "T\na\nb\nc\nd"),
    ("<main><p>Go <a href='x>y' class=button>there</a>.</p><!-- <p>no --><p hidden>no</p><aside>no</aside></main>", "Go there."),
    ("<div><p>Text <span class='ad'>buy</span>here</div><ul><li><a>a</a><li><a>b</a><li><a>c</a></ul>", "Text here"),
    ("<p>cut <script>never closed", "cut"), ("<p>" + "<b>" * 3000 + "deep", "deep"), ("<p a=\"1>x</p><p>2 < 3</p>", "x\n2 < 3")])
def test_blocks(html, text):
    assert main_text(parse(html), []) == text


def test_hosts_agree(spark):
    rows, texts = [], {}
    for k in range(40):
        body = [prose(k, 30 if k % 8 else 3), prose(k + 100, 20 if k % 8 else 2)]
        box = f"post-{k} post" if k % 2 else "story"
        article = f'<div class="{box}"><h2>{escape("A & B")}</h2><p>{body[0]}</p><div class="share">Share</div><p>{body[1]}</p></div>'
        # Short articles next to long boxes that no class name gives away.
        html = FRAME.format(article + f'<div class="x9"><p>{prose(7, 12)}</p></div>', prose(k, 30), prose(k, 90))
        rows.append((k, f"https://{'www.a.example' if k < 30 else 'B.example:80'}/{k}", html, "x", None))
        texts[k] = "\n".join(["A & B", *body])
    rows += [(50, None, None, None, "p"), (51, "", "<p>alone</p>", None, "p"), rows[3]]
    found = extract_pages(spark, spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == 43 and {r.page_id: r.text for r in found} == texts | {50: "", 51: "alone"}
    assert found[0].asDict().keys() == {"page_id", "url", "text"}
    assert extract_pages(spark, spark.createDataFrame([], SCHEMA)).count() == 0
