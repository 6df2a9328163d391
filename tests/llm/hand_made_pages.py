"""Handwritten synthetic HTML pages with custom layouts, and their expected main text."""

LONG_SENTENCE = "The river rose slowly through the night and by morning the lower fields were under water."

SEMANTIC_HTML = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{color:red}}</style></head>
<body class="has-sidebar"><div id="cookie-banner"><p>We use cookies. {LONG_SENTENCE}</p></div>
<header><h1><a href="/">Valley News</a></h1><p>All the news of the valley</p></header>
<nav><a href="/a">Home</a> <a href="/b">Sport</a></nav>
<main><article><h1>Flood &amp; field</h1>
<p>{LONG_SENTENCE}
   It <em>kept</em> <a href="/x" title="a > b">rising</a>.</p><script>var s = "</p>";</script>
<div class="advert">Buy boots today and keep your feet dry all year</div>
<h2>Damage</h2><ul><li>Two barns<li>One bridge</ul><p>No.<p>1 &lt; 2&#33; {LONG_SENTENCE}</p>
<form><label>Your address</label><button>Subscribe</button></form></article>
<section id="comments"><h2>Comments</h2>
<article><p>{LONG_SENTENCE} {LONG_SENTENCE} {LONG_SENTENCE} {LONG_SENTENCE}</p></article></section></main>
<aside><h3>About us</h3><p>{LONG_SENTENCE} {LONG_SENTENCE}</p></aside><footer>&copy; Valley</footer></body></html>"""

CLASS_ANNOTATED_HTML = f"""<BODY><FORM id="page"><DIV id="topBar"><A HREF=/>Home</A></DIV>
<div class="layout with-sidebar"><div class="storyText"><h1>Harvest</h1>
<div>First. {LONG_SENTENCE} {LONG_SENTENCE}</div><div>Second. {LONG_SENTENCE}<br>Third. {LONG_SENTENCE}</div>
<div style="display: none">Hidden {LONG_SENTENCE}</div></div>
<div class="readerComments"><div>Well said. {LONG_SENTENCE}</div></div></div>
<div class="siteFooter">All rights reserved</div></FORM>"""

UNANNOTATED_HTML = f"""<div class="x1"><a href="/">One</a> <a href="/">Two</a> <a href="/">Three</a></div>
<div class="x2"><div class="x3"><h1>Bridges</h1><p>A. {LONG_SENTENCE} {LONG_SENTENCE}</p><p>Short.</p>
<p>B. {LONG_SENTENCE} {LONG_SENTENCE}</p></div><div class="x4"><h3>More</h3><ul><li><a href="/">Other story</a></li>
<li><a href="/">Yet another story</a></li></ul></div></div><div class="x5">Made in 2020</div>"""

EXPECTED_MAIN_TEXTS = {
    SEMANTIC_HTML: (
        f"Flood & field\n{LONG_SENTENCE} It kept rising.\nDamage\nTwo barns\nOne bridge\nNo.\n1 < 2! {LONG_SENTENCE}"
    ),
    CLASS_ANNOTATED_HTML: f"Harvest\nFirst. {LONG_SENTENCE} {LONG_SENTENCE}\nSecond. {LONG_SENTENCE}\nThird. {LONG_SENTENCE}",
    UNANNOTATED_HTML: f"Bridges\nA. {LONG_SENTENCE} {LONG_SENTENCE}\nShort.\nB. {LONG_SENTENCE} {LONG_SENTENCE}",
    f"<p>{LONG_SENTENCE}</p>": LONG_SENTENCE,
    LONG_SENTENCE: LONG_SENTENCE,
    '<nav><a href="/">Home</a></nav><article></article><footer>Small print</footer>': "",
    f"<article><p>Kept.</p></article><div id=comments>{f'<p>{LONG_SENTENCE}' * 2000}": "Kept.",
    f"<nav>Menu</nav><article>{'<p>Yes.' * 20_000}<!-- cut": "\n".join(
        ["Yes."] * 20_000
    ),
    "": "",
    None: "",
}
