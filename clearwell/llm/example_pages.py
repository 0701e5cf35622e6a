"""Labelled pages to learn from, made up for this purpose.

``data-main`` says of an element, and of all in it, whether it is content.
They show the usual parts of a page under their usual names.
"""

_LONG = "A paragraph of the article that goes on for some time, as paragraphs of articles do, and says one thing after another."
_LINK = '<a href="/x">Some link</a>'
_MENU = f"<ul><li>{_LINK}</li><li>{_LINK}</li><li>{_LINK}</li></ul>"
_BODY = f"<h1>A title</h1><p>{_LONG}</p><h2>A part</h2><p>{_LONG}</p><ul><li>One point</li><li>Another point</li></ul><blockquote><p>Words of another.</p></blockquote><p>Short end.</p>"
_TABLE = "<table><tr><th>Name</th><td>Value</td></tr></table><pre>some code</pre><figure><figcaption>What it shows</figcaption></figure>"


def _page(*parts: str) -> str:
    return "<html><head></head><body>" + "".join(parts) + "</body></html>"


def _plain(*parts: str) -> str:
    """A page whose body is the article, with nothing around it."""
    return '<html data-main="1"><head></head><body>' + "".join(parts) + "</body></html>"


#: Words that name parts of a page in class names, ids and roles.
OTHER_PARTS = (
    "nav", "menu", "navigation", "navbar", "breadcrumb", "breadcrumbs", "header", "masthead", "banner", "footer", "copyright", "sidebar", "aside",
    "widget", "ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "cookie", "cookies", "consent", "notice", "gdpr", "popup",
    "modal", "overlay", "newsletter", "subscribe", "signup", "login", "search", "form", "share", "sharing", "social", "related", "recommended",
    "comment", "comments", "reply", "replies", "respond", "disqus", "pagination", "pager", "tags", "toolbar", "alert", "skip", "complementary", "contentinfo")
MAIN_PARTS = ("content", "article", "main", "post", "entry", "story", "body", "text", "page", "prose")

PAGES = (
    _page(f"<nav>{_MENU}</nav>", f'<article data-main="1">{_BODY}{_TABLE}</article>', "<footer>Rights and other small print</footer>"),
    _page(f"<header><h1>A site</h1><p>And its motto</p>{_MENU}</header>", f'<main data-main="1">{_BODY}</main>', f"<aside><h2>More</h2><p>{_LONG}</p>{_MENU}</aside><footer><p>{_LONG}</p></footer>"),
    _page(f'<main><article data-main="1"><header><h1>A title</h1></header>{_BODY}<aside data-main="0"><p>{_LONG}</p></aside><footer data-main="0"><p>Filed under things</p></footer></article><section class="comments"><h2>Comments</h2><article class="comment"><p>{_LONG}</p></article></section></main>'),
    _page(f'<article data-main="1"><section>{_BODY}</section><div>{_LONG}</div><div><p>{_LONG}</p></div><form data-main="0"><p>Your address</p></form><nav data-main="0">{_MENU}</nav></article>', f"<div>{_MENU}</div>"),
    *(_page(f'<div class="{part}"><p>Few words</p></div><header>{_LINK}</header>', f'<main data-main="1"><h1>A title</h1><p>{_LONG}</p><section class="comments" data-main="0"><h3>Comments</h3><div class="comment"><p>{_LONG}</p></div></section></main>', "<footer>Small print</footer>")
      for part in ("cookie", "notice", "banner", "sidebar")),
    *(_plain(f'<{tag} data-main="0">{_MENU}</{tag}>', f"<div><h1>A title</h1>{f'<p>{_LONG}</p>' * n}</div>", '<footer data-main="0">Small print</footer>') for tag in ("nav", "header", "aside") for n in (1, 2, 4)),
    *(_plain(f"<p>{_LONG}</p>" * n) for n in (1, 2, 4, 8)),
    *(_plain("<h1>A title</h1>", f"<p>{_LONG}</p>" * n, '<footer data-main="0">Small print</footer>') for n in (1, 2, 4, 8)),
    *(_page(f'<div class="{part}"><h1>A site</h1><p>{_LONG}</p><div>{_LONG}</div><h3>A heading</h3>{_MENU}</div>', f'<div class="{main}" data-main="1">{_BODY}<div class="{part}" data-main="0">{_LONG}<p>{_LONG}</p></div></div>')
      for part, main in zip(OTHER_PARTS, MAIN_PARTS * len(OTHER_PARTS))),
    *(_page(f'<article data-main="1">{_BODY}<div class="{part}" data-main="0">Few words</div></article>', f'<section id="{part}"><h1>A site</h1><p>{_LONG}</p></section>') for part in OTHER_PARTS),
)
