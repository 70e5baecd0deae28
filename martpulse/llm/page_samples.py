"""Labelled web pages, composed by rule, from which the main-text model learns.

A page nests an article among menus, banners, adverts and other side matter, in
layouts that real sites share: by element, by a telling or a meaningless class name,
in plain containers or table cells, or as bare text with line breaks.
Words are invented, so that only structure can be learned. Elements of the
article carry the attribute ``data-main``.
"""

from __future__ import annotations

import random

#: Class names that sites give to side matter, by kind.
SIDE = {
    "menu": ["nav", "menu", "navbar", "breadcrumb", "site-nav"],
    "banner": ["header", "site-header", "masthead", "topbar"],
    "footer": ["footer", "site-footer", "copyright", "legal"],
    "aside": ["sidebar", "related", "widget", "recommended", "popular"],
    "notice": ["cookie-notice", "notice", "alert", "consent", "popup"],
    "advert": ["ad", "ads", "advert", "sponsored", "promo"],
    "form": ["newsletter", "subscribe", "search", "login"],
    "share": ["share", "social", "tags"],
    "comments": ["comments", "comment-list", "replies"],
}
ELEMENT = {"menu": "nav", "banner": "header", "footer": "footer", "aside": "aside", "form": "form"}
ARTICLE = ["article", "content", "post", "entry", "story", "main", "text"]


def _text(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(1, 9))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice([".", ".", "", "!"])


def _side(rng: random.Random, kind: str) -> str:
    if kind in ("menu", "share") or kind == "footer" and rng.random() < 0.4:
        items = "".join(f'<li><a href="/x">{_text(rng, 1, 3)}</a></li>' for _ in range(rng.randint(3, 8)))
        inner = f"<ul>{items}</ul>"
        if rng.random() < 0.15:
            return inner
    elif kind == "comments":
        inner = "".join(f'<div class="comment"><p>{_text(rng, 4, 60)}</p></div>' for _ in range(rng.randint(1, 5)))
    elif kind == "form":
        inner = f"<label>{_text(rng, 1, 4)}</label><input><button>{_text(rng, 1, 2)}</button>"
    else:
        inner = rng.choice(["{}", "<p>{}</p>", "<h3>{}</h3>", '<a href="/x">{}</a>']).format(_text(rng, 2, 25))
    if kind in ELEMENT and rng.random() < 0.6:
        return f"<{ELEMENT[kind]}>{inner}</{ELEMENT[kind]}>"
    tag = rng.choice(["div", "div", "section", "aside"])
    return f"<{tag}{_named(rng, SIDE[kind], 0.8)}>{inner}</{tag}>"


def _named(rng: random.Random, names: list[str], telling: float) -> str:
    """A class or id that tells what an element is, or else a meaningless one or none."""
    if rng.random() < telling:
        return f' {rng.choice(["class", "class", "id"])}="{rng.choice(names)}"'
    return rng.choice(["", f' class="{"".join(rng.choices("bcdfgxz", k=4))}-{rng.randint(1, 99)}"'])


def _bare_article(rng: random.Random) -> str:
    """Text straight in its container, parted by line breaks."""
    texts = [_text(rng, 12, 120) for _ in range(rng.randint(1, 6))]
    return rng.choice(["<br>", "<br><br>", "<br/>\n"]).join(texts)


def _article(rng: random.Random) -> str:
    parts = [f"<h1 data-main>{_text(rng, 2, 12)}</h1>"]
    for _ in range(rng.randint(1, 9)):
        kind = rng.random()
        if kind < 0.75:
            inner = _text(rng, 1, 12) if rng.random() < 0.3 else _text(rng, 12, 120)
            if rng.random() < 0.2:
                inner += f' <a href="/x">{_text(rng, 1, 4)}</a> {_text(rng, 3, 20)}'
            parts.append(f"<p data-main>{inner}" + "</p>" * (rng.random() < 0.8))
        elif kind < 0.83:
            parts.append(f"<h2 data-main>{_text(rng, 1, 8)}</h2>")
        elif kind < 0.9:
            items = "".join(f"<li data-main>{_text(rng, 2, 20)}</li>" for _ in range(rng.randint(2, 5)))
            parts.append(f"<ul data-main>{items}</ul>")
        elif kind < 0.94:
            parts.append(f"<blockquote data-main><p data-main>{_text(rng, 5, 50)}</p></blockquote>")
        else:
            parts.append(_side(rng, rng.choice(["advert", "aside", "share", "form", "notice"])))
    return "".join(parts)


def _contained(rng: random.Random, article: str) -> str:
    """The article in an element of its own, named for what it is in about half of the pages."""
    kind = rng.random()
    if kind < 0.35:
        tag = rng.choice(["article", "main"])
        return f"<{tag}{_named(rng, ARTICLE, 0.2)} data-main>{article}</{tag}>"
    if kind < 0.9:
        tag = rng.choice(["div", "div", "section"])
        return f"<{tag}{_named(rng, ARTICLE, 0.4)} data-main>{article}</{tag}>"
    aside = f"<td>{_side(rng, 'menu')}</td>" * (rng.random() < 0.5)
    return f"<table><tr>{aside}<td data-main>{article}</td></tr></table>"


def labelled_page(seed: int) -> str:
    """One page; equal seeds give equal pages."""
    rng = random.Random(seed)
    above = [_side(rng, k) for k in ("notice", "banner", "menu", "advert") if rng.random() < 0.7]
    below = [_side(rng, k) for k in ("share", "comments", "aside", "form", "advert", "footer") if rng.random() < 0.55]
    bare = rng.random() < 0.15
    alone = rng.random() < (0.5 if bare else 0.15)
    article = _bare_article(rng) if bare else _article(rng)
    body = "".join(above) + (article if alone else _contained(rng, article)) + "".join(below)
    mark = " data-main" * (bare and alone)
    for _ in range(rng.randint(0, 2) * (not mark)):
        body = f'<div class="{rng.choice(["wrapper", "page", "container", "row"])}">{body}</div>'
    return f"<html><head><title>{_text(rng, 2, 9)}</title></head><body{mark}>{body}</body></html>"
