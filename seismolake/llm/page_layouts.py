"""Training pages for the block labeller: varied layouts whose main text is known.

Pages are composed from the parts that web pages have, with semantic tags or with class names,
in varying order.  Words are invented, so that the labeller learns layout and the vocabulary of
page furniture rather than topics.  ``MARK`` begins each block of main text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MARK = "\ue000"

# Class and id names by the part of the page they usually mark.
NAMES = {
    "header": "header masthead site-header top-bar branding logo".split(),
    "menu": "menu navbar nav navigation breadcrumb breadcrumbs main-menu topnav tabs".split(),
    "notice": "cookie-banner cookies consent notice gdpr alert popup modal overlay paywall".split(),
    "advert": "ad ads advert advertisement sponsored promo banner ad-slot adsense".split(),
    "sidebar": "sidebar widget related recommended most-read trending rail aside secondary".split(),
    "share": "share social share-buttons tags meta byline author-box toolbar".split(),
    "comments": "comments comment-list responses discussion replies disqus comment".split(),
    "form": "newsletter signup search login subscribe contact-form".split(),
    "footer": "footer site-footer copyright bottom legal colophon".split(),
    "main": "content main page wrapper container main-content primary".split(),
    "article": "post entry article article-body story entry-content post-content text body-text".split(),
}
SEMANTIC = {"header": "header", "menu": "nav", "sidebar": "aside", "footer": "footer", "form": "form",
            "main": "main", "article": "article", "comments": "section"}

PHRASES = {
    "menu": ["Home", "About us", "Contact", "News", "Products", "Blog", "Sign in", "Archive"],
    "notice": ["We use cookies to improve your experience.", "Accept all cookies", "This site uses cookies."],
    "advert": ["Advertisement", "Sponsored", "Buy now and save", "Limited offer"],
    "sidebar": ["Related articles", "Most read", "You may also like", "Recent posts"],
    "share": ["Share this", "Tweet", "Posted by admin", "Tags:", "Print this page"],
    "comments": ["Reply", "3 comments", "Leave a comment", "Anonymous says:"],
    "form": ["Subscribe to our newsletter", "Your email", "Search", "Password"],
    "footer": ["&copy; 2020 All rights reserved", "Privacy policy", "Terms of use", "Imprint", "&copy; &middot;"],
    "header": ["Welcome", "The daily site"],
}


def training_page(rng: np.random.Generator) -> str:
    """One page; the same generator state gives the same page."""
    letters = np.array(list("aaeeiioutnrslhdcmpg"))
    chance: Callable[[float], bool] = lambda p: bool(rng.random() < p)
    pick = lambda items: items[int(rng.integers(len(items)))]

    def prose(most: int) -> str:
        n = int(rng.integers(1, most + 1))
        lengths = rng.integers(1, 10, n)
        drawn = "".join(letters[rng.integers(0, len(letters), int(lengths.sum()))])
        ends = np.cumsum(lengths)
        words = [drawn[e - k:e] + ("," if chance(0.08) else "") for e, k in zip(ends, lengths, strict=True)]
        return " ".join(words).capitalize() + pick([".", ".", "", "?"])

    def element(kind: str, inner: str) -> str:
        if kind in SEMANTIC and chance(0.55):
            extra = f' class="{pick(NAMES[kind])}"' if chance(0.3) else ""
            return f"<{SEMANTIC[kind]}{extra}>{inner}</{SEMANTIC[kind]}>"
        return f'<{pick(["div", "div", "section"])} {pick(["class", "id"])}="{pick(NAMES[kind])}">{inner}</div>'

    def furniture(kind: str) -> str:
        lines = [pick(PHRASES[kind]) if chance(0.4) else prose(8 if kind in ("menu", "share", "form") else 30)
                 for _ in range(int(rng.integers(1, 7)))]
        if kind in ("menu", "sidebar", "footer") and chance(0.75):
            inner = "<ul>" + "".join(f'<li><a href="/{k}">{x}</a></li>' for k, x in enumerate(lines)) + "</ul>"
        elif chance(0.5):
            inner = "".join(f"<p>{x}</p>" for x in lines)
        else:
            inner = " ".join(lines[:2])
        return element(kind, inner)

    def paragraph() -> str:
        text = MARK + prose(pick([4, 12, 60, 120]))
        if chance(0.15):
            text += f' <a href="#">{prose(3)}</a>'
        shape = rng.random()
        if shape < 0.72:
            return f"<p>{text}</p>" if chance(0.8) else f"<p><b>{text}<br>"
        if shape < 0.80:
            return f"<h2>{text}</h2>"
        if shape < 0.87:
            return "<ul>" + "".join(f"<li>{MARK}{prose(12)}</li>" for _ in range(int(rng.integers(1, 5)))) + "</ul>"
        if shape < 0.91:
            return f"<blockquote>{text}</blockquote>"
        if shape < 0.94:
            return f"<pre>{text}</pre>"
        if shape < 0.97:
            return f"<table><tr><td>{text}</td><td>{MARK}{prose(4)}</td></tr></table>"
        return f"<figure><figcaption>{text}</figcaption></figure>"

    body = []
    for _ in range(int(rng.integers(1, 14))):
        body.append(paragraph())
        if chance(0.05):
            body.append(furniture(pick(["advert", "share", "sidebar", "form"])))
    title = f"<h1>{MARK}{prose(10)}</h1>" if chance(0.85) else ""
    main = element("article", title + "".join(body))
    if chance(0.3):
        main = main[:-len("</div>")] + furniture("share") + "</div>" if main.endswith("</div>") else main
    before = [furniture(k) for k in ("notice", "header", "menu", "advert", "form", "sidebar") if chance(0.45)]
    after = [furniture(k) for k in ("share", "comments", "advert", "sidebar", "form", "notice") if chance(0.35)]
    if chance(0.8):
        after.append(furniture("footer"))
    middle = "".join([*before[2:], main, *after[:2]])
    if chance(0.5):
        middle = element("main", middle)
    return f"<html><body>{''.join(before[:2])}{middle}{''.join(after[2:])}</body></html>"
