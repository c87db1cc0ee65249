"""Composed web pages in common layouts, whose main text is known, to fit the extractor on.

The texts are random letters: only structure, names and lengths carry information.
"""

from __future__ import annotations

import random

MAIN, OTHER = ' data-text="main"', ' data-text="other"'  # on the outermost element of main text, and of other parts within it

#: Ways to wrap each part of a page; {} is its content. Names follow common site templates.
ARTICLE = ["<article{m}>{}</article>", "<main><article{m}>{}</article></main>", '<div class="post-content"{m}>{}</div>',
           '<div id="content"{m}>{}</div>', '<section class="entry-body"{m}>{}</section>', '<div class="article-text story"{m}>{}</div>',
           '<main role="main"{m}>{}</main>', '<div itemprop="articleBody"{m}>{}</div>', '<article class="post hentry"{m}>{}</article>',
           '<table><tr><td class="main"{m}>{}</td></tr></table>', '<div class="{r}"{m}>{}</div>', "<div{m}>{}</div>"]
MENU = ["<nav><ul>{}</ul></nav>", '<ul class="menu">{}</ul>', '<div id="navigation"><ul>{}</ul></div>', '<nav class="breadcrumbs">{}</nav>',
        '<div class="topbar nav"><ul>{}</ul></div>', '<div role="navigation"><ul>{}</ul></div>', '<div class="breadcrumb">{}</div>',
        '<div class="pagination pager"><ul>{}</ul></div>', '<menu>{}</menu>', '<div class="tags"><ul>{}</ul></div>']
HEADER = ["<header>{}</header>", '<div id="header">{}</div>', '<div class="site-header">{}</div>', '<div class="masthead">{}</div>',
          '<div role="banner">{}</div>', '<header class="{r}">{}</header>']
FOOTER = ["<footer>{}</footer>", '<div id="footer">{}</div>', '<div class="site-footer">{}</div>', '<div class="copyright">{}</div>',
          '<div role="contentinfo">{}</div>', '<div class="legal">{}</div>', '<footer class="{r}">{}</footer>']
ADVERT = ['<div class="ad">{}</div>', '<div class="ads">{}</div>', '<div class="advert">{}</div>', '<div class="advertisement">{}</div>',
          '<aside class="sponsored">{}</aside>', '<div id="banner">{}</div>', '<div class="promo">{}</div>', '<section class="promotion">{}</section>',
          '<div class="sponsor">{}</div>', '<p class="ad">{}</p>']
NOTICE = ['<div class="cookie-notice">{}</div>', '<div class="notice">{}</div>', '<div id="cookie-banner">{}</div>', '<div class="alert">{}</div>',
          '<section class="consent">{}</section>', '<div class="popup modal">{}</div>', '<div class="announcement">{}</div>', '<div role="alert">{}</div>',
          '<div class="cookies gdpr">{}</div>', '<p class="notice">{}</p>', '<div role="dialog">{}</div>', '<dialog open>{}</dialog>',
          '<div class="newsletter subscribe">{}</div>', '<div class="disclaimer">{}</div>', '<div class="paywall">{}</div>']
SIDEBAR = ["<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div id="sidebar">{}</div>', '<aside class="widget">{}</aside>',
           '<div class="related">{}</div>', '<div class="recommended popular">{}</div>', '<section class="more-stories trending">{}</section>',
           '<div role="complementary">{}</div>', '<div class="share social">{}</div>', '<div class="side-column rail">{}</div>',
           '<section class="related-articles">{}</section>', '<div class="author-bio">{}</div>']
COMMENTS = ['<section id="comments">{}</section>', '<div class="comments">{}</div>', '<ol class="commentlist">{}</ol>', '<div class="discussion replies">{}</div>',
            '<div id="disqus-thread">{}</div>', '<section class="reader-comments">{}</section>', '<div class="responses">{}</div>', '<div id="respond">{}</div>']
FORM = ["<form>{}</form>", '<form class="search"><label>{}</label><input name="q"></form>', '<div class="search-box"><form>{}</form></div>',
        "<form><fieldset>{}</fieldset></form>", '<form role="search">{}</form>', '<form class="login"><p>{}</p></form>']
WRAPPER = ["{}", '<div id="page">{}</div>', '<div class="wrapper">{}</div>', '<div class="container"><div class="row">{}</div></div>', '<div class="{r}">{}</div>']


def words(rng: random.Random, low: int, high: int) -> str:
    count = int(low * (high / low) ** rng.random())
    text = [("".join(rng.choices("aehilnorst", k=rng.randint(1, 9)))) for _ in range(count)]
    return " ".join(w + rng.choices(["", ",", "."], [12, 1, 1])[0] for w in text).capitalize() + rng.choice([".", ".", "", " |"])


def wrapped(rng: random.Random, forms: list[str], content: str, mark: str = "") -> str:
    name = "".join(rng.choices("bcdfgkmpvwxyz", k=5))
    return rng.choice(forms).replace("{m}", mark).replace("{r}", name).replace("{}", content)


def prose(rng: random.Random) -> str:
    """Text as it also stands outside the article: bare, as paragraphs or with a heading."""
    text = words(rng, 2, 60)
    return rng.choice([text, text, f"<p>{text}</p>", f"<h3>{words(rng, 1, 5)}</h3><p>{text}</p>", f"<p>{text}</p><p>{words(rng, 3, 50)}</p>",
                       f'<a href="/x">{text}</a>'])


def links(rng: random.Random) -> str:
    item = rng.choice(['<li><a href="/x">{}</a></li>', '<li><a href="/x">{}</a></li>', '<a href="/x">{}</a> ', "<li>{}</li>"])
    return "".join(item.format(words(rng, 1, 6)) for _ in range(rng.randint(2, 12)))


def article(rng: random.Random) -> str:
    """Headings, paragraphs (some left open), lists, quotes and tables of the main text, with foreign parts between."""
    parts = [f"<h1>{words(rng, 1, 15)}</h1>"] if rng.random() < 0.8 else []
    if rng.random() < 0.2:
        parts.append(f'<p class="byline meta">{words(rng, 2, 6)}</p>')
    for _ in range(int(12 ** rng.random())):
        text = words(rng, 1, 150)
        parts.append(rng.choice([
            f"<p>{text}</p>", f"<p>{text}</p>", f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br>", f'<p>{text} <a href="/x">{words(rng, 1, 4)}</a></p>',
            f"<h2>{words(rng, 1, 8)}</h2><p>{text}</p>", f"<blockquote><p>{text}</p></blockquote>", f"<div>{text}</div>", f"{text}<br>",
            "<ul>" + "".join(f"<li>{words(rng, 1, 25)}</li>" for _ in range(rng.randint(1, 6))) + "</ul>",
            f"<section><h2>{words(rng, 1, 8)}</h2><p>{text}</p></section>",
            f"<table><tr><th>{words(rng, 1, 3)}</th><td>{text}</td></tr></table>", f"<figure><figcaption>{words(rng, 3, 20)}</figcaption></figure>",
            f"<pre>{text}</pre>"]))
    foreign = [(ADVERT, prose), (SIDEBAR, links), (SIDEBAR, prose), (NOTICE, prose), (FORM, prose), (COMMENTS, comments), (MENU, links), (FOOTER, prose)]
    for forms, content in rng.sample(foreign, rng.choice([0, 0, 0, 1, 2])):
        last = forms in (COMMENTS, FOOTER)
        # A part that opens after an unclosed paragraph still ends it.
        parts.insert(len(parts) if last else rng.randint(1, len(parts)), wrapped(rng, forms, content(rng)).replace(">", OTHER + ">", 1))
    return "".join(parts)


def comments(rng: random.Random) -> str:
    item = rng.choice(['<div class="comment"><p>{}</p></div>', "<li><p>{}</p></li>", "<p>{}</p>", "<article><p>{}</p></article>", '<div class="reply">{}</div>'])
    return rng.choice(["", "<h2>Comments</h2>"]) + "".join(item.format(words(rng, 2, 80)) for _ in range(rng.randint(1, 6)))


def composed_page(rng: random.Random) -> str:
    """One page, its main text marked by MAIN and OTHER."""
    before = [(HEADER, lambda r: prose(r) + wrapped(r, MENU, links(r))), (HEADER, prose), (MENU, links), (ADVERT, prose), (NOTICE, prose), (FORM, prose),
              (SIDEBAR, links)]
    after = [(COMMENTS, comments), (SIDEBAR, links), (SIDEBAR, prose), (ADVERT, prose), (NOTICE, prose), (MENU, links), (FORM, prose)]
    head = "".join(wrapped(rng, forms, content(rng)) for forms, content in rng.sample(before, rng.randint(0, 4)))
    tail = "".join(wrapped(rng, forms, content(rng)) for forms, content in rng.sample(after, rng.randint(0, 3)))
    body = wrapped(rng, ARTICLE, article(rng), MAIN)
    foot = wrapped(rng, FOOTER, prose(rng)) if rng.random() < 0.9 else ""
    return f"<html><body>{wrapped(rng, WRAPPER, head + body + tail + foot)}</body></html>"
