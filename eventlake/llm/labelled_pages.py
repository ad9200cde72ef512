"""Pages made up to learn from, with their main text marked.

They combine common ways of building a page: what holds the article, what stands
around and within it, and how long its texts are. The words mean nothing, since
the extractor doesn't look at them.
"""

from __future__ import annotations

import random

from eventlake.llm.page_blocks import MAIN_MARK

# What holds an article; outer elements come first.
ARTICLES = (
    "article", "main", "main>article", "div class=content>article", "div id=content", "div class=post",
    "div class=entry-content", "div class='article body'", "div class=story", "section class=text", "main>div class=page",
    "table>tr>td class=main", "div class=post-body", "article class=post>div class=content", "section class=article",
)
# What isn't part of the article, by what it holds.
LINKS = (
    "nav", "header", "footer", "aside", "nav class=menu", "div class=menu", "div class=navigation", "div class=navbar",
    "div class=nav", "div class=sidebar", "div id=sidebar", "div class=breadcrumbs", "div class=breadcrumb", "div class=related",
    "div class=recommended", "div class=share", "div class=social", "div class=tags", "div class=pagination", "div class=pager",
    "div id=header", "div id=footer", "div class=widget", "aside class=sidebar", "div class=toolbar", "div role=navigation",
    "div class=more", "div class=topbar", "div class=masthead", "section class=related",
)
NOTES = (
    "div class=ad", "div class=ads", "div class=advert", "div class=adverts", "div class=advertisement", "div class=sponsored",
    "div class=sponsor", "div class=promo", "div class=promotion", "div class=banner", "aside", "aside class=ad", "header", "footer",
    "div class=cookie", "div id=cookies", "div class=consent", "div class=notice", "div class=alert", "div class=gdpr",
    "div role=alert", "div role=banner", "div role=complementary", "div role=contentinfo", "div class=copyright", "div id=footer",
    "div class=header", "div class=footer", "div class=newsletter", "div class=subscribe", "div class=popup", "div class=modal",
    "div class=overlay", "div class=disclaimer", "div class=legal", "div class=sidebar", "div class=widget", "aside class=sidebar",
    "section class=notice", "section class=newsletter", "dialog", "p class=ad", "p class=notice", "p class=copyright",
)
FORMS = ("form", "form class=search", "form id=login", "div class=search>form", "div class=signup>form", "div class=contact>form")
COMMENTS = (
    "section class=comments", "div id=comments", "div class=comments", "ol class=comment-list>li class=comment", "ol class=commentlist>li", "div class=comment",
    "div id=disqus", "div class=replies", "div class=reply", "div id=respond", "section id=comments>article class=comment",
    "div class=discussion", "section class=responses", "ul class=comments>li", "div class=reviews",
)


def sample_pages(n: int, seed: int = 1) -> list[str]:
    """``n`` pages; the elements of their main text carry the attribute ``data-main``."""
    choose = random.Random(seed)

    def text(least: int, most: int, stop: str = ".?!") -> str:
        words = ["x" * choose.randint(1, 11) for _ in range(choose.randint(least, most))]
        return " ".join(words).capitalize() + (choose.choice(stop) if stop else "")

    def within(path: str, content: str) -> str:
        opened = path.split(">")
        return "".join(f"<{e}>" for e in opened) + content + "".join(f"</{e.split()[0]}>" for e in reversed(opened))

    def links() -> str:
        items = [f"<a href=/>{text(1, 4, '')}</a>" for _ in range(choose.randint(1, 8))]
        return f"<ul><li>{'<li>'.join(items)}</ul>" if choose.random() < 0.7 else " ".join(items)

    def paragraphs(least: int, most: int) -> str:
        return "".join(f"<p>{text(1, 40)}</p>" for _ in range(choose.randint(least, most)))

    def aside() -> str:
        kind = choose.random()
        if kind < 0.4:
            return within(choose.choice(LINKS), links())
        if kind < 0.9:
            bare = choose.random() < 0.6
            path = choose.choice(NOTES)
            return within(path, text(1, 25) if bare or path.startswith("p ") else paragraphs(1, 2))
        return within(choose.choice(FORMS), f"<p>{text(1, 6, ':')}</p> <input> <button>{text(1, 2, '')}</button>")

    def comments() -> str:
        return within(choose.choice(COMMENTS), f"<h3>{text(1, 3, '')}</h3>" * choose.randint(0, 1) + paragraphs(1, 5))

    def passage() -> str:
        kind, main = choose.random(), MAIN_MARK
        # A paragraph is often a single word or a long text, and often not closed.
        if kind < 0.75:
            return f"<p {main}>{text(1, choose.choice([1, 3, 12, 60, 200]), '.?!:,*%$# ')}" + "</p>" * choose.randint(0, 1)
        if kind < 0.83:
            return f"<h2 {main}>{text(1, 8, ' ?')}</h2>"
        if kind < 0.9:
            return f"<ul {main}><li>{text(1, 12)}<li><a href=/>{text(1, 5)}</a><li>{text(1, 12)}</ul>"
        tag = choose.choice(["blockquote", "pre", "figure", "table", "div", "dl"])
        return f"<{tag} {main}>{text(1, 30)}</{tag}>"

    def article() -> str:
        title = f"<h1 {MAIN_MARK}>{text(1, 14, ' .?*')}</h1>"
        body = [f"<header>{title}</header>" if choose.random() < 0.1 else title] * (choose.random() < 0.9)
        for _ in range(choose.choice([1, 2, 5, 12])):
            body.append(passage())
            if choose.random() < 0.2:
                body.append(aside())
        if choose.random() < 0.3:
            body.append(comments())
        return within(choose.choice(ARTICLES), "".join(body))

    pages = []
    for _ in range(n):
        before, after = ([aside() for _ in range(choose.randint(0, 4))] for _ in range(2))
        if choose.random() < 0.3:
            after.insert(0, comments())
        pages.append(f"<html><body>{''.join(before)}{article()}{''.join(after)}</body></html>")
    return pages
