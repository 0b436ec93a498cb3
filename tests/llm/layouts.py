"""Synthetic web pages in varied layouts, each with its ground-truth main text."""

import random

from tests.llm.corpora import random_text

# Maps each boilerplate type to its semantic HTML tag and candidate CSS class names.
BOILERPLATE = {
    "menu": ("nav", ["main-menu", "navbar", "topNav", "breadcrumbs"]),
    "masthead": ("header", ["site-header", "masthead", "brand-header"]),
    "notice": ("div", ["cookie-notice", "consentBox", "gdpr-banner", "alert"]),
    "advert": (
        "div",
        ["ad", "ad-slot", "sponsored", "dfp-ad", "ad-leaderboard", "inline-promo"],
    ),
    "sidebar": ("aside", ["sidebar", "widget-area", "rightSidebar"]),
    "links": ("aside", ["related-posts", "share-buttons", "related-reading"]),
    "teasers": ("aside", ["related", "promoList", "more-stories"]),
    "comments": ("section", ["comments", "commentlist", "readerReplies", "discussion"]),
    "form": ("form", ["newsletter", "subscribe-box"]),
    "footer": ("footer", ["footer", "pageFooter", "copyright"]),
}

# CSS classes that contain a boilerplate keyword but appear on main content.
MISLEADING_CLASSES = (
    "has-sidebar tag-social share-enabled with-comments no-ads menu-closed".split()
)


class Layout:
    """Page generator using ``semantic`` tags, ``named`` classes or ``opaque`` generated classes."""

    def __init__(self, seed):
        self.rng = random.Random(seed)
        self.style = self.rng.choice(["semantic", "named", "opaque"])
        self.full_stop = self.rng.choice(["."] * 9 + [""])
        self.blocks = []

    def page(self):
        rng = self.rng
        misleading_class = self.rng.choice(MISLEADING_CLASSES)
        top = self.some("masthead", "menu", "notice", "advert")
        bottom = self.some("form", "footer")
        main_column = self.article() + self.some("links", "comments", "teasers")
        main_column = (
            rng.choice(["", f'<p><a href="/">{self.words(1, 12)}</a></p>'])
            + main_column
        )
        if rng.random() < 0.6:
            main_column = self.box("main", ["content", "primary", "main"], main_column)
        middle = "".join(rng.sample([main_column, self.some("sidebar")], 2))
        if rng.random() < 0.5:
            middle = self.box(
                "div", ["container", f"layout {misleading_class}"], middle
            )
        return f"<html><body>{top}{middle}{bottom}</body></html>", "\n".join(
            self.blocks
        )

    def box(self, tag, class_names, inner_html):
        class_name = (
            f"c{self.rng.randrange(999)}"
            if self.style == "opaque"
            else self.rng.choice(class_names)
        )
        if tag == "form" or (
            self.style == "semantic" and tag not in ("div", "section")
        ):
            return f'<{tag} class="{self.rng.choice(["", "", class_name])}">{inner_html}</{tag}>'
        return f'<div class="{class_name}">{inner_html}</div>'

    def words(self, min_words, max_words):
        return random_text(
            self.rng, self.rng.randint(min_words, max_words)
        ).capitalize()

    def content(self, tag, text):
        self.blocks.append(text)
        head, _, tail = text.partition(" ")
        inline_template = self.rng.choice(
            ["{}"] * 4 + ['<a href="/x">{}</a>', '<i class="ad-hoc">{}</i>']
        )
        return f"<{tag}>{inline_template.format(head) if tail else head} {tail}</{tag}>"

    def passage(self, max_word_counts):
        rng, parts = self.rng, []
        for _ in range(rng.randint(1, 5)):
            parts.append(
                self.content(
                    "p", self.words(1, rng.choice(max_word_counts)) + self.full_stop
                )
            )
            if rng.random() < 0.1:
                items = "".join(self.content("li", self.words(2, 8)) for _ in range(3))
                parts.append(f"<ul>{items}</ul>")
            elif rng.random() < 0.1:
                parts.append(
                    f"<blockquote>{self.content('p', self.words(5, 30))}</blockquote>"
                )
            elif rng.random() < 0.2:
                kinds = ["links"] if self.style == "opaque" else ["advert", "sidebar"]
                parts.append(self.furniture(rng.choice([*kinds, "form"])))
        return "".join(parts)

    def article(self):
        rng = self.rng
        misleading_class = self.rng.choice(MISLEADING_CLASSES)
        max_word_counts = rng.choice([[6]] + [[6, 40, 120], [40, 120]] * 4)
        heading_tag = rng.choice(["h1"] * 5 + ["h2", None])
        title = self.content(heading_tag, self.words(1, 9)) if heading_tag else ""
        body = self.passage(max_word_counts)
        for _ in range(rng.randint(0, 2)):
            attribute = rng.choice(
                ['id="related-work"', 'class="social-impact"', 'id="history"']
            )
            section = self.content("h3", self.words(1, 5)) + self.passage(
                max_word_counts
            )
            body += rng.choice([section, f"<section {attribute}>{section}</section>"])
        if rng.random() < 0.5:
            body = self.box(
                "div", ["entry-content", "text", f"story-body {misleading_class}"], body
            )
        if rng.random() < 0.3:
            body += self.furniture(rng.choice(["comments", "links"]))
        class_names = ["post", "story", f"post {misleading_class}"]
        if rng.random() < 0.15:
            return title + self.box("article", class_names, body)
        return self.box("article", class_names, title + body)

    def some(self, *kinds):
        """Render a random subset of boilerplate; some is unnamed even on descriptive sites."""
        selected_kinds = [kind for kind in kinds if self.rng.random() < 0.6]
        return "".join(
            self.furniture(kind, self.rng.random() < 0.2) for kind in selected_kinds
        )

    def furniture(self, kind, unnamed=False):
        rng = self.rng
        indices = range(self.rng.randint(2, 6))
        links = (
            "<ul>"
            + "".join(f'<li><a href="/">{self.words(1, 5)}</a>' for _ in indices)
            + "</ul>"
        )
        sentence = f"<p>{self.words(4, 50)}.</p>"
        comment_template = (
            '<div class="k1"><div class="k2">{} 12:30</div><p>{}.</p></div>'
        )
        teaser_template = '<div class="k3"><h4><a href="/">{}</a></h4><p>{}.</p></div>'
        inner_html = {
            "menu": links,
            "masthead": f"<div>{self.words(1, 3)}</div><p>{self.words(2, 7)}</p>",
            "sidebar": f"<h4>{self.words(1, 3)}</h4>{sentence}"
            + rng.choice(["", links]),
            "links": links,
            "teasers": "".join(
                teaser_template.format(self.words(3, 8), self.words(8, 30))
                for _ in indices
            ),
            "comments": "".join(
                comment_template.format(self.words(1, 2), self.words(3, 90))
                for _ in indices
            ),
            "footer": f'<p>© {self.words(2, 20)} <a href="/">{self.words(1, 2)}</a></p>',
        }.get(kind, rng.choice([sentence, sentence[3:-4]]))
        label = rng.choice(["", f"<div>{self.words(1, 3)}</div>"])
        tag, class_names = ("div", ["strip", "tray"]) if unnamed else BOILERPLATE[kind]
        return self.box(tag, class_names, label + inner_html)
