"""Synthetic HTML training pages with ground-truth article text.

Pages that use ``<article>`` can be labeled automatically, but provide no training signal for
pages that do not. These layouts fill that gap: each section is marked by a semantic tag, by a
class name, or not at all. The text is filler, since no feature depends on the actual words.
"""

from random import Random

from anaquel.llm.node_features import CONTENT_WORDS, BOILERPLATE_WORDS, ARTICLE_WORDS

_NEUTRAL_NAMES = ("box", "col", "container", "inner", "row", "wrap", "x7", "")
_STYLES = ("tags", "tags", "names", "names", "anonymous")


def layout_page(seed: int) -> tuple[str, str]:
    """Generate a page from ``seed`` and return its HTML and main text."""
    generator = _LayoutGenerator(Random(seed))
    return generator.page(), "\n\n".join(generator.article_blocks)


class _LayoutGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.style = rng.choice(_STYLES)
        self.clutter = rng.choice([0, 0.3, 0.6, 1, 1, 1])
        self.article_blocks: list[str] = []

    def page(self) -> str:
        main_column = self.some(self.menu, self.advert, chance=0.2)
        main_column += self.article() if self.maybe(0.94) else ""
        main_column += self.some(
            self.link_box, self.advert, self.form, self.comments, chance=0.35
        )
        if self.maybe(0.5):
            main_column = self.part("main", CONTENT_WORDS, main_column)
        columns = [main_column, self.some(self.sidebar)][:: self.random.choice([1, -1])]
        if self.maybe(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        body = self.some(self.notice, self.header, self.menu, self.advert)
        body += self.wrapped("".join(columns))
        body += self.some(self.footer, chance=0.9) + self.some(self.notice, chance=0.2)
        if self.maybe(0.1):
            body = self.random.choice(['<div class="sidebar-left">', "<form>"]) + body
        return f"<html><body>{self.wrapped(body)}</body></html>"

    def article(self) -> str:
        if self.maybe(0.02):
            return self.block("span", 5, 400)
        heading_tag = self.random.choice(["h1", "h1", "h1", "h1", "h2", None])
        title = self.block(heading_tag, 2, 12) if heading_tag else ""
        paragraph_tag = self.random.choice(["p", "p", "p", "p", "div"])
        n_parts = self.random.choice([1, 1, 2, 3, 4, 6, 9, 14])
        parts = [self.article_part(paragraph_tag) for _ in range(n_parts)]
        body = "".join(
            map(("<section>{}</section>" if self.maybe(0.1) else "{}").format, parts)
        )
        if self.maybe(0.3):
            body = self.part("div", CONTENT_WORDS, body)
        if self.style != "anonymous":
            body += self.some(self.footer, self.comments, self.link_box, chance=0.12)
            if heading_tag == "h1" and self.maybe(0.25):
                return self.with_own_header(title, body)
        if self.maybe(0.1):
            return title + self.part("article", CONTENT_WORDS, body)
        content = title + body
        return (
            content if self.maybe(0.1) else self.part("article", CONTENT_WORDS, content)
        )

    def with_own_header(self, title: str, body: str) -> str:
        header = title + self.some(self.blurb, self.menu, chance=0.4)
        if self.style == "tags":
            return f"<article><header>{header}</header>{body}</article>"
        name = self.random.choice(sorted(ARTICLE_WORDS))
        return (
            f'<div class="{name}"><div class="{name}-header">{header}</div>{body}</div>'
        )

    def article_part(self, paragraph_tag: str) -> str:
        paragraph = self.block(paragraph_tag, 1, 400)
        draw = self.random.random()
        if draw < 0.1:
            return paragraph + self.block(self.random.choice(["h2", "h3"]), 1, 10)
        if draw < 0.17:
            items = [self.block("li", 1, 60) for _ in range(self.random.randint(1, 5))]
            return f"{paragraph}<ul>{''.join(items)}</ul>"
        if draw < 0.24:
            return paragraph + self.block(
                self.random.choice(["blockquote", "pre"]), 3, 120
            )
        if draw < 0.28:
            outer, inner = self.random.choice(
                [("blockquote", "p"), ("figure", "figcaption")]
            )
            return f"{paragraph}<{outer}>{self.block(inner, 3, 80)}</{outer}>"
        if draw < 0.32:
            rows = [
                f"<tr>{self.block('td', 1, 9)}{self.block('td', 1, 40)}</tr>"
                for _ in range(2)
            ]
            return f"{paragraph}<table>{''.join(rows)}</table>"
        if draw < 0.44 and self.style != "anonymous":
            boilerplate_builders = [self.advert, self.link_box, self.form, self.notice]
            return paragraph + self.random.choice(boilerplate_builders)()
        return paragraph

    def block(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate and record an article block, prefixed with its index to make its text unique."""
        words = f"{len(self.article_blocks)}{self.words(min_words, max_words)}".split()
        self.article_blocks.append(" ".join(words))
        if self.maybe(0.3):
            words = [f"<a>{word}</a>" if self.maybe(0.15) else word for word in words]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def menu(self) -> str:
        return self.part("nav", BOILERPLATE_WORDS, self.links(1, 2))

    def header(self) -> str:
        tag = self.random.choice(["div", "div", "p", "h1", "a"])
        site_name = f"<{tag}>{self.words(1, 5)}</{tag}>"
        return self.part(
            "header", BOILERPLATE_WORDS, site_name + self.some(self.menu, self.blurb)
        )

    def footer(self) -> str:
        return self.part(
            "footer", BOILERPLATE_WORDS, self.some(self.menu) + self.blurb()
        )

    def notice(self) -> str:
        content = self.teaser() if self.maybe(0.08) else self.blurb()
        return self.part(
            "div", BOILERPLATE_WORDS, content + "<a>x</a>" * self.maybe(0.5)
        )

    def advert(self) -> str:
        content = f"<a>{self.words(3, 15)}</a>" if self.maybe(0.3) else self.blurb()
        tag = self.random.choice(["div", "div", "aside", "span"])
        return self.part(tag, BOILERPLATE_WORDS, content)

    def form(self) -> str:
        return f"<form>{self.blurb()}<label>{self.words(1, 3)}</label><input></form>"

    def link_box(self) -> str:
        heading = f"<h3>{self.words(1, 3)}</h3>" * self.maybe(0.6)
        return self.part("aside", BOILERPLATE_WORDS, heading + self.links(2, 12))

    def sidebar(self) -> str:
        widgets = self.link_box() * self.maybe(0.8) + self.some(
            self.blurb, self.blurb, self.advert
        )
        if self.maybe(0.15):
            widgets += self.part("article", CONTENT_WORDS, self.teaser())
        return self.part("aside", BOILERPLATE_WORDS, widgets)

    def teaser(self) -> str:
        tag = self.random.choice(["h1", "h2"])
        return f"<{tag}>{self.words(1, 8)}</{tag}><p>{self.words(5, 70)}</p>"

    def comments(self) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.style == "tags" else "div"]
        )
        author_template = self.random.choice(
            ["<b>{}</b>", "<div><a>{}</a></div>", "<div>{}</div>", ""]
        )
        text_class = self.random.choice(["", "text", "comment-body"]) * (
            self.style != "anonymous"
        )
        entries = [
            f'<{tag}>{author_template.format(self.words(1, 3))}<p class="{text_class}">'
            f"{self.words(3, 200)}</p></{tag}>"
            for _ in range(self.random.choice([1, 2, 3, 5, 9]))
        ]
        heading = f"<h2>{self.words(1, 2)}</h2>" * self.maybe(0.6)
        return self.part("section", BOILERPLATE_WORDS, heading + "".join(entries))

    def blurb(self) -> str:
        return self.random.choice(["{}", "<p>{}</p>"]).format(self.words(2, 70))

    def links(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a>{self.words(min_words, max_words)}</a>"
            for _ in range(self.random.randint(1, 6))
        ]
        return (
            " | ".join(links)
            if self.maybe(0.4)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def part(self, tag: str, class_names: frozenset[str], content: str) -> str:
        """Wrap ``content`` in an element whose tag and class follow the page's markup style."""
        if self.style == "anonymous":
            tag = "div"
            class_name = self.random.choice(_NEUTRAL_NAMES)
        elif (
            self.style == "tags"
            and tag not in ("div", "section", "span")
            and self.maybe(0.9)
        ):
            class_name = self.random.choice(sorted(class_names)) * self.maybe(0.3)
        else:
            tag = tag if tag in ("section", "span") else "div"
            class_name = self.random.choice(
                sorted(class_names)
            ) + "-content" * self.maybe(0.15)
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def wrapped(self, content: str) -> str:
        depth = self.random.choice([0, 0, 0, 1, 1, 2, 4])
        return "<div>" * depth + content + "</div>" * depth

    def some(self, *builders, chance: float = 0.6) -> str:
        return "".join(
            build() for build in builders if self.maybe(chance * self.clutter)
        )

    def words(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self.random.random())
        return " ".join(
            "x" * length for length in self.random.choices(range(2, 10), k=n_words)
        )

    def maybe(self, chance: float) -> bool:
        return self.random.random() < chance
