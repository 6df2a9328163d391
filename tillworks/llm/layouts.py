"""Generate synthetic labelled pages by filling common web layouts with text from a crawl.

Articles and the surrounding boilerplate use the same words, so a model trained on these pages has
to rely on structure. Use them alone, or together with manually labelled pages.
"""

import random
from collections.abc import Iterator
from html import escape
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tillworks.llm.corpus import coalesce_empty, training_sample
from tillworks.llm.markup import parse
from tillworks.llm.tasks import Batches, map_batches, repartition_for_compute


def generate_labelled_pages(
    pages: DataFrame, n_pages: int = 100, layouts_per_page: int = 5
) -> DataFrame:
    """Generate rows of ``html`` and its main ``text`` from the words of up to ``n_pages`` pages."""

    def render_pages(batches: Batches) -> Iterator[list]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            words = " ".join(parse(row["html"]).blocks()).split() or ["blank", "page"]
            rendered = [
                _Layout(words, row["seed"] + i).page() for i in range(layouts_per_page)
            ]
            yield [[html for html, _ in rendered], [text for _, text in rendered]]

    seeded_pages = pages.select(
        coalesce_empty("html").alias("html"), xxhash64("html").alias("seed")
    )
    sample = training_sample(seeded_pages, n_pages)
    # Pad the sample with blank pages so that a small crawl trains as good a model as a large one.
    padding = pages.sparkSession.range(n_pages - min(pages.count(), n_pages)).select(
        lit(""), "id"
    )
    return map_batches(
        repartition_for_compute(sample.union(padding), "seed"),
        render_pages,
        "html string, text string",
    )


class _Layout:
    """Generates one random page, with sections marked by semantic tags, class names or neither."""

    def __init__(self, words: list[str], seed: int):
        self.draw = random.Random(seed)
        self.words = cycle(words)
        self.main_text = []
        self.marking = self.draw.choice(["tags", "tags", "names", "none"])
        self.serials = count()

    def page(self) -> tuple[str, str]:
        """Return the HTML and its main text. Some pages omit the surrounding site boilerplate."""
        plain_layouts = [
            self.section,
            self.article,
            lambda: self.content("html", 1, 60),
        ]
        html = (
            self.draw.choice(plain_layouts)() if self.chance(0.1) else self.furnished()
        )
        return html, "\n".join(self.main_text)

    def furnished(self) -> str:
        body = (
            self.article()
            + self.maybe(0.4, self.comments())
            + self.maybe(0.3, self.related())
        )
        main_column = self.box("main", "main", body) if self.chance(0.5) else body
        columns = [
            main_column,
            self.maybe(0.6, self.sidebar()),
            self.maybe(0.4, self.advert()),
        ]
        self.draw.shuffle(columns)
        columns_html = (
            f"<div>{''.join(columns)}</div>" if self.chance(0.5) else "".join(columns)
        )
        banner = self.element(self.draw.choice(["h1", "div", "p"]), 1, 5)
        banner += self.maybe(0.5, self.menu())
        header = self.maybe(0.7, self.box("header", "header", banner)) + self.maybe(
            0.7, self.menu()
        )
        footer_text = self.draw.choice(
            [self.element("p", 3, 25), escape(self.phrase(3, 25))]
        )
        footer = self.box(
            "footer", "footer", footer_text + self.maybe(0.5, self.links())
        )
        return f"<body>{self.maybe(0.4, self.notice())}{header}{columns_html}{footer}</body>"

    def article(self) -> str:
        title = self.content("h1", 2, 12) if self.chance(0.85) else ""
        if self.chance(0.2):
            title = self.box("header", "entry-header", title)
        sections = [self.section() for _ in range(self.draw.choice([1, 1, 2, 4]))]
        if self.chance(0.3):
            sections = [self.box("section", "text", section) for section in sections]
        body = "".join(sections)
        body = self.box("div", "content", body) if self.chance(0.3) else body
        if self.marking != "none":
            body += self.maybe(0.15, self.comments())
        return self.box("article", "post", title + body)

    def section(self) -> str:
        parts = [self.content("p", 1, self.draw.choice([15, 60, 200]))]
        weights = {
            "p": 24,
            "h2": 4,
            "div": 2,
            "ul": 2,
            "tr": 1,
            "quote": 2,
            "pre": 1,
            "inset": 3,
        }
        for kind in self.draw.choices(
            list(weights), weights.values(), k=self.draw.randint(0, 6)
        ):
            if kind == "ul":
                parts.append(
                    f"<ul>{self.content('li', 1, 20)}{self.content('li', 1, 20)}</ul>"
                )
            elif kind == "tr":
                cells = self.content("th", 1, 4) + self.content("td", 1, 9)
                parts.append(f"<table><tr>{cells}</table>")
            elif kind == "quote":
                parts.append(f"<blockquote>{self.content('p', 5, 40)}</blockquote>")
            elif kind != "inset":
                max_words = 8 if kind == "h2" else self.draw.choice([3, 40, 150])
                parts.append(self.content(kind, 1, max_words))
            elif self.marking != "none":
                render_widget = self.draw.choice(
                    [self.advert, self.related, self.notice, self.form]
                )
                parts.append(render_widget())
        return "".join(parts)

    def content(self, tag: str, min_words: int, max_words: int) -> str:
        text = self.phrase(min_words, max_words)
        link_text = self.maybe(0.15, self.phrase(1, 6))
        self.main_text.append(f"{text} {link_text}".strip())
        return f'<{tag}>{escape(text)} <a href="/">{escape(link_text)}</a></{tag}>'

    def comments(self) -> str:
        comment_divs = (
            self.box(
                "div", "comment", self.element("div", 1, 3) + self.element("p", 3, 90)
            )
            for _ in range(self.draw.randint(1, 4))
        )
        return self.box(
            "div", "comments", self.element("h3", 1, 3) + "".join(comment_divs)
        )

    def sidebar(self) -> str:
        widgets = self.maybe(0.5, self.element("p", 5, 60)) + self.maybe(
            0.3, self.form()
        )
        return self.box(
            "aside", "sidebar", self.element("h3", 1, 4) + widgets + self.links()
        )

    def related(self) -> str:
        return self.box("aside", "related", self.element("h3", 1, 4) + self.links(10))

    def menu(self) -> str:
        return self.box("nav", "menu", self.links())

    def advert(self) -> str:
        return self.box("div", "ad", escape(self.phrase(3, 25)))

    def notice(self) -> str:
        return self.box(
            "div", "notice", self.element("p", 8, 40) + self.element("button", 1, 2)
        )

    def form(self) -> str:
        return f"<form>{self.element('p', 2, 15)}<input>{self.element('button', 1, 2)}</form>"

    def links(self, max_words: int = 2) -> str:
        labels = [
            escape(self.phrase(1, max_words)) for _ in range(self.draw.randint(2, 5))
        ]
        if self.chance(0.3):
            return f"""<div>{" | ".join(f'<a href="/">{label}</a>' for label in labels)}</div>"""
        return f"""<ul>{"".join(f'<li><a href="/">{label}</a>' for label in labels)}</ul>"""

    def box(self, tag: str, css_class: str, inner_html: str) -> str:
        if self.marking == "tags" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{css_class[::-1] if self.marking == "none" else css_class}">{inner_html}</div>'

    def element(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{escape(self.phrase(min_words, max_words))}</{tag}>"

    def phrase(self, min_words: int, max_words: int) -> str:
        """Return words with a unique numeric suffix, so boilerplate never matches article lines."""
        words = islice(self.words, self.draw.randint(min_words, max_words))
        return " ".join(word[:40] for word in words) + str(next(self.serials))

    def maybe(self, probability: float, html: str) -> str:
        return html if self.chance(probability) else ""

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability
