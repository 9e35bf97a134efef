"""Generate labelled training pages from an unlabelled crawl.

Labels are derived from pages that mark their article with ``<article>`` or ``<main>``. The article text is also reused
in synthetic layouts, many without these tags, so that the model learns not to depend on them.
"""

import random
from collections.abc import Iterator
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm import dom
from farelake.llm.frames import bounded_sample, text_or_empty, with_arrow_columns
from farelake.llm.html_extraction import TAG_ROLES
from farelake.workspace import materialize_to_parquet


def bootstrap_pages(
    pages_df: DataFrame,
    *,
    key: str = "page_id",
    html: str = "html",
    max_pages: int = 300,
    layouts: int = 1_200,
) -> DataFrame:
    """Return ``html`` and ``content`` for up to ``max_pages`` real pages and about ``layouts`` synthetic ones."""
    sample_df = materialize_to_parquet(
        bounded_sample(pages_df.select(key, html), max_pages, key)
    )
    layouts_per_page = layouts // max(sample_df.count(), 1)

    def label_batch(batch: pa.Array) -> list:
        return [
            [
                list(_generate_labelled_pages(page, layouts_per_page))
                for page in batch.to_pylist()
            ]
        ]

    examples_df = with_arrow_columns(
        sample_df,
        label_batch,
        [text_or_empty(html)],
        "made array<struct<html: string, content: array<string>>>",
    )
    return materialize_to_parquet(examples_df.select(F.inline("made")))


def extract_marked_content(tree: dom.DomTree) -> list[str]:
    """Return the text blocks inside ``<article>`` (or ``<main>`` if there is none), excluding nested boilerplate."""
    landmark = "article" if "article" in tree.tags else "main"
    in_landmark, is_boilerplate = [False], [False]
    for parent, tag, hint in zip(tree.parents[1:], tree.tags[1:], tree.hints[1:]):
        in_landmark.append(in_landmark[parent] or tag == landmark)
        is_boilerplate.append(
            is_boilerplate[parent]
            or tag in TAG_ROLES["furniture"]
            or hint == dom.FURNITURE_HINT
        )
    return [
        text
        for text, included, excluded in zip(tree.texts, in_landmark, is_boilerplate)
        if text and included and not excluded
    ]


def _generate_labelled_pages(
    page: str, layouts: int
) -> Iterator[tuple[str, list[str]]]:
    tree, rng = dom.parse(page), random.Random(page)
    if content := extract_marked_content(tree):
        yield page, content
    if words := " ".join(content or tree.texts).split():
        for _ in range(layouts):
            layout = _SyntheticPage(words, rng)
            yield layout.page(), layout.content


class _SyntheticPage:
    """One invented page. It uses semantic tags, telling class names, both or neither."""

    def __init__(self, words: list[str], rng: random.Random):
        self._words = words
        self._chance = rng
        self._blocks = 0
        self._semantic, self._named = self._one_in(2), not self._one_in(3)
        self.content = []

    def page(self) -> str:
        site_name = (
            f"<h1>{self._text(1, 4)}</h1>" if self._one_in(4) else self._text(1, 4)
        )
        header_parts = [
            self._part("header", "masthead", site_name + self._links()),
            self._part("nav", "menu", self._links()),
        ]
        main_html = (
            self._some([self._notice()], 4)
            + self._article()
            + self._some([self._comments(), self._form()], 2)
        )
        columns = [self._wrapper(main_html, "main"), self._some([self._sidebar()], 2)]
        self._chance.shuffle(columns)
        footer = self._part(
            "footer", "footer", self._paragraph(3, 15) + self._some([self._links()], 2)
        )
        header_html = self._some([*header_parts, self._notice()], 1.5)
        footer_html = self._some([footer], 1.2)
        if not self._semantic and self._one_in(4):
            body = f"<table><tr><td>{header_html}<tr><td>{'<td>'.join(columns)}<tr><td>{footer_html}</table>"
        else:
            body = header_html + self._wrapper("".join(columns), "div") + footer_html
        return f"<html><body>{self._wrapper(body, 'div')}</body></html>"

    def _one_in(self, odds: float) -> bool:
        return self._chance.random() * odds < 1

    def _count(self, min_count: int, typical_max: int) -> int:
        """Draw a count, occasionally far above ``typical_max``, since more children have more influence on a node."""
        return self._chance.randint(
            min_count, typical_max * (12 if self._one_in(12) else 1)
        )

    def _some(self, parts: list[str], odds: float) -> str:
        return "".join(part for part in parts if self._one_in(odds))

    def _text(self, min_words: int, max_words: int, is_content: bool = False) -> str:
        """Generate random text with a sequence number, so that boilerplate text never equals content text."""
        self._blocks += 1
        text = " ".join(
            self._chance.choices(
                self._words, k=self._chance.randint(min_words, max_words)
            )
        ) + str(self._blocks)
        self.content += [text] * is_content
        return escape(text)

    def _paragraph(self, min_words: int, max_words: int) -> str:
        return f"<p>{self._text(min_words, max_words)}</p>"

    def _part(self, tag: str, class_name: str, inner_html: str) -> str:
        tag = tag if self._semantic else "div"
        use_class_name = self._named and (tag in ("div", "section") or self._one_in(2))
        return f'<{tag} class="{class_name if use_class_name else "box"}">{inner_html}</{tag}>'

    def _wrapper(self, inner_html: str, tag: str) -> str:
        class_name = self._chance.choice(
            ["page", "row", "container", "content", "main", "with-sidebar"]
        )
        return (
            self._part(tag, class_name, inner_html) if self._one_in(2) else inner_html
        )

    def _links(self, max_words: int = 2) -> str:
        links = [
            f'<a href="/">{self._text(1, max_words)}</a>'
            for _ in range(self._count(2, 5))
        ]
        return (
            " | ".join(links)
            if self._one_in(3)
            else f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        )

    def _notice(self) -> str:
        inner_html = self._chance.choice(
            ["{}", "{}", "<p>{}</p>", '<a href="/">{}</a>']
        ).format(self._text(1, 30))
        inner_html += self._some(["<button>OK</button>", ' <a href="/">More</a>'], 4)
        return self._part(
            "div", self._chance.choice(["ad", "cookie-notice"]), inner_html
        )

    def _form(self) -> str:
        return f"<form>{self._some([self._paragraph(3, 20)], 2)}<label>{self._text(1, 3)}</label><input></form>"

    def _sidebar(self) -> str:
        inner_html = self._some(
            [f"<h3>{self._text(1, 3)}</h3>", self._links(8), self._paragraph(5, 40)],
            1.5,
        )
        return self._part("aside", "sidebar", inner_html)

    def _comments(self) -> str:
        tag = self._chance.choice(["div", "div", "article"])
        class_name = self._chance.choice(["comment", "item", "text"])
        author = self._chance.choice(
            ["", "<b>{}</b>", '<a href="/">{}</a>', "<h4>{}</h4>"]
        )
        reply = self._some(['<a href="/">Reply</a>'], 2)
        texts = (
            author.format(self._text(1, 2)) + self._paragraph(3, 90) + reply
            for _ in range(self._count(1, 4))
        )
        comments = [self._part(tag, class_name, text) for text in texts]
        return self._part(
            "section",
            "comments",
            self._some([f"<h3>{self._text(1, 2)}</h3>"], 2) + "".join(comments),
        )

    def _article(self) -> str:
        heading = "h2" if self._one_in(6) else "h1"
        title = (
            ""
            if self._one_in(8)
            else f"<{heading}>{self._text(1, 10, True)}</{heading}>"
        )
        if self._one_in(3):
            lead = "" if self._one_in(3) else f"<p>{self._text(8, 40, True)}</p>"
            title = self._part(
                self._chance.choice(["header", "section", "div"]), "intro", title + lead
            )
        blocks = [self._block() for _ in range(self._count(1, 8))]
        if self._named and self._one_in(2):
            boilerplate = self._chance.choice(
                [self._notice, self._sidebar, self._comments, self._form]
            )()
            blocks.insert(self._chance.randint(0, len(blocks)), boilerplate)
        if self._named and self._one_in(5):
            tag = self._chance.choice(["p", "span"])
            blocks.insert(
                self._chance.randint(0, len(blocks)),
                f'<{tag} class="promo">{self._text(2, 20)}</{tag}>',
            )
        if self._one_in(4):
            blocks.append(self._part("footer", "share", self._links()))
        body = (
            self._part("div", "entry-content", "".join(blocks))
            if self._one_in(3)
            else "".join(blocks)
        )
        return self._part(
            "div" if self._one_in(5) else "article",
            self._chance.choice(["post", "column"]),
            title + body,
        )

    def _block(self) -> str:
        match self._chance.randrange(14):
            case 0:
                return f"<h2>{self._text(1, 8, True)}</h2>"
            case 1:
                return f"<ul>{''.join(f'<li>{self._text(1, 15, True)}</li>' for _ in range(3))}</ul>"
            case 2:
                return f"<table><tr><td>{self._text(1, 3, True)}</td><td>{self._text(1, 6, True)}</td></tr></table>"
            case 3:
                return f"<blockquote><p>{self._text(3, 40, True)}</p></blockquote>"
            case 4:
                return f"<section>{self._block()}{self._block()}</section>"
            case 5:
                return f"<div>{self._text(8, 90, True)}</div>"
            case 6:
                link_text, _, rest = self._text(2, 50, True).partition(" ")
                return f'<p><a href="/">{link_text}</a> {rest}</p>'
        return f"<p>{self._text(1, self._chance.choice([5, 60, 120]), True)}</p>"
