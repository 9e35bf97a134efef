"""Synthetic web pages in several markup styles, generated independently of the library's training examples."""

import random

from tests.llm.corpus import random_prose

STYLES = ("semantic", "named", "generated names", "bare", "table")


def make_site_page(
    style: str, rng: random.Random, boxed_lead: bool = False
) -> tuple[str, str]:
    """Return a page's HTML and main text. ``boxed_lead`` wraps the title and a lead paragraph in their own container."""

    def make_container(tag: str, name: str, inner_html: str) -> str:
        if style == "semantic":
            return (
                f'<{tag} class="{name}">{inner_html}</{tag}>'
                if tag in ("div", "section")
                else f"<{tag}>{inner_html}</{tag}>"
            )
        attribute = {
            "named": f' id="{name}"',
            "generated names": f' class="c{rng.randrange(999)}"',
        }.get(style, "")
        return f"<div{attribute}>{inner_html}</div>"

    def make_link(max_words: int) -> str:
        return f'<a href="/{rng.randrange(99)}">{random_prose(rng, rng.randint(1, max_words))}</a>'

    def make_link_list(max_words: int) -> str:
        return f"<ul>{''.join(f'<li>{make_link(max_words)}' for _ in range(rng.randint(3, 7)))}</ul>"

    def maybe_include(fragment: str) -> str:
        return fragment if rng.random() < 0.6 else ""

    def make_comment() -> str:
        author = rng.choice([make_link(1), f"<b>{random_prose(rng, 1)}</b>"])
        return make_container(
            "div",
            "comment",
            f"{author}<p>{random_prose(rng, rng.randint(8, 50))}</p>{make_link(1)}",
        )

    title = random_prose(rng, rng.randint(3, 8))
    paragraphs = [
        random_prose(rng, rng.randint(15, 110)) for _ in range(rng.randint(1, 7))
    ]
    blocks = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
    blocks.insert(
        rng.randint(1, len(blocks)),
        maybe_include(make_container("div", "advert", make_link(6))),
    )
    article_header = f"<h1>{title}</h1>"
    if boxed_lead:
        paragraphs.insert(0, random_prose(rng, 25))
        article_header = make_container(
            rng.choice(["header", "section"]),
            "opening",
            f"{article_header}<p>{paragraphs[0]}</p>",
        )
    article = make_container("article", "story", article_header + "".join(blocks))
    comments = "".join(make_comment() for _ in range(rng.randint(1, 4)))
    form = f"<form><p>{random_prose(rng, 9)}</p><input><button>Send</button></form>"
    main_column = (
        article
        + maybe_include(
            make_container(
                "section", "comments", f"<h2>{random_prose(rng, 1)}</h2>{comments}"
            )
        )
        + maybe_include(form)
    )
    sidebar = maybe_include(
        make_container(
            "aside",
            "sidebar",
            f"<h4>{random_prose(rng, 2)}</h4>{maybe_include(f'<p>{random_prose(rng, 20)}')}{make_link_list(6)}",
        )
    )
    header = maybe_include(
        make_container(
            "div", "cookie", f"<p>{random_prose(rng, 18)} {make_link(2)}</p>"
        )
    ) + make_container("header", "header", make_link(2))
    header += make_container("nav", "menu", make_link_list(1))
    footer = make_container(
        "footer",
        "footer",
        f"<p>&copy; {random_prose(rng, 8)}</p>{maybe_include(make_link_list(2))}",
    )
    if style == "table":
        body = f"<table><tr><td colspan=2>{header}<tr><td>{sidebar}<td>{main_column}<tr><td colspan=2>{footer}</table>"
    else:
        body = (
            header
            + rng.choice(
                [
                    main_column + sidebar,
                    make_container("main", "page", sidebar + main_column),
                ]
            )
            + footer
        )
    main_text = " ".join([title, *paragraphs]).replace("\n", " ")
    return (
        f"<html><head><title>{title}</title></head><body>{body}</body></html>",
        main_text,
    )
