"""Build training data without manual labelling, from crawl markup and from synthetic pages.

Both sources have the same ``(html, text)`` schema as hand-labelled pages. Weak labels from a crawl capture its layouts
and class names, but only cover explicit ``article`` elements with no boilerplate inside. Synthetic pages cover the
rest: articles in plain ``div`` elements, split into several parts, or containing ads and comments.
"""

import random
from collections.abc import Callable
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmine.llm.frames import bounded_sample, repartition_if_small, clean_text
from snagmine.llm.html_tokens import TEXT_BLOCK_TAGS, Page
from snagmine.llm.tasks import map_column_batches

BLOCK_SEPARATOR = "\n\n"
# Within an article, these elements are trusted as main content unless they have a class or an id.
PLAIN_ELEMENTS = TEXT_BLOCK_TAGS | frozenset(
    "ul ol dl table thead tbody tr b i em strong code".split()
)

# Common markup for each page component: (semantic HTML tags, class names or ids).
COMMON_CLASS_NAMES = {
    "layout": (
        "main form",
        "page wrapper container row site-content has-sidebar sidebar-wrap nav-open fixed-header",
    ),
    "article": (
        "article main",
        "post entry story content article-main comments-open tag-social category-ads",
    ),
    "body": ("section", "article-body entry-content post-text story-body"),
    "title": ("header hgroup", "entry-header article-header post-title headline"),
    "inset": ("section figure", "note example highlight table-wrapper warning chapter"),
    "header": ("header", "header site-header masthead top-bar banner"),
    "menu": (
        "nav",
        "menu nav navbar main-navigation breadcrumbs pagination tags share social-links related-posts",
    ),
    "sidebar": (
        "aside",
        "sidebar side-column widget author-bio recommended teaser promo",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement ad-slot dfp-ad gpt-slot adsbygoogle sponsored promo ad-banner",
    ),
    "notice": (
        "dialog",
        "notice cookie-notice cookies consent-banner gdpr modal popup alert paywall",
    ),
    "form": ("form", "newsletter subscribe signup search-box login comment-form"),
    "comments": (
        "section",
        "comments comment-list comments-area discussion responses replies disqus_thread",
    ),
    "comment": ("article", "comment comment-body reply response"),
    "footer": ("footer", "footer site-footer copyright legal bottom-bar"),
}
ROLES = dict(
    header="banner",
    menu="navigation",
    sidebar="complementary",
    notice="dialog",
    footer="contentinfo",
)
# Section ids are derived from headings, so they can contain words that usually indicate boilerplate.
HEADING_WORDS = "related social share menu cookie notice header navigation search results methods history".split()
# Features ignore vocabulary, so synthetic pages need only two words: one for main text and one for boilerplate.
MAIN, OTHER = "main", "else"


def label_by_markup(pages_df: DataFrame, max_pages: int = 500) -> DataFrame:
    """Sample up to `max_pages` pages and return ``(html, text)`` for those with an unambiguous ``article`` element.

    Rows are deduplicated on ``page_id`` and ``url``, including null values.
    """

    def label_batch(sources: pa.Array) -> list:
        return [
            sources,
            [_extract_article_text(Page(source)) for source in sources.to_pylist()],
        ]

    keyed_df = pages_df.select(F.xxhash64("page_id", "url").alias("key"), "html")
    sampled_keys_df = F.broadcast(
        bounded_sample(keyed_df.select("key").distinct(), "key", max_pages)
    )
    sampled_df = (
        keyed_df.join(sampled_keys_df, "key", "left_semi")
        .groupBy("key")
        .agg(F.min("html").alias("html"))
    )
    examples_df = sampled_df.select(clean_text("html"))
    return map_column_batches(
        repartition_if_small(examples_df),
        "html",
        label_batch,
        "html string, text string",
    ).filter(F.col("text") != "")


def generate_synthetic_pages(spark: SparkSession, n_pages: int = 1500) -> DataFrame:
    """Return ``(html, text)`` for `n_pages` synthetic pages. The output is deterministic across runs."""

    def generate_batch(seeds: pa.Array) -> list:
        return list(zip(*map(practice_page, seeds.to_pylist())))

    return map_column_batches(
        spark.range(n_pages).select(F.col("id").cast("string")),
        "id",
        generate_batch,
        "html string, text string",
    )


def practice_page(seed: str) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    source = _SyntheticPageGenerator(seed).page()
    return source, BLOCK_SEPARATOR.join(
        block.text for block in Page(source).blocks if block.text.startswith(MAIN)
    )


def _extract_article_text(page: Page) -> str:
    """Return the text of the page's only article, or an empty string if there is no reliable label.

    The article must contain only plain elements, have no link-heavy blocks, and either hold most of the page's words
    or start with an ``h1``.
    """
    articles = [element for element in page.elements if element.name == "article"]
    if len(articles) != 1:
        return ""
    blocks = page.blocks[articles[0].first : articles[0].end]
    subtree = set(articles)
    for element in page.elements:
        if element.parent in subtree:
            if element.name not in PLAIN_ELEMENTS or element.attributes.keys() & {
                "class",
                "id",
            }:
                return ""
            subtree.add(element)
    has_most_words = 2 * sum(block.n_words for block in blocks) > sum(
        block.n_words for block in page.blocks
    )
    is_reliable = (has_most_words or blocks[0].holder.name == "h1") and all(
        block.link_share < 0.5 for block in blocks
    )
    return BLOCK_SEPARATOR.join(block.text for block in blocks) if is_reliable else ""


class _SyntheticPageGenerator:
    """Generates pages in a random site style, varying semantic tags, descriptive class names and paragraph length."""

    def __init__(self, seed: str):
        self._rng = random.Random(seed)
        self._is_semantic, self._is_named = self._chance(0.5), self._chance(0.7)
        self._longest = self._rng.choice([5, 20, 50, 50, 120])
        self._paragraph_tag = "div" if self._chance(0.1) else "p"
        self._paragraph_class = f" class={self._opaque_name()}" * self._chance(0.25)
        self._clutter = self._rng.choice([0, 0.15, 0.4, 0.4, 0.7])

    def page(self) -> str:
        page = (
            self._article()
            if self._chance(0.92)
            else self._rng.choice([self._menu, self._message])()
        )
        boilerplate_layers = [
            (
                [self._menu, self._advert],
                [self._advert, self._menu, self._comments, self._form, self._imprint],
            ),
            ([self._sidebar], [self._sidebar, self._comments]),
            (
                [self._notice, self._header, self._menu, self._advert],
                [self._footer, self._imprint, self._notice],
            ),
        ]
        for before, after in boilerplate_layers:
            if self._chance(0.05):
                page = f"<table><tr><td>{self._menu()}</td><td>{page}</td></tr></table>"
            elif self._chance(0.5):
                page = self._part("layout", page)
            page = self._some(before) + page + self._some(after)
        return page if self._chance(0.2) else f"<html><body>{page}</body></html>"

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability

    def _some(self, builders: list[Callable[[], str]]) -> str:
        return "".join(builder() for builder in builders if self._chance(self._clutter))

    def _several(
        self, builder: Callable[[], str], max_count: int, least: int = 1
    ) -> str:
        return "".join(builder() for _ in range(self._rng.randint(least, max_count)))

    def _text(self, word: str, max_words: int, tag: str = "", stop: float = 0) -> str:
        text = " ".join([word] * self._rng.randint(1, max_words)) + "." * self._chance(
            stop
        )
        return f"<{tag}>{text}</{tag.split()[0]}>" if tag else text

    def _part(self, kind: str, content: str, *, must_show: bool = False) -> str:
        """Wrap content as a page component. Set `must_show` if only its name distinguishes it from main text."""
        tags, names = (options.split() for options in COMMON_CLASS_NAMES[kind])
        tag = (
            self._rng.choice(tags) if self._is_semantic and self._chance(0.6) else "div"
        )
        if (must_show and tag in ("div", "section")) or (
            self._is_named and self._chance(0.9 if tag == "div" else 0.4)
        ):
            attribute = f'{self._rng.choice(["class", "class", "id"])}="{self._rng.choice(names)}'
            attribute = (
                f'role="{ROLES[kind]}'
                if kind in ROLES and self._chance(0.1)
                else attribute
            )
            return f'<{tag} {attribute}{f"-{self._opaque_name()}" * self._chance(0.3)}">{content}</{tag}>'
        return f"<{tag}{f' class={self._opaque_name()}' * self._chance(0.3)}>{content}</{tag}>"

    def _opaque_name(self) -> str:
        return "".join(self._rng.choices(ascii_lowercase, k=6))

    def _article(self) -> str:
        title = (
            self._text(MAIN, 12, self._rng.choice(["h1", "h1", "h2"]), stop=0.2)
            if self._chance(0.85)
            else ""
        )
        if title and self._chance(0.3):
            title = self._part(
                "title", title + self._text(MAIN, 25, "p", stop=0.7) * self._chance(0.5)
            )
        footer = self._some(
            [self._menu, self._advert, lambda: self._comments(True), self._byline]
        ) * self._chance(0.5)
        if self._chance(0.15):
            class_name = self._rng.choice(
                [self._opaque_name(), *COMMON_CLASS_NAMES["body"][1].split()]
            )
            first, second = (
                f'<div class="{class_name}">{self._flow(max_items)}</div>'
                for max_items in (6, 3)
            )
            boilerplate = self._some(
                [self._advert, self._menu, lambda: self._sidebar(True)]
            )
            if self._chance(0.5):
                return (
                    self._part("layout", title + first)
                    + boilerplate
                    + self._part("layout", second)
                )
            footer += self._imprint() * self._chance(0.5)
            return self._part("article", title + first + boilerplate + second + footer)
        body = self._flow(self._rng.choice([1, 4, 8, 10]))
        if self._chance(0.3):
            body = (
                self._text(MAIN, 8, "p", stop=0.5) if self._chance(0.4) else body
            ) + self._several(self._section, 3)
        if self._paragraph_class and self._chance(0.7):
            body += self._imprint()
        wrapper = self._part("article", "{}")
        teaser = wrapper.format(
            self._caption(0.4) + self._text(OTHER, 20, "p", stop=0.5)
        )
        if self._chance(0.3):
            body = self._part("body", body) + self._several(self._imprint, 2, least=0)
        article = wrapper.format(title + body + footer)
        return article + teaser * (wrapper.startswith("<article") and self._chance(0.3))

    def _message(self) -> str:
        before, after = (
            self._text(OTHER, 2, "div") * self._chance(0.7) for _ in range(2)
        )
        return f"{before}<div>{MAIN} {MAIN} {self._text(MAIN, self._longest, stop=0.5)}</div>{after}"

    def _flow(self, max_items: int) -> str:
        def generate_item() -> str:
            if self._chance(self._clutter / 2):
                return self._rng.choices(
                    [self._advert, self._lookalike, self._menu, self._form],
                    [2, 4, 1, 1],
                )[0]()
            return self._inset() if self._chance(0.25) else self._paragraph()

        return self._paragraph() + self._several(generate_item, max_items - 1, least=0)

    def _paragraph(self) -> str:
        text_with_link = (
            self._text(MAIN, self._longest)
            + f" {MAIN} {MAIN} "
            + self._text(MAIN, 3, "a href=x")
            + " "
        )
        text = text_with_link * self._chance(0.2) + self._text(
            MAIN, 3 if self._chance(0.15) else self._longest, stop=0.7
        )
        text = (
            "<{0}>{1}</{0}>".format(self._rng.choice(["b", "em", "span"]), text)
            if self._chance(0.1)
            else text
        )
        tag = self._paragraph_tag
        return (
            f"{text}<hr>"
            if self._chance(0.04)
            else f"<{tag}{self._paragraph_class}>{text}</{tag}>"
        )

    def _section(self) -> str:
        anchor = (
            f" id={self._rng.choice(HEADING_WORDS)}-{self._opaque_name()}"
            * self._chance(0.7)
        )
        tag = self._rng.choice(["section", "section", "div"])
        heading = self._rng.choice(["h2", "h2", "h3"])
        return f"<{tag}{anchor}>{self._text(MAIN, 6, heading) * self._chance(0.7)}{self._flow(3)}</{tag}>"

    def _inset(self) -> str:
        def generate_items(tag: str, max_words: int) -> str:
            return self._several(lambda: self._text(MAIN, max_words, tag), 3)

        row_class, code_class = (
            self._rng.choice(["header", "comment", "odd", "title"]) for _ in range(2)
        )
        builders = [
            lambda: self._text(MAIN, 6, self._rng.choice(["h2", "h3", "h4"]))
            + self._paragraph(),
            lambda: "<{0}>{1}</{0}>".format(
                self._rng.choice(["ul", "ol"]),
                generate_items("li", self._rng.choice([2, 15])),
            ),
            lambda: f"<dl>{generate_items('dt', 2)}{generate_items('dd', 12)}</dl>",
            lambda: f"<table><tr class={row_class}>{generate_items('th', 2)}</tr><tr>{generate_items('td', 4)}</tr></table>",
            lambda: f"<blockquote>{self._text(MAIN, 30, self._rng.choice(['', 'p']), stop=0.7)}</blockquote>",
            lambda: f"<pre><code>{generate_items(f'span class=code-{code_class}', 9)}</code></pre>",
            lambda: f"<figure><img>{self._text(MAIN, 12, 'figcaption', stop=0.5)}</figure>",
        ]
        inset = self._rng.choice(builders)()
        return self._part("inset", inset) if self._chance(0.15) else inset

    def _remark(self, max_words: int) -> str:
        return self._text(
            OTHER, max_words, self._rng.choice(["", "p", "p", "span"]), stop=0.6
        )

    def _menu(self) -> str:
        styles = [
            ("<li>{}</li>", "<ul>{}</ul>"),
            ("{} ", "<p>{}</p>"),
            ("{} | ", "<div>{}</div>"),
        ]
        item, wrapper = self._rng.choice(styles)
        max_words = self._rng.choice([1, 2, 9])
        links = wrapper.format(
            self._several(
                lambda: item.format(self._text(OTHER, max_words, "a href=x")),
                6,
                least=3,
            )
        )
        return (
            links
            if self._chance(0.25)
            else self._part("menu", self._caption(0.3) + links)
        )

    def _caption(self, probability: float) -> str:
        return self._text(
            OTHER, 3, self._rng.choice(["h2", "h3", "h3", "h4"])
        ) * self._chance(probability)

    def _header(self) -> str:
        site_name = self._text(OTHER, 3, self._rng.choice(["h1", "div", "a href=x"]))
        return self._part(
            "header",
            site_name
            + self._remark(8) * self._chance(0.3)
            + self._menu() * self._chance(0.7),
        )

    def _sidebar(self, must_show: bool = False) -> str:
        content = self._caption(0.5) + self._several(
            self._rng.choice([self._menu, lambda: self._remark(50)]), 2
        )
        return self._part("sidebar", content, must_show=must_show or self._chance(0.7))

    def _advert(self) -> str:
        link = self._text(OTHER, 3, "a href=x") * self._chance(0.3)
        return self._part(
            "advert", self._remark(self._rng.choice([3, 15, 40])) + link, must_show=True
        )

    def _lookalike(self) -> str:
        """Generate a hard negative: boilerplate that differs from nearby paragraphs only by its wrapper's name."""
        kind = self._rng.choices(
            ["advert", "sidebar", "comments", "notice", "form"], [3, 2, 2, 1, 1]
        )[0]
        paragraphs = self._several(
            lambda: self._text(OTHER, 2 * self._longest, "p", stop=0.7), 3
        )
        return self._part(
            kind,
            paragraphs if self._chance(0.5) else self._text(OTHER, 80, stop=0.7),
            must_show=True,
        )

    def _notice(self) -> str:
        content = self._remark(40) + self._text(OTHER, 2, "a href=x") * self._chance(
            0.5
        )
        return self._part("notice", content, must_show=True)

    def _form(self) -> str:
        controls = self._several(
            lambda: self._text(
                OTHER, 4, self._rng.choice(["label", "label", "legend"])
            ),
            3,
        )
        content = self._caption(0.3) + self._remark(20) * self._chance(0.5) + controls
        return (
            f"<form>{content}</form>"
            if self._chance(0.6)
            else self._part("form", content, must_show=True)
        )

    def _comments(self, must_show: bool = False) -> str:
        has_author = self._chance(0.6)
        has_reply = self._chance(0.3)
        max_words = self._rng.choice([15, 50, 200])
        is_nested = has_author or self._chance(0.5)
        author_tag = self._rng.choice(["b", "div", "a href=x", "h4", "p"])

        def generate_comment() -> str:
            author = self._text(OTHER, 3, author_tag)
            reply = self._text(OTHER, 1, "a href=x")
            content = (
                author * has_author
                + self._text(OTHER, max_words, "p", stop=0.6)
                + reply * has_reply
            )
            return wrapper.format(content) if is_nested else content

        wrapper = self._part("comment", "{}")
        must_show |= not has_author and self._chance(0.7)
        return self._part(
            "comments",
            self._caption(0.5) + self._several(generate_comment, 6),
            must_show=must_show,
        )

    def _byline(self) -> str:
        return f"<footer>{self._remark(10)}</footer>"

    def _footer(self) -> str:
        return self._part("footer", self._menu() * self._chance(0.4) + self._remark(30))

    def _imprint(self) -> str:
        return self._text(
            OTHER, min(self._longest // 2, 6), self._rng.choice(["div", "p"]), stop=0.3
        )
