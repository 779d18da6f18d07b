"""Generate labelled synthetic HTML pages in common web layouts for training.

A model trained only on pages with explicit article markup overfits to that markup. These pages add
the cases it also has to handle: comments, adverts and notices inside the article, and pages with no
informative markup. Apart from a few indicative phrases, the text is random filler.
"""

from random import Random

# Markup options for each page section: (semantic opening tags, descriptive class names).
_ROLE_MARKUP = {
    "article": (
        ("article", "main", 'div role="main"'),
        ("post", "entry-content", "story-body"),
    ),
    "menu": (("nav",), ("menu", "navbar", "breadcrumbs", "main-nav")),
    "header": (("header",), ("site-header", "masthead")),
    "footer": (("footer",), ("footer", "legal")),
    "sidebar": (("aside",), ("sidebar", "widget")),
    "notice": (('div role="dialog"',), ("cookie-notice", "consent", "alert")),
    "advert": (('div class="ad"', "aside"), ("ad", "sponsored-content", "promo")),
    "form": (("form",), ("newsletter", "login")),
    "comments": (('section id="comments"',), ("comments", "post-responses")),
    "extras": (('div class="related"', "footer"), ("related", "share", "post-meta")),
}
_WRAPPER_TEMPLATES = ("{}{}", "<div>{}{}</div>", "<table><tr><td>{}<td>{}</table>")
_SEMANTIC, _NAMED, _MUTE = range(3)


def labelled_layout(seed: int) -> tuple[str, list[str]]:
    """Return the HTML of a synthetic page and the text blocks of its main content."""
    generator = _LayoutGenerator(Random(seed))
    return generator.page(), generator.main_blocks


class _LayoutGenerator:
    def __init__(self, rng: Random):
        self._random = rng
        self._style = rng.choice((_SEMANTIC, _NAMED, _MUTE))
        self._is_consistent = self._by_chance(0.5)
        self._paragraph_tags = rng.choices(("p", "div", "div p"), (8, 1, 1))[0]
        self._is_punctuated = self._by_chance(0.8)
        self.main_blocks: list[str] = []

    def page(self) -> str:
        headline = self._words(1, 10)
        site_name = self._words(1, 2)
        logo = self._random.choice(
            ("<h1>{}</h1>", '<h1><a href="/">{}</a></h1>', "<div>{}</div>")
        )
        top = self._some(
            self._part(
                "notice",
                f"<p>{self._small_print(8, 40)}</p><button>{site_name}</button>",
            ),
            self._part(
                "header", logo.format(site_name) + self._part("menu", self._links())
            ),
            self._part("menu", self._links()),
            self._part("advert", self._small_print(3, 25)),
        )
        is_nested = self._by_chance(0.3)
        comments = self._comments(is_nested) if self._by_chance(0.5) else ""
        columns = [
            (
                self._article(headline, comments)
                if is_nested
                else self._article(headline) + comments
            ),
            self._some(
                self._part("sidebar", self._box()), self._part("extras", self._box())
            ),
        ]
        self._random.shuffle(columns)
        wrapper = self._random.choice(_WRAPPER_TEMPLATES)
        if self._style != _MUTE and self._by_chance(0.3):
            wrapper = "<main>{}{}</main>"
        middle = wrapper.format(*columns)
        legal = self._random.choice(("<p>{}</p>", "{}")).format(
            self._small_print(3, 30)
        )
        bottom = self._some(self._form()) + self._part(
            "footer", self._some(self._links()) + legal
        )
        return f"<html><title>{headline} | {site_name}</title><body>{top}{middle}{bottom}</body></html>"

    def _article(self, headline: str, trailing_html: str = "") -> str:
        body = self._body()
        if self._by_chance(0.1):
            advert = self._part("advert", self._small_print(3, 25), _NAMED)
            body = f"<div class=part>{body}</div>{advert}<div class=part>{self._body()}</div>"
        if self._by_chance(0.3):
            return self._part("article", body + trailing_html)
        title = self._main("h1" if self._by_chance(0.8) else "h2", headline)
        if self._style != _MUTE and self._by_chance(0.25):
            title = self._part(
                "header", f"{title}<p>{self._words(2, 6)}</p>", self._style
            )
        elif self._by_chance(0.1):
            return title + self._part("article", body + trailing_html)
        if self._by_chance(0.3):
            body = f"<div>{body}</div>"
        return self._part("article", title + body + trailing_html)

    def _body(self) -> str:
        if self._by_chance(0.1):
            return self._main("div", self._sentence(15, self._random.choice((60, 400))))
        count = self._random.choice((0, 2, 3, 5, 8, 12))
        blocks = (
            self._inset() if self._by_chance(0.25) else self._paragraph()
            for _ in range(count)
        )
        return self._paragraph() + "".join(blocks)

    def _inset(self) -> str:
        """Generate a main-content or boilerplate element to insert between article paragraphs."""
        match self._random.randrange(5 if self._style == _MUTE else 8):
            case 0:
                return self._main("h2", self._words(1, 8)) + self._paragraph()
            case 1:
                items = (self._main("li", self._words(1, 12)) for _ in range(3))
                return f"<ul>{''.join(items)}</ul>"
            case 2:
                cells = (self._main("td", self._words(1, 3)) for _ in range(4))
                return f"<table><tr>{''.join(cells)}</tr></table>"
            case 3:
                return self._main(
                    self._random.choice(("blockquote", "pre")), self._sentence(3, 30)
                )
            case 4:
                return self._part("extras", self._links())
            case 5:
                return self._some(
                    self._form(self._style), f"<p hidden>{self._words(3, 40)}</p>"
                )
            case _:
                role = self._random.choice(("advert", "notice", "sidebar", "extras"))
                return self._part(role, f"<p>{self._sentence(3, 60)}</p>", self._style)

    def _paragraph(self) -> str:
        text = self._sentence(1, self._random.choice((5, 30, 90, 150)))
        html = self._main(
            self._paragraph_tags, text + " cookies" * self._by_chance(0.03)
        )
        if self._by_chance(0.2):
            link_text = text[: self._random.randint(1, 30)]
            return html.replace(f">{link_text}", f'><a href="/">{link_text}</a>', 1)
        return html

    def _comments(self, is_nested: bool) -> str:
        tag = self._random.choice(
            ("div", "li", "article" if self._style == _SEMANTIC else "div")
        )
        author = f"<div>{self._words(1, 4)}</div>" * self._by_chance(0.7)
        count = self._random.randint(1, 6)
        comments = (
            f"<{tag}>{author}<p>{self._sentence(2, 60)}</p></{tag}>"
            for _ in range(count)
        )
        heading = f"<h3>{count} comments</h3>" * (is_nested or self._by_chance(0.6))
        return self._part("comments", heading + "".join(comments))

    def _box(self) -> str:
        blurb = f"<p>{self._sentence(5, 50)}</p>"
        return (
            f"<h3>{self._words(1, 3)}</h3>{self._some(blurb, self._links()) or blurb}"
        )

    def _form(self, style: int | None = None) -> str:
        prompt = self._sentence(3, 20)
        button_label = self._words(1, 2)
        return self._part(
            "form", f"<p>{prompt}</p><button>{button_label}</button>", style
        )

    def _links(self) -> str:
        max_words = self._random.choice((1, 2, 8))
        links = [f'<a href="/">{self._words(1, max_words)}</a>' for _ in range(4)]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._by_chance(0.7)
            else " | ".join(links)
        )

    def _part(self, role: str, inner_html: str, style: int | None = None) -> str:
        if style is None:
            style = (
                self._style if self._is_consistent or self._by_chance(0.6) else _MUTE
            )
        semantic_tags, class_names = _ROLE_MARKUP[role]
        opening_tag = {
            _SEMANTIC: self._random.choice(semantic_tags),
            _NAMED: f'div class="{self._random.choice(class_names)}"',
            _MUTE: "div",
        }[style]
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"

    def _main(self, tags: str, text: str) -> str:
        self.main_blocks.append(text)
        for tag in reversed(tags.split()):
            text = f"<{tag}>{text}</{tag}>"
        return text

    def _small_print(self, min_words: int, max_words: int) -> str:
        return "© " * self._by_chance(0.4) + self._sentence(min_words, max_words)

    def _some(self, *parts: str) -> str:
        return "".join(part for part in parts if self._by_chance(0.6))

    def _sentence(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "." * (
            self._is_punctuated and self._by_chance(0.9)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(f"{self._random.getrandbits(20):x}" for _ in range(count))

    def _by_chance(self, probability: float) -> bool:
        return self._random.random() < probability
