"""Synthetic pages with known main text, used to train the default block classifier.

Each layout is filled with articles of varying structure. The classifier uses only counts and markup, never the words.
"""

import random
from collections.abc import Iterator

from ledgerhound.schemas import SEED

ARTICLES_PER_LAYOUT = 20

# {links} is a menu, and {line}, {remark} and {prose} are short, medium and long boilerplate text.
# All other placeholders are main text.
LAYOUTS = (
    "<header><h1>{line}</h1><nav>{links}</nav></header><main><article>{title}{body}</article>"
    "<section id=comments><h2>{line}</h2><article><p>{prose}</p></article><p>{line}</p></section></main>"
    "<aside><p>{prose}</p>{links}</aside><footer>{line}</footer>",
    "<nav>{links}</nav><div>{line}</div><article>{title}{body}</article><div>{prose}</div><footer>{prose}</footer>",
    "<div class=cookie-notice>{prose}</div><article><header>{title}</header><div class=advert>{line}</div>{body}"
    "{links}<form><p>{prose}</p></form><footer>{line}</footer></article><p>{line}</p>",
    "<div id=menu>{links}</div>{title}<div class=entry-content>{body}<div class=share>{line}</div></div>"
    "<div class=sidebar><h3>{line}</h3><p>{prose}</p></div><div><p>{line}</p></div>",
    "<div>{links}</div><div>{line}</div><div>{title}{body}</div><div><h3>{line}</h3>{links}</div>"
    "<div><p>{line}</p></div><div>{line}</div>",
    "<table><tr><td colspan=2>{line}</td></tr><tr><td>{links}</td><td>{title}{body}{links}</td></tr>"
    "<tr><td>{line}</td></tr></table>",
    "{links}{title}{body}{links}<p>{line}</p>",
    "<div id=masthead><h1>{line}</h1></div><div class=cookies>{prose}</div><div>{title}{body}</div>"
    "<div class=comment>{prose}</div><div class=comment>{prose}</div><div id=footer>{prose}</div>",
    "<nav>{links}</nav><header><h1>{line}</h1>{line}</header>{title}<article>{body}</article>",
    "<div class=a>{remark}</div><div>{links}</div><div>{title}{body}{first}</div><div><h3>{line}</h3>"
    "<div><p>{line}</p><p>{remark}</p></div><div><p>{line}</p><p>{remark}</p></div></div><div>{links}</div>",
    "{title}{body}",
    "<article>{body}</article>",
    "<div>{title}{body}</div>",
    "<main>{title}{body}<aside>{prose}</aside>{body}</main><div class=comments><p>{prose}</p><p>{prose}</p></div>",
    "<div>{links}</div><div>{title}</div><div>{first}</div><div class=ad>{line}</div><div>{second}</div>"
    "<div>{links}</div><div>{line}</div>",
    "<nav>{links}</nav><article>{linked_title}{body}{linked_part}{body}<p><a href=#>read on</a></p>{links}</article>",
    "<div>{links}</div><div class=post>{linked_title}{body}{linked_part}{links}</div><div>{line}</div>",
    "<main>{title}{body}{linked_part}</main>",
)


class _SyntheticContentGenerator(dict):
    """Mapping that generates content for each layout placeholder and records the main text blocks."""

    def __init__(self, rng: random.Random):
        super().__init__()
        self.draw, self.main = rng, []

    def _words(self, min_words: int, max_words: int, word: str = "other") -> str:
        return " ".join([word] * self.draw.randint(min_words, max_words))

    def _partly_linked(self, text: str) -> str:
        words = text.split()
        num_link_words = self.draw.choice([0, 0, 0, len(words) // 8, len(words) // 2])
        return f"<a href=#>{' '.join(words[:num_link_words])}</a> {' '.join(words[num_link_words:])}"

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        self.main.append(self._words(min_words, max_words, "main"))
        tag = self.draw.choice(["p", "p", "li", "blockquote"]) if tag == "p" else tag
        return f"<{tag}>{self._partly_linked(self.main[-1])}</{tag}>"

    def _linked_main(self, tag: str, num_plain_words: int) -> str:
        plain_text = "main " * num_plain_words
        link_text = self._words(1, 10, "main")
        self.main.append(plain_text + link_text)
        return f"<{tag}>{plain_text}<a href=#>{link_text}</a></{tag}>"

    def __missing__(self, part: str) -> str:
        if part == "linked_title":
            return self._linked_main("h1", 0)
        if part == "linked_part":
            return self._linked_main("h2", 0) + self._linked_main(
                "p", self.draw.randint(1, 3)
            )
        if part == "title":
            return self._main("h1", 1, 14)
        if part == "body":
            block_specs = [
                ("p", 1, 6),
                ("h2", 1, 8),
                ("p", 5, 30),
                ("p", 20, 150),
                ("p", 20, 150),
            ]
            sampled_specs = [
                block_specs[-1],
                *self.draw.choices(block_specs, k=self.draw.randint(0, 9)),
            ]
            self.draw.shuffle(sampled_specs)
            return "".join(self._main(*spec) for spec in sampled_specs)
        if part in ("first", "second"):
            return "".join(self._main("p", 45, 150) for _ in range(3))
        if part == "links":
            links = (
                f"<a href=#>{self._words(1, 9)}</a>"
                for _ in range(self.draw.randint(1, 5))
            )
            return (
                f"<ul><li>{self.draw.choice(['<li>', '<li>', ' | ']).join(links)}</ul>"
            )
        return self._partly_linked(
            self._words(*{"line": (1, 10), "remark": (5, 90), "prose": (10, 160)}[part])
        )


def generate_example_pages(seed: int = SEED) -> Iterator[tuple[str, str]]:
    """Yield synthetic ``(html, main_text)`` pairs."""
    rng = random.Random(seed)
    for layout in LAYOUTS * ARTICLES_PER_LAYOUT:
        generator = _SyntheticContentGenerator(rng)
        yield layout.format_map(generator), "\n".join(generator.main)
