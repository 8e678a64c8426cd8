"""Extract the main text of web pages.

Gradient-boosted trees judge every element of a page by its text and link
density, its place among its siblings, its depth and the words in its class and
id.  A page is then decoded from the root down: on the way to a leaf the text
may begin once and end once, so no element inside a discarded part of the
article comes back and no menu becomes text because of one odd element.  Links and
other inline elements are part of the line they stand in and are not judged alone.

The trees are learned from pages that ``example_page`` makes up, in which the
role of each element is known.
"""

from __future__ import annotations

import random
import re
from html.parser import HTMLParser

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from playmart.llm.texts import with_text_values

# Elements that never hold text for readers.
HIDDEN = frozenset("head script style template noscript svg math iframe object select textarea button".split())
# Elements that can stand in a head; any other ends it, also without an end tag.
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes script style template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
    "s samp small span strike strong sub sup time tt u var wbr br".split()
)
# Start tags that end an open element of the second set.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
# Elements that an end tag or an implied end inside them does not reach across.
SCOPE = frozenset("ul ol dl table article section main body html".split())

# Words in class and id attributes, by the role they suggest.
ROLE_WORDS = {
    "text": "article content main post entry body story text prose blog news",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs tabs toc pagination pager skip",
    "frame": "header masthead topbar footer copyright legal colophon logo brand sitemap",
    "side": "sidebar side aside rail widget related recommended popular trending more tags",
    "advert": "ad ads adv advert advertisement banner promo sponsor sponsored partner affiliate",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay paywall newsletter subscribe",
    "form": "form search login signup register contact",
    "comment": "comment comments reply replies discussion disqus respond reviews",
    "share": "share sharing social follow buttons toolbar tools print",
}
ROLE_OF = {word: role for role, words in ROLE_WORDS.items() for word in words.split()}
ROLES = list(ROLE_WORDS)
TAGS = ("article", "main", "nav", "header", "footer", "aside", "form", "p", "li", "a", "section")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page(HTMLParser):
    """The elements of a page in document order and the text between their tags."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.roles, self.labels = ["html"], [0], [0], [None]
        self.pieces: list[tuple[int, str]] = []  # (element, text); "" ends a block
        self.open = [0]
        self.hidden = 0
        self.headed = False  # a head has begun, the body has not
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._begin_body(tag)
        if tag not in INLINE:
            self._end_implied({"p"} if tag not in CLOSES else CLOSES[tag])
            self.pieces.append((self.open[-1], ""))
        elif tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag in VOID or tag in ("html", "body") and tag in (self.tags[i] for i in self.open[1:]):
            return
        roles, label = 0, None
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                for word in _WORD.findall(value):
                    role = ROLE_OF.get(word.lower())
                    if role:
                        roles |= 1 << ROLES.index(role)
            elif name == "data-example":
                label = value
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.roles.append(roles)
        self.labels.append(label)
        self.open.append(len(self.tags) - 1)
        self.hidden += tag in HIDDEN
        self.headed |= tag == "head"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("script", "style", "svg", "path", "iframe") and tag == self.tags[self.open[-1]]:
            self._pop(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[at]] == tag:
                self._pop(at)
                break
            if tag in INLINE and self.tags[self.open[at]] not in INLINE:
                break
        if tag not in INLINE:
            self.pieces.append((self.open[-1], ""))

    def handle_data(self, data: str) -> None:
        if self.headed and data.strip():
            self._begin_body()
        if not self.hidden:
            self.pieces.append((self.open[-1], data))

    def _begin_body(self, tag: str = "") -> None:
        """End an open head and open the body, as both tags can be left out."""
        if not self.headed:
            return
        outer = self.tags[self.open[-1]] in ("html", "head")
        if outer or tag == "body":
            self.headed = False
            head = next((at for at, i in enumerate(self.open) if self.tags[i] == "head"), None)
            if head is not None:
                self._pop(head)
            if tag != "body":
                self.handle_starttag("body", [])

    def _end_implied(self, tags: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            open_tag = self.tags[self.open[at]]
            if open_tag in tags:
                self._pop(at)
                return
            if open_tag in SCOPE or open_tag == "div":
                return

    def _pop(self, at: int) -> None:
        self.hidden -= sum(self.tags[i] in HIDDEN for i in self.open[at:])
        del self.open[at:]

    def features(self) -> np.ndarray:
        """One row of numbers for each element."""
        n = len(self.tags)
        parent = np.array(self.parents)
        chars, links, stops, own = (np.zeros(n) for _ in range(4))
        for at, text in self.pieces:
            if text:
                size = len(text) - text.count(" ")
                own[at] += size
                stops[at] += text.count(".") + text.count(",")
        chars += own
        tag = np.array(self.tags)
        is_link = tag == "a"
        links[is_link] = own[is_link]
        below, paragraphs, items = np.ones(n), (tag == "p") * 1.0, (tag == "li") * 1.0
        depth, place, children = np.zeros(n), np.zeros(n), np.zeros(n)
        roles = np.array(self.roles)
        outer = roles.copy()
        kind = np.array([1 << TAGS.index(t) if t in TAGS else 0 for t in self.tags])
        outer_kind = kind.copy()
        for i in range(1, n):
            p = parent[i]
            depth[i] = depth[p] + 1
            place[i] = children[p]
            children[p] += 1
            outer[i] |= outer[p]
            outer_kind[i] |= outer_kind[p]
        for i in range(n - 1, 0, -1):
            p = parent[i]
            for total in (chars, links, stops, below, paragraphs, items):
                total[p] += total[i]
        siblings = children[parent]
        numbers = [
            depth, place / np.maximum(siblings, 1), siblings, children, np.log1p(chars), np.log1p(own),
            chars / below, links / np.maximum(chars, 1), stops / np.maximum(chars, 1),
            chars / np.maximum(chars[parent], 1), chars / max(chars[0], 1), paragraphs, items,
        ]
        flags = [roles >> i & 1 for i in range(len(ROLES))] + [outer >> i & 1 for i in range(len(ROLES))]
        flags += [kind >> i & 1 for i in range(len(TAGS))] + [outer_kind >> i & 1 for i in range(len(TAGS))]
        return np.column_stack([*numbers, *flags]).astype(np.float32)

    def text(self, likely: np.ndarray) -> str:
        """The page's text, given how likely each element belongs to it.

        Each element is before, inside or after the text.  From parent to child
        the state may only move forward, and the states chosen make the
        likelihoods' product largest.
        """
        n = len(self.tags)
        p = np.clip(likely, 1e-4, 1 - 1e-4)
        inside, outside = np.log(p).tolist(), np.log(1 - p).tolist()
        gain = [[outside[i], inside[i], outside[i]] if self.tags[i] not in INLINE else [0.0] * 3 for i in range(n)]
        for i in range(n - 1, 0, -1):
            a, b, c = gain[i]
            up = gain[self.parents[i]]
            up[2] += c
            up[1] += max(b, c)
            up[0] += max(a, b)
        state = [0] * n
        for i in range(n):
            a, b, c = gain[i]
            before = state[self.parents[i]] if i else 0
            state[i] = 2 if before == 2 else (1 if b >= c else 2) if before == 1 else (1 if b > a else 0)
        blocks, line = [], []
        for at, piece in [*self.pieces, (0, "")]:
            if piece:
                if state[at] == 1:
                    line.append(piece)
            elif line:
                blocks.append(" ".join("".join(line).split()))
                line = []
        return "\n".join(b for b in blocks if b)


def example_page(seed: int) -> str:
    """A made-up page whose elements say in ``data-example`` what they are.

    The label ``text`` marks the article and ``rest`` everything that is not
    part of it; an element without a label is what its parent is.
    """
    rng = random.Random(seed)
    pick = rng.choice

    def words(low: int, high: int) -> str:
        made = ["".join(pick("bdfglmnprst") + pick("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
        return " ".join(w + ("," if rng.random() < 0.08 else "." if rng.random() < 0.08 else "") for w in made) + "."

    def named(role: str, tags: str, inner: str, label: str = "rest", plain: float = 0.1) -> str:
        tag = pick(tags.split())
        word = pick(ROLE_WORDS[role].split())
        name = "" if rng.random() < plain or tag in ("nav", "footer", "aside", "article", "main", "form") and rng.random() < 0.5 else (
            f' {pick(("class", "id"))}="{pick(("", "site-", "page-", "block ", "c-"))}{word}{pick(("", "-box", "-inner", " wide"))}"'
        )
        return f'<{tag}{name} data-example="{label}">{inner}</{tag}>'

    def links(low: int, high: int) -> str:
        items = [f'<a href="#">{words(1, 3)[:-1]}</a>' for _ in range(rng.randint(low, high))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.7 else " | ".join(items)

    def line(low: int, high: int) -> str:
        """Words of an article, some with links among them, a few that are links alone."""
        kind = rng.random()
        if kind < 0.06:
            return f'<a href="#">{words(low, 12)[:-1]}</a>'
        if kind < 0.3:
            return f'{words(low, high)[:-1]} <a href="#">{words(1, 6)[:-1]}</a> {words(1, 12)}'
        return ("<b>" if kind < 0.45 else "") + words(low, high)

    def paragraphs(low: int, high: int) -> str:
        return "".join(
            f"<p>{line(3, 90)}" + ("</p>" if rng.random() < 0.9 else "") for _ in range(rng.randint(low, high))
        )

    def named_paragraph() -> str:
        """A paragraph of an article whose class also has a word of another role."""
        other = pick(ROLE_WORDS[pick(ROLES)].split())
        return f'<p class="{pick(ROLE_WORDS["text"].split())}{pick("-_ ")}{other}">{line(5, 60)}</p>'

    def extra() -> str:
        return pick((
            lambda: named("advert", "div aside section p", words(3, 40), plain=0),
            lambda: named("share", "div ul", links(2, 5), plain=0),
            lambda: named("notice", "div section p", words(5, 40) + pick(("", "<button>ok</button>")), plain=0),
            lambda: named("side", "aside div section", "<h3>" + words(1, 3) + "</h3>" + pick((links(2, 8), paragraphs(1, 3))), plain=0),
            lambda: named("form", "form form div", "<label>" + words(1, 4) + '</label><input name="q">' + words(1, 12), plain=0),
            lambda: named("comment", "div section ol", "<h3>" + words(1, 3) + "</h3>" + "".join(named("comment", "div li article", paragraphs(1, 2), plain=0.3) for _ in range(rng.randint(1, 5))), plain=0),
        ))()

    parts = [f"<h1>{words(2, 12)[:-1]}</h1>" if rng.random() < 0.8 else f"<header><h1>{words(2, 9)[:-1]}</h1><p>{words(2, 6)}</p></header>"]
    for _ in range(rng.randint(1, 5)):
        parts.append(paragraphs(1, 4))
        kind = rng.random()
        if kind < 0.08:
            parts.append("<ul>" + "".join(f"<li>{words(3, 25)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
        elif kind < 0.2:
            parts.append("<ul>" + "".join(f'<li><a href="#">{words(2, 15)[:-1]}</a></li>' for _ in range(rng.randint(1, 5))) + "</ul>")
        elif kind < 0.3:
            parts.append(f"<h2>{words(1, 7)}</h2><blockquote>{words(8, 50)}</blockquote>")
        elif kind < 0.36:
            parts.append("<table>" + "".join(f"<tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr>" for _ in range(3)) + "</table>")
        elif kind < 0.41:
            parts.append(f'<figure><img src="x"><figcaption>{words(3, 20)[:-1]}</figcaption></figure>')
        elif kind < 0.46:
            parts.append(named_paragraph())
        elif kind < 0.62:
            parts.append(extra())
    if rng.random() < 0.25:
        # An article without an element of its own: its parts stand beside the rest of the page.
        own = re.compile("<(?=(?:h1|h2|header|p|ul|blockquote|table|figure)[ >])([a-z0-9]+)")
        article = "".join(p if "data-example" in p else own.sub(r'<\1 data-example="text"', p) for p in parts)
    else:
        if rng.random() < 0.3:
            parts = [f"<div>{''.join(parts)}</div>"]
        article = named("text", "article article main div section", "".join(parts), "text", plain=0.15)
    top = [named("menu", "nav nav div ul", links(3, 12))]
    if rng.random() < 0.5:
        top.insert(rng.randint(0, 1), named("frame", "header div", words(1, 6) + pick(("", links(2, 5)))))
    around = [extra() for _ in range(rng.randint(0, 3))]
    cut = rng.randint(0, len(around))
    end = [named("frame", "footer footer div", pick(("&copy; ", "")) + words(2, 25) + pick(("", links(2, 6))))]
    middle = "".join([*around[:cut], article, *around[cut:]])
    if rng.random() < 0.4:
        middle = f'<div{pick(("", " class=wrapper", " id=page"))}>{middle}</div>'
    return f'<html><head><title>x</title></head><body data-example="rest">{"".join(top)}{middle}{"".join(end)}</body></html>'


def example_rows(pages: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels (1 for text) of all elements of made-up pages."""
    rows, labels = [], []
    for seed in range(pages):
        page = Page(example_page(seed))
        label = [0] * len(page.tags)
        for i in range(1, len(label)):
            own = page.labels[i]
            label[i] = label[page.parents[i]] if own is None else int(own == "text")
        judged = np.array([tag not in INLINE for tag in page.tags])
        rows.append(page.features()[judged])
        labels.append(np.array(label)[judged])
    return np.vstack(rows), np.concatenate(labels)


class Trees:
    """Boosted trees as arrays, so that tasks can apply them to many rows at once."""

    def __init__(self, model) -> None:
        self.trees = []
        for tree, weight in zip(model.trees, model.treeWeights, strict=True):
            nodes: list[list] = []
            self._add(tree._call_java("rootNode"), nodes)
            feature, threshold, left, right, value = (np.array(c) for c in zip(*nodes, strict=True))
            self.trees.append((feature, threshold, left, right, value * weight, tree.depth))

    def _add(self, node, nodes: list[list]) -> int:
        at = len(nodes)
        nodes.append([0, np.inf, at, at, float(node.prediction())])
        if node.subtreeDepth() > 0:
            split = node.split()
            nodes[at][:2] = [split.featureIndex(), split.threshold()]
            nodes[at][2] = self._add(node.leftChild(), nodes)
            nodes[at][3] = self._add(node.rightChild(), nodes)
        return at

    def likely(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, threshold, left, right, value, depth in self.trees:
            at = np.zeros(len(x), np.int64)
            for _ in range(depth):
                at = np.where(x[rows, feature[at]] <= threshold[at], left[at], right[at])
            total += value[at]
        return 1 / (1 + np.exp(-2 * total))


def train(spark: SparkSession, pages: int = 1500, rounds: int = 30) -> Trees:
    """Learn to tell text from the rest on ``pages`` made-up pages."""
    x, y = example_rows(pages)
    rows = spark.createDataFrame(
        list(zip(x.astype(float).tolist(), y.astype(float).tolist(), strict=True)),
        "x array<double>, label double",
    ).select(array_to_vector("x").alias("features"), "label")
    learner = GBTClassifier(maxIter=rounds, maxDepth=4, stepSize=0.3, seed=1)
    return Trees(learner.fit(rows.coalesce(1).cache()))


def with_main_text(
    pages: DataFrame, trees: Trees, html: str = "html", keep: list[str] | None = None
) -> DataFrame:
    """Append ``text``, the main text of each page.

    Blocks follow in page order, one to a line, with white space inside them
    reduced to single spaces and character references decoded.  A page without
    an article, an empty one and null give an empty text.
    """

    def extract(data: bytes) -> tuple[str]:
        page = Page(data.decode("utf-8", "replace"))
        judged = [i for i, tag in enumerate(page.tags) if tag not in INLINE]
        likely = np.full(len(page.tags), 0.5)
        likely[judged] = trees.likely(page.features()[judged])
        return (page.text(likely),)

    return with_text_values(pages, html, "text string", lambda: extract, keep)
