"""Pages as small trees of blocks, and how the trees of one site fit together."""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

# A comment, a tag with its attributes, or a declaration.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button canvas caption center dd details dialog dir div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main map menu nav noscript object ol option p pre search section select"
    " summary svg table tbody td template tfoot th thead tr ul video audio".split()
)
# Elements whose content is no markup.
RAW_ENDS = {t: re.compile(rf"</{t}\b[^>]*>", re.I) for t in "script style textarea title xmp".split()}
# Elements told apart by their class and place; others of one kind side by side are one slot,
# and so are those with one class after the first few.
TWINS = 8
NAMED = frozenset("article aside div dl footer form header main nav ol section table ul".split())
# An element on the left ends an open one on the right, up to the nearest list or table.
ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "option": {"option"}}
HOLDERS = frozenset("ul ol menu dl table select".split())
# Blocks nested deeper than this belong to their ancestor at this depth, unless they are beside the article.
DEEPEST = 60

# Elements and roles that are never part of an article.
ASIDE_TAGS = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object search select svg template".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words of class names and ids of such parts; a name counts if its other words only tell place or shape.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts alert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus discussion"
    " footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices outbrain pager pagination popup promo promotion"
    " recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe subscription taboola"
    " teaser teasers toolbar widget widgets".split()
)
PLAIN_WORDS = frozenset(
    "area article bar block bottom box button buttons container content entry form global group inner item items left level link links list"
    " main message outer page panel post posts primary reader right row secondary section site slot sticky text thread top unit user wrap"
    " wrapper".split()
)


@dataclass(eq=False)
class Node:
    """A block element, or several alike side by side."""

    label: str
    children: list[Node] = field(default_factory=list)
    number: int = 0

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]

    def marked(self, sign: str) -> bool:
        return self.label[len(self.tag) :].startswith(" " + sign)

    def dump(self) -> list:
        return [self.label, [c.dump() for c in self.children]]


@dataclass
class Page:
    """The tree of a page and its texts in order, each with its node, white space
    within made one space, and the characters of it inside links."""

    root: Node
    blocks: list[tuple[Node, str, int]]
    parents: dict[Node, Node | None]


def words_of(name: str) -> list[str]:
    return re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())


@lru_cache(1 << 14)
def label_of(tag: str, attributes: str) -> str:
    """``tag``, then ``!`` for a part beside the article, ``^`` for a header or
    ``=`` for the article itself, then the words of its class and id without numbers."""
    if not attributes.strip():
        return tag + (" !" if tag in ASIDE_TAGS else " ^" if tag == "header" else " =" if tag == "article" else "")
    found = {k.lower(): next((v for v in values if v), "") for k, *values in ATTRIBUTE.findall(attributes)}
    names = [words_of(n) for n in f"{found.get('class', '')} {found.get('id', '')}".split()]
    beside = (
        tag in ASIDE_TAGS
        or found.get("role", "").lower() in ASIDE_ROLES
        or "hidden" in found
        or re.search(r"display\s*:\s*none", found.get("style", "").lower()) is not None
        or any(set(n) & ASIDE_WORDS and set(n) <= ASIDE_WORDS | PLAIN_WORDS for n in names)
    )
    header = tag == "header" or any("header" in n and set(n) <= PLAIN_WORDS | {"header"} for n in names)
    article = tag == "article" or found.get("role", "").lower() in ("main", "article") or "articlebody" in found.get("itemprop", "").lower()
    mark = " !" if beside and tag not in ("html", "body", "main") else " =" if article else " ^" if header else ""
    return " ".join([tag + mark, *(sorted({w for n in names for w in n}) if tag in NAMED else [])])


def parse(source: str) -> Page:
    """Read a page, whole or broken.  Open paragraphs, list items and cells end
    where a browser would end them; inline elements leave no trace."""
    root = Node("page")
    stack: list[tuple[str, Node]] = [("page", root)]
    blocks, parents, known, twins = [], {root: None}, {}, Counter()
    pieces: list[str] = []
    depth_in_link, linked = 0, 0
    at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((stack[-1][1], text, linked))
        pieces.clear()
        linked = 0

    def close(tags: set[str] | frozenset[str], holders: frozenset[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                del stack[i:]
                return
            if stack[i][0] in holders:
                return

    while at < len(source):
        found = TAG.search(source, at)
        text = source[at : found.start() if found else len(source)]
        if text:
            text = html.unescape(text)
            pieces.append(text)
            linked += len(text) if depth_in_link else 0
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag, ends = found[2].lower(), bool(found[1])
        if tag in RAW_ENDS:
            if not ends:
                end = RAW_ENDS[tag].search(source, at)
                at = end.end() if end else len(source)
        elif tag == "a":
            depth_in_link = 0 if ends else 1
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            flush()
            if ends:
                close({tag})
                continue
            close({"p"}, BLOCKS - {"p"})
            if tag in ENDS:
                for _ in ENDS[tag]:
                    close(ENDS[tag], HOLDERS)
            if tag == "hr":
                continue
            parent, label = stack[-1][1], label_of(tag, found[3])
            if parent.marked("!") or (len(stack) > DEEPEST and not label.startswith(tag + " !")):
                stack.append((tag, parent))
                continue
            twins[parent, label] += tag in NAMED
            key = parent, label, min(twins[parent, label], TWINS)
            node = known.get(key)
            if node is None:
                node = known[key] = Node(label, number=len(known) + 1)
                parent.children.append(node)
                parents[node] = parent
            stack.append((tag, node))
    flush()
    return Page(root, blocks, parents)


def write_tree(root: Node) -> str:
    return json.dumps(root.dump(), separators=(",", ":"))


def read_tree(text: str) -> Node:
    """A tree with its nodes numbered from the root down."""
    count = 0

    def build(dumped: list) -> Node:
        nonlocal count
        node = Node(dumped[0], number=count)
        count += 1
        node.children = [build(c) for c in dumped[1]]
        return node

    return build(json.loads(text))


def align(one: Node, other: Node) -> list[tuple[Node, Node]]:
    """Pairs of matching nodes by simple tree matching: equal tags match, parents
    before children and in order, so that as many nodes as possible have a
    partner.  Equal labels are preferred."""
    memo: dict[tuple[Node, Node], tuple[float, list]] = {}

    def score(a: Node, b: Node) -> float:
        if a.tag != b.tag:
            return 0
        if (a, b) not in memo:
            best = [[0.0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
            for i, x in enumerate(a.children):
                for j, y in enumerate(b.children):
                    best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + score(x, y))
            memo[a, b] = 1 + (a.label == b.label) / 2 + best[-1][-1], best
        return memo[a, b][0]

    pairs, open_ = [], [(one, other)] if score(one, other) else []
    while open_:
        a, b = open_.pop()
        pairs.append((a, b))
        best, i, j = memo[a, b][1], len(a.children), len(b.children)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                open_.append((a.children[i], b.children[j]))
    return pairs


def merge(wrapper: Node, page: Node) -> None:
    """Add to ``wrapper`` what ``page`` has beside it, next to the matching siblings."""
    partner = {b: a for a, b in align(wrapper, page)}
    for b, a in list(partner.items()):
        place = 0
        for child in b.children:
            if child in partner:
                place = a.children.index(partner[child]) + 1
            else:
                a.children.insert(place, child)
                place += 1


def article_blocks(page: Page) -> tuple[list[tuple[Node, str, int]], bool]:
    """The blocks that are not in a part beside the article, and whether the page
    marks its main part.  If so, they are only those in it; a header within it belongs to it."""
    place: dict[Node, int] = {}

    def standing(node: Node) -> int:
        """0 beside the article, 1 anywhere, 2 in the main part, 3 in the article."""
        if node not in place:
            parent = page.parents[node]
            above = standing(parent) if parent else 1
            inside = 3 if node.marked("=") else 2 if node.tag == "main" else 1
            beside = node.marked("!") or (node.marked("^") and above < 2)
            place[node] = 0 if beside or not above else max(above, inside)
        return place[node]

    level = max((standing(node) for node, _, _ in page.blocks), default=1)
    return [b for b in page.blocks if standing(b[0]) == level and level], level > 1
