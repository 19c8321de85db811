"""Reading html into a tree of blocks, and aligning two trees."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field

# Elements whose content is not text for readers.
_SILENT = frozenset("script style template noscript iframe svg head title select textarea object canvas math".split())
# Elements that structure a line of text; they do not end a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q "
                    "s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base col embed hr input link meta param source track".split())
# Elements that end an open one of the same group.
_SIBLINGS = {tag: group for group in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for tag in group}
_FURNITURE = frozenset("nav footer aside form button dialog menu".split())
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr login menu modal nav navbar navigation newsletter notice pagination popup promo promotion "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# An element that is also named like content may hold the article.
_CONTENT_NAMES = frozenset("article body content entry main page post story text".split())
_ARTICLE = frozenset(("article", "main"))
_NAME = re.compile(r"[a-zA-Z][^\s/>]*")
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
# Deeper elements are filed at this depth.
_DEEPEST = 100
# Pairs of children that are compared one by one; longer lists are first cut at what they share.
MOST_COMPARED = 10_000


@dataclass
class Node:
    """An element, or with ``text`` a block of text."""

    label: str
    article: bool = False
    furniture: bool = False
    # The elements around it, and itself, that are named like furniture: where each starts, and whether like content too.
    hints: tuple[tuple[int, bool], ...] = ()
    text: str = ""
    linked: int = 0
    children: list[Node] = field(default_factory=list)


def _tag_end(page: str, at: int) -> int:
    """Where the tag that starts at ``at`` ends; a ``>`` in quotes does not end it."""
    end = page.find(">", at)
    quote = min((q for q in (page.find('"', at, end), page.find("'", at, end)) if q >= 0), default=-1) if end >= 0 else -1
    while quote >= 0:
        close = page.find(page[quote], quote + 1)
        if close < 0:
            break
        if close > end:
            end = page.find(">", close)
            if end < 0:
                break
        quote = min((q for q in (page.find('"', close + 1, end), page.find("'", close + 1, end)) if q >= 0), default=-1)
    return len(page) if end < 0 else end


def _hinted(tag: str, attributes: str, inside_article: bool) -> tuple[bool, bool]:
    """Whether an element is named like furniture, which alone does not make it furniture, and whether like content too."""
    if tag in _ARTICLE or tag == "body" or "=" not in attributes:
        return False, False
    names = {w for value in _MARKS.findall(attributes) for w in _WORD.findall(value.lower())}
    return bool(names & _FURNITURE_NAMES) or "header" in names and not inside_article, bool(names & _CONTENT_NAMES)


def read_page(page: str | None) -> Node:
    """The page as a tree whose leaves are blocks of text, white space and references resolved."""
    root = Node("page")
    stack, open_tags = [root], [""]
    counts: dict[str, int] = {}
    pieces: list[str] = []
    linked, in_link = 0, False
    page = page or ""

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            here = stack[-1]
            here.children.append(Node("#", here.article, here.furniture, here.hints, text, linked))
        pieces.clear()
        linked = 0

    def close(tag: str) -> None:
        while len(stack) > 1:
            counts[open_tags[-1]] -= 1
            stack.pop()
            if open_tags.pop() == tag:
                return

    at = 0
    while at < len(page):
        tag_at = page.find("<", at)
        until = len(page) if tag_at < 0 else tag_at
        if until > at:
            text = html.unescape(page[at:until])
            pieces.append(text)
            linked += len(text.strip()) if in_link else 0
        if tag_at < 0:
            break
        if page.startswith("<!--", tag_at):
            end = page.find("-->", tag_at + 4)
            at = len(page) if end < 0 else end + 3
            continue
        closing = page.startswith("/", tag_at + 1)
        name = _NAME.match(page, tag_at + 1 + closing)
        if not name:
            if page[tag_at + 1 : tag_at + 2] in ("!", "?", "/"):
                at = _tag_end(page, tag_at) + 1
            else:  # a lone sign
                pieces.append("<")
                at = tag_at + 1
            continue
        tag = name[0].lower()
        end = _tag_end(page, name.end())
        at = end + 1
        if tag in _INLINE:
            in_link = not closing if tag == "a" else in_link
            if tag in ("br", "img"):
                pieces.append(" ")
            continue
        flush()
        if closing:
            if counts.get(tag):
                close(tag)
            continue
        if tag in _SILENT:
            shut = re.compile(rf"</{tag}\b", re.IGNORECASE).search(page, at)
            at = len(page) if not shut else _tag_end(page, shut.end()) + 1
            continue
        if tag in _VOID:
            continue
        if open_tags[-1] in _SIBLINGS.get(tag, ()) or open_tags[-1] == "p":
            close(open_tags[-1])
        here = stack[-1]
        inside = here.article or tag in _ARTICLE
        furniture = here.furniture or tag in _FURNITURE or tag == "header" and not inside
        hinted, mixed = _hinted(tag, page[name.end() : end], inside)
        hints = here.hints + ((tag_at, mixed),) if hinted else here.hints
        node = Node(tag, inside, furniture, hints)
        if len(stack) < _DEEPEST:
            here.children.append(node)
        else:  # stays open for its end tag, while its text goes to the element around it
            node = here
        stack.append(node)
        open_tags.append(tag)
        counts[tag] = counts.get(tag, 0) + 1
    flush()
    return root


def blocks(node: Node) -> list[Node]:
    """The text blocks below a node, in page order."""
    return [node] if node.label == "#" else [leaf for child in node.children for leaf in blocks(child)]


def _subtree_key(node: Node) -> int:
    return hash((node.label, node.text, *map(_subtree_key, node.children)))


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by the first place, whose second place rises too."""
    ends: list[int] = []
    tails: list[int] = []
    before: list[int] = []
    for at, (_, place) in enumerate(pairs):
        length = bisect_left(ends, place)
        before.append(tails[length - 1] if length else -1)
        ends[length : length + 1] = [place]
        tails[length : length + 1] = [at]
    run, at = [], tails[-1] if tails else -1
    while at >= 0:
        run.append(pairs[at])
        at = before[at]
    return run[::-1]


def _matched_long(here: list[Node], there: list[Node]) -> tuple[int, list[tuple[Node, Node]]]:
    """Match two long lists: subtrees that both have once are paired, and only what lies between is compared."""
    ours, theirs = [_subtree_key(c) for c in here], [_subtree_key(c) for c in there]
    once, places = Counter(ours), Counter(theirs)
    where = {key: j for j, key in enumerate(theirs) if places[key] == 1}
    size, pairs, i, j = 0, [], 0, 0
    for a, b in [*_rising([(i, where[key]) for i, key in enumerate(ours) if once[key] == 1 and key in where]), (len(here), len(there))]:
        left, right = here[i:a], there[j:b]
        if len(left) * len(right) <= MOST_COMPARED:
            found = [_matched(left, right)]
        else:  # long and without anything in common: by place
            found = [aligned(one, other) for one, other in zip(left, right)]
        if a < len(here):
            found.append(aligned(here[a], there[b]))
        size += sum(count for count, _ in found)
        pairs += [pair for _, some in found for pair in some]
        i, j = a + 1, b + 1
    return size, pairs


def _matched(here: list[Node], there: list[Node]) -> tuple[int, list[tuple[Node, Node]]]:
    """The most nodes of two lists of subtrees that pair up in order."""
    best = [[0] * (len(there) + 1) for _ in range(len(here) + 1)]
    found = {}
    for i, a in enumerate(here):
        for j, b in enumerate(there):
            size, pairs = aligned(a, b)
            paired = best[i][j] + size
            best[i + 1][j + 1] = max(paired, best[i][j + 1], best[i + 1][j])
            if size and paired == best[i + 1][j + 1]:
                found[i, j] = pairs
    pairs, i, j = [], len(here), len(there)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += found.get((i, j), [])
    return best[-1][-1], pairs


def aligned(one: Node, other: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most nodes that pair up in order, and the pairs of text blocks among them.

    Furniture is left out, as its place is known already.  Very long lists of
    children are matched in time that grows with their length.
    """
    if one.label != other.label:
        return 0, []
    if one.label == "#":
        return 1 + (one.text == other.text), [(one, other)]
    here = [c for c in one.children if not c.furniture]
    there = [c for c in other.children if not c.furniture]
    size, pairs = (_matched if len(here) * len(there) <= MOST_COMPARED else _matched_long)(here, there)
    return 1 + size, pairs
