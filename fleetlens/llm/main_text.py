"""The main text of web pages, by scoring the tree of their blocks.

Every paragraph passes points for its length and commas to its parent and half of them
to its grandparent, less the share of its text that is links.  The container with the
most points is the article; siblings of it that score well, or read like a paragraph,
belong to it.  Menus, notices, comments and the like are left out by their tags or by
their class, id and role, unless such a name stands on what holds the article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a "<" may begin.  A quote opens a value only after "="; elsewhere it is a character like any other.
_TOKEN = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*))")
_ATTRIBUTES = re.compile(r"(?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+(?=>)")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
# Elements whose content is not markup, and elements that never belong to an article.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp", "noembed"}
_DROPPED = {"nav", "header", "footer", "aside", "form", "button", "select", "svg", "canvas", "object",
            "dialog", "menu", "head"} | _RAW
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset",
           "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "html", "li", "main", "ol", "p", "pre",
           "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | _DROPPED
_ENDS_P = _BLOCKS - {"html", "body", "button", "select", "svg", "canvas", "object"} - _RAW
_ROWS, _CELLS = {"tbody", "thead", "tfoot"}, {"td", "th"}
_TABLE = {"table", "tr"} | _ROWS | _CELLS
# Open elements that a start tag ends although their own end tag is missing, and where the search for them stops.
_ITEMS = ({"li"}, _BLOCKS - {"address", "div", "p", "li"})
_TERMS = ({"dt", "dd"}, _BLOCKS - {"address", "div", "p", "dt", "dd"})
_ENDS = {"li": _ITEMS, "dt": _TERMS, "dd": _TERMS} | dict.fromkeys(_CELLS, (_CELLS, {"table"})) | {
    "tr": (_CELLS | {"tr"}, {"table"})} | dict.fromkeys(_ROWS, (_TABLE - {"table"}, {"table"}))
# For each such search, the tags that it looks for or stops at.
_MARKS = {"li": set.union(*_ITEMS), "dd": set.union(*_TERMS), "table": _TABLE, "block": _BLOCKS, "cell": _CELLS}
_MARK_OF = {"li": "li", "dt": "dd", "dd": "dd"} | dict.fromkeys(_TABLE, "table")
_MARKS_AT = {tag: [mark for mark, tags in _MARKS.items() if tag in tags] for tag in _BLOCKS}
# Whole names, perhaps with a place before them (site-header) or a part after them (menu-item).  Names that
# tell of a layout or a state (has-sidebar, nav-open) don't match.
_NAME = (r"(?:^|\s)(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|mobile|post|article|entry|blog|"
         r"user|reader|google|email)[_-]+)?(?:%s)(?:[_-]+(?!(?:\S*[_-])?(?:open|opened|closed|collapsed|expanded|active|"
         r"inactive|visible|fixed|sticky|enabled|disabled|on|off|none)(?:\s|$))\S*)?(?=\s|$)")
_UNWANTED = re.compile(_NAME % (
    r"banner|promo(?:tion)?|sidebar|side|menu|nav(?:bar|igation)?|"
    r"breadcrumbs?|header|masthead|footer|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|share|sharing|"
    r"social|related|recommended|widget|toolbar|pagination|pager|contentinfo|complementary|search"), re.I)
# What readers, advertisers or the law add: never the article, even where it is longer.
_ADDED = re.compile(_NAME % (
    r"ads?|adverts?|advertisement|adsense|sponsor(?:ed)?|comments?|disqus|replies|respond|cookies?|consent|gdpr"), re.I)


class _Block:
    __slots__ = ("tag", "parent", "parts", "score", "links", "size", "inline", "doubt", "points", "depth", "near")

    def __init__(self, tag: str, parent: _Block | None):
        self.tag, self.parent = tag, parent
        self.parts: list[str | _Block] = []       # text and blocks in page order
        self.score, self.links, self.size, self.points = 0.0, 0, 0, 0.0
        self.doubt: re.Pattern | None = None      # by which name the block may be dropped
        # Inline tags that are blocks here, as one of them is dropped and needs its own end tag.
        self.inline: frozenset[str] = parent.inline if parent else frozenset()
        if parent and tag not in _BLOCKS:
            self.inline |= {tag}
        self.depth = parent.depth + 1 if parent else 0
        # The closest open block for each kind of search, so that none climbs a deep page step by step.
        self.near: dict[str, _Block] = parent.near if parent else {}
        if parent and (marks := _MARKS_AT.get(tag)):
            self.near = self.near | dict.fromkeys(marks, self)


def _parent_for(node: _Block, tag: str) -> _Block:
    """The open block that a new one belongs to, after the ends that its start tag implies."""
    if tag in _ENDS_P:
        up = node.near.get("block")
        if up and up.tag == "p":
            node = up.parent
    if node.tag == "head":
        node = node.parent
    if tag in _ENDS:
        while (up := node.near.get(_MARK_OF[tag])) and up.tag in _ENDS[tag][0]:
            node = up.parent
    return node


def _tree(page: str) -> _Block:
    """Blocks of a page without dropped tags; inline tags vanish into their block's text.

    A dropped element is read like any other, so it ends where a browser ends it, but its
    parent does not list it.
    """
    root = node = _Block("root", None)
    opened: dict[str, list[_Block]] = defaultdict(list)      # open blocks by tag, the innermost last
    at, start, link, quoted = 0, 0, False, True
    while start < len(page):
        token = _TOKEN.search(page, start)
        text, start = page[at:token.start() if token else len(page)], token.end() if token else len(page)
        if text:
            text = html.unescape(text)
            node.parts.append(text)
            if link:
                node.links += len(text.strip())
        if not token:
            break
        comment, declaration, close, tag = token.groups()
        if comment:
            end = page.find("-->", start - 2)
            at = start = end + 3 if end >= 0 else len(page)
            continue
        # After a value whose quote never closes, quotes no longer count: each text is read once or twice.
        match = _ATTRIBUTES.match(page, start) if quoted and tag else None
        quoted = quoted and bool(match or declaration)
        end = match.end() if match else page.find(">", start)
        if end < 0:                                          # a tag that the page's end cuts off
            break
        rest, at = page[start:end], end + 1
        start = at
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            link = not close
        elif tag == "br" or tag == "hr":
            node.parts.append(" ")
        if close:
            ended, cell = opened[tag][-1] if opened.get(tag) else None, node.near.get("cell")
            if ended and (tag in _TABLE or not cell or ended.depth > cell.depth):
                node, link = _leave(node, ended.parent, opened), False
            continue
        if tag in _VOID:
            continue
        named = " ".join(filter(None, (x for m in _NAMED.findall(rest) for x in m))) if rest else ""
        if tag in _RAW:
            at = start = _after(page, tag, at)
            continue
        dropped, doubt = tag in _DROPPED, None
        if not dropped and tag not in ("html", "body", "article", "main"):
            dropped = bool(rest and _HIDDEN.search(rest))
            doubt = next((x for x in (_ADDED, _UNWANTED) if named and x.search(named)), None)
        if (dropped or doubt) and rest.endswith("/"):
            continue
        if dropped or doubt or tag in _BLOCKS or tag in node.inline:
            node = _leave(node, _parent_for(node, tag), opened)
            child = _Block(tag, node)
            opened[tag].append(child)
            child.doubt = doubt
            if not dropped:
                node.parts.append(child)
            node, link = child, link and tag not in _BLOCKS
    return root


def _leave(node: _Block, to: _Block, opened: dict[str, list[_Block]]) -> _Block:
    """Close the open blocks from ``node`` up to its ancestor ``to``."""
    while node is not to:
        opened[node.tag].pop()
        node = node.parent
    return to


def _after(page: str, tag: str, at: int) -> int:
    """Where a raw element that opens before ``at`` ends."""
    end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
    return end.end() if end else len(page)


def _walk(node: _Block) -> Iterator[_Block]:
    waiting = [node]
    while waiting:
        node = waiting.pop()
        yield node
        waiting += [p for p in reversed(node.parts) if isinstance(p, _Block)]


def _text(node: _Block) -> str:
    parts, waiting = [], [iter([node])]
    while waiting:
        part = next(waiting[-1], None)
        if part is None:
            waiting.pop()
            parts.append(" ")
        elif isinstance(part, str):
            parts.append(part)
        else:
            parts.append(" ")
            waiting.append(iter(part.parts))
    return " ".join("".join(parts).split())


def _drop_by_name(root: _Block, blocks: list[_Block]) -> None:
    """Take out blocks with an unwanted name, but none that holds the article.

    That is one around a main element, around an article that is not part of another one
    (as comments and related stories are), or, where no article or main element stands
    outside such blocks, with most of the page's points.
    """
    total, mains, articles, inside, doubtful = dict.fromkeys(blocks, 0.0), set(), set(), set(), set()
    for node in blocks:
        if node.parent and (node.parent.tag == "article" or node.parent in inside):
            inside.add(node)
        if node.doubt or node.parent in doubtful:
            doubtful.add(node)
    for node in reversed(blocks):
        # Comments and the like don't count for what is around them.
        total[node] += node.points
        if node.parent:
            total[node.parent] += 0 if node.doubt is _ADDED else total[node]
            if node.tag == "main" or node in mains:
                mains.add(node.parent)
            if node.tag == "article" or node in articles:
                articles.add(node.parent)
    marked = any(node.tag in ("article", "main") and total[node] and node not in doubtful for node in blocks)
    out = {node for node in blocks if node.doubt and node not in mains and (node.doubt is _ADDED or not (
        node in articles and node not in inside or not marked and 2 * total[node] > total[root]))}
    for parent in {node.parent for node in out}:
        parent.parts = [p for p in parent.parts if isinstance(p, str) or p not in out]


def main_text(page: str | None) -> str:
    """The article of one page; empty if it has none."""
    root = _tree(page or "")
    blocks = list(_walk(root))
    for node in blocks:
        own = " ".join("".join(p for p in node.parts if isinstance(p, str)).split())
        node.size = len(own)
        if own and node.parent:
            node.points = (1 + own.count(",") + min(len(own) / 100, 3)) * (1 - min(1.0, node.links / len(own)))
    if any(node.doubt for node in blocks):
        _drop_by_name(root, blocks)
        blocks = list(_walk(root))
    for node in blocks:
        if not node.points:
            continue
        # Text that stands in a container itself counts for that container.
        target = node.parent if node.tag not in ("div", "article", "main", "section", "body") else node
        target.score += node.points
        if target.parent:
            target.parent.score += node.points / 2
    for node in reversed(blocks):                  # sizes and links of whole subtrees
        if node.parent:
            node.parent.size += node.size
            node.parent.links += node.links
    best = max(blocks, key=lambda b: b.score * (1 - b.links / max(1, b.size)))
    if not best.score:
        return _text(root) if root.size and root.links < root.size / 2 else ""
    up = best
    while up and up.tag not in ("article", "main"):
        up = up.parent
    if up:                                         # the page itself marks the article
        return _text(up)
    if not best.parent:
        return _text(best)
    kept = []
    for part in best.parent.parts:
        if isinstance(part, _Block) and part.size:
            density = part.links / part.size
            if part is best or not part.doubt and (part.score >= 0.2 * best.score and density < 0.5 or (
                    part.tag in ("p", "h1", "h2", "h3", "pre", "blockquote") and density < 0.25)):
                kept.append(_text(part))
    return " ".join(filter(None, kept))


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Per page ``page_id, url, text, n_chars``: the article's text and its length in characters.

    Character references are decoded, white space becomes single spaces, blocks follow in
    page order.  Null, empty and text-free pages give an empty text; broken markup is read
    as far as it makes sense, never refused.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
    return pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.col(source).alias("html")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
