"""The main text of web pages by composite text density.

Every block element of a page gets a density: its characters per tag, raised where few
of them are links. A node's density sum adds up its children, so the element that holds
the article's paragraphs stands out against any single dense block. Blocks with few links
beside it belong to the article as far as the element that also holds its heading; further
out, a block must be as dense as the thinnest element on the way to the body.

Elements that name themselves as menus, adverts, comments and the like count for little in
that choice and are left out, unless the article turns out to stand inside them. Within the
article, a name only counts as a whole and on an element that is thin or full of links.

Defined results: a null or empty page, or one with text only in menus, footers and the
like, gives an empty text. Unclosed and stray tags are tolerated. Repeated rows are each extracted,
and other columns are ignored.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.words import slices

#: Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements without readable article text.
SKIPPED = frozenset("aside button canvas datalist dialog footer head iframe menu nav noscript object select svg template".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements left out unless they hold the article, as a form around a whole page does.
FORMS = frozenset(("form", "fieldset"))
#: Words in a class, id or role that say an element is not part of the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo promotion recommended related replies search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Elements that an opening tag closes first, when they are open in the same container.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}

HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: How an element is marked as no part of the article, and what its text then counts in the choice.
PLAIN, PART_NAMED, NAMED, FORM = range(4)
WEIGHTS = (1.0, 0.1, 0.01, 0.01)

#: A quote opens a value only right after an equals sign; anywhere else it is an ordinary character.
_TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|))*+)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)


class Block:
    """A block element: its text and child blocks in page order, and what its density needs."""

    __slots__ = ("tag", "parent", "content", "skipped", "mark", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Block | None, skipped: bool = False, mark: int = PLAIN):
        self.tag, self.parent, self.skipped, self.mark = tag, parent, skipped, mark
        self.content: list[str | Block] = []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.density = self.total = 0.0


def is_unread(tag: str, attributes: str) -> bool:
    """Whether an element is never article text: by its tag, or because it is hidden."""
    return tag in SKIPPED or tag not in ("article", "main", "body", "html") and bool(_HIDDEN.search(attributes))


def mark_of(tag: str, attributes: str) -> int:
    """How an element's tag or names speak against it. Headings often have ids made from their text."""
    if tag in FORMS:
        return FORM
    if tag in HEADINGS or tag in ("article", "main", "body", "html"):
        return PLAIN
    tokens = {token for value in _NAMES.findall(attributes) for token in value.lower().strip("\"'").split()}
    if tokens & (ASIDE_WORDS - {"header"}):
        return NAMED
    parts = {part for token in tokens for part in re.split(r"[^a-z]+", token)} - {"header"}
    return PART_NAMED if tag == "header" or "header" in tokens or parts & ASIDE_WORDS else PLAIN


def _upwards(block: Block | None) -> Iterator[Block]:
    while block is not None:
        yield block
        block = block.parent


def parse(page: str) -> list[Block]:
    """The page's blocks, parents first. Inline elements leave only their text and their part in the counts."""
    root = block = Block("html", None)
    blocks = [root]
    links, muted, at = 0, [], 0
    last = page.rfind(">") + 1
    page = page[:last] + page[last:].partition("<!--")[0]
    while at < len(page):
        found = _TAG.search(page, at, last) if at < last else None
        text = html.unescape(page[at:found.start() if found else len(page)])
        if text and not muted:
            block.content.append(text)
            count = len(text) - text.count(" ")
            block.chars += count
            block.link_chars += count if links else 0
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in BLOCKS:
            if tag in VOID or tag in ("td", "th"):
                block.content.append(" " if tag in ("br", "td", "th") and not muted else "")
            elif closing:
                if tag in muted:
                    del muted[len(muted) - 1 - muted[::-1].index(tag):]
                links = max(0, links - 1) if tag == "a" else links
                continue
            elif muted or is_unread(tag, attributes):
                muted.append(tag)
            elif tag == "a":
                links, block.link_tags = links + 1, block.link_tags + 1
            block.tags += not closing
        elif closing:
            if (own := next((above for above in _upwards(block) if above.tag == tag and above.parent), None)):
                block, links, muted = own.parent, 0, []
        else:
            muted, links = [], 0
            closed = CLOSED_BY.get(tag, {"p"})
            if block.tag in closed or block.tag == "p":
                block = block.parent or block
            block.content.append(child := Block(tag, block, is_unread(tag, attributes), mark_of(tag, attributes)))
            blocks.append(child)
            if tag not in VOID:
                block = child
    return blocks


def _measure(blocks: list[Block]) -> None:
    """Composite densities and their sums, children before parents."""
    own = {id(block): block.chars for block in blocks}
    for block in reversed(blocks):
        if block.parent and not block.skipped and not block.mark:
            for name in ("chars", "tags", "link_chars", "link_tags"):
                setattr(block.parent, name, getattr(block.parent, name) + getattr(block, name))
    whole = blocks[0]
    linked = whole.link_chars / max(whole.chars, 1)

    def density(chars: int, tags: int, link_chars: int, link_tags: int) -> float:
        if not chars:
            return 0.0
        base = math.log(chars / max(chars - link_chars, 1) * link_chars + linked * chars + math.e)
        return chars / tags * max(0.0, math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1))) / max(math.log(base), 1.0)

    for block in reversed(blocks):
        if not block.skipped:
            block.density = density(block.chars, block.tags, block.link_chars, block.link_tags)
            block.total += density(own[id(block)], 1, 0, 0) if any(isinstance(part, Block) for part in block.content) else block.density
            if block.parent and not block.mark:
                block.parent.total += block.density


def _densest(root: Block) -> Block:
    """The block with the largest density sum, each mark on the way to it weighed in."""
    best, most, waiting = root, -1.0, [(root, 1.0)]
    while waiting:
        block, weight = waiting.pop()
        if not block.skipped:
            weight *= WEIGHTS[block.mark]
            if block.total * weight > most:
                best, most = block, block.total * weight
            waiting += [(part, weight) for part in block.content if isinstance(part, Block)]
    return best


def main_blocks(blocks: list[Block]) -> tuple[set[int], set[int], set[int]]:
    """The ids of the subtrees that hold the article, of the blocks around them whose own text belongs to it, and of those left out."""
    counts = [(block.chars, block.tags, block.link_chars, block.link_tags) for block in blocks]
    while True:
        _measure(blocks)
        best = _densest(blocks[0])
        around = [block for block in _upwards(best) if block.mark]
        if not around:
            break
        # The article stands inside marked elements, so their names speak of something else.
        for block in around:
            block.mark = PLAIN
        for block, (block.chars, block.tags, block.link_chars, block.link_tags) in zip(blocks, counts):
            block.density = block.total = 0.0
    home = next((block for block in reversed(list(_upwards(best))) if block.tag in ("article", "main")), best)
    within, left_out = {id(home)}, set()
    for block in blocks:
        if block.parent and id(block.parent) in within:
            within.add(id(block))
        thin = block.density < home.density or 2 * block.link_chars > block.chars
        if block.skipped or block.mark == FORM or block.mark and (id(block) not in within or block.mark == NAMED and thin):
            left_out.add(id(block))
    kept, inner = {id(best)}, best
    bar = min(block.density for block in _upwards(best))
    # Thin blocks belong to the article only where its tag or its heading vouches for them.
    titled: set[int] = set()
    for block in reversed(blocks):
        if block.parent and (id(block) in titled or block.tag in HEADINGS and block.chars) and id(block) not in left_out:
            titled.add(id(block.parent))
    frame = home if home is not best else next((block for block in _upwards(best) if id(block) in titled), best)
    framed = {id(block) for block in _upwards(best.parent)} - {id(block) for block in _upwards(frame.parent)}
    loose = {id(block) for block, (chars, _, link_chars, _) in zip(blocks, counts) if id(block) in framed and 3 * link_chars <= chars}
    for above in _upwards(best.parent):
        for part in above.content:
            if isinstance(part, Block) and part is not inner and (
                part.tag in HEADINGS or id(above) in framed and 3 * part.link_chars <= part.chars or part.density >= bar > 0
            ):
                kept.add(id(part))
        inner = above
    return kept, loose, left_out


def main_text(page: str | None) -> str:
    """The article's blocks, white space evened out, with an empty line between them."""
    blocks = parse(page or "")
    kept, loose, left_out = main_blocks(blocks)
    texts: list[str] = []
    waiting: list[tuple[str | Block | None, bool]] = [(blocks[0], False)]
    current: list[str] = []
    while waiting:
        part, inside = waiting.pop()
        if isinstance(part, str):
            if inside:
                current.append(part)
            continue
        texts.append(" ".join("".join(current).split()))
        current = []
        if part is not None and id(part) not in left_out:
            inside = inside or id(part) in kept
            waiting.append((None, inside))
            waiting += [(child, inside or id(part) in loose and isinstance(child, str)) for child in reversed(part.content)]
    return "\n\n".join(filter(None, texts))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every row of ``pages`` (page_id, url, html)."""
    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url").cast(pa.string()), pa.array(texts, pa.string())], schema=kind)

    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("bigint"))
