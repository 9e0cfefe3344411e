"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass classifies
each block by its length, its share of text inside links and its share of stop
words; in languages without a stop-word list, length and links decide. In the
second, blocks too short to tell take the label of the nearest decided neighbours. Parts that a page itself marks as menus, footers, adverts,
forms or comments take no part, unless the article or most of the text lies in them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
the of and to in a is that it for on with as was be by this are at from or an not which have has had but they his her
der die das und in zu den von mit ist des sich auf für nicht ein eine im dem es auch als an werden aus er hat dass sie
le la les de des du et en un une est que qui dans pour pas sur au aux avec ce il elle plus par se ne sont ou où
el los las y del por con no para una su al lo como más pero sus fue este ha si o
il di che e è per non sono da della con si nel alla dei gli
o os as do da em não uma com para se na no mais por
het een van en dat niet te zijn op aan met voor
""".split())

#: Part number inside elements that never hold main text.
NEVER = -1

#: Tags that end a block of text.
BLOCK_TAGS = frozenset("""
address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td
tfoot th thead title tr ul
""".split())

#: Elements whose whole content is never main text.
SKIPPED_TAGS = frozenset("""
button head iframe noscript object option script select style svg template textarea title
""".split())

#: Elements that mark their content as something else than the article.
ASIDE_TAGS = frozenset("aside dialog footer form header menu nav".split())

#: Elements whose content is raw text up to their own end tag.
RAW_TAGS = frozenset("iframe noscript script style template textarea title".split())

#: Elements that have no end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements of tables; end tags inside a cell close nothing outside it.
TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())

#: Elements that the start of a tag ends, as their end tags may be left out, and those in which the search for them stops.
IMPLIED_ENDS = {
    "li": (frozenset(["li"]), frozenset("ul ol menu table".split())),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), frozenset("dl table".split()))),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), frozenset("tr table".split()))),
    "tr": (frozenset("tr td th caption".split()), frozenset(["table"])),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (frozenset("caption tbody thead tfoot tr td th".split()), frozenset(["table"]))),
    "option": (frozenset(["option"]), frozenset(["select"])),
}

#: Words in class, id or role that mark a part as something else than the article.
ASIDE_WORDS = frozenset("""
ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies copyright disqus footer form gdpr header hidden masthead menu modal nav navbar navigation
newsletter notice pager pagination popup promo promoted promotion recommended related replies reply respond share
sharing sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar widget
""".split())

#: Words that make a header one of the article, as in "entry-header".
ARTICLE_WORDS = frozenset("article content entry page post story".split())

#: Blocks below SHORT characters cannot be told by their words; above LONG, fewer stop words are enough.
SHORT, LONG = 70, 200

#: Share of linked text from which a block is no main text; shares of stop words that show main text.
LINKS, STOP_LOW, STOP_HIGH = 0.33, 0.1, 0.2

_MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    # quoted values may hold ">"; where quotes don't match up soon, the tag ends at the next one
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]{0,20000}+\"|'[^']{0,20000}+'|[^'\">]++){0,60}+(?=>|\Z)|[^>]*)(?:>|\Z)", re.S)
_MARKS = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")


def _marked(rest: str) -> bool:
    """Whether attributes mark an element as no part of the article."""
    for name, value in _MARKS.findall(rest):
        name = name.lower()
        if name == "hidden" or name == "aria-hidden" and "true" in value.lower():
            return True
        if name in ("class", "id", "role"):
            for term in value.split():
                words = {w.lower() for w in _WORDS.findall(term)}
                marks = words & ASIDE_WORDS
                if marks and not (marks == {"header"} and words & ARTICLE_WORDS):
                    return True
    return False


def _set_aside(tag: str, rest: str) -> bool:
    """Whether an element with these attributes is set aside."""
    return tag in ASIDE_TAGS or bool(rest) and tag not in ("html", "body", "article", "main") and _marked(rest)


def _taken_back(outer: list[int], sizes: list[float], holders: list[int]) -> set[int]:
    """Set-aside parts that take part after all, with 0 for the page itself.

    ``outer`` has the part around each part, ``sizes`` its unlinked text outside inner
    parts, ``holders`` the parts that hold the article. The largest parts come back as
    long as they have more text than all that takes part already."""
    taken = {0}

    def take(part: int) -> float:
        size = 0.0
        while part not in taken:
            taken.add(part)
            size += sizes[part]
            part = outer[part]
        return size

    total = sizes[0] + sum(map(take, holders))
    for part in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        if sizes[part] <= total:
            break
        total += take(part)
    return taken


class _OpenElements:
    """The open elements of a page, each with the number of the set-aside part it lies in: 0 for none, NEVER in skipped elements."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int]] = []
        self.counts: Counter[str] = Counter()

    @property
    def part(self) -> int:
        return self.stack[-1][1] if self.stack else 0

    def open(self, tag: str, part: int) -> None:
        self.stack.append((tag, part))
        self.counts[tag] += 1

    def _cut(self, at: int) -> None:
        for tag, _ in self.stack[at:]:
            self.counts[tag] -= 1
        del self.stack[at:]

    def end(self, tag: str) -> None:
        """Close the nearest ``tag`` and all in it; a stray end tag closes nothing."""
        if not self.counts[tag]:
            return
        bounds = {"table"} if tag in TABLE_TAGS else TABLE_TAGS if tag in BLOCK_TAGS else BLOCK_TAGS
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at][0] == tag:
                return self._cut(at)
            if self.stack[at][0] in bounds:
                return

    def imply_ends(self, tag: str) -> None:
        """Close what the start of ``tag`` ends without an end tag."""
        rules = [IMPLIED_ENDS[tag]] if tag in IMPLIED_ENDS else []
        if tag in BLOCK_TAGS and tag not in ("br", "title"):
            rules += [({"p"}, TABLE_TAGS), ({"head"}, frozenset())]
        for ended, bounds in rules:
            if not any(self.counts[t] for t in ended):
                continue
            least = None
            for at in range(len(self.stack) - 1, -1, -1):
                if self.stack[at][0] in ended:
                    least = at
                    if tag not in TABLE_TAGS:
                        break
                elif self.stack[at][0] in bounds:
                    break
            if least is not None:
                self._cut(least)


def blocks(page: str) -> list[tuple[str, float, str]]:
    """(text, share of its characters inside links, kind) of each block that may be main text.

    The kind is ``heading``, ``item`` for a list item, or empty."""
    found: list[tuple[str, float, str]] = []
    places: list[int] = []  # part of each block
    outer, sizes = [0], [0.0]
    mains: list[int] = []
    articles: list[int] = []
    parts: list[str] = []
    linked = links = at = 0
    heading = in_list = in_article = False
    part = 0
    opened = _OpenElements()

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, min(1.0, linked / len(text)), "heading" if heading else "item" if in_list else ""))
            places.append(part)
            sizes[part] += max(0, len(text) - linked)
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and part != NEVER:
            parts.append(text)
            linked += len(text) if links else 0

    while match := _MARKUP.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if match["end"]:
            opened.end(tag)
            if tag == "a":
                links = max(0, links - 1)
        elif tag not in VOID_TAGS:
            opened.imply_ends(tag)
            inner = opened.part
            if tag in SKIPPED_TAGS:
                inner = NEVER
            elif inner != NEVER and _set_aside(tag, match["rest"]) and not (in_article and tag == "header"):
                outer.append(inner)
                sizes.append(0.0)
                inner = len(outer) - 1
            if inner != NEVER and tag == "main":
                mains.append(inner)
            if inner != NEVER and tag == "article" and not _marked(match["rest"]):
                articles.append(inner)
            if tag in RAW_TAGS:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif not match["rest"].endswith("/"):
                opened.open(tag, inner)
            if tag == "a":
                links += 1
        if tag in BLOCK_TAGS or opened.part != part:
            close()
            part = opened.part
        if tag in BLOCK_TAGS:
            heading = not match["end"] and len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
            in_list = opened.counts["li"] > 0
            links = 0
            if tag == "article":
                in_article = not match["end"]
    add(page[at:])
    close()
    taken = _taken_back(outer, sizes, mains + (articles if len(articles) == 1 else []))  # of several, any may be a teaser
    return [block for block, place in zip(found, places) if place in taken]


def classified(found: list[tuple[str, float, str]]) -> list[bool]:
    """Whether each block is main text: rules first, then the neighbours' labels.

    Linked text is none, but for a heading before main text and list items inside it."""
    shares = []
    for text, _, _ in found:
        words = text.lower().split()
        shares.append(sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words))
    # characters of two bytes and more weigh in by bytes: Chinese says more in fewer
    sizes = [max(len(text), len(text.encode("utf-8", "replace")) // 2) for text, _, _ in found]
    prose = [(size, share) for (_, linked, _), size, share in zip(found, sizes, shares) if linked <= LINKS and size >= SHORT]
    unlisted = sum(size * share for size, share in prose) < STOP_HIGH * sum(size for size, _ in prose)
    labels: list[bool | None] = []
    for (text, linked, _), size, stops in zip(found, sizes, shares):
        if linked > LINKS:
            labels.append(False)
        elif size >= SHORT and (stops >= (STOP_LOW if size > LONG else STOP_HIGH) or unlisted
                                or len(text.encode("utf-8", "replace")) > 1.5 * len(text)):  # no listed language has such letters
            labels.append(True)
        else:
            labels.append(None)
    # linked text follows the nearest decided blocks without links
    decided = [(k, bool(label)) for k, (label, (_, linked, _)) in enumerate(zip(labels, found)) if linked <= LINKS and label is not None]
    at = 0
    for k, (_, linked, kind) in enumerate(found):
        while at < len(decided) and decided[at][0] < k:
            at += 1
        if linked > LINKS and kind:
            below = at < len(decided) and decided[at][1]
            labels[k] = below and (kind == "heading" or at > 0 and decided[at - 1][1])
    before: list[bool | None] = []
    for label in labels:
        before.append(label if label is not None else before[-1] if before else None)
    after: list[bool | None] = []
    for label in reversed(labels):
        after.append(label if label is not None else after[-1] if after else None)
    after.reverse()
    # one good neighbour is enough; a page without any decided block keeps what it has
    return [label if label is not None else a is not False or b is not False
            for label, a, b in zip(labels, before, after)]


def main_text(page: str | None) -> str:
    """Main text of a whole page, one line per block; empty if it has none."""
    found = blocks(page or "")
    return "\n".join(text for (text, _, _), good in zip(found, classified(found)) if good)


def with_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of column ``source``, and ``n_chars``,
    its code points, in place of ``source``.

    A null or empty page has an empty text. Other columns are passed on; earlier
    columns named ``text`` or ``n_chars`` are replaced.
    """
    passed = [c for c in pages.columns if c not in (source, "text", "n_chars")]
    rows = pages.select(*passed, source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(len(passed))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                [*passed, "text", "n_chars"])

    return rows.mapInArrow(run, T.StructType([
        *rows.drop(source).schema.fields, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return with_main_text(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
