"""Main text of web pages: flat text blocks kept or dropped by a small decision tree.

A page becomes a flat list of text blocks.  A block is judged by its own word
count and link density, those of the blocks before and after it, and by
whether it lies in an article or in a marked side part of the page.  On pages
that mark no article, link density decides.  An article ends the mark that the
name of a part around it gave.  Spark trains the tree on a small labelled table of such blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is never text to read.  Without a closing tag the first take in the rest of the page, the others nothing.
UNREAD_TO_END = "script|style|textarea|title"
UNREAD = "noscript|template|select|svg|math|iframe|object|button"
#: Elements that end a block of text.
BREAKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold others, and those of them that mark a side part.
PARTS = frozenset("article aside body dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
ASIDE = frozenset("aside dialog footer form header menu nav".split())
#: Names in a part's class, id or role that mark a side part.  A longer name ("cookie-notice", "site-header") counts if it is
#: made of these words only, or of one beside a word for its kind or place; "has-sidebar" and "elementor-widget" say something else.
_SIDE = (
    r"(?:ads?|adverts?|advertisements?|alerts?|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|notifications?|pagination|popup|promos?|promotion|recommended|related|respond|share|sharing|sidebar|social|sponsored|sponsor|subscribe|toolbar|widget)"
)
ASIDE_NAMES = re.compile(rf"(?<!\S)(?:(?:site|main|top|bottom|primary|secondary)[-_]+)?{_SIDE}(?:[-_]+(?:{_SIDE}|area|articles|bar|box|buttons?|form|icons?|links?|list|posts|stories|\d+))*(?!\S)")
#: Those that mark a side part even if it is made of articles, as comments and teasers often are.
ASIDE_ARTICLES = re.compile(r"(?<![a-z])(?:ads?|adverts?|advertisements?|comments?|disqus|promos?|recommended|related|respond|sponsored)(?![a-z])")

_REST = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|$)|<({UNREAD_TO_END})(?=[\s/>]){_REST}>.*?(?:</\1\s*>|$)|<(?:svg|math)(?=[\s/>]){_REST}(?<=/)>"""
    rf"""|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>{_REST})(?:>|$)|<[!?/][^>]*(?:>|$)""",
    re.DOTALL | re.IGNORECASE,
)
_UNREAD_END = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in UNREAD.split("|")}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "article", "aside"]
#: The training table: features of made-up blocks in the order of FEATURES, then 1 for main text.  ``article`` is 1 within an
#: article, 0 beside one, and 2 on a page that marks none.
LABELLED_BLOCKS = [
    # paragraphs, headings and short lines of an article
    (80, 0.0, 60, 0.0, 45, 0.0, 1, 0, 1), (45, 0.1, 80, 0.0, 1, 0.0, 1, 0, 1), (1, 0.0, 45, 0.1, 30, 0.0, 1, 0, 1), (7, 0.0, 1, 1.0, 80, 0.0, 1, 0, 1),
    (2, 0.0, 3, 0.0, 2, 0.0, 1, 0, 1), (12, 0.0, 9, 0.0, 0, 0.0, 1, 0, 1), (3, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1), (25, 0.6, 40, 0.0, 50, 0.1, 1, 0, 1),
    (4, 1.0, 50, 0.0, 60, 0.0, 1, 0, 1), (9, 0.3, 2, 0.0, 9, 0.0, 1, 0, 1), (120, 0.0, 1, 1.0, 9, 0.0, 1, 0, 1), (1, 0.0, 1, 1.0, 6, 0.0, 1, 0, 1),
    # article headings and short lines next to menus and link lists
    (5, 0.0, 2, 1.0, 40, 0.0, 1, 0, 1), (4, 0.0, 3, 1.0, 2, 0.0, 1, 0, 1), (2, 0.0, 4, 1.0, 3, 1.0, 1, 0, 1), (8, 0.0, 5, 1.0, 0, 0.0, 1, 0, 1),
    (3, 0.0, 2, 1.0, 1, 0.0, 1, 0, 1), (6, 0.0, 3, 0.9, 5, 1.0, 1, 0, 1), (5, 0.0, 2, 1.0, 2, 1.0, 1, 0, 1), (7, 0.1, 6, 1.0, 8, 0.0, 1, 0, 1),
    (4, 0.0, 5, 0.0, 3, 1.0, 1, 0, 1), (6, 0.2, 2, 1.0, 4, 0.0, 1, 0, 1), (3, 0.0, 8, 1.0, 12, 0.0, 1, 0, 1), (8, 0.0, 2, 1.0, 6, 0.0, 1, 0, 1),
    # an article's own lists of links, such as its sources
    (2, 1.0, 3, 1.0, 2, 1.0, 1, 0, 1), (4, 1.0, 2, 1.0, 5, 1.0, 1, 0, 1), (3, 1.0, 3, 1.0, 3, 1.0, 1, 0, 1), (6, 1.0, 4, 1.0, 7, 1.0, 1, 0, 1),
    # long text beside an article
    (70, 0.0, 50, 0.0, 65, 0.0, 0, 0, 1), (40, 0.1, 2, 1.0, 55, 0.0, 0, 0, 1), (35, 0.0, 60, 0.0, 3, 1.0, 0, 0, 1), (22, 0.2, 30, 0.0, 25, 0.0, 0, 0, 1),
    (6, 0.0, 70, 0.0, 60, 0.0, 0, 0, 1), (3, 0.0, 45, 0.0, 50, 0.0, 0, 0, 1), (90, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (5, 0.0, 2, 0.0, 80, 0.0, 0, 0, 1),
    # menus, notes and stray lines beside an article
    (2, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 40, 0.0, 0, 0, 0), (5, 0.8, 60, 0.0, 4, 1.0, 0, 0, 0), (20, 0.9, 18, 0.9, 25, 1.0, 0, 0, 0),
    (4, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0), (6, 0.0, 2, 1.0, 5, 0.0, 0, 0, 0), (3, 0.0, 4, 0.0, 2, 0.5, 0, 0, 0), (8, 0.0, 5, 1.0, 0, 0.0, 0, 0, 0),
    # pages that mark no article: paragraphs, poems, lists, headings and single lines
    (80, 0.0, 60, 0.0, 45, 0.0, 2, 0, 1), (45, 0.1, 3, 1.0, 30, 0.0, 2, 0, 1), (7, 0.0, 6, 0.0, 8, 0.0, 2, 0, 1), (5, 0.0, 7, 0.0, 6, 0.0, 2, 0, 1),
    (3, 0.0, 2, 0.0, 4, 0.0, 2, 0, 1), (2, 0.0, 3, 0.0, 2, 0.0, 2, 0, 1), (8, 0.0, 3, 1.0, 7, 0.0, 2, 0, 1), (4, 0.0, 2, 1.0, 50, 0.0, 2, 0, 1),
    (6, 0.0, 5, 0.0, 3, 1.0, 2, 0, 1), (9, 0.0, 40, 0.0, 2, 1.0, 2, 0, 1), (12, 0.0, 0, 0.0, 0, 0.0, 2, 0, 1), (5, 0.0, 0, 0.0, 6, 0.0, 2, 0, 1),
    (6, 0.0, 7, 0.0, 0, 0.0, 2, 0, 1), (25, 0.3, 30, 0.0, 20, 0.1, 2, 0, 1), (10, 0.4, 12, 0.0, 9, 0.0, 2, 0, 1), (30, 0.2, 2, 1.0, 3, 1.0, 2, 0, 1),
    # first lines of a poem or list after a menu, and last ones before it
    (2, 0.0, 30, 1.0, 4, 0.0, 2, 0, 1), (1, 0.0, 25, 1.0, 2, 0.0, 2, 0, 1), (3, 0.0, 2, 1.0, 3, 0.0, 2, 0, 1), (1, 0.0, 1, 1.0, 2, 0.0, 2, 0, 1),
    (4, 0.0, 4, 0.0, 30, 1.0, 2, 0, 1), (3, 0.0, 5, 0.0, 2, 1.0, 2, 0, 1), (2, 0.0, 2, 0.0, 3, 1.0, 2, 0, 1), (1, 0.0, 3, 0.0, 1, 1.0, 2, 0, 1),
    # a linked line between paragraphs of such a page
    (4, 1.0, 50, 0.0, 60, 0.0, 2, 0, 1), (6, 1.0, 30, 0.0, 45, 0.1, 2, 0, 1), (3, 1.0, 70, 0.1, 25, 0.0, 2, 0, 1), (8, 0.9, 40, 0.0, 35, 0.0, 2, 0, 1),
    # menus of such pages, whatever their length, and their first and last links
    (2, 1.0, 1, 1.0, 2, 1.0, 2, 0, 0), (30, 1.0, 0, 0.0, 45, 0.0, 2, 0, 0), (30, 1.0, 5, 0.0, 7, 0.0, 2, 0, 0), (3, 1.0, 0, 0.0, 2, 1.0, 2, 0, 0),
    (2, 1.0, 3, 1.0, 50, 0.0, 2, 0, 0), (4, 1.0, 60, 0.0, 3, 1.0, 2, 0, 0), (20, 0.9, 18, 0.9, 25, 1.0, 2, 0, 0), (5, 0.8, 4, 1.0, 6, 0.0, 2, 0, 0),
    (3, 1.0, 2, 1.0, 0, 0.0, 2, 0, 0), (12, 1.0, 8, 0.0, 0, 0.0, 2, 0, 0), (60, 0.9, 0, 0.0, 7, 0.0, 2, 0, 0), (1, 1.0, 6, 0.0, 1, 1.0, 2, 0, 0),
    # short unlinked lines within their menus
    (1, 0.0, 2, 1.0, 3, 1.0, 2, 0, 0), (2, 0.0, 3, 1.0, 2, 1.0, 2, 0, 0), (4, 0.0, 3, 1.0, 1, 1.0, 2, 0, 0), (3, 0.0, 1, 1.0, 4, 1.0, 2, 0, 0),
    # side parts, whatever their text looks like
    (50, 0.0, 40, 0.0, 60, 0.0, 2, 1, 0), (5, 0.0, 6, 0.0, 7, 0.0, 2, 1, 0), (3, 1.0, 30, 0.0, 40, 0.0, 2, 1, 0), (9, 0.0, 2, 1.0, 8, 0.0, 2, 1, 0),
    (90, 0.0, 70, 0.0, 80, 0.0, 0, 1, 0), (60, 0.0, 50, 0.0, 40, 0.0, 1, 1, 0), (8, 0.0, 2, 1.0, 9, 0.0, 0, 1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0),
    (12, 0.0, 45, 0.0, 0, 0.0, 0, 1, 0), (3, 0.0, 60, 0.0, 70, 0.0, 1, 1, 0), (40, 0.1, 3, 0.0, 60, 0.0, 0, 1, 0), (5, 0.0, 50, 0.0, 90, 0.0, 0, 1, 0),
    (25, 0.0, 4, 0.0, 30, 0.0, 1, 1, 0), (110, 0.0, 2, 0.0, 12, 0.0, 1, 1, 0), (2, 0.0, 2, 0.0, 2, 0.0, 1, 1, 0), (15, 0.0, 1, 1.0, 7, 0.0, 0, 1, 0),
]


@dataclass
class Block:
    text: str
    words: int
    links: float
    article: bool
    aside: bool
    unmarked: bool = False


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, white space within a block as single spaces."""
    blocks: list[Block] = []
    parts: list[tuple[str, bool, bool, bool]] = []
    text: list[str] = []
    linked: list[str] = []
    in_link = False
    opened: Counter[str] = Counter()
    never_closed: set[str] = set()
    has_article = False

    def close_block() -> None:
        words = html.unescape("".join(text)).split()
        if words:
            inside = parts[-1] if parts else ("", False, False, False)
            anchors = len(html.unescape(" ".join(linked)).split())
            blocks.append(Block(" ".join(words), len(words), min(1.0, anchors / len(words)), inside[1], inside[2]))
        text.clear()
        linked.clear()

    def read(piece: str) -> None:
        text.append(piece)
        if in_link:
            linked.append(piece)

    at = 0
    while token := _TOKEN.search(page, at):
        if token.start() > at:
            read(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in _UNREAD_END and not token["close"] and tag not in never_closed:
            if end := _UNREAD_END[tag].search(page, at):
                at = end.end()
            else:
                never_closed.add(tag)
        elif tag == "a":
            in_link = not token["close"]
        elif tag == "br":
            text.append(" ")
        elif tag in BREAKS:
            close_block()
            in_link = False
            if tag not in PARTS:
                continue
            if not token["close"]:
                article, aside, fixed = parts[-1][1:] if parts else (False, False, False)
                names = " ".join(name.strip("\"'") for name in _NAMES.findall(token["rest"])).lower() if tag != "body" else ""
                named = [name[0] for name in ASIDE_NAMES.finditer(names)]
                if tag in ("article", "main"):
                    has_article = True
                    article, aside = True, fixed or aside and opened["article"] > 0
                fixed = fixed or tag in ASIDE and not (tag == "header" and article) or any(map(ASIDE_ARTICLES.search, named))
                parts.append((tag, article, aside or fixed or bool(named), fixed))
                opened[tag] += 1
            elif opened[tag]:
                closed = ""
                while closed != tag:
                    closed = parts.pop()[0]
                    opened[closed] -= 1
    read(page[at:])
    close_block()
    for block in blocks:
        block.unmarked = not has_article
    return blocks


def _features(blocks: list[Block]) -> list[tuple]:
    edge = Block("", 0, 0.0, False, False)
    around = [edge, *blocks, edge]
    return [
        (b.words, b.links, before.words, before.links, after.words, after.links, 2 if b.unmarked else int(b.article), int(b.aside))
        for before, b, after in zip(around, blocks, around[2:], strict=False)
    ]


@dataclass
class Split:
    """Features up to ``threshold`` go to ``low``, others to ``high``; a leaf is True for main text."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


def train_block_tree(spark: SparkSession, labelled: list[tuple] = LABELLED_BLOCKS, depth: int = 6) -> Split | bool:
    """Fit a decision tree to labelled blocks and return its splits; the first one parts pages that mark no article from others."""
    place = FEATURES.index("article")
    marked, unmarked = [row for row in labelled if row[place] < 2], [row for row in labelled if row[place] == 2]
    if not marked or not unmarked:
        return _fit_tree(spark, labelled, depth)
    return Split(place, 1.5, _fit_tree(spark, marked, depth), _fit_tree(spark, unmarked, depth))


def _fit_tree(spark: SparkSession, labelled: list[tuple], depth: int) -> Split | bool:
    table = spark.createDataFrame([tuple(map(float, row)) for row in labelled], [*FEATURES, "label"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=depth, maxBins=64, seed=1).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table))
    lines = iter(line.strip() for line in model.toDebugString.splitlines()[1:])

    def node() -> Split | bool:
        line = next(lines)
        if line.startswith("Predict"):
            return float(line.split()[1]) == 1.0
        condition = re.search(r"feature (\d+) (?:<=|in|not in) (\S+?)\)", line)
        low = node()
        next(lines)
        return Split(int(condition[1]), float(condition[2]), low, node())

    return node()


def _is_main(tree: Split | bool, features: tuple) -> bool:
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def main_text(page: str | None, tree: Split | bool) -> str:
    """The main blocks of a page, one a line; empty if there is none."""
    blocks = text_blocks(page) if page else []
    return "\n".join(b.text for b, f in zip(blocks, _features(blocks), strict=True) if _is_main(tree, f))


def extract_main_text(pages: DataFrame, labelled: list[tuple] = LABELLED_BLOCKS, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Each page's ``page_id``, ``url``, main ``text`` and ``n_chars`` (code points).

    Character references are decoded.  A null, empty or textless page has an
    empty text; repeated pages each keep their row.
    """
    tree = train_block_tree(pages.sparkSession, labelled)

    def extract(batches):
        for batch in batches:
            texts = pa.array([main_text(page, tree) for page in batch.column(2).to_pylist()], pa.string())
            yield pa.record_batch([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).cast("bigint"), F.col(url_col).cast("string"), F.col(html_col).cast("string"))
    return rows.mapInArrow(extract, "page_id bigint, url string, text string").withColumn("n_chars", F.length("text").cast("bigint"))
