"""The main text of web pages.

Elements that never hold the article, such as menus, forms and scripts, go
first, and on pages that mark their article all that is outside it. Then every
page is compared with the nearest page of its host by URL path: both pages'
lines are aligned by their longest common subsequence, and lines that both
share are template text and go. If nearly all are shared, both may hold the same
article, and only lines that further pages of the host have too go. Inside a
marked article, all of them must have the line, other versions of the article do
not count, and headings stay.
"""

from __future__ import annotations

import html
import os.path
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgecast.llm.storage import broadcast_if_small, stored
from edgecast.sources.tables import read_table

MARKUP = re.compile(  # a comment, a tag or other markup; what never ends takes the rest of the page
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)"
    r"(?P<attributes>(?>[^>=]+|=\s*+(?>\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))|=)*+)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
RAW = {"script", "style", "title", "textarea", "iframe"}  # without an end tag, they last to the end of the page
HIDDEN = RAW | {"noscript", "template", "svg", "select", "button", "object"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup td th time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
FRAME = {"html", "head", "body"}
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
SCOPES = {"table", "td", "th", "caption"}  # end tags inside do not end what is around
TABLE_PARTS = {"table", "caption", "colgroup", "thead", "tbody", "tfoot", "tr", "td", "th"}
ROWS = {name: {"table"} for name in ("caption", "colgroup", "thead", "tbody", "tfoot")}  # what the parts of a table are put into
ROWS |= {"tr": {"table", "thead", "tbody", "tfoot"}, "td": {"table", "thead", "tbody", "tfoot", "tr"}}
ROWS["th"] = ROWS["td"]
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}  # and the items that end where one starts
BLOCKS = HEADINGS | ARTICLE | set(  # a paragraph ends where one of these starts
    "address aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form header hgroup hr li menu nav ol p pre "
    "search section summary table ul".split()
)
DEEPEST = 512  # open elements, as in browsers
ASIDE = {"nav", "aside", "footer", "form", "dialog", "menu"}
ATTRIBUTE = re.compile(r"(?<![^\s\"'/])([^\s\"'>/=]++)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
ASIDE_LABELS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer menu nav navbar navigation newsletter notice popup promo related replies search share sharing sidebar social sponsor "
    "sponsored subscribe widget "
    "ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper adsbygoogle breadcrumb-nav comment-form comment-list comment-respond comment-section "
    "comments-area comments-list comments-section cookie-banner cookie-bar cookie-consent cookie-notice cookie-popup disqus-thread footer-links "
    "footer-menu footer-nav footer-widgets main-menu main-nav main-navigation mobile-menu mobile-nav nav-bar nav-links nav-menu newsletter-form "
    "newsletter-signup page-footer post-comments post-navigation promo-box related-articles related-content related-links related-posts "
    "related-stories search-bar search-box search-form share-bar share-buttons share-links sharing-buttons sidebar-widget site-footer site-menu "
    "site-nav site-navigation social-buttons social-icons social-links social-share social-sharing sponsored-content sponsored-links "
    "subscribe-form top-menu top-nav widget-area".split()
)
WRAPPER_SHARE = 0.8  # a form with more of the page's text than this is around the page
COPY_SHARE = 0.8  # pages that share more of their lines than this may hold the same article
TEMPLATE_SHARE = 0.75  # then, lines on more than this share of the further pages belong to the template
VERSION_SHARE = 0.5  # pages with more of a marked article's lines than this hold a version of it
FEWEST_PAGES = 5  # that must all have a line of a marked article for it to be template text
DISTANCES = (1, 2, 4, 8, 16)  # places by path, before and after a page, of the pages it is compared with
STRETCH = 256  # neighbouring pages that are compared in one go


def _labelled_aside(name: str, attributes: str) -> bool:
    """Whether a whole class name, role or id says that an element is not text; a number at its end does not count.

    Ids of headings and sections are anchors made from their titles, so only ``comments`` counts there.
    """
    for key, *values in ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key not in ("class", "role", "id"):
            continue
        for label in "".join(values).lower().split():
            label = label.rpartition("__")[2].replace("_", "-").rstrip("0123456789").rstrip("-")
            if (label in ASIDE_LABELS or label.startswith(("comment-", "comments-"))) and (key != "id" or label == "comments" or name != "section" and name not in HEADINGS):
                return True
    return False


def _open_before_start(name: str, opened: list[tuple[str, int, int, bool]]) -> int:
    """How many open elements stay open where an element starts: paragraphs, items, cells and links may lack an end tag."""
    left = len(opened)
    if name in ROWS:
        return next((i + 1 for i in range(left - 1, -1, -1) if opened[i][0] in ROWS[name]), left)
    if name in ITEMS:
        for i in range(left - 1, -1, -1):
            other = opened[i][0]
            if other in ITEMS[name]:
                return i
            if other in SCOPES or other in BLOCKS and other not in ("address", "div", "p"):
                break
    ended = "p" if name in BLOCKS else "a" if name == "a" else None
    for i in range(left - 1, -1, -1) if ended else ():
        other = opened[i][0]
        if other == ended:
            return i
        if other in SCOPES or other in ARTICLE:
            break
    return left


def _open_after_end(name: str, opened: list[tuple[str, int, int, bool]]) -> int:
    """How many open elements an end tag leaves open. Only its own end tag or the end of an aside around it ends an article."""
    names = HEADINGS if name in HEADINGS else {name}
    crossed = False
    for i in range(len(opened) - 1, -1, -1):
        other, _, _, aside = opened[i]
        if other in names:
            return len(opened) if crossed and not aside else i
        if name not in ARTICLE:
            crossed |= other in ARTICLE
            if other in SCOPES and name not in TABLE_PARTS:
                break
    return len(opened)


def read_lines(page: str) -> tuple[list[str], bool]:
    """The page's blocks of text outside menus and the like, and whether they come from a marked article."""
    blocks, marked = read_blocks(page)
    return [block for block, _ in blocks], marked


def read_blocks(page: str) -> tuple[list[tuple[str, bool]], bool]:
    """The blocks of :func:`read_lines`, each with whether it is a heading.

    An aside that holds the page's article is a wrapper and stays, and so does a
    form with nearly all text. An aside that holds articles beside another
    article has comments or teasers and goes.
    """
    pieces: list[tuple[str | bool, int, int]] = []  # text or the end of a block (true: of a heading), the aside and the article it is in
    opened: list[tuple[str, int, int, bool]] = []  # name, aside and article around it, whether it is an aside
    around, holds, own = [0], [""], [False]  # of each aside: the one around it, what it holds, whether it has an article's text
    names, sizes = [""], [0]  # its element, and how much text it has outside further asides
    aside, article, at = 0, 0, 0  # article: 1 inside main, 2 inside an article
    endless = set()  # hidden elements that have no end tag from here on

    def add_text(text: str) -> None:
        if text:
            pieces.append((text, aside, article))
            own[aside] = own[aside] or article == 2 and not text.isspace()
            sizes[aside] += len(text.strip())

    while mark := MARKUP.search(page, at):
        add_text(page[at : mark.start()])
        at = mark.end()
        closing, name, attributes = mark["end"], (mark["name"] or "").lower(), mark["attributes"] or ""
        if not name:
            continue
        if name == "svg" and attributes.endswith("/"):
            continue
        if name in HIDDEN and not closing and name not in endless:
            end = re.compile(rf"</{name}\s*+>", re.IGNORECASE).search(page, at)
            if end or name in RAW:
                at = end.end() if end else len(page)
                continue
            endless.add(name)
        left = _open_after_end(name, opened) if closing else min(_open_before_start(name, opened), DEEPEST - 1)
        if left < len(opened):
            _, aside, article, _ = opened[left]
            del opened[left:]
        if name not in INLINE:
            pieces.append((bool(closing) and name in HEADINGS, aside, article))
        elif name in ("br", "td", "th"):
            pieces.append((" ", aside, article))
        if closing or name in EMPTY or name in FRAME or attributes.endswith(("\"/", "'/", " /")) or attributes == "/":
            continue
        is_aside = name not in ARTICLE and (name in ASIDE or name == "header" and not article or bool(attributes) and _labelled_aside(name, attributes))
        opened.append((name, aside, article, is_aside))
        if is_aside:
            around.append(aside)
            holds.append("")
            own.append(False)
            names.append(name)
            sizes.append(0)
            aside = len(around) - 1
        elif name in ARTICLE:
            article = max(article, 2 if name == "article" else 1)
            holder = aside
            while holder and holds[holder] not in (name, "main"):
                holds[holder] = name
                holder = around[holder]
    add_text(page[at:])
    pieces.append((False, 0, 0))

    dropped, total = [False], sum(sizes)
    for outer, held, name, size in zip(around[1:], holds[1:], names[1:], sizes[1:]):
        wraps = held or name == "form" and size > WRAPPER_SHARE * total
        dropped.append(dropped[outer] or not wraps or held == "article" and own[outer])
    lines: dict[bool, list[tuple[str, bool]]] = {True: [], False: []}
    parts: list[str] = []
    marked = False
    for text, inside, within in pieces:
        if dropped[inside]:
            continue
        if isinstance(text, str):
            parts.append(text)
            marked = within > 0
        elif parts:
            block = " ".join(html.unescape("".join(parts)).split())
            if block:
                lines[marked].append((block, text))
            parts.clear()
    return (lines[True], True) if lines[True] else (lines[False], False)


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Positions in ``own`` of one longest common subsequence with ``other``, a bit per line and a row per other line."""
    places: dict[int, int] = {}
    for i, line in enumerate(own):
        places[line] = places.get(line, 0) | 1 << i
    every = (1 << len(own)) - 1
    state, rows = every, []
    for line in other:
        matched = state & places.get(line, 0)
        state = (state + matched | state - matched) & every
        rows.append(state)
    found = set()
    i, j = len(own) - 1, len(other) - 1
    while i >= 0 and j >= 0:
        if rows[j] >> i & 1:
            i -= 1
        elif j and not rows[j - 1] >> i & 1:
            j -= 1
        else:
            found.add(i)
            i, j = i - 1, j - 1
    return found


def own_lines(lines: list[int], path: str, others: list[dict], marked: bool = False) -> list[int]:
    """Positions of the lines that are not template text, from other pages of the host (``path``, ``lines``), closest first.

    Pages that hold every line of this one are copies and tell nothing about the
    template. Nor do other versions of a ``marked`` article.
    """
    others = [other | {"known": set(other["lines"])} for other in others]
    others = [other for other in others if not other["known"].issuperset(lines)]
    if marked:
        others = [other for other in others if sum(line in other["known"] for line in lines) <= VERSION_SHARE * len(lines)]
    if len(others) < (FEWEST_PAGES if marked else 1):
        return list(range(len(lines)))
    nearest = max(others, key=lambda other: len(os.path.commonprefix([other["path"] or "", path or ""])))
    shared = shared_lines(lines, nearest["lines"])
    if marked or len(shared) > COPY_SHARE * len(lines):
        further = [other["known"] for other in others if other is not nearest]
        counts = {i: sum(lines[i] in known for known in further) for i in shared}
        shared = {i for i, n in counts.items() if (n == len(further) if marked else n > TEMPLATE_SHARE * len(further))}
    return [i for i in range(len(lines)) if i not in shared]


def _with_neighbours(pages: DataFrame) -> DataFrame:
    """Add ``near``, pages of the host before and after by path that are ``marked`` alike, closest first.

    All pages are ranked at once, and stretches of them are compared, so a large host is many tasks' work. Pages that share no line
    with their neighbours are left out.
    """
    order = ["host", "marked", "path", "row"]
    placed = pages.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed, "pages-by-path").withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    ranked = placed.join(F.broadcast(starts), "part").withColumn("rank", F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
    stretches = F.array_distinct(F.array(*[F.floor((F.col("rank") + step) / STRETCH) for step in (-max(DISTANCES), 0, max(DISTANCES))]))
    by_rank = Window.partitionBy("stretch").orderBy("rank")
    page = F.struct("host", "marked", "path", "lines")
    near = F.array(*[shifted(page, distance).over(by_rank) for distance in DISTANCES for shifted in (F.lag, F.lead)])
    compared = ranked.withColumn("stretch", F.explode(stretches)).withColumn("near", near).where(F.col("stretch") == F.floor(F.col("rank") / STRETCH))
    alike = F.filter("near", lambda other: (other["host"] == F.col("host")) & (other["marked"] == F.col("marked")))
    return compared.withColumn("near", alike).where(F.exists("near", lambda other: F.arrays_overlap(other["lines"], F.col("lines"))))


def extract_main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """Replace the HTML of every page by its main ``text``: blocks in page order, an empty line between them.

    Character references are decoded and white space inside a block becomes one
    space. A null page gives an empty text. A line of a marked article goes only
    if it is no heading and all neighbouring pages with other articles have it. A
    page without a host or without other pages on it keeps all its lines, and so
    does one whose only other page is nearly equal.
    """
    others = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(F.struct(*others).alias("page"), F.col(html_col).alias("html"))
    page_type = rows.schema["page"].dataType.simpleString()

    def read(batches):
        for batch in batches:
            read_pages = [read_blocks(page.as_py() or "") for page in batch["html"]]
            lines = pa.array([[block for block, _ in blocks] for blocks, _ in read_pages], pa.list_(pa.string()))
            headings = pa.array([[i for i, (_, heading) in enumerate(blocks) if heading] for blocks, _ in read_pages], pa.list_(pa.int32()))
            marked = pa.array([marked for _, marked in read_pages], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["page"], lines, headings, marked], names=["page", "lines", "headings", "marked"])

    def differ(batches):
        for batch in batches:
            numbers, template = [], []
            for row in (row for first in range(0, batch.num_rows, 100) for row in batch.slice(first, 100).to_pylist()):
                kept = set(own_lines(row["lines"], row["path"], row["near"], row["marked"]))
                kept.update(row["headings"] if row["marked"] else ())
                if len(kept) < len(row["lines"]):
                    numbers.append(row["number"])
                    template.append([i for i in range(len(row["lines"])) if i not in kept])
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(template, pa.list_(pa.int32()))], names=["number", "template"])

    read_rows = rows.mapInArrow(read, f"page {page_type}, lines array<string>, headings array<int>, marked boolean")
    parsed = stored(read_rows.withColumn("number", F.monotonically_increasing_id()), "page-lines")
    url = F.col(f"page.`{url_col}`")
    hosted = parsed.where("size(lines) > 0").select(
        "number",
        "marked",
        "headings",
        F.lower(F.try_parse_url(url, F.lit("HOST"))).alias("host"),
        F.try_parse_url(url, F.lit("PATH")).alias("path"),
        F.xxhash64("page", "lines").alias("row"),
        F.transform("lines", lambda line: F.xxhash64(line)).alias("lines"),
    )
    compared = _with_neighbours(hosted.where("host is not null")).select("number", "marked", "headings", "path", "lines", "near")
    template = broadcast_if_small(stored(compared.mapInArrow(differ, "number long, template array<int>"), "template-lines"))
    kept = F.filter("lines", lambda line, i: F.col("template").isNull() | ~F.array_contains("template", i))
    return parsed.join(template, "number", "left").select("page.*", F.array_join(kept, "\n\n").alias("text"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = extract_main_text(read_table(spark, base, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
