"""Main text of web pages, as the stretch of a page with the highest score.

A page is read as a run of words and tags.  Words count for a stretch, tags count
against it, and one pass finds the best stretch.  What a tag costs is learned
from labelled pages: those that mark their own text with an ``article`` or
``main`` element show how often each tag stands inside and outside of the text.
Such a mark does not decide alone, as it may stand around a mere teaser: marked
words count somewhat more than others.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled pages that the tag costs are learned from, at most.
LABELLED_PAGES = 2000
LEAST_COST, MOST_COST = 0.05, 2.0
#: Cost of a tag that no labelled page has.
NEW_TAG_COST = 0.5
#: What a word in an ``article`` or ``main`` element counts for; others count 1.
MARKED_WORD = 1.5
#: Share of its cost that a tag has within such an element, where lists, tables and links belong to the text.
MARKED_TAG = 0.1
#: Words' worth of the overall frequency of a tag that is added to those inside and outside of the text.
SMOOTHING = 1000
#: How many times the score of the rest a text inside a noise element must have to be the page's text.
OUTWEIGHS = 2.0

MARKED = {"article", "main"}
#: Elements whose content is never part of the text.
NOISE = set(
    "aside audio button canvas datalist dialog footer form head header iframe math menu nav noscript "
    "object option select svg template textarea title video".split()
)
#: Words in an element's class, id or role that say the same.
NOISE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|sidebar|"
    r"widget|menu|nav|navbar|navigation|breadcrumbs?|comments?|disqus|share|social|related|newsletter|subscribe|footer|"
    r"masthead|complementary|contentinfo)(?=$|[\s_-])|^(?:site-|page-)?header$",
    re.I,
)
#: Whole words of a class, id or role that name the text, whatever stands beside them.
TEXT_NAMES = set("article content entry main post story".split())
#: Tags that do not part words or blocks.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>"
    r"|<[!?/a-zA-Z][^>]*(?:>|\Z)|([^<]+|<)",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _is_noise(tag: str, attributes: str) -> bool:
    if tag in NOISE:
        return True
    if tag in ("body", "html") or "=" not in attributes:
        return False
    names = [next(filter(None, m), "") for m in NAMED.findall(attributes)]
    return any(map(NOISE_NAME.search, names)) and TEXT_NAMES.isdisjoint(" ".join(names).lower().split())


def page_tokens(page: str, keep_noise: bool = False, enter: int = -1) -> tuple[list[tuple[str, str, bool]], int, bool]:
    """``("tag", name, marked)`` and ``("text", text, marked)`` in page order.

    ``marked`` tells whether an ``article`` or ``main`` element is open.  Noise
    elements are left out unless ``keep_noise``; one that holds the position
    ``enter`` ends there.  Also gives the position of a marked element that noise
    hides before any other is met, else -1, and whether that noise has no end.
    """
    tokens, hidden, inner = [], -1, -1
    skipped, depth, marked, seen = "", 0, 0, False
    for m in TOKEN.finditer(page):
        text = m[8]
        if text is not None:
            if not skipped:
                tokens.append(("text", html.unescape(text), marked > 0))
            continue
        tag, closing, attributes = (m[3] or m[6] or "").lower(), m[2] or m[5], m[4] or m[7] or ""
        if not tag:
            continue
        if skipped and tag in MARKED and not closing and not seen and not _is_noise(tag, attributes):
            if m.start() == enter:
                skipped = ""
            elif inner < 0:
                inner = m.start()
                hidden = inner if hidden < 0 else hidden
        if skipped:
            if tag == skipped and not attributes.endswith("/"):
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
            continue
        headline = tag == "header" and marked > 0
        if not closing and not keep_noise and not headline and tag not in VOID and _is_noise(tag, attributes):
            skipped, depth, inner = tag, 1, -1
            tokens.append(("tag", "div", marked > 0))
            continue
        if tag in MARKED:
            marked = max(0, marked - 1) if closing else marked + 1
            seen = True
        tokens.append(("tag", tag, marked > 0))
    endless = bool(skipped) and inner >= 0
    return tokens, inner if endless else hidden, endless


def tag_costs(pages: list[str]) -> dict[str, float]:
    """What each tag costs a stretch, from pages with a marked text.

    The cost is the logarithm of how much more often, for each word, the tag
    stands outside the marked text than inside, within fixed bounds.  Rare tags
    count as about equally frequent in both.
    """
    tags, words = {True: Counter(), False: Counter()}, Counter()
    for page in pages:
        for kind, value, marked in page_tokens(page, keep_noise=True)[0]:
            if kind == "tag":
                tags[marked][value] += 1
            else:
                words[marked] += len(value.split())

    def rate(tag: str, marked: bool) -> float:
        usual = (tags[True][tag] + tags[False][tag]) / max(1, words[True] + words[False])
        return (tags[marked][tag] + SMOOTHING * usual) / (words[marked] + SMOOTHING)

    return {
        tag: min(MOST_COST, max(LEAST_COST, math.log(rate(tag, False) / rate(tag, True))))
        for tag in tags[True] | tags[False]
    }


def best_stretch(tokens: list[tuple[str, str, bool]], costs: dict[str, float]) -> tuple[float, str]:
    """Score and text of the best stretch, its blocks joined by blanks.

    Of equal stretches the first and longest counts.
    """
    blocks, current = [], []  # (text, score of the tags before it, marked)
    cost, before, inside = 0.0, 0.0, False
    for kind, value, marked in tokens:
        if kind == "text":
            if not current:
                before, inside = cost, marked
            current.append(value)
            continue
        cost += costs.get(value, NEW_TAG_COST) * (MARKED_TAG if marked and value not in MARKED else 1.0)
        if value not in INLINE:
            if text := " ".join("".join(current).split()):
                blocks.append((text, before, inside))
                before, cost = 0.0, cost - before
            else:
                cost = max(cost, before)
            current = []
    if text := " ".join("".join(current).split()):
        blocks.append((text, before, inside))

    best, span, score, start = 0.0, (0, 0), 0.0, 0
    for k, (text, cost, marked) in enumerate(blocks):
        score -= cost
        if score < 0 or k == start:
            score, start = 0.0, k
        score += (text.count(" ") + 1) * (MARKED_WORD if marked else 1.0)
        if score > best:
            best, span = score, (start, k + 1)
    return best, " ".join(text for text, _, _ in blocks[slice(*span)])


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The text of a page's best stretch; empty for a null or wordless page.

    An ``article`` or ``main`` element inside noise counts only if that noise has
    no end tag or the element outweighs the rest of the page.
    """
    tokens, hidden, endless = page_tokens(page or "")
    score, text = best_stretch(tokens, costs)
    if hidden >= 0:
        inner_score, inner_text = best_stretch(page_tokens(page, enter=hidden)[0], costs)
        if endless or inner_score > OUTWEIGHS * score:
            return inner_text
    return text


def learn_costs(pages: DataFrame) -> dict[str, float]:
    """Tag costs from up to ``LABELLED_PAGES`` of the pages that mark their text, the same ones each time.

    Pages are drawn by a hash.  A count tells which hashes are needed, so only about
    as many pages as are used leave their tasks.
    """
    marked = pages.where(F.col("html").rlike(r"(?i)<(article|main)[\s>]"))
    place = F.xxhash64("page_id", "url", "html")
    share = min(1.0, 1.2 * LABELLED_PAGES / max(1, marked.count()))
    drawn = marked.where(place <= min(2**63 - 1, int(share * 2**64) - 2**63)).orderBy(place, "html").limit(LABELLED_PAGES)
    return tag_costs([r.html for r in drawn.select("html").toLocalIterator()])


def extract_text(pages: DataFrame, costs: dict[str, float] | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page, from its whole ``html``."""
    costs = learn_costs(pages) if costs is None else costs

    def extract(batches):
        for batch in batches:
            texts = [main_text(page.as_py(), costs) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{location}/pages.parquet"))
