"""Extract the main text of web pages as the best-scoring run of words and tags.

A page is a sequence of words and tags.  Words score positive and tags negative, with weights
learned from pages whose content is known; menus, adverts and other side matter count nothing and
are left out wherever they stand.  One linear scan finds the contiguous region with the highest sum.  The element
around that region is the content, and its blocks, without the side matter in it, are the main text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.tables import read_table

# Elements whose content is never text of the page.
UNSEEN = {"script", "style", "noscript", "template", "svg", "head", "iframe", "object", "canvas", "textarea"}
# Elements that hold side matter, and words in class, id or role that mark it.
SIDE = {"nav", "footer", "header", "aside", "form", "menu", "dialog", "button", "select"}
SIDE_WORDS = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|side|footer|header|masthead|"
    r"comments?|replies|disqus|cookies?|consent|notices?|newsletter|subscribe|signup|login|popup|modal|share|social|"
    r"related|widget|complementary|navigation|search|contentinfo)(?![a-z])", re.I)
# Elements that hold the text of a page, and those whose ids are anchors there.
BODIES = {"article", "main"}
ANCHORED = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that stand inside a line; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "math", "mfrac", "mi", "mn", "mo", "mrow", "msqrt", "msub", "msup", "mtext", "semantics"}
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|</?[a-zA-Z][^<>]*$|[^<]+|<", re.S)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Labelled pages that the weights are learned from, the first ones by a hash of the page.
MAX_LABELLED = 2000


def _comments(names: list[str], parents: list[int], words: list[int]) -> set[int]:
    """Articles that are not the page's main one: those with less than half the text of their own that it has."""
    articles = [i for i, name in enumerate(names) if name == "article"]
    if len(articles) < 2:
        return set()
    own = {i: words[i] for i in articles}
    for i in articles:
        around = parents[i]
        while around >= 0 and names[around] != "article":
            around = parents[around]
        if around >= 0:
            own[around] -= words[i]
    main = around = max(articles, key=lambda i: (own[i], -i))
    found = {i for i in articles if 2 * own[i] < own[main]}
    while around >= 0:
        found.discard(around)
        around = parents[around]
    return found


def tokens(page: str) -> tuple[list[tuple[str, str, bool, int]], list[int], list[str]]:
    """(tag name or "", text, whether in side matter, element) for each tag and text of a page, unseen elements left out.

    Also the element around each element, and their names.  Side matter ends at a main element and at a page's only article.  Forms and elements marked by a name are layout,
    not side matter, if they hold most of the page's words and whatever article or main element there is.
    """
    parts: list[tuple[str, str, int]] = []
    # Per element: the one around it, whether it is side matter for certain, or by its look, or ends it; words; article inside.
    parents, certain, likely, ends, words, holds = [-1], [False], [False], [True], [0], [False]
    names = [""]
    open_tags: list[tuple[str, int]] = [("", 0)]
    only = len(re.findall(r"<article[\s>]", page, re.I)) == 1
    bodies = 0  # article and main elements around the current place
    at = 0
    while at < len(page):
        match = TOKEN.match(page, at)
        at = match.end()
        closing, name, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not name:
            if not re.match("<[!?/a-zA-Z]", match[0]):  # a comment, or a tag that the page's end cuts off
                parts.append(("", match[0], open_tags[-1][1]))
                words[open_tags[-1][1]] += len(match[0].split())
        elif closing:
            parts.append((name, "", open_tags[-1][1]))
            if any(t == name for t, _ in open_tags):
                while (gone := open_tags.pop()[0]) != name:
                    bodies -= gone in BODIES
                bodies -= name in BODIES
        elif name in UNSEEN:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else (len(page) if name in ("script", "style") else at)
        else:
            if name not in VOID and not attributes.endswith("/"):
                # Inside an article, the ids of sections and headings are anchors of its text.
                anchor = bodies > 0 and name in ANCHORED
                marked = name not in ("html", "body", *BODIES) and any(
                    SIDE_WORDS.search(m[1]) for m in NAMED.finditer(attributes) if not (anchor and m[0][:2].lower() == "id"))
                parents.append(open_tags[-1][1])
                names.append(name)
                certain.append(name in SIDE and name != "form")
                likely.append(marked or name == "form")
                ends.append(name == "main" or name == "article" and only)
                words.append(0)
                holds.append(name in BODIES)
                open_tags.append((name, len(parents) - 1))
                bodies += name in BODIES
            parts.append((name, "", open_tags[-1][1]))
    for i in range(len(parents) - 1, 0, -1):
        words[parents[i]] += words[i]
        holds[parents[i]] |= holds[i]
    side = [False] * len(parents)
    comments = _comments(names, parents, words)
    for i in range(1, len(parents)):
        layout = 2 * words[i] > words[0] and holds[i] == holds[0]
        side[i] = certain[i] or i in comments or likely[i] and not layout or side[parents[i]] and not ends[i]
    return [(tag, text, side[i], i) for tag, text, i in parts], parents, names


def _element_around(elements: set[int], parents: list[int], names: list[str]) -> int:
    """The smallest element around all of ``elements``, or the article or main element around that."""
    elements = set(elements)
    while len(elements) > 1:  # an element comes after those around it
        last = max(elements)
        elements.remove(last)
        elements.add(parents[last])
    around = found = elements.pop()
    while around > 0:
        if names[around] in BODIES:
            return around
        around = parents[around]
    return found


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best-scoring region: blocks joined by blank lines, white space inside each reduced to single spaces."""
    total = best = 0.0
    start = first = last = 0
    parts, parents, names = tokens(page or "")
    for i, (tag, text, side, _) in enumerate(parts):
        if not side:
            total += weights.get(tag, weights["other"]) if tag else len(text.split()) * weights["words"]
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    elements = {element for tag, text, side, element in parts[first:last] if not (tag or side) and text.strip()}
    content = _element_around(elements, parents, names) if elements else 0
    if names[content] not in ("", "html", "body"):
        within = [False] * len(parents)
        for i in range(content, len(parents)):
            within[i] = i == content or within[parents[i]]
        places = [i for i, part in enumerate(parts) if within[part[3]]]
        first, last = places[0], places[-1] + 1
    blocks = [[]]
    for tag, text, side, _ in parts[first:last]:
        if tag and tag not in INLINE:
            blocks.append([])
        elif tag == "br":
            blocks[-1].append(" ")
        elif not tag and not side:
            blocks[-1].append(text)
    texts = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n\n".join(t for t in texts if t)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each tag occurs inside and outside the labelled content."""
    for batch in batches:
        counts: Counter[tuple[str, bool]] = Counter()
        for page in batch["html"]:
            inside = False
            for tag, _, side, _ in tokens(page)[0]:
                if tag == "article":
                    inside = not inside
                elif tag and not side:
                    counts[tag, inside] += 1
        yield pd.DataFrame([(t, i, n) for (t, i), n in counts.items()], columns=["tag", "inside", "n"])


def learn_weights(pages: DataFrame, max_labelled: int = MAX_LABELLED) -> dict[str, float]:
    """Weights of words and tags from pages that mark their content with an article element.

    A tag costs the more, the more often it stands outside the content; tags that occur mostly in
    content cost nearly nothing, so short paragraphs are not cut off.  At most ``max_labelled`` pages
    are used: those with the smallest hashes, which are found before any page is moved.
    """
    labelled = pages.where(F.col("html").contains("<article")).select("html", F.xxhash64("html").alias("key"))
    last = labelled.select("key").distinct().orderBy("key").limit(max_labelled).agg(F.max("key")).first()[0]
    counts = (labelled.where(F.col("key") <= F.lit(last)).select("html").mapInPandas(_count, "tag string, inside boolean, n long")
              .groupBy("tag").agg(F.sum(F.when(F.col("inside"), F.col("n"))).alias("inside"), F.sum("n").alias("n")).collect())
    weights = {"words": 1.0, "other": -0.5}
    for row in counts:
        outside = (row["n"] - (row["inside"] or 0) + 0.5) / (row["n"] + 1)
        weights[row["tag"]] = min(0.0, math.log(1 - outside)) if outside > 0.2 else -0.01 * outside
    return weights


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """page_id, url and text of every page; the text is empty where a page is null, empty or has no content.

    ``pages`` has page_id, url and html; other columns are ignored.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                                "text": [main_text(p, weights) for p in batch["html"]]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kind}, url string, text string")


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
