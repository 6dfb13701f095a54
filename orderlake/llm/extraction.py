"""Main text of HTML pages by scoring the page's tree.

Parts that are never article text (menus, footers, forms, scripts, adverts, comments)
are left out by their tags and names, unless the element wraps the article. Every paragraph passes points for its length and
commas to the elements around it, less to the outer ones; an element's score is
discounted by the share of its text that lies in links. The article that holds the best
element is kept. Without one, the best element is kept with all paragraph text beside it
and beside the elements around it, however short.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that begin a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that never hold article text.
DROPPED = frozenset("aside button dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
# Words in a class, id or role that name parts around an article.
AROUND = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer login masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
# Words beside them in the name of such a part: "site-footer", "related-posts". With any other word,
# a name tells the subject of a text: "related-work", "share-price".
GENERIC = frozenset(
    "area article articles bar block bottom box button buttons container content desktop global group header inner item items left "
    "link links list main mobile module page pages panel post posts right section site strip top widget widgets wrap wrapper".split()
)
# Words that are subjects of articles as well; within an article, such a part must also look like one.
SUBJECTS = frozenset("banner login menu modal navigation notice notices popup related search share sharing signup social sponsor subscribe".split())
SHORT_PART = 200
# Elements that hold running text, whatever their names.
TEXT_ELEMENTS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th tr".split())
# Those of them that can hold more text than the article itself.
LONG = frozenset("comment comments consent cookie cookies disqus modal popup".split())
# Elements whose text is a paragraph, whatever its length; other text is one if it is long or ends like a sentence.
PARAGRAPHS = frozenset("blockquote dd dt figcaption li p pre summary td th".split())
PARAGRAPH_CHARS, SENTENCE_ENDS = 40, tuple(".!?:…。！？।؟")
# Text beside the best element has a smaller share of its characters in links.
MOST_LINKED = 0.3
# Elements whose end tag may be left out, and the start tags that end them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "p": BLOCKS}


class Page(HTMLParser):
    """Blocks of text of a page in order, each with its element and its characters in links."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.out = ["#page"], [0], [False]
        self.names, self.in_article = [frozenset()], [False]
        self.open, self.open_tags = [0], Counter()
        self.links, self.linked, self.pieces = 0, 0, []
        self.blocks: list[tuple[int, str, int]] = []
        self.feed(html)
        self.close()
        self.end_block()
        self.leave_out(LONG)
        self.leave_out(AROUND | {"form", "header"})

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text and not self.out[self.open[-1]]:
            self.blocks.append((self.open[-1], text, min(self.linked, len(text))))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in DROPPED:
            self.end_block()
            top = self.tags[self.open[-1]]
            if tag in ENDED_BY.get(top, ()):
                self.leave()
            parent = self.open[-1]
            self.tags.append(tag)
            self.parents.append(parent)
            self.in_article.append(self.in_article[parent] or self.tags[parent] in ("article", "main"))
            hidden = tag not in ("html", "body", "main") and any(k == "hidden" for k, _ in attrs)
            self.out.append(self.out[parent] or tag in DROPPED or hidden)
            self.names.append(self.around_names(tag, attrs))
            self.open.append(len(self.tags) - 1)
            self.open_tags[tag] += 1
        elif tag == "a":
            self.links = int(any(k == "href" for k, _ in attrs))
        elif tag in ("br", "hr", "img"):
            self.pieces.append(" ")

    def leave(self) -> str:
        """Close the innermost open element and return its tag."""
        tag = self.tags[self.open.pop()]
        self.open_tags[tag] -= 1
        return tag

    def around_names(self, tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        """Words that name the newest element as a part around an article."""
        if tag in ("html", "body", "main") or tag in TEXT_ELEMENTS:
            return frozenset()
        names = {tag} & {"form", "header"}
        for name in " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split():
            words = set(re.findall("[a-z]+", name))
            if words <= AROUND | GENERIC:
                names |= words & (AROUND | {"header"})
        return frozenset(names - {"header"} if self.in_article[-1] else names)

    def leave_out(self, words: frozenset[str]) -> None:
        """Leave out the elements named by one of the words, but none that wraps the article.

        A wrapper holds an article or main element, or most of the text outside links while
        no article is elsewhere. A part that can be longer than the article counts as one
        only if it holds the page's title, its main element or all of its text. Within an
        article, a part named by a possible subject is left out if it is mostly links or short.
        """
        if not any(words & names for names in self.names):
            return
        plain, linked, titles, mains, articles, headings = ([0] * len(self.tags) for _ in range(6))
        for node, text, links in self.blocks:
            plain[node] += len(text) - links
            linked[node] += links
            titles[node] += self.tags[node] == "h1"
            headings[node] += is_heading(self.tags[node])
        for i in range(len(self.tags) - 1, 0, -1):
            parent, tag = self.parents[i], self.tags[i]
            for sums in (plain, linked, titles, mains, articles, headings):
                sums[parent] += sums[i]
            mains[parent] += tag == "main"
            articles[parent] += tag in ("article", "main") and plain[i] > linked[i]
        for i in range(1, len(self.tags)):
            wraps = True
            if self.names[i] & words & LONG:
                wraps = titles[i] or mains[i] or plain[i] == plain[0]
            elif self.in_article[i] and self.names[i] & words and self.names[i] <= SUBJECTS:
                wraps = linked[i] < MOST_LINKED * (plain[i] + linked[i]) and (headings[i] or plain[i] > SHORT_PART)
            elif self.names[i] & words:
                own = articles[i] + (self.tags[i] == "article" and plain[i] > linked[i])
                wraps = articles[i] and not self.in_article[i] or 2 * plain[i] > plain[0] and own == articles[0]
            self.out[i] = self.out[i] or self.out[self.parents[i]] or not wraps
        self.blocks = [block for block in self.blocks if not self.out[block[0]]]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as browsers do, the slash is ignored

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        elif self.open_tags[tag] > 0:
            self.end_block()
            while self.leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        self.linked += len(data) * self.links


def is_heading(tag: str) -> bool:
    return tag[:1] == "h" and tag[1:].isdigit()


def is_paragraph(tag: str, text: str) -> bool:
    return tag in PARAGRAPHS or len(text) >= PARAGRAPH_CHARS or text.endswith(SENTENCE_ENDS)


def main_text(html: str) -> str:
    """Text of the article of one page; empty if it has none."""
    page = Page(html)
    scores, own, chars, linked, paragraphs = ([0.0] * len(page.tags) for _ in range(5))
    for node, text, links in page.blocks:
        points = 1 + text.count(",") + len(text) / 100
        # A paragraph's own element is no container; its points start at the parent.
        if page.tags[node] in ("p", "pre", "li", "td", "blockquote") or page.tags[node][:1] == "h":
            own[node] += points
            scores[page.parents[node]] += points
        else:
            scores[node] += points
        chars[node] += len(text)
        linked[node] += links
        paragraphs[node] += is_paragraph(page.tags[node], text)
    for i in range(len(page.tags) - 1, 0, -1):  # elements come after those around them
        scores[page.parents[i]] += scores[i] / 2
        for sums in (chars, linked, paragraphs):
            sums[page.parents[i]] += sums[i]
    scores = [a + b for a, b in zip(scores, own, strict=True)]
    if not page.blocks:
        return ""
    worth = [s * (1 - x / n) if n else 0.0 for s, x, n in zip(scores, linked, chars, strict=True)]
    best = max(range(len(worth)), key=lambda i: (worth[i], i))
    node = best
    while node and page.tags[node] != "article":
        node = page.parents[node]
    best = node or best
    kept = {best}
    beside = set()
    if not node:
        path, node = set(), best
        while node and page.tags[node] != "main":
            path.add(node)
            node = page.parents[node]
            beside.add(node)
        for i in range(1, len(worth)):
            if page.parents[i] in beside and i not in path and not page.names[i] and linked[i] < MOST_LINKED * chars[i]:
                if paragraphs[i] or is_heading(page.tags[i]):
                    kept.add(i)
    inside = [False] * len(page.tags)
    for i in range(len(inside)):
        inside[i] = i in kept or (i > 0 and inside[page.parents[i]])
    loose = lambda node, text, links: node in beside and links < MOST_LINKED * len(text) and is_paragraph(page.tags[node], text)
    return " ".join(text for node, text, links in page.blocks if inside[node] or loose(node, text, links))


def extract(pages: DataFrame) -> DataFrame:
    """Add `text`, the main text of each whole `html`, and `n_chars`, its characters.

    Character references are decoded. White space inside a block becomes one space, and
    blocks are joined in page order by one space. Null, empty and text-free pages give an
    empty text. Broken markup is read as far as it can be. Repeated rows stay. Columns of
    these names are replaced.
    """

    @F.arrow_udf("string")
    def texts(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "") for page in html.to_pylist()], pa.string())

    return pages.withColumn("text", texts("html")).withColumn("n_chars", F.length("text").cast("long"))
