"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block of a page becomes one line, and parts that can't be article
text (menus, footers, forms, adverts and the like) become gaps. The text lengths summed over a
sliding window of lines then surge where the article begins and dive to nothing where it ends;
everything between the two points is kept, short lines included.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW = 3  # lines summed at a time; so many empty lines in a row end a text
PARAGRAPH = 80  # characters of text in a line that no label or button has

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|svg|iframe|object)\b"
    r".*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-z][^>]*>", re.IGNORECASE | re.DOTALL)

_BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre
section summary table tbody tfoot thead tr ul""".split())
_SPACED = {"br", "td", "th", "option", "img"}
_EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
_NOT_TEXT = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "label"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CELLS = {"td", "th"}
_CONTAINERS = {"div", "center", "article", "main", *_CELLS}  # other elements are part of a text
_NESTED = (_BLOCKS | _CELLS) - {"html", "body"}  # elements whose nesting is followed
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_HIDDEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")
# Names that tell what an element has or lacks, such as has-sidebar or ad-free, not what it is.
_ABOUT_OTHERS = re.compile(r"\b(?:has|no|non|not|with|without)[-_][\w-]+|[\w-]+[-_]free\b")
_BOILERPLATE = set("""ad ads advert advertisement advertising adverts alert banner breadcrumb
breadcrumbs complementary consent contentinfo cookie cookies disqus footer gdpr
login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
promoted promotion recommended related replies reply search share sharing sidebar signup social
sponsor sponsored subscribe toolbar widget""".split())
_COMMENTS = {"comment", "comments"}  # not even an article among them is the page's own
_ADVERTS = {"ad", "ads", "advert", "advertisement", "sponsored"}
_CONTENT = {"article", "content", "main", "post", "entry", "story", "page", "wrapper", "container",
            "layout"}

# For a start tag, the open elements that it ends and those that it can't reach beyond.
_ENDS = {tag: [({"p"}, {"table", *_CELLS})] for tag in _BLOCKS}
for _tags, _ended in (({"li"}, {"li"}), ({"dt", "dd"}, {"dt", "dd"})):
    for _tag in _tags:
        _ENDS[_tag].append((_ended, _NESTED - {"address", "div", "p"}))
for _tag in _CELLS:
    _ENDS[_tag] = [(_CELLS, {"tr", "table"})]
_ENDS["tr"].append(({"tr", "caption"}, {"table"}))
for _tag in ("thead", "tbody", "tfoot"):
    _ENDS[_tag].append(({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}))


class _Line(NamedTuple):
    text: str
    in_links: int  # characters of link text
    in_article: bool  # within an element that the page itself marks as its article
    in_heading: bool
    place: int  # number of the container that the line is part of, 0 for the page itself

    @property
    def own(self) -> int:
        """Characters that aren't link text."""
        return max(0, len(self.text) - self.in_links)


def _is_boilerplate(tag: str, attributes: str, in_article: bool, by_name: bool) -> bool:
    if tag in _NOT_TEXT or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    values: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), value.strip("\"'").lower())
    if values.get("hidden", "false") != "false" or _HIDDEN.search(values.get("style", "")):
        return True

    def words(text: str | None) -> list[str]:
        return _WORDS.findall(_ABOUT_OTHERS.sub(" ", text or ""))

    named = {*words(values.get("class")), *words(values.get("role"))}
    # The id of a heading or of an article's section is made from its title: "related-work".
    if tag not in _HEADINGS and not (in_article and (tag == "section" or "section" in named)):
        named.update(words(values.get("id")))
    if tag not in _NESTED:  # part of a line, unless it is an advert
        return bool(named & _ADVERTS)
    if tag in ("article", "main"):
        return bool(named & {"comment", "comments", "reply"})
    return bool(named & _COMMENTS or by_name and named & _BOILERPLATE and not named & _CONTENT)


def _end_elements(opened: list[str], tag: str, closing: bool, skipped: int) -> None:
    """Take the elements that a tag ends off the list of open ones, as HTML does.

    End tags of p, li, table cells and the like may be left out. ``skipped`` is the place of the
    skipped element, counted from one.
    """
    if closing:
        if tag in opened:
            at = len(opened) - 1 - opened[::-1].index(tag)
            # A stray end tag in a table doesn't end what the table is in.
            if at >= skipped - 1 or tag == "table" or "table" not in opened[at:]:
                del opened[at:]
        return
    for ended, limits in _ENDS.get(tag, ()):
        if ended.isdisjoint(opened):
            continue
        for at in range(len(opened) - 1, -1, -1):
            if opened[at] in ended:
                del opened[at:]
            elif opened[at] in limits:
                break


def lines_of(page: str, by_name: bool = True) -> tuple[list[_Line], list[int]]:
    """The page's blocks as lines, without the parts that can't be article text.

    Outside of articles, such a part leaves a gap of WINDOW empty lines. Parts are known by their
    tag and by the names that the page gives them; without ``by_name``, only comments are. Also
    returns for each container the one around it. A container of a single line counts as a paragraph
    of the container around it.
    """
    lines: list[_Line] = []
    pieces: list[str] = []
    link_chars = 0
    opened: list[str] = []
    places: list[int] = []  # container of each open element, itself included
    around = [0]  # for each container the one that it is in
    place, in_heading = 0, False
    skipped, in_article, in_link = 0, 0, False  # place of the skipped element, from one

    def end_line() -> None:
        nonlocal link_chars
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                lines.append(_Line(text, link_chars, in_article > 0, in_heading, place))
            pieces.clear()
        link_chars = 0

    def add(text: str) -> None:
        nonlocal link_chars, place, in_heading
        if text and not skipped:
            if not pieces:
                place = places[-1] if places else 0
                in_heading = not _HEADINGS.isdisjoint(opened[-1:])
            pieces.append(text)
            if in_link:
                link_chars += len(text)

    at = 0
    for found in _MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        closing, tag = found[2], (found[3] or "").lower()
        if not tag:
            continue
        followed = tag in _NESTED or skipped and tag == opened[skipped - 1]
        if followed or tag in _ENDS:
            own = skipped and closing and tag == opened[skipped - 1]
            _end_elements(opened, tag, bool(closing), skipped)
            del places[len(opened):]
            if skipped and len(opened) < skipped:
                skipped = 0
                if own:
                    continue
        boilerplate = not (skipped or closing or tag in _EMPTY) and _is_boilerplate(
            tag, found[4], in_article > 0, by_name)
        if not closing and tag not in _EMPTY and (followed or boilerplate):
            outer = places[-1] if places else 0
            if tag in _CONTAINERS:
                around.append(outer)
                outer = len(around) - 1
            opened.append(tag)
            places.append(outer)
        if skipped:
            continue
        if boilerplate:
            if tag in _NESTED:
                end_line()
                if not in_article:
                    lines.extend([_Line("", 0, False, False, 0)] * WINDOW)
            skipped = len(opened)
            continue
        if tag in _BLOCKS:
            end_line()
        elif tag in _SPACED:
            add(" ")
        if tag == "a":
            in_link = not closing
        elif tag in ("article", "main"):
            in_article = max(0, in_article + (-1 if closing else 1))
    add(page[at:])
    end_line()
    held = [0] * len(around)
    for line in lines:
        held[line.place] += 1
    for inner in range(len(around) - 1, 0, -1):
        held[around[inner]] += held[inner]
    part_of = [0]
    for inner in range(1, len(around)):
        part_of.append(inner if held[inner] > 1 else part_of[around[inner]])
    return [line._replace(place=part_of[line.place]) for line in lines], around


def _texts(lines: list[_Line], marked: bool) -> list[list[_Line]]:
    """Stretches of lines from where the summed lengths surge to where they dive to nothing."""
    sizes = [len(line.text) * line.in_article if marked else line.own for line in lines]
    texts, inside = [], False
    for at, (line, size) in enumerate(zip(lines, sizes)):
        if not inside and size:
            texts.append([])
        inside = bool(size or inside and sum(sizes[at:at + WINDOW]))
        if inside and line.text and (line.in_article or line.own or not marked):
            texts[-1].append(line)
    return texts


def _whole_article(texts: list[list[_Line]], around: list[int]) -> list[list[_Line]]:
    """All texts in the innermost container that holds the longest one and all that read like it.

    These have a heading or a paragraph, unlike the short lines around an article.
    """
    def containers(line: _Line) -> list[int]:
        path = [line.place]
        while path[-1]:
            path.append(around[path[-1]])
        return path

    longest = max(texts, key=lambda text: sum(line.own for line in text), default=[])
    sure = [line for text in texts for line in text
            if text is longest or text[0].in_heading or any(x.own >= PARAGRAPH for x in text)]
    shared = set.intersection(*[set(containers(line)) for line in sure]) if sure else {0}
    return [text for text in texts if max(shared) in containers(text[0])]


def main_text(page: str | None) -> str:
    """The blocks of the article, one a line; empty if the page has none."""
    lines, around = lines_of(page or "")
    marked = any(line.in_article for line in lines)
    if not marked:  # a name may belong to an element that holds the article
        unnamed, _ = lines_of(page or "", by_name=False)
        marked = any(line.in_article for line in unnamed)
        lines = unnamed if marked else lines
    texts = _texts(lines, marked)
    if not marked:
        texts = _whole_article(texts, around)
    return "\n".join(line.text for text in texts for line in text)


@F.arrow_udf(returnType=StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """Add the main text of every page as ``text``, replacing a column of that name.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by line ends. Null and empty pages, and pages without an article, have an empty text.
    Pages are read whole and one by one, without a shuffle: repeated pages have the same text each,
    and an empty table stays empty.
    """
    return pages.withColumn("text", _main_texts(pages[f"`{page}`"]))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
