"""Main text of web pages as the run of tokens with the largest sum of scores.

Words score above zero and tags below, so the best contiguous run is where words are dense. Words beside
the article of a page that marks one, such as those of its menus, count against a run. The scores are
learned from labelled pages, which are pages that mark their own article. One linear scan finds the best
run (Kadane's algorithm).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns
from quarry.sources.tables import read_table

# A comment, an element whose content is no text, another tag, or text up to the next of these.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|title|iframe|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text><?[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements that hold no part of an article.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog"}
# Names that say the same in a class, id or role, alone or with words that only tell a place or shape.
ASIDE_NAMES = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo promos promotion related replies reply search share sharing side sidebar social sponsor sponsored subscribe widget widgets".split()
)
FRAME_NAMES = set(
    "area articles bar block bottom box button buttons container feed form global icons inner item items left link links list outer "
    "panel policy posts primary reader right row secondary site slot thread top unit user wrap wrapper".split()
)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\d_a-zA-Z]+")
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
OPTIONAL_END = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}  # closed by the next of their kind
DEFAULT_WORD, DEFAULT_TAG, LEAST = 1.0, -0.1, 0.01
BESIDE, DEFAULT_BESIDE = "word beside the article", -1.0

# Where a token stands: in no marked part, in an aside, in a marked article, in one inside an aside (such as
# a reader's comment, or the article of a page that is one large form), in an aside of an article.
PLAIN, SIDE, MARKED, WRAPPED, INNER = range(5)

Token = tuple[str, str, int]  # a tag's name, "word", "link word" or "aside"; text; place


def is_aside_name(name: str) -> bool:
    parts = {part.lower() for part in NAME_PART.findall(name) if len(part) > 1}
    return not parts.isdisjoint(ASIDE_NAMES) and parts <= ASIDE_NAMES | FRAME_NAMES


def is_aside(name: str, rest: str, in_article: bool) -> bool:
    if name in ("html", "body"):
        return False
    if name in ASIDE and not (name == "header" and in_article):  # an article's header holds its title
        return True
    return "=" in rest and any(is_aside_name(word) for values in ATTRIBUTE.findall(rest) for word in "".join(values).split())


class Elements:
    """The open elements, and at which depth an article and asides around or inside it began."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.side = self.article = self.inner = 0

    def place(self) -> int:
        if self.inner:
            return INNER
        if self.article:
            return WRAPPED if self.side else MARKED
        return SIDE if self.side else PLAIN

    def cut(self, depth: int) -> None:
        del self.names[depth:]
        self.side, self.article, self.inner = (0 if at > depth else at for at in (self.side, self.article, self.inner))

    def close(self, name: str) -> None:
        for depth in range(len(self.names) - 1, -1, -1):
            if self.names[depth] == name:
                return self.cut(depth)
            if name in INLINE and self.names[depth] not in INLINE:
                return  # a stray end of <b> closes no paragraph

    def close_optional(self, name: str) -> None:
        depth = len(self.names)
        while depth and self.names[depth - 1] in INLINE:
            depth -= 1
        if depth and self.names[depth - 1] == name:
            self.cut(depth - 1)

    def open(self, name: str, rest: str) -> bool:
        """Enter an element; true if an aside begins with it."""
        self.names.append(name)
        depth, aside = len(self.names), not self.inner and is_aside(name, rest, self.article > 0)
        if self.article:
            self.inner = self.inner or depth * aside
            return aside
        if name in ARTICLE and not aside:
            self.article = depth
        aside = aside and not self.side
        self.side = self.side or depth * aside
        return aside


def tokens(html: str) -> list[Token]:
    """Tags and texts of a page. An aside begins with the token "aside" and has no others but texts."""
    found: list[Token] = []
    elements = Elements()
    for match in TOKEN.finditer(html):
        name, text = match["name"], match["text"]
        if text is not None:
            found.append(("link word" if "a" in elements.names else "word", text, elements.place()))
            continue
        if name is None:
            continue
        name, place = name.lower(), elements.place()
        if match["end"]:
            elements.close(name)
        else:
            if name in OPTIONAL_END:
                elements.close_optional(name)
            place = elements.place()
            if name not in EMPTY and not match["rest"].endswith("/") and elements.open(name, match["rest"]):
                found.append(("inline aside" if name in INLINE else "aside", "", place))
                continue
        if place not in (SIDE, INNER):
            found.append((name, "", place if elements.place() == place else PLAIN))
    return found


def main_place(found: list[Token]) -> int:
    """The place whose text is the page's own: a marked article, else what is longer of unmarked text and
    an article inside an aside."""
    words = Counter()
    for _, text, place in found:
        words[place] += len(text.split())
    return MARKED if words[MARKED] else WRAPPED if words[WRAPPED] > words[PLAIN] else PLAIN


def count_tokens(html: str) -> list[tuple[str, int, int]]:
    """How often each kind of token stands in the marked article of a page, and how often elsewhere.

    Asides aren't counted: those around an article don't tell what one amid unmarked text should cost.
    """
    inside, outside = Counter(), Counter()
    found = tokens(html)
    main = main_place(found)
    for kind, text, place in found:
        if kind.endswith("aside"):
            continue
        n = len(text.split()) if kind.endswith("word") else 1
        (inside if place == main else outside)[kind] += n
        if kind.endswith("word") and place != main:
            outside[BESIDE] += n
    return [(kind, inside[kind], outside[kind]) for kind in {*inside, *outside}]


def labelled_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``html`` of the pages that mark exactly one article, and its hash ``h``."""
    html = F.col(html_col)
    marked = F.size(F.split(F.lower(html), "<(?:article|main)[ >]")) == 2
    return pages.where(marked).select(html.alias("html"), F.xxhash64(html).alias("h"))


def learn_scores(pages: DataFrame, html_col: str = "html", limit: int = 1000) -> dict[str, float]:
    """Scores from up to ``limit`` different pages that mark exactly one article, chosen by a hash: how
    much likelier each kind of token is inside the article.

    Words keep a score above zero, tags and words beside the article one below. Kinds not seen have
    defaults. Pages are counted where they lie; only the sums reach the driver.
    """
    rows = labelled_pages(pages, html_col)
    last = rows.select("h").distinct().orderBy("h").limit(limit).agg(F.max("h")).first()[0]

    def make():
        return lambda pages: [[count_tokens(html) for html in pages]]

    fields = "counts array<struct<kind: string, inside: long, outside: long>>"
    counted = add_columns(rows.where(F.col("h") <= last), "html", fields, make, without=["html"]).dropDuplicates(["h"])
    sums = counted.select(F.inline("counts")).groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    scores = {r["kind"]: math.log((r["inside"] + 0.5) / (r["outside"] + 0.5)) for r in sums.collect()}
    return {k: max(v, LEAST) if k in ("word", "link word") else min(v, -LEAST) for k, v in scores.items()}


def token_scores(found: list[Token], main: int, scores: dict[str, float]) -> list[float]:
    """What each token adds to a run. The words of an aside add nothing where they can lie amid the main text."""
    values = []
    for kind, text, place in found:
        if not kind.endswith("word"):
            values.append(scores.get(kind, DEFAULT_TAG))
        elif place == main:
            values.append(len(text.split()) * scores.get(kind, DEFAULT_WORD))
        elif place == INNER or main == PLAIN:
            values.append(0.0)
        else:
            values.append(len(text.split()) * scores.get(BESIDE, DEFAULT_BESIDE))
    return values


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the largest sum, the first and shortest of equals."""
    best, best_start, best_end, total, start = 0.0, 0, 0, 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, best_start, best_end = total, start, i + 1
    return best_start, best_end


def main_text(html: str | None, scores: dict[str, float]) -> str:
    """The blocks of the best run, a line each, with references decoded and white space squeezed."""
    found = tokens(html or "")
    main = main_place(found)
    start, end = best_run(token_scores(found, main, scores))
    blocks = [[]]
    for kind, text, place in found[start:end]:
        if kind.endswith("word"):
            if place == main:
                blocks[-1].append(unescape(text))
        elif kind == "br":
            blocks[-1].append(" ")
        elif kind not in INLINE and kind != "inline aside":
            blocks.append([])
    return "\n".join(line for block in blocks if (line := " ".join("".join(block).split())))


def add_main_text(pages: DataFrame, scores: dict[str, float], html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add each page's main text; a null or empty page has an empty one."""

    def make():
        return lambda pages: [[main_text(html, scores) for html in pages]]

    return add_columns(pages, html_col, f"`{text_col}` string", make)


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_table(spark, root, "pages", ["page_id", "url", "html"])
    found = add_main_text(pages, learn_scores(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
