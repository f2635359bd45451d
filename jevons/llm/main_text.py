"""Extract the main text of web pages with two passes of block rules.

A page is cut into blocks at block-level tags. The first pass decides blocks by themselves: menus,
footers, forms and the like are out; blocks that are mostly links are out, headings of an article
excepted; long blocks are in if they have the little words of running text or if the page's language
has no list of these. Short blocks say too little for that. The second pass gives
them the label of the nearest decided block, within the article element where a page has one.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from jevons.llm.rows import map_rows

NAME = r"[a-zA-Z][a-zA-Z0-9:-]*"
OTHER = r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
#: Quotes open a value only after an equals sign. A tag that does not end outside of them matches without its last group.
TAG = re.compile(rf"""{OTHER}|<(/?)({NAME})(?:((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')|=)*+)>)?""", re.DOTALL)
#: For pages with such a tag: every tag ends at the next bracket.
LOOSE_TAG = re.compile(rf"{OTHER}|<(/?)({NAME})([^>]*)>", re.DOTALL)
#: Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title"}
#: Elements that hold everything but the article.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NAMES = re.compile(r"""(?<![^\s"'])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Class, id and role names that mark the same things on pages built from plain div elements. They count
#: as a whole: "site-footer" and "cookie-notice" do, "has-sidebar", "related-work" and "share-price" do not.
_ASIDE_WORD = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|masthead|"
               r"menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|related|replies|share|sharing|sidebar|social|"
               r"sponsored|subscribe|toolbar|widget)")
_PLACE_WORD = (r"(?:area|articles|bar|block|bottom|box|buttons?|container|global|icons|inner|items?|left|links?|lists?|main|media|"
               r"mobile|outer|page|posts|primary|right|secondary|section|site|slot|stories|thread|top|unit|wrap|wrapper|\d+)")
ASIDE_NAME = re.compile(rf"(?:{_PLACE_WORD}[-_]+)*{_ASIDE_WORD}(?:[-_]+(?:{_ASIDE_WORD}|{_PLACE_WORD}))*", re.IGNORECASE)
#: Frequent little words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a and are as at be by for from has have in is it not of on or that the this to was with "
    "auf aus das dem den der des die ein eine er es für ist mit nicht sich sie und von zu "
    "au avec ce dans du elle en est et il la le les ne pas pour que qui sur un une "
    "al como con del el la las lo los más no para por que se su un una y".split())
LONG_BLOCK = 70  # characters from which a block can be decided by its words
STOP_WORD_SHARE = 0.2
LINK_SHARE = 0.5


@dataclass
class Block:
    inside: bool  # of an article or main element
    aside: bool
    named: bool  # aside by the name of an element around it only
    heading: str = ""
    listed: bool = False  # an item of a list
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    good: bool | None = None

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def has_aside_name(element: str, attributes: str) -> bool:
    """Whether a class, id or role says that an element is no part of the article.

    Ids of headings and of elements within a line are link targets and say nothing.
    """
    target = element in HEADINGS or element in INLINE
    return any(ASIDE_NAME.fullmatch(name) for kind, *values in NAMES.findall(attributes)
               if not (target and kind.lower() == "id") for name in "".join(values).split())


def page_blocks(page: str) -> list[Block]:
    """Blocks of text in page order; unclosed elements end with the element around them."""
    blocks, stack, at = [Block(False, False, False)], [], 0
    inside = aside = named = links = items = 0
    pattern, last = TAG, page.rfind(">") + 1
    while at <= len(page):
        tag = pattern.search(page, at, last)
        if tag and tag[2] and tag[3] is None:
            pattern = LOOSE_TAG
            continue
        text = page[at:tag.start()] if tag else page[at:].partition("<!--")[0]
        if text:
            text = html.unescape(text)
            blocks[-1].parts.append(text)
            blocks[-1].linked += len(text.strip()) if links else 0
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            break
        if not name:
            continue
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag[1]:
            if any(name == e[0] for e in stack):
                while stack:
                    closed, *was = stack.pop()
                    inside, aside, named, links, items = (n - w for n, w in zip((inside, aside, named, links, items), was, strict=True))
                    if closed == name:
                        break
        elif name not in VOID and not tag[3].endswith("/"):
            if name == "main":  # elements around it hold the article, whatever they are called
                stack, named = [(*e[:3], False, *e[4:]) for e in stack], 0
            marks = (name in {"article", "main"},
                     name in ASIDE or name == "header" and not inside,
                     name not in {"html", "body", "main"} and bool(tag[3]) and has_aside_name(name, tag[3]),
                     name == "a", name == "li")
            stack.append((name, *marks))
            inside, aside, named, links, items = (n + m for n, m in zip((inside, aside, named, links, items), marks, strict=True))
        if name not in INLINE:
            blocks.append(Block(inside > 0, aside > 0, named > 0, name if name in HEADINGS and not tag[1] else "", items > 0))
    return [b for b in blocks if b.text]


def is_running_text(text: str) -> bool:
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_WORD_SHARE * len(words)


def is_latin(text: str) -> bool:
    letters = [c for c in text if c.isalpha()]
    return 2 * sum(c < "\u0250" for c in letters) >= len(letters)


def decide(block: Block, by_words: bool, in_article: bool) -> bool | None:
    """First pass: True or False where the block itself says enough, else None.

    Long blocks are judged by their little words if ``by_words``, unless their script has no list of them.
    """
    text = block.text
    if in_article and block.heading:
        return True if block.heading == "h1" else None
    if block.linked > LINK_SHARE * len(text) and not (in_article and not block.listed and len(text) >= LONG_BLOCK):
        return False
    if len(text) < LONG_BLOCK:
        return None
    return not by_words or not is_latin(text) or is_running_text(text)


def settle_short(blocks: list[Block]) -> None:
    """Second pass: undecided blocks take the label of the nearest decided one, the good one on a tie."""
    decided = [(i, b.good) for i, b in enumerate(blocks) if b.good is not None]
    at = 0
    for i, block in enumerate(blocks):
        if block.good is None:
            while at < len(decided) and decided[at][0] < i:
                at += 1
            near = [(abs(j - i), not good) for j, good in decided[max(at - 1, 0):at + 1]]
            block.good = not min(near)[1] if near else True


def main_text(page: str) -> str:
    """The article's blocks joined by one space, white space within them made single spaces."""
    found = [b for b in page_blocks(page) if not b.aside]
    blocks = [b for b in found if not b.named]
    if not any(b.inside or len(b.text) >= LONG_BLOCK and b.linked <= LINK_SHARE * len(b.text) for b in blocks):
        blocks = found  # the name belongs to an element that holds the article
    has_article = any(b.inside for b in blocks)
    blocks = [b for b in blocks if b.inside == has_article]
    # Where no long block reads like a language with a list of little words, length has to do.
    by_words = not has_article and any(len(b.text) >= LONG_BLOCK and is_running_text(b.text) for b in blocks)
    for block in blocks:
        block.good = decide(block, by_words, has_article)
    settle_short(blocks)
    return " ".join(b.text for b in blocks if b.good)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    Null or empty html gives an empty text and 0; repeated rows are extracted each; columns other
    than page_id, url and html are ignored.
    """
    def extract(rows):
        for page_id, url, page in rows:
            text = main_text(page or "")
            yield page_id, url, text, len(text)

    return map_rows(pages.select("page_id", "url", "html"), extract,
                    "page_id BIGINT, url STRING, text STRING, n_chars BIGINT")
