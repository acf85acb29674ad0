"""Block elements of an HTML page as a tree, with their text."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements whose text is never shown as part of the page's text.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "select", "button", "textarea", "head", "title", "audio", "video", "datalist"}
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# An element that starts while one of these is open ends it, unless one of the second set lies between.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "td", "th"}, {"table"}),
}
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass
class Block:
    """One block element; ``parent`` is its place in the page's list, always before its own."""

    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    chars: int = 0
    # Of the block and all blocks below it.
    all_chars: int = 0
    link_chars: int = 0
    mark: str | None = None


class PageTree(HTMLParser):
    """Reads a page into ``blocks`` and ``runs``: places of blocks with the text they hold, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks, self.runs = [Block("html", -1)], []
        self.open, self.links, self.silent = [0], 0, []
        self.feed(html)
        # A page may end inside a tag or comment; what is left is markup, not text.
        if not self.rawdata.startswith("<"):
            self.close()
        for block in self.blocks:
            block.all_chars = block.chars
        for block in reversed(self.blocks[1:]):
            self.blocks[block.parent].all_chars += block.all_chars
            self.blocks[block.parent].link_chars += block.link_chars

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent and tag in BLOCKS and self.silent[0] in ("head", "title"):
            self.silent.clear()
        if tag in SILENT or self.silent and tag in BLOCKS - VOID:
            self.silent.append(tag)
        if self.silent:
            return
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.handle_data(" ")
        if tag not in BLOCKS:
            return
        if self.blocks[self.open[-1]].tag == "p":
            self._leave()
        ended, within = ENDED_BY.get(tag, (set(), set()))
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.blocks[self.open[depth]].tag
            if name in within:
                break
            if name in ended:
                del self.open[depth:]
                break
        given = dict(attrs)
        names = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(given.get(k) or "" for k in ("class", "id", "role", "itemprop", "aria-label"))).lower())
        if "hidden" in given or given.get("aria-hidden") == "true" or HIDDEN.search(given.get("style") or ""):
            names.append("(hidden)")
        self.blocks.append(Block(tag, self.open[-1], names, mark=given.get("data-mark")))
        self.links = 0
        if tag not in VOID:
            self.open.append(len(self.blocks) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.silent:
            # An end tag ends all open elements of a silent kind, but only the innermost block.
            places = [i for i, name in enumerate(self.silent) if name == tag]
            del self.silent[places[0 if tag in SILENT else -1]:]
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.blocks[self.open[depth]].tag == tag:
                    self.silent.clear()
                    del self.open[depth:]
                    self.links = 0
                    break

    def _leave(self) -> None:
        self.open.pop()
        self.links = 0

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # In HTML the slash says nothing: <div/> opens a block. Foreign elements like <svg/> do end there.
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        place = self.open[-1]
        if self.runs and self.runs[-1][0] == place and self.runs[-1][2] == len(self.blocks):
            self.runs[-1][1].append(data)
        else:
            self.runs.append((place, [data], len(self.blocks)))
        n = len(data) - data.count(" ") - data.count("\n")
        self.blocks[place].chars += n
        self.blocks[place].link_chars += n * bool(self.links)
