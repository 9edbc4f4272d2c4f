"""A lenient single-pass reader of one saved HTML page.

It runs inside Spark tasks (see ``credlake.sources.pages``) and returns plain Python
structures: tables with their rows and cells, anchors, link-bearing tags, and a few
page facts. Unclosed cells, rows and tables are closed implicitly, as browsers do.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

from credlake.workers import travel_by_value

_SKIP_TEXT = {"script", "style"}
_HEADINGS = {"h1", "h2", "h3", "h4"}
_APP_ROOT_IDS = {"__next", "root"}

# Link targets that lead nowhere: places within the page, scripts, mail and telephone links.
_NOT_NAVIGATIONAL = re.compile(r"#|javascript:|mailto:|tel:", re.IGNORECASE)

# Raw page text is searched for URLs in runs between quotes, angle brackets and white space.
_RUN = re.compile(r"""[^"'<>\s]+""")
_ABSOLUTE = re.compile(r"https?://", re.IGNORECASE)
_DATA_PATH = re.compile(r"/(?:api|project|issuance|transaction|download|graphql)", re.IGNORECASE)
_JSON = re.compile(r"\.json", re.IGNORECASE)
# Words that mark a URL as a possible data endpoint.
_ENDPOINT_WORD = re.compile("api|project|issuance|transaction|download|page|graphql|json", re.IGNORECASE)

# Character references with many digits. Decoding fails on thousands of them.
_LONG_REFERENCE = re.compile(r"&#(?:[xX]([0-9a-fA-F]{8,})|([0-9]{8,}));?")


def _short_reference(match: re.Match) -> str:
    """The same reference without leading zeros; U+FFFD if no character has its number."""
    digits = (match[1] or match[2]).lstrip("0")
    return "\ufffd" if len(digits) > 7 else f"&#{'x' if match[1] else ''}{digits or '0'};"


def squish_text(parts) -> str:
    return " ".join(" ".join(parts).split())


def join_url(base: str | None, href: str) -> str:
    try:
        return urljoin(base or "", href)
    except ValueError:
        return href


class Cell:
    __slots__ = ("tag", "parts", "href")

    def __init__(self, tag):
        self.tag = tag
        self.parts = []
        self.href = None

    @property
    def text(self) -> str:
        return squish_text(self.parts)


class _TableState:
    __slots__ = ("index", "row", "cell")

    def __init__(self, index):
        self.index = index
        self.row = None
        self.cell = None


class PageReader(HTMLParser):
    """Collects tables, anchors and link tags of one page in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[Cell]]] = []
        self.anchors: list[tuple[str | None, str]] = []
        self.tag_hrefs: list[str] = []
        self.script_srcs: list[str] = []
        self.has_app_root = False
        self.title: str | None = None
        self.fault: str | None = None
        self.headings: list[tuple[str, str]] = []
        self._tables: list[_TableState] = []
        self._anchor: list | None = None
        self._skip = 0
        self._capture: list | None = None
        self._capture_tag: str | None = None

    # -- structure -------------------------------------------------------
    def _close_cell(self, st: _TableState):
        st.cell = None

    def _close_row(self, st: _TableState):
        st.cell = None
        st.row = None

    def parse_marked_section(self, i, report=1):
        """Sections of unknown kinds are comments up to the next ``>``, as in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if a.get("id") in _APP_ROOT_IDS:
            self.has_app_root = True
        if tag in _SKIP_TEXT:
            self._skip += 1
        if tag in ("a", "script", "link") and a.get("href") is not None:
            self.tag_hrefs.append(a["href"])
        if tag == "script" and a.get("src") is not None:
            self.script_srcs.append(a["src"])
        if tag == "table":
            self.tables.append([])
            self._tables.append(_TableState(len(self.tables) - 1))
        elif tag == "tr":
            if self._tables:
                st = self._tables[-1]
                self._close_row(st)
                st.row = []
                self.tables[st.index].append(st.row)
        elif tag in ("td", "th"):
            if self._tables:
                st = self._tables[-1]
                if st.row is not None:
                    st.cell = Cell(tag)
                    st.row.append(st.cell)
        elif tag == "a":
            href = a.get("href")
            self._anchor = [href, []]
            self.anchors.append(self._anchor)
            if href is not None and self._tables:
                cell = self._tables[-1].cell
                if cell is not None and cell.href is None:
                    cell.href = href
        elif tag == "title" or tag in _HEADINGS:
            self._capture, self._capture_tag = [], tag

    def handle_endtag(self, tag):
        if tag in _SKIP_TEXT:
            self._skip = max(0, self._skip - 1)
        if tag in ("td", "th"):
            if self._tables:
                self._close_cell(self._tables[-1])
        elif tag == "tr":
            if self._tables:
                self._close_row(self._tables[-1])
        elif tag == "table":
            if self._tables:
                self._tables.pop()
        elif tag == "a":
            self._anchor = None
        elif tag == self._capture_tag and self._capture is not None:
            text = squish_text(self._capture)
            if tag == "title":
                if self.title is None:
                    self.title = text
            else:
                self.headings.append((tag, text))
            self._capture = self._capture_tag = None

    def handle_data(self, data):
        if self._skip:
            return
        # Text of a nested table also belongs to the cell around that table.
        for table in self._tables:
            if table.cell is not None:
                table.cell.parts.append(data)
        if self._anchor is not None:
            self._anchor[1].append(data)
        if self._capture is not None:
            self._capture.append(data)


def read_page(html: str) -> PageReader:
    reader = PageReader()
    try:
        reader.feed(_LONG_REFERENCE.sub(_short_reference, html))
        reader.close()
    except Exception as exc:  # the page keeps what was read before the fault
        reader.fault = f"{type(exc).__name__}: {exc}"
    return reader


def anchor_text(anchor) -> str:
    return squish_text(anchor[1])


def useful_links(reader: PageReader, base: str | None) -> dict[str, int]:
    """Resolved targets of navigational links, with their first position among these links."""
    found = {}
    hrefs = [href for href, _ in reader.anchors if href is not None]
    kept = [h for h in hrefs if h.strip(" ") and not _NOT_NAVIGATIONAL.match(h.strip(" "))]
    for position, href in enumerate(kept):
        found.setdefault(join_url(base, href.strip()), position)
    return found


def _urls_in(run: str) -> list[str]:
    """The absolute URL and the data path that a run of raw text holds, if any. JSON escapes stay as written."""
    starts = []
    if absolute := _ABSOLUTE.search(run):
        starts.append(absolute.start())
    slash = run.find("/")
    if slash >= 0 and _JSON.search(run, slash + 1):
        starts.append(slash)
    elif path := _DATA_PATH.search(run):
        starts.append(path.start())
    return [run[at:].rstrip("\\") for at in starts]


def data_urls(reader: PageReader, html: str, base: str | None) -> set[str]:
    """Resolved URLs in link tags, script sources and raw text that may serve data."""
    raw = [url.strip() for url in reader.tag_hrefs + reader.script_srcs]
    for run in _RUN.finditer(html):
        if "/" in run[0]:
            raw += _urls_in(run[0])
    return {url for url in (join_url(base, u) for u in raw) if _ENDPOINT_WORD.search(url)}


travel_by_value(__name__)
