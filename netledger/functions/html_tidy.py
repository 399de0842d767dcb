"""Normalize HTML into a tidy form that Spark's regex functions can search reliably.

Finding where an element ends requires a stack, which no built-in function provides, so this step runs
in Python over Arrow batches. It only normalizes: searching, projecting and cleaning are column
expressions in :mod:`netledger.functions.html`.

``<UL><li class=a>x &copy;<!-- y --></ul>`` becomes ``<ul 0><li 1 class="a">x ©</1></0 ul>``:

* each start tag includes its depth, and ``</depth>`` marks the element's end even if it has no end tag;
* names are lowercased and attribute values are double-quoted;
* entities are decoded, leaving only ``&amp;`` and ``&lt;``, plus ``&gt;`` and ``&quot;`` inside tags;
* comments, scripts, styles, iframe content and any truncated tag at the end of the page are removed.

Elements are closed where a browser would close them. Unlike a browser, this does not move misplaced
content out of tables or reopen misnested formatting tags.
"""

import re
import sys
from collections.abc import Generator, Iterator
from html import unescape
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from netledger.functions.worker_memory import process_batches

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOCUMENT_START = "<!>"
TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;"}
TAG_ESCAPES = {**TEXT_ESCAPES, ">": "&gt;", '"': "&quot;"}

# After this many UTF-8 bytes of HTML, a worker emits the normalized pages and clears its token cache.
PORTION_CHARACTERS = 2_000_000
# Tokens use many times the memory of their markup, so longer pages are tokenized in chunks of this size.
CHUNK_BYTES = 1 << 17

_FLAGS = re.ASCII | re.DOTALL
_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_RAW_TEXT_TAGS = ("script", "style", "title", "textarea", "iframe")
_RAW_TEXT_ELEMENT = "|".join(
    rf"{tag}(?=[\s/>]){_ATTRIBUTES}>(?:[^<]++|<(?!/{tag}[\s/>]))*+"
    for tag in _RAW_TEXT_TAGS
)
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))|(?:[!?]|/(?=.))[^>]*+>?"
_TOKEN = re.compile(
    rf"(<(?:/[a-z]++>|(?i:{_RAW_TEXT_ELEMENT})|/?[a-zA-Z]{_ATTRIBUTES}>?|{_COMMENT}|)|&#?\w*+;?)",
    _FLAGS,
)
_TIDY_TAG = re.compile(
    r'<(?!script|style)([a-z]++)((?: ([a-z-]++)="[^"<>&]*+"(?![^>]* \3=))*)>'
)
_TAG = re.compile(
    rf"(?i)<(?!/?(?:script|style)[\s/>])(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>(.*)", _FLAGS
)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)
# In an attribute, "&copy=1" is a query parameter and not a character reference.
_ATTRIBUTE_ENTITY = re.compile(
    r"&(?:#\w+;?|\w+;|(?:amp|lt|gt|quot|nbsp)(?![\w=]))", _FLAGS
)

# Byte patterns for searching a page's UTF-8 buffer without copying it.
_TOKEN_BYTES_RE = re.compile(_TOKEN.pattern.encode(), _FLAGS)
_TAG_BYTES_RE = re.compile(_TAG.pattern.encode(), _FLAGS)
_ATTRIBUTE_BYTES_RE = re.compile(_ATTRIBUTE.pattern.encode(), _FLAGS)
_UTF8_CONTINUATION_RE = re.compile(rb"[\x80-\xbf]*+")

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote dd details div dl dt fieldset figure footer form header hr "
    "li main menu nav ol p pre section table ul".split()
)
_LIST_ITEM_BOUNDARY_TAGS = _BLOCK_TAGS - {"address", "div", "p"}
_TABLE_LEVELS = {
    "table": 0,
    "thead": 1,
    "tbody": 1,
    "tfoot": 1,
    "tr": 2,
    "td": 3,
    "th": 3,
}
_TABLE_PARENTS = [
    {tag for tag, tag_level in _TABLE_LEVELS.items() if tag_level < level}
    for level in range(4)
]

# Tag -> ordered rules of (open elements that it closes, boundary elements that stop the search).
_PARAGRAPH_CLOSE_RULE = ({"p"}, _BLOCK_TAGS)
_TAG_CLOSE_RULES = {
    **{tag: [_PARAGRAPH_CLOSE_RULE] for tag in _BLOCK_TAGS},
    **{f"/{tag}": [({tag}, {"table"})] for tag in _BLOCK_TAGS | _TABLE_LEVELS.keys()},
    **{f"/{tag}": [(_HEADING_TAGS, {"table"})] for tag in _HEADING_TAGS},
    **{
        tag: [({"dd", "dt"}, _LIST_ITEM_BOUNDARY_TAGS), _PARAGRAPH_CLOSE_RULE]
        for tag in ("dd", "dt")
    },
    "li": [({"li"}, _LIST_ITEM_BOUNDARY_TAGS), _PARAGRAPH_CLOSE_RULE],
    "a": [({"a"}, _BLOCK_TAGS)],
    "option": [({"option"}, _BLOCK_TAGS)],
    "body": [({"head"}, _BLOCK_TAGS)],
}


def escape(text: str, escapes: dict[str, str] = TAG_ESCAPES) -> str:
    """Escape text for tidy markup, by default for use inside a tag."""
    for character, entity in escapes.items():
        text = text.replace(character, entity)
    return text


def _tidy_attribute_value(spelling: str) -> str:
    return escape(_ATTRIBUTE_ENTITY.sub(lambda entity: unescape(entity[0]), spelling))


def _tidy_text(spelling: str) -> str:
    return escape(unescape(spelling), TEXT_ESCAPES)


def _parse_token(token: str) -> tuple[str, str, str]:
    """Return a token's normalized tag name, attributes and text, with "" for any missing part."""
    if match := _TIDY_TAG.fullmatch(token):
        return match[1], match[2], ""
    if match := _TAG.match(token):
        values: dict[str, str] = {}
        for name, *value_groups in _ATTRIBUTE.findall(match[2]):
            values.setdefault(
                name.lower(), _tidy_attribute_value("".join(value_groups))
            )
        attributes = "".join(
            f' {escape(name)}="{value}"' for name, value in values.items()
        )
        tag = escape(match[1].lower())
        return tag, attributes, "" if tag == "iframe" else _tidy_text(match[3])
    return "", "", _tidy_text(token) if token == "<" or token[0] == "&" else ""


class _Place(dict):
    """A parser state, defined by the stack of open elements. Maps a token to the next state and its tidy markup.

    Transitions are memoized. A site's pages reuse a few structures, so nearly every token costs one lookup.
    """

    def __init__(
        self,
        context: "_Reading",
        depth: int,
        tag: str,
        kept: bool,
        parent_state: "_Place | None" = None,
    ):
        self.reading = context
        self.depth = depth
        self.tag = tag
        self.kept = kept
        self.opened_at = parent_state
        self._children: dict = {}
        self._moves: dict = {}
        context.places.append(self)

    @property
    def parent(self) -> "_Place":
        return (
            self.reading.place_at(self.depth - 1)
            if self.opened_at is None
            else self.opened_at
        )

    def __missing__(self, token: str) -> tuple["_Place", str]:
        tag, attributes, text = _parse_token(token)
        key = (
            tag,
            self.reading.kept_block is not None
            and self.reading.kept_block in attributes,
        )
        next_state, before, start, after = self._moves.get(
            key
        ) or self._moves.setdefault(key, self.move(*key))
        if self.kept or next_state.kept:
            text = f"<={escape(token)}>{text}<=>"
        transition = self[token] = (
            next_state,
            before + (start and f"{start}{attributes}>") + text + after,
        )
        return transition

    def forget(self) -> None:
        for cache in (self, self._children, self._moves):
            cache.clear()

    def end_marks(self, outer_depth: int) -> str:
        """Return the end markers for all open elements deeper than ``outer_depth``."""
        return "".join(f"</{depth}>" for depth in range(self.depth, outer_depth, -1))

    def _child(self, tag: str, kept: bool) -> "_Place":
        child = _Place(self.reading, self.depth + 1, tag, kept or self.kept, self)
        return self._children.setdefault((tag, kept), child)

    def _innermost(self, wanted, boundary_tags=()) -> "_Place | None":
        state = self
        while state.tag not in wanted:
            if state.tag in boundary_tags:
                return None
            if state.opened_at is None:
                return self.reading.innermost(wanted, boundary_tags, state.depth)
            state = state.opened_at
        return state

    def _outside(self, link: "_Place") -> "_Place":
        """Return the state after closing ``link``. Blocks opened inside it stay open at their current depths."""
        descendants, state = [], self
        while state.depth > link.depth:
            descendants.append(state)
            state = state.parent
        state = link.parent._child("", link.kept)
        for element in reversed(descendants):
            state = state._child(element.tag, element.kept)
        return state

    def move(
        self, tag: str, starts_source_block: bool
    ) -> tuple["_Place", str, str, str]:
        """Return a tag's transition: (next state, preceding markup, start tag prefix, following markup)."""
        if not tag:
            return self, "", "", ""
        state, implied_tags = self, ()
        for target_tags, boundary_tags in _TAG_CLOSE_RULES.get(
            tag, [({tag[1:]}, _BLOCK_TAGS)] if tag[0] == "/" else []
        ):
            if (closed := state._innermost(target_tags, boundary_tags)) is not None:
                if tag[0] == "/":
                    return (
                        closed.parent,
                        self.end_marks(closed.depth),
                        "",
                        f"</{closed.depth} {tag[1:]}>",
                    )
                state = closed.parent
        if tag == "/a" and (link := self._innermost({"a"}, _TABLE_LEVELS)) is not None:
            return self._outside(link), "", "", f"</{link.depth} a>"
        if level := _TABLE_LEVELS.get(tag):
            state = self._innermost(_TABLE_PARENTS[level])
            implied_tags = (
                ()
                if state is None
                else ("tbody", "tr")[_TABLE_LEVELS[state.tag] : level - 1]
            )
        if tag[0] == "/" or state is None:
            return self, "", "", f"</{tag.removeprefix('/')}>"
        before = self.end_marks(state.depth)
        for name in implied_tags:
            state = state._child(name, False)
            before += f"<{name} {state.depth}>"
        element = state._child(tag, starts_source_block)
        start = f"<{tag} {element.depth}"
        return (
            (state, before, start, f"</{element.depth}>")
            if tag in _VOID_TAGS
            else (element, before, start, "")
        )


class _Reading:
    """Parser context: the states created since the last cache reset, and the elements open at that reset.

    A page that omits an end tag in each row has as many open elements as rows. Those from earlier
    chunks are stored as one list entry each, and rebuilt as states only when the parser returns to them.
    """

    def __init__(self, kept_block: str | None):
        self.kept_block = kept_block
        self.places: list[_Place] = []
        self._open: list[tuple[str, bool]] = []
        self.start = _Place(self, -1, "", False)

    def place_at(self, depth: int) -> _Place:
        return self.start if depth < 0 else _Place(self, depth, *self._open[depth])

    def innermost(self, wanted, boundary_tags, inner_depth: int) -> _Place | None:
        for depth in reversed(range(inner_depth)):
            tag, _ = self._open[depth]
            if tag in wanted:
                return self.place_at(depth)
            if tag in boundary_tags:
                break
        return None

    def forget(self, current_state: _Place) -> _Place:
        """Clear all cached states and transitions, and return a rebuilt ``current_state``.

        States form reference cycles, so reference counting alone does not free them.
        """
        open_elements = []
        interned = {}
        state = current_state
        while state.opened_at is not None:
            open_elements.append((state.tag, state.kept))
            state = state.opened_at
        self._open[state.depth + 1 :] = [
            interned.setdefault(element, element) for element in reversed(open_elements)
        ]
        for state in self.places:
            state.forget()
        self.places = [self.start]
        return self.place_at(current_state.depth)


def _tokenize_chunks(html: memoryview) -> Iterator[tuple[list[str], memoryview]]:
    """Split a UTF-8 page into alternating text and tokens, one chunk at a time.

    A token that reaches a chunk boundary can be arbitrarily long, so it is yielded whole as a separate zero-copy view.
    """
    position = 0
    while position < len(html):
        split_offset = end = _UTF8_CONTINUATION_RE.match(
            html, position + CHUNK_BYTES
        ).end()
        parts = _TOKEN.split(str(html[position:end], "utf-8"))
        # A token is known to be complete once two characters follow it; "<" before "/" may still start an end tag.
        if end < len(html) and len(parts) > 1 and len(parts[-1]) < 2:
            split_offset -= len("".join(parts[-2:]).encode())
            end = _TOKEN_BYTES_RE.match(html, split_offset).end()
            del parts[-2:]
        yield parts, html[split_offset:end]
        position = end


def _decode_chunks(markup: memoryview) -> Iterator[str]:
    """Decode UTF-8 markup in chunks without splitting entities."""
    chunk_pattern = rb"(?s)(?:&#?\w*+;?|.)(?:[^&]{%d}[\x80-\xbf]*+|.{0,%d}(?=&|\Z))" % (
        CHUNK_BYTES,
        CHUNK_BYTES,
    )
    return (match[0].decode() for match in re.finditer(chunk_pattern, markup))


def _parse_attribute_views(markup: memoryview) -> dict[str, memoryview]:
    """Map each attribute name to a view of its first raw value."""
    values: dict[str, memoryview] = {}
    for match in _ATTRIBUTE_BYTES_RE.finditer(markup):
        values.setdefault(
            match[1].decode().lower(), markup[slice(*max(map(match.span, (2, 3, 4))))]
        )
    return values


def _tidy_attribute(name: str, value: memoryview) -> Iterator[str]:
    return chain(
        [f' {escape(name)}="'], map(_tidy_attribute_value, _decode_chunks(value)), ['"']
    )


def _tidy_long_token(token: memoryview, state: _Place) -> Generator[str, None, _Place]:
    """Yield a token's tidy markup incrementally, then return the next parser state."""
    tag = ""
    values = {}
    text = token if token == b"<" or token[:1] == b"&" else b""
    if match := _TAG_BYTES_RE.match(token):
        tag = escape(match[1].decode().lower())
        values = _parse_attribute_views(token[slice(*match.span(2))])
        text = b"" if tag == "iframe" else token[match.start(3) :]
    starts_source_block = (
        "id" in values
        and "".join(_tidy_attribute("id", values["id"])) == state.reading.kept_block
    )
    next_state, before, start, after = state.move(tag, starts_source_block)
    parts = map(_tidy_text, _decode_chunks(text))
    if state.kept or next_state.kept:
        parts = chain(["<="], map(escape, _decode_chunks(token)), [">"], parts, ["<=>"])
    if start:
        parts = chain([start], *starmap(_tidy_attribute, values.items()), [">"], parts)
    yield from chain([before], parts, [after])
    return next_state


def _tidy(html: memoryview, start: _Place) -> Iterator[str]:
    """Yield the tidy markup of a UTF-8 page incrementally."""
    state = start
    yield DOCUMENT_START
    for chunk_index, (parts, last_token) in enumerate(_tokenize_chunks(html)):
        if chunk_index:
            state = start.reading.forget(state)
        for index in range(1, len(parts), 2):
            state, parts[index] = state[parts[index]]
        yield "".join(parts)
        if last_token:
            state = yield from _tidy_long_token(last_token, state)
    yield state.end_marks(-1)


def _iter_page_bytes(pages: pa.Array) -> Iterator[memoryview | None]:
    """Yield a zero-copy view of each page. Copying to a Python string could use four bytes per character."""
    _, offsets_buffer, content = pages.buffers()
    offset_dtype = np.dtype(
        np.int64 if pa.types.is_large_string(pages.type) else np.int32
    )
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, offsets_buffer.size // offset_dtype.itemsize
    )[pages.offset :]
    for index, is_valid in enumerate(pages.is_valid().to_pylist()):
        yield (
            memoryview(content or b"")[offsets[index] : offsets[index + 1]]
            if is_valid
            else None
        )


def _build_page_array(
    content: bytearray, end_offsets: list[int], validity: list[bool]
) -> pa.Array:
    """Build an Arrow string array of pages from their end offsets, without copying ``content``."""
    buffers = (
        np.packbits(validity, bitorder="little"),
        np.array([0, *end_offsets], np.int32),
        content,
    )
    return pa.Array.from_buffers(
        pa.string(), len(end_offsets), list(map(pa.py_buffer, buffers))
    )


def _tidy_portions(pages: pa.Array, kept_block: str | None) -> Iterator[pa.Array]:
    """Normalize all pages in order, yielding sub-batches of whole pages."""
    start = _Reading(kept_block).start
    content = bytearray()
    end_offsets = []
    validity = []
    bytes_read = 0
    for page_number, html in enumerate(_iter_page_bytes(pages), 1):
        if html is not None:
            for part in _tidy(html, start):
                content += part.encode()
            bytes_read += len(html)
        end_offsets.append(len(content))
        validity.append(html is not None)
        if bytes_read >= PORTION_CHARACTERS or page_number == len(pages):
            start.reading.forget(start)
            yield _build_page_array(content, end_offsets, validity)
            content = bytearray()
            end_offsets = []
            validity = []
            bytes_read = 0


def tidy_html(html: Column | str, keep_source_in: str | None = None) -> Column:
    """Normalize a page into tidy markup, returning null for null input.

    Within the element whose id is ``keep_source_in``, the original source of each tag, comment and
    entity is also preserved, as ``<=source>text<=>``.

    The UDF is marked nondeterministic only to stop the optimizer from inlining it into a filter,
    which would process every page twice. Filter pages before calling this function.
    """
    source_id_attribute = keep_source_in and f' id="{escape(keep_source_in)}"'

    def tidy_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return process_batches(
            lambda pages: _tidy_portions(pages, source_id_attribute), batches
        )

    return F.arrow_udf(tidy_pages, StringType()).asNondeterministic()(html)
