"""Decode HTTP payloads (transfer, content and character encodings) and extract the text, title and links from HTML."""

import codecs
import re
import zlib
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

# Elements whose opening and closing tags start a new line of text.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section summary table td th title tr ul".split()
)

# Elements that link to another resource, mapped to the attribute that holds the URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
}

_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Browsers decode these encodings as a superset, and pages rely on that (WHATWG Encoding Standard).
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "big5": "big5hkscs",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "shift_jis": "cp932",
    "tis-620": "cp874",
}

# The zlib wbits values to try for each content encoding. Many servers send "deflate" without its header.
_GZIP_OR_ZLIB = zlib.MAX_WBITS | 32
_BARE = -zlib.MAX_WBITS
_WBITS_BY_ENCODING = {
    "gzip": (_GZIP_OR_ZLIB,),
    "x-gzip": (_GZIP_OR_ZLIB,),
    "deflate": (_GZIP_OR_ZLIB, _BARE),
}

# Unclosed markup extends to the end of the page, as in a browser. This also keeps matching linear in time.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|template)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
      | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_META_CHARSET = re.compile(rb"<meta\s[^>]*?" + _CHARSET.pattern, re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9a-fA-F]{1,8})(?:;[^\r\n]*)?\r\n")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{32,};?")


def read_page(
    payload: bytes,
    url: str,
    content_type: str,
    transfer_encoding: str,
    content_encoding: str,
) -> dict:
    """Extract a payload's ``title``, ``text``, ``metas`` and ``links``. Return ``{}`` if it is not readable text."""
    media_type = content_type.partition(";")[0].strip().lower()
    is_html = media_type in _HTML_TYPES
    if not is_html and not media_type.startswith("text/"):
        return {}
    body = _decompress(
        _decode_chunked(payload) if "chunked" in transfer_encoding.lower() else payload,
        content_encoding,
    )
    if body is None:
        return {}
    text = _decode(body, content_type, is_html)
    return parse_html(text, url) if is_html else {"text": text}


def parse_html(html: str, url: str) -> dict:
    """Extract the title, visible text (one line per block), meta tags and links. Link URLs are made absolute."""
    tokens = _MARKUP.split(html)
    lines = [[tokens[0]]]
    title = None
    metas = []
    links = []
    anchor_texts = None
    for tag, raw_attributes, text in zip(tokens[2::4], tokens[3::4], tokens[4::4]):
        tag = (tag or "").lower()
        if tag.removeprefix("/") in _BLOCK_ELEMENTS:
            lines.append([])
            if tag == "title" and title is None:
                title = _normalize_text([text])
        elif tag == "/a":
            anchor_texts = None
        elif tag == "base":
            url = _resolve_url(url, _parse_attributes(raw_attributes).get("href", ""))
        elif tag == "meta":
            attributes = _parse_attributes(raw_attributes)
            if (
                key := attributes.get("name")
                or attributes.get("property")
                or attributes.get("http-equiv")
            ):
                metas.append({"name": key, "content": attributes.get("content")})
        elif (url_attr := _LINK_ATTRIBUTES.get(tag)) and (
            target := _parse_attributes(raw_attributes).get(url_attr)
        ):
            links.append((f"{tag.upper()}@/{url_attr}", _resolve_url(url, target), []))
            anchor_texts = links[-1][2] if tag == "a" else anchor_texts
        if text:
            lines[-1].append(text)
            if anchor_texts is not None:
                anchor_texts.append(text)
    return {
        "title": title,
        "text": "\n".join(filter(None, map(_normalize_text, filter(None, lines)))),
        "metas": metas,
        "links": [
            {"path": path, "url": target, "text": _normalize_text(texts) or None}
            for path, target, texts in links
        ],
    }


def _unescape(text: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _normalize_text(texts: list[str]) -> str:
    return " ".join("".join(map(_unescape, texts)).split())


def _parse_attributes(markup: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate."""
    return {
        name.lower(): _unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(markup))
    }


def _resolve_url(base: str, target: str) -> str:
    try:
        return urljoin(base, target.strip())
    except ValueError:
        return target


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding. A payload the crawler already decoded is returned unchanged."""
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(payload, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(payload[size_match.end() : position])
    return b"".join(chunks) if chunks else payload


def _decompress(body: bytes, content_encoding: str) -> bytes | None:
    """Decode the content encodings in reverse order. Return None if one is unsupported or the data is corrupt."""
    for encoding in reversed(content_encoding.lower().replace(",", " ").split()):
        if (
            encoding != "identity"
            and (body := _inflate(body, _WBITS_BY_ENCODING.get(encoding, ()))) is None
        ):
            break
    return body


def _inflate(body: bytes, wbits_candidates: tuple[int, ...]) -> bytes | None:
    for wbits in wbits_candidates:
        try:
            return zlib.decompressobj(wbits).decompress(body)
        except zlib.error:
            continue
    return None


def _declared_encodings(body: bytes, content_type: str, is_html: bool) -> Iterator[str]:
    """Yield the encodings declared by the byte order mark, HTTP header and meta tag, in that order of precedence.

    HTML requires the tag within the first 1,024 bytes. An ASCII-readable tag that declares UTF-16 or UTF-32 must be
    wrong, so it is treated as UTF-8.
    """
    yield from (name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom))
    if header_match := _CHARSET.search(content_type.encode()):
        yield header_match[1].decode()
    if is_html and (meta_match := _META_CHARSET.search(body, endpos=1_024)):
        yield (
            "utf-8"
            if meta_match[1].lower().startswith(b"utf")
            else meta_match[1].decode()
        )


def _decode(body: bytes, content_type: str, is_html: bool) -> str:
    """Decode with the first supported declared encoding, falling back to UTF-8."""
    for name in _declared_encodings(body, content_type, is_html):
        try:
            encoding = _ENCODING_SUPERSETS.get(codecs.lookup(name).name, name)
            return (
                body.decode(encoding, errors="replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")
