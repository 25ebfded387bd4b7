"""Tokenize HTML into tags and text in linear time, even when it is malformed."""

import re
from collections.abc import Iterator
from html import unescape

# Elements that start a new line of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "option p pre section summary table tbody td tfoot th thead tr ul".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        !(?=--).*?(?:--!?>|\Z)
      | (script|style|title|textarea)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>(.*?)(?:</\1\b[^>]*+>?|\Z)
      | (/?[a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield each tag's name, its attributes and the undecoded text that follows it.

    Names are lowercased, and end tag names start with a slash. Comments and the start of the
    document have an empty name. Each script, style, title or textarea element is a single token,
    with a `#` prefix on its name and its content in place of the attributes.
    """
    parts = iter(_MARKUP_RE.split(html))
    yield "", "", next(parts)
    for raw_text_tag, content, name, attributes, text in zip(*[parts] * 5):
        if raw_text_tag:
            yield f"#{raw_text_tag.lower()}", content, text
        else:
            yield (name or "").lower(), attributes or "", text


def parse_attributes(attributes: str) -> dict[str, str]:
    """Map lowercase attribute names to unescaped values, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE_RE.findall(attributes))
    return {name.lower(): unescape("".join(value)) for name, *value in matches}


def normalize_block_text(parts: list[str]) -> str:
    """Join a block's text fragments, unescape HTML entities, and trim and collapse whitespace."""
    text = "".join(map(unescape, parts))
    return (
        text.strip(" ")
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )
