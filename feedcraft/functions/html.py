"""HTML element lookups as Spark regular-expression expressions.

Pages are matched with regular expressions instead of a DOM, so the
work stays in the JVM and runs per row inside whole-stage stages. The rules
follow what a forgiving HTML parser reports for the tags the jobs need:

* A start tag is matched with its attributes; conditions on attributes are
  lookaheads inside the tag, so attribute order does not matter.
* A class condition matches one whitespace-separated class token; an exact
  class condition matches the whole attribute value.
* A ``>`` inside a quoted attribute value does not end a tag.
* The first matching element runs to its own closing tag, with elements of the
  same name inside counted. In lists of elements, each runs to the next closing
  tag of its name.
* Element text is the text nodes each trimmed and joined with nothing, with
  entities decoded once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedcraft.functions.text import strip_ws

# The rest of a start tag, with quoted values taken whole.
REST = r"""(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+"""
# What may stand before an attribute in its start tag: up to 300 whole quoted values, then no
# quote. Without that bound, a "<" in front of a script's many strings exhausts the stack.
BEFORE = r"""(?:[^>"']*+(?:"[^"]*+"|'[^']*+')){0,300}?[^>"']*?"""


def _q(value: str) -> str:
    return re.escape(value).replace("\\ ", " ")


def has_token(attr: str, token: str) -> str:
    """A whitespace-separated token of a multi-valued attribute (class, rel)."""
    t = _q(token)
    return (rf"""\s{attr}\s*=\s*(?:"(?:[^"]*\s)?{t}(?:\s[^"]*)?"|'(?:[^']*\s)?{t}(?:\s[^']*)?'|{t}(?=[\s/>]))""")


def has_class(token: str) -> str:
    return has_token("class", token)


def class_is(value: str) -> str:
    v = _q(value)
    return rf"""\sclass\s*=\s*(?:"{v}"|'{v}')"""


def attr_is(name: str, value: str) -> str:
    v = _q(value)
    return rf"""\s{name}\s*=\s*(?:"{v}"|'{v}'|{v}(?=[\s/>]))"""


def attr_present(name: str) -> str:
    return rf"\s{name}(?=[\s=/>]|$)"


def _with(conds: tuple[str, ...]) -> str:
    return "".join(f"(?={BEFORE}{c})" for c in conds)


def start_tag(tag: str, *conds: str) -> str:
    return rf"<{tag}\b{_with(conds)}{REST}>"


def _element(tag: str, *conds: str) -> str:
    return rf"(?is){start_tag(tag, *conds)}(.*?)</{tag}\s*>"


def exists(body: Column, tag: str, *conds: str) -> Column:
    """True when the page has a start tag matching the conditions."""
    return F.coalesce(body.rlike(rf"(?is){start_tag(tag, *conds)}"), F.lit(False))


# Elements that a start tag of the same name ends, so that they never hold one another.
NOT_NESTED = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "title", "script", "style"}


def first_inner(body: Column, tag: str, *conds: str) -> Column:
    """Inner HTML of the first matching element ('' when none)."""
    inner = F.regexp_extract(body, _element(tag, *conds), 1)
    if tag.lower() in NOT_NESTED:
        return inner
    rest = F.regexp_extract(body, rf"(?is){start_tag(tag, *conds)}(.*)", 1)
    nested = rf"(?i)<{tag}(?=[\s/>])"
    # An array of one, so that the page is searched once though the result is used twice.
    return F.get(F.transform(F.array(inner), lambda i: F.when(i.rlike(nested), _to_own_end(rest, tag, nested)).otherwise(i)), F.lit(0))


def _to_own_end(rest: Column, tag: str, nested: str) -> Column:
    """What stands before the closing tag that ends an element, given all that follows its start tag."""
    parts = F.split(rest, rf"(?i)</{tag}\s*>")

    def close(state: Column, part: Column) -> Column:
        left_open = state["open"] + F.size(F.split(part, nested)) - 2
        return F.when(state["open"] == 0, state).otherwise(F.struct(left_open.alias("open"), (state["parts"] + 1).alias("parts")))

    end = F.aggregate(parts, F.expr("named_struct('open', 1, 'parts', 0)"), close)
    return F.array_join(F.slice(parts, F.lit(1), end["parts"]), f"</{tag}>")


def all_inners(body: Column, tag: str, *conds: str) -> Column:
    """Inner HTML of every matching element, in page order."""
    return F.regexp_extract_all(body, F.lit(_element(tag, *conds)), 1)


def start_tags(body: Column, tag: str, *conds: str) -> Column:
    """Attribute text of every matching start tag, in page order."""
    return F.regexp_extract_all(body, F.lit(rf"(?is)<{tag}\b{_with(conds)}({REST})>"), 1)


def escape(c: Column) -> Column:
    """HTML-escape text for element content and quoted attributes (``&`` first)."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def decode(c: Column) -> Column:
    """Named and numeric character references replaced by their characters, once."""
    return F.reflect(F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), F.replace(c, F.lit("&apos;"), F.lit("&#39;")))


def text(inner: Column) -> Column:
    """Text nodes trimmed and joined with nothing; entities decoded once."""
    return strip_ws(decode(F.regexp_replace(inner, r"(?U)\s*(?:<!--(?s:.*?)-->|<[^>]*>)\s*", "")))


def first_text(body: Column, tag: str, *conds: str) -> Column:
    """Text of the first matching element; NULL when there is none."""
    return F.when(exists(body, tag, *conds), text(first_inner(body, tag, *conds)))


def attr_value(attrs: Column, name: str) -> Column:
    """Value of an attribute in start-tag text (NULL when absent); entities decoded."""
    dq = F.regexp_extract(attrs, rf'(?is)(?:^|\s){name}\s*=\s*"([^"]*)"', 1)
    sq = F.regexp_extract(attrs, rf"(?is)(?:^|\s){name}\s*=\s*'([^']*)'", 1)
    bare = F.regexp_extract(attrs, rf"(?is)(?:^|\s){name}\s*=\s*([^\s\"'>]+)", 1)
    present_eq = attrs.rlike(rf"(?is)(?:^|\s){name}\s*=")
    present = attrs.rlike(rf"(?is)(?:^|\s){name}(?=[\s=/>]|$)")
    val = F.when(attrs.rlike(rf'(?is)(?:^|\s){name}\s*=\s*"'), dq).when(
        attrs.rlike(rf"(?is)(?:^|\s){name}\s*=\s*'"), sq).otherwise(bare)
    return F.when(present_eq, decode(val)).when(present, F.lit(""))


def has_attr(attrs: Column, name: str) -> Column:
    return F.coalesce(attrs.rlike(rf"(?is)(?:^|\s){name}(?=[\s=/>]|$)"), F.lit(False))


def without_comments(body: Column) -> Column:
    return F.regexp_replace(body, r"(?s)<!--.*?-->", "")


def without_scripts(body: Column) -> Column:
    """The page with scripts, styles and comments removed."""
    return F.regexp_replace(
        body, r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<!--.*?-->", ""
    )
