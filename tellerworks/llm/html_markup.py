"""Classify HTML elements as content or boilerplate (page chrome) from their tags and attributes."""

import re

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS.union(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements, plus the document structure tags, whose children are parsed as if the tag were absent.
UNPAIRED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

ARTICLE = "article"
MAIN = "main"
CHROME = "chrome"
LIKELY_CHROME = "likely chrome"

# Tags, ARIA roles and class/id keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment commentlist comments consent "
    "cookie cookies foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sharing side sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Modifiers such as `has-sidebar` or `tag-social` describe an element's contents or topic, not its role.
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def classify_element(tag: str, attribute_text: str, in_article: bool) -> str | None:
    """Classify an element as `ARTICLE`, `MAIN`, `CHROME` or `LIKELY_CHROME`, or return None if no rule matches."""
    if tag in _BOILERPLATE_TAGS:
        return CHROME
    attributes, words = {}, ()
    if attribute_text:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attribute_text)
        }
        is_hidden = "hidden" in attributes or _INVISIBLE.search(
            attributes.get("style", "")
        )
        if is_hidden or attributes.get("role") in _BOILERPLATE_ROLES:
            return CHROME
        # Ignore heading ids, which just repeat the heading text.
        class_and_id = f"{attributes.get('class', '')} {'' if tag in HEADINGS else attributes.get('id', '')}"
        words = [
            word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", class_and_id))
        ]
    if not in_article and tag == "header":
        return CHROME
    if tag == "main" or attributes.get("role") == "main":
        return MAIN
    if (
        tag == "form"
        or not _BOILERPLATE_WORDS.isdisjoint(words)
        or (not in_article and "header" in words)
    ):
        return LIKELY_CHROME
    if tag == "article" or attributes.get("role") == "article":
        return ARTICLE
    return None
