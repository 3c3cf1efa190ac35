"""Common tags, attribute keywords and captions that distinguish a page's main content from boilerplate."""

import re
from functools import lru_cache

BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer menu nav search".split())
# Keywords matched against class names, ids and roles.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts sponsored".split()
)
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    """alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond responses search share sharing signup
    social sponsor subscribe teaser toolbar topbar trending""".split()
)
# Ambiguous keywords: layout names also appear on full-page wrappers, and header names on an article's own heading.
LAYOUT_NAMES = frozenset("form rail side sidebar widget".split())
HEADER_NAMES = frozenset("head header".split())
ARTICLE_NAMES = frozenset("article entry post story".split())
CONTENT_NAMES = ARTICLE_NAMES | {"content", "main"}

# Matches the full text of an English line that introduces reader comments, an advert or related articles.
CAPTION = re.compile(
    r"""(?: (?:[0-9]+|no|user|readers?'?)\ (?:comments?|replies|responses) | comments(?:\ ?\([0-9]+\))?
          | (?:add|leave|post)\ a\ (?:comment|reply)
          | advertisement | sponsored(?:\ content|\ links)?
          | (?:more|popular|related)\ (?:articles|posts|stories) | you\ (?:may|might)\ also\ like ):?""",
    re.VERBOSE | re.IGNORECASE,
)
COPYRIGHT = re.compile(
    r"©|(?:copyright|\(c\))\W+[0-9]{4}|all rights reserved", re.IGNORECASE
)

# Class names such as 'has-sidebar' or 'tag-social' describe an element's context or topic, not its purpose.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:category|tag)-\S*|(?<![a-z])(?:has|no|with|without)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@lru_cache(maxsize=256)
def name_words(names: str) -> frozenset[str]:
    """Split class names and ids into lowercase words, ignoring modifier classes."""
    return frozenset(
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
    )


def is_inline_boilerplate(tag: str, classes: str) -> bool:
    """Whether an element that begins no block is an advert, or a custom element such as 'site-footer'.

    Other class names don't count here: a span of class 'comment' is likely to be highlighted code. Nor do those with
    digits, which are often generated and spell 'ad' by chance.
    """
    *prefixes, suffix = tag.split("-")
    if prefixes and suffix in HEADER_NAMES:
        return ARTICLE_NAMES.isdisjoint(prefixes)
    if prefixes and (suffix in BOILERPLATE_NAMES or suffix == "sidebar"):
        return True
    return not ADVERT_NAMES.isdisjoint(
        re.split(r"[\s_-]", _MODIFIER_CLASS.sub("", classes))
    )
