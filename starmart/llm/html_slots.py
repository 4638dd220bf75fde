"""Extracts a page's main text from the variable slots of its template."""

from collections import Counter
from collections.abc import Collection, Mapping

from starmart.llm.html_pages import Token
from starmart.llm.html_templates import Template

# Minimum share of a slot's text for a child container to be the main one. The threshold is lower if it has the title.
_DOMINANT_SHARE = 0.6
_TITLED_SHARE = 0.25
_PROSE_TAGS = frozenset(
    ["", *"blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre ul".split()]
)
_OUTER_TAGS = frozenset(["page", "html", "body"])
# Tags and class names under which a header belongs to the article rather than the site.
_ARTICLE_WORDS = frozenset("article entry main post story".split())
# Scores for how strongly an element, or one of its descendants, is marked up as the main text.
_ARTICLE, _TITLED_ARTICLE_OR_MAIN = 1, 2


class Page:
    """A page's tokens, classified as main content or boilerplate based on its markup."""

    def __init__(self, tokens: list[Token]):
        self.tokens = tokens
        self._declares: Counter[Token | None] = Counter()
        self._furniture: set[Token] = set()
        title_ancestors = self._titled()
        for token in reversed(tokens):
            if token.tag in ("main", "article"):
                is_strong_signal = token.tag == "main" or token in title_ancestors
                self._declares[token] = (
                    _TITLED_ARTICLE_OR_MAIN if is_strong_signal else _ARTICLE
                )
            if self._declares[token] > (_ARTICLE if token.furniture else 0):
                self._declares[token.parent] = max(
                    self._declares[token.parent], self._declares[token]
                )

        text_lengths = self.masses()
        article_tokens = set()
        for token in tokens:
            words = [token.tag, *token.names.split()]
            if token.parent in article_tokens or not _ARTICLE_WORDS.isdisjoint(words):
                article_tokens.add(token)
            is_flagged = token.furniture or (
                "header" in words
                and not (token in article_tokens and token in title_ancestors)
            )
            if token.parent in self._furniture or (
                is_flagged
                and not self._wraps_main_text(token, title_ancestors, text_lengths)
            ):
                self._furniture.add(token)

    def masses(self, static_roles: Collection[int] = ()) -> dict[Token, float]:
        """Return the text length of each token's subtree, excluding boilerplate, links and ``static_roles``."""
        text_lengths = dict.fromkeys([None, *self.tokens], 0)
        for token in reversed(self.tokens):
            if token not in self._furniture and token.role not in static_roles:
                text_lengths[token] += token.mass
                text_lengths[token.parent] += text_lengths[token]
        return text_lengths

    def main_text(self, template: Template) -> str:
        """Return the text of the main slot, excluding static template text and boilerplate."""
        classes = template.classes_in(self.tokens)
        static_roles = {role for eq_class in classes for role in eq_class.fixed}
        mean_lengths = {
            role: length
            for eq_class in classes
            for role, length in zip(eq_class.roles, eq_class.masses, strict=True)
        }
        text_lengths = self.masses(static_roles)
        main_slot = self._main_slot(
            {
                token: mean_lengths.get(token.role, text_lengths[token])
                for token in self.tokens
            },
            self._titled(static_roles),
        )
        if (
            classes
            and not text_lengths[main_slot]
            and not mean_lengths.get(main_slot.role)
        ):
            # The slot has no variable text, so the host's pages are duplicates of one article. Ignore the template.
            return self.main_text(Template([]))

        main_subtree, title, blocks = {main_slot}, [], []
        for token in self.tokens:
            if token.parent in main_subtree:
                main_subtree.add(token)
            if (
                not token.text
                or token in self._furniture
                or (
                    token.role in static_roles
                    and not _is_plain_article_text(token, main_slot)
                )
            ):
                continue
            if token in main_subtree and (
                token.mass or main_slot.tag not in _OUTER_TAGS
            ):
                blocks.append(token)
            elif (
                token.parent.tag == "h1"
                and not blocks
                and not self._declares[main_slot]
            ):
                title = [token]
        has_title = any(block.parent.tag == "h1" for block in blocks)
        return " ".join(
            block.text for block in (blocks if has_title else title + blocks)
        )

    def _titled(self, static_roles: Collection[int] = ()) -> set[Token]:
        """Return the ancestors of all ``<h1>`` text that is neither boilerplate nor in ``static_roles``."""
        title_ancestors = set()
        for token in reversed(self.tokens):
            is_title = (
                token.text
                and token.parent.tag == "h1"
                and token.role not in static_roles
            )
            if token in title_ancestors or (is_title and token not in self._furniture):
                title_ancestors.add(token.parent)
        return title_ancestors

    def _wraps_main_text(
        self,
        token: Token,
        title_ancestors: Collection[Token],
        text_lengths: Mapping[Token, float],
    ) -> bool:
        """Return whether an element wraps the main text, which overrides any boilerplate tag or attributes."""
        root = self.tokens[0]
        if self._declares[root]:
            return (
                token.tag in _OUTER_TAGS
                or self._declares[token] == _TITLED_ARTICLE_OR_MAIN
            )
        return token.tag in _OUTER_TAGS or (
            token in title_ancestors
            and text_lengths[token] >= _DOMINANT_SHARE * text_lengths[root]
        )

    def _main_slot(
        self, text_lengths: Mapping[Token, float], title_ancestors: Collection[Token]
    ) -> Token:
        """Descend from the root until reaching the article or a slot where no container holds most of the text."""
        slot = self.tokens[0]
        while slot.tag != "article":
            children = [
                child for child in slot.children if child not in self._furniture
            ]
            max_score = max((self._declares[child] for child in children), default=0)
            candidates = [
                child
                for child in children
                if self._declares[child] == max_score
                and (max_score or _is_container(child))
            ]
            total_length = sum(
                map(text_lengths.get, candidates if max_score else children)
            )
            with_title = [
                child
                for child in candidates
                if child in title_ancestors and _has_more_than_headings(child)
            ]
            if (
                len(with_title) == 1
                and text_lengths[with_title[0]] >= _TITLED_SHARE * total_length
            ):
                best = with_title[0]
            else:
                best = next(
                    (
                        child
                        for child in candidates
                        if text_lengths[child] >= _DOMINANT_SHARE * total_length
                    ),
                    None,
                )
            if best is None or (
                not max_score and sum(child.role == best.role for child in children) > 1
            ):
                break
            prose_length = sum(
                text_lengths[child]
                for child in children
                if _is_prose(child) and not self._declares[child]
            )
            if slot.tag not in _OUTER_TAGS and prose_length > (
                text_lengths[best] if max_score else 0
            ):
                break
            slot = best
        return slot


def _is_container(token: Token) -> bool:
    """Return whether an element could contain a whole article, rather than being one of its paragraphs."""
    return not _is_prose(token) and bool(
        token.names or any(child.tag for child in token.children)
    )


def _is_prose(token: Token) -> bool:
    return token.tag in _PROSE_TAGS or (token.tag == "section" and not token.names)


def _has_more_than_headings(element: Token) -> bool:
    return "header" not in (element.tag, *element.names.split()) and any(
        child.tag != "h1" for child in element.children
    )


def _is_plain_article_text(token: Token, main_slot: Token) -> bool:
    """Return whether a text is an unnamed paragraph or title of the main ``<article>``, which is kept even if static."""
    parent = token.parent
    return (
        main_slot.tag == "article"
        and parent.parent is main_slot
        and parent.tag in ("h1", "p")
        and not parent.names
    )
