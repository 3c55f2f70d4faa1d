"""Feature extraction for DOM nodes. Features are descriptive only; classification is left to the learned weights."""

import re
from collections import Counter
from string import digits

from beatbook.llm.pages.dom import HEADING_TAGS, TEXT_TAG, Node, Page

# Tag groups for body text and its structure, and for the boilerplate around an article.
PROSE_TAGS = frozenset("blockquote dd dl dt li ol p pre ul".split())
SECTIONING_TAGS = frozenset(["article", "section"])
TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
BOILERPLATE_TAGS = frozenset(
    "address aside button dialog fieldset footer form header label menu nav".split()
)

# Keywords commonly used in class names and ids. The longer ones also match as prefixes.
_BOILERPLATE_NAMES = re.compile(
    r"\b(?:(?:ad|ads|foot|hdr|ftr|meta|nav|rail|side|tags|toc)\b|ads(?:by|ense|lot)|advert|alert|banner|breadcrumb"
    r"|byline|comment(?!ary)|complementary|consent|contentinfo|cookie|copyright|disclaimer|discussion|disqus|footer"
    r"|gdpr|legal|login|masthead|menu|modal|navbar|navig|newsletter|notice|overlay|pager|pagination|popular|popup"
    r"|promo|recommend|related|repl[iy]|respon[ds]e?s?\b|search|shar[ei]|sidebar|signup|social|sponsor|subscri|teaser"
    r"|toolbar|topbar|trending|widget)"
)
_CONTENT_NAMES = re.compile(
    r"\b(?:article|body|content|entry|main|post|prose|story|text)\b"
)
_STATE_NAMES = re.compile(r"\b(?:has|with|no|without)[-_]")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NOTICE_WORDS = re.compile(
    r"©|cookie|advertis|sponsored|newsletter|subscribe|rights reserved|sign (?:in|up)|log in"
)
NOTICE_CHARS = 300
_SECTION_TITLES = re.compile(
    r"\b(?:comments?|repl(?:y|ies)|responses|related|most read|popular|read (?:also|more))\b"
)
SECTION_TITLE_CHARS = 30
# Longer strings are not real page titles, and matching every heading against them is too expensive.
PAGE_TITLE_CHARS = 1000

# When scoring core candidates, positive or negative markup signals multiply or divide an element's text weight
# by MARKUP_FACTOR. Prose directly after a headline is boosted, less so if the headline may be just the site name.
MARKUP_FACTOR = 4
HEADLINE_FACTOR = 32
SITE_NAME_FACTOR = 2


def describe(page: Page) -> list[tuple[str, ...]]:
    """Return a fixed-length tuple of feature names for each node."""
    outline = _Outline(page)
    features = []
    for idx, node in enumerate(page.nodes):
        kind = outline.kinds[idx]
        hint = outline.hints[idx]
        core_rel = outline.place(idx)
        n_chars = outline.chars[idx]
        n_blocks = outline.blocks[idx]
        link_density_bin = (4 * outline.linked[idx] + n_chars // 2) // max(n_chars, 1)
        story_rel = outline.relation(idx, outline.story)
        features.append(
            (
                f"tag {node.tag if kind == 'surrounding' else kind} {story_rel}",
                f"hint {hint} {core_rel in ('core', 'around')}",
                f"near {core_rel}",
                f"place {kind} {core_rel}",
                f"story {kind} {story_rel} {core_rel}",
                f"headline {kind} {outline.relation(idx, outline.headline or outline.core)} {story_rel}",
                f"length {kind} {min(n_chars.bit_length() // 2, 6)}",
                f"share {kind} {4 * n_chars // max(outline.chars[0], 1)} {story_rel}",
                f"links {kind} {link_density_bin}",
                f"linked {link_density_bin} {story_rel}",
                f"blocks {kind} {min(n_blocks.bit_length(), 3)} {outline.openers[idx]} {core_rel}",
                f"series {outline.in_series[idx]} {outline.holds_series[idx]} {outline.openers[idx]} {story_rel}",
                f"wording {kind} {outline.wording[idx]} {core_rel}",
                f"titled as surrounding {outline.in_side_section[idx]}",
                f"setting {kind} {story_rel} {outline.story_kind}",
                f"promise {outline.promise[idx] > 0 or outline.titled[idx]} {kind in ('heading', 'text')}",
            )
        )
    return features


class _Outline:
    """Subtree aggregates for each node, plus three reference nodes used for positional features.

    ``headline`` is the most likely title, ``core`` is the element that directly contains the highest-scoring
    prose, and ``story`` is the smallest element containing both. Each is None if not found.
    """

    def __init__(self, page: Page):
        self.nodes = nodes = page.nodes
        self.kinds = [_classify_node(node) for node in nodes]
        self.hints = [
            _infer_name_hint(node.names) if node.names else "none" for node in nodes
        ]
        self._add_up()
        self._find_paragraph_boxes()
        self._find_series()
        self.promise = self._promise()
        self.headline = self._headline(
            page.title if len(page.title) <= PAGE_TITLE_CHARS else ""
        )
        self.core = self._core()
        self.story = self._story()
        self.story_kind = None if self.story is None else self.kinds[self.story]

    def relation(self, idx: int, ref_idx: int | None) -> str:
        if ref_idx is None:
            return "absent"
        if idx <= ref_idx:
            return "before" if self.ends[idx] <= ref_idx else "around"
        return "inside" if idx < self.ends[ref_idx] else "after"

    def place(self, idx: int) -> str:
        """Return the node's position relative to ``core``, in more detail than :meth:`relation`."""
        relation = self.relation(idx, self.core)
        if relation == "absent":
            return relation
        node = self.nodes[idx]
        core = self.nodes[self.core]
        if idx == self.core:
            return "core"
        if node.parent == self.core:
            return "child"
        if node.parent == core.parent:
            is_match = (node.tag, node.names) == (core.tag, core.names) and (
                node.names or node.tag in SECTIONING_TAGS
            )
            return "twin" if is_match else f"sibling {relation}"
        if (
            relation in ("before", "after")
            and self.relation(node.parent, self.core) != "around"
        ):
            return "in series" if self.within_series[idx] else "nested"
        return relation

    def _add_up(self) -> None:
        """Aggregate each subtree. ``wording`` and ``openers`` (heading or prose) propagate from the first child."""
        nodes = self.nodes
        self.ends = list(range(1, len(nodes) + 1))
        self.chars, self.linked = [len(node.text) for node in nodes], [
            node.linked for node in nodes
        ]
        self.blocks = [int(node.tag == TEXT_TAG) for node in nodes]
        self.titled = [node.tag in ("h1", "main") for node in nodes]
        self.wording = [_classify_text(node.text) for node in nodes]
        self.openers = [
            kind if kind in ("heading", "prose") else "other" for kind in self.kinds
        ]
        for idx in range(len(nodes) - 1, 0, -1):
            parent = nodes[idx].parent
            self.ends[parent] = max(self.ends[parent], self.ends[idx])
            self.chars[parent] += self.chars[idx]
            self.linked[parent] += self.linked[idx]
            self.blocks[parent] += self.blocks[idx]
            self.titled[parent] |= self.titled[idx]
            if idx == parent + 1:
                self.wording[parent] = self.wording[idx]
                if self.openers[parent] == "other":
                    self.openers[parent] = self.openers[idx]

    def _find_paragraph_boxes(self) -> None:
        """Reclassify consecutive single-block divs with matching names as prose, even if they are unclosed.

        Text nodes whose parent is prose or a heading are then reclassified from "loose text" to "text".
        """
        prev_idx, blocks_since_div = 0, 0
        for idx, node in enumerate(self.nodes):
            blocks_since_div += node.tag == TEXT_TAG
            if node.tag == "div":
                prev_node = self.nodes[prev_idx]
                is_adjacent = (
                    node.parent == prev_node.parent
                    or node.parent == prev_idx == idx - 2
                )
                if (
                    is_adjacent
                    and blocks_since_div == 1
                    and prev_node.parent > 0
                    and node.names == prev_node.names
                ):
                    self.kinds[prev_idx] = "prose"
                    self.kinds[idx] = "prose" if self.blocks[idx] == 1 else "box"
                prev_idx, blocks_since_div = idx, 0
        for idx, node in enumerate(self.nodes):
            if node.tag == TEXT_TAG and self.kinds[node.parent] in ("prose", "heading"):
                self.kinds[idx] = "text"

    def _find_series(self) -> None:
        """Flag multi-block siblings that share a structural signature, such as comments, teasers and chapters."""
        signatures = {
            idx: (
                node.parent,
                node.tag,
                node.names.partition(" ")[0].rstrip(digits),
                self.nodes[idx + 1].tag,
            )
            for idx, node in enumerate(self.nodes)
            if self.blocks[idx] > 1
            and (self.kinds[idx] in ("box", "article") or node.tag == "li")
        }
        counts = Counter(signatures.values())
        self.in_series, self.holds_series = [False] * len(self.nodes), [False] * len(
            self.nodes
        )
        for idx, signature in signatures.items():
            if counts[signature] > 1:
                self.in_series[idx] = self.holds_series[signature[0]] = True
        self.within_series, self.in_side_section = list(self.in_series), [False] * len(
            self.nodes
        )
        for idx, node in enumerate(self.nodes[1:], 1):
            self.within_series[idx] |= self.within_series[node.parent]
            starts_side_section = (
                self.wording[idx] == "section" and not self.titled[idx]
            )
            self.in_side_section[idx] = (
                starts_side_section or self.in_side_section[node.parent]
            )

    def _promise(self) -> list[float]:
        """Compute each node's text weight from its own markup and that of its ancestors."""
        weights = [1.0] * len(self.nodes)
        for idx, node in enumerate(self.nodes[1:], 1):
            weights[idx] = parent_weight = weights[node.parent]
            if self.kinds[idx] == "surrounding" or self.hints[idx] in (
                "surrounding",
                "mixed",
            ):
                weights[idx] = parent_weight if self._is_wrapper(idx) else 0.0
            elif (
                self.in_series[idx] or self.wording[idx] == "section"
            ) and not self.titled[idx]:
                weights[idx] = parent_weight / MARKUP_FACTOR
            elif self.kinds[idx] == "article" or self.hints[idx] == "content":
                weights[idx] = min(parent_weight * MARKUP_FACTOR, MARKUP_FACTOR**3)
        return weights

    def _is_wrapper(self, idx: int) -> bool:
        """Return whether an element named like boilerplate wraps the article, e.g. a form around the whole page."""
        if self.titled[idx]:
            return 3 * self.chars[idx] > self.chars[0] or self.hints[idx] == "mixed"
        return self.nodes[idx].tag == "form" and self.chars[idx] == self.chars[0]

    def _headline(self, title: str) -> int | None:
        def rank_key(idx: int) -> tuple:
            text = self.nodes[idx + 1].text
            container = self.nodes[idx].parent
            if self.nodes[container].tag == "header":
                container = self.nodes[container].parent
            matches_title = bool(text and title) and (text in title or title in text)
            return (
                self.promise[container] > 0,
                not self.linked[idx],
                matches_title,
                self.promise[container],
                len(text),
            )

        headings = (idx for idx, kind in enumerate(self.kinds) if kind == "heading")
        titles = [
            i
            for i in headings
            if self.nodes[i].tag == "h1"
            or title.startswith(self.nodes[i + 1].text or "\n")
        ]
        return max(titles, key=rank_key, default=None)

    def _core(self) -> int | None:
        scores = Counter()
        containers = [0] * len(self.nodes)
        first_after_headline = None
        for idx, node in enumerate(self.nodes[1:], 1):
            is_body_text = node.tag == TEXT_TAG or self.kinds[idx] in (
                "prose",
                "heading",
            )
            container = containers[idx] = (
                containers[node.parent] if is_body_text else idx
            )
            if text_score := (len(node.text) - node.linked) * self.promise[idx]:
                scores[container] += text_score
                follows_headline = (
                    self.relation(idx, self.headline) == "after"
                    and self.nodes[node.parent].tag == "p"
                )
                if follows_headline and first_after_headline is None:
                    first_after_headline = container
        if first_after_headline is not None:
            is_site_name = (
                self.nodes[self.headline + 1].text.count(" ") < 2
                or self.linked[self.headline]
            )
            scores[first_after_headline] *= (
                SITE_NAME_FACTOR if is_site_name else HEADLINE_FACTOR
            )
        return max(scores, key=scores.get, default=None)

    def _story(self) -> int | None:
        if self.core is None:
            return None
        idx = self.core
        while (
            idx > 0
            and self.nodes[idx].tag != "article"
            and self.relation(idx, self.headline) != "around"
        ):
            idx = self.nodes[idx].parent
        return idx or self.core


def _classify_node(node: Node) -> str:
    if node.tag == TEXT_TAG:
        return "loose text"
    if node.tag in PROSE_TAGS:
        return "prose"
    if node.tag in HEADING_TAGS:
        return "heading"
    if node.tag in BOILERPLATE_TAGS:
        return "surrounding"
    if node.tag in TABLE_TAGS:
        return "table"
    return {
        "article": "article",
        "main": "article",
        "figure": "figure",
        "figcaption": "figure",
    }.get(node.tag, "box")


def _infer_name_hint(names: str) -> str:
    """Infer an element's purpose from its names, ignoring those that describe state, such as "has-sidebar"."""
    relevant_names = " ".join(
        name for name in names.split() if not _STATE_NAMES.search(name)
    )
    words = " ".join(_NAME_WORDS.findall(relevant_names)).lower()
    is_content = _CONTENT_NAMES.search(words)
    if _BOILERPLATE_NAMES.search(words):
        return "mixed" if is_content else "surrounding"
    if is_content:
        return "content"
    return "surrounding" if "header" in words else "none"


def _classify_text(text: str) -> str:
    if len(text) <= SECTION_TITLE_CHARS and _SECTION_TITLES.search(text.lower()):
        return "section"
    if len(text) <= NOTICE_CHARS and _NOTICE_WORDS.search(text.lower()):
        return "notice"
    return "sentence" if text.endswith((".", "!", "?", "。", '"', "”")) else "phrase"
