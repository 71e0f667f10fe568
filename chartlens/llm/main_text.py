"""Main text extraction from web pages using tag-path ratios.

The paragraphs of an article share a tag path from the page root, and that path has a lot of text
and punctuation in few nodes. Menus and notices have little text, spread over many nodes and largely
inside links (Wu, Li, Hu and Wu, "Web news extraction via path ratios", 2013). For each page:

1. Sum text length and punctuation per path, and normalise by its node and parent counts.
2. Fuse the two ratios, and weight them by markup hints and position relative to the title.
3. Smooth the scores: high-scoring paths propagate to their neighbours, decaying at each element
   boundary, so an article's headings, lists and tables are selected along with its paragraphs.
4. Select the paths that meet the threshold as the main text.

Pages are processed independently, so no shuffle is needed.
"""

import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from itertools import pairwise, takewhile
from statistics import fmean

from pyspark.sql import DataFrame

from chartlens.llm.markup import HEADING_TAGS, LIST_TAGS, Block, Outline, parse_outline
from chartlens.llm.page_hints import (
    LOW,
    OPEN,
    ElementHints,
    name_weight,
    compute_element_hints,
)
from chartlens.llm.tasks import map_text_bytes

PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؛؟।]")
DEFAULT_THRESHOLD = 0.45
# Scores are normalised by the best score, floored at the score of one plain-text character.
MIN_BEST_SCORE = 1
# Position weights. A path that starts before the title is penalised. One that follows it with no
# boundary in between gains weight per paragraph, up to a cap, since one alone may be just the lead.
BEFORE_TITLE = 0.04
PER_TITLED_PARAGRAPH = 2
TITLED_PARAGRAPHS = 3
MIN_TITLE_WEIGHT = 0.02
# Teasers and comments also use <article>, so only the one containing the title is boosted.
TITLED_ARTICLE_BOOST = 5
# Extra gain on the propagated score of a node whose text and punctuation match a typical paragraph.
SIMILARITY_GAIN = 0.5


def _fused_ratios(nodes: list[Block], divisor: float) -> float:
    """Return the geometric mean of non-link length and punctuation count, over ``divisor``."""
    punctuation_count = 1 + sum(len(PUNCTUATION.findall(node.text)) for node in nodes)
    return (
        math.sqrt(sum(node.plain_chars for node in nodes) * punctuation_count) / divisor
    )


def _fragmentation(nodes: list[Block]) -> float:
    """Measure how fragmented a path's text is. Comments and teasers each have their own parent."""
    leaves = [node.element for node in nodes]
    parents = {leaf if leaf.tag == "div" else leaf.parent for leaf in leaves}
    return len(parents) ** 0.5 * len(nodes) ** 0.25


def _non_link_ratio(nodes: list[Block]) -> float:
    """Return the fraction of text outside links, or 1 for headings, which often self-link."""
    if nodes[0].element.tag in HEADING_TAGS:
        return 1
    return sum(node.plain_chars for node in nodes) / sum(
        len(node.text) for node in nodes
    )


def _find_link_list_blocks(blocks: list[Block]) -> set[Block]:
    """Return the items and headings of link-only lists, which are grouped into separate paths."""
    parents = ((block, block.element.parent) for block in blocks)
    items = {
        block
        for block, parent in parents
        if parent and parent.tag in LIST_TAGS and not parent.plain_chars
    }
    preceding = (block for block, next_block in pairwise(blocks) if next_block in items)
    return items | {block for block in preceding if block.element.tag in HEADING_TAGS}


class _Page:
    def __init__(self, outline: Outline):
        self.outline = outline
        self.places = compute_element_hints(outline)
        self.blocks = [node for node in outline if isinstance(node, Block)]
        self.own_weights = {
            b: name_weight(b.element.tag, b.attributes) for b in self.blocks
        }
        by_path = defaultdict(list)
        link_lists = _find_link_list_blocks(self.blocks)
        for block in self.blocks:
            by_path[
                self.place(block).path, self.weight(block), block in link_lists
            ].append(block)
        self.paths: list[list[Block]] = list(by_path.values())

        titles = [block for block in self.blocks if self.may_be_title(block, "h1")]
        self.title = max(
            titles, key=lambda block: block.element.parent.plain_chars, default=None
        )

    def may_be_title(self, block: Block, tag: str) -> bool:
        """Check whether a block is a title candidate with the given tag.

        A low-weight heading, or a standalone link outside any landmark, is treated as the site name.
        """
        if block.element.tag != tag or self.weight(block) < MIN_TITLE_WEIGHT:
            return False
        return block.element.parent.plain_chars > 0 or self.place(block).in_landmark

    def since(self, block: Block | None) -> list[Block]:
        return self.blocks[self.blocks.index(block) :] if block else self.blocks

    def place(self, block: Block) -> ElementHints:
        return self.places[block.element]

    def weight(self, block: Block) -> float:
        return self.place(block).weight * self.own_weights[block]

    def reach(
        self, traversal: Iterable, sources: Collection[Block]
    ) -> dict[Block, float]:
        """Propagate scores from ``sources`` to later blocks in a forward or reverse traversal."""
        propagated = {}
        score_stack = [0.0]
        element_stack = [None]
        for node in traversal:
            if isinstance(node, Block):
                propagated[node] = score_stack[-1] * self.own_weights[node]
                score_stack[-1] = max(score_stack[-1], node in sources)
            elif node is element_stack[-1]:
                outgoing = score_stack.pop() * self.places[element_stack.pop()].outward
                score_stack[-1] = max(score_stack[-1], outgoing)
            else:
                element_stack.append(node)
                score_stack.append(score_stack[-1] * self.places[node].inward)
        return propagated

    def scores(self) -> list[float]:
        """Return the weighted, fused ratios of each path, normalised by the best score."""
        title_proximity = self.reach(self.outline, [self.title])
        from_title = set(self.since(self.title))
        article = self.title and self.place(self.title).article

        def position_weight(nodes: list[Block]) -> float:
            if lengths := [
                len(node.text) for node in nodes if title_proximity[node] >= OPEN
            ]:
                return PER_TITLED_PARAGRAPH * min(
                    sum(lengths) / max(lengths), TITLED_PARAGRAPHS
                )
            return 1 if nodes[0] in from_title else BEFORE_TITLE

        def score_path(nodes: list[Block]) -> float:
            weight = (
                self.weight(nodes[0]) * position_weight(nodes) * _non_link_ratio(nodes)
            )
            if article and any(self.place(node).article is article for node in nodes):
                weight *= TITLED_ARTICLE_BOOST
            return weight * _fused_ratios(nodes, _fragmentation(nodes))

        scores = list(map(score_path, self.paths))
        best_score = max([MIN_BEST_SCORE, *scores])
        return [score / best_score for score in scores]

    def reaching(self, scores: list[float], threshold: float) -> set[Block]:
        return {
            node
            for nodes, score in zip(self.paths, scores)
            if score >= threshold
            for node in nodes
        }

    def smoothed(self, scores: list[float], threshold: float) -> list[float]:
        """Return, for each path, the greater of its own score and its mean propagated score.

        A node's propagated score is boosted by its similarity to a paragraph of the best path.
        Between the title and the first high-scoring path, similarity alone can qualify it as the
        lead. A heading inherits the score of the block that follows it, skipping link-only blocks.
        """
        seeds = self.reaching(scores, threshold)
        intro = list(
            takewhile(lambda block: block not in seeds, self.since(self.title))
        )
        subtitles = (
            block for block in reversed(intro) if self.may_be_title(block, "h2")
        )
        title = self.title or next(subtitles, None)
        lead_candidates = (
            set(intro) & set(self.since(title)) if title and seeds else set()
        )
        sources = seeds | {title}
        forward = self.reach(self.outline, sources)
        backward = self.reach(reversed(self.outline), seeds)
        _, best_path = max(zip(scores, self.paths), key=lambda pair: pair[0])
        paragraph_score = max(
            _fused_ratios(best_path, len(best_path)) * self.weight(best_path[0]),
            MIN_BEST_SCORE,
        )

        propagated, next_score = {}, 0
        for node in reversed(self.blocks):
            if node in sources:
                propagated[node] = next_score = 1
                continue
            similarity = min(
                _fused_ratios([node], paragraph_score) * self.weight(node), 1
            )
            score = (forward[node] + backward[node]) * (
                1 + SIMILARITY_GAIN * similarity**3
            )
            if node.element.tag in HEADING_TAGS:
                score = max(next_score * (score >= LOW), min(score, 2 * backward[node]))
            propagated[node] = min(
                max(score, similarity * (node in lead_candidates)), 1
            )
            if node.plain_chars or node.element.tag in HEADING_TAGS:
                next_score = propagated[node]
        return [
            max(path_score, fmean(map(propagated.get, nodes)) * _non_link_ratio(nodes))
            for nodes, path_score in zip(self.paths, scores)
        ]


def extract_content_blocks(
    html: str, threshold: float = DEFAULT_THRESHOLD
) -> list[str]:
    """Return block texts, in document order, for paths whose smoothed score meets ``threshold``."""
    page = _Page(parse_outline(html))
    if not page.blocks:
        return []
    selected = page.reaching(page.smoothed(page.scores(), threshold), threshold)
    return [block.text for block in page.blocks if block in selected]


def extract_main_text(
    pages_df: DataFrame, html: str = "html", threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add a ``blocks`` column with the article's headings, paragraphs and list items, in order.

    Pages are parsed in full, regardless of length or nesting depth. A null or empty page, or one
    with only links and a little boilerplate, has no blocks. Tied paths are all kept. Duplicate rows
    are preserved, and empty input returns no rows. An existing ``blocks`` column is overwritten.
    """

    def extract(page: bytes) -> list[str]:
        return extract_content_blocks(
            page.decode("utf-8-sig", errors="replace"), threshold
        )

    return pages_df.withColumn("blocks", map_text_bytes(html, extract, "array<string>"))
