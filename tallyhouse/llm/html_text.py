"""Extract the main text of web pages with a two-pass block classifier (after Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop word density.
The second resolves short or ambiguous blocks using their nearest classified neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.html_blocks import UNMARKED, Block, split_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his in is it not of on or she that
    the their they this to was we were which will with you
    auch auf aus bei das dem den der des die ein eine es für hat ich im ist mit nach nicht sich
    sie sind und von war wie wird zu
    au avec ce dans de du elle en est et il la le les mais ne nous par pas pour que qui sont sur
    un une
    al como con del el las lo los más no para pero por se su una y
    """.split())
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())


class BlockLabel(Enum):
    """First-pass classification of a block."""

    CONTENT = auto()
    BOILERPLATE = auto()
    LIKELY = auto()
    AMBIGUOUS = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    least_stop_share: float = 0.15
    most_link_share: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block) -> BlockLabel:
        """Classify a block independently of its neighbours.

        Inside a main or article region, only high link density can make it boilerplate.
        """
        if block.link_share > self.most_link_share:
            is_article_text = block.marked and block.tag in ("p", "h1")
            return BlockLabel.AMBIGUOUS if is_article_text else BlockLabel.BOILERPLATE
        if len(block.text) < self.short_length:
            return BlockLabel.AMBIGUOUS
        words = block.text.lower().split()
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        is_long = len(block.text) >= self.long_length
        is_paragraph = block.tag == "p"
        if stop_word_density >= self.least_stop_share:
            return (
                BlockLabel.CONTENT
                if is_long
                else BlockLabel.LIKELY if is_paragraph else BlockLabel.AMBIGUOUS
            )
        return (
            BlockLabel.AMBIGUOUS
            if is_long or is_paragraph or block.marked
            else BlockLabel.BOILERPLATE
        )


def extract_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the main text of the full ``html``, one block per line.

    Character references are decoded and whitespace within a block is collapsed. Null or empty
    pages, and pages without main content, yield an empty string. Malformed markup is parsed on a
    best-effort basis. All rows, including duplicates, and all other columns are preserved; an
    existing ``text`` column is overwritten. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, rules) for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", map_texts(extract_batch, "html", "string"))


def extract_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract one page's main text, restricted to its article or main region if it has one."""
    blocks = split_blocks(html)
    region = max((block.marked for block in blocks), default=UNMARKED)
    blocks = [block for block in blocks if block.marked == region]
    labels = [rules.label(block) for block in blocks]
    if not region and BlockLabel.CONTENT not in labels:
        _promote_longest(blocks, labels, rules)
    indices = range(len(blocks))
    preceding = _find_nearest_classified(labels, indices)
    following = _find_nearest_classified(labels, reversed(indices))

    def is_supporting_neighbour(neighbour: int | None, index: int) -> bool:
        """Return whether this neighbour alone is enough to keep the block.

        The boundaries of a main or article region count as content; those of an unmarked page don't.
        """
        if neighbour is None or labels[neighbour] is not BlockLabel.CONTENT:
            return neighbour is None and bool(region)
        is_related = not set(blocks[neighbour].family).isdisjoint(blocks[index].family)
        return (
            bool(region)
            or is_related
            or labels[index] is BlockLabel.LIKELY
            or blocks[index].tag == "h1"
        )

    def should_keep(index: int) -> bool:
        if labels[index] in (BlockLabel.CONTENT, BlockLabel.BOILERPLATE):
            return labels[index] is BlockLabel.CONTENT
        neighbours = preceding[index], following[index]
        if all(
            neighbour is not None and labels[neighbour] is BlockLabel.CONTENT
            for neighbour in neighbours
        ):
            return True
        # A subheading directly before a classified block depends only on that block.
        is_section_heading = (
            blocks[index].tag in _SUBHEADINGS and following[index] == index + 1
        )
        return any(
            is_supporting_neighbour(neighbour, index)
            for neighbour in neighbours[is_section_heading:]
        )

    return "\n".join(blocks[index].text for index in indices if should_keep(index))


def _promote_longest(
    blocks: Sequence[Block], labels: list[BlockLabel], rules: BlockRules
) -> None:
    """Relabel the longest eligible block as content, preferring paragraphs.

    This fallback lets pages with only short or ambiguous blocks still yield main text.
    """
    candidates = [
        (block.tag == "p", len(block.text), index)
        for index, block in enumerate(blocks)
        if labels[index] is not BlockLabel.BOILERPLATE
        and (block.tag == "p" or len(block.text) >= rules.short_length)
    ]
    if candidates:
        labels[max(candidates)[-1]] = BlockLabel.CONTENT


def _find_nearest_classified(
    labels: Sequence[BlockLabel], indices: Iterable[int]
) -> dict[int, int | None]:
    """Map each index to the previous content or boilerplate block in iteration order, or None."""
    nearest, last = {}, None
    for index in indices:
        nearest[index] = last
        if labels[index] in (BlockLabel.CONTENT, BlockLabel.BOILERPLATE):
            last = index
    return nearest
