"""Per-block feature vectors for the block classifier: tag path, hashed bag of words and page layout."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caderneta.llm.html_blocks import BOILERPLATE_MASK, PATH_BITS, Page
from caderneta.llm.ragged import lengths_to_offsets, row_indices
from caderneta.llm.words import tokenize_words, hash_words

WORD_SLOTS = 64

_ARTICLE, _MAIN, _H1, _HEADER, _CONTENT = (
    PATH_BITS[name] for name in ("article", "main", "h1", ".header", ".content")
)
# Tags that mark up text rather than page structure.
_TEXT_TAGS = sum(
    PATH_BITS[tag]
    for tag in "p h1 h2 h3 h4 h5 h6 li ul ol dl dd dt pre blockquote".split()
)


def _sum_subtrees(page: Page, block_values: Sequence[int]) -> list[int]:
    totals = [0] * len(page.parents)
    for block_element, value in zip(page.holders, block_values):
        totals[block_element] += value
    for element in range(len(totals) - 1, 0, -1):
        totals[page.parents[element]] += totals[element]
    return totals


def _count_non_link_chars(page: Page) -> list[int]:
    return [
        len(text) - link_chars for text, link_chars in zip(page.texts, page.link_chars)
    ]


def tag_paths(page: Page) -> list[int]:
    """Return a bitmask of the tags and roles on each block's DOM path.

    A header nested in the content is treated as content. An element containing the headline is never marked as
    boilerplate, regardless of its tag or class, if it is the article or contains most of the non-link text: some
    sites wrap the whole page in a form or in a 'with-sidebar' class.
    """
    text_chars = _sum_subtrees(page, _count_non_link_chars(page))
    block_counts = _sum_subtrees(page, [1] * len(page.texts))
    headlines = _sum_subtrees(
        page, [page.marks[block_element] & _H1 for block_element in page.holders]
    )
    paths = [0]
    for element in range(1, len(page.parents)):
        flags = page.marks[element]
        parent_path = paths[page.parents[element]]
        has_most_text = (
            block_counts[element] > 2 and text_chars[element] > 0.8 * text_chars[0]
        )
        if headlines[element] and (has_most_text or flags & (_ARTICLE | _MAIN)):
            flags &= ~BOILERPLATE_MASK
        if (flags | parent_path) & _CONTENT:
            flags &= ~_HEADER
        paths.append(parent_path | flags)
    return [paths[block_element] for block_element in page.holders]


def _compute_layout_features(page: Page, paths: list[int]) -> np.ndarray:
    """Compute each block's container statistics and its DOM distance from the adjacent blocks."""
    parents = page.parents
    block_elements = page.holders
    depth = [0] * len(parents)
    container = list(range(len(parents)))
    last_descendant = list(range(len(parents)))
    for element in range(1, len(parents)):
        depth[element] = depth[parents[element]] + (
            not page.marks[element] & _TEXT_TAGS
        )
        if page.marks[element] & _TEXT_TAGS:
            container[element] = container[parents[element]]
    for element in range(len(parents) - 1, 0, -1):
        last_descendant[parents[element]] = max(
            last_descendant[parents[element]], last_descendant[element]
        )

    text_chars = [
        0 if path & BOILERPLATE_MASK else chars
        for path, chars in zip(paths, _count_non_link_chars(page))
    ]
    subtree_chars = _sum_subtrees(page, text_chars)
    block_containers = np.array([container[node] for node in block_elements])
    container_chars = np.bincount(block_containers, text_chars)
    largest_container = int(container_chars.argmax())
    headings = [
        i
        for i, path in enumerate(paths)
        if path & _H1
        and text_chars[i]
        and block_elements[i] <= last_descendant[largest_container]
    ]
    article_root = block_elements[headings[-1]] if headings else largest_container
    while (
        headings
        and article_root
        and subtree_chars[article_root] <= text_chars[headings[-1]]
    ):
        article_root = parents[article_root]

    levels_up, levels_down = [0], [0]
    for previous, current in zip(block_elements, block_elements[1:]):
        ancestor = previous
        while not ancestor <= current <= last_descendant[ancestor]:
            ancestor = parents[ancestor]
        levels_up.append(depth[previous] - depth[ancestor])
        levels_down.append(depth[current] - depth[ancestor])
    page_mask = 0
    for path in paths:
        page_mask |= 0 if path & BOILERPLATE_MASK else path
    distances = (
        np.minimum(
            [levels_up, levels_down, levels_up[1:] + [0], levels_down[1:] + [0]], 3
        )
        / 2
    )
    page_flags = [bool(page_mask & bit) for bit in (_ARTICLE, _MAIN, _CONTENT, _H1)]
    in_subtree = [
        (element <= block_containers) & (block_containers <= last_descendant[element])
        for element in (largest_container, container[article_root])
    ]
    text_ratios = [
        container_chars[block_containers] / max(1, container_chars[largest_container]),
        np.array(subtree_chars)[block_containers] / max(1, subtree_chars[0]),
    ]
    return np.vstack(
        [
            distances,
            in_subtree,
            text_ratios,
            np.repeat(page_flags, len(block_containers)).reshape(len(page_flags), -1),
        ]
    ).T


def build_block_vectors(pages: Sequence[Page]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per block, and each page's row offset. Every page must have a block."""
    paths_by_page = list(map(tag_paths, pages))
    paths = np.array([path for paths in paths_by_page for path in paths], "<u8")
    path_features = np.unpackbits(
        paths.view(np.uint8).reshape(-1, 8),
        axis=1,
        count=len(PATH_BITS),
        bitorder="little",
    )

    texts = pa.array([text for page in pages for text in page.texts], pa.large_string())
    words = tokenize_words(texts)
    slots = (hash_words(pc.utf8_lower(words.distinct)) % WORD_SLOTS).astype(np.intp)[
        words.codes
    ]
    counts = np.bincount(
        row_indices(words.offsets) * WORD_SLOTS + slots,
        minlength=len(texts) * WORD_SLOTS,
    )
    word_features = counts.reshape(-1, WORD_SLOTS) / (
        np.diff(words.offsets)[:, None] + 4
    )

    char_counts = pc.utf8_length(texts).to_numpy()
    link_density = np.concatenate([page.link_chars for page in pages]) / char_counts
    block_stats = [
        (paths & BOILERPLATE_MASK) > 0,
        link_density,
        np.minimum(np.log(char_counts), 7) / 4,
    ]
    layout_features = np.vstack(
        list(map(_compute_layout_features, pages, paths_by_page))
    )
    vectors = np.hstack(
        [path_features, word_features, np.transpose(block_stats), layout_features],
        dtype=np.float32,
    )
    return vectors, lengths_to_offsets([len(page.texts) for page in pages])
