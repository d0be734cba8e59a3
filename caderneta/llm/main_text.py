"""Main text extraction from web pages, using a bidirectional LSTM to classify each text block."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caderneta.llm.batches import Columns, map_texts, sanitize_text
from caderneta.llm.bilstm import BiLstm
from caderneta.llm.block_features import build_block_vectors, tag_paths
from caderneta.llm.html_blocks import BOILERPLATE_MASK, PATH_BITS, Page, read_page
from caderneta.llm.practice_pages import generate_synthetic_pages
from caderneta.llm.ragged import lengths_to_offsets
from caderneta.llm.rows import bounded_sample

SAMPLE_PAGES = 300
SYNTHETIC_PAGES = 1200
TRAINING_STEPS = 300

# Longer training pages keep only their first and last blocks, to bound the sample size. Inference uses the full page.
_TRAINING_BLOCKS = 64


def _build_training_matrices(
    examples: Sequence[tuple[Page, list[bool]]],
) -> list[np.ndarray]:
    """Build one matrix of block feature vectors per page, with the label as the last column."""
    if not examples:
        return []
    pages, labels = zip(*examples)
    vectors, offsets = build_block_vectors(pages)
    matrices = np.split(
        np.column_stack([vectors, np.concatenate(labels)]), offsets[1:-1]
    )
    half = _TRAINING_BLOCKS // 2
    return [np.vstack([rows[:half], rows[half:][-half:]]) for rows in matrices]


def _training_matrices_from_markup(markups: pa.Array) -> Columns:
    """Build a serialised training matrix per page, or null if its markup identifies no article text.

    Blocks are labelled positive if they are inside the article and are not boilerplate.
    """
    examples, article_bit = {}, PATH_BITS["article"]
    for row, page in enumerate(map(read_page, markups.to_pylist())):
        if any(
            labels := [
                path & (article_bit | BOILERPLATE_MASK) == article_bit
                for path in tag_paths(page)
            ]
        ):
            examples[row] = page, labels
    matrices = dict(zip(examples, _build_training_matrices(list(examples.values()))))
    return [
        [
            matrices[row].tobytes() if row in matrices else None
            for row in range(len(markups))
        ]
    ]


def fit_block_labeller(
    pages: DataFrame, html_column: str = "html", sample_size: int = SAMPLE_PAGES
) -> BiLstm:
    """Train on synthetic pages and up to `sample_size` of `pages`, skipping those whose markup provides no labels."""
    sample_df = bounded_sample(
        pages.select(sanitize_text(html_column).alias("html")), "html", sample_size
    )
    labelled_rows = (
        map_texts(
            sample_df, "html", _training_matrices_from_markup, "lesson binary", []
        )
        .dropna()
        .collect()
    )
    matrices = _build_training_matrices(generate_synthetic_pages(SYNTHETIC_PAGES))
    matrices += [
        np.frombuffer(data, np.float32).reshape(-1, matrices[0].shape[1])
        for (data,) in sorted(labelled_rows)
    ]
    rows = np.vstack(matrices)
    offsets = lengths_to_offsets(list(map(len, matrices)))
    return BiLstm.untrained(rows.shape[1] - 1).fit(
        rows[:, :-1], offsets, rows[:, -1], TRAINING_STEPS
    )


def extract_main_texts(markups: Sequence[str], labeller: BiLstm) -> list[str]:
    """Return each page's main text: the blocks classified as content, joined in order by single spaces."""
    texts = [""] * len(markups)
    pages = {
        row: page for row, page in enumerate(map(read_page, markups)) if page.texts
    }
    if pages:
        vectors, offsets = build_block_vectors(list(pages.values()))
        is_content = (labeller.logits(vectors, offsets) > 0).tolist()
        for (row, page), (start, stop) in zip(pages.items(), pairwise(offsets)):
            texts[row] = " ".join(compress(page.texts, is_content[start:stop]))
    return texts


def extract_main_text(
    pages: DataFrame,
    labeller: BiLstm,
    html_column: str = "html",
    carry: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the `carry` columns plus a text column holding each page's article without markup or boilerplate.

    Character references are decoded and whitespace is collapsed to single spaces. Pages are parsed in full, even
    if they are long, deeply nested or malformed. Null or empty pages, and pages without an article, produce an
    empty string. Duplicate rows are preserved, and a `carry` column named text is replaced.
    """
    return map_texts(
        pages,
        html_column,
        lambda chunk: [extract_main_texts(chunk.to_pylist(), labeller)],
        "text string",
        carry,
    )
