"""Text normalization into templates: lowercase words, with typed slots for numbers, units and names."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caderneta.llm.words import tokenize_words, hash_words

LITERAL, NAME, NUMBER, UNIT = range(4)

# Each view masks the slots whose kind is at least its value. The second view still matches copies with different
# casing, and the third matches copies of texts that consist almost entirely of slots.
VIEWS = (NAME, NUMBER, UNIT + 1)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion""".split()

# Units of length, mass, volume, time, money, etc. These and their plurals are tagged as units only after a number.
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet ft
    yard mile mg g kg gram kilogram kilo ton tonne ounce oz pound lb ml l liter litre cup pint quart gallon
    second minute min hour hr h day week month year cent dollar euro yen rupee peso reais usd eur
    percent degree mph kph watt kw kwh volt joule calorie acre hectare""".split()

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


class Templates:
    """A tokenized chunk of texts: `values` holds hashes of the lowercased words, and `kinds` their slot types.

    Every capitalized word is tagged as a name, even at the start of a sentence, so that a word's type does not
    depend on the text surrounding a copied passage.
    """

    def __init__(self, texts: pa.Array):
        words = tokenize_words(texts)
        lowercased = pc.utf8_lower(words.distinct)
        initials = pc.utf8_slice_codeunits(words.distinct, 0, 1)

        def is_in(terms: list[str]) -> np.ndarray:
            return np.asarray(pc.is_in(lowercased, pa.array(terms, lowercased.type)))

        is_number = np.asarray(pc.utf8_is_decimal(initials)) | is_in(NUMBER_WORDS)
        kinds = np.select(
            [is_number, np.asarray(pc.utf8_is_upper(initials))], [NUMBER, NAME], LITERAL
        )
        self.offsets = words.offsets
        self.values = hash_words(lowercased)[words.codes]
        self.kinds = kinds.astype(np.int8)[words.codes]
        after_number = np.setdiff1d(
            np.flatnonzero(self.kinds == NUMBER) + 1, words.offsets
        )
        self.kinds[
            after_number[
                is_in(UNIT_WORDS + [unit + "s" for unit in UNIT_WORDS])[
                    words.codes[after_number]
                ]
            ]
        ] = UNIT

    def window_hashes(
        self, lengths: Sequence[int]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the rolling hash at every word position for each view and window length, ignoring text boundaries."""
        placeholders = hash_words(pa.array(["", "<name>", "<number>", "<unit>"]))
        powers, inverses = (
            np.cumprod(np.full(len(self.values), base, np.uint64))
            for base in (_MULTIPLIER, _INVERSE)
        )
        prefix_sums = np.zeros(len(self.values) + 1, np.uint64)
        for view in VIEWS:
            terms = self.values * powers
            slots = np.flatnonzero(self.kinds >= view)
            terms[slots] = placeholders[self.kinds[slots]] * powers[slots]
            np.cumsum(terms, out=prefix_sums[1:])
            for length in lengths:
                window_sums = prefix_sums[length:] - prefix_sums[:-length]
                yield view, length, np.multiply(
                    window_sums, inverses[: len(window_sums)], out=window_sums
                )

    def inside_texts(
        self, starts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word positions of each window at `starts` that fits within a single text."""
        text_idx = np.searchsorted(self.offsets, starts, "right") - 1
        in_bounds = starts + length <= self.offsets[text_idx + 1]
        return text_idx[in_bounds], starts[in_bounds, None] + np.arange(length)
