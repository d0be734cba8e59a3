"""Cheap, noisy and overlapping labeling functions for toxicity. The label model estimates their reliability."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caderneta.llm.lexicons import Lexicon
from caderneta.llm.words import tokenize_words

# Common abusive terms in English. Other languages and jargon are learned from labeled documents.
LEXICONS = {
    "insults": """
        asshole* bastard* bitch* clown clowns cretin* dimwit* dumbass* idiot idiots imbecile* jackass* jerk jerks
        loser losers lowlife* moron morons scum scumbag* vermin""".split(),
    "contempt": """
        brainless despicable disgusting dumb filth garbage idiotic moronic pathetic repulsive stupid trash ugly vile
        worthless""".split(),
    "profanity": "bullshit crap cunt* damn dickhead* fuck* goddamn motherfuck* piss shit shitty wanker*".split(),
}

PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so |just )?(?:an? )?(?:idiot|moron|loser|fool|stupid|useless)",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will| am going to|'m going to) (?:kill|hurt|beat|destroy|end) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|screw you|(?:nobody|no one) likes you)\b",
    "hatred": r"(?i)\b(?:i hate you|you people|deserves? to die|waste of (?:space|air|oxygen))\b",
    "disguise": r"(?i)\b(?:f[*#@]+c?k|sh[*1!]t|b[*1!]tch|[1!]d[i1]ot|id[i1]0t|stup[1!]d|m0r[o0]n|l0ser)",
}

# Each lexicon votes once per threshold: (minimum hit count, minimum hits as a fraction of the word count).
STRENGTH_THRESHOLDS = {
    "once": (1, 0.0),
    "repeatedly": (2, 0.001),
    "densely": (2, 0.008),
}


def pattern_votes(texts: pa.Array, patterns: Mapping[str, str]) -> np.ndarray:
    """Return a boolean match column per pattern. A single pass with the combined regex filters out most texts."""
    raw = texts.cast(pa.large_binary())
    votes = np.zeros((len(texts), len(patterns)), bool)
    candidates = np.flatnonzero(
        pc.match_substring_regex(
            raw, "|".join(f"(?:{regex})" for regex in patterns.values())
        )
    )
    for column, pattern in enumerate(patterns.values()):
        votes[candidates, column] = pc.match_substring_regex(
            raw.take(candidates), pattern
        )
    return votes


class LabelingFunctions:
    """One labeling function per pattern, plus one per strength threshold for each lexicon and for their union."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.lexicon = Lexicon(
            tuple(dict.fromkeys(term for terms in lexicons.values() for term in terms))
        )
        self.patterns = dict(patterns)
        all_lexicons = {**lexicons, "pooled": self.lexicon.terms}
        self._holds = [
            np.isin(self.lexicon.terms, terms) for terms in all_lexicons.values()
        ]
        self.names = [
            *(
                f"{name}_{strength}"
                for name in all_lexicons
                for strength in STRENGTH_THRESHOLDS
            ),
            *patterns,
        ]

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of toxic votes, with one row per text and one column per labeling function."""
        words = tokenize_words(texts)
        text_idx, term_idx = self.lexicon.hits(words)
        thresholds = [
            np.maximum(min_hits, min_share * np.diff(words.offsets))
            for min_hits, min_share in STRENGTH_THRESHOLDS.values()
        ]
        hit_counts = [
            np.bincount(text_idx[in_lexicon[term_idx]], minlength=len(texts))
            for in_lexicon in self._holds
        ]
        return np.column_stack(
            [
                *(n >= threshold for n in hit_counts for threshold in thresholds),
                pattern_votes(texts, self.patterns),
            ]
        )
