"""Lexicon and regex labelling functions for toxicity. The label model weights their noisy votes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltweave.llm.lexicons import GRADE_THRESHOLDS, GradedLexicon, count_matched_words
from voltweave.llm.words import Vocabulary, Words

TOXIC, CLEAN = 1, -1

# Common abusive and polite words, with the label that each list votes for.
WORD_LISTS = {
    "insults": (
        TOXIC,
        "clown cretin dumbass fool idiot idiots imbecile jerk loser moron morons",
    ),
    "belittling": (
        TOXIC,
        "brainless disgusting dumb pathetic stupid ugly useless worthless",
    ),
    "dehumanising": (
        TOXIC,
        "filth garbage parasite parasites scum subhuman trash vermin",
    ),
    "profanity": (TOXIC, "asshole bastard bitch bullshit crap damn fuck fucking shit"),
    "german_insults": (
        TOXIC,
        "abschaum arschloch depp dummkopf mistkerl trottel vollidiot",
    ),
    "french_insults": (TOXIC, "abruti connard crétin imbécile minable ordure salaud"),
    "spanish_insults": (
        TOXIC,
        "cabrón escoria estúpido gilipollas idiota imbécil pendejo",
    ),
    "courtesy": (
        CLEAN,
        "bitte danke gracias merci please regards sorry thank thanks welcome",
    ),
}

# RE2 patterns for hostile language. All of them vote TOXIC.
PATTERNS = {
    "name_calling": r"(?i)you(?: are|'re) (?:such an?|nothing but|a waste|a piece of) ",
    "dismissal": r"(?i)shut up|get lost|go to hell|drop dead|nobody likes you",
    "threat": r"(?i)(?:will|going to|gonna) (?:kill|hurt|beat|destroy) you|kill yourself",
    "masked_word": r"[A-Za-z][*#$]{2,}[a-z]",
    "shouting": r"[A-Z]{3}!*[ ,]+[A-Z]{3,}!",
}

# Fraction of matched words in a text that separates dense abuse from incidental matches.
_DENSITY_THRESHOLD = 0.004

_MINED_VOTERS = {
    f"mined_{form}_{grade}": (form == "stems", grade)
    for form in ("words", "stems")
    for grade in range(1, len(GRADE_THRESHOLDS) + 1)
}

POLARITIES = {
    **{name: polarity for name, (polarity, _) in WORD_LISTS.items()},
    **dict.fromkeys(
        (*PATTERNS, *_MINED_VOTERS, "dense_abuse", "sustained_abuse"), TOXIC
    ),
    "stray_abuse": CLEAN,
    "no_abuse": CLEAN,
}

_ABUSIVE_LISTS = [name for name in WORD_LISTS if POLARITIES[name] == TOXIC]
STATIC_ABUSE_VOTERS = (*_ABUSIVE_LISTS, *PATTERNS)

_LIST_HASHES = {
    name: Words.folded(pa.array([word_list])).hashes()
    for name, (_, word_list) in WORD_LISTS.items()
}
_LIST_VOCABULARY = Vocabulary(np.concatenate(list(_LIST_HASHES.values())))


def _find_word_list_positions(words: Words) -> dict[str, np.ndarray]:
    positions, term_ids = _LIST_VOCABULARY.find(words.hashes())
    return {
        name: positions[np.isin(_LIST_VOCABULARY.terms[term_ids], hashes)]
        for name, hashes in _LIST_HASHES.items()
    }


def find_abusive_word_positions(words: Words) -> list[np.ndarray]:
    """Return the positions of matching words for each static list of abusive words."""
    positions_by_list = _find_word_list_positions(words)
    return [positions_by_list[name] for name in _ABUSIVE_LISTS]


def count_pattern_matches(texts: pa.Array) -> list[np.ndarray]:
    """Return the number of matches per text for each pattern."""
    match_counts = (
        pc.count_substring_regex(texts, pattern) for pattern in PATTERNS.values()
    )
    return [counts.fill_null(0).to_numpy() for counts in match_counts]


class Voters:
    """Applies the static voters and those based on a lexicon mined from labelled documents."""

    def __init__(self, mined_lexicon: GradedLexicon):
        self._mined = mined_lexicon

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return whether each voter fires on each full text, in ``POLARITIES`` column order."""
        words = Words.folded(texts)
        positions_by_voter = _find_word_list_positions(words)
        hits = self._mined.hits(words)
        grades = self._mined.grades[hits.terms]
        abusive_positions = [positions_by_voter[name] for name in _ABUSIVE_LISTS]
        abuse_counts = count_matched_words(
            words, np.concatenate([*abusive_positions, hits.places[grades > 1]])
        )
        for name, (by_stem, min_grade) in _MINED_VOTERS.items():
            positions_by_voter[name] = hits.places[
                (hits.by_stem == by_stem) & (grades >= min_grade)
            ]
        # Mined terms can have benign uses, so their threshold scales with the text length.
        votes = {
            name: count_matched_words(words, positions)
            > (name in _MINED_VOTERS) * _DENSITY_THRESHOLD * words.counts
            for name, positions in positions_by_voter.items()
        }
        for name, pattern in PATTERNS.items():
            votes[name] = pc.match_substring_regex(texts, pattern).fill_null(False)
        votes["dense_abuse"] = abuse_counts > _DENSITY_THRESHOLD * words.counts
        votes["sustained_abuse"] = abuse_counts > 1 + _DENSITY_THRESHOLD * words.counts
        votes["stray_abuse"] = (abuse_counts > 0) & ~votes["dense_abuse"]
        votes["no_abuse"] = abuse_counts == 0
        return np.column_stack([votes[name] for name in POLARITIES])
