"""Dense text features for toxicity detection: lexicon matches, second-person targeting, all-caps and obfuscation."""

import re
import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from churnkeel.llm.words import Words
from churnkeel.plans.tasks import pickle_module_by_value

# Common English insults and profanity. Terms in other languages are learned from the labels.
SEED_LEXICON = (
    "asshole bastard bitch clown creep cretin crap disgusting dumb dumbass fool freak fuck fucking idiot idiotic "
    "idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid trash ugly vermin worthless"
).split()
# Second-person forms in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself you're u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros"
).split()
STEM_LETTERS = (3, 5, 7)
STRONG_WEIGHT = 0.8
# Density is the maximum over sliding windows of this many words, so abuse is not diluted in long texts.
DENSITY_WORDS = 50

_LEXICON_NAMES = ("seed", "word", "stem")
_LEXICON_FEATURES = ("strong_terms", "top_weight", "second_weight", "density")
FEATURES = (
    *(
        f"{lexicon}_{feature}"
        for lexicon in _LEXICON_NAMES
        for feature in _LEXICON_FEATURES
    ),
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_term_rate",
    "log_words",
)

_STRIP_CHARS = string.punctuation + "¡¿«»“”„‘’…"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[013457@$!*._-]+\pL",
        r"^[013457]\pL",
        *(letter * 3 for letter in string.ascii_lowercase),
    ]
)

pickle_module_by_value(__name__)


def normalize_terms(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, strip surrounding punctuation and undo obfuscation (``1d10t``, ``stuuupid``).

    Returns the normalized terms and a mask of those that were obfuscated.
    """
    terms = pc.utf8_trim(pc.utf8_lower(vocabulary), _STRIP_CHARS)
    is_obfuscated = pc.match_substring_regex(terms, _OBFUSCATION_PATTERN)
    deobfuscated = [
        re.sub(r"(.)\1{2,}", r"\1", term.translate(_LEETSPEAK_TABLE))
        for term in terms.filter(is_obfuscated).to_pylist()
    ]
    return pc.replace_with_mask(
        terms, is_obfuscated, pa.array(deobfuscated, terms.type)
    ), _to_numpy_mask(is_obfuscated)


def extract_stems(terms: pa.Array) -> list[pa.Array]:
    """Return each term's prefix plus ``*`` for every stem length, so a lexicon can match unseen word forms."""
    return [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(terms, 0, n), "*", "")
        for n in STEM_LETTERS
    ]


def is_seed_term(terms: pa.Array) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(terms, pa.array(SEED_LEXICON)))


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


class Featurizer:
    """Computes ``FEATURES`` using a learned lexicon that maps terms and stems to weights between 0 and 1."""

    def __init__(self, lexicon: Mapping[str, float]):
        self.terms = pa.array(list(lexicon), pa.string())
        self.weights = np.array([*lexicon.values(), 0.0])

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text. The row is all zeros if the text is null or has no words."""
        words = Words.of(texts)
        text_indices = words.owners
        word_counts = np.diff(words.bounds)
        terms, is_obfuscated = normalize_terms(words.vocabulary)

        def find_positions(mask: np.ndarray) -> np.ndarray:
            return np.flatnonzero(mask[words.codes])

        def compute_rate(mask: np.ndarray) -> np.ndarray:
            return np.bincount(
                text_indices[find_positions(mask)], minlength=len(texts)
            ) / np.maximum(word_counts, 1)

        seed_weights = is_seed_term(terms).astype(float)
        lexicon_weights = [
            np.max([seed_weights, *map(self._weigh, forms)], axis=0)
            for forms in ([], [terms], extract_stems(terms))
        ]
        is_abusive = lexicon_weights[1] >= STRONG_WEIGHT
        is_second_person = _to_numpy_mask(pc.is_in(terms, pa.array(SECOND_PERSON)))
        columns = []
        for weights in lexicon_weights:
            hits = find_positions(weights > 0)
            columns += _lexicon_features(
                hits, text_indices[hits], weights[words.codes[hits]], words.bounds
            )
        columns += [
            compute_rate(is_second_person),
            _pronoun_proximity(
                find_positions(is_abusive),
                find_positions(is_second_person),
                text_indices,
                len(texts),
            ),
            compute_rate(
                _to_numpy_mask(
                    pc.and_(
                        pc.utf8_is_upper(words.vocabulary),
                        pc.greater(pc.utf8_length(terms), 1),
                    )
                )
            ),
            compute_rate(
                _to_numpy_mask(pc.match_substring_regex(words.vocabulary, "[!?]"))
            ),
            compute_rate(is_obfuscated),
            compute_rate(is_obfuscated & is_abusive),
            np.log1p(word_counts),
        ]
        return np.column_stack(columns)

    def _weigh(self, terms: pa.Array) -> np.ndarray:
        return self.weights[pc.index_in(terms, self.terms).fill_null(-1).to_numpy()]


def _lexicon_features(
    hits: np.ndarray, text_indices: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> list:
    """Compute per-text features for one lexicon from each hit's word position, text index and weight."""
    word_counts = np.diff(offsets)
    prefix_sums = np.concatenate([[0], np.cumsum(weights)])
    window_sums = (
        prefix_sums[
            np.searchsorted(
                hits, np.minimum(hits + DENSITY_WORDS, offsets[text_indices + 1])
            )
        ]
        - prefix_sums[:-1]
    )
    density = np.zeros(len(word_counts))
    top_weights = np.zeros((2, len(word_counts)))
    np.maximum.at(
        density,
        text_indices,
        window_sums.round(6) / np.minimum(word_counts[text_indices], DENSITY_WORDS),
    )
    ranks = np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    top_weights[ranks[ranks < 2], text_indices[ranks < 2]] = weights[
        np.lexsort((-weights, text_indices))
    ][ranks < 2]
    return [
        np.bincount(text_indices[weights >= STRONG_WEIGHT], minlength=len(word_counts)),
        *top_weights,
        density,
    ]


def _pronoun_proximity(
    term_pos: np.ndarray,
    pronoun_pos: np.ndarray,
    text_indices: np.ndarray,
    num_texts: int,
) -> np.ndarray:
    """Return each text's inverse minimum word distance from an abusive term to a second-person form, or 0 if none."""
    proximity = np.zeros(num_texts)
    for offset in (-1, 0) if len(pronoun_pos) else ():
        nearest = pronoun_pos[
            np.clip(
                np.searchsorted(pronoun_pos, term_pos) + offset, 0, len(pronoun_pos) - 1
            )
        ]
        np.maximum.at(
            proximity,
            text_indices[term_pos],
            (text_indices[nearest] == text_indices[term_pos])
            / np.maximum(abs(nearest - term_pos), 1),
        )
    return proximity
