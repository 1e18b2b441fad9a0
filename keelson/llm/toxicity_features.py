"""Dense features for toxicity classification, computed only from the words of each text."""

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keelson.llm.arrays import change_mask, to_list_array, parent_indices, find_runs

# Common English insults, swear words and violent terms. Terms specific to other languages and
# communities are learned from labelled texts.
INSULTS = """
    clown creep cretin disgusting dumb fool freak idiot idiots imbecile jerk loser losers moron
    morons pathetic scum stupid trash ugly useless vermin worthless
""".split()
SWEARING = "asshole bastard bitch bullshit crap damn dick fuck fucked fucking piss shit".split()
VIOLENCE = (
    "beat choke destroy hang hate hurt kill murder punch shoot stab strangle".split()
)

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine ihr euch
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros
""".split()

# Leetspeak characters used to evade filters, and the letters they replace.
STAND_INS, LETTERS = "013457@$!", "oieastasi"

STEM_LETTERS = (4, 5)
NEARBY_WORDS = 5
MAX_USES_PER_TEXT = 4

FEATURES = (
    "insult_density",
    "swearing_density",
    "violence_density",
    "learned_word_density",
    "learned_stem_density",
    "abuse_density",
    "abusive_spellings",
    "strongest_abuse",
    "second_person_density",
    "abuse_near_second_person",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

_EDGE_PUNCTUATION = string.punctuation + "«»“”„‘’¿¡…"
_TRIPLE_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = (
    rf"[a-z][{STAND_INS}*]+[a-z]|^[{STAND_INS}][a-z]{{3}}|{_TRIPLE_LETTER_PATTERN}"
)
_DEOBFUSCATION_TABLE = str.maketrans(STAND_INS, LETTERS)
_REPEATED_CHAR_RE = re.compile(r"(.)\1{2,}")


class Lexicon(NamedTuple):
    """Learned words and stems with weights from 0 to 1. Stems are marked by a trailing space."""

    entries: pa.Array
    weights: np.ndarray

    def weights_of(self, entries: pa.Array) -> np.ndarray:
        indices = pc.index_in(entries, self.entries).fill_null(len(self.weights))
        return np.append(self.weights, 0.0)[indices.to_numpy()]


class TokenizedBatch:
    """The words of a batch of texts, dictionary-encoded so each spelling is processed once.

    For each word, ``text`` is the index of its text and ``spelling`` its index into ``spellings``.
    ``terms`` holds the spellings lowercased, trimmed of punctuation and deobfuscated.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        encoded = word_lists.flatten().dictionary_encode()
        self.counts = word_lists.value_lengths().to_numpy()
        self.text = parent_indices(self.counts)
        self.spelling = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary
        terms = pc.utf8_trim(pc.utf8_lower(self.spellings), _EDGE_PUNCTUATION)
        self.obfuscated = pc.match_substring_regex(terms, _OBFUSCATION_PATTERN)
        obfuscated = terms.filter(self.obfuscated).to_pylist()
        normalized = [
            _REPEATED_CHAR_RE.sub(r"\1", term.translate(_DEOBFUSCATION_TABLE))
            for term in obfuscated
        ]
        self.terms = pc.replace_with_mask(
            terms, self.obfuscated, pa.array(normalized, terms.type)
        )

    def stems(self) -> list[pa.Array]:
        """Return the stem of each spelling as a lexicon key, with one array per stem length."""
        prefixes = (
            pc.utf8_slice_codeunits(self.terms, 0, length) for length in STEM_LETTERS
        )
        return [pc.binary_join_element_wise(prefix, "", " ") for prefix in prefixes]

    def among(self, terms: list[str]) -> np.ndarray:
        """Return a mask of the spellings whose normalized form is in ``terms``."""
        return pc.is_in(self.terms, pa.array(terms)).to_numpy(zero_copy_only=False)

    def density(self, spelling_values: np.ndarray | pa.Array) -> np.ndarray:
        """Average per-spelling values over the words of each text."""
        return self.mean(np.asarray(spelling_values)[self.spelling])

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(word_values)
        return (
            np.bincount(self.text[nonzero], word_values[nonzero], len(self.counts))
            / self.counts
        )


def extract_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. An empty text counts as one empty word."""
    words = TokenizedBatch(texts)
    is_insult = words.among(INSULTS)
    is_profanity = words.among(SWEARING)
    term_weights = lexicon.weights_of(words.terms)
    stem_weights = np.maximum.reduce(
        [lexicon.weights_of(stem) for stem in words.stems()]
    )
    abuse = np.maximum.reduce([is_insult | is_profanity, term_weights, stem_weights])[
        words.spelling
    ]
    is_second_person = words.among(SECOND_PERSON)[words.spelling]
    max_abuse = np.zeros(len(texts))
    np.maximum.at(max_abuse, words.text[abuse > 0], abuse[abuse > 0])
    abusive_text_ids, _, _ = _count_pairs(
        words.text[abuse > 0], words.spelling[abuse > 0]
    )
    spellings = words.spellings
    is_all_caps = pc.and_(
        pc.utf8_is_upper(spellings), pc.greater(pc.utf8_length(words.terms), 1)
    )
    punct_counts = pc.add(
        pc.count_substring(spellings, "!"), pc.count_substring(spellings, "?")
    )
    return np.column_stack(
        [
            words.density(is_insult),
            words.density(is_profanity),
            words.density(words.among(VIOLENCE)),
            words.density(term_weights),
            words.density(stem_weights),
            words.mean(abuse),
            np.bincount(abusive_text_ids, minlength=len(texts)),
            max_abuse,
            words.mean(is_second_person),
            words.mean(abuse * _proximity_mask(is_second_person, words.text)),
            words.density(is_all_caps),
            words.density(punct_counts),
            words.density(words.obfuscated),
        ]
    )


def feature_lists(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    """Return the output of ``extract_features`` as an Arrow list array."""
    return _to_feature_lists(extract_features(texts, lexicon))


def features_by_fold(
    lexicons: list[Lexicon], examples: pa.RecordBatch
) -> pa.RecordBatch:
    """Replace ``text`` with ``features``, computed using the lexicon for each row's ``fold``."""
    folds = examples["fold"].to_numpy()
    matrix = np.zeros((len(examples), len(FEATURES)))
    for fold in np.unique(folds):
        matrix[folds == fold] = extract_features(
            examples["text"].filter(folds == fold), lexicons[fold]
        )
    return examples.drop_columns("text").append_column(
        "features", _to_feature_lists(matrix)
    )


def entry_counts(tallies: list[str], examples: pa.RecordBatch) -> pa.RecordBatch:
    """Count each word and stem by ``fold`` and ``label``, in the columns named by ``tallies``.

    A text counts once per distinct spelling of an entry, capped at ``MAX_USES_PER_TEXT``.
    """
    words = TokenizedBatch(examples["text"])
    entry_arrays = [words.terms, *words.stems()]
    encoded = pa.concat_arrays(entry_arrays).dictionary_encode()
    entry_lookup = (
        encoded.indices.to_numpy().astype(np.int64).reshape(len(entry_arrays), -1)
    )
    spelling_ids, text_ids, _ = _count_pairs(
        words.spelling.astype(np.int64), words.text
    )
    entry_ids, text_ids, freqs = _count_pairs(entry_lookup[:, spelling_ids], text_ids)
    column_ids = (2 * examples["fold"].to_numpy() + examples["label"].to_numpy())[
        text_ids
    ]
    counts = np.zeros((len(tallies), len(encoded.dictionary)), np.int32)
    np.add.at(
        counts,
        (column_ids, entry_ids),
        np.minimum(freqs, MAX_USES_PER_TEXT).astype(np.int32),
    )
    return pa.record_batch({"entry": encoded.dictionary, **dict(zip(tallies, counts))})


def _count_pairs(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(a, b, count)`` arrays for the distinct pairs. Values must fit in 32 bits."""
    pairs = np.sort(a << 32 | b, axis=None)
    starts, counts = find_runs(change_mask(pairs))
    return pairs[starts] >> 32, pairs[starts] & 0xFFFFFFFF, counts


def _to_feature_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), len(FEATURES)))


def _proximity_mask(is_target: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words within ``NEARBY_WORDS`` of a target word in the same text."""
    targets = np.flatnonzero(is_target)[:, None]
    windows = np.clip(
        targets + np.arange(-NEARBY_WORDS, NEARBY_WORDS + 1), 0, len(text_ids) - 1
    )
    is_nearby = np.zeros(len(text_ids), bool)
    is_nearby[windows[text_ids[windows] == text_ids[targets]]] = True
    return is_nearby
