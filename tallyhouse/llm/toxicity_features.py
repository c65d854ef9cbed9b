"""Dense feature extraction for toxicity scoring."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import segment_ids, run_lengths, is_run_start
from tallyhouse.llm.text import (
    WHITESPACE_DELIMITED_WORD,
    to_flat_bytes,
    append_suffix,
    from_flat_bytes,
    is_any_of,
    split_words,
)

# Seed lexicon of common English insults. Terms in other languages are learned from the labels.
INSULTS = (
    "asshole bastard bitch cretin disgusting dumb dumbass fool fuck fucking idiot idiots imbecile jerk "
    "loser losers moron morons pathetic scum scumbag shit stupid ugly worthless"
).split()
# Second-person words in English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself youre u ur tu toi ton vous votre du dich dir dein deine euch usted ustedes vosotros"
).split()
# Leetspeak characters and the letters they map to.
HOMOGLYPHS = (b"013457@$!", b"oieastasi")

# Maximum distance, in words, at which a second-person word counts as near a lexicon term.
PROXIMITY_WINDOW_WORDS = 5
# A stem groups a term's inflections: a prefix of one of these lengths, followed by this marker. The best prefix
# length varies by language, so training selects among the lengths using the labels.
STEM_LETTERS, STEM_MARK = (4, 5, 6, 7), "-"

_OBFUSCATED_WORD = r"\pL[0-9@$!*._]+\pL"

# Lists of terms and stems. Each list produces its own features.
Lexicons = Sequence[Sequence[str]]


class Terms(NamedTuple):
    """Distinct ``spellings`` and their ``terms``, plus each word's spelling index (``which``) and ``text`` index."""

    spellings: pa.Array
    terms: pa.Array
    which: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Split texts into words and normalize them: lowercase, replace homoglyphs and remove ASCII punctuation."""
        words = split_words(texts, WHITESPACE_DELIMITED_WORD)
        encoded = words.values.dictionary_encode()
        trim_chars = (
            "".join(char for char in string.punctuation if char not in "@$")
            + "«»“”‘’¡¿…"
        )
        data, offsets = to_flat_bytes(
            pc.utf8_trim(pc.utf8_lower(encoded.dictionary), trim_chars)
        )
        normalized = np.frombuffer(
            data.tobytes().translate(bytes.maketrans(*HOMOGLYPHS)), np.uint8
        )
        punct_positions = _places(normalized, string.punctuation)
        terms = from_flat_bytes(
            np.delete(normalized, punct_positions),
            offsets - np.searchsorted(punct_positions, offsets),
            pa.large_string(),
        )
        return cls(
            encoded.dictionary,
            terms,
            encoded.indices.to_numpy().astype(np.intp),
            segment_ids(words.counts),
        )

    def with_stems(self) -> tuple[pa.Array, np.ndarray]:
        """Return the vocabulary of terms and stems, and a matrix with one column of term and stem ids per spelling.

        The id is -1 where the term is shorter than the stem length.
        """
        forms = [self.terms]
        term_lengths = pc.utf8_length(self.terms)
        for stem_length in STEM_LETTERS:
            stems = append_suffix(
                pc.utf8_slice_codeunits(self.terms, 0, stem_length), STEM_MARK.encode()
            )
            forms.append(pc.if_else(pc.less(term_lengths, stem_length), None, stems))
        encoded = pa.concat_arrays(forms).dictionary_encode()
        return encoded.dictionary, pc.fill_null(encoded.indices, -1).to_numpy().reshape(
            len(forms), -1
        )

    def where(self, mask: pa.Array | np.ndarray) -> np.ndarray:
        """Return the positions of the words whose spelling is selected by ``mask``."""
        return np.flatnonzero(np.asarray(mask)[self.which])


def distinct_terms(texts: pa.Array) -> pa.Array:
    """List each text's distinct terms and stems as structs of ``term`` and ``forms``, its number of distinct forms."""
    words = Terms.of(texts)
    vocabulary, vocab_ids = words.with_stems()
    term_to_spelling = np.zeros(len(vocabulary), np.intp)
    term_to_spelling[vocab_ids[0]] = np.arange(len(words.terms))

    text_ids, term_ids, _ = _count_terms(words.text, vocab_ids[0, words.which])
    expanded_ids = vocab_ids[:, term_to_spelling[term_ids]]
    text_ids, entry_ids, form_counts = _count_terms(
        np.broadcast_to(text_ids, expanded_ids.shape)[expanded_ids >= 0],
        expanded_ids[expanded_ids >= 0],
    )
    entries = pa.StructArray.from_arrays(
        [vocabulary.cast(pa.string()).take(entry_ids), pa.array(form_counts)],
        ["term", "forms"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(len(texts) + 1)), entries
    )


def extract_dense_features(texts: pa.Array, lexicons: Lexicons) -> np.ndarray:
    """Return a feature matrix with one row per text. An empty text gives a row of zeros.

    Columns: hit count, density and distinct terms per lexicon; density of second-person words and of hits
    near one; proximity of the nearest such pair; fractions of uppercase words, obfuscated words and
    obfuscated hits; fractions of bytes that are uppercase, ``!``, ``?`` and punctuation; word count.
    """
    words, (data, offsets) = Terms.of(texts), to_flat_bytes(texts)
    word_counts = np.bincount(words.text, minlength=len(texts))
    vocabulary, vocab_ids = words.with_stems()

    def count_hits(positions: np.ndarray) -> np.ndarray:
        return np.bincount(words.text[positions], minlength=len(texts))

    def compute_density(positions: np.ndarray) -> np.ndarray:
        return count_hits(positions) / np.maximum(word_counts, 1)

    def count_distinct_terms(positions: np.ndarray) -> np.ndarray:
        return np.bincount(
            _count_terms(words.text[positions], vocab_ids[0, words.which[positions]])[
                0
            ],
            minlength=len(texts),
        )

    def compute_byte_fraction(characters: str) -> np.ndarray:
        return np.diff(
            np.searchsorted(_places(data, characters), offsets)
        ) / np.maximum(np.diff(offsets), 1)

    def find_hits(lexicon: Sequence[str]) -> np.ndarray:
        in_lexicon = np.append(
            pc.is_in(vocabulary, pa.array(lexicon, vocabulary.type)), False
        )
        return words.where(in_lexicon[vocab_ids].any(axis=0))

    hits_by_lexicon = list(map(find_hits, lexicons))
    hits = np.unique(np.concatenate(hits_by_lexicon))
    second_person_hits = find_hits(SECOND_PERSON)
    distances = _nearest_distances(hits, second_person_hits, words.text)
    proximity = np.zeros(len(texts))
    np.maximum.at(proximity, words.text[hits], 1 / (1 + distances))
    is_uppercase = pc.and_(
        pc.utf8_is_upper(words.spellings), pc.greater(pc.utf8_length(words.terms), 1)
    )
    obfuscated_positions = words.where(
        pc.match_substring_regex(words.spellings, _OBFUSCATED_WORD)
    )
    return np.column_stack(
        [
            *(
                metric(positions)
                for positions in hits_by_lexicon
                for metric in (count_hits, compute_density, count_distinct_terms)
            ),
            compute_density(second_person_hits),
            compute_density(hits[distances <= PROXIMITY_WINDOW_WORDS]),
            proximity,
            compute_density(words.where(is_uppercase)),
            compute_density(obfuscated_positions),
            compute_density(np.intersect1d(hits, obfuscated_positions)),
            *map(
                compute_byte_fraction,
                (string.ascii_uppercase, "!", "?", string.punctuation),
            ),
            word_counts,
        ]
    )


def _count_terms(
    text_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text ids, term ids and counts of the distinct (text, term) pairs, in sorted order."""
    n_terms = int(term_ids.max(initial=0)) + 1
    pair_keys = np.sort(text_ids * n_terms + term_ids)
    return *np.divmod(pair_keys[is_run_start(pair_keys)], n_terms), run_lengths(
        pair_keys
    )


def _places(data: np.ndarray, characters: str) -> np.ndarray:
    return np.flatnonzero(is_any_of(data, characters))


def _nearest_distances(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text, or infinity if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_indices = np.searchsorted(targets, positions)
    neighbors = targets.take(np.stack([next_indices - 1, next_indices]), mode="clip")
    return np.where(
        text_ids[neighbors] == text_ids[positions],
        np.abs(neighbors - positions),
        np.inf,
    ).min(axis=0)
