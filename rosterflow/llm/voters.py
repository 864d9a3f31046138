"""Weak-supervision voters for toxicity: fixed word lists and patterns, and lexicons mined from labelled documents."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.arrays import HashLookup, Ragged, run_start_mask
from rosterflow.llm.shingles import PUNCTUATION_TRANSLATION, split_words
from rosterflow.llm.tasks import rebatch_by_text_size

# Common abusive words, by category and language. Each list is one voter.
WORD_LISTS = {
    "insults": "bastard cretin dimwit dumbass idiot idiots imbecile jackass loser losers moron morons scum scumbag",
    "contempt": "clown despicable disgusting dumb filth garbage pathetic stupid trash ugly vermin vile worthless",
    "profanity": "asshole bitch bullshit cunt dickhead fuck fucked fucker fucking motherfucker shit twat wanker whore",
    "german": "abschaum arschloch depp drecksau dummkopf hurensohn missgeburt schlampe trottel vollidiot wichser",
    "french": "abruti connard connasse crétin débile enculé imbécile ordure pute salaud salope",
    "spanish": "cabrón capullo estúpida estúpido gilipollas idiota imbécil mierda pendejo puta subnormal",
}
# Abusive phrases, as RE2 patterns. Each pattern is one voter.
PATTERNS = {
    "attack": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|fool|pig|stupid|useless)\b",
    "dismissal": r"(?i)\b(?:shut (?:the \w+ )?up|go to hell|drop dead|piss off|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:kill yourself|(?:i'll|i will|gonna) (?:kill|hurt|beat) you|hope you die)\b",
    "masked": r"(?i)\b(?:f[*#@]+c?k|sh[*#@1]t|b[*#@1]tch|a[$*]{2}hole)",
}
# A term is a word or a stem (a longer word's prefix of one of these byte lengths). Its hash's low bits encode the kind.
STEM_BYTES = (5, 7)
_KIND_MASK = 3


class LexiconTier(NamedTuple):
    """The minimum toxicity ``precision`` and log-likelihood ``evidence`` for the terms of a mined lexicon."""

    stems: bool
    precision: float
    evidence: float


TIERS = {
    "sure_words": LexiconTier(False, 0.97, 14),
    "likely_words": LexiconTier(False, 0.75, 8),
    "suspect_words": LexiconTier(False, 0.6, 5.5),
    "sure_stems": LexiconTier(True, 0.9, 12),
    "likely_stems": LexiconTier(True, 0.6, 7),
}
# Thresholds on the number of distinct matching terms. Each mined lexicon has one voter per threshold.
MIN_HITS = (1, 2)
VOTERS = (
    *WORD_LISTS,
    *PATTERNS,
    *(f"{tier}_{hits}" for tier in TIERS for hits in MIN_HITS),
)


class TextFeatures(NamedTuple):
    """The input features of the voters and the classifier for a batch of texts."""

    terms: Ragged
    patterns: np.ndarray
    words: np.ndarray


def extract_terms(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the distinct term hashes and the word count of each text."""
    words = split_words(pc.utf8_lower(texts), PUNCTUATION_TRANSLATION)
    terms = np.zeros((len(words.starts), 1 + len(STEM_BYTES)), np.uint64)
    terms[:, 0] = words.hashes().values << 2
    for kind, stem_bytes in enumerate(STEM_BYTES, 1):
        long_indices = np.flatnonzero(words.lengths > stem_bytes)
        stems = (
            words._replace(
                starts=words.starts[long_indices], lengths=words.lengths[long_indices]
            )
            .hashes(stem_bytes)
            .values
        )
        terms[long_indices, kind] = stems << 2 | kind
    flat_terms = Ragged(terms.reshape(-1), words.counts * terms.shape[1])
    return flat_terms.where(flat_terms.values != 0).distinct(), words.counts


def mine_terms(labelled: DataFrame, toxic_share: float) -> pa.Table:
    """Return each ``term`` that may qualify for a tier, with the total weight of its ``toxic`` and ``clean`` documents."""
    texts = labelled.select("text", "label", "weight")
    counts = texts.mapInArrow(_count_terms, "term bigint, toxic double, clean double")
    totals = counts.groupBy("term").agg(
        *(F.round(F.sum(name), 6).alias(name) for name in ("toxic", "clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    # Also keep terms that qualify once one clean document is excluded, since labelled documents are scored leave-one-out.
    max_precision = F.try_divide(toxic, toxic + F.greatest(clean - 1, F.lit(0)))
    max_evidence = toxic * F.log(max_precision / toxic_share)
    min_thresholds = LexiconTier(*map(min, zip(*TIERS.values(), strict=True)))
    return totals.where(
        (max_precision >= min_thresholds.precision)
        & (max_evidence >= min_thresholds.evidence)
    ).toArrow()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, 4 << 20):
        terms, _ = extract_terms(batch["text"])
        order = np.argsort(terms.values)
        row_indices, run_starts = terms.owners()[order], np.flatnonzero(
            run_start_mask(terms.values[order])
        )
        weight, label = batch["weight"].to_numpy(), batch["label"].to_numpy()
        toxic, clean = (
            np.add.reduceat((weight * (label == value))[row_indices], run_starts)
            for value in (1, 0)
        )
        yield pa.record_batch(
            {
                "term": terms.values[order[run_starts]].view(np.int64),
                "toxic": toxic,
                "clean": clean,
            }
        )


class Voters:
    """All voters, sharing one indexed vocabulary of mined terms and word-list entries."""

    def __init__(self, mined_terms: pa.Table, toxic_share: float):
        word_list_hashes = split_words(
            pa.array(WORD_LISTS.values()), PUNCTUATION_TRANSLATION
        ).hashes()
        mined_hashes = mined_terms["term"].to_numpy().view(np.uint64)
        self.vocabulary = np.union1d(mined_hashes, word_list_hashes.values << 2)
        self._lookup = HashLookup(self.vocabulary)
        self._toxic_share = toxic_share
        self._lists = [
            np.isin(self.vocabulary, hashes << 2) for hashes in word_list_hashes.rows()
        ]
        self._counts = np.zeros((2, len(self.vocabulary)))
        self._counts[:, np.searchsorted(self.vocabulary, mined_hashes)] = [
            mined_terms[name].to_numpy() for name in ("clean", "toxic")
        ]

    def observe(self, texts: pa.Array) -> TextFeatures:
        """Extract each text's in-vocabulary term ids, bitmask of matching patterns and word count."""
        terms, word_counts = extract_terms(texts)
        positions, term_ids = self._lookup.matches(terms.values)
        known_terms = Ragged(
            term_ids.astype(np.int32),
            np.diff(np.searchsorted(positions, np.cumsum(terms.counts)), prepend=0),
        )
        pattern_masks = np.zeros(len(texts), np.int32)
        matched_rows = np.flatnonzero(
            pc.match_substring_regex(
                texts, "|".join(f"(?:{regex})" for regex in PATTERNS.values())
            )
        )
        for bit, pattern in enumerate(PATTERNS.values() if len(matched_rows) else ()):
            pattern_masks[
                matched_rows[
                    np.flatnonzero(
                        pc.match_substring_regex(texts.take(matched_rows), pattern)
                    )
                ]
            ] |= (1 << bit)
        return TextFeatures(known_terms, pattern_masks, word_counts)

    def vote(
        self, features: TextFeatures, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a binary matrix with one row per text and one column per entry in ``VOTERS``.

        Pass ``labels`` for texts that the lexicons were mined from, to exclude each text's own label from the counts
        (leave-one-out). Otherwise label leakage would inflate voter accuracy on them and bias the label model.
        """
        terms = features.terms

        def count_hits(mask: np.ndarray) -> np.ndarray:
            return terms.where(mask).counts

        counts = self._counts[:, terms.values]
        if labels is not None:
            counts = np.maximum(counts - (labels[terms.owners()] == [[0], [1]]), 0)
        class_probs = np.maximum(counts, 1e-9) / np.maximum(counts.sum(0), 1e-3)
        log_likelihood_ratio = (
            counts
            * np.log(class_probs / [[1 - self._toxic_share], [self._toxic_share]])
        ).sum(0)
        is_stem = self.vocabulary[terms.values] & _KIND_MASK != 0

        votes = [count_hits(list_mask[terms.values]) > 0 for list_mask in self._lists]
        votes += [features.patterns >> bit & 1 for bit in range(len(PATTERNS))]
        for tier in TIERS.values():
            hits = count_hits(
                (is_stem == tier.stems)
                & (class_probs[1] >= tier.precision)
                & (log_likelihood_ratio >= tier.evidence)
            )
            votes += [hits >= min_hits for min_hits in MIN_HITS]
        return np.stack(votes, axis=1).astype(np.intp)
