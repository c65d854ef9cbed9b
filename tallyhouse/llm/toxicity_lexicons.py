"""Learn lexicons of toxic terms from labelled documents.

Each term is scored by a log-likelihood ratio (LLR): the hypothesis that it multiplies the odds of toxicity versus
the null hypothesis of no effect. Frequent insults pass every threshold. A language with few toxic examples has
no such terms, so its stems are scored using only *unexplained* documents (toxic ones without a
known insult) as positives, and a document containing several forms of a stem gets more weight.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text import map_texts
from tallyhouse.llm.toxicity_features import (
    INSULTS,
    STEM_MARK,
    Lexicons,
    distinct_terms,
)

FOLDS = 5
# Each threshold defines a lexicon of the unstemmed terms whose LLR reaches it.
LOG_LIKELIHOOD_THRESHOLDS = (3.5, 7.0, 14.0)
# Minimum LLR on unexplained documents, and the maximum number of a stem's forms counted per document.
_UNEXPLAINED_LEVEL, _MAX_FORMS = 9.0, 3
# Approximate factor by which a toxic term multiplies the odds of toxicity.
_TOXIC_TERM_ODDS = 150

# Sentinel term added to every document. It cannot occur in real text, so its counts are the document totals.
_ALL_DOCUMENTS_TERM = " "
# SQL expressions for a document's contribution to the counts of each term it contains.
_COUNT_EXPRS = {
    "clean": "1 - toxic",
    "toxic": "toxic",
    "unexplained": "unexplained",
    "clean_forms": f"(1 - toxic) * least(forms, {_MAX_FORMS})",
    "unexplained_forms": f"unexplained * least(forms, {_MAX_FORMS})",
}


class TermCounts(NamedTuple):
    """Candidate ``terms`` and their ``counts``, indexed by term and fold. The first term holds the document totals."""

    terms: np.ndarray
    counts: dict[str, np.ndarray]

    @classmethod
    def of(cls, sample: DataFrame, max_terms: int) -> "TermCounts":
        """Count terms in rows with ``text``, ``toxic`` and ``fold``, and keep the top ``max_terms`` candidates."""
        entries = map_texts(
            F.col("text"), distinct_terms, "array<struct<term: string, forms: long>>"
        )
        unexplained = F.when(
            F.arrays_overlap("entries.term", F.lit(INSULTS)), 0
        ).otherwise(F.col("toxic"))
        # Use a separate projection from the explode, or the insult lookup would be re-evaluated for every term.
        docs_with_terms = sample.withColumn("entries", entries).withColumn(
            "unexplained", unexplained
        )
        entries_with_total = F.array_append(
            "entries",
            F.expr(f"named_struct('term', '{_ALL_DOCUMENTS_TERM}', 'forms', 1L)"),
        )
        exploded_terms = docs_with_terms.select(
            "fold", "toxic", "unexplained", F.inline(entries_with_total)
        )
        term_counts = exploded_terms.groupBy("term").agg(
            *(
                _by_fold(count_expr).alias(f"{name}_by_fold")
                for name, count_expr in _COUNT_EXPRS.items()
            ),
            F.sum("toxic").alias("toxic"),
            F.sum(1 - F.col("toxic")).alias("clean"),
        )
        # A fold's lexicon must not depend on its own labels, so exclude each term's largest per-fold clean count.
        score = F.expr("2 * toxic - clean + array_max(clean_by_fold)")
        is_total = F.col("term") == _ALL_DOCUMENTS_TERM
        candidates = term_counts.where(
            is_total | ((score > 0) & F.expr("toxic > 1 AND term != ''"))
        )
        table = (
            candidates.orderBy(is_total.desc(), score.desc(), "term")
            .limit(max_terms + 1)
            .toArrow()
        )
        counts = {
            name: table[f"{name}_by_fold"].combine_chunks().flatten().to_numpy()
            for name in _COUNT_EXPRS
        }
        return cls(
            table["term"].to_numpy(),
            {name: values.reshape(-1, FOLDS) for name, values in counts.items()},
        )

    def lexicons(self, without: int | None = None) -> Lexicons:
        """Build a lexicon of stems and terms, followed by one lexicon of unstemmed terms per LLR threshold.

        Fold ``without``, if given, is held out. Every lexicon includes the known insults, so what the
        trees learn from those transfers to learned terms.
        """
        folds = [fold for fold in range(FOLDS) if fold != without]
        clean, toxic, unexplained, clean_forms, unexplained_forms = (
            self.counts[name][:, folds].sum(axis=1) for name in _COUNT_EXPRS
        )
        is_term = self.terms != _ALL_DOCUMENTS_TERM
        is_unstemmed = np.array(
            [not term.endswith(STEM_MARK) for term in self.terms], bool
        )
        llr = np.where(toxic > clean + 1, _log_likelihood_ratio(toxic, clean), 0)
        is_predictive = (
            _log_likelihood_ratio(unexplained_forms, clean_forms) >= _UNEXPLAINED_LEVEL
        )
        broad_mask = (is_predictive & (unexplained > 1) & (2 * unexplained > clean)) | (
            llr >= max(LOG_LIKELIHOOD_THRESHOLDS)
        )
        lexicon_masks = [
            broad_mask,
            *(
                is_unstemmed & (llr >= threshold)
                for threshold in LOG_LIKELIHOOD_THRESHOLDS
            ),
        ]
        return [
            sorted({*INSULTS, *self.terms[is_term & mask]}) for mask in lexicon_masks
        ]


def _by_fold(count_expr: str) -> Column:
    return F.array(
        *(F.expr(f"sum(if(fold = {fold}, {count_expr}, 0))") for fold in range(FOLDS))
    )


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Compute each term's log-likelihood ratio. The first element of each array must be the document total."""
    prior_odds = (toxic_counts[:1] + 1) / (clean_counts[:1] + 1)
    log_normalizer = np.log((1 + _TOXIC_TERM_ODDS * prior_odds) / (1 + prior_odds))
    return (
        toxic_counts * np.log(_TOXIC_TERM_ODDS)
        - (toxic_counts + clean_counts) * log_normalizer
    )
