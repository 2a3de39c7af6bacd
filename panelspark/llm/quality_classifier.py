"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

A line's prediction depends on its own features, those of its two neighbours, and the surrounding labels. The document
score is the length-weighted mean of its lines' probabilities of being good. Scores depend only on the text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.sql import is_in
from panelspark.llm.batches import to_list_array, per_text, to_struct_array
from panelspark.llm.chain_crf import ChainCrf
from panelspark.llm.corpus import sample_labelled_documents, sanitize_text
from panelspark.llm.words import CHARACTER_KINDS, Lines, count_lines
from panelspark.sinks.scratch import materialize, scratch_scope

THRESHOLD = 0.7

_WORD_RATIO_FEATURES = ("known_words", "echo_words", "repeat_words")
_PLAIN_WORDS, _PLAIN_CHARS = 4, 20
_NUM_FEATURES = len(CHARACTER_KINDS) + len(_WORD_RATIO_FEATURES) + 5


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether the id is in the 25% held-out test split. Null ids are never held out."""
    return (F.crc32(F.col(doc_id).cast("string")) % 4).eqNullSafe(2)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 100_000,
) -> ChainCrf:
    """Train a CRF on up to `max_documents` documents labelled in `labels.quality`, capped at `max_lines` total lines.

    There are no line-level labels, so each line inherits its document's label. Examples are concatenated in pairs
    so that the CRF sees quality transitions. With no training examples, the model classifies every line as good.
    """
    features_udf = per_text(_features_per_text, "array<array<double>>")
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            sample_labelled_documents(docs, labels, "quality", max_documents)
        )
        train_df = _limit_total_lines(examples, max_lines)
        table = (
            train_df.select("lot", "label", features_udf("text").alias("lines"))
            .toArrow()
            .sort_by("lot")
        )

    lines = table["lines"].combine_chunks()
    doc_idx = pc.list_parent_indices(lines).to_numpy()
    features = lines.flatten().flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    seq_ids = doc_idx // 2
    return ChainCrf.fit(
        _with_neighbour_features(features, seq_ids),
        seq_ids,
        table["label"].to_numpy()[doc_idx] != 0,
    )


def score_quality(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a document `score` from 0 to 1 and `line_scores`, each line's probability of being good.

    Null or empty text is scored as one blank line. Rows are scored independently, without truncation or a shuffle,
    so ids may be null or duplicated. Input columns are preserved unless an output column has the same name.
    """
    scores = _score_column(model)
    return docs.withColumns({name: scores[name] for name in ("score", "line_scores")})


def filter_by_quality(
    docs: DataFrame, model: ChainCrf, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `threshold`, without adding columns."""
    return docs.filter(_score_column(model)["score"] >= threshold)


def _limit_total_lines(examples: DataFrame, max_lines: int) -> DataFrame:
    """Greedily select examples in `lot` order, skipping any that exceed the remaining line budget."""
    skipped_keys, remaining_lines = [], max_lines
    for sample_key, num_lines in sorted(
        examples.select("lot", F.regexp_count("text", F.lit("\n")) + 1).collect()
    ):
        if num_lines > remaining_lines:
            skipped_keys.append(sample_key)
        else:
            remaining_lines -= num_lines
    return examples.filter(~is_in("lot", skipped_keys)) if skipped_keys else examples


def _score_column(model: ChainCrf) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        lines = count_lines(texts)
        good_probs = model.marginals(
            _with_neighbour_features(_line_features(lines), lines.owner), lines.owner
        )
        line_lengths = lines.counts["chars"] + 1
        scores = np.bincount(lines.owner, good_probs * line_lengths) / np.bincount(
            lines.owner, line_lengths
        )
        # Floating-point error varies with batch composition, so round to give identical texts identical scores.
        return to_struct_array(
            score=scores.round(9),
            line_scores=to_list_array(good_probs, np.bincount(lines.owner)),
        )

    return per_text(score_batch, "score double, line_scores array<double>")(
        sanitize_text()
    )


def _features_per_text(texts: pa.Array) -> pa.Array:
    lines = count_lines(texts)
    line_features = to_list_array(
        _line_features(lines).ravel(), np.full(len(lines.owner), _NUM_FEATURES)
    )
    return to_list_array(line_features, np.bincount(lines.owner))


def _line_features(lines: Lines) -> np.ndarray:
    """Compute vocabulary-independent surface features for each line.

    Ratios are smoothed with pseudocounts of a few ordinary words, so very short lines provide only weak evidence.
    """
    counts = {
        **lines.counts,
        "known_words": lines.counts["words"] - lines.counts["new_words"],
    }
    chars = counts["chars"] + _PLAIN_CHARS
    words = counts["words"] + _PLAIN_WORDS
    ends_sentence = pc.match_substring_regex(lines.text, r"[.!?][\"')]?\s*$").to_numpy(
        zero_copy_only=False
    )
    return np.column_stack(
        [
            *[
                np.log1p(_PLAIN_CHARS * counts[kind] / chars)
                for kind in CHARACTER_KINDS
            ],
            *[
                np.log1p(_PLAIN_WORDS * counts[name] / words)
                for name in _WORD_RATIO_FEATURES
            ],
            counts["dup_lines"],
            counts["words"] == 0,
            ends_sentence,
            _PLAIN_WORDS / words,
            np.log((counts["word_chars"] + _PLAIN_CHARS) / words),
        ]
    )


def _with_neighbour_features(features: np.ndarray, seq_ids: np.ndarray) -> np.ndarray:
    """Append feature deltas for the previous and next lines, plus start- and end-of-sequence flags."""
    i = np.arange(len(seq_ids))
    is_first = np.diff(seq_ids, prepend=-1) != 0
    is_last = np.diff(seq_ids, append=-1) != 0
    prev_features = features[i - ~is_first]
    next_features = features[i + ~is_last]
    return np.column_stack(
        [
            features,
            prev_features - features,
            next_features - features,
            is_first,
            is_last,
        ]
    )
