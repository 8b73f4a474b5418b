"""Span-level language identification for mixed-language text.

A word is a run of letters in a single script. Languages that do not use that script are excluded,
and the rest are scored with naive Bayes over the word's character trigrams. Viterbi decoding then
finds the best label sequence for the whole text, with a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, greatest, lit, pmod, xxhash64

from hoopmart.llm import shards
from hoopmart.llm.corpus import text_bytes
from hoopmart.operators.keys import top_n_per_key
from hoopmart.session import create_small_df

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 256
# In nats: the language switch penalty, and the cap on one word's evidence against a language.
SWITCH_PENALTY = 20.0
MAX_WORD_EVIDENCE = 8.0
# Minimum share of a language's letters that a script needs to count as one of its scripts.
MIN_SCRIPT_SHARE = 0.02

# Unicode ranges of the common scripts. All other letters map to a single fallback script.
SCRIPTS = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x323AF)),
}

_NUM_SCRIPT_IDS = len(SCRIPTS) + 2
_TRIGRAM_BITS = 16
_NUM_TRIGRAM_BUCKETS = 1 << _TRIGRAM_BITS
# Scores are quantized to integers so a text's labels do not depend on other texts in its shard.
_POINTS_PER_NAT = 64
_CHUNK_WORDS = 64
_PREDICTION_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: int, stop: int, lang: string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log probabilities (``scores``) and script mask (``writes``), one row per language."""

    languages: list[str]
    scores: np.ndarray
    writes: np.ndarray


def train(
    docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Train on ``text`` and ``lang`` with up to ``texts_per_language`` distinct texts per language.

    Rows are sampled by a hash of ``doc_id``. Rows with a null language or text are ignored, and a
    language whose texts contain no letters is omitted from the model.
    """
    sample_df = _sample_per_language(
        docs.filter("lang is not null and text is not null"), texts_per_language
    )
    feature_counts = sample_df.mapInArrow(
        _count_features, "lang string, feature long, count long"
    )
    feature_counts = (
        feature_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(feature_counts["lang"].unique().to_pylist())
    counts = np.zeros(
        (len(languages), _NUM_TRIGRAM_BUCKETS + _NUM_SCRIPT_IDS), np.float32
    )
    lang_ids = pc.index_in(
        feature_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_ids, feature_counts["feature"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()

    trigram_probs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [_NUM_TRIGRAM_BUCKETS])
    )
    # Smooth towards the mean over all languages, so an unseen trigram scores the same for each.
    smoothed = (
        0.98 * trigram_probs
        + 0.02 * trigram_probs.sum(axis=0) / max(len(languages), 1)
        + 1e-8
    )
    scores = np.rint(_POINTS_PER_NAT * np.log(smoothed)).astype(np.int16)
    return LanguageModel(languages, scores, script_shares >= MIN_SCRIPT_SHARE)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_spans``, ``lang_pred`` and ``lang_score``, computed from ``text`` only.

    Each span has a ``lang`` and ``start`` and ``stop`` offsets in code points. The prediction is
    the language whose spans contain the most letters, with ties broken by name, and the score is
    its share of all letters. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages.
    """
    lang_names = pa.array([*model.languages, UNDETERMINED])
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (lang_names, model.scores, model.writes)
    )
    penalty = round(_POINTS_PER_NAT * switch_penalty)
    prediction = shards.map_text_shards(
        lambda texts: _predict_languages(texts, penalty, *broadcast_model.value),
        _PREDICTION_SCHEMA,
    )
    output_cols = {
        "lang_pred": prediction.lang,
        "lang_score": prediction.score,
        "lang_spans": prediction.spans,
    }
    return docs.withColumns(output_cols)


def decode_language_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> np.ndarray:
    """Viterbi-decode texts into spans, as three rows: start word, stop word and language index.

    ``scores`` has one row per language and one column per word. ``bounds`` holds the word offsets
    of the text boundaries.
    """
    path_scores = _viterbi(scores, bounds, penalty)
    switch_points = np.where(
        path_scores < -penalty,
        np.arange(1, path_scores.shape[1] + 1, dtype=np.int32),
        0,
    )
    backpointers = np.maximum.accumulate(switch_points, axis=1)
    spans = [np.zeros((3, 0), np.int64)]
    text_starts, stops = bounds[:-1], bounds[1:]
    while (is_active := text_starts < stops).any():
        text_starts = text_starts[is_active]
        stops = stops[is_active]
        lang_ids = path_scores[:, stops - 1].argmax(axis=0)
        starts = np.maximum(backpointers[lang_ids, stops - 1], text_starts)
        spans.append([starts, stops, lang_ids])
        stops = starts
    spans = np.hstack(spans)
    return spans[:, np.argsort(spans[0])]


def _viterbi(scores: np.ndarray, bounds: np.ndarray, penalty: int) -> np.ndarray:
    """Return the best path score for each language and word, relative to the best at that word.

    No language carries over a deficit larger than the penalty, so the recurrence quickly becomes
    independent of its initial state. All chunks of words are therefore processed in parallel, and
    a chunk is recomputed only if the previous chunk's final state differs from the assumed one.
    This converges to the exact result.
    """
    num_languages, num_words = scores.shape
    num_chunks = num_words // _CHUNK_WORDS + 1
    emissions = np.pad(scores, ((0, 0), (0, num_chunks * _CHUNK_WORDS - num_words)))
    emissions = emissions.reshape(num_languages, num_chunks, _CHUNK_WORDS)
    floors = np.full((num_chunks, _CHUNK_WORDS), -penalty, scores.dtype)
    floors.flat[bounds] = 0

    path_scores = np.empty_like(emissions)
    initial_states = np.zeros((num_languages, num_chunks), scores.dtype)
    stale_chunks = np.arange(num_chunks)
    while len(stale_chunks):
        state = initial_states[:, stale_chunks]
        steps = emissions[:, stale_chunks].transpose(2, 0, 1).copy()
        for step, floor in zip(steps, floors[stale_chunks].T):
            step += np.maximum(state, floor)
            step -= step.max(axis=0)
            state = step
        path_scores[:, stale_chunks] = steps.transpose(1, 2, 0)
        final_states = np.maximum(path_scores[:, :-1, -1], -penalty)
        stale_chunks = (
            np.flatnonzero((final_states != initial_states[:, 1:]).any(axis=0)) + 1
        )
        initial_states[:, 1:] = final_states
    return path_scores.reshape(num_languages, -1)[:, :num_words]


def _sample_per_language(labelled_df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct texts per language, downsampling before the shuffle."""
    sampling_key = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    keyed_df = labelled_df.select(
        "lang", text_bytes().alias("text"), sampling_key.alias("draw")
    )
    threshold = greatest(F.min("draw"), size / count("*"))
    thresholds = keyed_df.groupBy("lang").agg(threshold).take(MAX_LANGUAGES + 1)
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    thresholds = broadcast(
        create_small_df(
            keyed_df.sparkSession, thresholds, "lang string, highest double"
        )
    )
    sample_df = (
        keyed_df.join(thresholds, "lang")
        .filter("draw <= highest")
        .select("lang", "text")
        .distinct()
    )
    return top_n_per_key(sample_df, ["lang"], "xxhash64(text)", size)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each language's letters by trigram and by script. Script ids follow the trigram ids."""
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for shard_rows in shards.split_into_shards(texts):
                scripts, trigrams = _extract_features(
                    shards.Shard.of_characters(texts[shard_rows].to_pylist())
                )
                is_letter = scripts > 0
                script_features = (
                    scripts[is_letter].astype(np.int64) + _NUM_TRIGRAM_BUCKETS
                )
                counts = np.bincount(
                    np.concatenate([trigrams[is_letter], script_features])
                )
                feature_ids = np.flatnonzero(counts)
                lang_names = pa.repeat(language, len(feature_ids))
                yield pa.record_batch(
                    {
                        "lang": lang_names,
                        "feature": feature_ids,
                        "count": counts[feature_ids],
                    }
                )


def _get_script_id(character: str) -> int:
    """Return the 1-based script id of a letter, or 0 for any other character."""
    if not character.isalpha():
        return 0
    for script_id, ranges in enumerate(SCRIPTS.values(), 1):
        if any(first <= ord(character) <= last for first, last in ranges):
            return script_id
    return len(SCRIPTS) + 1


def _extract_features(shard: shards.Shard) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's script id and the hash of the lowercase trigram centred on it."""
    letters = shard.mapped(lambda c: ord(c.lower()[0]) if c.isalpha() else 0, np.uint32)
    hashes = shards.rolling_hashes(np.pad(letters, 1), 3)
    return shard.mapped(_get_script_id, np.uint8), (
        hashes >> (64 - _TRIGRAM_BITS)
    ).view(np.int64)


def _predict_languages(
    texts: list[bytes],
    penalty: int,
    lang_names: pa.Array,
    trigram_scores: np.ndarray,
    script_mask: np.ndarray,
) -> pa.Array:
    if not len(trigram_scores):
        return pa.array(
            [{"lang": UNDETERMINED, "score": 0.0, "spans": []}] * len(texts)
        )
    shard = shards.Shard.of_characters(texts)
    scripts, trigrams = _extract_features(shard)
    run_starts = np.flatnonzero(shards.group_start_mask(scripts))
    word_runs = np.flatnonzero(scripts[run_starts])
    word_starts = run_starts[word_runs]
    word_stops = run_starts[word_runs + 1]

    prefix_sums = (shards.lengths_to_offsets(row[trigrams]) for row in trigram_scores)
    scores = np.array([sums[word_stops] - sums[word_starts] for sums in prefix_sums])
    is_candidate = (script_mask | ~script_mask.any(axis=0)).take(
        scripts[word_starts], axis=1
    )
    scores -= np.where(is_candidate, scores, np.iinfo(np.int64).min).max(axis=0)
    scores = np.maximum(scores, -round(_POINTS_PER_NAT * MAX_WORD_EVIDENCE))
    # A script mismatch costs more than two language switches, so the decoder never chooses one.
    scores = np.where(is_candidate, scores, -2 * penalty - 1).astype(np.int32)

    bounds = np.searchsorted(word_starts, shard.bounds)
    span_starts, span_stops, lang_ids = decode_language_spans(scores, bounds, penalty)
    text_indices = shards.find_text_indices(bounds, span_starts)
    letter_counts = np.zeros((len(texts), len(trigram_scores)), np.int64)
    letter_offsets = shards.lengths_to_offsets(word_stops - word_starts)
    np.add.at(
        letter_counts,
        (text_indices, lang_ids),
        letter_offsets[span_stops] - letter_offsets[span_starts],
    )
    text_offsets = shard.bounds[text_indices]
    spans = shards.to_struct_array(
        start=word_starts[span_starts] - text_offsets,
        stop=word_stops[span_stops - 1] - text_offsets,
        lang=lang_names.take(lang_ids),
    )
    return shards.to_struct_array(
        lang=lang_names.take(
            np.where(
                letter_counts.any(axis=1),
                letter_counts.argmax(axis=1),
                len(trigram_scores),
            )
        ),
        score=letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1),
        spans=shards.to_list_array(text_indices, len(texts), spans),
    )
