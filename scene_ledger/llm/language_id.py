"""Word-based language identification with character n-gram backoff.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by its character n-grams, using the largest size that has a match
in any language (Jauhiainen, Linden and Jauhiainen, "HeLI, a word-based backoff method for language
identification", 2016).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scene_ledger.llm.batches import iter_slices
from scene_ledger.llm.checkpoints import checkpoint
from scene_ledger.llm.documents import text_or_empty, with_struct_fields
from scene_ledger.operators.skew import salted_join
from scene_ledger.runtime.sizes import shuffle_partitions

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 5
MAX_TRAINING_CHARS = 32_000_000
MAX_MODEL_BYTES = 512 << 20

_WORD_GRAM_SIZE = 0
_UNSEEN_LOG_FREQUENCY = -7.0
_TIERS_PER_DOUBLING = 16
_BYTES_PER_ENTRY = 24
_BATCH_BYTES = 4 << 20


def train_language_id_model(
    labelled_docs: DataFrame, max_training_chars: int = MAX_TRAINING_CHARS
) -> DataFrame:
    """Train a model containing the base-10 `log_frequency` of each `feature` per `lang`.

    `gram_size` is 0 for words. `max_training_chars` is split evenly across languages. Each budget
    is filled with whole texts in hash order and may be exceeded by a few percent or by one text.
    This bounds the size of the model, which contains every word and n-gram in the sample.

    Rows with a null `lang` or no letters are excluded, and duplicate texts count once.
    """
    sample = _sample_per_language(labelled_docs, max_training_chars)
    repartitioned = sample.repartition(
        shuffle_partitions(labelled_docs.sparkSession), "text"
    )
    tokens = repartitioned.select(
        "lang", F.explode(F.split(_normalize_text(), " ")).alias("word")
    )
    word_counts = checkpoint(tokens.groupBy("lang", "word").count())

    size, offset = F.col("gram_size"), F.col("at")
    chars = F.split(F.concat(F.lit(" "), "word", F.lit(" ")), "")
    sizes = F.sequence(F.lit(1), F.least(F.size("letters"), F.lit(MAX_NGRAM_SIZE)))
    positions = word_counts.withColumn("letters", chars).withColumn(
        "gram_size", F.explode(sizes)
    )
    positions = positions.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.size("letters") - size))
    )
    ngram_chars = (
        F.when(size > i, F.col("letters")[offset + i]) for i in range(MAX_NGRAM_SIZE)
    )
    ngram_counts = positions.groupBy("lang", size, F.concat_ws("", *ngram_chars)).agg(
        F.sum("count")
    )
    counts = word_counts.select("lang", F.lit(_WORD_GRAM_SIZE), "word", "count").union(
        ngram_counts
    )
    counts = checkpoint(counts.toDF("lang", "gram_size", "feature", "count"))

    totals = checkpoint(
        counts.groupBy("lang", "gram_size").agg(F.sum("count").alias("total"))
    )
    log_frequency = F.log10(F.col("count") / F.col("total")).alias("log_frequency")
    with_totals = salted_join(counts, totals, ["lang", "gram_size"])
    return with_totals.select("lang", "gram_size", "feature", log_frequency)


def identify_languages(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, using each row's full text and no shuffle.

    The score is the top language's per-word likelihood, normalized across languages. Ties, e.g. for
    an unknown script, go to the language that sorts first. Texts that are null or have no letters
    get `und` and 0, as do all texts if the model is empty. The model is broadcast to every
    executor, so one larger than `MAX_MODEL_BYTES` raises `ValueError`.
    """
    model_bytes = (
        model.agg(F.sum(F.octet_length("feature") + _BYTES_PER_ENTRY)).first()[0] or 0
    )
    if model_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"the model takes about {model_bytes} bytes; train it on fewer characters"
        )
    gain = F.greatest(F.col("log_frequency") - _UNSEEN_LOG_FREQUENCY, F.lit(0.0)).cast(
        "float"
    )
    entries = model.select("lang", "gram_size", "feature", gain.alias("gain")).toArrow()
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        _build_lookup_tables(entries)
    )

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, _BATCH_BYTES):
                yield _predict_languages(batch_slice, *broadcast_tables.value)

    predict_udf = F.arrow_udf(identify, "lang_pred string, score double")
    return with_struct_fields(docs, predict_udf(_normalize_text()))


def _normalize_text() -> Column:
    """Reduce the text to lowercase, space-separated runs of letters and their combining marks."""
    separator_pattern = r"[^\p{L}\p{M}](?:\P{L}+|(?<! ))"
    return F.trim(
        F.regexp_replace(
            F.lower(F.concat(F.lit(" "), text_or_empty())), separator_pattern, " "
        )
    )


def _sample_per_language(labelled_docs: DataFrame, max_chars: int) -> DataFrame:
    """Sample each language's lowest hash tiers. Each tier adds about 4 percent more texts."""
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 2) + 1
    tier = F.floor(F.log2(text_hash) * _TIERS_PER_DOUBLING).alias("tier")
    texts = valid_docs.select(F.col("lang").cast("string"), tier, "text")
    lengths = texts.select(
        "lang", "tier", text_hash, F.length("text").alias("chars")
    ).distinct()
    tiers = checkpoint(
        lengths.groupBy("lang", "tier").agg(F.sum("chars").alias("chars"))
    )
    char_budget = max_chars / max(tiers.select("lang").distinct().count(), 1)
    preceding_chars = F.sum("chars").over(
        Window.partitionBy("lang").orderBy("tier")
    ) - F.col("chars")
    sampled_tiers = tiers.select("lang", "tier", preceding_chars.alias("below")).filter(
        F.col("below") < char_budget
    )
    return salted_join(
        texts, checkpoint(sampled_tiers), ["lang", "tier"], "semi"
    ).distinct()


def _build_lookup_tables(entries: pa.Table) -> tuple[list[str], dict]:
    """Return the languages and, per n-gram size, the features with their language ids and gains."""
    languages = sorted(pc.unique(entries["lang"]).to_pylist())
    language_ids = pc.index_in(entries["lang"], pa.array(languages, pa.string()))
    encoded = entries.append_column("number", language_ids)
    tables = {}
    for size in (_WORD_GRAM_SIZE, *range(1, MAX_NGRAM_SIZE + 1)):
        by_feature = encoded.filter(pc.field("gram_size") == size).group_by(
            "feature", False
        )
        postings = by_feature.aggregate([("number", "list"), ("gain", "list")])
        column_names = ("feature", "number_list", "gain_list")
        tables[size] = tuple(postings[name].combine_chunks() for name in column_names)
    return languages, tables


def _predict_languages(
    texts: pa.Array, languages: list[str], tables: dict
) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    non_empty = np.flatnonzero(pc.binary_length(texts))
    if languages and len(non_empty):
        tokens = pc.split_pattern(texts.take(non_empty), " ")
        words = tokens.flatten().dictionary_encode()
        offsets = tokens.offsets.to_numpy()
        gains = _word_gains(words.dictionary, len(languages), tables)
        word_ids = words.indices.to_numpy()
        total_gains = np.array(
            [
                np.add.reduceat(language_gains[word_ids], offsets[:-1])
                for language_gains in gains
            ]
        )
        likelihoods = 10 ** (total_gains / np.diff(offsets))
        predictions[non_empty] = np.array(languages, object)[likelihoods.argmax(axis=0)]
        scores[non_empty] = likelihoods.max(axis=0) / likelihoods.sum(axis=0)
    columns = [pa.array(predictions, pa.string()), pa.array(scores)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def _word_gains(words: pa.Array, num_languages: int, tables: dict) -> np.ndarray:
    """Return the mean log frequency gain over an unseen feature, per language and word."""
    gains = np.zeros((num_languages, len(words)))
    match_counts = np.zeros(len(words), np.int64)
    features, word_ids = words, np.arange(len(words))
    for size in (_WORD_GRAM_SIZE, *range(MAX_NGRAM_SIZE, 0, -1)):
        if size != _WORD_GRAM_SIZE:
            unmatched = np.flatnonzero(match_counts == 0)
            features, ngram_counts = _extract_ngrams(
                words.take(unmatched).to_pylist(), size
            )
            word_ids = np.repeat(unmatched, ngram_counts)
        vocabulary, language_ids, feature_gains = tables[size]
        feature_ids = pc.index_in(features, vocabulary)
        hits = feature_ids.drop_null()
        word_ids = word_ids[np.asarray(feature_ids.is_valid())]
        matched_languages = language_ids.take(hits)
        indices = matched_languages.flatten().to_numpy(), np.repeat(
            word_ids, matched_languages.value_lengths()
        )
        np.add.at(
            gains, indices, feature_gains.take(hits).flatten().to_numpy().astype(float)
        )
        match_counts += np.bincount(word_ids, minlength=len(words))
    return gains / np.maximum(match_counts, 1)


def _extract_ngrams(words: list[str], size: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams of the space-padded words and the n-gram count per word."""
    padded = [f" {word} " for word in words]
    ngrams = [
        word[i : i + size] for word in padded for i in range(len(word) - size + 1)
    ]
    counts = np.array([max(len(word) - size + 1, 0) for word in padded], np.int64)
    return pa.array(ngrams, pa.string()), counts
